"""Locate and read the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a file stream.

    A file stream source needs a folder or a glob; the glob here matches
    exactly the table's file. A landing folder that receives one file per
    delivery is read the same way, oldest file first.

    A batch takes every file that has arrived, however many and large. Every
    batch writes the months it touches anew, so a backlog cut into batches of
    any fixed size would cost their number times the size of the tables.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    path = table_path(data_dir, name)
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
