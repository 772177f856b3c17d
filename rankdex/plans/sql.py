"""Ad-hoc SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each table as a temporary view under its name and run one SQL statement.

    The result's column names are ``df.columns``; its rows stay distributed
    until the caller reads them.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
