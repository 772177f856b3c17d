"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rankdex.plans.store import new_run_folder

#: Makes Spark delete a query's shuffle files once the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved_for_now(frame: DataFrame, name: str, by: str | None = None) -> tuple[DataFrame, Callable[..., None]]:
    """Like saved, with a function that removes the written files once no later step reads them.

    With by, rows are kept apart by that column, and the function can be given
    the value whose rows go.
    """
    spark = frame.sparkSession
    path = f"{new_run_folder(spark, name)}/rows"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path, partitionBy=by)
    finally:
        spark.conf.set(CLEANUP, before)

    def remove(value: str | None = None) -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path if value is None else f"{path}/{by}={value}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns), remove


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Writes the rows to the shared folder and reads them back.

    Later steps start from the written files, so neither a lost executor nor
    a second use repeats the work before them. The shuffle files behind them
    are no longer needed then and go, so the disk never holds those of all steps.
    """
    return saved_for_now(frame, name)[0]
