"""A table partitioned by month that a stream changes one micro-batch at a time.

A batch writes its rows to a folder of its own and then publishes a small list
that names, for each month, the batch folders that hold it. Nothing written is
ever changed or removed, so a stop at any point leaves the list before in
force, and the replayed batch starts from the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_key(d):
    """Partition key of a date: yyyymm as an integer."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


class MonthTable:
    """Rows of one schema (DDL, without the month) under a root folder; dates stand in column `date_column`."""

    def __init__(self, spark, root: str, schema: str, date_column: str = "date"):
        self.spark, self.root, self.schema, self.date_column = spark, root.rstrip("/"), schema, date_column
        jvm = spark.sparkContext._jvm
        self._jpath = jvm.org.apache.hadoop.fs.Path
        self._fs = self._jpath(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def last_batch(self) -> int | None:
        folder = self._jpath(f"{self.root}/lists")
        if not self._fs.exists(folder):
            return None
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        return max((int(n) for n in names if n.isdigit()), default=None)

    def _listed(self) -> dict[int, list[int]]:
        """The batches that hold each month."""
        last = self.last_batch()
        if last is None:
            return {}
        rows = self.spark.read.text(f"{self.root}/lists/{last:012d}").collect()
        return {int(month): [int(b) for b in batches] for month, *batches in (r[0].split() for r in rows)}

    def read(self, months: list[int] | None = None) -> DataFrame:
        """The published rows, of some months or all."""
        found = [f"{self.root}/data/{batch:012d}/month={month}"
                 for month, batches in self._listed().items() if months is None or month in months for batch in batches]
        return self.spark.read.schema(self.schema).parquet(*found) if found else self.spark.createDataFrame([], self.schema)

    def batch_rows(self, batch_id: int) -> DataFrame:
        """What one published batch wrote."""
        if not any(batch_id in batches for batches in self._listed().values()):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/{batch_id:012d}/month=*")

    def write(self, rows: DataFrame, batch_id: int, append: bool = False) -> None:
        """Publishes rows as the batch's; they replace what the months they touch held, or add to it."""
        folder = f"{self.root}/data/{batch_id:012d}"
        columns = [c.split(" ")[0] for c in self.schema.split(", ")]
        # Each month goes to several tasks, in runs of dates and of the first column.
        rows.select(*columns, month_key(F.col(self.date_column)).alias("month")).repartitionByRange(
            "month", self.date_column, columns[0]).write.mode("overwrite").partitionBy("month").parquet(folder)
        listed = self._listed()
        for status in self._fs.listStatus(self._jpath(folder)):
            name = status.getPath().getName()
            if name.startswith("month=") and name[6:].isdigit():
                month = int(name[6:])
                listed[month] = [*(listed.get(month, []) if append else []), batch_id]
        self._publish(listed, batch_id)

    def _publish(self, listed: dict[int, list[int]], batch_id: int) -> None:
        """Writes the list beside its place and renames it, which is one step."""
        started = self._jpath(f"{self.root}/started/{batch_id:012d}")
        out = self._fs.create(started, True)
        out.write(bytearray("".join(f"{m} {' '.join(map(str, b))}\n" for m, b in sorted(listed.items())), "ascii"))
        out.close()
        self._fs.mkdirs(self._jpath(f"{self.root}/lists"))
        if not self._fs.rename(started, self._jpath(f"{self.root}/lists/{batch_id:012d}")):
            raise OSError(f"could not publish batch {batch_id} of {self.root}")
