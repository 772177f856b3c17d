"""A folder of versioned Parquet tables for the job's five stored tables.

Spark cannot overwrite a Parquet path it is reading from, and a daily upsert
reads the table it replaces. Each write therefore goes to a new version
folder ``<root>/<table>/v<NNNNNNNN>``; a version counts once Spark's commit
protocol has written its ``_SUCCESS`` marker, and readers take the newest
committed version. A failed or lost write leaves an uncommitted folder that
readers ignore, so a rerun is safe. Reading a written version back also cuts
the lineage between pipeline steps.

A version may hold only some dates and leave the rest to the version before
it; its folder is then named ``v<NNNNNNNN>-on-<base>-<first day>-<end>``, where
base 0 is the table that the store started from.

The root should be a shared folder every executor can reach (for example
under ``spark.checkpoint.dir``), never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankdex.schemas import STORED_SCHEMAS, conform

_VERSION = re.compile(r"^v(\d{8})(?:-on-(\d{8})-(\d{8})-(\d{8}))?$")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables.

    spark.checkpoint.dir when the session names one, else the session's
    warehouse folder (spark.sql.warehouse.dir), where managed tables live.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_folder(spark)}/rankdex/{job}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str] | None = None,
                 initial: dict[str, str] | None = None):
        """initial maps a table to a Parquet path holding its contents before the first write.

        Reading goes to that path until the store writes its own version, so
        existing history is never copied just to start a store.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(STORED_SCHEMAS if schemas is None else schemas)
        self.initial = dict(initial or {})
        jvm = spark.sparkContext._jvm
        self._jpath = jvm.org.apache.hadoop.fs.Path
        self._fs = self._jpath(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self, name: str, committed_only: bool = True) -> dict[int, re.Match]:
        """The folder name of each version."""
        folder = self._jpath(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return {}
        found = {}
        for status in self._fs.listStatus(folder):
            m = _VERSION.match(status.getPath().getName())
            if not m or not status.isDirectory():
                continue
            if committed_only and not self._fs.exists(self._jpath(f"{status.getPath().toString()}/_SUCCESS")):
                continue
            found[int(m.group(1))] = m
        return found

    def _versions(self, name: str, committed_only: bool = True) -> list[int]:
        return sorted(self._folders(name, committed_only))

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}"

    def read_version(self, name: str, version: int) -> DataFrame:
        """All rows of a version; dates that it did not rewrite come from the versions it stands on."""
        folders, parts, rewritten = self._folders(name), [], []
        while version:
            number, base, low, high = folders[version].groups()
            dates = [dt.datetime.strptime(d, "%Y%m%d").date() for d in (low, high) if d]
            if not dates or not any(a <= dates[0] and dates[1] <= b for a, b in rewritten):
                rows = self.spark.read.parquet(f"{self.root}/{name}/{folders[version].group()}")
                parts.append(_without(rows, rewritten))
            if not dates:
                return reduce(DataFrame.unionByName, parts)
            rewritten.append(tuple(dates))
            version = int(base)
        return reduce(DataFrame.unionByName, [*parts, _without(self._initial(name), rewritten)])

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def latest_version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def read(self, name: str) -> DataFrame:
        """Newest committed version; an empty typed table when there is none."""
        v = self.latest_version(name)
        if v is None and name in self.initial:
            return self._initial(name)
        if v is None:
            if not self.schemas.get(name):
                raise KeyError(f"table {name} has no committed version and no schema")
            return self.spark.createDataFrame([], self.schemas[name])
        return self.read_version(name, v)

    def _initial(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.initial[name])
        ddl = self.schemas.get(name)
        return conform(df, ddl) if ddl else df

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write df as the next version of a table and return it read back from storage."""
        version = self._next_version(name)
        ddl = self.schemas.get(name)
        typed = conform(df, ddl) if ddl else df
        writer = typed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, version))
        return self.spark.read.parquet(self.path(name, version)).select(*typed.columns)

    def _next_version(self, name: str) -> int:
        return max(self._versions(name, committed_only=False), default=0) + 1

    def write_dates(self, name: str, df: DataFrame, low: dt.date, high: dt.date) -> DataFrame:
        """Write the next version: the published one with its rows of low <= date < high replaced by df.

        df must hold such dates only. Rows of other dates are not copied.
        """
        base = self.published_version(name)
        if base is None:
            return self.write(name, df)
        version = self._next_version(name)
        ddl = self.schemas.get(name)
        folder = f"{self.path(name, version)}-on-{base:08d}-{low:%Y%m%d}-{high:%Y%m%d}"
        (conform(df, ddl) if ddl else df).write.mode("errorifexists").parquet(folder)
        return self.read_version(name, version)

    def seed(self, name: str, df: DataFrame) -> None:
        """Load initial contents of a table once; later calls keep what is stored."""
        if not self.exists(name):
            self.write(name, df)

    # Commits: a consistent set of table versions plus the last completed run date.
    # Writing the small commit table is the single step that publishes a batch of
    # table writes, so a job stopped between table writes leaves the previous
    # commit in force.
    def commit(self, last_run=None, tables=None, batch_id: int | None = None) -> None:
        """Publish the latest version of each named table, with the last run date or stream batch."""
        names = list(tables or STORED_SCHEMAS)
        if last_run is None:
            last_run = self.last_completed_run()
        if batch_id is None:
            batch_id = self.last_batch()
        rows = [(n, self.latest_version(n), last_run, batch_id) for n in names if self.latest_version(n) is not None]
        self.schemas["_commits"] = "table_name string, version int, last_run date, batch_id long"
        self.write("_commits", self.spark.createDataFrame(rows, self.schemas["_commits"]).coalesce(1))

    def record_runs(self, run_dates) -> None:
        """Write the completed run dates (all earlier ones plus these) as the next _runs version.

        The list becomes authoritative only with the next commit that names it.
        """
        self.schemas["_runs"] = "run_date date"
        done = self.read_committed("_runs") if "_runs" in {r["table_name"] for r in self._commit_rows()} else None
        new = self.spark.createDataFrame([(d,) for d in run_dates], "run_date date")
        self.write("_runs", (new if done is None else done.unionByName(new)).distinct().coalesce(1))

    def completed_runs(self) -> DataFrame:
        """Every run date recorded by the latest commit."""
        self.schemas.setdefault("_runs", "run_date date")
        return self.read_committed("_runs")

    def last_batch(self) -> int | None:
        """Id of the last stream micro-batch whose results were published."""
        ids = [r["batch_id"] for r in self._commit_rows() if r["batch_id"] is not None]
        return max(ids) if ids else None

    def _commit_rows(self) -> list:
        v = self.latest_version("_commits")
        if v is None:
            return []
        return self.spark.read.parquet(self.path("_commits", v)).collect()

    def last_completed_run(self):
        dates = [r["last_run"] for r in self._commit_rows() if r["last_run"] is not None]
        return max(dates) if dates else None

    def published_version(self, name: str) -> int | None:
        """Number of the version that read_committed reads: 0 for the initial table, None for no table."""
        version = {r["table_name"]: r["version"] for r in self._commit_rows()}.get(name)
        return 0 if version is None and name in self.initial else version

    def read_committed(self, name: str) -> DataFrame:
        """The version of a table published by the latest commit; before any commit, the table the store started from."""
        version = self.published_version(name)
        if version:
            return self.read_version(name, version)
        return self._initial(name) if version == 0 else self.spark.createDataFrame([], self.schemas[name])


def _without(rows: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Rows whose date is in none of the ranges (end excluded); rows without a date stay."""
    for low, high in ranges:
        rows = rows.where(F.col("date").isNull() | (F.col("date") < F.lit(low)) | (F.col("date") >= F.lit(high)))
    return rows
