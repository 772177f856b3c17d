"""Intraday trade prints: one row per print_id, eligibility and quarantine checks.

Copies of a print share its print_id and are identical rows, so ``distinct``
over the columns a job needs removes them exactly. It plans as a keys-only
hash aggregate whose map-side combine collapses copies before the shuffle;
a dedup keyed on print_id alone would carry the string columns in sort-based
aggregate buffers. Filters run before the dedup, so only rows that matter are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankdex.functions.dates import utc_date

# Prints delivered later than this after the trade cannot set a close.
MAX_DELIVERY_DELAY_MICROS = 48 * 3_600_000_000


def delivered_late(ts: Column, received_at: Column) -> Column:
    return (F.unix_micros(received_at) - F.unix_micros(ts)) > F.lit(MAX_DELIVERY_DELAY_MICROS)


def eligible(df: DataFrame) -> Column:
    """A print can set a close and volume: regular or corrected, positive price, on time."""
    price = F.col("price")
    return (
        (F.col("cond").isNull() | (F.col("cond") == "CORR"))
        & price.isNotNull()
        & ~F.isnan(price)
        & (price > 0)
        & ~delivered_late(F.col("ts"), F.col("received_at"))
    )


def distinct_prints(prints: DataFrame) -> DataFrame:
    """One row per print_id: copies of a print are identical rows."""
    return prints.distinct()


def eligible_prints(prints: DataFrame) -> DataFrame:
    """Eligible prints, one per print_id, with their UTC trade date."""
    return with_trade_date(distinct_prints(prints.where(eligible(prints))))


def with_trade_date(prints: DataFrame) -> DataFrame:
    return prints.withColumn("trade_date", utc_date(F.col("ts")))


def quarantine_bad_prints(prints: DataFrame) -> DataFrame:
    """Prints that cannot set a daily close or volume, with every failing check in order."""
    price, cond = F.col("price"), F.col("cond")
    checks = F.array(
        F.when(cond == "CXL", F.lit("cancelled")),
        F.when(cond == "EXT", F.lit("extended_hours")),
        F.when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("bad_price")),
        F.when(delivered_late(F.col("ts"), F.col("received_at")), F.lit("too_late")),
    )
    flagged = prints.select("print_id", "ticker", "ts", F.array_compact(checks).alias("reasons")).where(
        F.size("reasons") > 0
    )
    return distinct_prints(flagged)


PRINT_COLUMNS = ["print_id", "ticker", "ts", "price", "size", "venue", "cond", "received_at", "trade_date"]


def _has_dates(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dates = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/trade_date=*"))
    return dates is not None and len(dates) > 0


def ingest_prints(spark: SparkSession, prints: DataFrame, target: str) -> DataFrame:
    """Append each new print once to a table partitioned by trade_date; return the table.

    Prints already in the table are left out with an anti-join on
    (trade_date, print_id), which reads only the partitions of the incoming
    dates; their list is bounded by the calendar. A rerun over the same input
    appends nothing, also after a first run that stopped part-way.
    """
    incoming = with_trade_date(distinct_prints(prints)).select(*PRINT_COLUMNS)
    if _has_dates(spark, target):
        dates = [r[0] for r in incoming.select("trade_date").distinct().collect()]
        existing = spark.read.parquet(target).where(F.col("trade_date").isin(dates)).select("trade_date", "print_id")
        incoming = incoming.join(existing, ["trade_date", "print_id"], "left_anti")
    # Range-partition so each task writes a contiguous run of dates (few files per date)
    # while a very busy date still spreads over several tasks.
    clustered = incoming.repartitionByRange("trade_date", "print_id")
    clustered.write.mode("append").partitionBy("trade_date").parquet(target)
    return spark.read.parquet(target).select(*PRINT_COLUMNS)
