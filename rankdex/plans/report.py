"""The performance report: summary rows, the four exported datasets and column widths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rankdex.functions.render import render_double, render_percent, render_value
from rankdex.operators.metrics import summary_figures


def _pct_or_zero(c):
    """Mean and volatility show '0%' when NULL or exactly 0."""
    return F.when(c.isNull() | (c == 0), F.lit("0%")).otherwise(render_percent(c))


def summary_report(index_values: DataFrame, composition: DataFrame, changes: DataFrame) -> DataFrame:
    """Ordered (position, metric, value) rows of the summary sheet.

    The best and worst day pairs appear only when a daily return exists;
    positions are numbered without gaps.
    """
    return _render(summary_figures(index_values, composition, changes))


def _entry(label: str, value, keep=None):
    return F.struct(
        F.lit(label).alias("metric"),
        value.cast("string").alias("value"),
        (F.lit(True) if keep is None else keep).alias("keep"),
    )


def _render(s: DataFrame) -> DataFrame:
    has_best = F.col("best_day").isNotNull()
    has_worst = F.col("worst_day").isNotNull()
    turnover = F.when(F.col("change_rows") == 0, F.lit("0")).otherwise(render_double(F.col("mean_daily_turnover")))
    rows = F.array(
        _entry("Total Trading Days", F.col("trading_days")),
        _entry("Total Composition Changes", F.col("change_days")),
        _entry("Total Return (%)", render_percent(F.col("total_return"))),
        _entry("Average Daily Return (%)", _pct_or_zero(F.col("mean_daily_return"))),
        _entry("Volatility (%)", _pct_or_zero(F.col("volatility"))),
        _entry("Best Day", F.date_format("best_day", "yyyy-MM-dd"), has_best),
        _entry("Best Daily Return (%)", render_percent(F.col("best_return")), has_best),
        _entry("Worst Day", F.date_format("worst_day", "yyyy-MM-dd"), has_worst),
        _entry("Worst Daily Return (%)", render_percent(F.col("worst_return")), has_worst),
        _entry("Most Stable Stocks (100% presence)", F.coalesce("stable_members", F.lit("None"))),
        _entry("Most Frequently Removed Stocks", F.coalesce("most_removed", F.lit("None"))),
        _entry("Avg # of Daily Ticker Changes", turnover),
    )
    kept = F.filter(rows, lambda r: r["keep"])
    return s.select(F.posexplode(kept).alias("_pos", "_r")).select(
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_r.metric").alias("metric"),
        F.col("_r.value").alias("value"),
    )


REPORT_DATASETS = ["index_performance", "daily_composition", "composition_changes", "summary_metrics"]


def report_datasets(index_values: DataFrame, composition: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """The four datasets of the report, each in its report order."""
    return {
        "index_performance": index_values.select(
            "date", "index_value", "daily_return", "daily_change", "cumulative_return"
        ).orderBy("date"),
        "daily_composition": composition.select("date", "ticker", "weight").orderBy("date", "ticker"),
        "composition_changes": changes.select("date", "added", "removed").orderBy("date"),
        "summary_metrics": summary_report(index_values, composition, changes).orderBy("position").select("metric", "value"),
    }


def export_report(spark: SparkSession, index_values: DataFrame, composition: DataFrame, changes: DataFrame,
                  out_dir: str) -> DataFrame:
    """Write the four datasets as CSV folders under out_dir; return rows written per dataset.

    The first three carry a header row; the summary has none. A sorted
    DataFrame is written as range-partitioned part files in order, so reading
    the part files in name order gives the report order. NULL is written as
    an empty field, other values unchanged: white space and line breaks stay,
    and numbers have no exponent. The returned counts are read back from the written files.
    """
    counts = []
    for name, df in report_datasets(index_values, composition, changes).items():
        header = name != "summary_metrics"
        path = f"{out_dir.rstrip('/')}/{name}"
        plain = df.select(*[
            render_double(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in df.schema
        ])
        as_is = {"header": header, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        plain.write.mode("errorifexists").options(**as_is, nullValue="").csv(path)
        written = spark.read.options(**as_is, multiLine=True).csv(path)
        counts.append(written.agg(F.count("*").alias("rows_written")).select(F.lit(name).alias("dataset"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def column_widths(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per (dataset, column): 4 + the longest value rendered as report text (NULL as 'None').

    One aggregate per dataset computes every column's maximum in a single
    scan; an empty dataset gives width 4.
    """
    parts = []
    for name, df in datasets.items():
        fields = df.schema.fields
        agg = df.agg(
            *[F.max(F.length(render_value(F.col(f"`{f.name}`"), f.dataType))).alias(f"w{i}") for i, f in enumerate(fields)]
        )
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"w{i}").alias("w")) for i, f in enumerate(fields)])
        parts.append(
            agg.select(F.inline(cells)).select(
                F.lit(name).alias("dataset"),
                "column_name",
                (F.coalesce(F.col("w"), F.lit(0)) + 4).cast("int").alias("width"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
