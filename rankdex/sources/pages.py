"""Constituent-list pages: the ordered Symbol column of each page's first HTML table.

Table, row and cell boundaries are found with Spark's regular-expression
functions, so whole pages (hundreds of KB each) are scanned inside the JVM.
The symbol cells go through Python in Arrow batches, to have their entities
decoded by the standard library's HTML unescaper.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_TABLE_TAG = r"(?i)(?=<table\b|</table\s*>)"
_ROW = r"(?is)<tr\b.*?</tr\s*>"
_HEADER_CELL = r"(?is)<th\b[^>]*>(.*?)</th\s*>"
_DATA_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"
_TAG = r"(?s)<[^>]*>"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


@pandas_udf(StringType())
def _unescape(cells: pd.Series) -> pd.Series:
    return cells.map(lambda s: None if s is None else html.unescape(s))


def _cell_text(raw: Column) -> Column:
    """Tags removed, entities decoded, surrounding white space trimmed; '' becomes NULL."""
    no_tags = F.regexp_replace(raw, _TAG, "")
    decoded = F.when(no_tags.contains("&"), _unescape(no_tags)).otherwise(no_tags)
    text = F.regexp_replace(decoded, _EDGE_SPACE, "")
    return F.when(text == "", F.lit(None)).otherwise(text)


def _first_table(page: Column) -> Column:
    """The page's first table without the tables nested in it."""
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("ended"), F.lit("").alias("text"))

    def add(seen: Column, part: Column) -> Column:
        opens, closes = part.rlike(r"(?i)^<table\b"), part.rlike(r"(?i)^</table\s*>")
        depth = seen["depth"] + F.when(opens, 1).when(closes & (seen["depth"] > 0), -1).otherwise(0)
        own = ~seen["ended"] & (depth == 1)
        return F.struct(
            depth.alias("depth"),
            (seen["ended"] | (closes & (seen["depth"] == 1))).alias("ended"),
            F.when(own, F.concat(seen["text"], part)).otherwise(seen["text"]).alias("text"),
        )

    shown = F.regexp_replace(F.coalesce(page, F.lit("")), _COMMENT, "")
    return F.aggregate(F.split(shown, _TABLE_TAG), start, add, lambda seen: seen["text"])


def listed_cells(pages: DataFrame, headers: dict[str, str]) -> DataFrame:
    """page_id, position and the named columns for every data row of each page's first table.

    headers maps a column of the result to the exact text of its header cell.
    Pages whose first table lacks the first of them give no rows; a missing
    other one gives NULL. Later tables and comments are ignored.
    """
    table = _first_table(F.col("html"))
    rows = F.regexp_extract_all(table, F.lit(_ROW), 0)
    header_rows = F.filter(rows, lambda r: r.rlike(r"(?i)<th\b"))
    header_cells = F.transform(
        F.regexp_extract_all(F.try_element_at(header_rows, F.lit(1)), F.lit(_HEADER_CELL), 1),
        lambda c: F.regexp_replace(F.regexp_replace(c, _TAG, ""), _EDGE_SPACE, ""),
    )
    data_rows = F.filter(rows, lambda r: r.rlike(r"(?i)<td\b"))
    parsed = pages.select("page_id", header_cells.alias("_headers"), data_rows.alias("_rows")).select(
        "page_id", "_rows", *[F.array_position("_headers", text).cast("int").alias(f"_at_{name}") for name, text in headers.items()]
    ).where(F.col(f"_at_{next(iter(headers))}") > 0)
    exploded = parsed.select("*", F.posexplode("_rows").alias("_pos", "_row")).withColumn(
        "_cells", F.regexp_extract_all(F.col("_row"), F.lit(_DATA_CELL), 1))

    def cell(name: str) -> Column:
        at = F.col(f"_at_{name}")
        return F.when(at > 0, F.try_element_at("_cells", F.greatest(at, F.lit(1))))

    return exploded.select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("position"), *[_cell_text(cell(name)).alias(name) for name in headers])


def universe_from_pages(pages: DataFrame) -> DataFrame:
    """(page_id, position, ticker) for every data row of each page's first table.

    The header cell reading exactly 'Symbol' picks the column; a first table
    without one yields nothing, and later tables are ignored. Rows keep page
    order and are not deduplicated; an empty cell gives a NULL ticker.
    """
    return listed_cells(pages, {"ticker": "Symbol"})


def page_key(url: Column) -> Column:
    """A page is its url up to the first '?'."""
    return F.substring_index(url, "?", 1)


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch of every page (greatest fetched_at, ties to the greatest page_id).

    The pick runs on (url, fetched_at, page_id) only; the large html column
    joins back afterwards for the chosen fetches alone.
    """
    latest = (
        pages.select(page_key(F.col("url")).alias("page"), "fetched_at", "page_id")
        .groupBy("page")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("l"))
        .select("page", F.col("l.page_id").alias("page_id"))
    )
    return pages.select("page_id", "html").join(latest, "page_id")


def current_universe(pages: DataFrame) -> DataFrame:
    """Distinct tickers over the latest fetch of every page, with how many pages list each."""
    latest = latest_page_fetches(pages)
    symbols = universe_from_pages(latest).where(F.col("ticker").isNotNull())
    return (
        symbols.join(latest.select("page_id", "page"), "page_id")
        .groupBy("ticker")
        .agg(F.count_distinct("page").alias("pages"))
    )


def listing_dates(pages: DataFrame) -> DataFrame:
    """Tickers of the current universe with the earliest date they were added (listed_on, NULL without any).

    Cells of the 'Date added' column that hold no yyyy-MM-dd date are ignored.
    """
    rows = listed_cells(latest_page_fetches(pages), {"ticker": "Symbol", "added": "Date added"})
    is_date = F.col("added").rlike(r"^\d{4}-\d{2}-\d{2}$")
    added = F.when(is_date, F.col("added")).try_cast("date")
    return rows.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min(added).alias("listed_on"))
