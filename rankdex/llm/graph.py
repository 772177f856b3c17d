"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.llm.storage import saved

#: Tasks that share the rows of one key.
SHARES = 64


def with_least(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds the least value among the rows of the same key.

    Each key's rows are dealt into shares by their value. The least value is
    found per share, then among the shares, and goes back to them, so no task
    gets all rows of a common key. Null keys go. The rows are merged, never
    broadcast: they grow with the input, and Spark's driver would hold them.
    """
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(value), F.lit(SHARES)))
    least = dealt.groupBy(key, "share").agg(F.min(value).alias("low")).select(
        key, "share", F.min("low").over(Window.partitionBy(key)).alias(name))
    return dealt.join(least.hint("merge"), [key, "share"]).drop("share")


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component.

    links has two long columns, a and b; rows joining a node to itself and
    repeated rows are ignored. Returns node, root. Each pass hangs the larger
    neighbours of a node, then the smaller ones, on the smallest neighbour,
    until nothing changes: a number of passes that grows with the logarithm
    of the component size. A node with many links is shared by many tasks.
    """
    stars = saved(_downward(links.select("a", "b")), "components")
    before = None
    while True:
        after = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
        stars = saved(_hang(_hang_larger(stars)), "components")


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node a to its smaller node b."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang_larger(links: DataFrame) -> DataFrame:
    both = with_least(links.union(links.select("b", "a")), "a", "b", "low")
    return _downward(both.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _hang(links: DataFrame) -> DataFrame:
    near = with_least(links, "a", "b", "low")
    return _downward(near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(near.where("b = low").select("a", "b")))
