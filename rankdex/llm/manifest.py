"""A Merkle manifest of a document table: digests of all records, and a proof for each.

Documents are the leaves of one tree per source; the tops of these trees are
the leaves of a last tree, whose top, the root, stands for the whole table.
Every inner node is the digest of up to three children. The manifest is a
content-addressed graph: what is stored maps each node's digest to the digests
of its children, a segment of LEVELS levels a row. To prove a record, a request
walks down from the root by the digits of the record's rank, collects the
children that it passes by, and reverses the way of each segment. Requests for
records of one segment share the way down to it, so the upper levels are walked
once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankdex.llm.storage import saved

FANOUT = 3
#: Levels in a segment; it holds FANOUT ** LEVELS nodes at most.
LEVELS = 5
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of a record's values, each written as its length in bytes, a colon and itself, or as - when null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Numbers the nodes of each tree from 0 and adds the tree's height.

    Trees are dealt out in ranges of the order, so a large one is numbered by
    many tasks; a range's numbers start after those of the ranges before it.
    """
    dealt = saved(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranges")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        F.col("tree").alias("of"), F.col("part").alias("range"), F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    powers = F.array(*[F.lit(FANOUT**i) for i in range(40)])
    return dealt.withColumn("place", place).join(sizes, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("range"))).select(
        "tree", (F.col("before") + F.col("place")).alias("rank"), "digest", "item",
        F.size(F.filter(powers, lambda p: p < F.col("size"))).alias("left"))


def _grown(nodes: DataFrame) -> DataFrame:
    """One row per segment: its nodes, its top digest and the children of every digest between."""
    width = FANOUT**LEVELS
    levels = F.least("left", F.lit(LEVELS))

    def climb(state: Column, _: Column) -> Column:
        below = state["now"]["digest"]
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int")),
                           lambda i: F.slice(below, i * FANOUT + 1, FANOUT))
        now = F.transform(runs, lambda run: F.struct(_joined(run).alias("digest"), run.alias("children")))
        return F.struct(now.alias("now"), F.concat(state["done"], state["now"]).alias("done"))

    bare = F.transform("nodes", lambda n: F.struct(n["digest"].alias("digest"), F.lit(None).cast("array<string>").alias("children")))
    start = F.struct(bare.alias("now"), F.slice(bare, 1, 0).alias("done"))
    climbed = F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), 1, levels), start, climb)
    records = F.filter(F.concat("climbed.done", "climbed.now"), lambda r: r["children"].isNotNull())
    return (
        nodes.groupBy("tree", F.floor(F.col("rank") / width).alias("place"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", "digest", "item"))).alias("nodes"), F.max("left").alias("left"))
        .select("tree", "place", "nodes", levels.alias("levels"), (F.col("left") - levels).alias("left"), climbed.alias("climbed"))
        .select("tree", "place", "nodes", "levels", "left", F.col("climbed.now")[0]["digest"].alias("digest"),
                F.map_from_entries(F.array_distinct(records)).alias("records"))
    )


def _segments(nodes: DataFrame) -> list[DataFrame]:
    """Segments from the leaves up; each tree has one row in the last table."""
    tiers = [saved(_grown(nodes), "segments")]
    while tiers[-1].agg(F.max("left")).first()[0]:
        above = tiers[-1].select("tree", F.col("place").alias("rank"), "digest", F.lit(None).cast("string").alias("item"), "left")
        tiers.append(saved(_grown(above), "segments"))
    return tiers


def _way(rank: Column) -> Column:
    """Runs of children from the segment's top down to one of its nodes, with the place taken in each."""

    def step(way: Column, level: Column) -> Column:
        last = F.try_element_at(way, F.lit(-1))
        digest = F.coalesce(F.try_element_at(last["run"], last["taken"] + 1), F.col("digest"))
        taken = F.floor(rank / F.pow(F.lit(FANOUT), level)).cast("long") % FANOUT
        return F.concat(way, F.array(F.struct(F.element_at("records", digest).alias("run"), taken.cast("int").alias("taken"))))

    none = F.array().cast("array<struct<run: array<string>, taken: int>>")
    return F.aggregate(F.slice(F.array(*map(F.lit, reversed(range(LEVELS)))), LEVELS + 1 - F.col("levels"), F.col("levels")), none, step)


def _descended(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Walks from the tops of trees (tree, digest, path, ...) to their leaves; path runs from a node up to the root."""
    tops = tops.withColumn("rank", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        above = tops.select(F.col("tree").alias("of"), F.col("rank").alias("at"), F.col("digest").alias("top"), "path", "subroot", "root")
        met = tier.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")) & (F.col("digest") == F.col("top")))
        walked = F.transform("nodes", lambda n: F.struct(
            n["rank"].alias("rank"), n["digest"].alias("digest"), n["item"].alias("item"),
            F.concat(F.reverse(_way(n["rank"] % FANOUT**LEVELS)), F.col("path")).alias("path")))
        tops = met.select("tree", "subroot", "root", F.inline(walked))
    return tops


def verify_documents(documents: DataFrame, received: str = "text") -> DataFrame:
    """Builds the manifest of a document table and checks every record against its root.

    `received` names the column with the texts as they arrived; a record is
    verified if its digest with that text, joined with the stored siblings
    level by level, gives the root. Returns per document doc_id, leaf, subroot
    (the top of its source's tree), root, proof_sha256 (digest of its siblings
    from the leaf up), folded_root and verified.

    Leaves stand in order of doc_id, sources in order of their bytes, nulls
    first. Repeated rows are leaves of their own, side by side; null and empty
    values have different digests; texts of any length are read whole; other
    columns are ignored; an empty table gives an empty result.
    """
    fields = [F.col(f) for f in FIELDS]
    claimed = record_digest([*fields[:-1], F.col(received)])
    leaves = saved(documents.select(
        F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        record_digest(fields).alias("digest"), claimed.alias("claimed")), "leaves")
    trees = _segments(_ranked(leaves.select("tree", "doc_id", "digest", F.struct("doc_id", "claimed").alias("item")), ["doc_id", "digest"]))

    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    whole = _segments(_ranked(subroots, ["item"]))
    top = whole[-1].select("tree", "digest", F.array().cast("array<struct<run: array<string>, taken: int>>").alias("path"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    sources = _descended(whole, top).select(F.col("item").alias("tree"), "digest", "path", F.col("digest").alias("subroot"), "root")

    siblings = F.flatten(F.transform("path", lambda s: F.concat(
        F.slice(s["run"], 1, s["taken"]), F.slice(s["run"], s["taken"] + 2, FANOUT))))
    folded = F.aggregate("path", F.col("item.claimed"), lambda below, s: _joined(F.concat(
        F.slice(s["run"], 1, s["taken"]), F.array(below), F.slice(s["run"], s["taken"] + 2, FANOUT))))
    return _descended(trees, sources).select(
        F.col("item.doc_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        _joined(siblings).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
