"""SimHash near-duplicates: fingerprints joined on shared blocks of bits.

Two fingerprints that differ in at most `distance` bits leave at least
`BLOCKS - distance` of their blocks untouched. Each fingerprint is therefore
listed under every choice of that many blocks, fingerprints listed together
are compared bit by bit, and linked ones form groups. All joins are merge
joins, as a broadcast of fingerprints would have to fit into Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.llm.graph import connected_components, with_least
from rankdex.llm.storage import saved
from rankdex.llm.text import LOWER, slices

SHINGLE_WORDS = 4
DISTANCE = 4
#: Listings with more fingerprints than this are compared in pairs of parts.
PART = 4096
#: Text worked on at once.
SLICE_BYTES = 1 << 20


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if over half of the text's shingle hashes have it set.

    Shingles are runs of `size` lower-cased words joined by spaces, repeats
    included. A shorter text is one shingle; a text without words gives 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - size + 1)
    spans = zip(starts[:last].tolist(), (ends[size - 1 :] if len(words) >= size else ends[-1:]).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.dtype("<u8"), last)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row; a null text has no words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, SLICE_BYTES):
            bits = np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def close_links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `distance` bits of each other.

    values has one distinct long column, fingerprint. Of a listing's close
    pairs only a spanning forest is returned: it joins the same fingerprints
    with fewer links than fingerprints, so copies never grow into all pairs.
    """
    blocks = distance + 3
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept)
             for kept in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # A number of its own keeps Spark from merging these small partitions, whose rows grow by the listings.
    spread = values.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    listed = spread.select(
        "fingerprint",
        F.inline(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                           for i, m in enumerate(signed)])),
    )
    shared = listed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    members = (
        listed.join(shared.hint("merge"), ["choice", "bits"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("choice", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    keys = ["choice", "bits", "low", "high"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _forests(batches, distance), "a long, b long").distinct()


def _forests(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that share all columns but the last."""
    rest = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)])
        starts = np.concatenate(([0], np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1)) if len(rows) else np.zeros(1, np.int64)
        rest = rows[starts[-1] :]
        yield from _linked(rows[: starts[-1], 4], starts, distance)
    if len(rest):
        yield from _linked(rest[:, 4], np.array([0, len(rest)]), distance)


def _linked(values: np.ndarray, bounds: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    values, sizes = values.view(np.uint64) if values.flags.c_contiguous else values.copy().view(np.uint64), np.diff(bounds)
    pairs = bounds[:-1][sizes == 2]
    a, b = values[pairs], values[pairs + 1]
    close = np.bitwise_count(a ^ b) <= distance
    found = [(a[close], b[close])]
    for i in np.flatnonzero(sizes > 2):
        left = values[bounds[i] : bounds[i + 1]]
        reached: list[np.uint64] = []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            node = reached.pop()
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                new = left[near]
                found.append((np.full(len(new), node), new))
                reached.extend(new)
                left = left[~near]
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    component_id is the smallest doc_id that can be reached through
    fingerprints at most `distance` bits apart, the document's own included.
    Fingerprints are hexadecimal. Repeated rows each keep their row; a null
    doc_id takes part but never names a group that has another id; other
    columns are ignored; an empty table gives an empty result.
    """
    prints = saved(fingerprints(documents, size), "fingerprints")
    roots = saved(connected_components(close_links(prints.select("fingerprint").distinct(), distance)), "groups")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = first.join(roots.hint("merge"), first.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    groups = with_least(named, "root", "first", "component_id").select("fingerprint", "component_id")
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
