"""Quality selection by importance resampling.

Two generative models over hashed word n-grams, one of target text and one of
all text, give each document a log weight: how much likelier the target model
makes it. Gumbel noise on the log weights turns a top-k into a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.llm.storage import saved
from rankdex.llm.text import owners, slices, split_words, word_ids

FEATURES = 1 << 14
#: Labelled good documents that the target model is fitted on.
TARGET_SAMPLE = 20_000


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of the texts, and the text each belongs to."""
    words, counts = split_words(texts, lower=False)
    codes, distinct = word_ids(words)
    one = np.fromiter(map(crc32, distinct), np.uint32, len(distinct))[codes] if len(codes) else np.empty(0, np.uint32)
    owner = owners(counts)
    same = owner[1:] == owner[:-1]
    two = (one[:-1] * np.uint32(0x9E3779B1) ^ one[1:])[same]
    grams = np.concatenate((one, two)) * np.uint32(0x85EBCA77) >> np.uint32(32 - FEATURES.bit_length() + 1)
    return grams, np.concatenate((owner, owner[1:][same]))


def fit_weights(documents: DataFrame, labels: DataFrame, sample: int = TARGET_SAMPLE) -> np.ndarray:
    """Log ratio of target to raw probability for each hashed n-gram.

    The raw model counts all documents, the target model those of at most
    `sample` documents that labels calls good (quality 1 and not toxic).
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select(
        "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumn("good", F.lit(True))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for part, texts in slices(batches):
            grams, owner = _grams(texts)
            target = part.column("good").is_valid().to_numpy(zero_copy_only=False)[owner]
            counts[0] += np.bincount(grams, minlength=FEATURES)
            counts[1] += np.bincount(grams[target], minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), *map(pa.array, counts)], ["gram", "raw", "target"])

    counted = documents.join(F.broadcast(good), "doc_id", "left").select("text", "good").mapInArrow(
        rows, "gram long, raw long, target long")
    total = np.zeros((2, FEATURES))
    for gram, raw, target in counted.groupBy("gram").agg(F.sum("raw"), F.sum("target")).collect():
        total[:, gram] = raw, target
    share = (total + 1) / (total + 1).sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def weigh(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, log_weight (0 for an empty or null text) and the number of n-grams."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            grams, owner = _grams(texts)
            log_weight = np.bincount(owner, shared.value[grams], minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(log_weight), pa.array(np.bincount(owner, minlength=len(texts)))],
                ["doc_id", "log_weight", "n_grams"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, log_weight double, n_grams long")


def top_k(frame: DataFrame, key: str, k: int, into: str = "kept", bins: int = 4096) -> DataFrame:
    """Marks the k rows with the largest key; ties go to the smaller doc_id.

    The k-th key is found by counting rows in ever narrower ranges, so no
    task or driver ever holds the ranking. frame should be a written table.
    """
    low, high, above = *frame.agg(F.min(key), F.max(key)).first(), 0
    if low is None or k <= 0:
        return frame.withColumn(into, F.lit(False))
    while True:
        width = (high - low) / bins
        if not width or low + width == low:
            break
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(bins - 1))
        inside = frame.where(F.col(key).between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy(F.desc("bin")).collect()
        for r in inside:
            if above + r.n >= k:
                break
            above += r.n
        else:
            return frame.withColumn(into, F.lit(True))
        low, high = r.low, r.high
        if low == high:
            break
    tied = frame.where(F.col(key).between(low, high)).withColumn(
        "n", F.row_number().over(Window.orderBy(F.desc(key), "doc_id")))
    others = frame.where(~F.col(key).between(low, high)).withColumn(into, F.col(key) > high)
    return others.unionByName(tied.withColumn(into, F.col("n") <= k - above).drop("n"))


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0) -> DataFrame:
    """Samples documents that read like the good labelled ones.

    Returns one row per document: doc_id, log_weight, key (log_weight plus
    Gumbel noise that depends on doc_id and seed) and kept. share is the part
    of all documents to keep; unless given, it is the part of labelled
    documents that have quality 1. Null and empty texts weigh 0; rows with
    equal ids and texts share a key; without labels nothing tells documents
    apart and all are kept; an empty table gives an empty result.
    """
    if share is None:
        share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    weighed = weigh(documents, fit_weights(documents, labels))
    noise = -F.log(-F.log((F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)))
    keyed = saved(weighed.select("doc_id", "log_weight", (F.col("log_weight") + noise).alias("key")), "weights")
    return top_k(keyed, "key", round((1.0 if share is None else share) * keyed.count()))
