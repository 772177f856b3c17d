"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed character n-grams. Each
language's sample is clustered, so that plain prose, lists and shouted text
of one language each get a centroid of their own. A text takes the language of
the centroid with the highest cosine and is rejected when even that is far.
How far depends on the length: a long text of an unknown language shares more
with every centroid than a short one of a known language. The limits come from
labelled documents, whole and cut short, that a trial model had not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankdex.llm.text import slices

FEATURES = 1 << 13
#: Labelled documents per language that a model is fitted on.
SAMPLE = 300
CENTROIDS = 4
#: Texts at least this far (1 - cosine) from every centroid are rejected.
MAX_DISTANCE = 0.92
#: Share of the lowest cosine of unseen documents of a language and length that a text has to reach.
MARGIN = 0.75
#: Characters that documents are cut to for the limits of short texts.
CUTS = (16, 64, 256, 1024)
UNKNOWN = "und"
#: Text worked on at once.
SLICE_BYTES = 1 << 20

#: For each code point its own value if it is a letter, else 0.
_LETTER = np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def gram_counts(text: bytes) -> np.ndarray | None:
    """Counts of hashed runs of 1 to 3 lower-case letters, word edges included; None without a letter."""
    points = _LETTER[np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)]
    keep = points > 0
    keep[1:] |= keep[:-1]  # one gap stands for all that separates two words
    c = np.concatenate(([0], points[keep], [0])).astype(np.uint32)
    if not c.any():
        return None
    two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + c[2:]
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    codes = [x * np.uint32(0xC2B2AE3D) >> shift for x in (c[c > 0], two ^ np.uint32(0x55555555), three)]
    return np.bincount(np.concatenate(codes), minlength=FEATURES)


@dataclass(frozen=True)
class Centroids:
    """languages[i] is the language of column i of `vectors`; its texts with 2^j n-grams or more have cosines over limits[i, j]."""

    languages: np.ndarray
    vectors: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows of n-gram counts: the language and cosine of the nearest centroid, and the limit for that cosine."""
        cosine = _normalised(np.log1p(counts, dtype=np.float32) * self.idf) @ self.vectors
        best = cosine.argmax(axis=1)
        return self.languages[best], cosine[np.arange(len(best)), best], self.limits[best, _steps(counts)]


def _steps(counts: np.ndarray) -> np.ndarray:
    """log2 of the number of n-grams in each row, rounded down."""
    return np.log2(counts.sum(axis=1)).astype(int)


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clustered(rows: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids of unit rows by cosine, seeded with rows far from each other."""
    seeds = [0]
    while len(seeds) < min(k, len(rows)):
        seeds.append(int((rows @ rows[seeds].T).max(axis=1).argmin()))
    centres = rows[seeds]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _normalised(np.stack([rows[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each text, and of its beginnings if it is held out."""
    for part, texts in slices(batches, SLICE_BYTES):
        found = []
        for lang, held, text in zip(part.column("lang").to_pylist(), part.column("held").to_pylist(), texts):
            beginnings = [text.decode("utf-8", "replace")[:n].encode() for n in CUTS] if held else []
            found += [(lang, held, i == 0, np.flatnonzero(r), r) for i, t in enumerate([text, *beginnings]) if (r := gram_counts(t)) is not None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), *(pa.array([x[i] for x in found], pa.bool_()) for i in (1, 2)),
             pa.array([x[3] for x in found], pa.list_(pa.int64())), pa.array([x[4][x[3]] for x in found], pa.list_(pa.int64()))],
            ["lang", "held", "whole", "grams", "counts"])


def _limits(vectors: np.ndarray, steps: np.ndarray, held: np.ndarray, whole: np.ndarray, centroids: int) -> np.ndarray:
    """Lowest cosine, by step of length, that a text of the language with these vectors should have."""
    lowest = np.full(64, np.inf)
    if held.any() and (whole & ~held).any():
        cosine = (vectors[held] @ _clustered(vectors[whole & ~held], centroids).T).max(axis=1)
        np.minimum.at(lowest, steps[held], cosine)
    # Lengths without a document take the limit of the next shorter one.
    known = np.maximum.accumulate(np.where(np.isfinite(lowest), np.arange(64), -1))
    return np.where(known >= 0, MARGIN * lowest[known], 0)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> Centroids:
    """Fits centroids on a sample of at most `sample` documents per language.

    labelled has doc_id, text and lang; rows without a text or language are
    left out. The sample is drawn by a hash of doc_id, which is no feature. A
    fifth of it is held out from the trial model that the limits come from.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = labelled.where("lang is not null and text is not null").select("doc_id", "lang").withColumn(
        "n", F.row_number().over(order)).where(F.col("n") <= sample).select("doc_id", "lang")
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(drawn), ["doc_id", "lang"], "left_semi")
    held = (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held")
    rows = sorted(texts.select("lang", held, "text").mapInArrow(
        _counted, "lang string, held boolean, whole boolean, grams array<long>, counts array<long>").collect())
    counts = np.zeros((len(rows), FEATURES), np.float32)
    for row, (*_, grams, n) in zip(counts, rows):
        row[grams] = n
    langs, held, whole = (np.array([r[i] for r in rows], t) for i, t in enumerate((object, bool, bool)))
    idf = (np.log((1 + whole.sum()) / (1 + (counts[whole] > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, steps = _normalised(np.log1p(counts) * idf), _steps(counts)
    centres = []
    for lang in sorted(set(langs[whole])):
        own = langs == lang
        limits = _limits(vectors[own], steps[own], held[own], whole[own], centroids)
        centres += [(lang, c, limits) for c in _clustered(vectors[own & whole], centroids)]
    if not centres:
        return Centroids(np.array([UNKNOWN], object), np.zeros((FEATURES, 1), np.float32), idf, np.zeros((1, 64)))
    names, columns, limits = zip(*centres)
    return Centroids(np.array(names, object), np.stack(columns, axis=1), idf, np.stack(limits))


def identify_languages(documents: DataFrame, model: Centroids, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Adds lang_pred, score and rejected to the documents' own columns.

    lang_pred is the nearest centroid's language and score its cosine, from 0
    to 1. Texts that are null or have no letter get `und` and score 0. They
    and texts at least max_distance from every centroid, or further than known
    texts of their length and language, are rejected. Columns
    of the input with one of the three names are replaced. Repeated rows are
    judged alike, an empty table gives an empty result, and a model that had
    nothing to learn from answers `und`.
    """
    own = [c for c in documents.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    place = [c.lower() for c in own].index("text")  # the texts are sent to Python once, with their row
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (b.append_column("text", pc.struct_field(b.column("row"), place)) for b in batches)
        for part, texts in slices(with_text, SLICE_BYTES):
            lang, score, limit = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
            for start in range(0, len(texts), 128):
                found = [(start + i, r) for i, t in enumerate(texts[start : start + 128]) if (r := gram_counts(t)) is not None]
                if found:
                    at = [i for i, _ in found]
                    lang[at], score[at], limit[at] = shared.value.nearest(np.stack([r for _, r in found]))
            score = np.clip(score, 0, 1)
            far = (score <= np.maximum(limit, 1 - max_distance)) | (lang == UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(lang, pa.string()), pa.array(score), pa.array(far)],
                ["row", "lang_pred", "score", "rejected"])

    frame = documents.select(F.struct(*[documents[f"`{c}`"] for c in own]).alias("row"))
    fields = StructType([frame.schema["row"]]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return frame.mapInArrow(rows, fields).select("row.*", "lang_pred", "score", "rejected")
