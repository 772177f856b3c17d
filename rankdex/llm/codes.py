"""Short codes for vectors: one codebook entry for each part of a vector.

Codebooks are learned by rounds of assigning parts to their nearest entry and
moving entries to the mean of their parts. Every part keeps its entry and the
exact distance to it. When entries have moved, a part whose own entry stayed
is compared with the moved ones only, since all others are as far as before;
a part whose entry moved is compared with all. Both find the same entry, the
one with the lowest index among the nearest.

All arithmetic is on integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.llm.storage import saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Components beyond this count as this, so that no distance or sum leaves 64 bits.
LARGEST = 2**26
#: Vectors compared with a codebook at once.
BATCH = 4096

_STATE = "vec_id long, label string, vector array<int>, entries array<int>, distances array<long>"


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector's components as scaled integers; vectors with missing or non-finite ones go."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").where(
        F.col("embedding").isNotNull() & sound).select("vec_id", "label", whole.alias("vector"))


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every part (rows) to every entry (columns)."""
    return (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the lowest index of equally near ones, and its squared distance."""
    distances = _distances(parts, entries)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, own: np.ndarray, distance: np.ndarray) -> None:
    """Updates own and distance in place after the entries marked in moved have changed."""
    if not moved.any():
        return
    changed = np.flatnonzero(moved)
    stayed = ~moved[own]
    near, close = nearest(parts[stayed], entries[changed])
    near = changed[near]
    better = (close < distance[stayed]) | ((close == distance[stayed]) & (near < own[stayed]))
    rows = np.flatnonzero(stayed)[better]
    own[rows], distance[rows] = near[better], close[better]
    rest = np.flatnonzero(~stayed)
    if len(rest):
        own[rest], distance[rest] = nearest(parts[rest], entries)


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The state with every part's entry and distance; moved is None in the first round, when none are known."""
    parts, _, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                vectors = _matrix(batch.column("vector"), parts * width, np.int64)
                if moved is None:
                    own, distance = np.empty((len(vectors), parts), np.int64), np.empty((len(vectors), parts), np.int64)
                else:
                    own, distance = (_matrix(batch.column(c), parts, np.int64) for c in ("entries", "distances"))
                for p in range(parts):
                    part = vectors[:, p * width : (p + 1) * width]
                    if moved is None:
                        own[:, p], distance[:, p] = nearest(part, books[p])
                    else:
                        reassign(part, books[p], moved[p], own[:, p], distance[:, p])
                ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * parts)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (own.astype(np.int32), distance)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("vec_id", "label", "vector")), *lists],
                    ["vec_id", "label", "vector", "entries", "distances"])

    return saved(state.mapInArrow(rows, _STATE), "vector-codes")


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries at the rounded-down mean of their parts; those without parts stay.

    Tasks return one sum per entry, and Spark adds these up, so the driver
    gets as many rows as there are entries.
    """
    parts, entries, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width, np.int64)
            places = (_matrix(batch.column("entries"), parts, np.int64) + np.arange(parts) * entries).ravel()
            np.add.at(sums, places, vectors)
            counts += np.bincount(places, minlength=len(counts))
        used = np.flatnonzero(counts)
        place, dimension = np.repeat(used, width), np.tile(np.arange(width), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(dimension), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
            ["place", "dimension", "total", "n"])

    summed = state.select("vector", "entries").mapInArrow(rows, "place long, dimension long, total long, n long")
    new = books.reshape(parts * entries, width).copy()
    for place, dimension, total, n in summed.groupBy("place", "dimension").agg(F.sum("total"), F.sum("n")).collect():
        new[place, dimension] = total // n
    return new.reshape(books.shape)


def learn_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    vectors has vec_id, embedding and label. The codebooks start from the
    vectors with the smallest ids, fewer if the table has fewer. The result
    has vec_id, label, vector (integers), entries and distances, one of each
    per part.

    Vectors that are null, hold a null or non-finite component, or differ in
    length from the first vector are left out; repeated rows and ids count as
    often as they stand there, null ids last; labels may be null; other columns
    are ignored. If no vector is left, the result is empty and there are no codebooks.
    The vector length has to be a multiple of parts.
    """
    kept = saved(_whole_numbers(vectors), "vectors")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first or not first[0].vector:
        return kept.sparkSession.createDataFrame([], _STATE), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    if any(len(r.vector) != length for r in first):
        first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    start = np.array([r.vector for r in first], np.int64)
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    state = _assigned(kept, books, None)
    for _ in range(rounds):
        new = _means(state, books)
        state, books = _assigned(state, new, (new != books).any(axis=2)), new
    return state, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, code (two hexadecimal digits a part), error, label_error and codebooks_sha256 of every kept vector.

    error is the squared distance between a vector and its code's entries,
    label_error its sum over the vectors of the same label. See learn_codes
    for odd rows.
    """
    state, books = learn_codes(vectors)
    code = F.array_join(F.transform("entries", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    coded = state.select("vec_id", "label", code.alias("code"), error.alias("error"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
