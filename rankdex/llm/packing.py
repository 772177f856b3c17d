"""Packing token pieces into fixed-length sequences by minimum bin slack.

Only the number of pieces of each length matters for the plan: at most
`capacity` numbers, whatever the size of the corpus. The plan fills one window
at a time with the multiset of remaining lengths that comes closest to the
capacity and repeats that filling for as long as its lengths last. Where even
the best filling leaves a gap, a longer piece is cut to close it, and its rest
goes back to the others. Pieces find their place in the plan from their rank
among the pieces of their length.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.llm.storage import saved
from rankdex.llm.text import slices
from rankdex.llm.tokens import tokenizer_for

CAPACITY = 4096
END_ID = 2
#: Text tokenized at once.
SLICE_BYTES = 2 << 20


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids in pieces of at most capacity ids.

    Returns doc_id, start, length, ids (little-endian, two or four bytes
    each), doc_tokens, part (the task) and place (the piece's number among
    those of its length in the task). A null text is empty and leaves a piece
    that holds only the end id.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = tokenizer_for(tokenizer), np.zeros(capacity + 1, np.int64)
        for part, texts in slices(batches, SLICE_BYTES):
            encoded = encoder.encode(texts, END_ID)
            tokens = np.fromiter(map(len, encoded), np.int64, len(encoded))
            cuts = -(-tokens // capacity)
            row = np.repeat(np.arange(len(encoded)), cuts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * capacity
            length = np.minimum(tokens[row] - start, capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            place = np.empty(len(row), np.int64)
            place[order] = seen[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=capacity + 1)
            flat = np.concatenate(encoded)
            ends = (np.append(0, np.cumsum(length)) * flat.itemsize).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), ids, pa.array(tokens[row]),
                 part.column("part").take(pa.array(row)), pa.array(place)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "part", "place"])

    return documents.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part")).mapInArrow(
        rows, "doc_id long, start long, length long, ids binary, doc_tokens long, part int, place long")


def fill_window(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The multiset {length: times} of remaining lengths that leaves the least padding.

    The length that holds the most tokens takes part. A bitset of reachable
    totals, one bit for each, is shifted by each further length and its
    multiples; walking back over the bitsets gives the counts. A total that is
    a power of two needs no padding.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[np.argsort(-(lengths * counts[lengths]), kind="stable")].tolist()
    first = lengths[0]
    reach, limit = 1 << first, (1 << (capacity + 1)) - 1
    steps = []
    for length in lengths:
        if reach >> capacity & 1:
            break
        times = min(int(counts[length]) - (length == first), (capacity - first) // length)
        before, left, unit = reach, times, 1
        while left > 0:
            unit = min(unit, left)
            reach |= reach << (length * unit) & limit
            left -= unit
            unit *= 2
        steps.append((length, times, before))
    total = reach.bit_length() - 1
    if total < capacity:
        exact = [1 << i for i in range(capacity.bit_length()) if reach >> (1 << i) & 1]
        total = exact[-1] if exact else total
    chosen = {first: 1}
    for length, times, before in reversed(steps):
        used = next(k for k in range(times + 1) if total >= k * length and before >> (total - k * length) & 1)
        if used:
            chosen[length] = chosen.get(length, 0) + used
            total -= used * length
    return chosen


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows that place every piece, cut where that closes a gap.

    A row (length, start, first, size, sequence, times, offset, at) says where
    the ids from start on, size of them, of pieces of that length go. Sequences
    from `sequence` on take `times` of them each, from offset on, and the piece
    of rank first is the one numbered `at` there. A row holds up to the next
    one with the same length and start.
    """
    counts = counts.copy()
    # What is left of each size: runs (length of the whole piece, start, first rank, number).
    runs = defaultdict(deque, {int(n): deque([(int(n), 0, 0, int(counts[n]))]) for n in np.flatnonzero(counts)})
    plan, sequence = [], 0

    def take(size: int, number: int) -> Iterator[tuple[int, int, int, int]]:
        counts[size] -= number
        while number:
            length, start, first, there = runs[size].popleft()
            used = min(number, there)
            if used < there:
                runs[size].appendleft((length, start, first + used, there - used))
            yield length, start, first, used
            number -= used

    while counts.any():
        chosen = fill_window(counts, capacity)
        total = sum(size * times for size, times in chosen.items())
        needed = np.zeros_like(counts)
        needed[list(chosen)] = list(chosen.values())
        gap, cut = capacity - total, 0
        if gap and total & (total - 1):
            spare = (counts - needed) * np.arange(capacity + 1)
            spare[: gap + 1] = 0
            cut = int(spare.argmax()) if spare.any() else 0
            needed[cut] += cut > 0
        used = needed > 0
        repeats = int((counts[used] // needed[used]).min())
        offset = 0
        for size, times in sorted(chosen.items(), reverse=True):
            at = 0
            for length, start, first, number in take(size, repeats * times):
                plan.append((length, start, first, size, sequence, times, offset, at))
                at += number
            offset += times * size
        if cut:
            at = 0
            for length, start, first, number in take(cut, repeats):
                plan.append((length, start, first, gap, sequence, 1, offset, at))
                runs[cut - gap].append((length, start + gap, first, number))
                counts[cut - gap] += number
                at += number
        sequence += repeats
    return np.array(sorted(plan), np.int64).reshape(-1, 8)


def placed(length: np.ndarray, rank: np.ndarray, plan: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (piece, start, size, sequence, offset) for pieces given by length and rank; a cut piece has several."""
    groups, group = np.unique(plan[:, 0] * (capacity + 1) + plan[:, 1], return_inverse=True)
    keys = group << 40 | plan[:, 2]
    piece, start, found = np.arange(len(length)), np.zeros(len(length), np.int64), []
    while len(piece):
        wanted = np.searchsorted(groups, length[piece] * (capacity + 1) + start) << 40 | rank[piece]
        _, _, first, size, sequence, times, offset, at = plan[np.searchsorted(keys, wanted, side="right") - 1].T
        nth = rank[piece] - first + at
        found.append(np.stack([piece, start, size, sequence + nth // times, offset + nth % times * size], axis=1))
        start = start + size
        more = start < length[piece]
        piece, start = piece[more], start[more]
    return np.concatenate(found) if found else np.empty((0, 5), np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Places the pieces from token_pieces in sequences, cutting some.

    Returns doc_id, start, length, ids (little-endian, four bytes each),
    doc_tokens, sequence_id and offset. Every id gets one place, offsets in a
    sequence are gapless from 0, and sequences are numbered from 0. pieces is
    read more than once, so it must be a written table.
    """
    spark = pieces.sparkSession
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(packing_plan(counts, capacity))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1024):
                batch = whole.slice(begin, 1024)
                length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
                piece, start, size, sequence, offset = placed(length, rank, plan.value, capacity).T
                stored = batch.column("ids").to_pylist()
                wide = [np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4") for ids, n in zip(stored, length.tolist())]
                ids = [wide[p][a : a + n].tobytes() for p, a, n in zip(piece.tolist(), start.tolist(), size.tolist())]
                taken = {c: batch.column(c).take(pa.array(piece)) for c in ("doc_id", "start", "doc_tokens")}
                yield pa.RecordBatch.from_arrays(
                    [taken["doc_id"], pa.array(taken["start"].to_numpy(zero_copy_only=False) + start), pa.array(size),
                     pa.array(ids, pa.binary()), taken["doc_tokens"], pa.array(sequence), pa.array(offset)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    ranked = pieces.join(sizes.drop("n"), ["length", "part"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(
        rows, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenizes whole documents and packs them; see token_pieces and pack.

    An empty table gives an empty result. Repeated rows are packed each on
    their own; a null doc_id is packed like any other; very long texts are
    tokenized in stretches and end up in many sequences; other columns are
    ignored.
    """
    return pack(saved(token_pieces(documents, tokenizer, capacity), "pieces"), capacity)
