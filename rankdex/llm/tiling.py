"""Finds benchmark passages in documents by greedy string tiling.

A document can hold a passage whole, in pieces or with its parts in another
order. Documents and passages that share a run of `MIN_MATCH` words are
compared: the longest matches of words not yet used are marked one after the
other, and the passage counts as contained if the marked words make up enough
of it. Words are compared without case and ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankdex.llm.storage import saved
from rankdex.llm.text import owners, slices, split_words, word_hashes, word_ids

MIN_MATCH = 5
COVERAGE = 0.8
#: Bits of the filter that tells tasks which seeds the benchmark may hold: 512 KB at any benchmark size.
FILTER_BITS = 22
#: Text worked on at once.
SLICE_BYTES = 1 << 20
_BASE = 0x5851F42D4C957F2D
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))


def _run_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` tokens."""
    out = np.zeros(max(0, len(tokens) - size + 1), np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + tokens[i : i + len(out)]
    return out ^ out >> np.uint64(31)


def tile(passage: np.ndarray, text: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiling of two token arrays: (place in passage, place in text, length) of non-overlapping matches.

    Each round looks up all unmarked runs of the search length by their
    Karp-Rabin hashes, extends the hits word by word and marks them from the
    longest to the shortest. A hit over twice the search length restarts the
    round at that length; then the search length falls to min_match.
    """
    free_a, free_b = np.ones(len(passage), bool), np.ones(len(text), bool)
    tiles: list[tuple[int, int, int]] = []
    size = max(min_match, min(len(passage), len(text), 20))
    while min(len(passage), len(text)) >= min_match:
        whole = [np.convolve(f, np.ones(size, int), "valid") == size if len(f) >= size else np.zeros(0, bool) for f in (free_a, free_b)]
        places: dict[int, list[int]] = {}
        for j, h in zip(np.flatnonzero(whole[1]).tolist(), _run_hashes(text, size)[whole[1]].tolist() if whole[1].any() else []):
            places.setdefault(h, []).append(j)
        found, longest, after = [], 0, {}
        for i, h in zip(np.flatnonzero(whole[0]).tolist(), _run_hashes(passage, size)[whole[0]].tolist() if whole[0].any() else []):
            for j in places.get(h, ()):
                if after.get(j - i, -1) > i:  # inside the match before on the same diagonal
                    continue
                length = 0
                while (i + length < len(passage) and j + length < len(text) and passage[i + length] == text[j + length]
                       and free_a[i + length] and free_b[j + length]):
                    length += 1
                if length >= size:
                    after[j - i] = i + length
                    found.append((length, i, j))
                    longest = max(longest, length)
        if longest > 2 * size:
            size = longest
            continue
        for length, i, j in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if free_a[i : i + length].all() and free_b[j : j + length].all():
                free_a[i : i + length] = free_b[j : j + length] = False
                tiles.append((i, j, length))
        # Matches cut short by a longer one are found again at a smaller length.
        if size == min_match:
            if not found:
                return tiles
        else:
            size = max(min_match, size // 2)
    return tiles


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = split_words([t.translate(_PLAIN) for t in texts], lower=False)
    codes, distinct = word_ids(words)
    return word_hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64), counts


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches, SLICE_BYTES):
        tokens, counts = _tokens(texts)
        runs = np.split(tokens, np.cumsum(counts)[:-1])
        yield pa.RecordBatch.from_arrays(
            [part.column("item_id"), pa.array([r.view(np.int64) for r in runs], pa.list_(pa.int64())),
             pa.array([np.unique(_run_hashes(r, MIN_MATCH)).view(np.int64) for r in runs], pa.list_(pa.int64()))],
            ["item_id", "passage", "seeds"])


def _shared_runs(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each text with known seeds: those, and all words they cover with a 0 between separate stretches."""
    for part, texts in slices(batches, SLICE_BYTES):
        tokens, counts = _tokens(texts)
        owner, seeds = owners(counts), _run_hashes(tokens, MIN_MATCH)
        top = seeds >> np.uint64(64 - FILTER_BITS)
        hit = np.flatnonzero((known[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                             & (owner[: len(seeds)] == owner[MIN_MATCH - 1 :]))
        cuts = np.flatnonzero(np.diff(owner[hit])) + 1
        rows = []
        for own in np.split(hit, cuts) if len(hit) else []:
            at = np.unique(own[:, None] + np.arange(MIN_MATCH))
            words = np.insert(tokens[at], np.flatnonzero(np.diff(at) > 1) + 1, 0)
            rows.append((owner[own[0]], np.unique(seeds[own]).view(np.int64), words.view(np.int64)))
        place = pa.array([r[0] for r in rows], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(place), part.column("row").take(place), *[pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in (1, 2)]],
            ["doc_id", "row", "seeds", "words"])


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("passage").to_pylist(), batch.column("words").to_pylist())
        tiles = [tile(np.array(a, np.int64).view(np.uint64), np.array(b, np.int64).view(np.uint64)) for a, b in pairs]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), batch.column("item_id"), pa.array([len(t) for t in tiles], pa.int64()),
             pa.array([sum(x[2] for x in t) for t in tiles], pa.int64()),
             pa.array([len(p) for p in batch.column("passage")], pa.int64())],
            ["doc_id", "row", "item_id", "n_tiles", "n_matched", "n_words"])


def contained_passages(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark passage it contains.

    Returns doc_id, item_id, n_tiles (separate matches), n_matched (passage
    words in them), n_words (of the passage) and coverage, the share matched,
    which is at least the one asked for. Passages of fewer than MIN_MATCH
    words and null texts contain and match nothing. Repeated documents and
    items give a row each; other columns are ignored; an empty table on either
    side gives an empty result.
    """
    items = saved(benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _passages, "item_id long, passage array<long>, seeds array<long>"), "passages")
    seeds = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "passage", "seeds")
    top = F.explode(F.transform("seeds", lambda s: F.shiftrightunsigned(s, 64 - FILTER_BITS)))
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[items.select(top.alias("top")).distinct().toArrow()["top"].to_numpy()] = 1
    known = documents.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    shared = saved(numbered.mapInArrow(
        lambda batches: _shared_runs(batches, known.value), "doc_id long, row long, seeds array<long>, words array<long>"), "shared-runs")
    pairs = shared.select("row", F.explode("seeds").alias("seed")).join(
        seeds.select("item", F.explode("seeds").alias("seed")), "seed").select("row", "item").distinct()
    compared = pairs.join(seeds.select("item", "item_id", "passage"), "item").join(
        shared.select("row", "doc_id", "words"), "row").select("doc_id", "row", "item_id", "passage", "words")
    return compared.mapInArrow(_tiled, "doc_id long, row long, item_id long, n_tiles long, n_matched long, n_words long").withColumn(
        "coverage", F.col("n_matched") / F.col("n_words")).where(F.col("coverage") >= coverage).drop("row")
