"""Reading document text inside Spark tasks: small slices, words and word ids.

Words are runs of bytes other than space and 0x09-0x0D, so non-ASCII white
space stays inside a word. Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16

#: Makes every space between words the same one and lower-cases A-Z.
_PLAIN = bytes(32 if 9 <= b <= 13 else b for b in LOWER)
#: Bytes of text whose words are hashed at once.
_STRETCH = 1 << 20
_BASE = 0x9E6C63D0876A9A35


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts Arrow batches into runs of at most SLICE_ROWS rows holding about limit bytes of text.

    A text longer than the limit comes in a slice of its own size; nothing is
    cut. Working on slices keeps a task's Python objects small however long
    the batch's texts are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        full = np.diff(np.cumsum(sizes.astype(np.int64)) // limit) > 0
        cuts = np.flatnonzero(full | (np.arange(1, batch.num_rows) % SLICE_ROWS == 0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if end > start:
                part = batch.slice(start, end - start)
                yield part, [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]


def split_words(texts: list[bytes], lower: bool = True) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in one list, and how many each text has."""
    words: list[bytes] = []
    counts = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = (text.translate(LOWER) if lower else text).split()
        counts[i] = len(found)
        words += found
    return words, counts


def word_ids(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word as an index into the list of distinct words."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of distinct words, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.array([1, *[base] * size], np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and how many each text has.

    A word's hash comes from running sums of byte times power, so no word
    becomes a Python object. No word hashes to 0.
    """
    text = b" ".join([*texts, b""]).translate(_PLAIN)
    hashes, places, low = [], [], 0
    while low < len(text):
        high = (text.rfind(b" ", low, low + _STRETCH) + 1) or (text.find(b" ", low + _STRETCH) + 1)
        part = np.frombuffer(text, np.uint8, high - low, low)
        power, inverse = _powers(_STRETCH if high - low <= _STRETCH else high - low)
        total = np.cumsum((part + np.uint64(1)) * power[: len(part)])
        edges = np.flatnonzero(np.diff(part != 32, prepend=False))
        first, end = edges[::2], edges[1::2]
        before = np.where(first > 0, total[first - 1], np.uint64(0))
        value = (total[end - 1] - before) * inverse[first]
        value ^= value >> np.uint64(32)
        value *= np.uint64(_BASE)
        hashes.append(np.maximum(value ^ value >> np.uint64(29), np.uint64(1)))
        places.append(first + low)
        low = high
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(places), starts))


def owners(counts: np.ndarray) -> np.ndarray:
    """For each word, the position of the text it belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values, one run of counts[i] values per text."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
