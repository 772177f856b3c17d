"""Quality rules: plain counts, then divergence from how a language usually looks.

For every language the whole table gives two reference histograms: bytes by
character class, and words by the most common words. A document is kept if
both of its own histograms lie near those of its language by Jensen-Shannon
distance. Documents too short for a histogram to mean anything pass that test.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankdex.llm.storage import saved
from rankdex.llm.text import owners, slices, split_words, sums, word_ids

SYMBOLS = b"#*$%&|<>"
COMMON_WORDS = 50
#: Distances from 0 to 1 above which a document no longer reads like its language.
MAX_CLASS_DISTANCE = 0.33
MAX_WORD_DISTANCE = 0.5
#: Documents need this many bytes or words for the test of the respective histogram.
MIN_BYTES = 100
MIN_WORDS = 40
WINDOW = 8
MIN_DOCUMENT_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Distinct words a task counts before it passes the counts on.
HELD_WORDS = 300_000


def _byte_classes() -> np.ndarray:
    """Class of each byte: lower case, upper case, digit, white space, symbol, other ASCII, beyond ASCII."""
    classes = np.full(256, 5, np.int64)
    classes[128:] = 6
    classes[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
    classes[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
    classes[list(b"0123456789")] = 2
    classes[list(b" \t\n\v\f\r")] = 3
    classes[list(SYMBOLS)] = 4
    return classes


_CLASS = _byte_classes()
CLASSES = 7


def byte_histograms(texts: list[bytes]) -> np.ndarray:
    """256 byte counts for each text."""
    return np.stack([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts])


def class_histograms(byte_counts: np.ndarray) -> np.ndarray:
    return np.stack([byte_counts[:, _CLASS == c].sum(axis=1) for c in range(CLASSES)], axis=1)


def repeated_words(codes: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each text, how many words lie in windows that it holds twice or more.

    window must be a power of two: windows of 1, 2, 4 ... words are numbered
    by their content, each from two of half the size.
    """
    owner, size = owners(counts), 1
    number = codes
    while size < window:
        if len(number) <= size:
            return np.zeros(len(counts), np.int64)
        pair = number[:-size] * (int(number.max()) + 1) + number[size:]
        number, size = np.unique(pair, return_inverse=True)[1], 2 * size
    starts = np.flatnonzero(owner[: len(number)] == owner[size - 1 :])
    keys = owner[starts] * (int(number.max()) + 1) + number[starts]
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    found = starts[times[inverse] > 1]
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[found] += 1
    edge[found + size] -= 1
    return sums(np.cumsum(edge[:-1]) > 0, counts)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts from the matching reference row."""
    p, q = (x / np.maximum(x.sum(axis=1, keepdims=True), 1) for x in (counts, reference))
    m = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return (x * np.log2(np.where(x > 0, x, 1) / np.where(x > 0, m, 1))).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


@dataclass(frozen=True)
class References:
    """Histograms by language: languages[i] has classes[i], words[i] and their counts, the last for all other words."""

    languages: list[str]
    classes: np.ndarray
    words: list[list[bytes]]
    counts: np.ndarray


def fit_references(documents: DataFrame, common: int = COMMON_WORDS) -> References:
    """Counts all documents with a known language."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES, np.int64))

        def counted() -> pa.RecordBatch:
            found = [(lang, None, w, n) for lang, own in words.items() for w, n in own.items()]
            found += [(lang, c, None, int(n)) for lang, own in classes.items() for c, n in enumerate(own)]
            columns = list(zip(*found)) or [()] * 4
            words.clear()
            classes.clear()
            types = [pa.string(), pa.int32(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "class", "word", "n"])

        for part, texts in slices(batches):
            langs = np.array(part.column("lang").to_pylist(), object)
            by_class = class_histograms(byte_histograms(texts))
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                classes[lang] += by_class[rows].sum(axis=0)
                codes, distinct = word_ids(split_words([texts[i] for i in rows])[0])
                own = words[lang]
                for word, n in zip(distinct, np.bincount(codes, minlength=len(distinct)).tolist()):
                    own[word] += n
            if sum(map(len, words.values())) > HELD_WORDS:
                yield counted()
        yield counted()

    counted = saved(documents.where("lang is not null").select("lang", "text").mapInArrow(
        rows, "lang string, class int, word binary, n long").groupBy("lang", "class", "word").agg(F.sum("n").alias("n")), "language-words")
    order = Window.partitionBy("lang", F.col("class").isNull()).orderBy(F.desc("n"), "word")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= common).drop("rank")
    totals = counted.where("class is null").groupBy("lang").agg(F.sum("n").alias("n"))
    found = top.unionByName(totals, allowMissingColumns=True).collect()
    languages = sorted({r.lang for r in found})
    classes, counts = np.zeros((len(languages), CLASSES)), np.zeros((len(languages), common + 1))
    words: list[list[bytes]] = []
    for i, lang in enumerate(languages):
        own = sorted((r for r in found if r.lang == lang and r.word is not None), key=lambda r: (-r.n, bytes(r.word)))
        words.append([bytes(r.word) for r in own])
        counts[i, : len(own)] = [r.n for r in own]
        for r in found:
            if r.lang == lang and r["class"] is not None:
                classes[i, r["class"]] = r.n
            elif r.lang == lang and r.word is None:
                counts[i, -1] = r.n - counts[i, :-1].sum()
    return References(languages, classes, words, counts)


def judge_quality(documents: DataFrame, references: References) -> DataFrame:
    """One row per document: plain counts, both distances and whether it is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance. A
    document of no known language is held against the nearest one. Null and
    empty texts have no words and fail; repeated rows are judged alike; other
    columns are ignored; without any reference only the counts decide.
    """
    shared = documents.sparkSession.sparkContext.broadcast(references)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ref = shared.value
        index = {lang: i for i, lang in enumerate(ref.languages)}
        places = [{w: i for i, w in enumerate(own)} for own in ref.words]
        for part, texts in slices(batches):
            words, n_words = split_words(texts, lower=False)
            codes, distinct = word_ids(words)
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            by_byte = byte_histograms(texts)
            classes = class_histograms(by_byte)
            plain = [
                n_words,
                by_byte[:, :128].sum(axis=1) + by_byte[:, 192:].sum(axis=1) - classes[:, 3],
                classes[:, 4],
                np.array([len(x) - len(set(x)) for x in lines]),
                repeated_words(codes, n_words),
            ]
            failed = (n_words < MIN_DOCUMENT_WORDS) | (100 * plain[4] > MAX_REPEATED_PERCENT * n_words)

            low = [w.lower() for w in distinct]
            owner = owners(n_words)
            far = np.ones((2, len(ref.languages), len(texts)))
            lang = np.array([index.get(x, -1) for x in part.column("lang").to_pylist()])
            for i in range(len(ref.languages)):
                own = np.flatnonzero((lang == i) | (lang < 0))
                if len(own):
                    width = ref.counts.shape[1]
                    place = np.array([places[i].get(w, width - 1) for w in low], np.int64)
                    common = np.bincount(owner * width + place[codes], minlength=len(texts) * width).reshape(-1, width)
                    far[0, i, own] = distance(classes[own], ref.classes[[i]])
                    far[1, i, own] = distance(common[own], ref.counts[[i]])
            if ref.languages:
                best = np.where(lang < 0, far.sum(axis=0).argmin(axis=0), lang)
                by_class, by_word = far[:, best, np.arange(len(texts))]
            else:
                by_class = by_word = np.zeros(len(texts))
            odd = (by_class > MAX_CLASS_DISTANCE) & (by_byte.sum(axis=1) >= MIN_BYTES)
            odd |= (by_word > MAX_WORD_DISTANCE) & (n_words >= MIN_WORDS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, [*plain, failed, ~failed & ~odd, by_class, by_word])],
                ["doc_id", *names, "base_failed", "kept", "class_distance", "word_distance"])

    fields = ", ".join(f"{n} long" for n in ["doc_id", *names])
    return documents.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(
        rows, f"{fields}, base_failed boolean, kept boolean, class_distance double, word_distance double")
