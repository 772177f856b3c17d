"""Scores text with an n-gram language model smoothed by deleted interpolation.

The model mixes maximum-likelihood estimates of a word given the word before
it, of a word alone, and of any word at all:

    P(w | h) = a * c(h, w) / c(h) + (1 - a) * P(w)
    P(w)     = (1 - m) * c(w) / N + m / (V + 1)

The weight a depends on how often the context h was seen, in steps of a factor
of two. All weights are fitted by expectation-maximisation on counts held out
from the training documents; the counts themselves then come from all of them.

A context that was never seen says nothing, so P(w | h) is P(w) there.

Every pair of words is counted. A pair that was never seen has the probability
(1 - a) * P(w), a product of what either word adds alone; a pair that was seen
adds a gain to that, which texts look up. The table of pairs is dealt into
buckets that grow in number with the corpus. All tasks know the counts of the
`COMMON` most common words; a pair with another word goes to that word's bucket
to meet its count. Only pairs of the `LISTED` most common words, which could
flood a bucket, are sent to all tasks instead. Texts look up the counts of their
less common words in the same buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankdex.llm.storage import saved, saved_for_now
from rankdex.llm.text import hashed_words, slices

#: Words whose counts all tasks know; a pair of their places fits 32 bits.
COMMON = (1 << 16) - 1
LISTED = 2048
#: Training tokens for each bucket of the pair table.
BUCKET_TOKENS = 1 << 19
#: The pairs and less common words of all texts are looked up in so many shares, one after the other, so that the disk never holds the shuffled rows of all.
SHARES = 4
#: Distinct words or pairs a task counts before it passes the counts on.
HELD = 1_000_000
#: Text worked on at once.
SLICE_BYTES = 2 << 20
#: Ends each text and stands before its first word; no word hashes to 0.
END = np.uint64(0)

#: Set in the codes of words that are not common, and in the keys of their pairs.
RARE = np.uint64(1 << 63)

_CODEC = pa.Codec("zstd", compression_level=1)
_MIX = np.uint32(0x9E3779B1)
_MIX_CONTEXT, _MIX_PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Model:
    """What every task gets: common words, weights, and the pairs of the most common words.

    hashes are those of the common words, ascending, and places their ranks by
    frequency. counts go by place. listed has log10 P(w | h) by place.
    """

    hashes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    listed: np.ndarray
    tokens: int
    words: int
    floor: float
    bits: int

    def code(self, words: np.ndarray) -> np.ndarray:
        """The place of each word hash that is common; the others with the bit RARE."""
        if not len(self.places):
            return words | RARE
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.places) - 1)
        return np.where(self.hashes[at] == words, self.places[at].astype(np.uint64), words | RARE)

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """P(w) of words with these counts."""
        return (1 - self.floor) * counts / max(self.tokens, 1) + self.floor / (self.words + 1)

    def left(self, counts: np.ndarray) -> np.ndarray:
        """The weight of P(w) after contexts with these counts."""
        return np.where(counts > 0, 1 - self.weights[np.log2(np.maximum(counts, 1)).astype(int)], 1)

    def gain(self, context: np.ndarray, word: np.ndarray, together: np.ndarray) -> np.ndarray:
        """log10 of P(w | h) over what an unseen pair of words with these counts would have."""
        left = self.left(context)
        return np.log10(1 + (1 - left) * together / np.maximum(context, 1) / (left * self.alone(word)))


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text led and ended by END, and the tokens per text with its end."""
    words, counts = hashed_words(texts)
    return np.insert(words, np.concatenate(([0], np.cumsum(counts))), END), counts + 1


class _Counts:
    """Counts of 64-bit keys in both parts of the training documents, merged as they come.

    Columns given with the keys have one value for each distinct key.
    """

    def __init__(self) -> None:
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: np.ndarray, apart: np.ndarray, *columns: np.ndarray) -> None:
        self.found.append(_distinct(keys, ~apart, apart, *columns))

    def merged(self) -> tuple[np.ndarray, ...]:
        """Distinct keys, ascending, their counts in either part, and their columns."""
        if len(self.found) > 1:
            self.found = [_distinct(*map(np.concatenate, zip(*self.found)))]
        return self.found[0] if self.found else tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64, np.uint64))

    def full(self) -> bool:
        return sum(len(x[0]) for x in self.found) > HELD and len(self.merged()[0]) > HELD // 2


def _distinct(keys: np.ndarray, kept: np.ndarray, held: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, ascending, with sums of both counts and a value of each column."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sums = [np.add.reduceat(c[order].astype(np.int64), first) if len(first) else np.empty(0, np.int64) for c in (kept, held)]
    return keys[first], *sums, *(c[order[first]] for c in columns)


def _apart(part: pa.RecordBatch, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(part.column("apart").to_numpy(zero_copy_only=False).astype(bool), sizes)


def _count_words(documents: DataFrame) -> DataFrame:
    """word (its hash), kept and held: its counts in either part of the training documents."""

    def emitted(held: _Counts) -> pa.RecordBatch:
        words, *counts = held.merged()[:3]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (words.view(np.int64), *counts)], ["word", "kept", "held"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Counts()
        for part, texts in slices(batches, SLICE_BYTES):
            words, sizes = _tokens(texts)
            held.add(words[1:], _apart(part, sizes))
            if held.full():
                yield emitted(held)
                held = _Counts()
        yield emitted(held)

    counted = documents.mapInArrow(rows, "word long, kept long, held long")
    return counted.groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("held").alias("held"))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed after their count, bytes of the same place together.

    Spark holds many such rows in memory at once when it sorts or joins them.
    """
    places = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(numbers).to_bytes(4, "little") + _CODEC.compress(places, asbytes=True)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    """Numbers of that type from _packed."""
    size = np.dtype(kind).itemsize
    places = _CODEC.decompress(packed[4:], int.from_bytes(packed[:4], "little") * size)
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of pairs of codes: both places if both words are common, else a hash with the bit RARE."""
    mixed = (context * _MIX_CONTEXT ^ word) * _MIX_PAIR
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX_CONTEXT
    return np.where((context | word) < RARE, context << np.uint64(16) | word, mixed ^ mixed >> np.uint64(29) | RARE)


def _buckets(first: np.ndarray, second: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of the first code of a pair if that word is rare, else of the second, else of the pair."""
    code = np.where(first >= RARE, first, second)
    common = (keys.astype(np.uint32) * _MIX) >> np.uint32(32 - bits)
    return np.where(code >= RARE, _word_buckets(code, bits), common).astype(np.int64)


def _word_buckets(words: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of each word hash, with or without the bit RARE."""
    return words << np.uint64(1) >> np.uint64(64 - bits)


def _dealt(words: DataFrame, bits: int) -> DataFrame:
    """The table of words with the bucket of each."""
    return words.withColumn("bucket", F.shiftrightunsigned(F.shiftleft("word", 1), 64 - bits).cast("int"))


def _by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns' values in each bucket, in the order they had."""
    order = np.argsort(buckets, kind="stable")
    buckets, columns = buckets[order], [c[order] for c in columns]
    bounds = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
    yield from ((int(buckets[a]), [c[a:b] for c in columns]) for a, b in zip(bounds, bounds[1:]) if b > a)


def _packed_rising(numbers: np.ndarray) -> bytes:
    """Numbers that never fall, packed as their steps, which are smaller."""
    return _packed(np.diff(numbers, prepend=numbers.dtype.type(0)))


def _unpacked_rising(packed: bytes, kind: str) -> np.ndarray:
    return np.cumsum(_unpacked(packed, kind), dtype=kind)


_PAIRS = {"keys": "<u8", "kept": "<i8", "held": "<i8", "context": "<u8", "word": "<u8"}


def _pair_row(bucket: int, apart: bool, keys: np.ndarray, *columns: np.ndarray) -> tuple:
    """A row of packed pairs with ascending keys; the codes of two common words are in the key only."""
    common = int(np.searchsorted(keys, RARE))
    kept, held, context, word = columns
    return bucket, apart, _packed_rising(keys), *map(_packed, (kept, held, context[common:], word[common:]))


def _pair_table(rows: list[tuple]) -> pa.Table:
    types = {"bucket": pa.int32(), "lacks_context": pa.bool_()} | dict.fromkeys(_PAIRS, pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types.values())], list(types))


def _pairs(rows: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Keys, counts in either part, and both codes of the pairs in each row."""
    for packed in zip(*(rows.column(c).to_pylist() for c in _PAIRS)):
        kept, held, context, word = (_unpacked(x, t) for x, t in list(zip(packed, _PAIRS.values()))[1:])
        keys = _unpacked_rising(packed[0], _PAIRS["keys"])
        common = keys[: len(keys) - len(context)]
        yield [keys, kept, held, np.append(common >> np.uint64(16), context), np.append(common & np.uint64(0xFFFF), word)]


def _all_pairs(rows: pa.Table) -> list[np.ndarray]:
    """What _pairs finds in all rows together."""
    found = list(zip(*_pairs(rows)))
    return [np.concatenate(x) for x in found] if found else [np.empty(0, t) for t in _PAIRS.values()]


def _with_counts(codes: np.ndarray, which: np.ndarray, words: pa.Table) -> np.ndarray:
    """Codes in which the counts of the chosen words, all of them rare, take the place of their hashes."""
    hashes = words["word"].to_numpy().view(np.uint64) | RARE
    order = np.argsort(hashes)
    at = order[np.searchsorted(hashes, codes[which], sorter=order)]
    kept, held = (words[c].to_numpy()[at].astype(np.uint64) for c in ("kept", "held"))
    codes = codes.copy()
    codes[which] = RARE | kept << np.uint64(32) | held
    return codes


def _counts_of(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts [part, word] of codes from _with_counts; counts has those of common words by place."""
    rare = codes >= RARE
    own = np.stack([(codes ^ RARE) >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)]).astype(np.int64)
    own[:, ~rare] = counts[:, codes[~rare].astype(np.int64)]
    return own


def _count_pairs(documents: DataFrame, model: Model, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of packed pairs with their counts and those of their words: first all but pairs of two rare words, then these."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    bits = model.bits
    schema = "bucket int, lacks_context boolean, " + ", ".join(f"{c} binary" for c in _PAIRS)

    def emitted(held: _Counts) -> Iterator[pa.RecordBatch]:
        keys, kept, apart, context, word = held.merged()
        rows = [_pair_row(b, False, *x) for b, x in _by_bucket(_buckets(word, context, keys, bits), keys, kept, apart, context, word)]
        yield from _pair_table(rows).to_batches()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Counts()
        for part, texts in slices(batches, SLICE_BYTES):
            hashes, sizes = _tokens(texts)
            codes = shared.value.code(hashes)
            held.add(_pair_keys(codes[:-1], codes[1:]), _apart(part, sizes), codes[:-1], codes[1:])
            if held.full():
                yield from emitted(held)
                held = _Counts()
        yield from emitted(held)

    def merge(counted: pa.Table, own: pa.Table) -> pa.Table:
        if not len(counted):
            return _pair_table([])
        keys, kept, held, context, word = _distinct(*_all_pairs(counted))
        both = (context >= RARE) & (word >= RARE)
        filled = _with_counts(context, (context >= RARE) & ~both, own), _with_counts(word, word >= RARE, own)
        columns = [keys, kept, held, *filled]
        lacking = _by_bucket(_buckets(context, word, keys, bits)[both], *(c[both] for c in columns))
        return _pair_table([_pair_row(counted["bucket"][0].as_py(), False, *(c[~both] for c in columns)),
                            *(_pair_row(b, True, *x) for b, x in lacking)])

    def add_contexts(counted: pa.Table, own: pa.Table) -> pa.Table:
        if not len(counted):
            return _pair_table([])
        keys, kept, held, context, word = _distinct(*_all_pairs(counted))
        context = _with_counts(context, context >= RARE, own)
        return _pair_table([_pair_row(counted["bucket"][0].as_py(), False, keys, kept, held, context, word)])

    dealt = _dealt(words, bits).groupBy("bucket")
    found, remove = saved_for_now(
        documents.mapInArrow(rows, schema).groupBy("bucket").cogroup(dealt).applyInArrow(merge, schema), "pair-counts", "lacks_context")
    rare = saved(found.where("lacks_context").groupBy("bucket").cogroup(dealt).applyInArrow(add_contexts, schema), "rare-pair-counts")
    remove("true")
    return found.where("not lacks_context"), rare


def mixture_weights(first: np.ndarray, second: np.ndarray, held: np.ndarray, bucket: np.ndarray, size: int, rounds: int = 50) -> np.ndarray:
    """Weight of the first estimate in each bucket that makes held-out events likeliest, by expectation-maximisation.

    An event has two probabilities, the number of times it was held out, and a
    bucket below size. Buckets without events take the weight of the one before.
    """
    weights = np.full(size, 0.5)
    total = np.bincount(bucket, held, size)
    for _ in range(rounds):
        one = weights[bucket] * first
        both = one + (1 - weights[bucket]) * second
        weights = np.where(total > 0, np.bincount(bucket, held * one / np.where(both > 0, both, 1), size) / np.maximum(total, 1), weights)
    seen = np.maximum.accumulate(np.where(total > 0, np.arange(size), 0))
    return np.clip(weights[seen], 1e-6, 1 - 1e-6)


def _held_out_ratios(pairs: DataFrame, kept_model: Model) -> pa.Table:
    """context (log2 of its count), ratio and n: how often held-out pairs had this ratio of P(w | h) to P(w), in steps of a 16th of log2.

    Contexts that only held-out documents have tell nothing about the weights.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(kept_model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for _, kept, held, context, word in _pairs(batch):
                seen, alone = _counts_of(context, own.counts)[0], own.alone(_counts_of(word, own.counts)[0])
                told = (seen > 0) & (held > 0)
                kept, held, seen, alone = kept[told], held[told], seen[told], alone[told]
                ratio = np.where(kept > 0, np.round(16 * np.log2(np.maximum(kept, 1) / seen / alone)), -10_000)
                found, at = np.unique(np.log2(seen).astype(int) * 100_000 + ratio.astype(int) + 20_000, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found // 100_000), pa.array(found % 100_000 - 20_000), pa.array(np.bincount(at, held, len(found)).astype(np.int64))],
                    ["context", "ratio", "n"])

    return pairs.mapInArrow(rows, "context long, ratio long, n long").groupBy("context", "ratio").agg(F.sum("n").alias("n")).toArrow()


def _listed_pairs(pairs: DataFrame, size: int) -> np.ndarray:
    """Counts [context, word] of the pairs of the `size` most common words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, kept, held, context, word in _pairs(batch):
                both = (context < size) & (word < size)
                pair = context[both].astype(np.int64) * size + word[both].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array((kept + held)[both])], ["pair", "n"])

    found = pairs.mapInArrow(rows, "pair long, n long").toArrow()
    counts = np.zeros(size * size)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(size, size)


def fit(training: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """The model, the table of all word counts (word, n) and that of all pairs, from columns doc_id and text."""
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    training = training.select("text", apart.alias("apart"))
    words = saved(_count_words(training), "word-counts")
    total = F.col("kept") + F.col("held")
    kept_tokens, tokens, kept_words, n_words = [x or 0 for x in words.agg(
        F.sum("kept"), F.sum(total), F.sum((F.col("kept") > 0).cast("long")), F.count("*")).first()]
    common = words.orderBy(F.desc(total), "word").limit(COMMON).toArrow()
    hashes, kept, held = (common[c].to_numpy() for c in ("word", "kept", "held"))
    hashes = hashes.view(np.uint64)

    seen = words.where("held > 0").groupBy(F.least("kept", F.lit(1000)).alias("kept")).agg(F.sum("held").alias("held")).toArrow()
    floor = 1 - float(mixture_weights(
        seen["kept"].to_numpy() / max(kept_tokens, 1), np.full(len(seen), 1 / (kept_words + 1)),
        seen["held"].to_numpy(), np.zeros(len(seen), int), 1)[0])

    order = np.argsort(hashes)
    model = Model(hashes[order], order, np.stack([kept, held]), np.full(64, 0.5), np.empty((0, 0)),
                  tokens, n_words, floor, max(1, (tokens // BUCKET_TOKENS).bit_length()))
    found, rare = _count_pairs(training, model, words)
    pairs = found.union(rare)
    ratios = _held_out_ratios(pairs, replace(model, tokens=kept_tokens, words=kept_words))
    weights = mixture_weights(
        np.exp2(ratios["ratio"].to_numpy() / 16), np.ones(len(ratios)), ratios["n"].to_numpy(), ratios["context"].to_numpy(), 64)

    model = replace(model, weights=weights)
    size = min(LISTED, len(hashes))
    counts = (kept + held)[:size]
    listed = np.log10(model.left(counts)[:, None] * model.alone(counts)) + model.gain(
        counts[:, None], counts[None], _listed_pairs(found, size))
    return replace(model, listed=listed), words.select("word", total.alias("n")), pairs


def score(documents: DataFrame, model: Model, words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scores every text, its end included.

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score
    (log10 probability under single words with half a count added to each) and
    score (log10 probability under the model).
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    base_total = model.tokens + 0.5 * (model.words + 1)
    summary = "struct<doc_id: long, n_tokens: long, n_known: long, base: double, score: double>"
    names = ["row", "summary", "bucket", "single", "keys", "texts"]

    def batch(n: int, **columns: pa.Array) -> pa.RecordBatch:
        types = dict(zip(names, [pa.int64(), None, pa.int32(), pa.bool_(), pa.binary(), pa.binary()]))
        types["summary"] = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])
        return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, types[c]) for c in names], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        counts = own.counts.sum(axis=0)
        # A last entry for rare words, which their buckets add.
        base, alone, left = (np.append(np.log10(x), 0) for x in ((counts + 0.5) / base_total, own.alone(counts), own.left(counts)))
        for part, texts in slices(batches, SLICE_BYTES):
            hashes, sizes = _tokens(texts)
            codes = own.code(hashes)
            place = np.minimum(codes, len(counts)).astype(np.int64)
            owner, n = np.repeat(np.arange(len(texts)), sizes), len(texts)
            context, word = place[:-1], place[1:]
            both = np.maximum(context, word) < len(own.listed)
            value = left[context] + alone[word]
            value[both] = own.listed[context[both], word[both]]
            rare = word == len(counts)
            row = part.column("row").to_numpy()
            yield batch(n, row=pa.array(row), summary=pa.StructArray.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(np.bincount(owner, ~rare, n).astype(np.int64)),
                 pa.array(np.bincount(owner, base[word], n)), pa.array(np.bincount(owner, value, n))],
                ["doc_id", "n_tokens", "n_known", "base", "score"]))

            # Rows of a task are numbered in sequence, so a slice's first number and 16 bits name a text.
            owner = owner.astype("<u2")
            context, word = codes[:-1][~both], codes[1:][~both]
            keys = _pair_keys(context, word)
            order = np.argsort(keys)
            pair_rows = _by_bucket(_buckets(context, word, keys, own.bits)[order], keys[order], owner[~both][order])
            keys = hashes[1:][rare]
            order = np.argsort(keys)
            word_rows = _by_bucket(_word_buckets(keys, own.bits)[order], keys[order], owner[rare][order])
            for single, found in ((False, list(pair_rows)), (True, list(word_rows))):
                yield batch(len(found), row=pa.array([int(row[0])] * len(found), pa.int64()), bucket=pa.array([b for b, _ in found], pa.int32()),
                            single=pa.array([single] * len(found), pa.bool_()), keys=pa.array([_packed_rising(k) for _, (k, _) in found], pa.binary()),
                            texts=pa.array([_packed(t) for _, (_, t) in found], pa.binary()))

    def look_up(events: pa.Table, counted: pa.Table) -> pa.Table:
        """What the pairs and the rare words of a bucket add to each text of a slice; pairs have no known and base."""
        own = shared.value
        pair, kept, held, context, word = _distinct(*_all_pairs(counted.select([*_PAIRS]).drop_null()))
        gain = own.gain(*(_counts_of(x, own.counts).sum(axis=0) for x in (context, word)), kept + held)
        listed = counted.select(["hash", "n"]).drop_null()
        hashes, n = listed["hash"].to_numpy().view(np.uint64), listed["n"].to_numpy()
        order = np.argsort(hashes)
        n = np.append(n[order], 0)
        # Last entries are for what was never seen. Each rare word is a context as well, of the word or end after it.
        pairs_add = np.append(pair, END), [np.append(gain, 0)]
        words_add = np.append(hashes[order], END), [np.log10(own.alone(n) * own.left(n)), n > 0, np.log10((n + 0.5) / base_total)]
        found = []
        for first, single, keys, texts in zip(*(events[c].to_pylist() for c in ("row", "single", "keys", "texts"))):
            keys, texts = _unpacked_rising(keys, "<u8"), _unpacked(texts, "<u2")
            table, columns = words_add if single else pairs_add
            at = np.searchsorted(table[:-1], keys)
            at[table[at] != keys] = len(table) - 1
            if not single:
                at, texts = at[at < len(table) - 1], texts[at < len(table) - 1]
            if len(texts):
                text = np.unique(texts)
                sums = [np.bincount(texts, c[at])[text].tobytes() for c in columns]
                found.append((first, text.tobytes(), *sums, *[None] * (3 - len(sums))))
        columns = list(zip(*found)) or [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.binary()] * 4)], ["first", "texts", "score", "known", "base"])

    def add_up(slice_parts: pa.Table) -> pa.Table:
        """The parts of a slice's texts from all buckets, one row for each text."""

        def total(column: str) -> np.ndarray:
            own = slice_parts.select(["texts", column]).drop_null()
            texts, values = (np.frombuffer(b"".join(own[c].to_pylist()), t) for c, t in (("texts", "<u2"), (column, "<f8")))
            return np.bincount(texts, values, 1 << 16)

        text = np.unique(np.frombuffer(b"".join(slice_parts["texts"].to_pylist()), "<u2"))
        return pa.table({"row": slice_parts["first"][0].as_py() + text.astype(np.int64), "known": total("known")[text].astype(np.int64)}
                        | {c: total(c)[text] for c in ("base", "score")})

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    share = F.col("bucket") % SHARES
    read = numbered.mapInArrow(rows, f"row long, summary {summary}, bucket int, single boolean, keys binary, texts binary")
    written, remove = saved_for_now(read.withColumn("share", share), "text-parts", "share")
    counted = pairs.unionByName(_dealt(words, model.bits).withColumnsRenamed({"word": "hash"}), allowMissingColumns=True)
    looked_up = []
    for i in range(SHARES):
        events = written.where(F.col("share") == i).select("bucket", "row", "single", "keys", "texts").groupBy("bucket")
        looked_up.append(saved(events.cogroup(counted.where(share == i).groupBy("bucket")).applyInArrow(
            look_up, "first long, texts binary, score binary, known binary, base binary"), "text-values"))
        remove(str(i))
    added = reduce(DataFrame.union, looked_up).groupBy("first").applyInArrow(add_up, "row long, known long, base double, score double")

    whole = written.where("share is null").select("row", "summary", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.lit(0.0).alias("score"))
    scored = whole.union(added.select("row", F.lit(None), "known", "base", "score")).groupBy("row").agg(
        F.max("summary").alias("s"), F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("score").alias("score"))
    return scored.select(
        "s.doc_id", "s.n_tokens", (F.col("s.n_known") + F.col("known")).alias("n_known"),
        (F.col("s.base") + F.col("base")).alias("base_score"), (F.col("s.score") + F.col("score")).alias("score"))


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Fits the model on the documents for which training holds and scores all of them.

    Adds train_tokens, the number of training tokens, to the columns of score.
    A null text is empty and has one token, its end. Repeated rows are scored
    each; other columns are ignored; without training documents every token is
    unknown; an empty table gives an empty result.
    """
    model, words, pairs = fit(documents.where(training))
    return score(documents, model, words, pairs).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
