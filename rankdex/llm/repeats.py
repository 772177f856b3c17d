"""Removes long byte strings that occur more than once, found with a suffix order.

Every string of `length` bytes has an anchor: its `GRAM`-byte substring with
the smallest hash. Equal strings have equal anchors in the same place, so
cutting each text into pieces, one for all strings with the same anchor, brings
everything that can match under one key. Anchors that occur once are done.

The pieces of an anchor, lined up at it, form a collection of texts whose
Burrows-Wheeler transform is built column by column from the right: a round
adds one byte of every piece, the bytes so added are the transform's next
column, and a stable sort by them turns the order of the suffixes behind into
the order of the suffixes that start with them. The common prefix of neighbours
follows from those of the round before. A round reads the last column's order
and prefixes once, in sequence, and writes the next. Where neighbours share
`length` bytes, a string repeats.

An anchor with very many pieces, such as a short line that stands in a large
share of the texts, would outgrow a task. Its strings are dealt out by their own
hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankdex.llm.storage import saved, saved_for_now
from rankdex.llm.text import slices

LENGTH = 200
GRAM = 32
#: Texts are hashed in stretches of this many bytes, so that memory stays bounded.
STRETCH = 1 << 19
#: Text worked on at once.
SLICE_BYTES = 1 << 20
#: Pieces whose transform is built at once, and the most that an anchor may bring to it.
TOGETHER = 8192

_BASE = 0x5851F42D4C957F2D
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 20) - 1)
_ABSENT = 0xFF  # never a byte of UTF-8


class Anchors:
    """Cuts texts into pieces by anchor, with hashes from running sums of byte times power."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        size = STRETCH + length + 1
        with np.errstate(over="ignore"):
            self.power = np.cumprod(np.array([1, *[_BASE] * size], np.uint64))
            self.inverse = np.cumprod(np.array([1, *[pow(_BASE, -1, 1 << 64)] * size], np.uint64))

    def cut(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays anchor, piece (hashes of both contents), start, size and lead (bytes before the anchor)."""
        for base in range(0, len(text) - self.length + 1, STRETCH):
            part = np.frombuffer(text[base : base + STRETCH + self.length - 1], np.uint8)
            n = len(part)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * self.power[:n])))
            grams = (total[GRAM:] - total[:-GRAM]) * self.inverse[: n - GRAM + 1]
            grams ^= grams >> np.uint64(32)
            grams *= _MIX
            grams ^= grams >> np.uint64(29)
            least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
            wide, width = 1, self.length - GRAM + 1
            while 2 * wide <= width:
                least = np.minimum(least[:-wide], least[wide:])
                wide *= 2
            if wide < width:
                least = np.minimum(least[: len(least) - (width - wide)], least[width - wide :])
            first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
            end = np.append(first[1:], len(least)) - 1 + self.length
            place = (least[first] & _PLACE).astype(np.int64)
            piece = (total[end] - total[first]) * self.inverse[first]
            yield grams[place], piece, first + base, end - first, place - first

    def strings(self, piece: bytes) -> np.ndarray:
        """Hashes of the strings of `length` bytes that start at each byte of a piece."""
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((np.frombuffer(piece, np.uint8) + np.uint64(1)) * self.power[: len(piece)])))
        found = (total[self.length :] - total[: -self.length]) * self.inverse[: len(piece) - self.length + 1]
        found ^= found >> np.uint64(32)
        return found * _MIX


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    anchors = Anchors(length)
    names = ["id", "text_hash", "anchor", "piece", "start", "size", "lead"]
    for part, texts in slices(batches, SLICE_BYTES):
        found = [(np.full(len(x[0]), i), *x) for i, t in enumerate(texts) for x in anchors.cut(t)]
        if found:
            row, anchor, piece, start, size, lead = (np.concatenate(x) for x in zip(*found))
            own = [part.column(c).to_numpy()[row] for c in ("id", "text_hash")]
            columns = [*own, anchor.view(np.int64), piece.view(np.int64), start, size.astype(np.int32), lead.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def repeated_starts(pieces: list[bytes], leads: np.ndarray, groups: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings of a piece also start in another piece of its group.

    Pieces are ordered by group. Returns a matrix with a row for each piece
    and a column for each byte of the lined-up pieces; leads[i] bytes of piece
    i stand before the column leads.max().
    """
    count, before = len(pieces), int(leads.max())
    sizes = np.fromiter(map(len, pieces), np.int64, count)
    offset = before - leads
    columns = np.full((count, int((offset + sizes).max())), _ABSENT, np.uint8)
    for row, at, size, piece in zip(columns, offset.tolist(), sizes.tolist(), pieces):
        row[at : at + size] = np.frombuffer(piece, np.uint8)
    columns = np.ascontiguousarray(columns.T)

    found = np.zeros(columns.shape, bool)
    order = np.arange(count)
    common = np.zeros(count, np.int64)  # bytes shared with the suffix before
    block = groups.astype(np.int64) << 8
    for column in range(len(columns) - 1, -1, -1):
        transform = columns[column][order]
        key = block | transform
        moved = np.argsort(key, kind="stable")
        same = np.flatnonzero((key[moved[1:]] == key[moved[:-1]]) & (transform[moved[1:]] != _ABSENT)) + 1
        low, high = moved[same - 1] + 1, moved[same]
        shared = common[high]
        apart = np.flatnonzero(low < high)
        if len(apart):
            # The smallest prefix between two suffixes is what they share; odd entries span the gaps in between.
            between = np.stack([low[apart], high[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(np.append(common, 0), between)[::2]
        common = np.zeros(count, np.int64)
        common[same] = shared + 1
        order = order[moved]
        hit = np.flatnonzero(common >= length)
        found[column, order[hit]] = True
        found[column, order[hit - 1]] = True
    return found.T


def _covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows anchor, piece, low, high: the repeated bytes low to high of a piece. Input is sorted by anchor."""
    def built(rows: pa.Table) -> pa.RecordBatch:
        anchor, piece, copies, lead = (rows[c].to_numpy() for c in ("anchor", "piece", "copies", "lead"))
        groups = np.concatenate(([0], np.cumsum(anchor[1:] != anchor[:-1])))
        starts = repeated_starts(rows["bytes"].to_pylist(), lead, groups, length)
        size = np.array([len(x) for x in rows["bytes"].to_pylist()])
        # Copies of a piece stand next to each other and share all of it.
        place = np.arange(starts.shape[1])[None] - (lead.max() - lead)[:, None]
        starts |= (copies > 1)[:, None] & (place >= 0) & (place <= (size - length)[:, None])
        edge = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1]
        shift = (lead.max() - lead)[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor[row], piece[row], low - shift, high - shift - 1 + length)],
            ["anchor", "piece", "low", "high"])

    for rows in _whole_anchors(batches):
        yield built(rows)


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by anchor as tables of about TOGETHER rows that never part an anchor."""
    rest: pa.Table | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = pa.Table.from_batches([batch])
            rest = rows if rest is None else pa.concat_tables([rest, rows])
        while rest is not None and len(rest) >= (1 if batch is None else 2 * TOGETHER):
            anchor = rest["anchor"].to_numpy()
            ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            ends = np.append(ends, len(anchor)) if batch is None else ends
            if not len(ends):
                break
            cut = int(ends[max(0, np.searchsorted(ends, TOGETHER, side="right") - 1)])
            yield rest.slice(0, cut)
            rest = rest.slice(cut)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    with_text = (b.append_column("text", pc.struct_field(b.column("row"), "text")) for b in batches)
    for part, texts in slices(with_text, SLICE_BYTES):
        found = [(w["anchor"], w["piece"], w["copies"], w["lead"], text[w["start"] : w["start"] + w["size"]])
                 for text, wanted in zip(texts, part.column("wanted").to_pylist()) for w in wanted]
        columns = list(zip(*found)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "piece", "copies", "lead", "bytes"])


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash and start of every string in each of the wanted pieces."""
    anchors = Anchors(length)
    for batch in _fetch(batches):
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            found = [anchors.strings(x) for x in part.column("bytes").to_pylist()]
            sizes = [len(x) for x in found]
            row = np.repeat(np.arange(len(found)), sizes)
            own = [pa.array(part.column(c).to_numpy()[row]) for c in ("anchor", "piece", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate([np.arange(n) for n in sizes]))],
                ["anchor", "piece", "copies", "string", "low"])


def _covered_by_string(wanted: DataFrame, length: int) -> DataFrame:
    """What _covered finds, for anchors with any number of pieces.

    Pieces are fetched and hashed in one pass: with two, each task would hold
    two Python workers, and Spark keeps them all for the steps that follow.
    """
    strings = saved(wanted.mapInArrow(
        lambda batches: _strings(batches, length), "anchor long, piece long, copies long, string long, low long"), "strings")
    again = saved(strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string"), "repeated-strings")
    # Starts in a row make one run; they all have the same distance from their rank.
    run = F.col("low") - F.row_number().over(Window.partitionBy("anchor", "piece").orderBy("low"))
    return strings.join(again, "string", "left_semi").withColumn("run", run).groupBy("anchor", "piece", "run").agg(
        F.min("low").alias("low"), (F.max("low") + length).alias("high")).drop("run")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds spans to the documents: the bytes covered by strings of `length` bytes that also start elsewhere.

    spans is an array of (low, high) byte offsets in the text's UTF-8, high
    excluded, which may overlap and come in any order; it is null where nothing
    repeats. Other places in the same text count, matches never cross texts,
    and overlapping ones all count. Null, empty and shorter texts have no
    spans; repeated rows repeat each other; a column spans is replaced; an
    empty table gives an empty result.
    """
    own = [documents[f"`{c}`"] for c in documents.columns if c.lower() != "spans"]
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text_hash"), "text", F.struct(*own).alias("row"))
    found, remove_found = saved_for_now(texts.select("id", "text_hash", "text").mapInArrow(
        lambda batches: _pieces(batches, length),
        "id long, text_hash long, anchor long, piece long, start long, size int, lead int"), "pieces")
    # Written first: Spark can then split a common anchor's rows over several tasks of the join.
    again = saved(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", (F.col("n") > TOGETHER).alias("common")), "anchors")
    places = saved(found.join(again, "anchor"), "repeated-anchors")
    remove_found()

    dealt = texts.select("id", "text_hash", "row").repartition("id", "text_hash")

    def with_wanted(places: DataFrame) -> DataFrame:
        """The texts that hold the first copy of a piece, with these pieces."""
        first = F.min(F.struct("id", "text_hash", "start", "size", "lead")).alias("at")
        wanted = places.groupBy("anchor", "piece").agg(first, F.count("*").alias("copies")).groupBy(
            F.col("at.id").alias("id"), F.col("at.text_hash").alias("text_hash")).agg(
            F.collect_list(F.struct("anchor", "piece", "copies", "at.start", "at.size", "at.lead")).alias("wanted"))
        return dealt.join(wanted.hint("shuffle_hash"), ["id", "text_hash"])

    pieces = with_wanted(places.where("not common")).mapInArrow(_fetch, "anchor long, piece long, copies long, lead int, bytes binary")
    covered = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _covered(batches, length), "anchor long, piece long, low long, high long")
    if not again.where("common").isEmpty():
        covered = covered.union(_covered_by_string(with_wanted(places.where("common")), length))
    # Written first, so that the shuffled pieces are gone when the texts are shuffled again.
    spans = places.join(saved(covered, "repeated-bytes"), ["anchor", "piece"]).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans"))
    return dealt.join(spans.hint("shuffle_hash"), ["id", "text_hash"], "left").select("row.*", "spans")


def kept_runs(size: int, spans: list[dict] | None) -> list[tuple[int, int]]:
    """The runs of bytes of a text of that size that no span covers."""
    runs, at = [], 0
    for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
        if low > at:
            runs.append((at, low))
        at = max(at, high)
    return runs + [(at, size)] if at < size else runs


def cut_spans(documents: DataFrame, as_text: bool = False) -> DataFrame:
    """Removes the spans: n_bytes, n_removed, n_spans and kept (the bytes left) take the place of text and spans.

    n_spans counts maximal removed runs. A null text counts as empty. With
    as_text, kept is a string: characters that lost some of their bytes go.
    """
    made = ("text", "spans", "n_bytes", "n_removed", "n_spans", "kept")
    own = [documents[f"`{c}`"] for c in documents.columns if c.lower() not in made]
    frame = documents.select(F.struct(*own).alias("row"), "text", "spans")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            runs = [kept_runs(len(t), s) for t, s in zip(texts, part.column("spans").to_pylist())]
            kept = [b"".join(t[a:b] for a, b in own) for t, own in zip(texts, runs)]
            left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            n = np.array([len(t) for t in texts])
            gaps = [len(own) - 1 + (own[0][0] > 0) + (own[-1][1] < len(t)) if own else int(len(t) > 0) for t, own in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(n), pa.array(n - np.array([len(k) for k in kept])), pa.array(gaps, pa.int64()), left], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    fields = StructType([frame.schema["row"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add(
        "kept", "string" if as_text else "binary")
    return frame.mapInArrow(rows, fields).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
