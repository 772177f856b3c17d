"""Chat conversations as training text, with attachments as placeholders.

A turn is a list of typed parts: text, image, audio or document. A visitor
walks over them and writes one line of text, in which every attachment is a
placeholder that carries its number. What the placeholder stands for is kept
beside the text, with the tokens that the model will see in its place.

    <|turn|>user<|says|>What is this?<|image 1|><|end|>

Only the template writes `<|`. Where a text or role has it, a backslash comes
between, and its own backslashes are doubled, so every text can be read back
exactly. A turn is formatted by itself, and a conversation is its turns in
order, so no task has to hold a whole one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: An image costs a token for each square of this many pixels a side, sound and pages a fixed number.
IMAGE_PATCH = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024

#: All fields that a part can have.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = (
    "conv_id long, turn long, formatted string, learned array<struct<start: int, end: int>>, "
    "attachments array<struct<number: int, kind: string, ref: string, at: int, tokens: long>>"
)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document) \d+\|>")


def escape(text: str) -> str:
    """The text without any `<|`; nor can its first character complete one that the text before began."""
    safe = text.replace("\\", "\\\\").replace("<|", "<\\|")
    return f"\\{safe}" if safe.startswith("|") else safe


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class TurnWriter:
    """Visits the parts of one turn in order; each kind of part has its own method."""

    def __init__(self, role: str):
        self.pieces = [TURN, escape(role), SAYS]
        self.size = sum(map(len, self.pieces))
        self.learns = role == LEARNED_ROLE
        self.learned: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part)

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.size += len(piece)

    def _attach(self, part: dict, tokens: int) -> None:
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "kind": part["kind"], "ref": part.get("ref"), "at": self.size, "tokens": tokens})
        self._write(f"<|{part['kind']} {number}|>")

    def visit_text(self, part: dict) -> None:
        start = self.size
        self._write(escape(part.get("text") or ""))
        if self.learns and self.size > start:
            self.learned.append({"start": start, "end": self.size})

    def visit_image(self, part: dict) -> None:
        across, down = (-(-max(part.get(side) or 0, 1) // IMAGE_PATCH) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, -int(-max(part.get("seconds") or 0, 0) * TOKENS_PER_SECOND // 1))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(part.get("pages") or 0, 1) * TOKENS_PER_PAGE)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"a part is text, image, audio or document, not {part['kind']!r}")

    def finish(self) -> str:
        return "".join([*self.pieces, END])


def text_part(text: Column) -> Column:
    """A list with one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text")))


def format_turns(turns: DataFrame) -> DataFrame:
    """Formats every turn: conv_id, turn, formatted, learned and attachments.

    turns has conv_id, turn, role and parts, a list of PART structs; fields
    that a kind of part doesn't use may be missing. `learned` lists the spans
    of text that the loss covers, in characters of `formatted`: what an
    assistant says. `attachments` lists what the placeholders stand for, where
    they are and how many tokens they grow to.

    A null role, text or list of parts counts as empty; rows that repeat are
    each formatted; texts of any length stay whole; other columns are ignored;
    an empty table gives an empty result.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                found = []
                for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                    writer = TurnWriter(role or "")
                    for part in parts or []:
                        writer.visit(part)
                    found.append((writer.finish(), writer.learned, writer.attachments))
                kinds = [pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
                         pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), batch.column("turn"), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))],
                    ["conv_id", "turn", "formatted", "learned", "attachments"])

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "parts").mapInArrow(rows, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its attachments."""
    role, said = formatted[len(TURN) : -len(END)].split(SAYS)
    return unescape(role), unescape(_PLACEHOLDER.sub("", said))


def summarize_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted turns.

    Returns conv_id, n_turns, turns_sha256 (of each role and text, both
    followed by a line break), loss_chars and loss_sha256 (of the text that
    the loss covers) and formatted_chars. Turns go by turn, then by their
    text. A digest needs its conversation in order, so one task reads all its
    turns, but holds only one batch of them.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for conv_id, text, learned in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned"))):
                if state is None or conv_id != now:
                    if state:
                        done.append(_summary(now, state))
                    now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                for span in learned:
                    part = unescape(text[span["start"] : span["end"]])
                    state[2] += len(part)
                    state[3].update(part.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, _SUMMARY)
        if state:
            yield pa.RecordBatch.from_pylist([_summary(now, state)], _SUMMARY)

    ordered = formatted.select("conv_id", "turn", "formatted", "learned").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _summary(conv_id: int | None, state: list) -> dict:
    values = [conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
    return dict(zip(_SUMMARY.names, values))
