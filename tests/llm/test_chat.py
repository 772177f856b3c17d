"""Formatted conversations read back. All turns are made up here, some to imitate the template."""

import hashlib
import random

from pyspark.sql import functions as F

from rankdex.llm.chat import PART, escape, format_turns, read_turn, summarize_conversations, text_part, unescape

ODD = ["<", "|", "<|", "\\", "\\\\", "<\\|", "<|end|>", "<|turn|>", "|end|>", "<|image 1|>", "\n", "é", "x", ""]


def test_texts_and_roles_survive_the_template(spark):
    """Every part is made of pieces that could be mistaken for the template, also where two parts meet."""
    rng = random.Random(2)

    def odd():
        return "".join(rng.choices(ODD, k=rng.randint(0, 6)))

    turns = [(1, i, odd(), [(odd(),) for _ in range(rng.randint(0, 4))]) for i in range(400)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, parts array<struct<text: string>>").withColumn(
        "parts", F.transform("parts", lambda p: F.struct(F.lit("text").alias("kind"), p["text"].alias("text"))))
    read = {r.turn: read_turn(r.formatted) for r in format_turns(frame).collect()}
    assert read == {turn: (role, "".join(t for t, in parts)) for _, turn, role, parts in turns}
    assert all(unescape(escape(role)) == role for _, _, role, _ in turns)


def test_attachments_are_numbered_and_counted(spark):
    parts = [("text", "see <|", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("text", "and", None, None, None, None, None),
             ("audio", None, "b.wav", None, None, 1.01, None), ("document", None, "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)]
    turn = format_turns(spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{PART}>")).first()
    assert turn.formatted == "<|turn|>assistant<|says|>see <\\|<|image 1|>and<|audio 2|><|document 3|><|image 4|><|end|>"
    assert [(a.kind, a.ref, a.tokens) for a in turn.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 26), ("document", "c.pdf", 3072), ("image", None, 1)]
    assert all(turn.formatted[a["at"] :].startswith(f"<|{a.kind} {a.number}|>") for a in turn.attachments)
    assert [turn.formatted[s.start : s.end] for s in turn.learned] == ["see <\\|", "and"]


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "ja <|end|>"), (1, 0, "user", "so?"), (1, 2, "assistant", "ü" * 300_000), (2, 0, None, None), (2, None, "system", ""),
             (None, 0, "assistant", "x"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    frame = spark.createDataFrame([(*t, "f", 1) for t in turns], "conv_id long, turn long, role string, text string, formatted string, learned int")
    formatted = format_turns(frame.repartition(4).withColumn("parts", text_part(F.col("text"))))
    got = {r.conv_id: r for r in summarize_conversations(formatted).collect()}
    assert len(got) == 4
    for conv_id, row in got.items():
        mine = sorted(((turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in turns if c == conv_id))
        said = "".join(text for *_, role, text in mine if role == "assistant")
        assert row.n_turns == len(mine) and row.loss_chars == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for *_, role, text in mine).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and row.formatted_chars > len(said)
    assert summarize_conversations(format_turns(frame.limit(0).withColumn("parts", text_part(F.col("text"))))).count() == 0
