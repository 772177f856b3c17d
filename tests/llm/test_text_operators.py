"""The text operators against brute force, exact round trips and held-out accuracy. All texts are made up here."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankdex.llm import lm, repeats, simhash
from rankdex.llm.graph import connected_components
from rankdex.llm.language import fit_languages, identify_languages
from rankdex.llm.packing import fill_window, pack_documents, packing_plan, placed
from rankdex.llm.resample import resample, top_k
from rankdex.llm.rules import fit_references, judge_quality
from rankdex.llm.shards import SlotMap, read_map, shard_documents
from rankdex.llm.tiling import contained_passages, tile
from rankdex.llm.tokens import WordTokenizer
from rankdex.llm.urls import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n int, rank string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, words: int, syllables: str = "ka lo mi tun ser pa vo rin da") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    passage = sentence(rng, 60)
    rows = [sentence(rng, rng.randint(1, 120)) + rng.choice(["", ".\n", "!! ###", " é ß "]) for _ in range(40)]
    rows += [rows[3], rows[3], rows[4] + " end", None, "", " \n\t", "x", "Ünï" * 150, "ab " * 400]
    rows += [f"{sentence(rng, 20)} {passage} {sentence(rng, 9)}" for _ in range(3)] + [sentence(rng, 4000)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last columns carry names that operators use themselves; the last two rows repeat an id.
    rows = [(i, t, "aa", "s", 1, "r", "k") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (8, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)}


def test_near_duplicates_match_all_pairs(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 3)  # listings are split and compared in parts
    rows = simhash.near_duplicates(documents).collect()
    bits = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= simhash.DISTANCE
    label = np.array([r.doc_id if r.doc_id is not None else 1 << 40 for r in rows])
    for _ in rows:
        label = np.where(near, label[None], 1 << 40).min(axis=1)
    assert [r.component_id for r in rows] == [x if x < 1 << 40 else None for x in label.tolist()]
    assert len(rows) == documents.count()


def test_dense_fingerprints_stay_connected(spark):
    values = [x ^ 0x0F0F << 40 for x in range(3000)]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    roots = {v: v for v in values}

    def root(v):
        while roots[v] != v:
            v = roots[v]
        return v

    for a, b in links:
        assert (a ^ b).bit_count() <= simhash.DISTANCE
        roots[root(a)] = root(b)
    assert len({root(v) for v in values}) == 1


def run_plan(frame) -> str:
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_grouping_near_duplicates_broadcasts_nothing(spark, documents):
    """Spark's driver would have to hold a broadcast table, and these grow with the documents."""
    values = spark.range(200).selectExpr("id * 3 AS fingerprint")
    for frame in (simhash.close_links(values), simhash.near_duplicates(documents)):
        assert "Join" in run_plan(frame) and "Broadcast" not in run_plan(frame)


def test_dropping_near_duplicates_broadcasts_no_ids(spark, documents):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert "Join" in run_plan(kept) and "Broadcast" not in run_plan(kept)


@pytest.mark.parametrize("together", [repeats.TOGETHER, 2])
def test_repeated_strings_match_brute_force(documents, together, monkeypatch):
    length, covered = 60, repeats._covered

    def bounded(batches, length):
        rows = list(batches)
        pieces = collections.Counter(a for b in rows for a in b.column("anchor").to_pylist())
        assert max(pieces.values(), default=0) <= together
        return covered(iter(rows), length)

    monkeypatch.setattr(repeats, "TOGETHER", together)  # 2: most repeated strings are found by their own hashes
    monkeypatch.setattr(repeats, "_covered", bounded)
    rows = repeats.cut_spans(repeats.repeated_spans(documents.withColumn("source", F.col("text")), length)).collect()
    encoded = [(r.source or "").encode() for r in rows]
    seen = collections.Counter(t[i : i + length] for t in encoded for i in range(len(t) - length + 1))
    for text, r in zip(encoded, rows):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        assert bytes(r.kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert sum(r.n_removed for r in rows) > 500


def test_repeated_text_needs_one_python_worker_a_task(spark, documents, monkeypatch):
    """Spark keeps every worker it once started, and each holds on to the memory it needed."""
    plans = {}

    def planned(frame, name):
        plans[name] = run_plan(frame)
        return saved(frame, name)

    saved = repeats.saved
    monkeypatch.setattr(repeats, "TOGETHER", 2)  # most anchors are common ones
    monkeypatch.setattr(repeats, "saved", planned)
    plans["result"] = run_plan(repeats.repeated_spans(documents, 60))
    assert "MapInArrow" in plans["strings"] and "MapInArrow" in plans["repeated-bytes"]
    for name, plan in plans.items():
        assert all(stage.count("MapInArrow") < 2 for stage in plan.split("Exchange")), name


def test_packing_keeps_every_token(documents, texts, tokenizer):
    capacity = 256
    rows = pack_documents(documents, tokenizer, capacity).collect()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    want = collections.Counter()
    for doc_id, text in [*enumerate(texts), (5, texts[5]), (None, "no id here")]:
        want[doc_id, (*plain.encode(text or "", add_special_tokens=False).ids, 2)] += 1
    found = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        found[r.doc_id, r.doc_tokens].append((r.start, ids))
    for (doc_id, n), pieces in found.items():
        times = sum(len(ids) for _, ids in pieces) // n  # repeated rows have each piece as often, maybe cut elsewhere
        assert times == sum(c for (i, ids), c in want.items() if i == doc_id)
        whole = next(ids for i, ids in want if i == doc_id)
        assert all(tuple(ids) == whole[start : start + len(ids)] for start, ids in pieces)
        covered = collections.Counter(at for start, ids in pieces for at in range(start, start + len(ids)))
        assert set(covered.values()) == {times} and len(covered) == n
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


@pytest.mark.parametrize("text", ["It's Don't l'État 'special can't!! x's, ﬁ İstanbul", "a<|endoftext|> b|| ### H\u0331 12ab3", "", "\u2028 \u00a0a\x1fb"])
def test_word_by_word_tokens_equal_whole_text_tokens(text, tokenizer):
    words = WordTokenizer(tokenizer)
    assert words.encode([text.encode()], 2)[0].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("capacity, lengths", [(4096, [2049] * 400), (4096, [1500] * 300 + [3000] * 300), (4096, [4095] * 700), (64, None), (7, None)])
def test_plans_place_every_id_with_little_padding(capacity, lengths):
    rng = np.random.default_rng(capacity)
    counts = np.bincount(lengths or rng.integers(1, capacity + 1, 500), minlength=capacity + 1)
    length = np.repeat(np.arange(capacity + 1), counts)
    rank = np.concatenate([np.arange(n) for n in counts])
    piece, start, size, sequence, offset = placed(length, rank, packing_plan(counts, capacity), capacity).T
    ids = collections.Counter((p, s + i) for p, s, n in zip(piece.tolist(), start.tolist(), size.tolist()) for i in range(n))
    assert set(ids.values()) == {1} and len(ids) == length.sum()
    places = collections.Counter((q, o + i) for q, o, n in zip(sequence.tolist(), offset.tolist(), size.tolist()) for i in range(n))
    filled = np.bincount(sequence, size).astype(int)
    assert set(places.values()) == {1} and all((q, n - 1) in places for q, n in enumerate(filled.tolist()))
    padding = sum(0 if n & (n - 1) == 0 else capacity - n for n in filled.tolist())
    assert filled.max() <= capacity and padding <= max(capacity, 0.01 * length.sum())


def test_fill_window_finds_the_fullest_subset():
    counts = np.zeros(101, np.int64)
    counts[[60, 33, 7]] = [2, 1, 1]
    assert fill_window(counts, 100) == {60: 1, 33: 1, 7: 1}


def test_shards_are_even_and_the_map_is_edited(spark, documents, tmp_path):
    rows = shard_documents(documents, 4, None).collect()
    sizes = collections.Counter()
    places = collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        places[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(rows) == documents.count()
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in rows)
    first = SlotMap.first(4, 100)
    loads = {slot: 10 + slot % 7 for slot in range(100)}
    grown = first.rebalanced(loads, 5)
    shards = collections.Counter()
    for slot, shard in enumerate(grown.shard_of):
        shards[shard] += loads[slot]
        assert shard in (first.shard_of[slot], 4)
    assert grown.version == 2 and max(shards.values()) - min(shards.values()) <= 17


def test_tiling_finds_reordered_passages(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    turned = " ".join(words[20:] + ["between"] + words[:20])
    documents = spark.createDataFrame(
        [(1, f"{sentence(rng, 30)} {turned.upper()}, {sentence(rng, 30)}"), (2, sentence(rng, 90)), (3, " ".join(words[:20])), (4, None), (5, "")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(words)), (8, "too short"), (7, None)], "item_id long, text string")
    rows = contained_passages(documents, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.n_tiles, r.n_matched, r.n_words) for r in rows] == [(1, 9, 2, 40, 40)]
    assert contained_passages(documents.limit(0), benchmark).count() == 0
    assert contained_passages(documents, benchmark.limit(0)).count() == 0
    a = np.arange(1, 30, dtype=np.uint64)
    assert tile(a, np.concatenate((a, a))) == [(0, 0, 29)]


def test_languages_of_held_out_documents(spark):
    rng = random.Random(5)
    sounds = {"aa": "the ing er tion and", "bb": "sch ung ein der und", "cc": "eau oux que les ment"}
    rows = [(i, sentence(rng, 30, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 40)]
    rows += [(900, None, "aa"), (901, "12 !!", "aa"), (902, "Привет, обычный текст", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))
    model = fit_languages(frame.where("doc_id % 4 <> 2"))
    found = {r.doc_id: r for r in identify_languages(frame, model).collect()}
    held = [r for r in found.values() if r.doc_id < 900 and r.doc_id % 4 == 2]
    assert all(r.lang_pred == r.lang and not r.rejected for r in held)
    assert [found[i].lang_pred for i in (900, 901)] == ["und", "und"] and all(found[i].rejected for i in (900, 901, 902))
    assert identify_languages(frame.limit(0), model).count() == 0

    # Long made-up texts in languages without a sample, and short ones in a language with one.
    foreign = [sentence(rng, 400, "ta kau pun gin asuk kaat men ivät"), sentence(rng, 400, "про сто тек ный ва ли ко")]
    known = [sentence(rng, n, sounds["aa"]) for n in (3, 8, 400)]
    judged = identify_languages(spark.createDataFrame(list(enumerate(foreign + known)), "doc_id long, text string"), model)
    assert [r.rejected for r in judged.orderBy("doc_id").collect()] == [True, True, False, False, False]


def test_quality_counts_match_brute_force(documents, texts):
    found = judge_quality(documents, fit_references(documents)).where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_resampling_prefers_text_like_the_target(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 50, "good fine well" if i % 2 else "bad poor ugly")) for i in range(200)]
    frame = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample(frame, labels, share=0.5).where("kept").collect()}
    assert len(kept) == 101 and len([i for i in kept if i < 200 and i % 2]) >= 97
    assert resample(frame.limit(0), labels).count() == 0


def test_top_k_with_ties(spark):
    frame = spark.createDataFrame([(i, float(i % 5)) for i in range(100)] + [(200, -1e9)], "doc_id long, key double")
    for k in (0, 1, 20, 33, 100, 101):
        want = {r for r, _ in sorted(((i, i % 5) for i in range(100)), key=lambda x: (-x[1], x[0]))[:k]} | ({200} if k > 100 else set())
        assert {r.doc_id for r in top_k(frame, "key", k).where("kept").collect()} == want


@pytest.mark.parametrize("common, listed", [(lm.COMMON, lm.LISTED), (lm.COMMON, 3), (30, 3)])
def test_language_model_scores(documents, texts, common, listed, monkeypatch):
    monkeypatch.setattr(lm, "COMMON", common)  # 30: most words are looked up by the join
    monkeypatch.setattr(lm, "LISTED", listed)  # 3: most pairs are looked up in their buckets
    monkeypatch.setattr(lm, "BUCKET_TOKENS", 500)
    model, words, pairs = lm.fit(documents.where("doc_id % 3 <> 1"))

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*WORD.findall((t or "").translate(lower)), ""] for i, t in enumerate(texts)}
    training = [own for i, own in tokens.items() if i % 3 != 1] + [tokens[5]]  # its row is there twice
    counts = collections.Counter(w for own in training for w in own)
    total, types = sum(counts.values()), len(counts)
    together = collections.Counter((a, b) for own in training for a, b in zip(["", *own], own))

    def alone(w: str) -> float:
        return (1 - model.floor) * counts[w] / total + model.floor / (types + 1)

    def given(before: str, w: str) -> float:
        if not counts[before]:
            return alone(w)
        a = model.weights[int(math.log2(counts[before]))]
        return a * together[before, w] / counts[before] + (1 - a) * alone(w)

    rows = lm.score(documents, model, words, pairs).where("doc_id is not null").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own)) and math.isclose(r.base_score, base)
        assert math.isclose(r.score, sum(math.log10(given(a, b)) for a, b in zip(["", *own], own)), rel_tol=1e-6)


def test_language_model_rows_are_small():
    """Joins hold many of these rows in memory: small counts must not take eight bytes each."""
    rng = np.random.default_rng(4)
    keys, counts = np.sort(rng.integers(1, 1 << 40, 50_000).astype("<u8")), rng.poisson(0.3, 50_000).astype("<i8")
    packed = lm._packed(counts)
    assert len(packed) < len(counts)
    assert (lm._unpacked(packed, "<i8") == counts).all() and (lm._unpacked_rising(lm._packed_rising(keys), "<u8") == keys).all()
    assert len(lm._unpacked(lm._packed(counts[:0]), "<i8")) == 0


def test_url_rules_and_model(spark):
    urls = [None, "", "no scheme", "HTTP://A.Net/x", "http://b.example.net/en/1?q", "x://net", "https://cheap-pills.test/en/1", "http://library.test/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("own"))
    rows = filter_urls(pages, ["example.net/en/"], ["net/"]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[2:]] == [
        ("", "", None, "allow"), ("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("net", "", None, "allow"), ("cheap-pills.test", "/en/1", None, "block"), ("library.test", "/en/1", None, "allow")]


def test_empty_tables(documents, tokenizer):
    none = documents.limit(0)
    for rows in (simhash.near_duplicates(none), repeats.cut_spans(repeats.repeated_spans(none)), pack_documents(none, tokenizer),
                 shard_documents(none), judge_quality(none, fit_references(none)), lm.score_documents(none, F.lit(True))):
        assert rows.count() == 0


def test_slot_map_versions(spark, documents, tmp_path):
    folder = f"file://{tmp_path}/map"
    from rankdex.llm.shards import write_map

    write_map(spark, SlotMap.first(3), folder)
    shard_documents(documents, 3, folder)
    assert read_map(spark, folder).version == 2 and read_map(spark, folder, 1) == SlotMap.first(3)
