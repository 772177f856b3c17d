"""Vector codes against plain rounds of assigning and averaging. All vectors are made up here."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rankdex.llm.codes import codebook_digest, encode_vectors, learn_codes, nearest, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, entries int, code string"


def expected(rows, parts=16, entries=64, rounds=2):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts

    def cut(vector, p):
        return tuple(vector[p * width : (p + 1) * width])

    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def find(vector, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut(vector, p), entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for _, v, _ in kept:
                groups[find(v, p)[1]].append(cut(v, p))
            for i, group in groups.items():
                books[p][i] = tuple(sum(c) // len(group) for c in zip(*group))
    found = {i: ([find(v, p) for p in range(parts)], label) for i, v, label in kept}
    totals = Counter()
    for near, label in found.values():
        totals[label] += sum(d for d, _ in near)
    return {i: ("".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near), totals[label]) for i, (near, label) in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = [(i, [float(np.float32(rng.gauss(i % 7 / 8, 0.2))) for _ in range(32)], i % 5 or None, "v", 1, "c") for i in range(400)]
    found += [(500 + i, found[i % 3][1], 2, None, None, None) for i in range(60)]  # many equal vectors, so equally near entries
    found += [(-1, None, 1, "", 0, ""), (-2, [None, *found[0][1][1:]], 1, "", 0, ""), (-3, [float("nan"), *found[0][1][1:]], 1, "", 0, ""),
              (-4, [float("-inf"), *found[0][1][1:]], 1, "", 0, "")]
    return found


def test_codes_match_plain_rounds(spark, rows):
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    want, books = expected(rows)
    digest = codebook_digest(np.array(books))
    assert got == {i: (*values, digest) for i, values in want.items()}


def test_reassigning_finds_what_a_full_search_finds():
    rng = np.random.default_rng(1)
    for _ in range(50):
        parts, entries = rng.integers(-3, 4, (200, 2)), rng.integers(-3, 4, (12, 2))
        own, distance = nearest(parts, entries)
        moved = rng.random(12) < 0.3
        entries = np.where(moved[:, None], rng.integers(-3, 4, (12, 2)), entries)
        reassign(parts, entries, moved, own, distance)
        want = nearest(parts, entries)
        assert (own == want[0]).all() and (distance == want[1]).all()


def test_few_and_odd_vectors(spark, rows):
    few = [rows[0], rows[0], rows[1], (None, rows[2][1], None, None, None, None), (9, rows[0][1][:16], 1, "", 0, ""), (10, [3e38] * 32, 1, "", 0, ""), (11, [], 1, "", 0, "")]
    frame = spark.createDataFrame(few, SCHEMA)
    got = encode_vectors(frame).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in got) == [(False, 0), (False, 0), (False, 1), (False, 10), (True, 0)]
    assert all(r.error >= 0 for r in got)
    assert encode_vectors(frame.where("vec_id < 0")).count() == 0
    assert learn_codes(frame.where("vec_id = 1"), entries=4)[1].shape == (16, 1, 2)
