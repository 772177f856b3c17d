"""The manifest against a plain walk over the same trees. All documents are made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rankdex.llm.manifest import FIELDS, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string, tree string, rank string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(row, text):
    values = [*(row[f] for f in FIELDS[:-1]), text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top of a tree and, for each leaf, the digests left and right of it from the leaf up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for child in run:
                for leaf in below[child]:
                    ways[leaf].append(([nodes[j] for j in run if j < child], [nodes[j] for j in run if j > child]))
        nodes, below = [digest(*[nodes[j] for j in run]) for run in runs], [sum((below[j] for j in run), []) for run in runs]
    return nodes[0], ways


def expected(rows):
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id is not None, r.doc_id or 0, record(r, r.text))) for s in sources}
    trees = {s: tree([record(r, r.text) for r in members[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    for s, way_up in zip(sources, above):
        for row, way in zip(members[s], trees[s][1]):
            folded = record(row, row.received)
            for left, right in way + way_up:
                folded = digest(*left, folded, *right)
            proof = digest(*[d for left, right in way + way_up for d in left + right])
            yield (row.doc_id, record(row, row.text), trees[s][0], root, proof, folded, folded == root)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 900)
    found = [(i, "big", "aa", n, f"text {i}\n", f"text {i}\n" if i % 3 else f"text {i}", "x", "y", "z") for n, i in enumerate(ids)]
    found += [(20_000 + i, f"s{i}", None, None, "é" * i, "é" * i, None, None, None) for i in range(11)]
    found += [(30_000, None, "aa", 1, None, None, "", "", ""), (30_001, "", "aa", 1, "", None, "", "", ""),
              (30_002, "long", "aa", 1, "word " * 400_000, "word " * 400_000, "", "", "")]
    found += [(None, "odd", "aa", 1, "no id", "no id", "", "", "")] + [(40_000, "odd", "aa", 1, "twice", "twice", "", "", "")] * 2
    return found


def test_proofs_match_a_plain_walk(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in verify_documents(documents.repartition(5), "received").collect()]
    want = list(expected(documents.collect()))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {v for *_, v in want} == {True, False}


def test_small_tables(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    found = verify_documents(one).first()
    assert found.leaf == found.subroot == found.root == found.folded_root and found.proof_sha256 == digest() and found.verified
    assert verify_documents(one.where(F.lit(False))).count() == 0
