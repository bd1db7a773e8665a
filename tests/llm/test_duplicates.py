"""Exact and near-duplicate groups against comparisons of every pair."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from brute import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from linkpulse.llm import near_duplicates as N
from linkpulse.llm.exact_duplicates import exact_duplicates


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(spark, weak):
    """With a weak hash most blocks collide; the names must still tell texts apart."""
    rng = random.Random(2)
    base = [prose(rng, n) for n in (3, 30, 60, 61, 200)]
    texts = ODD_TEXTS + base * 3 + [t.replace(" ", "\n  ") for t in base] + [t + "x" for t in base] + [base[4][:-1] + "#"]
    hashed = (lambda c: F.pmod(F.xxhash64(c), F.lit(3))) if weak else F.xxhash64
    got = exact_duplicates(documents(spark, texts), block_chars=32, hashed=hashed).collect()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", t or "")].append(i)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {
        (i, g[0], len(g), i == g[0]) for g in groups.values() for i in g}


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted(r.kept for r in got) == [False, False, True]
    assert all(r.keep_id == 1 and r.group_size == 3 for r in got)
    assert exact_duplicates(docs.where(F.lit(False))).count() == 0


def slow_fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    if not words:
        return 0
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance=2):
    """Smallest index reachable over close pairs."""
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if bin(a ^ b).count("1") <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_groups(spark):
    rng = random.Random(4)
    long = prose(rng, 400).split()
    edited = [" ".join(long[:k] + ["changed"] + long[k + 1:]) for k in range(0, 400, 25)]
    texts = ODD_TEXTS + [" ".join(long)] + edited + [prose(rng, 40) for _ in range(10)]
    prints = [slow_fingerprint(t) for t in texts]
    label = components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in N.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}
    assert len(set(label)) < len(set(prints))
    kept = N.without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert N.near_duplicates(documents(spark, texts).where(F.lit(False))).count() == 0


def test_one_row_of_each_near_group_stays_when_ids_repeat(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (4, b), (0, c), (None, c), (5, None), (None, prose(rng, 50)), (None, prose(rng, 50))]
    kept = N.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text) for r in kept if r.doc_id is not None), key=str) == [(0, c), (1, a), (3, b), (5, None)]
    assert {r.text for r in kept if r.doc_id is None} == {rows[-2][1], rows[-1][1]} and len(kept) == 6


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(1)
    bits = []
    for center in rng.integers(0, 2**63, 20).tolist():
        for _ in range(60):
            bits.append(center ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 4)).tolist())))
    bits = np.unique(np.array(bits, np.uint64))
    bits = bits[np.argsort(N.gray_rank(bits))]
    found = {p for a, b in N.linked_pairs(bits, np.zeros(len(bits), int), 2) for p in zip(a.tolist(), b.tolist())}
    near = {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits)) if int(bits[i] ^ bits[j]).bit_count() <= 2}
    assert found == near
    assert all(any(int(bits[i] ^ bits[j]) & m == 0 for m in N.node_masks(2)) for i, j in near)


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    got = N.connected(chain.union(spark.createDataFrame([(900, 800)], "a long, b long"))).collect()
    assert {(r.a, r.b) for r in got} == {(i, 0) for i in range(1, 201)} | {(900, 800)}
