"""Quality scores on held-out texts, and the updates against their formula.  The texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from brute import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from linkpulse.llm import quality as Q


def made_up_texts(n):
    """A fifth of the texts holds junk: signs after words, capitals, or table marks."""
    rng = random.Random(11)
    texts = []
    for i in range(n):
        words = prose(rng, rng.randint(20, 200)).split()
        if i % 5 == 0:
            half = len(words) // 2
            words[half:] = [(f"{w}***", f"{w.upper()}!!", f"| {w}")[i % 3] for w in words[half:]]
        texts.append(" ".join(words))
    return texts, [int(i % 5 > 0) for i in range(n)]


def test_held_out_texts(spark):
    texts, labels = made_up_texts(1500)
    docs = documents(spark, texts + ODD_TEXTS)
    table = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None)], "doc_id long, quality int")
    rows = Q.quality_report(docs, table).collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    seen = Counter((r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id < len(labels))
    assert seen[1, 1] >= 0.98 * (seen[1, 1] + seen[0, 1]) and seen[0, 0] >= 0.9 * (seen[0, 0] + seen[1, 0])
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, Q.quality_report(docs.repartition(3), table).collect()), key=str)


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in Q.quality_report(docs, none).collect()} == {0.5}
    assert Q.quality_report(docs.where(F.lit(False)), none).count() == 0


def test_buckets_of_a_text_do_not_depend_on_its_neighbours():
    texts = [t or "" for t in ODD_TEXTS] + ["one, two", "", "one, two"]
    words, pairs, first = Q.buckets(texts)
    for text, a, b in zip(texts, first, first[1:]):
        alone, paired, _ = Q.buckets([text])
        assert words[a:b].tolist() == alone.tolist() and pairs[a:b].tolist() == paired.tolist()
    assert Q.buckets(["one, two"])[0].tolist() == [Q.buckets([w])[0][0] for w in ("one", ",", "two")]


def test_scores_are_dot_products():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(1 << Q.BUCKET_BITS) + 1)
    texts = ["one two, one", "", "x"]
    for text, got in zip(texts, Q.scores(texts, weights)):
        words, pairs, _ = Q.buckets([text])
        total = sum(weights[i] for i in [*words, *pairs[pairs >= 0]]) / max(len(words), 1) ** .5
        assert got == pytest.approx(1 / (1 + np.exp(-weights[-1] - total)))


def test_updates_lower_the_loss_and_keep_rare_buckets_at_zero():
    leader = Q.Leader.new()
    for _ in range(50):
        leader.learn(np.array([1, 2]), np.array([1.0, 0.001]), 1)
        leader.learn(np.array([3]), np.array([1.0]), 0)
    weights = leader.weights(slice(None))
    assert weights[1] > 1 and weights[3] < -1 and weights[2] == 0 and np.count_nonzero(weights) == 2
