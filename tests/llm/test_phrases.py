"""Collocations against a count of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from brute import ODD_TEXTS, prose
from pyspark.sql import functions as F

from linkpulse.llm import phrases as P


def expected(rows, least, most):
    count, total = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i:i + k])) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in count.items():
        if len(words) > 1 and a >= least:
            score, k = min((2_000_000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k) for k in range(1, len(words)))
            found[lang, words] = (score, a, count[lang, words[:k]], count[lang, words[k:]])
    absorbed = {(lang, w[i:j]) for (lang, w), (_, b, *_) in found.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
                if j - i < len(w) and 100 * b >= 80 * count[lang, w[i:j]]}
    out = []
    for lang in total:
        best = sorted((-s, -a, " ".join(w).encode(), l, r) for (x, w), (s, a, l, r) in found.items() if x == lang and (x, w) not in absorbed)
        out += [(lang, i + 1, w.decode(), -a, l, r, total[lang], -s) for i, (s, a, w, l, r) in enumerate(best[:most])]
    return out


def texts(rng):
    fixed = ["New York City", "state of the art", "á é", "in the"]
    out = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choice(fixed) if rng.random() < .2 else prose(rng, 1) for _ in range(rng.randint(1, 120)))
            .replace("bo", "bo,")) for _ in range(250)]
    return out + [(lang, t) for t in ODD_TEXTS for lang in ("en", None)] + [("en", "same words again and again\tand again")] * 40


@pytest.mark.parametrize("share", [0.25, 0.0])
def test_matches_brute_force(spark, share):
    """Without a sample nothing is proposed, so every longer phrase comes from a failed border."""
    rows = texts(random.Random(6))
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, n long, phrase string")
    got = [tuple(r) for r in P.collocations(docs, least=10, most=60, share=share).orderBy("lang", "rank").collect()]
    assert got == sorted(expected(rows, 10, 60))
    assert len({r[0] for r in got}) == 3 and any(r[2].count(" ") == 3 for r in got)


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert P.collocations(docs).count() == 0
    assert P.collocations(docs.where(F.lit(False))).count() == 0


def test_a_full_table_of_bits_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(P, "MOST_BITS", 64)
    rows = texts(random.Random(7))
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, P.collocations(docs, least=10, most=60).collect())) == sorted(expected(rows, 10, 60))
