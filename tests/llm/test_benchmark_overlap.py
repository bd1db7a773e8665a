"""Quotes with and without substitutions, against aligned word-by-word comparison."""

from __future__ import annotations

import random

from brute import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from linkpulse.llm.benchmark_overlap import ItemIndex, benchmark_quotes, without_benchmark


def test_quotes_are_found_and_clean_texts_left(spark):
    rng = random.Random(9)
    items = [prose(rng, 40) for _ in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (77, items[0]), (78, None), (79, "")], "item_id long, text string")
    texts, expected = list(ODD_TEXTS), set()
    for k, item in enumerate(items):
        words = item.split()
        for i in rng.sample(range(40), (0, 4, 6)[k % 3]):  # up to 15 % of the words are replaced
            words[i] = "other"
        expected.add((len(texts), k))
        texts.append(f"{prose(rng, 300)}. {' '.join(words).upper()}, {prose(rng, 50)}")
        half = item.split()
        half[::2] = ["other"] * 20  # half of the words replaced is no quote
        texts.append(" ".join(half))
        texts.append(prose(rng, 400))
    docs = documents(spark, texts)
    for block in (10_000_000, 2_000):  # one block of items and several
        got = {(r.doc_id, r.item_id) for r in benchmark_quotes(docs, benchmark, block_chars=block).collect()}
        assert got == expected | {(d, 77) for d, k in expected if k == 0}
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_empty_tables(spark):
    docs = documents(spark, ["a b c"])
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_quotes(docs, nothing).count() == 0
    assert without_benchmark(docs, nothing).count() == 1
    assert benchmark_quotes(docs.where(F.lit(False)), nothing).count() == 0


def test_quotes_of_every_length_are_found():
    """Items of 1 to 60 words, quoted with as many changed words as the similarity allows."""
    rng = random.Random(12)
    for length in [*range(1, 26), 30, 40, 60]:
        items = [" ".join(f"w{rng.randrange(5000)}" for _ in range(length)) for _ in range(40)]
        index, texts = ItemIndex(list(enumerate(items))), []
        for item in items:
            words = item.split()
            for i in rng.sample(range(length), int(min(length, 25) * 0.2 + 1e-9)):
                words[i] = "other"
            texts.append(f"before it {' '.join(words)} after it")
        found = {(t, k) for t, k, *_ in index.quotes(texts, 25, 0.8)}
        hit = sum((i, i) in found for i in range(40))
        assert hit == 40 if length < 16 else hit >= 36, length


def test_scripts_without_spaces(spark):
    item = "水の沸点は海面で摂氏何度になりますか"
    benchmark = spark.createDataFrame([(1, item), (2, "น้ำเดือดที่กี่องศา"), (3, "yes")], "item_id long, text string")
    docs = documents(spark, [f"問題：{item}？答え", "น้ำเดือดที่กี่องศา", "Say Yes!", "yesterday 水"])
    assert {(r.doc_id, r.item_id) for r in benchmark_quotes(docs, benchmark).collect()} == {(0, 1), (1, 2), (2, 3)}
