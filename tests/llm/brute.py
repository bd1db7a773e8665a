"""Small made-up documents with odd rows, shared by the tests of text operators."""

from __future__ import annotations

import random

#: Texts that break naive code: none, empty, white space only, no spaces, other scripts, controls.
ODD_TEXTS = [None, "", " ", "\n\t \x0b", "a", "a  b", "a\nb", "x" * 3000, "日本語 テキスト", "Ñandú ÉTÉ", " wide space", "tail ",
             " head", "a\x00b", "🙂 emoji 🙂"]
COLUMNS = "doc_id long, text string, source string, spans string, hash long, row long, size long, key double"


def documents(spark, texts, sources=("b", "a", None)):
    """Rows with ids from 0 on, and extra columns whose names the operators use inside."""
    rows = [(i, t, sources[i % len(sources)], "x", None, 5, None, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(rng: random.Random, words: int) -> str:
    vocabulary = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("", "ra", "sto", "n")]
    return " ".join(rng.choice(vocabulary) for _ in range(words))
