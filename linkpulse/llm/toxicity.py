"""Scores texts for toxicity by how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary text.  The other holds the same content
and, on top, the word beginnings that toxic text uses clearly more often.  A
text is cut into short windows and each is compressed with both: where the toxic
dictionary saves bytes, the window resembles toxic text.  The savings of a
text's windows are summed up in a few figures, and a logistic curve fitted on
labelled texts turns them into a probability.

Only a bounded sample of labelled texts is used to learn; every window of every
text is scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import whole_text

#: Labelled texts of each kind that are used to learn, at most.
SAMPLE = 3000
WINDOW_BYTES = 64
SHARED_BYTES = 8000
TOXIC_BYTES = 400
#: Bytes of a word, with the space before it, that are compared between toxic and ordinary text.
STEMS = (5, 6, 7, 8)
THRESHOLD = 0.3


def prepared(text: str) -> bytes:
    return b" " + b" ".join(text.encode().lower().split()) + b" "


def windows(data: bytes, size: int = WINDOW_BYTES) -> Iterator[bytes]:
    """Cuts at a space where there is one in the second half of a window."""
    at = 0
    while at < len(data):
        end = at + size
        if end < len(data):
            space = data.rfind(b" ", at + size // 2, end)
            end = space if space > 0 else end
        yield data[at:end]
        at = end


def _stems(data: bytes) -> set[bytes]:
    return {(b" " + w + b" ")[:k] for w in set(data.split()) for k in STEMS if len(w) + 2 >= k}


def toxic_stems(toxic: Sequence[bytes], ordinary: Sequence[bytes], size: int = TOXIC_BYTES) -> list[bytes]:
    """Word beginnings that occur in at least twice the share of toxic texts, most telling first."""
    seen = Counter(s for t in toxic for s in _stems(t))
    other = Counter(s for t in ordinary for s in _stems(t))
    gains = []
    for stem, n in seen.items():
        m = other[stem]
        p, q, all_ = (n + .5) / (len(toxic) + 1), (m + .5) / (len(ordinary) + 1), (n + m) / (len(toxic) + len(ordinary))
        if n >= 3 and p > 2 * q:
            gains.append((n * math.log(p / all_) + m * math.log(q / all_), stem))
    chosen: list[bytes] = []
    for gain, stem in sorted(gains, reverse=True):
        if gain < 7 or sum(map(len, chosen)) >= size:
            break
        if not any(stem in c for c in chosen):
            chosen.append(stem)
    return chosen


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the coefficients of the curve."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    def score(self, text: str) -> float:
        """Probability that a text is toxic, between 0 and 1."""
        x = savings(self, text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.weights[0] + float(np.dot(self.weights[1:], x))))))


@lru_cache(maxsize=4)
def _compressors(model: ToxicityModel) -> tuple:
    options = zstd.ZstdCompressionParameters(
        window_log=15, hash_log=14, chain_log=14, search_log=3, min_match=5, strategy=zstd.STRATEGY_GREEDY,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    out = []
    for content in (model.ordinary, model.toxic):
        data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=options)
        out.append(zstd.ZstdCompressor(dict_data=data, compression_params=options).compress)
    return tuple(out)


def savings(model: ToxicityModel, text: str) -> np.ndarray:
    """Largest, mean and clear savings of the toxic dictionary over a text's windows."""
    ordinary, toxic = _compressors(model)
    saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(prepared(text))])
    clear = np.maximum(saved - 2, 0)
    return np.array([min(saved.max(), 8), saved.mean(), clear.sum() / len(saved), math.log1p(clear.sum() / len(saved) ** .5)])


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Intercept and coefficients of a logistic regression, by Newton's method."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.column_stack((np.ones(len(x)), (x - mean) / spread))
    w = np.zeros(a.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-a @ w))
        w += np.linalg.solve(a.T * (p * (1 - p)) @ a + penalty, a.T @ (y - p) - penalty @ w)
    return np.concatenate(([w[0] - (w[1:] * mean / spread).sum()], w[1:] / spread))


def train(texts: Sequence[str], labels: Sequence[int], share: float) -> ToxicityModel:
    """Learns from labelled texts: two thirds make the dictionaries, the rest fits the curve.

    ``share`` is how much of all text is toxic; the sample may hold more, and
    the curve is shifted accordingly.  With too few texts of a kind to learn
    from, every text gets the share as its score.
    """
    data = [prepared(t) for t in texts]
    toxic = [d for i, (d, y) in enumerate(zip(data, labels)) if y and i % 3]
    ordinary = [d for i, (d, y) in enumerate(zip(data, labels)) if not y and i % 3]
    base = (math.log(share / (1 - share)), 0.0, 0.0, 0.0, 0.0)
    if min(len(toxic), len(ordinary)) < 5:
        return ToxicityModel(b" " * 16, b" " * 16, base)
    pieces = [d[i:i + 256] for d in ordinary for i in range(0, len(d), 256)][:40_000]
    try:
        shared = zstd.train_dictionary(2 * SHARED_BYTES, pieces).as_bytes()[-SHARED_BYTES:]
    except zstd.ZstdError:  # too little text to train on: use the text itself
        shared = b"".join(pieces)[-SHARED_BYTES:]
    model = ToxicityModel(shared, shared + b"".join(reversed(toxic_stems(toxic, ordinary))))
    held = [i for i in range(len(data)) if i % 3 == 0]
    x = np.array([savings(model, texts[i]) for i in held])
    y = np.array([labels[i] for i in held], float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(model.ordinary, model.toxic, base)
    weights = logistic_fit(x, y)
    weights[0] += math.log(share / (1 - share)) - math.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights.tolist()))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Trains on at most ``sample`` labelled documents of each kind, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, null rows are left out).
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample).unionByName(known.where("toxic = 0").orderBy(*order).limit(sample))
    rows = (docs.select("doc_id", whole_text("text").alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # at most 2 * sample ids
            .select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["doc_id"], r["text"]))
    toxic, total = known.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.lit(1))).first()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], (toxic + 1) / (total + 2))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column with the score of each text; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(whole_text(text))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learned from labels that are not held out.

    Repeated rows each give a row; a null id is not held out; other columns are ignored.
    """
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below the threshold, with all their columns."""
    return docs.where(toxicity(F.col("text"), learn(docs, labels)) < THRESHOLD)
