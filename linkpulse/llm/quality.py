"""Scores texts for quality with a logistic regression over hashed words and word pairs.

A text is cut into words and runs of signs.  Each of them, and each pair of
neighbours, falls into one of a fixed number of buckets by its hash; a word said
twice in a row falls into the same one, whatever the word.  A text is the sparse
vector of its bucket counts, divided by the root of its length, and the score is
the logistic function of that vector's dot product with the weights.

The weights are learned by follow-the-regularised-leader updates: one labelled
text after the other, with a learning rate per bucket that falls as the bucket
collects gradients, and a penalty that keeps the weights of rare buckets at
zero.  One task streams through a bounded sample of labelled texts several
times, so its memory does not grow with the sample.  All texts are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import text_groups, whole_text

#: Labelled texts that are learned from, at most, and how often each is seen.
SAMPLE = 6000
PASSES = 3
BUCKET_BITS = 20
#: Bucket of every pair that is one word twice, whatever the word.
REPEATED = 0
THRESHOLD = 0.3
GROUP_CHARS = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)
#: a for letters, digits and bytes beyond ASCII, a space for white space and controls, ! for signs.
KINDS = bytes(32 if b <= 32 else 97 if b > 127 or chr(b).isalnum() else 33 for b in range(256))


def buckets(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, of all pairs of neighbours, and where each text's words start.

    The pair at place i is that of words i and i + 1; pairs across two texts are -1.
    """
    raw = [t.encode() for t in texts]
    joined = b" ".join([*raw, b""])
    data, kinds = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(KINDS), np.uint8)
    inside = kinds != 32
    starts = np.flatnonzero(inside & (kinds != np.concatenate(([32], kinds[:-1]))))
    place = np.cumsum(inside) - 1
    at = np.append(place[starts], inside.sum())
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[inside])]).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)[words.indices.to_numpy()]
    first = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in raw)]))
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = (((hashes[:-1] * MIX ^ hashes[1:]) * MIX) >> shift).astype(np.int64)
    pairs[hashes[:-1] == hashes[1:]] = REPEATED
    ends = first[1:-1]
    pairs[ends[(ends > 0) & (ends < len(hashes))] - 1] = -1
    return (hashes >> shift).astype(np.int64), np.append(pairs, -1)[:len(hashes)], first


@dataclass(frozen=True)
class Leader:
    """Follow-the-regularised-leader state: a weight follows from the sums of its bucket.

    The last place belongs to the constant term.
    """

    pull: np.ndarray
    squares: np.ndarray
    rate: float = 0.5
    offset: float = 1.0
    sparse: float = 0.02
    ridge: float = 0.1

    @classmethod
    def new(cls) -> Leader:
        return cls(np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.sparse, 0)
        return -shrunk / ((self.offset + np.sqrt(self.squares[at])) / self.rate + self.ridge)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update from one text with distinct buckets."""
        weights = self.weights(at)
        gradient = (_logistic(weights @ values) - label) * values
        before = self.squares[at]
        self.squares[at] = before + gradient**2
        self.pull[at] += gradient - (np.sqrt(self.squares[at]) - np.sqrt(before)) / self.rate * weights


def _logistic(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scores(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Probability that each text is good, from 0 to 1."""
    words, pairs, first = buckets(texts)
    own = weights[words].astype(np.float64) + np.where(pairs < 0, 0, weights[pairs])
    sizes = np.diff(first)
    sums = np.where(sizes > 0, np.add.reduceat(np.append(own, 0.0), first[:-1]), 0.0)
    return _logistic(weights[-1] + sums / np.sqrt(np.maximum(sizes, 1)))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passes: int = PASSES) -> np.ndarray:
    """Weights learned from at most ``sample`` labelled documents, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are left out).
    Without labelled documents all weights are zero.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("quality")]
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
              .distinct().join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(*order).limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words, pairs, _ = buckets([text])
                at, n = np.unique(np.concatenate((words, pairs[pairs >= 0])), return_counts=True)
                rows.append((at.astype(np.int32).tobytes(), (n / max(len(words), 1) ** .5).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1))],
                                             ["doc_id", "quality", "at", "value"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = Leader.new()
        for batch in batches:
            for label, at, values in zip(*(batch.column(c).to_pylist() for c in ("quality", "at", "value"))):
                leader.learn(np.append(np.frombuffer(at, np.int32), len(leader.pull) - 1), np.append(np.frombuffer(values, np.float32), 1.0), label)
        weights = leader.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["at", "weight"])

    rows = (docs.select("doc_id", whole_text("text").alias("text")).join(F.broadcast(chosen), "doc_id")  # at most ``sample`` ids
            .select("doc_id", "quality", "text").mapInArrow(features, "doc_id long, quality int, at binary, value binary"))
    seen = rows.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(passes)))).repartition(1).sortWithinPartitions(
        "turn", F.xxhash64("doc_id", "turn"), "doc_id", "at")
    found = seen.mapInArrow(train, "at long, weight double").toArrow()  # at most one row per bucket
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    weights[found.column("at").to_numpy()] = found.column("weight").to_numpy()
    return weights


def quality(text: Column, weights: np.ndarray, docs: DataFrame) -> Column:
    """Column with the score of each text of ``docs``; null counts as empty."""
    known = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [scores(group, known.value) for _, group in text_groups(texts.tolist(), GROUP_CHARS)]
        return pd.Series(np.concatenate([*parts, np.empty(0)]))

    return score(whole_text(text))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learned from labels that are not held out.

    Repeated rows each give a row; a null id is not held out; empty texts score
    by the constant term alone; other columns are ignored.  Without labels every
    score is 0.5; an empty table gives no rows.
    """
    weights = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), weights, docs).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
