"""Mines word collocations: phrases of a few words that occur together more often than their parts suggest.

Counting every word sequence of a large corpus is out of reach, but a phrase can
only be frequent if the phrases inside it are.  Following Toivonen, a sample of
the documents is mined first, level by level and with a lowered threshold, which
proposes the phrases that are probably frequent.  One pass over all documents
then counts the proposed phrases and their negative border: the phrases that
were not proposed although everything inside them was.  Any other frequent phrase
must contain a frequent phrase of the border, so a last pass extends the count to
all phrases around those, and the set is closed.  The result is exact, whatever
the sample held.

The passes before the last count phrases by a short hash, which keeps the shuffle
small; the last one counts by text what may be frequent.  Between passes, phrases
travel as a table of bits of bounded size.  Where two phrases share a hash or a
bit, one of them is counted needlessly and dropped at the end; none is missed.
Counts are summed per stretch of text before they are shuffled, so frequent words
and long runs of copies cost no more than others.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.text import text_groups, whole_text
from linkpulse.session import new_work_dir

LONGEST = 4
LEAST_COUNT = 30
#: Share of the documents that is mined first, and how far the threshold is lowered there.
SAMPLE_SHARE = 0.25
LOWERED = 0.4
#: A shorter phrase is dropped if a longer one around it has this share (in percent) of its occurrences.
ABSORBED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
GROUP_CHARS = 1 << 23
#: Size of the table of proposed phrases, in bits, at most: 32 MB.
MOST_BITS = 1 << 28
#: Bits of a phrase's hash that are shuffled.
NAME_BITS = 44
MIX = np.uint64(0x9E3779B97F4A7C15)

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower case for A to Z, a line feed for whatever ends a piece, a space for a tab.
FOLDED = bytes(10 if b in PIECE_ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
def _encoded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of each value, and the distinct values by number."""
    found = values.dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def split_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of the piece each lies in."""
    data = np.frombuffer("\n".join(texts).encode().translate(FOLDED), np.uint8)
    apart = (data == 32) | (data == 10)
    edges = np.diff(np.concatenate(([True], apart, [True])).view(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    at = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[~apart])])
    return words, np.cumsum(data == 10)[starts]


class PhraseSet:
    """Phrases as bits at the places that their hashes name; may hold a few more than were put in."""

    def __init__(self, size: int):
        self.bits = np.zeros(size // 64, np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def extended(self, hashes: DataFrame) -> PhraseSet:
        """The set with the phrases of ``hash``; the driver receives at most one row per 64 bits."""
        rows = hashes.select(F.col("hash").bitwiseAND(F.lit(len(self.bits) * 64 - 1)).alias("at")).groupBy(
            F.expr("shiftright(at, 6)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
        out = PhraseSet(len(self.bits) * 64)
        out.bits[:] = self.bits
        out.bits[rows.column("word").to_numpy()] |= rows.column("bits").to_numpy().view(np.uint64)
        return out


class Phrases:
    """All phrases of texts in one language, by the place of their first word.

    ``levels`` gives, for each length, which places start such a phrase inside
    one piece, and the hashes of all places.
    """

    def __init__(self, lang: str, texts: Sequence[str]):
        words, self.piece = split_words(texts)
        self.numbers, self.distinct = _encoded(words)
        seed = zlib.crc32(lang.encode())
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.distinct.to_pylist()], np.uint64)

    def levels(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        hashes, n = self.hashes[self.numbers], len(self.numbers)
        for k in range(1, min(longest, n) + 1):
            if k > 1:
                hashes = hashes[:-1] * MIX ^ hashes[1:]
                hashes ^= hashes >> np.uint64(31)
            yield k, self.piece[:n - k + 1] == self.piece[k - 1:], hashes >> np.uint64(64 - NAME_BITS)

    def counted(self, k: int, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases of k words at the given places, as text, and how often each is there."""
        own = self.numbers[at]
        for i in range(1, k):
            own, _ = _encoded(pa.array(own * len(self.distinct) + self.numbers[at + i]))
        count = np.bincount(own)
        some = np.empty(len(count), np.int64)
        some[own] = at
        used = count > 0
        parts = [self.distinct.take(pa.array(self.numbers[some[used] + i])) for i in range(k)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()), count[used]


def _by_language(docs: DataFrame, work: Callable[[str, Phrases], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``work`` yields for the texts of each language in each stretch of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            langs = rows.column(0).to_pylist()
            for start, texts in text_groups(rows.column(1).to_pylist(), GROUP_CHARS):
                by_lang: dict[str, list[str]] = {}
                for lang, text in zip(langs[start:], texts):
                    by_lang.setdefault(lang, []).append(text)
                for lang, said in by_lang.items():
                    yield from work(lang, Phrases(lang, said))

    return docs.mapInArrow(run, schema)


def proposed_and_border(docs: DataFrame, lengths: Sequence[int], proposed: PhraseSet) -> DataFrame:
    """``hash, n`` of all phrases of the given lengths whose inner phrases are all proposed."""
    shared = docs.sparkSession.sparkContext.broadcast(proposed)

    def count(_: str, phrases: Phrases) -> Iterator[pa.RecordBatch]:
        inner = None
        for k, valid, hashes in phrases.levels(max(lengths)):
            here = valid if inner is None else valid & inner[:-1] & inner[1:]
            if k in lengths:
                found, n = np.unique(hashes[here], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])
            inner = here
            inner[here] = shared.value.holds(hashes[here])

    return _by_language(docs, count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def closed_counts(docs: DataFrame, proposed: PhraseSet, found: PhraseSet) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases in ``found``, and of all around those of the border in it.

    The phrase of no words is counted once for each word.
    """
    shared = docs.sparkSession.sparkContext.broadcast((proposed, found))

    def count(lang: str, phrases: Phrases) -> Iterator[pa.RecordBatch]:
        proposed, found = shared.value
        words = [(0, pa.array([""]), np.array([len(phrases.numbers)]))]
        inner = failed = None
        for k, valid, hashes in phrases.levels(LONGEST):
            counted = valid if inner is None else valid & inner[:-1] & inner[1:]
            known, wanted = proposed.holds(hashes), found.holds(hashes) & valid
            around = np.zeros(len(valid), bool) if failed is None else (failed[:-1] | failed[1:]) & valid
            words.append((k, *phrases.counted(k, np.flatnonzero(wanted & counted | around & ~counted))))
            inner, failed = counted & known, around | wanted & ~known
        for k, said, n in words:
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(n), np.int8))), said,
                                              pa.array(np.full(len(n), k, np.int32)), pa.array(n)], ["lang", "phrase", "words", "n"])

    return _by_language(docs, count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _proposal(docs: DataFrame, least: int, share: float) -> PhraseSet:
    """Phrases that are probably frequent, from a share of the documents mined level by level."""
    sample, lowered = docs.sample(share, seed=1), max(1, math.floor(least * share * LOWERED))
    words = proposed_and_border(sample, [1], PhraseSet(64)).where(F.col("n") >= lowered).checkpoint()
    proposed = PhraseSet(min(MOST_BITS, max(1 << 16, 1 << (64 * words.count()).bit_length()))).extended(words)
    for k in range(2, LONGEST):
        proposed = proposed.extended(proposed_and_border(sample, [k], proposed).where(F.col("n") >= lowered))
    return proposed


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, share: float = SAMPLE_SHARE) -> DataFrame:
    """``lang, phrase, words, n``: every phrase of up to four words with at least ``least`` occurrences.

    The phrase of no words is always there; its ``n`` is the number of words of
    the language.  The result is written to the shared working folder.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrases")
    proposed = _proposal(docs, least, share)
    found = PhraseSet(len(proposed.bits) * 64).extended(
        proposed_and_border(docs, range(1, LONGEST + 1), proposed).where(F.col("n") >= least))
    closed_counts(docs, proposed, found).where((F.col("n") >= least) | (F.col("words") == 0)).write.parquet(path)
    return spark.read.parquet(path)


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT,
                 most: int = PHRASES_PER_LANGUAGE, share: float = SAMPLE_SHARE) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what lies between spaces and tabs, in lower case for A to Z; no
    phrase runs over punctuation or a line end.  ``a`` counts the phrase,
    ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words of the
    language; ``score`` is a million times the share 2a / (l + r), rounded down.
    Phrases that mostly occur inside one longer phrase are left out.

    A null text counts as empty and a null language as ``und``; every row
    counts, repeated ones too; other columns are ignored.  Languages without a
    frequent phrase, and an empty table, give no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), whole_text(text_col).alias("text"))
    frequent = frequent_phrases(rows, least, share)
    known = frequent.select("lang", "phrase", "n")
    candidates = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("said"))

    def part(start: str, length: str) -> Column:
        return F.expr(f"array_join(slice(said, {start}, {length}), ' ')")

    cuts = candidates.select("lang", "phrase", "a", "said", "words", F.expr("explode(sequence(1, words - 1))").alias("cut")).select(
        "lang", "phrase", "a", "cut", part("1", "cut").alias("head"), part("cut + 1", "words - cut").alias("tail"))
    scored = (cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
              .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    inner = (candidates.where("words > 2")
             .select("lang", "a", "said", "words", F.expr("explode(sequence(2, words - 1))").alias("size"))
             .select("lang", "a", "said", "size", F.expr("explode(sequence(1, words - size + 1))").alias("start"))
             .groupBy("lang", part("start", "size").alias("phrase")).agg(F.max("a").alias("around")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {ABSORBED_PERCENT}")
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    totals = frequent.where("words = 0").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
