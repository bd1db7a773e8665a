"""Finds benchmark items quoted in documents, also where words were substituted.

Contiguous n-grams miss a quote as soon as a word in it was changed.  Spaced
seeds do not: a fixed mask looks at some word positions and ignores others, so
a changed word at an ignored position leaves the hash alone.  Each mask is laid
over every position of the documents and of the items, and equal hashes give a
hit.  Every hit fixes an alignment of document and item; along it the words
are compared one by one, and the pair counts if any ``window`` consecutive item
words agree in at least ``similarity`` of their places.

The benchmark is read in blocks of bounded size.  A block's hashes go to every
executor and the documents are scanned where they lie, so document text is
never shuffled, however many documents share a passage.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import text_groups, whole_text

#: 1 marks a compared word, 0 an ignored one.
MASKS = ("11110111", "11011011", "1101011")
WINDOW = 25
SIMILARITY = 0.8
#: Items with fewer words are found by runs of their words instead of masks.
MASKED_WORDS = 16
#: Characters of benchmark text handled in one pass over the documents.
BLOCK_CHARS = 16_000_000



#: What separates words: ASCII other than letters, digits and underscores, and common punctuation beyond ASCII.
SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() or c == 95 else 32 for c in range(256))
WIDE_SEPARATORS = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]")
#: Characters of scripts that write no spaces between words (Chinese, Japanese, Thai, Lao); each counts as a word.
UNSPACED = re.compile(rb"(?:\xe0[\xb8-\xbb]|\xe3[\x81-\x83\x90-\xbf]|[\xe4-\xe9][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf])[\x80-\xbf]")
SEGMENT_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(FACTOR)
    return x ^ (x >> np.uint64(29))


def _spaced(raw: bytes) -> bytes:
    return raw if raw.isascii() else UNSPACED.sub(rb" \g<0> ", WIDE_SEPARATORS.sub(b"  ", raw))


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in lower case, and where each text's words end.

    Byte values times powers of a factor are summed along the texts; a word's
    hash is the difference of two sums, shifted back to the word's own start.
    """
    each = [_spaced(t.lower().encode()).translate(SEPARATORS) for t in texts]
    raw = b" ".join(each) + b" "
    hashes, starts, at = [], [], 0
    while at < len(raw):
        end = raw.find(b" ", min(len(raw), at + SEGMENT_BYTES) - 1) + 1
        data = np.frombuffer(raw, np.uint8, end - at, at)
        size = max(SEGMENT_BYTES, 1 << (len(data) - 1).bit_length())
        inside = np.zeros(len(data) + 1, bool)
        np.not_equal(data, 32, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, stop = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(FACTOR, size)[:len(data)], out=sums[1:])
        hashes.append(_mixed((sums[stop] - sums[start]) * _powers(INVERSE, size)[start]))
        starts.append(start + at)
        at = end
    ends = np.cumsum([len(x) + 1 for x in each])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the compared words at every start position of the mask."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.zeros(n, np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            out = (out ^ words[i:i + n]) * np.uint64(FACTOR)
            out ^= out >> np.uint64(29)
    return out


def _runs(words: int, similarity: float) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of words, of which a quote similar enough leaves at least one unchanged."""
    runs = words - math.ceil(similarity * words - 1e-9) + 1
    yield from ((i * words // runs, (i + 1) * words // runs) for i in range(runs))


class ItemIndex:
    """Seed hashes of one block of benchmark items.

    Long items are hashed under every mask at every position.  A short item
    is cut into one run of words more than there may be changed words, so that
    one run of any quote is intact.
    """

    def __init__(self, items: Sequence[tuple[int, str]], similarity: float = SIMILARITY, masks: Sequence[str] = MASKS):
        distinct: dict[bytes, list[int]] = {}
        for key, text in items:
            words, _ = word_hashes([text])
            if len(words):
                distinct.setdefault(words.tobytes(), []).append(key)
        self.items = [np.frombuffer(x, np.uint64) for x in distinct]
        self.keys = list(distinct.values())  # of each distinct item, the ids that have it
        places: dict[str, list[tuple[int, int, np.ndarray]]] = {}  # per mask: item, first position, hashes from there on
        for k, words in enumerate(self.items):
            if len(words) >= MASKED_WORDS:
                for mask in masks:
                    places.setdefault(mask, []).append((k, 0, _seed_hashes(words, mask)))
            else:
                for start, end in _runs(len(words), similarity):
                    mask = "1" * (end - start)
                    places.setdefault(mask, []).append((k, start, _seed_hashes(words[start:end], mask)))
        self.seeds = {mask: self._sorted_seeds(found) for mask, found in places.items()}

    @staticmethod
    def _sorted_seeds(places: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, ...]:
        """Hashes in order, the item and position of each, and a table of which top 22 bits occur."""
        flat = np.concatenate([h for *_, h in places])
        item = np.repeat([k for k, *_ in places], [len(h) for *_, h in places])
        at = np.concatenate([np.arange(start, start + len(h)) for _, start, h in places])
        order = np.argsort(flat, kind="stable")
        occurs = np.zeros(1 << 22, bool)
        occurs[flat >> np.uint64(42)] = True
        return flat[order], item[order], at[order], occurs

    def quotes(self, texts: Sequence[str], window: int, similarity: float) -> Iterator[tuple[int, int, int, float]]:
        """(text number, item number, start word, share of equal words) of every item that a text quotes."""
        words, ends = word_hashes(texts)
        aligned: set[tuple[int, int, int]] = set()
        for mask, (hashes, item, at, occurs) in self.seeds.items():
            seeds = _seed_hashes(words, mask)
            near = np.flatnonzero(occurs[seeds >> np.uint64(42)])
            low = np.searchsorted(hashes, seeds[near], "left")
            high = np.searchsorted(hashes, seeds[near], "right")
            hit = high > low
            text = np.searchsorted(ends, near, "right")
            for t, p, a, b in zip(text[hit].tolist(), near[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
                aligned.update(zip(repeat(t), item[a:b].tolist(), (p - at[a:b]).tolist()))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for t, k, shift in aligned:
            own, first = self.items[k], int(ends[t - 1]) if t else 0
            size = min(window, len(own))
            low, high = max(shift, first), min(shift + len(own), int(ends[t]))
            if high - low < similarity * size - 1e-9:
                continue
            equal = np.zeros(len(own) + 1, np.int64)
            equal[1 + low - shift:1 + high - shift] = words[low:high] == own[low - shift:high - shift]
            sums = np.cumsum(equal)
            share = float((sums[size:] - sums[:-size]).max()) / size
            if share >= similarity - 1e-9:
                best[t, k] = max(best.get((t, k), (0.0, 0)), (share, first - low))
        for (t, k), (share, start) in sorted(best.items()):
            yield t, k, -start, share


@lru_cache(maxsize=1)
def _index(items: Broadcast, similarity: float) -> ItemIndex:
    """The index of a block, built once per worker."""
    return ItemIndex(items.value, similarity)


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Broadcast]:
    """The items as lists of (item_id, text), each of about ``block_chars`` characters, on every executor."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), whole_text("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars)
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in part])


def benchmark_quotes(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW, similarity: float = SIMILARITY,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item it quotes: ``doc_id, item_id, start, matched``.

    ``start`` is the word of the document where the quote is aligned, and
    ``matched`` the highest share of equal words over ``window`` words.
    Words are runs of letters, digits and underscores, compared in lower case; in
    scripts without spaces each character is a word.  Null and
    empty texts quote nothing, and neither are items without a word quoted; repeated
    document rows each give their rows, and repeated items all appear.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    schema = "doc_id long, item_id long, start long, matched double"
    columns = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("matched", pa.float64())])
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark, block_chars):
        def scan(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            index = _index(items, similarity)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                found = [(ids[start + t], key, at, share)
                         for start, texts in text_groups(batch.column(1).to_pylist())
                         for t, k, at, share in index.quotes(texts, window, similarity) for key in index.keys[k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in found], f.type) for i, f in enumerate(columns)], schema=columns)

        out = out.unionByName(rows.mapInArrow(scan, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      window: int = WINDOW, similarity: float = SIMILARITY,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns; text stays where it is."""
    at = docs.columns.index(text_col)
    for items in _item_blocks(benchmark, block_chars):
        def keep(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            index = _index(items, similarity)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for start, texts in text_groups(batch.column(at).to_pylist()):
                    clean[[start + t for t, *_ in index.quotes(texts, window, similarity)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
