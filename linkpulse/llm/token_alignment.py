"""Aligns the tokens that two tokenizers make of the same text, by the bytes they cover.

Each tokenizer gives a token-byte incidence matrix: a row per token, a one for
each byte it covers.  The product A·Bᵀ, computed row by row in compressed sparse
rows, holds how many bytes every token of A shares with every token of B: its
entries are the overlap links.  Where both tokenizers end a token at the same
byte, the text falls into groups; the product of the group incidences links all
tokens of a group.

Neither tokenizer merges across a single space between two words, so a batch of
texts is cut there, each distinct piece is aligned once, and a text's result is
put together from those of its pieces.

The report also says how common each link is in the whole corpus.  That takes
two scans: one counts the linked id pairs, the other looks the counts up.  The
counts lie in files on shared storage and are read one file at a time, so memory
stays bounded however many pairs there are.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.llm.shared_files import open_file
from linkpulse.llm.text import text_groups, whole_text
from linkpulse.llm.token_files import WordEncoder, encoder
from linkpulse.session import new_work_dir

#: Characters of text that a task aligns at once.
GROUP_CHARS = 1 << 22
#: White space beyond ASCII; texts that hold any are aligned in one piece.
WIDE_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pieces of text whose ids a worker remembers.
REMEMBERED = 500_000


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse rows: row i has ``columns[starts[i]:starts[i + 1]]`` and the values there."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Row number of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(starts: np.ndarray) -> SparseRows:
    """Row i has ones in the columns from ``starts[i]`` to ``starts[i + 1]``."""
    return SparseRows(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64))


def transposed_incidence(starts: np.ndarray) -> SparseRows:
    """The transpose of ``incidence(starts)``: each row has a single one."""
    return SparseRows(np.arange(starts[-1] + 1), np.repeat(np.arange(len(starts) - 1), np.diff(starts)), np.ones(starts[-1], np.int64))


def product_entries(left: SparseRows, right: SparseRows) -> np.ndarray:
    """How many terms each row of the product sums up; where no two meet in a column, its number of entries."""
    terms = right.starts[left.columns + 1] - right.starts[left.columns]
    return np.diff(np.concatenate(([0], np.cumsum(terms)))[left.starts])


def product(left: SparseRows, right: SparseRows) -> SparseRows:
    """The matrix product by Gustavson's method.

    A row of the product is the sum of those rows of ``right`` that the entries
    of the ``left`` row name, each times its entry.
    """
    first = right.starts[left.columns]
    terms = right.starts[left.columns + 1] - first
    ends = np.cumsum(terms)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + terms, terms)
    rows, columns = np.repeat(left.rows, terms), right.columns[at]
    values = np.repeat(left.values, terms) * right.values[at]
    step = np.diff(rows) * (int(columns.max(initial=0)) + 1) + np.diff(columns)
    if (step < 0).any():
        order = np.lexsort((columns, rows))
        rows, columns, values = rows[order], columns[order], values[order]
        step = np.diff(rows) | np.diff(columns)
    new = np.flatnonzero(np.concatenate(([True], step != 0))[:len(rows)])
    sums = np.add.reduceat(values, new) if len(new) else values
    return SparseRows(np.searchsorted(rows[new], np.arange(len(left.starts))), columns[new], sums)


class TokenizerPair:
    """A byte-level tokenizer (A, a JSON file) and a piece tokenizer (B, a model file), and the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        tokenizer = encoder(path_a).tokenizer
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        byte_of = {**{chr(b): b for b in range(256)}, **{name: b for b, name in WordEncoder.BYTE_NAMES.items()}}
        names = tokenizer.get_vocab(with_added_tokens=False)
        bytes_a = {i: bytes(map(byte_of.__getitem__, name)) for name, i in names.items()}
        self.bytes_a = [bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a = np.array([len(x) for x in self.bytes_a])
        self.size_b = np.array([len(x) for x in self.bytes_b])
        merges = [names["".join(m)] for m in json.loads(tokenizer.to_str())["model"]["merges"]]
        if encoder(path_a).by_word and merges == sorted(merges):  # then ids say which merge comes first
            ranks = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks={x: i for i, x in bytes_a.items()}, special_tokens={})
            self.encode_a = ranks.encode_ordinary
        else:
            self.encode_a = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.remembered: dict[bytes, tuple[bytes, bytes]] = {}

    def _encode(self, texts: Sequence[bytes]) -> Iterator[tuple[bytes, bytes]]:
        shown = [t.decode() for t in texts]
        for text, a, b in zip(texts, map(self.encode_a, shown), self.b.encode([t[1:] for t in shown], num_threads=1)):
            same = b"".join([self.bytes_a[i] for i in a]) == text == b"".join([self.bytes_b[i] for i in b])
            yield (array("I", a).tobytes(), array("I", b).tobytes()) if same else (b"", b"")

    def encode(self, texts: Sequence[bytes]) -> list[tuple[bytes, bytes]]:
        """The ids in A and B of different texts that start with a space, as unsigned 32-bit integers.

        Both are empty where a tokenizer does not give the text back byte by byte.
        """
        known = self.remembered
        new = [t for t in texts if t not in known]
        found = dict(zip(new, self._encode(new))) if new else {}
        out = [known[t] if t in known else found[t] for t in texts]
        for text in new[:REMEMBERED - len(known)]:
            if len(text) < 64:
                known[text] = found[text]
        return out


@lru_cache(maxsize=1)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """The tokenizers of a worker, kept between tasks."""
    return TokenizerPair(path_a, path_b)


def _starts(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


class Alignment:
    """Tokens, links and groups of several texts that each start with a space.

    ``known`` marks the texts that both tokenizers give back byte by byte; the
    others have no tokens.  ``at_a``, ``at_b``, ``at_group`` and ``at_link`` say
    where each text's tokens, groups and links start.
    """

    def __init__(self, texts: Sequence[bytes], pair: TokenizerPair):
        ids = pair.encode(texts)
        self.a, self.b = (np.frombuffer(b"".join([x[side] for x in ids]), np.uint32).astype(np.int64) for side in (0, 1))
        self.at_a, self.at_b = (_starts([len(x[side]) // 4 for x in ids]) for side in (0, 1))
        self.known = np.diff(self.at_a) > 0
        starts_a, starts_b = _starts(pair.size_a[self.a]), _starts(pair.size_b[self.b])
        self.links = product(incidence(starts_a), transposed_incidence(starts_b))
        self.at_link = self.links.starts[self.at_a]
        common, end_a, end_b = np.intersect1d(starts_a, starts_b, assume_unique=True, return_indices=True)
        self.groups_a, self.groups_b = end_a, end_b  # the first tokens of each group
        self.at_group = np.searchsorted(common, starts_a[self.at_a])

    def shared_group_links(self) -> np.ndarray:
        """Per text, the pairs of an A and a B token in the same group.

        Only the sizes of the product's rows are computed, as its entries grow with the square of a group.
        """
        per_token = product_entries(transposed_incidence(self.groups_a), incidence(self.groups_b))
        return np.diff(_starts(per_token)[self.at_a])

    def shown_groups(self) -> list[str]:
        """Per text, the ids of each group: ``a1,a2|b1;a3|b2,b3``."""
        at = np.concatenate((np.arange(len(self.a)) + np.repeat(self.groups_b[:-1], np.diff(self.groups_a)),
                             np.arange(len(self.b)) + np.repeat(self.groups_a[1:], np.diff(self.groups_b))))
        ids = np.empty(len(at), np.int64)
        ids[at] = np.concatenate((self.a, self.b))
        after = np.zeros(len(at), np.int64)
        after[self.groups_a[1:] + self.groups_b[:-1] - 1] = 1
        after[self.groups_a[1:] + self.groups_b[1:] - 1] = 2
        ends = self.at_a + self.at_b
        some = ends[1:] > ends[:-1]
        after[ends[1:][some] - 1] = 3
        shown = iter("".join(map(_shown_id, (ids * 4 + after).tolist())).split("\n"))
        return [next(shown) if s else "" for s in some.tolist()]


class _ShownIds(dict):
    """Decimal ids with the sign that follows them."""

    def __missing__(self, key: int) -> str:
        self[key] = str(key >> 2) + ",|;\n"[key & 3]
        return self[key]


_shown_id = _ShownIds().__getitem__


def pieces(texts: Sequence[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, the piece numbers of all texts in order, and where each text's pieces start.

    Each text gets a space in front and is cut before every single space
    between two words.  Empty texts have no pieces.
    """
    raw = [b" " + t.encode() if t else b"" for t in texts]
    joined = b"".join(raw)
    data, at = np.frombuffer(joined, np.uint8), _starts([len(x) for x in raw])
    cut = np.zeros(len(data) + 1, bool)
    word = data > 32
    cut[1:-2] = (data[1:-1] == 32) & word[:-2] & word[2:]
    for i, text in enumerate(texts):
        if not text.isascii() and WIDE_SPACES.search(text):
            cut[at[i]:at[i + 1]] = False
    cut[at] = True
    starts = np.flatnonzero(cut)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)]).dictionary_encode()
    return found.dictionary.to_pylist(), found.indices.to_numpy(), np.searchsorted(starts, at)


class AlignedTexts:
    """Texts put together from their aligned pieces."""

    def __init__(self, texts: Sequence[str], pair: TokenizerPair):
        distinct, self.numbers, self.at = pieces(texts)
        self.pieces = Alignment(distinct, pair)
        self.known = (self.total(~self.pieces.known) == 0) & (np.diff(self.at) > 0)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value over its pieces."""
        return np.diff(_starts(values[self.numbers])[self.at])

    def link_keys(self) -> np.ndarray:
        """B id and A id of every link of the pieces, in one number."""
        return self.pieces.b[self.pieces.links.columns] << 32 | self.pieces.a[self.pieces.links.rows]

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys and how many links of the texts have them."""
        used = self.numbers[np.repeat(self.known, np.diff(self.at))]
        times = np.repeat(np.bincount(used, minlength=len(self.pieces.known)), np.diff(self.pieces.at_link))
        keys = self.link_keys()
        order = np.argsort(keys)
        new = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order][new], np.add.reduceat(times[order], new) if len(new) else times

    def group_digests(self) -> list[str]:
        shown = self.pieces.shown_groups()
        return [hashlib.sha256(";".join([shown[i] for i in self.numbers[a:b].tolist()]).encode()).hexdigest() if k else ""
                for k, a, b in zip(self.known.tolist(), self.at.tolist(), self.at[1:].tolist())]


@lru_cache(maxsize=2)
def _pair_file(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in order, their counts, and whether a count is the highest of its B id."""
    with open_file(path) as file:
        table = pq.read_table(file)
    return tuple(table.column(i).to_numpy() for i in range(3))


def link_values(keys: np.ndarray, files: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Corpus-wide count of each link, and 1 where it is the highest of its B id."""
    counts, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    for path in files:
        known, count, highest = _pair_file(path)
        if len(known):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            counts[hit], best[hit] = count[at[hit]], highest[at[hit]]
    return counts, best


def count_pairs(docs: DataFrame, path_a: str, path_b: str, text_col: str = "text") -> DataFrame:
    """``a, b, links``: for every pair of token ids, how many links of all texts hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_groups(batch.column(0).to_pylist(), GROUP_CHARS):
                keys, links = AlignedTexts(texts, tokenizer_pair(path_a, path_b)).pair_counts()
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(links)], ["key", "links"])

    return (docs.select(whole_text(text_col).alias("text")).mapInArrow(count, "key long, links long")
            .groupBy("key").agg(F.sum("links").alias("links")).where("links > 0")
            .select(F.expr("key & 4294967295").alias("a"), F.expr("shiftright(key, 32)").alias("b"), "links"))


def alignment_report(spark: SparkSession, docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: how its tokens in two tokenizers correspond.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between common
    token ends, ``n_links`` the overlapping token pairs and ``n_group_links``
    the pairs within a group.  ``count_sum`` adds up how often each link's id
    pair is linked in the whole corpus; ``n_best`` counts the links whose pair
    is the most frequent of its B id, ties included.  ``groups_sha256`` digests
    the ids of all groups.

    Null and empty texts, and texts that a tokenizer does not give back byte by
    byte, have zeros and an empty digest.  Strings of special tokens are plain
    text.  Repeated rows each give a row and all count; other columns are
    ignored; an empty table gives no rows.
    """
    pairs = count_pairs(docs, path_a, path_b, text_col)
    per_b = Window.partitionBy("b")  # at most as many rows as A has ids
    folder = new_work_dir(spark, "token-pairs")
    pairs.select(F.expr("shiftleft(b, 32) | a").alias("key"), "links",
                 (F.col("links") == F.max("links").over(per_b)).cast("long").alias("best")
                 ).repartitionByRange("key").sortWithinPartitions("key").write.parquet(folder)
    files = sorted(spark.read.parquet(folder).inputFiles())
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_group_links"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column(1).to_pylist(), GROUP_CHARS):
                found = AlignedTexts(texts, tokenizer_pair(path_a, path_b))
                p = found.pieces
                counts, best = link_values(found.link_keys(), files)
                values = (np.diff(p.at_a), np.diff(p.at_b), np.diff(p.at_group), np.diff(p.at_link),
                          np.diff(_starts(best)[p.at_link]), np.diff(_starts(counts)[p.at_link]), p.shared_group_links())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), *(pa.array(found.total(v) * found.known) for v in values),
                     pa.array(found.group_digests())], ["doc_id", *numbers, "groups_sha256"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(report, f"doc_id long, {' long, '.join(numbers)} long, groups_sha256 string")


def token_links(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens and links themselves: ``doc_id, a_ids, b_ids, links`` with ``links`` as (A token, B token, common bytes).

    Token numbers count from 0 within a document.  Texts without tokens have empty lists.
    """
    link = pa.struct([("a", pa.int64()), ("b", pa.int64()), ("common", pa.int64())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column(1).to_pylist(), GROUP_CHARS >> 2):
                found = Alignment([b" " + t.encode() if t else b"" for t in texts], tokenizer_pair(path_a, path_b))
                size = np.diff(found.at_link)
                links = pa.StructArray.from_arrays(
                    [pa.array(found.links.rows - np.repeat(found.at_a[:-1], size)), pa.array(found.links.columns - np.repeat(found.at_b[:-1], size)),
                     pa.array(found.links.values)], fields=list(link))
                lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), values) for at, values in
                         ((found.at_a, pa.array(found.a)), (found.at_b, pa.array(found.b)), (found.at_link, links))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *lists], ["doc_id", "a_ids", "b_ids", "links"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(align, "doc_id long, a_ids array<long>, b_ids array<long>, links array<struct<a:long,b:long,common:long>>")
