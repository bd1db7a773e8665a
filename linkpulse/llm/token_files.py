"""Writes token ids of a corpus to compact binary files with random access.

Documents are range-partitioned by id, so each task encodes and writes one
stretch of them.  A file holds blocks of 1,024 ids in patched
frame-of-reference form: a block stores its minimum, packs the differences in
as many bits as 90 % of them need, and lists the few larger ones apart.  Block
starts and document starts are indexed, so any range of ids can be read without
the rest.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkpulse.llm.shared_files import create, open_file
from linkpulse.llm.text import whole_text
from linkpulse.session import new_work_dir

BLOCK = 1024
PACKED_SHARE = 0.9
#: Ids after which a task closes a file and starts the next.
FILE_IDS = 4_000_000
#: Ids that are packed at a time.
PACK_IDS = 256 * BLOCK
#: Ids that a task reads back: several files, as one takes a fraction of a second.
READ_IDS = 4 * FILE_IDS
MAGIC = b"PFORIDS1"
#: Distinct words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: Characters of the longest word worth remembering: encoded data in a text is long and hardly ever comes again.
LONGEST_REMEMBERED = 64

#: Unicode white space, as the byte-level tokenizers split at it.
SPACES = "\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"


class Remembered(dict):
    """A dictionary that computes missing values, and keeps the first ``REMEMBERED`` of those with short keys."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(self) < REMEMBERED and len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Byte-level tokenizers never merge across the border between a word and the
    space before the next one, so the ids of a text are those of its words in a
    row.  Texts with white space on both sides of a plain space, and tokenizers
    of other kinds, are encoded whole.  Strings of special tokens inside a text
    are ordinary text, or with ``special`` the tokens they name.
    """

    WIDE_GAP = re.compile(f"[{SPACES}] [{SPACES}]")
    PIECES = re.compile(f" ?[{LETTERS}]+(?=[{SPACES}.,;:!?]|\\Z)| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
    PLAIN = re.compile(f" ?[{LETTERS}]+")
    _shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    #: Byte-level vocabularies show bytes that do not print as characters from 256 on, in order.
    BYTE_NAMES = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - _shown))}

    def __init__(self, path: str, special: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = Tokenizer.from_file(path) if special else None
        self.special_strings = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        self.tokenizer.encode_special_tokens = True
        self.by_word = self.tokenizer.normalizer is None and re.fullmatch(
            r"ByteLevel\(add_prefix_space=False,.*use_regex=True\)", repr(self.tokenizer.pre_tokenizer)) is not None
        self.tokenize = self.tokenizer.model.tokenize
        self.pieces = Remembered(self._piece)
        self.words = Remembered(lambda word: self._pieces(" " + word))

    def _whole(self, text: str) -> bytes:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if not self.PLAIN.fullmatch(piece):
            return self._whole(piece)
        shown = piece.encode().decode("latin-1").translate(self.BYTE_NAMES)
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(shown)])

    def _pieces(self, text: str) -> bytes:
        pieces = self.PIECES.findall(text)
        if len(pieces) == 1:
            return self._piece(text)
        return b"".join([self.words[p[1:]] if p[0] == " " and len(p) > 1 else self.pieces[p] for p in pieces])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special_strings):
            return np.array(self.special.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if not self.by_word or self.WIDE_GAP.search(text):
            return self._whole(text)
        first, *words = text.split(" ")
        return self._pieces(first) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str, special: bool = False) -> WordEncoder:
    """The encoder of a worker, kept between tasks."""
    return WordEncoder(path, special)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values below 2**width as rows of ``width`` 64-bit integers."""
    out = np.zeros((width, len(values)), np.uint64)
    for i, column in enumerate(np.ascontiguousarray(values.T, dtype=np.uint64)):
        word, shift = divmod(i * width, 64)
        out[word] |= column << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_pack_bits`` packed."""
    words = np.ascontiguousarray(packed.T)
    out = np.empty((64, len(packed)), np.uint32)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        column = words[word] >> np.uint64(shift)
        if shift + width > 64:
            column |= words[word + 1] << np.uint64(64 - shift)
        out[i] = column & np.uint64((1 << width) - 1)
    return out.T


def pack(ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Minimum and width of each block, exceptions per block, their places and differences, and the packed bits."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate((ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids)))).reshape(blocks, BLOCK)
    low = padded.min(axis=1)
    excess = padded - low[:, None]
    place = int(PACKED_SHARE * (BLOCK - 1))
    width = np.searchsorted(1 << np.arange(33, dtype=np.uint64), np.partition(excess, place, axis=1)[:, place], "right")
    limit = ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)[:, None]
    large = excess > limit
    starts = np.concatenate(([0], np.cumsum(width * (BLOCK // 64))))
    packed = np.zeros(starts[-1], "<u8")
    for w in np.unique(width[width > 0]).tolist():
        some = np.flatnonzero(width == w)
        bits = _pack_bits((excess[some] & limit[some]).reshape(-1, 64), w)
        packed[starts[some][:, None] + np.arange(w * (BLOCK // 64))] = bits.reshape(len(some), -1)
    return (low.astype("<u4"), width.astype(np.uint8), large.sum(axis=1).astype("<u4"),
            np.nonzero(large)[1].astype("<u2"), excess[large].astype("<u4"), packed)


def unpack(low, width, exceptions, places, differences, packed) -> np.ndarray:
    """The ids of whole blocks; takes what ``pack`` returns."""
    out = np.zeros((len(low), BLOCK), np.uint32)
    starts = np.concatenate(([0], np.cumsum(width.astype(np.int64) * (BLOCK // 64))))
    for w in np.unique(width[width > 0]).tolist():
        some = np.flatnonzero(width == w)
        bits = packed[starts[some][:, None] + np.arange(w * (BLOCK // 64))].reshape(-1, w)
        out[some] = _unpack_bits(bits, w).reshape(len(some), BLOCK)
    out[np.repeat(np.arange(len(low)), exceptions), places] = differences
    return (out + low[:, None]).ravel()


#: Sections of a file after the magic and their lengths, in order.
SECTIONS = (("known", "u1"), ("doc_id", "<i8"), ("start", "<u8"), ("low", "<u4"), ("width", "u1"),
            ("exceptions", "<u4"), ("places", "<u2"), ("differences", "<u4"), ("packed", "<u8"))


def write_file(folder: str, doc_ids: list[int | None], ids: list[bytes]) -> str:
    """Writes one file of documents and returns its path."""
    joined = np.frombuffer(b"".join(ids), "<u4")
    slices = [pack(joined[at:at + PACK_IDS]) for at in range(0, len(joined), PACK_IDS)]
    low, width, exceptions, places, differences, packed = map(np.concatenate, zip(*slices))
    values = {"known": [d is not None for d in doc_ids], "doc_id": [d or 0 for d in doc_ids],
              "start": np.cumsum([0, *(len(x) // 4 for x in ids)]), "low": low, "width": width,
              "exceptions": exceptions, "places": places, "differences": differences, "packed": packed}
    arrays = [np.asarray(values[name], kind) for name, kind in SECTIONS]
    path, out = create(folder, ".ids")
    with out:
        out.write(MAGIC + np.array([len(a) for a in arrays], "<u8").tobytes())
        for a in arrays:
            out.write(a.tobytes())
    return path


class TokenFile:
    """A written file; ``ids(start, stop)`` reads only the blocks that hold the range."""

    def __init__(self, path: str):
        self.file = open_file(path)
        head = self.file.read(len(MAGIC) + 8 * len(SECTIONS))
        if head[:len(MAGIC)] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        at = len(head)
        self.at: dict[str, int] = {}
        for (name, kind), n in zip(SECTIONS, np.frombuffer(head, "<u8", offset=len(MAGIC)).tolist()):
            self.at[name] = at
            size = n * np.dtype(kind).itemsize
            if name in ("known", "doc_id", "start", "low", "width", "exceptions"):
                self.file.seek(at)
                setattr(self, name, np.frombuffer(self.file.read(size), kind))
            at += size
        self.word = np.concatenate(([0], np.cumsum(self.width.astype(np.int64) * (BLOCK // 64))))
        self.first_exception = np.concatenate(([0], np.cumsum(self.exceptions.astype(np.int64))))

    def _read(self, name: str, start: int, stop: int) -> bytes:
        size = np.dtype(dict(SECTIONS)[name]).itemsize
        self.file.seek(self.at[name] + size * start)
        return self.file.read(size * (stop - start))

    def ids(self, start: int, stop: int) -> np.ndarray:
        a, b = start // BLOCK, -(-stop // BLOCK)
        e, f = int(self.first_exception[a]), int(self.first_exception[b])
        found = unpack(self.low[a:b], self.width[a:b], self.exceptions[a:b], np.frombuffer(self._read("places", e, f), "<u2"),
                       np.frombuffer(self._read("differences", e, f), "<u4"), np.frombuffer(self._read("packed", int(self.word[a]), int(self.word[b])), "<u8"))
        return found[start - a * BLOCK:stop - a * BLOCK]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", special: bool = True) -> DataFrame:
    """Encodes and writes all documents in ascending order of id; returns the list of files.

    The list has ``path, part, number, docs, ids`` and ``start``, the number of
    ids in all files before.  Every document ends with ``end_id``, so null and
    empty texts have one id.  Null ids come first; rows that repeat an id are
    written one after the other; other columns are ignored.  Without documents
    there are no files.  Strings of special tokens inside a text become these
    tokens, as the tokenizer has it by default; ``special=False`` keeps them as ordinary text.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer, special), struct.pack("<I", end_id)
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = number = 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"path": write_file(folder, doc_ids, ids), "number": number,
                                                "docs": len(ids), "ids": size}])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(words.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= FILE_IDS:
                    yield close()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "path string, number long, docs long, ids long").select(
        "path", F.spark_partition_id().alias("part"), "number", "docs", "ids")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    listing = f"{folder}/files.parquet"
    files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(listing)
    return spark.read.parquet(listing)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in the files: ``doc_id, start, n_tokens, ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                edges = file.start.astype(np.int64)
                raw = file.ids(0, int(edges[-1])).astype("<u4").tobytes()
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(edges.tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_id, mask=file.known == 0), pa.array(edges[:-1] + start),
                     pa.array(np.diff(edges)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    total = files.agg(F.sum("ids")).first()[0] or 0
    spread = files.select("path", "start").repartitionByRange(total // READ_IDS + 1, "start")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_report(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Writes the documents as token files in the shared working folder and reads every document back."""
    return read_token_files(write_token_files(docs, tokenizer, new_work_dir(spark, "tokens"), end_id))
