"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Documents link when their 64-bit fingerprints differ in at most ``distance``
bits.  The search uses a hierarchical index.  Its top level splits the 64 bits
into ``distance + 4`` fields: two fingerprints within the distance agree in at
least four whole fields, so for each choice of four the fingerprints that share
the masked bits form one node.  The bits left free bound how many distinct
fingerprints a node can hold.  Below it the members are sorted by Gray rank,
which puts similar bit patterns side by side, and runs of 16 form nodes, runs
of 16 nodes the next level, and so on.  A node keeps the bits that all its
members share and its ancestors do not have yet.  A search goes down the levels
and adds up the differing bits; once the sum passes the distance, the whole
node is dropped.

Only distinct fingerprints enter the index, so exact copies cost nothing.  Each
task hands on a spanning set of the links it found, never all pairs of a group,
and the groups are then joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import whole_text
from linkpulse.session import new_work_dir, shared_root

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
FAN_OUT = 16
#: Fingerprints searched for at a time, and rows gathered before a search starts.
QUERIES = 2048
ROWS = 1 << 17


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: each bit is set if more than half of the shingle hashes have it.

    A-Z are lower-cased; words lie between ASCII white space; repeated shingles
    count each time.  With fewer words than a shingle the whole sequence is
    hashed; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - width + 1)
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(width, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, n)
    # Count the values of each of the eight bytes, then the bits from the counts.
    lanes = hashes.view(np.uint8).reshape(n, 8) + np.arange(8, dtype=np.uint16) * 256
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
    ones = counts @ BYTE_BITS
    return int.from_bytes(np.packbits((2 * ones > n).ravel(), bitorder="little").tobytes(), "little")


#: Bits of each byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint ``bits`` as a signed 64-bit integer; null texts count as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(x.as_py(), width) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, bits long")


def simhash_column(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of each text as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(x.encode(), width) for x in texts), np.uint64, len(texts)).view(np.int64))

    return compute(whole_text(text))


def node_masks(distance: int = DISTANCE) -> list[int]:
    """Masks of the top nodes; fingerprints within the distance agree under at least one."""
    fields = distance + 4
    edges = [64 * i // fields for i in range(fields + 1)]
    field = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(field, fields - distance)]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each pattern in the reflected Gray code."""
    out = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


def _index(bits: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the roots (one per group) to the fingerprints: shared mask, pattern, first child, children.

    ``bits`` are sorted by group and Gray rank.
    """
    full = np.full(len(bits), ~np.uint64(0))
    levels = [(full, bits, np.zeros(len(bits), np.int64), np.zeros(len(bits), np.int64))]
    while True:
        mask, pattern, _, _ = levels[-1]
        new = np.concatenate(([True], group[1:] != group[:-1]))
        if new.all():
            break
        first = np.flatnonzero(new)
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        starts = np.flatnonzero(place % FAN_OUT == 0)
        ones = np.bitwise_and.reduceat(pattern & mask, starts)
        zeros = np.bitwise_and.reduceat(~pattern & mask, starts)
        levels.append((ones | zeros, ones, starts, np.diff(np.append(starts, len(group)))))
        group = group[starts]
    return levels[::-1]


def linked_pairs(bits: np.ndarray, group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of all fingerprints of one group that differ in at most ``distance`` bits."""
    levels = _index(bits, group)
    roots = np.unique(group, return_inverse=True)[1]
    last = [np.arange(len(bits))]  # last fingerprint below each node
    for _, _, start, children in levels[-2::-1]:
        last.append(last[-1][start + children - 1])
    last = last[::-1]
    at = 0
    while at < len(bits):
        query = np.arange(at, min(len(bits), at + QUERIES))
        at += QUERIES
        node, differ = roots[query], np.zeros(len(query), np.int64)
        covered = np.zeros(len(levels[0][0]), np.uint64)
        for depth, (mask, pattern, start, children) in enumerate(levels):
            new = mask & ~covered
            differ = differ + np.bitwise_count((bits[query] ^ pattern[node]) & new[node])
            near = (differ <= distance) & (last[depth][node] > query)
            query, node, differ = query[near], node[near], differ[near]
            if depth + 1 < len(levels):
                many = children[node]
                offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                covered = np.repeat(mask, children)
                query, differ = np.repeat(query, many), np.repeat(differ, many)
                node = np.repeat(start[node], many) + offset
        yield query, node


def _join_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Gives the two sides of every link the same, smallest label, in place."""
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label[label] != label).any():
            label[:] = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]


def _spanning_links(mask: np.ndarray, shared: np.ndarray, bits: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links that join the fingerprints of each node as all their pairs within the distance would."""
    order = np.lexsort((gray_rank(bits), shared, mask))
    mask, shared, bits = mask[order], shared[order], bits[order]
    group = np.cumsum(np.concatenate(([0], (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1]))))
    several = np.bincount(group)[group] > 1
    bits, group = bits[several], group[several]
    label = np.arange(len(bits))
    if len(bits):
        for left, right in linked_pairs(bits, group, distance):
            _join_labels(label, left, right)
    linked = np.flatnonzero(label != np.arange(len(bits)))
    return pa.RecordBatch.from_arrays(
        [pa.array(bits[linked].view(np.int64)), pa.array(bits[label[linked]].view(np.int64))], ["a", "b"])


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``bits`` that join the same groups as all close pairs."""
    masks = [m - (1 << 64) if m >> 63 else m for m in node_masks(distance)]
    nodes = prints.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)])).alias("node")).select("node.*", "bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def columns() -> list[np.ndarray]:
            mask, shared, bits = pa.Table.from_batches(held).columns
            return [mask.to_numpy(), shared.to_numpy(), bits.to_numpy().view(np.uint64)]

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= ROWS:
                mask, shared, bits = columns()
                # The last node may go on in the next batch.
                cut = int(np.flatnonzero((mask != mask[-1]) | (shared != shared[-1]))[-1:].sum() + 1)
                if (mask[0], shared[0]) != (mask[-1], shared[-1]):
                    yield _spanning_links(mask[:cut], shared[:cut], bits[:cut], distance)
                    held = pa.Table.from_batches(held).slice(cut).to_batches()
                rows = 0
        if held:
            yield _spanning_links(*columns(), distance)

    return (nodes.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
            .mapInArrow(search, "a long, b long"))


def connected(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with b the smallest value reachable from a, for every a that is not the smallest itself.

    Each pass hangs the larger neighbours of a value under its smallest
    neighbour, then does the same for the smaller ones, so a chain halves its
    length and a star keeps its size.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    shared_root(edges.sparkSession)  # checkpoints go to the shared folder
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        below = edges.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = low.select("a", F.col("low").alias("b")).unionByName(below).distinct().checkpoint()
    return edges


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, distance: int) -> DataFrame:
    """``doc_id, bits``, the ``root`` fingerprint of its group and ``component_id``, per document."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, width).write.parquet(path)
    rows = spark.read.parquet(path)
    first = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected(links(first.select("bits"), distance))
    rooted = first.join(roots, F.col("bits") == F.col("a"), "left").select("bits", "first", F.coalesce("b", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("bits", "root", "component_id"), "bits")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``distance`` differing bits, the document's own included.  Texts
    without words have fingerprint zero and link like any other.  Null ids are
    passed over when the smallest is chosen; repeated rows each give a row;
    other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, width, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Of each group of near-duplicates one row with the smallest id, with all its columns.

    Where rows repeat an id, also with different texts, still exactly one row
    of each group stays.  Null ids are taken only in groups without others.
    """
    found = _grouped(docs, "doc_id", "text", width, distance)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max(first).alias("stays")).where("stays")

    def having(some: DataFrame) -> DataFrame:
        return docs.join(some, docs["doc_id"].eqNullSafe(some["doc_id"]), "left_semi")

    unique = having(ids.where("n = 1").select("doc_id"))
    repeated = ids.where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return unique
    # Rows that share an id are told apart by their fingerprints.
    rows = having(repeated).select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("bits", simhash_column(F.col("doc.text"), width))
    firsts = found.where(first).select("doc_id", "bits", "root").distinct()
    one = rows.join(firsts, F.col("doc.doc_id").eqNullSafe(firsts["doc_id"]) & (rows["bits"] == firsts["bits"])).groupBy(
        "root").agg(F.first("doc").alias("doc"))
    return unique.unionByName(one.select("doc.*"))
