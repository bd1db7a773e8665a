"""Finds credentials in texts: fixed patterns plus sliding-window entropy.

Three patterns find assignments to password-like names, cloud access keys and
long hexadecimal runs.  Beyond those, every long unbroken string is a candidate
for an entropy test: a window slides over it, character counts are updated by
the one character that enters and the one that leaves, and the Shannon entropy
follows from the counts.  Windows over a hexadecimal candidate are held to a
lower threshold than windows over a mixed alphabet, whose random strings reach
higher values.  Stretches on the allow list (UUIDs, placeholders, integrity
hashes) are cut out first, and what is left of the candidate is tested, so that
a harmless part cannot hide a key next to it.

Everything is a column expression on the row that holds the text: no shuffle,
and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import whole_text

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Order of kinds whose spans start at the same place.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Bits per character from which a window counts as random.
HEX_BITS = 3.0
MIXED_BITS = 3.8
#: Stretches of a candidate that are no secret; what stands before and after them is tested on its own.
ALLOWED = (
    r"(.)\1{7,}",
    r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z+])(?i:[0-9a-z+]*?(?:example|placeholder|changeme|dummy)[0-9a-z+]*)",
    r"^sha(?:1|256|384|512)-[0-9A-Za-z+/]+=*",
    r"(?i:abcdefgh(?:ijklmnop(?:qrstuvwxyz)?)?|0?12345678(?:90?)?)",
)


def _running_totals(values: Column, block: int = 256) -> Column:
    """Prefix sums of an array of integers.

    The sums are built block by block, so that a text with very many matches
    costs little more than time in proportion to their number.
    """
    def sums(items: Column, start: Column) -> Column:
        return F.slice(F.reduce(
            items, F.array(start.cast("int")),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x))), 2, F.size(items))

    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(block)),
                         lambda i: F.slice(values, i, block))
    ends = sums(F.transform(blocks, lambda b: F.reduce(b, F.lit(0), lambda a, x: a + x)), F.lit(0))
    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(F.flatten(F.transform(
        blocks, lambda b, k: sums(b, F.when(k == 0, 0).otherwise(F.get(ends, k - 1))))))


def _matches(df: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Adds ``name``: array of (start, hit) of all non-overlapping matches, in code points.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = F.col(text).rlike(pattern)
    df = df.withColumns({
        "_hit": F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
        "_gap": F.when(found, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>")),
    })
    df = df.withColumn("_end", _running_totals(F.transform(
        F.col("_hit"), lambda h, i: F.length(h) + F.length(F.get("_gap", i)))))
    return df.withColumn(name, F.zip_with("_hit", "_end", lambda h, e: F.struct(
        (e - F.length(h)).alias("start"), h.alias("hit")))).drop("_hit", "_gap", "_end")


def _without(match: Column, pattern: str) -> Column:
    """The pieces of a (start, hit) around all matches of ``pattern``, as (start, hit)."""
    hit = match["hit"]
    whole = F.array(F.struct(match["start"].alias("start"), hit.alias("hit")))
    if not pattern:
        return whole
    pieces = F.split(hit, pattern, -1)
    ends = _running_totals(F.zip_with(
        F.slice(pieces, 1, F.size(pieces) - 1), F.regexp_extract_all(hit, F.lit(pattern), F.lit(0)),
        lambda piece, out: F.length(piece) + F.length(out)))
    return F.when(~hit.rlike(pattern), whole).otherwise(F.zip_with(
        pieces, F.concat(F.array(F.lit(0)), ends),
        lambda piece, at: F.struct((match["start"] + at).alias("start"), piece.alias("hit"))))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
        (m["start"] + F.length(m["hit"])).alias("end"), F.lit(kind).alias("kind")))


def _term(count: Column) -> Column:
    """count * log2(count), zero for zero."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def random_stretch(text: Column, bits: Column, window: int = WINDOW) -> Column:
    """(first, last) end positions of windows with at least ``bits`` of entropy per character.

    Both are -1 if no window reaches it.  The characters must be ASCII.
    """
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))

    def step(codes: Column, acc: Column, i: Column) -> Column:
        entering = F.get(codes, i)
        leaving = F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(-1))
        gone = F.when(i >= window, F.get(acc["counts"], leaving)).otherwise(F.lit(0))
        here = F.get(acc["counts"], entering) - F.when(entering == leaving, 1).otherwise(0)
        total = (acc["total"] - _term(gone) + _term(gone - 1) - _term(here) + _term(here + 1))
        hot = (i >= window - 1) & (F.log2(F.lit(float(window))) - total / window >= bits)
        return F.struct(
            F.transform(acc["counts"], lambda c, k: c + F.when(k == entering, 1).otherwise(0)
                        - F.when(k == leaving, 1).otherwise(0)).alias("counts"),
            total.alias("total"),
            F.when(hot & (acc["first"] < 0), i).otherwise(acc["first"]).alias("first"),
            F.when(hot, i).otherwise(acc["last"]).alias("last"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    folded = F.transform(F.array(codes), lambda cs: F.reduce(
        F.sequence(F.lit(0), F.size(cs) - 1), start, lambda acc, i: step(cs, acc, i),
        lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last"))))
    return folded[0]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, order, end, kind).

    Positions count code points, the end is exclusive, and the array is sorted
    by start, then by kind in the order of ``KINDS``.  Spans of different kinds
    may overlap.  A null or empty text has no spans; repeated rows each give a
    row; other columns are ignored.
    """
    df = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("_text"))
    df = _matches(df, "_text", ASSIGN, "_assign")
    df = df.withColumn("_assign", F.filter("_assign", lambda m: F.length(
        F.regexp_extract(m["hit"], ASSIGN, 2)) >= 6))
    df = _matches(df, "_text", ACCESS, "_access")
    df = _matches(df, "_text", HEX, "_hex")
    df = _matches(df, "_text", CANDIDATE, "_candidate").drop("_text")

    df = df.withColumn("_candidate", F.filter(
        F.flatten(F.transform("_candidate", lambda m: _without(m, "|".join(allowed)))),
        lambda m: (F.length(m["hit"]) >= WINDOW) & m["hit"].rlike("[A-Za-z]")))
    df = df.withColumn("_stretch", F.transform("_candidate", lambda m: F.struct(
        m["start"].alias("start"),
        random_stretch(m["hit"], F.when(m["hit"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS)
                       .otherwise(MIXED_BITS)).alias("at"))))
    entropy = F.transform(F.filter("_stretch", lambda m: m["at"]["first"] >= 0), lambda m: F.struct(
        (m["start"] + m["at"]["first"] - (WINDOW - 1)).alias("start"),
        F.lit(KINDS.index("entropy")).alias("order"),
        (m["start"] + m["at"]["last"] + 1).alias("end"), F.lit("entropy").alias("kind")))
    return df.select("doc_id", F.array_sort(F.concat(
        _spans(F.col("_assign"), "assign"), _spans(F.col("_access"), "access"),
        _spans(F.col("_hex"), "hex"), entropy)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each fixed pattern, their digest, and all spans as text."""
    spans = secret_spans(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return spans.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
