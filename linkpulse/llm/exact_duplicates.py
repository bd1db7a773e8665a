"""Groups documents whose normalized texts are identical, by naming blocks.

A text is cut into blocks of fixed size.  Each distinct block gets an integer
name; then adjacent names are paired and each distinct pair gets a name, until
one name is left per document.  Two documents have the same length in blocks
and the same last name exactly if their texts are equal.

A name starts as a 64-bit hash, so every row computes it where it is.  What
makes it collision-free is one aggregate per level: per hash, the smallest and
the largest SHA-256 digest of the contents that carry it.  Where they differ, the
contents that share the hash are sorted and numbered, and the number becomes part
of the name.  Only then is text shuffled.

Copies collapse in each task before these aggregates shuffle.  Their result is
joined back from a written table of the groups with several members: Spark
broadcasts it if its size allows, and otherwise splits the rows of a hot group over tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.text import SPACE, whole_text
from linkpulse.session import new_work_dir, shared_root

BLOCK_CHARS = 16384


def _blocks(text: Column, size: int) -> Column:
    return F.when(F.length(text) <= size, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _numbered(items: DataFrame, shared: DataFrame, content: str) -> DataFrame:
    """Numbers, from 0 in sort order, the contents of every hash that several contents share."""
    order = Window.partitionBy("hash").orderBy(content)
    return (items.join(shared, "hash", "left_semi").distinct()
            .withColumn("number", F.row_number().over(order) - 1))


def _named(level: DataFrame, content: str, hashed: Callable[[Column], Column]) -> DataFrame:
    """Replaces ``contents`` (an array per row) by ``names``, an array of (hash, number)."""
    with_hash = level.withColumn("contents", F.transform("contents", lambda c: F.struct(
        hashed(c).alias("hash"), c.alias(content))))
    items = with_hash.select(F.explode("contents").alias("c")).select("c.*")
    digests = items.select("hash", F.unhex(F.sha2(F.col(content).cast("string"), 256)).alias("digest"))
    spans = digests.groupBy("hash").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    shared = spans.where(F.col("low") != F.col("high")).select("hash").checkpoint()
    if shared.isEmpty():
        return with_hash.withColumn("names", F.transform("contents", lambda c: F.struct(
            c["hash"].alias("hash"), F.lit(0).alias("number")))).drop("contents")
    rows = with_hash.select("row", F.posexplode("contents").alias("at", "c")).select("row", "at", "c.*")
    names = rows.join(_numbered(items, shared, content), ["hash", content], "left").groupBy("row").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "hash", F.coalesce("number", F.lit(0)).alias("number")))),
        lambda x: F.struct(x["hash"].alias("hash"), x["number"].alias("number"))).alias("names"))
    return with_hash.drop("contents").join(names, "row")


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_chars: int = BLOCK_CHARS,
                    hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``text_sha256``, ``blocks`` and its ``name``.

    ``blocks`` and ``name`` together identify the normalized text.  The rows are
    written to the shared working folder after the text has been read, so no
    later step reads it again.
    """
    spark = docs.sparkSession
    shared_root(spark)  # checkpoints go to the shared folder
    text = F.regexp_replace(whole_text(text_col), f"{SPACE}+", " ")
    level = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    level = level.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
                         _blocks(F.col("text"), block_chars).alias("contents"))
    level = _named(level, "block", hashed)
    path = new_work_dir(spark, "text-names")
    level.withColumn("blocks", F.size("names")).write.parquet(path)
    level = spark.read.parquet(path)
    while longest := level.where(F.size("names") > 1).agg(F.max(F.size("names"))).first()[0]:
        pairs = F.transform(F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)), lambda i: F.struct(
            F.get("names", i).alias("left"), F.get("names", i + 1).alias("right")))
        done = level.where(F.size("names") == 1)
        paired = _named(level.where(F.size("names") > 1).withColumn("contents", pairs).drop("names"), "pair",
                        lambda p: hashed(p))
        level = done.unionByName(paired.select(done.columns))
        if longest > 2:
            level = level.checkpoint()
    return level.withColumn("name", F.col("names")[0]).drop("names")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS,
                     hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space; null counts as empty.  Of equal texts the row with the
    smallest id stays (null ids come last; of rows that repeat an id, one
    stays).  Other columns are ignored.
    """
    named = text_identities(docs, id_col, text_col, block_chars, hashed)
    key = ["blocks", "name"]
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    groups = named.groupBy(*key).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    path = new_work_dir(docs.sparkSession, "text-groups")
    groups.write.parquet(path)
    alone = F.col("group_size").isNull()
    return named.join(docs.sparkSession.read.parquet(path), key, "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"), "text_sha256")
