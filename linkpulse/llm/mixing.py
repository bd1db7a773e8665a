"""Mixes sources to target weights, measured in words.

Each source gets a share of the words by its weight, up to a number of repeats.
A share above the source's own size takes every document a whole number of
times first; what is left is a weighted sample without replacement: every
document draws an exponential key, divided by its quality weight, and the
smallest keys are taken until the words are used up.

A large source is never sorted in one task.  Its keys fall into buckets whose
word sums are added up first; only the bucket in which the budget runs out is
sorted.  Whole documents are taken, so the sum stops short of the target; the
one document that fits the rest best closes the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.text import whole_text, word_count
from linkpulse.session import new_work_dir

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BUCKETS = 4096
#: Up to this many sources, tables with a row per source are sent to every task.
FEW_SOURCES = 100_000
#: Quality label: weight in the sampling; documents without a label weigh 1.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``: the words to take from each source.

    Sources in order of name (code points, null last) weigh ``weights`` in
    turn.  The targets add up to all words.  None exceeds ``most`` times its
    source's size; what is cut off is shared out again by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sized = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double"))
    limit = most * F.col("source_size").cast("double")
    level = 0.0  # words per unit of weight
    while True:
        # Sources at their limit keep it, the others share the rest.
        full = limit <= F.lit(level) * F.col("weight")
        total, fixed, shared = sized.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        after = (total - fixed) / shared if shared else level
        if not after > level:
            return sized.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = after


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential variable with the weight as its rate, fixed by id and seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def _with_source(rows: DataFrame, per_source: DataFrame, sources: int, how: str = "inner") -> DataFrame:
    """Adds columns known per source, without gathering the rows of a large source in one task."""
    return rows.join(F.broadcast(per_source) if sources <= FEW_SOURCES else per_source, "source_no", how)


def _cut_keys(docs: DataFrame, plan: DataFrame, sources: int, buckets: int) -> DataFrame:
    """Per source the largest key of the sample, and the key of the document that closes the gap."""
    bucket = F.floor(buckets * F.col("key") / (1 + F.col("key")))
    keyed = _with_source(docs, plan.select("source_no", "rest").where("rest > 0"), sources).withColumn("bucket", bucket)
    sums = keyed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source_no").orderBy("bucket")
    sums = sums.withColumn("through", F.sum("words").over(order)).join(plan.select("source_no", "rest"), "source_no")
    last = (sums.where(F.col("through") > F.col("rest")).groupBy("source_no")
            .agg(F.min("bucket").alias("last"), F.min(F.col("through") - F.col("words")).alias("before")))
    inside = _with_source(keyed, last, sources).where(F.col("bucket") == F.col("last"))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source_no").orderBy("key"))
    cut = inside.withColumn("taken", taken).where(F.col("taken") <= F.col("rest")).groupBy("source_no").agg(
        F.max("key").alias("key_in_last"), F.max("taken").alias("taken"))
    cuts = last.join(cut, "source_no", "left").select(
        "source_no", "last", F.coalesce("key_in_last", F.lit(-1.0)).alias("key_in_last"), F.coalesce("taken", "before").alias("taken"))
    gap = F.col("rest") - F.col("taken")
    beyond = _with_source(keyed, cuts, sources).where(
        (F.col("bucket") > F.col("last")) | (F.col("bucket") == F.col("last")) & (F.col("key") > F.col("key_in_last")))
    closing = beyond.where(F.abs(gap - F.col("size")) < gap).groupBy("source_no").agg(
        F.min(F.struct(F.abs(gap - F.col("size")), "key")).alias("closing"))
    return cuts.join(closing, "source_no", "left").select("source_no", "last", "key_in_last", F.col("closing.key").alias("closing"))


def mix(docs: DataFrame, labels: DataFrame, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """How often to take each document: ``doc_id, size, source_size, target, copies, taken``.

    ``docs`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality``;
    other columns are ignored.  ``size`` counts the words of the text, zero for
    null.  ``taken`` is size times copies.  The same rows and seed give the
    same mix.  Rows that repeat an id are taken or left together; a null id
    draws like any other; a source without words takes nothing.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mix")
    quality = F.create_map(*[F.lit(x) for pair in QUALITY_WEIGHTS.items() for x in pair])
    weight = F.coalesce(quality[F.col("quality").cast("int")], F.lit(1.0))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    (docs.select("doc_id", "source", word_count(whole_text("text")).alias("size"))
     .join(known, "doc_id", "left")
     .select("doc_id", "source", "size", sampling_key(F.col("doc_id"), weight, seed).alias("key"))
     .write.parquet(f"{folder}/sizes"))
    rows = spark.read.parquet(f"{folder}/sizes")
    source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    sources = plan.count()
    known = F.broadcast(plan) if sources <= FEW_SOURCES else plan
    numbered = rows.join(known, rows["source"].eqNullSafe(known["source"])).select(
        "doc_id", "size", "key", "source_no", "source_size", "target", "epochs")
    cuts = _cut_keys(numbered.select("source_no", "size", "key"), plan, sources, buckets)
    bucket = F.floor(buckets * F.col("key") / (1 + F.col("key")))
    sampled = (bucket < F.col("last")) | (bucket == F.col("last")) & (F.col("key") <= F.col("key_in_last")) | (F.col("key") == F.col("closing"))
    copies = (F.col("epochs") + F.when(sampled, 1).otherwise(0)).cast("int")
    return _with_source(numbered, cuts, sources, "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    copies = mix(docs, labels).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    both = docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]))
    return both.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), copies["copies"])).alias("copy")).select(
        *[docs[c] for c in docs.columns])
