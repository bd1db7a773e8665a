"""One table of raw samples from three deliveries: bus lines, files on the bus and zipped exports.

The deliveries overlap.  Each intake takes what it has not taken yet, adds to the
minute table only the samples that it lacks, and keeps a log of what it carried:
valid lines counted per sample, malformed ones with the reason.  The log entry comes
last and names the messages or entries it covers.  An intake that was stopped
before it is repeated in full, and finds the samples it had already added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.framing import entries_of_feed, explode_text_lines
from linkpulse.operators.parsing import parse_raw_lines
from linkpulse.operators.raw import RAW_ORDER
from linkpulse.schemas import CALENDAR, RAW_FEED, RAW_FIELDS, RAW_LINE_TOPIC
from linkpulse.session import new_work_dir, shared_root
from linkpulse.sinks import by_time_range
from linkpulse.sinks.runs import RunTable
from linkpulse.sources.tables import export_entries, feed_messages

LINES, FILES, EXPORTS = DELIVERIES = ("lines", "files", "exports")
SAMPLE = ", ".join(f"{f.name} {f.dtype.simpleString()}" for f in RAW_FIELDS)


def sample_table(spark: SparkSession, folder: str) -> RunTable:
    """Every sample once, under a directory per event minute."""
    return RunTable(spark, f"{folder}/samples", f"{SAMPLE}, {' int, '.join(CALENDAR)} int")


def delivery_log(spark: SparkSession, folder: str, delivery: str) -> RunTable:
    """What a delivery carried: ``n`` valid lines per sample, or a malformed line as ``value`` with its ``reason``."""
    return RunTable(spark, f"{folder}/{delivery}", f"{SAMPLE}, n long, value string, reason string")


def _take_in(lines: DataFrame, keys: DataFrame, delivery: str, folder: str) -> None:
    spark = lines.sparkSession
    shared_root(spark)  # checkpoints go to the shared folder
    parsed = parse_raw_lines(lines.select("value"), on_error="quarantine", carry=())
    carried = parsed.records.groupBy(*CALENDAR, *RAW_ORDER).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    samples = sample_table(spark, folder)
    # Valid lines have no nulls, so plain equality finds every known sample; the calendar limits what is read.
    lacking = carried.drop("n").join(samples.read().drop("run"), [*CALENDAR, *RAW_ORDER], "left_anti")
    samples.add(by_time_range(lacking, *CALENDAR), spark.range(1).select(F.lit(delivery)), CALENDAR)
    log = carried.drop(*CALENDAR).unionByName(parsed.rejects, allowMissingColumns=True)
    delivery_log(spark, folder, delivery).add(log, keys)


def take_messages(messages: DataFrame, topic: str, delivery: str, folder: str) -> bool:
    """Takes in the messages of a topic after the last offset taken of each partition; False if there are none.

    With ``delivery="files"`` each message is a whole file, else one line.
    """
    spark = messages.sparkSession
    of_topic = messages.where(F.col("topic") == topic)
    offset = F.split("key", "/")
    taken = {r["p"]: r["o"] for r in delivery_log(spark, folder, delivery).records().select(
        offset[0].cast("int").alias("p"), offset[1].cast("long").alias("o")).groupBy("p").agg(F.max("o").alias("o")).collect()}
    last = {r["partition"]: r["o"] for r in of_topic.groupBy("partition").agg(F.max("offset").alias("o")).collect()}
    ranges = [(p, taken.get(p, -1), o) for p, o in last.items() if o > taken.get(p, -1)]  # one per partition of the topic
    if not ranges:
        return False
    new = F.broadcast(spark.createDataFrame(ranges, "partition int, after long, upto long"))
    values = of_topic.join(new, "partition").where((F.col("offset") > F.col("after")) & (F.col("offset") <= F.col("upto")))
    lines = explode_text_lines(values, "value") if delivery == FILES else values
    keys = spark.createDataFrame([(f"{p}/{o}",) for p, _, o in ranges], "key string")
    _take_in(lines, keys, delivery, folder)
    return True


def take_exports(entries: DataFrame, folder: str, feed: str = RAW_FEED) -> bool:
    """Takes in the feed's export entries whose archive and name were not taken before; False if there are none."""
    key = F.concat_ws("/", "archive", "entry")
    known = delivery_log(entries.sparkSession, folder, EXPORTS).records().select("key")
    new = entries_of_feed(entries, feed).withColumn("key", key).join(known, "key", "left_anti")
    if new.isEmpty():
        return False
    _take_in(explode_text_lines(new, "text"), new.select("key").distinct(), EXPORTS, folder)
    return True


def merged_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with the number of valid lines of each delivery that carried it."""
    logs = None
    for delivery in DELIVERIES:
        log = delivery_log(spark, folder, delivery).read().where(F.col("reason").isNull())
        log = log.select(*RAW_ORDER, *[(F.col("n") if d == delivery else F.lit(0).cast("long")).alias(f"from_{d}") for d in DELIVERIES])
        logs = log if logs is None else logs.unionByName(log)
    return logs.groupBy(*RAW_ORDER).agg(*[F.sum(f"from_{d}").alias(f"from_{d}") for d in DELIVERIES])


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``delivery, value, reason`` of every malformed line."""
    found = [delivery_log(spark, folder, d).read().where(F.col("reason").isNotNull()).select(F.lit(d).alias("delivery"), "value", "reason")
             for d in DELIVERIES]
    return found[0].unionByName(found[1]).unionByName(found[2])


def raw_delivery_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Takes in the three deliveries of the raw feed one after the other, and returns the merged samples."""
    folder, messages = new_work_dir(spark, "deliveries"), feed_messages(spark, root)
    take_messages(messages, RAW_LINE_TOPIC, LINES, folder)
    take_messages(messages, RAW_FEED, FILES, folder)
    take_exports(export_entries(spark, root), folder)
    return merged_samples(spark, folder)
