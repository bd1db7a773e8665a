"""Streaming jobs over whole export files on the feed topics.

Each message carries one export file: a header line, then records.  Files
are cut into lines inside the row (``posexplode``), headers dropped, and the
lines parsed in quarantine mode.

* ``start_document_landing``: both feeds landed as minute-partitioned
  Parquet tables (raw samples and nested summaries), one checkpointed sink
  per feed and per reject table.
* ``start_entity_ratios``: hourly owner totals kept as streaming state across
  batches (an hour split over batches is reported once, with its running
  totals); each batch's changed totals are written under its batch id.
* ``start_interface_ratios``: stateless; each batch writes its parsed record
  count, its own partial totals per hour and interface, and its ratio rows.
  The totals over the whole topic are the sums of the partials.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkpulse.functions.numbers import sum_as_long
from linkpulse.functions.time import hour_end_from_millis, minute_path_of
from linkpulse.operators import summaries as S
from linkpulse.operators.framing import explode_text_lines
from linkpulse.operators.parsing import nest_raw, nest_summaries, parse_raw_lines, parse_summary_stream_lines
from linkpulse.schemas import (
    CALENDAR,
    INTERFACE_SUMMARIES_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_FEED,
    RAW_SAMPLES_SCHEMA,
    SUMMARY_FEED,
)
from linkpulse.session import new_work_dir
from linkpulse.sinks import by_minute, write_text_report
from linkpulse.sources.messages import read_message_file_stream
from linkpulse.sources.tables import stream_path
from linkpulse.streaming.common import (
    CATCH_UP,
    LIVE_TRIGGER,
    finish,
    latest_per_key,
    read_written,
    with_trigger,
    write_batch,
)

MESSAGE_ID = ("topic", "partition", "offset")


def file_lines(messages: DataFrame) -> DataFrame:
    """Data lines of whole-file messages: topic, partition, offset, line, value."""
    docs = messages.where(F.col("value").isNotNull())
    return explode_text_lines(docs, text="value", keep=MESSAGE_ID).withColumnRenamed("pos", "line")


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: str, partition_by=()) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start(path)


@dataclass(frozen=True)
class DocumentLandingPaths:
    raw: str
    summaries: str
    raw_rejects: str
    summary_rejects: str
    checkpoint: str


def start_document_landing(messages: DataFrame, paths: DocumentLandingPaths,
                           trigger: str = LIVE_TRIGGER) -> list[StreamingQuery]:
    """Lands raw-feed and summary-feed files as two minute-partitioned tables."""
    raw_lines = file_lines(messages.where(F.col("topic") == RAW_FEED))
    raw = parse_raw_lines(raw_lines, on_error="quarantine", carry=(*MESSAGE_ID, "line"))
    summary_lines = file_lines(messages.where(F.col("topic") == SUMMARY_FEED))
    summ = parse_summary_stream_lines(summary_lines, on_error="quarantine", carry=(*MESSAGE_ID, "line"))
    ck = paths.checkpoint
    queries = [
        _sink(nest_raw(by_minute(raw.records, "eventtime")), paths.raw, f"{ck}/raw", trigger, CALENDAR),
        _sink(raw.rejects, paths.raw_rejects, f"{ck}/raw_rejects", trigger),
        _sink(nest_summaries(by_minute(summ.records, "eventtime")), paths.summaries, f"{ck}/summary",
              trigger, CALENDAR),
        _sink(summ.rejects, paths.summary_rejects, f"{ck}/summary_rejects", trigger),
    ]
    for q in queries:
        finish(q, trigger)
    return queries


def landed_minute_counts(spark: SparkSession, paths: DocumentLandingPaths) -> DataFrame:
    """Rows landed per feed and minute directory."""
    def per_path(path: str, feed: str, schema: StructType) -> DataFrame:
        landed = read_written(spark, path, schema)
        return landed.groupBy(F.lit(feed).alias("feed"), minute_path_of(*CALENDAR).alias("path")).agg(
            F.count(F.lit(1)).alias("n"))
    return per_path(paths.raw, "raw", RAW_SAMPLES_SCHEMA).unionByName(
        per_path(paths.summaries, "summary", INTERFACE_SUMMARIES_SCHEMA))


def _summary_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid summary records with the end of their hour, and the rejected lines."""
    parsed = parse_summary_stream_lines(lines, on_error="quarantine", carry=(*MESSAGE_ID, "line"))
    return parsed.records.withColumn("hour_end", hour_end_from_millis("eventtime")), parsed.rejects


def _summary_lines(messages: DataFrame) -> DataFrame:
    return file_lines(messages.where(F.col("topic") == SUMMARY_FEED))


def _totals(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        sum_as_long("num_samples").alias("num_samples"),
        *[sum_as_long(c).alias(c) for c in S.INBOUND],
    )


@dataclass(frozen=True)
class RatioPaths:
    totals: str
    checkpoint: str
    batch_counts: str | None = None
    batch_ratios: str | None = None

    @property
    def rejects(self) -> str:
        """Where rejected lines go."""
        return f"{self.totals}_rejects"


def start_entity_ratios(messages: DataFrame, paths: RatioPaths, trigger: str = LIVE_TRIGGER,
                        watermark: str | None = None) -> list[StreamingQuery]:
    """Running hourly owner totals across batches, written as they change; returns the queries of totals and rejects.

    Without ``watermark`` every hour stays open, so late files still count.
    With one (for example ``"1 day"``) hours older than the watermark are
    closed and their state dropped, which bounds the state of a long-lived
    job at the price of ignoring files later than that.
    """
    records, rejects = _summary_records(_summary_lines(messages))
    set_aside = _sink(rejects, paths.rejects, f"{paths.checkpoint}/rejects", trigger)
    keys = list(S.ENTITY_HOUR)
    if watermark:
        records = records.withColumn("_hour", F.timestamp_seconds("hour_end")).withWatermark("_hour", watermark)
        keys = ["_hour", *keys]
    totals = _totals(records, keys)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("_hour"), paths.totals, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", f"{paths.checkpoint}/totals"))
    return [finish(query, trigger) for query in (with_trigger(writer, trigger).start(), set_aside)]


def _totals_schema(spark: SparkSession, keys) -> StructType:
    """Schema of the totals that a ratio job writes."""
    records, _ = _summary_records(_summary_lines(spark.createDataFrame([], MESSAGE_SCHEMA)))
    return _totals(records, keys).withColumn("batch_id", F.lit(0).cast("long")).schema


def latest_totals(spark: SparkSession, path: str, keys) -> DataFrame:
    """The last written running totals of every key."""
    return latest_per_key(read_written(spark, path, _totals_schema(spark, keys)), keys)


def start_interface_ratios(messages: DataFrame, paths: RatioPaths, trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Per batch: parsed record count, partial totals, ratio rows per hour and interface, and rejected lines.

    The topic is read once; a batch's lines are kept while its results are written.
    """
    keys = list(S.INTERFACE_HOUR)

    def per_batch(lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        records, rejects = _summary_records(lines)
        batch = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(rejects, paths.rejects, batch_id)
            if paths.batch_counts:
                count = batch.agg(F.count(F.lit(1)).alias("n_records")).withColumn("batch_id", F.lit(batch_id))
                write_text_report(count.select("batch_id", "n_records"), f"{paths.batch_counts}/batch_id={batch_id}")
            partial = _totals(batch, keys)
            write_batch(partial, paths.totals, batch_id)
            if paths.batch_ratios:
                write_batch(S.breach_ratios(partial, keys), paths.batch_ratios, batch_id)
        finally:
            batch.unpersist()
            lines.unpersist()

    writer = _summary_lines(messages).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{paths.checkpoint}/totals")
    return finish(with_trigger(writer, trigger).start(), trigger)


def summed_totals(spark: SparkSession, path: str, keys) -> DataFrame:
    """Totals over all batches from the per-batch partials."""
    written = read_written(spark, path, _totals_schema(spark, keys))
    return written.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("num_samples", *S.INBOUND)])


# --------------------------------------------------------------------------- reports

def _file_stream(spark: SparkSession, root: str, topics) -> DataFrame:
    return read_message_file_stream(spark, stream_path(root, "feed_messages"), topics)


def document_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Lands both file feeds and returns the rows landed per feed and minute."""
    work = new_work_dir(spark, "document-landing")
    paths = DocumentLandingPaths(f"{work}/raw_samples", f"{work}/interface_summaries",
                                 f"{work}/raw_rejects", f"{work}/summary_rejects", f"{work}/checkpoint")
    start_document_landing(_file_stream(spark, root, [RAW_FEED, SUMMARY_FEED]), paths, trigger=CATCH_UP)
    return landed_minute_counts(spark, paths)


def entity_ratio_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly owner breach ratios over the whole data topic, totals spanning batches."""
    work = new_work_dir(spark, "entity-ratios")
    paths = RatioPaths(f"{work}/totals", f"{work}/checkpoint")
    start_entity_ratios(_file_stream(spark, root, [SUMMARY_FEED]), paths, trigger=CATCH_UP)
    totals = latest_totals(spark, paths.totals, S.ENTITY_HOUR)
    return S.breach_ratios(totals, S.ENTITY_HOUR)


def summary_interface_ratio_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly interface breach ratios over the whole data topic."""
    work = new_work_dir(spark, "interface-ratios")
    paths = RatioPaths(f"{work}/partials", f"{work}/checkpoint", f"{work}/batch_counts", f"{work}/batch_ratios")
    start_interface_ratios(_file_stream(spark, root, [SUMMARY_FEED]), paths, trigger=CATCH_UP)
    totals = summed_totals(spark, paths.totals, S.INTERFACE_HOUR)
    return S.breach_ratios(totals, S.INTERFACE_HOUR)
