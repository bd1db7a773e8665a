"""Shared pieces of the streaming jobs: triggers, idempotent batch writes, progress.

A streaming job either runs until stopped (a processing-time trigger, as a
live ingest does) or catches up with everything available and stops
(``"available_now"``).  Either way it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

LIVE_TRIGGER = "20 seconds"
CATCH_UP = "available_now"


def with_trigger(writer, trigger: str):
    """Applies a trigger: an interval such as ``"20 seconds"``, ``"available_now"`` or ``"once"``."""
    if trigger == CATCH_UP:
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def finish(query: StreamingQuery, trigger: str) -> StreamingQuery:
    """Waits for a catch-up run to end; a live query keeps running."""
    if trigger in (CATCH_UP, "once"):
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows under ``batch_id=N``, replacing an earlier attempt.

    ``foreachBatch`` is at-least-once: a batch replayed after a failure
    rewrites its own partition instead of adding rows.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(path))


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a job has written under ``path``; no rows if it has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(written: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the last batch that wrote each key."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return written.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "batch_id")


class IdleReports(StreamingQueryListener):
    """Calls ``report`` with the id of a query when its triggers find no new data.

    Register it with ``spark.streams.addListener``.  With ``query_id`` it listens to that query alone.
    """

    def __init__(self, report: Callable[[str], None] = print, query_id: str | None = None):
        self.report = report
        self.query_id = query_id

    def onQueryStarted(self, event) -> None:
        """Nothing to report."""

    def onQueryProgress(self, event) -> None:
        """Batches with data report themselves."""

    def onQueryIdle(self, event) -> None:
        if self.query_id in (None, str(event.id)):
            self.report(f"{event.id}: no new data")

    def onQueryTerminated(self, event) -> None:
        """Nothing to report."""
