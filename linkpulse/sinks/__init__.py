"""Writers: minute-partitioned Parquet, message topics and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import MS_PER_MINUTE, floor_div
from linkpulse.schemas import CALENDAR


def by_time_range(df: DataFrame, *time_cols, partitions: int | None = None) -> DataFrame:
    """Spreads rows over tasks by ranges of event time before a partitioned write.

    Each task then holds a contiguous stretch of minutes and writes one file
    per minute it holds, instead of every task writing to every directory;
    a busy minute is split between neighbouring tasks rather than landing in
    one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *time_cols)


def by_minute(df: DataFrame, time_ms: str, spread: int = 2) -> DataFrame:
    """Deals rows of a stream to tasks by event minute, each minute to up to ``spread`` tasks.

    Unlike ranges this needs no sampling, so a batch is read and parsed once.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, floor_div(time_ms, MS_PER_MINUTE), F.pmod(F.xxhash64(*df.columns), F.lit(spread)))


def write_by_minute(df: DataFrame, root: str, mode: str = "append", levels: int = len(CALENDAR)) -> None:
    """Parquet under ``year=/month=/day=/hour=/minute=`` directories.

    The calendar values live in the directory names only.  Rows are
    range-partitioned by the calendar first, so the number of files stays
    near the number of directories.  ``levels`` below 5 stops the directory
    tree at the hour (4), day (3) and so on; the finer calendar values then
    stay as columns in the files.
    """
    if not 1 <= levels <= len(CALENDAR):
        raise ValueError("levels must be between 1 and 5")
    # The hash splits a minute that holds more than a task's share of the rows.
    df = by_time_range(df, *[F.col(c) for c in CALENDAR], F.xxhash64(*[c for c in df.columns if c not in CALENDAR]))
    df.write.mode(mode).partitionBy(*CALENDAR[:levels]).parquet(root)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_messages(df: DataFrame, target: str, kind: str = "files", acks: str = "1") -> None:
    """Sends each row ``(topic, key, value)`` to its own topic.

    ``kind="kafka"``: ``target`` is the broker list; leader-only
    acknowledgement by default.  ``kind="files"``: a captured bus, Parquet
    partitioned by topic under ``target``.
    """
    msgs = df.select("topic", "key", "value")
    if kind == "kafka":
        (msgs.write.format("kafka")
         .option("kafka.bootstrap.servers", target)
         .option("kafka.acks", acks)
         .save())
    elif kind == "files":
        msgs.write.mode("append").partitionBy("topic").parquet(target)
    else:
        raise ValueError(f"unknown message sink kind {kind!r}")


def write_text_report(df: DataFrame, path: str) -> None:
    """Replaces a text report: one line per row, fields separated by tabs."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def show_report(df: DataFrame, rows: int | None = None) -> None:
    """Prints a report to the console: every row, or the first ``rows`` and how many were left out."""
    total = df.count()
    shown = total if rows is None else min(rows, total)
    df.show(shown, truncate=False)
    if shown < total:
        print(f"{total - shown} more rows")
