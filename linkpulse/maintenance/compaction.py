"""Merges the small files of closed event minutes.

A live ingest adds a few files to every minute it touches, each time it writes.
Once a minute is over, this job writes its rows again as one file.  The merged
files lie in a folder that plain readers skip, next to a record of the files they
replace: ``read_minutes`` takes each row from exactly one place, and a plain read
of the table still gives every row once.  A stop before the record is written
changes nothing, and the next run starts again.

Replaced files are not deleted.  ``replaced_files`` lists them for whoever looks
after the storage; from the moment they are deleted, only ``read_minutes`` may be used.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.time import minute_path_of
from linkpulse.schemas import CALENDAR, RAW_SAMPLES_SCHEMA
from linkpulse.session import shared_root
from linkpulse.sinks.runs import RunTable

MOST_BYTES = 128 * 2**20
#: Names of the two columns that say which file a row comes from; they stay out of results.
FILE, SIZE = "_file", "_size"


def merged_table(spark: SparkSession, path: str) -> RunTable:
    """The merged files of the table at ``path``; its records name the replaced files."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SAMPLES_SCHEMA)
    return RunTable(spark, f"{path}/_merged", fields)


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``: the files whose rows were merged into others."""
    return merged_table(spark, path).records().select("key").distinct()


def _with_files(rows: DataFrame) -> DataFrame:
    return rows.withColumn(FILE, F.col("_metadata.file_path")).withColumn(SIZE, F.col("_metadata.file_size"))


def _live_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows with their file and its size, and the ``run`` that merged them, if any."""
    replaced = [r["key"] for r in replaced_files(spark, path).collect()]  # names of files, so that their rows are not read
    merged = merged_table(spark, path)
    rows = _with_files(spark.read.schema(RAW_SAMPLES_SCHEMA).parquet(path)).withColumn("run", F.lit(None).cast("string"))
    if replaced:
        rows = rows.unionByName(_with_files(merged.read()))
    return rows.where(~F.col(FILE).isin(replaced)) if replaced else rows


def read_minutes(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table by minute, from merged files where there are any."""
    return _live_rows(spark, path).drop(FILE, SIZE, "run")


def _closed(before: dt.datetime) -> Column:
    """Whether the minute of a row ends at or before a time."""
    minute = F.unix_date(F.make_date("year", "month", "day")).cast("long") * 1440 + F.col("hour") * 60 + F.col("minute")
    return F.coalesce(minute < math.floor(before.timestamp() / 60), F.lit(False))


def merge_closed_minutes(spark: SparkSession, path: str, closed_before: dt.datetime, most_bytes: int = MOST_BYTES) -> int:
    """Merges the files of every minute that ends at or before ``closed_before``; returns how many minutes changed.

    A minute gets more than one file only where one would exceed ``most_bytes``.
    Minutes that have few enough files, and those merged before that got no new
    file since, stay as they are.  Run one such job at a time per table.
    """
    shared_root(spark)
    rows = _live_rows(spark, path).where(_closed(closed_before))
    files = rows.select(*CALENDAR, FILE, SIZE, "run").distinct()
    parts = F.ceil(F.sum(SIZE) / most_bytes)
    chosen = files.groupBy(*CALENDAR).agg(parts.alias("_parts"), F.count(F.lit(1)).alias("_n"), F.count_if(F.col("run").isNull()).alias("_new")).where(
        (F.col("_n") > F.col("_parts")) & (F.col("_new") > 0)).select(*CALENDAR, "_parts").checkpoint()
    changed = chosen.count()
    if changed:
        data = [c for c in rows.columns if c not in (FILE, SIZE, "run")]
        share = F.pmod(F.xxhash64(*data), F.col("_parts"))  # deals a large minute to several tasks
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        merged = rows.join(chosen, list(CALENDAR)).repartition(tasks, *CALENDAR, share).select(*data)
        replaced = files.join(chosen, list(CALENDAR), "left_semi").select(FILE)
        merged_table(spark, path).add(merged, replaced, CALENDAR)
    return changed


def minute_files(spark: SparkSession, path: str, closed_before: dt.datetime) -> DataFrame:
    """One row per minute: ``path, n`` rows, ``closed``, and ``n_files`` where it is closed."""
    per_file = _live_rows(spark, path).groupBy(*CALENDAR, FILE).agg(F.count(F.lit(1)).alias("n"))
    closed = _closed(closed_before)
    return per_file.groupBy(*CALENDAR).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")).select(
        minute_path_of(*CALENDAR).alias("path"), "n", closed.alias("closed"), F.when(closed, F.col("files")).alias("n_files"))
