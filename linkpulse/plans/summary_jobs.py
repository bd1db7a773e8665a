"""Batch jobs over the summary text export (one row per text line).

``run_summary_breach_job`` is the hourly breach report: it validates every
line, aggregates once to per-(hour, owner) totals that also carry row counts,
writes them, and derives the per-owner counts and the ratio table from that
small written table instead of scanning the lines again.

``run_summary_landing_job`` converts the export to typed summaries in the
nested landed layout, partitioned by event minute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.numbers import sum_as_long
from linkpulse.operators import summaries as S
from linkpulse.operators import parsing as P
from linkpulse.schemas import COUNTERS, INTERFACE_SUMMARIES_SCHEMA
from linkpulse.session import new_work_dir
from linkpulse.sinks import write_by_minute, write_table
from linkpulse.sources.tables import summary_lines


@dataclass(frozen=True)
class BreachJobOutputs:
    hourly_totals: str
    owner_counts: str
    owner_single_breach: str
    ratios: str
    rejects: str | None


def run_summary_breach_job(lines: DataFrame, out: str, on_error: str = "fail") -> BreachJobOutputs:
    """Validates summary lines and writes the owner reports under ``out``.

    ``lines`` has ``value`` (one text line) and ``file_name``.  Outputs:
    hourly totals per owner, rows per owner, rows with exactly one inbound
    breach per owner, and the hourly inbound breach ratios per owner; under
    ``on_error="quarantine"`` also the rejected lines with file and reason.
    """
    spark = lines.sparkSession
    parsed = P.parse_summary_lines(lines, on_error=on_error, carry=("file_name",))
    hourly = parsed.records.groupBy("hour_end", "own_entity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ingt50") == 1).cast("long").alias("n_single_breach"),
        sum_as_long("num_samples").alias("num_samples"),
        *[sum_as_long(c).alias(c) for c in COUNTERS],
    )
    outputs = BreachJobOutputs(
        hourly_totals=f"{out}/hourly_owner_totals",
        owner_counts=f"{out}/owner_counts",
        owner_single_breach=f"{out}/owner_single_breach",
        ratios=f"{out}/hourly_owner_ratios",
        rejects=f"{out}/rejects" if on_error == "quarantine" else None,
    )
    write_table(hourly, outputs.hourly_totals)
    if outputs.rejects:
        write_table(parsed.rejects, outputs.rejects)
    totals = spark.read.parquet(outputs.hourly_totals)
    write_table(totals.groupBy("own_entity").agg(F.sum("n_rows").cast("long").alias("n")),
                outputs.owner_counts)
    single = totals.groupBy("own_entity").agg(F.sum("n_single_breach").cast("long").alias("n"))
    write_table(single.where(F.col("n") > 0), outputs.owner_single_breach)
    write_table(S.breach_ratios(totals, S.ENTITY_HOUR), outputs.ratios)
    return outputs


def summary_breach_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the breach report over the summary export; returns the ratio table written."""
    outputs = run_summary_breach_job(summary_lines(spark, root), new_work_dir(spark, "summary-breach"),
                                     on_error="quarantine")
    return spark.read.parquet(outputs.ratios)


def parse_summary_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid summary lines of the export in the batch layout."""
    parsed = P.parse_summary_lines(summary_lines(spark, root), on_error="quarantine", carry=("file_name",))
    return parsed.records.drop("hour_end")


def summary_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed summary lines with file and reason."""
    parsed = P.parse_summary_lines(summary_lines(spark, root), on_error="quarantine", carry=("file_name",))
    return parsed.rejects


@dataclass(frozen=True)
class LandingOutputs:
    summaries: str
    rejects: str | None


def run_summary_landing_job(lines: DataFrame, out: str, on_error: str = "fail",
                            mode: str = "append") -> LandingOutputs:
    """Lands summary lines as nested summaries under minute directories.

    Valid lines go to ``out/summaries`` (``year=/month=/day=/hour=/minute=``);
    under ``on_error="quarantine"`` malformed lines go to ``out/rejects`` with
    file name and reason.
    """
    parsed = P.parse_summary_stream_lines(lines, on_error=on_error, carry=("file_name",))
    outputs = LandingOutputs(f"{out}/summaries", f"{out}/rejects" if on_error == "quarantine" else None)
    write_by_minute(P.nest_summaries(parsed.records), outputs.summaries, mode=mode)
    if outputs.rejects:
        write_table(parsed.rejects, outputs.rejects, mode=mode)
    return outputs


def summary_text_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Lands the summary export and returns the landed rows read back, flattened."""
    outputs = run_summary_landing_job(summary_lines(spark, root), new_work_dir(spark, "summary-landing"),
                                      on_error="quarantine")
    return P.flatten_summaries(spark.read.schema(INTERFACE_SUMMARIES_SCHEMA).parquet(outputs.summaries))
