"""Reports over the landed ``interface_summaries`` table.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from linkpulse.operators import summaries as S
from linkpulse.sources.tables import interface_summaries


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return S.from_landed(interface_summaries(spark, root))


def count_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows per owner."""
    return S.count_by_entity(_flat(spark, root))


def single_breach_count_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Summaries per owner with exactly one inbound sample above 50 %."""
    return S.single_breach_count_by_entity(_flat(spark, root))


def count_records(spark: SparkSession, root: str) -> DataFrame:
    """All summary rows."""
    return S.count_records(interface_summaries(spark, root))


def source_one_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of source '1' only, flattened."""
    return S.source_summaries(interface_summaries(spark, root), "1")


def hourly_measure_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the sorted list of (owner, counters) tuples."""
    return S.hourly_measure_lists(_flat(spark, root))


def hourly_entity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Samples and breach counters per hour and owner."""
    return S.hourly_totals(_flat(spark, root), S.ENTITY_HOUR)


def hourly_entity_totals_compat(spark: SparkSession, root: str) -> DataFrame:
    """Hourly owner totals with the compatibility counter merge (outbound 75/90 take the 50 total)."""
    return S.hourly_totals(_flat(spark, root), S.ENTITY_HOUR, compat=True)


def hourly_entity_breach_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and owner, the share of inbound samples above 50, 75 and 90 %."""
    totals = S.hourly_totals(_flat(spark, root), S.ENTITY_HOUR)
    return S.breach_ratios(totals, S.ENTITY_HOUR)


def hourly_entity_ratios_ieee(spark: SparkSession, root: str) -> DataFrame:
    """The owner ratios with IEEE division by zero (infinity or NaN, never null)."""
    totals = S.hourly_totals(_flat(spark, root), S.ENTITY_HOUR)
    return S.breach_ratios(totals, S.ENTITY_HOUR, ieee=True)


def hourly_interface_totals(spark: SparkSession, root: str) -> DataFrame:
    """Samples and breach counters per hour and interface, speed included."""
    return S.hourly_totals(_flat(spark, root), S.INTERFACE_HOUR)


def hourly_interface_breach_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and interface, the share of inbound samples above 50, 75 and 90 %."""
    totals = S.hourly_totals(_flat(spark, root), S.INTERFACE_HOUR)
    return S.breach_ratios(totals, S.INTERFACE_HOUR)


def merge_breach_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counter tuples added per interface over the whole period."""
    return S.merge_breach_counters(_flat(spark, root))


def interface_speed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Interfaces with more than one link speed in an hour."""
    return S.interface_speed_changes(_flat(spark, root))


def worst_interfaces_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the five interfaces with the highest inbound >50 % share."""
    return S.worst_interfaces_per_hour(_flat(spark, root), 5)


def group_summary_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per event minute, the sorted list of its summaries."""
    return S.group_summary_by_minute(interface_summaries(spark, root))


def owner_range_breach_report(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 3, 2, 22, 30),
                              end: dt.datetime = dt.datetime(2026, 3, 4, 6, 15)) -> DataFrame:
    """Inbound breach ratios per owner over a stretch of time (UTC, end exclusive)."""
    return S.owner_range_breach_report(interface_summaries(spark, root), start, end)


def owner_canonical_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly inbound breach ratios per owner with all spellings folded into one."""
    return S.owner_canonical_rollup(_flat(spark, root))
