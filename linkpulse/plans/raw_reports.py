"""Reports over the landed ``raw_samples`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators import anomalies, billing, capacity, congestion, outages, reconciliation
from linkpulse.operators import owners as O
from linkpulse.operators import raw as R
from linkpulse.session import new_work_dir
from linkpulse.sinks import write_table
from linkpulse.sources.tables import interface_summaries, raw_samples, read_table


def raw_time_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Calendar values and minute path of every sample."""
    return R.raw_time_partitions(raw_samples(spark, root))


def count_records_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Samples per event-minute directory (24-hour clock)."""
    return R.count_records_per_minute(raw_samples(spark, root))


def count_records_per_minute_12h(spark: SparkSession, root: str) -> DataFrame:
    """Samples per event-minute directory on a 12-hour clock."""
    return R.count_records_per_minute(raw_samples(spark, root), clock=12)


def count_minute_groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event-minute directories."""
    return R.count_minute_groups(raw_samples(spark, root))


def group_raw_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Each minute's samples in sorted order, one row per position."""
    return R.group_raw_by_minute(raw_samples(spark, root))


def raw_hourly_interface_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-interface summaries rolled up from raw samples."""
    return R.raw_hourly_interface_rollup(raw_samples(spark, root))


def raw_hourly_util_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th percentile utilization per interface and hour."""
    return R.raw_hourly_util_percentiles(raw_samples(spark, root))


def interface_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per interface and day: samples, peak and 95th percentile utilization."""
    return R.interface_daily_peaks(raw_samples(spark, root))


def error_discard_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Errors and discards per interface and hour."""
    return R.error_discard_hourly_totals(raw_samples(spark, root))


def top_hosts_by_samples(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hosts with the most samples."""
    return R.top_hosts_by_samples(raw_samples(spark, root), 20)


def distinct_interfaces_per_entity_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct interfaces per owner and hour."""
    return R.distinct_interfaces_per_entity_approx(raw_samples(spark, root))


def raw_util_threshold_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Hosts and 60-second periods with mean inbound utilization above 50 %."""
    return R.raw_util_threshold_alarms(raw_samples(spark, root), 60, 50.0)


def owner_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Owner names spelled differently only by case, white space or Unicode form."""
    raw_owners = raw_samples(spark, root).select(F.col("baseinfo.owning_entity"))
    summary_owners = interface_summaries(spark, root).select(F.col("baseinfo.own_entity"))
    return O.spelling_variants(raw_owners, summary_owners)


def interface_utilization_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak and 95th percentile utilization per interface with the change from the day before."""
    return R.interface_utilization_trend(raw_samples(spark, root))


def interface_silence_periods(spark: SparkSession, root: str) -> DataFrame:
    """Outages: more than two hours without a sample, per interface."""
    return outages.interface_silence_periods(raw_samples(spark, root))


def owner_burst_billing(spark: SparkSession, root: str) -> DataFrame:
    """Bandwidth to bill per owner, by the 95th percentile of five-minute slots."""
    return billing.owner_burst_billing(raw_samples(spark, root))


def simultaneous_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per owner and day, the most interfaces above 90 % at the same time."""
    return congestion.simultaneous_breaches(raw_samples(spark, root))


def seasonal_util_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Samples far from what their interface usually carries at that hour of the day."""
    return anomalies.seasonal_util_anomalies(raw_samples(spark, root))


def interface_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The largest change of each interface's traffic from one day to the next."""
    return anomalies.interface_level_shifts(raw_samples(spark, root))


def interface_capacity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each interface's daily load and the days left until it reaches 80 %."""
    return capacity.interface_capacity_forecast(raw_samples(spark, root))


def summary_vs_raw_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported summaries against raw samples per interface and hour; sets summaries of unknown sources aside."""
    found = reconciliation.reconcile(
        raw_samples(spark, root), read_table(spark, root, "host_summaries"), read_table(spark, root, "source_hosts"))
    write_table(found.unknown_sources, f"{new_work_dir(spark, 'reconciliation')}/unknown_sources")
    return found.hours
