"""Scale-up alarm reports over recorded cloud meter samples (``meter_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse.operators import alarm_context
from linkpulse.operators import meters as MT
from linkpulse.session import new_work_dir
from linkpulse.sinks import write_table
from linkpulse.sources.tables import meter_samples


def cpu_util_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Groups and 60-second periods whose mean cpu_util exceeds 50."""
    return MT.alarms(meter_samples(spark, root), "group_id")


def run_cpu_util_alarm_job(meters: DataFrame, alarm_sink: str) -> DataFrame:
    """Evaluates the alarm and emits each alarm row to the alarm sink (Parquet)."""
    alarms = MT.alarms(meters, "group_id")
    write_table(alarms, alarm_sink, mode="overwrite")
    return alarms.sparkSession.read.parquet(alarm_sink)


def cpu_util_alarm_job(spark: SparkSession, root: str) -> DataFrame:
    """The alarm job: evaluates, writes the alarm rows and returns what was written."""
    return run_cpu_util_alarm_job(meter_samples(spark, root), new_work_dir(spark, "cpu-alarms"))


def cpu_util_alarms_per_resource(spark: SparkSession, root: str) -> DataFrame:
    """The same alarm per server."""
    return MT.alarms(meter_samples(spark, root), "resource_id")


def cpu_alarm_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Periods where a group's alarm state changes."""
    return MT.alarm_state_changes(meter_samples(spark, root), "group_id")


def hourly_group_cpu_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hourly cpu_util mean, maximum and alarm periods per group."""
    return MT.hourly_profile(meter_samples(spark, root), "group_id")


def cpu_alarm_context(spark: SparkSession, root: str) -> DataFrame:
    """For each start of a group's cpu alarm, the last known readings of its servers."""
    return alarm_context.cpu_alarm_context(meter_samples(spark, root))
