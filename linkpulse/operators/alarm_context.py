"""What the servers of a scaling group last reported when its alarm started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.time import epoch_millis, floor_div
from linkpulse.operators.meters import ALARM, PERIOD_SECONDS, alarm_state_changes

READINGS = {
    "cpu_util": "cpu_util",
    "memory_usage": "memory.usage",
    "network_in": "network.incoming.bytes.rate",
    "network_out": "network.outgoing.bytes.rate",
    "disk_read": "disk.read.bytes.rate",
}


def cpu_alarm_context(meters: DataFrame) -> DataFrame:
    """For each start of a group's cpu alarm and each of its servers, the latest reading of five meters.

    A reading counts if it was taken before the end of the alarm's first period, however
    old it is; of several at one time the highest counts.  Alarm periods are whole minutes, so
    each server is first reduced to its last readings per minute.  The alarms are
    then sorted in among these, and each takes over the latest values before it.
    """
    server = ["group_id", "resource_id"]
    period = PERIOD_SECONDS * 1000
    rows = meters.where(F.col("value").isNotNull() & F.col("group_id").isNotNull() & F.col("meter_name").isin(*READINGS.values()))
    latest = rows.groupBy(*server, floor_div(epoch_millis("ts"), period).alias("period")).agg(*[
        F.max(F.when(F.col("meter_name") == meter, F.struct("ts", "value"))).alias(name) for name, meter in READINGS.items()])
    starts = alarm_state_changes(meters).where(F.col("state") == ALARM).select("group_id", "window_start")
    servers = rows.select(*server).distinct()
    asked = starts.join(servers, "group_id").withColumn("period", floor_div(epoch_millis("window_start"), period))
    so_far = Window.partitionBy(*server).orderBy("period", F.col("window_start").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = latest.unionByName(asked, allowMissingColumns=True).select(
        *server, "window_start", *[F.last(name, ignorenulls=True).over(so_far)["value"].alias(name) for name in READINGS])
    return known.where(F.col("window_start").isNotNull() & F.coalesce(*READINGS).isNotNull()).select(
        "group_id", "window_start", "resource_id", *READINGS)
