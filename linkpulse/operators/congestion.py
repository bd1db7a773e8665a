"""How many of an owner's interfaces were congested at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.time import MS_PER_DAY, MS_PER_MINUTE, floor_div, instant, is_dated
from linkpulse.operators.owners import normalized_owner
from linkpulse.operators.raw import flatten_raw

#: A reading says nothing about its interface after this time.
HOLD_MS = 15 * MS_PER_MINUTE


def congested_stretches(nested: DataFrame, threshold: float = 90.0) -> DataFrame:
    """``owner, start, end`` (epoch ms, end exclusive) of each reading above ``threshold``.

    A reading holds until the interface's next one, for 15 minutes at most.  It
    therefore needs only the readings of its own day and of the first 15 minutes of
    the next, so an interface's history is put in order day by day.
    """
    interface = ["owner", "hostname", "ifindex"]
    rows = flatten_raw(nested, ["owning_entity", "hostname", "ifindex", "eventtime", "input_util"]).where(
        F.col("hostname").isNotNull() & F.col("ifindex").isNotNull() & is_dated("eventtime"))
    readings = rows.withColumn("owner", normalized_owner("owning_entity")).groupBy(*interface, "eventtime").agg(
        F.coalesce(F.max(F.col("input_util") > threshold), F.lit(False)).alias("high"))
    day = floor_div("eventtime", MS_PER_DAY)
    early = F.pmod("eventtime", F.lit(MS_PER_DAY)) < HOLD_MS
    by_day = readings.withColumn("day", F.explode(F.when(early, F.array(day, day - 1)).otherwise(F.array(day))))
    following = F.lead("eventtime").over(Window.partitionBy(*interface, "day").orderBy("eventtime"))
    return by_day.withColumn("end", F.least(following, F.col("eventtime") + HOLD_MS)).where(
        F.col("high") & (day == F.col("day"))).select("owner", F.col("eventtime").alias("start"), "end")


def simultaneous_breaches(nested: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Per owner and UTC day, the most interfaces above ``threshold`` at one instant, when first, and for how long in all.

    Names of owners are folded; a missing owner is one of its own.  Times that no
    timestamp can hold are left out.  Stretches are cut at quarters of an hour, of which
    each meets two at most.  Every quarter is then counted by itself, from one row per
    instant at which its count changes, however many interfaces the owner has.
    """
    quarter = floor_div("start", HOLD_MS)
    edge = (quarter + 1) * HOLD_MS

    def change(slot, at, by):
        return F.struct(slot.alias("slot"), at.alias("at"), F.lit(by).alias("by"))

    changes = congested_stretches(nested, threshold).select("owner", F.explode(F.array_compact(F.array(
        change(quarter, F.col("start"), 1),
        F.when(F.col("end") < edge, change(quarter, F.col("end"), -1)),
        F.when(F.col("end") > edge, change(quarter + 1, edge, 1)),
        F.when(F.col("end") > edge, change(quarter + 1, F.col("end"), -1))))).alias("c"))
    steps = changes.groupBy("owner", "c.slot", "c.at").agg(F.sum("c.by").alias("by"))
    within = Window.partitionBy("owner", "slot").orderBy("at")
    levels = steps.select(
        "owner", "at", F.sum("by").over(within).alias("peak"),
        (F.coalesce(F.lead("at").over(within), (F.col("slot") + 1) * HOLD_MS) - F.col("at")).alias("ms")).where(F.col("peak") > 0)
    per_level = levels.groupBy("owner", floor_div("at", MS_PER_DAY).alias("day"), "peak").agg(
        F.min("at").alias("first"), F.sum("ms").alias("ms"))
    return per_level.groupBy("owner", "day").agg(F.max(F.struct("peak", "first", "ms")).alias("top")).select(
        "owner", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "top.peak",
        instant("top.first").alias("peak_from"), F.col("top.ms").alias("peak_ms"))
