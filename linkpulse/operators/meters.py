"""The scaling-group alarm: mean cpu_util per group and 60-second period above 50.

The rule is the scale-up alarm of an autoscaling group (statistic avg, period
60 s, one evaluation period, threshold 50, comparison greater-than) applied
to recorded meter samples.  A redelivered sample has the same ``sample_id``
and identical content, so it is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.time import MS_PER_HOUR, epoch_millis, floor_div

CPU_METER = "cpu_util"
PERIOD_SECONDS = 60
THRESHOLD = 50.0

OK, ALARM, INSUFFICIENT = "ok", "alarm", "insufficient_data"


def meter_samples_of(meters: DataFrame, meter: str = CPU_METER, key: str = "group_id") -> DataFrame:
    """Distinct samples of one meter with a value and a key.

    The filters are pushed into the Parquet scan; copies are identical, so
    filtering before the de-duplication does not change the result.
    """
    picked = meters.where(
        (F.col("meter_name") == meter) & F.col("value").isNotNull() & F.col(key).isNotNull())
    return picked.groupBy("sample_id").agg(*[F.any_value(c).alias(c) for c in (key, "ts", "value")])


def period_stats(samples: DataFrame, key: str, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per key and epoch-aligned period: sample count, sum, mean and max."""
    step = period_seconds * 1000
    start = floor_div(epoch_millis("ts"), step) * F.lit(step)
    return samples.groupBy(key, start.alias("_w")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("value").alias("_sum"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("_max"),
    )


def alarms(meters: DataFrame, key: str = "group_id", meter: str = CPU_METER,
           period_seconds: int = PERIOD_SECONDS, threshold: float = THRESHOLD) -> DataFrame:
    """Periods whose mean exceeds ``threshold`` (strictly): key, window, mean, samples."""
    step = period_seconds * 1000
    stats = period_stats(meter_samples_of(meters, meter, key), key, period_seconds)
    return stats.where(F.col("avg_value") > threshold).select(
        key,
        F.timestamp_millis("_w").alias("window_start"),
        F.timestamp_millis(F.col("_w") + F.lit(step)).alias("window_end"),
        F.col("avg_value").alias(f"avg_{meter}"),
        "n_samples",
    )


def alarm_state_changes(meters: DataFrame, key: str = "group_id", meter: str = CPU_METER,
                        period_seconds: int = PERIOD_SECONDS, threshold: float = THRESHOLD) -> DataFrame:
    """Periods where a key's alarm state changes between ok, alarm and insufficient data.

    States are evaluated from the key's first to its last period with a
    sample; a period without samples is ``insufficient_data``.  Empty periods
    are never materialised: a gap between two consecutive periods with
    samples yields one change into ``insufficient_data`` at the first empty
    period and one change out of it at the next period with samples.  The
    window runs over one row per key and period, which grows with the time
    span, not with the number of samples.
    """
    step = period_seconds * 1000
    stats = period_stats(meter_samples_of(meters, meter, key), key, period_seconds)
    state = F.when(F.col("avg_value") > threshold, F.lit(ALARM)).otherwise(F.lit(OK))
    periods = stats.select(key, "_w", state.alias("state"))
    w = Window.partitionBy(key).orderBy("_w")
    periods = periods.withColumn("_prev_w", F.lag("_w").over(w)).withColumn(
        "_prev_state", F.lag("state").over(w))
    gap = F.col("_prev_w").isNotNull() & (F.col("_w") - F.col("_prev_w") > step)
    prior = F.when(gap, F.lit(INSUFFICIENT)).otherwise(F.col("_prev_state"))
    # Each period with samples yields up to two changes, in one pass: entering
    # a gap (at the first empty period after the previous one), and this
    # period itself when its state differs from the one before (or it is the
    # first).
    into_gap = F.when(gap, F.struct((F.col("_prev_w") + F.lit(step)).alias("_w"),
                                    F.col("_prev_state").alias("previous_state"),
                                    F.lit(INSUFFICIENT).alias("state")))
    here = F.when(F.col("_prev_w").isNull() | (prior != F.col("state")),
                  F.struct(F.col("_w"), prior.alias("previous_state"), F.col("state")))
    changes = periods.select(key, F.explode(F.array_compact(F.array(into_gap, here))).alias("c"))
    return changes.select(key, F.timestamp_millis("c._w").alias("window_start"), "c.previous_state", "c.state")


def hourly_profile(meters: DataFrame, key: str = "group_id", meter: str = CPU_METER,
                   period_seconds: int = PERIOD_SECONDS, threshold: float = THRESHOLD) -> DataFrame:
    """Per key and hour: samples, mean, maximum and number of alarm periods.

    Rolled up from the period statistics, so the samples are aggregated once.
    A period lies inside one hour because 60 divides 3600.
    """
    stats = period_stats(meter_samples_of(meters, meter, key), key, period_seconds)
    hour = floor_div("_w", MS_PER_HOUR) * F.lit(MS_PER_HOUR)
    agg = stats.groupBy(key, hour.alias("_h")).agg(
        F.sum("n_samples").cast("long").alias("n_samples"),
        F.sum("_sum").alias("_total"),
        F.max("_max").alias(f"max_{meter}"),
        F.count_if(F.col("avg_value") > threshold).cast("long").alias("alarm_windows"),
    )
    return agg.select(
        key,
        F.timestamp_millis("_h").alias("hour_start"),
        "n_samples",
        (F.col("_total") / F.col("n_samples")).alias(f"avg_{meter}"),
        f"max_{meter}",
        "alarm_windows",
    )
