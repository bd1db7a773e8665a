"""When interfaces will run out of capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.raw import interface_utilization_trend

#: A line that rises by less than this many points a day is level; its slope is rounding noise.
LEVEL = 1e-9


def interface_capacity_forecast(nested: DataFrame, limit: float = 80.0, min_days: int = 3) -> DataFrame:
    """Per interface, the growth of its daily load and the days left until the load reaches ``limit`` percent.

    The load of a day is the larger of the 95th percentiles in and out.  A least-squares
    line through the days gives growth and present load; missing days keep their length.
    ``days_left`` is 0 at or above the limit and null where the load does not grow.
    Interfaces with loads on fewer than ``min_days`` days are left out.
    """
    daily = interface_utilization_trend(nested).select(
        "hostname", "ifindex", "day", F.greatest("p95_in", "p95_out").alias("load")).dropna(subset=["day", "load"])
    number = F.unix_date("day")
    lines = daily.groupBy("hostname", "ifindex").agg(
        F.count(F.lit(1)).alias("n_days"), F.max("day").alias("last_day"), F.regr_slope("load", number).alias("slope"),
        F.avg("load").alias("mean_load"), F.avg(number).alias("mean_day")).where(F.col("n_days") >= min_days)
    growth = F.when(F.abs("slope") >= LEVEL, F.col("slope")).otherwise(0.0)
    lines = lines.withColumn("growth", growth).withColumn(
        "now", F.col("mean_load") + F.col("growth") * (F.unix_date("last_day") - F.col("mean_day")))
    left = F.when(F.col("now") >= limit, 0.0).when(F.col("growth") > 0, (limit - F.col("now")) / F.col("growth"))
    return lines.select("hostname", "ifindex", "n_days", "last_day", F.round("now", 4).alias("load"),
                        F.round("growth", 4).alias("growth_per_day"), left.alias("days_left"))
