"""Small hourly summaries of utilization that answer questions about any range of hours.

Per owner and hour the table stores the number of samples, a quantile sketch of
inbound utilization and a sketch of the set of interfaces.  Sketches of several
hours merge into one for the whole range, so percentiles and interface counts
come from a few bounded rows instead of all samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.time import MS_PER_HOUR, floor_div
from linkpulse.session import new_work_dir
from linkpulse.sinks.runs import RunTable
from linkpulse.sources.tables import raw_samples

#: Size of a quantile sketch; ranks are off by about 0.4 percentage points.
QUANTILE_SIZE = 800
#: Logarithm of the size of an interface sketch; counts are off by about 0.8 %.
SET_SIZE = 14
PERCENTILES = (50, 95, 99)
STORED = "owning_entity string, hour long, n_samples long, util binary, interfaces binary"
UTC = dt.timezone.utc
RANGE = dt.datetime(2026, 3, 2, 22, tzinfo=UTC), dt.datetime(2026, 3, 4, 6, tzinfo=UTC)


def add_hours(nested: DataFrame, path: str) -> None:
    """Stores the summaries of all UTC hours of the samples that the table at ``path`` does not hold yet.

    Stored hours stay as they are, so add an hour once it is complete.  Samples
    without an event time are left out; a null owner is an owner of its own.
    """
    table = RunTable(nested.sparkSession, path, STORED)
    rows = nested.where(F.col("details.eventtime").isNotNull()).select(
        F.col("baseinfo.owning_entity").alias("owning_entity"), floor_div("details.eventtime", MS_PER_HOUR).alias("hour"),
        F.col("details.input_util").alias("util"), F.to_json(F.struct("baseinfo.hostname", "baseinfo.ifindex")).alias("interface"))
    stored = table.records().select(F.col("key").cast("long").alias("hour"))
    new = rows.join(F.broadcast(stored), "hour", "left_anti")  # one row per stored hour
    table.add(new.groupBy("owning_entity", "hour").agg(
        F.count(F.lit(1)).alias("n_samples"), F.kll_sketch_agg_double("util", F.lit(QUANTILE_SIZE)).alias("util"),
        F.hll_sketch_agg("interface", SET_SIZE).alias("interfaces")), new.select("hour").distinct())


def utilization_of_range(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per owner with samples from ``start`` to ``end`` (exclusive; full hours): samples, percentiles, interfaces.

    Reads the stored summaries only.  Percentiles are null where no sample has a value.
    """
    first, last = (int(t.timestamp() // 3600) for t in (start, end))
    merged = RunTable(spark, path, STORED).read().where(F.col("hour").between(first, last - 1)).groupBy("owning_entity").agg(
        F.sum("n_samples").alias("n_samples"), F.kll_merge_agg_double("util", F.lit(QUANTILE_SIZE)).alias("util"),
        F.hll_union_agg("interfaces").alias("interfaces"))
    known = F.kll_sketch_get_n_double("util") > 0
    return merged.select("owning_entity", "n_samples", *(
        F.when(known, F.kll_sketch_get_quantile_double("util", F.lit(p / 100))).alias(f"p{p}_in") for p in PERCENTILES),
        F.hll_sketch_estimate("interfaces").alias("n_interfaces"))


def utilization_sketch_table(spark: SparkSession, root: str, start: dt.datetime = RANGE[0], end: dt.datetime = RANGE[1]) -> DataFrame:
    """Stores the summaries of all landed samples, and answers a range of hours from them."""
    path = new_work_dir(spark, "utilization-sketches")
    add_hours(raw_samples(spark, root), path)
    return utilization_of_range(spark, path, start, end)
