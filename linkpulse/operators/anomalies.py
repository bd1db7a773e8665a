"""Samples and days on which an interface left its own usual level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkpulse.functions.time import MS_PER_DAY, MS_PER_HOUR, floor_div, instant, is_dated
from linkpulse.operators.raw import flatten_raw

INTERFACE = ["hostname", "ifindex"]
#: Makes the median distance from the median comparable with a standard deviation.
NORMAL_SPREAD = 0.6745


def _row_hash(df: DataFrame) -> Column:
    """Hash of all columns; each value comes with whether it is null, because the hash function skips nulls."""
    def parts(schema: StructType, parent: str = "") -> Iterator[Column]:
        for field in schema:
            name = f"{parent}`{field.name}`"
            yield F.col(name).isNull()
            if isinstance(field.dataType, StructType):
                yield from parts(field.dataType, f"{name}.")
            else:
                yield F.col(name)

    return F.xxhash64(*parts(df.schema))


def _measured(nested: DataFrame) -> DataFrame:
    """Samples with an interface, a time and an inbound utilization; replayed ones have the same ``row`` too.

    The hash stands for the columns that are not needed otherwise, so they are not shuffled.
    It only has to tell apart samples of one interface with the same time and reading.
    """
    # Plain conditions instead of dropna(): Spark then sees that two uses of the samples are alike, and shuffles them once.
    return flatten_raw(nested, [*INTERFACE, "eventtime", "input_util"], _row_hash(nested).alias("row")).where(
        "hostname is not null and ifindex is not null and eventtime is not null and input_util is not null and not isnan(input_util)")


def seasonal_util_anomalies(nested: DataFrame, limit: float = 3.5, min_samples: int = 5) -> DataFrame:
    """Samples far above or below what their interface usually carries at that UTC hour of the day.

    ``usual`` is the median of the interface's samples in that hour over all days, and
    ``score`` the distance from it in units of the median distance, taken as one
    percentage point at least.  Both medians are exact.  They are taken over distinct
    values with their counts, so a busy interface needs no more memory than it has
    different readings, and only unusual values meet the samples again.
    """
    hour = F.pmod(floor_div("eventtime", MS_PER_HOUR), F.lit(24)).alias("hour")
    samples = _measured(nested).distinct().select(*INTERFACE, "eventtime", "input_util", hour)
    group = [*INTERFACE, "hour"]
    same_hour = Window.partitionBy(*group)
    values = samples.groupBy(*group, "input_util").agg(F.count(F.lit(1)).alias("n"))
    away = (values.withColumns({"usual": F.percentile("input_util", 0.5, F.col("n")).over(same_hour), "size": F.sum("n").over(same_hour)})
            .where(F.col("size") >= min_samples).withColumn("away", F.col("input_util") - F.col("usual")))
    spread = F.greatest(F.percentile(F.abs("away"), 0.5, F.col("n")).over(same_hour), F.lit(1.0))
    unusual = away.withColumn("score", NORMAL_SPREAD * F.col("away") / spread).where(F.abs("score") > limit)
    return samples.join(unusual.select(*group, "input_util", "usual", "score"), [*group, "input_util"]).select(
        *INTERFACE, "eventtime", "input_util", "usual", "score")


def _largest_shift(part_ms: int, min_samples: int):
    def largest(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The time at which the day after differs most from the day before, in one part of an interface's history."""
        rows = rows.sort_values("eventtime")
        times = rows["eventtime"].to_numpy()
        total = np.concatenate([[0], np.cumsum(rows["input_util"].to_numpy(np.longdouble))])
        at = np.unique(times)
        at = at[(at // part_ms == key[2]) & (at >= rows["first"].iloc[0] + MS_PER_DAY) & (at <= rows["last"].iloc[0] - MS_PER_DAY)]
        start, middle, end = (np.searchsorted(times, at + shift) for shift in (-MS_PER_DAY, 0, MS_PER_DAY))
        enough = (middle - start >= min_samples) & (end - middle >= min_samples)
        at, start, middle, end = at[enough], start[enough], middle[enough], end[enough]
        before = ((total[middle] - total[start]) / (middle - start)).astype(float)
        after = ((total[end] - total[middle]) / (end - middle)).astype(float)
        gap = np.abs(after - before).round(9)
        best = [gap.argmax()] if len(gap) else []  # the earliest of equal ones
        return pd.DataFrame({"hostname": key[0], "ifindex": key[1], "at": at[best], "before": before[best],
                             "after": after[best], "gap": gap[best]})

    return largest


def interface_level_shifts(nested: DataFrame, min_shift: float = 10.0, min_samples: int = 20, part_days: int = 7) -> DataFrame:
    """Per interface, the sample time at which its mean inbound utilization moved most from one day to the next.

    The 24 hours before the time are compared with the 24 hours from it on.  Both must lie
    within the interface's history and hold ``min_samples``; an interface without such a
    time has no row.  Differences that agree to nine decimals are equal, and the earliest
    wins.  A history is worked on in parts of ``part_days``, each with a day of its
    neighbours on both sides, so no task holds all of a busy interface.  Samples are
    shuffled once, to the task that works on their part: replays are removed there, and
    the ends of the history are joined by part.  Times that no timestamp can hold are
    left out.
    """
    part_ms = part_days * MS_PER_DAY
    samples = _measured(nested).where(is_dated("eventtime"))
    history = Window.partitionBy(*INTERFACE)
    spans = samples.groupBy(*INTERFACE, floor_div("eventtime", part_ms).alias("part")).agg(
        F.min("eventtime").alias("first"), F.max("eventtime").alias("last")).withColumns(
        {"first": F.min("first").over(history), "last": F.max("last").over(history)}).where(F.col("last") - F.col("first") >= 2 * MS_PER_DAY)
    near = F.array_distinct(F.array(*[floor_div(F.col("eventtime") + shift, part_ms) for shift in (-MS_PER_DAY, 0, MS_PER_DAY)]))
    group = [*INTERFACE, "part"]
    parts = samples.withColumn("part", F.explode(near)).repartition(*group)
    # The sort for this window also serves the join and the grouping; distinct() would hold the parts in a hash table besides.
    replays = Window.partitionBy(*group, "eventtime", "input_util", "row").orderBy("row")
    once = parts.withColumn("copy", F.row_number().over(replays)).where("copy = 1").drop("copy", "row")
    found = once.join(spans, group).groupBy(*group).applyInPandas(
        _largest_shift(part_ms, min_samples), "hostname string, ifindex string, at long, before double, after double, gap double")
    best = found.groupBy(*INTERFACE).agg(F.max(F.struct("gap", (-F.col("at")).alias("age"), "at", "before", "after")).alias("b"))
    return best.select(*INTERFACE, instant("b.at").alias("shift_at"), F.col("b.before").alias("level_before"),
                       F.col("b.after").alias("level_after"), (F.col("b.gap") >= min_shift).alias("shifted"))
