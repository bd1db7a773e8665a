"""Reports over landed raw interface samples.

The landed table nests fields in ``baseinfo`` and ``details``; Parquet reads
only the nested fields a report touches.  Minute and hour buckets come from
the event time itself (UTC), not from the stored calendar columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.numbers import sum_as_long
from linkpulse.functions.time import (
    MS_PER_MINUTE,
    calendar_columns,
    floor_div,
    hour_start,
    instant,
    local_millis,
    minute_path,
    minute_path_of,
)
from linkpulse.operators.ranking import ordered_positions, top_k
from linkpulse.schemas import CALENDAR, RAW_BASEINFO, RAW_DETAILS, RAW_FIELDS

RAW_ORDER = tuple(f.name for f in RAW_FIELDS)
INTERFACE_HOUR = ("hostname", "ifindex", "hour_start")


def flatten_raw(nested: DataFrame, names: Sequence[str] | None = None, *others: Column) -> DataFrame:
    """One column per raw field; ``names`` limits the read to those fields, ``others`` are added as they are."""
    names = list(names) if names is not None else list(RAW_ORDER)
    cols = []
    for n in names:
        parent = "baseinfo" if n in RAW_BASEINFO else "details"
        cols.append(F.col(f"{parent}.{n}").alias(n))
    return nested.select(*cols, *others)


def _eventtime(nested: DataFrame):
    return F.col("details.eventtime")


def raw_time_partitions(nested: DataFrame, tz: str = "UTC") -> DataFrame:
    """Calendar values and minute path derived from each sample's event time."""
    timed = nested.where(_eventtime(nested).isNotNull())
    cal = calendar_columns("details.eventtime", tz)
    return timed.select(
        F.col("baseinfo.hostname").alias("hostname"),
        F.col("baseinfo.ifindex").alias("ifindex"),
        F.col("details.eventtime").alias("eventtime"),
        *[cal[c].alias(c) for c in CALENDAR],
        minute_path_of(*(cal[c] for c in CALENDAR)).alias("path"),
    )


def minute_counts(timed: DataFrame, time_ms: str, clock: int = 24, tz: str = "UTC") -> DataFrame:
    """Rows per event-minute directory: ``path, n``.

    Rows are counted by minute number; the path is formatted once per minute.
    """
    per_minute = timed.groupBy(floor_div(local_millis(time_ms, tz), MS_PER_MINUTE).alias("_minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min(time_ms).alias("_first"))
    paths = per_minute.select(minute_path("_first", tz, clock).alias("path"), "n")
    if clock == 24 and tz == "UTC":
        return paths
    return paths.groupBy("path").agg(F.sum("n").cast("long").alias("n"))  # several minutes share a directory


def count_records_per_minute(nested: DataFrame, clock: int = 24, tz: str = "UTC") -> DataFrame:
    """Samples per event-minute directory; ``clock=12`` folds hours onto a 12-hour clock."""
    timed = nested.where(_eventtime(nested).isNotNull())
    return minute_counts(timed, "details.eventtime", clock, tz)


def count_minute_groups(nested: DataFrame) -> DataFrame:
    """Number of distinct event-minute directories (not records).

    The minute number identifies the directory, so the distinct count runs on
    a long instead of the formatted path.
    """
    minutes = nested.where(_eventtime(nested).isNotNull()).select(
        floor_div("details.eventtime", 60_000).alias("m"))
    return minutes.agg(F.count_distinct("m").alias("n"))


def group_raw_by_minute(nested: DataFrame) -> DataFrame:
    """Each minute's samples in sorted order, one row per (path, pos).

    Rows are ordered by the 14 fields in wire order, nulls first.  The list
    of a minute is never built: rows are numbered in place, so a busy minute
    is spread over many tasks.
    """
    flat = flatten_raw(nested).where(F.col("eventtime").isNotNull())
    flat = flat.withColumn("path", minute_path("eventtime"))
    numbered = ordered_positions(flat, "path", list(RAW_ORDER))
    return numbered.select("path", "pos", *RAW_BASEINFO[:4], "ifspeed", *RAW_DETAILS)


def _interface_hours(nested: DataFrame, fields: Sequence[str]) -> DataFrame:
    flat = flatten_raw(nested, ["hostname", "ifindex", "eventtime", *fields])
    flat = flat.where(F.col("eventtime").isNotNull())
    return flat.withColumn("hour_start", hour_start("eventtime"))


def raw_hourly_interface_rollup(nested: DataFrame, thresholds: Sequence[int] = (50, 75, 90)) -> DataFrame:
    """Hourly summary per interface: samples, samples above each threshold, max and mean util."""
    rows = _interface_hours(nested, ["input_util", "output_util"])
    aggs = [F.count(F.lit(1)).alias("n_samples")]
    for side, col in (("in", "input_util"), ("out", "output_util")):
        aggs += [F.count_if(F.col(col) > t).cast("long").alias(f"{side}gt{t}") for t in thresholds]
    aggs += [F.max("input_util").alias("maxin"), F.max("output_util").alias("maxout"),
             F.avg("input_util").alias("avgin"), F.avg("output_util").alias("avgout")]
    out = rows.groupBy(*INTERFACE_HOUR).agg(*aggs)
    ordered = ["hostname", "ifindex", "hour_start", "n_samples"]
    ordered += [f"ingt{t}" for t in thresholds] + [f"outgt{t}" for t in thresholds]
    return out.select(*ordered, "maxin", "maxout", "avgin", "avgout")


def raw_hourly_util_percentiles(nested: DataFrame, percentage: float = 0.95,
                                accuracy: int = 1_000) -> DataFrame:
    """Approximate percentile of inbound and outbound utilization per interface and hour.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches across tasks; its rank error is at most
    ``1 / accuracy`` of the group size (0.1 % by default), and the sketch
    size grows with ``accuracy``, which matters with millions of
    interface-hours per task.
    """
    rows = _interface_hours(nested, ["input_util", "output_util"])
    tag = int(round(percentage * 100))
    return rows.groupBy(*INTERFACE_HOUR).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.percentile_approx("input_util", percentage, accuracy).alias(f"pin{tag}"),
        F.percentile_approx("output_util", percentage, accuracy).alias(f"pout{tag}"),
    )


def interface_daily_peaks(nested: DataFrame, percentage: float = 0.95, accuracy: int = 1_000) -> DataFrame:
    """Capacity view per interface and UTC day: samples, peak and percentile utilization.

    Peaks are exact maxima; the percentiles come from mergeable quantile
    sketches (rank error at most ``1 / accuracy`` of the day's samples).
    """
    flat = flatten_raw(nested, ["hostname", "ifindex", "eventtime", "input_util", "output_util"])
    flat = flat.where(F.col("eventtime").isNotNull())
    day = event_day("eventtime")
    tag = int(round(percentage * 100))
    return flat.groupBy("hostname", "ifindex", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max("input_util").alias("peak_in"),
        F.max("output_util").alias("peak_out"),
        F.percentile_approx("input_util", percentage, accuracy).alias(f"p{tag}_in"),
        F.percentile_approx("output_util", percentage, accuracy).alias(f"p{tag}_out"),
    )


def event_day(time_ms: str) -> Column:
    """UTC date of an epoch-ms time; null if a date cannot hold it."""
    days = floor_div(time_ms, 86_400_000)
    return F.date_from_unix_date(F.when(F.abs(days) < 2**31, days).cast("int"))


def interface_utilization_trend(nested: DataFrame) -> DataFrame:
    """Per interface and UTC day, peak and 95th percentile utilization and their change from the day before.

    The percentile is the smallest measured value that at least 95 % of the
    day's values do not exceed.  A change is null if the interface has no value
    on the previous calendar day.
    """
    flat = flatten_raw(nested, ["hostname", "ifindex", "eventtime", "input_util", "output_util"])
    daily = flat.where(F.col("eventtime").isNotNull()).groupBy("hostname", "ifindex", event_day("eventtime").alias("day")).agg(
        *[c for side, util in (("in", "input_util"), ("out", "output_util")) for c in (
            F.max(util).alias(f"peak_{side}"),
            F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {util})").alias(f"p95_{side}"))])
    history = Window.partitionBy("hostname", "ifindex").orderBy("day")
    follows = F.date_diff("day", F.lag("day").over(history)) == 1
    values = ("peak_in", "p95_in", "peak_out", "p95_out")
    return daily.select("hostname", "ifindex", "day", *values, *[
        F.when(follows, F.col(v) - F.lag(v).over(history)).alias(f"{v}_change") for v in values])


def error_discard_hourly_totals(nested: DataFrame) -> DataFrame:
    """Errors and discards summed per interface and hour as longs, nulls as 0."""
    counts = ["in_errors", "out_errors", "in_discards", "out_discards"]
    rows = _interface_hours(nested, counts)
    return rows.groupBy(*INTERFACE_HOUR).agg(*[sum_as_long(c).alias(c) for c in counts])


def top_hosts_by_samples(nested: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most samples; ties by host name (code point order)."""
    per_host = nested.groupBy(F.col("baseinfo.hostname").alias("hostname")).agg(
        F.count(F.lit(1)).alias("n"))
    ranked = top_k(per_host, [F.col("n").desc(), F.col("hostname").asc_nulls_first()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "hostname", "n")


def distinct_interfaces_per_entity_approx(nested: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (hostname, ifindex) pairs per owner and hour.

    HyperLogLog++ sketches merge across tasks, so the per-group state is a
    fixed number of registers however many interfaces report.
    """
    rows = nested.where(_eventtime(nested).isNotNull()).select(
        F.col("baseinfo.owning_entity").alias("owning_entity"),
        hour_start("details.eventtime").alias("hour_start"),
        F.struct(F.col("baseinfo.hostname"), F.col("baseinfo.ifindex")).alias("iface"),
    )
    return rows.groupBy("owning_entity", "hour_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("iface", rsd).alias("n_interfaces"),
    )


def period_ms(period_seconds: int) -> int:
    return int(period_seconds) * 1000


def threshold_alarms(df: DataFrame, keys: Sequence[str], metric: str, time_ms: str,
                     period_seconds: int = 60, threshold: float = 50.0,
                     statistic: str = "avg") -> DataFrame:
    """Flags each key and epoch-aligned period whose statistic exceeds ``threshold``.

    ``df`` is flat with an epoch-ms time column.  Windows are tumbling, start
    inclusive; the comparison is strict, so a value equal to the threshold
    raises nothing.  Output: keys, window_start, window_end, value; a window that
    no timestamp can hold has null times.
    """
    step = period_ms(period_seconds)
    stat = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum}[statistic]
    rows = df.where(F.col(time_ms).isNotNull()).withColumn("_w", floor_div(time_ms, step))
    agg = rows.groupBy(*keys, "_w").agg(stat(metric).alias("value"))
    return agg.where(F.col("value") > threshold).select(
        *keys,
        instant(F.try_multiply("_w", F.lit(step))).alias("window_start"),
        instant(F.try_multiply(F.col("_w") + 1, F.lit(step))).alias("window_end"),
        "value",
    )


def raw_util_threshold_alarms(nested: DataFrame, period_seconds: int = 60, threshold: float = 50.0) -> DataFrame:
    """Hosts whose mean inbound utilization over a period exceeds the threshold."""
    flat = flatten_raw(nested, ["hostname", "eventtime", "input_util"])
    return threshold_alarms(flat, ["hostname"], "input_util", "eventtime", period_seconds, threshold)

