"""Reports over interface summaries: counts, hourly totals and breach ratios.

Inputs are *flat* summary frames with one column per field and ``hour_end``,
the end of the hour of the period start in epoch seconds.  Both layouts map
to it: ``from_landed`` for the nested landed table (event time in ms) and the
batch parser, which derives ``hour_end`` from the text time.

Every keyed aggregate here is a partial aggregate before the shuffle and a
final one after it, so a hot owner or hour only adds one partial row per
task to the exchange.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.numbers import sum_as_long
from linkpulse.functions.time import hour_end_from_millis, minute_path
from linkpulse.operators.owners import normalized_owner
from linkpulse.operators.parsing import flatten_summaries
from linkpulse.operators.ranking import top_k_per_group
from linkpulse.schemas import CALENDAR, COUNTERS

INBOUND = ("ingt50", "ingt75", "ingt90")
ENTITY_HOUR = ("hour_end", "own_entity")
INTERFACE = ("src_id", "own_entity", "ifindex")
INTERFACE_HOUR = ("hour_end", "src_id", "own_entity", "ifindex", "ifspeed")


def from_landed(nested: DataFrame) -> DataFrame:
    """Flat frame of the landed summaries with ``hour_end`` from the period start (ms).

    Rows without an event time get a null ``hour_end``; the hourly reports
    leave them out.
    """
    flat = flatten_summaries(nested)
    return flat.withColumn("hour_end", hour_end_from_millis("eventtime"))


def _timed(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("hour_end").isNotNull())


def count_by_entity(flat: DataFrame) -> DataFrame:
    """Rows per owner, owners compared exactly, null an owner of its own."""
    return flat.groupBy("own_entity").agg(F.count(F.lit(1)).alias("n"))


def single_breach_count_by_entity(flat: DataFrame) -> DataFrame:
    """Rows per owner in which exactly one inbound sample exceeded 50 %, owners with any."""
    agg = flat.groupBy("own_entity").agg(F.count_if(F.col("ingt50") == 1).cast("long").alias("n"))
    return agg.where(F.col("n") > 0)


def count_records(df: DataFrame) -> DataFrame:
    """Number of rows, duplicates included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def source_summaries(nested: DataFrame, src_id: str = "1") -> DataFrame:
    """Summaries reported by ``src_id`` exactly ('01' and ' 1' are other sources), flattened."""
    return flatten_summaries(nested.where(F.col("baseinfo.src_id") == src_id))


def hourly_totals(flat: DataFrame, keys: Sequence[str] = ENTITY_HOUR, compat: bool = False) -> DataFrame:
    """Summed num_samples and breach counters per key, as longs, nulls as 0.

    ``compat=True`` gives the compatibility counter merge of earlier report
    versions: in a group of two or more rows the outbound 75 and 90 totals
    take the outbound 50 total.
    """
    sums = [sum_as_long("num_samples").alias("num_samples")]
    sums += [sum_as_long(c).alias(c) for c in COUNTERS]
    if not compat:
        return _timed(flat).groupBy(*keys).agg(*sums)
    totals = _timed(flat).groupBy(*keys).agg(*sums, F.count(F.lit(1)).alias("_rows"))
    merged = F.col("_rows") > 1
    return totals.select(
        *keys, "num_samples", *INBOUND, "outgt50",
        F.when(merged, F.col("outgt50")).otherwise(F.col("outgt75")).alias("outgt75"),
        F.when(merged, F.col("outgt50")).otherwise(F.col("outgt90")).alias("outgt90"),
    )


def _ratio(part: str, whole: str, ieee: bool) -> Column:
    p, w = F.col(part).cast("double"), F.col(whole).cast("double")
    if not ieee:
        return F.try_divide(p, F.nullif(w, F.lit(0.0)))
    # Division by zero as IEEE arithmetic: x/0 is +Infinity for x > 0, NaN for 0.
    return (F.when(w != 0, p / w)
            .when(p > 0, F.lit(float("inf")))
            .when(p < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan"))))


def breach_ratios(totals: DataFrame, keys: Sequence[str] = ENTITY_HOUR, ieee: bool = False) -> DataFrame:
    """Inbound shares of the groups with any inbound sample above 50 %.

    A ratio of sums, not a mean of per-row ratios.  A group with zero samples
    gets null ratios, or infinity / not-a-number with ``ieee=True``.
    """
    kept = totals.where(F.col("ingt50") > 0)
    return kept.select(
        *keys,
        *[_ratio(c, "num_samples", ieee).alias(f"ratio{c[-2:]}") for c in INBOUND],
    )


def between(landed: DataFrame, time_ms: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of a landed table with ``start <= event time < end``; times without a zone are in UTC.

    The calendar columns are compared first: on a table laid out by event
    minute they are directories, and only those of the range are read.
    """
    start, end = (t.replace(tzinfo=t.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc) for t in (start, end))

    def number(year, month, day, hour, minute):
        return (((year * 12 + month) * 31 + day) * 24 + hour) * 60 + minute

    def of(t: dt.datetime) -> int:
        return number(t.year, t.month, t.day, t.hour, t.minute)

    minute = number(*(F.col(c).cast("long") for c in CALENDAR))
    exact = (F.col(time_ms) >= round(start.timestamp() * 1000)) & (F.col(time_ms) < round(end.timestamp() * 1000))
    return landed.where(minute.between(of(start), of(end)) & exact)


def owner_range_breach_report(nested: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per owner over the whole range, samples and inbound breach ratios; owners with any breach."""
    flat = flatten_summaries(between(nested, "sampleinfo.eventtime", start, end))
    totals = flat.groupBy("own_entity").agg(*[sum_as_long(c).alias(c) for c in ("num_samples", *INBOUND)])
    return breach_ratios(totals, ("own_entity", "num_samples"))


def owner_canonical_rollup(flat: DataFrame) -> DataFrame:
    """Hourly inbound breach ratios per owner, all spellings of a name folded into one.

    Names are folded after the totals per spelling, so each spelling is
    normalized once per hour and not once per row.
    """
    totals = hourly_totals(flat).withColumn("owner", normalized_owner("own_entity"))
    folded = totals.groupBy("hour_end", "owner").agg(*[F.sum(c).cast("long").alias(c) for c in ("num_samples", *INBOUND)])
    return breach_ratios(folded, ("hour_end", "owner"))


def hourly_measure_lists(flat: DataFrame) -> DataFrame:
    """Per hour, every (owner, six counters) tuple, duplicates kept, sorted.

    The list of an hour is one value, so it has to fit in one row; the
    counting reports never build it.
    """
    tup = F.struct("own_entity", *COUNTERS)
    return _timed(flat).groupBy("hour_end").agg(F.array_sort(F.collect_list(tup)).alias("measures"))


def merge_breach_counters(flat: DataFrame, keys: Sequence[str] = INTERFACE) -> DataFrame:
    """Counter tuples added field by field per interface over the whole period."""
    return flat.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), *[sum_as_long(c).alias(c) for c in COUNTERS])


def interface_speed_changes(flat: DataFrame) -> DataFrame:
    """Interfaces reporting two or more link speeds within one hour."""
    agg = _timed(flat).groupBy("hour_end", *INTERFACE).agg(
        F.count_distinct("ifspeed").alias("n_speeds"),
        F.min("ifspeed").alias("min_speed"),
        F.max("ifspeed").alias("max_speed"),
    )
    return agg.where(F.col("n_speeds") >= 2)


def worst_interfaces_per_hour(flat: DataFrame, k: int = 5) -> DataFrame:
    """Per hour, the ``k`` interfaces (speed ignored) with the highest inbound >50 % share."""
    totals = _timed(flat).groupBy("hour_end", *INTERFACE).agg(
        sum_as_long("num_samples").alias("t"), sum_as_long("ingt50").alias("i"))
    shares = totals.where(F.col("t") > 0).withColumn(
        "ratio50", F.col("i").cast("double") / F.col("t").cast("double"))
    order = [F.col("ratio50").desc()] + [F.col(c).asc_nulls_first() for c in INTERFACE]
    top = top_k_per_group(shares, ["hour_end"], order, k)
    return top.select("hour_end", F.col("rank").cast("int").alias("rank"), *INTERFACE, "ratio50")


SUMMARY_LIST_FIELDS = ("src_id", "own_entity", "ifindex", "ifspeed", "eventtime", "num_samples") + COUNTERS


def group_summary_by_minute(nested: DataFrame) -> DataFrame:
    """Per event-minute directory, the sorted list of its summaries (details left out)."""
    flat = flatten_summaries(nested).where(F.col("eventtime").isNotNull())
    tup = F.struct(*SUMMARY_LIST_FIELDS)
    return flat.groupBy(minute_path("eventtime").alias("path")).agg(
        F.array_sort(F.collect_list(tup)).alias("records"))
