"""Compares the summaries that hosts report with a rollup of their raw samples."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.numbers import sum_as_long
from linkpulse.functions.time import hour_start
from linkpulse.operators.raw import INTERFACE_HOUR, raw_hourly_interface_rollup

BREACHES = ("ingt50", "ingt75", "ingt90", "outgt50", "outgt75", "outgt90")
COUNTS = ("n", *BREACHES)
MAXIMA = ("maxin", "maxout")


@dataclass(frozen=True)
class Reconciliation:
    """The comparison per interface and hour, and the summaries whose source has no known host."""

    hours: DataFrame
    unknown_sources: DataFrame


def _any_differs(names: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, [~F.col(f"raw_{n}").eqNullSafe(F.col(f"reported_{n}")) for n in names])


def reconcile(raw: DataFrame, summaries: DataFrame, hosts: DataFrame) -> Reconciliation:
    """Joins both sides per interface and UTC hour and flags counts and maxima that disagree.

    ``raw`` is the landed sample table, ``summaries`` has one row per source,
    interface and period, ``hosts`` names the host of each source.  Repeated
    rows count once; hours found on one side only have nulls for the other.
    """
    known = hosts.where("src_id is not null and hostname is not null").select("src_id", "hostname").distinct()
    summaries = summaries.distinct()
    timed = summaries.join(known, "src_id").where("ifindex is not null and eventtime is not null")
    reported = timed.groupBy("hostname", "ifindex", hour_start("eventtime").alias("hour_start")).agg(
        sum_as_long("num_samples").alias("reported_n"), *[sum_as_long(c).alias(f"reported_{c}") for c in BREACHES],
        *[F.max(c).alias(f"reported_{c}") for c in MAXIMA])
    named = raw.distinct().where("baseinfo.hostname is not null and baseinfo.ifindex is not null")
    measured = raw_hourly_interface_rollup(named).withColumnRenamed("n_samples", "n").select(
        *INTERFACE_HOUR, *[F.col(c).alias(f"raw_{c}") for c in COUNTS + MAXIMA])
    hours = measured.join(reported, list(INTERFACE_HOUR), "full").select(
        *INTERFACE_HOUR, "raw_n", "reported_n", *[f"{side}_{c}" for c in MAXIMA for side in ("raw", "reported")],
        _any_differs(COUNTS).alias("counts_differ"), _any_differs(MAXIMA).alias("maxima_differ"))
    return Reconciliation(hours, summaries.join(known, "src_id", "left_anti"))
