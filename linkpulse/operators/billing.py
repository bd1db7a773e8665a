"""Burst billing: owners pay for the 95th percentile of their traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import MS_PER_MINUTE, floor_div
from linkpulse.operators.owners import normalized_owner
from linkpulse.operators.raw import flatten_raw

SLOT_MS = 5 * MS_PER_MINUTE
RATES = {"in": "in_octets_rate", "out": "out_octets_rate"}


def _p95(rates: Column) -> Column:
    """Of m rates, the one of rank ceil(19 m / 20); null if there is none."""
    rank = F.floor((F.size(rates) * 19 + 19) / 20).cast("int")
    return F.get(F.sort_array(rates), rank - 1)


def owner_burst_billing(nested: DataFrame) -> DataFrame:
    """Per owner, the 95th percentile inbound and outbound rate (bytes/s) over five-minute slots, and the billed bits/s.

    Replayed samples count once, and all spellings of an owner's name are one
    owner.  An owner's rate in a slot is the sum of its interfaces' mean rates.
    The larger direction is billed.  Samples are summed per interface and slot
    before names are folded, so what is gathered per owner is one number per
    slot, about 105,000 a year.
    """
    rows = flatten_raw(nested.distinct(), ["owning_entity", "hostname", "ifindex", "eventtime", *RATES.values()])
    key = ["hostname", "ifindex", "slot"]
    sums = rows.where(F.col("eventtime").isNotNull()).groupBy(
        "owning_entity", "hostname", "ifindex", floor_div("eventtime", SLOT_MS).alias("slot")).agg(
        *[c for side, rate in RATES.items() for c in (
            F.sum(F.col(rate).cast("double")).alias(f"{side}_sum"), F.count(rate).alias(f"{side}_n"))])
    interfaces = sums.withColumn("owner", normalized_owner("owning_entity")).groupBy("owner", *key).agg(
        *[(F.sum(f"{side}_sum") / F.nullif(F.sum(f"{side}_n"), F.lit(0))).alias(side) for side in RATES])
    slots = interfaces.groupBy("owner", "slot").agg(*[F.sum(side).alias(side) for side in RATES])
    billed = slots.groupBy("owner").agg(*[_p95(F.collect_list(side)).alias(f"{side}_p95") for side in RATES])
    return billed.withColumn("billed_bits_per_s", 8 * F.greatest("in_p95", "out_p95"))
