"""Ordering within groups, without putting a whole group into one task.

* ``top_k_per_group`` filters ``row_number() <= k``; Spark plans that as a
  per-partition group limit before the shuffle, so at most ``k`` rows per
  group and input partition cross the network however hot a group is.
* ``ordered_positions`` numbers every row of every group in sort order.  The
  rows are range-partitioned on (group, sort keys), so a hot group is split
  over many tasks; each task numbers its own rows, and a small table of
  per-task counts gives every task the offset at which its share of a group
  starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.session import shared_root


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which should be total)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` is planned as a per-task top-k followed by a merge
    of at most ``k`` rows per task; only the final ``k`` rows are numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def ordered_positions(df: DataFrame, group: str, order: Sequence[str], pos: str = "pos",
                      num_partitions: int | None = None) -> DataFrame:
    """Adds ``pos``, the 1-based place of each row in its group sorted by ``order``.

    Ascending order with nulls first.  Rows equal in every sort key get
    consecutive positions in an arbitrary order, so the sort keys should
    identify a row up to exact copies.
    """
    spark = df.sparkSession
    shared_root(spark)  # the numbered rows are checkpointed to the shared folder
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Number rows inside each task.  The numbering is written once so the
    # offsets below and the rows they apply to come from the same execution.
    numbered = (
        ranged.withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    spans = numbered.groupBy(group, "_task").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = numbered.join(spans, on=[group, "_task"], how="inner")
    return joined.withColumn(
        pos, (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int")
    ).drop("_task", "_row", "_first", "_n", "_before")
