"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_slices(key: Column, slices: int) -> Column:
    """Which of ``slices`` equal ranges of 64-bit values ``key`` falls in, in ascending order."""
    return F.least(F.floor((key / F.lit(2.0**64) + 0.5) * slices), F.lit(slices - 1)).cast("long")


def totals_before(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with the column ``before``: the sum of ``value`` over the earlier rows of the group.

    Rows are ordered by ``bucket``, then by the columns ``order``. ``bucket`` splits a group
    into ranges that fit a task: sums per range come first, so no task ever holds a whole
    group. ``rows`` is read twice and should be a written table. Group columns must not be
    NULL.
    """
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy(*group, bucket)
        .agg(F.sum(value).alias("_sum"))
        .select(*group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(ranges, [*group, bucket]).withColumn(
        "before", F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    ).drop("_start")
