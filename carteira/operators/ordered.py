"""Rank, tile, percent-rank, running-sum and top-k operators that scale with the rows.

A plain SQL window such as ``RANK() OVER (ORDER BY score DESC)`` has no partition key, so
Spark evaluates it in a single task; ``PARTITION BY state`` or ``PARTITION BY segment``
gives only as many tasks as there are states or segments. Over every policyholder or every
policy that does not scale. The operators here give the same values with a bounded amount
of work per task:

* rows are grouped into *buckets* that follow the sort order (equal sort values always share
  a bucket, and every row of a bucket sorts before every row of the next bucket);
* a small table of per-bucket counts or sums gets an exclusive running total (the bucket's
  offset), using a window over that small table only;
* each row takes its position inside its bucket from an ordinary window partitioned by the
  bucket, and adds the offset.

Bucket tables hold one row per distinct bucket, so their size is bounded by the bucket count
and not by the data. They are written before they are joined back with a plain join: the
planner then knows their size and broadcasts small ones without first shuffling all rows on
the few bucket values, and keeps a shuffle join for large ones.

When only a few rows of a large table are wanted (a top 20), :func:`rows_before` places just
those rows among all others, in one aggregation.
NULL sort values are placed last throughout, and joins back to buckets are NULL-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.session import materialize

# (column name, descending) pairs; NULLs always sort last.
OrderSpec = Sequence[tuple[str, bool]]


def sort_exprs(order: OrderSpec, prefix: str = "") -> list[Column]:
    return [
        F.col(prefix + c).desc_nulls_last() if desc else F.col(prefix + c).asc_nulls_last()
        for c, desc in order
    ]


def _join_back(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach the columns of ``table`` (keyed by ``_b_<key>`` columns) to ``df``, NULL-safe."""
    table = materialize(table, "bucket-table")
    cond = [df[k].eqNullSafe(table[f"_b_{k}"]) for k in keys]
    joined = df.join(table, cond, "left")
    return joined.drop(*[f"_b_{k}" for k in keys])


def value_rank(
    df: DataFrame,
    order: OrderSpec,
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """``rank()`` with gaps over ``order`` within ``partition_by``, as a 64-bit column.

    Meant for sort keys with few distinct values (scores, counts): the rank of a row is one
    plus the number of rows of its partition that sort strictly before it, computed from the
    table of row counts per distinct (partition, sort values).
    """
    keys = list(partition_by) + [c for c, _ in order]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy(*sort_exprs(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    table = counts.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("long").alias(name),
    )
    return _join_back(df, table, keys)


def range_bucket(df: DataFrame, value: str, buckets: int, log_scale: bool = False) -> Column:
    """An order-preserving bucket number of a numeric column, about ``buckets`` in all.

    The limits come from the column itself as scalar subqueries, so no data goes through the
    driver. Equal values land in one bucket and larger values never land in
    an earlier bucket. NULL values get a NULL bucket.

    Buckets have equal widths between the lowest and the highest thousandth of the values,
    which join the first and the last bucket: a few extreme ids don't stretch the buckets of
    all others. With ``log_scale`` the buckets are equal steps of ``log(1 + value − minimum)``,
    for values with a heavy tail such as revenue.
    """
    stats = df.select(F.col(value).cast("double").alias("_v"))
    number = F.col(value).cast("double")
    if log_scale:
        lo = stats.agg(F.min("_v")).scalar()
        hi = stats.agg(F.max("_v")).scalar()
        span = F.greatest(F.log1p(hi - lo), F.lit(1e-9))
        return F.floor(F.log1p(number - lo) * F.lit(float(buckets)) / span).cast("long")
    # Written first: approximate percentiles may differ between two evaluations, and every
    # branch that reads the buckets must see the same ones.
    limits = materialize(stats.agg(F.percentile_approx("_v", [0.001, 0.999], 10_000).alias("limits")), "value-limits").scalar()
    lo, hi = limits[0], limits[1]
    width = F.greatest((hi - lo) / F.lit(float(buckets)), F.lit(1e-9))
    inside = F.when(number < lo, lo).when(number > hi, hi).otherwise(number)
    return F.floor((inside - lo) / width).cast("long")


def ntile_total_order(
    df: DataFrame,
    tiles: int,
    order: OrderSpec,
    id_col: str,
    name: str = "ntile",
    buckets: int = 4096,
) -> DataFrame:
    """``ntile(tiles)`` over ``order`` then ``id_col`` ascending, over the whole table.

    ``order`` should have few distinct values (a score); ``id_col`` is a unique numeric key
    that breaks ties. Position = rows in earlier (order values, id range) buckets + row
    number inside the bucket. With q = rows div tiles and r = rows mod tiles, the first r
    tiles hold q + 1 rows and the others q, as SQL's NTILE does.
    """
    keys = [c for c, _ in order]
    with_bucket = df.withColumn("_bucket", range_bucket(df, id_col, buckets))
    bucket_order = list(order) + [("_bucket", False)]
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*sort_exprs(bucket_order)).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    table = counts.select(
        *[F.col(k).alias(f"_b_{k}") for k in [*keys, "_bucket"]],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    placed = _join_back(with_bucket, table, [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col(id_col).asc_nulls_last())
    pos = F.col("_offset") + F.row_number().over(inside)
    return placed.withColumn(name, tile_of(pos, F.col("_total"), tiles)).drop("_bucket", "_offset", "_total")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """The tile of the row at ``position`` (from 1) of ``total`` ordered rows."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big_rows = r * (q + 1)
    tile = F.when(position <= big_rows, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big_rows - 1) / q) + 1
    )
    return tile.cast("long")


def percent_rank_by_value(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str],
    name: str = "percent_rank",
    buckets: int = 4096,
) -> DataFrame:
    """``percent_rank()`` over ``value`` ascending (NULLs last) within ``partition_by``.

    (rank − 1) / (rows − 1), 0.0 for a partition of one row, where rank is the rank with
    gaps. Values are bucketed on a log scale of their range (money is heavy-tailed); the
    rank is the count of rows in earlier buckets of the partition plus ``rank()`` inside the
    bucket.
    """
    parts = list(partition_by)
    with_bucket = df.withColumn("_bucket", range_bucket(df, value, buckets, log_scale=True))
    counts = with_bucket.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*parts)
        .orderBy(F.col("_bucket").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = Window.partitionBy(*parts)
    table = counts.select(
        *[F.col(k).alias(f"_b_{k}") for k in [*parts, "_bucket"]],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_total"),
    )
    placed = _join_back(with_bucket, table, [*parts, "_bucket"])
    inside = Window.partitionBy(*parts, "_bucket").orderBy(F.col(value).asc_nulls_last())
    rank = F.col("_offset") + F.rank().over(inside)
    pr = F.when(
        F.col("_total") > 1,
        (rank - 1).cast("double") / (F.col("_total") - 1).cast("double"),
    ).otherwise(F.lit(0.0))
    return placed.withColumn(name, pr).drop("_bucket", "_offset", "_total")


def running_sum(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str],
    coarse: OrderSpec,
    fine: OrderSpec,
    name: str,
) -> DataFrame:
    """Running ``sum(value)`` within ``partition_by`` over ``coarse`` then ``fine`` order.

    Same result as ``SUM(value) OVER (PARTITION BY p ORDER BY coarse, fine ROWS BETWEEN
    UNBOUNDED PRECEDING AND CURRENT ROW)``: NULL values are skipped and the sum is NULL
    until the first non-NULL value. ``coarse`` columns must have few distinct values per
    partition (day counts); the offset of each coarse group comes from a small table of
    group totals, and only rows of one coarse group meet in a window task. ``value`` should
    be an exact (integer or decimal) column so that the grouping cannot change the sum.
    """
    parts = list(partition_by)
    keys = parts + [c for c, _ in coarse]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*parts).orderBy(*sort_exprs(coarse)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    table = totals.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        F.sum("_t").over(before).alias("_offset"),
    )
    placed = _join_back(df, table, keys)
    inside = Window.partitionBy(*keys).orderBy(*sort_exprs(fine)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = F.sum(value).over(inside)
    total = F.when(F.col("_offset").isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(local, F.lit(0))
    )
    return placed.withColumn(name, total).drop("_offset")


def _sort_key(order: OrderSpec) -> Column:
    """Numeric sort columns as one value that compares in ``order``, NULLs last."""
    parts = []
    for i, (c, desc) in enumerate(order):
        value = -F.col(c) if desc else F.col(c)
        parts += [F.col(c).isNull().alias(f"null{i}"), F.coalesce(value, F.lit(0)).alias(f"value{i}")]
    return F.struct(*parts)


def rows_before(few: DataFrame, among: DataFrame, order: OrderSpec, partition_by: Sequence[str], name: str) -> DataFrame:
    """``few`` with the number of rows of ``among`` that sort strictly before each of them in
    ``order`` (numeric columns, NULLs last) within ``partition_by``.

    ``few`` must be small and already computed (the first rows of a ranking). Each row of
    ``among`` is counted once, under the first of the few sort keys that comes after it, so
    the one shuffle carries at most a count per partition and key.
    """
    parts = list(partition_by)
    keys = few.agg(F.array_sort(F.collect_set(_sort_key(order)))).scalar()
    own = _sort_key(order)
    key = F.col("_key")
    counted = (
        among.select(*parts, own.alias("_own"), keys.alias("_keys"))
        .withColumn("_key", F.get(F.filter("_keys", lambda k: k > F.col("_own")), F.lit(0)))
        .where(key.isNotNull())
        .groupBy(*parts, "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    wanted = few.select(*parts, own.alias("_key"), F.lit(0).cast("bigint").alias("_n"))
    upto = Window.partitionBy(*parts).orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    table = (
        counted.union(wanted)
        .groupBy(*parts, "_key")
        .agg(F.sum("_n").alias("_n"))
        .select(*[F.col(c).alias(f"_b_{c}") for c in [*parts, "_key"]], F.sum("_n").over(upto).alias(name))
    )
    # every one of the few rows has its own entry, so an inner join may broadcast the few
    few = few.withColumn("_key", own)
    same = [few[c].eqNullSafe(table[f"_b_{c}"]) for c in [*parts, "_key"]]
    return few.join(table, same).drop("_key", *[f"_b_{c}" for c in [*parts, "_key"]])


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: OrderSpec,
    k: int,
    name: str = "position",
    fanout: int = 64,
) -> DataFrame:
    """First ``k`` rows of each group in ``order`` (which must be a total order), numbered.

    Two phases: rows are first cut to the top ``k`` of each (group, hash slice), which many
    tasks do in parallel even when one group holds most rows; then the at most
    ``k × fanout`` survivors of each group are numbered in one small window.
    """
    groups = list(group_by)
    slice_col = F.pmod(F.xxhash64(*[F.col(c) for c, _ in order]), F.lit(fanout))
    first = (
        df.withColumn("_slice", slice_col)
        .withColumn(
            "_pos",
            F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*sort_exprs(order))),
        )
        .where(F.col("_pos") <= k)
        .drop("_slice", "_pos")
    )
    final = Window.partitionBy(*groups).orderBy(*sort_exprs(order))
    return (
        first.withColumn(name, F.row_number().over(final).cast("long"))
        .where(F.col(name) <= k)
    )
