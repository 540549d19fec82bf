"""The distributed rank, tile, percent-rank, running-sum and top-k operators give the same
values as the plain SQL windows, with ties, NULL sort keys and NULL partitions, whatever
the number of shuffle partitions and buckets."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carteira.operators import ordered


def rows(n=600, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        score = rnd.choice([None, 1, 2, 3, 3, 5, 9, 10, 10])
        group = rnd.choice(["a", "b", None, "c"])
        claims = rnd.choice([0, 0, 1, 2, 7])
        value = rnd.choice([None, 10.0, 10.0, 25.5, 99.99, 1000.0, rnd.random() * 500])
        money = rnd.choice([None, Decimal("100.25"), Decimal("3.10"), Decimal("7.00")])
        days = rnd.choice([61, 61, 90, 91, 180, 181, 400])
        out.append((i * 7 + 13, score, group, claims, value, money, days))
    return out


SCHEMA = "id bigint, score bigint, grp string, claims bigint, value double, money decimal(18,2), days bigint"


@pytest.fixture(params=[1, 3, 8])
def df(spark, request):
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield spark.createDataFrame(rows(), SCHEMA).repartition(request.param + 1)
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def _pairs(result, column):
    return sorted((r.id, r[column]) for r in result.select("id", column).collect())


def test_value_rank_matches_rank(df):
    order = [("score", True), ("claims", True)]
    mine = ordered.value_rank(df, order, name="r")
    plain = df.withColumn(
        "r", F.rank().over(Window.orderBy(*ordered.sort_exprs(order)))
    )
    assert _pairs(mine, "r") == _pairs(plain, "r")


def test_partitioned_value_rank_matches_rank(df):
    order = [("score", True)]
    mine = ordered.value_rank(df, order, partition_by=["grp"], name="r")
    plain = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(*ordered.sort_exprs(order))))
    assert _pairs(mine, "r") == _pairs(plain, "r")


@pytest.mark.parametrize("buckets", [1, 7, 4096])
@pytest.mark.parametrize("tiles", [4, 5])
def test_ntile_matches_ntile(df, buckets, tiles):
    mine = ordered.ntile_total_order(df, tiles, [("score", True)], "id", name="t", buckets=buckets)
    plain = df.withColumn(
        "t", F.ntile(tiles).over(Window.orderBy(F.col("score").desc_nulls_last(), F.col("id").asc()))
    )
    assert _pairs(mine, "t") == _pairs(plain, "t")


@pytest.mark.parametrize("buckets", [1, 5, 4096])
def test_percent_rank_matches_percent_rank(df, buckets):
    mine = ordered.percent_rank_by_value(df, "value", ["grp"], name="p", buckets=buckets)
    plain = df.withColumn(
        "p", F.percent_rank().over(Window.partitionBy("grp").orderBy(F.col("value").asc_nulls_last()))
    )
    assert _pairs(mine, "p") == _pairs(plain, "p")


def test_running_sum_matches_window(df):
    mine = ordered.running_sum(
        df, "money", ["grp"], coarse=[("days", True)], fine=[("id", False)], name="s"
    )
    plain = df.withColumn(
        "s",
        F.sum("money").over(
            Window.partitionBy("grp")
            .orderBy(F.col("days").desc(), F.col("id").asc())
            .rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    assert _pairs(mine, "s") == _pairs(plain, "s")


@pytest.mark.parametrize("fanout", [1, 4, 64])
def test_top_k_per_group_matches_row_number(df, fanout):
    order = [("score", True), ("claims", True), ("id", False)]
    mine = ordered.top_k_per_group(df, ["grp"], order, 3, name="pos", fanout=fanout)
    plain = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy("grp").orderBy(*ordered.sort_exprs(order)))
    ).where("pos <= 3")
    assert _pairs(mine, "pos") == _pairs(plain, "pos")


def test_lone_partition_percent_rank_is_zero(spark):
    one = spark.createDataFrame([(1, "x", 5.0)], "id bigint, grp string, value double")
    assert ordered.percent_rank_by_value(one, "value", ["grp"], name="p").first().p == 0.0


def test_percent_rank_with_a_huge_outlier(spark):
    # one customer far above all others, as a large company is
    data = [(i, "a" if i % 3 else "b", float(500 + (i * 37) % 9000)) for i in range(1, 2000)]
    data.append((5000, "a", 5.0e11))
    df = spark.createDataFrame(data, "id bigint, grp string, value double")
    mine = ordered.percent_rank_by_value(df, "value", ["grp"], name="p")
    plain = df.withColumn("p", F.percent_rank().over(Window.partitionBy("grp").orderBy("value")))
    assert _pairs(mine, "p") == _pairs(plain, "p")
    buckets = df.select(ordered.range_bucket(df, "value", 4096, log_scale=True).alias("b")).distinct().count()
    assert buckets > 500


@pytest.mark.parametrize("parts", [[], ["grp"]])
def test_rows_before_places_a_few_rows_among_all(df, parts):
    order = [("score", True), ("value", False)]
    few = df.orderBy("id").limit(25)
    mine = ordered.rows_before(few, df, order, parts, "n")
    rank = F.rank().over(Window.partitionBy(*parts).orderBy(*ordered.sort_exprs(order)))
    plain = df.withColumn("n", rank - 1).orderBy("id").limit(25)
    assert _pairs(mine, "n") == _pairs(plain, "n")


def test_extreme_ids_leave_the_buckets_of_the_others_even(spark):
    ids = [-(10**15), *range(5000), 10**15]
    rows = spark.createDataFrame([(i, 7) for i in ids] + [(None, 7)], "id long, score int")
    sizes = rows.groupBy(ordered.range_bucket(rows, "id", 100).alias("bucket")).count().collect()
    assert len(sizes) >= 100 and max(r["count"] for r in sizes) <= 100
    assert [r["count"] for r in sizes if r.bucket is None] == [1]
    tiles = ordered.ntile_total_order(rows.where("id is not null"), 2, [("score", True)], "id").collect()
    assert {r.id: r.ntile for r in tiles} == {i: 1 if n < 2501 else 2 for n, i in enumerate(sorted(ids))}
