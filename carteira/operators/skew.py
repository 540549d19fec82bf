"""Joins of a large fact table to a keyed dimension when a few keys hold many fact rows.

In the portfolio one fleet policy carries about a tenth of all premium payments, and one
company a large share of the policies. A shuffle join sends every row of a key to one
task, so such a key makes one task as large as a tenth of the table. Where an analysis
aggregates, the facts are first aggregated per key (partial aggregation collapses a hot key
to one row per map task before anything is shuffled). Where the result is row level, the
join is salted:

* a sample of the fact keys finds the *hot* keys: those holding at least ``min_share`` of
  the sampled rows. There can be at most ``1 / min_share`` of them whatever the data size,
  so the list is small enough to broadcast;
* each fact row of a hot key gets a salt in ``[0, salts)`` hashed from the row, other fact
  rows get salt 0;
* the dimension row of a hot key is repeated once per salt (at most ``salts / min_share``
  extra rows in all), other dimension rows keep salt 0;
* one shuffle join on (key, salt) then spreads every hot key over ``salts`` tasks, in a
  single pass over the facts.

Every fact row meets exactly the one copy of its dimension row that carries its salt, so
the join keeps its meaning for inner, left, semi and anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(
    facts: DataFrame,
    key: str,
    sample_fraction: float = 0.02,
    min_share: float = 0.001,
    seed: int = 7,
) -> DataFrame:
    """Keys holding at least ``min_share`` of a sample of ``facts`` (at most 1/min_share)."""
    sample = facts.select(key).where(F.col(key).isNotNull()).sample(
        withReplacement=False, fraction=sample_fraction, seed=seed
    )
    sampled_rows = sample.agg(F.count(F.lit(1))).scalar()
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.greatest(sampled_rows * F.lit(min_share), F.lit(2))).select(key)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    salts: int = 64,
    sample_fraction: float = 0.02,
    min_share: float = 0.001,
) -> DataFrame:
    """``facts.join(dimension, key, how)`` with the rows of hot keys spread over ``salts``
    tasks.

    ``dimension`` must be unique on ``key``. ``how`` is one of inner, left, left_semi and
    left_anti (joins that keep or drop fact rows, never duplicate them).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a salted join: {how}")
    hot = F.broadcast(hot_keys(facts, key, sample_fraction, min_share).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn(SALT, F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
        .drop("_hot")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dimension = (
        dimension.join(hot, key, "left").withColumn(SALT, F.explode(copies)).drop("_hot")
    )
    return salted_facts.join(salted_dimension, [key, SALT], how).drop(SALT)
