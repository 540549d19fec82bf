"""Seeded synthetic portfolios of any size, built as shuffle-free Spark jobs.

Each table is ``spark.range`` over its ids with every column computed from uniform values
hashed from (seed, column, id). The value of a row depends only on the seed and its id,
never on the partitioning, so any number of tasks produce the same table. Distributions
follow the source system's generator:

* policyholders: states weighted SP .35, RJ .20, MG .15, RS .10, PR .08, BA .05, PE .04,
  CE .03; segments PF .65, PJ .35; signup date uniform over 2018-01-01..2023-12-31; risk
  score uniform 1..10; name ``Cliente_<id>``;
* policies: holder uniform over customers; lines Auto .30, Vida .25, Residencial .20,
  Saúde .15, Empresarial .10; annual premium normal(3500, 1500) clipped to [500, 15000];
  sum insured normal(150000, 80000) clipped to [10000, 800000]; start uniform over
  2019-01-01..2023-06-30; status Ativa .70, Cancelada .15, Vencida .15; end one calendar
  year after the start;
* claims: policy uniform; cause uniform over the seven causes; claimed normal(25000,
  15000) clipped to [500, 200000]; date of loss uniform over 2019-06-01..2024-01-31;
  status Pago .55, Em análise .25, Negado .15, Em recurso .05; resolution days
  exponential with mean 30 clipped to [1, 365] and truncated; paid 60–100% of the claim
  when paid, else 0;
* premium payments: policy uniform; amount normal(300, 120) clipped to [50, 1500]; due date
  uniform over 2019-01-01..2024-01-31; status Pago .75, Atrasado .15, Inadimplente .10.

Amounts are rounded to cents. Normal values come from the Box-Muller transform.

Optional skew reproduces what real portfolios have: ``hot_customer_share`` of the policies
go to customer 1 (a large company) and ``hot_policy_share`` of the claims and payments to
policy 1 (a fleet policy), which exercises the hot-key handling of the analyses.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira import schemas
from carteira.functions import columns as C

STATES = (("SP", 0.35), ("RJ", 0.20), ("MG", 0.15), ("RS", 0.10), ("PR", 0.08), ("BA", 0.05), ("PE", 0.04), ("CE", 0.03))
SEGMENTS = (("PF", 0.65), ("PJ", 0.35))
LINES = (("Auto", 0.30), ("Vida", 0.25), ("Residencial", 0.20), ("Saúde", 0.15), ("Empresarial", 0.10))
POLICY_STATUSES = (("Ativa", 0.70), ("Cancelada", 0.15), ("Vencida", 0.15))
CAUSES = ("Colisão", "Furto/Roubo", "Incêndio", "Danos naturais", "Invalidez", "Falecimento", "Danos elétricos")
CLAIM_STATUSES = (("Pago", 0.55), ("Em análise", 0.25), ("Negado", 0.15), ("Em recurso", 0.05))
PAYMENT_STATUSES = (("Pago", 0.75), ("Atrasado", 0.15), ("Inadimplente", 0.10))

_TWO_52 = float(2**52)


def uniform(seed: int, column: str, salt: int = 0) -> Column:
    """A uniform value in (0, 1) hashed from (seed, column, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.lit(salt), F.col("id"))
    return (F.shiftrightunsigned(h, 12).cast("double") + 0.5) / _TWO_52


def weighted(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """The label whose cumulative weight band holds ``u``."""
    expr = None
    upper = 0.0
    for label, weight in choices[:-1]:
        upper += weight
        expr = F.when(u < upper, F.lit(label)) if expr is None else expr.when(u < upper, F.lit(label))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def normal(seed: int, column: str, mean: float, sd: float) -> Column:
    """Box-Muller normal value from two hashed uniforms."""
    u1 = uniform(seed, column, 1)
    u2 = uniform(seed, column, 2)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return F.lit(mean) + F.lit(sd) * z


def money_between(seed: int, column: str, mean: float, sd: float, lo: float, hi: float) -> Column:
    return F.round(C.clip(normal(seed, column, mean, sd), lo, hi), 2)


def uniform_int(seed: int, column: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.floor(uniform(seed, column) * (hi - lo + 1)) + lo).cast("long")


def uniform_date(seed: int, column: str, first: str, last: str) -> Column:
    span = F.datediff(F.lit(last).cast("date"), F.lit(first).cast("date")) + 1
    offset = F.floor(uniform(seed, column) * span).cast("int")
    return F.date_add(F.lit(first).cast("date"), offset)


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions)


def generate_policyholders(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    return _ids(spark, n, partitions).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("Cliente_"), F.col("id").cast("string")).alias("name"),
        weighted(uniform(seed, "state"), STATES).alias("state"),
        weighted(uniform(seed, "segment"), SEGMENTS).alias("segment"),
        uniform_date(seed, "signup_date", "2018-01-01", "2023-12-31").alias("signup_date"),
        uniform_int(seed, "risk_score", 1, 10).alias("risk_score"),
    )


def _hot_or_uniform(seed: int, column: str, n: int, hot_share: float) -> Column:
    """Key 1 for a ``hot_share`` of the rows, else uniform over 1..n."""
    uniform_key = uniform_int(seed, column, 1, n)
    if hot_share <= 0:
        return uniform_key
    return F.when(uniform(seed, column + ":hot") < hot_share, F.lit(1).cast("long")).otherwise(uniform_key)


def generate_policies(
    spark: SparkSession,
    n: int,
    n_customers: int,
    seed: int = 42,
    partitions: int | None = None,
    hot_customer_share: float = 0.0,
) -> DataFrame:
    start = uniform_date(seed, "start_date", "2019-01-01", "2023-06-30")
    return _ids(spark, n, partitions).select(
        F.col("id").alias("policy_id"),
        _hot_or_uniform(seed, "customer_id", n_customers, hot_customer_share).alias("customer_id"),
        weighted(uniform(seed, "line"), LINES).alias("line"),
        money_between(seed, "annual_premium", 3500, 1500, 500, 15000).alias("annual_premium"),
        money_between(seed, "sum_insured", 150000, 80000, 10000, 800000).alias("sum_insured"),
        start.alias("start_date"),
        weighted(uniform(seed, "policy_status"), POLICY_STATUSES).alias("status"),
        C.add_years(start, 1).alias("end_date"),
    )


def generate_claims(
    spark: SparkSession,
    n: int,
    n_policies: int,
    seed: int = 42,
    partitions: int | None = None,
    hot_policy_share: float = 0.0,
) -> DataFrame:
    status = weighted(uniform(seed, "claim_status"), CLAIM_STATUSES)
    claimed = money_between(seed, "claimed_amount", 25000, 15000, 500, 200000)
    share = F.lit(0.6) + F.lit(0.4) * uniform(seed, "paid_share")
    days = C.clip(F.lit(-30.0) * F.log(uniform(seed, "resolution_days")), 1.0, 365.0)
    cause_index = F.floor(uniform(seed, "cause") * len(CAUSES)).cast("int") + 1
    occurred = uniform_date(seed, "occurred_on", "2019-06-01", "2024-01-31")
    return (
        _ids(spark, n, partitions)
        .select(
            F.col("id").alias("claim_id"),
            _hot_or_uniform(seed, "claim_policy", n_policies, hot_policy_share).alias("policy_id"),
            F.element_at(F.array(*[F.lit(c) for c in CAUSES]), cause_index).alias("cause"),
            claimed.alias("claimed_amount"),
            occurred.alias("occurred_on"),
            status.alias("status"),
            F.floor(days).cast("long").alias("resolution_days"),
            share.alias("_share"),
        )
        .withColumn(
            "paid_amount",
            F.when(F.col("status") == schemas.CLAIM_PAID, F.round(F.col("claimed_amount") * F.col("_share"), 2))
            .otherwise(F.lit(0.0)),
        )
        .drop("_share")
        .withColumn("reported_at", F.col("occurred_on").cast("timestamp_ntz"))
    )


def generate_payments(
    spark: SparkSession,
    n: int,
    n_policies: int,
    seed: int = 42,
    partitions: int | None = None,
    hot_policy_share: float = 0.0,
) -> DataFrame:
    due = uniform_date(seed, "due_date", "2019-01-01", "2024-01-31")
    return _ids(spark, n, partitions).select(
        F.col("id").alias("payment_id"),
        _hot_or_uniform(seed, "payment_policy", n_policies, hot_policy_share).alias("policy_id"),
        money_between(seed, "amount", 300, 120, 50, 1500).alias("amount"),
        due.alias("due_date"),
        weighted(uniform(seed, "payment_status"), PAYMENT_STATUSES).alias("status"),
        due.cast("timestamp_ntz").alias("recorded_at"),
    )


def generate_portfolio(
    spark: SparkSession,
    n_customers: int,
    n_policies: int,
    n_claims: int,
    n_payments: int,
    seed: int = 42,
    rows_per_partition: int = 1_000_000,
    hot_customer_share: float = 0.0,
    hot_policy_share: float = 0.0,
) -> dict[str, DataFrame]:
    """The four tables of a synthetic portfolio of the given sizes."""

    def parts(n: int) -> int:
        return max(1, -(-n // rows_per_partition))

    return {
        "policyholders": generate_policyholders(spark, n_customers, seed, parts(n_customers)),
        "policies": generate_policies(spark, n_policies, n_customers, seed, parts(n_policies), hot_customer_share),
        "claims": generate_claims(spark, n_claims, n_policies, seed, parts(n_claims), hot_policy_share / 10),
        "premium_payments": generate_payments(
            spark, n_payments, n_policies, seed, parts(n_payments), hot_policy_share
        ),
    }
