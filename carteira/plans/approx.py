"""Approximate counts and quantiles, cheap enough to run on every load.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles use
mergeable quantile summaries (``percentile_approx``). Both aggregate partially in every
task and merge small sketches after the shuffle, so a group holding most rows costs no
more than any other, and memory per group is fixed rather than growing with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions import columns as C
from carteira.operators import skew
from carteira.plans import kpis, stages

# Sketches of 2**14 buckets: a standard error of 0.8%, so an estimate is within 5% of the
# exact count with overwhelming probability.
SKETCH_LOG_BUCKETS = 14
# Accuracy of the quantile summaries: rank error at most rows / 10,000.
QUANTILE_ACCURACY = 10_000


def _distinct_policies() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("policy_id", SKETCH_LOG_BUCKETS)).cast("double")


def approx_distinct_policies_by_line(policies: DataFrame) -> DataFrame:
    """Estimated distinct active policies per line."""
    return (
        stages.active_policies(policies)
        .groupBy("line")
        .agg(_distinct_policies().alias("approx_policy_count"))
    )


def approx_billed_policies_by_month(payments: DataFrame) -> DataFrame:
    """Estimated distinct billed policies per due month."""
    return payments.groupBy(C.month_start("due_date").alias("month")).agg(
        _distinct_policies().alias("approx_policies")
    )


def approx_ltv_quantiles_by_segment(policyholders: DataFrame, policies: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer lifetime value per segment."""
    revenue = kpis.customer_revenue(policyholders, policies).where(F.col("revenue").isNotNull())
    q = F.percentile_approx(C.amount("revenue"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        revenue.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
        .select(
            "segment",
            "customers",
            F.col("_q")[0].alias("ltv_p50"),
            F.col("_q")[1].alias("ltv_p90"),
            F.col("_q")[2].alias("ltv_p99"),
        )
    )


def approx_claimed_quantiles_by_cause(claims: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of claimed amount per cause of loss."""
    q = F.percentile_approx("claimed_amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        claims.where(F.col("claimed_amount").isNotNull())
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
        .select("cause", "claims", F.col("_q")[0].alias("claimed_p50"), F.col("_q")[1].alias("claimed_p95"))
    )


def resolution_days_quantiles_by_cause(claims: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of resolution days per cause of loss, over
    claims with a day count."""
    q = F.percentile_approx("resolution_days", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        claims.where(F.col("resolution_days").isNotNull())
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
        .select("cause", "claims", F.col("_q")[0].alias("days_p50"), F.col("_q")[1].alias("days_p95"))
    )


CUBE_KEYS = ("line", "state", "segment")


def portfolio_cells(policies: DataFrame, claims: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Premium, policies, paid claims and a sketch of the holders per line, state and segment.

    Cells of several portfolios or periods add up: sums by addition, holders by merging sketches.
    Policies of every status count; a policy of an unknown holder has no state and segment.
    """
    paid = stages.claims_per_policy(stages.paid_claims(claims))
    per_policy = policies.select("policy_id", "customer_id", "line", "annual_premium").join(paid, "policy_id", "left")
    located = skew.salted_join(per_policy, policyholders.select("customer_id", "state", "segment"), "customer_id", how="left")
    return located.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("policies"), F.coalesce(C.money_sum("annual_premium"), C.zero_money()).alias("premium"),
        F.coalesce(F.sum("claim_count"), F.lit(0)).alias("claims"), F.coalesce(F.sum("paid"), C.zero_money()).alias("paid"),
        F.hll_sketch_agg("customer_id", SKETCH_LOG_BUCKETS).alias("holders"),
    )


def portfolio_totals_cube(cells: DataFrame) -> DataFrame:
    """All totals and subtotals of :func:`portfolio_cells`: one row per combination of line, state
    and segment and of any of them taken together.

    ``summed_over`` names the columns that a row sums over, where they are NULL; elsewhere NULL is a value
    of its own. ``approx_holders`` counts a holder once, also over several lines.
    """
    over = F.array_compact(F.array(*[F.when(F.grouping(c) == 1, F.lit(c)) for c in CUBE_KEYS]))
    return (
        cells.cube(*CUBE_KEYS)
        .agg(
            F.array_join(over, ",").alias("summed_over"), F.sum("policies").alias("policies"), F.sum("premium").alias("premium"),
            F.sum("claims").alias("claims"), F.sum("paid").alias("paid"), F.hll_sketch_estimate(F.hll_union_agg("holders")).alias("approx_holders"),
        )
        .select(*CUBE_KEYS, "summed_over", "policies", "approx_holders", C.amount("premium").alias("total_premium"), F.col("claims").alias("paid_claims"), C.amount("paid").alias("total_paid"))
    )
