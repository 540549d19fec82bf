"""The five portfolio analyses, in their full form and in their short report form.

* loss ratio by line: paid claims as a percentage of active annual premium;
* customer risk ranking: score and claim count rank, rank within the state, risk quartile;
* monthly claims trend: paid claims per month with moving average, change and year to date;
* lapse risk: active policies whose latest billed due date is over 60 days old;
* lifetime value: premium revenue per customer against the customer's segment.

The analyses are independent: each reads only the base tables. Ranks, tiles and running
totals over customers or policies use the distributed forms of
:mod:`carteira.operators.ordered`; windows over months stay plain windows because there is
one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions import columns as C
from carteira.operators import ordered
from carteira.plans import stages
from carteira.session import materialize

# ---------------------------------------------------------------- loss ratio


def loss_ratio_by_line(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Paid claims as a percentage of active annual premium, per line of business.

    Premium counts active policies only, while paid claims count on policies of any
    status; a line with paid claims but no active policy has no row.
    """
    return loss_ratio_from_paid(policies, stages.paid_claims_by_line_exact(claims, policies))


def loss_ratio_from_paid(policies: DataFrame, paid_by_line: DataFrame) -> DataFrame:
    """The same from the paid claims (``claim_count``, ``paid`` in cents) of each line."""
    premium = stages.premiums_by_line_exact(policies)
    paid = paid_by_line.select(F.col("line").alias("_paid_line"), F.col("claim_count").alias("_claims"), "paid")
    joined = premium.join(paid, premium["line"] == paid["_paid_line"], "left")
    paid_or_zero = F.coalesce(F.col("paid"), C.zero_money())
    return joined.select(
        "line",
        "policy_count",
        C.amount("premium").alias("total_premium"),
        F.coalesce(F.col("_claims"), F.lit(0)).cast("long").alias("claim_count"),
        C.amount(paid_or_zero).alias("total_paid"),
        C.ratio_pct(paid_or_zero, "premium").alias("loss_ratio_pct"),
    ).orderBy(F.col("loss_ratio_pct").desc_nulls_last(), F.col("line").asc_nulls_last())


# ---------------------------------------------------------------- risk ranking

RISK_ORDER = [("risk_score", True), ("claim_count", True)]
SCORE_ORDER = [("risk_score", True)]


# Up to this many rows are ranked by placing them among all others; longer results rank all.
FEW_ROWS = 1000


def _riskiest_holders(
    policyholders: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame, state_rank: bool, limit: int
) -> DataFrame:
    """The first ``limit`` holders of the risk ranking with their ranks and quartile.

    They are picked by a sort with a limit first. Only their own payments are read further,
    and all other holders are merely counted.
    """
    holders = policyholders.select("customer_id", "name", "state", "segment", "risk_score")
    figures = (
        holders.join(stages.claims_by_customer_exact(claims, policies), "customer_id", "left")
        .withColumn("claim_count", C.zero_if_null("claim_count").cast("long"))
        .withColumn("paid", F.coalesce("paid", C.zero_money()))
    )
    top = materialize(figures.orderBy(*ordered.sort_exprs([*RISK_ORDER, ("customer_id", False)])).limit(limit))
    theirs = materialize(policies.select("policy_id", "customer_id").join(top.select("customer_id"), "customer_id", "left_semi"))
    billed = stages.defaults_by_customer(payments.join(theirs.select("policy_id"), "policy_id", "left_semi"), theirs)
    by_id = [*SCORE_ORDER, ("customer_id", False)]
    places = ordered.rows_before(top.select("customer_id", "risk_score"), holders, by_id, [], "_before")
    if state_rank:
        top = ordered.rows_before(top, holders, SCORE_ORDER, ["state"], "_riskier_in_state")
        top = top.withColumn("state_risk_rank", F.col("_riskier_in_state") + 1)
    holder_count = holders.agg(F.count(F.lit(1))).scalar()
    ranked = top.join(places.select("customer_id", "_before"), "customer_id").join(billed, "customer_id", "left")
    return ranked.withColumns({
        "defaulted_payments": C.zero_if_null("defaulted_payments").cast("long"),
        "default_rate_pct": C.ratio_pct("defaulted_payments", "total_payments"),
        "risk_rank": F.rank().over(Window.orderBy(*ordered.sort_exprs(RISK_ORDER))).cast("long"),
        "risk_quartile": ordered.tile_of(F.col("_before") + 1, holder_count, 4),
    })


def _ranked_holders(
    policyholders: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    state_rank: bool,
    limit: int | None,
) -> DataFrame:
    if limit is not None and limit <= FEW_ROWS:
        return _riskiest_holders(policyholders, policies, claims, payments, state_rank, limit)
    profile = materialize(stages.customer_risk_profile_exact(policyholders, policies, claims, payments))
    ranked = ordered.value_rank(profile, RISK_ORDER, name="risk_rank")
    if state_rank:
        ranked = ordered.value_rank(ranked, SCORE_ORDER, partition_by=["state"], name="state_risk_rank")
    return ordered.ntile_total_order(ranked, 4, SCORE_ORDER, "customer_id", name="risk_quartile")


def customer_risk_ranking(
    policyholders: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    limit: int | None = 20,
) -> DataFrame:
    """Policyholders ranked by risk score then claim count, with default rate, state rank
    and risk quartile (1 is riskiest). Ranks and tiles cover every holder; ``limit`` cuts
    the ordered result (``None`` keeps every holder)."""
    ranked = _ranked_holders(policyholders, policies, claims, payments, state_rank=True, limit=limit)
    out = ranked.select(
        "customer_id",
        "name",
        "state",
        "segment",
        "risk_score",
        "claim_count",
        C.amount("paid").alias("total_paid"),
        "default_rate_pct",
        "risk_rank",
        "state_risk_rank",
        "risk_quartile",
    ).orderBy("risk_rank", "customer_id")
    return out.limit(limit) if limit is not None else out


def customer_risk_report(
    policyholders: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    limit: int | None = 10,
) -> DataFrame:
    """Report form of the risk ranking: defaulted payment count instead of the rate, no
    state rank, the ten riskiest holders."""
    ranked = _ranked_holders(policyholders, policies, claims, payments, state_rank=False, limit=limit)
    out = ranked.select(
        "customer_id",
        "name",
        "state",
        "segment",
        "risk_score",
        "claim_count",
        C.amount("paid").alias("total_paid"),
        "defaulted_payments",
        "risk_rank",
        "risk_quartile",
    ).orderBy("risk_rank", "customer_id")
    return out.limit(limit) if limit is not None else out


# ---------------------------------------------------------------- monthly trend


def add_trend_columns(monthly: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Moving average, previous count, change and year-to-date paid over monthly rows.

    ``monthly`` has one row per month (per ``partition_by`` group) with ``claim_count`` and
    the exact ``paid`` sum. Months without paid claims have no row and are not filled in:
    the previous row is the previous month that has one.
    """
    by_month = Window.partitionBy(*partition_by).orderBy("month")
    three_rows = by_month.rowsBetween(-2, 0)
    year_to_date = Window.partitionBy(*partition_by, F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev = F.lag("claim_count").over(by_month)
    return monthly.select(
        *partition_by,
        "month",
        F.col("claim_count").cast("long").alias("claim_count"),
        C.amount("paid").alias("total_paid"),
        C.round_half_up(F.avg("claim_count").over(three_rows), 2).alias("moving_avg_3m"),
        prev.cast("long").alias("prev_claim_count"),
        (F.col("claim_count") - prev).cast("long").alias("count_change"),
        C.amount(F.sum("paid").over(year_to_date)).alias("ytd_paid"),
    )


def monthly_claims_trend(claims: DataFrame) -> DataFrame:
    """Monthly paid claims with 3-row moving average, change and year-to-date paid."""
    return add_trend_columns(stages.monthly_paid_claims_exact(claims)).orderBy("month")


def monthly_claims_report(claims: DataFrame, limit: int | None = 12) -> DataFrame:
    """Report form of the trend: newest months first, month as ``yyyy-MM`` text, no
    year-to-date. Windows run over every month before the newest ``limit`` are kept."""
    trend = add_trend_columns(stages.monthly_paid_claims_exact(claims))
    newest = trend.orderBy(F.col("month").desc())
    if limit is not None:
        newest = newest.limit(limit)
    return newest.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "claim_count",
        "total_paid",
        "moving_avg_3m",
        "prev_claim_count",
        "count_change",
    ).orderBy(F.col("month").desc())


# ---------------------------------------------------------------- lapse risk

LAPSE_DAYS = 60
LAPSE_ID_RANGES = 64


def lapsing_policies(policies: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Active policies whose latest due date is over 60 days before ``as_of``, banded.

    Never-billed policies have no day count and are left out.
    """
    return lapsing(stages.policy_payment_age(policies, payments, as_of))


def lapsing(aged: DataFrame) -> DataFrame:
    """The policies of ``aged`` over 60 days without a billed due date, banded."""
    return aged.where(F.col("days_since_payment") > LAPSE_DAYS).withColumn(
        "lapse_risk", C.lapse_band("days_since_payment")
    )


def lapse_risk(policies: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Lapse-risk policies with the running premium at risk per line, stalest first."""
    lapsing = materialize(
        lapsing_policies(policies, payments, as_of).withColumn("_premium", C.money("annual_premium"))
    )
    # Policy-id ranges split a day on which many policies were last billed into up to 64
    # window tasks; the range follows policy_id, so the running order is unchanged.
    lapsing = lapsing.withColumn("_ids", ordered.range_bucket(lapsing, "policy_id", LAPSE_ID_RANGES))
    with_total = ordered.running_sum(
        lapsing,
        "_premium",
        partition_by=["line"],
        coarse=[("days_since_payment", True), ("_ids", False)],
        fine=[("policy_id", False)],
        name="_cumulative",
    )
    return with_total.select(
        "policy_id",
        "customer_id",
        "line",
        C.round_half_up("annual_premium", 2).alias("annual_premium"),
        "last_due_date",
        "days_since_payment",
        "defaulted_payments",
        "lapse_risk",
        C.amount("_cumulative").alias("cumulative_premium_at_risk"),
    ).orderBy(F.col("days_since_payment").desc(), "policy_id")


def lapse_risk_report(policies: DataFrame, payments: DataFrame, as_of=None, limit: int | None = 10) -> DataFrame:
    """Report form of lapse risk: the policies longest without a billed due date."""
    out = lapsing_policies(policies, payments, as_of).select(
        "policy_id",
        "customer_id",
        "line",
        C.round_half_up("annual_premium", 2).alias("annual_premium"),
        F.col("days_since_payment").cast("int").alias("days_since_payment"),
        "defaulted_payments",
        "lapse_risk",
    ).orderBy(F.col("days_since_payment").desc(), "policy_id")
    return out.limit(limit) if limit is not None else out


# ---------------------------------------------------------------- lifetime value


def customer_revenue(policyholders: DataFrame, policies: DataFrame) -> DataFrame:
    """Known policyholders with an active or expired policy: policy count and revenue.

    ``revenue`` is the exact sum of their annual premiums in cents (NULL if all NULL).
    """
    per_customer = stages.premiums_by_customer_exact(policies)
    return policyholders.select("customer_id", "segment", "state").join(per_customer, "customer_id")


def customer_ltv(policyholders: DataFrame, policies: DataFrame, limit: int | None = 30) -> DataFrame:
    """Lifetime value and average ticket per customer against the customer's segment:
    segment mean, distance from it and percentile. Segment figures use every qualifying
    customer; ``limit`` cuts the ordered result (``None`` keeps every row)."""
    revenue = materialize(customer_revenue(policyholders, policies))
    segment_stats = materialize(
        revenue.groupBy("segment")
        .agg(F.sum("revenue").alias("_seg_sum"), F.count("revenue").alias("_seg_n"), F.count(F.lit(1)).alias("_seg_rows"))
        .select(
            F.col("segment").alias("_b_segment"),
            F.try_divide(C.amount("_seg_sum"), F.col("_seg_n").cast("double")).alias("_seg_mean"),
            "_seg_rows",
        )
    )
    if limit is not None and limit <= FEW_ROWS:
        top = materialize(revenue.orderBy(F.col("revenue").desc_nulls_last(), "customer_id").limit(limit))
        ranked = ordered.rows_before(top, revenue, [("revenue", False)], ["segment"], "_below")
    else:
        ranked = ordered.percent_rank_by_value(revenue, "revenue", ["segment"], name="_pr")
    ranked = ranked.join(segment_stats, ranked["segment"].eqNullSafe(segment_stats["_b_segment"]), "left")
    if "_below" in ranked.columns:
        share = F.try_divide(F.col("_below").cast("double"), (F.col("_seg_rows") - 1).cast("double"))
        ranked = ranked.withColumn("_pr", F.coalesce(share, F.lit(0.0)))
    revenue_d = C.amount("revenue")
    out = ranked.select(
        "customer_id",
        "segment",
        "state",
        "policy_count",
        C.amount("revenue").alias("ltv"),
        C.round_half_up(F.try_divide(revenue_d, F.col("policy_count").cast("double")), 2).alias("avg_ticket"),
        C.round_half_up("_seg_mean", 2).alias("segment_avg_ltv"),
        C.round_half_up(revenue_d - F.col("_seg_mean"), 2).alias("deviation"),
        C.round_half_up(F.col("_pr") * 100, 1).alias("segment_percentile"),
    ).orderBy(F.col("ltv").desc_nulls_last(), "customer_id")
    return out.limit(limit) if limit is not None else out


def customer_ltv_report(policyholders: DataFrame, policies: DataFrame, limit: int | None = 10) -> DataFrame:
    """Report form of lifetime value: the ten highest-value customers."""
    return customer_ltv(policyholders, policies, limit=limit)
