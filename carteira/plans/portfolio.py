"""Further portfolio analyses built from the same stages: breakdowns by cause, state, risk
score, line, month and risk band, per-customer summaries, and checks of claims and
payments against the policy term.

Facts are aggregated per policy (or per policy and day) before they meet the policies, and
per customer before they meet the policyholders, so hot policies and customers are
collapsed by partial aggregation before any shuffle. Row-level joins use
:func:`carteira.operators.skew.salted_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira import schemas
from carteira.functions import columns as C
from carteira.operators import ordered, skew
from carteira.plans import kpis, stages
from carteira.session import materialize


def claims_by_cause(claims: DataFrame) -> DataFrame:
    """Claim counts, claimed and paid totals and paid share per cause of loss."""
    per_cause = claims.groupBy("cause").agg(
        F.count(F.lit(1)).alias("claim_count"),
        C.count_where(C.is_label("status", schemas.CLAIM_PAID)).alias("paid_count"),
        C.money_sum("claimed_amount").alias("_claimed"),
        C.money_sum("paid_amount").alias("_paid"),
    )
    claimed = F.coalesce(F.col("_claimed"), C.zero_money())
    paid = F.coalesce(F.col("_paid"), C.zero_money())
    return per_cause.select(
        "cause",
        "claim_count",
        "paid_count",
        C.amount(claimed).alias("total_claimed"),
        C.amount(paid).alias("total_paid"),
        C.ratio_pct(paid, claimed).alias("paid_share_pct"),
    ).orderBy(F.col("total_paid").desc(), F.col("cause").asc_nulls_last())


def policies_with_state(policies: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Policies with the stored state of their holder (NULL for an unknown holder).

    A company can hold a large share of all policies, so the join to policyholders is
    salted: that holder's policies spread over many join tasks.
    """
    return skew.salted_join(
        policies, policyholders.select("customer_id", "state"), "customer_id", how="left"
    )


def loss_ratio_by_line_state(policies: DataFrame, claims: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Loss ratio per line and holder state, with the per-line loss ratio's populations:
    active premium against paid claims on policies of any status.

    One pass over the policies: paid claims are first reduced to one row per policy and
    attached to it, the holder's state is attached through a salted join, and one grouping
    by (line, state) sums the active premium and the paid claims together. Claims count only
    for a non-NULL line and state, as they would in a join on both.
    """
    paid = stages.claims_per_policy(stages.paid_claims(claims))
    per_policy = policies.select("policy_id", "customer_id", "line", "status", "annual_premium").join(
        paid, "policy_id", "left"
    )
    located = policies_with_state(per_policy, policyholders)
    active = C.is_label("status", schemas.POLICY_ACTIVE)
    grouped = located.groupBy("line", "state").agg(
        F.count(F.when(active, F.lit(1))).alias("policy_count"),
        F.sum(F.when(active, C.money("annual_premium"))).alias("premium"),
        F.sum("claim_count").alias("_claims"),
        F.sum("paid").alias("_paid"),
    )
    keyed = F.col("line").isNotNull() & F.col("state").isNotNull()
    paid_or_zero = F.coalesce(F.when(keyed, F.col("_paid")), C.zero_money())
    return grouped.where(F.col("policy_count") > 0).select(
        "line",
        "state",
        "policy_count",
        C.amount("premium").alias("total_premium"),
        F.coalesce(F.when(keyed, F.col("_claims")), F.lit(0)).cast("long").alias("claim_count"),
        C.amount(paid_or_zero).alias("total_paid"),
        C.ratio_pct(paid_or_zero, "premium").alias("loss_ratio_pct"),
    ).orderBy(
        F.col("loss_ratio_pct").desc_nulls_last(),
        F.col("line").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    )


def monthly_claims_trend_by_line(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """The monthly paid-claims trend of each line of business (known policies only)."""
    per_policy_month = (
        stages.paid_claims(claims)
        .groupBy("policy_id", C.month_start("occurred_on").alias("month"))
        .agg(F.count(F.lit(1)).alias("claim_count"), C.money_sum("paid_amount").alias("paid"))
    )
    monthly = (
        per_policy_month.join(policies.select("policy_id", "line"), "policy_id")
        .groupBy("line", "month")
        .agg(F.sum("claim_count").alias("claim_count"), F.sum("paid").alias("paid"))
    )
    return kpis.add_trend_columns(monthly, partition_by=("line",)).orderBy(
        F.col("line").asc_nulls_last(), "month"
    )


def holder_claim_counts(policyholders: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Every policyholder with its claim rows (any status) and exact paid sum, zero-filled."""
    per_customer = stages.claims_by_customer_exact(claims, policies)
    return policyholders.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "state",
        "risk_score",
        C.zero_if_null("claim_count").cast("long").alias("claim_count"),
        F.coalesce(F.col("paid"), C.zero_money()).alias("paid"),
    )


def state_risk_leaders(policyholders: DataFrame, policies: DataFrame, claims: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` riskiest policyholders of each state: risk score, then claim count, then
    customer id."""
    holders = holder_claim_counts(policyholders, policies, claims)
    order = [("risk_score", True), ("claim_count", True), ("customer_id", False)]
    leaders = ordered.top_k_per_group(holders, ["state"], order, k, name="position")
    return leaders.select("state", "position", "customer_id", "risk_score", "claim_count")


def risk_quartile_summary(
    policyholders: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Size, score range, claims and defaults of each risk quartile of all holders."""
    profile = materialize(stages.customer_risk_profile_exact(policyholders, policies, claims, payments))
    tiled = ordered.ntile_total_order(profile, 4, kpis.SCORE_ORDER, "customer_id", name="risk_quartile")
    return (
        tiled.groupBy("risk_quartile")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min("risk_score").alias("min_score"),
            F.max("risk_score").alias("max_score"),
            F.sum("claim_count").cast("long").alias("claim_count"),
            F.sum("paid").alias("_paid"),
            F.sum("defaulted_payments").cast("long").alias("defaulted_payments"),
        )
        .select(
            "risk_quartile",
            "customers",
            "min_score",
            "max_score",
            "claim_count",
            C.amount(F.coalesce(F.col("_paid"), C.zero_money())).alias("total_paid"),
            "defaulted_payments",
        )
        .orderBy("risk_quartile")
    )


def lapse_exposure_by_line(policies: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Lapse-risk policies and annual premium at risk per line and risk band."""
    return (
        kpis.lapsing_policies(policies, payments, as_of)
        .groupBy("line", "lapse_risk")
        .agg(F.count(F.lit(1)).alias("policy_count"), C.money_sum("annual_premium").alias("_premium"))
        .select("line", "lapse_risk", "policy_count", C.amount("_premium").alias("premium_at_risk"))
        .orderBy(F.col("line").asc_nulls_last(), "lapse_risk")
    )


def customer_portfolio_summary(
    policyholders: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame, as_of=None
) -> DataFrame:
    """One row per policyholder: policies, active policies, lifetime value, claims, paid
    total, defaulted payments and policies at lapse risk on ``as_of``."""
    per_policy = (
        policies.select("policy_id", "customer_id", "status", "annual_premium")
        .join(stages.claims_per_policy(claims), "policy_id", "left")
        .join(stages.payments_per_policy(payments), "policy_id", "left")
    )
    active = C.is_label("status", schemas.POLICY_ACTIVE)
    qualifying = C.is_any_label("status", stages.QUALIFYING_LTV_STATUSES)
    days = C.days_between("last_due_date", C.as_of_date(as_of))
    per_customer = per_policy.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policy_count"),
        C.count_where(active).alias("active_policies"),
        F.sum(F.when(qualifying, C.money("annual_premium"))).alias("_ltv"),
        F.sum("claim_count").alias("_claims"),
        F.sum("paid").alias("_paid"),
        F.sum("defaulted_payments").alias("_defaulted"),
        C.count_where(active & (days > kpis.LAPSE_DAYS)).alias("lapse_policies"),
    )
    return policyholders.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        C.zero_if_null("policy_count").cast("long").alias("policy_count"),
        C.zero_if_null("active_policies").cast("long").alias("active_policies"),
        C.amount("_ltv").alias("ltv"),
        C.zero_if_null("_claims").cast("long").alias("claim_count"),
        C.amount(F.coalesce(F.col("_paid"), C.zero_money())).alias("total_paid"),
        C.zero_if_null("_defaulted").cast("long").alias("defaulted_payments"),
        C.zero_if_null("lapse_policies").cast("long").alias("lapse_policies"),
    )


def segment_ltv_summary(policyholders: DataFrame, policies: DataFrame) -> DataFrame:
    """Per segment: customers with a qualifying policy, total, mean and largest revenue."""
    revenue = kpis.customer_revenue(policyholders, policies)
    return (
        revenue.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("revenue").alias("_total"),
            F.count("revenue").alias("_n"),
            F.max("revenue").alias("_max"),
        )
        .select(
            "segment",
            "customers",
            C.amount("_total").alias("total_ltv"),
            C.round_half_up(C.safe_ratio(C.amount("_total"), "_n"), 2).alias("mean_ltv"),
            C.amount("_max").alias("max_ltv"),
        )
    )


def monthly_payment_status(payments: DataFrame) -> DataFrame:
    """Billed instalments and amounts per due month and stored payment status."""
    return (
        payments.groupBy(C.month_start("due_date").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("payment_count"), C.money_sum("amount").alias("_amount"))
        .select("month", "status", "payment_count", C.amount("_amount").alias("total_amount"))
        .orderBy("month", "status")
    )


def default_rate_by_state(policyholders: DataFrame, policies: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment default rate per holder state, over payments of known policies of known
    holders."""
    per_customer = stages.defaults_by_customer(payments, policies)
    return (
        per_customer.join(policyholders.select("customer_id", "state"), "customer_id")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("total_payments").cast("long").alias("payments"),
            F.sum("defaulted_payments").cast("long").alias("defaulted_payments"),
        )
        .withColumn("default_rate_pct", C.ratio_pct("defaulted_payments", "payments"))
    )


def claims_by_risk_score(policyholders: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim frequency and paid total per policyholder risk score."""
    holders = holder_claim_counts(policyholders, policies, claims)
    return (
        holders.groupBy("risk_score")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("claim_count").cast("long").alias("claim_count"),
            F.sum("paid").alias("_paid"),
        )
        .select(
            "risk_score",
            "customers",
            "claim_count",
            C.round_half_up(C.safe_ratio("claim_count", "customers"), 4).alias("claims_per_customer"),
            C.amount(F.coalesce(F.col("_paid"), C.zero_money())).alias("total_paid"),
        )
        .orderBy(F.col("risk_score").desc_nulls_last())
    )


def policy_start_cohorts(policies: DataFrame) -> DataFrame:
    """Policies written, still active, and annual premium per start month and line."""
    return (
        policies.groupBy(C.month_start("start_date").alias("month"), "line")
        .agg(
            F.count(F.lit(1)).alias("policies"),
            C.count_where(C.is_label("status", schemas.POLICY_ACTIVE)).alias("active_policies"),
            C.money_sum("annual_premium").alias("_premium"),
        )
        .select("month", "line", "policies", "active_policies", C.amount("_premium").alias("total_premium"))
        .orderBy("month", F.col("line").asc_nulls_last())
    )


def late_claims_by_month(claims: DataFrame, lag_days: int = 90) -> DataFrame:
    """Per month of loss: claims rows, rows reported more than ``lag_days`` after the loss,
    the longest reporting delay in days and the paid amount of late paid rows."""
    delay = C.days_between("occurred_on", F.to_date("reported_at"))
    late = delay > lag_days
    late_paid = F.when(late & C.is_label("status", schemas.CLAIM_PAID), C.money("paid_amount"))
    return (
        claims.groupBy(C.month_start("occurred_on").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            C.count_where(late).alias("late_count"),
            F.max(delay).alias("max_delay_days"),
            F.sum(late_paid).alias("_late_paid"),
        )
        .select(
            "month",
            "claim_count",
            "late_count",
            "max_delay_days",
            C.amount(F.coalesce(F.col("_late_paid"), C.zero_money())).alias("late_paid"),
        )
        .orderBy("month")
    )


def lines_without_active_premium(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Lines with paid claims but no active policy, which the loss ratio leaves out."""
    paid = stages.paid_claims_by_line_exact(claims, policies).where(F.col("line").isNotNull())
    active_lines = stages.active_policies(policies).select("line").distinct()
    return paid.join(active_lines, "line", "left_anti").select(
        "line",
        F.col("claim_count").cast("long").alias("claim_count"),
        C.amount(F.coalesce(F.col("paid"), C.zero_money())).alias("total_paid"),
    )


def expired_active_policies(policies: DataFrame, as_of=None) -> DataFrame:
    """Policies labelled active whose end date is before ``as_of``."""
    as_of_col = C.as_of_date(as_of)
    return stages.active_policies(policies).where(
        F.col("end_date").isNotNull() & (F.col("end_date") < as_of_col)
    ).select(
        "policy_id",
        "customer_id",
        "line",
        "annual_premium",
        "end_date",
        C.days_between("end_date", as_of_col).alias("days_past_end"),
    )


def unbilled_active_policies(policies: DataFrame, payments: DataFrame) -> DataFrame:
    """Active policies with no premium payment row at all."""
    billed = payments.select("policy_id").distinct()
    return (
        stages.active_policies(policies)
        .join(billed, "policy_id", "left_anti")
        .select("policy_id", "customer_id", "line", "annual_premium", "start_date")
    )


def _outside_term(date_col: str) -> F.Column:
    return (F.col(date_col) < F.col("start_date")) | (
        F.col("end_date").isNotNull() & (F.col(date_col) > F.col("end_date"))
    )


def claims_outside_policy_term(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims rows (repeats included) whose date of loss is outside the policy's term."""
    term = policies.select("policy_id", "start_date", "end_date")
    matched = skew.salted_join(claims.select("claim_id", "policy_id", "occurred_on", "status"), term, "policy_id")
    return matched.where(_outside_term("occurred_on")).select(
        "claim_id", "policy_id", "occurred_on", "status", "start_date", "end_date"
    )


def payments_outside_policy_term(payments: DataFrame, policies: DataFrame) -> DataFrame:
    """Per policy, premium instalments due outside its term: rows, amount, first and last
    due date. Payments are first reduced to one row per (policy, due date)."""
    per_day = payments.groupBy("policy_id", "due_date").agg(
        F.count(F.lit(1)).alias("_rows"), C.money_sum("amount").alias("_amount")
    )
    term = policies.select("policy_id", "start_date", "end_date")
    outside = per_day.join(term, "policy_id").where(_outside_term("due_date"))
    return outside.groupBy("policy_id").agg(
        F.sum("_rows").cast("long").alias("outside_payments"),
        C.amount(F.sum("_amount")).alias("outside_amount"),
        F.min("due_date").alias("first_due"),
        F.max("due_date").alias("last_due"),
    )


def loss_ratio_by_segment(policies: DataFrame, claims: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Loss ratio per policyholder segment (individuals against companies), with the
    per-line loss ratio's populations: active premium against paid claims on policies of any
    status. Policies of unknown holders form the NULL segment, which gets no claims."""
    paid = stages.claims_per_policy(stages.paid_claims(claims))
    per_policy = policies.select("policy_id", "customer_id", "status", "annual_premium").join(
        paid, "policy_id", "left"
    )
    located = skew.salted_join(
        per_policy, policyholders.select("customer_id", "segment"), "customer_id", how="left"
    )
    active = C.is_label("status", schemas.POLICY_ACTIVE)
    grouped = located.groupBy("segment").agg(
        F.count(F.when(active, F.lit(1))).alias("policy_count"),
        F.sum(F.when(active, C.money("annual_premium"))).alias("premium"),
        F.sum("claim_count").alias("_claims"),
        F.sum("paid").alias("_paid"),
    )
    keyed = F.col("segment").isNotNull()
    paid_or_zero = F.coalesce(F.when(keyed, F.col("_paid")), C.zero_money())
    return grouped.where(F.col("policy_count") > 0).select(
        "segment",
        "policy_count",
        C.amount("premium").alias("total_premium"),
        F.coalesce(F.when(keyed, F.col("_claims")), F.lit(0)).cast("long").alias("claim_count"),
        C.amount(paid_or_zero).alias("total_paid"),
        C.ratio_pct(paid_or_zero, "premium").alias("loss_ratio_pct"),
    ).orderBy(F.col("loss_ratio_pct").desc_nulls_last(), F.col("segment").asc_nulls_last())


def resolution_days_by_cause(claims: DataFrame) -> DataFrame:
    """How long claims take to resolve, per cause of loss and claim status: rows, rows with
    a day count, mean (2 decimals), shortest and longest resolution in days."""
    return (
        claims.groupBy("cause", "status")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.count("resolution_days").alias("with_days"),
            F.avg("resolution_days").alias("_mean"),
            F.min("resolution_days").alias("min_days"),
            F.max("resolution_days").alias("max_days"),
        )
        .select(
            "cause",
            "status",
            "claim_count",
            "with_days",
            C.round_half_up("_mean", 2).alias("mean_days"),
            "min_days",
            "max_days",
        )
        .orderBy(F.col("cause").asc_nulls_last(), F.col("status").asc_nulls_last())
    )


def lapse_risk_by_state(policyholders: DataFrame, policies: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Lapse-risk policies and annual premium at risk per holder state and risk band.

    Lapsing policies are first summed per customer and band, so a holder of very many
    policies is one row per band before it meets the holders; policies of unknown holders
    form the NULL state.
    """
    per_customer = (
        kpis.lapsing_policies(policies, payments, as_of)
        .groupBy("customer_id", "lapse_risk")
        .agg(F.count(F.lit(1)).alias("_policies"), C.money_sum("annual_premium").alias("_premium"))
    )
    return (
        per_customer.join(policyholders.select("customer_id", "state"), "customer_id", "left")
        .groupBy("state", "lapse_risk")
        .agg(F.sum("_policies").cast("long").alias("policy_count"), F.sum("_premium").alias("_premium"))
        .select("state", "lapse_risk", "policy_count", C.amount("_premium").alias("premium_at_risk"))
        .orderBy(F.col("state").asc_nulls_last(), "lapse_risk")
    )


def premium_collection_by_month(payments: DataFrame) -> DataFrame:
    """Premium collection per due month: instalments and amounts billed, paid, late and
    defaulted, and the collection rate (paid over billed amount, in percent). Instalments
    whose status is none of the three count as billed only."""
    statuses = [
        ("paid", schemas.PAYMENT_PAID),
        ("late", schemas.PAYMENT_LATE),
        ("defaulted", schemas.PAYMENT_DEFAULTED),
    ]
    sums = [F.count(F.lit(1)).alias("billed_count"), C.money_sum("amount").alias("_billed")]
    for name, label in statuses:
        match = C.is_label("status", label)
        sums.append(C.count_where(match).alias(f"{name}_count"))
        sums.append(F.sum(F.when(match, C.money("amount"))).alias(f"_{name}"))
    per_month = payments.groupBy(C.month_start("due_date").alias("month")).agg(*sums)
    return per_month.select(
        "month",
        "billed_count",
        *[f"{name}_count" for name, _ in statuses],
        C.amount("_billed").alias("billed_amount"),
        *[C.amount(F.coalesce(f"_{name}", C.zero_money())).alias(f"{name}_amount") for name, _ in statuses],
        C.ratio_pct(F.coalesce("_paid", C.zero_money()), "_billed").alias("collection_rate_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


def exposure_by_line(policies: DataFrame) -> DataFrame:
    """Insured exposure of active policies per line: policy count, total sum insured,
    total annual premium and the premium rate per mille of sum insured (4 decimals)."""
    per_line = (
        stages.active_policies(policies)
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("policy_count"),
            C.money_sum("sum_insured").alias("_insured"),
            C.money_sum("annual_premium").alias("_premium"),
        )
    )
    return per_line.select(
        "line",
        "policy_count",
        C.amount("_insured").alias("total_sum_insured"),
        C.amount("_premium").alias("total_premium"),
        C.round_half_up(C.safe_ratio("_premium", "_insured") * F.lit(1000.0), 4).alias("premium_rate_per_mille"),
    ).orderBy(F.col("line").asc_nulls_last())


def paid_claim_severity_by_line(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Severity of paid claims per line of the claimed policy: paid claims, claimed and paid
    totals, mean paid amount (over claims with an amount, 2 decimals) and the payout, paid
    over claimed amount in percent. Claims are summed per policy before they meet the
    policies, so a policy with very many claims reaches the join as one row."""
    per_policy = (
        stages.paid_claims(claims)
        .groupBy("policy_id")
        .agg(
            F.count(F.lit(1)).alias("_claims"),
            C.money_sum("claimed_amount").alias("_claimed"),
            C.money_sum("paid_amount").alias("_paid"),
            F.count("paid_amount").alias("_with_paid"),
        )
    )
    per_line = (
        per_policy.join(policies.select("policy_id", "line"), "policy_id")
        .groupBy("line")
        .agg(
            F.sum("_claims").cast("long").alias("paid_claims"),
            F.sum("_claimed").alias("_claimed"),
            F.sum("_paid").alias("_paid"),
            F.sum("_with_paid").alias("_with_paid"),
        )
    )
    return per_line.select(
        "line",
        "paid_claims",
        C.amount("_claimed").alias("total_claimed"),
        C.amount("_paid").alias("total_paid"),
        C.round_half_up(C.safe_ratio("_paid", "_with_paid") / F.lit(100.0), 2).alias("avg_paid"),
        C.ratio_pct("_paid", "_claimed").alias("payout_pct"),
    ).orderBy(F.col("line").asc_nulls_last())


def claim_frequency_by_line(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims of any status, and paid claims, per 100 active policies of each line.

    Claims count for the line of their policy whatever that policy's status; lines without an
    active policy have no row. Claims are counted per policy before they meet the policies.
    """
    active = stages.active_policies(policies).groupBy("line").agg(F.count(F.lit(1)).alias("active_policies"))
    per_policy = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_claims"), C.count_where(C.is_label("status", "Pago")).alias("_paid")
    )
    per_line = (
        per_policy.join(policies.select("policy_id", "line"), "policy_id")
        .where(F.col("line").isNotNull())
        .groupBy(F.col("line").alias("_line"))
        .agg(F.sum("_claims").alias("_claims"), F.sum("_paid").alias("_paid"))
    )
    return (
        active.join(per_line, F.col("line") == F.col("_line"), "left")
        .select(
            "line",
            "active_policies",
            C.zero_if_null("_claims").cast("long").alias("claim_count"),
            C.zero_if_null("_paid").cast("long").alias("paid_count"),
        )
        .withColumn("claims_per_100", C.ratio_pct("claim_count", "active_policies"))
        .withColumn("paid_per_100", C.ratio_pct("paid_count", "active_policies"))
        .orderBy(F.col("line").asc_nulls_last())
    )
