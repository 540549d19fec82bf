"""Reusable stages of the portfolio analyses, each a DataFrame → DataFrame function.

Label selections are exact text matches (``Ativa``, ``Pago``, ``Inadimplente``): variants
with other case, blanks or accent form are different labels and do not match.

Claims and premium payments are first aggregated per policy and only then joined to the
policies. Partial aggregation happens before the shuffle, so a policy with millions of
payment rows sends one row per map task instead of millions of rows to one join task, and
the join itself meets at most one row per policy on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira import schemas
from carteira.functions import columns as C


def active_policies(policies: DataFrame) -> DataFrame:
    return policies.where(C.is_label("status", schemas.POLICY_ACTIVE))


def paid_claims(claims: DataFrame) -> DataFrame:
    return claims.where(C.is_label("status", schemas.CLAIM_PAID))


def premiums_by_line_exact(policies: DataFrame) -> DataFrame:
    """Active policies per line: ``policy_count`` and the exact ``premium`` in cents."""
    return (
        active_policies(policies)
        .groupBy("line")
        .agg(
            # policy_id is the key of policies, so counting rows counts distinct
            # policies without the extra shuffle of a distinct aggregate.
            F.count("policy_id").alias("policy_count"),
            C.money_sum("annual_premium").alias("premium"),
        )
    )


def premiums_by_line(policies: DataFrame) -> DataFrame:
    """Distinct active policy count and unrounded annual premium sum per line."""
    return premiums_by_line_exact(policies).select(
        "line", "policy_count", C.amount("premium").alias("total_premium")
    )


def claims_per_policy(claims: DataFrame) -> DataFrame:
    """Claims rows (every delivery) and exact paid sum per policy_id."""
    return claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        C.money_sum("paid_amount").alias("paid"),
    )


def payments_per_policy(payments: DataFrame) -> DataFrame:
    """Payment rows, defaulted rows and latest due date per policy_id."""
    return payments.groupBy("policy_id").agg(
        F.max("due_date").alias("last_due_date"),
        F.count(F.lit(1)).alias("payment_count"),
        C.count_where(C.is_label("status", schemas.PAYMENT_DEFAULTED)).alias("defaulted_payments"),
    )


def paid_claims_by_line_exact(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Paid claims per line of the claimed policy: ``claim_count`` and exact ``paid``."""
    per_policy = claims_per_policy(paid_claims(claims))
    return (
        per_policy.join(policies.select("policy_id", "line"), "policy_id")
        .groupBy("line")
        .agg(F.sum("claim_count").alias("claim_count"), F.sum("paid").alias("paid"))
    )


def paid_claims_by_line(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Count and unrounded sum of paid claims per line, whatever the policy status."""
    return paid_claims_by_line_exact(claims, policies).select(
        "line", F.col("claim_count").cast("long").alias("claim_count"), C.amount("paid").alias("total_paid")
    )


def claims_by_customer_exact(claims: DataFrame, policies: DataFrame) -> DataFrame:
    per_policy = claims_per_policy(claims)
    return (
        per_policy.join(policies.select("policy_id", "customer_id"), "policy_id")
        .groupBy("customer_id")
        .agg(F.sum("claim_count").alias("claim_count"), F.sum("paid").alias("paid"))
    )


def claims_by_customer(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims of any status and unrounded paid sum per customer of the claimed policy."""
    return claims_by_customer_exact(claims, policies).select(
        "customer_id",
        F.col("claim_count").cast("long").alias("claim_count"),
        C.amount("paid").alias("total_paid"),
    )


def defaults_by_customer(payments: DataFrame, policies: DataFrame) -> DataFrame:
    """Defaulted and total payment rows per customer of the billed policy."""
    per_policy = payments_per_policy(payments)
    return (
        per_policy.join(policies.select("policy_id", "customer_id"), "policy_id")
        .groupBy("customer_id")
        .agg(
            F.sum("defaulted_payments").cast("long").alias("defaulted_payments"),
            F.sum("payment_count").cast("long").alias("total_payments"),
        )
    )


def customer_risk_profile_exact(
    policyholders: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Every policyholder with zero-filled claim and payment figures; ``paid`` is exact."""
    claims_side = claims_by_customer_exact(claims, policies)
    payments_side = defaults_by_customer(payments, policies)
    return (
        policyholders.select("customer_id", "name", "state", "segment", "risk_score")
        .join(claims_side, "customer_id", "left")
        .join(payments_side, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "state",
            "segment",
            "risk_score",
            C.zero_if_null("claim_count").cast("long").alias("claim_count"),
            F.coalesce(F.col("paid"), C.zero_money()).alias("paid"),
            C.zero_if_null("defaulted_payments").cast("long").alias("defaulted_payments"),
            C.zero_if_null("total_payments").cast("long").alias("total_payments"),
        )
        .withColumn("default_rate_pct", C.ratio_pct("defaulted_payments", "total_payments"))
    )


def customer_risk_profile(
    policyholders: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Every policyholder with claim totals and payment defaults, zero-filled, and a rate."""
    return customer_risk_profile_exact(policyholders, policies, claims, payments).select(
        "customer_id",
        "name",
        "state",
        "segment",
        "risk_score",
        "claim_count",
        C.amount("paid").alias("total_paid"),
        "defaulted_payments",
        "total_payments",
        "default_rate_pct",
    )


def monthly_paid_claims_exact(claims: DataFrame) -> DataFrame:
    """Paid claims per month of occurrence: ``claim_count`` and exact ``paid``."""
    return (
        paid_claims(claims)
        .groupBy(C.month_start("occurred_on").alias("month"))
        .agg(F.count(F.lit(1)).alias("claim_count"), C.money_sum("paid_amount").alias("paid"))
    )


def monthly_paid_claims(claims: DataFrame) -> DataFrame:
    """Count and paid sum (cents) of paid claims per month of occurrence."""
    return monthly_paid_claims_exact(claims).select(
        "month", "claim_count", C.amount("paid").alias("total_paid")
    )


def payment_recency(payments: DataFrame) -> DataFrame:
    """Latest due date (any status), payment rows and defaulted rows per billed policy."""
    return payments_per_policy(payments).select(
        "policy_id", "last_due_date", "payment_count", "defaulted_payments"
    )


def policy_payment_age(policies: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Every active policy with its payment recency and days since the latest due date."""
    return policy_age_from_recency(policies, payment_recency(payments), as_of)


def policy_age_from_recency(policies: DataFrame, recency: DataFrame, as_of=None) -> DataFrame:
    """The same from a table of payment recency per policy."""
    return (
        active_policies(policies)
        .select("policy_id", "customer_id", "line", "annual_premium")
        .join(recency, "policy_id", "left")
        .select(
            "policy_id",
            "customer_id",
            "line",
            "annual_premium",
            "last_due_date",
            "payment_count",
            "defaulted_payments",
            C.days_between("last_due_date", C.as_of_date(as_of)).alias("days_since_payment"),
        )
    )


QUALIFYING_LTV_STATUSES = (schemas.POLICY_ACTIVE, schemas.POLICY_EXPIRED)


def premiums_by_customer_exact(policies: DataFrame) -> DataFrame:
    return (
        policies.where(C.is_any_label("status", QUALIFYING_LTV_STATUSES))
        .groupBy("customer_id")
        .agg(
            F.count("policy_id").alias("policy_count"),
            C.money_sum("annual_premium").alias("revenue"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )


def premiums_by_customer(policies: DataFrame) -> DataFrame:
    """Distinct policies, unrounded revenue and first and last start per customer."""
    return premiums_by_customer_exact(policies).select(
        "customer_id",
        "policy_count",
        C.amount("revenue").alias("revenue"),
        "first_start",
        "last_start",
    )
