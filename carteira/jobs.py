"""Entry points of the library: one function per job, each taking a session and the folder
that holds the portfolio tables, and returning the job's result as a DataFrame.

Jobs that write tables write under a fresh folder below the session's
``spark.checkpoint.dir`` and return their summary; jobs with a reference date ``as_of``
take today's date unless one is given, and runs of several reports take an ``out_dir``, whose
earlier output they replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.plans import actuarial, approx, generate, kpis, matching, portfolio, quality, runs, stages, timelines
from carteira.session import new_work_dir
from carteira.sources import csv as source_csv
from carteira.sources.tables import read_portfolio, read_table


# ------------------------------------------------------------- analyses and stages


def loss_ratio_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return kpis.loss_ratio_by_line(p.policies, p.claims)


def customer_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return kpis.customer_risk_ranking(p.policyholders, p.policies, p.claims, p.premium_payments)


def customer_risk_ranking_all(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    result = kpis.customer_risk_ranking(p.policyholders, p.policies, p.claims, p.premium_payments, limit=None)
    return runs.write_result(spark, result, "customer_risk_ranking_all", order=["risk_rank", "customer_id"])


def customer_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return kpis.customer_risk_report(p.policyholders, p.policies, p.claims, p.premium_payments)


def monthly_claims_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_claims_trend(read_table(spark, data_dir, "claims"))


def monthly_claims_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_claims_report(read_table(spark, data_dir, "claims"))


def lapse_risk(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return kpis.lapse_risk(p.policies, p.premium_payments, as_of)


def lapse_risk_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return kpis.lapse_risk_report(p.policies, p.premium_payments, as_of)


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return kpis.customer_ltv(p.policyholders, p.policies)


def customer_ltv_all(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    result = kpis.customer_ltv(p.policyholders, p.policies, limit=None)
    return runs.write_result(
        spark, result, "customer_ltv_all", order=[F.col("ltv").desc_nulls_last(), "customer_id"]
    )


def customer_ltv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return kpis.customer_ltv_report(p.policyholders, p.policies)


def premiums_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.premiums_by_line(read_table(spark, data_dir, "policies"))


def paid_claims_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return stages.paid_claims_by_line(p.claims, p.policies)


def claims_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return stages.claims_by_customer(p.claims, p.policies)


def defaults_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return stages.defaults_by_customer(p.premium_payments, p.policies)


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return stages.customer_risk_profile(p.policyholders, p.policies, p.claims, p.premium_payments)


def monthly_paid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.monthly_paid_claims(read_table(spark, data_dir, "claims"))


def payment_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.payment_recency(read_table(spark, data_dir, "premium_payments"))


def policy_payment_age(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return stages.policy_payment_age(p.policies, p.premium_payments, as_of)


def premiums_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.premiums_by_customer(read_table(spark, data_dir, "policies"))


# ------------------------------------------------------------- further analyses


def claims_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.claims_by_cause(read_table(spark, data_dir, "claims"))


def loss_ratio_by_line_state(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.loss_ratio_by_line_state(p.policies, p.claims, p.policyholders)


def monthly_claims_trend_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.monthly_claims_trend_by_line(p.claims, p.policies)


def state_risk_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.state_risk_leaders(p.policyholders, p.policies, p.claims)


def risk_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.risk_quartile_summary(p.policyholders, p.policies, p.claims, p.premium_payments)


def lapse_exposure_by_line(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.lapse_exposure_by_line(p.policies, p.premium_payments, as_of)


def customer_portfolio_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    summary = portfolio.customer_portfolio_summary(p.policyholders, p.policies, p.claims, p.premium_payments, as_of)
    return runs.write_result(spark, summary, "customer_portfolio_summary")


def segment_ltv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.segment_ltv_summary(p.policyholders, p.policies)


def monthly_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.monthly_payment_status(read_table(spark, data_dir, "premium_payments"))


def default_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.default_rate_by_state(p.policyholders, p.policies, p.premium_payments)


def claims_by_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.claims_by_risk_score(p.policyholders, p.policies, p.claims)


def policy_start_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.policy_start_cohorts(read_table(spark, data_dir, "policies"))


def late_claims_by_month(spark: SparkSession, data_dir: str, lag_days: int = 90) -> DataFrame:
    return portfolio.late_claims_by_month(read_table(spark, data_dir, "claims"), lag_days)


def lines_without_active_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.lines_without_active_premium(p.policies, p.claims)


def expired_active_policies(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return portfolio.expired_active_policies(read_table(spark, data_dir, "policies"), as_of)


def unbilled_active_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.unbilled_active_policies(p.policies, p.premium_payments)


def claims_outside_policy_term(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.claims_outside_policy_term(p.claims, p.policies)


def payments_outside_policy_term(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.payments_outside_policy_term(p.premium_payments, p.policies)


# ------------------------------------------------------------- histories of policies


def cover_gaps_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.cover_gaps_by_customer(read_table(spark, data_dir, "policies"))


def claims_policy_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return timelines.claims_policy_in_force(p.claims, p.policies)


def default_before_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return timelines.default_before_loss(p.claims, p.premium_payments)


def default_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.default_streaks(read_table(spark, data_dir, "premium_payments"))


def lapse_survival_by_line(spark: SparkSession, data_dir: str, as_of="2024-01-31") -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return timelines.lapse_survival_by_line(p.policies, p.premium_payments, as_of)


# ------------------------------------------------------------- data quality


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return quality.orphan_claims(p.claims, p.policies)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return quality.orphan_payments(p.premium_payments, p.policies)


def orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return quality.orphan_policies(p.policies, p.policyholders)


def claims_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = quality.distinct_rows(read_table(spark, data_dir, "claims"))
    return runs.write_result(spark, deduped, "claims_dedup")


def payments_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = quality.distinct_rows(read_table(spark, data_dir, "premium_payments"))
    return runs.write_result(spark, deduped, "payments_dedup")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return quality.duplicate_deliveries(p.claims, p.premium_payments)


def label_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_conformance(read_portfolio(spark, data_dir).tables())


def policy_term_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.policy_term_check(read_table(spark, data_dir, "policies"))


def paid_amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.paid_amount_consistency(read_table(spark, data_dir, "claims"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(read_portfolio(spark, data_dir).tables())


# ------------------------------------------------------------- approximate figures


def approx_distinct_policies_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_policies_by_line(read_table(spark, data_dir, "policies"))


def approx_billed_policies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_billed_policies_by_month(read_table(spark, data_dir, "premium_payments"))


def approx_ltv_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return approx.approx_ltv_quantiles_by_segment(p.policyholders, p.policies)


def approx_claimed_quantiles_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_claimed_quantiles_by_cause(read_table(spark, data_dir, "claims"))


def resolution_days_quantiles_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.resolution_days_quantiles_by_cause(read_table(spark, data_dir, "claims"))


def portfolio_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the portfolio's cells and return all totals and subtotals over them."""
    p = read_portfolio(spark, data_dir)
    cells = runs.write_result(spark, approx.portfolio_cells(p.policies, p.claims, p.policyholders), "portfolio-cells")
    return approx.portfolio_totals_cube(cells)


# ------------------------------------------------------------- feed, files and runs


def claim_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the claims feed; write loaded claims and quarantined lines; return the loaded."""
    out = runs.claim_feed_ingest(spark, read_table(spark, data_dir, "claim_feed"))
    return out["loaded"]


def claim_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the claims feed; write loaded claims and quarantined lines; return the rejected."""
    out = runs.claim_feed_ingest(spark, read_table(spark, data_dir, "claim_feed"))
    return out["quarantine"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tabs = read_portfolio(spark, data_dir).tables()
    tabs["claim_feed"] = read_table(spark, data_dir, "claim_feed")
    return runs.table_row_counts(tabs)


def portfolio_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.portfolio_csv_export(read_portfolio(spark, data_dir), new_work_dir(spark, "csv-export"))


def portfolio_reports_run(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "reports")
    return runs.portfolio_reports_run(spark, read_portfolio(spark, data_dir), out, as_of)


def portfolio_analyses_run(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "analyses")
    return runs.portfolio_analyses_run(spark, read_portfolio(spark, data_dir), out, as_of)


def generate_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic portfolio as large as the given one, write it, and count it."""
    p = read_portfolio(spark, data_dir)
    sizes = {name: df.count() for name, df in p.tables().items()}
    generated = generate.generate_portfolio(
        spark, sizes["policyholders"], sizes["policies"], sizes["claims"], sizes["premium_payments"]
    )
    out = new_work_dir(spark, "generated")
    written = {name: runs.write_table(df, f"{out}/{name}") for name, df in generated.items()}
    return runs.table_row_counts(written)


def loss_ratio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.loss_ratio_by_segment(p.policies, p.claims, p.policyholders)


def resolution_days_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.resolution_days_by_cause(read_table(spark, data_dir, "claims"))


def lapse_risk_by_state(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.lapse_risk_by_state(p.policyholders, p.policies, p.premium_payments, as_of)


def premium_collection_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.premium_collection_by_month(read_table(spark, data_dir, "premium_payments"))


def exposure_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.exposure_by_line(read_table(spark, data_dir, "policies"))


def paid_claim_severity_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.paid_claim_severity_by_line(p.claims, p.policies)


def claim_frequency_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return portfolio.claim_frequency_by_line(p.claims, p.policies)


def source_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the portfolio as the source system's CSV files; return every record written."""
    return source_csv.write_source_portfolio(read_portfolio(spark, data_dir).tables(), out_dir or new_work_dir(spark, "source-csv"))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return actuarial.earned_premium_by_month(read_table(spark, data_dir, "policies"))


def claims_reserve_by_loss_year(spark: SparkSession, data_dir: str, last_year: int = 2023) -> DataFrame:
    return actuarial.claims_reserve_by_loss_year(read_table(spark, data_dir, "claims"), last_year)


def expected_claims_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return actuarial.expected_claims_by_customer(p.policyholders, p.policies, p.claims)


def claims_feed_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the claims up to date from the feed; write them and the rejected lines."""
    claims, feed = read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claim_feed")
    return runs.claims_feed_apply(spark, claims, feed, out_dir or new_work_dir(spark, "claims-update"))


def portfolio_cleaning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned portfolio; count the label values that it holds."""
    return runs.portfolio_cleaning_run(read_portfolio(spark, data_dir), out_dir or new_work_dir(spark, "cleaned"))


def portfolio_daily_run(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Apply the claims feed, clean the portfolio and renew the five analyses; one row per row of each."""
    feed = read_table(spark, data_dir, "claim_feed")
    return runs.portfolio_daily_run(spark, read_portfolio(spark, data_dir), feed, out_dir or new_work_dir(spark, "daily-run"), as_of)


def claim_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None, earlier_dir: str | None = None) -> DataFrame:
    """Write and return every version of each claim's record in the feed, with the lines that began and ended it."""
    return runs.claim_versions_run(spark, read_table(spark, data_dir, "claim_feed"), out_dir or new_work_dir(spark, "claim-versions"), earlier_dir)


def policyholder_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policyholders registered under several ids, with the group that each belongs to."""
    return matching.policyholder_matches(read_table(spark, data_dir, "policyholders"))


def annual_loss_quantiles_by_line(spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    p = read_portfolio(spark, data_dir)
    return actuarial.annual_loss_quantiles_by_line(p.claims, p.policies, first_year, last_year)
