"""Report and analysis runs write one table per result, count what they wrote, and replace
output of an earlier run."""

import os
import tempfile

from carteira import jobs
from carteira.plans import kpis, runs
from carteira.sources import csv as csv_io
from carteira.sources.tables import read_portfolio


def test_reports_run_writes_the_five_reports(spark, sf001):
    p = read_portfolio(spark, sf001)
    out = tempfile.mkdtemp(prefix="carteira-reports-")
    for _ in range(2):
        counts = {r.report: r.row_count for r in runs.portfolio_reports_run(spark, p, out).collect()}
    assert set(counts) == {
        "loss_ratio_by_line", "customer_risk_report", "monthly_claims_report", "lapse_risk_report", "customer_ltv_report"
    }
    assert counts["customer_risk_report"] == 10 and counts["customer_ltv_report"] == 10
    assert counts["monthly_claims_report"] == 12 and counts["lapse_risk_report"] == 10
    assert counts["loss_ratio_by_line"] == kpis.loss_ratio_by_line(p.policies, p.claims).count()
    written = spark.read.parquet(os.path.join(out, "monthly_claims_report"))
    assert written.count() == 12


def test_csv_files_to_reports_in_one_call(spark, sf0001, tmp_path):
    p = read_portfolio(spark, sf0001)
    csv_io.write_source_portfolio(p.tables(), str(tmp_path / "csv"))
    for as_of in ("2023-01-01", "2024-03-31"):
        lines = runs.csv_reports_run(spark, str(tmp_path / "csv"), str(tmp_path / "out"), as_of).collect()
    by_report = {}
    for r in sorted(lines, key=lambda r: (r.report, r.position)):
        by_report.setdefault(r.report, []).append((r.item, r.figure))
    lapse = kpis.lapse_risk_report(p.policies, p.premium_payments, "2024-03-31").collect()
    assert by_report["lapse_risk_report"] == [(str(r.policy_id), r.days_since_payment) for r in lapse]
    ltv = kpis.customer_ltv_report(p.policyholders, p.policies).collect()
    assert by_report["customer_ltv_report"] == [(str(r.customer_id), r.ltv) for r in ltv]
    risk = kpis.customer_risk_report(p.policyholders, p.policies, p.claims, p.premium_payments).collect()
    assert by_report["customer_risk_report"] == [(str(r.customer_id), r.risk_score) for r in risk]
    months = kpis.monthly_claims_report(p.claims).collect()
    assert by_report["monthly_claims_report"] == [(r.month, r.claim_count) for r in months]
    ratios = kpis.loss_ratio_by_line(p.policies, p.claims).collect()
    assert by_report["loss_ratio_by_line"] == [(r.line, r.loss_ratio_pct) for r in ratios]


def test_analyses_run_keeps_the_limits(spark, sf001):
    counts = {r.report: r.row_count for r in jobs.portfolio_analyses_run(spark, sf001).collect()}
    p = read_portfolio(spark, sf001)
    assert counts["customer_risk_ranking"] == 20 and counts["customer_ltv"] == 30
    assert counts["monthly_claims_trend"] == kpis.monthly_claims_trend(p.claims).count()
    assert counts["lapse_risk"] == kpis.lapse_risk(p.policies, p.premium_payments).count()


def test_table_row_counts_include_repeats(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, odd_dir).collect()}
    assert counts["claims"] == read_portfolio(spark, odd_dir).claims.count()
    assert set(counts) == {"policyholders", "policies", "claims", "premium_payments", "claim_feed"}
