"""Breakdowns of small made-up portfolios, with results worked out by hand."""

import datetime as dt

from carteira import schemas
from carteira.plans import portfolio, quality

D = dt.date
AS_OF = D(2022, 6, 30)

HOLDERS = [(1, "Ana", "SP", "PF", D(2019, 1, 1), 5), (2, "Frota", "RJ", "PJ", D(2019, 1, 1), 8), (3, "Rui", "SP", "PF", None, None)]
# policy_id, customer_id, line, annual_premium, sum_insured, start_date, status, end_date
POLICIES = [
    (10, 1, "Auto", 1000.0, 40000.0, D(2021, 7, 1), "Ativa", D(2022, 7, 1)),
    (11, 1, "Vida", 200.5, 100000.0, D(2021, 7, 1), "Vencida", D(2022, 7, 1)),
    (20, 2, "Auto", 3000.0, 60000.0, D(2021, 7, 1), "Ativa", D(2022, 7, 1)),
    (21, 2, "Auto", 500.0, None, D(2021, 7, 1), "Cancelada", D(2022, 7, 1)),
    (90, 9, "Vida", 50.0, 0.0, D(2021, 7, 1), "Ativa", None),  # its holder is unknown
]
# claim_id, policy_id, cause, claimed_amount, occurred_on, status, resolution_days, paid_amount, reported_at
CLAIMS = [
    (1, 10, "Colisão", 800.0, D(2022, 1, 5), "Pago", 10, 600.0, None),
    (2, 10, "Colisão", 200.0, D(2022, 1, 9), "Pago", 15, None, None),
    (3, 21, "Colisão", 1000.0, D(2022, 2, 1), "Pago", None, 300.0, None),
    (4, 11, "Invalidez", 500.0, D(2022, 2, 1), "Negado", 40, 0.0, None),
    (5, 90, "Falecimento", 100.0, D(2022, 3, 1), "Pago", 3, 100.0, None),
    (6, 77, "Colisão", 900.0, D(2022, 3, 1), "Pago", 20, 900.0, None),  # its policy is unknown
]
# payment_id, policy_id, amount, due_date, status, recorded_at
PAYMENTS = [
    (1, 10, 100.0, D(2022, 4, 1), "Pago", None),  # 90 days before the reference date
    (2, 10, 50.0, D(2022, 3, 31), "Atrasado", None),
    (3, 20, 300.0, D(2022, 3, 31), "Inadimplente", None),  # 91 days
    (4, 11, 20.0, D(2022, 3, 1), "Pago", None),
    (5, 90, 30.0, D(2021, 4, 1), "Pago", None),  # over a year
    (6, 90, 10.0, D(2021, 4, 2), "pago", None),
]


def tables(spark):
    rows = {"policyholders": HOLDERS, "policies": POLICIES, "claims": CLAIMS, "premium_payments": PAYMENTS}
    return {name: spark.createDataFrame(r, schemas.SCHEMAS[name]) for name, r in rows.items()}


def values(df):
    return [tuple(r) for r in df.collect()]


def test_exposure_by_line(spark):
    assert values(portfolio.exposure_by_line(tables(spark)["policies"])) == [
        ("Auto", 2, 100000.0, 4000.0, 40.0), ("Vida", 1, 0.0, 50.0, None),
    ]


def test_paid_claim_severity_by_line(spark):
    t = tables(spark)
    # Auto: 600 and 300 paid for 2000 claimed; the claim without an amount doesn't lower the mean.
    assert values(portfolio.paid_claim_severity_by_line(t["claims"], t["policies"])) == [
        ("Auto", 3, 2000.0, 900.0, 450.0, 45.0), ("Vida", 1, 100.0, 100.0, 100.0, 100.0),
    ]


def test_premium_collection_by_month(spark):
    assert values(portfolio.premium_collection_by_month(tables(spark)["premium_payments"])) == [
        (D(2021, 4, 1), 2, 1, 0, 0, 40.0, 30.0, 0.0, 0.0, 75.0),
        (D(2022, 3, 1), 3, 1, 1, 1, 370.0, 20.0, 50.0, 300.0, 5.41),
        (D(2022, 4, 1), 1, 1, 0, 0, 100.0, 100.0, 0.0, 0.0, 100.0),
    ]


def test_lapse_risk_by_state(spark):
    t = tables(spark)
    got = portfolio.lapse_risk_by_state(t["policyholders"], t["policies"], t["premium_payments"], AS_OF)
    assert values(got) == [("RJ", "Alto", 1, 3000.0), ("SP", "Moderado", 1, 1000.0), (None, "Crítico", 1, 50.0)]


def test_loss_ratio_by_segment(spark):
    t = tables(spark)
    # A cancelled policy's paid claim counts against the active premium of its holder's segment.
    assert values(portfolio.loss_ratio_by_segment(t["policies"], t["claims"], t["policyholders"])) == [
        ("PF", 1, 1000.0, 2, 600.0, 60.0), ("PJ", 1, 3000.0, 1, 300.0, 10.0), (None, 1, 50.0, 0, 0.0, 0.0),
    ]


def test_resolution_days_by_cause(spark):
    assert values(portfolio.resolution_days_by_cause(tables(spark)["claims"])) == [
        ("Colisão", "Pago", 4, 3, 15.0, 10, 20), ("Falecimento", "Pago", 1, 1, 3.0, 3, 3), ("Invalidez", "Negado", 1, 1, 40.0, 40, 40),
    ]


def test_customer_portfolio_summary(spark):
    t = tables(spark)
    got = portfolio.customer_portfolio_summary(t["policyholders"], t["policies"], t["claims"], t["premium_payments"], AS_OF)
    assert sorted(values(got)) == [
        (1, 2, 1, 1200.5, 3, 600.0, 0, 1), (2, 2, 1, 3000.0, 1, 300.0, 1, 1), (3, 0, 0, None, 0, 0.0, 0, 0),
    ]


def test_label_conformance_and_null_profile(spark):
    t = tables(spark)
    assert values(quality.label_conformance(t)) == [("premium_payments", "status", "pago", 1)]
    nulls = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in quality.null_profile(t).collect()}
    assert len(nulls) == sum(len(df.columns) for df in t.values())
    assert {k: v for k, v in nulls.items() if v[1]} == {
        ("policyholders", "signup_date"): (3, 1), ("policyholders", "risk_score"): (3, 1), ("policies", "sum_insured"): (5, 1),
        ("policies", "end_date"): (5, 1), ("claims", "resolution_days"): (6, 1), ("claims", "paid_amount"): (6, 1),
        ("claims", "reported_at"): (6, 6), ("premium_payments", "recorded_at"): (6, 6),
    }
