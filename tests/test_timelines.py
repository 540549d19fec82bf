"""Histories of policies, with results worked out by hand."""

import datetime as dt
import math

from carteira import schemas
from carteira.plans import timelines


def day(text):
    return text and dt.date.fromisoformat(text)


def policies(spark, *rows):
    """Rows of policy_id, customer_id, line, start, end."""
    filled = [(p, c, line, 100.0, 1.0, day(start), "Cancelada", day(end)) for p, c, line, start, end in rows]
    return spark.createDataFrame(filled, schemas.POLICIES)


def claims(spark, *rows):
    """Rows of claim_id, policy_id, date of loss, status."""
    at = dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(c, p, None, 1.0, day(d), s, 1, 1.0, at) for c, p, d, s in rows], schemas.CLAIMS)


def payments(spark, *rows):
    """Rows of payment_id, policy_id, due date, status."""
    at = dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(i, p, 1.0, day(d), s, at) for i, p, d, s in rows], schemas.PREMIUM_PAYMENTS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gaps_lie_between_covered_days_only(spark):
    table = policies(
        spark,
        (1, 7, "Auto", "2020-01-01", "2020-02-01"), (2, 7, "Auto", "2020-02-01", "2020-03-01"),  # no gap
        (3, 7, "Auto", "2020-03-02", "2021-03-02"), (4, 7, "Auto", "2020-04-01", "2020-05-01"),  # one day; one inside another
        (5, 7, "Auto", "2021-06-01", "2021-06-01"), (6, 7, "Auto", "2021-07-01", None),  # no covered day; no end
        (7, 7, "Auto", "2022-07-03", "2022-08-01"), (8, 7, "Vida", "2019-01-01", "2019-02-01"),
        (9, 7, None, "2018-01-01", "2018-02-01"), (10, 8, "Auto", "2010-01-01", "2010-02-01"),
    )
    assert rows(timelines.cover_gaps_by_customer(table)) == [
        (7, "Auto", day("2020-03-01"), day("2020-03-01"), 1),
        (7, "Auto", day("2021-03-02"), day("2021-06-30"), 121),
        (7, "Auto", day("2022-07-01"), day("2022-07-02"), 2),
    ]


def test_policy_in_force_is_of_the_same_holder_and_line(spark):
    table = policies(
        spark,
        (1, 7, "Auto", "2020-01-01", "2021-01-01"), (2, 7, "Auto", "2021-03-01", "2022-03-01"), (3, 7, "Auto", "2021-03-01", None),
        (4, 7, "Vida", "2021-01-01", "2022-01-01"), (5, 8, "Auto", "2021-01-01", "2022-01-01"), (6, 9, None, "2020-01-01", "2021-01-01"),
    )
    lost = claims(
        spark, (1, 1, "2021-01-01", "Pago"), (2, 1, "2021-01-02", "Pago"), (3, 1, "2022-03-01", "Pago"), (3, 1, "2022-03-01", "Pago"),
        (4, 1, "2023-12-31", "Negado"), (5, 6, "2022-01-01", "Pago"), (6, 99, "2022-01-01", "Pago"), (7, 3, "2020-06-01", "Pago"),
    )
    assert rows(timelines.claims_policy_in_force(lost, table)) == [
        (2, 1, day("2021-01-02"), 0, None), (3, 1, day("2022-03-01"), 2, 2), (4, 1, day("2023-12-31"), 1, 3),
        (5, 6, day("2022-01-01"), 0, None), (7, 3, day("2020-06-01"), 1, 1),
    ]
    assert timelines.claims_policy_in_force(claims(spark), table).count() == 0


def test_last_instalment_is_due_before_the_day_of_loss(spark):
    due = payments(
        spark, (1, 1, "2021-01-10", "Pago"), (2, 1, "2021-02-10", "Pago"), (3, 1, "2021-02-10", "Inadimplente"),
        (3, 1, "2021-02-10", "Inadimplente"), (4, 1, "2021-03-10", "Pago"),
    )
    lost = claims(spark, (1, 1, "2021-01-10", "Pago"), (2, 1, "2021-02-11", "Pago"), (2, 1, "2021-02-11", "Pago"), (3, 1, "2021-03-10", "Negado"), (4, 9, "2021-03-10", "Pago"))
    february = (3, day("2021-02-10"), "Inadimplente")
    found = {r[0]: tuple(r)[3:] for r in timelines.default_before_loss(lost, due).collect()}
    assert found == {1: (None, None, None, False), 2: (*february, True), 3: (*february, False), 4: (None, None, None, False)}


def test_streaks_run_over_days_and_break_within_them(spark):
    d, p = "Inadimplente", "Pago"
    table = payments(
        spark,
        (1, 1, "2021-01-01", d), (2, 1, "2021-01-01", p), (3, 1, "2021-01-01", d), (4, 1, "2021-02-01", d), (4, 1, "2021-02-01", d),
        (5, 1, "2021-03-01", d), (6, 1, "2021-03-01", "Atrasado"),
        *[(10 + i, 2, "2021-01-01", s) for i, s in enumerate([p, d, d, p, d, d, p])], (20, 2, "2021-05-01", d),
        (30, 3, "2021-01-01", p), (31, 3, "2021-02-01", None), (32, 4, "2021-01-01", d), (33, 4, "2021-01-02", None), (34, 4, "2021-01-03", d),
    )
    found = timelines.default_streaks(table)
    assert rows(found) == [
        (1, 3, day("2021-01-01"), day("2021-03-01"), 0), (2, 2, day("2021-01-01"), day("2021-01-01"), 1), (4, 1, day("2021-01-01"), day("2021-01-01"), 1),
    ]
    # one shuffle of instalments, one of days
    assert timelines.default_streaks(table)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_streaks_take_more_tasks_for_more_instalments(spark):
    table = payments(spark, *[(i, i % 30, "2021-01-01", "Inadimplente") for i in range(120)])
    found = timelines.default_streaks(table, task_rows=3)
    assert rows(found) == [(i, 4, day("2021-01-01"), day("2021-01-01"), 4) for i in range(30)]
    assert found.rdd.getNumPartitions() == 40


def test_survival_counts_running_policies_while_they_are_watched(spark):
    table = policies(
        spark, (1, 1, "Auto", "2021-01-01", "2021-02-20"), (2, 1, "Auto", "2021-01-01", None), (3, 1, "Auto", "2021-06-01", "2022-06-01"),
        (4, 1, "Auto", "2021-01-01", "2021-04-01"), (5, 1, "Auto", "2022-01-01", None), (6, 1, None, "2021-06-10", "2021-06-11"),
    )
    due = payments(
        spark, (1, 1, "2021-02-20", "Inadimplente"), (2, 2, "2021-01-31", "Inadimplente"), (3, 2, "2021-01-01", "Pago"),
        (4, 4, "2021-03-05", "Inadimplente"), (4, 4, "2021-03-05", "Inadimplente"), (5, 4, "2021-03-31", "Inadimplente"),
    )
    found = rows(timelines.lapse_survival_by_line(table, due, as_of="2021-06-15").where("line is not null"))
    # month 1: policies 1 to 4; month 2: 1, 2 (defaults on day 30) and 4; month 3: 4 (defaults on day 63)
    assert [r[1:4] for r in found] == [(1, 4, 0), (2, 3, 1), (3, 1, 1)]
    assert all(math.isclose(r[4], share, abs_tol=1e-12) for r, share in zip(found, [1, 2 / 3, 0]))
    assert rows(timelines.lapse_survival_by_line(table, due, as_of="2021-06-15").where("line is null")) == [(None, 1, 1, 0, 1.0)]
