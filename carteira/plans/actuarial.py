"""Actuarial figures: earned premium, claims reserve and expected claims.

* earned premium spreads each policy's premium over the days it covers;
* the reserve estimates, from past reporting delays, what has occurred but is not yet reported;
* expected claims tell which policyholders claim more than their score explains;
* loss quantiles tell how bad a year of paid claims can get.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira import schemas
from carteira.functions import columns as C
from carteira.plans import stages
from carteira.session import materialize


def earned_premium_by_month(policies: DataFrame) -> DataFrame:
    """Premium earned and policies in force per calendar month and line.

    A policy covers the days from its start up to, not including, its end (one year after the
    start if it has none); each day earns the annual premium over the days of its year.
    """
    year_end = C.add_years("start_date", 1)
    # The days of a month are counted per (start, end, line) first: there are far fewer terms
    # than policies.
    terms = (
        policies.select("line", "start_date", F.coalesce("end_date", year_end).alias("end"), "annual_premium")
        .where(F.col("end") > F.col("start_date"))
        .groupBy("line", "start_date", "end")
        .agg(F.count(F.lit(1)).alias("policies"), C.money_sum("annual_premium").alias("premium"))
    )
    months = F.sequence(C.month_start("start_date"), C.month_start(F.date_sub("end", 1)), F.expr("interval 1 month"))
    next_month = F.add_months("month", 1)
    days = F.datediff(F.least("end", next_month), F.greatest("start_date", "month"))
    earned = C.amount("premium") * days / F.datediff(year_end, "start_date")
    return (
        terms.withColumn("month", F.explode(months))
        .groupBy("month", "line")
        .agg(F.sum("policies").alias("policies_in_force"), F.sum(earned).alias("earned_premium"))
    )


def claims_reserve_by_loss_year(claims: DataFrame, last_year: int = 2023) -> DataFrame:
    """Claimed amount per loss year, reported by the end of ``last_year`` and expected in the
    end (chain ladder).

    Claims count once. The claims are summed per loss year and reporting delay; the factors
    are worked out from that small triangle.
    """
    triangle = (
        claims.groupBy("claim_id")
        .agg(F.max(F.struct("reported_at", "occurred_on", "claimed_amount")).alias("c"))
        .select(F.year("c.occurred_on").alias("year"), F.year("c.reported_at").alias("reported"), "c.claimed_amount")
        .where((F.col("year") <= last_year) & (F.col("reported") <= last_year))
        .groupBy("year", F.greatest(F.col("reported") - F.col("year"), F.lit(0)).alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(C.money_sum("claimed_amount"), F.lit(0)).alias("cents"))
        .collect()  # one row per loss year and delay
    )
    years = sorted({r.year for r in triangle})

    def reported(year: int, delay: int) -> int:
        return sum(r.cents for r in triangle if r.year == year and r.delay <= delay)

    rows = []
    for year in years:
        known = reported(year, last_year - year) / 100
        ultimate = known
        for k in range(last_year - year, last_year - years[0]):
            complete = [y for y in years if y <= last_year - k - 1]
            before = sum(reported(y, k) for y in complete)
            ultimate *= sum(reported(y, k + 1) for y in complete) / before if before else 1.0
        rows.append((year, sum(r.n for r in triangle if r.year == year), known, ultimate))
    table = claims.sparkSession.createDataFrame(rows, "loss_year bigint, reported_claims bigint, known double, ultimate double")
    return table.select(
        "loss_year",
        "reported_claims",
        C.round_half_up("known").alias("reported_amount"),
        C.round_half_up("ultimate").alias("ultimate_amount"),
        C.round_half_up(F.col("ultimate") - F.col("known")).alias("unreported_amount"),
    )


def expected_claims_by_customer(policyholders: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims each policyholder would be expected to have, given its policies, risk score and
    segment: a Poisson regression with the policies as exposure.

    Holders of equal score and segment share a rate, so the fit needs only their summed
    policies and claims, a table of a few rows.
    """
    per_customer = policies.groupBy("customer_id").agg(F.count(F.lit(1)).alias("policy_count"))
    holders = (
        policyholders.where(F.col("risk_score").isNotNull() & F.col("segment").isin("PF", "PJ"))
        .select("customer_id", "risk_score", (F.col("segment") == "PJ").cast("int").alias("company"))
        .join(per_customer, "customer_id")
        .join(stages.claims_by_customer_exact(claims, policies).select("customer_id", "claim_count"), "customer_id", "left")
        .withColumn("claim_count", C.zero_if_null("claim_count").cast("bigint"))
    )
    groups = holders.groupBy("risk_score", "company").agg(F.sum("policy_count").alias("n"), F.sum("claim_count").alias("k")).collect()
    a, b, c = _poisson_fit(
        np.array([[1.0, g.risk_score, g.company] for g in groups]).reshape(-1, 3),
        np.array([float(g.n) for g in groups]),
        np.array([float(g.k) for g in groups]),
    )
    rate = F.exp(F.lit(a) + F.lit(b) * F.col("risk_score") + F.lit(c) * F.col("company"))
    return holders.select("customer_id", "policy_count", "claim_count", (F.col("policy_count") * rate).alias("expected_claims"))


def _poisson_fit(x: np.ndarray, exposure: np.ndarray, counts: np.ndarray) -> list[float]:
    """Most likely coefficients of ``counts ~ Poisson(exposure * exp(x @ beta))`` (Newton steps,
    halved while they lower the likelihood)."""
    beta = np.zeros(x.shape[1])
    if not counts.sum():
        beta[0] = -np.inf if len(counts) else 0.0
        return [float(v) for v in beta]
    beta[0] = np.log(counts.sum() / exposure.sum())

    def likelihood(v: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(counts @ (x @ v) - exposure @ np.exp(x @ v))

    for _ in range(100):
        mean = exposure * np.exp(x @ beta)
        step = np.linalg.pinv(x.T @ (x * mean[:, None])) @ (x.T @ (counts - mean))
        while likelihood(beta + step) < likelihood(beta) and np.abs(step).max() > 1e-12:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return [float(v) for v in beta]


LOSS_CELLS = 1 << 20
FEW_AMOUNTS, DRAWN_YEARS = 400, 200_000


def drawn_quantiles(cents: np.ndarray, a_year: np.ndarray, levels: tuple[float, ...]) -> list[float]:
    """Quantiles of a year's loss by drawing many years, exact to the cent: sums of few different
    amounts leave gaps, and a quantile must be a sum that can occur."""
    random, years = np.random.default_rng(0), np.zeros(DRAWN_YEARS, dtype=np.int64)
    for amount, times in sorted(zip(cents.tolist(), a_year.tolist())):
        years += amount * random.poisson(times, DRAWN_YEARS)
    years.sort()
    return [years[int(np.ceil(level * DRAWN_YEARS)) - 1] / 100 for level in levels]


def summed_quantiles(cells: np.ndarray, a_year: np.ndarray, width: float, levels: tuple[float, ...]) -> list[float]:
    """Quantiles of a year's loss from the Fourier transform of its amounts, which are whole cells of ``width``."""
    amounts = np.bincount(cells, a_year, minlength=LOSS_CELLS)
    loss = np.fft.irfft(np.exp(np.fft.rfft(amounts) - a_year.sum()), LOSS_CELLS)
    upto = np.cumsum(np.maximum(loss, 0))
    return [float(np.searchsorted(upto, level) * width) for level in levels]


def annual_loss_quantiles_by_line(claims: DataFrame, policies: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """The expected, 1-in-20 and 1-in-200 year sum of paid claims per line of business.

    A year has a Poisson number of claims, as many as the years ``first_year`` to ``last_year`` had
    on average, each with the amount of one of theirs. Claims count once. The amounts of a line are
    first summed up in cells of equal width, over a million up to a loss beyond all likely ones; an
    amount between two cells is shared out so that its mean stays exact. So a task holds a line's
    cells, however many claims it has. Lines of few different amounts keep them to the cent.
    """
    years = last_year - first_year + 1
    paid = materialize(
        claims.where(C.is_label("status", schemas.CLAIM_PAID) & F.col("paid_amount").isNotNull() & F.year("occurred_on").between(first_year, last_year))
        .groupBy("policy_id", "claim_id").agg(F.max(C.money("paid_amount")).alias("cents"))
        .groupBy("policy_id", "cents").agg(F.count(F.lit(1)).alias("n"))
        .join(policies.select("policy_id", "line"), "policy_id")
        .groupBy("line", "cents").agg(F.sum("n").alias("n")),
        "paid-amounts",
    )
    mean = F.sum(F.col("n") * F.col("cents")) / years
    spread = F.sqrt(F.sum(F.col("n") * F.col("cents").cast("double") * F.col("cents")) / years)
    width = F.when(F.count(F.lit(1)) <= FEW_AMOUNTS, F.lit(1.0)).otherwise((mean + 12 * (spread + F.max("cents"))) / LOSS_CELLS)
    lines = paid.groupBy(F.col("line").alias("_line")).agg(
        F.sum("n").alias("paid_claims"), (mean / 100).alias("expected_loss"), (F.count(F.lit(1)) <= FEW_AMOUNTS).alias("few"), width.alias("width")
    )
    place = F.col("cents") / F.col("width")
    above = place - F.floor(place)
    shares = F.array(
        F.struct(F.floor(place).alias("cell"), ((1 - above) * F.col("n")).alias("share")), F.struct((F.floor(place) + 1).alias("cell"), (above * F.col("n")).alias("share"))
    )
    line = ["line", "paid_claims", "expected_loss", "few", "width"]
    cells = (
        paid.join(F.broadcast(lines), F.col("_line").eqNullSafe(F.col("line")))  # one row per line of business
        .select(*line, F.inline(shares)).where("share > 0").groupBy(*line, "cell").agg(F.sum("share").alias("share"))
    )

    def quantiles(one: pd.DataFrame) -> pd.DataFrame:
        first, cell, a_year = one.iloc[0], one["cell"].to_numpy(), one["share"].to_numpy() / years
        levels = (0.95, 0.995)
        found = drawn_quantiles(cell, a_year, levels) if first["few"] else summed_quantiles(cell, a_year, first["width"] / 100, levels)
        return pd.DataFrame([[first["line"], first["paid_claims"], first["expected_loss"], *found]])

    return cells.groupBy("line").applyInPandas(quantiles, "line string, paid_claims long, expected_loss double, loss_p95 double, loss_p995 double")
