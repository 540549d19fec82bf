"""Jobs that write result tables: full-table analyses, the report and analysis runs, CSV
export and table row counts.

Written tables go to Parquet folders below the session's shared checkpoint folder (or a
caller-given output folder), replacing output of an earlier run. Reading a written table
back cuts the lineage of the computation, so later actions do not recompute it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira import schemas
from carteira.plans import kpis, quality
from carteira.session import materialize, new_work_dir
from carteira.sources import claim_feed
from carteira.sources import csv as csv_io
from carteira.sources.tables import Portfolio


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    order: Sequence[Column | str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a result table and return it as read back, in ``order`` (default: the
    columns ``df`` was sorted on are not kept by files, so pass them)."""
    path = out_dir or new_work_dir(spark, name)
    table = write_table(df, path)
    return table.orderBy(*order) if order else table


REPORTS: dict[str, Callable[..., DataFrame]] = {
    "loss_ratio_by_line": lambda p, as_of: kpis.loss_ratio_by_line(p.policies, p.claims),
    "customer_risk_report": lambda p, as_of: kpis.customer_risk_report(
        p.policyholders, p.policies, p.claims, p.premium_payments
    ),
    "monthly_claims_report": lambda p, as_of: kpis.monthly_claims_report(p.claims),
    "lapse_risk_report": lambda p, as_of: kpis.lapse_risk_report(p.policies, p.premium_payments, as_of),
    "customer_ltv_report": lambda p, as_of: kpis.customer_ltv_report(p.policyholders, p.policies),
}

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "loss_ratio_by_line": lambda p, as_of: kpis.loss_ratio_by_line(p.policies, p.claims),
    "customer_risk_ranking": lambda p, as_of: kpis.customer_risk_ranking(
        p.policyholders, p.policies, p.claims, p.premium_payments
    ),
    "monthly_claims_trend": lambda p, as_of: kpis.monthly_claims_trend(p.claims),
    "lapse_risk": lambda p, as_of: kpis.lapse_risk(p.policies, p.premium_payments, as_of),
    "customer_ltv": lambda p, as_of: kpis.customer_ltv(p.policyholders, p.policies),
}


def _run_all(
    spark: SparkSession,
    portfolio: Portfolio,
    jobs: dict[str, Callable[..., DataFrame]],
    out_dir: str,
    as_of,
) -> DataFrame:
    """Write each job's result to ``out_dir/<name>`` and count the rows written. All of them
    use one date, also when the run passes midnight."""
    as_of = as_of or spark.range(1).select(F.current_date()).first()[0]
    counts = []
    for name, job in jobs.items():
        written = write_table(job(portfolio, as_of), f"{out_dir.rstrip('/')}/{name}")
        counts.append(written.groupBy().agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def portfolio_reports_run(spark: SparkSession, portfolio: Portfolio, out_dir: str, as_of=None) -> DataFrame:
    """The five report forms, each written as its own table; one row per report with the
    number of rows written."""
    return _run_all(spark, portfolio, REPORTS, out_dir, as_of)


def portfolio_analyses_run(spark: SparkSession, portfolio: Portfolio, out_dir: str, as_of=None) -> DataFrame:
    """The five full analyses (with their 20 and 30 row limits), each written as its own
    table; one row per analysis with the number of rows written."""
    return _run_all(spark, portfolio, ANALYSES, out_dir, as_of)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows included."""
    parts = [
        df.groupBy().agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def csv_reports_run(spark: SparkSession, csv_dir: str, out_dir: str, as_of=None) -> DataFrame:
    """From a folder of the source system's CSV files to the five written reports.

    Writes each report as its own table under ``out_dir``, replacing an earlier run, and
    returns one row per report line: ``report``, ``position`` in its order, ``item`` (what
    the line is about) and ``figure`` (its main figure).
    """
    portfolio = Portfolio(**csv_io.read_source_portfolio(spark, csv_dir))
    portfolio_reports_run(spark, portfolio, out_dir, as_of)
    overview = [
        ("loss_ratio_by_line", "line", "loss_ratio_pct", ["loss_ratio_pct"]),
        ("customer_risk_report", "customer_id", "risk_score", ["risk_score", "claim_count"]),
        ("monthly_claims_report", "month", "claim_count", ["month"]),
        ("lapse_risk_report", "policy_id", "days_since_payment", ["days_since_payment"]),
        ("customer_ltv_report", "customer_id", "ltv", ["ltv"]),
    ]
    lines = []
    for report, item, figure, best_first in overview:
        order = Window.orderBy(*[F.col(c).desc_nulls_last() for c in best_first], F.col(item).asc_nulls_last())
        lines.append(
            spark.read.parquet(f"{out_dir.rstrip('/')}/{report}").select(
                F.lit(report).alias("report"),
                F.row_number().over(order).cast("bigint").alias("position"),
                F.col(item).cast("string").alias("item"),
                F.col(figure).cast("double").alias("figure"),
            )
        )
    return reduce(DataFrame.unionByName, lines)


def portfolio_csv_export(portfolio: Portfolio, out_dir: str) -> DataFrame:
    """Write the four tables as headed UTF-8 CSV folders ``out_dir/<table>``, replacing
    earlier output; one row per table with the number of data rows written."""
    counts = {}
    for name in schemas.PORTFOLIO_TABLES:
        path = f"{out_dir.rstrip('/')}/{name}"
        csv_io.write_csv(portfolio.tables()[name], path)
        counts[name] = csv_io.read_csv(portfolio.policies.sparkSession, path, schemas.SCHEMAS[name])
    return table_row_counts(counts)


def claim_feed_ingest(spark: SparkSession, feed: DataFrame, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Parse the claims feed once and write the loaded claims and the quarantined lines as
    two tables (``loaded`` and ``quarantine`` under ``out_dir``); returns both, read back.

    The parsed lines are written once to the shared work folder, so the two writes do not
    parse the feed twice.
    """
    base = (out_dir or new_work_dir(spark, "claim-feed")).rstrip("/")
    parsed = materialize(claim_feed.parse_feed(feed), "claim-feed-parsed")
    loaded = write_table(claim_feed.typed_claims(parsed), f"{base}/loaded")
    quarantine = write_table(claim_feed.quarantined_lines(parsed), f"{base}/quarantine")
    return {"loaded": loaded, "quarantine": quarantine}


def claims_feed_apply(spark: SparkSession, claims: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """The claims table brought up to date from the feed: one row per claim.

    The last valid line of a claim (by file, then line) replaces the stored row; the feed has
    no arrival time, so ``reported_at`` is then NULL. Other claims keep their stored row, once.
    Writes ``claims`` and ``quarantine`` under ``out_dir``. Applying the same feed again
    changes nothing.
    """
    lines = claim_feed_ingest(spark, feed, f"{out_dir.rstrip('/')}/feed")
    write_table(lines["quarantine"], f"{out_dir.rstrip('/')}/quarantine")
    values = [c for c in claims.columns if c != "claim_id"]
    arrived = lines["loaded"].select(
        "claim_id",
        F.struct("batch_id", "line_no").alias("_place"),
        F.struct(*[F.col(c) if c in lines["loaded"].columns else F.lit(None).cast(claims.schema[c].dataType).alias(c) for c in values]).alias("_row"),
    )
    nowhere = F.lit(None).cast(arrived.schema["_place"].dataType)
    stored = claims.select("claim_id", nowhere.alias("_place"), F.struct(*values).alias("_row"))
    # a stored row has no place in the feed and only counts where no line names the claim
    newest = arrived.unionByName(stored).groupBy("claim_id").agg(
        F.coalesce(F.max_by("_row", "_place"), F.max("_row")).alias("_row")
    )
    return write_table(newest.select("claim_id", "_row.*"), f"{out_dir.rstrip('/')}/claims")


def portfolio_cleaning_run(portfolio: Portfolio, out_dir: str) -> DataFrame:
    """Write the four tables with label variants set to their known form and repeated
    deliveries removed; one row per label column and value with its number of rows."""
    cleaned = {
        name: write_table(quality.distinct_rows(quality.known_labels(df, name)), f"{out_dir.rstrip('/')}/{name}")
        for name, df in portfolio.tables().items()
    }
    return quality.label_counts(cleaned)


def portfolio_daily_run(spark: SparkSession, portfolio: Portfolio, feed: DataFrame, out_dir: str, as_of=None) -> DataFrame:
    """The daily run: bring the claims up to date from the feed, clean the portfolio, and renew the
    five full analyses from the result.

    Writes below ``out_dir``, replacing an earlier run: ``updated`` (claims and rejected feed
    lines), ``cleaned`` (the four tables) and ``analyses`` (a table for each). Returns one row for
    each row of an analysis: what it is about (``item``) and its main ``figure``.
    """
    base = out_dir.rstrip("/")
    as_of = as_of or spark.range(1).select(F.current_date()).first()[0]
    claims = claims_feed_apply(spark, portfolio.claims, feed, f"{base}/updated")
    portfolio_cleaning_run(replace(portfolio, claims=claims), f"{base}/cleaned")
    p = Portfolio(**{name: spark.read.parquet(f"{base}/cleaned/{name}") for name in schemas.PORTFOLIO_TABLES})
    everyone = (p.policyholders, p.policies, p.claims, p.premium_payments)
    analyses = [
        ("loss_ratio_by_line", kpis.loss_ratio_by_line(p.policies, p.claims), "line", "loss_ratio_pct"),
        ("customer_risk_ranking_all", kpis.customer_risk_ranking(*everyone, limit=None), "customer_id", "risk_rank"),
        ("monthly_claims_trend", kpis.monthly_claims_trend(p.claims), "month", "claim_count"),
        ("lapse_risk", kpis.lapse_risk(p.policies, p.premium_payments, as_of), "policy_id", "days_since_payment"),
        ("customer_ltv_all", kpis.customer_ltv(p.policyholders, p.policies, limit=None), "customer_id", "ltv"),
    ]
    figures = []
    for name, result, item, figure in analyses:
        written = write_table(result, f"{base}/analyses/{name}")
        figures.append(written.select(F.lit(name).alias("analysis"), F.col(item).cast("string").alias("item"), F.col(figure).cast("double").alias("figure")))
    return reduce(DataFrame.unionByName, figures)


def portfolio_changes(earlier: Portfolio, later: Portfolio, out_dir: str) -> DataFrame:
    """What differs between two deliveries of the portfolio, written as a table to ``out_dir``.

    One row for each row of a table that was added, removed or changed, found by the table's first
    column. ``changed_columns`` names the columns that differ, in table order. Repeated deliveries
    count once; NULL equals NULL, and text differs by case, blanks and accent form too.
    """
    changes = []
    for name, before in earlier.tables().items():
        key, *values = before.columns
        both = before.select(key, F.struct(*values).alias("before"), F.lit(None).alias("after")).unionByName(
            later.tables()[name].select(key, F.lit(None).alias("before"), F.struct(*values).alias("after"))
        )
        rows = both.groupBy(F.col(key).alias("row_key")).agg(F.max("before").alias("before"), F.max("after").alias("after"))
        different = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in values]))
        change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
        changes.append(
            rows.where(~F.col("before").eqNullSafe(F.col("after"))).select(
                F.lit(name).alias("table_name"), "row_key", change.alias("change"),
                F.when(change == "changed", F.array_join(different, ",")).alias("changed_columns"),
            )
        )
    return write_table(reduce(DataFrame.unionByName, changes), out_dir)


def claim_versions(lines: DataFrame) -> DataFrame:
    """Every version of each claim's record in ``lines`` (loaded feed lines) and when it was current.

    Lines count by file, then line. A line starts a version if any value differs from the line of
    the claim before it; ``to_batch`` and ``to_line`` tell which line ended the version, NULL if none did.
    """
    values = [c for c in schemas.FEED_CLAIM_COLUMNS if c != "claim_id"]
    order = Window.partitionBy("claim_id").orderBy("batch_id", "line_no")
    row = F.struct(*values)
    starts = lines.withColumn("_before", F.lag(row).over(order)).where(~row.eqNullSafe(F.col("_before")))
    following = F.lead(F.struct("batch_id", "line_no")).over(order)
    return starts.select(
        "claim_id", F.row_number().over(order).cast("long").alias("version"), *values,
        F.col("batch_id").alias("from_batch"), F.col("line_no").alias("from_line"), following.alias("_next"),
    ).select("*", F.col("_next.batch_id").alias("to_batch"), F.col("_next.line_no").alias("to_line")).drop("_next")


def claim_versions_run(spark: SparkSession, feed: DataFrame, out_dir: str, earlier_dir: str | None = None) -> DataFrame:
    """Write the history of every claim of the feed to ``out_dir/versions``.

    ``earlier_dir`` is the output of an earlier run, which this one extends and corrects: its files
    may be newer or older than those in ``feed``, and files that it already has change nothing.
    It must be another folder, so a run that fails leaves it whole.
    """
    base = out_dir.rstrip("/")
    if earlier_dir and earlier_dir.rstrip("/") == base:
        raise ValueError("an earlier run is extended into a new folder")
    lines = claim_feed_ingest(spark, feed, f"{base}/feed")["loaded"]
    if earlier_dir:
        lines = lines.unionByName(spark.read.parquet(f"{earlier_dir.rstrip('/')}/lines"))
    # the versions alone would not do: a late file can fall between two equal lines
    lines = write_table(lines.dropDuplicates(["batch_id", "line_no"]), f"{base}/lines")
    return write_table(claim_versions(lines), f"{base}/versions")
