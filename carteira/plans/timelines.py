"""What happened to policies and their holders over time: gaps in cover, the policy in force at a
loss, the instalment due before it, runs of defaults, and survival until the first default.

A fleet policy or a large company can hold a tenth of all rows, but no policy has more than one
row a day once its rows are summed up by day. Every job does that first, so the ordered pass per
policy or holder stays short whatever the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira import schemas
from carteira.functions import columns as C
from carteira.operators import skew


def term_end(end: str = "end_date", start: str = "start_date") -> Column:
    """The first day after a policy's term; one calendar year after its start if it has no end."""
    return F.coalesce(F.col(end), C.add_years(start, 1))


def cover_gaps_by_customer(policies: DataFrame) -> DataFrame:
    """Periods between two policies of a line in which a holder had no cover.

    A policy covers the days from its start up to, not including, its end. Policies of any
    status count; those without a line or without a covered day don't.
    """
    # of the policies that start on one day only the longest matters
    starts = (
        policies.where("line is not null").select("customer_id", "line", "start_date", term_end().alias("end"))
        .where("end > start_date").groupBy("customer_id", "line", "start_date").agg(F.max("end").alias("end"))
    )
    earlier = Window.partitionBy("customer_id", "line").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    return starts.withColumn("gap_start", F.max("end").over(earlier)).where("start_date > gap_start").select(
        "customer_id", "line", "gap_start", F.date_sub("start_date", 1).alias("gap_end"), C.days_between("gap_start", "start_date").alias("gap_days")
    )


def claims_policy_in_force(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """For each claim outside its policy's term, the policies of the same holder and line that were
    in force on the date of loss: their number, and the one that started last.

    Terms and dates of loss meet by calendar month, so the policies of a large company are
    compared with the dates of one month at a time.
    """
    claimed = policies.select("policy_id", "customer_id", "line", "start_date", "end_date")
    outside = (F.col("occurred_on") < F.col("start_date")) | (F.col("occurred_on") > F.col("end_date"))
    lost = (
        skew.salted_join(claims.select("claim_id", "policy_id", "occurred_on"), claimed, "policy_id")
        .where(outside).dropDuplicates(["claim_id"]).select("claim_id", "policy_id", "occurred_on", "customer_id", "line")
    )
    dates = claims.agg(F.min("occurred_on").alias("first"), F.max("occurred_on").alias("last")).first()
    start, end = F.greatest("start_date", F.lit(dates["first"])), F.least("end_date", F.lit(dates["last"]))
    terms = (
        policies.where("line is not null").groupBy("customer_id", "line", "start_date", "end_date")
        .agg(F.count(F.lit(1)).alias("policies"), F.min("policy_id").alias("first_id"))
        .where(start <= end)
        .withColumn("month", F.explode(F.sequence(C.month_start(start), C.month_start(end), F.expr("interval 1 month"))))
    )
    days = lost.where("line is not null").select("customer_id", "line", "occurred_on").distinct().withColumn("month", C.month_start("occurred_on"))
    latest = F.max_by("first_id", F.struct("start_date", -F.col("first_id")))
    in_force = (
        days.join(terms, ["customer_id", "line", "month"])
        .where("occurred_on >= start_date and (end_date is null or occurred_on <= end_date)")
        .groupBy("customer_id", "line", "occurred_on")
        .agg(F.sum("policies").alias("policies_in_force"), latest.alias("policy_in_force"))
    )
    return lost.join(in_force, ["customer_id", "line", "occurred_on"], "left").select(
        "claim_id", "policy_id", "occurred_on", C.zero_if_null("policies_in_force").alias("policies_in_force"), "policy_in_force"
    )


def latest_before(events: DataFrame, facts: DataFrame, key: str, event_day: str, fact_day: str, fact: str) -> DataFrame:
    """For every different (``key``, ``event_day``) of ``events``, the column ``fact`` of the latest
    row of ``facts`` before that day; no row where there is none.

    ``facts`` has one row for each key and day.
    """
    days = events.select(key, F.col(event_day).alias("_day")).distinct()
    asked = days.select(key, "_day", F.lit(False).alias("_known"), F.lit(None).cast(facts.schema[fact].dataType).alias(fact))
    known = facts.select(key, F.col(fact_day).alias("_day"), F.lit(True).alias("_known"), fact)
    # a day's question comes before its fact
    so_far = Window.partitionBy(key).orderBy("_day", "_known").rowsBetween(Window.unboundedPreceding, -1)
    found = asked.unionByName(known).withColumn(fact, F.when(F.col("_known"), F.col(fact)).otherwise(F.last(fact, ignorenulls=True).over(so_far)))
    return found.where(~F.col("_known") & F.col(fact).isNotNull()).select(key, F.col("_day").alias(event_day), fact)


def default_before_loss(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """For each claim the last instalment of its policy due before the loss, and whether the claim
    was paid while that one was in default. Repeated deliveries count once."""
    due = payments.groupBy("policy_id", "due_date").agg(F.max(F.struct("payment_id", "due_date", "status")).alias("instalment"))
    losses = claims.dropDuplicates(["claim_id"]).select("claim_id", "policy_id", "occurred_on", "status")
    last = latest_before(claims, due, "policy_id", "occurred_on", "due_date", "instalment")
    in_default = C.is_label("status", schemas.CLAIM_PAID) & C.is_label("instalment.status", schemas.PAYMENT_DEFAULTED)
    return losses.join(last, ["policy_id", "occurred_on"], "left").select(
        "claim_id", "policy_id", "occurred_on", "instalment.payment_id", "instalment.due_date",
        F.col("instalment.status").alias("payment_status"), F.coalesce(in_default, F.lit(False)).alias("paid_in_default"),
    )


def default_streaks(payments: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """Longest and current run of consecutive defaulted instalments per policy that has any.

    Instalments are ordered by due date, then id. The runs within one day are summed up first: one
    that touches neither end of the day is complete, the others may go on in the days beside it.
    Ordering takes much more memory than the rows do, so they are dealt to as many tasks as give
    each about ``task_rows`` instalments, however many there are.
    """
    tasks = max(16, -(-payments.count() // task_rows))
    defaulted = F.coalesce(C.is_label("status", schemas.PAYMENT_DEFAULTED), F.lit(False))
    day = Window.partitionBy("policy_id", "due_date")
    rows = (
        payments.select("policy_id", "due_date", "payment_id", defaulted.alias("defaulted"))
        .repartition(tasks, "policy_id", "due_date")  # serves the two windows and both groupings below
        .dropDuplicates(["policy_id", "due_date", "payment_id"])
    )
    ended = F.when(~F.col("defaulted"), F.lit(1)).otherwise(F.lit(0))
    runs = (
        rows.withColumn("run", F.sum(ended).over(day.orderBy("payment_id")))
        .withColumn("ends", F.sum(ended).over(day))
        .groupBy("policy_id", "due_date", "ends", "run").agg(C.count_where(F.col("defaulted")).alias("length"))
    )
    touches = (F.col("run") == 0) | (F.col("run") == F.col("ends"))
    days = runs.groupBy("policy_id", "due_date", "ends").agg(
        F.max(F.when(F.col("run") == 0, F.col("length"))).alias("head"),
        F.max(F.when(F.col("run") == F.col("ends"), F.col("length"))).alias("tail"),
        F.max(F.when(~touches, F.col("length"))).alias("inner"),
    ).repartition(tasks, "policy_id")
    before = F.coalesce(F.sum("ends").over(Window.partitionBy("policy_id").orderBy("due_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("ends").over(Window.partitionBy("policy_id"))

    def piece(run: Column, length: str) -> Column:
        return F.struct(run.alias("run"), F.coalesce(length, F.lit(0)).alias("length"))

    tail = F.when(F.col("ends") > 0, piece(F.col("before") + F.col("ends"), "tail"))
    # a complete run has a number of its own, below all others
    inner = F.when(F.col("inner") > 0, piece(-1 - F.datediff("due_date", F.lit("1900-01-01").cast("date")), "inner"))
    pieces = F.array_compact(F.array(piece(F.col("before"), "head"), tail, inner))
    streaks = (
        days.withColumn("before", before).withColumn("total", total)
        .select("policy_id", "due_date", "total", F.inline(pieces)).where("length > 0")
        .groupBy("policy_id", "total", "run")
        .agg(F.sum("length").alias("length"), F.min("due_date").alias("start"), F.max("due_date").alias("end"))
    )
    longest = F.max_by(F.struct("length", "start", "end"), F.struct("length", -F.unix_date("start"), -F.unix_date("end"))).alias("longest")
    current = F.coalesce(F.max(F.when(F.col("run") == F.col("total"), F.col("length"))), F.lit(0)).alias("current_streak")
    return streaks.groupBy("policy_id").agg(longest, current).select(
        "policy_id", F.col("longest.length").alias("longest_streak"), F.col("longest.start").alias("streak_start"),
        F.col("longest.end").alias("streak_end"), "current_streak",
    )


def lapse_survival_by_line(policies: DataFrame, payments: DataFrame, as_of="2024-01-31", days_a_month: int = 30) -> DataFrame:
    """Share of policies without a defaulted instalment n months after their start, per line
    (Kaplan-Meier: policies still running at ``as_of`` count for as long as they were watched).

    A policy is watched from its start to the day before its end or to ``as_of``, whichever is
    earlier, and defaults on the earliest due date in that time of an instalment in default.
    """
    watched = policies.select(
        "policy_id", "line", "start_date", F.least(F.date_sub(term_end(), 1), C.as_of_date(as_of)).alias("last_day")
    ).where("last_day >= start_date")
    due = payments.where(C.is_label("status", schemas.PAYMENT_DEFAULTED)).select("policy_id", "due_date").distinct()
    first = (
        due.join(watched, "policy_id").where("due_date between start_date and last_day")
        .groupBy("policy_id").agg(F.min("due_date").alias("defaulted_on"))
    )
    month = F.floor(F.datediff(F.coalesce("defaulted_on", "last_day"), "start_date") / days_a_month) + 1
    ends = (
        watched.join(first, "policy_id", "left")
        .groupBy("line", month.alias("last_month"), F.col("defaulted_on").isNotNull().alias("defaulted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_month = (
        ends.withColumn("month", F.explode(F.sequence(F.lit(1).cast("long"), "last_month")))
        .groupBy("line", "month")
        .agg(F.sum("n").alias("at_risk"), F.sum(F.when(F.col("defaulted") & (F.col("month") == F.col("last_month")), F.col("n")).otherwise(0)).alias("defaults"))
    )
    so_far = Window.partitionBy("line").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("share_without_default", F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far))


def claim_windows(claims: DataFrame, window_days: int, new: str | None = None) -> DataFrame:
    """Each claim with the number of claims of its policy reported in the ``window_days`` times 24
    hours up to and including its own report (``claims_in_window``).

    ``claims`` has one row per claim. With a boolean column ``new``, that column tells whether any
    claim in the window is new. Claims are dealt out by policy and stretches as long as a window,
    each also to the next stretch, so the claims of a fleet policy spread over many tasks.
    """
    length = window_days * 86_400_000_000
    at = F.unix_micros(F.col("reported_at").cast("timestamp"))
    stretch = F.floor(F.col("_at") / length)
    dealt = claims.withColumn("_at", at).withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
    dealt = dealt.withColumn("_stretch", F.when(F.col("_own"), stretch).otherwise(stretch + 1))
    window = Window.partitionBy("policy_id", "_stretch").orderBy("_at").rangeBetween(1 - length, 0)
    counted = dealt.withColumn("claims_in_window", F.count(F.lit(1)).over(window))
    if new:
        counted = counted.withColumn(new, F.max(new).over(window))
    return counted.where("_own").select("claim_id", "policy_id", "reported_at", "claims_in_window", *([new] if new else []))
