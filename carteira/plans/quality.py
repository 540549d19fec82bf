"""Data-quality checks and clean-up of the portfolio tables.

Unknown keys, repeated deliveries, labels outside the known sets, policy terms that do not
match the start date, paid amounts that contradict the claim status, and NULL counts. Each
check returns the offending rows or a count table; the clean-up jobs return deduplicated
tables.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira import schemas
from carteira.functions import columns as C
from carteira.operators import skew


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims rows whose policy_id names no policy, with all their columns."""
    orphans = skew.salted_join(claims, policies.select("policy_id"), "policy_id", how="left_anti")
    return orphans.select(*claims.columns)


def orphan_payments(payments: DataFrame, policies: DataFrame) -> DataFrame:
    """Premium payment rows whose policy_id names no policy, with all their columns."""
    orphans = skew.salted_join(payments, policies.select("policy_id"), "policy_id", how="left_anti")
    return orphans.select(*payments.columns)


def orphan_policies(policies: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Policies whose customer_id names no policyholder, with all their columns."""
    orphans = skew.salted_join(policies, policyholders.select("customer_id"), "customer_id", how="left_anti")
    return orphans.select(*policies.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal). Idempotent: applying it twice is a no-op.

    The shuffle is keyed by every column, so a hot policy does not concentrate rows: its
    payments differ in their ids and spread over all tasks.
    """
    return df.dropDuplicates()


def duplicate_deliveries(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Claim and payment ids delivered in more than one row, with the number of copies."""

    def repeated(df: DataFrame, id_col: str, table: str) -> DataFrame:
        return (
            df.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.col(id_col).alias("id"), "copies")
        )

    return repeated(claims, "claim_id", "claims").unionByName(
        repeated(payments, "payment_id", "premium_payments")
    )


# Accents in the known labels: letter, composed form, decomposed form.
_ACCENTS = {c: unicodedata.normalize("NFD", c) for c in "áàâãéêíóôõúüç"}


def _label_key(c: Column) -> Column:
    """A label without outer white space, in lower case and with composed accents."""
    key = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))
    for composed, decomposed in _ACCENTS.items():
        key = F.replace(key, F.lit(decomposed), F.lit(composed))
    return key


def known_labels(df: DataFrame, table: str) -> DataFrame:
    """``df`` with every variant of a known label (other case, outer white space, decomposed
    accents) set to that label. Other values, NULL included, stay as they are."""
    for (owner, column), labels in schemas.KNOWN_LABELS.items():
        if owner == table:
            known = F.create_map(*[F.lit(text) for label in labels for text in (label.lower(), label)])
            df = df.withColumn(column, F.coalesce(F.try_element_at(known, _label_key(F.col(column))), F.col(column)))
    return df


def label_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per value of every label column, NULL being one value."""
    counts = [
        tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        for table, column in schemas.KNOWN_LABELS
    ]
    return reduce(DataFrame.unionByName, counts)


def label_conformance(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct label values outside the known label sets (byte for byte, NULL included),
    per table and column, with their row counts.

    One pass per table: its checked columns are unpivoted into (column, value) pairs, the
    conforming ones dropped, and the rest counted per (column, value).
    """
    parts = []
    for table, df in tables.items():
        checked = [(column, labels) for (t, column), labels in schemas.KNOWN_LABELS.items() if t == table]
        if not checked:
            continue
        pairs = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.col(column).alias("value"),
                        (F.col(column).isNull() | ~C.is_any_label(column, labels)).alias("odd"),
                    )
                    for column, labels in checked
                ]
            )
        )
        odd = df.select(pairs.alias("_p")).select("_p.*").where(F.col("odd"))
        parts.append(
            odd.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def policy_term_check(policies: DataFrame) -> DataFrame:
    """Policies whose end date is missing or is not the start date plus one calendar year."""
    expected = C.add_years("start_date", 1)
    return policies.where(F.col("end_date").isNull() | (F.col("end_date") != expected)).select(
        "policy_id", "status", "start_date", "end_date", expected.alias("expected_end_date")
    )


def paid_amount_consistency(claims: DataFrame) -> DataFrame:
    """Claims rows whose paid amount contradicts the status or the claimed amount."""
    paid_status = C.is_label("status", schemas.CLAIM_PAID)
    paid = F.col("paid_amount")
    claimed = F.col("claimed_amount")
    bad_paid = paid.isNull() | (paid <= 0) | (claimed.isNotNull() & (paid > claimed))
    bad_other = paid.isNotNull() & (paid != 0)
    return claims.where(
        F.when(paid_status, bad_paid).otherwise(bad_other)
    ).select("claim_id", "status", "claimed_amount", "paid_amount")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count of every column of every table (one pass per table)."""
    parts = []
    for table, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{i}") for i, c in enumerate(df.columns)],
        )
        stacked = counts.select(
            F.lit(table).alias("table_name"),
            "_rows",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("_c"),
        )
        parts.append(
            stacked.select(
                "table_name",
                F.col("_c.column_name").alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col("_c.null_count").alias("null_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
