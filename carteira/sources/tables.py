"""Reading the portfolio tables from a folder of Parquet files.

Each table is one Parquet file or folder named after the table. The declared schema is
passed to the reader, so no inference pass runs and every column keeps its declared type;
filters and column selections of the analyses reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carteira import schemas


def table_path(data_dir: str, name: str) -> str:
    base = data_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(single):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One portfolio table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Portfolio:
    """The four portfolio tables, as lazily read DataFrames."""

    policyholders: DataFrame
    policies: DataFrame
    claims: DataFrame
    premium_payments: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "policyholders": self.policyholders,
            "policies": self.policies,
            "claims": self.claims,
            "premium_payments": self.premium_payments,
        }

    def register(self, prefix: str = "") -> None:
        """Make the tables queryable by name in Spark SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def read_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    return Portfolio(
        policyholders=read_table(spark, data_dir, "policyholders"),
        policies=read_table(spark, data_dir, "policies"),
        claims=read_table(spark, data_dir, "claims"),
        premium_payments=read_table(spark, data_dir, "premium_payments"),
    )
