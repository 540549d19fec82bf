"""Column expressions on text that several corpus operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than the ASCII blanks 0x20 and 0x09 to 0x0D.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a NULL, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP, -1), "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_key(text: Column) -> Column:
    """A digest that identifies a text, for joins that should not carry the text."""
    return F.md5(F.coalesce(text, F.lit("")))


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` for a condition on a column that is costly to compute.

    A plain filter would be pushed below the projection that computes the column, which
    then computes it twice. Spark leaves a filter where it is when it depends on a row number.
    """
    return df.withColumn("_row", F.monotonically_increasing_id()).where(condition & (F.col("_row") >= 0)).drop("_row")
