"""Finding one person or company that is registered under several customer ids.

Two registrations match if they are of the same state and segment and their names are equal or
one letter apart once case, accents, punctuation and repeated blanks are left out. In Brazil a
company's name is its own within a state; for people the match is a candidate for review.
Names of few letters only match if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.operators.groups import linked_groups
from carteira.session import materialize

ACCENTED, PLAIN = "áàâãäéèêëíìîïóòôõöúùûüçñ", "aaaaaeeeeiiiiooooouuuucn"
COMBINING_MARKS = r"\p{M}+"
NEAR_LETTERS = 12


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents, punctuation and repeated blanks."""
    letters = F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), COMBINING_MARKS, "")
    return F.trim(F.regexp_replace(F.regexp_replace(letters, r"[.,'´`]", ""), r"[^\p{L}\p{N}]+", " "))


def near_names(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between different names of one ``block`` that are one letter apart.

    A name without its letter at a place, together with that place, is shared by exactly the names
    that differ there, and by the shorter name that lacks a letter there. All of them are one letter
    apart, so each is linked to the first: no pairs are compared, and no link is lost.
    """
    places = F.sequence(F.lit(1), F.length("name"))
    without = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("rest")))
    itself = F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.struct(i.alias("place"), F.col("name").alias("rest")))
    keys = names.where(F.length("name") >= NEAR_LETTERS).select("block", "name", F.inline(F.concat(without, itself)))
    key = F.xxhash64("block", "place", "rest").alias("key")
    keys = keys.select(key, F.struct("block", "name").alias("a"))
    first = keys.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    pairs = keys.join(first, "key").where("a != b").select("a", "b").distinct()
    # equal hashes of different keys are not a match
    return pairs.where((F.col("a.block") == F.col("b.block")) & (F.levenshtein("a.name", "b.name") == 1))


def policyholder_matches(policyholders: DataFrame) -> DataFrame:
    """Every policyholder that has matches: ``customer_id``, ``name``, ``group_id`` (the lowest
    customer id of its group), ``group_size`` and ``same_name`` (whether the group's names are all equal
    when cleaned). Holders without state, segment or a name with letters match none.
    """
    holders = materialize(
        policyholders.select(
            "customer_id", "name", F.struct(F.concat_ws("|", F.upper(F.trim("state")), "segment").alias("block"), plain_name(F.col("name")).alias("name")).alias("node")
        ).where("state is not null and segment is not null and node.name != ''"),
        "holder-names",
    )
    links = near_names(holders.select("node.*").distinct())
    found = linked_groups(links)
    grouped = holders.join(found, "node", "left").select("customer_id", "name", "node", F.coalesce("group", "node").alias("group"))
    groups = grouped.groupBy("group").agg(
        F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"), (F.min("node") == F.max("node")).alias("same_name")
    ).where("group_size > 1")
    return grouped.join(groups, "group").select("customer_id", "name", "group_id", "group_size", "same_name")
