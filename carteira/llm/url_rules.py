"""Filtering URLs by many pattern rules.

Rules are indexed by their rarest literal token. A URL's tokens fetch the few rules that
could match it, and only those run their regular expressions. Rules come as a short list or,
for filter lists of any length, as a table that :func:`filter_rules` makes of their lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators.skew import salted_join
from carteira.session import materialize

TOKEN = r"[a-z0-9]+"
RULE_SCHEMA = "name string, verdict string, pattern string, tokens array<string>, rank int"
# Rules for places outrank the exceptions of filter lists, and those outrank all other rules.
PLACE_RANK, EXCEPTION_RANK = 2, 1


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against the host and path of a URL, written as ``host/path``.

    ``tokens`` are literal tokens every match contains whole. Of several rules that match,
    the one with the highest ``rank`` decides, then the longest ``name``, then the last by name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()
    rank: int = 0


def place_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths that start with ``path``."""
    whole = path if re.search(r"[^a-z0-9]$", path.lower()) else re.sub(r"[A-Za-z0-9]+$", "", path)
    tokens = re.findall(TOKEN, f"{host}{whole}".lower())
    rest = re.escape(path) or "(?:/|$)"
    return Rule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{rest}", tuple(tokens), rank=PLACE_RANK)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for a word of letters and digits that is part of a host's name, between dots or
    hyphens, or the whole name of a folder. Elsewhere in a path it may just be the page's topic."""
    word = word.lower()
    return Rule(f"*{word}*", verdict, rf"(?i)(?:^[^/]*(?<![a-z0-9]){word}(?![a-z0-9])|/{word}/)", (word,))


# Words in the names of sites and folders that carry advertising, gambling, adult pages,
# mail-order drugs and other spam.
UNWANTED_WORDS = (
    "ads", "adserver", "adult", "banner", "banners", "bet", "bets", "betting", "casino", "cialis", "doubleclick",
    "escorts", "jackpot", "payday", "pills", "poker", "popunder", "porn", "roulette", "spam", "viagra", "warez", "xxx",
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def filter_rules(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """The rules of filter lists, such as ``spark.read.text(path)`` reads them, one a line.

    ``||name`` fits a host and its subdomains, ``|`` stands for the start or the end of
    ``host/path``, ``*`` for any characters and ``^`` for a separator: the end, or a character
    other than letters, digits and ``_ - . %``. Anything else stands for itself, in either case,
    anywhere. A line that starts with ``@@`` allows what others block. Empty lines, remarks
    (``!``, ``#``, ``[``) and rules that depend on more than the URL (those with ``$`` or ``##``)
    are left out.
    """
    line = F.trim(F.regexp_replace(F.col(line_col), r"[\x09-\x0D]", " "))
    allows = F.col("name").startswith("@@")
    body = F.regexp_replace("name", r"^@@", "")
    start = F.regexp_extract(body, r"^\|{0,2}", 0)
    # Stars at either end say nothing more than that the rule isn't tied to that end.
    inner = F.regexp_replace(F.regexp_replace(body, r"^\|{0,2}", ""), r"\|$", "")
    literal = F.regexp_replace("inner", r"([^A-Za-z0-9*^\x{80}-\x{10FFFF}])", r"\\$1")
    separators = F.regexp_replace(literal, r"\^", r"(?:[^A-Za-z0-9_.%\\x{80}-\\x{10FFFF}-]|\$)")
    free_start, free_end = F.when(F.col("start") == "", "*").otherwise(""), F.when(F.col("ends"), "").otherwise("*")
    anchor = F.when(F.col("start") == "||", r"^(?:[^/]*\.)?").when(F.col("start") == "|", "^").otherwise("")
    return (
        lines.select(line.alias("name")).distinct()
        .where(~F.col("name").rlike(r"^[!#\[]|\$|##|^(?:@@)?[|*^]*$") & (F.col("name") != ""))
        .select("name", allows.alias("allows"), start.alias("start"), inner.alias("inner"), body.endswith("|").alias("ends"))
        .select(
            "name",
            F.when(F.col("allows"), "allow").otherwise("block").alias("verdict"),
            F.concat(F.lit("(?is)"), anchor, F.regexp_replace(separators, r"\*+", ".*"), F.when(F.col("ends"), r"\z").otherwise("")).alias("pattern"),
            # A token next to a star or a free end may be part of a longer one in the URL.
            F.regexp_extract_all(
                lower_ascii(F.concat(free_start, "inner", free_end)), F.lit(r"(?<![a-z0-9*])([a-z0-9]+)(?![a-z0-9*])")
            ).alias("tokens"),
            F.when(F.col("allows"), EXCEPTION_RANK).otherwise(0).alias("rank"),
        )
    )


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case;
    empty for a URL that is NULL or has no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return lower_ascii(host)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules], RULE_SCHEMA)


def judge_urls(
    pages: DataFrame, rules: list[Rule] | DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow",
    most_sent: int = 100_000,
) -> DataFrame:
    """One row per page: its id, host, path, the rule that decides, its verdict and its rank.

    Pages that no rule matches, a NULL URL among them, get ``default`` and a NULL rule.
    Each distinct host and path is judged once, however many pages share it. Up to
    ``most_sent`` rules are sent to every task. More are joined by token, with the URLs of
    frequent tokens spread over many tasks; the result is the same.
    """
    table = rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)
    places = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    tokens = F.array_distinct(F.regexp_extract_all(lower_ascii(F.concat("host", "path")), F.lit(f"({TOKEN})")))
    distinct = materialize(places.select("host", "path").distinct().withColumn("tokens", tokens), "urls")

    # A rule goes under the rarest of its tokens; one without tokens goes under "" and is tried on every URL.
    seen = distinct.select(F.explode("tokens").alias("token")).groupBy("token").count()
    rule = F.struct("name", "verdict", "pattern", "rank").alias("rule")
    index = materialize(
        table.select(rule, F.explode_outer("tokens").alias("token"))
        .join(seen, "token", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), F.coalesce("token", F.lit("")))).alias("rarest"))
        .select("rule.*", F.col("rarest.col2").alias("token")),
        "url-rules",
    )
    asked = distinct.select("host", "path", F.explode(F.concat("tokens", F.array(F.lit("")))).alias("token"))
    candidates = asked.join(F.broadcast(index), "token") if index.count() <= most_sent else salted_join(asked, index, "token")
    best = F.max(F.struct("rank", F.length("name").alias("length"), F.col("name").alias("rule"), "verdict"))
    judged = (
        candidates.where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict", "best.rank")
    )
    return places.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"), "rank"
    )


def judge_pages(pages: DataFrame, place_rules: list[Rule], filters: DataFrame | None = None, **options) -> DataFrame:
    """:func:`judge_urls` by place rules and, where none fits, by the unwanted words and the
    rules of ``filters`` (from :func:`filter_rules`); ``rule`` names place rules only, ``matched``
    whatever rule decided."""
    rules = rule_table(pages.sparkSession, [*place_rules, *map(word_rule, UNWANTED_WORDS)])
    judged = judge_urls(pages, rules if filters is None else rules.unionByName(filters), **options)
    placed = F.when(F.col("rank") == PLACE_RANK, F.col("rule"))
    return judged.withColumn("matched", F.col("rule")).withColumn("rule", placed).drop("rank")
