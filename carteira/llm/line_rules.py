"""Line-first cleaning of web text.

Each line is judged by itself: menus, boilerplate notices, lines full of symbols, shouted
lines and long lines without sentences are taken out. A document that loses
too large a share of its words that way, is too short, or mostly repeats itself is rejected.
Everything is computed within the row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.text import WORD_GAP, bind, where_once, words

SYMBOLS = r"[#*$%&|<>]"

# Notices that sites print on every page.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
    r"(?:uses?|accept) (?:all )?cookies|enable javascript|click here|subscribe to our|"
    r"sign up for our|licen[sc]ed under|released under the|lorem ipsum|skip to (?:main )?content)\b"
)
MENU_SEPARATOR = r"[|»•›]"
# Full stops of many scripts before a blank or the line's end, where a colon or semicolon will do
# too. Chinese and Japanese leave no blank; Thai and Lao end sentences with a blank alone.
SENTENCE_END = (
    r"""[.!?…।॥؟۔։።។။།]["'”’»)\]]*(?=\s|$)|[:;؛]["'”’»)\]]*\s*$|[。！？｡]|[\u0E00-\u0EFF](?=\s|$)"""
)


def line_fails(line: Column, long_chars: int = 200, sentence_words: int = 200) -> Column:
    """Whether a line is a menu (three separators or more), symbol noise (five or more, one in
    twenty characters), shouting (three runs of exclamation marks), made of notices (one in
    ``long_chars`` characters), or a line of over ``long_chars`` characters with no sentence end
    or less than one in ``sentence_words`` words.

    So a long paragraph may mention a notice, and may break off within a sentence. Every
    pattern is matched in time proportional to the line.
    """
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    return (
        (F.regexp_count(line, F.lit(MENU_SEPARATOR)) >= 3)
        | ((symbols >= 5) & (symbols * 20 > F.length(line)))
        | (F.regexp_count(line, F.lit("!{2,}")) >= 3)
        | (F.regexp_count(line, F.lit(BOILERPLATE)) * long_chars >= F.greatest(F.length(line), F.lit(1)))
        | (
            (F.length(line) > long_chars)
            & (F.regexp_count(line, F.lit(SENTENCE_END)) * sentence_words <= F.regexp_count(line, F.lit(WORD_GAP)))
        )
    )


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a run of three words that occurs twice or more in the list."""

    def covered(runs: Column) -> Column:
        repeats = F.filter(
            runs,
            lambda run, i: (run["h"] == F.get(runs, i + 1)["h"])
            | ((i > 0) & (run["h"] == F.get(runs, F.greatest(i - 1, F.lit(0)))["h"])),
        )
        starts = F.array_sort(F.transform(repeats, lambda run: run["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, at: F.struct(
                (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")
            ),
            lambda acc: acc["n"].cast("long"),
        )

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            bind(F.sort_array(numbered), covered)
        )

    runs = F.transform(
        F.slice(word_list, F.lit(1), F.greatest(F.size(word_list) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(word_list, i + 1), F.get(word_list, i + 2)),
    )
    return bind(runs, count)


def measure_text(
    documents: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeated_share: float = 0.5,
    max_lost_share: float = 0.4,
) -> DataFrame:
    """The documents with one added struct column ``quality``.

    ``quality`` holds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in three-word runs
    found twice or more), base_failed (under ``min_words`` words, or more than
    ``max_repeated_share`` of them repeated), lost_words (words in failing lines),
    clean_text (the text without its failing lines) and kept. A NULL or empty text has no
    words, so it fails. An input column called ``quality`` is replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def rate(found: Column) -> Column:
        n_words = F.size(found["words"]).cast("long")
        has_word = F.filter(found["lines"], lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
        lost = F.size(words(F.array_join(found["failed"], "\n"))).cast("long")
        repeated = repeated_words(found["words"])

        def verdict(m: Column) -> Column:
            failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > max_repeated_share * m["n_words"])
            return F.struct(
                *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                failed.alias("base_failed"),
                m["lost_words"].alias("lost_words"),
                m["clean_text"].alias("clean_text"),
                (~failed & (m["lost_words"] <= max_lost_share * m["n_words"])).alias("kept"),
            )

        return bind(
            F.struct(
                n_words.alias("n_words"),
                F.length(F.array_join(found["words"], "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                bind(has_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated.alias("n_repeat_words"),
                lost.alias("lost_words"),
                F.when(F.size(found["failed"]) == 0, F.col(text_col))
                .otherwise(F.array_join(F.filter(found["lines"], lambda x: ~line_fails(x)), "\n"))
                .alias("clean_text"),
            ),
            verdict,
        )

    lines = F.split(text, "\n", -1)
    found = F.struct(
        words(F.col(text_col)).alias("words"),
        lines.alias("lines"),
        F.filter(lines, lambda line: line_fails(line)).alias("failed"),
    )
    return documents.withColumn("quality", bind(found, rate))


def rule_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """One row per document with its measures and the verdict of :func:`measure_text`."""
    measured = measure_text(documents.select(id_col, text_col), text_col, **limits)
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept lost_words".split()
    return measured.select(id_col, *[F.col("quality")[n].alias(n) for n in names])


def clean_documents(documents: DataFrame, text_col: str = "text", length_col: str | None = "n_chars", **limits) -> DataFrame:
    """The documents that pass, without their failing lines, with the columns they came with.

    ``length_col``, where the input has it, is set to the length of the cleaned text.
    """
    source = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(text_col).alias("text"))
    kept = where_once(measure_text(source, "text", **limits), F.col("quality.kept"))
    clean = F.col("quality.clean_text")
    changed = {text_col: clean}
    if length_col in documents.columns:
        changed[length_col] = F.length(clean).cast(documents.schema[length_col].dataType)
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
