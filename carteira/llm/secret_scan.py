"""Finding credentials in text, with the help of how widely each value is shared.

Three kinds of span are always reported: values assigned to names such as ``password`` or
``api_key``, access key ids, and long hexadecimal runs. Other strings that merely look like
keys are candidates. How many owners a candidate occurs with, over the whole corpus, tells
copied examples from live credentials: an example is repeated by many owners, each in a text
of their own, a real key stays with one or two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.text import bind, text_key
from carteira.session import materialize

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
# Private keys, names with passwords in addresses, strings that services issue with a fixed start, and
# long mixed strings with digits and letters of both cases. The last two may follow "=", as in
# NAME=value; a fixed start is told also after "/" or "-".
KEY_LIKE = (
    r"(?:-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[^-]*+(?:-[^-]++){0,12}+-----END (?:[A-Z]+ )?PRIVATE KEY-----|"
    r"(?<=://)[^\s/:@]{1,64}+:[^\s/@]{4,}+(?=@)|"
    r"(?<![A-Za-z0-9+_])(?:gh[pousr]_[A-Za-z0-9]{20,}|sk[-_][A-Za-z0-9_-]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}|"
    r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*)|"
    r"(?<![A-Za-z0-9+/_-])"
    r"(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])[A-Za-z0-9+/_-]{24,}={0,2})"
)
KINDS = ("assign", "access", "hex", "key")
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def in_blocks(items: Column, size: int = 256) -> Column:
    """An array cut into arrays of ``size`` items, so that lists built up item by item stay short."""
    last = F.greatest(F.floor((F.size(items) - 1) / size).cast("int"), F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * size + 1, F.lit(size)))


def spans_of(text: Column, pattern: str, rank: int, value_group: int = 0, min_value: int = 0) -> Column:
    """The matches of ``pattern`` in order, as structs (start, rank, end, value).

    Positions count characters; ``end`` is exclusive. A match's place follows from the
    lengths of the pieces between the matches and of the matches before it. Matches whose
    value is shorter than ``min_value`` are dropped after matching.
    """

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        values = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
        steps = F.zip_with(
            F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("all")),
            values,
            lambda piece, value: F.struct(F.length(piece["gap"]).alias("gap"), F.length(piece["all"]).alias("n"), value.alias("value")),
        )

        def place_block(before: Column, block: Column) -> Column:
            return F.aggregate(
                block,
                F.struct(before["at"].alias("at"), F.array().cast(SPAN).alias("spans")),
                lambda acc, s: F.struct(
                    (acc["at"] + s["gap"] + s["n"]).alias("at"),
                    F.concat(
                        acc["spans"],
                        F.array(F.struct((acc["at"] + s["gap"]).alias("start"), F.lit(rank).alias("rank"), (acc["at"] + s["gap"] + s["n"]).alias("end"), s["value"].alias("value"))).cast(SPAN),
                    ).alias("spans"),
                ),
                lambda acc: F.struct(acc["at"].alias("at"), F.concat(before["blocks"], F.array(acc["spans"])).alias("blocks")),
            )

        placed = F.aggregate(
            bind(steps, lambda found_steps: in_blocks(found_steps)),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks")),
            place_block,
            lambda acc: F.flatten(acc["blocks"]),
        )
        return F.filter(placed, lambda s: F.length(s["value"]) >= min_value)

    none = F.array().cast(SPAN)
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(place(found)))


def joined(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` with commas between."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def find_spans(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with the columns ``_base`` (spans that are always reported) and
    ``_candidates`` (key-like strings outside those spans)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(spans_of(text, ASSIGNED, 0, 1, 12), spans_of(text, ACCESS_KEY, 1), spans_of(text, HEX_RUN, 2))
    outside = F.filter(
        spans_of(text, KEY_LIKE, 3),
        lambda c: ~F.exists(F.col("_base"), lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])),
    )
    return documents.withColumn("_base", F.array_sort(base)).withColumn("_candidates", outside)


def live_candidates(found: DataFrame, max_owners: int = 2) -> DataFrame:
    """Per text with candidates, those that stay with few owners: (key, live).

    ``found`` is a written table (key, owner, _candidates). However often a text is copied, it
    counts once for each value in it, for the owner who has most texts with that value. So an
    owner's key stays one owner's when others copy the texts.
    """
    each = found.where(F.size("_candidates") > 0).select("key", "owner", F.explode("_candidates").alias("span"))
    held = each.select(F.xxhash64("span.value").alias("value"), "key", F.struct("owner").alias("holder")).distinct()
    texts = held.groupBy("value", "holder").agg(F.count("*").alias("texts"))
    # Only values with many owners need to know whose each text is.
    many = texts.groupBy("value").agg(F.count("*").alias("owners")).where(F.col("owners") > max_owners).select("value")
    shared = (
        held.join(texts.join(many, "value", "left_semi"), ["value", "holder"])
        .groupBy("value", "key").agg(F.max(F.struct("texts", "holder"))["holder"].alias("holder"))
        .groupBy("value", "holder").agg(F.lit(1).alias("one"))
        .groupBy("value").agg(F.count("*").alias("owners"))
        .where(F.col("owners") > max_owners).select("value")
    )
    places = each.select("key", "span", F.xxhash64("span.value").alias("value")).distinct()
    return places.join(shared, "value", "left_anti").groupBy("key").agg(F.collect_list("span").alias("live"))


def with_spans(documents: DataFrame, id_col: str, text_col: str, owner_col: str, limits: dict, *kept: Column) -> DataFrame:
    """One row (doc_id, _base, spans and the columns ``kept``) per document.

    Each text is scanned once; the spans are written before the owners are counted. Only
    documents that hold key-like strings are joined with the corpus-wide counts.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"), F.col(text_col).alias("text"), *kept)
    found = materialize(find_spans(rows).withColumn("key", text_key(F.col("text"))).drop("text"), "secret-spans")
    few = found.where(F.size("_candidates") > 0).join(live_candidates(found, **limits), "key", "left")
    none = found.where(F.size("_candidates") == 0).withColumn("live", F.lit(None).cast(SPAN))
    spans = F.array_sort(F.concat("_base", F.coalesce("live", F.array().cast(SPAN))))
    return none.unionByName(few).withColumn("spans", spans).drop("owner", "key", "_candidates", "live")


def secret_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", **limits) -> DataFrame:
    """One row per document with the spans found in it.

    n_assign, n_access, n_hex count the spans that are always reported and base_sha256 is a
    digest of them; ``spans`` adds the key-like strings that few owners have. A NULL or empty
    text has none. A document's source counts as its owner.
    """

    def count(rank: int) -> Column:
        return F.size(F.filter("_base", lambda s: s["rank"] == rank)).cast("long")

    return with_spans(documents, id_col, text_col, owner_col, limits).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.col("_base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def mask(text: Column, spans: Column, replacement: str) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced. ``spans`` is sorted."""

    def cut_block(before: Column, block: Column) -> Column:
        # The text up to the block's last span is taken out once; its pieces are cut from that.
        upto = F.get(block, F.size(block) - 1)["start"]
        return bind(
            F.substring(text, before["at"] + 1, upto - before["at"]),
            lambda part: F.aggregate(
                block,
                F.struct(before["at"].alias("at"), F.array().cast("array<string>").alias("out")),
                lambda acc, s: F.struct(
                    F.greatest(acc["at"], s["end"]).alias("at"),
                    F.when(s["start"] < acc["at"], acc["out"]).otherwise(
                        F.concat(acc["out"], F.array(F.substring(part, acc["at"] - before["at"] + 1, s["start"] - acc["at"])))
                    ).alias("out"),
                ),
                lambda acc: F.struct(acc["at"].alias("at"), F.concat(before["blocks"], F.array(acc["out"])).alias("blocks")),
            ),
        )

    pieces = F.aggregate(
        in_blocks(spans),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<array<string>>").alias("blocks")),
        cut_block,
        lambda acc: F.concat(F.flatten(acc["blocks"]), F.array(F.substring(text, acc["at"] + 1, F.length(text)))),
    )
    return F.array_join(pieces, replacement)


def mask_secrets(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
    length_col: str | None = "n_chars", replacement: str = "[secret]", **limits,
) -> DataFrame:
    """All documents, with every reported span replaced in the text; columns as they came.

    ``length_col``, where the input has it, is set to the new length.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    text = F.col("row")[text_col]
    masked = with_spans(documents, id_col, text_col, owner_col, limits, row).select(
        "row", F.when(F.size("spans") == 0, text).otherwise(mask(text, F.col("spans"), replacement)).alias("text")
    )
    changed = {text_col: F.col("text")}
    if length_col in documents.columns:
        changed[length_col] = F.length("text").cast(documents.schema[length_col].dataType)
    return masked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
