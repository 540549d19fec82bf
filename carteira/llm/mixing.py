"""Mixing sources to target weights by weighted fair queueing.

Documents of every source stand in a shuffled queue. A document's virtual finish time is the
number of words its source has delivered with it, divided by the source's target; taking the
documents of all queues in the order of that time keeps the sources in proportion at every
point, and the mix ends where the budget is spent. Sources may be passed more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.text import words
from carteira.llm.totals import hash_slices, totals_before
from carteira.session import materialize


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """The words to take from each source, from a table (source, source_size) without repeats.

    Sources by name, NULL last, have the given weights in turn and share ``share`` times all
    words. None gets more than ``passes`` times its own words; what it can't fill goes to the
    others by weight. The table has a row for each source, so one task can hold it.
    """
    in_turn = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    # The sources that fill up first are those with the least room per weight.
    fuller = Window.partitionBy(F.lit(0)).orderBy("room", "turn").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    queued = (
        sizes.withColumn("turn", F.row_number().over(in_turn))
        .withColumn("weight", weight)
        .withColumn("most", F.lit(float(passes)) * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight"))
    )
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    claims = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levelled = queued.withColumn("level", left / claims).withColumn("full", F.col("room") <= F.col("level"))
    # All sources that don't fill up share what the others leave at one level: the first one's.
    level = F.min(F.when(~F.col("full"), F.struct("room", "turn", "level"))).over(everything)["level"]
    return levelled.select(
        "source", "source_size", F.col("turn").alias("queue"),
        F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level).alias("target"),
    )


def time_range(finish: Column, ranges: int) -> Column:
    """Which range a finish time falls in, in ascending order.

    Times up to 2 are cut into ``ranges`` equal parts, and so is every doubling after that. A
    source's times are spread evenly up to its last, so wherever that is, no part holds many.
    """
    doublings = F.greatest(F.floor(F.log2(F.greatest(finish, F.lit(1.0)))), F.lit(1))
    late = doublings + finish / F.pow(F.lit(2.0), doublings) - 1
    return F.floor(F.when(finish < 2, finish / 2).otherwise(late) * ranges).cast("long")


def plan_mix(
    documents: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    passes: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    rows_per_range: int = 20_000,
) -> tuple[DataFrame, DataFrame]:
    """The sized documents (id, source, size, place) and the cut of each source.

    ``place`` is a document's place in its shuffled queue, a hash of its id, so a rerun gives
    the same mix. The cuts table has source, source_size, target and ``cuts``: per pass, the
    last place taken, or NULL when the pass takes nothing. Copies of one id share a place and
    are taken together. A NULL or empty text has size 0 and costs nothing.
    """
    sized = materialize(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.size(words(F.col(text_col))).cast("long").alias("size"),
            F.xxhash64(F.col(id_col), F.lit(seed)).alias("place"),
        ),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, passes), "mix-targets")
    slices = max(1, sized.count() // rows_per_range)
    queued = materialize(
        sized.where("size > 0")
        .join(targets, sized["source"].eqNullSafe(targets["source"]))
        .select("queue", "size", "place", "source_size", "target", hash_slices(F.col("place"), slices).alias("range")),
        "mix-queues",
    )
    delivered = totals_before(queued, ["queue"], "range", ["place", "size"], "size")
    timed = delivered.select(
        "queue", "place", "size",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(passes - 1)),
                lambda lap: (F.col("before") + F.col("size") + lap * F.col("source_size")) / F.col("target"),
            )
        ).alias("lap", "finish"),
    )
    # The budget is spent close to time 1; a source finishes its last lap at passes * size / target.
    timed = materialize(
        timed.withColumn("span", time_range(F.col("finish"), passes * slices)).withColumn("all", F.lit(0)),
        "mix-times",
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    spent = totals_before(timed, ["all"], "span", ["finish", "queue", "place", "lap"], "size")
    taken = spent.where(F.col("before") + F.col("size") <= F.lit(budget + 0.5))
    last = taken.groupBy("queue", "lap").agg(F.max("place").alias("place"))
    per_lap = last.groupBy("queue").agg(F.map_from_entries(F.collect_list(F.struct("lap", "place"))).alias("by_lap"))
    cuts = targets.join(per_lap, "queue", "left").select(
        "source", "source_size", "target",
        F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda lap: F.col("by_lap")[lap]).alias("cuts"),
    )
    return sized, materialize(cuts, "mix-cuts")


def copies_taken(place, cuts):
    """How many passes take the document at ``place``."""
    return F.size(F.filter(cuts, lambda cut: place <= cut))


def mix_report(documents: DataFrame, **options) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken of it
    (a document that two passes take counts twice)."""
    sized, cuts = plan_mix(documents, **options)
    return sized.join(cuts, sized["source"].eqNullSafe(cuts["source"])).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies_taken(F.col("place"), F.col("cuts"))).cast("long").alias("taken"),
    )


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 7, **options) -> DataFrame:
    """The documents of the mix, with the columns they came with; one taken twice is there twice.

    Documents without words are left out: they add nothing to a mix.
    """
    sized, cuts = plan_mix(documents, id_col=id_col, source_col=source_col, seed=seed, **options)
    text = F.col(f"row.`{options.get('text_col', 'text')}`")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    cut = cuts.select(F.col("source").alias("_source"), F.col("cuts").alias("_cuts"))
    place = F.xxhash64(F.col(f"row.`{id_col}`"), F.lit(seed))
    return (
        rows.join(cut, F.col(f"row.`{source_col}`").eqNullSafe(F.col("_source")))
        .where(text.rlike(r"[^\x20\x09-\x0D]"))
        .select("row", F.explode(F.array_repeat(F.lit(0), copies_taken(place, F.col("_cuts")))))
        .select("row.*")
    )
