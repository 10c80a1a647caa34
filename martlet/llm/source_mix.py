"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target, a number of words in proportion to its weight, but
never more than a few times what it has. A source that must give more than it
has gives every document whole copies first. The rest of its target is a
sample without repeats: a document's random odds are divided by the odds of
its inclusion, documents are ranked by that value, and the first ones whose
words fill the target are taken. A document that would overfill it is passed
over, and those behind it fill what is left.

Documents differ in their chance: longer ones are somewhat likelier, so that
the sample isn't made of fragments. The ranking is never sorted as a whole.
Words are summed by ranges of rank, and only the range in which a target is
reached is looked at by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.draws import uniform
from martlet.llm.batches import stored, table
from martlet.operators.ranking import global_row_index

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
RANGES = 1 << 16
NEAR_ENOUGH = 0.001
SURE = 1 - 1e-12


def word_count(text: str = "text") -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight``: in the order of their code points, null last, they take turns."""
    numbered = global_row_index(sources, [F.col("source").asc_nulls_last()], "_turn")
    chosen = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_turn") % len(weights) + 1).cast("int"))
    return numbered.withColumn("weight", chosen).drop("_turn", "_total")


def with_targets(sources: DataFrame, share: float = 1.0, most: int = MOST_COPIES) -> DataFrame:
    """``sources``, of ``source_size`` and ``weight``, with their ``target``.

    Together the targets are ``share`` of all sizes. None is above ``most``
    times its source's size; what a source can't give is shared by the others
    in proportion to their weights.
    """
    if not 0 <= share <= most:
        raise ValueError(f"a mix of {share} times the words can't be made from {most} copies of each")
    level = 0.0
    while True:
        # Words per unit of weight; sources that can't give as much are full.
        full = F.col("weight") * level > F.col("source_size") * most
        words, held, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size") * most)),
            F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, ((words or 0) * share - (held or 0)) / weight if weight else level
        if level <= before:
            return sources.withColumn("target", F.least(F.col("weight") * before, F.col("source_size") * float(most)))


def _filled(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with the ``spans`` of rank from which documents up to a ``limit`` of size are taken."""
    state = sources.select("source", "target", F.col("rest").alias("gap"), F.lit(-1.0).alias("after"),
                           F.expr("cast(array() as array<struct<after: double, before: double, limit: double>>)")
                           .alias("spans"))
    by_source = Window.partitionBy("source")
    while True:
        state = stored(state, "mix-spans")
        is_open = (F.col("gap") >= 1) & (F.col("gap") > F.col("target") * NEAR_ENOUGH) & (F.col("after") < 2)
        still = state.where(is_open)
        if still.isEmpty():
            return state.select(F.col("source").alias("_source"), "spans")
        named = still.select(F.col("source").alias("_source"), "gap", "after")
        fitting = (rows.join(named, F.col("source").eqNullSafe(F.col("_source")))
                   .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("place") > F.col("after")))
                   .withColumn("range", F.floor(F.col("place") * RANGES)))
        ranges = fitting.groupBy("source", "gap", "range").agg(F.sum("size").alias("words")).withColumn(
            "sum", F.sum("words").over(by_source.orderBy("range")))
        ranges = stored(ranges.groupBy("source").agg(
            F.min(F.when(F.col("sum") > F.col("gap"), F.struct("range", (F.col("sum") - F.col("words")).alias("sum"))))
            .alias("last"), F.sum("words").alias("words")), "mix-ranges")
        last = ranges.where("last is not null").select(
            F.col("source").alias("_last"), F.col("last.range").alias("_range"), F.col("last.sum").alias("_sum"))
        places = (fitting.join(last, F.col("source").eqNullSafe(F.col("_last")) & (F.col("range") == F.col("_range")))
                  .groupBy("source", "gap", "_sum", "place").agg(F.sum("size").alias("words"))
                  .withColumn("sum", F.col("_sum") + F.sum("words").over(by_source.orderBy("place"))))
        ends = places.groupBy("source").agg(F.min(F.when(
            F.col("sum") > F.col("gap"), F.struct("place", (F.col("sum") - F.col("words")).alias("sum")))).alias("end"))
        # Without an end, all that fits is taken and nothing is left to look at.
        found = ranges.select(F.col("source").alias("_found"), "words").join(
            ends.select(F.col("source").alias("_end"), "end"), F.col("_found").eqNullSafe(F.col("_end")), "left")
        before = F.when(is_open, F.coalesce("end.place", F.lit(2.0))).otherwise(F.col("after"))
        taken = F.when(is_open, F.coalesce("end.sum", "words", F.lit(0))).otherwise(0)
        span = F.struct("after", before.alias("before"), F.col("gap").alias("limit"))
        state = state.join(found, F.col("source").eqNullSafe(F.col("_found")), "left").select(
            "source", "target", (F.col("gap") - taken).alias("gap"), before.alias("after"),
            F.when(is_open, F.concat("spans", F.array(span))).otherwise(F.col("spans")).alias("spans"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most: int = MOST_COPIES,
                seed: int = 11) -> DataFrame:
    """How many ``copies`` of each document a mix takes.

    Returns one row per document: ``key``, ``source``, its ``size`` in words,
    ``source_size`` and ``target`` of its source, and ``copies``. A source's
    taken words differ from its target by a thousandth, unless no document is
    small enough to fill the gap. Documents without words are in whole copies
    only. Null is a source of its own. The same documents give the same mix.
    Repeated rows are taken or left together, as are rows whose key and text
    are equal; an empty table gives no rows. Columns with other names play no
    part.
    """
    own = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                      word_count(text).alias("size"),
                      F.greatest(uniform(seed, "mix", F.col(f"`{key}`"), F.col(f"`{text}`")), F.lit(2.0 ** -53))
                      .alias("draw"))
    own = stored(own.withColumn("preference", F.log2(F.col("size") + 1)), "mix-sizes")
    sources = own.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    sources = with_targets(stored(cycled_weights(sources, weights), "mix-sources"), share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(sources.withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    of_source = sources.withColumnRenamed("source", "_source")
    chance = F.coalesce(F.try_divide(F.col("rest") * F.col("preference"), F.col("preferred")), F.lit(0.0))
    chance = F.least(chance, F.lit(SURE))
    # The ratio q of both odds, as q / (1 + q) to lie between 0 and 1.
    against = F.col("draw") * (1 - chance)
    place = against / (against + chance * (1 - F.col("draw")))
    rows = own.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        "key", "source", "size", "source_size", "target", "whole", place.alias("place"))
    spans = _filled(rows.select("source", "size", "place"), sources)
    chosen = (F.col("size") > 0) & F.exists("spans", lambda s: (
        (F.col("place") > s.after) & (F.col("place") < s.before) & (F.col("size") <= s.limit)))
    return rows.join(spans, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("key").alias(key), F.col("source"), "size", "source_size", "target",
        (F.col("whole") + chosen.cast("int")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
