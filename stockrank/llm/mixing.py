"""Mixing sources to target weights by systematic sampling."""
from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrank.llm.storage import TEXT_OPTIONS, rank_within, spread, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Share the sum of all sizes among sources.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    order of code points, null last, weigh ``weights`` in turn. A target ends
    at ``most`` times its source's size; what it leaves is shared among the
    others by weight, until none is above. Adds ``target``.
    """
    order = stored(spread(sizes.withColumn("_none", F.col("source").isNull()), "_none", "source"), "sources")
    order = rank_within(order.withColumn("_all", F.lit(0)), "_rank", ["_all"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    order = stored(order.select("source", "source_size", weight.alias("weight")), "source-weights")
    limit, level, full = F.col("source_size") * float(most), 0.0, -1
    while True:
        above = limit < F.col("weight") * level
        now = order.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(above, 1)).alias("full"),
        ).first()
        if now.full == full or not now.open:
            break
        full, level = now.full, (now.total - now.held) / now.open
    return order.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def copies(offset: Column) -> Column:
    """How many whole numbers the document's part of its source's summed expectations crosses."""
    return F.floor((F.col("_rank") + 1) * F.col("_rate") + offset) - F.floor(F.col("_rank") * F.col("_rate") + offset)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, draws: int = 32, seed: int = 0) -> DataFrame:
    """How often each document enters a mix with the given source weights.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words; null counts as 0).
    Returns its columns, ``size`` without nulls, with ``source_size``,
    ``target`` and ``copies``. Input columns named like these are replaced.

    Every document of a source is expected ``target / source_size`` times. The
    expectations are summed over the source's documents from the shortest to
    the longest, starting at a random offset, and a document is taken once for
    each whole number its part of the sum crosses. With neighbours of like size
    the words taken stay within about one document of the target. That is much
    in a source of few documents, so each source gets the one of ``draws``
    offsets that brings it closest. Sources without words take nothing. Equal
    input gives an equal mix.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    placed = stored(spread(docs, "source", "size", "doc_id"), "mix-order", **TEXT_OPTIONS)
    sizes = stored(placed.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes, weights, most).withColumnRenamed("source", "_source").withColumn("_rate", rate), "source-targets")
    same = F.col("source").eqNullSafe(F.col("_source"))

    drawn = random.Random(seed)
    tried = [
        F.struct(F.abs(F.sum(copies(F.lit(o)) * F.col("size")) - F.first("target")).alias("off"), F.lit(o).alias("offset"))
        for o in (drawn.random() for _ in range(draws))
    ]
    ranked = rank_within(placed.select("source", "size", "_place"), "_rank", ["source"]).join(targets, same)
    offsets = ranked.groupBy(F.col("source").alias("_of")).agg(F.array_min(F.array(*tried))["offset"].alias("_offset"))
    targets = stored(targets.join(offsets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"), "source-offsets")
    mixed = rank_within(placed, "_rank", ["source"]).join(targets, same).withColumn("copies", copies(F.col("_offset")))
    return mixed.drop("_rank", "_rate", "_offset", "_source", "_place")


def word_count(text: str = "text"):
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mix itself: each document repeated as often as it is taken, with all columns of ``docs`` as they were."""
    packed = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("_document"))
    taken = mix(packed, weights, most).where("copies > 0")
    return taken.select("_document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_document.*")
