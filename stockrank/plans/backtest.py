"""How well each weighting strategy would have foreseen later demand."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.functions.columns import utc_day_start
from stockrank.operators.ranking import average_rank_percentile
from stockrank.plans.extract import current_demand, population_from
from stockrank.plans.scoring_jobs import all_weight_sets, compare_population
from stockrank.sources.sinks import cut_lineage
from stockrank.sources.tables import read_table

DEFAULT_CUTOFF = dt.date(2026, 12, 1)


def foresight(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per strategy, how its scores agree with what happened afterwards.

    ``scores`` has ``pn``, ``set_name``, ``priority_score`` and
    ``score_percentile``; ``outcomes`` has one row per ``pn`` with its
    ``outcome``. All scored parts count in ``parts``, only those with an outcome
    in the rest. ``rank_correlation`` is Spearman's coefficient, null where
    all scores or all outcomes are equal; ``leading`` parts are the tenth with
    the highest scores.
    """
    known = cut_lineage(scores.select("pn").distinct().join(outcomes, "pn"), "outcomes")
    ranked = average_rank_percentile(known, "outcome", "_outcome_rank", bounded=False)
    judged = cut_lineage(scores.join(ranked, "pn", "left"), "judged_scores")
    evaluated = average_rank_percentile(judged.where("outcome is not null"), "priority_score", "_score_rank", ["set_name"])
    varies = (F.min("priority_score") < F.max("priority_score")) & (F.min("outcome") < F.max("outcome"))
    leading = F.col("score_percentile") >= 90
    found = evaluated.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("evaluated_parts"),
        F.when(varies, F.round(F.corr("_score_rank", "_outcome_rank"), 4)).alias("rank_correlation"),
        F.avg("outcome").alias("mean_outcome"),
        F.count_if(leading).alias("leading_parts"),
        F.avg(F.when(leading, F.col("outcome"))).alias("leading_outcome"),
    )
    parts = judged.groupBy("set_name").agg(F.count(F.lit(1)).alias("parts"))
    return parts.join(found, "set_name", "left")


def strategy_backtest(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Score parts as known at ``cutoff`` under every weight set and compare with the demand recorded since.

    Only offers and demand that had arrived by then are scored. A part's
    outcome is the demand index of its newest demand row written afterwards.
    Every weight set gets a row, also when there was nothing to score.
    """
    start = F.lit(utc_day_start(cutoff, 0))
    demand = read_table(spark, data_dir, "part_demand")
    offers = read_table(spark, data_dir, "part_listings").where(F.col("ingested_at") < start)
    population = population_from(offers, demand.where(F.col("created_at") < start), cutoff)
    since = current_demand(demand.where(F.col("created_at") >= start))
    outcomes = since.select("pn", F.coalesce("demand_index", F.lit(0.0)).alias("outcome"))
    sets = all_weight_sets(spark, data_dir)
    found = foresight(compare_population(population, sets), outcomes)
    names = spark.createDataFrame([(name,) for name, _ in sets], "set_name string")
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("parts", "evaluated_parts", "leading_parts")}
    return names.join(found, "set_name", "left").select(*[counts.get(c, F.col(c)) for c in found.columns])
