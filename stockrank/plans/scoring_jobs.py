"""Scoring jobs over the scoring population.

All of them share ``score_population``: one pass derives the features, one
aggregate fits the quartiles, one the score range, and one counts scores
for the percentile. Strategy comparison scales once and scores every
weight set from the same scaled rows.
"""
from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockrank.config import (
    DEFAULT_INVERSE_FEATURES,
    DEFAULT_LOG_FEATURES,
    PRESET_WEIGHTS,
    ScoringConfig,
    configured_boosts,
)
from stockrank.operators.features import impute_inputs
from stockrank.operators.ranking import average_rank_percentile
from stockrank.operators.scaling import fit_robust_stats
from stockrank.operators.scoring import (
    add_base_and_boosted,
    base_score,
    collect_stats,
    written_once,
    boosted_score,
    engineer_features,
    normalized,
    prepare_features,
    score_population,
    score_range,
)
from stockrank.operators.groups import attach_group_stats
from stockrank.plans.extract import DEFAULT_AS_OF, incremental_batch_from, scoring_input
from stockrank.sources.sinks import cut_lineage
from stockrank.sources.tables import read_table

log = logging.getLogger(__name__)

SCORE_COLUMNS = [
    "pn", "pn_clean", "category", "inventory", "leadtime_weeks", "moq", "source_type", "demand_all_time",
    "demand_index", "log_inventory", "log_moq", "inv_leadtime_weeks", "inv_moq", "is_authorized",
    "has_datasheet", "in_stock", "immediate_availability", "availability_score", "demand_score",
    "base_score", "boosted_score", "priority_score", "score_percentile",
]

FEATURE_COLUMNS = [
    "pn", "inventory", "leadtime_weeks", "moq", "source_type", "demand_all_time", "demand_index",
    "log_inventory", "log_moq", "inv_leadtime_weeks", "inv_moq", "is_authorized", "has_datasheet",
    "in_stock", "immediate_availability", "availability_score", "demand_score",
]


INPUT_COLUMNS = ["pn", "inventory", "leadtime_weeks", "moq", "source_type", "datasheet", "demand_all_time", "demand_index"]


def scoring_columns(spark: SparkSession, data_dir: str, as_of, *more: str) -> DataFrame:
    """The scoring population with the columns that scores are made from, and ``more``."""
    return scoring_input(spark, data_dir, as_of).select(*INPUT_COLUMNS, *more)


def engineer_features_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scaled scoring features of every part of the population."""
    return engineer_features(scoring_columns(spark, data_dir, as_of)).select(*FEATURE_COLUMNS)


def _stats_frame(spark: SparkSession, data_dir: str, as_of, approx_accuracy: int | None) -> DataFrame:
    feats, cols = prepare_features(scoring_columns(spark, data_dir, as_of), ScoringConfig())
    return fit_robust_stats(feats, cols, approx_accuracy=approx_accuracy)


def robust_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact quartiles, scale and row count of every scaled feature."""
    return _stats_frame(spark, data_dir, as_of, None)


def approx_robust_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1 / accuracy of the rows) of every scaled feature."""
    return _stats_frame(spark, data_dir, as_of, accuracy)


def score_frame(df: DataFrame, config: ScoringConfig = ScoringConfig(), group_cols: Sequence[str] = ()) -> DataFrame:
    """Score any frame of parts; the library entry point for in-memory frames."""
    return score_population(df, config, group_cols)


def score_parts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Default scoring run over the population: 0-100 score and percentile per part."""
    return score_population(scoring_columns(spark, data_dir, as_of, "pn_clean", "category")).select(*SCORE_COLUMNS)


def parts_to_handle_first(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The ``k`` highest-priority parts of a default run, ties by pn."""
    scored = score_population(scoring_columns(spark, data_dir, as_of, "category"))
    return scored.orderBy(F.col("priority_score").desc(), F.col("pn").asc()).limit(k).select(
        "pn", "category", "inventory", "source_type", "priority_score", "score_percentile"
    )


def score_parts_raw_demand(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Default scoring with raw demand inputs left unscaled (boost tests raw demand > 100)."""
    scored = score_population(scoring_columns(spark, data_dir, as_of), ScoringConfig(keep_raw_demand=True))
    return scored.select(
        "pn", "demand_all_time", "demand_index", "base_score", "boosted_score", "priority_score", "score_percentile"
    )


def score_parts_unnormalized(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Priority score is the raw boosted score, ranked without rounding."""
    scored = score_population(scoring_columns(spark, data_dir, as_of), ScoringConfig(normalize=False))
    return scored.select("pn", "base_score", "boosted_score", "priority_score", "score_percentile")


def score_parts_approx(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """Default scoring with approximate quartiles for the scaling."""
    scored = score_population(scoring_columns(spark, data_dir, as_of), ScoringConfig(approx_accuracy=accuracy))
    return scored.select("pn", "base_score", "boosted_score", "priority_score", "score_percentile")


def _weight_rows(spark: SparkSession, data_dir: str):
    # Weight sets are short configuration lists; their stored row order is the
    # order in which the terms are added, kept stable by a positional id.
    return (
        read_table(spark, data_dir, "weight_sets")
        .withColumn("_pos", F.monotonically_increasing_id())
        .select("set_name", "feature", "weight", "_pos")
        .collect()
    )


def weight_set(spark: SparkSession, data_dir: str, set_name: str) -> list[tuple[str, float]]:
    """The (feature, weight) rows of one named set, in stored order."""
    rows = sorted((r for r in _weight_rows(spark, data_dir) if r["set_name"] == set_name), key=lambda r: r["_pos"])
    return [(r["feature"], float(r["weight"])) for r in rows]


def weight_set_names(spark: SparkSession, data_dir: str) -> list[str]:
    return sorted({r["set_name"] for r in _weight_rows(spark, data_dir)})


def all_weight_sets(spark: SparkSession, data_dir: str) -> list[tuple[str, list[tuple[str, float]]]]:
    """Every named weight set, read once; sets in name order, features in stored order."""
    sets: dict[str, list[tuple[int, str, float]]] = {}
    for r in _weight_rows(spark, data_dir):
        sets.setdefault(r["set_name"], []).append((r["_pos"], r["feature"], float(r["weight"])))
    return [(name, [(f, w) for _, f, w in sorted(ws)]) for name, ws in sorted(sets.items())]


def score_strategy(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, set_name: str = "balanced") -> DataFrame:
    """Score with one named weight set replacing the default weights."""
    cfg = ScoringConfig().with_weights(weight_set(spark, data_dir, set_name))
    scored = score_population(scoring_columns(spark, data_dir, as_of), cfg)
    return scored.select(
        "pn", F.lit(set_name).alias("set_name"), "base_score", "boosted_score", "priority_score", "score_percentile"
    )


def score_with_overrides(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, set_name: str = "datasheet_bonus"
) -> DataFrame:
    """Score with one weight set merged into the default weights."""
    cfg = ScoringConfig().merged_weights(weight_set(spark, data_dir, set_name))
    scored = score_population(scoring_columns(spark, data_dir, as_of), cfg)
    return scored.select("pn", "base_score", "boosted_score", "priority_score", "score_percentile")


def score_price_aware(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, set_name: str = "price_aware") -> DataFrame:
    """Price features switched on and weighted by the price-aware set."""
    cfg = ScoringConfig(
        log_features=(*DEFAULT_LOG_FEATURES, "first_price"),
        inverse_features=(*DEFAULT_INVERSE_FEATURES, "first_price"),
    ).with_weights(weight_set(spark, data_dir, set_name))
    scored = score_population(scoring_columns(spark, data_dir, as_of, "first_price"), cfg)
    return scored.select(
        "pn", "first_price", "log_first_price", "inv_first_price", "base_score", "priority_score", "score_percentile"
    )


def score_custom_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, weight: float = 0.10) -> DataFrame:
    """A user feature added after scaling: first price per unit of (scaled) demand."""
    ratio = F.try_divide(F.col("first_price"), F.col("demand_all_time") + F.lit(1.0))
    cfg = ScoringConfig(extra_features=(("price_demand_ratio", ratio),)).merged_weights(
        {"price_demand_ratio": weight}
    )
    scored = score_population(scoring_columns(spark, data_dir, as_of, "first_price"), cfg)
    return scored.select("pn", "first_price", "price_demand_ratio", "base_score", "priority_score", "score_percentile")


def configured_boost_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, rules=None) -> DataFrame:
    """Score with boosts given as (name, condition text, multiplier) rules."""
    cfg = ScoringConfig(boosts=configured_boosts(rules)) if rules else ScoringConfig()
    scored = score_population(scoring_columns(spark, data_dir, as_of), cfg)
    return scored.select("pn", "base_score", "boosted_score", "priority_score", "score_percentile")


def score_imputed_frame(df: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Offline scorer: impute stock, lead time, demand and MOQ, then score (always normalised)."""
    return score_population(impute_inputs(df), config)


def score_imputed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score after imputing missing stock, lead time, demand and MOQ."""
    scored = score_imputed_frame(scoring_columns(spark, data_dir, as_of))
    return scored.select(
        "pn", "inventory", "leadtime_weeks", "moq", "base_score", "boosted_score", "priority_score", "score_percentile"
    )


def score_by_category(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each category scored as its own population (NULL category is one group)."""
    scored = score_population(scoring_columns(spark, data_dir, as_of, "category"), ScoringConfig(), ["category"])
    return scored.select("pn", "category", "base_score", "boosted_score", "priority_score", "score_percentile")


def boost_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many parts of a default run each boost touched, plus zeroed unavailable parts."""
    scaled = engineer_features(scoring_columns(spark, data_dir, as_of))
    tests = {b.name: (F.expr(b.condition), b.multiplier) for b in ScoringConfig().boosts}
    tests["zeroed_unavailable"] = (F.expr("inventory = 0 and leadtime_weeks > 12"), None)
    counts = scaled.agg(*[F.count_if(c).alias(name) for name, (c, _) in tests.items()])
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("boost"),
                F.lit(m).cast("double").alias("multiplier"),
                F.col(name).cast("bigint").alias("parts"),
            )
            for name, (_, m) in tests.items()
        ]
    )
    return counts.select(F.inline(rows))


def score_sets(scaled: DataFrame, sets: Sequence[tuple[str, Sequence[tuple[str, float]]]]) -> DataFrame:
    """Long frame (pn, set_name, base, boosted, priority, percentile) for many weight sets.

    The scaled rows are shared: each set adds its columns, one aggregate finds
    all score ranges, then the rows are unpivoted and ranked within their set.
    """
    cfg = ScoringConfig()
    wide = scaled.withColumns({f"_base_{i}": base_score(scaled, weights) for i, (_, weights) in enumerate(sets)})
    wide = wide.withColumns(
        {f"_boost_{i}": boosted_score(cfg, F.col(f"_base_{i}")) for i in range(len(sets))}
    )
    limits = wide.agg(*[f(f"_boost_{i}").alias(f"{n}_{i}") for i in range(len(sets)) for n, f in (("_min", F.min), ("_max", F.max))])
    wide = attach_group_stats(wide, collect_stats(limits), [])
    long = wide.select(
        "pn",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("set_name"),
                        F.col(f"_base_{i}").alias("base_score"),
                        F.col(f"_boost_{i}").alias("boosted_score"),
                        normalized(F.col(f"_boost_{i}"), F.col(f"_min_{i}"), F.col(f"_max_{i}")).alias("priority_score"),
                    )
                    for i, (name, _) in enumerate(sets)
                ]
            )
        ),
    )
    return average_rank_percentile(long, "priority_score", "score_percentile", ["set_name"])


def compare_population(population: DataFrame, sets: Sequence[tuple[str, Sequence[tuple[str, float]]]]) -> DataFrame:
    """Every part of ``population`` under every weight set, from one shared scaling pass."""
    scaled = engineer_features(population.select(*INPUT_COLUMNS))
    return score_sets(scaled, sets).select("pn", "set_name", "priority_score", "score_percentile")


def compare_strategies(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every part of the scoring population under every weight set."""
    return compare_population(scoring_input(spark, data_dir, as_of), all_weight_sets(spark, data_dir))


def strategy_score_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each part's score under the three preset strategies and their mean, best mean first."""
    names = ("balanced", "demand_focused", "availability_focused")
    scores = compare_strategies(spark, data_dir, as_of).where(F.col("set_name").isin(*names))
    rounded = F.rint(F.col("priority_score") * 10) / 10
    wide = scores.groupBy("pn").agg(*[F.max(F.when(F.col("set_name") == n, rounded)).alias(n) for n in names])
    mean = (F.col(names[0]) + F.col(names[1]) + F.col(names[2])) / 3
    return wide.withColumn("avg_score", mean).orderBy(F.col("avg_score").desc())


def summarize_strategies(scores: DataFrame, score_col: str = "priority_score", set_col: str = "set_name") -> DataFrame:
    """Parts, mean, min, max and count above 80 per strategy."""
    return scores.groupBy(set_col).agg(
        F.count(F.lit(1)).alias("parts"),
        F.avg(score_col).alias("mean_score"),
        F.min(score_col).alias("min_score"),
        F.max(score_col).alias("max_score"),
        F.count_if(F.col(score_col) > 80).cast("bigint").alias("above_80"),
    )


def strategy_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean, minimum, maximum and count above 80 of each weight set's scores."""
    return summarize_strategies(compare_strategies(spark, data_dir, as_of))


def chunk_numbers(df: DataFrame, order_col: str, chunk_size: int, partitions: int | None = None) -> DataFrame:
    """Add ``chunk`` = floor(position in ``order_col`` order / chunk_size).

    The position is computed without a global window: rows are range
    partitioned on the key, each range is numbered by its own task, and the
    sizes of the ranges before it (one row per range) give its offset. The
    range-partitioned rows are checkpointed, so the sizes and the numbering
    read one and the same partitioning even when tasks are recomputed.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(n, F.col(order_col).asc()).withColumn("_range", F.spark_partition_id()), "chunk_ranges"
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(F.col(order_col).asc())
    # One offset row per range partition: bounded, so broadcast.
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        "_position", F.col("_offset") + F.row_number().over(within) - 1
    )
    return numbered.withColumn("chunk", F.floor(F.col("_position") / F.lit(chunk_size)).cast("bigint")).drop(
        "_range", "_offset", "_position"
    )


def score_in_chunks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, chunk_size: int = 50000) -> DataFrame:
    """Score consecutive pn-ordered chunks, each as its own population."""
    pop = chunk_numbers(scoring_input(spark, data_dir, as_of), "pn", chunk_size)
    scored = score_population(pop, ScoringConfig(), ["chunk"])
    return scored.select("pn", "chunk", "priority_score", "score_percentile")


def fit_scoring_state(population: DataFrame, config: ScoringConfig = ScoringConfig()) -> tuple[DataFrame, DataFrame]:
    """Statistics of a full run: (robust stats per feature, boosted score range)."""
    population = written_once(population)
    feats, cols = prepare_features(population, config)
    stats = collect_stats(fit_robust_stats(feats, cols, approx_accuracy=config.approx_accuracy))
    scored = add_base_and_boosted(engineer_features(population, config, stats=stats), config)
    return stats, collect_stats(score_range(scored))


def apply_scoring_state(
    rows: DataFrame, stats: DataFrame, ranges: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Score rows on a saved scale: fitted quartiles and fitted score range.

    The score is floored at 0 but not capped above 100, since a new part can
    beat the best part of the fitted run.
    """
    scored = add_base_and_boosted(engineer_features(rows, config, stats=stats), config)
    with_range = attach_group_stats(scored, ranges, [])
    return with_range.withColumn(
        "priority_score",
        normalized(F.col("boosted_score"), F.col("_score_min"), F.col("_score_max"), cap_equal=False),
    ).drop("_score_min", "_score_max")


def apply_saved_scaling(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score only changed parts with statistics fitted on the full population."""
    listings = read_table(spark, data_dir, "part_listings")
    demand = read_table(spark, data_dir, "part_demand")
    stats, ranges = fit_scoring_state(scoring_input(spark, data_dir, as_of))
    changed = incremental_batch_from(listings, demand, as_of, limit=None)
    return apply_scoring_state(changed, stats, ranges).select("pn", "base_score", "boosted_score", "priority_score")


def imputed_strategy_scores(df: DataFrame, strategies: Sequence[str] = ("balanced", "demand_focused", "availability_focused")) -> DataFrame:
    """One ``<strategy>_score`` column per preset, imputed scoring, from one scaling pass."""
    scaled = engineer_features(impute_inputs(df))
    sets = [(s, PRESET_WEIGHTS[s]) for s in strategies]
    long = score_sets(scaled.select("pn", *[c for c in scaled.columns if c != "pn"]), sets)
    wide = long.groupBy("pn").pivot("set_name", list(strategies)).agg(F.first("priority_score"))
    return wide.select("pn", *[F.col(s).alias(f"{s}_score") for s in strategies])
