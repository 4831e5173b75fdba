"""Weighted base score, business boosts, normalisation and percentile.

``score_population`` is the whole scoring run: derive features, scale them
over the population (or over each group), weight, zero unavailable parts,
boost, rescale to 0..100 and rank. Global statistics (one row per feature,
and the score range) are fitted as small aggregates and applied as
literals; per-group statistics are joined on the group keys.
"""
from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrank.config import ABSENT_INPUTS, ScoringConfig
from stockrank.operators.features import derive_features, nan_to_null
from stockrank.operators.groups import attach_group_stats
from stockrank.operators.ranking import average_rank_percentile
from stockrank.operators.scaling import (
    apply_robust_scaling,
    fit_robust_stats,
    scaled_columns,
    wide_scaling_stats,
)
from stockrank.sources.sinks import cut_lineage

RAW_DEMAND_COLUMNS = ("demand_all_time", "demand_index")


def base_score(df: DataFrame, weights: Sequence[tuple[str, float]]) -> Column:
    """Sum of weight x column in weight order, NULL as 0; absent columns add nothing."""
    total: Column = F.lit(0.0)
    present = set(df.columns)
    for feature, weight in weights:
        if feature not in present:
            warnings.warn(f"feature {feature!r} not found; its weight adds nothing", stacklevel=2)
            continue
        total = total + F.coalesce(F.col(feature).cast("double"), F.lit(0.0)) * F.lit(float(weight))
    if "inventory" in present and "leadtime_weeks" in present:
        unavailable = (F.col("inventory") == 0) & (F.col("leadtime_weeks") > 12)
        total = F.when(unavailable, F.lit(0.0)).otherwise(total)
    return total


def boosted_score(config: ScoringConfig, score: Column) -> Column:
    """Compound the boosts in order; a NULL condition gives no boost."""
    for boost in config.boosts:
        score = F.when(F.expr(boost.condition), score * F.lit(boost.multiplier)).otherwise(score)
    return score


def prepare_features(df: DataFrame, config: ScoringConfig) -> tuple[DataFrame, list[str]]:
    """Unscaled features plus the list of columns that scaling will replace."""
    df = nan_to_null(df, ["moq", "first_price", "demand_index"])
    feats = derive_features(df, config.log_features, config.inverse_features)
    exclude = RAW_DEMAND_COLUMNS if config.keep_raw_demand else ()
    return feats, scaled_columns(feats, exclude=exclude)


def written_once(df: DataFrame) -> DataFrame:
    """``df`` as a stored table, for the several passes of a scoring run."""
    return cut_lineage(df, "population")


def collect_stats(stats: DataFrame) -> DataFrame:
    """Fitted global statistics as a small literal frame (one row per feature).

    Fitting is an action, as for any estimator; the applied scaling then
    carries the values as literals and the scoring plan needs no join.
    """
    rows = stats.collect()
    spark = stats.sparkSession
    return spark.createDataFrame(rows, stats.schema) if rows else stats


def _scale_with_literals(feats: DataFrame, stats_rows, to_scale: Sequence[str]) -> DataFrame:
    by_feature = {r["feature"]: r for r in stats_rows}
    cols = {}
    for f in to_scale:
        r = by_feature.get(f)
        med = float(r["median"]) if r is not None else 0.0
        scale = float(r["scale"]) if r is not None else 1.0
        # Written as SQL text with exact double literals (repr round-trips).
        cols[f] = F.expr(f"(coalesce(CAST(`{f}` AS DOUBLE), 0.0D) - CAST('{med!r}' AS DOUBLE)) / CAST('{scale!r}' AS DOUBLE)")
    return feats.withColumns(cols)


def engineer_features(
    df: DataFrame, config: ScoringConfig = ScoringConfig(), group_cols: Sequence[str] = (), stats: DataFrame | None = None
) -> DataFrame:
    """Features scaled over the population (or each group).

    ``stats`` is a fitted statistics frame (as from ``fit_robust_stats``) to
    reuse instead of fitting on ``df``, so that a part scored later lands on
    the same scale as the run the statistics came from. Without it ``df`` is
    written once, since fitting reads it several times.
    """
    return _engineer(df if stats is not None else written_once(df), config, list(group_cols), stats)


def _engineer(df: DataFrame, config: ScoringConfig, group_cols: list[str], stats: DataFrame | None = None) -> DataFrame:
    feats, to_scale = prepare_features(df, config)
    if not group_cols:
        if stats is None:
            stats = fit_robust_stats(feats, to_scale, (), config.approx_accuracy)
        scaled = _scale_with_literals(feats, stats.collect(), to_scale)
    else:
        if stats is None:
            stats = fit_robust_stats(feats, to_scale, group_cols, config.approx_accuracy)
        scaled = apply_robust_scaling(feats, wide_scaling_stats(stats, to_scale, group_cols), to_scale, group_cols)
    if config.extra_features:
        scaled = scaled.withColumns(dict(config.extra_features))
    return scaled


def add_base_and_boosted(df: DataFrame, config: ScoringConfig) -> DataFrame:
    absent = {name: F.lit(value) for name, value in ABSENT_INPUTS.items() if name not in df.columns}
    out = df.withColumn("base_score", base_score(df, config.weights)).withColumns(absent)
    return out.withColumn("boosted_score", boosted_score(config, F.col("base_score"))).drop(*absent)


def score_range(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum boosted score per group (or overall)."""
    return df.groupBy(*group_cols).agg(
        F.min("boosted_score").alias("_score_min"), F.max("boosted_score").alias("_score_max")
    )


def normalized(score: Column, lo: Column, hi: Column, cap_equal: bool = True) -> Column:
    """max(0, (x - lo) / (hi - lo) x 100) rounded half to even at 2 decimals; 50 when hi = lo."""
    scaled = F.greatest(F.try_divide(score - lo, hi - lo) * 100.0, F.lit(0.0))
    rounded = F.rint(scaled * 100.0) / 100.0
    if cap_equal:
        return F.when(hi == lo, F.lit(50.0)).otherwise(rounded)
    return rounded


def _range_literals(ranges: DataFrame) -> tuple[Column, Column]:
    row = ranges.first()
    lo = row["_score_min"] if row is not None else None
    hi = row["_score_max"] if row is not None else None
    return F.lit(lo).cast("double"), F.lit(hi).cast("double")


def normalize_scores(df: DataFrame, group_cols: Sequence[str] = (), ranges: DataFrame | None = None) -> DataFrame:
    """Add priority_score from boosted_score and the per-group score range."""
    group_cols = list(group_cols)
    if not group_cols:
        if ranges is None:
            ranges = score_range(df)
        lo, hi = _range_literals(ranges)
        return df.withColumn("priority_score", normalized(F.col("boosted_score"), lo, hi))
    if ranges is None:
        ranges = score_range(df, group_cols)
    out = attach_group_stats(df, ranges, group_cols)
    out = out.withColumn(
        "priority_score", normalized(F.col("boosted_score"), F.col("_score_min"), F.col("_score_max"))
    )
    return out.drop("_score_min", "_score_max")


def score_population(
    df: DataFrame, config: ScoringConfig = ScoringConfig(), group_cols: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Score every row against its population (or its group).

    Adds the scaled features, base_score, boosted_score, priority_score and
    score_percentile. With ``config.normalize`` False, priority_score is the
    boosted score and the percentile ranks that unrounded value.

    The population is written once for the passes of the run: quartiles, score
    range, score counts and the final projection all read it. ``stored`` says
    that ``df`` is such a table already.
    """
    group_cols = list(group_cols)
    df = df if stored else written_once(df)
    scored = add_base_and_boosted(_engineer(df, config, group_cols), config)
    if config.normalize:
        scored = normalize_scores(scored, group_cols)
    else:
        scored = scored.withColumn("priority_score", F.col("boosted_score"))
    return average_rank_percentile(
        scored, "priority_score", "score_percentile", group_cols, bounded=config.normalize
    )
