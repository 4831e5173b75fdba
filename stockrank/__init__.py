"""Rank electronic components by how much attention each deserves.

The library cleans and de-duplicates supplier offers, joins them to demand,
derives and robustly scales stock, lead-time, order-size and source
features, and combines them with weights and business boosts into a 0-100
priority score and a percentile. Every step is a Spark DataFrame
transformation built from native expressions.

Entry points for frames already in hand:

* ``score_parts(df, weights=None)``: default scoring, with optional weight
  overrides merged into the defaults.
* ``score_population(df, config, group_cols)``: scoring with a full
  ``ScoringConfig``, over the whole frame or per group.
"""
from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stockrank.config import DEFAULT_WEIGHTS, PRESET_WEIGHTS, Boost, ScoringConfig, preset
from stockrank.operators.scoring import engineer_features, score_population

__all__ = [
    "Boost",
    "DEFAULT_WEIGHTS",
    "PRESET_WEIGHTS",
    "ScoringConfig",
    "engineer_features",
    "preset",
    "score_parts",
    "score_population",
]


def score_parts(df: DataFrame, weights: Mapping[str, float] | None = None, config: ScoringConfig | None = None) -> DataFrame:
    """Score a frame of parts; ``weights`` are merged into the defaults."""
    cfg = config or ScoringConfig()
    if weights:
        cfg = cfg.merged_weights(weights)
    return score_population(df, cfg)
