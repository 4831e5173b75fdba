"""Scoring configuration: feature lists, weights and business boosts.

A configuration is an immutable value; every scoring function takes one and
turns it into column expressions.
"""
from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column

# Default weights, in the order their terms are added to the base score.
DEFAULT_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("demand_score", 0.35),
    ("availability_score", 0.35),
    ("inv_leadtime_weeks", 0.15),
    ("inv_moq", 0.10),
    ("is_authorized", 0.05),
)

# Preset weighting strategies (demand_score, availability_score,
# inv_leadtime_weeks, inv_moq, is_authorized).
PRESET_WEIGHTS: dict[str, tuple[tuple[str, float], ...]] = {
    "balanced": DEFAULT_WEIGHTS,
    "demand_focused": (
        ("demand_score", 0.50),
        ("availability_score", 0.25),
        ("inv_leadtime_weeks", 0.15),
        ("inv_moq", 0.05),
        ("is_authorized", 0.05),
    ),
    "availability_focused": (
        ("demand_score", 0.20),
        ("availability_score", 0.50),
        ("inv_leadtime_weeks", 0.20),
        ("inv_moq", 0.05),
        ("is_authorized", 0.05),
    ),
}

# Columns that get log(1 + x) and 1 / (1 + x) features by default.
DEFAULT_LOG_FEATURES: tuple[str, ...] = ("inventory", "moq")
DEFAULT_INVERSE_FEATURES: tuple[str, ...] = ("leadtime_weeks", "moq")

# Name prefixes of the columns that are robustly scaled.
SCALED_PREFIXES: tuple[str, ...] = ("log_", "inv_", "availability_", "demand_")

# A scale (interquartile range) under ten machine epsilons counts as 1.
MIN_SCALE = 10 * 2.220446049250313e-16

PIPELINE_VERSION = "1.0.0"


@dataclass(frozen=True)
class Boost:
    """A multiplier applied where ``condition`` holds: SQL text over the scored columns. NULL never boosts."""

    name: str
    condition: str
    multiplier: float


# Business boosts in the order they compound.
DEFAULT_BOOSTS: tuple[Boost, ...] = (
    Boost("ample_stock", "inventory >= 10 * moq", 1.10),
    Boost("immediate_ship", "leadtime_weeks = 0", 1.15),
    Boost("authorized_source", "source_type = 'Authorized'", 1.05),
    Boost("high_demand", "demand_all_time > 100", 1.08),
)

# What a column that a frame lacks counts as in boosts.
ABSENT_INPUTS = {"inventory": 0, "moq": 1, "leadtime_weeks": 999, "source_type": "", "demand_all_time": 0}


@dataclass(frozen=True)
class ScoringConfig:
    """Everything that decides a score.

    weights: ordered (feature, weight) pairs; unknown features add nothing.
    keep_raw_demand: leave ``demand_all_time`` and ``demand_index`` unscaled,
      so the high-demand boost tests raw demand.
    normalize: rescale the boosted score to 0..100 and round it.
    approx_accuracy: when set, scale with approximate quartiles of this
      accuracy (rank error about 1 / accuracy) instead of exact ones.
    extra_features: (name, column) pairs added after scaling and usable in
      the weights; they are not scaled themselves.
    """

    weights: tuple[tuple[str, float], ...] = DEFAULT_WEIGHTS
    log_features: tuple[str, ...] = DEFAULT_LOG_FEATURES
    inverse_features: tuple[str, ...] = DEFAULT_INVERSE_FEATURES
    boosts: tuple[Boost, ...] = DEFAULT_BOOSTS
    keep_raw_demand: bool = False
    normalize: bool = True
    approx_accuracy: int | None = None
    extra_features: tuple[tuple[str, Column], ...] = field(default=(), compare=False)

    def with_weights(self, weights: Mapping[str, float] | Sequence[tuple[str, float]]) -> "ScoringConfig":
        """Replace the weights (no renormalisation)."""
        items = tuple(weights.items()) if isinstance(weights, Mapping) else tuple(weights)
        return replace(self, weights=tuple((str(k), float(v)) for k, v in items))

    def merged_weights(self, overrides: Mapping[str, float] | Sequence[tuple[str, float]]) -> "ScoringConfig":
        """Merge overrides into the current weights.

        An override of a weighted feature replaces its weight in place; a new
        feature is appended. The total is not renormalised.
        """
        items = tuple(overrides.items()) if isinstance(overrides, Mapping) else tuple(overrides)
        current = dict(self.weights)
        order = [k for k, _ in self.weights]
        for k, v in items:
            if k not in current:
                order.append(k)
            current[k] = float(v)
        total = sum(current.values())
        if abs(total - 1.0) > 0.01:
            warnings.warn(f"weights sum to {total:.3f}, not 1", stacklevel=2)
        return replace(self, weights=tuple((k, current[k]) for k in order))


def preset(name: str) -> ScoringConfig:
    """Default configuration with one of the preset weight sets."""
    return ScoringConfig(weights=PRESET_WEIGHTS[name])


def configured_boosts(rules: Sequence[tuple[str, str, float]]) -> tuple[Boost, ...]:
    """Boosts from (name, SQL condition, multiplier) triples."""
    return tuple(Boost(n, c, float(m)) for n, c, m in rules)
