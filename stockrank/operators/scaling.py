"""Robust scaling: (x - median) / interquartile range, fitted on a population.

Exact quartiles are order statistics found by distributed selection (see
``fit_robust_stats``); interpolation follows the linear method of NumPy's
``percentile``. ``approx_accuracy`` switches to ``percentile_approx`` alone
when approximate quartiles are enough.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrank.config import MIN_SCALE, SCALED_PREFIXES
from stockrank.operators.groups import attach_group_stats, join_on_keys

QUANTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
# Sketch accuracy for the brackets (rank error 1 / accuracy of the rows).
BRACKET_ACCURACY = 2_000
# Groups up to this many rows are searched without brackets.
SMALL_GROUP = 2 * BRACKET_ACCURACY

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def scaled_columns(df: DataFrame, prefixes: Sequence[str] = SCALED_PREFIXES, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns whose names start with a scaled prefix, in table order.

    Non-numeric columns with such a name (a JSON ``demand_totals``, say) are
    passed through unscaled.
    """
    return [
        f.name
        for f in df.schema.fields
        if f.name.startswith(tuple(prefixes))
        and isinstance(f.dataType, _NUMERIC)
        and f.name not in exclude
    ]


def _filled(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _long_values(df: DataFrame, features: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    return df.select(*group_cols, *[_filled(f).alias(f) for f in features]).unpivot(
        list(group_cols), list(features), "feature", "value"
    )


def _lerp(a: Column, b: Column, t: Column) -> Column:
    # NumPy's linear interpolation: from below for t < 0.5, from above otherwise.
    diff = b - a
    return F.when(t < 0.5, a + diff * t).otherwise(b - diff * (F.lit(1.0) - t))


def _finish(stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    spread = F.col("q3") - F.col("q1")
    return stats.select(
        *group_cols,
        "feature",
        "q1",
        "median",
        "q3",
        F.when(spread < MIN_SCALE, F.lit(1.0)).otherwise(spread).alias("scale"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def _brackets(df: DataFrame, features: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """Per (group, feature) of the larger groups: ``_b``, the lower and upper
    value of a bracket around each quartile's ranks, from a sketch."""
    fractions = []
    for _, q in QUANTILES:
        fractions += [max(0.0, q - 3.0 / BRACKET_ACCURACY), min(1.0, q + 3.0 / BRACKET_ACCURACY)]
    sketches = [F.percentile_approx(_filled(f), fractions, BRACKET_ACCURACY).alias(f) for f in features]
    large = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"), *sketches).where(F.col("_rows") > SMALL_GROUP)
    return large.unpivot(list(group_cols), list(features), "feature", "_b")


def fit_robust_stats(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Quartiles, scale and row count of each feature (NULL counts as 0).

    Returns one row per (group, feature) with columns q1, median, q3, scale
    and rows.

    Exact quartiles are found by selection, not by sorting every value. A
    quantile sketch gives, for each quartile, a value bracket that is sure to
    contain the order statistics needed (its rank error is at most 1/2,000 of
    the rows and the bracket is three times wider). One pass then counts the
    rows per distinct value inside the brackets, and all rows between two
    brackets as one; running sums over these counts locate the exact ranks.
    Groups of up to 4,000 rows use all their values.
    """
    group_cols = list(group_cols)
    long = _long_values(df, features, group_cols)
    keys = [*group_cols, "feature"]
    if approx_accuracy:
        qs = long.groupBy(*keys).agg(
            F.percentile_approx("value", [q for _, q in QUANTILES], approx_accuracy).alias("_qs"),
            F.count(F.lit(1)).alias("rows"),
        )
        return _finish(
            qs.select(*keys, "rows", *[F.col("_qs")[i].alias(n) for i, (n, _) in enumerate(QUANTILES)]),
            group_cols,
        )

    # Only groups of more than SMALL_GROUP rows have brackets, so there are few next to the rows.
    marked = join_on_keys(long, F.broadcast(_brackets(df, features, group_cols)), keys, "left")
    v, bounds = F.col("value"), F.col("_b")
    inside, passed = bounds.isNull(), F.lit(0)
    for i in range(len(QUANTILES)):
        inside = inside | ((v >= bounds[2 * i]) & (v <= bounds[2 * i + 1]))
        passed = passed + (v > bounds[2 * i + 1]).cast("int")
    counts = (
        marked.select(*keys, v, F.when(inside, v).alias("_value"), F.when(~inside, passed).alias("_gap"))
        .groupBy(*keys, "_value", "_gap")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("value").alias("_most"))
        .select(*keys, "_n", F.coalesce("_value", "_most").alias("value"))
    )
    group = Window.partitionBy(*keys)
    upward = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_cum": F.sum("_n").over(upward), "rows": F.sum("_n").over(group)})
    return _finish(_pick_order_statistics(ranked, keys), group_cols)


def _pick_order_statistics(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Interpolated quartiles from rows carrying value, _n (ties) and _cum (count through the value).

    The expressions are written as SQL text: one parse each on the JVM side.
    """
    aggs = ["max(rows) AS rows"]
    covers_any = []
    for name, q in QUANTILES:
        # Virtual index q * (n - 1), computed as NumPy does.
        vidx = f"(CAST(rows AS DOUBLE) * {q!r} + {1.0 - q!r} - 1.0)"
        lo = f"least(CAST(floor({vidx}) AS BIGINT), rows - 1)"
        hi = f"least(CAST(floor({vidx}) AS BIGINT) + 1, rows - 1)"
        cover_lo = f"(_cum - _n <= {lo}) AND ({lo} < _cum)"
        cover_hi = f"(_cum - _n <= {hi}) AND ({hi} < _cum)"
        covers_any += [f"(({cover_lo}))", f"(({cover_hi}))"]
        aggs.append(f"max(CASE WHEN {cover_lo} THEN value END) AS _{name}_a")
        aggs.append(f"max(CASE WHEN {cover_hi} THEN value END) AS _{name}_b")
        aggs.append(f"max({vidx} - floor({vidx})) AS _{name}_t")
    picked = ranked.where(F.expr(" OR ".join(covers_any)))
    order_stats = picked.groupBy(*keys).agg(*[F.expr(a) for a in aggs])
    return order_stats.select(
        *keys,
        "rows",
        *[_lerp(F.col(f"_{n}_a"), F.col(f"_{n}_b"), F.col(f"_{n}_t")).alias(n) for n, _ in QUANTILES],
    )


def wide_scaling_stats(stats: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group with ``_median_<f>`` and ``_scale_<f>`` columns."""
    aggs = []
    for f in features:
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f"_median_{f}"))
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("scale"))).alias(f"_scale_{f}"))
    return stats.groupBy(*group_cols).agg(*aggs)


def apply_robust_scaling(
    df: DataFrame, wide_stats: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each feature by (coalesce(x, 0) - median) / scale."""
    group_cols = list(group_cols)
    joined = attach_group_stats(df, wide_stats, group_cols)
    scaled = joined.withColumns(
        {f: (_filled(f) - F.col(f"_median_{f}")) / F.col(f"_scale_{f}") for f in features}
    )
    return scaled.drop(*[c for c in wide_stats.columns if c not in group_cols])


def robust_scale(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Fit robust statistics on ``df`` and scale ``features`` with them."""
    if not features:
        return df
    stats = fit_robust_stats(df, features, group_cols, approx_accuracy)
    return apply_robust_scaling(df, wide_scaling_stats(stats, features, group_cols), features, group_cols)
