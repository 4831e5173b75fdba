"""Ranks computed from value counts instead of a window over every row.

Rows are first counted per distinct value (combined map-side), a running sum
over the sorted distinct values gives each value's position, and the result
is joined back on the value. A window ordered over the whole table would
move every row into one task; here only one row per distinct value moves.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrank.sources.sinks import cut_lineage

# Number of value buckets used when the number of distinct values is not bounded.
RANK_BUCKETS = 512


def _running_counts_bounded(counts: DataFrame, group_cols: Sequence[str], value_col: str, ascending: bool) -> DataFrame:
    order = F.col(value_col).asc() if ascending else F.col(value_col).desc()
    w = Window.partitionBy(*group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumns(
        {"_cum": F.sum("_ties").over(w), "_n": F.sum("_ties").over(Window.partitionBy(*group_cols))}
    )


def _running_counts_bucketed(counts: DataFrame, value_col: str, ascending: bool) -> DataFrame:
    # Cut points are approximate quantiles of the distinct values, so every
    # bucket holds a similar number of them; each bucket is summed by its own
    # task and offset by the totals of the buckets before it.
    fractions = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    found = counts.select(F.percentile_approx(value_col, fractions, 10 * RANK_BUCKETS)).first()[0] or []
    cuts = F.array(*[F.lit(float(c)) for c in sorted(set(found))]) if found else F.array().cast("array<double>")
    v = F.col(value_col)
    below = F.size(F.filter(cuts, lambda c: c < v))
    bucket = below if ascending else F.lit(RANK_BUCKETS) - below
    counts = counts.withColumn("_bucket", bucket)
    totals = counts.groupBy("_bucket").agg(F.sum("_ties").alias("_bucket_n"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    n = totals.select(F.sum("_bucket_n")).scalar()
    order = v.asc() if ascending else v.desc()
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most RANK_BUCKETS + 1 rows: safe to broadcast.
    out = counts.join(F.broadcast(offsets), "_bucket")
    return out.withColumns({"_cum": F.col("_offset") + F.sum("_ties").over(within), "_n": n}).drop(
        "_bucket", "_offset"
    )


def value_positions(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    ascending: bool = True,
    bounded: bool = True,
) -> DataFrame:
    """Per distinct (group, value): ties, running count through it, group size.

    ``bounded`` declares that each group has few distinct values (a score
    with two decimals in 0..100 has at most 10,001), so one task per group can
    sum them; otherwise, without groups, the values are bucketed first.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_ties"))
    if bounded or group_cols:
        return _running_counts_bounded(counts, group_cols, value_col, ascending)
    return _running_counts_bucketed(cut_lineage(counts, "value_counts"), value_col, ascending)


def _join_positions(df: DataFrame, pos: DataFrame, group_cols: Sequence[str], value_col: str, small: bool) -> DataFrame:
    keys = [*group_cols, value_col]
    renamed = pos.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in pos.columns if c not in keys])
    # Positions within groups are written first: their size then tells Spark whether to broadcast them.
    renamed = F.broadcast(renamed) if small else cut_lineage(renamed, "positions") if group_cols else renamed
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_key_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_key_{k}" for k in keys])


def average_rank_percentile(
    df: DataFrame,
    value_col: str,
    out_col: str = "score_percentile",
    group_cols: Sequence[str] = (),
    bounded: bool = True,
) -> DataFrame:
    """Mean 1-based ascending rank of ``value_col`` / n x 100 (ties share the mean).

    1, 2, 2, 3 gives 25, 62.5, 62.5, 100.
    """
    pos = value_positions(df, value_col, group_cols, ascending=True, bounded=bounded)
    pos = pos.select(
        *group_cols,
        value_col,
        ((F.col("_cum") - F.col("_ties") + (F.col("_ties") + 1) / 2.0) / F.col("_n") * 100.0).alias(out_col),
    )
    # Without groups and with bounded values the lookup has at most 10,001 rows.
    return _join_positions(df, pos, group_cols, value_col, small=bounded and not group_cols)


def competition_rank_desc(
    df: DataFrame,
    value_col: str,
    out_col: str = "score_rank",
    group_cols: Sequence[str] = (),
    bounded: bool = True,
) -> DataFrame:
    """1 + the number of rows in the group with a strictly greater value."""
    pos = value_positions(df, value_col, group_cols, ascending=False, bounded=bounded)
    pos = pos.select(*group_cols, value_col, (F.col("_cum") - F.col("_ties") + 1).cast("bigint").alias(out_col))
    return _join_positions(df, pos, group_cols, value_col, small=bounded and not group_cols)
