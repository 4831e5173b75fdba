"""Attach per-group statistics back to the rows they were computed from."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrank.sources.sinks import cut_lineage


def attach_group_stats(df: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the columns of ``stats`` to every row of ``df``.

    With no group columns ``stats`` has one row and each value is read as a
    scalar subquery, so no join is planned at all. With group columns the
    statistics are joined on them null-safely (a NULL group is a group). They
    are written once before: later passes don't compute them again, and as
    their size is known, Spark broadcasts them when they are small instead of
    moving the rows of ``df``.
    """
    value_cols = [c for c in stats.columns if c not in group_cols]
    if not group_cols:
        return df.withColumns({c: stats.select(c).scalar() for c in value_cols})
    renamed = cut_lineage(stats.select(*[F.col(g).alias(f"_grp_{g}") for g in group_cols], *value_cols), "group_stats")
    cond = None
    for g in group_cols:
        c = F.col(g).eqNullSafe(F.col(f"_grp_{g}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_grp_{g}" for g in group_cols])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (a NULL group is a group)."""
    renamed = right.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_key_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_key_{k}" for k in keys])
