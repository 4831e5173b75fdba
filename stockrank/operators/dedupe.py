"""Keep one preferred row per key.

The preferred row is the first by ``row_number()`` over the key, filtered
to 1. Spark plans that filter as a per-partition group limit *before* the
shuffle (``WindowGroupLimit`` Partial, then Final), so a part number that
holds a large share of all rows sends at most one row per input partition
across the network, as a map-side combine would.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group).

    ``order`` lists sort keys compared left to right; the greatest wins and a
    NULL key ranks below every value. ``columns`` are the payload columns to
    keep (default: all non-key columns). The payload columns break remaining
    ties, so the kept row does not depend on row order or partitioning.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    columns = [c for c in columns if c not in keys]
    sort = [F.col(f"_order{i}").desc_nulls_last() for i in range(len(order))]
    sort += [F.col(c).desc_nulls_last() for c in columns]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*sort)
    return (
        df.select(*keys, *columns, *[o.alias(f"_order{i}") for i, o in enumerate(order)])
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*keys, *columns)
    )


def latest_offer_per_part(df: DataFrame, key: str = "pn", columns: Sequence[str] | None = None) -> DataFrame:
    """Newest offer per key: latest timestamp (NULL lowest), then greatest listing_id."""
    return keep_best(df, [key], [F.col("timestamp"), F.col("listing_id")], columns)


def preferred_offer_per_clean_part(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One offer per pn_clean: in stock first, then exactly 'Authorized', then newest, then greatest id."""
    order = [
        F.coalesce(F.col("inventory") > 0, F.lit(False)),
        F.coalesce(F.col("source_type") == "Authorized", F.lit(False)),
        F.col("timestamp"),
        F.col("listing_id"),
    ]
    return keep_best(df, ["pn_clean"], order, columns)


def one_row_per_id(df: DataFrame, key: str = "listing_id") -> DataFrame:
    """Drop re-deliveries: rows sharing ``key`` are copies, keep any one."""
    return df.dropDuplicates([key])
