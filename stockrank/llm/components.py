"""Connected components of links between rows."""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrank.llm.storage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links ``a[i]``-``b[i]`` between items 0..n-1: each item's smallest reachable item."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two long columns ``a`` and ``b``, in either order and with
    repeats. Returns ``id`` and ``root`` for every id that is linked with
    another one.

    Each round hangs every id's larger neighbours on its smallest neighbour,
    then its smaller neighbours likewise, until all ids hang on their root. The
    number of rounds grows with the logarithm of the longest chain. The
    minima are stored before they are joined back, so that an id with very many
    neighbours is split over tasks.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while True:
        both = edges.union(edges.select("v", "u"))
        low = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "low")
        hung = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        hung = stored(hung.distinct(), "hung")
        low = stored(hung.groupBy("u").agg(F.min("v").alias("low")), "low")
        rest = hung.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(low.select("u", F.col("low").alias("v")).union(rest).distinct(), "links")
        # Done when every id hangs on one other, which hangs on none.
        parents = edges.select(F.col("v").alias("u")).distinct()
        if edges.count() == low.count() and edges.join(parents, "u", "left_semi").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
            )
