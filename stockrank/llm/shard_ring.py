"""Dealing documents to shards on a consistent-hash ring with bounded loads."""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrank.llm.hashing import mix
from stockrank.llm.storage import rank_within, spread, stored

#: Places of each shard on the ring; with more, shards are closer to equal before any key moves on.
POINTS = 256


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """All places on the ring, ascending, and whose they are. A shard has the same places whatever others there are."""
    owner = np.repeat(np.arange(shards), points)
    place = mix(owner.astype(np.uint64) * np.uint64(1 << 32) + np.tile(np.arange(points, dtype=np.uint64), shards) + np.uint64(1)).view(np.int64)
    order = np.argsort(place)
    return place[order], owner[order]


def deal(waiting: np.ndarray, owner: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Place the keys of each stretch of the ring, ``waiting`` many, in shards with ``room``.

    Keys ask the shard at the end of their stretch; those that find it full go
    on clockwise. All step at once, and of keys that ask together those of the
    earlier stretch come first. Returns rows of stretch, first and last key in
    it (the last excluded), shard, and slot of the first key there. There are no
    more rows than stretches and shards together, since a stretch is only
    divided where a shard fills up.
    """
    waiting, free, out = waiting.copy(), room.copy(), []
    done = np.zeros_like(waiting)
    for step in range(len(owner)):
        at = np.flatnonzero(waiting)
        if not len(at):
            break
        shard = owner[(at + step) % len(owner)]
        at, shard = at[order := np.argsort(shard, kind="stable")], shard[order]
        asked = np.cumsum(waiting[at]) - waiting[at]
        asked -= asked[np.searchsorted(shard, shard)]
        taken = np.clip(free[shard] - asked, 0, waiting[at])
        slot = (room - free)[shard] + asked
        some = taken > 0
        out += zip(*(v[some].tolist() for v in (at, done[at], done[at] + taken, shard, slot)), strict=True)
        done[at] += taken
        waiting[at] -= taken
        np.subtract.at(free, shard, taken)
    return out


def capacities(rows: int, shards: int, slack: float) -> np.ndarray:
    """Most rows of each shard: an equal share, with ``slack`` more, that adds up to ``rows`` or more."""
    if slack > 0:
        return np.full(shards, int(np.ceil(rows * (1 + slack) / shards)))
    return rows // shards + (np.arange(shards) < rows % shards)


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """Deal the rows of ``docs`` to ``shards`` of near-equal row counts.

    Each shard has ``points`` places on a ring of hashes. A document belongs to
    the next place after the hash of its ``doc_id``; where that shard is full, it
    continues clockwise to the next one with room. A shard holds at most an
    equal share of the rows and ``slack`` more (0.1: a tenth). Without slack all
    shards are filled, so their counts differ by one at most. With a new shard,
    most documents stay where they were; more slack moves fewer.

    Returns per row ``doc_id``, ``size`` (UTF-8 bytes of ``text``, null none, and
    8 for the id), ``text_crc32``, ``home`` (the shard without limits), ``shard``
    and ``slot`` (its place there, from 0 without gaps). Other columns are
    ignored. Rows without an id start at one place and are spread from there;
    rows that repeat each other get slots of their own.

    Only the number of documents per stretch of the ring reaches the driver.
    """
    places, owner = ring(shards, points)

    @F.pandas_udf("int")
    def stretch(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, key.to_numpy()) % len(places))

    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    key = F.xxhash64("doc_id")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), key.alias("_key"))
    # The random number only lets equal rows go to different tasks.
    rows = rows.select("*", stretch("_key").alias("_stretch"), F.rand(7).alias("_tie"))
    rows = stored(spread(rows, "_stretch", "_key", "doc_id", "_tie"), "ring-order")
    waiting = np.zeros(len(places), np.int64)
    for r in rows.groupBy("_stretch").count().collect():
        waiting[r["_stretch"]] = r["count"]
    dealt = deal(waiting, owner, capacities(int(waiting.sum()), shards, slack))
    dealt = docs.sparkSession.createDataFrame(
        [(*d, int(owner[d[0]])) for d in dealt], "_of int, _low long, _high long, shard int, _first long, home int"
    )
    inside = (F.col("_stretch") == F.col("_of")) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high"))
    ranked = rank_within(rows, "_rank", ["_stretch"]).join(F.broadcast(dealt), inside)
    return ranked.select("doc_id", "size", "text_crc32", "home", "shard", (F.col("_first") + F.col("_rank") - F.col("_low")).alias("slot"))
