"""Near-duplicate embeddings by randomly rotated binary codes."""
from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrank.llm.components import components, local_roots
from stockrank.llm.storage import stored

#: Standard errors around a binary code's estimate within which a pair is looked at closer.
CONFIDENCE = 4.0
#: Vectors that share a bucket on average, and most that one task compares with as many others.
BUCKET, BLOCK = 800, 1000
#: Which comparison of two blocks a row takes part in.
COMPARISON = ["dim", "table", "bucket", "low", "high"]


def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def hash_layout(rows: int, cosine: float, missed: float = 1e-5) -> tuple[int, int]:
    """Bits per bucket number and how many tables, so that a pair at ``cosine`` meets in one but for ``missed``."""
    bits = min(30, max(0, round(math.log2(max(rows, 1) / BUCKET))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if meet >= 1 else math.ceil(math.log(missed) / math.log(1 - meet))


def codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A byte for each coordinate of the rotated unit vectors, and per vector what estimates need.

    The first bit of each byte is the sign: together they are the binary code.
    The other bits refine it. Then come the width of one level, the correction
    factor of the binary code (its product with the vector) and the length of
    what the whole code leaves out.
    """
    turned = unit @ rotation(unit.shape[1])
    step = np.abs(turned).max(1) / 128
    code = (np.clip(np.floor(turned / step[:, None]), -128, 127) + 128).astype(np.uint8)
    rest = np.linalg.norm(turned - (code - 127.5) * step[:, None], axis=1)
    return code, step, np.abs(turned).sum(1) / math.sqrt(unit.shape[1]), rest


def _encode(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Usable vectors with digest, code and bucket numbers."""
    names = ["vec_id", "digest", "vector", "code", "step", "factor", "rest", "buckets"]
    for batch in batches:
        found: dict[int, list] = {}
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if vec_id is None or vector.as_py() is None or vector.values.null_count:
                continue
            v = vector.values.to_numpy(zero_copy_only=False).astype(float)
            if np.isfinite(v).all() and v.any():
                found.setdefault(len(v), []).append((vec_id, v))
        for dim, rows in found.items():
            x = np.stack([v for _, v in rows])
            unit = x / np.abs(x).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            code, *measures = codes(unit)
            planes = np.random.default_rng(dim + 1).normal(size=(dim, tables * bits))
            sides = (unit @ planes > 0).reshape(len(rows), tables, bits)
            buckets = (sides * (1 << np.arange(bits))).sum(2) if bits else np.zeros((len(rows), tables), int)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _ in rows], pa.int64()),
                    pa.array([hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in unit], pa.binary()),
                    pa.array(list(unit), pa.list_(pa.float64())),
                    pa.array([c.tobytes() for c in code], pa.binary()),
                    *map(pa.array, measures),
                    pa.array(list(buckets.astype(np.int32)), pa.list_(pa.int32())),
                ],
                names,
            )


def close_pairs(
    code: np.ndarray, step: np.ndarray, factor: np.ndarray, rest: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs i < j that may have at least ``cosine``, and whether they surely do.

    A binary code and its factor estimate the product with any vector without
    bias. Where the confidence interval reaches ``cosine``, the whole codes
    bound the product on both sides. Products of codes are exact, so a pair
    gets the same answer whichever others are compared with it.
    """
    dim = code.shape[1]
    level = code.astype(np.float32) - np.float32(127.5)
    estimate = level @ np.where(level > 0, np.float32(1), np.float32(-1)).T * (step[:, None] / (factor * math.sqrt(dim)))
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / max(dim - 1, 1)) + rest[:, None] + 1e-9
    maybe = np.triu(estimate + error / factor >= cosine, 1)
    i, j = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
    product = level[i].astype(float) @ level[j].T.astype(float) * (step[i, None] * step[j])
    bound = rest[i, None] + rest[j] + 3 * rest[i, None] * rest[j] + 1e-12
    a, b = np.nonzero(maybe[np.ix_(i, j)] & (product + bound >= cosine))
    return i[a], j[b], (product - bound >= cosine)[a, b]


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors of two blocks, or inside one.

    Without the column ``vector``, these are the links that the codes prove,
    and vectors of undecided pairs come back as ``open``. With it, they are the
    links among the undecided pairs.
    """
    group = group.sort_by("digest")
    ids, copies, own = (group[c].to_numpy() for c in ("first", "copies", "own"))
    code = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    a, b, linked = close_pairs(code, *(group[c].to_numpy() for c in ("step", "factor", "rest")), cosine)
    new = own[a] != own[b] if group["low"][0] != group["high"][0] else np.ones(len(a), bool)
    buckets = np.stack(group["buckets"].to_numpy())
    for earlier in range(group["table"][0].as_py()):
        new &= buckets[a, earlier] != buckets[b, earlier]
    a, b, linked = a[new], b[new], linked[new]
    undecided = np.zeros(len(ids), bool)
    if "vector" in group.column_names:
        a, b = a[~linked], b[~linked]
        unit = np.stack(group["vector"].to_numpy())
        linked = (unit @ unit.T)[a, b] >= cosine
    else:
        undecided[a[~linked]] = undecided[b[~linked]] = True
    a, b = a[linked], b[linked]
    root = local_roots(len(ids), a, b)
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    at = np.flatnonzero((links > 0) | undecided)
    found = {"a": ids[at], "b": ids[root[at]], "links": links[at].astype(np.int64), "open": undecided[at]}
    return pa.table({**found, **{c: group[c].take(pa.array(at)) for c in (*COMPARISON, "own", "digest")}})


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``embeddings`` has the long ``vec_id`` and the array ``embedding``.
    Returns for each row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own). Vectors that are null,
    zero or hold null, infinite or undefined components link with nothing, nor
    do vectors of different lengths. Rows that repeat a ``vec_id`` count as
    vectors of their own but are reported alike. An empty table gives no rows.

    Equal vectors are reduced to one that counts for all. The others are put
    into buckets by random hyperplanes, in as many tables as a pair at the
    threshold needs to meet in one, but for one pair in 100,000. Large buckets
    are compared in pairs of blocks. A pair that meets several times counts in
    the first table only. Only codes of one byte per coordinate travel to the
    buckets. Whole vectors follow where the codes leave a pair undecided, whose
    product is then computed in double precision.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    bits, tables = hash_layout(rows.count(), cosine)
    coded = rows.mapInArrow(
        lambda b: _encode(b, bits, tables),
        "vec_id long, digest binary, vector array<double>, code binary, step double, factor double, rest double, buckets array<int>",
    )
    coded = stored(coded, "vector-codes")
    equal = stored(coded.groupBy("digest").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-vectors")
    slim = coded.drop("vector").withColumnRenamed("vec_id", "first").join(equal, ["digest", "first"]).dropDuplicates(["digest"])
    slim = stored(slim.withColumn("dim", F.length("code")), "distinct-codes")
    placed = slim.select("*", F.posexplode("buckets").alias("table", "bucket"))
    key = ["dim", "table", "bucket"]
    blocks = stored(placed.groupBy(key).agg(F.ceil(F.count("first") / BLOCK).cast("int").alias("blocks")), "vector-blocks")
    placed = (
        placed.join(blocks, key)
        .withColumn("own", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("blocks", "other")
    )

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, cosine)

    result = "a long, b long, links long, open boolean, dim int, table int, bucket int, low int, high int, own int, digest binary"
    sure = stored(placed.groupBy(COMPARISON).applyInArrow(compare, result), "vector-links")
    undecided = sure.where("open").select(*COMPARISON, "own", "digest")
    vectors = coded.select("digest", "vector").join(undecided.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    settled = undecided.join(slim.drop("dim"), "digest").join(vectors, "digest").groupBy(COMPARISON).applyInArrow(compare, result)
    found = stored(sure.union(settled).where("links > 0").select("a", "b", "links"), "vector-links")
    roots = stored(components(found.select("a", "b")), "vector-groups")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    of_vector = (
        coded.select("vec_id", "digest")
        .join(equal, "digest")
        .join(links, "first", "left")
        .join(roots.withColumnRenamed("id", "first"), "first", "left")
        .groupBy("vec_id")
        .agg(
            F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.min(F.coalesce("root", "first")).alias("component_id"),
        )
    )
    return (
        rows.select("vec_id")
        .join(of_vector, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
