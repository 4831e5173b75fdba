"""Near-duplicate documents by an LSH forest over MinHash signatures."""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockrank.llm.components import components, local_roots
from stockrank.llm.hashing import NOT_SPACE, sequence_hashes, word_hashes
from stockrank.llm.storage import numbered, release_memory, slices, stored

SHINGLE_WORDS = 5
TREES, DEPTH = 32, 8
#: Shingles of the texts that one task compares with each other, and most pairs at the threshold that the forest may miss.
BLOCK_SHINGLES, MISSED = 60_000, 1e-3

_random = np.random.default_rng(11)
_FACTOR = _random.integers(0, 1 << 31, (TREES * DEPTH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, (TREES * DEPTH, 1), dtype=np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """The distinct runs of five words, hashed; a shorter text is one run."""
    words = word_hashes(text, NOT_SPACE)
    return np.unique(sequence_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> np.ndarray:
    """For each random order of all shingles, the first one in the set."""
    small = (found >> np.uint64(32)).astype(np.uint32)
    best = np.full(TREES * DEPTH, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(small), 1024):
        np.minimum(best, (_FACTOR * small[i : i + 1024] + _SHIFT).min(1), out=best)
    return best


def least_prefix(percent: int) -> int:
    """The longest common prefix that similar enough texts share in some order, but for one pair in a thousand.

    At a similarity of 0.8 that is 7 values; then, one pair in 200,000 is missed at 0.85.
    """
    found = [k for k in range(1, DEPTH) if (1 - (percent / 100) ** k) ** TREES <= MISSED]
    if not found:
        raise ValueError(f"a similarity of {percent} % is too low to find candidates by their signatures")
    return found[-1]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        sizes, digests, keys = [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py())
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            # Minima of large sets are all small, so they are spread before they are cut to 16 bits.
            parts = (signature(found) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(">u2").reshape(TREES, DEPTH) if len(found) else ()
            keys.append([bytes([t]) + p.tobytes() for t, p in enumerate(parts)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.binary()))],
            ["doc_id", "n_shingles", "digest", "keys"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Links between consecutive rows whose keys share ``length`` bytes; the first and last row also come with their keys."""
    names = ["a", "b", "key"]
    first = last = None
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        if last:
            keys, ids = [last[0], *keys], np.append(last[1], ids)
        first, last = first or (keys[0], ids[0]), (keys[-1], ids[-1])
        prefix = np.array([k[:length] for k in keys], f"V{length}")
        at = np.flatnonzero(prefix[1:] == prefix[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[at + 1]), pa.nulls(len(at), pa.binary())], names)
    if last:
        ends = pa.array([first[1], last[1]], pa.int64())
        yield pa.RecordBatch.from_arrays([ends, ends, pa.array([first[0], last[0]], pa.binary())], names)


def candidate_links(sketches: DataFrame, prefix: int) -> DataFrame:
    """Links ``a``-``b`` that connect all documents which are neighbours in some order.

    All signatures are sorted once per tree. Consecutive documents are
    neighbours at whatever depth they agree, from ``prefix`` values on,
    so a region's links grow with its documents, not with their pairs.
    """
    keys = sketches.select(F.explode("keys").alias("key"), "doc_id").repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    length = 1 + 2 * prefix
    found = stored(keys.mapInArrow(lambda b: _neighbours(b, length), "a long, b long, key binary"), "forest-neighbours")
    # Two rows per partition tell whether neighbours stand on both sides of a border.
    ends = found.where("key is not null").select(F.expr(f"substring(key, 1, {length})").alias("prefix"), "key", "a")
    order = W.orderBy("key", "a")
    ends = ends.select("a", F.lag("a").over(order).alias("b"), (F.lag("prefix").over(order) == F.col("prefix")).alias("near"))
    return found.where("key is null").select("a", "b").union(ends.where("near").select("a", "b"))


def confirmed(ids: np.ndarray, texts: list[str | None], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all full shingle sets; returns linked ids with the smallest id they reach here."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark, a, b = np.zeros(len(flat) and flat.max() + 1, bool), [], []
    for i in range(len(sets) - 1):
        own = flat[ends[i] - sizes[i] : ends[i]]
        mark[own] = True
        common = np.add.reduceat(mark[flat[ends[i] :]], ends[i:-1] - ends[i], dtype=np.int64)
        mark[own] = False
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common)) + i + 1
        a.append(np.full(len(near), i))
        b.append(near)
    root = local_roots(len(ids), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(ids))
    at = np.flatnonzero(root != np.arange(len(ids)))
    return ids[at], ids[root[at]]


def _dealt(members: DataFrame, name: str) -> DataFrame:
    """``members`` (id, root, n_shingles) with ``block`` and the number of ``blocks`` of their group, all of bounded size."""
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return stored(members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), name)


def _compared(texts: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links between the texts that ``dealt`` (id, root, low, high) puts together."""

    def confirm(group: pa.Table) -> pa.Table:
        order = group.sort_by("id")
        a, b = confirmed(order["id"].to_numpy(), order["text"].to_pylist(), percent)
        if len(order) > 100:
            release_memory()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    together = dealt.select("id", "root", "low", "high").distinct().join(texts, "id")
    return together.select("root", "low", "high", "id", "text").groupBy("root", "low", "high").applyInArrow(confirm, "a long, b long")


def links_inside(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that connect all texts of a group that are connected by similar enough pairs.

    ``groups`` has ``id``, ``root`` and ``n_shingles``, ``texts`` ``id`` and ``text``. First each block of a
    group is compared in itself, which is all for groups of one block. Of a
    larger group, one text of each set found so far is then compared with those
    of all other blocks. That connects a group of near copies, however large.
    Only texts outside its largest set are still compared with all others, so
    every pair that could connect two sets is looked at.
    """
    members = _dealt(groups, "candidate-blocks")
    links = stored(_compared(texts, members.select("id", "root", F.col("block").alias("low"), F.lit(0).alias("high")), percent), "links-in-blocks")
    large = members.where("blocks > 1").drop("blocks", "block")
    if large.isEmpty():
        return links

    def with_sets(found: DataFrame) -> DataFrame:
        sets = components(found).select("id", F.col("root").alias("near"))
        return large.join(sets, "id", "left").withColumn("near", F.coalesce("near", "id"))

    firsts = _dealt(with_sets(links).where("id = near").drop("near"), "first-blocks")
    others = firsts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = others.select("id", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = links.union(stored(_compared(texts, others, percent), "links-of-firsts"))

    sets = stored(with_sets(links), "sets-in-groups")
    largest = sets.groupBy("root", "near").count().groupBy("root").agg(F.max_by("near", F.struct("count", "near")).alias("largest"))
    rest = sets.join(largest, "root").where("near != largest").select("id", "root", "n_shingles")
    if rest.isEmpty():
        return links
    rest = _dealt(rest, "rest-blocks")
    every = members.join(rest.select("root", F.col("blocks").alias("parts")).distinct(), "root")
    one = every.select("id", "root", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("low"), F.col("block").alias("high"))
    counts = members.select("root", F.col("blocks").alias("parts")).distinct()
    two = rest.join(counts, "root").select("id", "root", F.col("block").alias("low"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("high"))
    return links.union(_compared(texts, one.union(two), percent))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` has the long ``doc_id`` and ``text``. Words stand between ASCII
    white space, ASCII letters count as lower case, and a set holds the text's
    distinct runs of five words; a shorter text is one run. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links,
    itself included) and ``kept`` (whether that is the document's own). Texts
    without words are linked with nothing. Rows that repeat a ``doc_id`` are
    one document if their texts are alike, and then all keep it; rows without
    an id come back with a null ``component_id`` and are kept.

    Texts with equal sets are reduced to their first document. An LSH forest
    then connects candidates, and inside each connected group the full sets are
    compared, in blocks of bounded size.
    """
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = ids.mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, keys array<binary>")
    sketches = stored(sketches, "sketches")
    firsts = stored(
        sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first")), "equal-texts"
    )
    distinct = sketches.join(firsts.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    groups = components(candidate_links(distinct, least_prefix(percent)))
    groups = stored(groups.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles").dropDuplicates(["id"]), "id"), "candidate-groups")
    links = links_inside(groups, ids.withColumnRenamed("doc_id", "id"), percent)
    roots = stored(components(links), "near-groups")
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(firsts, "digest", "left")
        .join(roots.withColumnRenamed("id", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept.

    Rows are grouped by their texts alone, also where ids are null or repeated.
    Of each group the row with the smallest ``doc_id`` stays.
    """
    rows = numbered(docs)
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "_document.text"), percent)
    found = stored(found.select(F.col("doc_id").alias("_row"), "component_id", "kept"), "row-groups")
    several = found.where("not kept").select("component_id").distinct()
    members = found.join(several, "component_id", "left_semi").join(rows.select("_row", "_document.doc_id"), "_row")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min(rank)["_row"].alias("_row"))
    gone = found.join(several, "component_id", "left_semi").select("_row").join(first, "_row", "left_anti")
    return rows.join(gone, "_row", "left_anti").select("_document.*")
