"""Benchmark decontamination: which documents repeat passages of test items."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrank.llm.hashing import ALPHANUMERIC, sequence_hashes, word_hashes
from stockrank.llm.storage import slices, stored

GRAM_WORDS = 5
FILTER_BITS = 1 << 23

#: One entry for each fingerprint: where its run of words starts, the passage length it stands for, its hash, and its surroundings.
PLACES = ["start", "length", "mark", "before", "after"]
FOUND = "_row long, n_words long, start array<int>, length array<int>, mark array<long>, before array<array<long>>, after array<array<long>>"


def fingerprints(words: np.ndarray, span: int, known: np.ndarray | None = None, gram: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Winnowing: where the selected runs of ``gram`` words start, and their hashes.

    Each window of ``span`` words selects the run with the smallest hash in it,
    the first of several. Neighbouring windows mostly select the same one.
    Equal windows select equal runs at equal places, so two texts that share
    ``span`` words in a row have a fingerprint in common there. With the
    filter ``known``, only runs whose hash passes are returned.
    """
    gram = min(gram, span)
    grams, count = sequence_hashes(words, gram), max(len(words) - span + 1, 0)
    best = grams[:count].copy()
    for shift in range(1, span - gram + 1):
        np.minimum(best, grams[shift : shift + count], out=best)
    at = np.arange(count)
    if known is not None:
        bit = best % np.uint64(FILTER_BITS)
        at = np.flatnonzero((known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))
    at = np.unique(at + grams[at[:, None] + np.arange(span - gram + 1)].argmin(1))
    return at, grams[at]


def _find(batches: Iterator[pa.RecordBatch], span: int, short: list[int], known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The fingerprints of each text with the words around them; for items (``known`` is None) all, for documents the known ones."""
    reach = span - min(GRAM_WORDS, span)
    edge = np.full(reach, 0 if known is None else 1, np.uint64)  # what stands outside a document equals nothing outside an item
    for batch in slices(batches, 1):
        counts, sizes = [], []
        found: list[list[np.ndarray]] = [[] for _ in PLACES]
        for text in batch.column(1):
            words = word_hashes(text.as_py(), ALPHANUMERIC)
            spans = [*short, span] if known is not None else [min(span, len(words))] if len(words) else []
            padded, size = np.concatenate([edge, words, edge]), 0
            for n in spans:
                at, marks = fingerprints(words, n, known)
                before = padded[at[:, None] + np.arange(reach)[::-1]]
                after = padded[at[:, None] + reach + min(GRAM_WORDS, n) + np.arange(reach)]
                for column, values in zip(found, (at, np.full(len(at), n), marks, before.ravel(), after.ravel()), strict=True):
                    column.append(values.astype(np.uint64))
                size += len(at)
            counts.append(len(words))
            sizes.append(size)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        start, length, mark, *around = (pa.array(np.concatenate(c or [[]]).astype(np.uint64).view(np.int64)) for c in found)
        inner = pa.array(np.arange(len(start) + 1) * reach, pa.int32())
        values = [start.cast(pa.int32()), length.cast(pa.int32()), mark, *(pa.ListArray.from_arrays(inner, a) for a in around)]
        lists = [pa.ListArray.from_arrays(offsets, v) for v in values]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *lists], ["_row", "n_words", *PLACES])


def _exploded(found: DataFrame, *keep: str) -> DataFrame:
    return found.select(*keep, F.explode(F.arrays_zip(*PLACES)).alias("w")).select(*keep, "w.*")


def _equal_words(side: str) -> Column:
    """How many words next to a common fingerprint are equal on one side, nearest first."""
    first = F.array_position(F.zip_with(side, f"item_{side}", lambda a, b: a == b), False)
    return F.when(first > 0, first - 1).otherwise(F.size(side)).cast("int")


def contamination(docs: DataFrame, benchmark: DataFrame, span_words: int = 10) -> DataFrame:
    """Find every passage of ``span_words`` words that a document shares with an item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters, digits and
    non-ASCII characters, ASCII letters in lower case. An item shorter than
    ``span_words`` must occur as a whole.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside shared passages), ``items`` (ids of the items, as sorted text) and
    ``spans`` (start and length of shared passages, in words; they may overlap). Null or
    empty texts have no words and no hits; an empty benchmark hits nothing;
    repeated rows are judged one by one; items without an id count as hits but
    are not named.

    Texts are compared by winnowed fingerprints. Those of all items set bits in
    a filter of fixed size, which every task gets. Only document fingerprints
    that pass it are joined with those of the items. Each common fingerprint is
    extended over the equal words on both sides and counts if the whole is
    long enough.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").withColumn("_row", F.monotonically_increasing_id())
    items = stored(items, "benchmark-items")
    of_items = items.select("_row", "text").mapInArrow(lambda b: _find(b, span_words, [], None), FOUND)
    of_items = stored(
        _exploded(of_items, "_row")
        .join(items.select("_row", "item_id"), "_row")
        .select("item_id", "length", "mark", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
        .distinct(),
        "benchmark-fingerprints",
    )
    short = sorted(r.length for r in of_items.where(F.col("length") < span_words).select("length").distinct().collect())
    known = np.zeros(FILTER_BITS // 64, np.uint64)
    bit = F.col("mark").bitwiseAND(FILTER_BITS - 1)
    cells = of_items.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int((mark & {FILTER_BITS - 1}L) & 63L))")).alias("bits")
    )
    for row in cells.toLocalIterator():
        known[row.cell] = np.uint64(row.bits & (2**64 - 1))
    shared = spark.sparkContext.broadcast(known)

    with_row = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    schema = f"_row struct<_row: long, doc_id: {docs.schema['doc_id'].dataType.simpleString()}>" + FOUND.removeprefix("_row long")
    found = stored(
        with_row.select(F.struct("_row", "doc_id").alias("_row"), "text")
        .mapInArrow(lambda b: _find(b, span_words, short, shared.value), schema)
        .select("_row.*", "n_words", *PLACES),
        "document-fingerprints",
    )
    hits = (
        _exploded(found, "_row")
        .join(of_items, ["mark", "length"])
        .withColumns({"back": _equal_words("before"), "ahead": F.least("length", F.lit(GRAM_WORDS)) + _equal_words("after")})
        .where(F.col("back") + F.col("ahead") >= F.col("length"))
        .select("_row", "item_id", (F.col("start") - F.col("back")).alias("start"), (F.col("back") + F.col("ahead")).alias("length"))
        .groupBy("_row")
        .agg(
            F.array_sort(F.transform(F.collect_set("item_id"), lambda i: i.cast("string"))).alias("items"),
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        )
    )
    covered = F.expr(
        "aggregate(spans, named_struct('end', 0L, 'n', 0L), (a, s) -> named_struct("
        "'end', greatest(a.end, bigint(s.start + s.length)), "
        "'n', a.n + greatest(a.end, bigint(s.start + s.length)) - greatest(a.end, bigint(s.start))), a -> a.n)"
    )
    return (
        found.select("_row", "doc_id", "n_words")
        .join(hits.withColumn("n_hit", covered), "_row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span_words: int = 10) -> DataFrame:
    """``docs`` without the documents that share a passage with a benchmark item.

    Each row is judged by its own text, also where ids are null or repeated.
    All columns are kept. Only digests of the contaminated texts are stored,
    no copy of ``docs``, which is read once to find them and again for the
    result; both times it must give the same rows.
    """
    digest = F.unhex(F.sha2(docs["text"].cast("binary"), 256))
    found = contamination(docs.select(digest.alias("doc_id"), "text"), benchmark, span_words)
    gone = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("_digest")).distinct(), "contaminated-texts")
    return docs.join(gone, digest == gone["_digest"], "left_anti")
