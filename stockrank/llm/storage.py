"""Intermediate tables in the cluster's shared folder, and global row positions."""
from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from stockrank.sources.sinks import read_back, run_folder

ROW_BITS = 33

#: For tables that hold whole documents: their texts take about a third less than with Spark's default.
TEXT_OPTIONS = {"compression": "zstd"}


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps read the same rows however often they run, also after
    executors are lost. ``options`` are those of Spark's Parquet writer.
    """
    path = run_folder(df.sparkSession, f"corpus/{name}")
    df.write.options(**options).parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def release_memory() -> None:
    """Give back what this Python process no longer uses; Spark keeps its workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Whole texts go to Python workers in batches of at most ``rows`` while this lasts.

    Both sides hold a batch as a whole, and Spark's default of 10,000 texts can take tens of megabytes on each.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(usual)) if int(usual) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def slices(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in parts whose texts in ``column`` hold at most ``most_bytes``; a longer text stands alone.

    When all are done, the worker releases its memory.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(batch):
            begun = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, begun + most_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last
        del batch
    release_memory()


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored: each row as a whole in ``_document``, with a number of its own in ``_row``."""
    return stored(df.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_document")), "numbered", **TEXT_OPTIONS)


def spread(df: DataFrame, *order: str) -> DataFrame:
    """Rows in ascending order of ``order`` over all partitions, with their place.

    The new column ``_place`` holds the partition number above ``ROW_BITS``
    and the row's position inside its partition below, so it ascends with the
    order. Store the result before using ``_place`` twice.
    """
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())


def before(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier places, within ``by``.

    ``df`` is a stored ``spread`` table. Each partition is summed by itself and
    shifted by the totals of the partitions before it, one row per partition
    and ``by`` value, so no task sees more than one partition's rows.
    """
    part = F.shiftright("_place", ROW_BITS).alias("_part")
    keys = [F.col(c) for c in by]
    totals = df.groupBy(part, *keys).agg(F.sum(value).alias("_total"))
    earlier = W.partitionBy(*by).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    shifts = totals.select(
        F.col("_part").alias("_shift_part"),
        *[F.col(c).alias(f"_shift_{c}") for c in by],
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"),
    )
    inside = W.partitionBy("_part", *by).orderBy("_place").rowsBetween(W.unboundedPreceding, -1)
    placed = df.withColumn("_part", part).withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    match = F.col("_part") == F.col("_shift_part")
    for c in by:
        match = match & F.col(c).eqNullSafe(F.col(f"_shift_{c}"))
    return (
        placed.join(shifts, match, "left")
        .withColumn(name, F.col("_inside") + F.col("_shift"))
        .drop("_part", "_inside", "_shift", "_shift_part", *[f"_shift_{c}" for c in by])
    )


def rank_within(df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Add ``name``: how many rows with the same ``by`` come earlier, from 0.

    ``df`` is a stored ``spread`` table ordered by ``by`` first. Only counts
    per partition and ``by`` value are summed; the rows stay where they are.
    """
    keys = [F.col(c).alias(f"_of_{c}") for c in by]
    runs = df.groupBy(F.shiftright("_place", ROW_BITS).alias("_of_part"), *keys).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = W.partitionBy(*[f"_of_{c}" for c in by]).orderBy("_of_part").rowsBetween(W.unboundedPreceding, -1)
    runs = runs.withColumn("_shift", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).drop("_first", "_n")
    match = F.shiftright("_place", ROW_BITS) == F.col("_of_part")
    for c in by:
        match = match & df[c].eqNullSafe(F.col(f"_of_{c}"))
    return df.join(runs, match).withColumn(name, F.col("_place") + F.col("_shift")).drop(*runs.columns)
