"""Token ids of whole corpora as Parquet files with selective reads."""
from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.llm.storage import before, slices, small_batches, stored
from stockrank.llm.tokenization import encoder

#: Ids repeat, so they are dictionary-encoded; row groups and pages are small enough to read single documents' ids.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, keep: tuple[str, ...] = ()) -> None:
    """Encode every ``text`` of ``docs`` and write the ids in ascending order of ``doc_id``.

    ``path`` gets Parquet files with ``doc_id``, the columns named in ``keep``,
    ``n_tokens``, ``ids`` (with ``end_id`` last) and ``_place``, which ascends
    through all files. Null texts are empty. Rows with equal ``doc_id`` stay
    next to each other; null ids come first. Each file covers its own range of
    ids, and page indexes let readers skip to single documents.
    """
    columns = ["doc_id", *keep]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(columns)):
            ids, counts = encoder(tokenizer).encode(batch.column(len(columns)), end_id)
            offsets = pa.array([0, *counts.cumsum()], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                [*columns, "n_tokens", "ids"],
            )

    texts = docs.select(*columns, F.col("text").cast("string"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1])
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, f"{kept}, n_tokens long, ids array<int>")
    with small_batches(docs.sparkSession):
        encoded.withColumn("_place", F.monotonically_increasing_id()).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written by ``write_tokens``."""
    return spark.read.parquet(path)


def token_index(tokens: DataFrame) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            flat, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "_place", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    read = tokens.select("doc_id", "_place", "n_tokens", "ids")
    read = stored(read.mapInArrow(sums, f"doc_id {kind}, _place long, n_tokens long, ids_crc32 long"), "token-index")
    return before(read, "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")
