"""Document lengths in flat token files that have no index."""
from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from stockrank.llm.storage import slices, stored
from stockrank.llm.tokenization import encoder

#: Ends each document in a flat file: the largest id of two bytes, which no token of a smaller vocabulary has.
SEPARATOR = 0xFFFF


def write_flat(docs: DataFrame, folder: str, tokenizer: str, end_id: int = SEPARATOR, dtype: str = "<u2") -> DataFrame:
    """Write the token ids of every ``text`` in a row, each followed by ``end_id``, and nothing else.

    ``folder`` must be one that all executors share. Each task writes one file
    of its own. Returns which document stands where: ``path``, ``doc_no`` (from
    0) and ``doc_id``. A file left by a task that was lost and run again is
    named in no row. ``end_id`` must lie outside the vocabulary, so that no text
    can hold it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name, n, out = f"{uuid.uuid4().hex}.bin", 0, None
        for batch in slices(batches, 1):
            if out is None:
                if end_id < len(encoder(tokenizer).pieces):
                    raise ValueError(f"token {end_id} can stand inside texts")
                out = files.open_output_stream(f"{root}/{name}")
            ids, _ = encoder(tokenizer).encode(batch.column(1), end_id)
            out.write(ids.astype(dtype))
            place = pa.array(np.arange(n, n + len(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"] * len(batch)), place, batch.column(0)], ["path", "doc_no", "doc_id"])
            n += len(batch)
        if out is not None:
            out.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(write, f"path string, doc_no long, doc_id {kind}"), "flat-files")


def document_lengths(spark: SparkSession, files: DataFrame, end_id: int = SEPARATOR, dtype: str = "<u2", block_tokens: int = 1 << 23) -> DataFrame:
    """Find every document of flat token files.

    ``files`` has a ``path`` per file. Returns ``path``, ``doc_no`` (from 0),
    ``start`` (tokens before it in the file) and ``n_tokens`` (with its end
    id). Tokens after the last end id form a last document. Empty files have
    none; a path named twice is read once.

    Files are read in blocks of ``block_tokens`` by as many tasks. A block
    knows the ends inside it; where its first document began and which number
    it has follow from a running maximum and sum over the blocks before it.
    """
    width = np.dtype(dtype).itemsize

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [FileSystem.from_uri(p) for p in batch.column(0).to_pylist()]
            length = [fs.get_file_info(p).size // width for fs, p in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length, pa.int64())], ["path", "tokens"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, block in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                fs, name = FileSystem.from_uri(path)
                begin = block * block_tokens
                count = min(block_tokens, tokens - begin)
                with fs.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(count * width, begin * width), dtype)
                ends = np.flatnonzero(ids == end_id) + begin + 1
                if begin + count == tokens and ids[-1] != end_id:
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"])

    paths = files.select("path").distinct().mapInArrow(sizes, "path string, tokens long")
    last = F.floor((F.col("tokens") - 1) / block_tokens).cast("long")
    blocks = paths.where("tokens > 0").select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    found = stored(blocks.repartition("path", "block").mapInArrow(scan, "path string, block long, ends array<long>"), "separators")
    earlier = W.partitionBy("path").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    shifts = found.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", F.when(F.size("ends") > 0, -1)).alias("last")).select(
        "path",
        "block",
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("begun"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("counted"),
    )
    whole = found.join(shifts, ["path", "block"]).withColumn("starts", F.concat(F.array("begun"), "ends"))
    documents = whole.select("path", "counted", "starts", F.posexplode("ends").alias("i", "end"))
    start = F.get("starts", F.col("i"))
    return documents.select("path", (F.col("counted") + F.col("i")).alias("doc_no"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
