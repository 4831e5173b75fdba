"""Writing results to the shared folder of the cluster.

Output goes under the folder the cluster names in ``spark.checkpoint.dir``
(or an explicit ``output_dir``), never to a machine-local temporary folder.
Plain Parquet has no transactions, so every writer here relies on the job
commit of Spark's file committer (a job's files appear together or not at
all) and never overwrites a path that the same plan reads.
"""
from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stockrank.sources.tables import path_exists

OUTPUT_DIR_CONF = "spark.stockrank.output.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder.

    In order: the configured output folder, the checkpoint folder, and the
    session's warehouse folder (where managed tables live).
    """
    conf = spark.sparkContext.getConf()
    for value in (
        conf.get(OUTPUT_DIR_CONF, None),
        spark.sparkContext.getCheckpointDir(),
        conf.get("spark.checkpoint.dir", None),
        spark.conf.get("spark.sql.warehouse.dir", None),
    ):
        if value:
            return value.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or spark.stockrank.output.dir) to a folder all executors can reach"
    )


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Later stages read the same stored rows, also after executors are lost, and
    nothing stays cached in the session.
    """
    path = run_folder(df.sparkSession, f"lineage/{name}")
    df.write.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def run_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``."""
    base = output_dir.rstrip("/") if output_dir else f"{shared_folder(spark)}/stockrank/{job}"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{stamp}-{uuid.uuid4().hex[:8]}"


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table just written, with the schema it was written with.

    An empty write leaves no data files to infer a schema from; reading with
    the known schema then gives an empty table instead of an error.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write Parquet; the folder is created if missing."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Adaptive execution gathers each partition value into few write tasks,
    # coalescing small ones and splitting a large one, so a day is not spread
    # as one small file per task and a busy day is still written in parallel.
    return df.hint("rebalance", *partition_by)


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows to a table partitioned by ``partition_by``."""
    _rebalanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; keep every other one."""
    _rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def write_clustered(df: DataFrame, path: str, partition_col: str, cluster_cols: Sequence[str]) -> None:
    """Day-partitioned layout with rows sorted by ``cluster_cols`` inside each file.

    Rows of a day are gathered into few write tasks (adaptive rebalancing
    splits a large day over several), then sorted, which lets Parquet
    min/max statistics skip files for the common filters. Days that are written
    again are replaced.
    """
    (
        _rebalanced(df, [partition_col])
        .sortWithinPartitions(partition_col, *cluster_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; fields holding commas, quotes or line breaks are quoted.

    White space is kept as typed (part numbers may carry spaces).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# NUL never occurs in the data; as the NULL marker on read it keeps a quoted
# empty field ("") an empty string while a blank field stays NULL.
CSV_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV written by ``write_csv``: header row, declared or inferred types.

    Empty text and NULL stay distinct: ``write_csv`` writes empty text as a
    quoted empty field and NULL as a blank one.
    """
    r = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", CSV_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        return r.schema(schema).csv(path)
    return r.option("inferSchema", True).csv(path)


def append_with_backup(spark: SparkSession, increment: DataFrame, table_path: str, backup_root: str) -> tuple[str, DataFrame]:
    """Back up the table, then append ``increment``, accepting new columns.

    Returns the backup path and the table as read after the append. The
    backup is a full copy written before the table is touched; the append
    never rewrites existing files, and readers merge the two schemas.
    """
    existing = try_read_parquet(spark, table_path)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    backup_path = f"{backup_root.rstrip('/')}/backup-{stamp}"
    if existing is not None:
        existing.write.mode("errorifexists").parquet(backup_path)
    increment.write.mode("append").parquet(table_path)
    after = spark.read.option("mergeSchema", True).parquet(table_path)
    return backup_path, after


def run_clock() -> dt.datetime:
    """The run's time stamp (UTC, microseconds)."""
    return dt.datetime.now(dt.timezone.utc)


def stamp_run(df: DataFrame, processed_at: dt.datetime, pipeline_version: str, batch_id: str | None = None) -> DataFrame:
    cols = {
        "processed_at": F.lit(processed_at).cast("timestamp"),
        "pipeline_version": F.lit(pipeline_version),
    }
    if batch_id is not None or "batch_id" not in df.columns:
        cols["batch_id"] = F.lit(batch_id).cast("string")
    return df.withColumns(cols)
