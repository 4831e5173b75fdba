"""Access to the marketplace tables, one Parquet dataset per table name.

A data folder holds ``<name>.parquet`` for each table. Batch reads let the
Parquet scan prune columns and push filters; stream reads watch the folder
for files of that table with the table's declared schema.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the offer table, enforced when it is read as a stream.
PART_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("pn", T.StringType()),
        T.StructField("pn_clean", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("manuf", T.StringType()),
        T.StructField("inventory", T.LongType()),
        T.StructField("leadtime", T.StringType()),
        T.StructField("moq", T.DoubleType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("datasheet", T.StringType()),
        T.StructField("pricing", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PART_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("pn", T.StringType()),
        T.StructField("demand_all_time", T.LongType()),
        T.StructField("demand_totals", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Raw supplier feed: numbers arrive as text.
LISTING_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("pn", T.StringType()),
        T.StructField("pn_clean", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("manuf", T.StringType()),
        T.StructField("inventory", T.StringType()),
        T.StructField("leadtime", T.StringType()),
        T.StructField("moq", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("datasheet", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("pn", T.StringType()),
        T.StructField("pn_clean", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("manuf", T.StringType()),
        T.StructField("inventory", T.LongType()),
        T.StructField("first_price", T.DoubleType()),
        T.StructField("leadtime_weeks", T.LongType()),
        T.StructField("moq", T.DoubleType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("demand_all_time", T.LongType()),
        T.StructField("demand_index", T.DoubleType()),
        T.StructField("availability_score", T.DoubleType()),
        T.StructField("is_authorized", T.LongType()),
        T.StructField("has_datasheet", T.LongType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("priority_score", T.DoubleType()),
        T.StructField("score_percentile", T.DoubleType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
    ]
)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "part_listings": PART_LISTINGS_SCHEMA,
    "part_demand": PART_DEMAND_SCHEMA,
    "listing_feed": LISTING_FEED_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table, with its declared schema when it has one."""
    schema = DECLARED_SCHEMAS.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files in ``data_dir``.

    The declared schema is enforced: files are read with it, never inferred.
    """
    schema = DECLARED_SCHEMAS.get(name)
    if schema is None:
        schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_file_arrivals(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of newly arrived files of a table: one row per file path.

    Only the path is read (the file content column is pruned), so each
    micro-batch is a short list bounded by ``max_files_per_trigger``.
    """
    path = table_path(data_dir, name)
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    if is_directory(spark, path):
        return reader.load(path).select("path")
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir).select("path")


def schema_mismatch(spark: SparkSession, path: str, declared: T.StructType) -> str | None:
    """Why a Parquet file does not match the declared schema, or None when it does."""
    try:
        actual = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    except Exception as e:
        return f"unreadable: {type(e).__name__}"
    for f in declared.fields:
        if f.name not in actual:
            return f"missing column {f.name}"
        if actual[f.name] != f.dataType:
            return f"column {f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}"
    return None


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the cluster file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))
