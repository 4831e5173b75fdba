"""Batch validation and data-quality reports.

Validation checks structure only (rows present, a part-number column); the
quality report adds per-column coverage, NULL and distinct counts, computed
in one aggregate over the batch.
"""
from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrank.sources.tables import read_table

REQUIRED_COLUMNS = ("pn",)

ISSUE_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("affected_rows", T.LongType()),
        T.StructField("field", T.StringType()),
    ]
)


def _issues(df: DataFrame, total: Column) -> Column:
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    empty = F.struct(
        F.lit("empty_dataframe").alias("type"),
        F.lit("critical").alias("severity"),
        F.lit("the batch has no rows, so there is nothing to score").alias("message"),
        F.lit(0).cast("bigint").alias("affected_rows"),
        F.lit(None).cast("string").alias("field"),
    )
    items = [F.when(total == 0, empty)]
    for c in missing:
        items.append(
            F.struct(
                F.lit("missing_columns").alias("type"),
                F.lit("critical").alias("severity"),
                F.concat(F.lit(f"no column {c!r} to tell parts by, in any of the batch's "), total.cast("string"), F.lit(" rows")).alias("message"),
                total.cast("bigint").alias("affected_rows"),
                F.lit(c).alias("field"),
            )
        )
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _validation(issues: Column, total: Column) -> dict[str, Column]:
    critical = F.size(F.filter(issues, lambda i: i["severity"] == "critical"))
    return {
        "is_valid": critical == 0,
        "total_rows": total.cast("bigint"),
        "valid_rows": F.when(critical == 0, total).otherwise(F.lit(0)).cast("bigint"),
        "quality_score": F.greatest(F.lit(100.0) - critical * 25.0, F.lit(0.0)),
    }


def validate_frame(df: DataFrame) -> DataFrame:
    """One row: is_valid, total_rows, valid_rows, quality_score, issue_types."""
    counted = df.agg(F.count(F.lit(1)).alias("_total"))
    total = F.col("_total")
    issues = _issues(df, total)
    v = _validation(issues, total)
    return counted.select(
        v["is_valid"].alias("is_valid"),
        v["total_rows"].alias("total_rows"),
        v["valid_rows"].alias("valid_rows"),
        v["quality_score"].alias("quality_score"),
        F.transform(issues, lambda i: i["type"]).alias("issue_types"),
    )


def validate_batch(spark: SparkSession, data_dir: str, table: str = "part_listings") -> DataFrame:
    """Validate one table before scoring."""
    return validate_frame(read_table(spark, data_dir, table))


def quality_report_frame(
    df: DataFrame,
    batch_id: str | None = None,
    report_time: dt.datetime | None = None,
    approx_distinct_rsd: float | None = None,
) -> DataFrame:
    """Validation plus per-column coverage, NULL count and distinct count.

    Distinct counts are exact, or HyperLogLog++ estimates when
    ``approx_distinct_rsd`` is given.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if approx_distinct_rsd:
            aggs.append(F.approx_count_distinct(F.col(c), approx_distinct_rsd).alias(f"_nd{i}"))
        else:
            # Texts are counted by 128-bit hashes, so that long ones are not shuffled.
            value = F.unhex(F.md5(F.col(c))) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
            aggs.append(F.count_distinct(value).alias(f"_nd{i}"))
    counted = df.agg(*aggs)
    total = F.col("_total")
    issues = _issues(df, total)
    v = _validation(issues, total)
    coverage = F.array(
        *[
            F.struct(
                F.lit(c).alias("field_name"),
                F.try_divide(F.col(f"_nn{i}") * 100.0, total).alias("coverage_pct"),
                (total - F.col(f"_nn{i}")).cast("bigint").alias("null_count"),
                F.col(f"_nd{i}").cast("bigint").alias("unique_values"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    stamp = report_time or dt.datetime.now(dt.timezone.utc)
    return counted.select(
        F.lit(f"qr-{uuid.uuid4().hex[:12]}").alias("report_id"),
        F.lit(stamp).cast("timestamp").alias("report_timestamp"),
        F.lit(batch_id).cast("string").alias("batch_id"),
        v["total_rows"].alias("total_rows"),
        v["valid_rows"].alias("valid_rows"),
        v["quality_score"].alias("quality_score"),
        issues.cast(T.ArrayType(ISSUE_TYPE)).alias("issues"),
        coverage.alias("field_coverage"),
    )


def quality_report(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Data-quality report of the offer table."""
    return quality_report_frame(read_table(spark, data_dir, "part_listings"), batch_id)


def write_quality_report(
    spark: SparkSession, data_dir: str, batch_id: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Append the offer table's quality report to the reports table, partitioned by report date, and return it."""
    from stockrank.functions.columns import utc_date
    from stockrank.sources.sinks import cut_lineage, run_folder

    folder = output_dir.rstrip("/") if output_dir else run_folder(spark, "quality_report")
    table = f"{folder}/data_quality_reports"
    report = cut_lineage(quality_report_frame(read_table(spark, data_dir, "part_listings"), batch_id), "quality_report")
    report.withColumn("report_date", utc_date("report_timestamp")).write.mode("append").partitionBy(
        "report_date"
    ).parquet(table)
    return report


def approx_field_coverage(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per-column exact NULL counts and estimated distinct counts of the offer table.

    Values are unpivoted to (field, text) so that each field keeps one
    HyperLogLog++ sketch, merged map-side; distinct counts are estimates with
    relative standard deviation ``rsd``.
    """
    df = read_table(spark, data_dir, "part_listings")
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("field_name"), F.col(c).cast("string").alias("_v"))
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )
    per_field = long.groupBy("_pos", "field_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("_v").alias("_nn"),
        F.approx_count_distinct("_v", rsd).alias("unique_values"),
    )
    return per_field.orderBy("_pos").select(
        "field_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        (F.col("total_rows") - F.col("_nn")).cast("bigint").alias("null_count"),
        F.try_divide(F.col("_nn") * 100.0, F.col("total_rows")).alias("coverage_pct"),
        F.col("unique_values").cast("bigint").alias("unique_values"),
    )
