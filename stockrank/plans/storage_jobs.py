"""Appending increments to a stored scores table."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockrank.plans.extract import DEFAULT_AS_OF
from stockrank.plans.jobs import daily_scoring_run
from stockrank.sources.sinks import append_with_backup, run_folder

APPENDED_COLUMNS = ["pn", "priority_score", "score_percentile", "processed_at", "batch_id", "pipeline_version"]


def append_increment(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    as_of=DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> tuple[str, DataFrame]:
    """Append a daily run's scores to the table at ``table_path`` after backing it up.

    New columns are accepted; rows of either side lacking a column read it as
    NULL. Returns the backup path and the table after the append.
    """
    folder = output_dir or run_folder(spark, "append_with_backup")
    increment = daily_scoring_run(spark, data_dir, as_of, output_dir=f"{folder}/daily_run")
    return append_with_backup(spark, increment, table_path, f"{folder}/backups")
