"""Reports over stored scores and recorded runs.

Stored scores (``score_log``) hold one row per part per run; a run is the
set of rows sharing ``processed_at``. Days are UTC calendar days.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockrank.functions.columns import as_instant, utc_date, utc_day_start
from stockrank.operators.dedupe import keep_best
from stockrank.operators.ranking import competition_rank_desc
from stockrank.sources.tables import read_table

DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

# Alert thresholds: throughput (parts per second), success rate, mean score.
ALERT_THRESHOLDS = (("processing_rate", 1000.0), ("success_rate", 0.95), ("avg_score", 30.0))

SCORE_LOG_COLUMNS = [
    "pn", "pn_clean", "desc", "category", "manuf", "inventory", "first_price", "leadtime_weeks", "moq",
    "source_type", "demand_all_time", "demand_index", "availability_score", "is_authorized", "has_datasheet",
    "base_score", "priority_score", "score_percentile", "processed_at", "batch_id", "pipeline_version",
]


def daily_figures() -> list[Column]:
    """What the daily report counts and measures over a day's stored scores."""
    p = F.col("priority_score")
    return [
        F.count(F.lit(1)).alias("total_parts"),
        F.count_if(p > 0).alias("scored_parts"),
        F.avg(p).alias("_avg"),
        F.stddev_samp(p).alias("_std"),
        F.min(p).alias("min_score"),
        F.max(p).alias("max_score"),
        F.count_if(p >= 90).alias("high_priority"),
        F.count_if((p >= 70) & (p < 90)).alias("medium_priority"),
        F.count_if((p >= 50) & (p < 70)).alias("low_priority"),
        F.count_if((p > 0) & (p < 50)).alias("very_low_priority"),
        F.count_if(F.col("inventory") > 0).alias("_in_stock"),
        F.count_if(F.col("leadtime_weeks") == 0).alias("_immediate"),
        F.count_if(F.col("source_type") == "Authorized").alias("_authorized"),
        F.count_if(F.col("has_datasheet") == 1).alias("_datasheet"),
    ]


def daily_report(scores: DataFrame) -> DataFrame:
    """Sixteen-column report per UTC day of processed_at, newest day first.

    Every row counts, including several runs a day and runs stored twice.
    """
    return report_of_days(scores.groupBy(utc_date("processed_at").alias("score_date")).agg(*daily_figures()))


def report_of_days(daily: DataFrame) -> DataFrame:
    """The report from one row of ``daily_figures`` per day, rounded half away from zero at 2 decimals."""
    t = F.col("total_parts")

    def pct(c: str) -> Column:
        return F.round(F.col(c) * 100 / t, 2)

    return daily.select(
        "score_date",
        F.col("total_parts").cast("bigint").alias("total_parts"),
        F.col("scored_parts").cast("bigint").alias("scored_parts"),
        pct("scored_parts").alias("scoring_rate_pct"),
        F.round("_avg", 2).alias("avg_score"),
        F.round("_std", 2).alias("score_stddev"),
        "min_score",
        "max_score",
        *[F.col(c).cast("bigint").alias(c) for c in ("high_priority", "medium_priority", "low_priority", "very_low_priority")],
        pct("_in_stock").alias("in_stock_pct"),
        pct("_immediate").alias("immediate_avail_pct"),
        pct("_authorized").alias("authorized_pct"),
        pct("_datasheet").alias("datasheet_pct"),
    ).orderBy(F.col("score_date").desc())


def score_analysis(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Daily report over a rolling 168 hours of stored scores (no upper bound)."""
    start = as_instant(now) - dt.timedelta(hours=168)
    scores = read_table(spark, data_dir, "score_log").where(F.col("processed_at") >= F.lit(start))
    return daily_report(scores)


def latest_scores_from(scores: DataFrame) -> DataFrame:
    """Every row of the most recent UTC processing date, all runs of that day."""
    last_day = scores.agg(F.max("processed_at").alias("last")).select(utc_date("last")).first()[0]
    if last_day is None:
        return scores.limit(0)
    return scores.where(F.col("processed_at") >= F.lit(utc_day_start(last_day, 0)))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score row of the most recent processing date."""
    return latest_scores_from(read_table(spark, data_dir, "score_log")).select(*SCORE_LOG_COLUMNS)


def top_parts(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """The highest non-zero scores of the most recent processing date."""
    latest = latest_scores_from(read_table(spark, data_dir, "score_log"))
    return (
        latest.where(F.col("priority_score") > 0)
        .orderBy(F.col("priority_score").desc(), F.col("pn").asc(), F.col("processed_at").desc())
        .limit(limit)
        .select("pn", "pn_clean", "desc", "category", "priority_score", "score_percentile", "inventory", "source_type", "processed_at")
    )


def high_priority_parts(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    """Parts whose latest stored score is at least ``threshold``."""
    scores = read_table(spark, data_dir, "score_log")
    latest = keep_best(
        scores.where(F.col("pn").isNotNull()),
        ["pn"],
        [F.col("processed_at")],
        ["processed_at", "priority_score", "score_percentile", "category"],
    )
    return latest.where(F.col("priority_score") >= threshold).select(
        "pn", "processed_at", "priority_score", "score_percentile", "category"
    )


def snapshot_rows(scores: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """Daily snapshot: each part's last score of each UTC day and its rank that day.

    The rank is 1 + the number of parts that day with a strictly higher
    score (ties share a rank), computed from per-score counts.
    """
    day = scores.withColumn("snapshot_date", utc_date("processed_at"))
    last = keep_best(
        day, ["snapshot_date", "pn"], [F.col("processed_at")], ["priority_score", "category"]
    )
    ranked = competition_rank_desc(last, "priority_score", "score_rank", ["snapshot_date"])
    stamp = F.lit(created_at).cast("timestamp") if created_at else F.current_timestamp()
    return ranked.select("snapshot_date", "pn", "priority_score", "score_rank", "category", stamp.alias("created_at"))


def run_metric_rows(scores: DataFrame) -> DataFrame:
    """One metrics row per stored run (rows sharing processed_at), counting distinct parts."""
    per_part = scores.dropDuplicates(["processed_at", "pn"])
    p = F.col("priority_score")
    agg = per_part.groupBy("processed_at").agg(
        F.count(F.lit(1)).alias("total_parts_processed"),
        F.count_if(p > 0).alias("total_parts_scored"),
        F.avg(p).alias("avg_score"),
        F.max("batch_id").alias("batch_id"),
        F.max("pipeline_version").alias("pipeline_version"),
        F.count_if(p >= 95).alias("very_high"),
        F.count_if((p >= 90) & (p < 95)).alias("high"),
        F.count_if((p >= 70) & (p < 90)).alias("medium"),
        F.count_if((p >= 50) & (p < 70)).alias("low"),
        F.count_if((p > 0) & (p < 50)).alias("very_low"),
        F.count_if(p == 0).alias("zero"),
    )
    bands = ("very_high", "high", "medium", "low", "very_low", "zero")
    return agg.select(
        F.col("processed_at").alias("run_timestamp"),
        "batch_id",
        "pipeline_version",
        F.col("total_parts_processed").cast("bigint").alias("total_parts_processed"),
        F.col("total_parts_scored").cast("bigint").alias("total_parts_scored"),
        (F.col("total_parts_scored") / F.col("total_parts_processed")).alias("success_rate"),
        "avg_score",
        F.struct(*[F.col(b).cast("bigint").alias(b) for b in bands]).alias("score_distribution"),
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per stored scoring run: parts processed and scored, success rate, mean, bands."""
    return run_metric_rows(read_table(spark, data_dir, "score_log"))


def metric_alerts(spark: SparkSession, data_dir: str, thresholds=ALERT_THRESHOLDS) -> DataFrame:
    """Runs that breach a throughput, success-rate or mean-score threshold."""
    runs = read_table(spark, data_dir, "scoring_runs").dropDuplicates(["run_id"])
    dur = F.col("processing_duration_seconds")
    values = {
        "processing_rate": F.when(dur.isNull() | (dur == 0), F.lit(None).cast("double")).otherwise(
            F.col("total_parts_processed") / dur
        ),
        "success_rate": F.col("success_rate").cast("double"),
        "avg_score": F.col("avg_score").cast("double"),
    }
    metrics = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), values[name].alias("value"), F.lit(float(limit)).alias("threshold"))
            for name, limit in thresholds
        ]
    )
    long = runs.select("run_id", "run_timestamp", "environment", F.inline(metrics))
    return long.where(F.col("value") < F.col("threshold")).select(
        "run_id", "metric", "run_timestamp", "environment", "value", "threshold"
    )


def retention_plan(history: DataFrame, daily: int = 30, monthly: int = 12) -> DataFrame:
    """Snapshot dates to keep: the ``daily`` newest, plus each of the ``monthly``
    newest months' last date. ``history`` has one row per (snapshot_date, pn).

    Only one row per date takes part in the windows (a few thousand rows at
    most), so they run on a small frame.
    """
    dates = history.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    month = F.trunc("snapshot_date", "month")
    by_date = Window.orderBy(F.col("snapshot_date").desc())
    in_month = Window.partitionBy("_month")
    marked = dates.withColumn("_month", month).withColumns(
        {
            "_day_rank": F.row_number().over(by_date),
            "_month_last": F.max("snapshot_date").over(in_month),
        }
    )
    months = marked.select("_month").distinct().withColumn(
        "_month_rank", F.row_number().over(Window.orderBy(F.col("_month").desc()))
    )
    # One row per month with snapshots: small enough to broadcast.
    joined = marked.join(F.broadcast(months), "_month")
    plan = joined.select(
        "snapshot_date",
        (F.col("_day_rank") <= daily).alias("daily"),
        ((F.col("snapshot_date") == F.col("_month_last")) & (F.col("_month_rank") <= monthly)).alias("monthly"),
        F.col("rows").cast("bigint").alias("rows"),
    )
    return plan.where(F.col("daily") | F.col("monthly"))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshot of every part's last score that day and its rank."""
    return snapshot_rows(read_table(spark, data_dir, "score_log"))


def snapshot_retention(spark: SparkSession, data_dir: str, daily: int = 30, monthly: int = 12) -> DataFrame:
    """Which daily score snapshots to keep (daily and monthly retention)."""
    scores = read_table(spark, data_dir, "score_log")
    history = scores.select(utc_date("processed_at").alias("snapshot_date"), "pn").distinct()
    return retention_plan(history, daily, monthly)


def _output(spark: SparkSession, job: str, output_dir: str | None) -> str:
    from stockrank.sources.sinks import run_folder

    return output_dir.rstrip("/") if output_dir else run_folder(spark, job)


def write_score_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily snapshot table, replacing only the dates being written.

    Partitions of other dates are kept, and rerunning the same dates
    rewrites them with the same rows.
    """
    from stockrank.sources.sinks import overwrite_partitions

    table = f"{_output(spark, 'score_history', output_dir)}/part_scores_history"
    from stockrank.sources.sinks import read_back

    rows = snapshot_rows(read_table(spark, data_dir, "score_log"), dt.datetime.now(dt.timezone.utc))
    overwrite_partitions(rows, table, ["snapshot_date"])
    return read_back(spark, table, rows.schema).select(
        "snapshot_date", "pn", "priority_score", "score_rank", "category", "created_at"
    )


def write_run_metrics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep one metrics row per stored run in the metrics table; runs already there are left as they are."""
    table = f"{_output(spark, 'run_metrics', output_dir)}/scoring_metrics"
    rows = run_metric_rows(read_table(spark, data_dir, "score_log"))
    from stockrank.sources.sinks import append_partitioned, read_back

    stored = rows.withColumn("run_date", utc_date("run_timestamp"))
    known = read_back(spark, table, stored.schema).select("run_timestamp")
    append_partitioned(stored.join(known, "run_timestamp", "left_anti").select(*stored.columns), table, ["run_date"])
    return read_back(spark, table, stored.schema).select(*rows.columns)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part, its latest and previous stored score and how much they moved.

    The two most recent runs holding the part (copies of a run count once)
    are kept with a row-number limit per part, which is applied before the
    shuffle; a part scored once has no previous run and NULL changes.
    """
    scores = read_table(spark, data_dir, "score_log").where(F.col("pn").isNotNull())
    per_run = scores.dropDuplicates(["pn", "processed_at"])
    w = Window.partitionBy("pn").orderBy(F.col("processed_at").desc())
    last_two = per_run.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= 2)

    def at(k: int, c: str) -> Column:
        return F.max(F.when(F.col("_k") == k, F.col(c)))

    drift = last_two.groupBy("pn").agg(
        at(1, "processed_at").alias("latest_processed_at"),
        at(1, "priority_score").alias("latest_score"),
        at(2, "processed_at").alias("previous_processed_at"),
        at(2, "priority_score").alias("previous_score"),
        at(1, "score_percentile").alias("_p1"),
        at(2, "score_percentile").alias("_p2"),
    )
    return drift.select(
        "pn",
        "latest_processed_at",
        "latest_score",
        "previous_processed_at",
        "previous_score",
        (F.col("latest_score") - F.col("previous_score")).alias("score_change"),
        (F.col("_p1") - F.col("_p2")).alias("percentile_change"),
    )
