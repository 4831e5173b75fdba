"""Jobs that write results: scores, history, metrics, reports and keyed tables.

Each takes an output folder (by default a fresh folder under the cluster's
shared folder) and returns what it wrote, read back from storage.
"""
from __future__ import annotations

import datetime as dt
import logging
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockrank.config import PIPELINE_VERSION, ScoringConfig
from stockrank.functions.columns import (
    as_date,
    demand_index_from_json,
    first_price_from_json,
    leadtime_weeks,
    strict_decimal,
    strict_integer,
    utc_date,
    utc_day_start,
)
from stockrank.operators.dedupe import keep_best, one_row_per_id
from stockrank.operators.scoring import score_population, written_once
from stockrank.plans.extract import (
    DEFAULT_AS_OF,
    DEFAULT_SEED,
    LISTING_COLUMNS,
    export_sample,
    incremental_batch_from,
    load_sample,
    scoring_input,
)
from stockrank.plans.quality import quality_report_frame, validate_frame
from stockrank.plans.reports import run_metric_rows, snapshot_rows
from stockrank.plans.scoring_jobs import (
    apply_scoring_state,
    fit_scoring_state,
    imputed_strategy_scores,
    summarize_strategies,
)
from stockrank.sources.keyed import KeyedTable
from stockrank.sources.sinks import (
    append_partitioned,
    cut_lineage,
    read_back,
    overwrite_partitions,
    read_csv,
    run_clock,
    run_folder,
    stamp_run,
    try_read_parquet,
    write_clustered,
    write_csv,
)
from stockrank.sources.tables import LISTING_FEED_SCHEMA, read_table, table_path

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """The input failed a critical validation check."""


def _folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else run_folder(spark, job)


def load_score_save(
    spark: SparkSession, data_dir: str, limit: int = 10000, seed: int = DEFAULT_SEED, output_dir: str | None = None
) -> DataFrame:
    """Sample offers with demand, score them, replace the scores table, report the top ten."""
    folder = _folder(spark, "load_score_save", output_dir)
    table = f"{folder}/part_scores"
    pop = load_sample(spark, data_dir, limit, seed)
    scored = score_population(pop)
    stamped = stamp_run(scored, run_clock(), PIPELINE_VERSION)
    cols = [
        "listing_id", "pn", "inventory", "leadtime_weeks", "moq", "source_type", "demand_all_time", "demand_index",
        "availability_score", "base_score", "boosted_score", "priority_score", "score_percentile", "processed_at",
        "pipeline_version",
    ]
    stamped.select(*cols).write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    for r in written.orderBy(F.col("priority_score").desc(), "pn").limit(10).collect():
        log.info("top part %s score %.2f", r["pn"], r["priority_score"])
    return written


def daily_scoring_run(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    batch_id: str | None = None,
    output_dir: str | None = None,
    environment: str = "production",
) -> DataFrame:
    """Validate, score the recent population, and write scores, history, metrics and quality report."""
    folder = _folder(spark, "daily_scoring_run", output_dir)
    started = run_clock()
    population = written_once(scoring_input(spark, data_dir, as_of))
    check = validate_frame(population).first()
    report = quality_report_frame(population, batch_id, started)
    report.withColumn("report_date", utc_date("report_timestamp")).write.mode("append").partitionBy(
        "report_date"
    ).parquet(f"{folder}/data_quality_reports")
    if not check["is_valid"]:
            raise ValidationError(f"critical validation issues: {list(check['issue_types'])}")

    scored = score_population(population, stored=True)
    stamped = stamp_run(scored, started, PIPELINE_VERSION, batch_id)
    append_partitioned(
        stamped.withColumn("processed_date", utc_date("processed_at")), f"{folder}/part_scores", ["processed_date"]
    )
    written = spark.read.parquet(f"{folder}/part_scores").where(F.col("processed_at") == F.lit(started))

    # The day's snapshot covers all its runs, so that a smaller second run removes no part.
    today = spark.read.parquet(f"{folder}/part_scores").where(F.col("processed_date") == F.lit(started.date()))
    overwrite_partitions(snapshot_rows(today), f"{folder}/part_scores_history", ["snapshot_date"])
    finished = run_clock()
    metrics = run_metric_rows(written).withColumns(
        {
            "run_id": F.lit(f"run-{started.strftime('%Y%m%dT%H%M%S')}"),
            "environment": F.lit(environment),
            "processing_duration_seconds": F.lit((finished - started).total_seconds()),
            "config_version": F.lit(None).cast("string"),
            "run_date": utc_date("run_timestamp"),
        }
    )
    append_partitioned(metrics, f"{folder}/scoring_metrics", ["run_date"])
    return written.select(
        "pn", "pn_clean", "category", "source_type", "base_score", "priority_score", "score_percentile",
        "processed_at", "batch_id", "pipeline_version",
    )


def _daily_offers(listings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Newest valid offer per (score_date, pn) for every day in [start, end].

    Each day's population is the newest offer of the 30 days up to that day.
    Offers are first reduced to the best per (pn, offer day). Each of those
    counts until the part's next offer day, for 30 days at most, and is spread
    over exactly these days.
    """
    lo = utc_day_start(start, 29)
    hi = utc_day_start(end, -1)
    offers = listings.where(
        F.col("pn").isNotNull()
        & (F.col("pn") != "")
        & (F.col("inventory") >= 0)
        & (F.col("timestamp") >= F.lit(lo))
        & (F.col("timestamp") < F.lit(hi))
    ).withColumn("_day", utc_date("timestamp"))
    payload = [*LISTING_COLUMNS[1:], "pricing", "timestamp", "listing_id"]
    per_day = keep_best(offers, ["pn", "_day"], [F.col("timestamp"), F.col("listing_id")], payload)
    # At most one row per part and day, so this window is small per key.
    following = F.lead("_day").over(Window.partitionBy("pn").orderBy("_day"))
    last = F.least(F.date_add("_day", 29), F.coalesce(F.date_sub(following, 1), F.lit(end)), F.lit(end))
    first = F.greatest(F.col("_day"), F.lit(start))
    ranged = per_day.withColumn("_last", last)
    return ranged.where(first <= F.col("_last")).withColumn("score_date", F.explode(F.sequence(first, F.col("_last")))).drop("_day", "_last")


def _daily_demand(demand: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Current demand version per (pn, day) for every day in [start, end].

    Versions are first reduced to the best per (pn, creation day); each is
    valid from its day until the next version's day, and is spread over
    exactly those days, so the offers join it on (pn, day) with no range
    condition.
    """
    d = demand.where(
        F.col("pn").isNotNull() & (F.col("demand_all_time") >= 0) & (F.col("created_at") < F.lit(utc_day_start(end, -1)))
    ).withColumns({"_from": utc_date("created_at"), "demand_index": demand_index_from_json()})
    per_day = keep_best(
        d,
        ["pn", "_from"],
        [F.col("created_at"), F.col("demand_all_time"), F.col("demand_index"), F.col("demand_totals")],
        ["demand_all_time", "demand_index"],
    )
    # Versions per part are few (at most one per day), so this window is small per key.
    nxt = Window.partitionBy("pn").orderBy("_from")
    ranged = per_day.withColumn("_until", F.lead("_from").over(nxt))
    first_day = F.greatest(F.col("_from"), F.lit(start))
    last_day = F.least(F.coalesce(F.date_sub(F.col("_until"), 1), F.lit(end)), F.lit(end))
    return (
        ranged.where(first_day <= last_day)
        .withColumn("score_date", F.explode(F.sequence(first_day, last_day)))
        .select("pn", "score_date", "demand_all_time", "demand_index")
    )


def backfill_population(listings: DataFrame, demand: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Scoring population of every day in [start, end], keyed by score_date."""
    offers = _daily_offers(listings, start, end)
    joined = offers.join(_daily_demand(demand, start, end), ["pn", "score_date"], "left")
    return joined.select(
        "score_date",
        "pn",
        "pn_clean",
        "desc",
        "category",
        "manuf",
        "inventory",
        leadtime_weeks().alias("leadtime_weeks"),
        "moq",
        "source_type",
        "datasheet",
        first_price_from_json().alias("first_price"),
        F.coalesce("demand_all_time", F.lit(0).cast("bigint")).alias("demand_all_time"),
        F.coalesce("demand_index", F.lit(0.0)).alias("demand_index"),
    )


def score_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    start="2026-10-01",
    end="2026-12-31",
    output_dir: str | None = None,
    days_per_commit: int = 31,
) -> DataFrame:
    """Score each day as its own population, one partition per day, resumable.

    Days already recorded in the manifest are skipped; the others are scored,
    written and recorded in groups of ``days_per_commit`` days. After a stop
    only the group at work is redone; its partitions are overwritten whole.
    """
    folder = output_dir.rstrip("/") if output_dir else f"{run_folder(spark, 'score_daily_backfill')}"
    table, manifest = f"{folder}/daily_scores", f"{folder}/_manifest"
    start_d, end_d = as_date(start), as_date(end)
    done_df = try_read_parquet(spark, manifest)
    done = {r["score_date"] for r in done_df.collect()} if done_df is not None else set()
    days = [start_d + dt.timedelta(days=i) for i in range((end_d - start_d).days + 1)]
    todo = [d for d in days if d not in done]
    for i in range(0, len(todo), days_per_commit):
        group = todo[i : i + days_per_commit]
        pop = backfill_population(
            read_table(spark, data_dir, "part_listings"), read_table(spark, data_dir, "part_demand"), min(group), max(group)
        ).where(F.col("score_date").isin(group))
        scored = score_population(pop, ScoringConfig(), ["score_date"])
        overwrite_partitions(scored.select("score_date", "pn", "priority_score", "score_percentile"), table, ["score_date"])
        written_days = spark.createDataFrame([(d,) for d in group], "score_date date")
        written_days.coalesce(1).write.mode("append").parquet(manifest)
    result = try_read_parquet(spark, table)
    if result is None:
        return spark.createDataFrame([], "score_date date, pn string, priority_score double, score_percentile double")
    return result.where(F.col("score_date").between(F.lit(start_d), F.lit(end_d))).select(
        "score_date", "pn", "priority_score", "score_percentile"
    )


def incremental_rescore(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Rescore parts changed since yesterday on the full run's scale and append them."""
    folder = _folder(spark, "incremental_rescore", output_dir)
    stats, ranges = fit_scoring_state(scoring_input(spark, data_dir, as_of))
    stats.write.mode("overwrite").parquet(f"{folder}/scaling_stats")
    ranges.write.mode("overwrite").parquet(f"{folder}/score_range")
    saved_stats = spark.read.parquet(f"{folder}/scaling_stats")
    saved_range = spark.read.parquet(f"{folder}/score_range")
    changed = incremental_batch_from(
        read_table(spark, data_dir, "part_listings"), read_table(spark, data_dir, "part_demand"), as_of, limit=None
    )
    stamp = run_clock()
    rows = apply_scoring_state(changed, saved_stats, saved_range).select(
        "pn", "base_score", "boosted_score", "priority_score"
    )
    stamp_run(rows, stamp, PIPELINE_VERSION).drop("batch_id").write.mode("append").parquet(f"{folder}/part_scores")
    return spark.read.parquet(f"{folder}/part_scores").where(F.col("processed_at") == F.lit(stamp)).select(
        "pn", "base_score", "boosted_score", "priority_score", "processed_at", "pipeline_version"
    )


def gated_score_write(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, min_quality: float = 75.0, output_dir: str | None = None
) -> DataFrame:
    """Write scores only when the input's quality report passes ``min_quality``.

    The quality report is stored in every case; on failure nothing else is
    written and the report records why.
    """
    folder = _folder(spark, "gated_score_write", output_dir)
    population = written_once(scoring_input(spark, data_dir, as_of))
    report = quality_report_frame(population, None)
    passed = F.col("quality_score") >= min_quality
    reason = F.concat(F.lit("quality score "), F.col("quality_score").cast("string"), F.lit(f" is below {min_quality}"))
    report = cut_lineage(
        report.withColumns(
            {"min_quality": F.lit(float(min_quality)), "scores_written": passed, "reason": F.when(~passed, reason)}
        ),
        "gate",
    )
    report.write.mode("append").parquet(f"{folder}/data_quality_reports")
    decision = report.first()
    if not decision["scores_written"]:
        log.warning("%s: scores not written", decision["reason"])
        return spark.createDataFrame([], "pn string, priority_score double, score_percentile double")
    scored = score_population(population, stored=True).select("pn", "priority_score", "score_percentile")
    scored.write.mode("overwrite").parquet(f"{folder}/part_scores")
    return spark.read.parquet(f"{folder}/part_scores")


def partition_score_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored scores as a day-partitioned table clustered on category, source and authorisation."""
    folder = _folder(spark, "partition_score_tables", output_dir)
    scores = read_table(spark, data_dir, "score_log").withColumn("processed_date", utc_date("processed_at"))
    write_clustered(scores, f"{folder}/part_scores", "processed_date", ["category", "source_type", "is_authorized"])
    back = read_back(spark, f"{folder}/part_scores", scores.schema)
    return back.select("processed_date", "pn", "category", "source_type", "is_authorized", "priority_score", "processed_at")


def dedupe_listings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the offer table with each delivery id once."""
    folder = _folder(spark, "dedupe_listings", output_dir)
    cols = ["listing_id", "pn", "pn_clean", "inventory", "leadtime", "moq", "source_type", "timestamp", "ingested_at"]
    unique = one_row_per_id(read_table(spark, data_dir, "part_listings"))
    unique.write.mode("overwrite").parquet(f"{folder}/part_listings")
    return spark.read.parquet(f"{folder}/part_listings").select(*cols)


FEED_OUTPUT = ["feed_file", "line_no", "pn", "pn_clean", "inventory", "moq", "leadtime", "leadtime_weeks", "source_type", "datasheet", "timestamp"]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed feed lines with a quarantine reason (NULL for accepted lines)."""
    lines = feed.dropDuplicates(["feed_file", "line_no"])
    parsed = lines.withColumns({"_inv": strict_integer("inventory"), "_moq": strict_decimal("moq")})
    reason = (
        F.when(F.col("pn").isNull() | (F.col("pn") == ""), F.lit("missing_pn"))
        .when(F.col("_inv.failed"), F.lit("bad_inventory"))
        .when(F.col("_moq.failed"), F.lit("bad_moq"))
    )
    return parsed.select(
        "feed_file",
        "line_no",
        "pn",
        "pn_clean",
        F.col("_inv.value").alias("inventory"),
        F.col("_moq.value").alias("moq"),
        "leadtime",
        leadtime_weeks().alias("leadtime_weeks"),
        "source_type",
        "datasheet",
        "timestamp",
        "desc",
        "category",
        "manuf",
        F.col("inventory").alias("raw_inventory"),
        F.col("moq").alias("raw_moq"),
        reason.alias("reason"),
    )


def feed_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw feed lines into typed offers; unparseable lines go to quarantine with a reason."""
    folder = _folder(spark, "feed_ingest", output_dir)
    feed = spark.read.schema(LISTING_FEED_SCHEMA).parquet(table_path(data_dir, "listing_feed"))
    parsed = cut_lineage(parse_feed(feed), "parsed_feed")
    parsed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/quarantine")
    parsed.where(F.col("reason").isNull()).select(*FEED_OUTPUT).write.mode("overwrite").parquet(f"{folder}/offers")
    return spark.read.parquet(f"{folder}/offers")


MERGE_COLUMNS = ["pn", "listing_id", "inventory", "leadtime", "moq", "source_type", "timestamp"]


def merge_latest_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches_per_merge: int = 31
) -> DataFrame:
    """Current offer per pn, merged from daily arrival batches; resumes after a stop.

    Batches are the UTC days of ingested_at, merged in order,
    ``batches_per_merge`` at a time. A merged day is recorded with its number of
    rows and merged again when that number has changed, however old the day is:
    an older offer never replaces a newer one, so the rows merged before change
    nothing.
    """
    folder = _folder(spark, "merge_latest_listings", output_dir)
    table = KeyedTable(spark, folder, ["pn"], [F.col("timestamp"), F.col("listing_id")], MERGE_COLUMNS)
    rows = read_table(spark, data_dir, "part_listings").where(F.col("pn").isNotNull())
    counts = {r["day"]: f"{r['day']}:{r['count']}" for r in rows.groupBy(utc_date("ingested_at").alias("day")).count().collect()}
    merged = table.merged()
    days = sorted(d for d, name in counts.items() if name not in merged)
    for i in range(0, len(days), batches_per_merge):
        group = days[i : i + batches_per_merge]
        arrived = F.col("ingested_at")
        span = (arrived >= F.lit(utc_day_start(group[0], 0))) & (arrived < F.lit(utc_day_start(group[-1], -1)))
        table.merge(rows.where(span & utc_date("ingested_at").isin(group)), [counts[d] for d in group])
    current = table.read()
    if current is None:
        return spark.createDataFrame([], rows.select(*MERGE_COLUMNS).schema)
    return current.select(*MERGE_COLUMNS)


DEMAND_COLUMNS = ["pn", "demand_all_time", "demand_totals", "created_at"]


def demand_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None, batch: str = "part_demand") -> DataFrame:
    """Keyed current-demand table: newest version per pn. Every run merges all rows, which changes nothing for those merged before."""
    folder = _folder(spark, "demand_upsert", output_dir)
    order = [F.col("created_at"), F.col("demand_all_time"), F.col("demand_totals")]
    table = KeyedTable(spark, folder, ["pn"], order, DEMAND_COLUMNS)
    rows = read_table(spark, data_dir, "part_demand").where(F.col("pn").isNotNull())
    table.merge(rows, [batch])
    return table.read().select(*DEMAND_COLUMNS)


CSV_SCORE_COLUMNS = ["pn", "inventory", "leadtime_weeks", "moq", "source_type", "demand_all_time"]


def score_csv_strategies(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Offline scoring of an exported CSV under the three preset strategies.

    Reads with a header and inferred types, warns about price columns, writes
    one CSV of side-by-side scores ordered by the balanced score, and logs a
    summary per strategy.
    """
    raw = read_csv(spark, csv_path)
    priced = [c for c in raw.columns if "price" in c.lower()]
    if priced:
        warnings.warn(f"price columns present and not used: {priced}", stacklevel=2)
    typed = raw.withColumns(
        {
            "inventory": F.col("inventory").cast("bigint"),
            "leadtime_weeks": F.col("leadtime_weeks").cast("bigint"),
            "moq": F.col("moq").cast("double"),
            "demand_all_time": F.col("demand_all_time").cast("bigint"),
        }
    )
    typed = written_once(typed)
    scores = imputed_strategy_scores(typed)
    out = typed.select(*CSV_SCORE_COLUMNS).join(scores, "pn", "left").orderBy(
        F.col("balanced_score").desc(), F.col("pn")
    )
    write_csv(out, output_path)
    result = read_csv(spark, output_path, schema=out.schema)
    long = result.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("set_name"), F.col(f"{s}_score").alias("priority_score"))
                    for s in ("balanced", "demand_focused", "availability_focused")
                ]
            )
        )
    )
    for r in summarize_strategies(long).collect():
        log.info(
            "%s: mean %.2f min %.2f max %.2f above 80: %d",
            r["set_name"], r["mean_score"] or 0, r["min_score"] or 0, r["max_score"] or 0, r["above_80"],
        )
    return result.orderBy(F.col("balanced_score").desc(), F.col("pn"))


def csv_strategy_scores(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED, output_dir: str | None = None
) -> DataFrame:
    """Export a sample as CSV, then score it offline under the three preset strategies."""
    folder = _folder(spark, "csv_strategy_scores", output_dir)
    export_sample(spark, data_dir, as_of, seed, output_dir=f"{folder}/export")
    return score_csv_strategies(spark, f"{folder}/export", f"{folder}/strategy_scores")

