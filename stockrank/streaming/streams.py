"""Continuous jobs over the offer, demand and score streams.

Each job reads a table as a stream with its declared schema, keeps its
state in Spark's state store (deduplication or a grouped aggregate in update
mode) and writes every micro-batch with ``foreachBatch`` into a table under
the run folder. Writes are keyed by the micro-batch id, so a batch replayed
after a restart replaces its own output and the checkpoint makes the query
resume where it stopped: rows are neither lost nor repeated.

``trigger(availableNow=True)`` processes what has arrived and stops, which
is how a scheduled run drains a source; a long-running deployment uses a
processing-time trigger with the same code.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.config import ScoringConfig
from stockrank.functions.columns import leadtime_weeks, utc_date
from stockrank.plans.extract import DEFAULT_AS_OF, current_demand, scoring_input
from stockrank.plans.reports import daily_figures, report_of_days
from stockrank.plans.scoring_jobs import apply_scoring_state, fit_scoring_state
from stockrank.sources.keyed import KeyedTable
from stockrank.operators.scoring import collect_stats
from stockrank.sources.sinks import cut_lineage, read_back, run_folder, try_read_parquet
from stockrank.sources.tables import (
    PART_LISTINGS_SCHEMA,
    is_directory,
    read_table,
    schema_mismatch,
    stream_file_arrivals,
    stream_table,
)

# Saved scoring state: fitted quartiles per feature and the boosted score range.
STATS_SCHEMA = "feature string, q1 double, median double, q3 double, scale double, rows bigint"
RANGE_SCHEMA = "_score_min double, _score_max double"
SCORED_OFFER_SCHEMA = "listing_id bigint, pn string, base_score double, boosted_score double, priority_score double, _batch bigint"

# Files per micro-batch: a backlog is worked off in few, large batches.
FILES_PER_BATCH = 1000


def unique_offers(stream: DataFrame) -> DataFrame:
    """Drop re-delivered offers, however late a copy arrives.

    The state holds every delivery id seen, so a long-running stream should use
    the RocksDB state store, which keeps it on disk.
    """
    return stream.dropDuplicates(["listing_id"])


def _folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else run_folder(spark, job)


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Run a streaming query over everything available, then stop."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def append_batch(path: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer that replaces only its own batch's partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(path)
        )

    return write


def current_rows(table: KeyedTable, stream: DataFrame) -> DataFrame:
    """The keyed table's rows, or no rows (with the stream's schema) before the first batch."""
    rows = table.read()
    if rows is None:
        return table.spark.createDataFrame([], stream.schema)
    return rows


def upsert_batch(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer merging updated keys into a keyed table once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.is_merged(tag):
            return
        table.merge(batch, [tag])

    return write


INGEST_COLUMNS = ["listing_id", "pn", "pn_clean", "inventory", "leadtime", "moq", "source_type", "timestamp", "ingested_at"]


def stream_listing_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Offers into an append-only table, re-deliveries once, unusable rows quarantined.

    Two chained streams. The first watches for new offer files, checks each
    file's schema against the declared one, records files that do not match
    as rejected, and copies the rows of matching files, read with the
    declared schema, to a landing folder. The second streams the landing
    folder, drops re-delivered rows by listing_id in the state store, and
    appends accepted rows and quarantined rows (missing or empty pn, with a
    reason) per micro-batch.
    """
    folder = _folder(spark, "stream_listing_ingest", output_dir)
    landing, rejected = f"{folder}/landing", f"{folder}/rejected_files"
    offers_path, quarantine_path = f"{folder}/offers", f"{folder}/quarantine"

    def gate(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        checked = [(p, schema_mismatch(spark, p, PART_LISTINGS_SCHEMA)) for p in paths]
        bad = [(p, why) for p, why in checked if why]
        good = [p for p, why in checked if not why]
        if bad:
            append_batch(rejected)(spark.createDataFrame(bad, "path string, reason string"), batch_id)
        if good:
            spark.read.schema(PART_LISTINGS_SCHEMA).parquet(*good).write.mode("overwrite").parquet(
                f"{landing}/batch={batch_id}"
            )

    drain(stream_file_arrivals(spark, data_dir, "part_listings"), gate, f"{folder}/_checkpoint_files")

    landed = (
        spark.readStream.schema(PART_LISTINGS_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(landing)
    )
    unique = unique_offers(landed).select(*INGEST_COLUMNS)
    write_offers = append_batch(offers_path)
    write_quarantine = append_batch(quarantine_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = F.col("pn").isNull() | (F.col("pn") == "")
        write_quarantine(
            batch.where(bad).withColumn("reason", F.when(F.col("pn").isNull(), "missing_pn").otherwise("empty_pn")),
            batch_id,
        )
        write_offers(batch.where(~bad), batch_id)
        batch.unpersist()

    if try_read_parquet(spark, landing) is not None or is_directory(spark, landing):
        drain(unique, handle, f"{folder}/_checkpoint")
    offers = try_read_parquet(spark, offers_path)
    if offers is None:
        return spark.createDataFrame([], PART_LISTINGS_SCHEMA).select(*INGEST_COLUMNS)
    return offers.select(*INGEST_COLUMNS)


CURRENT_OFFER_COLUMNS = ["pn", "listing_id", "inventory", "leadtime", "moq", "source_type", "timestamp"]


def stream_latest_listing(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current offer per pn from the offer stream; late and repeated rows never win wrongly."""
    folder = _folder(spark, "stream_latest_listing", output_dir)
    order = [F.col("timestamp"), F.col("listing_id")]
    table = KeyedTable(spark, f"{folder}/current", ["pn"], order, CURRENT_OFFER_COLUMNS)
    stream = stream_table(spark, data_dir, "part_listings", max_files_per_trigger=FILES_PER_BATCH).where(F.col("pn").isNotNull())
    drain(stream.select(*CURRENT_OFFER_COLUMNS), upsert_batch(table), f"{folder}/_checkpoint")
    return current_rows(table, stream).select(*CURRENT_OFFER_COLUMNS)


def stream_daily_offer_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Offers, active parts and in-stock offers per offer day, late offers included."""
    folder = _folder(spark, "stream_daily_offer_counts", output_dir)
    offers_table = KeyedTable(
        spark, f"{folder}/offer_counts", ["offer_date"], [F.col("offers"), F.col("in_stock_offers")], ["offer_date", "offers", "in_stock_offers"]
    )
    parts_table = KeyedTable(spark, f"{folder}/part_counts", ["offer_date"], [F.col("parts")], ["offer_date", "parts"])
    src = stream_table(spark, data_dir, "part_listings", max_files_per_trigger=FILES_PER_BATCH).where(F.col("timestamp").isNotNull())
    day = F.window("timestamp", "1 day")
    offers = (
        unique_offers(src)
        .groupBy(day.alias("w"))
        .agg(F.count(F.lit(1)).alias("offers"), F.count_if(F.col("inventory") > 0).alias("in_stock_offers"))
        .select(utc_date(F.col("w.start")).alias("offer_date"), "offers", "in_stock_offers")
    )
    parts = (
        src.where(F.col("pn").isNotNull())
        .withColumn("w", day)
        .dropDuplicates(["w", "pn"])
        .groupBy("w")
        .agg(F.count(F.lit(1)).alias("parts"))
        .select(utc_date(F.col("w.start")).alias("offer_date"), "parts")
    )
    drain(offers, upsert_batch(offers_table), f"{folder}/_checkpoint_offers", mode="update")
    drain(parts, upsert_batch(parts_table), f"{folder}/_checkpoint_parts", mode="update")
    o = current_rows(offers_table, offers)
    p = current_rows(parts_table, parts)
    joined = o.join(p, "offer_date", "left")
    return joined.select(
        "offer_date",
        F.col("offers").cast("bigint").alias("offers"),
        F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
        F.col("in_stock_offers").cast("bigint").alias("in_stock_offers"),
    )


def stream_changed_parts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per UTC day, the part numbers whose offers or demand changed that day.

    The streams keep no state: each micro-batch is merged into a table keyed by
    day, part and source of the change, so a change counts for its own day
    however late it arrives.
    """
    folder = _folder(spark, "stream_changed_parts", output_dir)
    keys = ["change_date", "pn", "source"]
    table = KeyedTable(spark, f"{folder}/changes", keys, [F.col("changed")], [*keys, "changed"])

    def changes(name: str, source: str, time: str) -> DataFrame:
        rows = stream_table(spark, data_dir, name, max_files_per_trigger=FILES_PER_BATCH)
        return rows.where(F.col("pn").isNotNull() & F.col(time).isNotNull()).select(
            utc_date(time).alias("change_date"), "pn", F.lit(source).alias("source"), F.lit(True).alias("changed")
        )

    both = changes("part_listings", "listings", "timestamp").unionByName(changes("part_demand", "demand", "created_at"))
    drain(both, upsert_batch(table), f"{folder}/_checkpoint")
    return current_rows(table, both).groupBy("change_date", "pn").agg(
        *[F.max(F.col("source") == s).alias(f"from_{s}") for s in ("listings", "demand")]
    )


DEMAND_COLUMNS = ["pn", "demand_all_time", "demand_totals", "created_at"]


def stream_demand_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current demand version per pn from the demand stream, in any arrival order."""
    folder = _folder(spark, "stream_demand_versions", output_dir)
    order = [F.col("created_at"), F.col("demand_all_time"), F.col("demand_totals")]
    table = KeyedTable(spark, f"{folder}/current", ["pn"], order, DEMAND_COLUMNS)
    stream = stream_table(spark, data_dir, "part_demand", max_files_per_trigger=FILES_PER_BATCH).where(F.col("pn").isNotNull())
    drain(stream.select(*DEMAND_COLUMNS), upsert_batch(table), f"{folder}/_checkpoint")
    return current_rows(table, stream).select(*DEMAND_COLUMNS)


def stream_daily_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily score report kept current as scoring runs append rows.

    The stream keeps exact per-day counts, and the report is rendered from
    the latest rows of each day with the batch report's rounding.
    """
    folder = _folder(spark, "stream_daily_report", output_dir)
    table = KeyedTable(spark, f"{folder}/daily", ["score_date"], [F.col("_rows")], ["score_date", "_rows", "_state"])
    scores = stream_table(spark, data_dir, "score_log", max_files_per_trigger=FILES_PER_BATCH)
    # Per-day state: exact counts and moments in the state store; the row
    # count orders versions, since a day's count only grows.
    daily = scores.groupBy(utc_date("processed_at").alias("score_date")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.struct(*daily_figures()).alias("_state"),
    )
    drain(daily, upsert_batch(table), f"{folder}/_checkpoint", mode="update")
    return report_of_days(current_rows(table, daily).select("score_date", "_state.*"))


def stream_score_apply(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Score each arriving offer on a full run's saved scale."""
    folder = _folder(spark, "stream_score_apply", output_dir)
    stats_path, range_path, out_path = f"{folder}/scaling_stats", f"{folder}/score_range", f"{folder}/scores"
    stats, ranges = fit_scoring_state(scoring_input(spark, data_dir, as_of)) if not (
        is_directory(spark, stats_path) and is_directory(spark, range_path)
    ) else (None, None)
    if stats is not None:
        stats.write.mode("overwrite").parquet(stats_path)
        ranges.write.mode("overwrite").parquet(range_path)
    stats_df = collect_stats(read_back(spark, stats_path, STATS_SCHEMA))
    range_df = collect_stats(read_back(spark, range_path, RANGE_SCHEMA))
    demand = cut_lineage(current_demand(read_table(spark, data_dir, "part_demand")), "current_demand")
    write = append_batch(out_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(demand, "pn", "left").select(
            "listing_id",
            "pn",
            "inventory",
            leadtime_weeks().alias("leadtime_weeks"),
            "moq",
            "source_type",
            "datasheet",
            F.coalesce("demand_all_time", F.lit(0).cast("bigint")).alias("demand_all_time"),
            F.coalesce("demand_index", F.lit(0.0)).alias("demand_index"),
        )
        scored = apply_scoring_state(rows, stats_df, range_df, ScoringConfig())
        write(scored.select("listing_id", "pn", "base_score", "boosted_score", "priority_score"), batch_id)

    stream = (
        stream_table(spark, data_dir, "part_listings", max_files_per_trigger=FILES_PER_BATCH)
        .where(F.col("pn").isNotNull() & (F.col("pn") != "") & (F.col("inventory") >= 0))
    )
    stream = unique_offers(stream)
    drain(stream, handle, f"{folder}/_checkpoint")
    return read_back(spark, out_path, SCORED_OFFER_SCHEMA).select(
        "listing_id", "pn", "base_score", "boosted_score", "priority_score"
    )

