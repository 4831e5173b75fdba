"""Write jobs: what they store, and that reruns and restarts keep it right."""
import datetime as dt
import os

from pyspark.sql import functions as F

from stockrank.operators.scoring import score_population
from stockrank.plans import extract, jobs, scoring_jobs
from stockrank.plans.extract import population_from
from stockrank.plans.reports_sql import DAILY_SNAPSHOT_RANKS
from stockrank.plans import reports
from stockrank.sources.sinks import append_with_backup
from stockrank.streaming import streams

from helpers import duckdb_rows, rows_of


def test_score_history_ranks(spark, odd_dir):
    got = reports.score_history(spark, odd_dir).drop("created_at")
    _, expected = duckdb_rows(odd_dir, DAILY_SNAPSHOT_RANKS)
    assert rows_of(got) == expected


def test_daily_run_writes_scores_history_metrics_and_report(spark, sf0001, out_dir):
    rows = jobs.daily_scoring_run(spark, sf0001, batch_id="b-1", output_dir=out_dir)
    scored = scoring_jobs.score_parts(spark, sf0001).select("pn", "base_score", "priority_score", "score_percentile")
    assert rows_of(rows.select("pn", "base_score", "priority_score", "score_percentile")) == rows_of(scored)
    assert rows.select("processed_at").distinct().count() == 1
    assert {r["batch_id"] for r in rows.select("batch_id").distinct().collect()} == {"b-1"}
    for sub in ("part_scores", "part_scores_history", "scoring_metrics", "data_quality_reports"):
        assert os.path.isdir(os.path.join(out_dir, sub))
    metrics = spark.read.parquet(f"{out_dir}/scoring_metrics").first()
    assert metrics["total_parts_processed"] == rows.count()
    history = spark.read.parquet(f"{out_dir}/part_scores_history")
    assert history.count() == rows.count()


def test_backfill_equals_per_day_scoring_and_resumes(spark, sf0001, out_dir):
    start, end = "2026-12-20", "2026-12-24"
    first = jobs.score_daily_backfill(spark, sf0001, start="2026-12-20", end="2026-12-22", output_dir=out_dir)
    assert first.select("score_date").distinct().count() == 3
    full = jobs.score_daily_backfill(spark, sf0001, start=start, end=end, output_dir=out_dir)
    listings = spark.read.parquet(f"{sf0001}/part_listings.parquet")
    demand = spark.read.parquet(f"{sf0001}/part_demand.parquet")
    for i in range(5):
        d = dt.date(2026, 12, 20) + dt.timedelta(days=i)
        cutoff = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        pop = population_from(listings, demand, as_of=d + dt.timedelta(days=1), offers_before=cutoff, created_before=cutoff)
        expected = score_population(pop).select("pn", "priority_score", "score_percentile")
        got = full.where(F.col("score_date") == F.lit(d)).select("pn", "priority_score", "score_percentile")
        assert rows_of(got) == rows_of(expected)
    uninterrupted = jobs.score_daily_backfill(spark, sf0001, start=start, end=end, output_dir=f"{out_dir}-fresh")
    assert rows_of(full) == rows_of(uninterrupted)


def test_incremental_rescore_appends_saved_scale_rows(spark, sf0001, out_dir):
    got = jobs.incremental_rescore(spark, sf0001, output_dir=out_dir)
    expected = scoring_jobs.apply_saved_scaling(spark, sf0001)
    assert rows_of(got.select("pn", "base_score", "boosted_score", "priority_score")) == rows_of(expected)
    again = jobs.incremental_rescore(spark, sf0001, output_dir=out_dir)
    assert spark.read.parquet(f"{out_dir}/part_scores").count() == got.count() + again.count()
    assert os.path.isdir(f"{out_dir}/scaling_stats") and os.path.isdir(f"{out_dir}/score_range")


def test_gated_write(spark, sf0001, out_dir):
    passed = jobs.gated_score_write(spark, sf0001, output_dir=out_dir)
    assert passed.count() == extract.scoring_input(spark, sf0001).count()
    blocked = jobs.gated_score_write(spark, sf0001, min_quality=101, output_dir=f"{out_dir}-blocked")
    assert blocked.count() == 0
    assert not os.path.exists(f"{out_dir}-blocked/part_scores")
    why = spark.read.parquet(f"{out_dir}-blocked/data_quality_reports").collect()
    assert len(why) == 1 and not why[0]["scores_written"] and "below 101" in why[0]["reason"]


def test_append_with_backup_keeps_rows_and_accepts_columns(spark, out_dir):
    table = f"{out_dir}/scores"
    spark.createDataFrame([("A", 1.0), ("A", 1.0)], "pn string, priority_score double").write.parquet(table)
    inc = spark.createDataFrame([("B", 2.0, "x")], "pn string, priority_score double, batch_id string")
    backup, after = append_with_backup(spark, inc, table, f"{out_dir}/backups")
    assert spark.read.parquet(backup).count() == 2
    got = sorted((r["pn"], r["priority_score"], r["batch_id"]) for r in after.collect())
    assert got == [("A", 1.0, None), ("A", 1.0, None), ("B", 2.0, "x")]


def test_load_score_save_replaces_table(spark, sf0001, out_dir):
    first_count = jobs.load_score_save(spark, sf0001, limit=200, seed=3, output_dir=out_dir).count()
    b = jobs.load_score_save(spark, sf0001, limit=200, seed=3, output_dir=out_dir)
    assert first_count == b.count() == spark.read.parquet(f"{out_dir}/part_scores").count()
    expected = score_population(extract.load_sample(spark, sf0001, 200, 3))
    assert rows_of(b.select("listing_id", "pn", "priority_score", "score_percentile")) == rows_of(
        expected.select("listing_id", "pn", "priority_score", "score_percentile")
    )


def test_export_and_offline_strategy_scores(spark, sf001, out_dir):
    exported = extract.export_sample(spark, sf001, seed=9, first_draw=2000, final_draw=300, output_dir=f"{out_dir}/csv")
    assert exported.count() == 300 and exported.select("pn").distinct().count() == 300
    written = extract.export_sample_rows(spark, sf001, seed=9, first_draw=2000, final_draw=300)
    assert rows_of(exported) == rows_of(written)
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out_dir}/csv")
    assert raw.count() == 300
    scores = jobs.score_csv_strategies(spark, f"{out_dir}/csv", f"{out_dir}/scores")
    from stockrank.config import preset
    from stockrank.plans.scoring_jobs import score_imputed_frame

    typed = exported.select(*[c for c in exported.columns])
    for name in ("balanced", "demand_focused", "availability_focused"):
        direct = score_imputed_frame(typed, preset(name)).select("pn", "priority_score")
        assert rows_of(scores.select("pn", f"{name}_score")) == rows_of(direct)
    ordered = [r["balanced_score"] for r in scores.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_keyed_merges_are_idempotent_and_resume(spark, sf0001, out_dir):
    one_by_one = jobs.merge_latest_listings(spark, sf0001, output_dir=f"{out_dir}/a", batches_per_merge=20)
    all_at_once = jobs.merge_latest_listings(spark, sf0001, output_dir=f"{out_dir}/b")
    rerun = jobs.merge_latest_listings(spark, sf0001, output_dir=f"{out_dir}/b")
    assert rows_of(one_by_one) == rows_of(all_at_once) == rows_of(rerun)
    d1 = jobs.demand_upsert(spark, sf0001, output_dir=f"{out_dir}/d")
    d2 = jobs.demand_upsert(spark, sf0001, output_dir=f"{out_dir}/d", batch="again")
    assert rows_of(d1) == rows_of(d2)


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001, out_dir):
    first = streams.stream_listing_ingest(spark, sf0001, output_dir=out_dir)
    second = streams.stream_listing_ingest(spark, sf0001, output_dir=out_dir)
    assert first.count() == second.count() == first.select("listing_id").distinct().count()
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantined.where(F.col("pn").isNotNull() & (F.col("pn") != "")).count() == 0


def test_stream_scores_match_batch_scale(spark, sf0001, out_dir):
    got = streams.stream_score_apply(spark, sf0001, output_dir=out_dir)
    offers = spark.read.parquet(f"{sf0001}/part_listings.parquet").where(
        F.col("pn").isNotNull() & (F.col("pn") != "") & (F.col("inventory") >= 0)
    )
    assert got.count() == offers.select("listing_id").distinct().count()
    assert got.select("listing_id").distinct().count() == got.count()
    assert got.where(F.col("priority_score") < 0).count() == 0


def test_stream_ingest_rejects_files_with_another_schema(spark, sf0001, out_dir):
    data = f"{out_dir}/data"
    good = spark.read.parquet(f"{sf0001}/part_listings.parquet")
    good.write.parquet(f"{data}/part_listings.parquet")
    # A made-up drop whose stock column arrives as text: the whole file must be rejected.
    bad = good.limit(5).withColumn("inventory", F.col("inventory").cast("string"))
    bad.write.mode("append").parquet(f"{data}/part_listings.parquet")
    got = streams.stream_listing_ingest(spark, data, output_dir=f"{out_dir}/run")
    rejected = spark.read.parquet(f"{out_dir}/run/rejected_files").collect()
    assert len(rejected) == 1 and "inventory" in rejected[0]["reason"]
    valid = good.where(F.col("pn").isNotNull() & (F.col("pn") != ""))
    assert got.count() == valid.select("listing_id").distinct().count()


def test_history_metrics_and_report_writers(spark, sf0001, out_dir):
    h1 = reports.write_score_history(spark, sf0001, output_dir=out_dir)
    n = h1.count()
    h2 = reports.write_score_history(spark, sf0001, output_dir=out_dir)
    assert h2.count() == n
    m = reports.write_run_metrics(spark, sf0001, output_dir=out_dir)
    assert m.count() == reports.run_metrics(spark, sf0001).count()
    from stockrank.plans import quality

    q = quality.write_quality_report(spark, sf0001, batch_id="b", output_dir=out_dir)
    q2 = quality.write_quality_report(spark, sf0001, batch_id="b", output_dir=out_dir)
    assert q.count() == q2.count() == 1 and q.first()["report_id"] != q2.first()["report_id"]
    assert spark.read.parquet(f"{out_dir}/data_quality_reports").count() == 2
    again = reports.write_run_metrics(spark, sf0001, output_dir=out_dir)
    assert again.count() == m.count()


def test_daily_run_stops_on_critical_issue(spark, sf0001, out_dir):
    import pytest

    # No offers fall in the 30 days before this date, so the population is empty.
    with pytest.raises(jobs.ValidationError):
        jobs.daily_scoring_run(spark, sf0001, as_of="2030-01-01", output_dir=out_dir)
    report = spark.read.parquet(f"{out_dir}/data_quality_reports").first()
    assert report["total_rows"] == 0 and report["quality_score"] == 75.0
    assert not os.path.exists(f"{out_dir}/part_scores")


def test_streams_over_an_empty_table(spark, sf0001, out_dir):
    data = f"{out_dir}/data"
    spark.read.parquet(f"{sf0001}/part_listings.parquet").limit(0).write.parquet(f"{data}/part_listings.parquet")
    spark.read.parquet(f"{sf0001}/part_demand.parquet").limit(0).write.parquet(f"{data}/part_demand.parquet")
    assert streams.stream_latest_listing(spark, data, output_dir=f"{out_dir}/a").count() == 0
    assert streams.stream_daily_offer_counts(spark, data, output_dir=f"{out_dir}/b").count() == 0
    assert streams.stream_changed_parts(spark, data, output_dir=f"{out_dir}/c").count() == 0
    assert streams.stream_demand_versions(spark, data, output_dir=f"{out_dir}/d").count() == 0
