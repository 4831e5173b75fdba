"""Jobs that run again after new rows have come."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockrank.plans import extract, jobs, market, scoring_jobs
from stockrank.streaming import streams

from helpers import rows_of


@pytest.fixture()
def growing(spark, sf0001, out_dir):
    """A data folder that holds half of the offers and demand; calling it adds the rest."""
    folder = f"{out_dir}/data"

    def add(first: bool) -> str:
        for name, key in (("part_listings", "listing_id"), ("part_demand", "created_at")):
            rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
            chosen = F.pmod(F.xxhash64(key), F.lit(2)) == (0 if first else 1)
            rows.where(chosen).write.mode("append").parquet(f"{folder}/{name}.parquet")
        return folder

    add(True)
    return lambda: add(False), folder


def test_scores_and_merged_tables_follow_new_rows(spark, sf0001, growing, out_dir):
    add, folder = growing
    merges = {"offers": jobs.merge_latest_listings, "demand": jobs.demand_upsert}
    before = scoring_jobs.score_parts(spark, folder).count()
    for name, job in merges.items():
        job(spark, folder, output_dir=f"{out_dir}/{name}")
    add()
    after = rows_of(scoring_jobs.score_parts(spark, folder))
    assert len(after) > before and after == rows_of(scoring_jobs.score_parts(spark, sf0001))
    demand = merges["demand"](spark, folder, output_dir=f"{out_dir}/demand")
    assert rows_of(demand) == rows_of(jobs.demand_upsert(spark, sf0001, output_dir=f"{out_dir}/whole"))
    # Half of the offers came late, for days that had been merged before.
    offers = merges["offers"](spark, folder, output_dir=f"{out_dir}/offers")
    assert rows_of(offers) == rows_of(extract.latest_per_part(spark, folder).select(offers.columns))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_offers_of_the_last_merged_day_are_not_lost(spark, out_dir):
    schema = "pn string, listing_id bigint, inventory bigint, leadtime string, moq double, source_type string, timestamp timestamp, ingested_at timestamp"
    day = dt.datetime(2026, 12, 1, 8, tzinfo=dt.timezone.utc)
    rows = [(f"P{i}", i, 1, None, None, None, day, day + dt.timedelta(hours=i)) for i in range(4)]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{out_dir}/data/part_listings.parquet")
        found = jobs.merge_latest_listings(spark, f"{out_dir}/data", output_dir=f"{out_dir}/current")
    assert {r["pn"] for r in found.collect()} == {"P0", "P1", "P2", "P3"}


def test_streams_keep_offers_that_are_months_late(spark, sf0001, out_dir, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    offers = spark.read.parquet(f"{sf0001}/part_listings.parquet")
    for days in (0, 60, 75):
        late = offers.withColumns({"timestamp": F.col("timestamp") - F.expr(f"INTERVAL {days} DAYS"), "listing_id": F.col("listing_id") + days * 10**9})
        late.coalesce(1).write.mode("append").parquet(f"{out_dir}/data/part_listings.parquet")
    spark.read.parquet(f"{sf0001}/part_demand.parquet").write.parquet(f"{out_dir}/data/part_demand.parquet")
    every = spark.read.parquet(f"{out_dir}/data/part_listings.parquet")
    valid = every.where("pn is not null and pn != ''")
    assert streams.stream_listing_ingest(spark, f"{out_dir}/data", output_dir=f"{out_dir}/a").count() == valid.select("listing_id").distinct().count()
    changed = streams.stream_changed_parts(spark, f"{out_dir}/data", output_dir=f"{out_dir}/b").where("from_listings")
    dated = every.where("pn is not null and timestamp is not null").select(F.to_date("timestamp"), "pn").distinct()
    assert changed.count() == dated.count()
    scored = streams.stream_score_apply(spark, f"{out_dir}/data", output_dir=f"{out_dir}/c")
    assert scored.count() == valid.where("inventory >= 0").select("listing_id").distinct().count()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_streamed_scores_equal_a_full_run_for_its_own_offers(spark, sf0001, out_dir):
    """An offer that is a part's current one gets the score that the full run gives the part."""
    streamed = streams.stream_score_apply(spark, sf0001, output_dir=out_dir).select("listing_id", "pn", "base_score", "priority_score")
    current = extract.latest_offer_per_part(extract.offers_in_population(extract.read_table(spark, sf0001, "part_listings")), columns=["listing_id"])
    full = scoring_jobs.score_parts(spark, sf0001).select("pn", "base_score", "priority_score")
    assert rows_of(streamed.join(current, ["pn", "listing_id"]).select("pn", "base_score", "priority_score")) == rows_of(full)


def test_backfill_resumes_after_a_stop(spark, sf0001, out_dir, monkeypatch):
    days, done = dict(start="2026-12-20", end="2026-12-23"), []

    def stop_at_third(*args, real=jobs.overwrite_partitions):
        if len(done) == 2:
            raise RuntimeError("stopped")
        done.append(real(*args))

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(jobs, "overwrite_partitions", stop_at_third)
        jobs.score_daily_backfill(spark, sf0001, **days, output_dir=out_dir, days_per_commit=1)
    assert spark.read.parquet(f"{out_dir}/_manifest").count() == 2
    resumed = jobs.score_daily_backfill(spark, sf0001, **days, output_dir=out_dir, days_per_commit=1)
    assert rows_of(resumed) == rows_of(jobs.score_daily_backfill(spark, sf0001, **days, output_dir=f"{out_dir}-fresh"))


def test_price_breaks(spark, out_dir):
    """Made-up ladders with unusable and repeated breaks."""
    now = dt.datetime(2026, 12, 30, tzinfo=dt.timezone.utc)
    offers = [("A", 1, 5, 20.0, now), ("B", 2, 5, None, now), ("C", 3, 5, 1.0, now)]
    spark.createDataFrame(offers, "pn string, listing_id bigint, inventory bigint, moq double, timestamp timestamp").write.parquet(f"{out_dir}/part_listings.parquet")
    ladders = [(1, [(100, 1.0), (1, 4.0), (10, 3.0), (10, 2.0), (0, 0.1), (5, None)]), (2, [(10, 2.0)]), (2, [(10, 2.0)]), (3, None)]
    spark.createDataFrame(ladders, "listing_id bigint, breaks array<struct<qty: bigint, price: double>>").write.parquet(f"{out_dir}/price_ladders.parquet")
    got = {r.pn: (r.break_count, r.entry_price, r.moq_price, r.lowest_price, r.max_discount, r.inv_lowest_price) for r in market.price_break_features(spark, out_dir).collect()}
    assert got == {"A": (3, 4.0, 2.0, 1.0, 0.75, 0.5), "B": (1, 2.0, 2.0, 2.0, 0.0, 1 / 3), "C": (0, None, None, None, None, 1.0)}
