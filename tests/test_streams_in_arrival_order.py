"""Streams fed file by file in arrival order equal the batch results."""
import pytest
from pyspark.sql import functions as F

from stockrank.plans import extract
from stockrank.plans.jobs_sql import DAILY_OFFER_COUNTS
from stockrank.streaming import streams

from helpers import duckdb_rows, rows_of


@pytest.fixture(scope="module")
def arrivals(spark, sf001, tmp_path_factory):
    """The offer table cut into eight files by arrival time, written oldest first."""
    root = str(tmp_path_factory.mktemp("arrivals"))
    offers = spark.read.parquet(f"{sf001}/part_listings.parquet")
    stamps = offers.select(F.unix_micros("ingested_at").alias("u")).approxQuantile("u", [i / 8 for i in range(1, 8)], 0.0)
    bounds = [None, *stamps, None]
    for i in range(8):
        part = offers
        if bounds[i] is not None:
            part = part.where(F.unix_micros("ingested_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros("ingested_at") <= bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(f"{root}/part_listings.parquet")
    for t in ("part_demand",):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    return root


def test_daily_offer_counts_keep_late_offers(spark, sf001, arrivals, out_dir):
    got = streams.stream_daily_offer_counts(spark, arrivals, output_dir=out_dir)
    _, expected = duckdb_rows(sf001, DAILY_OFFER_COUNTS)
    assert rows_of(got) == expected


def test_current_offer_stream_equals_batch(spark, sf001, arrivals, out_dir):
    got = streams.stream_latest_listing(spark, arrivals, output_dir=out_dir)
    batch = extract.latest_per_part(spark, sf001).select(*got.columns)
    assert rows_of(got) == rows_of(batch)


def test_ingest_stream_restarts_without_loss_or_repeats(spark, sf001, arrivals, out_dir):
    got = streams.stream_listing_ingest(spark, arrivals, output_dir=out_dir)
    again = streams.stream_listing_ingest(spark, arrivals, output_dir=out_dir)
    offers = spark.read.parquet(f"{sf001}/part_listings.parquet").where(F.col("pn").isNotNull() & (F.col("pn") != ""))
    assert got.count() == again.count() == offers.select("listing_id").distinct().count()
