"""Samples, approximate statistics and quality counts against brute force."""
import duckdb
import pytest
from pyspark.sql import functions as F

from stockrank.plans import extract, quality, scoring_jobs
from stockrank.plans.extract_sql import DEMAND_INDEX

from helpers import duckdb_rows, rows_of


def test_random_sample_exact_size_subset_and_seeded(spark, sf001):
    a = extract.random_sample(spark, sf001, n=500, seed=7)
    b = extract.random_sample(spark, sf001, n=500, seed=7)
    c = extract.random_sample(spark, sf001, n=500, seed=8)
    assert a.count() == 500
    assert rows_of(a) == rows_of(b)
    assert rows_of(a) != rows_of(c)
    table = spark.read.parquet(f"{sf001}/part_listings.parquet").select("listing_id", "pn", "inventory", "moq", "timestamp")
    assert a.exceptAll(table).count() == 0
    everything = extract.random_sample(spark, sf001, n=10**9, seed=7)
    assert everything.count() == table.count()


def test_random_sample_large_table_uses_threshold_and_stays_exact(spark, sf001):
    # 17k rows, n = 100: the sketch threshold path must still give exactly n rows.
    s = extract.random_sample(spark, sf001, n=100, seed=3)
    assert s.count() == 100
    assert s.select("listing_id").distinct().count() <= 100


def test_load_sample_joins_every_valid_demand_row(spark, sf001):
    got = extract.load_sample(spark, sf001, limit=300, seed=11)
    ids = [r["listing_id"] for r in got.select("listing_id").distinct().collect()]
    assert len(ids) <= 300
    id_list = ",".join(str(i) for i in ids)
    sql = f"""
      WITH s AS (SELECT DISTINCT ON (listing_id) * FROM part_listings WHERE listing_id IN ({id_list})),
      d AS (SELECT pn, demand_all_time, {DEMAND_INDEX} AS demand_index FROM part_demand WHERE demand_all_time >= 0)
      SELECT s.listing_id, s.pn, coalesce(d.demand_all_time, 0) AS demand_all_time, coalesce(d.demand_index, 0.0) AS demand_index
      FROM s LEFT JOIN d ON s.pn = d.pn"""
    _, expected = duckdb_rows(sf001, sql)
    sample_rows = got.select("listing_id", "pn", "demand_all_time", "demand_index").dropDuplicates()
    # Copies of a delivery share listing_id, so compare the distinct joined rows.
    assert rows_of(sample_rows) == sorted(set(expected), key=lambda r: tuple((x is None, str(x)) for x in r))
    qualifying = spark.read.parquet(f"{sf001}/part_listings.parquet").where(
        F.col("pn").isNotNull() & (F.col("inventory") >= 0)
    )
    assert got.join(qualifying.select("listing_id"), "listing_id", "left_anti").count() == 0


def test_in_demand_sample_draws_only_eligible_parts(spark, sf001):
    got = extract.in_demand_sample(spark, sf001, size=50, seed=5)
    drawn = {r["pn"] for r in got.select("pn").distinct().collect()}
    assert len(drawn) == 50
    positive = {
        r["pn"]
        for r in spark.read.parquet(f"{sf001}/part_demand.parquet").where(F.col("demand_all_time") > 0).select("pn").collect()
    }
    assert drawn <= positive
    assert got.where(F.col("inventory") <= 0).count() == 0
    again = extract.in_demand_sample(spark, sf001, size=50, seed=5)
    assert rows_of(got) == rows_of(again)


def test_sample_methods(spark, sf001):
    pop = extract.scoring_input(spark, sf001)
    n = pop.count()
    rnd = extract.sample_methods(spark, sf001, "random", size=200, seed=1)
    assert rnd.count() == 200 and rnd.select("pn").distinct().count() == 200
    top = extract.sample_methods(spark, sf001, "top_demand", size=25).collect()
    best = pop.orderBy(F.col("demand_all_time").desc(), "pn").limit(25).select("pn").collect()
    assert [r["pn"] for r in top] == [r["pn"] for r in best]
    bal = extract.sample_methods(spark, sf001, "balanced", size=100, seed=1)
    cats = pop.groupBy("category").count().collect()
    quota = 100 // len(cats)
    per_cat = {r["category"]: r["count"] for r in bal.groupBy("category").count().collect()}
    for r in cats:
        assert per_cat.get(r["category"], 0) == min(quota, r["count"])
    assert n >= bal.count()


def test_approx_robust_stats_within_rank_error(spark, sf001):
    from stockrank.config import ScoringConfig
    from stockrank.operators.scoring import prepare_features

    feats, _ = prepare_features(extract.scoring_input(spark, sf001), ScoringConfig())
    values = feats.toPandas()
    for r in scoring_jobs.approx_robust_stats(spark, sf001).collect():
        x = values[r["feature"]].fillna(0).astype(float)
        assert r["rows"] == len(x)
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            # The ranks that the value covers lie within 0.1 % of the rows, or one row, of the quartile's.
            slack = max(0.001 * len(x), 1)
            assert (x < r[name]).sum() - slack <= q * len(x) <= (x <= r[name]).sum() + slack


def test_quality_report_counts(spark, sf001):
    rep = quality.quality_report(spark, sf001, batch_id="b1").first()
    assert rep["total_rows"] == rep["valid_rows"] > 0 and rep["quality_score"] == 100.0 and rep["issues"] == []
    con = duckdb.connect()
    path = f"{sf001}/part_listings.parquet"
    for cov in rep["field_coverage"]:
        c = cov["field_name"]
        nulls, uniq = con.sql(f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}") FROM \'{path}\'').fetchall()[0]
        assert (cov["null_count"], cov["unique_values"]) == (nulls, uniq)
    approx = {r["field_name"]: r for r in quality.approx_field_coverage(spark, sf001).collect()}
    for cov in rep["field_coverage"]:
        a = approx[cov["field_name"]]
        assert a["null_count"] == cov["null_count"]
        assert abs(a["unique_values"] - cov["unique_values"]) <= 0.05 * max(cov["unique_values"], 1)


def test_validation_flags_missing_key_and_empty(spark):
    empty = spark.createDataFrame([], "sku string")
    r = quality.validate_frame(empty).first()
    assert (r["is_valid"], r["total_rows"], r["valid_rows"], r["quality_score"]) == (False, 0, 0, 50.0)
    assert list(r["issue_types"]) == ["empty_dataframe", "missing_columns"]


def test_configured_boost_text_equals_fixed_rules(spark, sf001):
    a = scoring_jobs.configured_boost_scores(spark, sf001)
    b = scoring_jobs.score_parts(spark, sf001).select("pn", "base_score", "boosted_score", "priority_score", "score_percentile")
    assert rows_of(a) == rows_of(b)


def test_approximate_scaling_scores_every_part(spark, sf001):
    a = scoring_jobs.score_parts_approx(spark, sf001)
    assert a.count() == extract.scoring_input(spark, sf001).count()
    assert a.where((F.col("priority_score") < 0) | (F.col("priority_score") > 100)).count() == 0
