"""Every job with expected-result SQL returns the same rows as DuckDB over the same tables."""
import pytest

from stockrank.plans import extract, scoring_jobs
from stockrank.plans.oracles import ORACLE_SQL

from helpers import duckdb_rows, rows_of


def test_scoring_batch_at_a_fixed_clock(spark, odd_dir):
    import datetime as dt

    from stockrank.plans.extract_sql import SCORING_BATCH_AT_SIX

    clock = dt.datetime(2027, 1, 1, 6, 0, tzinfo=dt.timezone.utc)
    got = extract.scoring_batch(spark, odd_dir, processed_at=clock)
    cols, expected = duckdb_rows(odd_dir, SCORING_BATCH_AT_SIX)
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    assert rows_of(got) == expected


def test_scoring_batch_filter_is_applied_before_dedupe(spark, sf001):
    from pyspark.sql import functions as F

    only_auth = extract.scoring_batch(spark, sf001, batch_filter=F.col("source_type") == "Authorized")
    assert only_auth.where(F.col("source_type") != "Authorized").count() == 0
    assert only_auth.count() > 0


def test_small_chunks_match_sql(spark, sf001):
    from stockrank.plans.extract_sql import SCORING_POPULATION
    from stockrank.plans.scoring_sql import scoring_statement

    population = f"""SELECT *, CAST(floor((row_number() OVER (ORDER BY pn) - 1) / 97) AS BIGINT) AS chunk
FROM ({SCORING_POPULATION})"""
    sql = scoring_statement("pn, chunk, priority_score, score_percentile", group="chunk", population=population)
    got = scoring_jobs.score_in_chunks(spark, sf001, chunk_size=97)
    _, expected = duckdb_rows(sf001, sql)
    assert got.select("chunk").distinct().count() > 5
    assert rows_of(got) == expected
