"""Explained scores add up, and fields of any part are completed from its other offers."""
from pyspark.sql import functions as F

from stockrank.plans import priority, scoring_jobs
from stockrank.plans.priority_sql import DESCRIBED_PRIORITY_PARTS

from helpers import duckdb_rows, rows_of


def test_contributions_add_up_to_the_score(spark, odd_dir):
    steps = priority.score_explanation(spark, odd_dir).groupBy("pn").agg(F.sum("contribution").alias("total"), F.count("*").alias("n"))
    both = scoring_jobs.score_parts(spark, odd_dir).join(steps, "pn", "left")
    assert both.where("n is null or n != 10 or abs(total - boosted_score) > 1e-9").isEmpty()


def test_all_parts_can_be_completed(spark, odd_dir):
    found = rows_of(priority.enrich_priority_parts(spark, odd_dir, min_score=0.0))
    _, expected = duckdb_rows(odd_dir, DESCRIBED_PRIORITY_PARTS.replace(">= 80", ">= 0"))
    assert found == expected and any(r[7] for r in found) and any(r[8] for r in found)
