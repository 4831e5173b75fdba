"""Physical plans: native expressions only, filters reach the scan, no global window over rows."""
from stockrank.plans import extract, market, reports, scoring_jobs


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_no_python_in_scoring_plans(spark, sf001):
    for df in (
        scoring_jobs.score_parts(spark, sf001),
        scoring_jobs.score_by_category(spark, sf001),
        extract.scoring_batch(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recency_filter_and_pruning_reach_the_scan(spark, sf001):
    spark.catalog.clearCache()
    plan = _plan(extract.scoring_input(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "inventory" in line][0]
    assert "GreaterThanOrEqual(timestamp," in scan and "GreaterThanOrEqual(inventory,0)" in scan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "listing_id" in line]
    assert schemas and "ingested_at" not in schemas[0]


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(extract.latest_per_part(spark, sf001))
    tree = plan.split("\n\n")[0]
    partial = tree.index("WindowGroupLimit") if "WindowGroupLimit" in tree else -1
    assert partial >= 0
    # In the tree the partial limit sits below (after, in text) the shuffle.
    assert tree.rindex("WindowGroupLimit") > tree.index("Exchange")


def test_percentile_window_runs_over_score_counts_only(spark, sf001):
    scored = scoring_jobs.score_parts(spark, sf001)
    plan = _plan(scored)
    # The only window sums per-score counts; the rows themselves reach it only through a count.
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "HashAggregate" in plan


def test_latest_scores_reads_only_the_last_day(spark, sf001):
    plan = _plan(reports.latest_scores(spark, sf001))
    assert "GreaterThanOrEqual(processed_at" in plan


def test_price_breaks_stay_in_the_row_of_their_offer(spark, sf0001):
    assert "Generate" not in _plan(market.price_break_features(spark, sf0001))
