"""Expected-result SQL by query name, for comparing the jobs with DuckDB."""
from stockrank.plans import backtest_sql as B
from stockrank.plans import extract_sql as E
from stockrank.plans import jobs_sql as J
from stockrank.plans import market_sql as M
from stockrank.plans import priority_sql as P
from stockrank.plans import quality_sql as Q
from stockrank.plans import reports_sql as R
from stockrank.plans import scoring_sql as S
from stockrank.plans import supply_sql as U

ORACLE_SQL: dict[str, str] = {
    "latest_per_part": E.NEWEST_OFFER_PER_PART,
    "best_per_clean_part": E.PREFERRED_OFFER_PER_CLEAN_PART,
    "best_listings": E.BEST_RECENT_CLEAN_PARTS,
    "top_demand": E.TOP_DEMAND_ROWS,
    "changed_keys": E.CHANGED_PART_NUMBERS,
    "scoring_input": E.SCORING_POPULATION,
    "sql_features": E.BATCH_SELECTION_FEATURES,
    "leadtime_weeks": E.LEADTIME_WEEK_COUNTS,
    "demand_index_json": E.JSON_DEMAND_INDEX,
    "demand_index_nested": E.NESTED_DEMAND_INDEX,
    "incremental_batch": E.CHANGED_PARTS_BATCH,
    "engineer_features": S.SCALED_FEATURES,
    "robust_stats": S.FEATURE_QUARTILES,
    "score_parts": S.DEFAULT_SCORES,
    "parts_to_handle_first": S.TOP_HUNDRED_PARTS,
    "score_parts_raw_demand": S.RAW_DEMAND_SCORES,
    "score_parts_unnormalized": S.UNNORMALIZED_SCORES,
    "score_imputed": S.IMPUTED_SCORES,
    "score_by_category": S.CATEGORY_SCORES,
    "score_strategy": S.BALANCED_STRATEGY_SCORES,
    "score_with_overrides": S.DATASHEET_BONUS_SCORES,
    "score_price_aware": S.PRICE_AWARE_SCORES,
    "score_custom_features": S.PRICE_PER_DEMAND_SCORES,
    "score_in_chunks": S.CHUNK_SCORES,
    "boost_counts": S.BOOST_COUNTS,
    "compare_strategies": S.ALL_STRATEGY_SCORES,
    "strategy_summary": S.STRATEGY_SUMMARY,
    "apply_saved_scaling": S.SAVED_SCALE_SCORES,
    "score_analysis": R.DAILY_SCORE_REPORT,
    "latest_scores": R.LATEST_DAY_SCORES,
    "top_parts": R.TOP_LATEST_SCORES,
    "high_priority_parts": R.LATEST_HIGH_SCORES,
    "run_metrics": R.RUN_METRIC_ROWS,
    "metric_alerts": R.BREACHED_ALERTS,
    "snapshot_retention": R.SNAPSHOT_DATES_TO_KEEP,
    "validate_batch": Q.VALIDATION_RESULT,
    "dedupe_listings": J.UNIQUE_DELIVERIES,
    "feed_ingest": J.TYPED_FEED_LINES,
    "merge_latest_listings": J.CURRENT_OFFERS,
    "stream_latest_listing": J.CURRENT_OFFERS,
    "demand_upsert": J.CURRENT_DEMAND_VERSIONS,
    "stream_demand_versions": J.CURRENT_DEMAND_VERSIONS,
    "partition_score_tables": J.PARTITIONED_SCORES,
    "stream_listing_ingest": J.ACCEPTED_OFFERS,
    "stream_daily_offer_counts": J.DAILY_OFFER_COUNTS,
    "stream_changed_parts": J.DAILY_CHANGED_PARTS,
    "stream_daily_report": R.DAILY_SCORE_REPORT_ALL_DAYS,
    "score_drift": R.SCORE_DRIFT,
    "supplier_authorization_mix": M.DAILY_AUTHORIZED_SHARE,
    "unmatched_demand_recovery": M.DEMAND_UNDER_ANOTHER_SPELLING,
    "strategy_score_table": M.PRESET_SCORES_SIDE_BY_SIDE,
    "score_explanation": P.SCORE_STEPS,
    "enrich_priority_parts": P.DESCRIBED_PRIORITY_PARTS,
    "feed_current_offers": M.CURRENT_OFFERS_WITH_FEED,
    "strategy_backtest": B.STRATEGY_FORESIGHT,
}
