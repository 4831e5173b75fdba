"""Expected-result SQL (DuckDB dialect) for the reports over stored scores and runs."""
from stockrank.plans.extract_sql import utc_date

PROCESSED_DAY = utc_date("processed_at")


def daily_report_statement(where: str) -> str:
    pct = "round(CAST(count_if({c}) AS DOUBLE) * 100 / count(*), 2)"
    return f"""SELECT {PROCESSED_DAY} AS score_date,
  count(*) AS total_parts,
  count_if(priority_score > 0) AS scored_parts,
  {pct.format(c='priority_score > 0')} AS scoring_rate_pct,
  round(avg(priority_score), 2) AS avg_score,
  round(stddev_samp(priority_score), 2) AS score_stddev,
  min(priority_score) AS min_score,
  max(priority_score) AS max_score,
  count_if(priority_score >= 90) AS high_priority,
  count_if(priority_score >= 70 AND priority_score < 90) AS medium_priority,
  count_if(priority_score >= 50 AND priority_score < 70) AS low_priority,
  count_if(priority_score > 0 AND priority_score < 50) AS very_low_priority,
  {pct.format(c='inventory > 0')} AS in_stock_pct,
  {pct.format(c='leadtime_weeks = 0')} AS immediate_avail_pct,
  {pct.format(c="source_type = 'Authorized'")} AS authorized_pct,
  {pct.format(c='has_datasheet = 1')} AS datasheet_pct
FROM score_log {where}
GROUP BY 1 ORDER BY score_date DESC"""


DAILY_SCORE_REPORT = daily_report_statement(
    "WHERE processed_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 168 HOUR"
)

DAILY_SCORE_REPORT_ALL_DAYS = daily_report_statement("")

LATEST_DAY_SCORES = f"""SELECT * FROM score_log
WHERE {PROCESSED_DAY} = (SELECT max({PROCESSED_DAY}) FROM score_log)"""

TOP_LATEST_SCORES = f"""SELECT pn, pn_clean, "desc", category, priority_score, score_percentile, inventory, source_type, processed_at
FROM ({LATEST_DAY_SCORES}) WHERE priority_score > 0
ORDER BY priority_score DESC, pn ASC, processed_at DESC LIMIT 1000"""

LATEST_HIGH_SCORES = """SELECT pn, processed_at, priority_score, score_percentile, category FROM (
  SELECT *, row_number() OVER (PARTITION BY pn ORDER BY processed_at DESC) AS rn FROM score_log WHERE pn IS NOT NULL
) WHERE rn = 1 AND priority_score >= 80"""

RUN_METRIC_ROWS = """SELECT processed_at AS run_timestamp, max(batch_id) AS batch_id, max(pipeline_version) AS pipeline_version,
  count(*) AS total_parts_processed, count_if(priority_score > 0) AS total_parts_scored,
  CAST(count_if(priority_score > 0) AS DOUBLE) / count(*) AS success_rate,
  avg(priority_score) AS avg_score,
  {'very_high': CAST(count_if(priority_score >= 95) AS BIGINT),
   'high': CAST(count_if(priority_score >= 90 AND priority_score < 95) AS BIGINT),
   'medium': CAST(count_if(priority_score >= 70 AND priority_score < 90) AS BIGINT),
   'low': CAST(count_if(priority_score >= 50 AND priority_score < 70) AS BIGINT),
   'very_low': CAST(count_if(priority_score > 0 AND priority_score < 50) AS BIGINT),
   'zero': CAST(count_if(priority_score = 0) AS BIGINT)} AS score_distribution
FROM (SELECT DISTINCT ON (processed_at, pn) * FROM score_log) GROUP BY processed_at"""

BREACHED_ALERTS = """WITH runs AS (SELECT DISTINCT * FROM scoring_runs), m AS (
  SELECT run_id, 'processing_rate' AS metric, run_timestamp, environment,
         CASE WHEN processing_duration_seconds IS NULL OR processing_duration_seconds = 0 THEN NULL
              ELSE total_parts_processed / processing_duration_seconds END AS value, 1000.0e0 AS threshold FROM runs
  UNION ALL SELECT run_id, 'success_rate', run_timestamp, environment, success_rate, 0.95e0 FROM runs
  UNION ALL SELECT run_id, 'avg_score', run_timestamp, environment, avg_score, 30.0e0 FROM runs
) SELECT * FROM m WHERE value < threshold"""

SNAPSHOT_DAYS = f"""SELECT snapshot_date, count(*) AS "rows" FROM (
  SELECT DISTINCT {PROCESSED_DAY} AS snapshot_date, pn FROM score_log) GROUP BY snapshot_date"""

SNAPSHOT_DATES_TO_KEEP = f"""WITH d AS ({SNAPSHOT_DAYS}), m AS (
  SELECT *, date_trunc('month', snapshot_date) AS month,
         row_number() OVER (ORDER BY snapshot_date DESC) AS day_rank,
         max(snapshot_date) OVER (PARTITION BY date_trunc('month', snapshot_date)) AS month_last
  FROM d
), months AS (
  SELECT month, row_number() OVER (ORDER BY month DESC) AS month_rank FROM (SELECT DISTINCT month FROM m)
)
SELECT snapshot_date, day_rank <= 30 AS daily, (snapshot_date = month_last AND month_rank <= 12) AS monthly,
       CAST("rows" AS BIGINT) AS "rows"
FROM m JOIN months USING (month)
WHERE day_rank <= 30 OR (snapshot_date = month_last AND month_rank <= 12)"""

DAILY_SNAPSHOT_RANKS = f"""WITH last AS (
  SELECT * FROM (
    SELECT {PROCESSED_DAY} AS snapshot_date, pn, priority_score, category,
           row_number() OVER (PARTITION BY {PROCESSED_DAY}, pn ORDER BY processed_at DESC) AS rn
    FROM score_log) WHERE rn = 1
)
SELECT snapshot_date, pn, priority_score,
       CAST(rank() OVER (PARTITION BY snapshot_date ORDER BY priority_score DESC) AS BIGINT) AS score_rank, category
FROM last"""

SCORE_DRIFT = """WITH runs AS (
  SELECT pn, processed_at, priority_score, score_percentile,
         row_number() OVER (PARTITION BY pn ORDER BY processed_at DESC) AS k
  FROM (SELECT DISTINCT ON (pn, processed_at) * FROM score_log WHERE pn IS NOT NULL)
)
SELECT pn,
  max(CASE WHEN k = 1 THEN processed_at END) AS latest_processed_at,
  max(CASE WHEN k = 1 THEN priority_score END) AS latest_score,
  max(CASE WHEN k = 2 THEN processed_at END) AS previous_processed_at,
  max(CASE WHEN k = 2 THEN priority_score END) AS previous_score,
  max(CASE WHEN k = 1 THEN priority_score END) - max(CASE WHEN k = 2 THEN priority_score END) AS score_change,
  max(CASE WHEN k = 1 THEN score_percentile END) - max(CASE WHEN k = 2 THEN score_percentile END) AS percentile_change
FROM runs WHERE k <= 2 GROUP BY pn"""
