"""Expected-result SQL (DuckDB dialect) for the queries on supply and demand over time."""
from stockrank.plans.extract_sql import SCORING_POPULATION
from stockrank.plans.jobs_sql import CURRENT_DEMAND_VERSIONS

TIMES_OUT_OF_STOCK = """WITH offers AS (
  SELECT DISTINCT ON (pn, "timestamp") pn, "timestamp" AS quoted_at, inventory = 0 AS missing FROM part_listings
  WHERE pn <> '' AND "timestamp" IS NOT NULL AND inventory >= 0 ORDER BY pn, "timestamp", listing_id DESC
), neighbours AS (
  SELECT *, lead(quoted_at) OVER w AS next_at, lag(missing) OVER w AS missing_before
  FROM offers WINDOW w AS (PARTITION BY pn ORDER BY quoted_at)
), series AS (
  SELECT *, sum(CASE WHEN missing = missing_before THEN 0 ELSE 1 END) OVER (PARTITION BY pn ORDER BY quoted_at) AS n FROM neighbours
), stretches AS (
  SELECT pn, min(quoted_at) AS started_at, CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS ended_at, count(*) AS offers
  FROM series WHERE missing GROUP BY pn, n
)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 86400e6 AS days FROM stretches"""

PACKAGINGS_IN_STOCK = f"""WITH parts AS ({SCORING_POPULATION})
SELECT p.pn, p.pn_clean, p.category, p.demand_all_time, p.leadtime_weeks,
  coalesce(list({{'pn': o.pn, 'inventory': o.inventory}} ORDER BY o.inventory DESC, o.pn) FILTER (o.pn IS NOT NULL), []) AS alternatives,
  CAST(coalesce(sum(o.inventory), 0) AS BIGINT) AS alternative_stock
FROM parts p LEFT JOIN parts o ON p.pn_clean = o.pn_clean AND p.pn_clean <> '' AND o.inventory > 0
WHERE p.inventory = 0 AND p.demand_all_time > 0 GROUP BY ALL"""

DEMAND_TRENDS = f"""WITH lists AS (
  SELECT pn, CASE WHEN json_valid(demand_totals) THEN json_extract(demand_totals, '$.demand_totals[*]') END AS months
  FROM ({CURRENT_DEMAND_VERSIONS})
), elements AS (
  SELECT pn, unnest(months) AS m, generate_subscripts(months, 1) AS place FROM lists
), usable AS (
  SELECT pn, place, m->>'period' AS period, TRY_CAST(trim(m->>'demand_index') AS DOUBLE) AS demand_index FROM elements
  WHERE regexp_full_match(m->>'period', '[0-9]{{4}}-(0[1-9]|1[0-2])') AND isfinite(TRY_CAST(trim(m->>'demand_index') AS DOUBLE))
), months AS (SELECT DISTINCT ON (pn, period) * FROM usable ORDER BY pn, period, place)
SELECT pn, count(*) AS periods, min(period) AS first_period, max(period) AS last_period, arg_max(demand_index, period) AS latest_index,
  avg(demand_index) AS mean_index, round(regr_slope(demand_index, CAST(period[1:4] AS INT) * 12 + CAST(period[6:7] AS INT)), 4) AS monthly_change
FROM months GROUP BY pn HAVING count(*) >= 2"""

PARTS_TO_SCORE_AGAIN = f"""WITH dated AS (
  SELECT pn, (SELECT max(processed_at) FROM score_log s WHERE s.pn = p.pn) AS last_scored_at,
    greatest((SELECT max(ingested_at) FROM part_listings l WHERE l.pn = p.pn), (SELECT max(created_at) FROM part_demand d WHERE d.pn = p.pn)) AS changed_at,
    (SELECT arg_max(priority_score, processed_at) FROM score_log s WHERE s.pn = p.pn) AS stored_score
  FROM ({SCORING_POPULATION}) p
)
SELECT pn, CASE WHEN last_scored_at IS NULL THEN 'never_scored' ELSE 'outdated' END AS reason, last_scored_at, changed_at, stored_score
FROM dated WHERE last_scored_at IS NULL OR changed_at > last_scored_at"""
