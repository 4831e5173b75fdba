"""Expected-result SQL (DuckDB dialect) for the offer-market queries."""
from stockrank.plans.extract_sql import LEADTIME_WEEKS, utc_date
from stockrank.plans.jobs_sql import TYPED_FEED_LINES
from stockrank.plans.scoring_sql import ALL_STRATEGY_SCORES

DAILY_AUTHORIZED_SHARE = f"""WITH daily AS (
  SELECT category, {utc_date('"timestamp"')} AS offer_date, count(DISTINCT listing_id) AS offers,
    count(DISTINCT listing_id) FILTER (source_type = 'Authorized') AS authorized_offers
  FROM part_listings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
), shares AS (SELECT *, round(authorized_offers * 100 / offers, 2) AS authorized_pct FROM daily)
SELECT *, authorized_pct - lag(authorized_pct) OVER (PARTITION BY category ORDER BY offer_date) AS change_points FROM shares"""

DEMAND_UNDER_ANOTHER_SPELLING = """WITH valid AS (
  SELECT *, upper(trim(pn, ' ')) AS alike FROM part_demand WHERE pn IS NOT NULL AND demand_all_time >= 0
), best AS (
  SELECT DISTINCT ON (alike) alike, pn AS demand_pn, demand_all_time, created_at FROM valid
  ORDER BY alike, created_at DESC, demand_all_time DESC, pn DESC
)
SELECT o.pn, demand_pn, demand_all_time, created_at, o.offers
FROM (SELECT pn, count(DISTINCT listing_id) AS offers FROM part_listings WHERE trim(pn, ' ') <> '' GROUP BY pn) o
JOIN best ON upper(trim(o.pn, ' ')) = alike WHERE o.pn NOT IN (SELECT pn FROM valid)"""

PRESET_SCORES_SIDE_BY_SIDE = f"""WITH s AS (
  SELECT pn, set_name, round_even(priority_score, 1) AS score FROM ({ALL_STRATEGY_SCORES})
), wide AS (
  SELECT pn, max(score) FILTER (set_name = 'balanced') AS balanced, max(score) FILTER (set_name = 'demand_focused') AS demand_focused,
    max(score) FILTER (set_name = 'availability_focused') AS availability_focused FROM s GROUP BY pn
) SELECT *, (balanced + demand_focused + availability_focused) / 3 AS avg_score FROM wide"""

CURRENT_OFFERS_WITH_FEED = f"""WITH lines AS (
  SELECT t.*, f."desc", f.category, f.manuf FROM ({TYPED_FEED_LINES}) t
  JOIN (SELECT DISTINCT ON (feed_file, line_no) * FROM listing_feed) f USING (feed_file, line_no)
), both_sides AS (
  SELECT pn, 'offers' AS origin, listing_id, NULL AS feed_file, NULL AS line_no, pn_clean, "desc", category, manuf, inventory, moq,
    leadtime, {LEADTIME_WEEKS} AS leadtime_weeks, source_type, datasheet, "timestamp" FROM part_listings WHERE pn IS NOT NULL
  UNION ALL
  SELECT pn, 'feed', NULL, feed_file, line_no, pn_clean, "desc", category, manuf, inventory, moq, leadtime, leadtime_weeks,
    source_type, datasheet, "timestamp" FROM lines
)
SELECT DISTINCT ON (pn) * FROM both_sides
ORDER BY pn, "timestamp" DESC NULLS LAST, origin DESC, feed_file DESC, line_no DESC, listing_id DESC"""
