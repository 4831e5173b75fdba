"""Expected-result SQL (DuckDB dialect) for the write jobs, stated as the rows they store."""
from stockrank.plans.extract_sql import LEADTIME_WEEKS, utc_date

UNIQUE_DELIVERIES = """SELECT DISTINCT ON (listing_id) listing_id, pn, pn_clean, inventory, leadtime, moq, source_type,
  "timestamp", ingested_at FROM part_listings"""

_INV = "regexp_replace(inventory, '^\\s+|\\s+$', '', 'g')"
_MOQ = "regexp_replace(moq, '^\\s+|\\s+$', '', 'g')"

TYPED_FEED_LINES = f"""WITH lines AS (SELECT DISTINCT ON (feed_file, line_no) * FROM listing_feed), parsed AS (
  SELECT *,
    CASE WHEN inventory IS NULL OR {_INV} = '' THEN NULL
         WHEN regexp_full_match({_INV}, '-?[0-9]+') THEN TRY_CAST({_INV} AS BIGINT) END AS inv,
    (inventory IS NOT NULL AND {_INV} <> '' AND (NOT regexp_full_match({_INV}, '-?[0-9]+') OR TRY_CAST({_INV} AS BIGINT) IS NULL)) AS inv_bad,
    CASE WHEN moq IS NULL OR {_MOQ} = '' THEN NULL
         WHEN regexp_full_match({_MOQ}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({_MOQ} AS DOUBLE) END AS mq,
    (moq IS NOT NULL AND {_MOQ} <> '' AND NOT regexp_full_match({_MOQ}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS moq_bad
  FROM lines
)
SELECT feed_file, line_no, pn, pn_clean, inv AS inventory, mq AS moq, leadtime, {LEADTIME_WEEKS} AS leadtime_weeks,
       source_type, datasheet, "timestamp"
FROM parsed WHERE pn IS NOT NULL AND pn <> '' AND NOT inv_bad AND NOT moq_bad"""

CURRENT_OFFERS = """SELECT pn, listing_id, inventory, leadtime, moq, source_type, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY pn ORDER BY "timestamp" DESC NULLS LAST, listing_id DESC) AS rn
  FROM part_listings WHERE pn IS NOT NULL
) WHERE rn = 1"""

CURRENT_DEMAND_VERSIONS = """SELECT pn, demand_all_time, demand_totals, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY pn ORDER BY created_at DESC, demand_all_time DESC NULLS LAST,
                                demand_totals DESC NULLS LAST) AS rn
  FROM part_demand WHERE pn IS NOT NULL
) WHERE rn = 1"""

PARTITIONED_SCORES = f"""SELECT {utc_date('processed_at')} AS processed_date, pn, category, source_type, is_authorized,
  priority_score, processed_at FROM score_log"""

ACCEPTED_OFFERS = """SELECT DISTINCT ON (listing_id) listing_id, pn, pn_clean, inventory, leadtime, moq, source_type,
  "timestamp", ingested_at FROM part_listings WHERE pn IS NOT NULL AND pn <> ''"""

DAILY_OFFER_COUNTS = f"""SELECT {utc_date('"timestamp"')} AS offer_date, count(DISTINCT listing_id) AS offers,
  count(DISTINCT pn) AS parts, count(DISTINCT CASE WHEN inventory > 0 THEN listing_id END) AS in_stock_offers
FROM part_listings WHERE "timestamp" IS NOT NULL GROUP BY 1"""

DAILY_CHANGED_PARTS = f"""SELECT change_date, pn, bool_or(src = 'l') AS from_listings, bool_or(src = 'd') AS from_demand FROM (
  SELECT {utc_date('"timestamp"')} AS change_date, pn, 'l' AS src FROM part_listings WHERE pn IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT {utc_date('created_at')}, pn, 'd' FROM part_demand WHERE pn IS NOT NULL
) GROUP BY change_date, pn"""
