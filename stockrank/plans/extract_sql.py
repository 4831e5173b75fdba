"""Expected-result SQL (DuckDB dialect) for the extraction jobs, as tests of them.

Each constant states a job's result over the tables registered as views
under their own names, with the jobs' default parameters (as_of 2027-01-01).
"""

# Lead time in weeks: digits, optional white space, then "Week".
LEADTIME_WEEKS = r"TRY_CAST(NULLIF(regexp_extract(leadtime, '([0-9]+)\s*Week', 1), '') AS BIGINT)"
# First period's demand index from the JSON text, NULL when unreadable.
DEMAND_INDEX = (
    "CASE WHEN json_valid(demand_totals) THEN "
    "TRY_CAST(trim(json_extract_string(demand_totals, '$.demand_totals[0].demand_index')) AS DOUBLE) END"
)
DEMAND_PERIODS = (
    "CASE WHEN json_valid(demand_totals) AND json_type(demand_totals, '$.demand_totals') = 'ARRAY' "
    "THEN CAST(json_array_length(demand_totals, '$.demand_totals') AS BIGINT) END"
)
FIRST_PRICE = (
    "CASE WHEN json_valid(pricing) THEN "
    "TRY_CAST(trim(json_extract_string(pricing, '$.pricing[0].price')) AS DOUBLE) END"
)


def utc_date(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


SINCE_30 = f"{utc_date('\"timestamp\"')} >= DATE '2027-01-01' - INTERVAL 30 DAY"

NEWEST_OFFER_PER_PART = """
SELECT pn, listing_id, pn_clean, "desc", category, manuf, inventory, leadtime, moq, source_type, datasheet,
       pricing, "timestamp", ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY pn ORDER BY "timestamp" DESC NULLS LAST, listing_id DESC) AS rn
  FROM part_listings WHERE pn IS NOT NULL
) WHERE rn = 1
"""

PREFERRED_OFFER_PER_CLEAN_PART = """
SELECT pn_clean, listing_id, pn, inventory, source_type, leadtime, moq, "timestamp"
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY pn_clean
    ORDER BY (inventory > 0) DESC, coalesce(source_type = 'Authorized', false) DESC,
             "timestamp" DESC NULLS LAST, listing_id DESC) AS rn
  FROM part_listings WHERE pn IS NOT NULL AND pn <> '' AND inventory >= 0
) WHERE rn = 1
"""

BEST_RECENT_CLEAN_PARTS = f"""
SELECT pn_clean, pn, listing_id, "timestamp", leadtime, "desc", category, manuf, inventory, moq, source_type,
       datasheet, {LEADTIME_WEEKS} AS leadtime_weeks
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY pn_clean
    ORDER BY (inventory > 0) DESC, coalesce(source_type = 'Authorized', false) DESC,
             "timestamp" DESC NULLS LAST, listing_id DESC) AS rn
  FROM part_listings WHERE pn IS NOT NULL AND pn <> '' AND inventory >= 0 AND {SINCE_30}
) WHERE rn = 1
ORDER BY (inventory > 0) DESC, inventory DESC, pn_clean ASC NULLS LAST
LIMIT 1000
"""

TOP_DEMAND_ROWS = f"""
SELECT pn, demand_all_time, demand_totals, demand_index, demand_periods, created_at FROM (
  SELECT *, {DEMAND_INDEX} AS demand_index, {DEMAND_PERIODS} AS demand_periods FROM part_demand
) WHERE pn IS NOT NULL AND pn <> '' AND demand_all_time >= 0 AND demand_totals IS NOT NULL
  AND demand_index IS NOT NULL
ORDER BY demand_all_time DESC, pn ASC, created_at DESC
LIMIT 1000
"""

CHANGED_PART_NUMBERS = f"""
SELECT pn, bool_or(src = 'l') AS from_listings, bool_or(src = 'd') AS from_demand FROM (
  SELECT pn, 'l' AS src FROM part_listings
  WHERE pn IS NOT NULL AND {utc_date('"timestamp"')} >= DATE '2027-01-01' - INTERVAL 1 DAY
  UNION ALL
  SELECT pn, 'd' FROM part_demand
  WHERE pn IS NOT NULL AND {utc_date('created_at')} >= DATE '2027-01-01' - INTERVAL 1 DAY
) GROUP BY pn
"""

SCORING_POPULATION = f"""
WITH offers AS (
  SELECT *, row_number() OVER (PARTITION BY pn ORDER BY "timestamp" DESC, listing_id DESC) AS rn
  FROM part_listings WHERE pn IS NOT NULL AND pn <> '' AND inventory >= 0 AND {SINCE_30}
), dem AS (
  SELECT pn, demand_all_time, demand_index, row_number() OVER (
    PARTITION BY pn ORDER BY created_at DESC, demand_all_time DESC, demand_index DESC NULLS LAST) AS rn
  FROM (SELECT *, {DEMAND_INDEX} AS demand_index FROM part_demand WHERE pn IS NOT NULL AND demand_all_time >= 0)
)
SELECT o.pn, o.pn_clean, o."desc", o.category, o.manuf, o.inventory,
       TRY_CAST(NULLIF(regexp_extract(o.leadtime, '([0-9]+)\\s*Week', 1), '') AS BIGINT) AS leadtime_weeks,
       o.moq, o.source_type, o.datasheet,
       CASE WHEN json_valid(o.pricing) THEN
         TRY_CAST(trim(json_extract_string(o.pricing, '$.pricing[0].price')) AS DOUBLE) END AS first_price,
       CAST(coalesce(d.demand_all_time, 0) AS BIGINT) AS demand_all_time,
       coalesce(d.demand_index, 0.0) AS demand_index
FROM offers o LEFT JOIN dem d ON o.pn = d.pn AND d.rn = 1
WHERE o.rn = 1
"""

BATCH_SELECTION_FEATURES = f"""
SELECT listing_id, leadtime_weeks,
  CAST(coalesce(inventory > 0, false) AS BIGINT) AS in_stock,
  CAST(coalesce(leadtime_weeks = 0, false) AS BIGINT) AS immediate_availability,
  CAST(coalesce(source_type = 'Authorized', false) AS BIGINT) AS is_authorized,
  CAST(datasheet IS NOT NULL AS BIGINT) AS has_datasheet,
  (CAST(coalesce(inventory > 0, false) AS BIGINT) * 0.5e0 + CAST(coalesce(leadtime_weeks = 0, false) AS BIGINT) * 0.3e0)
    + coalesce(CASE WHEN moq <> 0 THEN CAST(inventory AS DOUBLE) / moq END, 0.0e0) * 0.2e0 AS availability_score,
  CASE WHEN 1.0e0 + CAST(coalesce(inventory, 0) AS DOUBLE) > 0 THEN ln(1.0e0 + CAST(coalesce(inventory, 0) AS DOUBLE)) END AS log_inventory,
  CASE WHEN 1.0e0 + coalesce(moq, 1.0e0) > 0 THEN ln(1.0e0 + coalesce(moq, 1.0e0)) END AS log_moq,
  CASE WHEN 1.0e0 + CAST(coalesce(leadtime_weeks, 0) AS DOUBLE) <> 0 THEN 1.0e0 / (1.0e0 + CAST(coalesce(leadtime_weeks, 0) AS DOUBLE)) END AS inv_leadtime,
  CASE WHEN 1.0e0 + coalesce(moq, 1.0e0) <> 0 THEN 1.0e0 / (1.0e0 + coalesce(moq, 1.0e0)) END AS inv_moq
FROM (SELECT *, {LEADTIME_WEEKS} AS leadtime_weeks FROM part_listings)
"""

LEADTIME_WEEK_COUNTS = f"""
SELECT leadtime, {LEADTIME_WEEKS} AS leadtime_weeks, count(*) AS "rows" FROM (
  SELECT leadtime FROM part_listings UNION ALL SELECT leadtime FROM listing_feed
) WHERE leadtime IS NOT NULL GROUP BY leadtime
"""

JSON_DEMAND_INDEX = f"""
SELECT pn, created_at, demand_all_time, {DEMAND_INDEX} AS demand_index, {DEMAND_PERIODS} AS demand_periods
FROM part_demand
"""

NESTED_DEMAND_INDEX = """
SELECT pn, demand_all_time,
  CASE WHEN len(demand_totals) > 0 THEN demand_totals[1].demand_index END AS demand_index,
  CAST(len(demand_totals) AS BIGINT) AS demand_periods
FROM part_demand_nested
"""

CHANGED_PARTS_BATCH = f"""
WITH keys AS (
  SELECT pn FROM part_listings WHERE pn IS NOT NULL AND {utc_date('"timestamp"')} >= DATE '2027-01-01' - INTERVAL 1 DAY
  UNION
  SELECT pn FROM part_demand WHERE pn IS NOT NULL AND {utc_date('created_at')} >= DATE '2027-01-01' - INTERVAL 1 DAY
), joined AS (
  SELECT o.*, d.demand_all_time, d.demand_index, d.demand_totals AS dt
  FROM part_listings o
  LEFT JOIN (SELECT pn, demand_all_time, demand_totals, {DEMAND_INDEX} AS demand_index FROM part_demand) d ON o.pn = d.pn
  WHERE o.pn IN (SELECT pn FROM keys) AND {utc_date('o."timestamp"')} >= DATE '2027-01-01' - INTERVAL 7 DAY
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY pn ORDER BY "timestamp" DESC NULLS LAST,
      demand_all_time DESC NULLS LAST, listing_id DESC, demand_index DESC NULLS LAST, dt DESC NULLS LAST) AS rn
  FROM joined
)
SELECT pn, pn_clean, "desc", category, manuf, inventory, {LEADTIME_WEEKS} AS leadtime_weeks, moq, source_type,
       datasheet, CAST(coalesce(demand_all_time, 0) AS BIGINT) AS demand_all_time,
       coalesce(demand_index, 0.0) AS demand_index
FROM kept WHERE rn = 1
ORDER BY demand_all_time DESC, pn ASC
LIMIT 100000
"""

# The batch selection at a fixed run clock of 2027-01-01 06:00 UTC.
SCORING_BATCH_AT_SIX = f"""
WITH offers AS (
  SELECT *, row_number() OVER (PARTITION BY pn ORDER BY "timestamp" DESC NULLS LAST, listing_id DESC) AS rn
  FROM part_listings WHERE pn IS NOT NULL AND {utc_date('"timestamp"')} >= DATE '2027-01-01' - INTERVAL 3 DAY
), joined AS (
  SELECT o.pn, o.pn_clean, o."desc", o.category, o.manuf, o.inventory, o.leadtime, o.moq, o.source_type, o.datasheet,
         CAST(coalesce(d.demand_all_time, 0) AS BIGINT) AS demand_all_time, coalesce(d.demand_index, 0.0) AS demand_index
  FROM offers o
  LEFT JOIN (SELECT pn, demand_all_time, {DEMAND_INDEX} AS demand_index FROM part_demand) d ON o.pn = d.pn
  WHERE o.rn = 1
), feats AS (
  SELECT *, {LEADTIME_WEEKS} AS leadtime_weeks FROM joined
)
SELECT pn, pn_clean, "desc", category, manuf, inventory, leadtime_weeks, moq, source_type, datasheet, demand_all_time,
  demand_index,
  CAST(coalesce(inventory > 0, false) AS BIGINT) AS in_stock,
  CAST(coalesce(leadtime_weeks = 0, false) AS BIGINT) AS immediate_availability,
  CAST(coalesce(source_type = 'Authorized', false) AS BIGINT) AS is_authorized,
  CAST(datasheet IS NOT NULL AS BIGINT) AS has_datasheet,
  (CAST(coalesce(inventory > 0, false) AS BIGINT) * 0.5e0 + CAST(coalesce(leadtime_weeks = 0, false) AS BIGINT) * 0.3e0)
    + coalesce(CASE WHEN moq <> 0 THEN CAST(inventory AS DOUBLE) / moq END, 0.0e0) * 0.2e0 AS availability_score,
  CASE WHEN 1.0e0 + CAST(coalesce(inventory, 0) AS DOUBLE) > 0 THEN ln(1.0e0 + CAST(coalesce(inventory, 0) AS DOUBLE)) END AS log_inventory,
  CASE WHEN 1.0e0 + coalesce(moq, 1.0e0) > 0 THEN ln(1.0e0 + coalesce(moq, 1.0e0)) END AS log_moq,
  CASE WHEN 1.0e0 + CAST(coalesce(leadtime_weeks, 0) AS DOUBLE) <> 0 THEN 1.0e0 / (1.0e0 + CAST(coalesce(leadtime_weeks, 0) AS DOUBLE)) END AS inv_leadtime,
  CASE WHEN 1.0e0 + coalesce(moq, 1.0e0) <> 0 THEN 1.0e0 / (1.0e0 + coalesce(moq, 1.0e0)) END AS inv_moq,
  TIMESTAMPTZ '2027-01-01 06:00:00+00' AS processed_at
FROM feats
WHERE NOT (inventory = 0 AND leadtime_weeks > 12)
ORDER BY demand_all_time DESC, availability_score DESC, pn ASC
LIMIT 100000
"""
