"""Expected-result SQL (DuckDB dialect) for validation of the offer table."""

VALIDATION_RESULT = """SELECT count(*) > 0 AS is_valid, count(*) AS total_rows,
  CASE WHEN count(*) > 0 THEN count(*) ELSE 0 END AS valid_rows,
  CASE WHEN count(*) > 0 THEN 100.0e0 ELSE 75.0e0 END AS quality_score,
  CASE WHEN count(*) > 0 THEN CAST([] AS VARCHAR[]) ELSE ['empty_dataframe'] END AS issue_types
FROM part_listings"""
