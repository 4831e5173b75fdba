"""Expected-result SQL (DuckDB dialect) for the comparison of strategies with later demand."""
from stockrank.plans.extract_sql import DEMAND_INDEX, SCORING_POPULATION
from stockrank.plans.scoring_sql import strategy_scores_statement

CUTOFF = "epoch_us(TIMESTAMP '2026-12-01')"

KNOWN_POPULATION = (
    SCORING_POPULATION.replace("2027-01-01", "2026-12-01")
    .replace("FROM part_listings", f"FROM (SELECT * FROM part_listings WHERE epoch_us(ingested_at) < {CUTOFF})")
    .replace("FROM part_demand", f"FROM (SELECT * FROM part_demand WHERE epoch_us(created_at) < {CUTOFF})")
)

STRATEGY_FORESIGHT = f"""WITH later AS (
  SELECT DISTINCT ON (pn) pn, coalesce({DEMAND_INDEX}, 0.0) AS outcome FROM part_demand
  WHERE pn IS NOT NULL AND demand_all_time >= 0 AND epoch_us(created_at) >= {CUTOFF}
  ORDER BY pn, created_at DESC, demand_all_time DESC, {DEMAND_INDEX} DESC NULLS LAST
), judged AS (
  SELECT s.*, outcome FROM ({strategy_scores_statement(KNOWN_POPULATION)}) s LEFT JOIN later USING (pn)
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY set_name ORDER BY priority_score) + (count(*) OVER (PARTITION BY set_name, priority_score) - 1) / 2 AS a,
    rank() OVER (PARTITION BY set_name ORDER BY outcome) + (count(*) OVER (PARTITION BY set_name, outcome) - 1) / 2 AS b
  FROM judged WHERE outcome IS NOT NULL
), found AS (
  SELECT set_name, count(*) AS evaluated_parts,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 4) END AS rank_correlation, avg(outcome) AS mean_outcome,
    count(*) FILTER (score_percentile >= 90) AS leading_parts, avg(outcome) FILTER (score_percentile >= 90) AS leading_outcome
  FROM ranked GROUP BY set_name
)
SELECT n.set_name, (SELECT count(*) FROM judged j WHERE j.set_name = n.set_name) AS parts, coalesce(evaluated_parts, 0) AS evaluated_parts,
  rank_correlation, mean_outcome, coalesce(leading_parts, 0) AS leading_parts, leading_outcome
FROM (SELECT DISTINCT set_name FROM weight_sets) n LEFT JOIN found USING (set_name)"""
