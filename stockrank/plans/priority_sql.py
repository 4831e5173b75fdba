"""Expected results of the jobs in ``priority``, as DuckDB SQL."""
from stockrank.config import DEFAULT_WEIGHTS
from stockrank.plans.extract_sql import SCORING_POPULATION
from stockrank.plans.scoring_sql import BOOSTS, DEFAULT_SCORES

_FEATURES = [f"coalesce({name}, 0) * {weight!r}::DOUBLE" for name, weight in DEFAULT_WEIGHTS]
_FACTORS = [f"CASE WHEN {test} THEN {factor!r}::DOUBLE ELSE 1 END" for test, factor in BOOSTS]
_NAMES = [*[name for name, _ in DEFAULT_WEIGHTS], "zeroed_unavailable", "ample_stock", "immediate_ship", "authorized_source", "high_demand"]
_WEIGHED = " + ".join(_FEATURES)
_BOOSTED = [" * ".join(["base_score", *_FACTORS[:i]]) for i in range(len(_FACTORS) + 1)]
_AFTER = [*[" + ".join(_FEATURES[: i + 1]) for i in range(len(_FEATURES))], *_BOOSTED]
_CHANGES = [
    *_FEATURES,
    f"CASE WHEN inventory = 0 AND leadtime_weeks > 12 THEN -({_WEIGHED}) ELSE 0 END",
    *[f"{after} - {before}" for before, after in zip(_BOOSTED, _BOOSTED[1:])],
]

SCORE_STEPS = f"""SELECT pn, unnest(range(1, {len(_NAMES) + 1})) AS step, unnest({_NAMES}) AS component,
  unnest([{", ".join(_CHANGES)}]) AS contribution, unnest([{", ".join(_AFTER)}]) AS score_after
FROM ({DEFAULT_SCORES})"""

_FIELDS = ("desc", "category", "manuf", "datasheet")
_OWN = ", ".join(f'CASE WHEN trim(o."{f}", \' \') != \'\' THEN o."{f}" END AS own_{f}' for f in _FIELDS)
_OTHER = ", ".join(
    f'(SELECT l."{f}" FROM part_listings l WHERE l.pn = s.pn AND trim(l."{f}", \' \') != \'\' '
    f"ORDER BY l.timestamp DESC NULLS LAST, l.listing_id DESC LIMIT 1) AS other_{f}"
    for f in _FIELDS
)

_FILLED = ", ".join(f"CASE WHEN own_{f} IS NULL AND other_{f} IS NOT NULL THEN '{f}' END" for f in _FIELDS)
_MISSING = ", ".join(f"CASE WHEN own_{f} IS NULL AND other_{f} IS NULL THEN '{f}' END" for f in _FIELDS)

DESCRIBED_PRIORITY_PARTS = f"""WITH high AS (
  SELECT s.pn, s.priority_score, s.score_percentile, {_OWN}, {_OTHER}
  FROM ({DEFAULT_SCORES}) s JOIN ({SCORING_POPULATION}) o USING (pn) WHERE s.priority_score >= 80)
SELECT pn, priority_score, score_percentile, {", ".join(f'coalesce(own_{f}, other_{f}) AS "{f}"' for f in _FIELDS)},
  list_filter([{_FILLED}], lambda x: x IS NOT NULL) AS filled_fields, list_filter([{_MISSING}], lambda x: x IS NOT NULL) AS missing_fields
FROM high"""
