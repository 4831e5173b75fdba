"""Expected-result SQL (DuckDB dialect) for the scoring jobs, as tests of them.

The statements are spelled out from the scoring rules: features, exact
quartiles by row number with NumPy's linear interpolation, weights in
order, zeroing, compounding boosts, min-max normalisation rounded half to
even, and the mean ascending rank. ``scoring_statement`` writes one
statement per variant; the constants below are the variants the jobs run.
"""
from __future__ import annotations

from collections.abc import Sequence

from stockrank.config import DEFAULT_WEIGHTS, MIN_SCALE, PRESET_WEIGHTS
from stockrank.plans.extract_sql import CHANGED_PARTS_BATCH, SCORING_POPULATION


def _num(x: float) -> str:
    return f"{float(x)!r}e0" if "e" not in repr(float(x)) else repr(float(x))


def _flag(cond: str) -> str:
    return f"CAST(coalesce({cond}, false) AS BIGINT)"


def _nonneg(col: str) -> str:
    return f"greatest(coalesce(CAST({col} AS DOUBLE), 0.0e0), 0.0e0)"


def feature_select(src: str, group: str, log_cols: Sequence[str], inv_cols: Sequence[str]) -> str:
    logs = ",\n    ".join(f"ln(1.0e0 + {_nonneg(c)}) AS log_{c}" for c in log_cols)
    invs = ",\n    ".join(f"1.0e0 / (1.0e0 + {_nonneg(c)}) AS inv_{c}" for c in inv_cols)
    avail = (
        "CASE WHEN inventory IS NULL OR moq IS NULL THEN NULL ELSE least(greatest("
        f"({_flag('inventory > 0')} * 0.5e0 + {_flag('leadtime_weeks = 0')} * 0.3e0) + "
        "least(CAST(inventory AS DOUBLE) / greatest(moq, 1.0e0), 10.0e0) * 0.2e0, 0.0e0), 2.0e0) END"
    )
    return f"""SELECT {group} AS g, s.*,
    {logs},
    {invs},
    {_flag("source_type = 'Authorized'")} AS is_authorized,
    CAST(datasheet IS NOT NULL AS BIGINT) AS has_datasheet,
    {_flag('inventory > 0')} AS in_stock,
    {_flag('leadtime_weeks = 0')} AS immediate_availability,
    {avail} AS availability_score,
    CAST(coalesce(demand_all_time, 0) AS DOUBLE) AS demand_score
  FROM {src} s"""


def quartile_ctes(feat: str, cols: Sequence[str], prefix: str) -> str:
    filled = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0e0) AS {c}" for c in cols)
    names = ", ".join(cols)
    parts = []
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        vidx = f"(n * {_num(q)} + {_num(1.0 - q)} - 1.0e0)"
        lo = f"least(CAST(floor({vidx}) AS BIGINT), n - 1)"
        hi = f"least(CAST(floor({vidx}) AS BIGINT) + 1, n - 1)"
        parts.append(f"max(CASE WHEN r = {lo} THEN value END) AS {name}_a")
        parts.append(f"max(CASE WHEN r = {hi} THEN value END) AS {name}_b")
        parts.append(f"max({vidx} - floor({vidx})) AS {name}_t")
    picks = ",\n    ".join(parts)

    def lerp(n: str) -> str:
        return (
            f"CASE WHEN {n}_t < 0.5e0 THEN {n}_a + ({n}_b - {n}_a) * {n}_t "
            f"ELSE {n}_b - ({n}_b - {n}_a) * (1.0e0 - {n}_t) END"
        )

    wide = ",\n    ".join(
        f"max(CASE WHEN feature = '{c}' THEN median END) AS m_{c}, max(CASE WHEN feature = '{c}' THEN scale END) AS s_{c}"
        for c in cols
    )
    return f"""{prefix}vals AS (
  SELECT g, feature, value FROM (SELECT g, {filled} FROM {feat}) UNPIVOT (value FOR feature IN ({names}))
), {prefix}ranked AS (
  SELECT g, feature, value, row_number() OVER (PARTITION BY g, feature ORDER BY value) - 1 AS r,
         count(*) OVER (PARTITION BY g, feature) AS n
  FROM {prefix}vals
), {prefix}picks AS (
  SELECT g, feature, max(n) AS n,
    {picks}
  FROM {prefix}ranked GROUP BY g, feature
), {prefix}stats AS (
  SELECT g, feature, CAST(n AS BIGINT) AS "rows", {lerp('q1')} AS q1, {lerp('median')} AS median, {lerp('q3')} AS q3
  FROM {prefix}picks
), {prefix}scales AS (
  SELECT g, feature, q1, median, q3, CASE WHEN q3 - q1 < {MIN_SCALE!r} THEN 1.0e0 ELSE q3 - q1 END AS scale, "rows"
  FROM {prefix}stats
), {prefix}wide AS (
  SELECT g,
    {wide}
  FROM {prefix}scales GROUP BY g
)"""


def scaled_select(feat: str, wide: str, cols: Sequence[str]) -> str:
    repl = ",\n    ".join(f"(coalesce(CAST(f.{c} AS DOUBLE), 0.0e0) - w.m_{c}) / w.s_{c} AS {c}" for c in cols)
    return f"""SELECT f.* REPLACE (
    {repl})
  FROM {feat} f JOIN {wide} w ON f.g IS NOT DISTINCT FROM w.g"""


BOOSTS = (
    ("inventory >= 10 * moq", 1.10),
    ("leadtime_weeks = 0", 1.15),
    ("source_type = 'Authorized'", 1.05),
    ("demand_all_time > 100", 1.08),
)


def score_ctes(scaled: str, weights: Sequence[tuple[str, float]], available: Sequence[str], prefix: str) -> str:
    total = "0.0e0"
    for f, w in weights:
        if f in available:
            total = f"({total} + coalesce(CAST({f} AS DOUBLE), 0.0e0) * {_num(w)})"
    base = f"CASE WHEN inventory = 0 AND leadtime_weeks > 12 THEN 0.0e0 ELSE {total} END"
    ctes = [f"{prefix}b0 AS (SELECT *, {base} AS base_score, {base} AS _s0 FROM {scaled})"]
    for i, (cond, m) in enumerate(BOOSTS, start=1):
        ctes.append(
            f"{prefix}b{i} AS (SELECT * EXCLUDE (_s{i-1}), CASE WHEN {cond} THEN _s{i-1} * {_num(m)} ELSE _s{i-1} END AS _s{i} FROM {prefix}b{i-1})"
        )
    ctes.append(f"{prefix}boosted AS (SELECT * EXCLUDE (_s{len(BOOSTS)}), _s{len(BOOSTS)} AS boosted_score FROM {prefix}b{len(BOOSTS)})")
    return ",\n".join(ctes)


def normalize_select(src: str) -> str:
    return f"""SELECT *, CASE WHEN mx = mn THEN 50.0e0
    ELSE round_even(greatest((boosted_score - mn) / (mx - mn) * 100.0e0, 0.0e0) * 100.0e0, 0) / 100.0e0 END AS priority_score
  FROM (SELECT *, min(boosted_score) OVER (PARTITION BY g) AS mn, max(boosted_score) OVER (PARTITION BY g) AS mx FROM {src})"""


def percentile_select(src: str) -> str:
    return f"""SELECT *, (rank() OVER (PARTITION BY g ORDER BY priority_score)
    + (count(*) OVER (PARTITION BY g, priority_score) - 1) / 2.0e0)
    / count(*) OVER (PARTITION BY g) * 100.0e0 AS score_percentile
  FROM {src}"""


SCALED_DEFAULT = ("log_inventory", "log_moq", "inv_leadtime_weeks", "inv_moq", "availability_score", "demand_score")
RAW_DEMAND = ("demand_all_time", "demand_index")
FEATURES_ALWAYS = ("is_authorized", "has_datasheet", "in_stock", "immediate_availability")


def scoring_statement(
    columns: str,
    weights: Sequence[tuple[str, float]] = DEFAULT_WEIGHTS,
    group: str = "0",
    keep_raw_demand: bool = False,
    impute: bool = False,
    normalize: bool = True,
    price: bool = False,
    custom_weight: float | None = None,
    population: str = SCORING_POPULATION,
    order: str = "",
) -> str:
    log_cols = ["inventory", "moq"] + (["first_price"] if price else [])
    inv_cols = ["leadtime_weeks", "moq"] + (["first_price"] if price else [])
    scaled = [f"log_{c}" for c in log_cols[:2]] + [f"inv_{c}" for c in inv_cols[:2]]
    if price:
        scaled = ["log_inventory", "log_moq", "log_first_price", "inv_leadtime_weeks", "inv_moq", "inv_first_price"]
    scaled += ["availability_score", "demand_score"] + ([] if keep_raw_demand else list(RAW_DEMAND))
    src = "pop"
    imp = ""
    if impute:
        imp = (
            ", imp AS (SELECT * REPLACE (CAST(coalesce(inventory, 0) AS BIGINT) AS inventory, "
            "CAST(coalesce(leadtime_weeks, 0) AS BIGINT) AS leadtime_weeks, "
            "CAST(coalesce(demand_all_time, 0) AS BIGINT) AS demand_all_time, coalesce(moq, 1.0e0) AS moq) FROM pop)"
        )
        src = "imp"
    available = set(scaled) | set(FEATURES_ALWAYS)
    weights = list(weights)
    extra = ""
    scaled_src = "scaled"
    if custom_weight is not None:
        extra = (
            ", custom AS (SELECT *, CASE WHEN demand_all_time + 1.0e0 <> 0 THEN first_price / (demand_all_time + 1.0e0) END"
            " AS price_demand_ratio FROM scaled)"
        )
        scaled_src = "custom"
        available.add("price_demand_ratio")
        weights.append(("price_demand_ratio", custom_weight))
    if normalize:
        tail = f"normed AS ({normalize_select('boosted')}), pct AS ({percentile_select('normed')})"
    else:
        tail = f"normed AS (SELECT *, boosted_score AS priority_score FROM boosted), pct AS ({percentile_select('normed')})"
    return f"""WITH pop AS ({population}){imp},
feat AS ({feature_select(src, group, log_cols, inv_cols)}),
{quartile_ctes('feat', scaled, '')},
scaled AS ({scaled_select('feat', 'wide', scaled)}){extra},
{score_ctes(scaled_src, weights, sorted(available), '')},
{tail}
SELECT {columns} FROM pct {order}"""


SCORE_COLUMNS = (
    "pn, pn_clean, category, inventory, leadtime_weeks, moq, source_type, demand_all_time, demand_index, "
    "log_inventory, log_moq, inv_leadtime_weeks, inv_moq, is_authorized, has_datasheet, in_stock, "
    "immediate_availability, availability_score, demand_score, base_score, boosted_score, priority_score, "
    "score_percentile"
)

DEFAULT_SCORES = scoring_statement(SCORE_COLUMNS)

SCALED_FEATURES = scoring_statement(
    "pn, inventory, leadtime_weeks, moq, source_type, demand_all_time, demand_index, log_inventory, log_moq, "
    "inv_leadtime_weeks, inv_moq, is_authorized, has_datasheet, in_stock, immediate_availability, "
    "availability_score, demand_score"
)

TOP_HUNDRED_PARTS = scoring_statement(
    "pn, category, inventory, source_type, priority_score, score_percentile",
    order="ORDER BY priority_score DESC, pn ASC LIMIT 100",
)

# The price-aware weight set in its stored order.
PRICE_AWARE_WEIGHTS = (
    ("demand_score", 0.3),
    ("availability_score", 0.3),
    ("inv_leadtime_weeks", 0.15),
    ("inv_first_price", 0.1),
    ("inv_moq", 0.1),
    ("is_authorized", 0.05),
)

RAW_DEMAND_SCORES = scoring_statement(
    "pn, CAST(demand_all_time AS BIGINT) AS demand_all_time, demand_index, base_score, boosted_score, priority_score, score_percentile",
    keep_raw_demand=True,
)

UNNORMALIZED_SCORES = scoring_statement(
    "pn, base_score, boosted_score, priority_score, score_percentile", normalize=False
)

IMPUTED_SCORES = scoring_statement(
    "pn, inventory, leadtime_weeks, moq, base_score, boosted_score, priority_score, score_percentile", impute=True
)

CATEGORY_SCORES = scoring_statement(
    "pn, category, base_score, boosted_score, priority_score, score_percentile", group="category"
)

BALANCED_STRATEGY_SCORES = scoring_statement(
    "pn, 'balanced' AS set_name, base_score, boosted_score, priority_score, score_percentile",
    weights=PRESET_WEIGHTS["balanced"],
)

DATASHEET_BONUS_SCORES = scoring_statement(
    "pn, base_score, boosted_score, priority_score, score_percentile",
    weights=(*DEFAULT_WEIGHTS, ("has_datasheet", 0.05)),
)

PRICE_AWARE_SCORES = scoring_statement(
    "pn, first_price, log_first_price, inv_first_price, base_score, priority_score, score_percentile",
    weights=PRICE_AWARE_WEIGHTS,
    price=True,
)

PRICE_PER_DEMAND_SCORES = scoring_statement(
    "pn, first_price, price_demand_ratio, base_score, priority_score, score_percentile", custom_weight=0.10
)

CHUNK_POPULATION = f"""SELECT *, CAST(floor((row_number() OVER (ORDER BY pn) - 1) / 50000) AS BIGINT) AS chunk
FROM ({SCORING_POPULATION})"""

CHUNK_SCORES = scoring_statement(
    "pn, chunk, priority_score, score_percentile", group="chunk", population=CHUNK_POPULATION
)


def boost_count_statement() -> str:
    scaled = scoring_statement("*")
    return f"""SELECT * FROM (
  SELECT 'ample_stock' AS boost, 1.1e0 AS multiplier, CAST(count_if(inventory >= 10 * moq) AS BIGINT) AS parts FROM ({scaled})
  UNION ALL SELECT 'immediate_ship', 1.15e0, CAST(count_if(leadtime_weeks = 0) AS BIGINT) FROM ({scaled})
  UNION ALL SELECT 'authorized_source', 1.05e0, CAST(count_if(source_type = 'Authorized') AS BIGINT) FROM ({scaled})
  UNION ALL SELECT 'high_demand', 1.08e0, CAST(count_if(demand_all_time > 100) AS BIGINT) FROM ({scaled})
  UNION ALL SELECT 'zeroed_unavailable', CAST(NULL AS DOUBLE), CAST(count_if(inventory = 0 AND leadtime_weeks > 12) AS BIGINT) FROM ({scaled})
)"""


BOOST_COUNTS = boost_count_statement()


def strategy_scores_statement(population: str = SCORING_POPULATION) -> str:
    parts = []
    for name, weights in (
        ("availability_focused", PRESET_WEIGHTS["availability_focused"]),
        ("balanced", PRESET_WEIGHTS["balanced"]),
        ("datasheet_bonus", (*PRESET_WEIGHTS["balanced"], ("has_datasheet", 0.05))),
        ("demand_focused", PRESET_WEIGHTS["demand_focused"]),
        (
            "price_aware",
            PRICE_AWARE_WEIGHTS,
        ),
    ):
        parts.append(
            scoring_statement(f"pn, '{name}' AS set_name, priority_score, score_percentile", weights=weights, population=population)
        )
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


ALL_STRATEGY_SCORES = strategy_scores_statement()

STRATEGY_SUMMARY = f"""SELECT set_name, count(*) AS parts, avg(priority_score) AS mean_score, min(priority_score) AS min_score,
  max(priority_score) AS max_score, CAST(count_if(priority_score > 80) AS BIGINT) AS above_80
FROM ({ALL_STRATEGY_SCORES}) GROUP BY set_name"""


def saved_scale_statement() -> str:
    full = scoring_statement("*")
    # Full-run statistics, then the changed parts scaled and ranged with them.
    batch_feats = feature_select("batch", "0", ["inventory", "moq"], ["leadtime_weeks", "moq"])
    cols = list(SCALED_DEFAULT) + list(RAW_DEMAND)
    full_pop = f"WITH pop AS ({SCORING_POPULATION}), feat AS ({feature_select('pop', '0', ['inventory', 'moq'], ['leadtime_weeks', 'moq'])}),\n{quartile_ctes('feat', cols, '')}"
    return f"""{full_pop},
rng AS (SELECT min(boosted_score) AS mn, max(boosted_score) AS mx FROM ({full})),
batch AS ({CHANGED_PARTS_BATCH}),
bfeat AS ({batch_feats}),
bscaled AS ({scaled_select('bfeat', 'wide', cols)}),
{score_ctes('bscaled', DEFAULT_WEIGHTS, cols + list(FEATURES_ALWAYS), 'x')}
SELECT pn, base_score, boosted_score,
  round_even(greatest((boosted_score - mn) / (mx - mn) * 100.0e0, 0.0e0) * 100.0e0, 0) / 100.0e0 AS priority_score
FROM xboosted, rng"""


SAVED_SCALE_SCORES = saved_scale_statement()

FEATURE_QUARTILES = f"""WITH pop AS ({SCORING_POPULATION}),
feat AS ({feature_select('pop', '0', ['inventory', 'moq'], ['leadtime_weeks', 'moq'])}),
{quartile_ctes('feat', list(SCALED_DEFAULT) + list(RAW_DEMAND), '')}
SELECT feature, q1, median, q3, scale, "rows" FROM scales"""
