"""Scores of small hand-made frames against values worked out from the formulas."""
import pytest
from pyspark.sql import functions as F

from stockrank import ScoringConfig, preset, score_parts, score_population
from stockrank.plans.scoring_jobs import score_imputed_frame

SCHEMA = "pn string, inventory bigint, leadtime_weeks bigint, moq double, demand_all_time bigint, source_type string"


def _by_pn(df, *cols):
    return {r["pn"]: tuple(r[c] for c in cols) for r in df.select("pn", *cols).collect()}


def test_unit_fixture(spark):
    rows = [
        ("PART001", 100, 0, 1.0, 500, "Authorized", "ds1"),
        ("PART002", 0, 8, 100.0, 20, "Other", None),
        ("PART003", 50, 2, 10.0, 200, "Authorized", "ds3"),
        ("PART004", 1000, 1, 1.0, 1000, "Authorized", "ds4"),
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", datasheet string")
    got = _by_pn(score_population(df), "base_score", "boosted_score", "priority_score", "score_percentile")
    expected = {
        "PART001": (0.561344, 0.745605, 95.78, 75.0),
        "PART002": (-1.144254, -1.144254, 0.0, 25.0),
        "PART003": (-0.245344, -0.257611, 44.93, 50.0),
        "PART004": (0.717684, 0.828925, 100.0, 100.0),
    }
    for pn, (base, boosted, score, pct) in expected.items():
        b, bo, s, p = got[pn]
        assert b == pytest.approx(base, abs=1e-6)
        assert bo == pytest.approx(boosted, abs=1e-6)
        assert s == score
        assert p == pct
    raw = _by_pn(score_population(df, ScoringConfig(keep_raw_demand=True)), "priority_score")
    assert {k: v[0] for k, v in raw.items()} == {"PART001": 95.59, "PART002": 0.0, "PART003": 42.46, "PART004": 100.0}


def test_integration_fixture_unavailable_outranks_negative(spark):
    rows = [
        ("PART001", 1000, 0, 1.0, 5000, "Authorized", "ds"),
        ("PART002", 0, 16, 1000.0, 10, "Other", "ds"),
        ("PART003", 50, 2, 10.0, 1000, "Authorized", None),
        ("PART004", 500, 1, 100.0, 500, "Other", "ds"),
        ("PART005", 10, 4, 1.0, 2000, "Authorized", "ds"),
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", datasheet string").withColumns(
        {"first_price": F.lit(1.5), "category": F.lit("c"), "desc": F.lit("d")}
    )
    got = _by_pn(score_population(df), "base_score", "boosted_score", "priority_score", "score_percentile")
    expected = {
        "PART001": (1.750138, 2.324620, 100.0, 100.0),
        "PART002": (0.0, 0.0, 2.10, 40.0),
        "PART003": (0.050000, 0.052500, 4.31, 60.0),
        "PART004": (-0.049862, -0.049862, 0.0, 20.0),
        "PART005": (0.650138, 0.750909, 33.72, 80.0),
    }
    for pn, (base, boosted, score, pct) in expected.items():
        b, bo, s, p = got[pn]
        assert b == pytest.approx(base, abs=1e-6)
        assert bo == pytest.approx(boosted, abs=1e-6)
        assert (s, p) == (score, pct)


def test_strategy_fixture(spark):
    rows = [
        ("HIGH_DEMAND", 50, 4, 100.0, 5000, "Other"),
        ("IMMEDIATE_SHIP", 1000, 0, 1.0, 100, "Other"),
        ("LOW_COST", 10, 12, 1000.0, 50, "Other"),
        ("AUTHORIZED_ONLY", 200, 2, 10.0, 800, "Authorized"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = {
        "balanced": {"HIGH_DEMAND": 85.75, "IMMEDIATE_SHIP": 100.0, "LOW_COST": 0.0, "AUTHORIZED_ONLY": 63.05},
        "demand_focused": {"HIGH_DEMAND": 100.0, "IMMEDIATE_SHIP": 64.65, "LOW_COST": 0.0, "AUTHORIZED_ONLY": 48.30},
        "availability_focused": {"HIGH_DEMAND": 47.11, "IMMEDIATE_SHIP": 100.0, "LOW_COST": 0.0, "AUTHORIZED_ONLY": 63.02},
    }
    for name, scores in expected.items():
        got = _by_pn(score_population(df, preset(name)), "priority_score")
        assert {k: v[0] for k, v in got.items()} == scores


EDGE_ROWS = [
    ("EDGE1", 100, None, 1.0, 0, "Authorized"),
    ("EDGE2", 100, 0, None, 0, "Other"),
    ("EDGE3", None, 3, 5.0, None, None),
    ("EDGE4", 0, 13, 1.0, 0, "Authorized"),
    ("EDGE5", 0, 12, 0.0, 0, "Other"),
    ("EDGE6", -5, 2, 10.0, 0, "Other"),
    ("EDGE7", 40, 1, 4.0, 250, "Authorized"),
    ("EDGE8", 0, 12, 0.0, 0, "Other"),
]


def test_edge_fixture_default_and_imputed(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    default = _by_pn(score_population(df), "priority_score", "score_percentile")
    assert default == {
        "EDGE1": (1.76, 87.5),
        "EDGE2": (0.31, 75.0),
        "EDGE3": (0.0, 12.5),
        "EDGE4": (0.05, 50.0),
        "EDGE5": (0.05, 50.0),
        "EDGE6": (0.01, 25.0),
        "EDGE7": (100.0, 100.0),
        "EDGE8": (0.05, 50.0),
    }
    imputed = _by_pn(score_imputed_frame(df), "priority_score", "score_percentile")
    assert imputed == {
        "EDGE1": (0.80, 87.5),
        "EDGE2": (0.71, 75.0),
        "EDGE3": (0.0, 18.75),
        "EDGE4": (0.08, 37.5),
        "EDGE5": (0.14, 56.25),
        "EDGE6": (0.0, 18.75),
        "EDGE7": (100.0, 100.0),
        "EDGE8": (0.14, 56.25),
    }


def test_edge_availability_is_null_when_inputs_missing(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    from stockrank.operators.features import derive_features

    got = _by_pn(derive_features(df), "availability_score")
    assert got["EDGE1"][0] == 2.0
    assert got["EDGE2"][0] is None
    assert got["EDGE3"][0] is None
    assert got["EDGE6"][0] == 0.0
    assert got["EDGE7"][0] == 2.0


def test_degenerate_inputs(spark):
    only_two = spark.createDataFrame([("A", 100), ("B", 50)], "pn string, inventory bigint")
    got = _by_pn(score_parts(only_two), "priority_score", "score_percentile")
    assert got == {"A": (50.0, 75.0), "B": (50.0, 75.0)}
    empty = spark.createDataFrame([], SCHEMA)
    out = score_parts(empty)
    assert "priority_score" in out.columns and "boosted_score" in out.columns
    assert out.count() == 0


def test_score_is_independent_of_partitioning(spark):
    df = spark.createDataFrame(EDGE_ROWS * 1, SCHEMA)
    a = _by_pn(score_population(df), "priority_score", "score_percentile")
    b = _by_pn(score_population(df.repartition(5)), "priority_score", "score_percentile")
    assert a == b


def test_override_weights_merge_and_warn(spark):
    cfg = ScoringConfig()
    with pytest.warns(UserWarning):
        merged = cfg.merged_weights({"has_datasheet": 0.05})
    assert merged.weights[-1] == ("has_datasheet", 0.05)
    assert dict(merged.weights)["demand_score"] == 0.35
