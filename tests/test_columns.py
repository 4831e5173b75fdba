"""Parsing rules of the column expressions."""
from pyspark.sql import functions as F

from stockrank.functions.columns import (
    demand_index_from_json,
    demand_periods_from_json,
    first_price_from_json,
    leadtime_weeks,
    strict_decimal,
    strict_integer,
)


def test_leadtime_weeks_examples(spark):
    cases = [
        ("8 Weeks", 8), ("8-10 Weeks", 10), ("1.5 Weeks", 5), ("0Week", 0), (" 3 Weeks ", 3),
        ("12 weeks", None), ("9 Wks", None), ("5 Days", None), ("In Stock", None), ("", None), (None, None),
        ("99999999999999999999 Weeks", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "leadtime string")
    got = [r[0] for r in df.select(leadtime_weeks()).collect()]
    assert got == [w for _, w in cases]


def test_demand_index_json(spark):
    # Made-up demand payloads covering valid, quoted, empty, truncated and keyless lists.
    cases = [
        ('{"demand_totals":[{"period":"2026-12","demand_index":1.5},{"demand_index":2}]}', 1.5, 2),
        ('{ "demand_totals" : [ { "demand_index" : " 2.25 " } ] }', 2.25, 1),
        ('{"demand_totals":[]}', None, 0),
        ('{"demand_totals":[{"period":"2026-12","demand_index":1.5},{"per', None, None),
        ('{"demand_totals":[{"period":"2026-12"}]}', None, 1),
        ('{"demand_totals":[{"demand_index":"n/a"}]}', None, 1),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "demand_totals string")
    got = [(r[0], r[1]) for r in df.select(demand_index_from_json(), demand_periods_from_json()).collect()]
    assert got == [(i, n) for _, i, n in cases]


def test_first_price(spark):
    rows = [('{"pricing":[{"qty":1,"price":0.35},{"qty":100,"price":0.28}]}',), ('{"pricing":[]}',), ('{"pricing":[{"qty":1,',), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "pricing string").select(first_price_from_json()).collect()]
    assert got == [0.35, None, None, None]


def test_strict_numbers(spark):
    inv = ["1200", "1,200", " 350 ", "500+", "12.0", "n/a", "", None, "-1"]
    moq = ["10", "2,500", "1k", "0.5", "1000000", "N/A", "1 reel", "", None]
    df = spark.createDataFrame(list(zip(inv, moq)), "inventory string, moq string")
    got = df.select(strict_integer("inventory").alias("i"), strict_decimal("moq").alias("m")).collect()
    assert [(r["i"]["value"], r["i"]["failed"]) for r in got] == [
        (1200, False), (None, True), (350, False), (None, True), (None, True), (None, True), (None, False),
        (None, False), (-1, False),
    ]
    assert [(r["m"]["value"], r["m"]["failed"]) for r in got] == [
        (10.0, False), (None, True), (None, True), (0.5, False), (1000000.0, False), (None, True), (None, True),
        (None, False), (None, False),
    ]


def test_flags_treat_null_as_zero(spark):
    from stockrank.operators.features import derive_features

    df = spark.createDataFrame(
        [("A", None, None, None, None, None)],
        "pn string, inventory bigint, leadtime_weeks bigint, moq double, source_type string, datasheet string",
    )
    r = derive_features(df).first()
    assert (r["is_authorized"], r["has_datasheet"], r["in_stock"], r["immediate_availability"]) == (0, 0, 0, 0)
    assert r["log_inventory"] == 0.0 and r["inv_leadtime_weeks"] == 1.0 and r["availability_score"] is None
    empty_sheet = spark.createDataFrame([("B", "")], "pn string, datasheet string")
    assert derive_features(empty_sheet).first()["has_datasheet"] == 1
    assert df.select(F.lit(1)).count() == 1
