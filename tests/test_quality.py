"""Field coverage against plain distinct counts."""
import pytest
from pyspark.sql import functions as F

from stockrank.plans.quality import quality_report_frame
from stockrank.sources.tables import read_table


@pytest.mark.parametrize("name", ["part_listings", "part_demand_nested", "score_log"])
def test_field_coverage_equals_distinct_counts(spark, odd_dir, name):
    df = read_table(spark, odd_dir, name)
    report = quality_report_frame(df).first()
    counts = df.agg(F.count(F.lit(1)), *[f(c) for c in df.columns for f in (F.count, F.count_distinct)]).first()
    assert report.total_rows == report.valid_rows == counts[0] and report.quality_score == 100
    assert [(f.field_name, f.null_count, f.unique_values) for f in report.field_coverage] == [
        (c, counts[0] - counts[1 + 2 * i], counts[2 + 2 * i]) for i, c in enumerate(df.columns)
    ]


def test_values_that_look_alike(spark):
    nan = float("nan")
    rows = [("", b"1", -0.0, [None]), (None, b"1", 0.0, []), ("null", None, nan, None), (" ", b"", nan, [None]), ("", b"1", None, ["null"])]
    df = spark.createDataFrame(rows, "pn string, b binary, d double, a array<string>")
    assert [f.unique_values for f in quality_report_frame(df).first().field_coverage] == [3, 2, 2, 3]
    empty = quality_report_frame(df.limit(0)).first()
    assert [(f.coverage_pct, f.null_count, f.unique_values) for f in empty.field_coverage] == [(None, 0, 0)] * 4
