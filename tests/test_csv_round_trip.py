"""CSV sink: header, quoting, and an exact round trip of awkward text."""
import os

from stockrank.sources.sinks import read_csv, write_csv

from helpers import rows_of


def test_csv_round_trip_keeps_commas_quotes_and_line_breaks(spark, out_dir):
    # Made-up descriptions with the characters that need quoting.
    rows = [
        ("PN-1", 'RES 10K, 1% "thin film"', 12, 0.5),
        ("PN-2", "CAP 100nF\nX7R ±10% 50V", None, 1.0),
        ("PN-3", "", 0, None),
        ("PN-4", None, 5, 2500.0),
        ("  PN-5 ", " padded ", 7, 1.0),
    ]
    df = spark.createDataFrame(rows, "pn string, desc string, inventory bigint, moq double")
    path = os.path.join(out_dir, "csv")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith("pn,desc,inventory,moq") or "pn,desc,inventory,moq" in text
    assert '"RES 10K, 1% ""thin film"""' in text
    back = read_csv(spark, path, schema=df.schema)
    assert rows_of(back) == rows_of(df)
