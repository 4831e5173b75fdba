"""The keyed merge log: order-free, idempotent, compacting, and blind to uncommitted versions."""
from pyspark.sql import functions as F

from stockrank.sources.keyed import KeyedTable

from helpers import rows_of

SCHEMA = "k string, ts bigint, v string"


def _table(spark, root, every=3):
    return KeyedTable(spark, root, ["k"], [F.col("ts")], ["k", "ts", "v"], compact_every=every)


def test_merges_in_any_order_with_compaction(spark, out_dir):
    batches = [
        [("a", 1, "a1"), ("b", 5, "b5")],
        [("a", 3, "a3"), (None, 2, "n2")],
        [("b", 4, "b4"), ("c", 1, "c1")],
        [("a", 2, "a2"), (None, 7, "n7")],
        [("c", 9, "c9")],
    ]
    expected = [("a", 3, "a3"), ("b", 5, "b5"), ("c", 9, "c9"), (None, 7, "n7")]
    forward = _table(spark, f"{out_dir}/f")
    for i, b in enumerate(batches):
        forward.merge(spark.createDataFrame(b, SCHEMA), [f"b{i}"])
    backward = _table(spark, f"{out_dir}/r", every=100)
    for i, b in reversed(list(enumerate(batches))):
        backward.merge(spark.createDataFrame(b, SCHEMA), [f"b{i}"])
    assert rows_of(forward.read()) == rows_of(backward.read()) == sorted(
        expected, key=lambda r: tuple((x is None, str(x)) for x in r)
    )
    snapshots = spark.read.parquet(f"{out_dir}/f/progress").where(F.col("batch") == "__snapshot__").count()
    assert snapshots >= 1
    assert all(forward.is_merged(f"b{i}") for i in range(5)) and forward.merged() == {f"b{i}" for i in range(5)}
    before = rows_of(forward.read())
    forward.merge(spark.createDataFrame(batches[0], SCHEMA), ["b0-again"])
    assert rows_of(forward.read()) == before


def test_uncommitted_version_is_ignored_and_rewritten(spark, out_dir):
    t = _table(spark, out_dir)
    t.merge(spark.createDataFrame([("a", 1, "a1")], SCHEMA), ["b0"])
    # A version whose progress row never got written, as after a crash.
    spark.createDataFrame([("a", 99, "lost")], SCHEMA).write.parquet(f"{out_dir}/log/version=2")
    assert [r["v"] for r in t.read().collect()] == ["a1"]
    t.merge(spark.createDataFrame([("a", 2, "a2")], SCHEMA), ["b1"])
    assert [r["v"] for r in t.read().collect()] == ["a2"]
