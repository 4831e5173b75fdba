"""Exact quartiles by selection against NumPy on populations larger than the sketch threshold."""
import numpy as np
import pandas as pd
import pytest

from stockrank.operators.scaling import SMALL_GROUP, fit_robust_stats, robust_scale


def _frame(spark):
    rng = np.random.default_rng(7)
    n = 3 * SMALL_GROUP + 123
    # Made-up feature values: heavy ties, a continuous column and a small group.
    ties = rng.integers(0, 40, size=n).astype(float)
    cont = rng.lognormal(0.0, 2.0, size=n) - 3.0
    grp = np.where(np.arange(n) < 50, "small", "big")
    pdf = pd.DataFrame({"g": grp, "ties": ties, "cont": cont})
    pdf.loc[::97, "cont"] = np.nan
    return spark.createDataFrame(pdf).selectExpr("g", "ties", "nanvl(cont, null) as cont"), pdf


@pytest.mark.parametrize("grouped", [False, True])
def test_quartiles_match_numpy(spark, grouped):
    df, pdf = _frame(spark)
    stats = fit_robust_stats(df, ["ties", "cont"], ["g"] if grouped else []).collect()
    groups = {"big": pdf[pdf.g == "big"], "small": pdf[pdf.g == "small"]} if grouped else {None: pdf}
    assert len(stats) == 2 * len(groups)
    for r in stats:
        sub = groups[r["g"] if grouped else None]
        x = sub[r["feature"]].fillna(0.0).to_numpy()
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        assert (r["q1"], r["median"], r["q3"]) == (q1, med, q3)
        assert r["rows"] == len(x)
        assert r["scale"] == (q3 - q1 if q3 - q1 >= 10 * np.finfo(float).eps else 1.0)


def test_rows_stay_in_place_while_groups_are_scaled(spark, tmp_path):
    df, _ = _frame(spark)
    df.write.parquet(f"{tmp_path}/rows")
    plan = robust_scale(spark.read.parquet(f"{tmp_path}/rows"), ["ties", "cont"], ["g"])._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
