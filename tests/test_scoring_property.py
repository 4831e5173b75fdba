"""Properties that scores keep for any population."""
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockrank import score_population

SCHEMA = "pn string, inventory bigint, leadtime_weeks bigint, moq double, demand_all_time bigint, source_type string"

part = st.tuples(
    st.one_of(st.none(), st.integers(-2, 2000)),
    st.one_of(st.none(), st.integers(0, 20)),
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 10.0, 100.0, 20000.0])),
    st.integers(0, 600),
    st.one_of(st.none(), st.sampled_from(["Authorized", "Other", "authorized"])),
)


def scores(spark, rows):
    return {r["pn"]: (r["priority_score"], r["score_percentile"]) for r in score_population(spark.createDataFrame(rows, SCHEMA)).collect()}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.lists(part, min_size=1, max_size=25), shift=st.integers(1, 1000))
def test_scores_depend_on_the_population_alone(spark, parts, shift):
    rows = [(f"P{i:03d}", *p) for i, p in enumerate(parts)]
    found = scores(spark, rows)
    assert scores(spark, rows[::-1]) == found

    values = [s for s, _ in found.values()]
    assert all(0 <= v <= 100 for v in values)
    if len(set(values)) > 1:
        assert max(values) == 100 and min(values) == 0
    assert max(p for _, p in found.values()) <= 100

    more_demand = scores(spark, [(*r[:4], r[4] + shift, r[5]) for r in rows])
    assert all(abs(more_demand[pn][0] - score) <= 0.0100001 for pn, (score, _) in found.items())
