"""Properties over generated series: runs expand back to their series over any number
of partitions, permutations are multiset-equal, predecessors match a direct definition."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import sequences as S
from quarry.operators.multiset import multiset_equal

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

series_values = st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=40)


@SLOW
@given(values=series_values, partitions=st.integers(min_value=1, max_value=9), gap=st.integers(1, 5))
def test_runs_expand_back(spark, values, partitions, gap):
    rows = [(7, i * gap, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_id bigint, pos bigint, value bigint")
    runs = sorted((r["run"], r["value"], r["length"])
                  for r in S.run_lengths(df, "series_id", "pos", "value", partitions).collect())
    assert [r for r, _, _ in runs] == list(range(1, len(runs) + 1))
    assert [v for _, v, n in runs for _ in range(n)] == values
    assert all(a[1] != b[1] for a, b in zip(runs, runs[1:]))


@SLOW
@given(values=series_values, partitions=st.integers(min_value=1, max_value=9))
def test_previous_value(spark, values, partitions):
    rows = [(1, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_id bigint, pos bigint, value bigint")
    got = {r["pos"]: (r["has_prev"], r["prev_value"])
           for r in S.with_previous(df, "series_id", "pos", "value", partitions).collect()}
    assert got == {i: (i > 0, values[i - 1] if i else None) for i in range(len(values))}


@SLOW
@given(values=st.lists(st.integers(0, 5), max_size=30), data=st.data())
def test_permutation_is_multiset_equal(spark, values, data):
    shuffled = data.draw(st.permutations(values))
    left = spark.createDataFrame([(1, v) for v in values] + [(1, None)], "k bigint, v bigint")
    right = spark.createDataFrame([(1, v) for v in shuffled], "k bigint, v bigint")
    assert multiset_equal(left, right, ["k"], "v").collect()[0]["is_equal"] is True
    if values:
        extra = spark.createDataFrame([(1, values[0])], "k bigint, v bigint")
        assert multiset_equal(left, right.union(extra), ["k"], "v").collect()[0]["is_equal"] is False
