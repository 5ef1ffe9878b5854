"""Series operators against brute-force Python, sorted over many partitions so that
runs and predecessors cross their edges."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from quarry.operators import sequences as S

SCHEMA = "series_id bigint, pos bigint, value bigint"


def _series(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _by_series(rows):
    out = {}
    for sid, pos, val in rows:
        out.setdefault(sid, []).append((pos, val))
    return {k: [v for _, v in sorted(vs)] for k, vs in out.items()}


def _random_rows(seed=7, series=5, length=40):
    rnd = random.Random(seed)
    rows = []
    for sid in range(series):
        positions = rnd.sample(range(1000), length if sid else length * 5)  # series 0 is hot
        for p in positions:
            rows.append((sid, p, rnd.choice([0, 0, 1, 2, 2, 3])))
    return rows


def test_stated_max_after_zero(spark):
    values = [0, 4, 9, 0, 0, 8, 1, 0]
    df = _series(spark, [(1, i, v) for i, v in enumerate(values)])
    got = S.max_after_marker(df, "series_id", "pos", "value", 0, partitions=2).collect()
    assert [(r["series_id"], r["value"]) for r in got] == [(1, 8)]


def test_stated_run_lengths(spark):
    values = [7, 7, 1, 4, 4, 4, 4]
    df = _series(spark, [(1, i, v) for i, v in enumerate(values)])
    got = S.run_lengths(df, "series_id", "pos", "value", partitions=2).orderBy("run").collect()
    assert [(r["value"], r["length"]) for r in got] == [(7, 2), (1, 1), (4, 4)]
    assert [r["run"] for r in got] == [1, 2, 3]


@pytest.mark.parametrize("partitions", [1, 3, 40, 150])
def test_run_lengths_brute_force(spark, partitions):
    rows = _random_rows()
    got = S.run_lengths(_series(spark, rows), "series_id", "pos", "value", partitions=partitions).collect()
    want = []
    for sid, vals in _by_series(rows).items():
        run, i = 0, 0
        while i < len(vals):
            j = i
            while j < len(vals) and vals[j] == vals[i]:
                j += 1
            run += 1
            want.append((sid, run, vals[i], j - i))
            i = j
    assert sorted((r["series_id"], r["run"], r["value"], r["length"]) for r in got) == sorted(want)
    # Runs expand back to their series.
    for sid, vals in _by_series(rows).items():
        runs = sorted((r["run"], r["value"], r["length"]) for r in got if r["series_id"] == sid)
        assert [v for _, v, n in runs for _ in range(n)] == vals


@pytest.mark.parametrize("partitions", [1, 4, 150])
def test_previous_and_max_after_zero_brute_force(spark, partitions):
    rows = _random_rows(seed=11)
    got = S.max_after_marker(_series(spark, rows), "series_id", "pos", "value", 0, partitions).collect()
    want = {}
    for sid, vals in _by_series(rows).items():
        after = [b for a, b in zip(vals, vals[1:]) if a == 0]
        if after:
            want[sid] = max(after)
    assert {r["series_id"]: r["value"] for r in got} == want


def test_zero_only_last_gives_no_row(spark):
    df = _series(spark, [(1, 0, 4), (1, 1, 0), (2, 0, 1)])
    assert S.max_after_marker(df, "series_id", "pos", "value", 0, 3).count() == 0


def test_replace_first_max_keeps_later_maxima(spark):
    df = _series(spark, [(1, 5, 9), (1, 2, 9), (1, 7, 3), (2, 1, -4)])
    got = {r["pos"]: r["value"] for r in S.replace_first_max(df, "series_id", "pos", "value").collect()}
    assert got == {5: 9, 2: 0, 7: 3, 1: 0}


def test_negate_between_is_strict(spark):
    df = spark.createDataFrame([(1, i, Decimal(v)) for i, v in enumerate(["3.00", "3.01", "7.99", "8.00", "-5"])],
                               "series_id bigint, pos bigint, value decimal(5,2)")
    got = [r["value"] for r in S.negate_between(df, "value", 3, 8).orderBy("pos").collect()]
    assert got == [Decimal("3.00"), Decimal("-3.01"), Decimal("-7.99"), Decimal("8.00"), Decimal("-5.00")]


def test_dense_positions_are_a_permutation(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(997)]
    df = spark.createDataFrame([(v,) for v in values], "length int").repartition(7)
    got = S.sorted_values(df, "length").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(values) + 1))
    assert [r["value"] for r in sorted(got, key=lambda r: r["pos"])] == sorted(values)


def test_positions_are_exact_over_many_partitions(spark):
    from quarry.session import new_work_dir
    from quarry.sources.files import read_numeric_series

    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.exchange.reuse": "false",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        path = new_work_dir(spark, "test-lines")
        (spark.range(200).selectExpr("array_join(transform(sequence(id * 100, id * 100 + 99), x -> string(x)), ',') value")
         .coalesce(1).write.text(path))
        got = read_numeric_series(spark, path)
        assert got.count() == 20_000 and got.where("pos != value").isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
