"""Vector and matrix operators on hand-made inputs with known answers."""

from __future__ import annotations

import math
import random

from quarry.operators import vectors as V
from quarry.operators.multiset import multiset_equal

MATRIX = "matrix_id bigint, row_idx int, vec array<bigint>"


def _matrix(spark, mid, rows):
    return spark.createDataFrame([(mid, i, r) for i, r in enumerate(rows)], MATRIX)


def test_stated_nonzero_diagonal_product(spark):
    m = _matrix(spark, 1, [[5, 1, 0], [8, 0, 9], [2, 2, 7], [6, 1, 3]])
    assert V.nonzero_diagonal_product(m).collect()[0]["product"] == 35


def test_all_zero_and_tall_matrices(spark):
    zero = _matrix(spark, 2, [[0, 1], [1, 0]])
    tall = _matrix(spark, 3, [[5], [6], [7]])
    got = {r["matrix_id"]: r["product"] for r in V.nonzero_diagonal_product(zero.union(tall)).collect()}
    assert got == {2: 1, 3: 5}


def test_outer_product_of_two_by_two(spark):
    m = _matrix(spark, 1, [[1, 2], [3, 4]])
    got = {(r["i"], r["j"]): r["product"] for r in V.outer_product(m).collect()}
    assert len(got) == 16
    assert all(got[(i, j)] == (i + 1) * (j + 1) for i in range(4) for j in range(4))


def test_outer_product_skips_missing_rows(spark):
    m = spark.createDataFrame([(1, 0, [1, 2]), (1, 2, [5])], MATRIX)
    got = {(r["i"], r["j"]): r["product"] for r in V.outer_product(m).collect()}
    assert got[(2, 2)] == 25 and got[(0, 2)] == 5 and len(got) == 9


def test_distinct_vectors_keeps_order_within_vector(spark):
    df = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2, 3]), (3, [4, 5, 6]), (4, [3, 2, 1])],
                               "id bigint, vec array<bigint>")
    got = [list(r["vec"]) for r in V.distinct_vectors(df, ordered=True).collect()]
    assert got == [[1, 2, 3], [3, 2, 1], [4, 5, 6]]


def test_rows_containing_ignores_order_and_repeats(spark):
    df = spark.createDataFrame([(1, [2, 1, 1]), (2, [1, 1, 3]), (3, [4, 0, 2]), (4, [0, 4, 1, 2])],
                               "id bigint, vec array<bigint>")
    got = sorted((r["pattern_id"], r["id"]) for r in V.rows_containing(df, {1: [1, 2, 2], 2: [0, 4]}).collect())
    assert got == [(1, 1), (1, 4), (2, 3), (2, 4)]


def test_non_constant_rows(spark):
    df = spark.createDataFrame([(1, [3, 3, 3]), (2, [1, 1, 2])], "id bigint, vec array<bigint>")
    assert [r["id"] for r in V.non_constant_rows(df).collect()] == [2]


def test_multiset_equal_stated_and_edges(spark):
    left = spark.createDataFrame([(1, v) for v in [7, 3, 7, 9]] + [(2, 1), (2, 1), (3, None)],
                                 "k bigint, v bigint")
    right = spark.createDataFrame([(1, v) for v in [9, 7, 3, 7]] + [(2, 1), (2, 2), (4, 9)],
                                  "k bigint, v bigint")
    got = {r["k"]: r["is_equal"] for r in multiset_equal(left, right, ["k"], "v").collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def test_pairwise_distances_brute_force(spark):
    rnd = random.Random(5)
    pts = [(i, [rnd.uniform(-1, 1) for _ in range(5)]) for i in range(23)]
    pts.append((99, [1.0, 2.0]))  # a different length pairs only with itself
    df = spark.createDataFrame(pts, "id bigint, vec array<double>")
    for blocks in (1, 3):
        got = {(r["x_id"], r["y_id"]): r["distance"] for r in V.pairwise_distances(df, blocks).collect()}
        want = {(a, b): math.sqrt(sum((x - y) ** 2 for x, y in zip(va, vb)))
                for a, va in pts for b, vb in pts if len(va) == len(vb)}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
        assert all(got[(a, a)] == 0.0 for a, _ in pts)
        assert all(got[(a, b)] == got[(b, a)] for a, b in want)


def test_squared_distance_column(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 0.0, -1.0]), ([0.5], [0.5])],
                               "x array<double>, y array<double>")
    got = [r[0] for r in df.select(V.squared_distance(df["x"], df["y"])).collect()]
    assert got == [20.0, 0.0]
