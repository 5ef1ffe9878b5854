"""Ranking operators: ties kept where promised, cut deterministically where not."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import ranking as R


def _scores(spark):
    # Scores are made up for the tests.
    rows = [(1, "a", 5), (2, "a", 9), (3, "a", 9), (4, "b", 1), (5, "b", 7), (6, "b", 7), (7, "c", 3)]
    return spark.createDataFrame(rows, "id bigint, g string, score bigint")


def test_top_k_cuts_ties_by_key(spark):
    got = [r["id"] for r in R.top_k(_scores(spark), [F.desc("score"), F.asc("id")], 3).collect()]
    assert got == [2, 3, 5]


def test_top_dense_ranks_keep_ties(spark):
    got = sorted((r["id"], r["rank"]) for r in R.top_dense_ranks(_scores(spark), "score", 2).collect())
    assert got == [(2, 1), (3, 1), (5, 2), (6, 2)]


def test_leaders_per_group(spark):
    got = sorted(r["id"] for r in R.leaders_per_group(_scores(spark), "g", "score").collect())
    assert got == [2, 3, 5, 6, 7]


def test_rows_at_max_and_mark_top(spark):
    assert sorted(r["id"] for r in R.rows_at_max(_scores(spark), "score").collect()) == [2, 3]
    flagged = {r["id"]: r["is_top"] for r in R.mark_top(_scores(spark), "score", "id").collect()}
    assert [k for k, v in flagged.items() if v] == [2]
