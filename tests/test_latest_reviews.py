"""Keeping each review once, through repeated files and interrupted updates (reviews are made up)."""

from __future__ import annotations

import pytest

from quarry import schemas
from quarry.session import new_work_dir
from quarry.sources.files import write_csv
from quarry.streaming import reviews as streams


def _reviews(spark, rows):
    names = schemas.APP_REVIEWS.names
    full = [tuple({"review_id": i, "thumbs_up_count": n, "content": text}.get(c) for c in names) for i, n, text in rows]
    return spark.createDataFrame(full, schemas.APP_REVIEWS)


def _kept(spark, table):
    return {r["review_id"]: (r["thumbs_up_count"], r["content"]) for r in streams.read_latest(spark, table).collect()}


def test_newest_state_whatever_the_order_of_arrival(spark):
    root = new_work_dir(spark, "test-latest")
    waves = [[("a", 3, "x"), ("b", None, "old"), ("c", 1, None)], [("a", 2, "y"), ("b", 0, "new"), ("d", 5, 'say "hi"\nthere')], []]
    wanted = [{"a": (3, "x"), "b": (None, "old"), "c": (1, None)},
              {"a": (3, "x"), "b": (0, "new"), "c": (1, None), "d": (5, 'say "hi"\nthere')}]
    for i, rows in enumerate(waves):
        write_csv(_reviews(spark, rows), f"{root}/in/{i}")
        write_csv(_reviews(spark, waves[0]), f"{root}/in/{i}-again")
        streams.keep_latest(spark, f"{root}/in/*", f"{root}/table", f"{root}/checkpoint")
        assert _kept(spark, f"{root}/table") == wanted[min(i, 1)]


def test_update_that_stopped_halfway_is_completed(spark, monkeypatch):
    root = new_work_dir(spark, "test-latest")
    table, merging = f"{root}/table", f"{root}/merging"
    spark.createDataFrame([], streams.LATEST_REVIEWS).write.partitionBy("part").parquet(table)
    streams.merge_latest(_reviews(spark, [(f"r{i}", 1, "first") for i in range(50)]), table, merging, 0, parts=4)
    fresh = _reviews(spark, [(f"r{i}", 2, "second") for i in range(25, 75)])

    real = type(spark.range(0).write).parquet

    def stop_before_the_table(self, path, *args, **more):
        if path == table:  # parts of the table are gone, their new state isn't there yet
            real(spark.createDataFrame([], streams.LATEST_REVIEWS).write.mode("overwrite").partitionBy("part"), path)
            raise RuntimeError("stopped")
        return real(self, path, *args, **more)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", stop_before_the_table)
    with pytest.raises(RuntimeError):
        streams.merge_latest(fresh, table, merging, 1, parts=4)
    monkeypatch.undo()
    streams.merge_latest(fresh, table, merging, 1, parts=4)
    assert _kept(spark, table) == {f"r{i}": (1, "first") if i < 25 else (2, "second") for i in range(75)}


def test_repeats_and_reviews_without_id_in_one_batch(spark):
    root = new_work_dir(spark, "test-latest")
    table, merging = f"{root}/table", f"{root}/merging"
    spark.createDataFrame([], streams.LATEST_REVIEWS).write.partitionBy("part").parquet(table)
    batches = [[("a", 1, "x"), ("a", 4, "y"), ("a", 4, "y"), ("a", None, "z"), (None, 9, "lost"), ("", 0, None)], [(None, 1, "lost")], []]
    for number, rows in enumerate(batches):
        streams.merge_latest(_reviews(spark, rows), table, merging, number, parts=4)
        assert _kept(spark, table) == {"a": (4, "y"), "": (0, None)}


def test_a_batch_is_shuffled_once_to_compare_and_once_to_store(spark, monkeypatch):
    root = new_work_dir(spark, "test-latest")
    table, merging = f"{root}/table", f"{root}/merging"
    spark.createDataFrame([], streams.LATEST_REVIEWS).write.partitionBy("part").parquet(table)
    writer, plans = type(spark.range(0).write), {}
    real = writer.parquet

    def noted(self, path, *args, **more):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return real(self, path, *args, **more)

    monkeypatch.setattr(writer, "parquet", noted)
    streams.merge_latest(_reviews(spark, [("a", 1, "x"), ("b", 1, "y")]), table, merging, 0, parts=4)
    assert [plans[p].count("Exchange ") for p in (f"{merging}/parts", table)] == [1, 1]
