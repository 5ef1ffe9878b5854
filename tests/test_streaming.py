"""Streams equal their batch versions, across a stop and restart."""

from __future__ import annotations

import os

from quarry import schemas
from quarry.plans import reviews as RV
from quarry.session import new_work_dir
from quarry.sources.files import write_csv
from quarry.streaming import reviews as ST
from tests.test_io import ODD_REVIEWS


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _land(spark, landing, name, rows):
    write_csv(spark.createDataFrame(rows, schemas.APP_REVIEWS), f"{landing}/{name}")


def _extras(landing):
    folder = os.path.join(_local(landing), "extras")
    os.makedirs(folder, exist_ok=True)
    open(os.path.join(folder, "empty.csv"), "w").close()
    with open(os.path.join(folder, "header.csv"), "w") as fh:
        fh.write(",".join(schemas.APP_REVIEWS.fieldNames()) + "\n")


def test_ingest_and_refresh_across_restart(spark):
    root = new_work_dir(spark, "test-stream")
    landing, cleaned, serving = f"{root}/landing", f"{root}/cleaned", f"{root}/serving"
    # Nothing published yet: the serving table is left alone (not even created).
    assert ST.refresh_on_update(spark, cleaned, serving, f"{root}/ck-refresh") is None
    assert not os.path.exists(_local(serving))
    _land(spark, landing, "wave-0", ODD_REVIEWS[:2])
    _extras(landing)
    ST.ingest_reviews(spark, landing + "/*", cleaned, f"{root}/ck-ingest")
    ST.refresh_on_update(spark, cleaned, serving, f"{root}/ck-refresh")
    assert spark.read.parquet(serving).count() == 2
    _land(spark, landing, "wave-1", ODD_REVIEWS[2:])
    ST.ingest_reviews(spark, landing + "/*", cleaned, f"{root}/ck-ingest", max_files_per_trigger=1)
    ST.ingest_reviews(spark, landing + "/*", cleaned, f"{root}/ck-ingest")  # nothing new
    ST.refresh_on_update(spark, cleaned, serving, f"{root}/ck-refresh")
    batch = RV.clean_reviews(spark.createDataFrame(ODD_REVIEWS, schemas.APP_REVIEWS))
    want = sorted(map(tuple, batch.collect()), key=repr)
    assert sorted(map(tuple, spark.read.parquet(cleaned).collect()), key=repr) == want
    assert sorted(map(tuple, spark.read.parquet(serving).collect()), key=repr) == want


def test_empty_cleaned_set_empties_serving(spark):
    root = new_work_dir(spark, "test-stream")
    serving, cleaned = f"{root}/serving", f"{root}/cleaned"
    spark.createDataFrame(ODD_REVIEWS[:1], schemas.APP_REVIEWS).transform(RV.clean_reviews) \
        .transform(RV.typed_for_serving).write.parquet(serving)
    spark.createDataFrame([], schemas.CLEAN_REVIEWS).write.parquet(cleaned)
    assert ST.refresh_serving(spark, cleaned, serving)
    assert spark.read.parquet(serving).count() == 0


def test_daily_scores_with_late_rows(spark):
    # Reviews below are made up for the test.
    root = new_work_dir(spark, "test-daily")
    landing, result = f"{root}/landing", f"{root}/result"
    early = [("a", None, "x", 4.0, 0, None, "2023-05-01 10:00:00", None, None),
             ("b", None, "y", 2.0, 0, None, "2023-05-02 10:00:00", None, None)]
    late = [("c", None, "z", 5.0, 0, None, "2023-05-01 23:59:59", None, None),
            ("d", None, "w", None, 0, None, "2023-05-03 00:00:00", None, None)]
    _land(spark, landing, "wave-0", early)
    ST.daily_scores(spark, landing + "/*", result, f"{root}/ck")
    _land(spark, landing, "wave-1", late)
    ST.daily_scores(spark, landing + "/*", result, f"{root}/ck")
    got = {str(r["day"]): r["avg_score"] for r in spark.read.parquet(result).collect()}
    assert got == {"2023-05-01": 4.5, "2023-05-02": 2.0, "2023-05-03": None}
