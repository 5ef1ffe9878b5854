"""The income model against the plain share of high incomes, and on answers it never saw."""

from __future__ import annotations

from quarry.jobs.census import income_prediction
from quarry.plans import income_model
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def test_model_beats_the_share_and_scores_everyone(spark, sf001):
    target = new_work_dir(spark, "test-income")
    census = read_table(spark, sf001, "census")
    scored = income_prediction(spark, sf001, target)
    report = spark.read.parquet(f"{target}/test").first()
    assert report["people"] == census.where("fnlwgt % 5 = 0").count() and report["log_loss"] < 0.97 * report["share_log_loss"]
    assert scored.drop("held_out", "probability").exceptAll(census).isEmpty() and scored.count() == census.count()
    assert scored.where("held_out != (fnlwgt % 5 = 0) OR probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()

    # Neither the salary nor the survey weight moves a prediction; new and missing answers are fine.
    row = census.first().asDict()
    odd = [row, {**row, "salary": ">50K", "fnlwgt": 5}, {**row, "workclass": None, "native_country": "Atlantis", "occupation": "?"}]
    found = income_model.predict_income(spark.createDataFrame([tuple(r.values()) for r in odd], census.schema), f"{target}/model").collect()
    assert found[0]["probability"] == found[1]["probability"] and 0 < found[2]["probability"] < 1
