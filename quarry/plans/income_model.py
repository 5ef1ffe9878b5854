"""A model of who earns more than 50K, learned from the other answers of the census."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWERS = ["age", "workclass", "education", "education_num", "marital_status", "occupation", "relationship", "race", "sex",
           "capital_gain", "capital_loss", "hours_per_week", "native_country"]


def _high_income():
    return F.col("salary") == ">50K"


def _held_out():
    """Every fifth survey weight is kept from training, for the test."""
    return F.coalesce(F.col("fnlwgt") % 5 == 0, F.lit(False))


def train_income_model(census: DataFrame, path: str, features: int = 1 << 16, penalty: float = 0.01) -> None:
    """Train on the rows that are not held out and save the model to ``path``.

    Answers are hashed to a fixed number of ``features`` for a logistic regression. So there is
    no list of known values to fit or to send around, and a null or a value never seen in
    training adds nothing to the prediction. The penalty sets the weights of answers that tell
    little to zero, which keeps a small training table from being learned by heart.
    """
    columns = {"featuresCol": "__features", "labelCol": "__high", "probabilityCol": "__probability",
               "predictionCol": "__predicted", "rawPredictionCol": "__raw"}
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=ANSWERS, outputCol="__features", numFeatures=features),
        LogisticRegression(**columns, regParam=penalty, elasticNetParam=1.0, maxIter=50)])
    rows = census.where(~_held_out() & F.col("salary").isNotNull()).select(*ANSWERS, _high_income().cast("double").alias("__high"))
    pipeline.fit(rows).write().overwrite().save(path)


def predict_income(census: DataFrame, path: str) -> DataFrame:
    """Every row with ``held_out`` and the ``probability`` of a high income, by the model saved
    at ``path``."""
    scored = PipelineModel.load(path).transform(census)
    return scored.select(*census.columns, _held_out().alias("held_out"),
                         vector_to_array("__probability")[1].alias("probability"))


def held_out_report(scored: DataFrame) -> DataFrame:
    """One row on the held-out people: their number, the model's mean log loss, and that of
    giving each of them the share of high incomes among the others."""
    share = scored.where("NOT held_out").agg(F.avg(_high_income().cast("double"))).scalar()

    def loss(p):
        return F.avg(-F.when(_high_income(), F.log(p)).otherwise(F.log(1 - p)))

    return (scored.where("held_out").withColumn("share", share)
            .agg(F.count(F.lit(1)).alias("people"), loss(F.col("probability")).alias("log_loss"),
                 loss(F.col("share")).alias("share_log_loss")))
