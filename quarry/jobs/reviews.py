"""Review jobs over a folder of tables (reads ``app_reviews.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas
from quarry.plans import review_insights as insights
from quarry.plans import reviews as plan
from quarry.session import new_work_dir, use_utc
from quarry.sources import files
from quarry.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "app_reviews")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.clean_reviews(_reviews(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivery into a new folder and return it, oldest review first."""
    out = new_work_dir(spark, "clean-reviews")
    if not plan.clean_delivery(spark, _reviews(spark, data_dir), out, ordered=False):
        return spark.createDataFrame([], schemas.CLEAN_REVIEWS)
    return plan.sort_reviews(spark.read.schema(schemas.CLEAN_REVIEWS).parquet(out))


def publish_reviews(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the reviews and publish them to the serving table at ``target`` (a new
    one when omitted); return the table. Publishing again gives the same table."""
    return plan.publish_reviews(spark, _cleaned(spark, data_dir),
                                target or new_work_dir(spark, "review-serving"))


def most_frequent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most repeated cleaned review texts."""
    return plan.most_frequent_reviews(_cleaned(spark, data_dir))


def short_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews with fewer than five characters of text."""
    return plan.short_reviews(_cleaned(spark, data_dir))


def daily_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score per UTC day, oldest first."""
    return plan.daily_average_score(_cleaned(spark, data_dir))


def review_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as a CSV delivery and read it back with the table's schema."""
    out = new_work_dir(spark, "reviews-csv")
    files.write_csv(_reviews(spark, data_dir), out)
    return files.read_csv(spark, out, schemas.APP_REVIEWS)


def review_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC review day, developer replies and their mean and largest delay in hours."""
    return plan.review_reply_latency(_reviews(spark, data_dir))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more typical each word is of bad reviews than of good ones."""
    return insights.complaint_words(_cleaned(spark, data_dir))


def release_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score of each release and its change from the release before."""
    return insights.release_scores(_reviews(spark, data_dir))
