"""Film-length distribution and rental-duration percentile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import films as plan
from quarry.sources.tables import read_table


def sorted_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film lengths in ascending order with their positions."""
    return plan.sorted_lengths(read_table(spark, data_dir, "film"))


def length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles 1 to 100 of film length."""
    return plan.length_percentiles(read_table(spark, data_dir, "film"))


def first_percentile_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest percentile of film length above 60 minutes."""
    return plan.first_percentile_above(read_table(spark, data_dir, "film"))


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, share above 60 minutes and population deviation of film length."""
    return plan.length_summary(read_table(spark, data_dir, "film"))


def approx_rental_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 1 to 100 of rental duration in hours."""
    return plan.approx_rental_hours_percentiles(read_table(spark, data_dir, "rental"))
