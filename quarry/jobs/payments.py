"""Payment-series jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import payments as plan
from quarry.sources.tables import read_table


def negate_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment series with amounts strictly between 3 and 8 negated."""
    return plan.negate_between(read_table(spark, data_dir, "payment"))


def replace_first_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment series with each customer's first largest amount set to zero."""
    return plan.replace_first_max(read_table(spark, data_dir, "payment"))


def max_after_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the largest payment that directly follows a zero payment."""
    return plan.max_after_zero(read_table(spark, data_dir, "payment"))


def run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's payment series as runs of equal consecutive amounts."""
    return plan.run_lengths(read_table(spark, data_dir, "payment"))


def payments_match_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, whether the rentals paid for equal the rentals taken, as multisets."""
    return plan.payments_match_rentals(read_table(spark, data_dir, "payment"),
                                       read_table(spark, data_dir, "rental"))
