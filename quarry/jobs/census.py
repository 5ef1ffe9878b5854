"""Census answers over a folder of tables (reads ``census.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import census as plan
from quarry.plans import income_model
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


def count_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per sex value, largest first."""
    return plan.count_by_sex(_census(spark, data_dir))


def mean_age_of_men(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of the rows with sex Male (null when there are none)."""
    return plan.mean_age(_census(spark, data_dir), "Male")


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of all people whose native country is United-States."""
    return plan.country_share(_census(spark, data_dir))


def age_stats_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of age per salary class."""
    return plan.age_stats_by_salary(_census(spark, data_dir))


def high_earners_all_educated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every person earning more than 50K has a higher-education level."""
    return plan.high_earners_all_educated(_census(spark, data_dir))


def age_profile_by_race_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of age per race and sex."""
    return plan.age_profile(_census(spark, data_dir))


def max_age_for_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest age among men of race Asian-Pac-Islander."""
    return plan.max_age_for(_census(spark, data_dir))


def high_earner_share_by_marriage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among men, the percentage earning more than 50K, married or not."""
    return plan.high_earner_share_by_marriage(_census(spark, data_dir))


def longest_hours_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum weekly hours, how many work them, and their share earning more than 50K."""
    return plan.longest_hours_cohort(_census(spark, data_dir))


def hours_by_country_and_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly hours per native country and salary class."""
    return plan.hours_by_country_and_salary(_census(spark, data_dir))


def with_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census row labelled young, adult, retiree or unknown."""
    return plan.with_age_group(_census(spark, data_dir))


def high_earners_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """People earning more than 50K per age band, marking the largest band."""
    return plan.high_earners_by_age_group(_census(spark, data_dir))


def qualifying_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of occupations with mean age at most 40 where everyone works over 5 hours."""
    return plan.qualifying_occupations(_census(spark, data_dir))


def rows_of_qualifying_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census rows of the occupations that pass the age and hours test."""
    return plan.rows_of_qualifying_occupations(_census(spark, data_dir))


def high_earner_share_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and the percentage earning more than 50K per education level."""
    return plan.high_earner_share_by_education(_census(spark, data_dir))


def income_prediction(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Everyone's chance of earning more than 50K, by a model trained on four fifths of them.

    The model is saved at ``target/model`` (a new folder when omitted) and its test on the
    held-out people at ``target/test``.
    """
    target = target or new_work_dir(spark, "income-prediction")
    people = _census(spark, data_dir)
    income_model.train_income_model(people, f"{target}/model")
    scored = income_model.predict_income(people, f"{target}/model")
    income_model.held_out_report(scored).write.mode("overwrite").parquet(f"{target}/test")
    return scored


def income_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and share of high earners for every combination of four answers, with subtotals."""
    return plan.income_cube(_census(spark, data_dir))
