"""Census survey answers: frequencies, shares, grouped descriptions, age bands and
group filters over a one-row-per-person table.

Rows are never deduplicated: a repeated person counts each time. Every answer is a
single aggregate (partial per task, merged after one small shuffle), or a filter
and a join against such an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.bands import age_group
from quarry.operators.ranking import mark_top, rows_at_max
from quarry.operators.stats import all_match, describe_by, exact_stddev, filter_groups, share

HIGH_EARNER = ">50K"
# Education levels counted as higher education.
HIGHER_EDUCATION = ("Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate")
# Marital statuses counted as married.
MARRIED_STATUSES = ("Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse")


def _is_high_earner() -> F.Column:
    return F.col("salary") == HIGH_EARNER


def count_by_sex(census: DataFrame) -> DataFrame:
    """People per sex value, largest first."""
    return (census.where(F.col("sex").isNotNull()).groupBy("sex")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("sex")))


def mean_age(census: DataFrame, sex: str = "Male") -> DataFrame:
    """Mean age of one sex; null when nobody matches."""
    return census.where(F.col("sex") == sex).agg(F.avg("age").alias("mean_age"))


def country_share(census: DataFrame, country: str = "United-States") -> DataFrame:
    """Percentage of all people from ``country``; unknown countries stay in the base."""
    return census.agg(share(F.col("native_country") == country).alias("pct"))


def age_stats_by_salary(census: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of age per salary class."""
    return (census.where(F.col("salary").isNotNull()).groupBy("salary")
            .agg(F.avg("age").alias("mean"), exact_stddev("age").alias("std")))


def high_earners_all_educated(census: DataFrame,
                              levels: Sequence[str] = HIGHER_EDUCATION) -> DataFrame:
    """Whether every high earner has one of ``levels`` (true when there are none)."""
    return (census.where(_is_high_earner())
            .agg(all_match(F.col("education").isin(*levels)).alias("result")))


def age_profile(census: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of age per (race, sex); ages are small
    integers, so the deviation comes from exact integer sums."""
    return describe_by(census, ["race", "sex"], "age", exact=True)


def max_age_for(census: DataFrame, race: str = "Asian-Pac-Islander",
                sex: str = "Male") -> DataFrame:
    """The oldest age among people of one race and sex; null when there are none."""
    return (census.where((F.col("race") == race) & (F.col("sex") == sex))
            .agg(F.max("age").cast("int").alias("max_age")))


def high_earner_share_by_marriage(census: DataFrame,
                                  married: Sequence[str] = MARRIED_STATUSES) -> DataFrame:
    """Among men, the percentage of high earners for married and for other statuses."""
    return (census.where(F.col("sex") == "Male")
            .groupBy(F.coalesce(F.col("marital_status").isin(*married), F.lit(False)).alias("married"))
            .agg(share(_is_high_earner()).alias("pct")))


def longest_hours_cohort(census: DataFrame) -> DataFrame:
    """The maximum weekly hours, how many people work them, and their high-earner share."""
    return (rows_at_max(census.select("hours_per_week", "salary"), "hours_per_week")
            .agg(F.max("hours_per_week").cast("int").alias("max_hours"),
                 F.count(F.lit(1)).alias("people"),
                 share(_is_high_earner()).alias("pct")))


def hours_by_country_and_salary(census: DataFrame) -> DataFrame:
    """Mean weekly hours per (native country, salary class)."""
    return (census.where(F.col("native_country").isNotNull() & F.col("salary").isNotNull())
            .groupBy("native_country", "salary")
            .agg(F.avg("hours_per_week").alias("mean_hours")))


def with_age_group(census: DataFrame) -> DataFrame:
    """Every row with its age band: young, adult, retiree or unknown."""
    return census.withColumn("age_group", age_group("age"))


def high_earners_by_age_group(census: DataFrame) -> DataFrame:
    """High earners per age band; ``is_top`` marks the largest band (ties: first label)."""
    counts = (with_age_group(census.where(_is_high_earner()).select("age"))
              .groupBy("age_group").agg(F.count(F.lit(1)).alias("count")))
    return mark_top(counts, "count", "age_group")


def _occupation_test(max_mean_age: float, hours_above: int) -> tuple[list[F.Column], F.Column]:
    aggregates = [F.avg("age").alias("__mean_age"),
                  all_match(F.col("hours_per_week") > hours_above).alias("__all_hours")]
    return aggregates, (F.col("__mean_age") <= max_mean_age) & F.col("__all_hours")


def rows_of_qualifying_occupations(census: DataFrame, max_mean_age: float = 40,
                                   hours_above: int = 5) -> DataFrame:
    """The original rows of the occupations with mean age at most ``max_mean_age``
    where everyone works more than ``hours_above`` hours a week."""
    aggregates, condition = _occupation_test(max_mean_age, hours_above)
    return filter_groups(census, ["occupation"], condition, aggregates)


def qualifying_occupations(census: DataFrame, max_mean_age: float = 40,
                           hours_above: int = 5) -> DataFrame:
    """Sizes of the qualifying occupations, in one aggregate (test and count together)."""
    aggregates, condition = _occupation_test(max_mean_age, hours_above)
    return (census.where(F.col("occupation").isNotNull()).groupBy("occupation")
            .agg(F.count(F.lit(1)).alias("count"), *aggregates)
            .where(condition).select("occupation", "count"))


COUNT_BY_SEX_SQL = """
SELECT sex, count(*)::BIGINT AS count FROM census WHERE sex IS NOT NULL
GROUP BY sex ORDER BY count DESC, sex
"""

MEAN_AGE_OF_MEN_SQL = "SELECT avg(age)::DOUBLE AS mean_age FROM census WHERE sex = 'Male'"

COUNTRY_SHARE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE native_country = 'United-States') / count(*)
       END::DOUBLE AS pct
FROM census
"""

# Sample standard deviation of age from exact integer sums.
_EXACT_STD_SQL = ("CASE WHEN count(age) > 1 THEN sqrt((count(age)::HUGEINT * sum(age::HUGEINT * age) "
                  "- sum(age::HUGEINT) * sum(age::HUGEINT))::DOUBLE "
                  "/ (count(age)::HUGEINT * (count(age) - 1))::DOUBLE) END")

AGE_STATS_BY_SALARY_SQL = """
SELECT salary, avg(age)::DOUBLE AS mean, {std} AS std
FROM census WHERE salary IS NOT NULL GROUP BY salary
""".format(std=_EXACT_STD_SQL)

HIGH_EARNERS_ALL_EDUCATED_SQL = """
SELECT coalesce(bool_and(coalesce(education IN ('Bachelors', 'Prof-school', 'Assoc-acdm',
                'Assoc-voc', 'Masters', 'Doctorate'), false)), true) AS result
FROM census WHERE salary = '>50K'
"""

AGE_PROFILE_BY_RACE_SEX_SQL = """
SELECT race, sex, count(*)::BIGINT AS count, avg(age)::DOUBLE AS mean,
       {std} AS std, min(age)::DOUBLE AS min,
       quantile_cont(age, 0.25)::DOUBLE AS p25, quantile_cont(age, 0.5)::DOUBLE AS p50,
       quantile_cont(age, 0.75)::DOUBLE AS p75, max(age)::DOUBLE AS max
FROM census WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex
""".format(std=_EXACT_STD_SQL)

MAX_AGE_FOR_GROUP_SQL = """
SELECT max(age)::INTEGER AS max_age FROM census
WHERE race = 'Asian-Pac-Islander' AND sex = 'Male'
"""

HIGH_EARNER_SHARE_BY_MARRIAGE_SQL = """
SELECT coalesce(marital_status IN ('Married-civ-spouse', 'Married-spouse-absent',
                'Married-AF-spouse'), false) AS married,
       (100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*))::DOUBLE AS pct
FROM census WHERE sex = 'Male' GROUP BY 1
"""

LONGEST_HOURS_COHORT_SQL = """
SELECT max(hours_per_week)::INTEGER AS max_hours, count(*)::BIGINT AS people,
       (100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*))::DOUBLE AS pct
FROM census WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)
"""

HOURS_BY_COUNTRY_AND_SALARY_SQL = """
SELECT native_country, salary, avg(hours_per_week)::DOUBLE AS mean_hours FROM census
WHERE native_country IS NOT NULL AND salary IS NOT NULL GROUP BY native_country, salary
"""

_AGE_GROUP_SQL = """CASE WHEN age >= 16 AND age < 35 THEN 'young'
            WHEN age >= 35 AND age < 70 THEN 'adult'
            WHEN age >= 70 AND age <= 100 THEN 'retiree'
            ELSE 'unknown' END"""

WITH_AGE_GROUP_SQL = f"SELECT *, {_AGE_GROUP_SQL} AS age_group FROM census"

HIGH_EARNERS_BY_AGE_GROUP_SQL = f"""
WITH counts AS (
    SELECT {_AGE_GROUP_SQL} AS age_group, count(*)::BIGINT AS count
    FROM census WHERE salary = '>50K' GROUP BY 1)
SELECT age_group, count,
       age_group = (SELECT age_group FROM counts ORDER BY count DESC, age_group LIMIT 1) AS is_top
FROM counts
"""

_QUALIFYING_SQL = """
SELECT occupation, count(*)::BIGINT AS count FROM census WHERE occupation IS NOT NULL
GROUP BY occupation
HAVING avg(age) <= 40 AND coalesce(bool_and(coalesce(hours_per_week > 5, false)), true)
"""

QUALIFYING_OCCUPATIONS_SQL = _QUALIFYING_SQL

ROWS_OF_QUALIFYING_OCCUPATIONS_SQL = f"""
SELECT * FROM census WHERE occupation IN (SELECT occupation FROM ({_QUALIFYING_SQL}) q)
"""


def high_earner_share_by_education(census: DataFrame) -> DataFrame:
    """Per education level: people and the percentage earning more than 50K."""
    return (census.where(F.col("education").isNotNull()).groupBy("education")
            .agg(F.count(F.lit(1)).alias("people"), share(_is_high_earner()).alias("pct")))


HIGH_EARNER_SHARE_BY_EDUCATION_SQL = """
SELECT education, count(*)::BIGINT AS people,
       (100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*))::DOUBLE AS pct
FROM census WHERE education IS NOT NULL GROUP BY education
"""


def income_cube(census: DataFrame) -> DataFrame:
    """People and the share of high earners for every combination of sex, race, education and
    marital status, with all subtotals; null stands for all values of a column.

    Each row stands for as many people as its survey weight says. Rows are first summed by all
    four columns, so only these sums are repeated for the sixteen kinds of subtotal.
    """
    columns = ["sex", "race", "education", "marital_status"]
    finest = census.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("fnlwgt").alias("population"),
        F.sum(F.when(_is_high_earner(), F.col("fnlwgt")).otherwise(0)).alias("high"))
    totals = finest.cube(*columns).agg(*[F.sum(c).alias(c) for c in ("respondents", "population", "high")])
    return totals.select(*columns, "respondents", "population",
                         F.when(F.col("population") != 0, 100 * F.col("high") / F.col("population")).alias("high_earner_pct"))


INCOME_CUBE_SQL = """
SELECT sex, race, education, marital_status, count(*)::BIGINT AS respondents, sum(fnlwgt)::BIGINT AS population,
       100 * coalesce(sum(fnlwgt) FILTER (WHERE salary = '>50K'), 0)::DOUBLE / nullif(sum(fnlwgt), 0)::DOUBLE AS high_earner_pct
FROM census GROUP BY CUBE (sex, race, education, marital_status)
"""
