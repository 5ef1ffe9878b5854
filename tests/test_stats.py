"""Statistics operators on small hand-made series and groups."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.plans import census, films

LENGTHS = [40, 40, 60, 80, 80, 80, 80, 100, 100, 100]


@pytest.fixture(scope="module")
def lengths(spark):
    return spark.createDataFrame(list(enumerate(LENGTHS)), "film_id bigint, length int")


def test_distribution_summary(lengths):
    row = films.length_summary(lengths).collect()[0]
    assert round(row["mean"], 4) == 76.0
    assert row["median"] == 80.0
    assert round(row["pct_above"], 4) == 70.0
    assert round(row["std"], 4) == 21.5407


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.5,)], "length double")
    assert stats.distribution_summary(df, "length", 0, decimals=0).collect()[0]["mean"] == 2.0


def test_first_percentile_above(lengths):
    pct = {r["p"]: r["value"] for r in films.length_percentiles(lengths).collect()}
    assert len(pct) == 100 and math.isclose(pct[22], 59.6)
    row = films.first_percentile_above(lengths).collect()[0]
    assert row["p"] == 23 and math.isclose(row["value"], 61.4)


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 10]], "length int")
    pct = {r["p"]: r["value"] for r in stats.percentile_table(df, "length").collect()}
    assert pct[25] == 1.75 and pct[50] == 2.5 and pct[100] == 10.0


def test_no_values_give_no_percentiles(spark):
    df = spark.createDataFrame([(None,)], "length int")
    assert stats.percentile_table(df, "length").count() == 0


def test_approx_percentiles_rank_error(spark, sf001):
    from quarry.jobs import films as jobs
    from quarry.sources.tables import read_table

    rental = read_table(spark, sf001, "rental")
    values = sorted(r[0] for r in rental.select(films.rental_hours(rental)).collect() if r[0] is not None)
    n = len(values)
    got = jobs.approx_rental_hours_percentiles(spark, sf001).orderBy("p").collect()
    assert [r["p"] for r in got] == list(range(1, 101))
    previous = -math.inf
    for r in got:
        v, p = r["value"], r["p"] / 100
        assert v in set(values) and v >= previous
        below = sum(1 for x in values if x < v) / n
        at_most = sum(1 for x in values if x <= v) / n
        assert below <= p + 0.01 and at_most >= p - 0.01
        previous = v


def test_share_and_all_match_edges(spark):
    df = spark.createDataFrame([(1, True), (1, None), (2, False)], "g int, ok boolean")
    got = {r["g"]: (r["pct"], r["all"]) for r in df.groupBy("g").agg(
        stats.share(F.col("ok")).alias("pct"), stats.all_match(F.col("ok")).alias("all")).collect()}
    assert got == {1: (50.0, False), 2: (0.0, False)}
    empty = df.where("g > 5").agg(stats.share(F.col("ok")).alias("pct"),
                                  stats.all_match(F.col("ok")).alias("all")).collect()[0]
    assert empty["pct"] is None and empty["all"] is True


CENSUS_COLS = ("age int, workclass string, fnlwgt bigint, education string, education_num int, "
               "marital_status string, occupation string, relationship string, race string, "
               "sex string, capital_gain bigint, capital_loss bigint, hours_per_week int, "
               "native_country string, salary string")


# People built by _person are made up for the tests.
def _person(age, sex="Male", occupation="A", hours=40, salary="<=50K", education="HS-grad",
            race="White", marital="Never-married", country="United-States"):
    return (age, "Private", 1, education, 9, marital, occupation, "x", race, sex, 0, 0, hours,
            country, salary)


def test_age_bands_at_their_edges(spark):
    ages = [15, 16, 34, 35, 69, 70, 100, 101, None]
    df = spark.createDataFrame([_person(a) for a in ages], CENSUS_COLS)
    got = [r["age_group"] for r in census.with_age_group(df).collect()]
    assert got == ["unknown", "young", "young", "adult", "adult", "retiree", "retiree", "unknown", "unknown"]


def test_qualifying_occupations_edges(spark):
    rows = [_person(40, occupation="exact40", hours=6), _person(40, occupation="exact40", hours=7),
            _person(20, occupation="five_hours", hours=5), _person(41, occupation="old", hours=50),
            _person(30, occupation=None, hours=50), _person(30, occupation="single", hours=6)]
    df = spark.createDataFrame(rows, CENSUS_COLS)
    got = {r["occupation"]: r["count"] for r in census.qualifying_occupations(df).collect()}
    assert got == {"exact40": 2, "single": 1}
    assert census.rows_of_qualifying_occupations(df).count() == 3


def test_one_row_group_has_null_std_and_no_high_earners(spark):
    df = spark.createDataFrame([_person(30, salary=">50K")], CENSUS_COLS)
    row = census.age_stats_by_salary(df).collect()[0]
    assert row["std"] is None and row["mean"] == 30.0
    none_high = spark.createDataFrame([_person(30)], CENSUS_COLS)
    assert census.high_earners_by_age_group(none_high).count() == 0
    assert census.high_earners_all_educated(none_high).collect()[0]["result"] is True


def test_top_age_group_tie_goes_to_first_label(spark):
    rows = [_person(20, salary=">50K"), _person(40, salary=">50K")]
    df = spark.createDataFrame(rows, CENSUS_COLS)
    got = {r["age_group"]: r["is_top"] for r in census.high_earners_by_age_group(df).collect()}
    assert got == {"adult": True, "young": False}
