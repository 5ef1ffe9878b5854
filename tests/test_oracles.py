"""Every library query against its DuckDB statement, on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys (and on sf0.1 when
QUARRY_LARGE_TESTS is set)."""

from __future__ import annotations

import os

import pytest

from quarry.jobs import census, embeddings, films, payments, rentals, reviews, rooms
from quarry.plans import census as census_sql
from quarry.plans import embeddings as embeddings_sql
from quarry.plans import films as films_sql
from quarry.plans import payments as payments_sql
from quarry.plans import rental_activity as activity_sql
from quarry.plans import rental_facts as facts_sql
from quarry.plans import rental_integrity as integrity_sql
from quarry.plans import rentals as rentals_sql
from quarry.plans import renter_behaviour as behaviour_sql
from quarry.plans import review_insights as insights_sql
from quarry.plans import reviews as reviews_sql
from quarry.plans import film_stock as film_stock_sql
from quarry.plans import rooms as rooms_sql
from tests.conftest import assert_same_rows, duck_views

CASES = [
    (census.count_by_sex, census_sql.COUNT_BY_SEX_SQL),
    (census.mean_age_of_men, census_sql.MEAN_AGE_OF_MEN_SQL),
    (census.country_share, census_sql.COUNTRY_SHARE_SQL),
    (census.age_stats_by_salary, census_sql.AGE_STATS_BY_SALARY_SQL),
    (census.high_earners_all_educated, census_sql.HIGH_EARNERS_ALL_EDUCATED_SQL),
    (census.age_profile_by_race_sex, census_sql.AGE_PROFILE_BY_RACE_SEX_SQL),
    (census.max_age_for_group, census_sql.MAX_AGE_FOR_GROUP_SQL),
    (census.high_earner_share_by_marriage, census_sql.HIGH_EARNER_SHARE_BY_MARRIAGE_SQL),
    (census.longest_hours_cohort, census_sql.LONGEST_HOURS_COHORT_SQL),
    (census.hours_by_country_and_salary, census_sql.HOURS_BY_COUNTRY_AND_SALARY_SQL),
    (census.with_age_group, census_sql.WITH_AGE_GROUP_SQL),
    (census.high_earners_by_age_group, census_sql.HIGH_EARNERS_BY_AGE_GROUP_SQL),
    (census.qualifying_occupations, census_sql.QUALIFYING_OCCUPATIONS_SQL),
    (census.rows_of_qualifying_occupations, census_sql.ROWS_OF_QUALIFYING_OCCUPATIONS_SQL),
    (census.high_earner_share_by_education, census_sql.HIGH_EARNER_SHARE_BY_EDUCATION_SQL),
    (rentals.films_per_category, rentals_sql.FILMS_PER_CATEGORY_SQL),
    (rentals.top_actors_by_rentals, rentals_sql.TOP_ACTORS_BY_RENTALS_SQL),
    (rentals.actor_rental_totals, rentals_sql.ACTOR_RENTAL_TOTALS_SQL),
    (rentals.top_category_by_revenue, rentals_sql.TOP_CATEGORY_BY_REVENUE_SQL),
    (rentals.revenue_by_category, rentals_sql.REVENUE_BY_CATEGORY_SQL),
    (rentals.films_not_in_inventory, rentals_sql.FILMS_NOT_IN_INVENTORY_SQL),
    (rentals.top_actors_in_category, rentals_sql.TOP_ACTORS_IN_CATEGORY_SQL),
    (rentals.customer_activity_by_city, rentals_sql.CUSTOMER_ACTIVITY_BY_CITY_SQL),
    (rentals.top_category_by_city_hours, rentals_sql.TOP_CATEGORY_BY_CITY_HOURS_SQL),
    (rentals.rental_hours_by_city_category, rentals_sql.RENTAL_HOURS_BY_CITY_CATEGORY_SQL),
    (rentals.rental_integrity_check, integrity_sql.RENTAL_INTEGRITY_CHECK_SQL),
    (rentals.rental_report_export, rentals_sql.RENTAL_REPORT_EXPORT_SQL),
    (rentals.overdue_rentals_by_store, activity_sql.OVERDUE_RENTALS_BY_STORE_SQL),
    (rentals.store_monthly_activity, activity_sql.STORE_MONTHLY_ACTIVITY_SQL),
    (rentals.customer_rental_summary, activity_sql.CUSTOMER_RENTAL_SUMMARY_SQL),
    (rentals.category_monthly_demand, activity_sql.CATEGORY_MONTHLY_DEMAND_SQL),
    (rentals.late_payments_by_store, activity_sql.LATE_PAYMENTS_BY_STORE_SQL),
    (payments.negate_between, payments_sql.NEGATE_BETWEEN_SQL),
    (payments.replace_first_max, payments_sql.REPLACE_FIRST_MAX_SQL),
    (payments.max_after_zero, payments_sql.MAX_AFTER_ZERO_SQL),
    (payments.run_lengths, payments_sql.RUN_LENGTHS_SQL),
    (payments.payments_match_rentals, payments_sql.PAYMENTS_MATCH_RENTALS_SQL),
    (rooms.load_rooms, rooms_sql.LOAD_ROOMS_SQL),
    (rooms.load_students, rooms_sql.LOAD_STUDENTS_SQL),
    (rooms.room_student_violations, rooms_sql.ROOM_STUDENT_VIOLATIONS_SQL),
    (rooms.room_occupancy, rooms_sql.ROOM_OCCUPANCY_SQL),
    (rooms.youngest_rooms, rooms_sql.YOUNGEST_ROOMS_SQL),
    (rooms.widest_age_gap_rooms, rooms_sql.WIDEST_AGE_GAP_ROOMS_SQL),
    (rooms.mixed_sex_rooms, rooms_sql.MIXED_SEX_ROOMS_SQL),
    (rooms.room_report_json_export, rooms_sql.ROOM_OCCUPANCY_SQL),
    (rooms.room_report_xml_export, rooms_sql.YOUNGEST_ROOMS_SQL),
    (reviews.clean_reviews, reviews_sql.SORTED_CLEAN_REVIEWS_SQL),
    (reviews.publish_reviews, reviews_sql.CLEAN_REVIEWS_SQL),
    (reviews.most_frequent_reviews, reviews_sql.MOST_FREQUENT_REVIEWS_SQL),
    (reviews.short_reviews, reviews_sql.SHORT_REVIEWS_SQL),
    (reviews.daily_average_score, reviews_sql.DAILY_AVERAGE_SCORE_SQL),
    (reviews.review_csv_roundtrip, reviews_sql.REVIEW_CSV_ROUNDTRIP_SQL),
    (reviews.review_reply_latency, reviews_sql.REVIEW_REPLY_LATENCY_SQL),
    (embeddings.pairwise_distances, embeddings_sql.PAIRWISE_DISTANCES_SQL),
    (embeddings.label_centre_distances, embeddings_sql.LABEL_CENTRE_DISTANCES_SQL),
    (rentals.film_utilisation, film_stock_sql.FILM_UTILISATION_SQL),
    (census.income_cube, census_sql.INCOME_CUBE_SQL),
    (rentals.rental_facts, facts_sql.RENTAL_FACTS_SQL),
    (rentals.film_stockouts, film_stock_sql.FILM_STOCKOUTS_SQL),
    (rentals.renter_retention, behaviour_sql.RENTER_RETENTION_SQL),
    (rentals.films_rented_together, behaviour_sql.FILMS_RENTED_TOGETHER_SQL),
    (rentals.unlinked_payments, behaviour_sql.UNLINKED_PAYMENTS_SQL),
    (reviews.complaint_words, insights_sql.COMPLAINT_WORDS_SQL),
    (reviews.release_scores, insights_sql.RELEASE_SCORES_SQL),
    (films.sorted_lengths, films_sql.SORTED_LENGTHS_SQL),
    (films.length_percentiles, films_sql.LENGTH_PERCENTILES_SQL),
    (films.first_percentile_above, films_sql.FIRST_PERCENTILE_ABOVE_SQL),
    (films.length_summary, films_sql.LENGTH_SUMMARY_SQL),
]


DATASETS = ["sf0.01", "odd"] + (["sf0.1"] if os.environ.get("QUARRY_LARGE_TESTS") else [])


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path, duck_views(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_query_matches_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same_rows(job(spark, path), con, sql)


def test_reach_is_close_to_exact_counts(spark, dataset):
    path, con = dataset
    exact = {row[:3]: row[3] for row in con.execute(behaviour_sql.CATEGORY_REACH_SQL).fetchall()}
    found = {tuple(row)[:3]: row["renters"] for row in rentals.category_reach(spark, path).collect()}
    assert found.keys() == exact.keys() and all(abs(n - exact[k]) <= 0.05 * exact[k] for k, n in found.items())


def test_reports_keep_their_order(spark, sf001):
    """Reports with an order come back sorted by their measure."""
    rows = rentals.films_per_category(spark, sf001).collect()
    counts = [r["films_amount"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    rows = rentals.customer_activity_by_city(spark, sf001).collect()
    inactive = [r["inactive_customers"] for r in rows]
    assert inactive == sorted(inactive, reverse=True)
    days = [r["day"] for r in reviews.daily_average_score(spark, sf001).collect()]
    assert days == sorted(days)
    times = [r["created_at"] for r in reviews.clean_reviews(spark, sf001).collect()]
    timed = [t for t in times if t is not None]
    assert timed == sorted(timed)
    assert all(t is None for t in times[len(timed):])
    lengths = [r["value"] for r in films.sorted_lengths(spark, sf001).orderBy("pos").collect()]
    assert lengths == sorted(lengths)
