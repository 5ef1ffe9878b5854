"""Film-rental reports over a folder of tables (``<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import film_stock, rental_facts as facts, renter_behaviour as behaviour
from quarry.plans import rental_activity as activity
from quarry.plans import rental_integrity as integrity
from quarry.plans import rentals as plan
from quarry.session import new_work_dir, use_utc
from quarry.sources.tables import read_tables


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    bound = read_tables(spark, data_dir, names)
    return [bound[n] for n in names]


def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per category name, most first."""
    return plan.films_per_category(*_tables(spark, data_dir, "film", "category"))


def top_actors_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten actors whose films were rented most often."""
    return plan.top_actors_by_rentals(
        *_tables(spark, data_dir, "rental", "inventory", "film_actor", "actor"))


def actor_rental_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental count of every actor with a rented film."""
    return plan.actor_rental_totals(
        *_tables(spark, data_dir, "rental", "inventory", "film_actor", "actor"))


def top_category_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category whose rentals brought the largest payment total."""
    return plan.top_category_by_revenue(
        *_tables(spark, data_dir, "payment", "rental", "inventory", "film", "category"))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment count and exact total per category."""
    return plan.revenue_by_category(
        *_tables(spark, data_dir, "payment", "rental", "inventory", "film", "category"))


def films_not_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with no copy in any store."""
    return plan.films_not_in_inventory(*_tables(spark, data_dir, "film", "inventory"))


def top_actors_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors in the top three dense ranks by number of Children films."""
    return plan.top_actors_in_category(
        *_tables(spark, data_dir, "category", "film", "film_actor", "actor"))


def customer_activity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and inactive renters per city, most inactive first."""
    return plan.customer_activity_by_city(*_tables(spark, data_dir, "renter"))


def top_category_by_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matching city, the categories with the most rental hours (as of 2025-01-01 UTC)."""
    return plan.top_category_by_city_hours(
        *_tables(spark, data_dir, "rental", "renter", "inventory", "film", "category"),
        as_of=plan.DEFAULT_AS_OF)


def rental_hours_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and rental hours per city and category (as of 2025-01-01 UTC)."""
    return plan.rental_hours_by_city_category(
        *_tables(spark, data_dir, "rental", "renter", "inventory", "film", "category"),
        as_of=plan.DEFAULT_AS_OF)


def rental_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating row counts for every key, reference and not-null check of the rental tables."""
    use_utc(spark)
    return integrity.rental_integrity_check(read_tables(spark, data_dir, plan.RENTAL_TABLES))


def rental_report_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Read the rental tables with their declared schemas, write all seven reports as
    CSV folders under ``out`` (a new folder when omitted), and list the row counts."""
    use_utc(spark)
    target = out or new_work_dir(spark, "rental-reports")
    tables = read_tables(spark, data_dir, plan.RENTAL_TABLES)
    return plan.export_reports(spark, tables, target, as_of=plan.DEFAULT_AS_OF)


def overdue_rentals_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, rentals, overdue rentals and overdue rentals still out (as of 2025-01-01 UTC)."""
    return activity.overdue_rentals_by_store(*_tables(spark, data_dir, "rental", "inventory", "film"),
                                         as_of=plan.DEFAULT_AS_OF)


def store_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC month, rentals and the payment total of those rentals."""
    return activity.store_monthly_activity(*_tables(spark, data_dir, "rental", "inventory", "payment"))


def customer_rental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per renter, rentals, total paid and the days of the first and last rental."""
    return activity.customer_rental_summary(*_tables(spark, data_dir, "renter", "rental", "payment"))


def category_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC month, rentals and rental hours (as of 2025-01-01 UTC)."""
    return activity.category_monthly_demand(
        *_tables(spark, data_dir, "rental", "inventory", "film", "category"), as_of=plan.DEFAULT_AS_OF)


def late_payments_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC month, payments made after the rental was returned."""
    return activity.late_payments_by_store(*_tables(spark, data_dir, "payment", "rental", "inventory"))


def film_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, copies, rentals per copy and the percentage of days they were out."""
    return film_stock.film_utilisation(*_tables(spark, data_dir, "film", "inventory", "rental"))


def film_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and store, how often and how long every copy was out at once, 2019 to 2024."""
    return film_stock.film_stockouts(*_tables(spark, data_dir, "inventory", "rental"))


def rental_facts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the fact table of rentals at ``target`` (a new one when omitted), set bad rentals
    aside beside it, and return the fact table."""
    target = target or new_work_dir(spark, "rental-facts")
    facts.load_rental_facts(facts.checked_rentals(
        *_tables(spark, data_dir, "rental", "payment", "inventory", "film", "category", "renter")), target)
    return facts.read_rental_facts(spark, target)


def renter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the renters who first rented in a month, how many rented in each month from then on."""
    return behaviour.renter_retention(*_tables(spark, data_dir, "rental"))


def category_reach(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store one summary of renters per category and month at ``target`` (a new table when
    omitted), and estimate from these the renters of each category in every span of months."""
    target = target or new_work_dir(spark, "monthly-renters")
    behaviour.store_monthly_renters(
        behaviour.monthly_renters(*_tables(spark, data_dir, "rental", "inventory", "film", "category")), target)
    return behaviour.category_reach(spark, target)


def films_rented_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, the five films whose renters overlap most with its own."""
    return behaviour.films_rented_together(*_tables(spark, data_dir, "rental", "inventory"))


def unlinked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without a known rental, each matched to the renter's last rental before it."""
    return behaviour.unlinked_payments(*_tables(spark, data_dir, "payment", "rental"))
