"""Film-rental store reports.

Each report is a function of the tables it reads (DataFrames) and returns a lazy
DataFrame. The plans aggregate as early as possible: the large fact tables
(``rental``, ``payment``) are reduced to one row per copy, film or customer before
they meet the next table, so a hot key (one customer holds a tenth of all rentals,
popular copies many more) is combined map-side instead of landing in one task.

Joins are left to adaptive execution, which broadcasts a side only after measuring it
and splits skewed partitions of sort-merge joins.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import MICROS_PER_HOUR, elapsed_micros, timestamp_literal
from quarry.functions.text import full_name
from quarry.operators.joins import salted_join
from quarry.operators.ranking import top_dense_ranks

# The default instant at which open rentals are closed for reporting.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _genres(category: DataFrame, name_col: str = "name") -> DataFrame:
    """The id and name of each genre."""
    return category.select("category_id", F.col("name").alias(name_col))


# ---------------------------------------------------------------- films per category

def films_per_category(film: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category name, most first; empty categories are absent and
    same-named categories merge."""
    per_id = (film.where(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_id.join(_genres(category, "category_name"), "category_id")
            .groupBy("category_name").agg(F.sum("n").cast("bigint").alias("films_amount"))
            .orderBy(F.desc("films_amount"), F.asc("category_name")))


FILMS_PER_CATEGORY_SQL = """
SELECT c.name AS category_name, count(*)::BIGINT AS films_amount
FROM film f JOIN category c ON c.category_id = f.category_id
GROUP BY c.name
ORDER BY films_amount DESC, category_name
"""


# ---------------------------------------------------------------- rentals per actor

def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``film_id, rentals``: rentals counted per copy first (map-side), then per film."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))


def actor_rental_totals(rental: DataFrame, inventory: DataFrame, film_actor: DataFrame,
                        actor: DataFrame) -> DataFrame:
    """Rentals of each actor's films, for every actor (by id) with at least one."""
    per_film = rentals_per_film(rental, inventory)
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("rentals").cast("bigint").alias("total_rentals")))
    return (per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("actor_id", full_name("first_name", "last_name").alias("actor_name"),
                    "total_rentals"))


def top_actors_by_rentals(rental: DataFrame, inventory: DataFrame, film_actor: DataFrame,
                          actor: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most; ties go to the smaller actor_id."""
    totals = actor_rental_totals(rental, inventory, film_actor, actor)
    return (totals.orderBy(F.desc("total_rentals"), F.asc("actor_id")).limit(k)
            .select("actor_name", "total_rentals"))


ACTOR_RENTAL_TOTALS_SQL = """
WITH per_film AS (
    SELECT i.film_id, count(*) AS rentals
    FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
    GROUP BY i.film_id)
SELECT a.actor_id, concat_ws(' ', a.first_name, a.last_name) AS actor_name,
       sum(p.rentals)::BIGINT AS total_rentals
FROM film_actor fa JOIN per_film p ON p.film_id = fa.film_id
JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
"""

TOP_ACTORS_BY_RENTALS_SQL = f"""
SELECT actor_name, total_rentals FROM ({ACTOR_RENTAL_TOTALS_SQL}) t
ORDER BY total_rentals DESC, actor_id LIMIT 10
"""


# ---------------------------------------------------------------- revenue per category

def revenue_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                        film: DataFrame, category: DataFrame) -> DataFrame:
    """Exact payment totals per category id, traced payment -> rental -> copy -> film.

    Amounts are summed per rental, then per copy, then per film before the next join,
    so every join after the first sees one row per key.
    """
    per_rental = (payment.where(F.col("rental_id").isNotNull())
                  .groupBy("rental_id")
                  .agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("n")))
    per_copy = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id").agg(F.sum("amt").alias("amt"), F.sum("n").alias("n")))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("amt").alias("amt"), F.sum("n").alias("n")))
    per_cat = (per_film.join(film.select("film_id", "category_id")
                             .where(F.col("category_id").isNotNull()), "film_id")
               .groupBy("category_id").agg(F.sum("amt").alias("amt"), F.sum("n").alias("n")))
    return per_cat.join(_genres(category), "category_id").select(
        "category_id", "name", F.col("n").cast("bigint").alias("payments"),
        F.col("amt").cast("decimal(15,2)").alias("total_spent"))


def top_category_by_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                            film: DataFrame, category: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` categories with the largest payment total; ties to the smaller id."""
    totals = revenue_by_category(payment, rental, inventory, film, category)
    return (totals.orderBy(F.desc("total_spent"), F.asc("category_id")).limit(k)
            .select("name", "total_spent"))


REVENUE_BY_CATEGORY_SQL = """
SELECT c.category_id, c.name, count(*)::BIGINT AS payments,
       sum(p.amount)::DECIMAL(15,2) AS total_spent
FROM payment p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN category c ON c.category_id = f.category_id
GROUP BY c.category_id, c.name
"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
SELECT name, total_spent FROM ({REVENUE_BY_CATEGORY_SQL}) t
ORDER BY total_spent DESC, category_id LIMIT 1
"""


# ---------------------------------------------------------------- unstocked films

def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy in any store.

    Stocked film ids are deduplicated first (map-side), so a film with a great many
    copies is one row on the probe side of the anti join instead of a skewed
    partition that the anti join could not split.
    """
    stocked = inventory.select("film_id").where(F.col("film_id").isNotNull()).distinct()
    return film.select("film_id", "title").join(stocked, "film_id", "left_anti")


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


# ---------------------------------------------------------------- actors in a category

def top_actors_in_category(category: DataFrame, film: DataFrame, film_actor: DataFrame,
                           actor: DataFrame, name: str = "Children", n: int = 3) -> DataFrame:
    """Actors in the top ``n`` dense ranks by number of films of the named category.

    Ties are kept; namesakes stay apart because actors are counted by id.
    """
    genres = _genres(category.where(F.col("name") == name), "category_name")
    films = film.select("film_id", "category_id").join(genres, "category_id")
    counts = (film_actor.select("actor_id", "film_id").join(films, "film_id")
              .groupBy("actor_id", "category_name")
              .agg(F.count(F.lit(1)).alias("film_amount"))
              .join(actor.select("actor_id", "first_name", "last_name"), "actor_id"))
    return top_dense_ranks(counts, "film_amount", n).select(
        full_name("first_name", "last_name").alias("fullname"), "category_name",
        "film_amount", "rank")


TOP_ACTORS_IN_CATEGORY_SQL = """
WITH counts AS (
    SELECT a.actor_id, a.first_name, a.last_name, c.name AS category_name,
           count(*) AS film_amount
    FROM film_actor fa
    JOIN film f ON f.film_id = fa.film_id
    JOIN category c ON c.category_id = f.category_id AND c.name = 'Children'
    JOIN actor a ON a.actor_id = fa.actor_id
    GROUP BY a.actor_id, a.first_name, a.last_name, c.name),
ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY film_amount DESC) AS rnk FROM counts)
SELECT concat_ws(' ', first_name, last_name) AS fullname, category_name,
       film_amount::BIGINT AS film_amount, rnk::INTEGER AS rank
FROM ranked WHERE rnk <= 3
"""


# ---------------------------------------------------------------- activity by city

def customer_activity_by_city(renter: DataFrame) -> DataFrame:
    """Renters with ``active = 1`` and ``active = 0`` per city name, most inactive first.

    Other and null ``active`` values count in neither column; namesake cities merge.
    """
    return (renter.groupBy("city")
            .agg(F.count_if(F.col("active") == 1).alias("active_customers"),
                 F.count_if(F.col("active") == 0).alias("inactive_customers"))
            .orderBy(F.desc("inactive_customers"), F.asc("city")))


CUSTOMER_ACTIVITY_BY_CITY_SQL = """
SELECT city, count(*) FILTER (WHERE active = 1)::BIGINT AS active_customers,
       count(*) FILTER (WHERE active = 0)::BIGINT AS inactive_customers
FROM renter GROUP BY city
ORDER BY inactive_customers DESC, city
"""


# ---------------------------------------------------------------- rental hours

def copy_genres(inventory: DataFrame, film: DataFrame, category: DataFrame) -> DataFrame:
    """``inventory_id, category``: each copy's genre name (broken chains dropped)."""
    return (inventory.select("inventory_id", "film_id")
            .join(film.select("film_id", "category_id"), "film_id")
            .join(_genres(category, "category"), "category_id")
            .select("inventory_id", "category"))


def _hours_by_customer_genre(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                             category: DataFrame, as_of: dt.datetime | None,
                             salt_buckets: int | None = None) -> DataFrame:
    """``customer_id, category, micros, rentals``: exact rental time per renter and genre.

    Rentals are joined to their copy's genre (the only join on raw rental rows) and
    then summed per (customer, genre) with a map-side partial aggregate, so the hot
    customer leaves each task as at most one row per genre. A popular copy is split
    by adaptive execution at run time, or always when ``salt_buckets`` is given.
    """
    spans = rental.select(
        "rental_id", "customer_id", "inventory_id",
        elapsed_micros("rental_date", "return_date", timestamp_literal(as_of))
        .cast("decimal(20,0)").alias("micros"))
    genres = copy_genres(inventory, film, category)
    if salt_buckets:
        joined = salted_join(spans, genres, ["inventory_id"], salt_buckets, spread_by=["rental_id"])
    else:
        joined = spans.join(genres, "inventory_id")
    return (joined.groupBy("customer_id", "category")
            .agg(F.sum("micros").alias("micros"), F.count(F.lit(1)).alias("rentals")))


def _hours_by_city_genre(per_customer: DataFrame, renter: DataFrame) -> DataFrame:
    return (per_customer.join(renter.select("customer_id", "city"), "customer_id")
            .groupBy("city", "category")
            .agg(F.sum("micros").alias("micros"), F.sum("rentals").alias("rentals")))


def _as_hours(micros: str) -> F.Column:
    return (F.col(micros).cast("double") / MICROS_PER_HOUR).alias("total_hours")


def rental_hours_by_city_category(rental: DataFrame, renter: DataFrame, inventory: DataFrame,
                                  film: DataFrame, category: DataFrame,
                                  as_of: dt.datetime | None = None,
                                  salt_buckets: int | None = None) -> DataFrame:
    """Total rental hours and rentals for every (city name, category name).

    An open rental runs until ``as_of`` (the query time when omitted); microseconds
    are kept and summed exactly before the single conversion to hours.
    """
    per_customer = _hours_by_customer_genre(rental, inventory, film, category, as_of, salt_buckets)
    return _hours_by_city_genre(per_customer, renter).select(
        "city", "category", F.col("rentals").cast("bigint").alias("rentals"), _as_hours("micros"))


def city_matches(city: F.Column, prefix: str = "a", infix: str = "-") -> F.Column:
    """First character equal to ``prefix`` in either case, or ``infix`` anywhere."""
    first = F.substring(city, 1, 1)
    return first.isin(prefix.lower(), prefix.upper()) | city.contains(infix)


def top_category_by_city_hours(rental: DataFrame, renter: DataFrame, inventory: DataFrame,
                               film: DataFrame, category: DataFrame,
                               as_of: dt.datetime | None = None, prefix: str = "a",
                               infix: str = "-", salt_buckets: int | None = None) -> DataFrame:
    """For each matching city, the categories with the most rental hours (ties kept).

    The leaders are chosen on the exact microsecond sums, so equal totals tie exactly.
    Only rentals of renters in matching cities go on to the genre join.
    """
    matching = renter.where(city_matches(F.col("city"), prefix, infix))
    rental = rental.join(matching.select("customer_id"), "customer_id", "left_semi")
    per_customer = _hours_by_customer_genre(rental, inventory, film, category, as_of, salt_buckets)
    per_city = _hours_by_city_genre(per_customer, matching)
    best = Window.partitionBy("city").orderBy(F.desc("micros"))
    return (per_city.withColumn("__rank", F.rank().over(best))
            .where(F.col("__rank") == 1)
            .select("city", "category", _as_hours("micros")))


_HOURS_SQL = """
SELECT rn.city, c.name AS category, count(*) AS rentals,
       sum(epoch_us(coalesce(r.return_date, TIMESTAMPTZ '2025-01-01 00:00:00+00'))
           - epoch_us(r.rental_date)) AS micros
FROM rental r
JOIN renter rn ON rn.customer_id = r.customer_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN category c ON c.category_id = f.category_id
{where}
GROUP BY rn.city, c.name
"""

RENTAL_HOURS_BY_CITY_CATEGORY_SQL = f"""
SELECT city, category, rentals::BIGINT AS rentals, micros::DOUBLE / 3600000000 AS total_hours
FROM ({_HOURS_SQL.format(where="")}) t
"""

TOP_CATEGORY_BY_CITY_HOURS_SQL = f"""
WITH t AS ({_HOURS_SQL.format(
    where="WHERE substr(rn.city, 1, 1) IN ('a', 'A') OR contains(rn.city, '-')")})
SELECT city, category, micros::DOUBLE / 3600000000 AS total_hours FROM (
    SELECT *, rank() OVER (PARTITION BY city ORDER BY micros DESC) AS rnk FROM t) ranked
WHERE rnk = 1
"""


# ---------------------------------------------------------------- report export

RENTAL_TABLES = ("category", "film", "actor", "film_actor", "inventory", "renter", "rental", "payment")


def rental_reports(t: dict[str, DataFrame], as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The seven rental reports by name, as lazy DataFrames over the tables ``t``."""
    return {
        "films_per_category": films_per_category(t["film"], t["category"]),
        "top_actors_by_rentals": top_actors_by_rentals(t["rental"], t["inventory"], t["film_actor"],
                                                       t["actor"]),
        "top_category_by_revenue": top_category_by_revenue(t["payment"], t["rental"], t["inventory"],
                                                           t["film"], t["category"]),
        "films_not_in_inventory": films_not_in_inventory(t["film"], t["inventory"]),
        "top_actors_in_category": top_actors_in_category(t["category"], t["film"], t["film_actor"],
                                                         t["actor"]),
        "customer_activity_by_city": customer_activity_by_city(t["renter"]),
        "top_category_by_city_hours": top_category_by_city_hours(t["rental"], t["renter"], t["inventory"],
                                                                 t["film"], t["category"], as_of=as_of),
    }


def export_reports(spark, t: dict[str, DataFrame], out: str, names: list[str] | None = None,
                   as_of: dt.datetime | None = None, parallel: int = 4,
                   fmt: str = "csv") -> DataFrame:
    """Write each named rental report (all seven by default) as a folder
    ``out/<name>`` -- CSV with a header line by default, or JSON Lines or XML --
    replacing earlier output; return ``report, row_count``."""
    from quarry.sources.reports import export_named

    return export_named(spark, rental_reports(t, as_of), out, names, fmt, parallel)


RENTAL_REPORT_EXPORT_SQL = f"""
SELECT 'films_per_category' AS report, count(*)::BIGINT AS row_count FROM ({FILMS_PER_CATEGORY_SQL}) a
UNION ALL SELECT 'top_actors_by_rentals', count(*) FROM ({TOP_ACTORS_BY_RENTALS_SQL}) b
UNION ALL SELECT 'top_category_by_revenue', count(*) FROM ({TOP_CATEGORY_BY_REVENUE_SQL}) c
UNION ALL SELECT 'films_not_in_inventory', count(*) FROM ({FILMS_NOT_IN_INVENTORY_SQL}) d
UNION ALL SELECT 'top_actors_in_category', count(*) FROM ({TOP_ACTORS_IN_CATEGORY_SQL}) e
UNION ALL SELECT 'customer_activity_by_city', count(*) FROM ({CUSTOMER_ACTIVITY_BY_CITY_SQL}) f
UNION ALL SELECT 'top_category_by_city_hours', count(*) FROM ({TOP_CATEGORY_BY_CITY_HOURS_SQL}) g
"""
