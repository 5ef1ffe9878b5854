"""Store, customer and genre activity over the rental tables: overdue rentals and
late payments per store, monthly rentals and revenue per store, a per-renter
summary, and monthly demand per genre.

Like the reports, each reduces the fact tables to one row per key (map-side
partial aggregates) before joining them to anything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import (MICROS_PER_HOUR, elapsed_micros, timestamp_literal, utc_day,
                                   utc_month)
from quarry.plans.rentals import copy_genres


# ---------------------------------------------------------------- overdue rentals

MICROS_PER_DAY = 86_400_000_000


def overdue_rentals_by_store(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Per store: rentals, rentals kept longer than the film's rental duration (an
    open rental runs until ``as_of``), and how many of those are still out.

    Rentals meet their copy's store and allowed days in one join; the per-store
    counts are partial aggregates, so two stores holding every rental stay cheap.
    """
    copies = (inventory.select("inventory_id", "film_id", "store_id")
              .join(film.select("film_id", "rental_duration"), "film_id")
              .select("inventory_id", "store_id", "rental_duration"))
    spans = rental.select("inventory_id", "return_date",
                          elapsed_micros("rental_date", "return_date", timestamp_literal(as_of))
                          .alias("micros"))
    late = F.col("micros") > F.col("rental_duration").cast("bigint") * MICROS_PER_DAY
    return (spans.join(copies, "inventory_id").groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.count_if(late).alias("overdue"),
                 F.count_if(late & F.col("return_date").isNull()).alias("overdue_open")))


OVERDUE_RENTALS_BY_STORE_SQL = """
WITH spans AS (
    SELECT i.store_id, r.return_date, f.rental_duration,
           epoch_us(coalesce(r.return_date, TIMESTAMPTZ '2025-01-01 00:00:00+00'))
           - epoch_us(r.rental_date) AS micros
    FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN film f ON f.film_id = i.film_id)
SELECT store_id, count(*)::BIGINT AS rentals,
       count(*) FILTER (WHERE micros > rental_duration::BIGINT * 86400000000)::BIGINT AS overdue,
       count(*) FILTER (WHERE micros > rental_duration::BIGINT * 86400000000
                          AND return_date IS NULL)::BIGINT AS overdue_open
FROM spans GROUP BY store_id
"""


# ---------------------------------------------------------------- store months

def store_monthly_activity(rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """Per store and UTC month of the rental date: rentals, and the exact payment
    total of those rentals (payments summed per rental first, so the payment table
    meets the rentals once, as one row per rental)."""
    paid = (payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
            .agg(F.sum("amount").alias("amt")))
    stores = inventory.select("inventory_id", "store_id")
    rentals = (rental.select("rental_id", "inventory_id",
                             utc_month("rental_date").alias("month"))
               .join(stores, "inventory_id")
               .join(paid, "rental_id", "left"))
    return (rentals.groupBy("store_id", "month")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(17,2)").alias("revenue")))


STORE_MONTHLY_ACTIVITY_SQL = """
WITH paid AS (SELECT rental_id, sum(amount) AS amt FROM payment
              WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT i.store_id, date_trunc('month', timezone('UTC', r.rental_date))::DATE AS month,
       count(*)::BIGINT AS rentals, coalesce(sum(p.amt), 0)::DECIMAL(17,2) AS revenue
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN paid p ON p.rental_id = r.rental_id
GROUP BY i.store_id, 2
"""


# ---------------------------------------------------------------- renter summary

def customer_rental_summary(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: rentals taken, the exact total paid, and the UTC days of the first
    and last rental (nulls and zeros for renters without activity).

    Rentals and payments are each reduced to one row per customer before the
    joins, so the customer holding a large share of all rentals is a single row.
    """
    taken = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        utc_day(F.min("rental_date")).alias("first_rental_day"),
        utc_day(F.max("rental_date")).alias("last_rental_day"))
    paid = payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return (renter.select("customer_id").join(taken, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(17,2)").alias("total_paid"),
                    "first_rental_day", "last_rental_day"))


CUSTOMER_RENTAL_SUMMARY_SQL = """
WITH taken AS (
    SELECT customer_id, count(*) AS rentals,
           timezone('UTC', min(rental_date))::DATE AS first_rental_day,
           timezone('UTC', max(rental_date))::DATE AS last_rental_day
    FROM rental GROUP BY customer_id),
paid AS (SELECT customer_id, sum(amount) AS paid FROM payment GROUP BY customer_id)
SELECT r.customer_id, coalesce(t.rentals, 0)::BIGINT AS rentals,
       coalesce(p.paid, 0)::DECIMAL(17,2) AS total_paid, t.first_rental_day, t.last_rental_day
FROM renter r LEFT JOIN taken t ON t.customer_id = r.customer_id
LEFT JOIN paid p ON p.customer_id = r.customer_id
"""


# ---------------------------------------------------------------- genre months

def category_monthly_demand(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                            category: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per category name and UTC month of the rental date: rentals and rental hours
    (an open rental runs until ``as_of``), summed exactly in microseconds."""
    spans = rental.select(
        "inventory_id", utc_month("rental_date").alias("month"),
        elapsed_micros("rental_date", "return_date", timestamp_literal(as_of))
        .cast("decimal(20,0)").alias("micros"))
    return (spans.join(copy_genres(inventory, film, category), "inventory_id")
            .groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("rentals"), F.sum("micros").alias("micros"))
            .select("category", "month", "rentals",
                    (F.col("micros").cast("double") / MICROS_PER_HOUR).alias("total_hours")))


CATEGORY_MONTHLY_DEMAND_SQL = """
SELECT c.name AS category, date_trunc('month', timezone('UTC', r.rental_date))::DATE AS month,
       count(*)::BIGINT AS rentals,
       sum(epoch_us(coalesce(r.return_date, TIMESTAMPTZ '2025-01-01 00:00:00+00'))
           - epoch_us(r.rental_date))::DOUBLE / 3600000000 AS total_hours
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN category c ON c.category_id = f.category_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- late payments

def late_payments_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store (of the rented copy) and UTC month of payment: payments made after
    the rental was returned, and their exact total. Payments of open rentals, or
    without a rental, are not late.

    Payments meet their rental on the rental id (unique), and rentals their copy's
    store on the copy id; the per-store counts are partial aggregates.
    """
    returned = (rental.where(F.col("return_date").isNotNull())
                .select("rental_id", "inventory_id", "return_date"))
    late = (payment.where(F.col("rental_id").isNotNull())
            .select("rental_id", "payment_date", "amount")
            .join(returned, "rental_id")
            .where(F.col("payment_date") > F.col("return_date")))
    return (late.join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", utc_month("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("late_payments"),
                 F.sum("amount").cast("decimal(17,2)").alias("late_amount")))


LATE_PAYMENTS_BY_STORE_SQL = """
SELECT i.store_id, date_trunc('month', timezone('UTC', p.payment_date))::DATE AS month,
       count(*)::BIGINT AS late_payments, sum(p.amount)::DECIMAL(17,2) AS late_amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.return_date IS NOT NULL AND p.payment_date > r.return_date
GROUP BY 1, 2
"""
