"""One fact table of rentals that reports can read without joining the raw extracts again.

Every rental is checked once. Rentals that point nowhere or end before they begin are set
aside with their reasons; all others get their copy's store, film and category, the renter's
city and what was paid. Both groups leave in the same write, so no rental is lost between
them or lands in both, and a repeated run replaces them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_month
from quarry.sources.files import check_not_input

#: Reason for a bad rental and the condition that shows it, on the joined rows.
REASONS = {
    "unknown copy": "copy_film_id IS NULL",
    "unknown film": "copy_film_id IS NOT NULL AND film_id IS NULL",
    "unknown renter": "renter_id IS NULL",
    "returned before rented": "return_date < rental_date",
}

COLUMNS = {
    "rental_id": "bigint", "month": "date", "rental_date": "timestamp", "return_date": "timestamp", "customer_id": "bigint",
    "city": "string", "store_id": "bigint", "film_id": "bigint", "category": "string", "payments": "bigint",
    "paid": "decimal(15,2)", "inventory_id": "bigint", "reasons": "array<string>",
}
FACT_COLUMNS = list(COLUMNS)[:11]
BAD_COLUMNS = ["rental_id", "month", "rental_date", "return_date", "customer_id", "inventory_id", "reasons"]


def checked_rentals(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
                    category: DataFrame, renter: DataFrame) -> DataFrame:
    """Every rental once, with all columns of the fact table and its ``reasons`` to be set
    aside (none for a good one).

    Payments are summed per rental and copies get their film's category before they meet the
    rentals. Each lookup has one row per key, so a copy or renter with a large share of all
    rentals only makes a large left side, which adaptive execution splits.
    """
    paid = (payment.where("rental_id IS NOT NULL").groupBy("rental_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    films = (film.select("film_id", "category_id")
             .join(category.select("category_id", F.col("name").alias("category")), "category_id", "left"))
    copies = (inventory.select("inventory_id", "store_id", F.col("film_id").alias("copy_film_id"))
              .join(films, F.col("copy_film_id") == F.col("film_id"), "left")
              .select("inventory_id", "store_id", "copy_film_id", "film_id", "category"))
    renters = renter.select("customer_id", "city", F.col("customer_id").alias("renter_id"))
    reasons = F.array_compact(F.array(*[F.when(F.expr(shown), F.lit(reason)) for reason, shown in REASONS.items()]))
    return (rental.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id")
            .join(paid, "rental_id", "left").join(copies, "inventory_id", "left").join(renters, "customer_id", "left")
            .withColumn("month", utc_month("rental_date")).withColumn("reasons", reasons)
            .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))
            .withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(15,2)")))


def load_rental_facts(checked: DataFrame, target: str) -> None:
    """Replace the tables under ``target`` by the rentals of ``checked``.

    ``target/rentals=good`` and ``target/rentals=bad`` are each divided by month. Rows are
    gathered by month first, so a month has few files however many tasks there are; a month
    too large for one task is split.
    """
    check_not_input(checked, target)
    (checked.select(F.when(F.size("reasons") == 0, "good").otherwise("bad").alias("rentals"), *COLUMNS)
     .hint("rebalance", "rentals", "month")
     .write.mode("overwrite").partitionBy("rentals", "month").parquet(target))


def _stored(spark: SparkSession, target: str, group: str, columns: list[str]) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()) + ", rentals string"
    return spark.read.schema(schema).parquet(target).where(F.col("rentals") == group).select(*columns)


def read_rental_facts(spark: SparkSession, target: str) -> DataFrame:
    """The good rentals under ``target``; a filter on ``month`` reads only those months."""
    return _stored(spark, target, "good", FACT_COLUMNS)


def read_bad_rentals(spark: SparkSession, target: str) -> DataFrame:
    """The rentals that were set aside, each with its ``reasons``."""
    return _stored(spark, target, "bad", BAD_COLUMNS)


RENTAL_FACTS_SQL = """
SELECT r.rental_id, date_trunc('month', r.rental_date AT TIME ZONE 'UTC')::DATE AS month,
       r.rental_date AT TIME ZONE 'UTC' AS rental_date, r.return_date AT TIME ZONE 'UTC' AS return_date,
       r.customer_id, n.city, i.store_id, i.film_id, c.name AS category,
       coalesce(p.payments, 0)::BIGINT AS payments, coalesce(p.paid, 0)::DECIMAL(15,2) AS paid
FROM rental r
JOIN inventory i USING (inventory_id)
JOIN film f ON f.film_id = i.film_id
JOIN renter n ON n.customer_id = r.customer_id
LEFT JOIN category c ON c.category_id = f.category_id
LEFT JOIN (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM payment GROUP BY 1) p
       ON p.rental_id = r.rental_id
WHERE r.return_date IS NULL OR r.return_date >= r.rental_date
"""
