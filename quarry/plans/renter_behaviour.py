"""What renters do over time: whether they come back, which categories reach them, which films
they share, and whom a payment without a rental belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_month
from quarry.operators.asof import latest_before
from quarry.sources.files import check_not_input

#: Base-2 logarithm of a summary's registers. 2**14 of them give a standard error of 0.8 %
#: and take at most 16 KB.
SUMMARY_BITS = 14


# ---------------------------------------------------------------- retention

def renter_retention(rental: DataFrame) -> DataFrame:
    """Per month of first rental and each month from then to the last one with any rental:
    how many of those renters rented in it, and their percentage.

    The rentals are first reduced to the set of months of each renter. All later steps see
    at most one row per pair of months.
    """
    months = (rental.groupBy("customer_id").agg(F.collect_set(utc_month("rental_date")).alias("months"))
              .withColumn("cohort", F.array_min("months")).where("cohort IS NOT NULL"))
    active = (months.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("active")))
    by_cohort = (active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("seen"),
                                              F.max("month").alias("last"))
                 # One row for each month that ever gained a renter: small at any size.
                 .withColumn("last", F.max("last").over(Window.partitionBy())))
    size, count = F.col("seen")[F.col("cohort")], F.coalesce(F.try_element_at("seen", "month"), F.lit(0))
    return (by_cohort.withColumn("month", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))))
            .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), size.alias("cohort_size"),
                    count.alias("active"), (100 * count / size).alias("pct")))


RENTER_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date AT TIME ZONE 'UTC')::DATE AS month FROM rental),
firsts AS (SELECT customer_id, min(month) AS cohort FROM seen GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort, cohort_size, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(month) FROM seen)::TIMESTAMP,
                                                       INTERVAL 1 MONTH))::DATE AS month FROM sizes),
active AS (SELECT cohort, month, count(*) AS active FROM seen JOIN firsts USING (customer_id) GROUP BY 1, 2)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, cohort_size::BIGINT AS cohort_size,
       coalesce(active, 0)::BIGINT AS active, 100 * coalesce(active, 0)::DOUBLE / cohort_size AS pct
FROM grid LEFT JOIN active USING (cohort, month)
"""


# ---------------------------------------------------------------- category reach

def monthly_renters(rental: DataFrame, inventory: DataFrame, film: DataFrame, category: DataFrame) -> DataFrame:
    """A summary of the different renters of each category name and month: ``category,
    month, renters``. Summaries can be united, and none grows beyond a fixed size."""
    copies = (inventory.select("inventory_id", "film_id").join(film.select("film_id", "category_id"), "film_id")
              .join(category.select("category_id", F.col("name").alias("category")), "category_id")
              .select("inventory_id", "category"))
    return (rental.select("inventory_id", "customer_id", utc_month("rental_date").alias("month")).join(copies, "inventory_id")
            .groupBy("category", "month").agg(F.hll_sketch_agg("customer_id", F.lit(SUMMARY_BITS)).alias("renters")))


def store_monthly_renters(summaries: DataFrame, target: str) -> None:
    """Replace the table of monthly summaries at ``target``."""
    check_not_input(summaries, target)
    summaries.write.mode("overwrite").parquet(target)


def category_reach(spark: SparkSession, target: str) -> DataFrame:
    """Estimated number of different renters of each category in every span of its months,
    from the summaries stored at ``target`` alone.

    The summaries of a category are put in order of month. From each month on, the later
    ones are united one by one, and every union answers one span.
    """
    by_month = (spark.read.parquet(target).groupBy("category")
                .agg(F.array_sort(F.collect_list(F.struct("month", "renters"))).alias("months")))

    def extend(spans, month):
        union = F.hll_union(spans["union"], month["renters"])
        span = F.struct(month["month"].alias("last_month"), F.hll_sketch_estimate(union).cast("double").alias("renters"))
        return F.struct(union.alias("union"), F.concat(spans["found"], F.array(span)).alias("found"))

    nothing = F.struct(F.col("first")["renters"].alias("union"),
                       F.array().cast("array<struct<last_month:date,renters:double>>").alias("found"))
    later = F.slice("months", F.col("at") + 1, F.size("months"))
    return (by_month.select("category", "months", F.posexplode("months").alias("at", "first"))
            .select("category", F.col("first.month").alias("first_month"),
                    F.inline(F.aggregate(later, nothing, extend, lambda spans: spans["found"]))))


CATEGORY_REACH_SQL = """
WITH seen AS (
    SELECT DISTINCT c.name AS category, date_trunc('month', r.rental_date AT TIME ZONE 'UTC')::DATE AS month, r.customer_id
    FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
    JOIN category c ON c.category_id = f.category_id),
months AS (SELECT DISTINCT category, month FROM seen)
SELECT a.category, a.month AS first_month, b.month AS last_month, count(DISTINCT s.customer_id)::DOUBLE AS renters
FROM months a JOIN months b ON a.category = b.category AND a.month <= b.month
JOIN seen s ON s.category = a.category AND s.month BETWEEN a.month AND b.month
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- films with the same renters

def films_rented_together(rental: DataFrame, inventory: DataFrame, k: int = 5, min_common: int = 3) -> DataFrame:
    """The ``k`` films whose renters overlap most with those of each film, best first.

    Similarity is the number of common renters divided by the number of renters of either
    film. Pairs with fewer than ``min_common`` common renters don't count; of equally similar
    films the smaller id comes first.

    A walk-in account may have rented nearly every film, and would pair each with every other.
    So the ``min_common - 1`` busiest renters form no pairs: films with enough renters in
    common share at least one of the rest. Each film remembers which of the busiest rented it,
    and a pair found through others counts them from there. Most pairs share too few renters
    even with all the busiest of one film, and are dropped before they meet the other film.
    """
    films_of = inventory.where("film_id IS NOT NULL").select("inventory_id", "film_id")
    rented = (rental.select("inventory_id", "customer_id").join(films_of, "inventory_id")
              .select("film_id", "customer_id").distinct())
    busiest = (rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("films"))
               .orderBy(F.desc("films"), "customer_id").limit(min_common - 1).select("customer_id", F.col("customer_id").alias("busy")))
    marked = rented.join(F.broadcast(busiest), "customer_id", "left")  # at most min_common - 1 rows
    films = marked.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"), F.collect_set("busy").alias("busy"))
    # The busiest have no ``pairing`` and so meet nobody. All steps can then share one ``rented``.
    others = marked.select(F.when(F.col("busy").isNull(), F.col("customer_id")).alias("pairing"), "film_id")
    pairs = (others.withColumnRenamed("film_id", "a").join(others.withColumnRenamed("film_id", "b"), "pairing").where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))

    def side(name: str) -> DataFrame:
        return films.select(F.col("film_id").alias(name), F.struct("renters", "busy").alias(f"of_{name}"))

    common = F.col("common") + F.size(F.array_intersect("of_a.busy", "of_b.busy"))
    scored = (pairs.join(side("a"), "a").where(F.col("common") + F.size("of_a.busy") >= min_common)
              .join(side("b"), "b").withColumn("common_renters", common)
              .where(F.col("common_renters") >= min_common)
              .withColumn("similarity", F.col("common_renters") / (F.col("of_a.renters") + F.col("of_b.renters") - F.col("common_renters"))))
    both = F.array(F.struct(F.col("a").alias("film_id"), F.col("b").alias("other_film_id")),
                   F.struct(F.col("b").alias("film_id"), F.col("a").alias("other_film_id")))
    best = Window.partitionBy("film_id").orderBy(F.desc("similarity"), "other_film_id")
    return (scored.select(F.inline(both), "common_renters", "similarity").withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= k).select("film_id", "position", "other_film_id", "common_renters", "similarity"))


FILMS_RENTED_TOGETHER_SQL = """
WITH rented AS (SELECT DISTINCT film_id, customer_id FROM rental JOIN inventory USING (inventory_id)),
films AS (SELECT film_id, count(*) AS renters FROM rented GROUP BY 1),
pairs AS (
    SELECT a.film_id, b.film_id AS other_film_id, count(*) AS common_renters
    FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
    GROUP BY 1, 2 HAVING count(*) >= 3),
scored AS (
    SELECT p.*, common_renters / (f.renters + o.renters - common_renters)::DOUBLE AS similarity
    FROM pairs p JOIN films f USING (film_id) JOIN films o ON o.film_id = p.other_film_id)
SELECT film_id, (row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id))::INTEGER AS position,
       other_film_id, common_renters, similarity
FROM scored QUALIFY position <= 5
"""


# ---------------------------------------------------------------- payments without a rental

def unlinked_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments without a known rental, each with the renter's last rental up to then."""
    columns = ["payment_id", "customer_id", "payment_date", "amount"]
    named = payment.where("rental_id IS NOT NULL").join(rental.select("rental_id"), "rental_id", "left_anti")
    loose = payment.where("rental_id IS NULL").select(columns).union(named.select(columns))
    return latest_before(loose, rental.select("customer_id", "rental_date", "rental_id"), "customer_id", "payment_date", "rental_date", "rental_id").select(
        *columns, F.col("match.rental_id").alias("matched_rental_id"), "match.rental_date")


UNLINKED_PAYMENTS_SQL = """
SELECT p.payment_id, p.customer_id, p.payment_date AT TIME ZONE 'UTC' AS payment_date, p.amount,
       m.rental_id AS matched_rental_id, m.rental_date AT TIME ZONE 'UTC' AS rental_date
FROM payment p
LEFT JOIN LATERAL (
    SELECT rental_id, rental_date FROM rental r
    WHERE r.customer_id = p.customer_id AND r.rental_date <= p.payment_date
    ORDER BY rental_date DESC, rental_id DESC LIMIT 1) m ON true
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""
