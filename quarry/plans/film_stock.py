"""How well the copies of each film are used, and when none is left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import MICROS_PER_HOUR, utc_day

FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2024, 12, 31)


def film_utilisation(film: DataFrame, inventory: DataFrame, rental: DataFrame, first_day: dt.date = FIRST_DAY,
                     last_day: dt.date = LAST_DAY) -> DataFrame:
    """Per film its copies, rentals per copy and the percentage of days its copies were out,
    to find over- and under-stocked titles.

    A copy is out on every UTC day from rental to return, both included, or to ``last_day``
    if it is still out; overlapping rentals of a copy count a day once. Rentals are first
    reduced to the latest return for each copy and first day, so no copy has more rows than
    the period has days, however often it was rented.
    """
    days = (last_day - first_day).days + 1
    start = F.greatest(utc_day("rental_date"), F.lit(first_day))
    end = F.least(F.coalesce(utc_day("return_date"), F.lit(last_day)), F.lit(last_day))
    valid = F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date"))
    spans = (rental.groupBy("inventory_id", start.alias("start"))
             .agg(F.count(F.lit(1)).alias("rentals"), F.max(F.when(valid & (end >= start), end)).alias("end")))
    earlier = Window.partitionBy("inventory_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("start"), F.coalesce(F.date_add(F.max("end").over(earlier), 1), F.col("start")))
    per_copy = (spans.withColumn("out", F.greatest(F.datediff("end", fresh) + 1, F.lit(0)))
                .groupBy("inventory_id").agg(F.sum("rentals").alias("rentals"), F.coalesce(F.sum("out"), F.lit(0)).alias("out")))
    per_film = (inventory.join(per_copy, "inventory_id", "left").groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("rentals"), F.lit(0)).alias("rentals"),
                     F.coalesce(F.sum("out"), F.lit(0)).alias("out")))
    return film.select("film_id", "title").join(per_film, "film_id", "left").select(
        "film_id", "title", F.coalesce("copies", F.lit(0)).alias("copies"), F.coalesce("rentals", F.lit(0)).alias("rentals"),
        (F.col("rentals") / F.col("copies")).alias("rentals_per_copy"),
        (100 * F.col("out") / (F.col("copies") * days)).alias("pct_days_out"))


FILM_UTILISATION_SQL = """
WITH days AS (
    SELECT DISTINCT inventory_id, unnest(generate_series(
        greatest(CAST(rental_date AS DATE), DATE '2019-01-01')::TIMESTAMP,
        least(coalesce(CAST(return_date AS DATE), DATE '2024-12-31'), DATE '2024-12-31')::TIMESTAMP, INTERVAL 1 DAY)) AS day
    FROM rental WHERE return_date IS NULL OR return_date >= rental_date),
used AS (SELECT inventory_id, count(*) AS days_out FROM days GROUP BY 1),
rented AS (SELECT inventory_id, count(*) AS rentals FROM rental GROUP BY 1),
stock AS (
    SELECT film_id, count(*) AS copies, coalesce(sum(rentals), 0) AS rentals, coalesce(sum(days_out), 0) AS days_out
    FROM inventory LEFT JOIN rented USING (inventory_id) LEFT JOIN used USING (inventory_id) GROUP BY 1)
SELECT f.film_id, f.title, coalesce(copies, 0)::BIGINT AS copies, coalesce(rentals, 0)::BIGINT AS rentals,
       rentals::DOUBLE / copies AS rentals_per_copy, 100 * days_out::DOUBLE / (copies * 2192) AS pct_days_out
FROM film f LEFT JOIN stock USING (film_id)
"""


def film_stockouts(inventory: DataFrame, rental: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                   slice_length: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Per film and store, its copies, how often all of them were out at once, and for how many
    hours, to see where demand was turned away.

    A copy is out from rental to return, or to the end of ``last_day`` if it is still out;
    overlapping rentals make it out once. Rentals are cut where a time slice ends. Each
    slice of a film and store is then swept on its own, and only one row of it goes on, so a
    film that holds a large part of all rentals spreads over as many tasks as there are slices.
    """
    day = 86_400_000_000
    begin, end = ((d - dt.date(1970, 1, 1)).days * day for d in (first_day, last_day + dt.timedelta(days=1)))
    width = int(slice_length.total_seconds() * 1_000_000)
    stock = inventory.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(stock, ["film_id", "store_id"])

    def border(number):
        return F.col("slice") * width + begin + number * width

    out = (rental.select("inventory_id", F.greatest(F.unix_micros("rental_date"), F.lit(begin)).alias("start"),
                         F.least(F.coalesce(F.unix_micros("return_date"), F.lit(end)), F.lit(end)).alias("end"))
           .where("start < end").join(copies, "inventory_id")
           .withColumn("slice", F.explode(F.sequence(F.floor((F.col("start") - begin) / width), F.floor((F.col("end") - 1 - begin) / width))))
           .withColumn("start", F.greatest("start", border(0))).withColumn("end", F.least("end", border(1), F.lit(end))))
    # Of each rental only the time that no earlier one of the same copy covers.
    earlier = Window.partitionBy("inventory_id", "slice").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = out.withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(earlier), "start"))).where("start < end")

    changes = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    sweep = Window.partitionBy("film_id", "store_id", "slice").orderBy("at")
    none_left = F.col("out") == F.col("copies")
    # Without bounds of rows the sum takes in all changes of one instant.
    swept = (fresh.select("film_id", "store_id", "copies", "slice", changes)
             .withColumn("out", F.sum("change").over(sweep))
             .withColumn("next", F.lead("at").over(sweep)).withColumn("before", F.coalesce(F.lag("out").over(sweep), F.lit(0)))
             .where(none_left))
    slices = (swept.groupBy("film_id", "store_id", "slice")
              .agg(F.count_if(F.col("before") < F.col("copies")).alias("stockouts"), F.sum(F.col("next") - F.col("at")).alias("micros"),
                   F.min("at").alias("first"), F.max("next").alias("last")))
    in_order = Window.partitionBy("film_id", "store_id").orderBy("slice")
    carried = F.when(F.lag("last").over(in_order) == F.col("first"), 1).otherwise(0)
    totals = (slices.withColumn("carried", carried).groupBy("film_id", "store_id")
              .agg(F.sum(F.col("stockouts") - F.col("carried")).alias("stockouts"), F.sum("micros").alias("micros")))
    return stock.join(totals, ["film_id", "store_id"], "left").select(
        "film_id", "store_id", "copies", F.coalesce("stockouts", F.lit(0)).cast("bigint").alias("stockouts"),
        (F.coalesce("micros", F.lit(0)) / MICROS_PER_HOUR).alias("hours_out"))


FILM_STOCKOUTS_SQL = """
WITH bounds AS (SELECT epoch_us(TIMESTAMP '2019-01-01') AS lo, epoch_us(TIMESTAMP '2025-01-01') AS hi),
spans AS (
    SELECT i.film_id, i.store_id, inventory_id, greatest(epoch_us(rental_date), lo) AS s,
           least(coalesce(epoch_us(return_date), hi), hi) AS e
    FROM rental JOIN inventory i USING (inventory_id), bounds),
marked AS (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY inventory_id ORDER BY s, e
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh
    FROM spans WHERE s < e),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM marked),
merged AS (SELECT film_id, store_id, min(s) AS s, max(e) AS e FROM numbered GROUP BY film_id, store_id, inventory_id, n),
events AS (
    SELECT film_id, store_id, moment, sum(d) AS d FROM (
        SELECT film_id, store_id, s AS moment, 1 AS d FROM merged UNION ALL SELECT film_id, store_id, e, -1 FROM merged)
    GROUP BY 1, 2, 3 HAVING sum(d) <> 0),
levels AS (
    SELECT film_id, store_id, moment, sum(d) OVER w AS n_out, lead(moment) OVER w AS until FROM events
    WINDOW w AS (PARTITION BY film_id, store_id ORDER BY moment)),
stock AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY 1, 2)
SELECT film_id, store_id, any_value(copies)::BIGINT AS copies, count(moment)::BIGINT AS stockouts,
       coalesce(sum(until - moment), 0)::DOUBLE / 3600000000 AS hours_out
FROM stock LEFT JOIN (SELECT l.* FROM levels l JOIN stock USING (film_id, store_id) WHERE n_out = copies) USING (film_id, store_id)
GROUP BY film_id, store_id
"""
