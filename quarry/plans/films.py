"""Distribution profile of film lengths, and rental-duration percentiles.

Exact percentiles use Spark's ``percentile`` (linear interpolation at (n-1)*q),
whose per-task buffers count distinct values; minutes have few distinct values.
Rental durations in microseconds are nearly all distinct, so their percentiles use
the bounded-memory ``percentile_approx`` sketch instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import MICROS_PER_HOUR
from quarry.operators import sequences, stats

THRESHOLD = 60


def sorted_lengths(film: DataFrame) -> DataFrame:
    """The non-null lengths in ascending order: ``pos`` (from 1), ``value``."""
    return sequences.sorted_values(film, "length", tiebreak=["film_id"])


def length_percentiles(film: DataFrame) -> DataFrame:
    """Exact percentiles 1..100 of length: ``p, value``."""
    return stats.percentile_table(film, "length")


def first_percentile_above(film: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The smallest percentile whose length is strictly above ``threshold``."""
    return stats.first_percentile_above(length_percentiles(film), threshold)


def length_summary(film: DataFrame, threshold: float = THRESHOLD,
                   decimals: int | None = None) -> DataFrame:
    """mean, median, percentage above ``threshold`` and population std of length
    (minutes: small integers, so the deviation comes from exact integer sums)."""
    return stats.distribution_summary(film, "length", threshold, decimals, exact=True)


def rental_hours(rental: DataFrame) -> F.Column:
    """Hours from rental to return, microseconds kept; null while still out."""
    return F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date")) / MICROS_PER_HOUR


def approx_rental_hours_percentiles(rental: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles 1..100 of the hours of returned rentals."""
    return stats.approx_percentiles(rental, rental_hours(rental), accuracy=accuracy)


SORTED_LENGTHS_SQL = """
SELECT row_number() OVER (ORDER BY length)::BIGINT AS pos, length AS value
FROM film WHERE length IS NOT NULL ORDER BY pos
"""

_POINTS = ", ".join(str(x) for x in stats.percentile_points(100))

LENGTH_PERCENTILES_SQL = f"""
SELECT unnest(generate_series(1, 100))::INTEGER AS p, unnest(q)::DOUBLE AS value FROM (
    SELECT quantile_cont(length, [{_POINTS}]::DOUBLE[]) AS q, count(*) AS n
    FROM film WHERE length IS NOT NULL) t
WHERE n > 0 ORDER BY p
"""

FIRST_PERCENTILE_ABOVE_SQL = f"""
SELECT p, value FROM ({LENGTH_PERCENTILES_SQL}) t WHERE value > 60 ORDER BY p LIMIT 1
"""

LENGTH_SUMMARY_SQL = """
SELECT avg(length)::DOUBLE AS mean, quantile_cont(length, 0.5)::DOUBLE AS median,
       (100.0 * count(*) FILTER (WHERE length > 60) / count(*))::DOUBLE AS pct_above,
       CASE WHEN count(length) > 0 THEN sqrt((count(length)::HUGEINT * sum(length::HUGEINT * length)
            - sum(length::HUGEINT) * sum(length::HUGEINT))::DOUBLE
            / (count(length)::HUGEINT * count(length))::DOUBLE) END AS std
FROM film WHERE length IS NOT NULL
"""
