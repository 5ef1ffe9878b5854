"""Payment series: each customer's payments, ordered by payment id, read as a
positional series ``series_id = customer_id, pos = payment_id, value = amount``.

The sequence operators sort by customer and payment over range partitions, so the hot
customer's series is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import sequences
from quarry.operators.multiset import multiset_equal


def payment_series(payment: DataFrame) -> DataFrame:
    """``series_id, pos, value`` from the payment table."""
    return payment.select(F.col("customer_id").alias("series_id"),
                          F.col("payment_id").alias("pos"), F.col("amount").alias("value"))


def negate_between(payment: DataFrame, lo: float = 3, hi: float = 8) -> DataFrame:
    """Amounts strictly between ``lo`` and ``hi`` change sign; the bounds stay."""
    return sequences.negate_between(payment_series(payment), "value", lo, hi)


def replace_first_max(payment: DataFrame) -> DataFrame:
    """Each customer's first largest amount becomes 0.00; other maxima stay."""
    return sequences.replace_first_max(payment_series(payment), "series_id", "pos", "value", 0)


def max_after_zero(payment: DataFrame) -> DataFrame:
    """Per customer, the largest amount directly following a zero amount."""
    return sequences.max_after_marker(payment_series(payment), "series_id", "pos", "value", 0)


def run_lengths(payment: DataFrame) -> DataFrame:
    """Each customer's payments collapsed into runs of equal consecutive amounts."""
    return sequences.run_lengths(payment_series(payment), "series_id", "pos", "value").select(
        "series_id", "run", "value", "length")


def payments_match_rentals(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Per customer, whether the rental ids paid for equal the rentals taken, as multisets."""
    return multiset_equal(payment.select("customer_id", "rental_id"),
                          rental.select("customer_id", "rental_id"), ["customer_id"], "rental_id")


NEGATE_BETWEEN_SQL = """
SELECT customer_id AS series_id, payment_id AS pos,
       CASE WHEN amount > 3 AND amount < 8 THEN -amount ELSE amount END AS value
FROM payment
"""

REPLACE_FIRST_MAX_SQL = """
SELECT customer_id AS series_id, payment_id AS pos,
       CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, payment_id) = 1
            THEN 0.00::DECIMAL(5,2) ELSE amount END AS value
FROM payment
"""

MAX_AFTER_ZERO_SQL = """
SELECT series_id, max(amount) AS value FROM (
    SELECT customer_id AS series_id, amount,
           lag(amount) OVER (PARTITION BY customer_id ORDER BY payment_id) AS prev
    FROM payment) t
WHERE prev = 0 GROUP BY series_id
"""

RUN_LENGTHS_SQL = """
WITH flagged AS (
    SELECT customer_id, payment_id, amount,
           CASE WHEN lag(amount) OVER w IS NOT DISTINCT FROM amount
                 AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS start
    FROM payment WINDOW w AS (PARTITION BY customer_id ORDER BY payment_id)),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY customer_id ORDER BY payment_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged)
SELECT customer_id AS series_id, run::BIGINT AS run, min(amount) AS value, count(*)::BIGINT AS length
FROM numbered GROUP BY customer_id, run
"""

PAYMENTS_MATCH_RENTALS_SQL = """
WITH w AS (
    SELECT customer_id, rental_id, CASE WHEN rental_id IS NULL THEN 0 ELSE 1 END AS wt FROM payment
    UNION ALL SELECT customer_id, rental_id, -1 FROM rental),
s AS (SELECT customer_id, rental_id, sum(wt) AS total FROM w GROUP BY customer_id, rental_id)
SELECT customer_id, bool_and(total = 0) AS is_equal FROM s GROUP BY customer_id
"""
