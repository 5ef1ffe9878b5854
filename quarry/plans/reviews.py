"""App-store reviews: cleaning, publishing to a serving table, and three queries.

Cleaning is one projection (fill, parse, strip) that Spark fuses into the scan's
code-generated stage; only the optional final sort shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.functions.dates import MICROS_PER_HOUR, parse_review_time, utc_day
from quarry.functions.text import clean_text, code_points, fill_missing
from quarry.operators.loading import ensure_table
from quarry.sources.files import check_not_input

# Stands in for a missing text value.
MISSING = "-"


def clean_reviews(reviews: DataFrame, missing: str = MISSING,
                  empty_as: str | None = None) -> DataFrame:
    """Clean a review delivery, keeping every row and the input order.

    Null strings become ``missing``; ``created_at`` is ``at`` parsed as
    ``yyyy-MM-dd HH:mm:ss`` (bad or missing values give null); ``content`` keeps only
    ASCII letters, digits, ``.,!?`` and whitespace. Numbers stay as they are. A text
    left empty by cleaning stays ``''`` unless ``empty_as`` names a replacement
    (for consumers that read empty text back as a missing-value token).
    """
    strings = [f.name for f in schemas.APP_REVIEWS.fields if isinstance(f.dataType, T.StringType)]
    filled = fill_missing(reviews.select(*schemas.APP_REVIEWS.fieldNames(),
                                         parse_review_time(F.col("at")).alias("created_at")),
                          missing, strings)
    cleaned = filled.withColumn("content", clean_text("content"))
    if empty_as is not None:
        cleaned = cleaned.withColumn(
            "content", F.when(F.col("content") == "", F.lit(empty_as)).otherwise(F.col("content")))
    return cleaned


def sort_reviews(cleaned: DataFrame) -> DataFrame:
    """Oldest review first; reviews without a valid time last."""
    return cleaned.orderBy(F.asc_nulls_last("created_at"), F.asc("review_id"))


def typed_for_serving(cleaned: DataFrame) -> DataFrame:
    """The serving table's types: ``created_at`` a timestamp, ``content`` a string."""
    return cleaned.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in schemas.CLEAN_REVIEWS.fields])


def replace_table(df: DataFrame, target: str) -> None:
    """Full refresh of the Parquet table at ``target``: it ends up holding exactly
    ``df``'s rows (none, when ``df`` is empty)."""
    check_not_input(df, target)
    df.write.mode("overwrite").parquet(target)


def publish_reviews(spark: SparkSession, cleaned: DataFrame, target: str) -> DataFrame:
    """Create the serving table if missing, replace its content with ``cleaned``,
    and return the table."""
    ensure_table(spark, target, schemas.CLEAN_REVIEWS)
    replace_table(typed_for_serving(cleaned), target)
    return spark.read.schema(schemas.CLEAN_REVIEWS).parquet(target)


def most_frequent_reviews(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most repeated texts by exact match; ties by text in byte order."""
    return (cleaned.groupBy("content").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("content")).limit(k))


def short_reviews(cleaned: DataFrame, below: int = 5) -> DataFrame:
    """Reviews whose text has fewer than ``below`` code points (the empty text too)."""
    return cleaned.where(code_points("content") < below)


def daily_average_score(cleaned: DataFrame) -> DataFrame:
    """Mean score per UTC day, oldest first; reviews without a time are left out."""
    return (cleaned.where(F.col("created_at").isNotNull())
            .groupBy(utc_day("created_at").alias("day"))
            .agg(F.avg("score").alias("avg_score"))
            .orderBy("day"))


# The DuckDB spelling of the cleaning pattern (RE2 syntax), same character set.
_DUCK_PATTERN = (r"[^a-zA-Z0-9.,!?\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, coalesce(user_name, '-') AS user_name,
       regexp_replace(coalesce(content, '-'), '{_DUCK_PATTERN}', '', 'g') AS content,
       score, thumbs_up_count, coalesce(review_created_version, '-') AS review_created_version,
       coalesce("at", '-') AS "at", coalesce(reply_content, '-') AS reply_content,
       coalesce(replied_at, '-') AS replied_at,
       try_strptime("at", '%Y-%m-%d %H:%M:%S') AS created_at
FROM app_reviews
"""

SORTED_CLEAN_REVIEWS_SQL = CLEAN_REVIEWS_SQL + "ORDER BY created_at NULLS LAST, review_id\n"

MOST_FREQUENT_REVIEWS_SQL = f"""
SELECT content, count(*)::BIGINT AS count FROM ({CLEAN_REVIEWS_SQL}) c
GROUP BY content ORDER BY count DESC, content LIMIT 5
"""

SHORT_REVIEWS_SQL = f"SELECT * FROM ({CLEAN_REVIEWS_SQL}) c WHERE length(content) < 5"

DAILY_AVERAGE_SCORE_SQL = f"""
SELECT created_at::DATE AS day, avg(score)::DOUBLE AS avg_score FROM ({CLEAN_REVIEWS_SQL}) c
WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

REVIEW_CSV_ROUNDTRIP_SQL = "SELECT * FROM app_reviews"


def clean_delivery(spark: SparkSession, delivery: DataFrame, output: str, ordered: bool = True) -> bool:
    """Batch job: clean a delivery and write it, oldest first if ``ordered``, as Parquet
    to ``output`` (which must not overlap the input). An empty delivery is skipped and
    nothing is written; returns whether anything was written."""
    check_not_input(delivery, output)
    if delivery.isEmpty():
        return False
    cleaned = clean_reviews(delivery)
    (sort_reviews(cleaned) if ordered else cleaned).write.mode("overwrite").parquet(output)
    return True


def review_reply_latency(reviews: DataFrame) -> DataFrame:
    """Per UTC day of the review: developer replies, and the mean and largest hours
    from review to reply. Reviews or replies without a valid time are left out; a
    reply stamped before its review counts with a negative latency."""
    hours = (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("replied"))
             / MICROS_PER_HOUR)
    timed = reviews.select(parse_review_time(F.col("at")).alias("created_at"),
                           parse_review_time(F.col("replied_at")).alias("replied"))
    return (timed.where(F.col("created_at").isNotNull() & F.col("replied").isNotNull())
            .groupBy(utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("replies"), F.avg(hours).alias("avg_reply_hours"),
                 F.max(hours).alias("max_reply_hours"))
            .orderBy("day"))


REVIEW_REPLY_LATENCY_SQL = """
WITH t AS (
    SELECT try_strptime("at", '%Y-%m-%d %H:%M:%S') AS created_at,
           try_strptime(replied_at, '%Y-%m-%d %H:%M:%S') AS replied
    FROM app_reviews)
SELECT created_at::DATE AS day, count(*)::BIGINT AS replies,
       avg((epoch_us(replied) - epoch_us(created_at)) / 3600000000.0)::DOUBLE AS avg_reply_hours,
       max((epoch_us(replied) - epoch_us(created_at)) / 3600000000.0)::DOUBLE AS max_reply_hours
FROM t WHERE created_at IS NOT NULL AND replied IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
