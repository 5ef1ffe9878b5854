"""What reviews say about the app: words of complaint, and releases that users disliked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.reviews import CLEAN_REVIEWS_SQL

#: Three numbers joined by dots; longer numbers are no versions.
VERSION = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def complaint_words(cleaned: DataFrame, bad_upto: float = 2, good_from: float = 4) -> DataFrame:
    """Per word, the bad and the good reviews that hold it, and how much more often bad ones do.

    ``cleaned`` holds cleaned reviews; those with a score in between or none are left out. A
    review counts once for each of its words, in lower case. One is added to both counts of a
    word and two to both totals, so that a word seen only in bad reviews has a finite lift.
    """
    judged = (cleaned.withColumn("bad", F.col("score") <= bad_upto)
              .where(F.col("bad") | (F.col("score") >= good_from)).select("content", "bad"))
    counts = [F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")]
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit("[a-z0-9]+"), F.lit(0)))
    totals = judged.agg(F.struct(*counts)).scalar()

    def share(name):
        return (F.col(name) + 1) / (totals[name] + 2)

    return (judged.select("bad", F.explode(words).alias("word")).groupBy("word").agg(*counts)
            .withColumn("lift", share("bad_reviews") / share("good_reviews")))


COMPLAINT_WORDS_SQL = f"""
WITH judged AS (SELECT content, score <= 2 AS bad FROM ({CLEAN_REVIEWS_SQL}) c WHERE score <= 2 OR score >= 4),
totals AS (SELECT count(*) FILTER (WHERE bad) AS b, count(*) FILTER (WHERE NOT bad) AS g FROM judged),
words AS (SELECT bad, unnest(list_distinct(regexp_extract_all(lower(content), '[a-z0-9]+'))) AS word FROM judged),
counts AS (SELECT word, count(*) FILTER (WHERE bad) AS bad, count(*) FILTER (WHERE NOT bad) AS good FROM words GROUP BY 1)
SELECT word, bad::BIGINT AS bad_reviews, good::BIGINT AS good_reviews,
       ((bad + 1)::DOUBLE / (b + 2)) / ((good + 1)::DOUBLE / (g + 2)) AS lift
FROM counts, totals
"""


def release_scores(reviews: DataFrame) -> DataFrame:
    """Per release its reviews, their mean score, and the change from the release before it.

    Releases are told apart and ordered by their three numbers, so ``9.10.0`` follows
    ``9.9.0``, and leading zeros don't matter. Reviews without a score or such a version are
    left out.
    """
    numbers = F.split("review_created_version", r"\.").cast("array<int>")
    scores = (reviews.where(F.col("review_created_version").rlike(VERSION) & F.col("score").isNotNull())
              .groupBy(numbers.alias("numbers")).agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score")))
    # The releases of an app are few, however many reviews there are.
    in_order = Window.orderBy("numbers")
    release = F.array_join("numbers", ".")
    return scores.select(release.alias("release"), "reviews", "avg_score",
                         F.lag(release).over(in_order).alias("previous_release"),
                         (F.col("avg_score") - F.lag("avg_score").over(in_order)).alias("score_change"))


RELEASE_SCORES_SQL = r"""
WITH versions AS (
    SELECT list_transform(string_split(review_created_version, '.'), lambda x: x::INTEGER) AS v, score
    FROM app_reviews
    WHERE regexp_full_match(review_created_version, '[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}') AND score IS NOT NULL),
scores AS (SELECT v, count(*) AS reviews, avg(score) AS avg_score FROM versions GROUP BY v)
SELECT array_to_string(v, '.') AS release, reviews::BIGINT AS reviews, avg_score,
       lag(array_to_string(v, '.')) OVER w AS previous_release, avg_score - lag(avg_score) OVER w AS score_change
FROM scores WINDOW w AS (ORDER BY v)
"""
