"""Review files as they arrive.

* ``ingest_reviews`` cleans each newly arrived CSV file exactly once. Progress
  (which files were taken) lives in the checkpoint, so a restart after a stop or a
  crash resumes with the files not yet committed and never repeats one.
* ``refresh_serving`` replaces the serving table with the *whole* cleaned set each
  time new cleaned data is committed; overwriting with only the newest micro-batch
  would lose the earlier ones.
* ``daily_scores`` keeps the per-day mean score current. Its state is one sum and
  count per day, checkpointed; late reviews update their own day because no
  watermark drops old days (the state grows with the number of days, not rows).

* ``keep_latest`` keeps each review once, in its newest delivered state.

All of them use ``trigger(availableNow=True)``: process what has arrived, then stop,
so a scheduler can run them as batch jobs. Pass ``once=False`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry import schemas
from quarry.functions.dates import utc_day
from quarry.operators.loading import ensure_table, read_table_or_none
from quarry.plans.reviews import clean_reviews, replace_table, typed_for_serving
from quarry.session import use_utc
from quarry.sources.files import CSV_NULL_TOKEN, csv_options

LATEST_REVIEWS = StructType([*schemas.APP_REVIEWS.fields, StructField("part", IntegerType())])


def review_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Arriving review CSV files (header line, the reviews' declared schema).

    Files with no data rows, zero-byte or header-only, simply contribute no rows.
    """
    reader = (spark.readStream.schema(schemas.APP_REVIEWS).options(**csv_options())
              .option("nullValue", CSV_NULL_TOKEN).option("emptyValue", ""))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing)


def _run(writer, once: bool) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def ingest_reviews(spark: SparkSession, landing: str, cleaned: str, checkpoint: str,
                   once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean newly arrived files from ``landing`` into the Parquet folder ``cleaned``.

    ``max_files_per_trigger`` bounds each micro-batch when a backlog arrives at once.
    """
    use_utc(spark)
    out = clean_reviews(review_file_stream(spark, landing, max_files_per_trigger))
    writer = (out.writeStream.format("parquet").option("path", cleaned)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, once)


def read_cleaned(spark: SparkSession, cleaned: str) -> DataFrame | None:
    """The committed cleaned rows, or ``None`` when the folder does not exist."""
    return read_table_or_none(spark, cleaned, schemas.CLEAN_REVIEWS)


def refresh_serving(spark: SparkSession, cleaned: str, serving: str) -> bool:
    """Create the serving table if missing and replace it with every cleaned row.

    An empty cleaned set empties the table; a missing cleaned folder leaves the
    table alone (returns False).
    """
    whole = read_cleaned(spark, cleaned)
    if whole is None:
        return False
    ensure_table(spark, serving, schemas.CLEAN_REVIEWS)
    replace_table(typed_for_serving(whole), serving)
    return True


def refresh_on_update(spark: SparkSession, cleaned: str, serving: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery | None:
    """Run ``refresh_serving`` for every batch of newly committed cleaned files.

    The stream only signals that something was published; each refresh reads the
    whole cleaned set. Returns ``None`` (and touches nothing) when ``cleaned`` does
    not exist yet.
    """
    if read_cleaned(spark, cleaned) is None:
        return None
    ensure_table(spark, serving, schemas.CLEAN_REVIEWS)
    updates = spark.readStream.schema(schemas.CLEAN_REVIEWS).parquet(cleaned)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_serving(batch.sparkSession, cleaned, serving)

    writer = updates.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _run(writer, once)


def daily_scores(spark: SparkSession, landing: str, result: str, checkpoint: str,
                 once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``day, avg_score`` for every UTC day with a timed review in the Parquet
    table ``result``, updated from newly arrived files."""
    use_utc(spark)
    ensure_table(spark, result, StructType().add("day", "date").add("avg_score", "double"))
    cleaned = clean_reviews(review_file_stream(spark, landing, max_files_per_trigger))
    per_day = (cleaned.where(F.col("created_at").isNotNull())
               .groupBy(utc_day("created_at").alias("day"))
               .agg(F.avg("score").alias("avg_score")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every day's current value: replace the table.
        batch.write.mode("overwrite").parquet(result)

    writer = (per_day.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def latest_deliveries(reviews: DataFrame) -> DataFrame:
    """Each ``review_id`` once: its row with the most thumbs up, a missing number being the
    least. Rows that tie are told apart by their other columns, so their order never matters."""
    names = schemas.APP_REVIEWS.names
    rest = [n for n in names if n not in ("review_id", "thumbs_up_count")]
    newest = F.max(F.struct("thumbs_up_count", *rest)).alias("newest")
    return (reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(newest)
            .select("review_id", "newest.*").select(*names))


def merge_latest(fresh: DataFrame, table: str, merging: str, batch: int, parts: int = 64) -> None:
    """Bring the table of latest reviews up to date with the rows of ``fresh``.

    The table is divided into ``parts`` by a hash of ``review_id``, and only those that
    ``fresh`` touches are written anew. They are first completed under ``merging`` and noted
    there with the number of the ``batch``. If the job stops while parts are being replaced,
    the repeated batch takes them from there, so no earlier review is lost.

    Fresh reviews meet the earlier ones as they came, and rows are gathered by part only on
    their way into the table, so each row is shuffled once to be compared and once to be stored.
    """
    spark = fresh.sparkSession
    done = read_table_or_none(spark, f"{merging}/done", StructType().add("batch", "long"))
    if done is None or done.where(F.col("batch") == batch).isEmpty():
        part = F.pmod(F.xxhash64("review_id"), F.lit(parts)).cast("int").alias("part")
        new = fresh.where(F.col("review_id").isNotNull()).select(*schemas.APP_REVIEWS.names).persist()
        touched = [row["part"] for row in new.select(part).distinct().collect()]  # at most ``parts``
        old = spark.read.schema(LATEST_REVIEWS).parquet(table).where(F.col("part").isin(touched)).drop("part")
        latest_deliveries(old.unionByName(new)).select("*", part).write.mode("overwrite").parquet(f"{merging}/parts")
        new.unpersist()
        spark.range(batch, batch + 1).toDF("batch").write.mode("overwrite").parquet(f"{merging}/done")
    (spark.read.schema(LATEST_REVIEWS).parquet(f"{merging}/parts").hint("rebalance", "part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table))


def keep_latest(spark: SparkSession, landing: str, table: str, checkpoint: str, once: bool = True,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each review once in the Parquet table ``table``, in its newest delivered state, as
    files arrive in ``landing``. Read it with ``read_latest``.

    A file or batch that comes a second time changes nothing. What a batch needs to finish after
    a restart lies in the checkpoint folder. A table must keep the number of parts it began with.
    """
    spark.createDataFrame([], LATEST_REVIEWS).write.mode("ignore").partitionBy("part").parquet(table)

    def merge(batch: DataFrame, number: int) -> None:
        merge_latest(batch, table, f"{checkpoint}/merging", number)

    writer = (review_file_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``keep_latest`` maintains."""
    return spark.read.schema(LATEST_REVIEWS).parquet(table).drop("part")


LATEST_REVIEWS_SQL = """
SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY thumbs_up_count DESC NULLS LAST, user_name DESC NULLS LAST, content DESC NULLS LAST, score DESC NULLS LAST,
                 review_created_version DESC NULLS LAST, "at" DESC NULLS LAST, reply_content DESC NULLS LAST,
                 replied_at DESC NULLS LAST) AS place
    FROM app_reviews)
WHERE place = 1
"""
