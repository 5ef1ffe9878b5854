"""As-of joins: each row with the latest row of another table at or before its time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = dt.timedelta(days=30)


def latest_before(rows: DataFrame, others: DataFrame, key: str, time: str, other_time: str, other_id: str,
                  slice_length: dt.timedelta = SLICE) -> DataFrame:
    """Rows of ``rows`` with a struct ``match`` of ``other_time`` and ``other_id``: the row of
    ``others`` with the same ``key`` and the latest time at or before ``time``, ties going to
    the largest id. It is null where there is none, and where key or time is null.

    Both tables are merged by time within slices of ``slice_length``, so the rows of a very
    frequent key spread over as many tasks as it has slices. What earlier slices pass on is
    one row for each key and slice.
    """
    micros = int(slice_length.total_seconds() * 1_000_000)

    def sliced(df: DataFrame, at: str) -> DataFrame:
        return df.withColumn("__slice", F.floor(F.unix_micros(at) / F.lit(micros)))

    fact = F.struct(F.col(other_time), F.col(other_id))
    asked = sliced(rows, time)
    known = sliced(others.where(F.col(key).isNotNull() & F.col(other_time).isNotNull()), other_time)
    merged = (asked.select(key, "__slice", F.col(time).alias("__at"), F.struct(*rows.columns).alias("__row"))
              .unionByName(known.select(key, "__slice", F.col(other_time).alias("__at"), fact.alias("match")),
                           allowMissingColumns=True))
    # The frame ends with all rows of the same time, so a match may be as late as the row.
    within = Window.partitionBy(key, "__slice").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("match", F.max("match").over(within)).where("__row IS NOT NULL")

    latest = (known.groupBy(key, "__slice").agg(F.max(fact).alias("latest"))
              .unionByName(asked.select(key, "__slice").distinct(), allowMissingColumns=True))
    earlier = Window.partitionBy(key).orderBy("__slice").rangeBetween(Window.unboundedPreceding, -1)
    passed = (latest.withColumn("passed", F.max("latest").over(earlier))
              .where("latest IS NULL AND passed IS NOT NULL").select(key, "__slice", "passed"))
    return (found.join(passed, [key, "__slice"], "left")
            .select("__row.*", F.coalesce("match", "passed").alias("match")))
