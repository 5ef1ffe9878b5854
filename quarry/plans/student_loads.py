"""Taking in many student deliveries, each completely or not at all.

All deliveries are checked and loaded in one pass, however many there are. The result is that
of loading them one after another in the order of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import strict_date
from quarry.operators.joins import SALT_BUCKETS, salted_join
from quarry.operators.loading import ensure_table, first_occurrence
from quarry.plans.rooms import student_rules
from quarry.session import new_work_dir

STUDENTS = "id bigint, name string, sex string, birthday date, room_id bigint, delivery bigint"
INVALID_ROWS = "delivery bigint, pos_in_file bigint, id bigint, reasons array<string>"
LOG = "delivery bigint, accepted boolean, rows bigint, invalid_rows bigint, students bigint"


def checked_students(students: DataFrame, rooms: DataFrame) -> DataFrame:
    """Delivered students with the ``reasons`` that make a row invalid (none for a valid one):
    a missing name, a sex of other than one character, a birthday that is no date, or a room
    that isn't in ``rooms``."""
    known = rooms.select(F.col("id").alias("room")).where("room IS NOT NULL").distinct().withColumn("__known", F.lit(True))
    rules = [("null_id", F.col("id").isNull()), *((name, broken) for name, broken in student_rules() if name != "duplicate_id")]
    return (salted_join(students, known, ["room"], SALT_BUCKETS, "left", spread_by=["pos_in_file"])
            .withColumn("__room_known", F.col("__known").isNotNull())
            .select("delivery", "pos_in_file", "id", "name", "sex", strict_date("birthday").alias("birthday"), F.col("room").alias("room_id"),
                    F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])).alias("reasons")))


def load_deliveries(spark: SparkSession, students: DataFrame, rooms: DataFrame, target: str) -> None:
    """Load ``students``, whose column ``delivery`` tells in which delivery a row came.

    A delivery with an invalid row is rejected whole. From the others each id is loaded once, from
    its first row, unless the table has it already. ``target/students`` is the table,
    ``target/log`` has one row for every delivery, and ``target/invalid`` the invalid rows with
    their reasons. All three only gain rows that they lack, so a repeated or interrupted load
    can simply run again.
    """
    path = new_work_dir(spark, "checked-students")
    checked_students(students, rooms).write.parquet(path)
    checked = spark.read.parquet(path)
    table, log, invalid = (ensure_table(spark, f"{target}/{name}", columns)
                           for name, columns in (("students", STUDENTS), ("log", LOG), ("invalid", INVALID_ROWS)))

    broken = checked.where(F.size("reasons") > 0)
    rejected = broken.select("delivery").distinct()
    accepted = checked.join(rejected, "delivery", "left_anti").drop("reasons")
    new = first_occurrence(accepted, "id", "pos_in_file").join(table.select("id"), "id", "left_anti")
    new.select(*table.columns).write.mode("append").parquet(f"{target}/students")

    (broken.join(invalid.select("delivery").distinct(), "delivery", "left_anti").select(*invalid.columns)
     .write.mode("append").parquet(f"{target}/invalid"))

    loaded = read_students(spark, target).groupBy("delivery").agg(F.count(F.lit(1)).alias("students"))
    (checked.groupBy("delivery").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.size("reasons") > 0).alias("invalid_rows"))
     .join(log.select("delivery"), "delivery", "left_anti").join(loaded, "delivery", "left")
     .withColumn("accepted", F.col("invalid_rows") == 0).withColumn("students", F.coalesce("students", F.lit(0)))
     .select(*log.columns).write.mode("append").parquet(f"{target}/log"))


def read_students(spark: SparkSession, target: str) -> DataFrame:
    """The students loaded so far."""
    return spark.read.schema(STUDENTS).parquet(f"{target}/students")


LOADED_STUDENTS_SQL = r"""
WITH checked AS (
    SELECT *, name IS NOT NULL AND coalesce(length(sex) = 1, false) AND coalesce(room IN (SELECT id FROM rooms), false)
              AND regexp_matches(coalesce(birthday, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(left(birthday, 10) AS DATE) IS NOT NULL AS valid
    FROM deliveries),
accepted AS (SELECT * FROM checked WHERE delivery NOT IN (SELECT delivery FROM checked WHERE NOT valid))
SELECT id, name, left(birthday, 10)::DATE AS birthday, sex, room AS room_id, delivery FROM accepted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos_in_file) = 1
"""
