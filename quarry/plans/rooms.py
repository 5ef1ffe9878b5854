"""Dormitory rooms and students: constraint checks, repeatable loads, and four reports.

Deliveries carry each record's position in its file (``pos_in_file``), so "first
occurrence wins" is exact and does not depend on how Spark splits the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions.dates import strict_date, whole_years
from quarry.operators.joins import SALT_BUCKETS, salted_join
from quarry.operators.loading import LoadResult, first_occurrence, insert_if_absent

# The default date at which ages are computed.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _one_char(col: str) -> Column:
    return F.length(col) == 1


# ---------------------------------------------------------------- clean views

def clean_rooms(rooms: DataFrame) -> DataFrame:
    """``id, name``: the first delivery of each id, kept when its name is present."""
    return (first_occurrence(rooms.select("id", "name", "pos_in_file"), "id", "pos_in_file")
            .where(F.col("name").isNotNull()).select("id", "name"))


def valid_students(students: DataFrame) -> DataFrame:
    """``id, name, birthday (date), sex, room_id``: the first delivery of each id, kept
    when it names a person and has a one-character sex and a real birthday. Its room may
    be unknown: reports sum up students per room first and then join the clean rooms, so
    a crowded room is one row by then and unknown rooms drop out."""
    first = first_occurrence(students.select("id", "name", "birthday", "sex", "room", "pos_in_file"),
                             "id", "pos_in_file")
    valid = first.where(F.col("name").isNotNull() & _one_char("sex")
                        & strict_date("birthday").isNotNull())
    return valid.select("id", "name", strict_date("birthday").alias("birthday"), "sex",
                        F.col("room").alias("room_id"))


# ---------------------------------------------------------------- reports

def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per clean room; empty rooms show 0. Students are counted per room
    first, so the join sees one row per room on each side."""
    per_room = (valid_students(students).groupBy("room_id")
                .agg(F.count(F.lit(1)).alias("students_count")))
    return (clean_rooms(rooms).join(per_room, F.col("id") == F.col("room_id"), "left")
            .select("id", "name", F.coalesce("students_count", F.lit(0)).cast("bigint")
                    .alias("students_count")))


def _ages_per_room(students: DataFrame, as_of: dt.date) -> DataFrame:
    ages = valid_students(students).select(
        "room_id", whole_years("birthday", F.lit(as_of)).alias("age"))
    return ages.groupBy("room_id").agg(
        F.avg("age").alias("avg_age"), (F.max("age") - F.min("age")).cast("int").alias("age_diff"))


def youngest_rooms(rooms: DataFrame, students: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   k: int = 5) -> DataFrame:
    """The ``k`` occupied rooms with the lowest mean whole-year age (ties: smaller id)."""
    stats = _ages_per_room(students, as_of)
    return (clean_rooms(rooms).join(stats, F.col("id") == F.col("room_id"))
            .orderBy(F.asc("avg_age"), F.asc("id")).limit(k)
            .select("id", "name", "avg_age"))


def widest_age_gap_rooms(rooms: DataFrame, students: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         k: int = 5) -> DataFrame:
    """The ``k`` occupied rooms with the largest oldest-minus-youngest age (ties: smaller id)."""
    stats = _ages_per_room(students, as_of)
    return (clean_rooms(rooms).join(stats, F.col("id") == F.col("room_id"))
            .orderBy(F.desc("age_diff"), F.asc("id")).limit(k)
            .select("id", "name", "age_diff"))


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms whose clean students hold at least two distinct sex values.

    Two distinct values exist exactly when the smallest and largest differ, which
    one ordinary aggregate answers without a distinct-count plan.
    """
    mixed = (valid_students(students).groupBy("room_id")
             .agg(F.min("sex").alias("lo"), F.max("sex").alias("hi"))
             .where(F.col("lo") != F.col("hi")))
    return clean_rooms(rooms).join(mixed, F.col("id") == F.col("room_id")).select("id", "name")


def room_reports(rooms: DataFrame, students: DataFrame,
                 as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four room reports by name, as lazy DataFrames."""
    return {
        "room_occupancy": room_occupancy(rooms, students),
        "youngest_rooms": youngest_rooms(rooms, students, as_of),
        "widest_age_gap_rooms": widest_age_gap_rooms(rooms, students, as_of),
        "mixed_sex_rooms": mixed_sex_rooms(rooms, students),
    }


# ---------------------------------------------------------------- constraint checks

def _rule_rows(df: DataFrame, table_name: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, broken rule), evaluated in a single projection."""
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.lit(table_name).alias("table_name"), "pos_in_file", "id",
                     F.explode(broken).alias("rule"))


def _is_repeat(df: DataFrame) -> DataFrame:
    """Adds ``__repeat``: an earlier position in the file has the same id."""
    first_pos = df.groupBy("id").agg(F.min("pos_in_file").alias("__first"))
    return (df.join(first_pos, df["id"].eqNullSafe(first_pos["id"]), "left")
            .select(df["*"], (F.col("pos_in_file") > F.col("__first")).alias("__repeat")))


def room_rules() -> list[tuple[str, Column]]:
    return [("duplicate_id", F.coalesce(F.col("__repeat"), F.lit(False))),
            ("null_name", F.col("name").isNull())]


def student_rules() -> list[tuple[str, Column]]:
    return [
        ("duplicate_id", F.coalesce(F.col("__repeat"), F.lit(False))),
        ("null_name", F.col("name").isNull()),
        ("null_sex", F.col("sex").isNull()),
        ("bad_sex", F.col("sex").isNotNull() & ~_one_char("sex")),
        ("bad_birthday", strict_date("birthday").isNull()),
        ("null_room", F.col("room").isNull()),
        ("unknown_room", F.col("room").isNotNull() & ~F.col("__room_known")),
    ]


def room_student_violations(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every delivered row that breaks a table rule: ``table_name, pos_in_file, id, rule``."""
    room_rows = _rule_rows(_is_repeat(rooms.select("id", "name", "pos_in_file")), "rooms", room_rules())
    known = (rooms.select(F.col("id").alias("room")).where(F.col("room").isNotNull()).distinct()
             .withColumn("__known", F.lit(True)))
    studs = _is_repeat(students.select("id", "name", "birthday", "sex", "room", "pos_in_file"))
    studs = (salted_join(studs, known, ["room"], SALT_BUCKETS, "left", spread_by=["pos_in_file"])
             .withColumn("__room_known", F.col("__known").isNotNull()))
    return room_rows.unionByName(_rule_rows(studs, "students", student_rules()))


# ---------------------------------------------------------------- loads

def load_rooms(spark: SparkSession, delivery: DataFrame, target: str,
               order: str = "pos_in_file") -> LoadResult:
    """Append the first delivery of each new room id to the rooms table at ``target``.

    The whole delivery is rejected when a new candidate lacks an id or a name.
    """
    candidates = first_occurrence(delivery.select("id", "name", order), "id", order)
    rules = [("null_id", F.col("id").isNull()), ("null_name", F.col("name").isNull())]
    return insert_if_absent(spark, candidates, "id", target, schemas.ROOMS_TABLE, rules)


def load_students(spark: SparkSession, delivery: DataFrame, target: str, rooms_target: str,
                  order: str = "pos_in_file") -> LoadResult:
    """Append the first delivery of each new student id to the students table.

    ``room`` becomes ``room_id`` and ``birthday`` its leading date. Run after the
    rooms load: a candidate's room must already be in the rooms table. Any invalid
    candidate rejects the whole delivery.
    """
    first = first_occurrence(delivery.select("id", "name", "birthday", "sex", "room", order), "id", order)
    rooms = spark.read.schema(schemas.ROOMS_TABLE).parquet(rooms_target)
    known = rooms.select(F.col("id").alias("__room"))
    candidates = (first.join(known, F.col("room") == F.col("__room"), "left")
                  .select("id", "name", "sex", F.col("room").alias("room_id"),
                          F.col("birthday").alias("birthday_text"),
                          strict_date("birthday").alias("birthday"),
                          F.col("__room").isNotNull().alias("__room_known")))
    rules = [
        ("null_id", F.col("id").isNull()),
        ("null_name", F.col("name").isNull()),
        ("null_sex", F.col("sex").isNull()),
        ("bad_sex", F.col("sex").isNotNull() & ~_one_char("sex")),
        ("bad_birthday", F.col("birthday").isNull()),
        ("unknown_room", ~F.col("__room_known")),
    ]
    return insert_if_absent(spark, candidates, "id", target, schemas.STUDENTS_TABLE, rules,
                            report=["id", "name", "birthday_text", "sex", "room_id"])


# ---------------------------------------------------------------- the same results in DuckDB SQL

_CLEAN_SQL = """
WITH first_rooms AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos_in_file) AS rn
                   FROM rooms) WHERE rn = 1),
clean_rooms AS (SELECT id, name FROM first_rooms WHERE name IS NOT NULL),
first_students AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos_in_file) AS rn
                   FROM students) WHERE rn = 1),
clean_students AS (
    SELECT id, name, try_strptime(substr(birthday, 1, 10), '%Y-%m-%d')::DATE AS birthday,
           sex, room AS room_id
    FROM first_students
    WHERE name IS NOT NULL AND length(sex) = 1
      AND regexp_full_match(substr(birthday, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr(birthday, 1, 10), '%Y-%m-%d') IS NOT NULL
      AND room IN (SELECT id FROM clean_rooms)),
ages AS (
    SELECT room_id, sex,
           (year(DATE '2025-01-01') - year(birthday)
            - CASE WHEN month(birthday) > 1 OR (month(birthday) = 1 AND day(birthday) > 1)
                   THEN 1 ELSE 0 END) AS age
    FROM clean_students)
"""

ROOM_OCCUPANCY_SQL = _CLEAN_SQL + """
SELECT r.id, r.name, count(s.id)::BIGINT AS students_count
FROM clean_rooms r LEFT JOIN clean_students s ON s.room_id = r.id
GROUP BY r.id, r.name
"""

YOUNGEST_ROOMS_SQL = _CLEAN_SQL + """
SELECT r.id, r.name, avg(a.age)::DOUBLE AS avg_age
FROM clean_rooms r JOIN ages a ON a.room_id = r.id
GROUP BY r.id, r.name ORDER BY avg_age, r.id LIMIT 5
"""

WIDEST_AGE_GAP_ROOMS_SQL = _CLEAN_SQL + """
SELECT r.id, r.name, (max(a.age) - min(a.age))::INTEGER AS age_diff
FROM clean_rooms r JOIN ages a ON a.room_id = r.id
GROUP BY r.id, r.name ORDER BY age_diff DESC, r.id LIMIT 5
"""

MIXED_SEX_ROOMS_SQL = _CLEAN_SQL + """
SELECT r.id, r.name FROM clean_rooms r JOIN clean_students s ON s.room_id = r.id
GROUP BY r.id, r.name HAVING count(DISTINCT s.sex) >= 2
"""

ROOM_STUDENT_VIOLATIONS_SQL = """
WITH r AS (SELECT *, pos_in_file > min(pos_in_file) OVER (PARTITION BY id) AS rep FROM rooms),
s AS (SELECT *, pos_in_file > min(pos_in_file) OVER (PARTITION BY id) AS rep FROM students),
v AS (
    SELECT 'rooms' AS table_name, pos_in_file, id, 'duplicate_id' AS rule FROM r WHERE rep
    UNION ALL SELECT 'rooms', pos_in_file, id, 'null_name' FROM r WHERE name IS NULL
    UNION ALL SELECT 'students', pos_in_file, id, 'duplicate_id' FROM s WHERE rep
    UNION ALL SELECT 'students', pos_in_file, id, 'null_name' FROM s WHERE name IS NULL
    UNION ALL SELECT 'students', pos_in_file, id, 'null_sex' FROM s WHERE sex IS NULL
    UNION ALL SELECT 'students', pos_in_file, id, 'bad_sex' FROM s
              WHERE sex IS NOT NULL AND length(sex) <> 1
    UNION ALL SELECT 'students', pos_in_file, id, 'bad_birthday' FROM s
              WHERE birthday IS NULL
                 OR NOT regexp_full_match(substr(birthday, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR try_strptime(substr(birthday, 1, 10), '%Y-%m-%d') IS NULL
    UNION ALL SELECT 'students', pos_in_file, id, 'null_room' FROM s WHERE room IS NULL
    UNION ALL SELECT 'students', pos_in_file, id, 'unknown_room' FROM s
              WHERE room IS NOT NULL AND room NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL))
SELECT * FROM v
"""

_LOADED_ROOMS_SQL = """
WITH cand AS (
    SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos_in_file) AS rn
                          FROM rooms) WHERE rn = 1)
SELECT id, name FROM cand
WHERE NOT EXISTS (SELECT 1 FROM cand WHERE id IS NULL OR name IS NULL)
"""

LOAD_ROOMS_SQL = _LOADED_ROOMS_SQL

LOAD_STUDENTS_SQL = f"""
WITH loaded_rooms AS ({_LOADED_ROOMS_SQL}),
cand AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos_in_file) AS rn
                   FROM students) WHERE rn = 1),
checked AS (
    SELECT id, name, sex, room AS room_id,
           CASE WHEN regexp_full_match(substr(birthday, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_strptime(substr(birthday, 1, 10), '%Y-%m-%d')::DATE END AS birthday,
           room IN (SELECT id FROM loaded_rooms) AS room_known
    FROM cand)
SELECT id, name, birthday, sex, room_id FROM checked
WHERE NOT EXISTS (
    SELECT 1 FROM checked
    WHERE id IS NULL OR name IS NULL OR sex IS NULL OR length(sex) <> 1 OR birthday IS NULL
       OR room_known IS NOT TRUE)
"""
