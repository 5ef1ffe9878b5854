"""Dormitory jobs: reports, constraint checks, repeatable loads and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas
from quarry.plans import rooms as plan
from quarry.session import new_work_dir
from quarry.sources import files
from quarry.sources.tables import read_table


def _rooms_students(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "rooms"), read_table(spark, data_dir, "students")


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per clean room, empty rooms included."""
    return plan.room_occupancy(*_rooms_students(spark, data_dir))


def youngest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five occupied rooms with the lowest mean whole-year age."""
    return plan.youngest_rooms(*_rooms_students(spark, data_dir))


def widest_age_gap_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rooms with the widest gap between oldest and youngest student."""
    return plan.widest_age_gap_rooms(*_rooms_students(spark, data_dir))


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms whose students hold at least two distinct sex values."""
    return plan.mixed_sex_rooms(*_rooms_students(spark, data_dir))


def room_student_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered room or student row that breaks a rule, with the rule."""
    return plan.room_student_violations(*_rooms_students(spark, data_dir))


def load_rooms(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the rooms delivery into the rooms table at ``target`` (a new one when
    omitted) and return the table. Loading the same delivery again adds nothing."""
    target = target or new_work_dir(spark, "rooms-table")
    return plan.load_rooms(spark, read_table(spark, data_dir, "rooms"), target).table


def load_students(spark: SparkSession, data_dir: str, rooms_target: str | None = None,
                  students_target: str | None = None) -> DataFrame:
    """Load rooms, then (once they are committed) the students delivery; return the
    students table. New tables are used when the targets are omitted."""
    rooms_target = rooms_target or new_work_dir(spark, "rooms-table")
    students_target = students_target or new_work_dir(spark, "students-table")
    rooms, students = _rooms_students(spark, data_dir)
    plan.load_rooms(spark, rooms, rooms_target)
    return plan.load_students(spark, students, students_target, rooms_target).table


def room_report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the occupancy report as JSON Lines to a new folder and read it back."""
    out = new_work_dir(spark, "room-occupancy-json")
    report = plan.room_occupancy(*_rooms_students(spark, data_dir))
    files.write_json(report, out)
    return files.read_json(spark, out, report.schema)


def room_report_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the youngest-rooms report as XML to a new folder and read it back."""
    out = new_work_dir(spark, "youngest-rooms-xml")
    report = plan.youngest_rooms(*_rooms_students(spark, data_dir))
    files.write_xml(report, out)
    return files.read_xml(spark, out, report.schema)


def read_room_records(spark: SparkSession, path: str) -> DataFrame:
    """A rooms delivery of JSON-array files as ``id, name, pos_in_file``."""
    return files.read_json_records(spark, path, schemas.ROOM_RECORD, pos_col="pos_in_file")


def read_student_records(spark: SparkSession, path: str) -> DataFrame:
    """A students delivery of JSON-array files as ``id, name, birthday, sex, room, pos``."""
    return files.read_json_records(spark, path, schemas.STUDENT_RECORD)
