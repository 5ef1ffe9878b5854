"""Repeatable loads and constraint rules on small deliveries (names are made up)."""

from __future__ import annotations

import datetime as dt

from quarry import schemas
from quarry.plans import rooms as P
from quarry.session import new_work_dir


def _rooms(spark, rows):
    return spark.createDataFrame([(i, n, p) for p, (i, n) in enumerate(rows)], schemas.ROOMS)


def _students(spark, rows):
    return spark.createDataFrame([(*r, p) for p, r in enumerate(rows)], schemas.STUDENTS)


def test_first_occurrence_wins_and_second_load_adds_nothing(spark):
    target = new_work_dir(spark, "test-rooms")
    delivery = _rooms(spark, [(1, "Room #1"), (2, "Room #2"), (1, "Room #1 again")])
    first = P.load_rooms(spark, delivery, target)
    assert first.accepted
    assert sorted(tuple(r) for r in first.table.collect()) == [(1, "Room #1"), (2, "Room #2")]
    again = P.load_rooms(spark, _rooms(spark, [(1, "Other"), (3, "Room #3")]), target)
    assert sorted(tuple(r) for r in again.table.collect()) == [(1, "Room #1"), (2, "Room #2"), (3, "Room #3")]
    same = P.load_rooms(spark, _rooms(spark, [(1, "Other"), (3, "Room #3")]), target)
    assert same.table.count() == 3


def test_invalid_delivery_loads_nothing(spark):
    target = new_work_dir(spark, "test-rooms")
    result = P.load_rooms(spark, _rooms(spark, [(1, "Room #1"), (2, None)]), target)
    assert not result.accepted and result.table.count() == 0
    assert [(r["id"], list(r["rules"])) for r in result.violations.collect()] == [(2, ["null_name"])]


def test_students_need_their_rooms_loaded_first(spark):
    rooms_target = new_work_dir(spark, "test-rooms")
    students_target = new_work_dir(spark, "test-students")
    P.load_rooms(spark, _rooms(spark, [(1, "Room #1")]), rooms_target)
    good = _students(spark, [(10, "Ana", "2004-02-29T00:00:00.000000", "F", 1),
                             (10, "Ana again", "2004-02-29", "F", 1)])
    result = P.load_students(spark, good, students_target, rooms_target)
    assert result.accepted
    assert [tuple(r) for r in result.table.collect()] == [(10, "Ana", dt.date(2004, 2, 29), "F", 1)]
    bad = _students(spark, [(11, "Bo", "2001-02-30", "MM", 7)])
    rejected = P.load_students(spark, bad, students_target, rooms_target)
    assert not rejected.accepted
    assert sorted(rejected.violations.collect()[0]["rules"]) == ["bad_birthday", "bad_sex", "unknown_room"]
    assert rejected.table.count() == 1


def test_violation_rules(spark):
    rooms = _rooms(spark, [(1, "Room #1"), (1, "dup"), (2, None)])
    students = _students(spark, [(5, None, None, None, None), (6, "X", "1999-01-01", "FF", 3),
                                 (5, "Y", "1999-01-01", "M", 1)])
    got = sorted((r["table_name"], r["pos_in_file"], r["rule"]) for r in
                 P.room_student_violations(rooms, students).collect())
    assert got == [("rooms", 1, "duplicate_id"), ("rooms", 2, "null_name"),
                   ("students", 0, "bad_birthday"), ("students", 0, "null_name"),
                   ("students", 0, "null_room"), ("students", 0, "null_sex"),
                   ("students", 1, "bad_sex"), ("students", 1, "unknown_room"),
                   ("students", 2, "duplicate_id")]


def test_reports_on_small_rooms(spark):
    rooms = _rooms(spark, [(1, "Room #1"), (2, "Room #2"), (3, "Room #3")])
    students = _students(spark, [(1, "A", "2000-01-01", "M", 1), (2, "B", "2000-01-02", "F", 1),
                                 (3, "C", "2010-06-01", "f", 2), (4, "D", "2004-02-29", "F", 2)])
    occ = {r["id"]: r["students_count"] for r in P.room_occupancy(rooms, students).collect()}
    assert occ == {1: 2, 2: 2, 3: 0}
    young = [(r["id"], r["avg_age"]) for r in P.youngest_rooms(rooms, students).collect()]
    assert young == [(2, 17.0), (1, 24.5)]
    gaps = [(r["id"], r["age_diff"]) for r in P.widest_age_gap_rooms(rooms, students).collect()]
    assert gaps == [(2, 6), (1, 1)]
    mixed = sorted(r["id"] for r in P.mixed_sex_rooms(rooms, students).collect())
    assert mixed == [1, 2]


def test_loading_the_same_deliveries_twice_changes_nothing(spark, sf001):
    from quarry.jobs import rooms as jobs

    rooms_target = new_work_dir(spark, "test-rooms")
    first = sorted(map(tuple, jobs.load_rooms(spark, sf001, rooms_target).collect()))
    second = sorted(map(tuple, jobs.load_rooms(spark, sf001, rooms_target).collect()))
    assert first == second and len(first) > 0
    students_target = new_work_dir(spark, "test-students")
    once = sorted(map(tuple, jobs.load_students(spark, sf001, rooms_target, students_target).collect()))
    twice = sorted(map(tuple, jobs.load_students(spark, sf001, rooms_target, students_target).collect()))
    assert once == twice


def test_every_violating_row_is_stored(spark):
    target = new_work_dir(spark, "test-rooms")
    result = P.load_rooms(spark, _rooms(spark, [(i, None) for i in range(50)]), target)
    assert spark.read.parquet(result.rejected_path).count() == 50 == result.violations.count()
    assert result.rejected_path.startswith(f"{target}-rejected/")
