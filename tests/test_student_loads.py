"""Many student deliveries at once: rejected whole, loaded once, and safe to repeat (students are made up)."""

from __future__ import annotations

from quarry.plans import student_loads
from quarry.session import new_work_dir

COLUMNS = "delivery bigint, pos_in_file bigint, id bigint, name string, birthday string, sex string, room bigint"


def test_deliveries_are_loaded_whole_and_once(spark):
    day = "2001-02-03T00:00:00"
    rows = [(0, 0, 1, "Ada", day, "F", 5), (0, 1, 2, "Bo", day, "M", 5),
            (1, 2, 3, "Cy", "2001-02-30", "M", 5), (1, 3, 4, "Di", day, "F", 5), (1, 4, 1, None, day, "Fx", 9),
            (2, 5, 4, "Di late", day, "F", 6), (2, 6, 2, "Bo again", day, "M", 6)]
    rooms = spark.createDataFrame([(5,), (6,), (5,), (None,)], "id bigint")
    target = new_work_dir(spark, "test-deliveries")

    def load(some):
        student_loads.load_deliveries(spark, spark.createDataFrame(some, COLUMNS), rooms, target)
        table = {r["id"]: (r["name"], r["room_id"], r["delivery"]) for r in student_loads.read_students(spark, target).collect()}
        log = {r["delivery"]: (r["accepted"], r["rows"], r["invalid_rows"], r["students"]) for r in spark.read.parquet(f"{target}/log").collect()}
        bad = sorted((r["pos_in_file"], r["reasons"]) for r in spark.read.parquet(f"{target}/invalid").collect())
        return table, log, bad

    want = ({1: ("Ada", 5, 0), 2: ("Bo", 5, 0), 4: ("Di late", 6, 2)},
            {0: (True, 2, 0, 2), 1: (False, 3, 2, 0), 2: (True, 2, 0, 1)},
            [(2, ["bad_birthday"]), (4, ["null_name", "bad_sex", "unknown_room"])])
    assert load(rows) == want
    assert load(rows) == want
    table, log, _ = load([(3, 7, 1, "Ada", day, "F", 6), (3, 8, 7, "Ed", day, "M", 6)])
    assert table == {**want[0], 7: ("Ed", 6, 3)} and log == {**want[1], 3: (True, 2, 0, 1)}
