"""Round trips through CSV, JSON, XML and plain-text deliveries (rows made up for the tests)."""

from __future__ import annotations

import glob
import os

import pytest

from quarry import schemas
from quarry.plans import reviews as RV
from quarry.session import new_work_dir
from quarry.sources import files


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


ODD_REVIEWS = [
    ("r1", "ann", 'He said "great", then left', 5.0, 3, "1.0", "2023-01-02 03:04:05", None, None),
    ("r2", None, "line one\nline two\r\nline three", None, 0, None, "n/a", "thanks", "2023-01-03 00:00:00"),
    ("r3", "  padded  ", "  spaces kept  ", 1.0, 7, "", "2023-02-30 10:00:00", "", None),
    ("r4", "émile", "Привет 👍 नमस्ते end", 4.0, 1, "2.1", None, None, None),
    ("r5", "x,y", "", 2.0, 0, "3", "-", None, None),
]


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(ODD_REVIEWS, schemas.APP_REVIEWS)
    out = new_work_dir(spark, "test-csv")
    files.write_csv(df, out)
    back = files.read_csv(spark, out, schemas.APP_REVIEWS)
    assert sorted(map(tuple, back.collect())) == sorted(ODD_REVIEWS)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(_local(out) + "/*.csv"))
    assert '"He said ""great"", then left"' in text


def test_csv_missing_tokens(spark):
    out = new_work_dir(spark, "test-csv")
    os.makedirs(_local(out))
    with open(os.path.join(_local(out), "d.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b\nNA,1\nx,\n")
    back = files.read_csv(spark, out, schemas._schema(("a", schemas._S), ("b", schemas._L)),
                          null_tokens=("NA",))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(None, 1), ("x", None)], key=repr)


def test_json_keeps_nulls_and_text(spark):
    df = spark.createDataFrame([(1, None, 0), (2, "Zoë <&>", 3)], "id bigint, name string, n bigint")
    out = new_work_dir(spark, "test-json")
    files.write_json(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(_local(out) + "/*.json"))
    assert '"name":null' in text and "Zoë" in text
    assert sorted(map(tuple, files.read_json(spark, out, df.schema).collect()), key=repr) == \
        sorted(map(tuple, df.collect()), key=repr)


def test_xml_shape_and_round_trip(spark):
    df = spark.createDataFrame([(1, "a<b & c>", 1.5), (2, None, None), (3, "  pad ", 2.0)], "id bigint, name string, avg_age double")
    out = new_work_dir(spark, "test-xml")
    files.write_xml(df.coalesce(1), out)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(_local(out) + "/part-*"))
    assert "<data>" in text and "<row>" in text and "<name>None</name>" in text and "a&lt;b &amp; c" in text
    back = files.read_xml(spark, out, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_array_files_keep_positions(spark):
    out = _local(new_work_dir(spark, "test-array"))
    os.makedirs(out)
    with open(os.path.join(out, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('[\n {"id": 1, "name": "Ана", "birthday": null, "sex": "F", "room": 2},\n'
                 ' {"id": 1, "name": "dup", "birthday": "2000-01-01", "sex": "M", "room": null}\n]\n')
    with open(os.path.join(out, "b.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"id": 7, "name": "z", "birthday": "1999-12-31", "sex": "M", "room": 1}]')
    got = files.read_json_records(spark, out, schemas.STUDENT_RECORD, file_col="file").collect()
    got = sorted((os.path.basename(r["file"]), r["pos"], r["id"], r["name"]) for r in got)
    assert got == [("a.json", 0, 1, "Ана"), ("a.json", 1, 1, "dup"), ("b.json", 0, 7, "z")]


def test_numeric_series_reader(spark):
    out = _local(new_work_dir(spark, "test-numbers"))
    os.makedirs(out)
    with open(os.path.join(out, "numbers.csv"), "w") as fh:
        fh.write("12,7 ,  3,7,   0,45 ,9\n")
    got = sorted((r["pos"], r["value"]) for r in files.read_numeric_series(spark, out).collect())
    assert got == list(enumerate([12.0, 7.0, 3.0, 7.0, 0.0, 45.0, 9.0]))


def test_writers_refuse_their_own_input(spark):
    out = new_work_dir(spark, "test-guard")
    spark.createDataFrame([(1,)], "a int").write.parquet(out)
    df = spark.read.parquet(out)
    with pytest.raises(ValueError):
        files.write_csv(df, out)
    with pytest.raises(ValueError):
        RV.clean_delivery(spark, spark.read.parquet(out), out)


def test_empty_delivery_is_skipped(spark):
    out = new_work_dir(spark, "test-clean")
    empty = spark.createDataFrame([], schemas.APP_REVIEWS)
    assert RV.clean_delivery(spark, empty, out) is False
    assert not os.path.exists(_local(out))


def test_publish_twice_gives_same_table(spark):
    target = new_work_dir(spark, "test-serving")
    cleaned = RV.clean_reviews(spark.createDataFrame(ODD_REVIEWS, schemas.APP_REVIEWS))
    first = sorted(map(tuple, RV.publish_reviews(spark, cleaned, target).collect()), key=repr)
    second = sorted(map(tuple, RV.publish_reviews(spark, cleaned, target).collect()), key=repr)
    assert first == second and len(first) == len(ODD_REVIEWS)
    by_id = {r[0]: r for r in first}
    assert by_id["r2"][2] == "line one\nline two\r\nline three"
    assert by_id["r4"][2] == "   end"
    assert by_id["r1"][9] is not None and by_id["r3"][9] is None and by_id["r2"][1] == "-"


def test_csv_schema_inference(spark):
    out = _local(new_work_dir(spark, "test-infer"))
    os.makedirs(out)
    with open(os.path.join(out, "d.csv"), "w", encoding="utf-8") as fh:
        fh.write("name,age,score\nann,31,4.5\nbo,,2.0\n")
    df = files.read_csv(spark, out)
    assert dict(df.dtypes) == {"name": "string", "age": "int", "score": "double"}
    assert sorted(map(tuple, df.collect())) == [("ann", 31, 4.5), ("bo", None, 2.0)]


@pytest.mark.parametrize("fmt", ["json", "xml"])
def test_reports_in_other_formats(spark, sf001, fmt):
    from quarry.plans import rentals as plans
    from quarry.sources.tables import read_tables

    tables = read_tables(spark, sf001, plans.RENTAL_TABLES)
    out = new_work_dir(spark, f"test-export-{fmt}")
    got = {r["report"]: r["row_count"] for r in plans.export_reports(
        spark, tables, out, ["films_per_category", "top_category_by_revenue"], fmt=fmt).collect()}
    assert got == {"films_per_category": 16, "top_category_by_revenue": 1}


def test_empty_text_token(spark):
    df = spark.createDataFrame(ODD_REVIEWS, schemas.APP_REVIEWS)
    got = {r["review_id"]: r["content"] for r in RV.clean_reviews(df, empty_as="nan").collect()}
    assert got["r5"] == "nan" and got["r1"] == "He said great, then left"


def test_rooms_json_array_delivery(spark):
    from quarry.jobs.rooms import read_room_records
    from quarry.plans.rooms import load_rooms

    out = _local(new_work_dir(spark, "test-rooms-array"))
    os.makedirs(out)
    with open(os.path.join(out, "rooms.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"id": 3, "name": "Room #3"}, {"id": 1, "name": "Room #1"},\n'
                 ' {"id": 3, "name": "Room #3, again"}]')
    delivery = read_room_records(spark, out)
    assert sorted((r["pos_in_file"], r["id"]) for r in delivery.collect()) == [(0, 3), (1, 1), (2, 3)]
    table = load_rooms(spark, delivery, new_work_dir(spark, "test-rooms-table")).table
    assert sorted(map(tuple, table.collect())) == [(1, "Room #1"), (3, "Room #3")]


def test_single_file_csv(spark):
    df = spark.createDataFrame(ODD_REVIEWS, schemas.APP_REVIEWS).repartition(3)
    out = new_work_dir(spark, "test-single")
    files.write_csv(df, out, single_file=True)
    parts = glob.glob(_local(out) + "/part-*.csv")
    assert len(parts) == 1
    assert files.read_csv(spark, out, schemas.APP_REVIEWS).count() == len(ODD_REVIEWS)


def test_fill_missing_named_columns(spark):
    from quarry.functions.text import fill_missing

    df = spark.createDataFrame([(None, None, 1.5), ("a", 2, None)], "s string, n int, d double")
    got = fill_missing(df, "-", ["s", "n"]).collect()
    assert [tuple(r) for r in got] == [("-", "-", 1.5), ("a", "2", None)]
    assert dict(fill_missing(df).dtypes) == {"s": "string", "n": "int", "d": "double"}


def test_malformed_json_array_fails(spark):
    out = _local(new_work_dir(spark, "test-bad-array"))
    os.makedirs(out)
    with open(os.path.join(out, "broken.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1, "name": "x", "birthday": null, "sex": "F", "room": 2},\n {"id": 2, "na')  # made-up, cut off
    with pytest.raises(Exception):
        files.read_json_records(spark, out, schemas.STUDENT_RECORD).collect()
