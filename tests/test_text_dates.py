"""String and date expressions against direct Python definitions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from quarry.functions.dates import strict_date, whole_years
from quarry.functions.text import clean_text, full_name


def test_clean_text_matches_unicode_whitespace_rule(spark):
    # Every code point up to U+30FF plus emoji, in chunks; the rule is Python's \s.
    chars = [chr(c) for c in range(1, 0x3100) if not 0xD800 <= c <= 0xDFFF]
    chars += ["\U0001F600", "\U0001F44D\U0001F3FD"]
    texts = ["".join(chars[i:i + 64]) for i in range(0, len(chars), 64)]
    # Sample texts are made up for the test.
    texts += ["Don’t “quote” été привет नमस्ते!",
              "tab\there\r\nnbsp end", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_text("t").alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == re.sub(r"[^a-zA-Z0-9\s.,!?]", "", t)


def test_full_name_drops_missing_part(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["A B", "B", "A"]


def test_whole_years(spark):
    cases = [("2004-02-29", "2025-02-28", 20), ("2004-02-29", "2025-03-01", 21),
             ("2000-01-01", "2025-01-01", 25), ("2000-01-02", "2025-01-01", 24),
             ("2024-02-29", "2028-02-29", 4), ("1990-12-31", "2025-01-01", 34)]
    df = spark.createDataFrame([(dt.date.fromisoformat(b), dt.date.fromisoformat(a))
                                for b, a, _ in cases], "b date, a date")
    got = [r[0] for r in df.select(whole_years("b", F.col("a"))).collect()]
    assert got == [n for _, _, n in cases]


def test_strict_date(spark):
    texts = ["2023-02-28T00:00:00.000000", "2024-02-29", "2023-02-29", "2023-2-03", "abc", None,
             "2023-13-01", "2023-04-31x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [dt.date(2023, 2, 28), dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_parsing_and_days_ignore_the_session_zone(spark):
    from quarry.functions.dates import parse_utc_time, utc_day, utc_month

    texts = ["2023-05-01 23:30:00", "2023-03-26 02:30:00", "2023-02-30 10:00:00", "2023-05-01 24:00:00",
             "-", "2023-5-1 01:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = df.select(F.unix_micros(parse_utc_time("t")).alias("us"),
                         utc_day(parse_utc_time("t")).alias("d"),
                         utc_month(parse_utc_time("t")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = dt.timezone.utc
    first = dt.datetime(2023, 5, 1, 23, 30, tzinfo=utc)
    second = dt.datetime(2023, 3, 26, 2, 30, tzinfo=utc)
    assert rows[0]["us"] == int(first.timestamp()) * 1_000_000 and rows[0]["d"] == dt.date(2023, 5, 1)
    assert rows[0]["m"] == dt.date(2023, 5, 1)
    assert rows[1]["us"] == int(second.timestamp()) * 1_000_000
    assert all(r["us"] is None for r in rows[2:])
