"""JDBC reader options and the command line (no database is started)."""

from __future__ import annotations

import glob

import pytest

from quarry import cli
from quarry.session import new_work_dir
from quarry.sources.jdbc import RangeSplit, jdbc_options


def test_range_split_options():
    # The URL and user are made up; no database is contacted.
    opts = jdbc_options("jdbc:example://db/rentals", "rental", RangeSplit("rental_id", 1, 16000, 4),
                        properties={"user": "reader"})
    assert opts == {"url": "jdbc:example://db/rentals", "dbtable": "rental", "fetchsize": "10000",
                    "partitionColumn": "rental_id", "lowerBound": "1", "upperBound": "16000",
                    "numPartitions": "4", "user": "reader"}
    assert "partitionColumn" not in jdbc_options("jdbc:x", "category")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", RangeSplit("id", 5, 1, 4))


def test_cli_writes_named_report(spark, sf001):
    out = new_work_dir(spark, "test-cli")
    cli.main(["reports", "--data", sf001, "--out", out, "--report", "films_per_category",
              "--as-of", "2025-01-01T00:00:00+00:00"])
    local = out[len("file:"):] if out.startswith("file:") else out
    files = glob.glob(f"{local}/films_per_category/*.csv")
    lines = sum(len(open(f, encoding="utf-8").read().splitlines()) - 1 for f in files)
    assert lines == 16


def test_cli_writes_room_reports(spark, sf001):
    out = new_work_dir(spark, "test-cli-rooms")
    cli.main(["room-reports", "--data", sf001, "--out", out, "--format", "xml",
              "--report", "youngest_rooms", "--report", "mixed_sex_rooms"])
    local = out[len("file:"):] if out.startswith("file:") else out
    assert sorted(p.split("/")[-1] for p in glob.glob(f"{local}/*")) == ["mixed_sex_rooms", "youngest_rooms"]
    assert glob.glob(f"{local}/youngest_rooms/part-*")
