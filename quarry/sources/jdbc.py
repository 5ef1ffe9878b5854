"""Relational tables over JDBC, read in parallel key ranges.

A plain JDBC read is one query on one connection, i.e. one task. Giving a numeric
partition column with its bounds splits the table into ``num_partitions`` range
queries that run in parallel; ``fetchsize`` sets how many rows each round trip
brings. Bounds only shape the ranges: rows outside them are still read, by the
first and last range.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class RangeSplit:
    """How to split one table: ``column`` between ``lower`` and ``upper`` into
    ``partitions`` ranges."""

    column: str
    lower: int
    upper: int
    partitions: int


def jdbc_options(url: str, table: str, split: RangeSplit | None = None,
                 fetch_size: int = DEFAULT_FETCH_SIZE,
                 properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """The reader options for one table, with range splitting when ``split`` is given."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if split is not None:
        if split.partitions < 1 or split.upper < split.lower:
            raise ValueError(f"bad range split for {table}: {split}")
        opts.update({"partitionColumn": split.column, "lowerBound": str(split.lower),
                     "upperBound": str(split.upper), "numPartitions": str(split.partitions)})
    opts.update(dict(properties or {}))
    return opts


def key_range(spark: SparkSession, url: str, table: str, column: str,
              properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """``(min, max)`` of ``column`` with one small query, or ``None`` for an empty table."""
    opts = {"url": url, "query": f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"}
    opts.update(dict(properties or {}))
    row = spark.read.format("jdbc").options(**opts).load().collect()[0]
    return None if row[0] is None else (int(row[0]), int(row[1]))


def read_jdbc_table(spark: SparkSession, url: str, table: str, split: RangeSplit | None = None,
                    fetch_size: int = DEFAULT_FETCH_SIZE,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """One table as a DataFrame; filters and column choices are pushed into the queries."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, split, fetch_size, properties)).load()


def read_jdbc_by_key(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     fetch_size: int = DEFAULT_FETCH_SIZE,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``, bounds taken
    from the table itself."""
    bounds = key_range(spark, url, table, column, properties)
    split = None if bounds is None else RangeSplit(column, bounds[0], bounds[1], partitions)
    return read_jdbc_table(spark, url, table, split, fetch_size, properties)


def read_jdbc_tables(spark: SparkSession, url: str, tables: Mapping[str, RangeSplit | None],
                     fetch_size: int = DEFAULT_FETCH_SIZE,
                     properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Several tables by name, lazily; nothing is read until a query uses them."""
    return {name: read_jdbc_table(spark, url, name, split, fetch_size, properties)
            for name, split in tables.items()}
