"""Named Parquet tables in a folder, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables use their declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Lazily bind several tables by name; nothing is scanned until an action."""
    return {name: read_table(spark, data_dir, name) for name in names}
