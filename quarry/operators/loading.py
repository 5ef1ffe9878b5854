"""Repeatable, validated loads into Parquet tables.

A delivery may repeat ids; the first occurrence (smallest position in the file)
wins. Only ids absent from the target are appended, so running the same load twice
changes nothing. A delivery with any invalid candidate is rejected as a whole:
nothing is written to the table, and every violating row is stored beside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root


def first_occurrence(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per ``key``, the row with the smallest ``order`` value.

    Done as a ``min(struct(order, ...))`` aggregate, partial per task, so a
    key repeated very often never gathers its rows in one place.
    """
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min(F.struct(order, *[c for c in rest if c != order])).alias("__r"))
    return picked.select(key, *[F.col(f"__r.{c}").alias(c) for c in rest])


def read_table_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Create an empty Parquet table at ``path`` if none exists; return the table.

    The ``ignore`` save mode writes only when nothing is at ``path`` yet.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


@dataclass
class LoadResult:
    """The target after the load, the rejected rows (empty when accepted), whether the
    delivery was written, and the folder that keeps the rejected rows if it wasn't."""

    table: DataFrame
    violations: DataFrame
    accepted: bool
    rejected_path: str | None = None


def insert_if_absent(spark: SparkSession, candidates: DataFrame, key: str, target: str,
                     schema: T.StructType, rules: Sequence[tuple[str, Column]],
                     report: Sequence[str] | None = None) -> LoadResult:
    """Validate ``candidates`` and append the ones whose ``key`` is not in ``target``.

    ``rules`` are ``(rule_name, broken_condition)`` pairs evaluated on the new
    candidates only. One action checks them; the append happens only when none is
    broken, so a rejected delivery leaves the target untouched. Violations list the
    ``report`` columns (all candidate columns by default) and the broken ``rules``; they
    are stored in a new folder under ``<target>-rejected``.
    """
    existing = ensure_table(spark, target, schema)
    checkpoint_root(spark)
    # The new candidates are materialised once in the shared checkpoint folder, so
    # the check and the append see exactly the same rows and a lost executor never
    # forces the delivery to be re-read and re-deduplicated.
    new = candidates.join(existing.select(key), key, "left_anti").checkpoint(eager=True)
    flagged = new.withColumn(
        "rules", F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))
    violations = flagged.where(F.size("rules") > 0).select(*(report or new.columns), "rules")
    if not violations.isEmpty():
        path = f"{target.rstrip('/')}-rejected/{uuid.uuid4().hex}"
        violations.write.parquet(path)
        return LoadResult(spark.read.schema(schema).parquet(target), spark.read.parquet(path), False, path)
    new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
        .write.mode("append").parquet(target)
    return LoadResult(spark.read.schema(schema).parquet(target), violations, True)
