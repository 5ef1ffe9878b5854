"""Key, reference and not-null checks that count violating rows without failing.

Each check yields ``check_name, violations`` rows for what it found, one per offending
key or value; ``union_checks`` adds them up per check in one aggregate, partial within
each task, so all checks share one final shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _rows(df: DataFrame, name: str, count: Column) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), count.cast("bigint").alias("violations"))


def key_violations(df: DataFrame, keys: Sequence[str], name: str,
                   null_is_violation: bool = True) -> DataFrame:
    """Rows whose key occurs in more than one row, or (when ``null_is_violation``)
    has a null part: one row per offending key with its row count."""
    any_null = F.lit(False)
    if null_is_violation:
        for k in keys:
            any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return _rows(per_key.where(any_null | (F.col("__n") > 1)), name, F.col("__n"))


def parent_violations(parent: DataFrame, key: str, name: str,
                      references: Sequence[tuple[DataFrame, str, str, str | None]] = ()) -> DataFrame:
    """All checks of one parent key in one aggregate, without a join.

    ``name`` counts parent rows with a null or repeated key. Each reference is
    ``(child, column, reference check, null check or None)``: child rows whose non-null
    value is no parent key, and child rows without a value. The keys of all tables are
    stacked and counted per key and table, so a hot key is one row per task before
    the shuffle.
    """
    sides = [parent.select(F.col(key).alias("__key"), F.lit(0).alias("__side"))]
    sides += [child.select(F.col(column).alias("__key"), F.lit(i).alias("__side"))
              for i, (child, column, _, _) in enumerate(references, 1)]
    rows = F.count_if(F.col("__side") == 0)
    counts = reduce(DataFrame.unionAll, sides).groupBy("__key").agg(
        rows.alias("__n0"), *(F.count_if(F.col("__side") == i).alias(f"__n{i}") for i in range(1, len(sides))))
    no_key = F.col("__key").isNull()
    found = [(name, no_key | (F.col("__n0") > 1), "__n0")]
    for i, (_, _, missing, empty) in enumerate(references, 1):
        found.append((missing, ~no_key & (F.col("__n0") == 0), f"__n{i}"))
        if empty:
            found.append((empty, no_key, f"__n{i}"))
    checks = F.array(*(F.struct(F.lit(check).alias("check_name"), F.when(fails, F.col(n)).otherwise(0).alias("violations"))
                       for check, fails, n in found))
    return (counts.select(F.inline(F.filter(checks, lambda c: c["violations"] > 0)))
            .select("check_name", F.col("violations").cast("bigint").alias("violations")))


def union_checks(spark: SparkSession, checks: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """``check_name, violations``: exactly one row per name in ``names``, 0 when its
    check found nothing."""
    zeros = spark.createDataFrame([(n, 0) for n in names], "check_name string, violations bigint")
    found = zeros
    for c in checks:
        found = found.unionByName(c)
    return found.groupBy("check_name").agg(F.sum("violations").cast("bigint").alias("violations"))
