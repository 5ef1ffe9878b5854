"""Top-k and tie-aware rankings.

All of them avoid a window over every row of the input: a top-k becomes Spark's
``TakeOrderedAndProject`` (each task keeps its own k best, then one merge), and rank
filters work on the few distinct measure values or inside bounded groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; the order must end with a unique key so that
    ties at the cut-off are decided the same way on every run."""
    return df.orderBy(*order).limit(k)


def top_dense_ranks(df: DataFrame, measure: str, n: int, rank_col: str = "rank",
                    descending: bool = True) -> DataFrame:
    """Every row whose ``measure`` is among the ``n`` best distinct values, with its
    dense rank (1 = best). Ties are always kept.

    Only the distinct values of ``measure`` are ranked: at most ``n`` of them survive,
    so the side joined back is bounded by ``n`` and is broadcast.
    """
    direction = F.desc(measure) if descending else F.asc(measure)
    best = df.select(measure).where(F.col(measure).isNotNull()).distinct().orderBy(direction).limit(n)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(direction)).cast("int"))
    return df.join(F.broadcast(ranked), measure)


def leaders_per_group(df: DataFrame, by: str | Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their group; ties all kept.

    The group's maximum is a partial (map-side) aggregate, so a large group never
    has to sit in one task; it is joined back on the group key.
    """
    keys = _cols(by)
    best = df.groupBy(*keys).agg(F.max(measure).alias("__best"))
    return (df.join(best, keys)
            .where(F.col(measure) == F.col("__best"))
            .drop("__best"))


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row equal to the global maximum of ``col`` (the one-row maximum is broadcast)."""
    best = df.agg(F.max(col).alias("__best"))
    return df.join(F.broadcast(best), F.col(col) == F.col("__best")).drop("__best")


def mark_top(df: DataFrame, measure: str, tiebreak: str, flag: str = "is_top") -> DataFrame:
    """Flag exactly one row: the largest ``measure``, ties going to the smallest ``tiebreak``."""
    best = df.orderBy(F.desc(measure), F.asc(tiebreak)).limit(1).select(
        F.col(tiebreak).alias("__top"))
    return (df.join(F.broadcast(best), F.col(tiebreak) == F.col("__top"), "left")
            .withColumn(flag, F.col("__top").isNotNull())
            .drop("__top"))
