"""Grouped statistics: shares, all-match tests, descriptions and exact percentiles.

``percentile`` is exact and interpolates linearly (position (n-1)*q, as NumPy and
pandas do). Its buffer is a map from distinct value to count, merged map-side, so it
suits columns with a modest number of distinct values (ages, minutes, hours). For
high-cardinality columns use ``approx_percentiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import SALT_BUCKETS, salted_join


def share(predicate: Column) -> Column:
    """Percentage (0-100) of rows where ``predicate`` is true; a null predicate counts
    as false but stays in the denominator; null for no rows."""
    return F.try_divide(100.0 * F.count_if(F.coalesce(predicate, F.lit(False))),
                        F.count(F.lit(1)))


def all_match(predicate: Column) -> Column:
    """True when every row matches (a null predicate does not); true for no rows."""
    return F.coalesce(F.bool_and(F.coalesce(predicate, F.lit(False))), F.lit(True))


def exact_stddev(col: str, sample: bool = True) -> Column:
    """Standard deviation of an integer column from exact integer sums.

    n*sum(x^2) - sum(x)^2 is formed exactly (38-digit decimals), so the result is
    the correctly rounded value whatever the partitioning or row order; only the
    final division and square root round. Null for fewer than two values (sample)
    or no values (population). The intermediate stays within 38 digits while
    n * max|x| < 1e19 (ages or minutes over any realistic row count); beyond that
    use ``stddev_samp`` / ``stddev_pop``.
    """
    x = F.col(col).cast("decimal(38,0)")
    n = F.count(col).cast("decimal(38,0)")
    spread = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    denominator = n * (n - 1) if sample else n * n
    return F.when(denominator > 0, F.sqrt(spread.cast("double") / denominator.cast("double")))


def percentile_points(step_count: int = 100) -> list[float]:
    """The fractions 1/step_count .. 1, e.g. 0.01 .. 1.0 for percentiles."""
    return [i / step_count for i in range(1, step_count + 1)]


def describe_by(df: DataFrame, by: Sequence[str], col: str, exact: bool = False) -> DataFrame:
    """count, mean, std (n-1), min, p25, p50, p75 and max of ``col`` per group, in one
    aggregate. Groups with a null key are left out. ``exact`` takes the deviation
    from exact integer sums (see ``exact_stddev`` for the value range)."""
    value = F.col(col).cast("double")
    std = exact_stddev(col) if exact else F.stddev_samp(value)
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    keyed = df
    for key in by:
        keyed = keyed.where(F.col(key).isNotNull())
    return (keyed.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"),
                 std.alias("std"), F.min(value).alias("min"),
                 q.alias("__q"), F.max(value).alias("max"))
            .select(*by, "count", "mean", "std", "min",
                    F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"),
                    F.col("__q")[2].alias("p75"), "max"))


def percentile_table(df: DataFrame, col: str, steps: int = 100) -> DataFrame:
    """Exact percentiles p = 1..steps of the non-null values of ``col``: ``p, value``.

    One global aggregate whose partial buffers merge map-side; no rows when there are
    no values.
    """
    points = F.array(*[F.lit(x) for x in percentile_points(steps)])
    values = df.where(F.col(col).isNotNull())
    agg = values.agg(F.count(F.lit(1)).alias("__n"),
                     F.percentile(F.col(col).cast("double"), points).alias("__q"))
    return (agg.where(F.col("__n") > 0)
            .select(F.posexplode("__q").alias("__i", "value"))
            .select((F.col("__i") + 1).cast("int").alias("p"), "value"))


def approx_percentiles(df: DataFrame, value: Column, steps: int = 100,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles p = 1..steps: ``p, value``.

    ``percentile_approx`` keeps a bounded quantile sketch per task (memory independent
    of the row count) and returns actual values whose rank error is at most about
    1/accuracy of the row count.
    """
    points = F.array(*[F.lit(x) for x in percentile_points(steps)])
    agg = (df.select(value.alias("__v")).where(F.col("__v").isNotNull())
           .agg(F.percentile_approx("__v", points, accuracy).alias("__q")))
    return (agg.where(F.col("__q").isNotNull())
            .select(F.posexplode("__q").alias("__i", "value"))
            .select((F.col("__i") + 1).cast("int").alias("p"), "value"))


def first_percentile_above(percentiles: DataFrame, threshold: float) -> DataFrame:
    """The smallest ``p`` whose value is strictly above ``threshold``, with that value."""
    return percentiles.where(F.col("value") > threshold).orderBy("p").limit(1)


def distribution_summary(df: DataFrame, col: str, threshold: float,
                         decimals: int | None = None, exact: bool = False) -> DataFrame:
    """mean, median, percentage strictly above ``threshold`` and population standard
    deviation of the non-null values; optionally rounded half to even. ``exact``
    takes the deviation from exact integer sums (see ``exact_stddev``)."""
    v = F.col(col).cast("double")
    values = df.where(F.col(col).isNotNull())
    std = exact_stddev(col, sample=False) if exact else F.stddev_pop(v)
    out = values.agg(F.avg(v).alias("mean"), F.percentile(v, 0.5).alias("median"),
                     share(v > threshold).alias("pct_above"), std.alias("std"))
    if decimals is not None:
        out = out.select(*[F.bround(c, decimals).alias(c) for c in out.columns])
    return out


def filter_groups(df: DataFrame, by: Sequence[str], condition: Column,
                  aggregates: Sequence[Column] = ()) -> DataFrame:
    """The original rows of the groups whose aggregate ``condition`` holds.

    ``condition`` is written over the ``aggregates`` (named aggregate columns); the
    passing keys come from one partial aggregate, each once, and select the rows with a
    salted join, so a group holding most rows is split over several tasks. Rows with a null key belong to
    no group.
    """
    passing = df.groupBy(*by).agg(*(aggregates or [F.count(F.lit(1)).alias("__n")])).where(condition)
    keyed = df
    for key in by:
        keyed = keyed.where(F.col(key).isNotNull())
    return salted_join(keyed, passing.select(*by), list(by), SALT_BUCKETS).select(*df.columns)
