"""Multiset comparison between two keyed collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_equal(left: DataFrame, right: DataFrame, by: Sequence[str], value: str,
                   result: str = "is_equal") -> DataFrame:
    """Per ``by`` key present on either side: whether both sides hold the same
    ``value``s the same number of times (order irrelevant).

    Left rows weigh +1 and right rows -1; the weights are summed per (key, value)
    with a map-side partial aggregate and the key is equal when every sum is 0.
    Null values are ignored but still make their key appear.
    """
    def weighted(df: DataFrame, w: int) -> DataFrame:
        return df.select(*by, value, F.when(F.col(value).isNotNull(), F.lit(w)).otherwise(F.lit(0))
                         .alias("__w"))

    sums = (weighted(left, 1).unionByName(weighted(right, -1))
            .groupBy(*by, value).agg(F.sum("__w").alias("__s")))
    return sums.groupBy(*by).agg(F.bool_and(F.col("__s") == 0).alias(result))
