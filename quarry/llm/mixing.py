"""Mixing the documents of several sources to target weights.

Each source gets a budget of words. Whole passes over the source come first; what is left
of the budget goes to a weighted sample without replacement: every document draws an
exponential key whose rate is its quality weight, and the documents with the smallest keys
are taken until their sizes reach the rest of the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
KEY_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def plain_text_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1: texts full of markup symbols are drawn less often."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]\\~^", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.05))


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2),
                   share: float = 1.5, most_passes: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, the null source last, weigh ``weights``, repeating, and
    split ``share`` times all words. No target exceeds ``most_passes`` times its source; the
    excess goes to the other sources by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = share * sum(sizes.values()), list(order)
    while open_sources:
        unit = left / sum(weigh[s] for s in open_sources)
        full = [s for s in open_sources if unit * weigh[s] >= most_passes * sizes[s]]
        if not full:
            return targets | {s: unit * weigh[s] for s in open_sources}
        for s in full:
            targets[s] = most_passes * sizes[s]
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weight: Column | None = None, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most_passes: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs`` with its id,
    ``size`` (words), ``source``, ``source_size``, ``target`` and ``copies``.

    ``copies`` times ``size`` summed over a source comes within half a document of the
    source's target. Keys come from a hash of id, text and ``seed``, so reruns agree. Null
    sources form one source; null and empty texts have size 0 and follow the passes.

    Sources are sorted in parts: a document's key falls in one of ``KEY_BUCKETS`` buckets of
    about equal size, sums per bucket give each bucket's place in the source's running sum,
    and only the rows of one bucket are sorted together. The driver sees one row per source.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    drawn = (F.pmod(F.xxhash64(F.col(id_col), text, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = plain_text_weight(text) if weight is None else weight
    path = new_work_dir(spark, "mix-sizes")
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
                 weight.cast("double").alias("weight"), (-F.log(drawn) / weight).alias("key"))
     .write.parquet(path))
    sized = spark.read.parquet(path)

    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.avg("weight").alias("rate")).collect()
    targets = source_targets({r["source"]: r["size"] for r in totals}, weights, share, most_passes)
    rows = []
    for r in totals:
        passes = int(targets[r["source"]] // r["size"]) if r["size"] else 0
        rows.append((r["source"], r["size"], r["rate"], float(targets[r["source"]]), passes,
                     float(targets[r["source"]] - passes * r["size"])))
    budgets = spark.createDataFrame(
        rows, "source string, source_size bigint, rate double, target double, passes int, rest double")

    budgets = budgets.withColumnRenamed("source", "__source")
    keyed = (sized.join(budgets, F.col("source").eqNullSafe(F.col("__source")))
             .withColumn("bucket", F.floor(KEY_BUCKETS * (1 - F.exp(-F.col("key") * F.col("rate")))).cast("int"))
             .drop("__source", "rate", "weight"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
              .select(F.col("source").alias("__source"), F.col("bucket").alias("__bucket"),
                      F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("before")))
    inside = (Window.partitionBy("source", "bucket").orderBy("key", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (keyed.withColumn("upto", F.sum("size").over(inside))
              .join(starts, F.col("source").eqNullSafe(F.col("__source")) & (F.col("bucket") == F.col("__bucket"))))
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    return placed.select(
        F.col("id").alias(id_col), "size", "source", "source_size", "target",
        (F.col("passes") + F.when(middle < F.col("rest"), 1).otherwise(0)).alias("copies"))
