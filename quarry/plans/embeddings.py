"""Embedding vectors: distances between all pairs and to the centres of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.vectors import block_count, pairwise_distances

# About this many points per block of the distance grid.
BLOCK_ROWS = 512


def points(embeddings: DataFrame) -> DataFrame:
    """``id, vec``: embeddings with no missing component, as double vectors."""
    complete = embeddings.where(F.col("embedding").isNotNull()
                                & (F.size(F.array_compact("embedding")) == F.size("embedding")))
    return complete.select(F.col("vec_id").alias("id"),
                           F.col("embedding").cast("array<double>").alias("vec"))


def embedding_distances(embeddings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Distance between every ordered pair of complete, equal-length embeddings.

    One small aggregate (points per vector length) sizes the block grid.
    """
    pts = points(embeddings)
    per_dim = pts.groupBy(F.size("vec").alias("dim")).count().collect()
    largest = max((r["count"] for r in per_dim), default=0)
    return pairwise_distances(pts, block_count(largest, block_rows))


PAIRWISE_DISTANCES_SQL = """
WITH p AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding))
SELECT x.id AS x_id, y.id AS y_id,
       sqrt(list_sum(list_transform(range(1, len(x.vec) + 1),
                                    lambda k: (x.vec[k] - y.vec[k]) * (x.vec[k] - y.vec[k])))) AS distance
FROM p x JOIN p y ON len(x.vec) = len(y.vec)
"""


def label_centre_distances(embeddings: DataFrame) -> DataFrame:
    """Distance from every complete embedding to the mean vector of each label, to find
    items that sit nearer to another label than their own: ``vec_id, label, own, distance``.

    Centres are means per component, one row per label and vector length, so the output
    grows with the embeddings and never with their pairs.
    """
    keyed = embeddings.select(F.struct("vec_id", "label").alias("vec_id"), "embedding")
    pts = points(keyed).select("id.vec_id", F.col("id.label").alias("__own"), "vec", F.size("vec").alias("dim"))
    centres = (pts.where(F.col("__own").isNotNull()).select("__own", "dim", F.posexplode("vec").alias("pos", "x"))
               .groupBy("__own", "dim", "pos").agg(F.avg("x").alias("x"))
               .groupBy(F.col("__own").alias("label"), "dim")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda c: c["x"]).alias("centre")))
    squares = F.zip_with("vec", "centre", lambda a, b: (a - b) * (a - b))
    return pts.join(centres, "dim").select(
        "vec_id", "label", F.coalesce(F.col("label") == F.col("__own"), F.lit(False)).alias("own"),
        F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"))


LABEL_CENTRE_DISTANCES_SQL = """
WITH p AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
parts AS (SELECT label, len(vec) AS dim, unnest(range(1, len(vec) + 1)) AS pos, unnest(vec) AS x FROM p WHERE label IS NOT NULL),
means AS (SELECT label, dim, pos, avg(x) AS x FROM parts GROUP BY ALL),
centres AS (SELECT label, dim, list(x ORDER BY pos) AS centre FROM means GROUP BY label, dim)
SELECT p.vec_id, c.label, coalesce(c.label = p.label, false) AS own,
       sqrt(list_sum(list_transform(range(1, c.dim + 1),
                                    lambda k: (p.vec[k] - c.centre[k]) * (p.vec[k] - c.centre[k])))) AS distance
FROM p JOIN centres c ON len(p.vec) = c.dim
"""
