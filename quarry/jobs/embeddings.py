"""Embedding jobs over a folder of tables (reads ``embeddings.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import embeddings as plan
from quarry.sources.tables import read_table


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance between every ordered pair of complete embeddings."""
    return plan.embedding_distances(read_table(spark, data_dir, "embeddings"))


def label_centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every complete embedding to the centre of each label."""
    return plan.label_centre_distances(read_table(spark, data_dir, "embeddings"))
