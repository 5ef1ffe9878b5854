"""From raw documents to packed training sequences.

Documents without a recognisable language are dropped, one document of each group of
near-duplicates stays, secrets are masked, sources are mixed to their target weights, and
the result is packed. Each stage is written before the next one reads it, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import credentials, language_id, mixing, packing, simhash
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key ``__row`` that only full repeats of id and text share."""
    return docs.withColumn("__row", F.struct("doc_id", F.xxhash64("text").alias("text")))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language; those without text or letters go.

    Languages are learned from the labels in ``lang``. Documents stay if no label is there.
    """
    model = language_id.train(docs)
    names = ("__lang", "__score", "__spans")
    written = (F.col("__lang") != "und") | F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return language_id.identify(docs, model, names=names).where(written).drop(*names)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id. A null text
    counts as empty."""
    keyed = _keyed(docs)
    found = simhash.near_duplicates(keyed.select("__row", "text"), "__row", shingle=3, distance=2)
    kept = found.where("__row = component_id").select("__row").distinct()
    return keyed.join(kept, "__row").dropDuplicates(["__row"]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked; a null text stays null.

    A column ``n_chars`` follows the new length of masked texts.
    """
    masked = credentials.find_secrets(docs, out="__secrets", masked=True)
    if "n_chars" in docs.columns:
        length = F.when(F.size("__secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; those without words aren't taken."""
    keyed = _keyed(docs)
    taken = mixing.mix_sources(keyed, "__row").where("size > 0").groupBy("__row").agg(F.sum("copies").cast("int").alias("__copies")).where("__copies > 0")
    return (keyed.join(taken, "__row").dropDuplicates(["__row"])
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences. A null text is one
    end token."""
    return packing.pack(packing.tokenize(docs, packing.default_tokenizer()))


STAGES = [
    ("language ID", known_languages),
    ("near-duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
