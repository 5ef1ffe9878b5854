"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, credentials, filter_audit, language_id, language_model, lattice, mixing, packing, quality, repeats, resampling, simhash, warc
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read them back: which records hold a payload and which revisit one."""
    packages = warc.archive_pages(read_table(spark, data_dir, "pages"), "page_id", "url", F.col("html"))
    return warc.read_archives(packages).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"), "target_uri")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind and the positions of all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    spelled = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return credentials.find_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(spelled), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))))
    model = language_id.train(docs.where("NOT held_out"))
    return (language_id.identify(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.size("lang_spans").alias("n_spans")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = quality.ngram_ratios(docs, quality.trusted_ids(read_table(spark, data_dir, "labels")))
    return quality.with_verdict(quality.measure(docs, ratios).drop("text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.tokenize(read_table(spark, data_dir, "documents"), packing.default_tokenizer())
    return packing.pack(pieces)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a language model learned from six sevenths of them."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "text")
            .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))))
    texts, path = docs.where("NOT held_out"), new_work_dir(spark, "word-counts")
    language_model.count_words(texts).write.parquet(path)
    counts = spark.read.parquet(path)
    model = language_model.train(texts, counts)
    return (language_model.score_texts(docs, model, counts)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                    "base_score", "score"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label; one vector of a group is kept."""
    found = lattice.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur again anywhere."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    docs, tokenizer = read_table(spark, data_dir, "documents").select("doc_id", "text"), packing.default_tokenizer()
    encoded = bpe.encode(docs, tokenizer, bpe.compile_lexicon(docs, tokenizer)).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes at each step of every order, per source."""
    return filter_audit.audit_orders(filter_audit.count_failures(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
