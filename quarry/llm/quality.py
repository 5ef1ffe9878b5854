"""Quality rules for whole texts: counts that show broken pages, and likeness to trusted texts.

The second rule compares two multinomial models of hashed letter n-grams, one of trusted
texts and one of the raw corpus. A text's mean log-likelihood ratio says whether it reads
more like the trusted texts than like the corpus at large; being a mean, it doesn't depend
on length, and the same threshold decides for every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from quarry.llm.textbytes import SPACE, chunks, earlier, line_hashes, line_spans, mix, per_text, word_hashes, word_spans

BUCKETS = 1 << 16
LEAST_RATIO = -0.1
TRUSTED_TEXTS = 50_000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes ending at each byte of a text; upper and lower case differ."""
    data = data.astype(np.uint32)
    code = (earlier(data, offsets, 2) * np.uint32(0x9E3779B1) ^ earlier(data, offsets, 1) * np.uint32(0x85EBCA6B)
            ^ data * np.uint32(0xC2B2AE35))
    return (code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int = 8) -> np.ndarray:
    """Words of each text that lie in a run of ``window`` words found twice or more in it."""
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(len(first) - 1, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * _STEP + hashes[i:i + n]
    inside = np.flatnonzero(text[:n] == text[window - 1:])
    runs = mix(runs[inside] + text[inside].astype(np.uint64) * _STEP)
    order = np.argsort(runs)
    same = np.flatnonzero(runs[order][1:] == runs[order][:-1])
    found = np.zeros(len(hashes) + 1, np.int64)
    again = inside[np.unique(order[np.concatenate([same, same + 1])])]
    found[again] += 1
    found[again + window] -= 1
    return per_text(np.cumsum(found[:-1]) > 0, first)


def measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts named in ``MEASURES`` for each text: words, characters in words, markup
    symbols, lines with a word that equal an earlier line, words in repeated runs of eight."""
    starts, _, first = word_spans(data, offsets)
    lines, text = line_spans(data, offsets)
    filled = np.diff(np.searchsorted(starts, np.append(lines, len(data)))) > 0
    keys = mix(line_hashes(data, lines)[filled] + text[filled].astype(np.uint64) * _STEP)
    n = len(offsets) - 1
    distinct = np.bincount(text[filled][np.unique(keys, return_index=True)[1]], minlength=n)
    return [np.diff(first), per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets), per_text(_SYMBOL[data], offsets),
            np.bincount(text[filled], minlength=n) - distinct, repeated_words(word_hashes(data, starts), first)]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for rows, data, offsets in chunks(batches):
        buckets = ngrams(data, offsets)
        raw += np.bincount(buckets, minlength=BUCKETS)
        chosen = np.repeat(rows.column("trusted").to_numpy(zero_copy_only=False), np.diff(offsets))
        trusted += np.bincount(buckets[chosen], minlength=BUCKETS)
    keys = np.flatnonzero(raw)
    yield pa.record_batch({"bucket": keys, "raw": raw[keys], "trusted": trusted[keys]})


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_TEXTS) -> DataFrame:
    """Ids labelled as good, at most ``limit`` of them, chosen by hash: the sample that the
    trusted model is fitted on."""
    return (labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1 AND doc_id IS NOT NULL")
            .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def ngram_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-ratio of each n-gram bucket's share among trusted texts to that in all of ``docs``.

    ``trusted`` has the ``doc_id`` of a bounded sample (see ``trusted_ids``), which is
    broadcast; the corpus model counts every text. Without trusted texts all ratios are 0.
    """
    counts = (docs.select("doc_id", "text").join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
              .mapInArrow(_count, "bucket bigint, raw bigint, trusted bigint")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toArrow())
    raw, good = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts.column("bucket").to_numpy()] += counts.column("raw").to_numpy()
    good[counts.column("bucket").to_numpy()] += counts.column("trusted").to_numpy()
    if good.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    # Counts beside the trusted ones are scaled down, so that an n-gram never seen there,
    # but rare everywhere, isn't held against a text.
    share = good.sum() / raw.sum()
    return np.log((good + 10 * raw * share / (raw * share + 10)) / good.sum()) - np.log(
        (raw * share + 10 * raw * share / (raw * share + 10)) / good.sum())


def measure(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", ratio: str = "trust_ratio") -> DataFrame:
    """Rows of ``docs`` with the counts of ``MEASURES`` and the mean log-ratio of the text's
    n-grams (0 for a text that is null or empty)."""
    names = [*MEASURES, ratio]
    if set(names) & set(docs.columns):
        raise ValueError(f"docs has one of the columns {names}; drop or rename it")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, text_col):
            score = per_text(ratios[ngrams(data, offsets)], offsets) / np.maximum(np.diff(offsets), 1)
            found = [pa.array(x.astype(np.int64)) for x in measures(data, offsets)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *found, pa.array(score)], [*rows.schema.names, *names])

    schema = StructType(list(docs.schema.fields))
    for name in MEASURES:
        schema = schema.add(name, LongType())
    return docs.mapInArrow(run, schema.add(ratio, DoubleType()))


def with_verdict(measured: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add ``base_failed`` (under 20 words, or over 30 % of words in repeated runs) and
    ``kept``: not failed, and at least ``least_ratio`` like the trusted texts."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("trust_ratio") >= least_ratio)))
