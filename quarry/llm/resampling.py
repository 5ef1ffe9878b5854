"""Drawing documents so that the sample resembles a target collection.

Words and pairs of words are hashed to buckets. A bucket's gain is the log-ratio of its share
in the target to its share in all documents, and a document's weight is the mean gain of its
features. Weights plus Gumbel noise, sorted downwards, are a draw without replacement in
proportion to the exponentials of the weights. The noise comes from the document's id, so the
draw can be repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textbytes import LOWER, chunks, per_text, word_spans
from quarry.operators.sequences import dense_positions
from quarry.session import new_work_dir

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
#: Share of documents on either side of the expected cutoff that the first bracket takes in.
MARGIN = 0.005

#: Words are made of digits, letters and all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[48:58] = BETWEEN[97:123] = BETWEEN[128:] = False


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()
LONG_WORD = 64


def continue_crc(state: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes of each stretch, many stretches a step."""
    state = state.copy()
    for i in np.flatnonzero(lengths > LONG_WORD):
        text = data[starts[i]:starts[i] + lengths[i]].tobytes()
        state[i] = zlib.crc32(text, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    order = np.flatnonzero(lengths <= LONG_WORD)
    order = order[np.argsort(-lengths[order].astype(np.int8), kind="stable")]
    at, run = starts[order], state[order]
    for step, n in enumerate(np.searchsorted(-lengths[order], -np.arange(1, LONG_WORD + 1), side="right")):
        if not n:
            break
        run[:n] = CRC[(run[:n] ^ data[at[:n] + step]) & 255] ^ run[:n] >> 8
    state[order] = run
    return state


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word; that of each word joined to the one before by a space; which of
    these pairs are real (a text's first word has none before it); and the first word of each
    text, with the number of words appended."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, BETWEEN)
    lengths = ends - starts
    state = continue_crc(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, lengths)
    before = np.roll(state, 1)
    before = CRC[(before ^ 32) & 255] ^ before >> 8
    paired = np.ones(len(starts), bool)
    paired[first[:-1][first[:-1] < len(starts)]] = False
    pairs = continue_crc(before, data, starts, lengths)
    return ~state % np.uint32(BUCKETS), ~pairs % np.uint32(BUCKETS), paired, first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for _, data, offsets in chunks(batches):
        words, pairs, paired, _ = features(data, offsets)
        total += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs[paired], minlength=BUCKETS)
    yield pa.record_batch({"bucket": np.arange(BUCKETS), "n": total})


def count_features(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features of all texts by bucket."""
    counts = (texts.select(F.col(text_col).alias("text")).mapInArrow(_count, "bucket bigint, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(BUCKETS, np.int64)
    total[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return total


def feature_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in ``target`` to that in ``source``."""
    source, target = source.astype(float), target.astype(float)
    ratio = (target + 1) * (source.sum() + BUCKETS) / ((source + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """Per document: id, ``n_words``, ``n_features``, ``weight`` (rounded down; 0 without features)
    and ``score``, the weight plus the noise of its id. A null text has no words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            words, pairs, paired, first = features(data, offsets)
            n_words = np.diff(first)
            n = np.maximum(2 * n_words - 1, 0)
            total = per_text(gains[words], first) + per_text(np.where(paired, gains[pairs], 0), first)
            yield pa.record_batch({"id": rows.column("id"), "n_words": n_words, "n_features": n, "weight": total // np.maximum(n, 1)})

    id_type = docs.schema[id_col].dataType.simpleString()
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    draw = (F.conv(head, 16, 10).cast("double") + 0.5) / 2.0**32
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, n_words bigint, n_features bigint, weight bigint")
            .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))).withColumnRenamed("id", id_col))


def find_cutoff(scored: DataFrame, wanted: int, id_col: str, margin: float = MARGIN) -> tuple[int, object] | None:
    """Score and id of the last of the ``wanted`` highest rows, equal scores by smaller id.

    A quantile sketch gives two scores that probably lie around the cutoff. Exact counts above
    and within this bracket tell whether they do, and else it is widened. Only the rows within
    are sorted.
    """
    total = scored.count()
    if not 0 < wanted <= total:
        return None
    share = 1 - wanted / total
    while True:
        around = [max(share - margin, 0.0), min(share + margin, 1.0)]
        low, high = scored.agg(F.percentile_approx("score", around, round(4 / margin))).first()[0]
        low, high = (None if around[0] == 0 else low), (None if around[1] == 1 else high)
        above = F.lit(False) if high is None else F.col("score") > high
        within = ~above & (F.lit(True) if low is None else F.col("score") >= low)
        n_above, n_within = scored.agg(F.count_if(above), F.count_if(within)).first()
        if n_above < wanted <= n_above + n_within:
            placed = dense_positions(scored.where(within).select("score", id_col), [F.desc("score"), id_col])
            return tuple(placed.where(F.col("pos") == wanted - n_above).select("score", id_col).first())
        margin *= 4


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = 7) -> DataFrame:
    """Every document with its ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn,
    rounded down; all others have no rank, and so have documents without an id. ``target`` has
    the texts that the sample should resemble, in a column of the same name.
    """
    gains = feature_gains(count_features(docs, text_col), count_features(target, text_col))
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "scores")
    weigh(docs, gains, id_col, text_col, seed).write.parquet(path)
    scored = spark.read.parquet(path)
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    last = find_cutoff(scored.where(able), scored.where(able).count() * percent // 100, id_col)
    drawn = F.lit(False) if last is None else able & (
        (F.col("score") > last[0]) | (F.col("score") == last[0]) & (F.col(id_col) <= F.lit(last[1])))
    drawn = F.coalesce(drawn, F.lit(False))
    columns = [id_col, "n_features", "weight", "score"]
    ranked = dense_positions(scored.where(drawn).select(columns), [F.desc("score"), id_col], "rank")
    return ranked.select(*columns, "rank").unionByName(scored.where(~drawn).select(columns), allowMissingColumns=True)
