"""A log-bilinear language model that scores every token of whole texts.

The model predicts each word from the word before it. Both have learned vectors; their
product plus the next word's bias is the score of the pair, and one matrix product of all
vectors normalises the scores of every context. Frequent words have vectors of their own.
Each other word shares that of a class of words that end alike, and within its class its
share of the training tokens decides, with one count kept for unseen words.

What is learned comes from the whole training corpus: Spark counts all words, and then all
pairs of context and next symbol. Training itself is noise-contrastive estimation on those
pair counts: a pair must be told from one whose next word is drawn from the overall
frequencies. Its work depends on the number of vectors. A larger corpus has more words with
vectors of their own and more contexts; see ``model_size``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from quarry.llm.textbytes import LOWER, chunks, per_text, word_hashes, word_spans
from quarry.session import new_work_dir

LISTED_WORDS = 200_000  # most frequent words, whose counts every task knows
CLASSES = 1024
COUNTED_AT_ONCE = 4_000_000
FITTED_AT_ONCE = 1 << 21

_END = np.uint64(0)  # stands for the token that ends each text; no word hashes to it in practice


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all tokens (A-Z in lower case; each text ends with one more
    token), and the number of each text's first token with the total appended."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    n = len(offsets) - 1
    hashes, classes = word_hashes(data, starts), np.zeros(len(starts), np.int64)
    if len(starts):
        for back, factor in ((1, 31), (2, 977), (3, 7919)):
            classes += np.where(ends - starts >= back, data[np.maximum(ends - back, 0)].astype(np.int64), 0) * factor
        classes %= CLASSES
    return (np.insert(hashes, first[1:], _END), np.insert(classes, first[1:], 0), first + np.arange(n + 1))


def model_size(tokens: int) -> tuple[int, int]:
    """Words with own vectors and contexts for a corpus of that many tokens.

    Both grow with the fourth root of its size, so their product, which training holds in
    memory on the driver, grows with the square root.
    """
    growth = max(1.0, (tokens / (1 << 22)) ** 0.25)
    return int(3072 * growth), int(512 * growth)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        words, at, n = np.unique(np.concatenate([x[0] for x in held]), return_index=True, return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "class": np.concatenate([x[1] for x in held])[at], "n": n})

    held, size = [], 0
    for _, data, offsets in chunks(batches):
        held.append(tokens(data, offsets)[:2])
        size += len(held[-1][0])
        if size >= COUNTED_AT_ONCE:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``class`` and ``n`` of every token of the column ``text``."""
    return (texts.select("text").mapInArrow(_count_words, "word bigint, class bigint, n bigint")
            .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")))


@dataclass
class Model:
    """Lists of frequent words (sorted by hash) with their counts, symbols (own vector, or
    ``own_vectors`` + class) and contexts, and the vectors of symbols and contexts."""
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    contexts: np.ndarray
    class_contexts: np.ndarray
    class_room: np.ndarray  # per class: tokens + distinct words + 1, of words without own vectors
    tokens: int
    vocabulary: int
    own_vectors: int
    size: int  # contexts
    bias: np.ndarray | None = None
    context_vectors: np.ndarray | None = None
    next_vectors: np.ndarray | None = None

    def look_up(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (-1: not listed), symbol and context of each token."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        listed = self.words[at] == hashes
        return (np.where(listed, self.counts[at], -1), np.where(listed, self.symbols[at], self.own_vectors + classes),
                np.where(listed, self.contexts[at], self.class_contexts[classes]))

    def log_probabilities(self) -> np.ndarray:
        """Context x symbol: normalised natural log-probabilities."""
        scores = self.context_vectors @ self.next_vectors.T
        for some in _blocks(*scores.shape):
            scores[some] += self.bias
            scores[some] -= scores[some].max(axis=1, keepdims=True)
            scores[some] -= np.log(np.exp(scores[some]).sum(axis=1, keepdims=True))
        return scores


def _blocks(contexts: int, symbols: int) -> list[slice]:
    """Contexts a few at a time, so that a step's matrices stay small."""
    rows = max(FITTED_AT_ONCE // symbols, 1)
    return [slice(i, i + rows) for i in range(0, contexts, rows)]


def _before(contexts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The context of each token: that of the token before; a text starts after an end token."""
    before = np.roll(contexts, 1)
    before[first[:-1]] = 0
    return before


def _count_pairs(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    symbols = model.own_vectors + CLASSES
    found = np.zeros(model.size * symbols, np.int32)
    for _, data, offsets in chunks(batches):
        hashes, classes, first = tokens(data, offsets)
        _, symbol, context = model.look_up(hashes, classes)
        pairs, n = np.unique(_before(context, first) * symbols + symbol, return_counts=True)
        found[pairs] += n.astype(np.int32)
    pairs = np.flatnonzero(found)
    yield pa.record_batch({"pair": pairs, "n": found[pairs].astype(np.int64)})


def fit(pairs: np.ndarray, noise: float = 20, size: int = 24, steps: int = 250, rate: float = 0.05,
        decay: float = 10, seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context vectors, next-word vectors and biases by noise-contrastive estimation.

    ``pairs`` counts next symbols by context. Against each observed pair stand ``noise``
    drawn from the overall frequencies; their expected share is used instead of a sample, so
    a step is a few matrix products over all pairs and the result is the same every time.
    ``decay`` pulls vectors to zero as strongly as that many tokens, so rare words stay near
    their overall frequency.
    """
    rng = np.random.default_rng(seed)
    overall = (pairs.sum(axis=0) + 0.1) / (pairs.sum() + 0.1 * pairs.shape[1])
    weight = pairs.sum(axis=1, keepdims=True)
    total = max(weight.sum(), 1)
    share, log_noise = (noise * weight / total).astype(np.float32), np.log(noise * overall).astype(np.float32)
    overall = overall.astype(np.float32)
    # Contexts and symbols differ in frequency by orders of magnitude: Adam evens out their steps.
    params = [rng.normal(0, 0.1, (pairs.shape[0], size)).astype(np.float32),
              rng.normal(0, 0.1, (pairs.shape[1], size)).astype(np.float32), np.log(overall).astype(np.float32)]
    mean, spread = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        pull = decay / total
        slopes = [-pull * params[0], -pull * params[1], np.zeros_like(params[2])]
        for some in _blocks(*pairs.shape):
            real = 1 / (1 + np.exp(log_noise - np.clip(params[0][some] @ params[1].T + params[2], -40, 20)))
            slope = pairs[some] / np.float32(total) * (1 - real) - share[some] * overall * real
            slopes[0][some] += slope @ params[1]
            slopes[1] += slope.T @ params[0][some]
            slopes[2] += slope.sum(axis=0)
        for i, g in enumerate(slopes):
            mean[i] += 0.1 * (g - mean[i])
            spread[i] += 0.01 * (g * g - spread[i])
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            params[i] += pace * mean[i] / (1 - 0.9 ** step) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-10)
    return params[0], params[1], params[2]


def frequent_words(counts: DataFrame, limit: int = LISTED_WORDS) -> pd.DataFrame:
    """All words seen at least so often that no more than ``limit`` are, most frequent first.

    How many words are seen how often comes first, so that tasks send the driver nothing else.
    """
    least, total = None, 0
    for n, words in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        total += words
        if total > limit:
            break
        least = n
    return (counts.where(F.col("n") >= least if least is not None else F.lit(False)).select("word", "class", "n").toPandas()
            .sort_values(["n", "word"], ascending=[False, True], ignore_index=True))


def train(texts: DataFrame, counts: DataFrame) -> Model:
    """A model of all ``texts``; ``counts`` are their word counts (see ``count_words``),
    stored where they can be read again. The driver gets the most frequent words, at most
    ``LISTED_WORDS``, sums per class, and one count for each pair of context and symbol."""
    listed = frequent_words(counts)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own_vectors, size = model_size(int(total[0]))
    own = listed.iloc[:own_vectors]
    room = np.ones(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        room[r["class"]] += r["n"] + r["words"]
    np.subtract.at(room, own["class"].to_numpy(np.int64), own["n"].to_numpy(np.int64) + 1)
    if listed.empty:
        listed = listed.reindex([0]).fillna(0)
    n = len(listed)
    place = np.arange(n)
    hashes, classes = listed["word"].to_numpy(np.int64).view(np.uint64), listed["class"].to_numpy(np.int64)
    # Contexts: 0 the end of a text, then the most frequent words, then groups of classes.
    alone = size // 2
    class_contexts = alone + np.arange(CLASSES) % (size - alone)
    contexts = np.where(hashes == _END, 0, np.where(place < alone - 1, place + 1, class_contexts[classes]))
    order = np.argsort(hashes)
    model = Model(hashes[order], listed["n"].to_numpy(np.int64)[order],
                  np.where(place < own_vectors, place, own_vectors + classes)[order], contexts[order], class_contexts,
                  room, int(total[0]), int(total[1]), own_vectors, size)
    shared = texts.sparkSession.sparkContext.broadcast(vars(model))
    found = (texts.select("text").mapInArrow(lambda b: _count_pairs(b, Model(**shared.value)), "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(size * (own_vectors + CLASSES), np.float32)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    model.context_vectors, model.next_vectors, model.bias = fit(pairs.reshape(size, -1))
    return model


def _score(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    table = (model.log_probabilities() / np.log(10)).astype(np.float32)
    room, base = np.log10(model.class_room), np.log10(model.tokens + model.vocabulary + 1)
    for rows, data, offsets in chunks(batches):
        hashes, classes, first = tokens(data, offsets)
        count, symbol, context = model.look_up(hashes, classes)
        score = table[_before(context, first), symbol].astype(np.float64)
        within = symbol >= model.own_vectors
        score[within] -= room[classes[within]]
        known = count > 0
        plain = np.where(known, np.log10(np.maximum(count, 0) + 1), 0)
        score[within] += plain[within]
        rare = np.flatnonzero(~known)
        starts = np.searchsorted(rare, first).astype(np.int32)
        columns = {"n_tokens": np.diff(first), "n_known": per_text(known, first),
                   "base_score": per_text(plain, first) - base * np.diff(first), "score": per_text(score, first),
                   "rare": pa.ListArray.from_arrays(pa.array(starts), pa.array(hashes[rare].view(np.int64)))}
        at = rows.schema.get_field_index("text")
        rows = rows.remove_column(at)
        yield pa.RecordBatch.from_arrays([*rows.columns, *(x if isinstance(x, pa.Array) else pa.array(x)
                                                           for x in columns.values())], [*rows.schema.names, *columns])


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Rows of ``docs`` without their ``text``, with the log10 probability of the whole text
    (``score``) and by the words' overall frequencies alone (``base_score``), ``n_tokens``
    (an end token included) and ``n_known`` (tokens seen in training). A null text is empty.

    Tasks know the counts of frequent words. For all others a text's row keeps their hashes,
    which meet the stored ``counts`` in a shuffle.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "token-scores")
    names = ["n_tokens", "n_known", "base_score", "score"]
    if {*names, "rare", "row"} & set(docs.columns):
        raise ValueError(f"docs has one of the columns {[*names, 'rare', 'row']}; drop or rename it")
    schema = StructType([f for f in docs.schema.fields if f.name != "text"])
    for name, kind in zip([*names, "rare"], [LongType(), LongType(), DoubleType(), DoubleType(), ArrayType(LongType())]):
        schema = schema.add(name, kind)
    shared = spark.sparkContext.broadcast(vars(model))
    (docs.mapInArrow(lambda b: _score(b, Model(**shared.value)), schema).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(path))
    scored = spark.read.parquet(path)
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .withColumns({"n_known": F.col("n_known") + F.coalesce("found", F.lit(0)),
                          "base_score": F.col("base_score") + more, "score": F.col("score") + more})
            .drop("row", "found", "more"))
