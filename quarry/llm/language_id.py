"""Which language a text is written in, word by word.

Every word gets a score per language: the log-likelihood of its letter triples, learned from
labelled texts. Its script decides first: a language that doesn't use the script of a word
is no candidate for it. A Viterbi pass then finds the best sequence of languages when every
switch between words costs a penalty, so a mixed text falls into spans of one language each
and a stray foreign-looking word doesn't.

All work is done on UTF-8 bytes in NumPy: a triple is hashed into one of ``BUCKETS`` counters
per language, which bounds the model however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from quarry.llm.textbytes import LOWER, SPACE, chunks, earlier, word_spans

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.001
LABELLED_AT_ONCE = 1 << 19  # bytes; the more texts advance together, the fewer steps a word takes

#: Scripts by their first code points; a letter belongs to the last script that starts at or before it.
SCRIPT_STARTS = {0x0: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic",
                 0x700: "other", 0x900: "Devanagari", 0x980: "Bengali", 0xA00: "other", 0xB80: "Tamil", 0xC00: "other",
                 0xE00: "Thai", 0xE80: "other", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin",
                 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other",
                 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "Latin", 0xFB13: "other", 0x20000: "Han",
                 0x323B0: "other"}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_STARTS = np.array(list(SCRIPT_STARTS))
_SCRIPT_OF = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])


def triples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that end at each byte, A-Z as lower case and white
    space as a blank, so that words' first and last letters count as such. Blanks precede
    each text."""
    plain = np.where(SPACE[data], np.uint8(32), LOWER[data]).astype(np.uint32)
    code = (earlier(plain, offsets, 2, 32) * np.uint32(0x9E3779B1) ^ earlier(plain, offsets, 1, 32) * np.uint32(0x85EBCA6B)
            ^ plain * np.uint32(0xC2B2AE35))
    return (code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word's first letter that isn't ASCII, else Latin."""
    found = np.full(len(starts), SCRIPTS.index("Latin"))
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return found
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    a, b, c, d = (padded[lead + i] for i in range(4))
    point = np.where(a < 0xE0, (a & 31) << 6 | b & 63,
                     np.where(a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63,
                              (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63))
    script = _SCRIPT_OF[np.searchsorted(_STARTS, point, side="right") - 1]
    letter = script != SCRIPTS.index("other")
    word = np.searchsorted(starts, lead[letter], side="right") - 1
    found[word[::-1]] = script[letter][::-1]
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket x language: log-probabilities
    allowed: np.ndarray  # script x language: 0 where the language uses the script, else very low


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triples (key: bucket) and words per script (key: BUCKETS + script) of each language."""
    counts: dict[str, np.ndarray] = {}
    for rows, data, offsets in chunks(batches, "text"):
        langs, number = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
        starts, _, first = word_spans(data, offsets)
        letters = np.repeat(number, np.diff(offsets)) * BUCKETS + triples(data, offsets)
        words = np.repeat(number, np.diff(first)) * len(SCRIPTS) + word_scripts(data, starts)
        table = np.hstack([np.bincount(letters, minlength=len(langs) * BUCKETS).reshape(-1, BUCKETS),
                           np.bincount(words, minlength=len(langs) * len(SCRIPTS)).reshape(-1, len(SCRIPTS))])
        for lang, own in zip(langs, table):
            counts[lang] = counts.get(lang, 0) + own
    for lang, own in counts.items():
        keys = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(keys), pa.string()), "key": keys, "n": own[keys]})


def train(labelled: DataFrame) -> LanguageModel:
    """A model of all languages in ``labelled`` (text, lang), from all its rows; rows without
    a label or text are left out. The driver gets at most ``BUCKETS`` sums per language."""
    counts = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(_count, "lang string, key bigint, n bigint")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts.column("lang").to_pylist()))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    column = pc.index_in(counts.column("lang").combine_chunks(), pa.array(languages, pa.string())).to_numpy(False)
    table[counts.column("key").to_numpy(), column] = counts.column("n").to_numpy()
    triple, script = table[:BUCKETS] + 0.5, table[BUCKETS:]
    weights = np.log(triple / triple.sum(axis=0)) if languages else triple
    used = script >= SCRIPT_SHARE * np.maximum(script.sum(axis=0), 1)
    used |= ~used.any(axis=1, keepdims=True)  # a script that no language uses excludes none
    return LanguageModel(languages, weights.astype(np.float32), np.where(used, 0, -1e6).astype(np.float32))


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """For every text the sequence of columns with the largest sum of ``scores`` (word x
    language), less ``penalty`` for every switch. Texts are rows ``first[i]`` to
    ``first[i + 1]``; those of a batch advance together, a word at a time."""
    path = scores.argmax(axis=1)
    # Where each word already prefers the text's first language, no switch can pay.
    lengths = np.diff(first)
    text = np.repeat(np.arange(len(lengths)), lengths)
    mixed = np.zeros(len(lengths), bool)
    mixed[text[path != path[np.minimum(first[:-1], len(path) - 1)][text]]] = True
    order = np.flatnonzero(mixed)[np.argsort(-lengths[mixed], kind="stable")]
    if not len(order):
        return path
    begin, length = first[order], lengths[order]
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")  # texts with more than t words
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    total = scores[begin].astype(np.float64)
    for t in range(1, length[0]):
        n = active[t]
        at = begin[:n] + t
        best = total[:n].argmax(axis=1)
        top = total[np.arange(n), best] - penalty
        change = total[:n] < top[:, None]
        switched[at], source[at] = change, best
        total[:n] = np.where(change, top[:, None], total[:n]) + scores[at]
    state = total.argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], source[at], state[:n])
    return path


SPANS = ArrayType(StructType().add("lang", "string").add("start", "long").add("end", "long"))


def _label(batches: Iterable[pa.RecordBatch], model: LanguageModel, column: str, penalty: float,
           names: tuple[str, str, str]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    languages = np.array([*model.languages, "und"], object)
    for rows, data, offsets in chunks(batches, column, LABELLED_AT_ONCE):
        starts, ends, first = word_spans(data, offsets)
        n = rows.num_rows
        letters = np.add.reduceat((LOWER[data] >= 97) & (LOWER[data] <= 122), starts) if len(starts) else starts
        wide = np.add.reduceat(data >= 0xC0, starts) if len(starts) else starts
        unsure = np.flatnonzero((letters == 0) & (wide > 0))
        size = letters + wide
        for w in unsure:  # symbols beyond ASCII aren't letters
            size[w] = sum(map(str.isalpha, data[starts[w]:ends[w]].tobytes().decode(errors="ignore")))
        pred, score, spans = np.full(n, len(model.languages)), np.zeros(n), [[] for _ in range(n)]
        keep = np.flatnonzero(size > 0)
        if len(keep) and model.languages:
            at = np.cumsum(np.concatenate([[0], size > 0]))[first]
            values = np.add.reduceat(model.weights[triples(data, offsets)], starts, axis=0)
            values += model.allowed[word_scripts(data, starts)]
            path = best_path(values[keep], at, penalty)
            text = np.repeat(np.arange(n), np.diff(at))
            share = np.zeros((n, len(model.languages)))
            np.add.at(share, (text, path), size[keep])
            filled = np.flatnonzero(np.diff(at))
            pred[filled] = share[filled].argmax(axis=1)
            score[filled] = share[filled].max(axis=1) / share[filled].sum(axis=1)
            edge = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(path) != 0)]))
            last = np.concatenate([edge[1:], [len(path)]]) - 1
            for t, lang, a, b in zip(text[edge].tolist(), path[edge].tolist(), edge.tolist(), last.tolist()):
                base = first[t]
                spans[t].append({"lang": model.languages[lang], "start": int(keep[a] - base), "end": int(keep[b] + 1 - base)})
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(languages[pred].tolist(), pa.string()), pa.array(score), pa.array(spans, span)],
            [*rows.schema.names, *names])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY,
             names: tuple[str, str, str] = ("lang_pred", "lang_score", "lang_spans")) -> DataFrame:
    """Rows of ``docs`` with the language that covers most letters of the whole text, the
    share it covers, and the spans of one language each (numbers of first and last word,
    the latter exclusive). A text that is null or has no letter is ``und`` with score 0."""
    if set(names) & set(docs.columns):
        raise ValueError(f"docs has one of the columns {names}; choose other names for the results")
    schema = StructType(list(docs.schema.fields)).add(names[0], StringType()).add(names[1], DoubleType()).add(names[2], SPANS)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    return docs.mapInArrow(lambda batches: _label(batches, LanguageModel(**shared.value), text_col, penalty, names), schema)
