"""Removing passages that occur more than once anywhere in a corpus.

Every byte that lies in a string of ``LENGTH`` bytes which also starts somewhere else is
removed. Comparing all such windows would take many times the corpus in shuffled data, so
windows are first told apart by an anchor: the position in the window whose next ``GRAM``
bytes have the smallest hash. Equal windows have equal anchors at equal places, and
neighbouring windows mostly share theirs, so there are far fewer anchors than bytes.

1. Each run of windows with one anchor has a hash of the anchor and one of the text that the
   run spans. Runs that are equal as a whole are repeats; an anchor found once has none.
2. What is left are unlike runs with equal anchors, at the edges of repeats. Their text goes
   to the task of their anchor, which builds a suffix array of it by difference cover and
   compares the first ``LENGTH`` bytes of neighbours.
3. A passage found in many texts leaves an unlike run in each of them, too many for one task.
   The windows of such an anchor are counted by their own hashes, all over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from quarry.llm.suffixes import LONGEST, repeated_prefixes
from quarry.llm.textbytes import _BYTE_VALUES, chunks, mix
from quarry.session import new_work_dir

LENGTH = 400
GRAM = 32
SORTED_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Rolling:
    """Hashes of any spans of a byte array: equal spans have equal hashes in every array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * np.cumprod(np.full(n, _BASE, np.uint64)), out=self.sums[1:])
        self.back = np.cumprod(np.full(n + 1, _INVERSE, np.uint64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` bytes."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[:len(self.back) - length])


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` consecutive hashes is; the first one of equals.

    A window covers the end of one block of ``width`` values and the start of the next, so
    running minima within blocks, from both sides, answer for all windows.
    """
    bits = np.uint64(int(width - 1).bit_length())
    blocks = -(-len(hashes) // width) + 1
    keys = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:len(hashes)] = hashes >> bits << bits
    keys[:len(hashes)] |= (np.arange(len(hashes)) % width).astype(np.uint64)
    keys = keys.reshape(blocks, width)
    start = np.arange(len(hashes) - width + 1)
    right = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()[start]
    left = np.minimum.accumulate(keys, axis=1).ravel()[start + width - 1]
    place = np.uint64((1 << int(bits)) - 1)
    return np.where(right >> bits <= left >> bits, start // width * width + (right & place).astype(np.int64),
                    (start + width - 1) // width * width + (left & place).astype(np.int64))


def _whole_runs(batches: Iterable[pa.RecordBatch], key: str, least: int = 0) -> Iterator[pa.Table]:
    """Sorted batches regrouped so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


RUNS = "anchor bigint, span bigint, text_key bigint, first int, last int, known boolean"


def _sort_runs(runs: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Runs by anchor and span without repeats of one text; where each (anchor, span) begins,
    whether it occurs twice, and the number of the (anchor, span) of each run."""
    order = np.lexsort((runs["first"], runs["text_key"], runs["span"], runs["anchor"]))
    runs = {k: v[order] for k, v in runs.items()}
    changed = lambda *names: np.any([np.diff(runs[n], prepend=~runs[n][:1]) != 0 for n in names], axis=0)
    known = np.zeros(len(order), bool)
    own = changed("anchor", "span", "text_key", "first")
    np.logical_or.at(known, np.cumsum(own) - 1, runs["known"])
    runs = {k: v[own] for k, v in runs.items()} | {"known": known[:own.sum()]}
    begin = np.flatnonzero(changed("anchor", "span"))
    sizes = np.diff(begin, append=len(runs["span"]))
    twice = (sizes > 1) | np.logical_or.reduceat(runs["known"], begin)
    return runs, begin, twice, np.repeat(np.arange(len(begin)), sizes)


def _find_runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of all texts of a task. Equal runs within it are settled here: their rows have no
    anchor, and one of them goes on to meet runs of other tasks, marked as known."""
    found: dict[str, list] = {n: [] for n in ("anchor", "span", "text_key", "first", "last")}
    seen: set[int] = set()
    for rows, data, offsets in chunks(batches):
        keys = rows.column("text_key").to_numpy()
        if len(data) < length:
            continue
        fresh = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()])
        text = np.repeat(np.arange(len(keys)), np.diff(offsets))
        rolling = Rolling(data)
        grams = rolling.windows(GRAM)
        anchors = window_minima(grams, length - GRAM + 1)
        inside = np.flatnonzero((text[:len(anchors)] == text[length - 1:]) & fresh[text[:len(anchors)]])
        if not len(inside):
            continue
        at, doc = anchors[inside], text[inside]
        begin = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        first, last = inside[begin], inside[np.append(begin[1:], len(inside)) - 1]
        at, doc = at[begin], doc[begin]
        # A run is the same only if its anchor also lies at the same place in it.
        span = mix(rolling.spans(first, last + length) + (at - first).astype(np.uint64))
        for name, values in zip(found, (grams[at].view(np.int64), span.view(np.int64), keys[doc],
                                        (first - offsets[doc]).astype(np.int32), (last - offsets[doc]).astype(np.int32))):
            found[name].append(values)
    if not found["span"]:
        return
    runs = {n: np.concatenate(v) for n, v in found.items()}
    runs, begin, twice, group = _sort_runs(runs | {"known": np.zeros(len(runs["span"]), bool)})
    yield from _batches(runs, np.flatnonzero(twice[group]), np.zeros(0, bool), None)
    yield from _batches(runs, begin, twice, "anchor")


def _batches(runs: dict[str, np.ndarray], rows: np.ndarray, known: np.ndarray, anchor: str | None) -> Iterator[pa.RecordBatch]:
    table = pa.table({"anchor": pa.array(runs["anchor"][rows]) if anchor else pa.nulls(len(rows), pa.int64()),
                      "span": runs["span"][rows], "text_key": runs["text_key"][rows], "first": runs["first"][rows],
                      "last": runs["last"][rows], "known": pa.array(known if anchor else np.ones(len(rows), bool))})
    yield from table.to_batches(max_chunksize=100_000)


def _match_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by span: those that occur twice (without anchor), and one of each kind."""
    for table in _whole_runs(batches, "span"):
        runs, begin, twice, group = _sort_runs({n: table.column(n).to_numpy() for n in table.schema.names})
        yield from _batches(runs, np.flatnonzero(twice[group]), np.zeros(0, bool), None)
        yield from _batches(runs, begin, twice, "anchor")


def _cut_runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text under each of a text's runs (column ``runs``)."""
    for batch in batches:
        texts, out = batch.column("text"), []
        for row, runs in enumerate(batch.column("runs").to_pylist()):
            text = texts[row].as_py().encode()
            out += [r | {"text_key": batch.column("text_key")[row].as_py(), "part": text[r["first"]:r["last"] + length]} for r in runs]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_pylist(out, schema=PARTS)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=PARTS)


PARTS = pa.schema([("anchor", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("known", pa.bool_()),
                   ("common", pa.bool_()), ("part", pa.binary())])


def _hash_windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of each window of each part, with its text and its start there."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            rows = batch.slice(begin, 500)
            parts = rows.column("part").to_pylist()
            sizes = np.array([len(p) for p in parts])
            part, data = np.repeat(np.arange(len(parts)), sizes), np.frombuffer(b"".join(parts), np.uint8)
            at = np.flatnonzero(part[:len(part) - length + 1] == part[length - 1:])
            part = part[at]
            yield pa.record_batch({
                "window": Rolling(data).windows(length)[at].view(np.int64), "text_key": rows.column("text_key").to_numpy()[part],
                "first": (rows.column("first").to_numpy()[part] + at - (np.cumsum(sizes) - sizes)[part]).astype(np.int32)})


def _count_windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in _hash_windows(batches, length):
        windows, n = np.unique(batch.column("window").to_numpy(), return_counts=True)
        yield pa.record_batch({"window": windows, "n": n})


def _join_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of neighbouring windows, from windows sorted by text and start."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, first = batch.column("text_key").to_numpy(), batch.column("first").to_numpy()
        begin = np.flatnonzero((np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(first, prepend=first[:1]) != 1))
        yield pa.record_batch({"text_key": keys[begin], "first": first[begin], "last": first[np.append(begin[1:], len(first)) - 1]})


def _common_repeats(parts: DataFrame, path: str, length: int) -> DataFrame:
    """The stretches of windows of ``parts`` that occur again in any of them, like
    ``_match_windows`` finds them, without gathering the parts of an anchor. Windows are
    counted within tasks first, so even one found everywhere is a row per task."""
    (parts.select("text_key", "first", "part").mapInArrow(lambda b: _count_windows(b, length), "window bigint, n bigint")
     .groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window").write.parquet(path))
    again = parts.sparkSession.read.parquet(path)
    return (parts.where("NOT known").select("text_key", "first", "part")  # known runs are settled as a whole
            .mapInArrow(lambda b: _hash_windows(b, length), "window bigint, text_key bigint, first int")
            .join(again, "window", "left_semi").select("text_key", "first")
            .repartition("text_key").sortWithinPartitions("text_key", "first")
            .mapInArrow(_join_windows, "text_key bigint, first int, last int"))


def _sorted_repeats(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each window of each part, whether it occurs again in any of them."""
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    valid = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts, ends)])
    found = repeated_prefixes(np.frombuffer(b"".join(parts), np.uint8), valid, length)
    return np.split(found, np.cumsum(ends - starts - length + 1)[:-1])


def _match_windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From parts sorted by anchor: the stretches of windows (first and last start in their
    text) that occur again. Parts of several anchors are sorted together, about
    ``SORTED_BYTES`` at a time; equal windows always lie under the same anchor."""
    for table in _whole_runs(batches, "anchor"):
        anchors, parts = table.column("anchor").to_numpy(), table.column("part").to_pylist()
        known, first, keys = (table.column(n).to_numpy() for n in ("known", "first", "text_key"))
        upto = np.cumsum([len(p) for p in parts])
        edges = np.append(np.flatnonzero(np.diff(anchors)) + 1, len(parts))
        low = 0
        while low < len(parts):
            fits = edges[(edges > low) & (upto[edges - 1] <= (upto[low - 1] if low else 0) + SORTED_BYTES)]
            high = int(fits[-1] if len(fits) else edges[edges > low][0])
            again = _sorted_repeats(parts[low:high], length)
            out = []
            for i, found in zip(range(low, high), again):
                if not known[i] and found.any():  # known runs are settled as a whole
                    turns = np.flatnonzero(np.diff(found, prepend=False, append=False))
                    out += [(keys[i], first[i] + a, first[i] + b - 1) for a, b in zip(turns[::2], turns[1::2])]
            columns = np.array(out, np.int64).reshape(-1, 3)
            yield pa.record_batch({"text_key": columns[:, 0], "first": columns[:, 1].astype(np.int32),
                                   "last": columns[:, 2].astype(np.int32)})
            low = high


def _remove(batches: Iterable[pa.RecordBatch], length: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {n: [] for n in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
        for text, copies, runs in zip(*(batch.column(n).to_pylist() for n in ("text", "copies", "runs"))):
            text, spans = (text or "").encode(), []
            whole = [{"first": 0, "last": len(text) - length}] if copies > 1 and len(text) >= length else None
            for run in whole or sorted(runs or [], key=lambda r: r["first"]):
                if spans and run["first"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], run["last"] + length)
                else:
                    spans.append([run["first"], run["last"] + length])
            edges = [0, *(x for s in spans for x in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            for name, value in zip(out, (len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept)):
                out[name].append(value)
        rest = [i for i, n in enumerate(batch.schema.names) if n not in ("text", "copies", "runs", "text_key")]
        names = list(out) if with_text else list(out)[:-1]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), *(pa.array(out[n]) for n in names)],
                                         [*(batch.schema.names[i] for i in rest), *names])


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Rows of ``docs`` without their text, with ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes), ``kept_sha256`` and, if asked for, the ``kept`` bytes, which may start
    or end within a character.

    A null text is empty. Texts are told apart by a hash, so exact copies are worked on once
    per task; a text with copies goes as a whole if it has ``length`` bytes.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")
    if {"n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "copies", "runs", "text_key"} & set(docs.columns):
        raise ValueError("docs has a column named like one of the results; drop or rename it")
    docs = docs.withColumnRenamed(text_col, "text").withColumn("text_key", F.xxhash64("text"))
    texts = docs.select("text_key", "text").where(F.octet_length("text") >= length)
    texts.mapInArrow(lambda b: _find_runs(b, length), RUNS).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    # Equal spans have equal anchors, and a task sends one of them: no span has many rows.
    (runs.where("anchor IS NOT NULL").repartition("span").sortWithinPartitions("span").mapInArrow(_match_runs, RUNS)
     .write.parquet(f"{path}/matched"))
    matched = spark.read.parquet(f"{path}/matched")
    kinds = matched.where("anchor IS NOT NULL").drop("span")
    mixed = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("known").alias("settled"),
                                         F.sum(F.col("last") - F.col("first") + length).alias("size"))
             .where("kinds > 1 AND NOT settled").select("anchor", (F.col("size") > LONGEST).alias("common")))
    # Texts with runs still open, each once, meet their runs.
    opened = (kinds.join(mixed, "anchor").groupBy("text_key")
              .agg(F.collect_list(F.struct("anchor", "first", "last", "known", "common")).alias("runs")))
    (texts.join(opened, "text_key").dropDuplicates(["text_key"])
     .mapInArrow(lambda b: _cut_runs(b, length), "anchor bigint, text_key bigint, first int, known boolean, common boolean, part binary")
     .write.parquet(f"{path}/parts"))
    parts = spark.read.parquet(f"{path}/parts")
    (parts.where("NOT common").repartition("anchor").sortWithinPartitions("anchor")
     .mapInArrow(lambda b: _match_windows(b, length), "text_key bigint, first int, last int").write.parquet(f"{path}/windows"))
    common = parts.where("common")
    if not common.isEmpty():
        _common_repeats(common, f"{path}/again", length).write.mode("append").parquet(f"{path}/windows")
    columns = ["text_key", "first", "last"]
    settled = (runs.where("anchor IS NULL").select(columns).union(matched.where("anchor IS NULL").select(columns))
               .union(spark.read.parquet(f"{path}/windows")))
    (settled.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
     .join(docs.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "text_key", "full")
     .write.parquet(f"{path}/texts"))
    schema = StructType([f for f in docs.schema.fields if f.name not in ("text", "text_key")])
    for name, kind in (("n_bytes", LongType()), ("n_removed", LongType()), ("n_spans", LongType()), ("kept_sha256", StringType())):
        schema = schema.add(name, kind)
    schema = schema.add("kept", "binary") if with_text else schema
    return (docs.join(spark.read.parquet(f"{path}/texts"), "text_key", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
            .mapInArrow(lambda b: _remove(b, length, with_text), schema))
