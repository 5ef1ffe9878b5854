"""Byte-pair encoding and decoding of whole corpora, exactly as a tokenizer file defines it.

Texts are cut into units that the vocabulary never joins. Frequent units are compiled into a
minimal transducer (see ``lexicon``) that gives their ids. All others are merged pair by pair,
many at once. The transducer is a file that every worker of an executor maps into memory, so
they share one copy. It only saves time: the ids are the same with any word list.

This is for vocabularies that ignore case and white space and mark the ends of words.
"""

from __future__ import annotations

import json
import unicodedata
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.lexicon import compile_words, places
from quarry.llm.textbytes import LOWER, chunks
from quarry.session import new_work_dir

LEXICON_WORDS = 32_000
#: Longer units are rare. The tokenizer itself merges them, as a row of the pair table is as
#: wide as its longest unit.
LONGEST = 24
REMEMBERED = 200_000
MERGED_AT_ONCE = 8_000
ENCODED_BYTES, COUNTED_BYTES = 1 << 20, 1 << 22

SPACE, LETTER, DIGIT, MARK, APOSTROPHE, OTHER = range(6)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = MARK
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[48:58] = DIGIT
KINDS[65:91] = KINDS[97:123] = LETTER
KINDS[39] = APOSTROPHE
#: Whether a unit ends between two kinds of bytes. Digits stand alone, and letters never join
#: marks, but for an apostrophe with the letters after it. Other bytes may be anything.
ENDS = np.zeros((6, 6), bool)
ENDS[DIGIT], ENDS[:, DIGIT] = True, True
ENDS[SPACE], ENDS[:, SPACE] = True, True
ENDS[LETTER, [MARK, APOSTROPHE]] = ENDS[MARK, LETTER] = True



_TWO_BYTES = [chr(c) for c in range(0x800)]
_COMPOSED = np.array([unicodedata.normalize("NFC", c) == c for c in _TWO_BYTES])
#: The small letter of each character of up to two bytes, where it is one such character.
SMALL = np.array([ord(c.lower()) if len(c.lower()) == 1 and ord(c) > 127 and 127 < ord(c.lower()) < 0x800 else ord(c) for c in _TWO_BYTES])
SMALL = np.where(_COMPOSED & _COMPOSED[SMALL], SMALL, np.arange(0x800))
#: Letters of two bytes that lower-casing and composing leave as they are.
PLAIN = np.array([c.isalpha() and c.lower() == c for c in _TWO_BYTES]) & _COMPOSED


def byte_symbols() -> list[str]:
    """The character by which the vocabulary writes each byte: its own if that is visible,
    and else the next one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in seen else chr(next(hidden)) for b in range(256)]


def lower(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text with letters of up to two bytes in lower case, and the kind of each
    byte; both bytes of a plain letter count as letters."""
    data = LOWER[data]
    kinds = KINDS[data]
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
    code = SMALL[(data[lead] & 31).astype(np.int64) << 6 | data[lead + 1] & 63]
    data[lead], data[lead + 1] = 0xC0 | code >> 6, 0x80 | code & 63
    lead = lead[PLAIN[code]]
    kinds[lead] = kinds[lead + 1] = LETTER
    return data, kinds


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions from each start on, as many as its length, in one array."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def units(data: np.ndarray, offsets: np.ndarray, special: Sequence[bytes] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text in lower case, starts and lengths of its units, and whether each is a word of
    plain letters, one digit or a run of marks. Each of the ``special`` strings is a unit of its
    own and keeps its case."""
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    low, kinds = lower(data)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ENDS.ravel()[kinds[:-1] * np.uint8(6) + kinds[1:]]
    cut[offsets] = True
    text = data.tobytes() if special else b""
    for name in special:
        at = text.find(name)
        while at >= 0:
            cut[at + 1:at + len(name)], cut[[at, at + len(name)]] = False, True
            low[at:at + len(name)], kinds[at] = data[at:at + len(name)], OTHER
            at = text.find(name, at + len(name))
    edges = np.flatnonzero(cut)
    starts, lengths = edges[:-1], np.diff(edges)
    held = np.bitwise_or.reduceat(np.uint8(1) << kinds, starts)
    filled = held != 1 << SPACE
    simple = (held & 1 << OTHER == 0) & (held & (1 << APOSTROPHE | 1 << LETTER) != 1 << APOSTROPHE | 1 << LETTER)
    return low, starts[filled], lengths[filled], simple[filled]


class PairMerger:
    """Merges the bytes of many short units at once, best pair first, as the vocabulary ranks them."""

    NONE = np.int32(2**31 - 1)  # the rank of two symbols that don't merge

    def __init__(self, model: dict):
        ids, end = model["vocab"], model["end_of_word_suffix"]
        inner, last = (np.array([ids[b + tail] for b in byte_symbols()], np.int64) for tail in ("", end))
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.missing = max(ids.values()) + 1
        self.size = np.int64(self.missing + 1)
        keys = np.array([ids[a] for a, _ in pairs], np.int64) * self.size + np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        # A hash table with open places holds the rank of each pair.
        self.bits = max(len(keys).bit_length() + 2, 4)
        self.keys = np.full((1 << self.bits) + 64, -1, np.int64)
        self.ranks = np.full(len(self.keys), self.NONE, np.int32)
        waiting, slots = np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[waiting[free]]
            placed = self.keys[slots] == keys[waiting]
            self.ranks[slots[placed]] = waiting[placed]
            waiting, slots = waiting[~placed], slots[~placed] + 1
        # Each byte's symbol within a unit (0 to 255) and at its end (256 to 511), and how two of them rank.
        self.first = np.concatenate([inner, last])
        self.first_ranks = self._rank(inner[:, None] * self.size + self.first).ravel()

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def _rank(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair, given as first symbol times ``size`` plus second."""
        shape, keys = keys.shape, keys.ravel()
        slots = self._slots(keys)
        held = self.keys[slots]
        ranks = self.ranks[slots]
        again = np.flatnonzero(held != keys)
        ranks[again] = self.NONE
        again = again[held[again] != -1]
        while len(again):
            slots[again] += 1
            held = self.keys[slots[again]]
            same = held == keys[again]
            ranks[again[same]] = self.ranks[slots[again[same]]]
            again = again[~same & (held != -1)]
        return ranks.reshape(shape)

    def __call__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the units one after another, and how many each has. A unit is one word of
        letters, one digit or one run of marks, in lower case.

        Symbols stay where their first byte was and know their neighbours. Every round merges
        one pair of each unit that still has one. The last column stands for no neighbour.
        """
        n, width = len(starts), int(lengths.max(initial=0)) + 1
        place, lengths = np.arange(width, dtype=np.int16), lengths.astype(np.int16)[:, None]
        there = place < lengths
        bytes_ = data[np.minimum(starts[:, None] + place, len(data) - 1)].astype(np.int32)
        bytes_[np.arange(n), lengths[:, 0] - 1] += 256
        symbols = np.where(there, self.first[bytes_], self.missing).ravel()
        ranks = np.full((n, width), self.NONE, np.int32)
        ranks[:, :-1] = np.where(there[:, 1:], self.first_ranks[np.minimum(bytes_[:, :-1], 255) * 512 + bytes_[:, 1:]], self.NONE)
        after = np.where(place + 1 < lengths, place + 1, np.int16(width - 1)).ravel()
        before = np.tile(np.roll(place, 1), n)
        before[::width] = width - 1
        flat, there, rows = ranks.ravel(), there.ravel(), np.arange(n)
        while True:
            open_ranks = ranks if len(rows) == n else ranks[rows]
            at = open_ranks.argmin(axis=1)
            best = open_ranks[np.arange(len(rows)), at]
            going = best != self.NONE
            rows, at, best = rows[going], at[going], best[going]
            if not len(rows):
                return symbols[there], there.reshape(n, width).sum(axis=1)
            row = rows * width
            left = row + at
            gone = row + after[left]
            right, earlier = row + after[gone], row + before[left]
            symbols[left] = self.merged[best]
            there[gone], flat[gone] = False, self.NONE
            after[left], before[right] = after[gone], at
            keys = np.concatenate([symbols[left] * self.size + symbols[right], symbols[earlier] * self.size + symbols[left]])
            flat[np.concatenate([left, earlier])] = self._rank(keys)


class Encoder:
    """Token ids of texts by the tokenizer file at ``path``, with a compiled word list if there
    is one."""

    def __init__(self, path: str, lexicon: np.ndarray | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.merge = PairMerger(content["model"])
        self.special = [token["content"].encode() for token in content["added_tokens"]]
        names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        spelled = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.spelling, self.spelled = np.frombuffer(b"".join(spelled), np.uint8), np.array([len(x) for x in spelled])
        self.spelling_starts = np.cumsum(self.spelled) - self.spelled
        self.known: dict[bytes, list[int]] = {}
        parts = [np.zeros(256, np.int64), np.zeros((2, 1), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)]
        if lexicon is not None:
            states, width, words = lexicon[:3].tolist()
            parts = np.split(lexicon[3:], np.cumsum([256, states * width, words + 1]))
            parts[1] = parts[1].reshape(states, width)
        self.columns, self.table, self.word_starts, self.word_ids = parts

    @classmethod
    def shared(cls, path: str, lexicon: str | None = None) -> Encoder:
        """One encoder for all tasks that a Python worker runs; ``lexicon`` is the name of a file
        that was sent to the executors, and is mapped into memory."""
        kept = getattr(cls, "_kept", None)
        if kept is None or kept[0] != (path, lexicon):
            words = np.memmap(SparkFiles.get(lexicon), np.int64, "r") if lexicon else None
            kept = cls._kept = (path, lexicon), cls(path, words)
        return kept[1]

    def _look_up(self, unit: bytes) -> list[int]:
        """Ids of a long or unusual unit, by the tokenizer itself."""
        if unit not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[unit] = self.tokenizer.encode(unit.decode(), add_special_tokens=False).ids
        return self.known[unit]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that begin at ``offsets`` (end appended), and where each text's
        ids begin, with their number appended."""
        data, starts, lengths, simple = units(data, offsets, self.special)
        place = places(self.columns, self.table, data, starts, lengths)
        listed, new = np.flatnonzero(place >= 0), place < 0
        counts = np.zeros(len(starts), np.int64)
        counts[listed] = self.word_starts[place[listed] + 1] - self.word_starts[place[listed]]
        found = [(listed, self.word_ids[stretches(self.word_starts[place[listed]], counts[listed])])]
        short = np.flatnonzero(new & simple & (lengths <= LONGEST))
        short = short[np.argsort(lengths[short], kind="stable")]
        for first in range(0, len(short), MERGED_AT_ONCE):
            some = short[first:first + MERGED_AT_ONCE]
            ids, counts[some] = self.merge(data, starts[some], lengths[some])
            found.append((some, ids))
        rest = np.flatnonzero(new & ~(simple & (lengths <= LONGEST)))
        if len(rest):
            text = data.tobytes()
            ids = [self._look_up(text[a:a + n]) for a, n in zip(starts[rest].tolist(), lengths[rest].tolist())]
            counts[rest] = [len(x) for x in ids]
            found.append((rest, np.array([i for x in ids for i in x], np.int64)))
        ends = np.cumsum(counts)
        out = np.zeros(ends[-1] if len(ends) else 0, "<u4")
        for some, ids in found:
            out[stretches(ends[some] - counts[some], counts[some])] = ids
        return out, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the texts whose ids begin at ``first`` (number of ids appended), and
        where each text begins and ends. The vocabulary's tokens are joined by spaces."""
        lengths = self.spelled[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        spaces = ends[first[1:]] - 1  # the space after each text's last token goes
        text = self.spelling[stretches(self.spelling_starts[ids], lengths)]
        return np.delete(text, spaces[np.diff(first) > 0]), ends[first] - np.concatenate([[0], np.cumsum(np.diff(first) > 0)])


def _frequent_units(batches: Iterable[pa.RecordBatch], special: list[bytes], limit: int) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in chunks(batches, limit=COUNTED_BYTES):
        low, starts, lengths, _ = units(data, offsets, special)
        starts, lengths = starts[lengths <= LONGEST], lengths[lengths <= LONGEST]
        text = low[stretches(starts, lengths)]
        edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        counts = pc.value_counts(pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(text)]))
        n = counts.field("counts").to_numpy()
        most = np.flatnonzero(n > 1)
        most = most[np.argsort(-n[most], kind="stable")][:limit]
        yield pa.record_batch({"unit": counts.field("values").take(pa.array(most)), "n": pa.array(n[most])})


def compile_lexicon(docs: DataFrame, tokenizer: str, text_col: str = "text", limit: int = LEXICON_WORDS) -> str:
    """Compile the most frequent units of all texts, ``limit`` at most, and send them to the
    executors. Returns the name of the file, for ``encode``.

    Each stretch of text adds the counts of its ``limit`` most frequent units, if they repeat in
    it. The driver gets only those above a frequency that leaves no more than ``limit``.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer)
    special, path = encoder.special, new_work_dir(spark, "frequent-words")
    (docs.select(F.col(text_col).alias("text")).mapInArrow(lambda rows: _frequent_units(rows, special, limit), "unit binary, n bigint")
     .groupBy("unit").agg(F.sum("n").alias("n")).withColumn("step", F.floor(8 * F.log2("n")).cast("int")).write.parquet(path))
    counts = spark.read.parquet(path)
    least, total = None, 0
    for step, n in sorted(map(tuple, counts.groupBy("step").count().collect()), reverse=True):
        total += n
        if total > limit:
            break
        least = step
    words = [] if least is None else sorted(bytes(row["unit"]) for row in counts.where(F.col("step") >= least).select("unit").collect())
    columns, table = compile_words(words)
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    ids, first = encoder(np.frombuffer(b"".join(words), np.uint8), offsets.astype(np.int64))
    content = np.concatenate([[len(table), table.shape[1], len(words)], columns, table.ravel(), first, ids.astype(np.int64)]).astype(np.int64)
    name = f"words-{uuid.uuid4().hex}"
    _write_file(spark, f"{path}-compiled/{name}", content.tobytes())
    spark.sparkContext.addFile(f"{path}-compiled/{name}")
    return name


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """One file in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(content)
    out.close()


def _with(df: DataFrame, name: str, kind: str) -> StructType:
    if name in df.columns:
        raise ValueError(f"there already is a column {name}; drop or rename it")
    return StructType([*df.schema.fields]).add(name, kind)


def encode(docs: DataFrame, tokenizer: str, lexicon: str | None = None, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Rows of ``docs`` with the token ids of each whole text as little-endian 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer file on every executor. A null text has no ids.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(tokenizer, lexicon)
        for rows, data, offsets in chunks(batches, text_col, ENCODED_BYTES):
            ids, first = encoder(data, offsets)
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(4 * first), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*rows.columns, column.cast(pa.binary())], [*rows.schema.names, ids_col])

    return docs.mapInArrow(run, _with(docs, ids_col, "binary"))


def decode(rows: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Rows with the text that the tokenizer makes of their ids (none: empty)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(tokenizer)
        for some, data, offsets in chunks(batches, ids_col, ENCODED_BYTES):
            text, first = encoder.decode(data.view("<u4"), offsets // 4)
            column = pa.LargeStringArray.from_buffers(len(some), pa.py_buffer(first), pa.py_buffer(text))
            yield pa.RecordBatch.from_arrays([*some.columns, column.cast(pa.string())], [*some.schema.names, text_col])

    return rows.mapInArrow(run, _with(rows, text_col, "string"))
