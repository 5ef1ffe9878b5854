"""Packing tokenised documents into training sequences of a fixed length.

Best two fit: a sequence is filled greedily with the longest documents that still fit. If a
gap remains, its smallest document gives way to two unpacked ones that fill the larger gap
better. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quarry.llm import bpe
from quarry.llm.textbytes import chunks
from quarry.session import new_work_dir

SEQUENCE = 2048
PIECES_PER_TASK = 50_000
TOKENIZED_BYTES = 1 << 20


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE,
             end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of all texts: id, ``piece`` (from 0), ``start`` (the text's tokens before it),
    ``length``, ``ids_crc32`` and, if asked for, the ``ids`` as 32-bit little-endian bytes.

    ``tokenizer`` is the path of a tokenizer file on every executor. A text ends with
    ``end_id``; a null text is empty. Texts of over ``length`` tokens are cut there.
    """
    frequent = bpe.compile_lexicon(docs, tokenizer, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe.Encoder.shared(tokenizer, frequent)
        for rows, data, offsets in chunks(batches, limit=TOKENIZED_BYTES):
            ids, first = encode(data, offsets)
            ids = np.insert(ids, first[1:], end_id)
            sizes = np.diff(first) + 1
            pieces = -(-sizes // length)
            doc, piece = np.repeat(np.arange(len(sizes)), pieces), bpe.stretches(np.zeros_like(pieces), pieces)
            start = piece * length
            size = np.minimum(sizes[doc] - start, length)
            at = (first[:-1] + np.arange(len(sizes)))[doc] + start
            own = [ids[a:a + n].tobytes() for a, n in zip(at.tolist(), size.tolist())]
            columns = {"id": rows.column("id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()), "start": start,
                       "length": size, "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64())}
            yield pa.record_batch(columns | ({"ids": pa.array(own, pa.binary())} if with_ids else {}))

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, columns).withColumnRenamed("id", id_col)


def best_two_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths`` (each 1 to ``capacity``), none above ``capacity``."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    there = sum(1 << n for n in waiting)  # bit n: a document of n tokens waits

    def take(n: int) -> int:
        nonlocal there
        i = waiting[n].pop()
        if not waiting[n]:
            there ^= 1 << n
        return i

    def largest(most: int) -> int:
        return (there & (2 << most) - 1).bit_length() - 1 if most > 0 else 0

    bins = []
    while there:
        sizes, own, gap = [], [], capacity
        while gap and (n := max(largest(gap), 0)):
            sizes.append(n)
            own.append(take(n))
            gap -= n
        if gap and len(own) > 1 and there:
            out, room = sizes[-1], gap + sizes[-1]  # filled in falling order: the last is the smallest
            best, pair = out, None
            a = largest(room - 1)
            while a > 0 and 2 * a > best and best < room:
                b = largest(min(room - a, a))
                if b == a and len(waiting[a]) < 2:
                    b = largest(a - 1)
                if b > 0 and a + b > best:
                    best, pair = a + b, (a, b)
                a = largest(a - 1)
            if pair:
                back = own.pop()
                own += [take(pair[0]), take(pair[1])]
                waiting[out].append(back)
                there |= 1 << out
        bins.append(own)
    return bins


def pack(pieces: DataFrame, length: int = SEQUENCE, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` (any columns, with ``length``) with the ``sequence_id`` and ``offset`` of each.

    Pieces are dealt to tasks by hash, so each task packs a fair mix of lengths; it leaves at
    most a few sequences partly empty among thousands.
    """
    if taken := {"sequence_id", "offset", "__task"} & set(pieces.columns):
        raise ValueError(f"pieces has the columns {taken}; drop or rename them")
    spark = pieces.sparkSession
    path = new_work_dir(spark, "pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    tasks = 1 + pieces.count() // pieces_per_task

    def place(rows: pa.Table) -> pa.Table:
        sizes = rows.column("length").to_numpy()
        bins = best_two_fit(sizes.tolist(), length)
        order, filled = np.concatenate(bins), np.array([len(b) for b in bins])
        ends = np.cumsum(sizes[order])
        begin = (ends - sizes[order])[np.cumsum(filled) - filled]
        number = (rows.column("__task")[0].as_py() << 32) + np.repeat(np.arange(len(bins)), filled)
        return (rows.drop_columns("__task").take(pa.array(order)).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(ends - sizes[order] - np.repeat(begin, filled))))

    task = F.pmod(F.xxhash64(*(c for c in pieces.columns if c != "ids")), F.lit(tasks))
    schema = StructType(list(pieces.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())
    return pieces.withColumn("__task", task).groupBy("__task").applyInArrow(place, schema)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
