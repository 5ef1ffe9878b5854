"""How quality filters act together: what each one removes alone, first, last, or in vain.

Documents are counted by part and by the filters that they fail, which gives each part a
table of 2 x 2 x ... cells, one axis a filter. Every order of the filters is then answered from
these few counts: at each step an axis is held at passing, at failing, or summed over, and the
texts are never read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textbytes import chunks, mix, per_text, word_hashes, word_spans
from quarry.session import new_work_dir

#: A: under 200 words; B: fewer than half of the words differ; C: over 2 % of the characters are
#: capitals A to Z; D: holds a character of ``MARKS``; E: the text of an earlier document.
FILTERS = "ABCDE"
MARKS = b"#$%&*|"

_STEP = np.uint64(0xD6E8FEB86659FD93)
_MARK = np.isin(np.arange(256), list(MARKS))
_CAPITAL = np.isin(np.arange(256), range(65, 91))


def own_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which of the filters A to D each text fails, as bits from 1 on."""
    starts, _, first = word_spans(data, offsets)
    words, text = np.diff(first), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    keys = mix(word_hashes(data, starts) + text.astype(np.uint64) * _STEP)
    distinct = np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=len(words))
    failed = [words < 200, 100 * distinct < 50 * words,
              100 * per_text(_CAPITAL[data], offsets) > 2 * per_text((data & 0xC0) != 0x80, offsets),
              per_text(_MARK[data], offsets) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def _examine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        text = data.tobytes()
        digests = [hashlib.sha256(text[a:b]).digest() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        yield pa.record_batch({"id": rows.column("id"), "part": rows.column("part"), "failed": own_failures(data, offsets),
                               "digest": pa.array(digests, pa.binary())})


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """Documents by ``part`` and by the filters they ``failed`` (bits from 1 on, in the order of
    ``FILTERS``): their number ``documents``, and how many of them are labelled ``good`` and ``toxic``.

    A null text is empty and a null part is ``''``. Of rows with equal texts, all but the one
    with the smallest id fail E; if that id is repeated, one of its rows counts as the first.
    Documents without a label are neither good nor toxic. Texts are read once; what is compared
    and joined afterwards is one short row each, and equal texts are reduced before they are sent.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "failures")
    id_type = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.col(text_col).alias("text"))
     .mapInArrow(_examine, f"id {id_type}, part string, failed int, digest binary").write.parquet(path))
    labelled = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
                .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = (spark.read.parquet(path).join(labelled, "id", "left")
            .withColumn("good", F.coalesce("good", F.lit(False))).withColumn("toxic", F.coalesce("toxic", F.lit(False))))
    kind = ["part", "failed", "good", "toxic"]
    firsts = rows.groupBy("digest").agg(F.min(F.struct("id", *kind)).alias("first")).select("first.*")
    repeated = 1 << len(FILTERS) - 1
    # All rows count as repeated at first; the first of each text is then moved.
    cells = (rows.select(*kind, F.lit(repeated).alias("again"), F.lit(1).alias("n"))
             .unionByName(firsts.select(*kind, F.explode(F.array(F.struct(F.lit(repeated).alias("again"), F.lit(-1).alias("n")),
                                                                 F.struct(F.lit(0).alias("again"), F.lit(1).alias("n")))).alias("moved"))
                          .select(*kind, "moved.*")))
    return (cells.groupBy("part", (F.col("failed") + F.col("again")).alias("failed"))
            .agg(F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


PASS, FAIL, ALL = [1, 0], [0, 1], [1, 1]


def contract(counts: np.ndarray, choices: list[list[list[int]]]) -> np.ndarray:
    """Sums over the cells of ``counts`` (measures, then an axis of 2 for each filter): for each
    choice of PASS, FAIL or ALL along every axis, one number per measure."""
    axes = np.array(choices).transpose(1, 0, 2)
    n = counts.ndim - 1
    operands = [x for i in range(n) for x in (axes[i], [n + 1, i])]
    return np.einsum(counts, [n, *range(n)], *operands, [n, n + 1])


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order of the filters, per part.

    ``counts`` is the table of ``count_failures``. Columns: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing no other), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``: what
    the filter removes, summed over all orders.
    """
    n = len(filters)
    steps = [(order, step) for order in permutations(range(n)) for step in range(n)]

    def choices(own, earlier, later):
        return [[own if i == order[step] else earlier if i in order[:step] else later for i in range(n)] for order, step in steps]

    kept, removed = choices(PASS, PASS, ALL), choices(FAIL, PASS, ALL)
    failing, alone = choices(FAIL, ALL, ALL), choices(FAIL, PASS, PASS)
    own = np.array([order[step] for order, step in steps])
    names = ["".join(filters[i] for i in order) for order, _ in steps]

    def answer(rows: pa.Table) -> pa.Table:
        table = np.zeros((3, 1 << n), np.int64)
        table[:, rows.column("failed").to_numpy()] = [rows.column(c).to_numpy() for c in ("documents", "good", "toxic")]
        # The last filter has the highest bit, so it comes first among the axes.
        table = table.reshape(3, *[2] * n).transpose(0, *range(n, 0, -1))
        lost, good, toxic = contract(table, removed)
        return pa.table({
            "part": pa.array([rows.column("part")[0].as_py()] * len(steps)), "filter_order": names,
            "step": pa.array([step + 1 for _, step in steps], pa.int32()), "kept": contract(table[:1], kept)[0], "removed": lost,
            "redundant": contract(table[:1], failing)[0] - lost, "unique_fails": contract(table[:1], alone)[0],
            "good_lost": good, "toxic_lost": toxic, "shapley": np.bincount(own, lost, n).astype(np.int64)[own]})

    columns = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
               "good_lost bigint, toxic_lost bigint, shapley bigint")
    return counts.groupBy("part").applyInArrow(answer, columns)
