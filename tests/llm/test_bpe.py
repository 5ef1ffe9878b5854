"""Encoding and decoding against the tokenizers library, and the word automaton against a plain list."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe, packing, queries
from quarry.llm.lexicon import compile_words, places

# Letters that change when lower-cased or composed, marks of all kinds, and several white spaces.
CHARACTERS = [*"aAbBzZ  \n\t09'',.<|>!-éÉèßŒŁıİÅΣσς", "ſ", "̸", "́", "Å", "漢", "字", "ह", "🙂", "\xa0", "\x85", "\x1c", "\0", "ǅ", "'s", "'LL"]
SPECIAL = ["a<|endoftext|>b <|EndOfText|> <|startoftext|>", "DON'T we'LL ''s '' 's", "x" * 5_000, "no spaces" * 900, "", None]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return SPECIAL + ["".join(pick.choices(CHARACTERS, k=pick.randrange(60))) for _ in range(4_000)]


def test_places_in_a_word_list():
    pick = random.Random(1)
    words = sorted({bytes(pick.choices(b"abcd", k=pick.randrange(1, 9))) for _ in range(3_000)})
    columns, table = compile_words(words)
    assert len(table) < len({w[:i] for w in words for i in range(len(w) + 1)}) / 2  # endings are shared
    asked = words + [bytes(pick.choices(b"abcde", k=pick.randrange(1, 12))) for _ in range(3_000)]
    lengths = np.array([len(w) for w in asked])
    got = places(columns, table, np.frombuffer(b"".join(asked), np.uint8), np.cumsum(lengths) - lengths, lengths)
    known = {w: i for i, w in enumerate(words)}
    assert got.tolist() == [known.get(w, -1) for w in asked]
    assert places(*compile_words([]), np.frombuffer(b"ab", np.uint8), np.array([0]), np.array([2])).tolist() == [-1]


@pytest.mark.parametrize("compiled", [False, True])
def test_same_ids_and_text_as_the_library(spark, texts, compiled):
    path = packing.default_tokenizer()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    words = bpe.compile_lexicon(docs, path, limit=300) if compiled else None
    found = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, path, words), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_empty_table_and_taken_column_names(spark):
    path = packing.default_tokenizer()
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(none, path, bpe.compile_lexicon(none, path)).count() == 0
    with pytest.raises(ValueError):
        bpe.encode(none.withColumnRenamed("doc_id", "ids"), path)


def test_digests_of_whole_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_file(packing.default_tokenizer())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.encoded_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
