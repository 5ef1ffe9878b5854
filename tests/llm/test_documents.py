"""Operators on whole documents against plain Python. Texts are made up; some are odd on purpose."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_id, language_model, packing, quality, repeats
from quarry.llm.suffixes import repeated_prefixes, suffix_order
from quarry.session import new_work_dir

rng = np.random.default_rng(11)
PASSAGE = " ".join(f"shared{i}" for i in range(70))
ODD = [None, "", " \n\t ", "a", "É x\x1cy", "line one\nline one\n\nline one \nline one", "🙂" * 30, "to be " * 300,
       "#$ " * 40, f"begins {PASSAGE} ends here", f"other {PASSAGE}", PASSAGE, PASSAGE, "x" * 5000, "ab" * 900,
       " ".join(f"w{i}" for i in rng.integers(0, 5000, 20_000))]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en") for i, t in enumerate(ODD)] + [(None, "no id", "en"), (3, "a", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).cache()


def windows(words, n):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def test_quality_counts(spark, odd):
    labels = spark.createDataFrame([(15, 1), (15, 1), (8, 0), (None, 1)], "doc_id long, quality int")
    ratios = quality.ngram_ratios(odd, quality.trusted_ids(labels))
    found = quality.with_verdict(quality.measure(odd, ratios)).collect()
    assert len(found) == len(ODD) + 2
    for r in found:
        data = (r["text"] or "").encode()
        words, lines = data.split(), [x for x in data.split(b"\n") if x.split()]
        again = {w for w, n in Counter(windows(words, 8)).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows(words, 8)) if w in again for k in range(8)}
        assert r["n_words"] == len(words) and r["word_chars"] == sum(len(w.decode(errors="replace")) for w in words)
        assert r["n_symbols"] == sum(data.count(c) for c in b"#*$%&|<>".decode().encode().split() or []) + sum(
            chr(c) in "#*$%&|<>" for c in data)
        assert r["n_dup_lines"] == len(lines) - len(set(lines)) and r["n_repeat_words"] == len(covered)
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert not quality.ngram_ratios(odd.limit(0), quality.trusted_ids(labels.limit(0))).any()


def without_repeats(texts):
    """What is left of (id, bytes), by comparing all windows of 400 bytes."""
    count = Counter(w for _, t in texts for w in windows(t, 400))
    want = Counter()
    for doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i, w in enumerate(windows(text, 400)):
            if count[w] > 1:
                gone[i:i + 400] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        want[doc, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    return want


def test_repeats_like_brute_force(odd):
    want = without_repeats([(r["doc_id"], (r["text"] or "").encode()) for r in odd.collect()])
    assert Counter(map(tuple, repeats.remove_repeats(odd.select("doc_id", "text")).collect())) == want
    assert repeats.remove_repeats(odd.select("doc_id", "text").limit(0)).count() == 0


def test_no_task_gathers_a_common_passage(spark, monkeypatch):
    def small_only(batches, length, match=repeats._match_windows):
        for table in repeats._whole_runs(batches, "anchor"):
            sizes = Counter()
            for anchor, part in zip(table.column("anchor").to_pylist(), table.column("part").to_pylist()):
                sizes[anchor] += len(part)
            assert max(sizes.values(), default=0) <= 4000
            yield from match(table.to_batches(), length)

    monkeypatch.setattr(repeats, "LONGEST", 4000)
    monkeypatch.setattr(repeats, "_match_windows", small_only)
    own = lambda: " ".join(f"é{i}" for i in rng.integers(0, 10**6, 60))
    texts = [f"{own()} {PASSAGE} {own()}" for _ in range(40)] + [f"{own()} {PASSAGE[50:520]} {own()}" for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = Counter(map(tuple, repeats.remove_repeats(docs).collect()))
    assert found == without_repeats([(i, t.encode()) for i, t in enumerate(texts)])


def test_common_anchors_are_matched_without_sorting(spark):
    parts = [bytes(rng.integers(97, 99, 60).tolist()) + b"c" * 30 for _ in range(20)]
    rows = spark.createDataFrame([(i, 5, False, p) for i, p in enumerate(parts)], "text_key long, first int, known boolean, part binary")
    found = {(r["text_key"], i - 5) for r in repeats._common_repeats(rows, new_work_dir(spark, "test-again"), 12).collect()
             for i in range(r["first"], r["last"] + 1)}
    assert [x.tolist() for x in repeats._sorted_repeats(parts, 12)] == [[(k, i) in found for i in range(79)] for k in range(20)]


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_order(letters):
    for n in [*range(12), 100, 301]:
        text = rng.integers(1, letters + 1, n)
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())
    data = np.frombuffer(b"abcabcabxabcab", np.uint8)
    assert repeated_prefixes(data, np.arange(10), 5).tolist() == [i in (0, 3, 9) and data[i:i + 5].tobytes() == b"abcab" for i in range(10)]


def test_tokens_and_sequences(spark, odd):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.tokenize(odd, path, with_ids=True), pieces_per_task=20).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(ODD)}
    for doc, want in ids.items():
        own = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["piece"])
        if doc != 3:  # that id occurs twice
            assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == want
            assert [r["start"] for r in own] == list(range(0, len(want), 2048))
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == len(r["ids"]) // 4 for r in own)
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048
    assert packing.pack(packing.tokenize(odd.limit(0), path)).count() == 0


def test_two_documents_replace_a_small_one():
    lengths = [60, 35, 20, 19, 1]
    bins = packing.best_two_fit(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(5)) and all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert packing.best_two_fit([50, 30, 25, 24], 100)[0] == [0, 2, 3]  # 30 gives way to 25 and 24
    sizes = rng.integers(1, 2049, 4000).tolist()
    assert len(packing.best_two_fit(sizes, 2048)) <= 1.01 * math.ceil(sum(sizes) / 2048)


SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ber tz".split(), "ру": "ва ло ми ту ре".split()}


def made_up(lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_languages(spark):
    rows = [(made_up(lang, 30), lang) for lang in SYLLABLES for _ in range(30)] + [("unlabelled", None), (None, "aa")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = {lang: made_up(lang, 20) for lang in SYLLABLES} | {
        "mixed": made_up("aa", 30) + " " + made_up("bb", 10), "null": None, "none": "12 -- 🙂 !", "empty": ""}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r["name"]: r for r in language_id.identify(docs, model).collect()}
    for lang in SYLLABLES:
        assert (found[lang]["lang_pred"], found[lang]["lang_score"]) == (lang, 1.0)
    assert [(s["lang"], s["start"], s["end"]) for s in found["mixed"]["lang_spans"]] == [("aa", 0, 30), ("bb", 30, 40)]
    assert all((found[n]["lang_pred"], found[n]["lang_score"]) == ("und", 0) for n in ("null", "none", "empty"))
    nothing = language_id.train(docs.limit(0).withColumn("lang", F.lit("x")))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_best_path():
    scores, first = rng.normal(0, 3, (40, 3)), np.array([0, 1, 7, 7, 15, 40])
    path = language_id.best_path(scores, first, 2.0)
    value = lambda p, a: sum(scores[a + i, s] for i, s in enumerate(p)) - 2.0 * sum(x != y for x, y in zip(p, p[1:]))
    for a, b in zip(first[:-1], first[1:]):
        best = [(s, [i]) for i, s in enumerate(scores[a])] if b > a else []
        for t in range(a + 1, b):
            best = [max((v - 2.0 * (p[-1] != i) + scores[t, i], p + [i]) for v, p in best) for i in range(3)]
        if b > a:
            assert value(path[a:b].tolist(), a) == pytest.approx(max(best)[0])


def test_language_model(spark, odd):
    texts = [made_up(lang, 40) for lang in ("aa", "bb") for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i % 7 == 2) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    path = new_work_dir(spark, "test-counts")
    language_model.count_words(docs.where("NOT held")).write.parquet(path)
    counts = spark.read.parquet(path)
    model = language_model.train(docs.where("NOT held"), counts)
    assert np.allclose(np.exp(model.log_probabilities()).sum(axis=1), 1, atol=1e-3)
    seen = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*t.encode().lower().split(), None])
    extra = docs.union(odd.select("doc_id", "text", F.lit(None).cast("boolean")))
    gain = []
    for r, in_test in ((r, r["held"]) for r in language_model.score_texts(extra.withColumn("copy", F.col("text")), model, counts).collect()):
        words = [*(r["copy"] or "").encode().lower().split(), None]
        base = sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in seen for w in words)) and r["base_score"] == pytest.approx(base)
        gain += [r["score"] - r["base_score"]] if in_test else []
    assert np.mean(gain) > 0 and all(map(math.isfinite, gain))


def test_model_grows_and_little_reaches_the_driver(spark):
    sizes = [language_model.model_size(n) for n in (0, 10**7, 10**9, 10**11)]
    assert sizes == sorted(set(sizes))
    counts = spark.range(0, 60_000, numPartitions=200).select(
        F.col("id").alias("word"), F.lit(0).alias("class"), (60_000 / (F.col("id") + 1)).cast("long").alias("n"))
    found = language_model.frequent_words(counts, 1_000)
    assert 900 < len(found) <= 1_000 and found["word"].tolist() == list(range(len(found)))


def test_pipeline(spark, odd):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = odd.withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
        path = new_work_dir(spark, "test-stage")
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() > 0 and (name == "packing" or docs.columns == columns)


def test_each_text_is_judged_on_its_own(spark):
    """The same verdicts and languages whichever texts share a task, short ones too."""
    rows = [(i, made_up(lang, n), lang) for i, (lang, n) in enumerate((lang, n) for lang in SYLLABLES for n in (1, 2, 21, 22, 25, 40) for _ in range(12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id % 5 = 0").select("doc_id")
    found = []
    for parts in (1, 40):
        dealt = docs.repartition(parts, "text")
        measured = quality.measure(dealt, quality.ngram_ratios(dealt, trusted)).select("doc_id", F.round("trust_ratio", 9)).collect()
        langs = language_id.identify(dealt.drop("lang"), language_id.train(dealt)).select("doc_id", "lang_pred", "lang_score").collect()
        found.append((sorted(map(tuple, measured)), sorted(map(tuple, langs))))
    assert found[0] == found[1]
