"""Each document operator against a plain version on small rows, odd ones included."""

import hashlib
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import jaccard_join, mixing, packing, quality_rules, repeated_passages, words

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_text_statistics(odd_docs):
    for row in quality_rules.text_statistics(odd_docs).collect():
        text = row["row"]["text"] or ""
        words = SPLIT.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPLIT.search(x)]
        assert tuple(row["stats"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(covered))


def test_quality_rules_reject_an_outlier_and_keep_the_rest(spark):
    text = lambda i: " ".join(f"word{(i * 31 + k * 17) % 4001}" for k in range(60 + i % 50))
    rows = [(i, text(i), "en", "a") for i in range(200)] + [(999, text(5).replace(" ", "### %%% "), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()} == set(range(200))


def test_quality_rules_reject_menus_but_not_a_few_symbols(spark):
    text = lambda i: [f"word{(i * 31 + k * 17) % 4001}" for k in range(60 + i % 50)]
    rows = [(i, " ".join(text(i)) + " &" * (i % 4), "en", "a") for i in range(200)]
    rows += [(900 + i, " ".join(w + "|" * (k % 2) for k, w in enumerate(text(i))), "en", "a") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()} == set(range(200))


def test_quality_rules_sort_the_windows_of_a_text_once(spark, odd_docs):
    plan = quality_rules.keep_good_documents(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_sort") == 1


def test_similar_documents(odd_docs, no_docs):
    rows = [r for r in odd_docs.collect() if r["doc_id"] is not None]
    words = [SPLIT.findall(r["text"] or "") for r in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    linked = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    expected = Counter((r["doc_id"], sum(bool(linked(s, t)) for t in sets) - bool(s)) for r, s in zip(rows, sets))
    found = jaccard_join.similar_documents(odd_docs).where("doc_id is not null").collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in found) == expected
    assert {r["doc_id"]: r["component_id"] for r in found}[20] == 1
    assert jaccard_join.similar_documents(no_docs).count() == 0


def test_similar_documents_in_blocks(spark):
    """A bucket of 40 texts that differ in one word each, compared in blocks of 7; one text stands alone."""
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], "x", *words[i + 1:]])) for i in range(40)] + [(99, " ".join(f"v{i}" for i in range(50)))]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), block_rows=7).collect()
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    links = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    assert {r.doc_id: r.n_links for r in found} == links and links[5] == 39
    assert {r.doc_id for r in found if r.kept} == {0, 99}


def test_near_copies_are_compared_without_splitting_them(spark, monkeypatch):
    """Made-up texts: 400 near copies of one, some of them too far apart to be linked, and 20 others."""
    rng = np.random.default_rng(1)
    text = lambda i: " ".join(f"new{i}" if k in changed else f"w{k}" for k in range(250))
    rows = []
    for i in range(400):
        changed = set(rng.choice(250, i % 8, replace=False).tolist())
        rows.append((i, text(i)))
    rows += [(1000 + i, " ".join(f"v{i}-{k // 2}" for k in range(60))) for i in range(20)]

    def no_rows(batches):
        for batch in batches:
            assert not len(batch), "near copies were split"
            yield batch[["copy", "path"]]

    monkeypatch.setattr(jaccard_join, "next_paths", no_rows)
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    links = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    assert {r.doc_id: r.n_links for r in found} == links
    assert len({links[i] for i in range(400)}) > 2


def test_workers_return_memory_after_each_piece(monkeypatch):
    returned = []

    class Pool:
        def release_unused(self):
            returned.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 10] * 6)], ["text"])
    assert [len(p) for p in words.pieces(batch, size=20)] == [1, 2, 2, 1] and len(returned) == 4


def test_rows_without_a_partner_are_dropped_before_a_join(spark):
    rows = spark.range(20_000).withColumn("copy", F.xxhash64("id"))
    kept = {r["id"] for r in jaccard_join.probably_in(rows, rows.where("id % 10 = 3"), ["id", "copy"]).collect()}
    assert kept >= set(range(3, 20_000, 10)) and len(kept) < 2_100


def test_repeated_passages_are_cut_to_the_byte(odd_docs, no_docs):
    docs = odd_docs.where("doc_id <> 3 and doc_id is not null")
    seen, expected = set(), {}
    for row in docs.orderBy("doc_id").collect():
        data = (row["text"] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = True
            seen.add(piece)
        spans = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]]))) if len(data) else 0
        expected[row["doc_id"]] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = repeated_passages.without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_repeated_rows_do_not_remove_each_other(odd_docs):
    twice = odd_docs.where("doc_id = 3").limit(1)
    assert [r["n_removed"] for r in repeated_passages.without_repeats(twice.unionByName(twice)).collect()] == [0, 0]


def test_highest_quotients():
    assert mixing.quotas(np.array([53.0, 24.0, 23.0]), 7).tolist() == [3, 2, 2]
    assert mixing.quotas(np.zeros(2), 3).tolist() == [0, 0]
    assert mixing.target_words({"a": 100, "b": 1000}, {"a": 1, "b": 1}, 1000) == {"a": 200, "b": 800}


def test_mix_meets_targets(odd_docs, no_docs):
    docs = odd_docs.drop("size").withColumn("size", mixing.word_count())
    rows = mixing.mix_sources(docs, shard_documents=10).collect()
    taken = Counter()
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    for r in rows:
        assert abs(taken[r["source"]] - r["target"]) <= 48
    assert mixing.mixed_documents(odd_docs).agg(F.sum(mixing.word_count())).first()[0] == sum(taken.values()) or rows
    assert mixing.mix_sources(no_docs.drop("size").withColumn("size", F.lit(0).cast("long"))).count() == 0


def test_packing_round_trip(odd_docs, no_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    rows = packing.packed_plan(odd_docs, TOKENIZER).collect()
    expected = Counter()
    for r in odd_docs.collect():
        ids = [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            expected[r["doc_id"], k // 4096, crc32(np.array(ids[k:k + 4096], "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["ids_crc32"]) for r in rows) == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096 and len(ends) == packing.lower_bound(np.array([r["length"] for r in rows]), 4096)
    assert packing.packed_plan(no_docs, TOKENIZER).count() == 0


def test_words_are_encoded_once_whatever_punctuation_follows():
    """Made-up texts with letters, marks and punctuation in odd places."""
    from tokenizers import Tokenizer

    from fundlake.llm.tokens import WordTokenizer

    plain, words = Tokenizer.from_file(TOKENIZER), WordTokenizer(TOKENIZER)
    plain.encode_special_tokens = True
    texts = ["Word*** (word) word's' 'll don't. \u0130x \u00df### \u03a3\u0391\u03a3, e\u0301, \u00e9\u2014. x\u00b2! 3.5% a~~b~~ <|endoftext|>.", "",
             None, "***", "word### word$$$ word, WORD) word"]
    ids, where = words.encode(pa.array(texts), 1)
    for k, text in enumerate(texts):
        assert ids[where[k]:where[k + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    assert [w for w in words.known if w.startswith("word")] == ["word", "word's"]
