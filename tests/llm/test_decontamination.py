"""Benchmark passages in documents, against a plain search for windows of words."""

import re

import pytest

from fundlake.llm import decontamination
from tests.llm.conftest import PASSAGE

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items(spark):
    long = " ".join(PASSAGE.split()[5:25]).replace(" ", ", ").upper()
    rows = [(1, long), (2, long), (3, "One! Two?"), (4, None), (5, " . "), (None, "w0 w1"), (6, "É é é"), (10, PASSAGE[:200])]
    return spark.createDataFrame(rows, "item_id long, text string")


def expected(docs, items, size=10):
    windows = {}
    for row in items.collect():
        words = plain_words(row["text"])
        n = min(size, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[at:at + n]), set()).update([] if row["item_id"] is None else [str(row["item_id"])])
    found = []
    for row in docs.collect():
        words, hit, ids = plain_words(row["text"]), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    ids |= windows[tuple(words[at:at + n])]
        found.append((str(row["doc_id"]), len(words), sorted(hit), sorted(ids)))
    return sorted(found)


@pytest.mark.parametrize("at_once", [1_000_000, 7])
def test_leaks_equal_a_plain_search(odd_docs, items, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    docs = odd_docs.selectExpr("*", "'mine' AS number", "0 AS words", "1 AS length", "2 AS start", "3 AS hash", "4 AS list")
    rows = decontamination.find_leaks(docs, items).collect()
    assert rows[0]["number"] == "mine" and "text" not in rows[0]
    assert sorted((str(r["doc_id"]), r["n_words"], [i for s in r["spans"] for i in range(s["start"], s["end"])], r["items"])
                  for r in rows) == expected(docs, items)


def test_no_documents_and_no_items(odd_docs, no_docs, items):
    assert decontamination.find_leaks(no_docs, items).count() == 0
    assert all(not r["spans"] and not r["items"] for r in decontamination.find_leaks(odd_docs, items.where("false")).collect())


def test_only_the_found_words_are_cut(spark, items):
    texts = [(1, f"<b>Before it. {PASSAGE}, and after - it, with more words than the passage: {'x ' * 40}!"), (2, None), (3, "?"),
             (4, "nothing  here."), (5, PASSAGE)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in decontamination.remove_leaks(docs, items).collect()}
    assert kept == {1: f"<b>Before it. {texts[0][1][texts[0][1].index('and after'):]}".replace(
        "it. and", "it. " + " ".join(PASSAGE.split()[25:]) + ", and"), 2: None, 3: "?", 4: "nothing  here."}
    assert {r["doc_id"] for r in decontamination.remove_leaks(docs, items, most_share=0).collect()} == {2, 3, 4}
