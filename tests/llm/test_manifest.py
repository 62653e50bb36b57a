"""The manifest of a small dataset against a tree built in plain Python."""

from hashlib import sha256

import pytest

from fundlake.llm.manifest import dataset_manifest, folded, record_digest

COLUMNS = ["doc_id", "text", "n_chars"]


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def leaf(row):
    return joined(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def plain_root(level):
    while len(level) > 1:
        level = [joined(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_a_plain_tree(odd_docs, levels):
    docs = odd_docs.selectExpr("*", "'k' AS key", "'p' AS place", "'d' AS digest", "'l' AS leaf")
    by_lang = {}
    for row in docs.collect():
        by_lang.setdefault(row["lang"], []).append(((row["doc_id"] is not None, row["doc_id"] or 0), leaf(row)))
    subroots = {lang: plain_root([digest for _, digest in sorted(rows)]) for lang, rows in by_lang.items()}
    root = plain_root([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, x or ""))])
    found = dataset_manifest(docs, COLUMNS, keep=["lang", "text", "n_chars", "key"], levels=levels).withColumn(
        "folded", folded("leaf", "proof")).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row["leaf"], row["subroot"], row["root"], row["folded"]) == (leaf(row), subroots[row["lang"]], root, root)
        assert row["key"] == "k"


def test_a_changed_row_does_not_fold_to_the_root(odd_docs):
    changed = odd_docs.withColumn("received", record_digest("doc_id", "text", odd_docs["n_chars"] + 1))
    rows = dataset_manifest(changed, COLUMNS, keep=["received", "n_chars"]).withColumn("folded", folded("received", "proof")).collect()
    assert all((r["folded"] == r["root"]) is False for r in rows if r["n_chars"] is not None)


def test_single_row_and_no_rows(spark, no_docs):
    one = spark.createDataFrame([(5, None, 7)], "doc_id long, text string, n_chars int").selectExpr("*", "string(null) AS lang")
    row = dataset_manifest(one, COLUMNS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf(one.first()) and row["proof"] == []
    assert dataset_manifest(no_docs, COLUMNS).count() == 0
