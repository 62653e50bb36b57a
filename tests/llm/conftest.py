import pytest

#: Made-up rows: nulls, blanks, copies, near copies, one shared passage and a long text.
WORDS = [f"w{i * 7919 % 1009}" for i in range(3000)]
PASSAGE = " ".join(f"shared{i}" for i in range(30))


@pytest.fixture(scope="session")
def odd_docs(spark):
    plain = lambda k, n=80: " ".join(WORDS[k * 90:k * 90 + n])
    rows = [(i, plain(i), "en", f"s{i % 3}") for i in range(12)]
    rows += [(20, plain(1), "en", "s1"), (21, plain(2).replace(" w", "\nw", 1) + " more", "en", None), (22, plain(3) + " " + PASSAGE, None, "s0"),
             (23, PASSAGE + " é " + plain(5, 20), "fr", "s0"), (24, None, "en", "s2"), (25, "", None, None), (26, " \n ", "en", "s1"),
             (27, "one two", "en", "s1"), (28, "one two", "en", "s1"), (29, " ".join(WORDS * 3), "en", "s2"), (None, plain(4), "en", "s1"),
             (30, "é" * 150, "fr", "s2"), (3, plain(3), "en", "s0")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumnRenamed("doc_id", "doc_id").selectExpr(
        "*", "length(text) AS n_chars", "'x' AS size", "1 AS row", "2 AS stats")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
