"""Finding and removing benchmark passages in training documents.

Every item of a test set is cut into windows of consecutive words, lower-cased and
without punctuation, which go to all tasks as one broadcast hash table.  Each window
of every document is looked up in it by its hash while the text is scanned, and the
words are compared where one is found.  Texts are read once, and only what was found
is shuffled.  Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read, saved
from fundlake.llm.text import ascii_lower

#: Words are digits, ASCII letters and all beyond ASCII; the rest lies between them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Texts are looked through in pieces of so many words.
PIECE = 100

#: Windows in one broadcast table, about 200 bytes each.  A larger test set is
#: looked up in several scans of the documents.
WINDOWS_AT_ONCE = 1_000_000

SPANS = "array<struct<start:int,end:int>>"


def text_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none if it is null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def window_hashes(words: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per run of ``words`` of each length: ``length``, ``start`` and ``hash``.

    Hashes of 2, 4 and 8 words are made from two of half the length; any other length
    is covered by two that overlap.  Length 0 stands for the one empty run of a row
    without words, with the hash 0.
    """
    columns = words.columns

    def pairs(hashes: Column, apart: int) -> Column:
        n = F.greatest(F.size(hashes) - apart, F.lit(0))
        return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, apart + 1, n), lambda a, b: F.xxhash64(a, b))

    rows, power = words.withColumn("_1", F.transform("words", lambda w: F.xxhash64(w))), 1
    while 2 * power <= max(lengths, default=0):
        rows = rows.withColumn(f"_{2 * power}", pairs(F.col(f"_{power}"), power))
        power *= 2
    runs = [F.struct(F.lit(0).alias("length"), F.when(F.size("words") == 0, F.array(F.lit(0).cast("long"))).alias("hashes"))]
    for k in lengths:
        half = 1 << (k.bit_length() - 1)
        hashes = F.col(f"_{k}") if half == k else pairs(F.col(f"_{half}"), k - half)
        runs.append(F.struct(F.lit(k).alias("length"), hashes.alias("hashes")))
    return (rows.select(*columns, F.explode_outer(F.array(*runs)).alias("_runs"))
            .select(*columns, F.col("_runs.length").alias("length"), F.posexplode("_runs.hashes").alias("start", "hash")))


def item_windows(items: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """Each distinct window of a test set once, as ``words``, with the ``items`` that hold it.

    An item of fewer than ``size`` words is one window.
    """
    words = items.select(F.col(item).cast("string").alias("item"), text_words(F.col(text)).alias("words")).where(
        F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(size))
    starts = words.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - n + 1)).alias("start"))
    return starts.groupBy(F.slice("words", F.col("start"), n).alias("words")).agg(
        F.array_sort(F.collect_set("item")).alias("items"))


def text_pieces(docs: DataFrame, text: str, size: int) -> DataFrame:
    """The ``words`` of every text in pieces that share ``size`` - 1 words with the next.

    ``number`` is that of the row, ``at`` the place of the piece's first word.  Before
    them comes one piece without words, which alone holds the other columns, as
    ``row``, and ``n_words``.
    """
    words = docs.select(F.struct(*[c for c in docs.columns if c not in (text, "_number")]).alias("row"),
                        F.col("_number").alias("number"), text_words(F.col(text)).alias("words"))
    first = F.struct("row", F.size("words").alias("n_words"), F.lit(0).alias("at"),
                     F.array().cast("array<string>").alias("words"))
    piece = lambda at: F.struct(
        F.lit(None).cast(words.schema["row"].dataType).alias("row"), F.lit(None).cast("int").alias("n_words"),
        at.alias("at"), F.slice("words", at + 1, PIECE + size - 1).alias("words"))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE)))
    return words.select("number", F.explode_outer(F.concat(
        F.array(first), F.coalesce(F.transform(starts, piece), F.array()))).alias("piece")).select("number", "piece.*")


def find_leaks(docs: DataFrame, items: DataFrame, *, text: str = "text", item: str = "item_id",
               item_text: str = "text", size: int = 10) -> DataFrame:
    """The rows of ``docs`` without ``text``, with what they share with ``items``.

    Adds ``n_words``, ``spans`` (runs of words from ``start`` up to ``end`` that lie
    in any window of an item, in order) and ``items`` (ids of the items with such a
    window, as strings in order).  Null and empty texts have no words and no spans;
    null and empty items match nothing; items without an id are not listed.  Equal
    rows stay apart, each with its own result.  Columns of these three names are
    replaced.  ``docs`` should be a stored table, as its rows are numbered while
    they are read.
    """
    others = [c for c in docs.columns if c not in (text, "n_words", "spans", "items")]
    # Windows that the same items hold share a list, named by the first of them.
    lists = saved(item_windows(items, item, item_text, size).groupBy("items").agg(
        F.min("words").alias("list"), F.collect_list("words").alias("windows")), "test-set")
    windows = lists.select("list", F.explode("windows").alias("words"))
    sizes = {r["n"]: r["count"] for r in windows.groupBy(F.size("words").alias("n")).count().collect()}
    scans = max(1, -(-sum(sizes.values()) // WINDOWS_AT_ONCE))
    empty = windows.sparkSession.range(1).selectExpr("CAST(NULL AS array<string>) AS list", "CAST(array() AS array<string>) AS words")
    known = window_hashes(windows.unionByName(empty), sorted(sizes)).where(F.size("words") == F.col("length")).select(
        "list", F.col("words").alias("window"), "length", "hash")

    docs = docs.select(*others, text, F.monotonically_increasing_id().alias("_number"))
    if scans > 1:
        docs = saved(docs, "numbered-documents")
    looked_at = window_hashes(text_pieces(docs, text, size), sorted(sizes))
    same = F.slice("words", F.col("start") + 1, F.col("length")) == F.col("window")
    start = F.col("at") + F.col("start")
    hits = None
    for scan in range(scans):
        part = known.where((F.col("length") == 0) | (F.pmod("hash", F.lit(scans)) == scan))
        found = looked_at.join(F.broadcast(part), ["hash", "length"]).select(
            "number", F.when(F.col("length") == 0, F.struct("row", "n_words")).alias("text"),
            F.when(same, F.col("list")).alias("list"),
            F.when(same & (F.col("length") > 0), F.struct(
                start.alias("start"), (start + F.col("length")).alias("end"))).alias("span"))
        hits = found if hits is None else hits.unionByName(found)
    texts = hits.groupBy("number").agg(
        F.first("text", ignorenulls=True).alias("text"), merged(F.array_sort(F.collect_list("span"))).alias("spans"),
        F.collect_set("list").alias("lists"))
    named = texts.select("number", "text", "spans", F.explode_outer("lists").alias("list")).join(
        lists.select("list", "items"), "list", "left")
    return named.groupBy("number").agg(
        F.first("text").alias("text"), F.first("spans").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).select(*[F.col("text.row")[c].alias(c) for c in others], F.col("text.n_words").cast("long").alias("n_words"),
             "spans", "items")


def merged(spans: Column) -> Column:
    """Sorted spans with those that touch made one."""
    closed = lambda a: F.when(a["end"] < 0, a["done"]).otherwise(
        F.array_append(a["done"], F.struct(a["start"].alias("start"), a["end"].alias("end"))))
    state = lambda done, start, end: F.struct(done.alias("done"), start.alias("start"), end.alias("end"))
    return F.aggregate(
        spans, state(F.array().cast(SPANS), F.lit(-1), F.lit(-1)),
        lambda a, s: F.when(s["start"] <= a["end"], state(a["done"], a["start"], F.greatest(a["end"], s["end"])))
        .otherwise(state(closed(a), s["start"], s["end"])), closed)


def words_in(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_leaks(docs: DataFrame, items: DataFrame, *, text: str = "text", most_share: float = 0.5,
                 **options) -> DataFrame:
    """``docs`` with the words found in ``items`` cut out of ``text``.

    A document goes altogether if more than ``most_share`` of its words were found
    (0: any hit removes it).  A cut takes the words and what follows them up to the
    next word; all else stays as it is, and so do null texts.
    """
    found = find_leaks(docs.withColumn("_whole", F.col(text)), items, text=text, **options)
    keep = F.aggregate(
        "spans", F.struct(F.array().cast("array<string>").alias("text"), F.lit(0).alias("at")),
        lambda a, s: F.struct(F.concat(a["text"], F.slice("_parts", a["at"] + 1, s["start"] - a["at"])).alias("text"),
                              s["end"].alias("at")),
        lambda a: F.concat(a["text"], F.slice("_parts", a["at"] + 1, F.size("_parts") - a["at"])))
    # Each word with what follows it, after what stands before the first word.
    before = F.regexp_extract("_whole", f"^(?:{BETWEEN})?", 0)
    parts = F.split(F.substr("_whole", F.length(before) + 1), f"(?<={BETWEEN[:-1]})(?={WORD[:-1]})")
    cut = F.when(F.size("spans") == 0, F.col("_whole")).otherwise(F.concat(before, F.array_join(keep, "")))
    return (found.where(words_in(F.col("spans")) <= most_share * F.col("n_words"))
            .withColumn("_parts", F.when(F.size("spans") > 0, parts)).withColumn(text, cut).select(*docs.columns))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark items, in runs of ten words."""
    found = find_leaks(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    n_hit = words_in(F.col("spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")
