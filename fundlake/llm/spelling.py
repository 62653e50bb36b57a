"""Grouping spelling variants: words one edit apart, each led to its commonest form.

Two words differ by one inserted, deleted or replaced letter exactly if their common
prefix and common suffix together reach the length of the longer one less one.  Both
are read off padded matrices of code points, in which the words of one tile are
compared with each other.  Words meet in a tile if they agree outside a third of
their letters, so no pair is missed and few are compared in vain; a tile with very
many words is cut into blocks, and each pair of blocks is a tile of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.shingles import whole_groups
from fundlake.llm.tables import saved
from fundlake.llm.text import ascii_lower

#: Words in one block of a tile.
BLOCK_WORDS = 2048

#: Letters of both words compared at once.
LETTERS_AT_ONCE = 8_000_000

#: What lies between words once A-Z are lower-cased.
BETWEEN = r"[^a-zÀ-ÿ]+"


def word_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each run of Latin letters in a text, A-Z lower-cased, as ``word``.

    The other columns stay, except for one named ``word``; null and empty texts have
    no rows.
    """
    others = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*others, F.explode_outer(F.split(ascii_lower(F.col(text)), BETWEEN)).alias("word")).where("word <> ''")


def thirds(length: Column | np.ndarray) -> tuple:
    """Where the second and the last third of so many letters begin."""
    if isinstance(length, Column):
        return F.ceil(length / 3).cast("int"), F.ceil(length * 2 / 3).cast("int")
    return -(-length // 3), -(-length * 2 // 3)


def tiles(words: DataFrame, shortest: int, block: int) -> DataFrame:
    """Each word in every tile that it belongs to: ``letters``, ``third``, ``rest``, ``low``, ``high``, ``block``.

    ``letters`` is the length of the shorter word of a pair, so a word is there once
    as the shorter and once as the longer.  ``rest`` is what the pair has in common
    outside of ``third``.
    """
    size = F.length("word")
    each = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("letters")).where(F.col("letters") >= shortest)
    second, last = thirds(F.col("letters"))
    tail = lambda start: F.substr("word", size - F.col("letters") + start + 1)
    rest = F.array(tail(second), F.concat(F.substr("word", F.lit(1), second), F.lit(" "), tail(last)),
                   F.substr("word", F.lit(1), last))
    each = each.select("*", F.posexplode(rest).alias("third", "rest"))
    key = ["letters", "third", "rest"]
    large = each.groupBy(*key).count().where(F.col("count") > block).select(
        *key, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    each = each.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    each = each.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = each.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return other.select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "block", "word", "n")


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, padded with 0 after and before them."""
    left = np.array(words, dtype=np.str_)
    width = left.itemsize // 4
    right = np.array([w.rjust(width, "\0") for w in words], dtype=f"U{width}")
    return left.view(np.uint32).reshape(-1, width), right.view(np.uint32).reshape(-1, width)


def agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``a`` has in common with that of ``b``."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def near_pairs(words: list[str], tile: np.ndarray, block: np.ndarray, letters: int, third: np.ndarray,
               split: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of near words that share a tile; ``words`` are sorted by it.

    A pair counts only in the tile of the third in which it first differs, and in a
    tile of two blocks (``split``) only from one to the other.
    """
    left, right = code_points(words)
    sizes = np.char.str_len(np.array(words, dtype=np.str_))
    ends = np.searchsorted(tile, tile, side="right")
    later = ends - np.arange(len(tile)) - 1
    before = np.concatenate([[0], np.cumsum(later)])
    second, last = thirds(np.int64(letters))
    step = max(1, LETTERS_AT_ONCE // left.shape[1])
    for start in range(0, int(before[-1]), step):
        pair = np.arange(start, min(start + step, int(before[-1])))
        a = np.searchsorted(before, pair, side="right") - 1
        b = a + 1 + pair - before[a]
        fits = (np.minimum(sizes[a], sizes[b]) == letters) & (~split[a] | (block[a] != block[b]))
        a, b = a[fits], b[fits]
        prefix = agreeing(left[a], left[b])
        suffix = agreeing(right[a][:, ::-1], right[b][:, ::-1])
        near = (prefix + suffix >= np.maximum(sizes[a], sizes[b]) - 1) & (
            third[a] == (prefix >= second).astype(int) + (prefix >= last))
        yield a[near], b[near]


def near_words(words: DataFrame, shortest: int, block: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for both directions of every near pair."""
    place = ["letters", "third", "rest", "low", "high"]
    dealt = tiles(words, shortest, block).repartition(*place).sortWithinPartitions(*place)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in whole_groups(batches, place):
            for letters, rows in frame.groupby("letters", sort=False):
                new = (rows[place] != rows[place].shift()).any(axis=1).to_numpy()
                word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
                for a, b in near_pairs(word.tolist(), np.cumsum(new), rows["block"].to_numpy(), int(letters),
                                       rows["third"].to_numpy(), (rows["low"] != rows["high"]).to_numpy()):
                    one, two = np.concatenate([a, b]), np.concatenate([b, a])
                    yield pa.RecordBatch.from_pydict({"word": pa.array(word[one], pa.string()),
                                                      "near": pa.array(word[two], pa.string()), "near_n": n[two]})

    return dealt.mapInArrow(compare, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that leads from each word to its form.

    Every round doubles the steps taken.  A form is commoner than its word, so chains
    end.
    """
    ahead = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        after = ahead.select(F.col("word").alias("root"), F.col("root").alias("after"))
        moved = saved(ahead.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"),
                                                               F.col("after").isNotNull().alias("moved")), "word-roots")
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ahead


def spelling_variants(words: DataFrame, *, word: str = "word", least_count: int = 3, least_length: int = 5,
                      ratio: float = 2.0, block: int = BLOCK_WORDS) -> DataFrame:
    """One row per distinct word that is frequent and long enough, with its commonest form.

    ``words`` holds a row for each time a word occurs; nulls don't count.  ``n`` counts
    them, ``n_near`` the words one edit away.  ``form`` is the one of these that occurs
    most (of equal ones the first in code-point order), with its count ``form_n``, if
    it occurs at least ``ratio`` times (above 1) as often; else both are null.  ``root``
    follows forms to the last one, and is the word itself where it has none.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counted = saved(words.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(
        (F.length("word") >= least_length) & (F.col("n") >= least_count)), "word-counts")
    best = near_words(counted, least_length, block).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    much = -F.col("best.n") >= ratio * F.col("n")
    found = saved(counted.join(best, "word", "left").select(
        "word", F.when(much, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, -F.col("best.n")).alias("form_n")), "word-forms")
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
