"""Mixing sources to target weights by highest quotients.

Documents are dealt into shards.  Within a shard, the words of each source lie on
a ring in seeded order, cut into blocks of equal size, and the shard's blocks are
given to sources one by one, each to the source with the highest quotient of its
target and twice its blocks so far plus one (Sainte-Lague).  A source's quota is
then taken from its ring, going round again if it is larger than the ring.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read, saved

WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                 total: float, most: float = 2.0) -> dict[str | None, float]:
    """Shares ``total`` by weight, none above ``most`` times its source's size.

    What a full source cannot take is shared among the others by weight again.
    """
    targets: dict[str | None, float] = {}
    open_ = {s for s in sizes if weights[s] > 0}
    while open_:
        rest, weight = total - sum(targets.values()), sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / weight > most * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | targets | {s: rest * weights[s] / weight for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        open_ -= full
    return {s: 0.0 for s in sizes} | targets


def quotas(targets: np.ndarray, blocks: int) -> np.ndarray:
    """Whole numbers that add up to ``blocks``, by highest quotients; ties go to the first."""
    seats = np.zeros(len(targets), np.int64)
    total = targets.sum()
    if blocks <= 0 or total <= 0:
        return seats
    # All quotients above this divisor win a block; at most one a source is left over.
    sure = blocks - len(targets) / 2
    if sure > 0:
        seats = np.floor(targets * sure / total + 0.5).astype(np.int64)
    for _ in range(blocks - int(seats.sum())):
        seats[np.argmax(targets / (2 * seats + 1))] += 1
    return seats


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, size: str = "size",
                source: str = "source", share: float = 1.5, most: float = 2.0, block_words: int = 16,
                shard_documents: int = 500, seed: int = 0) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken`` to every row of ``docs``.

    ``size`` counts the words of a row, ``taken`` those that the mix takes,
    repeats counted: at most ``most`` times its size.  ``weights`` maps each
    source to its weight; without it, sources in code-point order, null last,
    weigh 3, 1, 2, repeating.  ``docs`` is read twice.  Rows with the same values
    may swap places; all else is the same in every run.  The list of sources is
    part of the recipe and small; no shard holds more than a few times
    ``shard_documents`` rows, however large one source is.
    """
    totals = docs.groupBy(source).agg(F.sum(size).alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r[source]: int(r["words"] or 0) for r in totals}
    if weights is None:
        ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
        weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}
    targets = target_words(sizes, weights, share * sum(sizes.values()), most)
    shards = max(1, round(sum(r["rows"] for r in totals) / shard_documents))
    place = F.xxhash64(F.lit(seed), *[c for c, kind in docs.dtypes if kind in ("bigint", "string", "int")])
    dealt = docs.withColumns({"_place": place, "_shard": F.pmod(F.xxhash64(place), F.lit(shards))})

    def take(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("_place", kind="stable")
        names = [None if pd.isna(s) else s for s in shard[source]]
        words = shard[size].fillna(0).to_numpy(np.int64)
        local = dict.fromkeys(sorted(set(names), key=lambda s: (s is None, s or "")), 0)
        for name, n in zip(names, words.tolist()):
            local[name] += n
        wanted = np.array([targets[s] * n / sizes[s] if sizes[s] else 0.0 for s, n in local.items()])
        given = quotas(wanted, round(wanted.sum() / block_words)) * block_words
        quota = {s: min(int(g), int(most * n)) for (s, n), g in zip(local.items(), given)}
        ring, taken = dict.fromkeys(local, 0), np.zeros(len(shard), np.int64)
        for i, (name, n) in enumerate(zip(names, words.tolist())):
            if n:
                rounds, rest = divmod(quota[name], local[name])
                taken[i] = rounds * n + min(max(rest - ring[name], 0), n)
                ring[name] += n
        return shard.drop(columns=["_place", "_shard"]).assign(
            source_size=[sizes[s] for s in names], target=[float(targets[s]) for s in names], taken=taken)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return dealt.groupBy("_shard").applyInPandas(take, f"{fields}, source_size long, target double, taken long")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    word = re.compile(WORD)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else t[:next(islice(word.finditer(t), int(k) - 1, None)).end()]
                          for t, k in zip(texts, counts)], dtype=object)

    return cut(text, n)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the default mix takes."""
    docs = read(spark, root, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(saved(docs, "mix-sizes")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the default mix: a row for each time one is taken.

    Where a quota ends within a document, that document's last copy ends there
    too.  Texts without a word take no part.  ``docs`` is read twice.
    """
    rows = docs.select("doc_id", "text", "lang", "source", word_count().alias("size"))
    mixed = mix_sources(rows).where("taken > 0")
    rest = F.col("taken") % F.col("size")
    copies = mixed.select("doc_id", "lang", "source", F.explode(F.concat(
        F.array_repeat("text", F.floor(F.col("taken") / F.col("size")).cast("int")),
        F.when(rest > 0, F.array(first_words(F.when(rest > 0, F.col("text")), rest))).otherwise(F.array().cast("array<string>")),
    )).alias("text"))
    return copies.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
