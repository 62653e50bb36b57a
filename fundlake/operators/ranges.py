"""Joins of values to the ranges that hold them, by equality instead of comparison.

Every range is cut into aligned blocks whose lengths are powers of two, at most two of
each length.  A value lies in one block of each length, so it finds its ranges by an
equi-join on length and block: no value is compared with ranges elsewhere, and a key
with a long history is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

#: Ranges reach up to here where they are open or end later.
FURTHEST = 1 << 61


def whole(value: Column, kind: DataType) -> Column:
    """Days of dates and times, the whole part of numbers; in the same order as the values."""
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.unix_date(value.cast("date")).cast("long")
    return F.floor(F.greatest(F.least(value, F.lit(FURTHEST)), F.lit(-FURTHEST))).cast("long")


def blocks(first: Column, last: Column) -> Column:
    """The aligned blocks that cover ``first`` to ``last``: an array of ``level`` and ``block``.

    Level n stands for a length of 2 ** n.  A block is taken where the range begins or
    ends in the middle of a block of twice the length.
    """
    shifted = lambda value, n: F.call_function("shiftright", value, n)

    def at_level(n: Column) -> Column:
        begin, end = -shifted(-first, n), shifted(last + 1, n)
        block = lambda fits, b: F.when(fits, F.struct(n.alias("level"), b.alias("block")))
        odd = F.abs(begin % 2)
        return F.array(block((begin < end) & (odd != 0), begin), block((begin + odd < end) & (end % 2 != 0), end - 1))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(62)), at_level)))


def range_lookup(df: DataFrame, ranges: DataFrame, value: Column, low: str, high: str,
                 keys: Sequence[tuple[str, str]] | Mapping[str, str] = (), how: str = "left",
                 open_end: bool = False) -> DataFrame:
    """Each row with every range that holds its value: ``low <= value <= high``.

    Overlapping ranges fan out, as a SQL BETWEEN join does.  ``keys`` are pairs of
    columns, of ``df`` and of ``ranges``, that must be equal.  A NULL value or bound
    fits nothing, but with ``open_end`` a NULL ``high`` means no end.  ``how`` is inner
    or left.  Each distinct value is looked up once, so repeated ones cost little.
    """
    keys = list(keys.items()) if isinstance(keys, Mapping) else list(keys)
    names = [f"__key{i}" for i in range(len(keys))]
    kind = df.select(value.alias("v")).schema["v"].dataType
    end = F.coalesce(whole(F.col(high), ranges.schema[high].dataType), F.lit(FURTHEST)) if open_end else whole(
        F.col(high), ranges.schema[high].dataType)
    cut = ranges.select(*[F.col(r).alias(n) for n, (_, r) in zip(names, keys)], F.struct("*").alias("__range"),
                        whole(F.col(low), ranges.schema[low].dataType).alias("first"), end.alias("last"))
    cut = cut.select("*", F.explode_outer(blocks(F.col("first"), F.col("last"))).alias("b")).where("b IS NOT NULL").select(
        *names, "__range", F.col("b.level").alias("level"), F.col("b.block").alias("block"))
    levels = [r[0] for r in cut.select("level").distinct().collect()]
    valued = df.withColumn("__value", value)
    looked_up = valued.where(F.col("__value").isNotNull()).select(
        *[F.col(c).alias(n) for n, (c, _) in zip(names, keys)], "__value").distinct()
    looked_up = looked_up.select("*", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level")).withColumn(
        "block", F.call_function("shiftright", whole(F.col("__value"), kind), F.col("level")))
    # Blocks are whole days or numbers; the bounds themselves decide.
    within = (F.col("__value") >= F.col("__range")[low]) & (F.col("__value") <= F.col("__range")[high])
    if open_end:
        within = (F.col("__value") >= F.col("__range")[low]) & F.coalesce(
            F.col("__value") <= F.col("__range")[high], F.lit(True))
    found = looked_up.join(cut, [*names, "level", "block"]).where(within).select(
        *names, F.col("__value").alias("__found"), "__range")
    same = F.col("__value") == F.col("__found")
    for n, (c, _) in zip(names, keys):
        same = same & (valued[c] == F.col(n))
    return valued.join(found, same, how).select(*[valued[c] for c in df.columns],
                                                *[F.col("__range")[c].alias(c) for c in ranges.columns])


def interval_join(df: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str,
                  start: str, end: str, how: str = "left") -> DataFrame:
    """Rows joined to the intervals of the same key that contain ``at``.

    A NULL ``end`` means the interval is still open.
    """
    others = [c for c in intervals.columns if c not in keys]
    renamed = intervals.select(*[F.col(k).alias(f"__of{i}") for i, k in enumerate(keys)], *others)
    return range_lookup(df, renamed, F.col(at), start, end, [(k, f"__of{i}") for i, k in enumerate(keys)], how,
                        open_end=True).drop(*[f"__of{i}" for i in range(len(keys))])
