"""Set-shaped operators: stacking sources, current-over-archive, key sets, delimited lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union by column name, padding columns a frame lacks with NULL and tagging each row's source."""
    out = None
    for name, df in frames.items():
        t = df.withColumn(tag, F.lit(name))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def prefer_current(current: DataFrame, archive: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows plus the archive rows whose key is not current (an anti-join, then a union)."""
    older = archive.join(current.select(*keys).distinct(), list(keys), "left_anti")
    return current.unionByName(older, allowMissingColumns=True)


def key_sets(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Counts of keys only in ``old``, only in ``new`` and in both, from one full outer join."""
    o = old.select(key).distinct().withColumn("_o", F.lit(True))
    n = new.select(key).distinct().withColumn("_n", F.lit(True))
    j = o.join(n, key, "full")
    return j.agg(F.sum((F.col("_o") & F.col("_n").isNull()).cast("int")).alias("only_old"),
                 F.sum((F.col("_n") & F.col("_o").isNull()).cast("int")).alias("only_new"),
                 F.sum((F.col("_o") & F.col("_n")).cast("int")).alias("both"))


def string_agg(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ", out: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``col`` per key joined into one text, sorted for a stable result.

    Meant for keys with a bounded number of values (reasons of one claim,
    products of one cover); the set is built partially in the map tasks.
    """
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_set(col)), sep).alias(out or col))
