"""Data-quality operators: key checks, table comparison, profiling and volume counts.

Each check is one or two aggregates over the table(s) - no collection of rows
to the driver; findings come back as small DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.text import compose_key

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
DATES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def check_key(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat or have a NULL part, plus one summary row per table.

    Detail rows: ``key`` is the parts joined by ``|`` (NULL as empty) with its
    ``occurrences``.  Summary row: ``key = '*'``, ``occurrences`` = number of
    repeated key values, ``rate`` = extra copies (rows beyond the first per
    key value) / rows.
    """
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    g = g.withColumn("_null", null_part)
    detail = (g.where((F.col("occurrences") > 1) | F.col("_null"))
               .select(F.lit(table).alias("table_name"), compose_key(list(keys)).alias("key"),
                       "occurrences", F.lit(None).cast("double").alias("rate")))
    summary = g.agg(
        F.count(F.when(F.col("occurrences") > 1, 1)).alias("occurrences"),
        F.sum("occurrences").alias("_rows"), F.count(F.lit(1)).alias("_values"))
    summary = summary.select(
        F.lit(table).alias("table_name"), F.lit("*").alias("key"), "occurrences",
        F.when(F.col("_rows") > 0, (F.col("_rows") - F.col("_values")) / F.col("_rows")).otherwise(0.0).alias("rate"))
    return detail.unionByName(summary)


def severity(rate: Column) -> Column:
    """ok at 1, debug above 0.98, warning above 0.9, else error."""
    return (F.when(rate >= 1, "ok").when(rate > 0.98, "debug").when(rate > 0.9, "warning").otherwise("error"))


def _normalised(column: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, NUMERIC):
        return F.coalesce(column.cast("double"), F.lit(0.0))
    if isinstance(dtype, DATES):
        return F.coalesce(column.cast("timestamp_ntz"), F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))
    return F.coalesce(column.cast("string"), F.lit("NA"))


def _kind(a: T.DataType, b: T.DataType) -> T.DataType:
    """What two columns are compared as: text unless both are numbers or both dates."""
    alike = any(isinstance(a, kinds) and isinstance(b, kinds) for kinds in (NUMERIC, DATES))
    return a if alike else T.StringType()


def differing_rows(old: DataFrame, new: DataFrame, key: str, ranges: int = 4096) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of both sides in key ranges that differ, and per equal range its number of ``rows``.

    Keys are dealt into ranges by their hash.  A range is equal if both sides have as
    many rows there and the same sum of row hashes; these sums are partially built in
    the map tasks, so rows of equal ranges are never shuffled.
    """
    place = F.pmod(F.xxhash64(key), F.lit(ranges))
    sums = lambda df, side: df.groupBy(place.alias("range")).agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias(f"{side}_sum"))
    both = sums(old, "old").join(sums(new, "new"), "range", "full")
    equal = both.where((F.col("old_rows") == F.col("new_rows")) & (F.col("old_sum") == F.col("new_sum"))).select(
        "range", F.col("old_rows").alias("rows")).checkpoint(eager=True)
    opened = lambda df: df.withColumn("range", place).join(equal.select("range"), "range", "left_anti").drop("range")
    return opened(old), opened(new), equal


def compare_tables(old: DataFrame, new: DataFrame, key: str, exclude: Sequence[str] = (),
                   tolerance: float = 0.0001, tolerances: Mapping[str, float] | None = None) -> DataFrame:
    """Reconcile two versions of a table keyed by ``key``, which is unique on both sides.

    Key coverage: ``only_old`` / ``only_new`` counts and their shares of each
    side.  Content: for every column both sides share (except ``exclude``), the
    match rate over shared keys - numbers with NULL as 0 and ``abs(diff)`` below the
    column's tolerance (``tolerances``, else ``tolerance``), dates with NULL as
    1900-01-01, text with NULL as 'NA'.  Severity grades each rate.  Only rows in key
    ranges that differ are joined.
    """
    kinds = {f.name: _kind(f.dataType, new.schema[f.name].dataType) for f in old.schema.fields
             if f.name in new.columns and f.name not in exclude}
    cols = list(kinds)
    plain = lambda df: df.select(F.col(key).alias("_key"), *[_normalised(F.col(c), k).alias(c) for c, k in kinds.items()])
    opened_old, opened_new, equal = differing_rows(plain(old), plain(new), "_key")
    o = opened_old.select(*[F.col(c).alias(f"o_{c}") for c in ["_key", *cols]], F.lit(True).alias("_o"))
    n = opened_new.select(*[F.col(c).alias(f"n_{c}") for c in ["_key", *cols]], F.lit(True).alias("_n"))
    j = o.join(n, F.col("o__key") == F.col("n__key"), "full")
    both = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    same_rows = F.coalesce(equal.agg(F.sum("rows")).scalar(), F.lit(0))
    count = lambda condition: F.count(F.when(condition, 1))
    aggs = [count(F.col("_o").isNotNull() & F.col("_n").isNull()).alias("only_old"),
            count(F.col("_n").isNotNull() & F.col("_o").isNull()).alias("only_new"),
            (count(F.col("_o").isNotNull()) + same_rows).alias("_old_rows"),
            (count(F.col("_n").isNotNull()) + same_rows).alias("_new_rows"), (count(both) + same_rows).alias("_shared")]
    for c in cols:
        a, b = F.col(f"o_{c}"), F.col(f"n_{c}")
        near = F.abs(a - b) < (tolerances or {}).get(c, tolerance) if isinstance(kinds[c], NUMERIC) else a == b
        aggs.append((count(both & near) + same_rows).alias(f"m_{c}"))
    s = j.agg(*aggs)
    share = lambda x, d: F.when(F.col(d) > 0, F.col(x) / F.col(d)).otherwise(0.0)
    row = lambda check, column, value: F.struct(
        F.lit(check).alias("check"), F.lit(column).alias("column"), value.cast("double").alias("value"))
    found = [row("only_old", "", F.col("only_old")), row("only_old_share", "", share("only_old", "_old_rows")),
             row("only_new", "", F.col("only_new")), row("only_new_share", "", share("only_new", "_new_rows"))]
    found += [row("match_rate", c, F.when(F.col("_shared") > 0, F.col(f"m_{c}") / F.col("_shared")).otherwise(1.0)) for c in cols]
    out = s.select(F.explode(F.array(*found)).alias("r")).select("r.*")
    sev = F.when(F.col("check") == "match_rate", severity(F.col("value"))) \
           .otherwise(F.when(F.col("value") == 0, "ok").otherwise("warning"))
    return out.withColumn("severity", sev)


class KeyProblem(ValueError):
    """A table cannot be reconciled because its key is missing or repeated."""


def reconcile(old: DataFrame, new: DataFrame, key: str, exclude: Sequence[str] = (), tolerance: float = 0.0001,
              tolerances: Mapping[str, float] | None = None,
              recode: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """All differences between two versions of a table, after checking their keys.

    Raises :class:`KeyProblem` if either side has a NULL or repeated key.  ``recode``
    maps old text values of a column to the new ones before they are compared.
    Columns that only one side has are reported as ``only_old_column`` and
    ``only_new_column``; the rest is as :func:`compare_tables` returns it.
    """
    for side, df in (("old", old), ("new", new)):
        bad = df.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).agg(
            F.count(F.lit(1)).alias("n"), F.min(F.col(key).cast("string")).alias("first")).first()
        if bad["n"]:
            raise KeyProblem(f"{side}: {bad['n']} values of {key} are missing or repeated, such as {bad['first']}")
    for column, values in (recode or {}).items():
        codes = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
        old = old.withColumn(column, F.coalesce(codes[F.col(column)], F.col(column)))
    missing = [("only_old_column", c) for c in old.columns if c not in new.columns and c not in exclude]
    missing += [("only_new_column", c) for c in new.columns if c not in old.columns and c not in exclude]
    compared = compare_tables(old, new, key, exclude, tolerance, tolerances)
    return old.sparkSession.createDataFrame(
        [(check, column, 1.0, "warning") for check, column in missing], compared.schema).unionByName(compared)


def profile(df: DataFrame, table: str) -> DataFrame:
    """Type, row count and NULL count per column; blanks and distinct values for text.

    Counts come from one aggregate; distinct text values from one unpivot of the
    text columns followed by a grouped distinct count, so a wide table is not
    expanded once per column.
    """
    fields = df.schema.fields
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
    for c in text:
        aggs.append(F.count(F.when(F.trim(F.col(c)) == "", 1)).alias(f"b_{c}"))
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("_rows").alias("rows"), F.col(f"n_{f.name}").alias("nulls"),
                     (F.col(f"b_{f.name}") if f.name in text else F.lit(None).cast("long")).alias("blanks"))
            for f in fields]
    base = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if text:
        longf = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                              for c in text])).alias("p")).select("p.*")
        dist = (longf.where(F.col("v").isNotNull()).groupBy("column_name")
                .agg(F.countDistinct("v").alias("distinct_values")))
        base = base.join(dist, "column_name", "left")
        base = base.withColumn("distinct_values", F.when(F.col("column_name").isin(*text),
                                                         F.coalesce("distinct_values", F.lit(0))))
    else:
        base = base.withColumn("distinct_values", F.lit(None).cast("long"))
    return base.select(F.lit(table).alias("table_name"), "column_name", "data_type", "rows", "nulls", "blanks",
                       F.col("distinct_values").cast("long"))


# Schema drift and source change stamps ------------------------------------------

SCHEMA_COLUMNS = "table_name string, column_name string, data_type string, is_nullable boolean"
DRIFT_COLUMNS = ("table_name string, column_name string, change_type string, old_value string, "
                 "new_value string, detected_date date")


def schema_rows(df: DataFrame, table: str) -> list[tuple]:
    """The columns of ``df`` as (table, column, type, nullable) tuples - schema
    metadata only, never data."""
    return [(table, f.name, f.dataType.simpleString(), bool(f.nullable)) for f in df.schema.fields]


def schema_drift(history: DataFrame, current: DataFrame, logged: DataFrame, as_of: Column) -> DataFrame:
    """New drift findings of ``current`` against each column's latest earlier snapshot.

    ``history`` holds schema snapshots with ``check_date``; only dates before
    ``as_of`` count, so a rerun on the same day compares with the same past.
    ADDED is reported only for tables seen before; REMOVED and TYPE_CHANGED
    for columns seen before.  A kind already in ``logged`` for that column is
    not reported again.
    """
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("check_date").desc())
    prev = (history.where(F.col("check_date") < as_of)
                   .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                   .select("table_name", "column_name", F.col("data_type").alias("_old")))
    cur = current.select("table_name", "column_name", F.col("data_type").alias("_new"))
    known = prev.select("table_name").distinct()
    both = prev.join(cur, ["table_name", "column_name"], "full")
    change = (F.when(F.col("_old").isNull(), F.lit("ADDED"))
               .when(F.col("_new").isNull(), F.lit("REMOVED"))
               .when(F.col("_old") != F.col("_new"), F.lit("TYPE_CHANGED")))
    found = both.withColumn("change_type", change).where(F.col("change_type").isNotNull())
    added_known = found.where(F.col("change_type") != "ADDED").unionByName(
        found.where(F.col("change_type") == "ADDED").join(known, "table_name", "left_semi"))
    fresh = added_known.join(logged.select("table_name", "column_name", "change_type"),
                             ["table_name", "column_name", "change_type"], "left_anti")
    return fresh.select("table_name", "column_name", "change_type", F.col("_old").alias("old_value"),
                        F.col("_new").alias("new_value"), as_of.alias("detected_date"))


def source_changes(current: DataFrame, baseline: DataFrame | None) -> DataFrame:
    """Compare (source, modified) stamps with a stored baseline.

    ``status`` is ``seeded`` on the first run (no baseline), else ``new`` (no
    baseline entry), ``changed`` (stamp differs) or ``unchanged``; ``changed``
    is the flag to act on and is false on a seeding run.
    """
    if baseline is None:
        return current.select("source", "modified", F.lit(None).cast("timestamp").alias("baseline_modified"),
                              F.lit("seeded").alias("status"), F.lit(False).alias("changed"))
    b = baseline.select("source", F.col("modified").alias("baseline_modified"))
    x = current.join(b, "source", "left")
    status = (F.when(F.col("baseline_modified").isNull(), F.lit("new"))
               .when(F.col("baseline_modified") != F.col("modified"), F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    return x.select("source", "modified", "baseline_modified", status.alias("status"),
                    status.isin("new", "changed").alias("changed"))
