"""Landed source tables and their cleaned forms.

Extracts arrive as one Parquet dataset per table under a root folder.  Text is
as landed (padded, mixed case), repeated rows occur, and some keys repeat with
identical copies.  The helpers here trim text and remove exact repeats once,
so every job starts from the same cleaned rows.  Nothing is collected: each
helper returns a lazy DataFrame whose scan keeps Parquet column pruning and
filter pushdown.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan one landed table; ``columns`` prunes the Parquet read."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces of the given (default: all) text columns."""
    cols = set(string_columns(df) if columns is None else columns)
    return df.select(*[F.trim(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with the empty string as NULL."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


# Cleaned views used across jobs -------------------------------------------------

SNAPSHOT_KEY = ["membership_id", "rundate"]
CLAIM_LINE_KEY = ["claim_id", "claim_line_id"]


def snapshots(spark: SparkSession, root: str,
              columns: Iterable[str] | None = None) -> DataFrame:
    """Member snapshot rows with text trimmed and exact repeats removed."""
    return trim_text(read_table(spark, root, "member_snapshot", columns)).distinct()


def claim_lines(spark: SparkSession, root: str,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Claim lines, text trimmed, exact repeats removed."""
    return trim_text(read_table(spark, root, "claim_line", columns)).distinct()


def claim_lines_by_key(spark: SparkSession, root: str,
                       columns: Iterable[str] | None = None) -> DataFrame:
    """Claim lines, text trimmed, one row per (claim_id, claim_line_id).

    Rows equal in the key are copies, so this equals removing exact repeats;
    the dedupe leaves the rows hash-partitioned by the key, which a following
    join on the key reuses instead of shuffling again.
    """
    return trim_text(read_table(spark, root, "claim_line", columns)).dropDuplicates(CLAIM_LINE_KEY)


def paid_claim_lines(spark: SparkSession, root: str, columns: Iterable[str] | None = None,
                     within: Column | None = None) -> DataFrame:
    """Deduplicated claim lines whose trimmed status is P (paid).

    When the key columns are selected, repeats are removed by key (see
    :func:`claim_lines_by_key`), so joins on the key reuse the partitioning;
    otherwise exact repeats of the selected columns are removed.  ``within`` is a
    condition on the selected columns, such as a range of dates: it applies before repeats
    are removed, so it reaches the scan.
    """
    cols = None if columns is None else list(dict.fromkeys(
        [*columns, "claim_line_status_type"]))
    keyed = cols is None or all(k in cols for k in CLAIM_LINE_KEY)
    paid = trim_text(read_table(spark, root, "claim_line", cols)).where(F.col("claim_line_status_type") == "P")
    if within is not None:
        paid = paid.where(within)
    # The filters run before the dedupe, so only the lines asked for are shuffled.
    df = paid.dropDuplicates(CLAIM_LINE_KEY) if keyed else paid.distinct()
    return df if columns is None else df.select(*columns)


def claim_items(spark: SparkSession, root: str,
                columns: Iterable[str] | None = None) -> DataFrame:
    return trim_text(read_table(spark, root, "claim_item", columns)).distinct()


def receipts(spark: SparkSession, root: str,
             columns: Iterable[str] | None = None) -> DataFrame:
    """Receipts, text trimmed (case kept), exact repeats removed."""
    return trim_text(read_table(spark, root, "receipt", columns)).distinct()


def covers(spark: SparkSession, root: str) -> DataFrame:
    return trim_text(read_table(spark, root, "cover")).distinct()


def cover_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cover_product").distinct()


def products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension (bounded: one row per product)."""
    return trim_text(read_table(spark, root, "product"))


def persons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person")


def person_memberships(spark: SparkSession, root: str) -> DataFrame:
    return trim_text(read_table(spark, root, "person_membership")).distinct()


def product_fees(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "product_fee")
    return df.withColumn("cover_state", F.upper(F.trim("cover_state"))) \
             .withColumn("cover_type", F.trim("cover_type"))


def codes(spark: SparkSession, root: str, code_set: str) -> DataFrame:
    """The rows of one code table within the shared code list."""
    return read_table(spark, root, "code_list").where(F.col("code_set") == code_set)


# Latest values as literals -------------------------------------------------------

def latest_values(spark: SparkSession, root: str, table: str, column: str, n: int = 1) -> list:
    """The ``n`` largest distinct non-NULL values of a column, newest first.

    One small aggregate over a one-column scan; at most ``n`` values come back.
    Jobs that filter on "the latest rundate" use these as literals, so the
    filter reaches the Parquet scan (or prunes date partitions) instead of
    being a subquery evaluated after the full read.
    """
    c = F.col(column)
    rows = (read_table(spark, root, table, [column]).where(c.isNotNull()).distinct()
            .orderBy(c.desc()).limit(n).collect())
    return [r[0] for r in rows]


def latest_literal(spark: SparkSession, root: str, table: str, column: str) -> Column:
    """The largest value of a column as a typed literal (NULL for an empty table)."""
    values = latest_values(spark, root, table, column, 1)
    dtype = read_table(spark, root, table, [column]).schema[column].dataType
    return F.lit(values[0] if values else None).cast(dtype)


# Landing helpers -------------------------------------------------------------------

def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A literal lookup table (code lists, mappings) with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def copy_with_mapping(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """A landing copy driven by (source column, target column, target type) triples.

    Text is trimmed before casting; a value that does not convert becomes
    NULL rather than failing the load.  Source columns that are absent land
    as NULL, so one mapping can serve extracts of different vintages.
    """
    cols = []
    for src, dst, dtype in mapping:
        c = F.col(f"`{src}`") if src in df.columns else F.lit(None)
        if src in df.columns and isinstance(df.schema[src].dataType, T.StringType):
            c = F.trim(c)
        cols.append(c.try_cast(dtype).alias(dst))
    return df.select(*cols)


def publish_views(frames: dict[str, DataFrame], aliases: dict[str, str] | None = None) -> list[str]:
    """Register each frame as a temporary view under its name, plus pass-through aliases."""
    names = []
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for alias, target in (aliases or {}).items():
        frames[target].createOrReplaceTempView(alias)
        names.append(alias)
    return names
