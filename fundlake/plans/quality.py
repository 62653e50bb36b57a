"""Data-quality and landing jobs over the landed tables.

* ``key_check``               - declared keys present and unique.
* ``column_profile``          - type, NULL, blank and distinct counts per column.
* ``snapshot_reconciliation`` - the two latest snapshot months compared by membership.
* ``volume_log``              - rows per table and day, logged per check date.
* ``typed_snapshot_landing``  - typed, trimmed, validated snapshot rows; bad rows quarantined.
* ``schema_drift_log``        - added, removed and retyped columns against the schema history.
* ``source_change_check``     - sources whose modified stamp moved since the stored baseline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.quality import (DRIFT_COLUMNS, SCHEMA_COLUMNS, check_key, compare_tables, profile,
                                        schema_drift, schema_rows, source_changes)
from fundlake.session import scratch_dir
from fundlake.sources import sinks
from fundlake.sources import tables as S

# Declared keys of the landed tables.
TABLE_KEYS = {
    "claim_line": ["claim_id", "claim_line_id"],
    "receipt": ["receipt_id"],
    "member_snapshot": ["membership_id", "rundate"],
    "cover": ["membership_id", "cover_version"],
}

PROFILED_TABLES = ["member_snapshot", "claim_line", "receipt", "person"]

# Each logged table and the date column its rows are counted by.
VOLUME_DATES = {"member_snapshot": "rundate", "claim_line": "status_date", "receipt": "create_datetime"}

SNAPSHOT_STATUSES = ["A", "T", "P", "L"]

LANDED_COLUMNS = ["membership_id", "rundate", "memship_status", "join_date", "date_paidto", "cover_type",
                  "cover_state", "product_code", "hosp_product_id", "extras_product_id", "ambuln_product_id",
                  "member_arrears", "member_advance"]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or incomplete key values of each keyed table, with a summary per table."""
    return _union([check_key(S.read_table(spark, root, t, keys), t, keys) for t, keys in TABLE_KEYS.items()])


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows, NULLs, blanks and distinct text values per column of the profiled tables."""
    return _union([profile(S.read_table(spark, root, t), t) for t in PROFILED_TABLES])


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot month against the one before it, keyed by membership."""
    s = S.read_table(spark, root, "member_snapshot").distinct()
    dates = S.latest_values(spark, root, "member_snapshot", "rundate", 2)
    new_date = F.lit(dates[0] if dates else None).cast("timestamp_ntz")
    old_date = F.lit(dates[-1] if dates else None).cast("timestamp_ntz")
    old = s.where(F.col("rundate") == old_date)
    new = s.where(F.col("rundate") == new_date)
    return compare_tables(old, new, "membership_id", exclude=["rundate"])


def volume_log(spark: SparkSession, root: str, check_date: dt.date | str | None = None) -> DataFrame:
    """Rows per table (all, day NULL) and per calendar day of its date column.

    ``check_date`` defaults to the current date of the session.
    """
    cd = F.current_date() if check_date is None else F.lit(str(check_date)).cast("date")
    frames = []
    for t, col in VOLUME_DATES.items():
        d = S.read_table(spark, root, t, [col])
        by_day = d.groupBy(F.to_date(col).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        total = d.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(None).cast("date").alias("day"), "rows")
        frames.append(by_day.unionByName(total).select(cd.alias("check_date"), F.lit(t).alias("table_name"),
                                                       "day", "rows"))
    return _union(frames)


def write_volume_log(log: DataFrame, path: str) -> sinks.LoadReport:
    """Replace this check date's partition of the volume log; other dates stay."""
    return sinks.replace_partitions(log, path, "check_date")


# Typed landing ---------------------------------------------------------------------

def _clean_text(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Landed snapshot rows cleaned and typed, with ``reason`` NULL for good rows.

    Text is trimmed (spaces), empty text becomes NULL and the state is
    upper-cased.  A row is bad when its key is missing, its rundate is not the
    first of a month, or its status is not A, T, P or L.
    """
    raw = S.read_table(spark, root, "member_snapshot", LANDED_COLUMNS)
    text = set(S.string_columns(raw))
    typed = raw.select(*[(_clean_text(c) if c in text else F.col(c)).alias(c) for c in LANDED_COLUMNS])
    typed = typed.withColumn("cover_state", F.upper("cover_state"))
    reason = (F.when(F.col("membership_id").isNull(), "missing membership_id")
               .when(F.col("rundate").isNull(), "missing rundate")
               .when(F.col("rundate") != F.date_trunc("month", F.col("rundate")).cast("timestamp_ntz"),
                     "rundate not first of month")
               .when(~F.coalesce(F.col("memship_status").isin(*SNAPSHOT_STATUSES), F.lit(False)),
                     "unknown memship_status"))
    return typed.withColumn("reason", reason)


def typed_snapshot_landing(spark: SparkSession, root: str) -> DataFrame:
    """Good snapshot rows: exact repeats removed, one row per (membership_id, rundate)."""
    v = snapshot_validation(spark, root).where(F.col("reason").isNull()).drop("reason")
    return v.distinct().dropDuplicates(["membership_id", "rundate"])


def land_snapshots(spark: SparkSession, root: str, target: str, quarantine: str) -> sinks.LoadReport:
    """Write good rows partitioned by rundate and bad rows, with their reason, to a quarantine.

    Both writes replace only the rundates present in this load, so rerunning
    a date replaces that date and nothing else.
    """
    v = snapshot_validation(spark, root)
    sinks.replace_partitions(v.where(F.col("reason").isNotNull()), quarantine, "rundate")
    return sinks.replace_partitions(typed_snapshot_landing(spark, root), target, "rundate")


# Schema drift ------------------------------------------------------------------------

# Tables whose schemas are watched, and how many distinct check days of schema
# snapshots are kept.
DRIFT_TABLES = ["member_snapshot", "claim_line"]
SCHEMA_DAYS_KEPT = 5


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = sinks.current_version(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def log_schema_drift(frames: dict[str, DataFrame], log_path: str, as_of: dt.date | str,
                     keep_days: int = SCHEMA_DAYS_KEPT) -> DataFrame:
    """Check the schemas of ``frames`` (table name -> DataFrame) against the history
    under ``log_path`` and return the whole drift log.

    A rerun on the same day first drops that day's findings and snapshot, so
    it reports the same findings once.  The snapshot of ``as_of`` is then
    stored and only the ``keep_days`` most recent check days are kept.
    """
    spark = next(iter(frames.values())).sparkSession
    day = F.lit(str(as_of)).cast("date")
    hist_path, drift_path = f"{log_path.rstrip('/')}/schema_snapshot", f"{log_path.rstrip('/')}/schema_drift"
    history = _read_or_empty(spark, hist_path, SCHEMA_COLUMNS + ", check_date date")
    logged = _read_or_empty(spark, drift_path, DRIFT_COLUMNS).where(F.col("detected_date") != day)
    rows = [r for t, df in frames.items() for r in schema_rows(df, t)]
    current = spark.createDataFrame(rows, SCHEMA_COLUMNS)
    found = schema_drift(history.where(F.col("check_date") != day), current, logged, day)
    log = sinks.write_version(logged.unionByName(found), drift_path)
    snaps = history.where(F.col("check_date") != day).unionByName(current.withColumn("check_date", day))
    kept, _ = sinks.retain_latest(snaps, "check_date", keep_days)
    sinks.write_version(kept, hist_path)
    return log


def schema_drift_log(spark: SparkSession, root: str, log_path: str | None = None,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Schema drift of the watched landed tables; ``log_path`` defaults to a fresh
    folder (a first run only records the snapshot)."""
    frames = {t: S.read_table(spark, root, t) for t in DRIFT_TABLES}
    return log_schema_drift(frames, log_path or scratch_dir(spark, "schema-log"), as_of or dt.date.today())


# Source change stamps ------------------------------------------------------------------

def source_stamps(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(source, modified) of every file under ``paths``, from a file listing -
    the binary-file source with its content column pruned reads no data."""
    frames = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
              .select(F.col("path").alias("source"), F.col("modificationTime").alias("modified"))
              for p in paths]
    return _union(frames)


def check_sources(spark: SparkSession, paths: list[str], baseline_path: str) -> DataFrame:
    """Flag sources changed since the baseline, then make the current stamps the baseline."""
    baseline = sinks.current_version(spark, baseline_path)
    return source_changes(sinks.write_version(source_stamps(spark, paths), baseline_path), baseline)


def source_change_check(spark: SparkSession, root: str, baseline_path: str | None = None) -> DataFrame:
    """Change stamps of the landed snapshot files against a stored baseline; the
    default baseline is a fresh folder, so that run seeds it."""
    return check_sources(spark, [S.table_path(root, "member_snapshot")],
                         baseline_path or scratch_dir(spark, "source-baseline"))
