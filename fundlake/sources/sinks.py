"""Silver-table writers.

All writes go through Spark's file commit protocol: task output is staged and
only made visible at job commit, so a lost executor or a killed job leaves no
half-written rows for readers, and a rerun simply repeats the write.

* ``full_refresh``       - replace the whole table; returns row count and range.
* ``replace_partitions`` - replace the periods of a run in a table kept by period.
* ``append_once``        - add a run's rows to such a table unless it has that run.
* ``read_periods``       - read such a table.
* ``write_version``      - store the next version of a table that is also read.
* ``merge_by_key``       - upsert by key; later rows replace earlier ones.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.session import scratch_dir

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    rows: int
    min_value: object = None
    max_value: object = None


def _observed(df: DataFrame, range_col: str | None) -> tuple[DataFrame, Observation]:
    obs = Observation("load")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if range_col:
        metrics += [F.min(range_col).alias("lo"), F.max(range_col).alias("hi")]
    return df.observe(obs, *metrics), obs


def _report(obs: Observation) -> LoadReport:
    m = obs.get
    return LoadReport(int(m.get("rows", 0)), m.get("lo"), m.get("hi"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def full_refresh(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 range_col: str | None = None) -> LoadReport:
    """Truncate-and-load: the table at ``path`` becomes exactly ``df``."""
    out, obs = _observed(df, range_col)
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return _report(obs)


def refreshed(df: DataFrame, path: str | None, purpose: str, partition_by: Sequence[str] = (),
              range_col: str | None = None) -> DataFrame:
    """``df`` stored as the whole table at ``path`` (a scratch table by default) and read back.

    The number of rows, and the range of ``range_col``, go to the log.
    """
    path = path or scratch_dir(df.sparkSession, purpose)
    logged(purpose, full_refresh(df, path, partition_by, range_col))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def logged(purpose: str, report: LoadReport | None) -> None:
    if report is None:
        log.info("%s: already loaded", purpose)
    else:
        log.info("%s: %d rows, %s to %s", purpose, report.rows, report.min_value, report.max_value)


PERIOD_LIST = "period string, folder string, columns string"


def period_list(spark: SparkSession, path: str) -> list[Row]:
    """The live periods of the table at ``path`` with their folders, and the table's columns."""
    current = current_version(spark, f"{path.rstrip('/')}/periods")
    return [] if current is None else current.collect()


def read_periods(spark: SparkSession, path: str) -> DataFrame | None:
    """The live rows of a table kept by period, if it was ever written."""
    rows = period_list(spark, path)
    if not rows:
        return None
    columns = StructType.fromJson(json.loads(rows[0]["columns"]))
    folders = [r["folder"] for r in rows if r["folder"]]
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def replace_partitions(df: DataFrame, path: str, partition_by: str,
                       periods: Iterable[object] | None = None,
                       range_col: str | None = None) -> LoadReport:
    """Replace the periods (values of ``partition_by``) that this run produces.

    ``periods`` lists the values the run is responsible for; those without rows are
    cleared.  Other periods are left as they are.  The rows go to a folder of their own
    first; then a short list of the live folders is replaced in one step.  A run that
    breaks off before that changes nothing, and readers never see half of it.  ``df`` is
    computed once.  Replaced folders can be removed at any time.  One writer at a time.
    """
    spark = df.sparkSession
    run = f"{path.rstrip('/')}/data/{uuid.uuid4().hex}"
    out, obs = _observed(df, range_col or partition_by)
    out.withColumn("_period", F.col(partition_by).cast("string")).write.partitionBy("_period").parquet(run)
    report = _report(obs)
    name = lambda folder: unquote(folder.rstrip("/").rsplit("_period=", 1)[1])
    written = {name(folder): folder for folder in _folders(spark, run, "_period=*")}
    replaced = {*written, *map(str, periods or [])}
    live = {r["period"]: r["folder"] for r in period_list(spark, path) if r["folder"] and r["period"] not in replaced}
    columns = df.schema.json()
    rows = [(None, None, columns), *[(period, folder, columns) for period, folder in sorted((live | written).items())]]
    write_version(spark.createDataFrame(rows, PERIOD_LIST).coalesce(1), f"{path.rstrip('/')}/periods")
    return report


def append_once(df: DataFrame, path: str, run_col: str, run_value: object) -> LoadReport | None:
    """Add ``df`` (all rows carry ``run_col = run_value``) unless that run is loaded.

    Returns None when the run value already has rows.  A run that broke off left none.
    """
    if str(run_value) in {r["period"] for r in period_list(df.sparkSession, path)}:
        return None
    return replace_partitions(df, path, run_col)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key, the first by ``order`` - a grouped ``max_by`` on a struct,
    so partial aggregation runs before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*order) if len(order) > 1 else order[0]
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), rank).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))


def _folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """What matches ``pattern`` under ``path``, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().toString() for f in fs.globStatus(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, pattern)) or [])


def _versions(spark: SparkSession, path: str, inside: str = "") -> list[str]:
    """Version folders under ``path``, oldest first; ``inside`` names a file they must hold."""
    return [found.removesuffix(inside) for found in _folders(spark, path, f"version-*{inside}")]


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at ``path``, if there is one."""
    complete = _versions(spark, path, "/_SUCCESS")
    return spark.read.parquet(complete[-1]) if complete else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df``, which may read the table at ``path``, as its next version.

    Earlier versions are left alone, so a write that breaks off loses nothing:
    readers stay on the last complete version, and a rerun writes a new one.
    Old versions can be removed at any time.  One writer at a time.
    """
    spark = df.sparkSession
    taken = _versions(spark, path)
    number = int(taken[-1].rsplit("-", 1)[1]) + 1 if taken else 1
    target = f"{path.rstrip('/')}/version-{number:08d}"
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def merge_by_key(batch: DataFrame, path: str, keys: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Upsert ``batch`` into the table at ``path`` by ``keys`` and return the merged table.

    Existing and incoming rows are unioned and the winner per key chosen by
    ``order`` (highest wins).  Merging the same batch twice yields the same table.
    """
    current = current_version(batch.sparkSession, path)
    merged = batch if current is None else current.select(*batch.columns).unionByName(batch)
    return write_version(latest_per_key(merged, keys, order), path)


def retain_latest(df: DataFrame, date_col: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, older): kept are the ``n`` most recent distinct dates.

    The distinct dates are a small set; they are ranked in a tiny aggregate and
    joined back with a broadcast semi-join.
    """
    dates = df.select(date_col).distinct()
    top = dates.orderBy(F.col(date_col).desc()).limit(n)
    kept = df.join(F.broadcast(top), date_col, "left_semi").select(*df.columns)
    older = df.join(F.broadcast(top), date_col, "left_anti").select(*df.columns)
    return kept, older
