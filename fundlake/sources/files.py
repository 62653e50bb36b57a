"""File sources and the CSV export sink.

* ``read_delimited``     - CSV, tab or pipe files; header on the first or the
  second line (a title line above it); byte-order mark removed; text trimmed.
* ``read_survey_export`` - survey exports: a header, then two metadata rows
  (question text and import ids) before the answers; answers may hold
  newlines inside quotes.
* ``read_json_records``  - landed API pages, one JSON document per file, whose
  records sit in an array at a dotted path; an empty page still yields the
  declared schema.
* ``write_csv``          - overwrite or append a CSV export, optionally under a
  date-stamped name.

Leading rows are dropped per file without collecting anything: each row gets
``monotonically_increasing_id`` straight from the scan (consecutive within a
file's first split), the smallest id per file is found in a small aggregate
(one row per file), and rows below ``min + n`` are filtered out.
"""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.sources.tables import trim_text

BOM = "\ufeff"  # byte-order mark some exports start with


def _csv(spark: SparkSession, path: str, sep: str, header: bool, schema, multiline: bool):
    r = (spark.read.option("sep", sep).option("header", header).option("multiLine", multiline)
         .option("escape", '"').option("encoding", "UTF-8"))
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def drop_leading_rows(df: DataFrame, n: int) -> DataFrame:
    """Drop the first ``n`` rows of every file of a freshly read file source.

    Must be applied directly to the reader's DataFrame, before any shuffle, so
    that row ids follow file order.
    """
    if n <= 0:
        return df
    cols = df.columns
    x = df.select("*", F.col("_metadata.file_path").alias("_file"),
                  F.col("_metadata.file_block_start").alias("_block"),
                  F.monotonically_increasing_id().alias("_rid"))
    firsts = (x.where(F.col("_block") == 0).groupBy("_file").agg(F.min("_rid").alias("_first")))
    y = x.join(firsts, "_file", "left")
    keep = (F.col("_block") > 0) | (F.col("_rid") >= F.col("_first") + n)
    return y.where(keep).select(*cols)


def _clean_names(names):
    return [n.replace(BOM, "").strip() if n is not None else f"_c{i}" for i, n in enumerate(names)]


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header_row: int = 1,
                   schema: T.StructType | str | None = None, trim: bool = True) -> DataFrame:
    """Delimited files with the header on line ``header_row`` (1 or 2).

    With a title line above the header (``header_row=2``) the header is read
    from the first file (two lines), every file loses its first two lines, and
    the columns take the header's names.  Column names lose a byte-order mark
    and surrounding spaces.  Text values are trimmed unless ``trim`` is off.
    """
    if header_row not in (1, 2):
        raise ValueError("header_row must be 1 or 2")
    if header_row == 1:
        df = _csv(spark, path, sep, True, schema, False)
        df = df.toDF(*_clean_names(df.columns))
    else:
        lines = spark.read.text(path)
        first_file = lines.select(F.col("_metadata.file_path").alias("f")).first()
        if first_file is None:
            raise ValueError(f"no rows under {path}")
        head = [r[0] for r in spark.read.text(first_file["f"]).limit(2).collect()]
        names = _clean_names(next(csv.reader([head[-1]], delimiter=sep)))
        text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        raw = _csv(spark, path, sep, False, text_schema, False)
        df = drop_leading_rows(raw, 2).toDF(*names)
        if schema is not None:
            target = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    return trim_text(df) if trim else df


def read_survey_export(spark: SparkSession, path: str, metadata_rows: int = 2) -> DataFrame:
    """Survey export files: header, ``metadata_rows`` descriptive rows, then answers.

    Read as multi-line CSV (quoted answers may span lines); the descriptive
    rows are removed from every file.  All values stay text.
    """
    raw = _csv(spark, path, ",", True, None, True)
    raw = raw.toDF(*_clean_names(raw.columns))
    return drop_leading_rows(raw, metadata_rows)


def read_json_records(spark: SparkSession, path: str, record_schema: T.StructType | str,
                      array_path: str = "records") -> DataFrame:
    """Records of landed JSON pages: one row per element of the array at ``array_path``.

    The page schema is built from ``record_schema`` so pages are never
    inferred; a page with an empty or missing array contributes no rows and
    the result keeps the declared columns.
    """
    rec = spark.createDataFrame([], record_schema).schema if isinstance(record_schema, str) else record_schema
    parts = array_path.split(".")
    page: T.DataType = T.ArrayType(rec)
    for name in reversed(parts):
        page = T.StructType([T.StructField(name, page)])
    pages = spark.read.schema(page).option("multiLine", True).json(path)
    return pages.select(F.explode(F.col(array_path)).alias("_r")).select("_r.*")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", stamp: dt.date | None = None,
              sep: str = ",") -> str:
    """Write ``df`` as CSV with a header; ``stamp`` appends ``_yyyyMMdd`` to the name.

    Returns the path written.
    """
    target = f"{path.rstrip('/')}_{stamp:%Y%m%d}" if stamp is not None else path
    df.write.mode(mode).option("header", True).option("sep", sep).option("escape", '"').csv(target)
    return target
