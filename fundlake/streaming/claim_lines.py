"""Streaming ingest of claim-line extract files into a deduplicated claim table.

Claim-line extracts land as Parquet files in a folder.  A Structured Streaming
query picks up new files, and each micro-batch

1. trims the text columns,
2. sends rows missing a key (``claim_id``, ``claim_line_id``) or a
   ``service_date`` to a quarantine table, partitioned by batch id,
3. adds the rest to the claim table, in a partition of its own.

Readers take the row with the latest ``status_date`` of each (``claim_id``,
``claim_line_id``), ties going to the higher ``claim_line_status_type`` (and then
to the higher value of the remaining columns, so the winner never depends on
arrival order).  A batch costs what its own rows cost, whatever the size of the
table.  A batch replayed after a crash replaces its own partitions only, so a
stop followed by a restart gives the table of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.session import scratch_dir
from fundlake.sources.sinks import latest_per_key, path_exists
from fundlake.sources.tables import CLAIM_LINE_KEY, trim_text

CLAIM_COLUMNS = ["claim_id", "claim_line_id", "membership_id", "person_id", "provider_number_id",
                 "claim_type", "claim_line_status_type", "service_date", "status_date"]

CLAIM_SCHEMA = ("claim_id long, claim_line_id long, membership_id long, person_id long, provider_number_id string, "
                "claim_type string, claim_line_status_type string, service_date timestamp_ntz, status_date timestamp_ntz")

# What the ingest keeps per key: the latest claim-line row with complete keys.
LATEST_CLAIM_LINE_SQL = """
SELECT claim_id, claim_line_id, membership_id, person_id, provider_number_id,
       claim_type, claim_line_status_type, service_date, status_date
FROM (
  SELECT claim_id, claim_line_id, membership_id, person_id,
         trim(provider_number_id) AS provider_number_id, trim(claim_type) AS claim_type,
         trim(claim_line_status_type) AS claim_line_status_type, service_date, status_date,
         row_number() OVER (PARTITION BY claim_id, claim_line_id
                            ORDER BY status_date DESC NULLS LAST,
                                     trim(claim_line_status_type) DESC NULLS LAST) AS rn
  FROM claim_line
  WHERE claim_id IS NOT NULL AND claim_line_id IS NOT NULL AND service_date IS NOT NULL
) WHERE rn = 1
"""


def winner_order(columns: Sequence[str]) -> list[Column]:
    """Latest status date, then highest status type, then the other columns."""
    first = ["status_date", "claim_line_status_type"]
    rest = [c for c in columns if c not in first and c not in CLAIM_LINE_KEY]
    return [F.col(c) for c in first + rest]


def split_quarantine(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) rows of a trimmed batch."""
    complete = (F.col("claim_id").isNotNull() & F.col("claim_line_id").isNotNull()
                & F.col("service_date").isNotNull())
    return batch.where(complete), batch.where(~complete)


def ingest_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """One micro-batch: trim, quarantine incomplete rows, store the rest; a replay replaces what it wrote before."""
    rows = trim_text(batch.select(*CLAIM_COLUMNS)).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        for part, path in zip(split_quarantine(rows), (table_path, quarantine_path)):
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(path))
    finally:
        rows.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                 checkpoint_path: str, files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest of Parquet files under ``source_dir``.

    The file schema is taken from the files already there (a footer read);
    ``files_per_batch`` bounds each micro-batch.  With ``available_now`` the
    query processes what has landed and stops; otherwise it keeps running.
    """
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = _stream_location(spark, source_dir)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, table_path, quarantine_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single landed file is watched through
    its parent folder, filtered to its own name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return hpath.getParent().toString(), hpath.getName()


def read_claim_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest row of every claim line; no rows before the first batch."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], CLAIM_SCHEMA)
    rows = spark.read.schema(CLAIM_SCHEMA).parquet(table_path).select(*CLAIM_COLUMNS)
    return latest_per_key(rows, CLAIM_LINE_KEY, winner_order(CLAIM_COLUMNS)).select(*CLAIM_COLUMNS)


def claim_line_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed ``claim_line`` files into a fresh claim table and return it.

    Table, quarantine and stream checkpoint live in a new folder under the
    cluster's shared checkpoint directory.
    """
    base = scratch_dir(spark, "claim-ingest")
    table, quarantine, checkpoint = f"{base}/claims", f"{base}/quarantine", f"{base}/checkpoint"
    query = start_ingest(spark, f"{root.rstrip('/')}/claim_line.parquet", table, quarantine, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"claim-line ingest failed: {query.exception()}")
    return read_claim_table(spark, table)
