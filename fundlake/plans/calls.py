"""Contact-centre recordings: finished calls and chats, and daily agent summaries.

Input recordings carry ``recording_id, agent_id, media, start_ts, stop_ts,
duration_s``.  Repeated recordings (same id) are one recording - the earliest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.windows import nulls_last, top_per_key

DETAIL_COLUMNS = ["recording_id", "agent_id", "media", "start_ts", "stop_ts", "duration_s"]


def call_detail(recordings: DataFrame, years: int = 5) -> DataFrame:
    """Finished recordings (positive duration) that started in the last ``years`` years.

    The window ends at the latest recording start.
    """
    one = top_per_key(recordings, ["recording_id"],
                      [*nulls_last("start_ts"), *nulls_last("agent_id"), *nulls_last("duration_s")])
    as_of = recordings.select(F.max("start_ts")).scalar()
    return (one.where(F.col("duration_s").isNotNull() & (F.col("duration_s") > 0)
                      & (F.col("start_ts") >= as_of - F.expr(f"INTERVAL {int(years)} YEARS")))
               .select(*DETAIL_COLUMNS))


def call_summary(detail: DataFrame) -> DataFrame:
    """Calls, span, work, break and integer average per agent, day and medium.

    Subtotals per (agent, day) and per day carry ``media = 'all'`` (and a NULL
    agent for the day total); every level is recomputed from the detail rows
    with grouping sets, in one aggregate.
    """
    d = detail.withColumn("day", F.to_date("start_ts"))
    g = d.groupingSets([["agent_id", "day", "media"], ["agent_id", "day"], ["day"]], "agent_id", "day", "media").agg(
        F.count(F.lit(1)).alias("calls"), F.min("start_ts").alias("_first"), F.max("stop_ts").alias("_last"),
        F.sum("duration_s").alias("work_s"), F.grouping("media").alias("_gm"))
    span = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last"))
    return g.select(
        "agent_id", "day", F.when(F.col("_gm") == 1, F.lit("all")).otherwise(F.col("media")).alias("media"),
        F.col("calls").cast("long"), span.cast("long").alias("span_s"), F.col("work_s").cast("long"),
        (span - F.col("work_s")).cast("long").alias("break_s"),
        F.floor(F.col("work_s") / F.col("calls")).cast("long").alias("avg_s"))
