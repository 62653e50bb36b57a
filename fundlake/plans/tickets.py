"""Ticket histories: how long each issue stayed in each status.

Input changes carry ``issue_id, event_id, status, ts`` (one row per status
change).  A change lasts until the issue's next change, or until ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import format_duration, seconds_between
from fundlake.operators.windows import nulls_last, positions_within_key, top_per_key


def time_in_status(changes: DataFrame, as_of=None) -> DataFrame:
    """One row per status change with its end, duration and forward / reverse index.

    ``as_of`` defaults to the latest change.  Repeated change ids count once
    (the earliest).  Changes without an issue form a group of their own, and
    those without a time come first, with no duration.  Positions within an issue come from global sequence
    numbers rather than a window per issue, so an issue with a very long
    history is spread over many tasks.
    """
    c = top_per_key(changes, ["event_id"], [*nulls_last("ts"), *nulls_last("issue_id"), *nulls_last("status")])
    end = changes.select(F.max("ts")).scalar() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    x = (positions_within_key(c, ["issue_id"], ["ts", "event_id"], "ts")
          .withColumn("ends", F.coalesce(F.col("next_value"), end))
          .withColumn("duration_s", seconds_between("ts", "ends")))
    return x.select("issue_id", "event_id", "status", F.col("ts").alias("starts"), "ends", "duration_s",
                    "idx", "rev_idx", format_duration("duration_s").alias("duration_text"))
