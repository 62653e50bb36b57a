"""Latest promotion and sales channel per person.

Inputs are DataFrames of the landed promotion data:

* references: ``person_id, status_date, promotion_id, sales_channel_id, operator``;
* promotions: ``promotion_id, description``;
* channels: ``sales_channel_id, description``;
* operators: ``oper_name, first_name, surname``;
* person_memberships: ``person_id, membership_id, relationship``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_promotion(references: DataFrame, promotions: DataFrame, channels: DataFrame, operators: DataFrame,
                     person_memberships: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every promotion reference at the person's latest status date up to ``as_of`` (ties kept).

    Descriptions and the operator's name are looked up; the person is placed
    on their highest membership id.  The latest date per person is a grouped
    maximum joined back on (person, date).
    """
    cut = F.current_timestamp() if as_of is None else F.lit(str(as_of)).cast("timestamp")
    r = references.where(F.col("status_date") <= cut)
    latest = r.groupBy("person_id").agg(F.max("status_date").alias("status_date"))
    r = r.join(latest, ["person_id", "status_date"])
    top_ms = person_memberships.groupBy("person_id").agg(F.max("membership_id").alias("membership_id"))
    pm = person_memberships.join(top_ms, ["person_id", "membership_id"]).select(
        "person_id", "membership_id", "relationship").dropDuplicates(["person_id", "membership_id"])
    x = (r.join(promotions.select("promotion_id", F.col("description").alias("promotion_description")),
                "promotion_id", "left")
          .join(channels.select("sales_channel_id", F.col("description").alias("sales_channel_description")),
                "sales_channel_id", "left")
          .join(operators.select(F.col("oper_name").alias("operator"), "first_name", "surname"), "operator", "left")
          .join(pm, "person_id", "left"))
    return x.select("membership_id", "person_id", "status_date", "promotion_id", "promotion_description",
                    "sales_channel_id", "sales_channel_description", "first_name", "surname",
                    F.col("operator").alias("oper_name"), "relationship")
