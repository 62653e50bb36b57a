"""Members who were kept or lost, with what they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans.member_files import entries
from fundlake.plans.revenue import annual_premium
from fundlake.sources import tables as S


def retained_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per retention or termination note with its operator, the annual premium and sales channel.

    The premium is NULL for memberships without one now, as most terminated ones.
    """
    notes = entries(spark, root, "notes", "create_datetime").where(
        (F.col("ref_type") == "M") & F.col("note_type").isin("Retained", "Terminated"))
    snap = S.read_table(spark, root, "member_snapshot", ["membership_id", "rundate", "sales_channel_description"])
    channels = snap.groupBy("membership_id").agg(F.max_by(F.trim("sales_channel_description"), "rundate").alias("sales_channel"))
    premiums = annual_premium(spark, root).groupBy("membership_id").agg(F.max("annual_premium").alias("annual_premium"))
    return (notes.select("membership_id", "note_id", F.col("note_type").alias("outcome"), F.col("create_operator").alias("operator"),
                         "create_datetime", "note_text")
            .join(premiums, "membership_id", "left").join(channels, "membership_id", "left"))
