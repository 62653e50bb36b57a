"""Automated claim processing: one consolidated feed of processed claim lines and claims.

Inputs are DataFrames of the landed automation extracts:

* feeds: service name -> line feed with ``execution_id, process_time,
  claimNumber, Line_Item_Number, Provider_Number, Item_Number, Net_Price,
  Service_Date, service_type`` (columns a feed lacks read as NULL);
* claim_info: ``execution_id, process_time, claimNumber, memberID,
  claimType, claim_status, process_status, process_remarks``;
* statuses: ``claim_id, claim_status_version, claim_status_type,
  status_date``; status_types: ``claim_status_type, description``;
* fee_limits: ``service_type, item_number, critical_red_lower_limit,
  critical_red_upper_limit, warning_blue_lower_limit, warning_blue_upper_limit``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import to_local
from fundlake.functions.rules import recode
from fundlake.operators.sets import stack

# Claim statuses older than this date are not considered for the latest status.
STATUS_HISTORY_FROM = "2024-01-01"

LINE_COLUMNS = ["execution_id", "process_time", "claimNumber", "Line_Item_Number", "Provider_Number", "Item_Number",
                "Net_Price", "Service_Date", "service_type"]


def display_reason(remarks: Column, reasons: Mapping[str, str]) -> Column:
    """The reason whose prefix a remark starts with, in order; other remarks pass through."""
    return F.coalesce(*[F.when(remarks.startswith(prefix), reason) for prefix, reason in reasons.items()], remarks)


def automation_claims(feeds: Mapping[str, DataFrame], claim_info: DataFrame, statuses: DataFrame,
                      status_types: DataFrame, fee_limits: DataFrame, claim_types: Mapping[str, str],
                      reasons: Mapping[str, str], zone: str = "Australia/Sydney") -> DataFrame:
    """Line feeds and claim-level rows stacked, with reasons, local process date, fee limits
    and the claim's latest status.

    Claim-level rows carry the claim type normalised by ``claim_types`` and the
    reason that ``reasons`` gives for the start of the remark; line rows take member, remarks and
    statuses from the claim info by claim number.  Per-claim inputs are
    reduced to one row per claim (grouped ``max_by``) before joining.
    """
    lines = stack({name: f.select(*[F.col(c) if c in f.columns else F.lit(None).alias(c) for c in LINE_COLUMNS])
                   for name, f in feeds.items()}, "source")
    info = claim_info.where(F.col("execution_id").isNotNull() & (F.trim("execution_id") != ""))
    ctype = recode(F.col("claimType"), claim_types)
    remarks = F.col("process_remarks")
    claims = info.select(
        "execution_id", "process_time", "claimNumber", F.lit(None).cast("string").alias("Line_Item_Number"),
        F.lit(None).cast("string").alias("Provider_Number"), F.lit(None).cast("string").alias("Item_Number"),
        F.lit(None).cast("double").alias("Net_Price"), F.lit(None).cast("date").alias("Service_Date"),
        ctype.alias("service_type"), F.lit("ClaimInfo").alias("source"),
        display_reason(remarks, reasons).alias("reasons_display"))
    rows = lines.unionByName(claims, allowMissingColumns=True)
    per_claim = info.groupBy("claimNumber").agg(
        F.max_by(F.struct("memberID", "process_remarks", "claim_status", "process_status"), "process_time")
        .alias("_info"))
    st = status_types.select("claim_status_type", F.col("description").alias("_st"))
    latest = (statuses.where(F.col("status_date") >= F.lit(STATUS_HISTORY_FROM).cast("timestamp"))
              .join(st, "claim_status_type", "left").groupBy("claim_id")
              .agg(F.max_by("_st", "claim_status_version").alias("max_claim_status"))
              .select(F.col("claim_id").cast("string").alias("claimNumber"), "max_claim_status"))
    fees = fee_limits.select(F.col("service_type").alias("service_type"),
                             F.col("item_number").cast("string").alias("Item_Number"),
                             "critical_red_lower_limit", "critical_red_upper_limit", "warning_blue_lower_limit",
                             "warning_blue_upper_limit").dropDuplicates(["service_type", "Item_Number"])
    x = (rows.withColumn("claimNumber", F.col("claimNumber").cast("string"))
             .join(per_claim.withColumn("claimNumber", F.col("claimNumber").cast("string")), "claimNumber", "left")
             .join(latest, "claimNumber", "left")
             .join(fees, ["service_type", "Item_Number"], "left"))
    local_day = F.to_date(to_local(F.col("process_time"), zone))
    return x.select(
        "execution_id", "process_time", local_day.alias("process_date_local"),
        F.date_format(local_day, "MMMM yyyy").alias("month_year"), F.col("claimNumber").alias("claim_id"),
        F.when(F.col("Line_Item_Number").isNotNull(),
               F.concat_ws("-", "claimNumber", "Line_Item_Number")).alias("claim_key"),
        "Provider_Number", "Item_Number", "Net_Price", "Service_Date", "service_type", "source",
        F.col("_info.memberID").alias("membership_id"), F.col("_info.process_remarks").alias("reasons"),
        "reasons_display", F.col("_info.claim_status").alias("status"),
        F.col("_info.process_status").alias("process_status"), "max_claim_status",
        "critical_red_lower_limit", "critical_red_upper_limit", "warning_blue_lower_limit", "warning_blue_upper_limit")
