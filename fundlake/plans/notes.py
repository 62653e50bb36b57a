"""Member notes, retention task lists and agent audit snapshots.

Inputs are DataFrames of the landed administration data:

* notes: ``main_ref_id, main_ref_type, note_text, create_datetime,
  sub_ref_type_id, sub_sub_ref_type_id``; note types ``sub_ref_type_id,
  description`` and subtypes ``sub_sub_ref_type_id, description``;
* tasks: ``membership_id, task_type, create_datetime, completed_flag,
  reason_for_cancel, note_text, branch_group_id``; memberships
  ``membership_id, memship_status``; status labels ``memship_status,
  description``; groups ``group_id, group_type, description, ...``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.sources import sinks

# Note categories kept for member contact history.
NOTE_CATEGORIES = ["Phone Call", "Arrears", "Admin-NoContact"]


def member_notes(notes: DataFrame, types: DataFrame, subtypes: DataFrame) -> DataFrame:
    """Membership notes of the three contact categories, with their subcategory when any."""
    t = (types.where(F.col("description").isin(*NOTE_CATEGORIES))
         .select("sub_ref_type_id", F.col("description").alias("sub_ref_description")))
    st = subtypes.select("sub_sub_ref_type_id",
                         F.col("description").alias("sub_sub_ref_description"))
    n = notes.where(F.col("main_ref_type") == "M").join(t, "sub_ref_type_id").join(st, "sub_sub_ref_type_id", "left")
    return n.select(F.col("main_ref_id").alias("membership_id"), "note_text",
                    F.col("create_datetime").alias("note_create_date"), "sub_ref_description",
                    "sub_sub_ref_description")


def retention_tasks(tasks: DataFrame, memberships: DataFrame, statuses: DataFrame, groups: DataFrame,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Open retention tasks (type R, not completed) with days on the list at ``as_of``.

    The week ends on Saturday; more than 14 days open is flagged.
    """
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    st = statuses.select("memship_status", F.col("description").alias("_status_label"))
    br = (groups.where(F.col("group_type") == "C")
          .select(F.col("group_id").alias("branch_group_id"), F.col("description").alias("_branch")))
    t = (tasks.where((F.col("task_type") == "R") & (F.col("completed_flag") == "N"))
              .join(memberships.select("membership_id", "memship_status"), "membership_id")
              .join(st, "memship_status", "left").join(br, "branch_group_id", "left"))
    day = F.to_date("create_datetime")
    days = F.datediff(today, day)
    return t.select("membership_id", "task_type",
                    F.coalesce("_status_label", "memship_status").alias("memship_status"),
                    day.alias("tasklist_date"), F.next_day(F.date_sub(day, 1), "Sat").alias("tasklist_week_end"),
                    F.date_format(day, "MMM yyyy").alias("tasklist_month_year"), "completed_flag",
                    "reason_for_cancel", "note_text", F.coalesce("_branch", F.lit("Unknown")).alias("branch_tasklist"),
                    days.alias("days_on_task_list"),
                    F.when(days > 14, "Greater than 14 Days").otherwise("Less than 14 Days").alias("flag_14_days"))


def agent_audit(groups: DataFrame, month: dt.date | str | None = None) -> DataFrame:
    """Agents created or updated in ``month`` (default: the month before the current one)."""
    m = (F.add_months(F.trunc(F.current_date(), "month"), -1) if month is None
         else F.trunc(F.lit(str(month)).cast("date"), "month"))
    g = groups.where((F.col("group_type") == "A") & (F.col("description") != "No Agency")
                     & ((F.trunc(F.to_date("create_datetime"), "month") == m)
                        | (F.trunc(F.to_date("update_datetime"), "month") == m)))
    return g.select(m.alias("snapshot_month"), F.col("group_id").alias("agent_id"),
                    F.col("description").alias("agent_name"),
                    F.to_date("commencement_date").alias("commencement_date"),
                    F.when(F.col("termination_date").isNull(), "Active")
                     .otherwise(F.date_format("termination_date", "dd/MM/yyyy")).alias("termination_date"),
                    F.to_date("create_datetime").alias("create_date"), "create_operator",
                    F.to_date("update_datetime").alias("update_date"), "update_operator")


def write_agent_audit(audit: DataFrame, path: str, month: dt.date | str) -> sinks.LoadReport:
    """Replace that month's partition of the agent snapshot table (empty months are cleared)."""
    first = dt.date.fromisoformat(str(month)[:10]).replace(day=1)
    return sinks.replace_partitions(audit, path, "snapshot_month", periods=[first])


# Retained members ----------------------------------------------------------------------

# Note types recording a retained member and a terminated member.
RETENTION_NOTE_TYPES = [122, 123]


def retained_members(notes: DataFrame, types: DataFrame, premiums: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per retention or termination note with its operator, annual premium and channel.

    ``notes`` carry ``main_ref_id, sub_ref_type_id, operator, create_datetime,
    note_text``; ``types`` carry ``sub_ref_type_id, description``;
    ``premiums`` carry ``membership_id, annual_premium`` (for example
    ``revenue.annual_premium``, one row per membership); ``channels`` carry
    ``membership_id, sales_channel`` (one row per membership).  Only
    memberships with a premium are kept; no channel reads "No Channel".
    """
    t = types.select("sub_ref_type_id", F.col("description").alias("retained_or_terminated"))
    n = (notes.where(F.col("sub_ref_type_id").isin(*RETENTION_NOTE_TYPES)).join(t, "sub_ref_type_id")
              .withColumnRenamed("main_ref_id", "membership_id"))
    x = n.join(premiums.select("membership_id", "annual_premium"), "membership_id") \
         .join(channels.select("membership_id", "sales_channel"), "membership_id", "left")
    return x.select("membership_id", "retained_or_terminated", "operator",
                    F.to_date("create_datetime").alias("note_date"), "note_text", "annual_premium",
                    F.coalesce("sales_channel", F.lit("No Channel")).alias("sales_channel"))
