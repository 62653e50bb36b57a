"""Payroll: employee status per pay run, hours by pay week, latest leave.

Inputs are DataFrames of the landed payroll data:

* transactions: ``payroll_key, employee_id, division, branch, cost_account,
  transaction_type_id, payroll_run_date``;
* employees: ``employee_id, given_name, surname, termination_date``;
* hours (leave or shift lines): ``employee_id, date_start, hours, type_desc,
  reason_desc``;
* period_ends: ``pe_date`` (the last day of each seven-day pay week);
* positions: ``employee_id, department, job_classification, date_held_from,
  date_held_to`` (NULL = still held);
* leave: ``employee_id, time_start, ...``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions import dates as D
from fundlake.functions.rules import contains_any
from fundlake.operators.ranges import interval_join, range_lookup
from fundlake.sources.sinks import latest_per_key

FAR_FUTURE = "9999-01-01"


def employee_status(transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Active or Terminated per pay transaction.

    An employee is Terminated only on their last pay run, and only if the
    termination date minus one day is on or before that run; every other
    transaction is Active.  The last run per employee is a grouped maximum
    joined back on the employee.
    """
    last = transactions.groupBy("employee_id").agg(F.max("payroll_run_date").alias("_last"))
    term = employees.select("employee_id", F.coalesce(F.to_date("termination_date"), F.lit(FAR_FUTURE).cast("date"))
                            .alias("_term"))
    x = transactions.join(last, "employee_id", "left").join(term, "employee_id", "left")
    x = x.withColumn("_term", F.coalesce("_term", F.lit(FAR_FUTURE).cast("date")))
    gone = (F.date_sub("_term", 1) <= F.to_date("payroll_run_date")) & (F.col("payroll_run_date") == F.col("_last"))
    return x.select(*transactions.columns,
                    (F.col("payroll_run_date") == F.col("_last")).alias("last_payroll_run"),
                    F.when(gone, "Terminated").otherwise("Active").alias("employee_status"),
                    F.when(gone, 0).otherwise(1).alias("active_flag"),
                    F.when(gone, 1).otherwise(0).alias("terminated_flag"))


def hours_by_pay_period(hours: DataFrame, employees: DataFrame, period_ends: DataFrame, positions: DataFrame,
                        source: str, as_of: dt.date | str | None = None, years: int = 5) -> DataFrame:
    """Hours lines placed in their pay week and the position held at the week's end.

    A line belongs to the period ending within six days after its start; a
    line without such a period is kept with a NULL run date.  Lines start at most
    ``years`` years before ``as_of``.
    """
    cut = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    h = hours.where(F.to_date("date_start") >= F.add_months(cut, -12 * years))
    pe = period_ends.select(F.to_date("pe_date").alias("pe_date")).distinct().withColumn("_from", F.date_sub("pe_date", 6))
    h = range_lookup(h, pe, F.to_date("date_start"), "_from", "pe_date")
    pos = positions.select("employee_id", "department", "job_classification",
                           F.to_date("date_held_from").alias("held_from"),
                           F.to_date("date_held_to").alias("held_to"))
    x = interval_join(h, pos, ["employee_id"], "pe_date", "held_from", "held_to", how="left")
    # Text keys and labels are joined with NULL propagation: a missing part gives NULL.
    emp = employees.select("employee_id", F.concat("surname", F.lit(", "), "given_name").alias("full_name"))
    x = x.join(emp, "employee_id", "left")
    return x.select(F.concat(F.col("employee_id").cast("string"), F.lit("|"), F.date_format("pe_date", "yyyyMMdd"))
                    .alias("payroll_key"), "employee_id", F.col("department").alias("cost_centre"),
                    F.col("hours").alias("hrs"), F.col("type_desc").alias("transaction_type"),
                    F.col("reason_desc").alias("leave_reason"),
                    F.concat("type_desc", F.lit("-"), "reason_desc").alias("leave_type"),
                    F.lit(source).alias("source"), F.col("pe_date").alias("payroll_run_date"), "full_name",
                    "job_classification")


def latest_leave(leave: DataFrame, employees: DataFrame, name_patterns: Sequence[str] = (),
                 month: dt.date | str | None = None) -> DataFrame:
    """The latest leave record per selected employee, overall or within ``month``.

    Employees are selected when their full name contains any of the patterns
    (case-insensitive; no patterns selects everyone).  The latest record is a
    grouped ``max_by`` (the remaining columns break ties).
    """
    emp = employees.select("employee_id", F.concat_ws(" ", "given_name", "surname").alias("full_name"))
    if name_patterns:
        emp = emp.where(contains_any(F.lower("full_name"), [p.lower() for p in name_patterns]))
    lv = leave.where(F.col("time_start").isNotNull()).join(emp, "employee_id")
    if month is not None:
        m = F.lit(str(month)).cast("date")
        lv = lv.where((F.year("time_start") == F.year(m)) & (F.month("time_start") == F.month(m)))
    others = [c for c in lv.columns if c not in ("employee_id", "time_start")]
    return latest_per_key(lv, ["employee_id"], [F.col("time_start"), *[F.col(c) for c in others]])


# Employee master ---------------------------------------------------------------------

# Cost accounts whose staff work a 38-hour week by default; everyone else works
# 35 hours.  Callers add their clinics' own cost accounts.
LONG_WEEK_ACCOUNTS = ["Employee Dentists"]


def _service_group(years: Column, archive: bool) -> Column:
    """Length-of-service group.  Current staff records leave the gap between 9
    and 10 years ungrouped; archived records close it."""
    if archive:
        return (F.when(years < 1, "<1").when(years <= 5, "1 to 5 years").when(years <= 10, "6 to 10 years")
                 .when(years.isNotNull(), "10+ years"))
    return (F.when(years < 1, "<1").when(years <= 5, "1 to 5 years").when(years <= 9, "6 to 10 years")
             .when(years >= 10, "10+ years"))


def _employees(df: DataFrame, archive: bool, long_week_accounts) -> DataFrame:
    hired, term = F.to_date("hired_date"), F.to_date("termination_date")
    code = F.regexp_replace("employee_code", "H", "") if archive else F.col("employee_code")
    acct = F.col("default_cost_account_description")
    basis = F.when(acct.isin(*long_week_accounts), 38).otherwise(35)
    return df.select(
        "employee_id", code.alias("employee_code"), "surname", "first_name", hired.alias("hired_date"),
        D.fiscal_year(hired).alias("hired_fin_year"), F.date_format(F.trunc(hired, "month"), "MMM-yyyy")
        .alias("hired_month_year"), "years_of_service",
        _service_group(F.col("years_of_service"), archive).alias("los_group"),
        acct.alias("default_cost_account_description"),
        F.upper(acct).startswith("DIRECTOR").cast("int").alias("director_flag"),
        term.alias("termination_date"), D.fiscal_year(term).alias("termination_fin_year"),
        F.date_format(F.trunc(term, "month"), "MMM-yyyy").alias("termination_month_year"),
        "termination_reason", "award", "award_level", "normal_hours_paid",
        (F.col("normal_hours_paid") / 35).alias("fte_35"), (F.col("normal_hours_paid") / 38).alias("fte_38"),
        (F.col("normal_hours_paid") / basis).alias("fte"), F.lit(archive).alias("from_archive"))


def employee_master(current: DataFrame, archive: DataFrame, awards: DataFrame,
                    long_week_accounts=tuple(LONG_WEEK_ACCOUNTS)) -> DataFrame:
    """Current staff plus archived staff not in the current extract, with fiscal
    years of hire and exit, service group, award minimum rate and FTE.

    ``current`` and ``archive`` carry ``employee_id, employee_code, surname,
    first_name, hired_date, years_of_service, default_cost_account_description,
    termination_date, termination_reason, award, award_level,
    normal_hours_paid``; ``awards`` carry ``award, award_level,
    min_hourly_rate, pay_point`` (a small rule table).  Staff of the cost
    accounts in ``long_week_accounts`` work a 38-hour week, others 35 hours;
    FTE is normal hours over that week.
    """
    from fundlake.operators.sets import prefer_current

    staff = prefer_current(_employees(current, False, long_week_accounts),
                           _employees(archive, True, long_week_accounts), ["employee_id"])
    a = awards.select("award", "award_level", "min_hourly_rate", "pay_point")
    return staff.join(a, ["award", "award_level"], "left")


# Pay transactions --------------------------------------------------------------------

# Effective dates before this day are unreliable and replaced by the pay week date;
# transactions effective before the second date are not loaded.
EFFECTIVE_DATE_TRUSTED_FROM = "2016-02-01"
TRANSACTIONS_FROM = "2007-07-01"

# Transaction types of the leave-hours and paid-hours extracts (they overlap).
LEAVE_HOUR_TYPES = ["Sick Leave", "Annual Leave", "Other Leave", "Long Service Leave", "Paid Maternity Leave"]
PAID_HOUR_TYPES = ["Annual Leave", "Double Time Pay", "Long Service Leave", "Normal Pay", "Other Leave",
                   "Sick Leave", "Time and a Half Pay"]


def payroll_transactions(current: DataFrame, archive: DataFrame, periods: DataFrame, pay_weeks: DataFrame,
                         leave_reasons: DataFrame, transaction_types: DataFrame) -> DataFrame:
    """Pay lines of the current and archived payroll with groups and flags.

    ``current`` / ``archive`` carry ``transaction_id, employee_id, period_id,
    leave_reason_id, adds_deds_id, cost_centre, effective_date, hours,
    amount``; ``periods`` map ``period_id`` to ``payroll_run_date``;
    ``pay_weeks`` map ``period_id`` to ``pay_week_date``; ``leave_reasons``
    (``leave_reason_id, description, group_name, is_unplanned``) and
    ``transaction_types`` (``adds_deds_id, description, group_name``) are code
    tables; a reason without a group is its own.
    """
    lines = current.withColumn("from_archive", F.lit(False)).unionByName(
        archive.withColumn("from_archive", F.lit(True)), allowMissingColumns=True)
    per = periods.select("period_id", "payroll_run_date")
    weeks = pay_weeks.select("period_id", F.to_date("pay_week_date").alias("pay_week_date"))
    reasons = leave_reasons.select(F.col("leave_reason_id"), F.col("description").alias("leave_reason"),
                                   F.col("group_name").alias("reason_group"), "is_unplanned")
    types = transaction_types.select(F.col("adds_deds_id"),
                                     F.col("description").alias("transaction_type"), F.col("group_name").alias("transaction_group"))
    x = (lines.join(per, "period_id", "left").join(weeks, "period_id", "left")
              .join(reasons, "leave_reason_id", "left").join(types, "adds_deds_id", "left"))
    eff = F.to_date("effective_date")
    x = x.where(eff >= F.lit(TRANSACTIONS_FROM).cast("date"))
    return x.select(
        "transaction_id", "employee_id", "period_id",
        F.concat_ws("|", F.col("employee_id").cast("string"), F.col("period_id").cast("string")).alias("payroll_key"),
        "payroll_run_date", "pay_week_date", "leave_reason_id", "leave_reason",
        F.coalesce(F.col("is_unplanned").cast("int"), F.lit(0)).alias("unplanned_leave_flag"),
        F.coalesce("reason_group", "leave_reason").alias("leave_grouped_reason"),
        F.col("adds_deds_id").alias("transaction_type_id"), "transaction_type", "transaction_group", "cost_centre",
        F.when(eff < F.lit(EFFECTIVE_DATE_TRUSTED_FROM).cast("date"), F.col("pay_week_date")).otherwise(eff)
        .alias("effective_date"), "hours", "amount",
        (F.col("transaction_type") == "Net Pay").cast("int").alias("include_flag"),
        F.col("transaction_type").isin("Tax", "Normal Pay", "Annual Leave").cast("int").alias("include_flag2"),
        "from_archive")


def hours_extracts(transactions: DataFrame) -> DataFrame:
    """Leave-hours and paid-hours rows stacked with their source tag.

    A leave line of a type in both lists appears in both extracts, as the
    reports built on them expect.
    """
    cols = ["payroll_key", "employee_id", "cost_centre", "hours", "transaction_type", "leave_reason"]
    leave = transactions.where(F.col("transaction_type").isin(*LEAVE_HOUR_TYPES)).select(
        *cols, F.lit("LeaveHrs").alias("source"))
    paid = transactions.where(F.col("transaction_type").isin(*PAID_HOUR_TYPES)).select(
        *cols, F.lit("HrsPaid").alias("source"))
    return leave.unionByName(paid)
