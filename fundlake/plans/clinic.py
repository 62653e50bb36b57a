"""Clinic activity: patient return visits and chair utilisation.

Input visits carry ``patient_id, visit_date`` (attended visits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import dates as D


def patient_retention(visits: DataFrame, low: int = 1, high: int = 365) -> DataFrame:
    """Days from each attended visit to the patient's next; returned when ``low``..``high``.

    Visits without a patient count as one unknown patient's; a visit without a
    date has no next one.
    """
    v = visits.select("patient_id", "visit_date").distinct()
    w = Window.partitionBy("patient_id").orderBy(F.col("visit_date").asc_nulls_last())
    x = v.withColumn("next_visit", F.lead("visit_date").over(w))
    gap = F.datediff("next_visit", "visit_date")
    return x.select("patient_id", "visit_date", "next_visit", gap.cast("int").alias("gap_days"),
                    F.coalesce(gap.between(low, high), F.lit(False)).alias("returned"))


# Chair utilisation -------------------------------------------------------------------

CHAIRS = 5


def chair_utilisation(appointments: DataFrame, chairs: int = CHAIRS) -> DataFrame:
    """Attended minutes per day and practitioner, laid out on numbered chairs.

    ``appointments`` carry ``appt_date, practitioner, duration_min,
    attended_flag`` (``Y`` = attended).  Practitioners with attended minutes
    on a day take chairs 1, 2, ... in name order; every day with any
    appointment shows all ``chairs`` chairs (empty ones with NULL
    practitioner), and a practitioner beyond the last chair is not shown.
    Numbering is a window per day (bounded by the practitioners working that
    day); the chair spine is an explode of ``chairs`` numbers per day.
    """
    a = appointments.withColumn("practitioner", F.upper(F.trim("practitioner"))) \
                    .withColumn("date", F.to_date("appt_date"))
    minutes = (a.where(F.col("attended_flag") == "Y").groupBy("date", "practitioner")
                .agg(F.sum("duration_min").alias("duration_min")))
    w = Window.partitionBy("date").orderBy(F.col("practitioner").asc_nulls_last())
    ranked = minutes.withColumn("chair_id", F.row_number().over(w))
    days = a.select("date").where(F.col("date").isNotNull()).distinct()
    spine = days.select("date", F.explode(F.sequence(F.lit(1), F.lit(chairs))).alias("chair_id"))
    out = spine.join(ranked, ["date", "chair_id"], "left")
    return out.select("date", "chair_id", "practitioner", "duration_min",
                      D.fiscal_year("date").alias("fin_year"), D.fiscal_period("date").alias("fin_period"),
                      D.week_ending("date", "Sun").alias("week_ending"))


# Clinic feedback ---------------------------------------------------------------------

def clinic_feedback(treatments: DataFrame, notes: DataFrame, patient_members: DataFrame,
                    survey_levels: DataFrame | None = None) -> DataFrame:
    """Compliments and complaints recorded as treatments, as promoter / detractor rows.

    ``treatments`` carry ``treat_id, patient_id, treat_date, description``;
    ``notes`` carry ``treat_id, notes``; ``patient_members`` carry
    ``patient_id, member_number``.  A description naming a compliment is a
    promoter, a complaint a detractor.  ``survey_levels`` (``source, date,
    membership_number, comment, nps_level``) are stacked under them when
    given.  Fiscal year and period follow the July start.
    """
    d = F.lower(F.col("description"))
    t = treatments.where(d.contains("compliment") | d.contains("complaint"))
    level = F.when(d.contains("compliment"), "Promoter").when(d.contains("complaint"), "Detractor").otherwise("Passive")
    x = (t.join(notes.select("treat_id", "notes"), "treat_id", "left")
          .join(patient_members.select("patient_id", "member_number"), "patient_id", "left"))
    out = x.select(F.lit("Dental NPS").alias("source"), F.to_date("treat_date").alias("date"),
                   F.col("member_number").alias("membership_number"), F.col("notes").alias("comment"),
                   level.alias("nps_level"))
    if survey_levels is not None:
        out = out.unionByName(survey_levels.select("source", F.to_date("date").alias("date"), "membership_number",
                                                   "comment", "nps_level"))
    return out.withColumn("fin_year", D.fiscal_year("date")).withColumn("fin_period", D.fiscal_period("date"))


# Appointments ------------------------------------------------------------------------

# Age cohorts at the appointment: (upper bound inclusive, label); 75 and over is "75+".
APPOINTMENT_AGE_COHORTS = [(17, "0-17"), (29, "18-29"), (44, "30-44"), (59, "45-59"), (74, "60-74")]

# Status letters and the flag each sets (a status may hold several letters).
STATUS_FLAGS = {"A": "attended_flag", "F": "fta_flag", "U": "uta_flag", "W": "waiting_reschedule_flag"}


def appointments(bookings: DataFrame, patients: DataFrame, member_numbers: DataFrame, payments: DataFrame,
                 since: str, as_of=None) -> DataFrame:
    """Clinic appointments from ``since`` to ``as_of`` with flags, cohorts and payments.

    ``bookings`` carry ``appoint_id, pat_id, app_date, status, duration``;
    ``patients`` carry ``patient_id, date_of_birth``; ``member_numbers``
    carry ``patient_id, membership_id``; ``payments`` carry ``patient_id,
    payment_date, amount``.  Each status letter sets its flag; the age at the
    appointment falls in a cohort (unknown age: ``UNKNOWN``); a patient is new
    on their first appointment date; payments are summed per patient and
    month and attached to that month's appointments.  The first date per
    patient and the monthly payments are grouped aggregates joined back.
    """
    cut = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    b = bookings.where((F.col("pat_id") > 0)).select(
        "appoint_id", F.col("pat_id").alias("patient_id"), F.to_date("app_date").alias("appt_date"), "status",
        F.col("duration").alias("duration_min")).distinct()
    first = b.groupBy("patient_id").agg(F.min("appt_date").alias("first_appt_date"))
    b = b.where((F.col("appt_date") >= F.lit(since).cast("date")) & (F.col("appt_date") <= cut))
    flags = {name: F.when(F.coalesce(F.col("status"), F.lit("")).contains(letter), "Y").otherwise("N")
             for letter, name in STATUS_FLAGS.items()}
    age = D.completed_years("date_of_birth", "appt_date", "anniversary")
    cohort = F.when(age.isNull(), F.lit("UNKNOWN")).when(age < -10, F.lit(None))
    for hi, label in APPOINTMENT_AGE_COHORTS:
        cohort = cohort.when(age <= hi, F.lit(label))
    cohort = cohort.otherwise(F.lit("75+"))
    paid = (payments.withColumn("month", F.trunc(F.to_date("payment_date"), "month"))
            .groupBy("patient_id", "month").agg(F.sum("amount").alias("month_payments")))
    mem = member_numbers.groupBy("patient_id").agg(F.max("membership_id").alias("membership_id"))
    x = (b.join(patients.select("patient_id", "date_of_birth"), "patient_id", "left")
          .join(mem, "patient_id", "left").join(first, "patient_id", "left")
          .withColumn("month", F.trunc("appt_date", "month"))
          .join(paid, ["patient_id", "month"], "left"))
    return x.select(
        "appoint_id", "patient_id", "appt_date", "status", "duration_min", *[v.alias(k) for k, v in flags.items()],
        age.alias("age_at_appt"), cohort.alias("age_cohort"), "membership_id",
        F.when(F.coalesce(F.col("membership_id"), F.lit(0)) > 0, "Y").otherwise("N").alias("member_flag"),
        F.when(F.col("appt_date") == F.col("first_appt_date"), "New Patient").otherwise("Not New").alias("new_patient"),
        "month_payments", D.fiscal_year("appt_date").alias("fin_year"), D.fiscal_period("appt_date").alias("fin_period"))


# Clinic payments ---------------------------------------------------------------------

def fiscal_year_label(d: Column) -> Column:
    """July-start fiscal year as ``2024-25``."""
    fy = D.fiscal_year(d)
    return F.concat((fy - 1).cast("string"), F.lit("-"), F.substring((fy % 100 + 100).cast("string"), 2, 2))


def clinic_payments(allocations: DataFrame, payments: DataFrame, methods: DataFrame, treatments: DataFrame,
                    staff: DataFrame, since: str) -> DataFrame:
    """Live payment amounts allocated to clinic invoices since ``since``, with
    method, billing practitioner and fiscal fields.

    ``allocations`` carry ``invoice_id, payment_id, amount`` (the part of a
    payment applied to an invoice); ``payments`` carry ``payment_id,
    payment_date, ref_status`` (a set status means cancelled); ``methods``
    map ``payment_id`` to ``method``; ``treatments`` carry ``invoice_id,
    provider_id``; ``staff`` carry ``member_id, pers_code, firstname,
    surname``.  One row per distinct (payment, invoice, practitioner, amount).
    """
    live = payments.where(F.col("ref_status").isNull() & F.col("payment_id").isNotNull()).select(
        "payment_id", F.to_date("payment_date").alias("payment_date"))
    x = allocations.join(live, "payment_id").where(F.col("payment_date") >= F.lit(since).cast("date"))
    x = x.join(methods.select("payment_id", "method"), "payment_id", "left")
    who = (treatments.select("invoice_id", "provider_id").distinct()
           .join(staff.select(F.col("member_id").alias("provider_id"), F.col("pers_code").alias("bill_dr_number"),
                              F.upper(F.concat_ws(" ", "firstname", "surname")).alias("dentist")), "provider_id")
           .drop("provider_id"))
    x = x.join(who, "invoice_id", "left")
    d = F.col("payment_date")
    return x.select("payment_id", "invoice_id", "amount", F.coalesce("method", F.lit("MISSING")).alias("payment_method"),
                    "dentist", "bill_dr_number", F.trunc(d, "month").alias("month"),
                    D.week_ending(d, "Sun").alias("week_end"), D.fiscal_year(d).alias("fin_year"),
                    fiscal_year_label(d).alias("fin_year_label"), D.fiscal_period(d).alias("fin_period"),
                    F.lit("Clinic Payments").alias("source")).distinct()


# Practitioner hours ------------------------------------------------------------------

def practitioner_hours(bookings: DataFrame, admin_patients: list, payroll_hours: DataFrame, since: str,
                       as_of=None) -> DataFrame:
    """Admin and meeting bookings in hours, stacked with payroll leave and paid hours, by week.

    ``bookings`` carry ``appoint_id, pat_id, practitioner, app_date,
    duration`` (minutes); bookings against the placeholder patients in
    ``admin_patients`` are admin or meeting time.  ``payroll_hours`` carry
    ``payroll_key, full_name, hours, transaction_type, leave_reason, source,
    payroll_run_date`` (see ``payroll.hours_extracts``).  Weeks end on
    Sunday; weeks from ``since`` to ``as_of`` are kept.
    """
    cut = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    adm = bookings.where(F.col("pat_id").isin(*admin_patients)).select(
        F.upper(F.trim("practitioner")).alias("practitioner"), F.to_date("app_date").alias("date"),
        (F.col("duration") / 60).alias("hours"), F.lit(None).cast("string").alias("transaction_type"),
        F.lit(None).cast("string").alias("leave_reason"), F.lit("AdminMeetingAppts").alias("source_calc"),
        F.col("appoint_id").cast("string").alias("record_key")).distinct()
    pay = payroll_hours.select(
        F.upper(F.trim("full_name")).alias("practitioner"), F.to_date("payroll_run_date").alias("date"),
        "hours", "transaction_type", "leave_reason", F.col("source").alias("source_calc"),
        F.col("payroll_key").alias("record_key")).distinct()
    x = adm.unionByName(pay).withColumn("week_end", D.week_ending("date", "Sun"))
    x = x.where((F.col("week_end") >= F.lit(since).cast("date")) & (F.col("week_end") <= cut))
    return x.select("practitioner", "date", "week_end", "hours", "transaction_type", "leave_reason", "source_calc",
                    "record_key", D.fiscal_year("week_end").alias("fin_year"),
                    D.fiscal_period("week_end").alias("fin_period"))


# One clinic fact -----------------------------------------------------------------------

def clinic_fact(parts: dict[str, DataFrame], date_col: str = "date") -> DataFrame:
    """Clinic facts stacked into one table tagged by source, with one period key.

    ``parts`` maps a source name to a DataFrame holding ``date_col``; columns
    a part lacks are NULL.  Every row gets ``fin_year``, ``fin_period`` and
    ``period`` = fiscal end year x 100 + period, whatever key its source used.
    """
    from fundlake.operators.sets import stack

    x = stack({name: df for name, df in parts.items()}, "source")
    d = F.to_date(date_col)
    return (x.withColumn("fin_year", D.fiscal_year(d)).withColumn("fin_period", D.fiscal_period(d))
             .withColumn("period", D.period_key(d)))
