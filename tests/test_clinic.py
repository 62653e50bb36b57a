import datetime as dt

from fundlake.plans.clinic import chair_utilisation


def test_chairs_in_name_order_with_empty_chairs(spark):
    d1, d2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    # Made-up practitioner names for the test.
    rows = [(d1, "zed ", 30, "Y"), (d1, "Amy", 20, "Y"), (d1, "amy", 10, "Y"), (d1, "Bob", 15, "N"),
            (d2, "P1", 5, "Y"), (d2, "P2", 5, "Y"), (d2, "P3", 5, "Y"), (d2, "P4", 5, "Y"), (d2, "P5", 5, "Y"),
            (d2, "P6", 5, "Y")]
    appts = spark.createDataFrame(rows, "appt_date date, practitioner string, duration_min long, attended_flag string")
    got = sorted((r.date, r.chair_id, r.practitioner, r.duration_min) for r in chair_utilisation(appts).collect())
    assert got == [(d1, 1, "AMY", 30), (d1, 2, "ZED", 30), (d1, 3, None, None), (d1, 4, None, None),
                   (d1, 5, None, None),
                   (d2, 1, "P1", 5), (d2, 2, "P2", 5), (d2, 3, "P3", 5), (d2, 4, "P4", 5), (d2, 5, "P5", 5)]


def test_feedback_levels_and_stack(spark):
    from fundlake.plans.clinic import clinic_feedback

    # Made-up treatment notes for the test.
    t = spark.createDataFrame([(1, 10, dt.datetime(2024, 7, 3), "Patient Compliment"),
                               (2, 11, dt.datetime(2024, 6, 3), "Complaint - wait"),
                               (3, 12, dt.datetime(2024, 6, 4), "Scale and clean")],
                              "treat_id long, patient_id long, treat_date timestamp, description string")
    n = spark.createDataFrame([(1, "lovely staff")], "treat_id long, notes string")
    pm = spark.createDataFrame([(10, "M1"), (11, "M2")], "patient_id long, member_number string")
    s = spark.createDataFrame([("Survey", dt.date(2024, 8, 1), "M3", None, "Passive")],
                              "source string, date date, membership_number string, comment string, nps_level string")
    got = sorted((r.source, r.membership_number, r.nps_level, r.comment, r.fin_year, r.fin_period)
                 for r in clinic_feedback(t, n, pm, s).collect())
    assert got == [("Dental NPS", "M1", "Promoter", "lovely staff", 2025, 1),
                   ("Dental NPS", "M2", "Detractor", None, 2024, 12),
                   ("Survey", "M3", "Passive", None, 2025, 2)]


def test_appointment_flags_cohorts_and_new_patients(spark):
    from fundlake.plans.clinic import appointments

    d = dt.date
    b = spark.createDataFrame([(1, 10, d(2023, 5, 1), "A", 30), (2, 10, d(2023, 8, 1), "AW", 30),
                               (3, 11, d(2023, 8, 2), "F", 15), (4, 12, d(2023, 8, 3), "U", 15),
                               (5, 0, d(2023, 8, 3), "A", 15), (6, 11, d(2030, 1, 1), "A", 15)],
                              "appoint_id long, pat_id long, app_date date, status string, duration long")
    pats = spark.createDataFrame([(10, d(2000, 8, 2)), (11, d(1940, 1, 1))], "patient_id long, date_of_birth date")
    mems = spark.createDataFrame([(10, 555), (11, 0)], "patient_id long, membership_id long")
    pays = spark.createDataFrame([(10, d(2023, 8, 20), 40.0), (10, d(2023, 8, 21), 10.0), (11, d(2023, 9, 1), 5.0)],
                                 "patient_id long, payment_date date, amount double")
    got = {r.appoint_id: (r.attended_flag, r.fta_flag, r.waiting_reschedule_flag, r.age_cohort, r.member_flag,
                          r.new_patient, r.month_payments)
           for r in appointments(b, pats, mems, pays, "2023-07-01", "2024-06-30").collect()}
    assert got == {2: ("Y", "N", "Y", "18-29", "Y", "Not New", 50.0),
                   3: ("N", "Y", "N", "75+", "N", "New Patient", None),
                   4: ("N", "N", "N", "UNKNOWN", "N", "New Patient", None)}


def test_clinic_payments_live_allocations(spark):
    from fundlake.plans.clinic import clinic_payments

    d = dt.date
    alloc = spark.createDataFrame([(1, 100, 30.0), (1, 101, 20.0), (2, 102, 5.0), (3, 103, 9.0)],
                                  "invoice_id long, payment_id long, amount double")
    pays = spark.createDataFrame([(100, d(2023, 7, 3), None), (101, d(2023, 6, 30), None), (102, d(2024, 1, 2), "X"),
                                  (103, d(2024, 2, 1), None)], "payment_id long, payment_date date, ref_status string")
    methods = spark.createDataFrame([(100, "EFTPOS")], "payment_id long, method string")
    treats = spark.createDataFrame([(1, 7), (1, 7), (3, 8)], "invoice_id long, provider_id long")
    # Made-up practitioner for the test.
    staff = spark.createDataFrame([(7, "D01", "Amy", "Lo")], "member_id long, pers_code string, firstname string, "
                                                            "surname string")
    got = sorted((r.payment_id, r.payment_method, r.dentist, str(r.week_end), r.fin_year_label, r.fin_period)
                 for r in clinic_payments(alloc, pays, methods, treats, staff, "2023-07-01").collect())
    assert got == [(100, "EFTPOS", "AMY LO", "2023-07-09", "2023-24", 1),
                   (103, "MISSING", None, "2024-02-04", "2023-24", 8)]


def test_practitioner_hours_stack(spark):
    from fundlake.plans.clinic import practitioner_hours

    d = dt.date
    b = spark.createDataFrame([(1, 900, "amy lo", d(2023, 7, 4), 90), (2, 12, "amy lo", d(2023, 7, 4), 30),
                               (3, 901, "bo ng", d(2023, 6, 1), 60)],
                              "appoint_id long, pat_id long, practitioner string, app_date date, duration long")
    ph = spark.createDataFrame([("7|100", "Amy Lo", 7.6, "Sick Leave", "Sick", "LeaveHrs", d(2023, 7, 7))],
                               "payroll_key string, full_name string, hours double, transaction_type string, "
                               "leave_reason string, source string, payroll_run_date date")
    got = sorted((r.practitioner, str(r.week_end), r.hours, r.source_calc)
                 for r in practitioner_hours(b, [900, 901], ph, "2023-07-01", "2024-06-30").collect())
    assert got == [("AMY LO", "2023-07-09", 1.5, "AdminMeetingAppts"), ("AMY LO", "2023-07-09", 7.6, "LeaveHrs")]


def test_clinic_fact_one_period_key(spark):
    from fundlake.plans.clinic import clinic_fact

    a = spark.createDataFrame([(dt.date(2023, 7, 2), 10.0)], "date date, amount double")
    b = spark.createDataFrame([(dt.date(2024, 6, 30), 2.5, "AMY")], "date date, hours double, practitioner string")
    got = sorted((r.source, r.period, r.amount, r.hours) for r in clinic_fact({"payments": a, "hours": b}).collect())
    assert got == [("hours", 202412, None, 2.5), ("payments", 202401, 10.0, None)]
