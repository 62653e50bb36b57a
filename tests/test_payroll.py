import datetime as dt

from fundlake.plans import payroll as P

d = dt.date


def test_terminated_only_on_last_run(spark):
    tx = spark.createDataFrame([
        ("k1", 1, "D", "B", "C", 1, d(2024, 6, 28)), ("k2", 1, "D", "B", "C", 1, d(2024, 7, 12)),
        ("k3", 2, "D", "B", "C", 1, d(2024, 7, 12)), ("k4", 3, "D", "B", "C", 1, d(2024, 7, 12)),
    ], "payroll_key string, employee_id long, division string, branch string, cost_account string, "
       "transaction_type_id long, payroll_run_date date")
    emp = spark.createDataFrame([(1, "A", "X", d(2024, 7, 13)), (2, "B", "Y", d(2024, 7, 14)), (3, "C", "Z", None)],
                                "employee_id long, given_name string, surname string, termination_date date")
    got = {r.payroll_key: (r.employee_status, r.active_flag, r.terminated_flag)
           for r in P.employee_status(tx, emp).collect()}
    assert got == {"k1": ("Active", 1, 0), "k2": ("Terminated", 0, 1), "k3": ("Active", 1, 0), "k4": ("Active", 1, 0)}


def test_hours_land_in_pay_week_with_position(spark):
    hours = spark.createDataFrame([(1, d(2024, 7, 1), 7.6, "Leave", "Annual"), (1, d(2024, 7, 8), 3.0, "Leave", "Sick"),
                                   (2, d(2024, 7, 20), 1.0, "Leave", "Annual")],
                                  "employee_id long, date_start date, hours double, type_desc string, reason_desc string")
    pe = spark.createDataFrame([(d(2024, 7, 7),), (d(2024, 7, 14),)], "pe_date date")
    pos = spark.createDataFrame([(1, "Clinic A", "Dentist", d(2024, 1, 1), d(2024, 7, 10)),
                                 (1, "Clinic B", "Lead", d(2024, 7, 11), None)],
                                "employee_id long, department string, job_classification string, "
                                "date_held_from date, date_held_to date")
    emp = spark.createDataFrame([(1, "Ann", "Lee", None)], "employee_id long, given_name string, surname string, "
                                                           "termination_date date")
    got = sorted(((r.payroll_key, r.cost_centre, r.hrs, r.full_name)
                  for r in P.hours_by_pay_period(hours, emp, pe, pos, "LeaveHrs", as_of="2024-08-01").collect()),
                 key=lambda t: (t[0] is None, t[0] or ""))
    assert got == [("1|20240707", "Clinic A", 7.6, "Lee, Ann"), ("1|20240714", "Clinic B", 3.0, "Lee, Ann"),
                   (None, None, 1.0, None)]


def test_latest_leave_overall_and_in_month(spark):
    ts = dt.datetime
    leave = spark.createDataFrame([(1, ts(2024, 6, 3, 9), "A"), (1, ts(2024, 7, 1, 9), "B"), (1, ts(2024, 7, 9), "C"),
                                   (2, ts(2024, 5, 5), "D"), (3, ts(2024, 7, 2), "E")],
                                  "employee_id long, time_start timestamp, leave_type string")
    # Made-up staff names for the test.
    emp = spark.createDataFrame([(1, "Dominique", "Ray", None), (2, "Sam", "O'Connell", None), (3, "Pat", "Else", None)],
                                "employee_id long, given_name string, surname string, termination_date date")
    overall = {r.employee_id: r.leave_type
               for r in P.latest_leave(leave, emp, ["dominique", "o'connell"]).collect()}
    assert overall == {1: "C", 2: "D"}
    july = {r.employee_id: r.leave_type
            for r in P.latest_leave(leave, emp, ["dominique", "o'connell"], month="2024-07-01").collect()}
    assert july == {1: "C"}


def test_employee_master_prefers_current_and_bands(spark):
    cols = ("employee_id long, employee_code string, surname string, first_name string, hired_date date, "
            "years_of_service double, default_cost_account_description string, termination_date date, "
            "termination_reason string, award string, award_level string, normal_hours_paid double")
    # Made-up staff records for the test.
    cur = spark.createDataFrame([(1, "E1", "Lee", "Ann", d(2019, 8, 1), 9.5, "Employee Dentists", None, None, "HP", "2", 76.0),
                                 (2, "E2", "Ng", "Bo", d(2024, 3, 1), 0.5, "Director Office", None, None, "HP", "9", 70.0)],
                                cols)
    arc = spark.createDataFrame([(1, "HE1", "Lee", "Ann", d(2010, 1, 1), 14.0, "x", None, None, None, None, 0.0),
                                 (3, "HE3", "Oh", "Cy", d(2012, 7, 1), 9.5, "Admin", d(2022, 7, 15), "Resigned",
                                  "HP", "2", 35.0)], cols)
    awards = spark.createDataFrame([("HP", "2", 31.5, "PP2")], "award string, award_level string, "
                                                              "min_hourly_rate double, pay_point string")
    got = {r.employee_id: (r.employee_code, r.hired_fin_year, r.los_group, r.director_flag, r.termination_fin_year,
                           r.fte, r.min_hourly_rate, r.from_archive)
           for r in P.employee_master(cur, arc, awards).collect()}
    assert got == {1: ("E1", 2020, None, 0, None, 2.0, 31.5, False),
                   2: ("E2", 2024, "<1", 1, None, 2.0, None, False),
                   3: ("E3", 2013, "6 to 10 years", 0, 2023, 1.0, 31.5, True)}


def test_transactions_groups_fallback_and_extracts(spark):
    cols = ("transaction_id long, employee_id long, period_id long, leave_reason_id long, adds_deds_id long, "
            "cost_centre string, effective_date date, hours double, amount double")
    cur = spark.createDataFrame([(1, 7, 100, 2, 1, "C1", d(2024, 7, 1), 7.6, 300.0),
                                 (2, 7, 100, 6, 23, "C1", d(2015, 5, 1), 0.0, 20.0),
                                 (3, 7, 100, None, 35, "C1", d(2006, 1, 1), 0.0, 1.0)], cols)
    arc = spark.createDataFrame([(4, 8, 50, 3, 4, "C2", d(2010, 1, 1), 38.0, 1000.0)], cols)
    periods = spark.createDataFrame([(100, d(2024, 7, 5)), (50, d(2010, 1, 8))], "period_id long, payroll_run_date date")
    weeks = spark.createDataFrame([(100, d(2024, 7, 7)), (50, d(2010, 1, 10))], "period_id long, pay_week_date date")
    reasons = spark.createDataFrame([(2, "Sick", None, True), (3, "Holiday", None, False), (6, "Carer", "Other", True)],
                                    "leave_reason_id long, description string, group_name string, is_unplanned boolean")
    types = spark.createDataFrame([(1, "Sick Leave", "Salaries"), (23, "Allowance", "Other Benefits"), (4, "Normal Pay", "Salaries")],
                                  "adds_deds_id long, description string, group_name string")
    tx = P.payroll_transactions(cur, arc, periods, weeks, reasons, types)
    got = {r.transaction_id: (r.transaction_group, r.unplanned_leave_flag, r.leave_grouped_reason, r.effective_date,
                              r.include_flag2) for r in tx.collect()}
    assert got == {1: ("Salaries", 1, "Sick", d(2024, 7, 1), 0), 2: ("Other Benefits", 1, "Other", d(2024, 7, 7), 0),
                   4: ("Salaries", 0, "Holiday", d(2010, 1, 10), 1)}
    ext = sorted((r.payroll_key, r.source) for r in P.hours_extracts(tx).collect())
    assert ext == [("7|100", "HrsPaid"), ("7|100", "LeaveHrs"), ("8|50", "HrsPaid")]
