import datetime as dt
import tempfile

from fundlake.sources import sinks
from fundlake.plans import notes as N

ts = dt.datetime


def test_member_notes_categories(spark):
    # Made-up note text for the test.
    notes = spark.createDataFrame([(1, "M", "called", ts(2024, 1, 1), 1, 10), (1, "M", "paid", ts(2024, 1, 2), 2, None),
                                   (2, "P", "person note", ts(2024, 1, 3), 1, None), (3, "M", "other", ts(2024, 1, 4), 9, None)],
                                  "main_ref_id long, main_ref_type string, note_text string, create_datetime timestamp, "
                                  "sub_ref_type_id long, sub_sub_ref_type_id long")
    types = spark.createDataFrame([(1, "Phone Call"), (2, "Arrears"), (9, "Other")], "sub_ref_type_id long, description string")
    sub = spark.createDataFrame([(10, "Inbound")], "sub_sub_ref_type_id long, description string")
    got = sorted((r.membership_id, r.sub_ref_description, r.sub_sub_ref_description)
                 for r in N.member_notes(notes, types, sub).collect())
    assert got == [(1, "Arrears", None), (1, "Phone Call", "Inbound")]


def test_open_retention_tasks(spark):
    tasks = spark.createDataFrame([(1, "R", ts(2024, 7, 1, 10), "N", None, "x", 5), (2, "R", ts(2024, 7, 20), "N", None, "y", 99),
                                   (3, "R", ts(2024, 7, 1), "Y", None, "z", 5), (4, "X", ts(2024, 7, 1), "N", None, "w", 5)],
                                  "membership_id long, task_type string, create_datetime timestamp, completed_flag string, "
                                  "reason_for_cancel string, note_text string, branch_group_id long")
    ms = spark.createDataFrame([(1, "A"), (2, "Q"), (3, "A"), (4, "A")], "membership_id long, memship_status string")
    st = spark.createDataFrame([("A", "Active")], "memship_status string, description string")
    gr = spark.createDataFrame([(5, "C", "Newcastle")], "group_id long, group_type string, description string")
    got = {r.membership_id: (r.memship_status, r.tasklist_week_end, r.branch_tasklist, r.days_on_task_list, r.flag_14_days)
           for r in N.retention_tasks(tasks, ms, st, gr, as_of="2024-07-25").collect()}
    assert got == {1: ("Active", dt.date(2024, 7, 6), "Newcastle", 24, "Greater than 14 Days"),
                   2: ("Q", dt.date(2024, 7, 20), "Unknown", 5, "Less than 14 Days")}


def test_agent_audit_replaces_its_month(spark):
    groups = spark.createDataFrame([
        (1, "A", "Agent One", ts(2020, 1, 1), None, ts(2024, 6, 3), "op", ts(2024, 6, 3), "op"),
        (2, "A", "Agent Two", ts(2020, 1, 1), ts(2024, 9, 30), ts(2019, 1, 1), "op", ts(2024, 6, 20), "op2"),
        (3, "A", "No Agency", ts(2020, 1, 1), None, ts(2024, 6, 1), "op", None, None),
        (4, "C", "Branch", ts(2020, 1, 1), None, ts(2024, 6, 1), "op", None, None)],
        "group_id long, group_type string, description string, commencement_date timestamp, "
        "termination_date timestamp, create_datetime timestamp, create_operator string, "
        "update_datetime timestamp, update_operator string")
    june = N.agent_audit(groups, "2024-06-15")
    assert sorted((r.agent_id, r.termination_date) for r in june.collect()) == [(1, "Active"), (2, "30/09/2024")]
    path = tempfile.mkdtemp(prefix="agents-test-") + "/audit"
    N.write_agent_audit(june, path, "2024-06-15")
    N.write_agent_audit(N.agent_audit(groups, "2024-06-15"), path, "2024-06-15")
    N.write_agent_audit(N.agent_audit(groups, "2024-05-01"), path, "2024-05-01")
    back = sinks.read_periods(spark, path)
    assert back.count() == 2
