import datetime as dt

from fundlake.plans import surveys as V


# Made-up programmes and provider numbers for the test.
PROVIDERS = {"North": "A1", "South": "B2"}


def test_two_layouts_stack_to_common_fields(spark):
    # Made-up survey answers for the test.
    a = spark.createDataFrame([
        ("R_1", "2024-07-01 09:00:00", "2024-07-03 10:00:00", "123456", "9", "Promoter", " Great ", "Price", "", "North"),
        ("R_2", "2024-07-02", "bad", " ", "x", "Passive", None, None, "Cover", "South"),
    ], "ResponseId string, StartDate string, EndDate string, MemberNo string, Q1 string, Q1_level string, "
       "Q2 string, Q3_1 string, Q3_2 string, Program string")
    b = spark.createDataFrame([("R_9", "2024-08-01", "2024-08-01", "777", "$1,0", "Detractor")],
                              "response_id string, started string, ended string, member string, nps string, grp string")
    spec_a = {"survey": ("const", "Programs"), "response_id": ("text", "ResponseId"),
              "member_number": ("text", "MemberNo", "AltMember"), "start_date": ("date", "StartDate"),
              "end_date": ("date", "EndDate"), "duration_days": ("days", "StartDate", "EndDate"),
              "score": ("number", "Q1"), "level": ("text", "Q1_level"), "comments": ("text", "Q2"),
              "selected_reasons": ("multi", "Q3_1", "Q3_2"),
              "provider_number": ("map", "Program", PROVIDERS)}
    spec_b = {"survey": ("const", "Claims"), "response_id": ("text", "response_id"),
              "member_number": ("text", "member"), "start_date": ("date", "started"), "end_date": ("date", "ended"),
              "duration_days": ("days", "started", "ended"), "score": ("number", "nps"), "level": ("text", "grp")}
    out = V.stack_surveys([(a, spec_a), (b, spec_b)])
    assert out.columns == V.COMMON_FIELDS
    got = {r.response_id: tuple(r) for r in out.collect()}
    assert got["R_1"] == ("Programs", "R_1", "123456", dt.date(2024, 7, 1), dt.date(2024, 7, 3), 2, 9.0,
                          "Promoter", "A1", "Great", "Price")
    assert got["R_2"] == ("Programs", "R_2", None, dt.date(2024, 7, 2), None, None, None, "Passive",
                          "B2", None, "Cover")
    assert got["R_9"] == ("Claims", "R_9", "777", dt.date(2024, 8, 1), dt.date(2024, 8, 1), 0, 10.0,
                          "Detractor", None, None, None)


def test_responses_keep_member_rows(spark):
    a = spark.createDataFrame([("R1", " 12 "), ("R2", "  "), ("R3", None)], "ResponseId string, MemberNo string")
    spec = {"survey": ("const", "Programs"), "response_id": ("text", "ResponseId"), "member_number": ("text", "MemberNo")}
    got = sorted((r.response_id, r.member_number) for r in V.survey_responses([(a, spec)]).collect())
    assert got == [("R1", "12")]


def test_catalog_from_landed_pages(spark):
    import datetime as dt
    import json
    import os
    import tempfile

    from fundlake.sources.files import read_json_records

    d = tempfile.mkdtemp(prefix="survey-pages-")
    # Made-up survey metadata for the test.
    page = {"result": {"elements": [
        {"id": "SV_1", "name": "Claims NPS", "ownerId": "U1", "lastModified": "2024-07-01T10:15:30Z",
         "creationDate": "2023-01-02T00:00:00Z", "isActive": True},
        {"id": "SV_2", "name": "Old", "ownerId": "U1", "lastModified": "not a date", "creationDate": None,
         "isActive": False}]}}
    with open(os.path.join(d, "p1.json"), "w") as fh:
        fh.write(json.dumps(page))
    cat = V.survey_catalog(read_json_records(spark, d, V.SURVEY_RECORD, "result.elements"))
    got = {r.survey_id: (r.last_modified_date, r.last_modified_time, r.creation_date_date, r.is_active)
           for r in cat.collect()}
    assert got == {"SV_1": (dt.date(2024, 7, 1), "10:15:30", dt.date(2023, 1, 2), True),
                   "SV_2": (None, None, None, False)}
    qs = spark.createDataFrame([("SV_1", "QID1", "How likely?"), ("SV_9", "QID1", "Orphan")],
                               "survey_id string, QuestionID string, QuestionText string")
    tagged = sorted((r.survey_id, r.survey_name) for r in V.survey_questions(qs, cat).collect())
    assert tagged == [("SV_1", "Claims NPS"), ("SV_9", None)]


def test_extracts_window_and_clinic_subset(spark):
    import datetime as dt

    resp = spark.createDataFrame([("S1", "R1", dt.date(2019, 7, 1), "Dental", "P1", 1, 9.0, "Promoter"),
                                  ("S1", "R2", dt.date(2019, 6, 30), "Dental", "P1", 1, 9.0, "Promoter"),
                                  ("S2", "R3", dt.date(2023, 1, 1), "Claims", None, 2, 3.0, "Detractor")],
                                 "survey_id string, response_id string, start_date date, interaction string, "
                                 "provider_number string, branch_id long, score double, level string")
    prov = spark.createDataFrame([("P1", "Clinic")], "provider_number string, provider_name string")
    br = spark.createDataFrame([(1, "Northside"), (2, "Online")], "branch_id long, branch_name string")
    got = sorted((r.extract, r.response_id, r.provider_name, r.branch_name)
                 for r in V.survey_extracts(resp, prov, br, as_of="2024-03-01").collect())
    assert got == [("analysis", "R1", "Clinic", "Northside"), ("analysis", "R3", None, "Online"),
                   ("clinic", "R1", "Clinic", "Northside"),
                   ("display", "R1", "Clinic", "Northside"), ("display", "R3", None, "Online")]
