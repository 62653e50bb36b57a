import datetime as dt
import json
import os
import tempfile

from fundlake.sources import files as FS


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_pipe_files_with_title_line(spark):
    d = tempfile.mkdtemp(prefix="delim-test-")
    _write(d, "a.txt", "Member extract 2024-07-01\nid|name |fee\n1| Ann |10.5\n2|Bob|\n")
    _write(d, "b.txt", "Member extract 2024-07-02\nid|name |fee\n3|  Cy|7\n")
    df = FS.read_delimited(spark, d, sep="|", header_row=2, schema="id int, name string, fee double")
    assert df.columns == ["id", "name", "fee"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Ann", 10.5), (2, "Bob", None), (3, "Cy", 7.0)]


def test_tab_file_with_byte_order_mark(spark):
    d = tempfile.mkdtemp(prefix="delim-test-")
    _write(d, "a.tsv", "\ufeffcode\tlabel\nA \t Active\nT\tTerminated \n")
    df = FS.read_delimited(spark, d, sep="\t")
    assert df.columns == ["code", "label"]
    assert sorted(tuple(r) for r in df.collect()) == [("A", "Active"), ("T", "Terminated")]


def test_survey_export_drops_descriptive_rows(spark):
    d = tempfile.mkdtemp(prefix="survey-test-")
    # Made-up survey answers for the test.
    head = 'StartDate,Q1,Q2\n"Start Date","How likely?","Comment"\n"{""ImportId"":""startDate""}",' \
           '"{""ImportId"":""QID1""}","{""ImportId"":""QID2""}"\n'
    _write(d, "s1.csv", head + '2024-07-01,9,"line one\nline two"\n2024-07-02,3,ok\n')
    _write(d, "s2.csv", head + "2024-07-03,10,\n")
    rows = sorted(tuple(r) for r in FS.read_survey_export(spark, d).collect())
    assert rows == [("2024-07-01", "9", "line one\nline two"), ("2024-07-02", "3", "ok"),
                    ("2024-07-03", "10", None)]


def test_json_pages_keep_schema_when_empty(spark):
    d = tempfile.mkdtemp(prefix="json-test-")
    _write(d, "p1.json", json.dumps({"result": {"elements": [{"id": 1, "status": "Open"},
                                                             {"id": 2, "status": "Done"}]}}))
    _write(d, "p2.json", json.dumps({"result": {"elements": []}}))
    _write(d, "p3.json", json.dumps({"result": {"elements": [{"id": 3, "status": None, "extra": 1}]}}))
    df = FS.read_json_records(spark, d, "id long, status string", "result.elements")
    assert df.columns == ["id", "status"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Open"), (2, "Done"), (3, None)]
    e = tempfile.mkdtemp(prefix="json-test-")
    _write(e, "p.json", json.dumps({"result": {"elements": []}}))
    empty = FS.read_json_records(spark, e, "id long, status string", "result.elements")
    assert empty.columns == ["id", "status"] and empty.count() == 0


def test_csv_export_round_trip_and_append(spark):
    d = tempfile.mkdtemp(prefix="export-test-")
    df = spark.createDataFrame([(1, "a,b"), (2, 'say "hi"')], "id int, note string")
    out = FS.write_csv(df, f"{d}/members", stamp=dt.date(2024, 7, 1))
    assert out.endswith("members_20240701")
    FS.write_csv(df.limit(1), out, mode="append")
    back = FS.read_delimited(spark, out, schema="id int, note string", trim=False)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a,b"), (1, "a,b"), (2, 'say "hi"')]
