from fundlake.operators.sets import key_sets, prefer_current, stack, string_agg
from fundlake.sources.tables import copy_with_mapping, inline_table, publish_views


def test_stack_pads_and_tags(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 5.0)], "id long, b double")
    got = sorted(tuple(r) for r in stack({"first": a, "second": b}).select("id", "a", "b", "source").collect())
    assert got == [(1, "x", None, "first"), (2, None, 5.0, "second")]


def test_prefer_current_and_key_sets(spark):
    cur = spark.createDataFrame([(1, "new"), (2, "new")], "id long, v string")
    arc = spark.createDataFrame([(2, "old"), (3, "old"), (3, "old2")], "id long, v string")
    assert sorted(tuple(r) for r in prefer_current(cur, arc, ["id"]).collect()) == \
        [(1, "new"), (2, "new"), (3, "old"), (3, "old2")]
    r = key_sets(arc, cur, "id").first()
    assert (r.only_old, r.only_new, r.both) == (1, 1, 1)


def test_string_agg_sorted_distinct(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, None), (2, "z")], "k long, reason string")
    assert sorted(tuple(r) for r in string_agg(df, ["k"], "reason").collect()) == [(1, "a, b"), (2, "z")]


def test_mapping_copy_and_views(spark):
    raw = spark.createDataFrame([(" 12 ", "2024-07-01", "x")], "MEMB_NO string, RUN string, junk string")
    m = [("MEMB_NO", "membership_id", "bigint"), ("RUN", "rundate", "date"), ("MISSING", "branch", "string"),
         ("junk", "amount", "decimal(19,4)")]
    row = copy_with_mapping(raw, m).first()
    assert (row.membership_id, str(row.rundate), row.branch, row.amount) == (12, "2024-07-01", None, None)
    codes = inline_table(spark, [("A", "Active"), ("T", "Terminated")], "code string, label string")
    assert publish_views({"status_codes": codes}, {"status_codes_alias": "status_codes"}) == \
        ["status_codes", "status_codes_alias"]
    assert spark.sql("SELECT count(*) FROM status_codes_alias").first()[0] == 2
