"""Comparison of two versions of a table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.operators.quality import KeyProblem, differing_rows, reconcile


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up members: three amounts moved, one status recoded, keys missing on either side."""
    old = [(i, 10.0 * i, "A" if i % 2 else "L", dt.date(2024, 1, 1 + i % 28), None) for i in range(1000)]
    new = [(i, a + {3: 0.00005, 4: 0.5, 5: 5.0}.get(i, 0.0), {"L": "Lapsed"}.get(s, s), d, None) for i, a, s, d, _ in old if i > 1] + [
        (2000, 1.0, "A", None, None)]
    fields = "id long, amount double, status string, joined date"
    return spark.createDataFrame(old, fields + ", gone string"), spark.createDataFrame(new, fields + ", added int")


def found(df):
    return {(r["check"], r["column"]): (r["value"], r["severity"]) for r in df.collect()}


def test_coverage_columns_tolerance_and_recoding(versions):
    plain = found(reconcile(*versions, "id"))
    assert plain["only_old", ""] == (2.0, "warning") and plain["only_old_share", ""][0] == 2 / 1000
    assert plain["only_new", ""] == (1.0, "warning") and plain["only_new_share", ""][0] == 1 / 999
    assert plain["only_old_column", "gone"] == plain["only_new_column", "added"] == (1.0, "warning")
    assert plain["match_rate", "id"] == plain["match_rate", "joined"] == (1.0, "ok")
    assert plain["match_rate", "amount"] == (996 / 998, "debug")
    assert plain["match_rate", "status"] == (499 / 998, "error")
    loose = found(reconcile(*versions, "id", exclude=["gone"], tolerances={"amount": 1.0}, recode={"status": {"L": "Lapsed"}}))
    assert loose["match_rate", "amount"] == (997 / 998, "debug") and loose["match_rate", "status"] == (1.0, "ok")
    assert ("only_old_column", "gone") not in loose


def test_equal_ranges_are_not_opened(versions):
    old = versions[0]
    new = old.withColumn("amount", F.when(F.col("id") == 7, -1.0).otherwise(F.col("amount")))
    a, b, equal = differing_rows(old, new, "id", ranges=100)
    assert a.count() == b.count() < 50 and a.where("id = 7").count() == 1
    assert equal.agg(F.sum("rows")).first()[0] + a.count() == 1000


def test_missing_or_repeated_keys_stop_the_run(versions):
    old, new = versions
    with pytest.raises(KeyProblem, match="new: 1 values of id"):
        reconcile(old, new.unionByName(new.where("id = 9")), "id")
    with pytest.raises(KeyProblem, match="old"):
        reconcile(old.withColumn("id", F.when(F.col("id") > 5, F.col("id"))), new, "id")


def test_empty_and_equal_tables(versions):
    old = versions[0]
    assert {v for v in found(reconcile(old, old, "id")).values()} == {(0.0, "ok"), (1.0, "ok")}
    assert found(reconcile(old, old.where("false"), "id"))["only_old", ""] == (1000.0, "warning")
