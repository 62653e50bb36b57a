from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlake.plans import cases as K
from fundlake.plans.sql import sql_text
from tests.compare import assert_same

NAMES = ["categorise_activities", "case_cost_totals", "weekly_case_effort", "case_milestones",
         "outcome_training_cohort", "remaining_duration_target", "case_feature_matrix", "closure_outcomes",
         "primary_service"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf, con, name):
    assert_same(getattr(K, name)(spark, sf), con, sql_text(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, odd_con, name):
    assert_same(getattr(K, name)(spark, odd), odd_con, sql_text(name))


def test_folds_are_balanced_per_label_and_stable(spark):
    rows = [(f"C{i:04d}", i % 3 == 0) for i in range(257)]
    df = spark.createDataFrame(rows, "claim_no string, positive boolean").withColumn(
        "label", F.col("positive").cast("int"))
    a = K.assign_folds(df, "claim_no", "label", k=10, seed=3)
    sizes = a.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert len(counts) == 10 and max(counts) - min(counts) <= 1
    b = K.assign_folds(df, "claim_no", "label", k=10, seed=3)
    assert sorted(a.select("claim_no", "fold").collect()) == sorted(b.select("claim_no", "fold").collect())


def test_referrals_by_month_fill_every_month(spark, odd):
    prim = [(r.date_requested, r.service_class) for r in K.primary_service(spark, odd).collect() if r.date_requested]
    rows = K.service_referrals_by_month(spark, odd).collect()
    want = Counter((day.replace(day=1), kind) for day, kind in prim)
    months = pd.date_range(min(want)[0], max(want)[0], freq="MS").date
    assert {(r.month, r.service_class): r.referrals for r in rows} == {
        (m, kind): want[m, kind] for m in months for kind in {k for _, k in prim}}


def test_participant_extract(spark):
    import datetime as dt

    # Made-up programme participants for the test.
    parts = spark.createDataFrame([(1, 10, 5, 7, 1, "A", "S", "Open", "P1", dt.date(2024, 1, 1), None, None),
                                   (2, 11, None, None, 2, "B", "S", "Closed", "P1", None, None, dt.datetime(2024, 2, 1))],
                                  "id long, person_id long, referral_source_id long, coordinator_id long, site_id long, "
                                  "stage string, service string, status string, programme string, referred_on date, "
                                  "exited_on date, deleted_at timestamp")
    people = spark.createDataFrame([(10, "Ann", "Lee", dt.date(1990, 3, 4), 9)],
                                   "id long, first_name string, last_name string, date_of_birth date, site_id long")
    sources = spark.createDataFrame([(5, "GP")], "id long, name string")
    users = spark.createDataFrame([(7, "Bo", None)], "id long, first_name string, last_name string")
    got = [tuple(r) for r in K.participant_extract(parts, people, sources, users)
           .select("id", "referral_source", "customer_coordinator", "date_of_birth", "person_site_id").collect()]
    assert got == [(1, "GP", "Bo ", "04/03/1990", 9)]
