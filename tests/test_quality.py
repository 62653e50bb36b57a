import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlake.plans import quality as Q
from fundlake.sources import sinks


def test_column_profile_matches_pandas(spark, odd):
    got = {(r.table_name, r.column_name): r for r in Q.column_profile(spark, odd).collect()}
    for t in Q.PROFILED_TABLES:
        pdf = pd.read_parquet(os.path.join(odd, f"{t}.parquet"))
        for c in pdf.columns:
            r = got[(t, c)]
            assert r.rows == len(pdf)
            assert r.nulls == int(pdf[c].isna().sum())
            if pdf[c].dtype == object and r.data_type == "string":
                assert r.blanks == int((pdf[c].dropna().str.strip() == "").sum())
                assert r.distinct_values == pdf[c].dropna().nunique()
            else:
                assert r.blanks is None and r.distinct_values is None


def test_landing_quarantines_and_reruns_per_date(spark, odd):
    out = tempfile.mkdtemp(prefix="landing-")
    target, quarantine = os.path.join(out, "snap"), os.path.join(out, "bad")
    first = Q.land_snapshots(spark, odd, target, quarantine)
    again = Q.land_snapshots(spark, odd, target, quarantine)
    assert first.rows == again.rows
    landed = sinks.read_periods(spark, target)
    assert landed.count() == first.rows == Q.typed_snapshot_landing(spark, odd).count()
    assert landed.groupBy("membership_id", "rundate").count().where("count > 1").count() == 0


def test_replace_partitions_clears_an_emptied_period(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="periods-"), "t")
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-02-01")], "v int, p string")
    sinks.replace_partitions(df, out, "p")
    sinks.replace_partitions(df.where("p = '2024-02-01'"), out, "p", periods=["2024-01-01", "2024-02-01"])
    rows = sorted((r.v, str(r.p)) for r in sinks.read_periods(spark, out).collect())
    assert rows == [(2, "2024-02-01")]
