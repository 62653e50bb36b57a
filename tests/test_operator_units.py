import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.functions import dates as D
from fundlake.functions.text import compose_key
from fundlake.operators.ranges import interval_join, range_lookup
from fundlake.sources import sinks

d = dt.date


def test_range_and_interval_joins(spark):
    df = spark.createDataFrame([(1, 5), (2, 15), (3, None)], "id long, n long")
    ranges = spark.createDataFrame([(0, 9, "low"), (5, 20, "mid")], "lo long, hi long, label string")
    got = sorted((r.id, r.label) for r in range_lookup(df, ranges, F.col("n"), "lo", "hi").collect())
    assert got == [(1, "low"), (1, "mid"), (2, "mid"), (3, None)]
    events = spark.createDataFrame([(1, d(2024, 1, 5)), (1, d(2024, 3, 1)), (2, d(2024, 1, 1))], "e long, at date")
    spans = spark.createDataFrame([(1, d(2024, 1, 1), d(2024, 1, 31), "A"), (1, d(2024, 2, 1), None, "B")],
                                  "e long, start date, end date, pos string")
    got = sorted((r.e, str(r.at), r.pos) for r in interval_join(events, spans, ["e"], "at", "start", "end").collect())
    assert got == [(1, "2024-01-05", "A"), (1, "2024-03-01", "B"), (2, "2024-01-01", None)]


def test_date_and_key_functions(spark):
    df = spark.createDataFrame([(d(2024, 2, 29), d(2025, 2, 28), dt.datetime(2024, 1, 15, 0, 30), "a", None)],
                               "born date, on date, utc timestamp, p string, q string")
    r = df.select(D.completed_years("born", "on", "anniversary").alias("anniv"),
                  D.completed_years("born", "on", "month_day").alias("md"),
                  D.fiscal_year("on").alias("fy"), D.fiscal_period("on").alias("fp"),
                  D.period_key_to_month(D.period_key("on")).alias("back"),
                  D.week_ending("on", "Sun").alias("sun"), D.format_clock(F.lit(90061)).alias("clock"),
                  D.to_local("utc").alias("local"),
                  compose_key(["p", "q"]).alias("k1"), compose_key(["p", "q"], null_as=None).alias("k2")).first()
    assert (r.anniv, r.md) == (1, 0)
    assert (r.fy, r.fp, r.back) == (2025, 8, d(2025, 2, 1))
    assert r.sun == d(2025, 3, 2) and r.clock == "25:01:01"
    assert r.local == dt.datetime(2024, 1, 15, 11, 30)
    assert (r.k1, r.k2) == ("a|", None)


def test_sinks_refresh_append_once_and_merge(spark):
    base = tempfile.mkdtemp(prefix="sinks-test-")
    df = spark.createDataFrame([(1, d(2024, 1, 1), "x"), (2, d(2024, 1, 2), "y")], "id long, day date, v string")
    rep = sinks.full_refresh(df, f"{base}/full", range_col="day")
    assert (rep.rows, rep.min_value, rep.max_value) == (2, d(2024, 1, 1), d(2024, 1, 2))
    run = df.withColumn("run", F.lit("2024-07-01"))
    assert sinks.append_once(run, f"{base}/log", "run", "2024-07-01").rows == 2
    assert sinks.append_once(run, f"{base}/log", "run", "2024-07-01") is None
    assert sinks.read_periods(spark, f"{base}/log").count() == 2
    newer = spark.createDataFrame([(2, d(2024, 1, 3), "y2"), (3, d(2024, 1, 3), "z")], "id long, day date, v string")
    sinks.merge_by_key(df, f"{base}/m", ["id"], [F.col("day")])
    once = sorted(tuple(r) for r in sinks.merge_by_key(newer, f"{base}/m", ["id"], [F.col("day")]).collect())
    twice = sorted(tuple(r) for r in sinks.merge_by_key(newer, f"{base}/m", ["id"], [F.col("day")]).collect())
    assert once == twice == [(1, d(2024, 1, 1), "x"), (2, d(2024, 1, 3), "y2"), (3, d(2024, 1, 3), "z")]


def test_a_merge_that_breaks_off_loses_nothing(spark):
    path = f"{tempfile.mkdtemp(prefix='merge-test-')}/m"
    first = spark.createDataFrame([(1, 1), (2, 1)], "id long, day long")
    sinks.merge_by_key(first, path, ["id"], [F.col("day")])
    broken = spark.createDataFrame([(2, 2)], "id long, day long").withColumn("day", F.col("day") + F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        sinks.merge_by_key(broken, path, ["id"], [F.col("day")])
    assert sorted(map(tuple, sinks.current_version(spark, path).collect())) == [(1, 1), (2, 1)]
    merged = sinks.merge_by_key(spark.createDataFrame([(2, 2)], "id long, day long"), path, ["id"], [F.col("day")])
    assert sorted(map(tuple, merged.collect())) == [(1, 1), (2, 2)]


def test_older_snapshot_dates_move_to_the_archive(spark, odd, tmp_path):
    from fundlake.plans.membership import snapshot_retention
    from fundlake.sources.tables import snapshots

    folder = str(tmp_path)
    for _ in range(2):  # a rerun changes nothing
        live = snapshot_retention(spark, odd, 3, folder)
        archive = spark.read.parquet(f"{folder}/archive")
        assert live.select("rundate").distinct().count() == 3
        rows = snapshots(spark, odd)
        kept = sinks.current_version(spark, f"{folder}/live")
        assert kept.columns == rows.columns == archive.drop("day").columns
        assert kept.unionByName(archive.drop("day")).exceptAll(rows).isEmpty()
        assert kept.count() + archive.count() == rows.count()


def test_periods_change_together_or_not_at_all(spark, tmp_path):
    path, fields = str(tmp_path / "t"), "v int, at timestamp_ntz"
    at = lambda month: dt.datetime(2024, month, 1)
    rows = lambda: sorted(map(tuple, sinks.read_periods(spark, path).collect()))
    assert sinks.read_periods(spark, path) is None
    sinks.replace_partitions(spark.createDataFrame([(1, at(1)), (2, at(2)), (3, None)], fields), path, "at")
    broken = spark.createDataFrame([(5, at(1)), (6, at(2))], fields).withColumn(
        "v", F.when(F.col("v") == 5, 5).otherwise(F.raise_error(F.lit("stopped")).cast("int")))
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_partitions(broken, path, "at", periods=[at(1), at(2)])
    back = sinks.read_periods(spark, path)
    assert back.schema.simpleString() == "struct<v:int,at:timestamp_ntz>" and back.count() == 3
    report = sinks.replace_partitions(spark.createDataFrame([(7, at(2))], fields), path, "at", periods=[at(1), at(2)])
    assert report.rows == 1 and sorted((r["v"], r["at"]) for r in sinks.read_periods(spark, path).where("at IS NOT NULL").collect()) == [(7, at(2))]
    sinks.replace_partitions(spark.createDataFrame([], fields), path, "at", periods=[at(2)])
    assert rows() == [(3, None)]
