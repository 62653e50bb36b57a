import os
import tempfile
import time

from fundlake.plans import quality as Q
from fundlake.sources.sinks import current_version


def _frame(spark, ddl):
    return spark.createDataFrame([], ddl)


def _findings(df):
    return sorted((r.table_name, r.column_name, r.change_type, r.old_value, r.new_value, str(r.detected_date))
                  for r in df.collect())


def test_drift_kinds_reruns_and_retention(spark):
    log = tempfile.mkdtemp(prefix="drift-test-")
    day1 = {"members": _frame(spark, "id long, name string, fee decimal(19,4)"),
            "claims": _frame(spark, "claim_id long")}
    assert Q.log_schema_drift(day1, log, "2024-01-01").count() == 0
    # Day 2: fee retyped, name removed, region added; a table never seen before is not reported.
    day2 = {"members": _frame(spark, "id long, fee double, region string"),
            "claims": _frame(spark, "claim_id long"),
            "agents": _frame(spark, "agent_id long")}
    want = [("members", "fee", "TYPE_CHANGED", "decimal(19,4)", "double", "2024-01-02"),
            ("members", "name", "REMOVED", "string", None, "2024-01-02"),
            ("members", "region", "ADDED", None, "string", "2024-01-02")]
    assert _findings(Q.log_schema_drift(day2, log, "2024-01-02")) == want
    # A rerun on the same day reports the same findings once.
    assert _findings(Q.log_schema_drift(day2, log, "2024-01-02")) == want
    # Day 3: fee changes back; that kind is already logged for the column.
    day3 = {"members": _frame(spark, "id long, fee decimal(19,4), region string"),
            "claims": _frame(spark, "claim_id long"),
            "agents": _frame(spark, "agent_id long")}
    assert _findings(Q.log_schema_drift(day3, log, "2024-01-03")) == want
    for d in range(4, 10):
        Q.log_schema_drift(day3, log, f"2024-01-0{d}")
    days = current_version(spark, f"{log}/schema_snapshot").select("check_date").distinct().count()
    assert days == Q.SCHEMA_DAYS_KEPT


def test_source_stamps_seed_then_flag(spark):
    src, base = tempfile.mkdtemp(prefix="stamps-src-"), tempfile.mkdtemp(prefix="stamps-base-")
    first = os.path.join(src, "a.parquet")
    spark.range(3).toPandas().to_parquet(first)
    baseline = f"{base}/baseline"
    r1 = Q.check_sources(spark, [src], baseline).collect()
    assert [(r.status, r.changed) for r in r1] == [("seeded", False)]
    r2 = Q.check_sources(spark, [src], baseline).collect()
    assert [(r.status, r.changed) for r in r2] == [("unchanged", False)]
    spark.range(2).toPandas().to_parquet(os.path.join(src, "b.parquet"))
    later = time.time() + 120
    os.utime(first, (later, later))
    r3 = sorted((os.path.basename(r.source), r.status, r.changed)
                for r in Q.check_sources(spark, [src], baseline).collect())
    assert r3 == [("a.parquet", "changed", True), ("b.parquet", "new", True)]


def test_jobs_read_landed_tables(spark, odd):
    assert Q.schema_drift_log(spark, odd).count() == 0
    stamps = Q.source_change_check(spark, odd).collect()
    assert stamps and all(r.status == "seeded" for r in stamps)
