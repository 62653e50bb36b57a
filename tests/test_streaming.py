import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from fundlake.streaming import claim_lines as CL
from tests.compare import assert_same, spark_rows

SCHEMA = pa.schema([
    ("claim_id", pa.int64()), ("claim_line_id", pa.int64()), ("membership_id", pa.int64()),
    ("person_id", pa.int64()), ("provider_number_id", pa.string()), ("claim_type", pa.string()),
    ("claim_line_status_type", pa.string()), ("service_date", pa.timestamp("us")),
    ("status_date", pa.timestamp("us")),
])


DDL = ("claim_id long, claim_line_id long, membership_id long, person_id long, "
       "provider_number_id string, claim_type string, claim_line_status_type string, "
       "service_date timestamp_ntz, status_date timestamp_ntz")


def _d(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def _row(claim, line, status, status_day, provider=" P0000001 ", service_day=0):
    return {"claim_id": claim, "claim_line_id": line, "membership_id": 10, "person_id": 20,
            "provider_number_id": provider, "claim_type": "A ", "claim_line_status_type": status,
            "service_date": None if service_day is None else _d(service_day),
            "status_date": _d(status_day)}


# Three landed files: repeated keys across and within files, a tie on the status
# date broken by status type, rows missing a key or a service date, padded text.
FILES = [
    [_row(1, 1, "P", 5), _row(1, 2, "R", 5), _row(2, 1, "H", 3), _row(None, 1, "P", 1),
     _row(2, 1, "H", 3)],
    [_row(1, 1, "C", 9), _row(2, 1, "Q", 3), _row(3, 1, "P", 4, service_day=None),
     _row(4, 1, "P", 2, provider="P0000002  ")],
    [_row(1, 1, "P", 7), _row(1, 2, "R", 6), _row(4, None, "P", 2), _row(5, 1, "P", 1)],
]


def _land(folder, files, first=0):
    for i, rows in enumerate(files, start=first):
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), os.path.join(folder, f"part-{i:03d}.parquet"))


def _expected(files):
    """Brute force: keep complete rows, trim text, latest status date then highest status."""
    best = {}
    for r in (r for rows in files for r in rows):
        if r["claim_id"] is None or r["claim_line_id"] is None or r["service_date"] is None:
            continue
        t = {k: v.strip() if isinstance(v, str) else v for k, v in r.items()}
        key, rank = (t["claim_id"], t["claim_line_id"]), (t["status_date"], t["claim_line_status_type"])
        if key not in best or rank > (best[key]["status_date"], best[key]["claim_line_status_type"]):
            best[key] = t
    return sorted(tuple(t[c] for c in CL.CLAIM_COLUMNS) for t in best.values())


def _run(spark, source, base, files_per_batch):
    q = CL.start_ingest(spark, source, f"{base}/t", f"{base}/q", f"{base}/c",
                        files_per_batch=files_per_batch)
    q.awaitTermination()
    assert q.exception() is None


def _got(spark, base):
    return sorted(tuple(x) for x in spark_rows(CL.read_claim_table(spark, f"{base}/t")))


def test_restart_equals_uninterrupted_run(spark):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    source, once, restarted = f"{work}/src", f"{work}/once", f"{work}/restarted"
    os.makedirs(source)
    _land(source, FILES[:2])
    _run(spark, source, restarted, files_per_batch=1)
    _land(source, FILES[2:], first=2)
    _run(spark, source, restarted, files_per_batch=1)
    _run(spark, source, once, files_per_batch=None)
    want = _expected(FILES)
    assert _got(spark, restarted) == want
    assert _got(spark, once) == want
    quarantined = spark.read.parquet(f"{restarted}/q")
    assert quarantined.count() == 3
    assert quarantined.select("batch_id").distinct().count() == 3


def test_replayed_batch_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    rows = spark.createDataFrame([tuple(r[c] for c in CL.CLAIM_COLUMNS) for r in FILES[0] + FILES[1]],
                                 schema=DDL)
    CL.ingest_batch(rows, 0, f"{work}/t", f"{work}/q")
    first = _got(spark, work)
    CL.ingest_batch(rows, 0, f"{work}/t", f"{work}/q")
    assert _got(spark, work) == first
    assert spark.read.parquet(f"{work}/q").count() == 2


def test_whole_table_matches_sql(spark, sf, con):
    assert_same(CL.claim_line_stream_ingest(spark, sf), con, CL.LATEST_CLAIM_LINE_SQL)


def test_odd_rows_match_sql(spark, odd, odd_con):
    assert_same(CL.claim_line_stream_ingest(spark, odd), odd_con, CL.LATEST_CLAIM_LINE_SQL)
