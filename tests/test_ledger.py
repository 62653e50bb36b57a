import datetime as dt

from fundlake.plans.ledger import ledger_detail

ACCOUNTS = [("4000-01-D-01-05 ", "I", "4000-01", "Fees", "4000", "D1", "05"),
            ("5000-01-D-01-05", "B", "5000-01", "Cash", "5000", "D1", "05"),
            ("4100-01-X-01-05", "I", "4100-01", "Other fees", "4100", "X9", "05")]
SEGMENTS = [("000003", "D1", "Dental"), ("000003", "X9", "Optical"), ("000005", "05", "Northside")]


def test_actuals_and_budgets_for_one_division(spark):
    acc = spark.createDataFrame(ACCOUNTS, "acctid string, accttype string, acctfmttd string, acctdesc string, "
                                          "acsegval01 string, acsegval03 string, acsegval05 string")
    seg = spark.createDataFrame(SEGMENTS, "idseg string, segval string, segvaldesc string")
    posts = spark.createDataFrame([
        ("4000-01-D-01-05", 20240705, 13054599, "ann ", 20240704, "2025", "01", 1, "fee", 100.0, 1.0, "r1"),
        ("4000-01-D-01-05", 20240705, 0, "ann", 20240704, "2025", "13", 2, "close", 5.0, 1.0, "r2"),
        ("5000-01-D-01-05", 20240705, 0, "ann", 20240704, "2025", "01", 3, "cash", 7.0, 1.0, "r3"),
        ("4100-01-X-01-05", 20240705, 0, "ann", 20240704, "2025", "02", 4, "other", 9.0, 1.0, "r4")],
        "acctid string, audtdate long, audttime long, audtuser string, jrnldate long, fiscalyr string, "
        "fiscalperd string, postingseq long, jnldtldesc string, transamt double, transqty double, jnldtlref string")
    periods = ", ".join(f"netperd{i} double" for i in range(1, 13))
    bud = spark.createDataFrame([
        ("4000-01-D-01-05", "B1", "2025", 1, *([10.0] + [None] * 6 + [20.0] + [None] * 4)),
        ("4000-01-D-01-05", "B0", "2025", 0, *([99.0] * 12))],
        f"acctid string, fscsdsg string, fscsyr string, activitysw int, {periods}")
    got = sorted((r.source, r.period, r.month, r.amount, r.budget_version, r.branch, r.create_date)
                 for r in ledger_detail(posts, acc, bud, seg).collect())
    assert got == [("Actual", 202501, 7, -100.0, None, "Northside", dt.datetime(2024, 7, 5, 13, 5, 45, 990000)),
                   ("Budget", 202501, 7, -10.0, "B1", "Northside", None),
                   ("Budget", 202508, 2, -20.0, "B1", "Northside", None)]


def test_accounts_decoded_and_placed_by_range(spark):
    from fundlake.plans.ledger import account_layout

    cols = ", ".join(f"acsegval{n:02d} string" for n in range(1, 11))
    acc = spark.createDataFrame([
        ("A1", "4000-1", "Fees", "G1", "4000", "1", "D1", "NSW", "05", None, None, None, None, None),
        ("A2", "4500-2", "Other", "G9", "4500", "2", "D1", "NSW", "99", None, None, None, None, None),
        ("A3", "x", "Bad", None, "abc", "1", "D1", None, None, None, None, None, None, None)],
        f"acctid string, acctfmttd string, acctdesc string, acctgrpcod string, {cols}")
    seg = spark.createDataFrame([("000003", "D1", "Dental"), ("000005", "05", "Northside"), ("000002", "1", "Fund")],
                                "idseg string, segval string, segvaldesc string")
    grp = spark.createDataFrame([("G1", "Revenue")], "acctgrpcod string, acctgrpdes string")
    lay = spark.createDataFrame([("Dental", 4000, 4499, 1, "Income", "Fees", "Clinic"),
                                 ("Dental", 4400, 4999, 2, "Income", "Other", "Misc"),
                                 ("Consol", 4000, 4999, 1, "Income", "All", "All")],
                                "report string, range_start long, range_end long, sort_order int, level1 string, "
                                "level2 string, level3 string")
    got = sorted((r.acctid, r.report, r.level2, r.division, r.branch, r.company, r.account_group)
                 for r in account_layout(acc, seg, grp, lay).collect())
    assert got == [("A1", "Consol", "All", "Dental", "Northside", "Fund", "Revenue"),
                   ("A1", "Dental", "Fees", "Dental", "Northside", "Fund", "Revenue"),
                   ("A2", "Dental", "Other", "Dental", None, None, None)]


def test_extracts_by_prefix_and_receipt_link(spark):
    from fundlake.plans.ledger import ledger_extracts

    cols = ", ".join(f"acsegval{n:02d} string" for n in (1, 3, 5))
    acc = spark.createDataFrame([("42000E01", "I", "42000E-01", "Sales", "42000", "EY", "05"),
                                 ("5100A", "I", "5100-A", "Frames", "5100", "EY", "05"),
                                 ("4000D", "I", "4000-D", "Fees", "4000", "D1", "05")],
                                f"acctid string, accttype string, acctfmttd string, acctdesc string, {cols}")
    seg = spark.createDataFrame([("000003", "EY", "Optical"), ("000003", "D1", "Dental"), ("000005", "05", "Northside")],
                                "idseg string, segval string, segvaldesc string")
    posts = spark.createDataFrame([(a, 20240705, 0, "u", 20240704, "2025", "01", i, "d", 10.0, 1.0, ref)
                                   for i, (a, ref) in enumerate([("42000E01", "R1"), ("5100A", "R2"), ("4000D", "RC9"),
                                                                 ("4000D", "RC8")])],
                                  "acctid string, audtdate long, audttime long, audtuser string, jrnldate long, "
                                  "fiscalyr string, fiscalperd string, postingseq long, jnldtldesc string, "
                                  "transamt double, transqty double, jnldtlref string")
    rc = spark.createDataFrame([("RC9", "4000-D", None, "PO1", "Supplier", 99.0, "Gloves"), (None, "4000-D", None, "PO2",
                                "X", 1.0, "Y")], "rcpnumber string, acctid string, receipt_date date, ponumber string, "
                                                 "vdname string, totalvalue double, itemdesc string")
    got = sorted((r.extract, r.acctid, r.journal_ref, r.ponumber) for r in ledger_extracts(posts, acc, seg, rc, "42", "51", "Optical", "Dental").collect())
    assert got == [("cost_of_goods", "5100A", "R2", None), ("division_detail", "4000D", "RC8", None),
                   ("division_detail", "4000D", "RC9", "PO1"), ("revenue", "42000E01", "R1", None)]
