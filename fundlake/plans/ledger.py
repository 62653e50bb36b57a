"""General ledger: income-statement postings and budgets for one division.

Inputs are DataFrames of the landed ledger extract (column names lower-case):

* postings: ``acctid, audtdate, audttime, audtuser, jrnldate, fiscalyr,
  fiscalperd, postingseq, jnldtldesc, transamt, transqty, jnldtlref`` (dates
  as ``yyyyMMdd`` integers, times as ``HHmmssff`` integers);
* accounts: ``acctid, accttype, acctfmttd, acctdesc, acsegval01, acsegval03,
  acsegval05`` (segment 3 is the division, 5 the location);
* budgets: ``acctid, fscsdsg, fscsyr, activitysw, netperd1 .. netperd12``;
* segments: ``idseg, segval, segvaldesc`` (segment value descriptions).

Fiscal periods run July (1) to June (12); ledger amounts are stored with
the opposite sign to the report, so they are flipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.parse import packed_datetime
from fundlake.operators.ranges import range_lookup

# Segment ids of the division and location segments.
DIVISION_SEGMENT, LOCATION_SEGMENT = "000003", "000005"

BUDGET_PERIODS = [f"netperd{i}" for i in range(1, 13)]

LEDGER_COLUMNS = ["acctid", "create_date", "create_user", "post_date", "period", "journal_id", "journal_detail",
                  "amount", "quantity", "journal_ref", "fin_year", "fin_period", "month", "source",
                  "budget_version"]


def calendar_month(fiscal_period: Column) -> Column:
    """Calendar month of a July-start fiscal period (1 -> 7, 7 -> 1)."""
    return ((fiscal_period + 5) % 12 + 1).cast("int")


def unpivot_periods(df: DataFrame, ids: list[str], columns: list[str], name: str, value: str) -> DataFrame:
    """Period columns to rows, dropping NULL values as SQL ``UNPIVOT`` does."""
    return df.unpivot(ids, columns, name, value).where(F.col(value).isNotNull())


def actual_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Income-statement postings of periods 1 to 12, amounts sign-flipped."""
    income = accounts.where(F.col("accttype") == "I").select(F.trim("acctid").alias("acctid")).distinct()
    p = postings.withColumn("acctid", F.trim("acctid")).join(income, "acctid")
    per = F.col("fiscalperd").cast("int")
    p = p.where(per <= 12)
    return p.select(
        "acctid", packed_datetime(F.col("audtdate"), F.col("audttime")).alias("create_date"),
        F.trim("audtuser").alias("create_user"), F.to_date(packed_datetime(F.col("jrnldate"))).alias("post_date"),
        (F.col("fiscalyr").cast("int") * 100 + per).alias("period"), F.col("postingseq").alias("journal_id"),
        F.trim("jnldtldesc").alias("journal_detail"), (-F.col("transamt")).alias("amount"),
        F.col("transqty").alias("quantity"), F.trim("jnldtlref").alias("journal_ref"),
        F.col("fiscalyr").cast("int").alias("fin_year"), per.alias("fin_period"),
        calendar_month(per).alias("month"), F.lit("Actual").alias("source"),
        F.lit(None).cast("string").alias("budget_version"))


def active_budgets(budgets: DataFrame) -> DataFrame:
    """Active budget sets, one row per non-NULL period amount, sign-flipped."""
    b = budgets.where(F.col("activitysw") == 1).select(
        F.trim("acctid").alias("acctid"), F.trim("fscsdsg").alias("budget_version"),
        F.col("fscsyr").cast("int").alias("fin_year"), *BUDGET_PERIODS)
    long = unpivot_periods(b, ["acctid", "budget_version", "fin_year"], BUDGET_PERIODS, "_col", "_amt")
    per = F.regexp_extract("_col", r"(\d+)$", 1).cast("int")
    return long.select(
        "acctid", F.lit(None).cast("timestamp_ntz").alias("create_date"), F.lit(None).cast("string").alias("create_user"),
        F.lit(None).cast("date").alias("post_date"), (F.col("fin_year") * 100 + per).alias("period"),
        F.lit(None).cast("long").alias("journal_id"), F.lit(None).cast("string").alias("journal_detail"),
        (-F.col("_amt")).alias("amount"), F.lit(None).cast("double").alias("quantity"),
        F.lit(None).cast("string").alias("journal_ref"), "fin_year", per.alias("fin_period"),
        calendar_month(per).alias("month"), F.lit("Budget").alias("source"), "budget_version")


def division_accounts(accounts: DataFrame, segments: DataFrame, division: str) -> DataFrame:
    """Accounts of one division with display, name, location and branch."""
    seg = segments.select(F.trim("idseg").alias("idseg"), F.trim("segval").alias("segval"),
                          F.trim("segvaldesc").alias("segvaldesc"))
    div = seg.where((F.col("idseg") == DIVISION_SEGMENT) & (F.col("segvaldesc") == division)).select(
        F.col("segval").alias("_div"))
    loc = seg.where(F.col("idseg") == LOCATION_SEGMENT).select(F.col("segval").alias("_loc"),
                                                              F.col("segvaldesc").alias("branch"))
    a = accounts.select(F.trim("acctid").alias("acctid"), F.trim("acctfmttd").alias("account_display"),
                        F.trim("acctdesc").alias("account_name"), F.trim("acsegval05").alias("loc_code"),
                        F.trim("acsegval01").alias("account_num"), F.trim("acsegval03").alias("_seg3"))
    a = a.join(div, F.col("_seg3") == F.col("_div")).join(loc, F.col("loc_code") == F.col("_loc"), "left")
    return a.select("acctid", "account_display", "account_name", "loc_code", "branch", "account_num")


def ledger_detail(postings: DataFrame, accounts: DataFrame, budgets: DataFrame, segments: DataFrame,
                  division: str = "Dental") -> DataFrame:
    """Actual postings and active budgets of one division's accounts, stacked by name."""
    j = actual_postings(postings, accounts).select(*LEDGER_COLUMNS).unionByName(
        active_budgets(budgets).select(*LEDGER_COLUMNS))
    return j.join(division_accounts(accounts, segments, division), "acctid")


# Account layouts ---------------------------------------------------------------------

# Segment number and the account attribute its value describes.
SEGMENT_NAMES = {2: "company", 3: "division", 4: "state", 5: "branch", 6: "product", 7: "cover",
                 9: "ho_department"}


def decoded_accounts(accounts: DataFrame, segments: DataFrame, groups: DataFrame) -> DataFrame:
    """Accounts with segment values decoded to names and the account group name.

    ``accounts`` carry ``acctid, acctfmttd, acctdesc, acctgrpcod,
    acsegval01 .. acsegval10``; ``groups`` carry ``acctgrpcod, acctgrpdes``.
    Unknown codes decode to NULL.  Segment maps are small code tables,
    broadcast after a size check.
    """
    seg = segments.select(F.trim("idseg").alias("idseg"), F.trim("segval").alias("segval"),
                          F.trim("segvaldesc").alias("segvaldesc"))
    out = accounts.select(
        F.trim("acctid").alias("acctid"), F.trim("acctfmttd").alias("account_display"),
        F.trim("acctdesc").alias("account_name"), F.trim("acctgrpcod").alias("_grp"),
        F.trim("acsegval01").alias("account_num"),
        *[F.trim(f"acsegval{n:02d}").alias(f"_s{n}") for n in SEGMENT_NAMES])
    for n, name in SEGMENT_NAMES.items():
        m = seg.where(F.col("idseg") == f"{n:06d}").select(F.col("segval").alias(f"_v{n}"),
                                                          F.col("segvaldesc").alias(name))
        out = out.join(m, F.col(f"_s{n}") == F.col(f"_v{n}"), "left").drop(f"_v{n}")
    g = groups.select(F.trim("acctgrpcod").alias("_g"), F.trim("acctgrpdes").alias("account_group"))
    out = out.join(g, F.col("_grp") == F.col("_g"), "left")
    return out.select("acctid", "account_display", "account_name", "account_group", "account_num",
                      *SEGMENT_NAMES.values(), F.col("_s2").alias("company_code"), F.col("_s3").alias("division_code"),
                      F.col("_s5").alias("loc_code"),
                      F.concat_ws("|", "account_num", "_s3").alias("report_key"))


def account_layout(accounts: DataFrame, segments: DataFrame, groups: DataFrame, layouts: DataFrame,
                   consolidated_company: str = "1") -> DataFrame:
    """Accounts placed in report layouts by account-number range.

    ``layouts`` carry ``report, range_start, range_end, sort_order, level1,
    level2, level3``; an account falls in every range of a report whose
    inclusive bounds hold its number (ranges may overlap and fan out).  The
    consolidated report (``Consol``) takes only accounts of the consolidated
    company.
    """
    acc = decoded_accounts(accounts, segments, groups).withColumn("_num", F.col("account_num").try_cast("long"))
    lay = layouts.select(F.trim("report").alias("report"), F.col("range_start").cast("long").alias("range_start"),
                         F.col("range_end").cast("long").alias("range_end"), "sort_order", "level1", "level2", "level3")
    placed = range_lookup(acc, lay, F.col("_num"), "range_start", "range_end", how="inner")
    placed = placed.where((F.col("report") != "Consol") | (F.col("company_code") == consolidated_company))
    return placed.drop("_num")


# Ledger extracts -------------------------------------------------------------------------


def ledger_extracts(postings: DataFrame, accounts: DataFrame, segments: DataFrame, receipts: DataFrame,
                    revenue_prefix: str, goods_prefix: str, revenue_division: str, detail_division: str) -> DataFrame:
    """Revenue, cost-of-goods and division-detail extracts of the income postings, tagged by ``extract``.

    Revenue keeps the accounts of ``revenue_division`` that start with
    ``revenue_prefix``; cost of goods keeps those that start with ``goods_prefix``, with their details when known; the
    division detail keeps every posting of ``detail_division`` and links the
    purchase receipt whose number is the posting's reference and whose
    account (dashes removed) is the posting's account.  ``receipts`` carry
    ``rcpnumber, acctid, receipt_date, ponumber, vdname, totalvalue, itemdesc``.
    """
    j = actual_postings(postings, accounts)
    div = lambda name: division_accounts(accounts, segments, name).select(
        "acctid", "account_display", "account_name", "loc_code", "branch", "account_num")
    revenue = j.where(F.col("acctid").startswith(revenue_prefix)).join(div(revenue_division), "acctid")
    all_accounts = accounts.select(F.trim("acctid").alias("acctid"), F.trim("acctfmttd").alias("account_display"),
                                   F.trim("acctdesc").alias("account_name"), F.trim("acsegval05").alias("loc_code"))
    cogs = j.where(F.col("acctid").startswith(goods_prefix)).join(all_accounts, "acctid", "left")
    rc = receipts.where(F.col("rcpnumber").isNotNull()).select(
        F.col("rcpnumber").alias("journal_ref"), F.regexp_replace("acctid", "-", "").alias("_racct"),
        "receipt_date", "ponumber", "vdname", "totalvalue", "itemdesc")
    detail = j.join(div(detail_division), "acctid")
    detail = detail.join(rc, (detail["journal_ref"] == rc["journal_ref"]) & (detail["acctid"] == rc["_racct"]),
                         "left").drop(rc["journal_ref"]).drop("_racct")
    from fundlake.operators.sets import stack
    return stack({"revenue": revenue, "cost_of_goods": cogs, "division_detail": detail}, "extract")
