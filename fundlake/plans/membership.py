"""Membership jobs: monthly status, movement reports, history and member facts.

The monthly status table is the core.  Each membership's snapshot rows are
ordered in one window per membership - at most one row per population and
month, so a window partition is bounded by the number of months, whatever the
data volume.  Joins (J), actives (A) and terminations (T) come from ``lag`` and
``lead`` in that window; the reports below are grouped counts over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions import dates as D
from fundlake.plans.member_files import latest_promotion
from fundlake.functions.rules import band, contains_any, recode
from fundlake.operators.joins import asof_version_join, versions_with_products
from fundlake.operators.windows import distinct_by_key
from fundlake.session import scratch_dir
from fundlake.sources import sinks
from fundlake.sources import tables as S

# Words in a product description that mark visitor / overseas cover.
OVERSEAS_WORDS = ["Visitor", "Overseas"]

# Cover classes, and their report labels in cover movement.
COVER_LABELS = {"PK": "Combined", "HSA": "Hospital only", "ESA": "Extras only", "ASA": "Ambulance"}

# Hospital tier sort order; anything else sorts as 7.
TIER_ORDER = {"Gold": 1, "Silver Plus": 2, "Silver": 3, "Bronze Plus": 4, "Bronze": 5, "Basic": 6}

# Tenure bands for terminations: (upper bound exclusive, label).
TENURE_BANDS = [(1, "L<1"), (3, "L01-02"), (5, "L03-04"), (8, "L05-07"), (11, "L08-10"),
                (16, "L11-15"), (21, "L16-20")]

STATUS_COLUMNS = ["population", "membership_id", "rundate", "status", "cover_type", "cover_state",
                  "branch_description", "sales_channel_description", "hosp_product_id",
                  "extras_product_id", "ambuln_product_id", "cover_class", "member_arrears",
                  "member_advance"]


def _held(c: str):
    return F.coalesce(F.col(c), F.lit(0)) != 0


def cover_class():
    """PK, HSA, ESA, ASA or NC from the three product ids (0 or NULL = none)."""
    h, x, a = _held("hosp_product_id"), _held("extras_product_id"), _held("ambuln_product_id")
    return (F.when(h & x, "PK").when(h, "HSA").when(x, "ESA").when(a, "ASA").otherwise("NC"))


def overseas_products(products: DataFrame) -> DataFrame:
    """Product ids whose description marks visitor or overseas cover."""
    return products.where(contains_any(F.col("description"), OVERSEAS_WORDS)).select("product_id")


SOURCE_COLUMNS = ["membership_id", "rundate", "join_date", "cover_type", "cover_state", "branch_description",
                  "sales_channel_description", "hosp_product_id", "extras_product_id", "ambuln_product_id",
                  "member_arrears", "member_advance", "previous_fund_id", "termination_code"]


def status_source(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows for the status table: needed columns, trimmed, one row per key.

    Repeats are removed per membership with a map-side partial aggregate, so
    copies - even a third of the table for one membership - collapse where
    they are read; the one shuffle partitions the distinct rows by
    membership, which the status window then reuses.  Rows equal in the key
    are copies, so keeping one per key equals removing exact repeats.
    """
    raw = S.trim_text(S.read_table(spark, root, "member_snapshot", SOURCE_COLUMNS))
    return distinct_by_key(raw, "membership_id", ["membership_id", "rundate"])


def last_member_rundate(spark: SparkSession, root: str):
    """The table's last rundate among member rows (``join_date < rundate``), as a lazy scalar.

    Read from a two-column scan: removing repeats cannot change a maximum.
    """
    raw = S.read_table(spark, root, "member_snapshot", ["rundate", "join_date"])
    return raw.where(F.col("join_date") < F.col("rundate")).select(F.max("rundate")).scalar()


def membership_status(snapshots: DataFrame, products: DataFrame, last_rundate=None) -> DataFrame:
    """Monthly J / A / T status rows per population and membership.

    ``snapshots`` are cleaned snapshot rows (trimmed, one per membership and
    rundate).  Rows with ``join_date >= rundate`` are not yet members and are
    dropped.  A row is J when the same population has no row for that
    membership one month earlier, else A.  A present row without a row one
    month later adds a T row dated one month later, unless it is at the
    table's last rundate.  T rows copy products, cover and descriptors from the
    last present row and carry no money.  On present rows a NULL branch or
    channel takes the previous row's value (one row back only).

    One window per membership, ordered by population and rundate, yields both
    the present rows and their T rows (an explode, not a second pass).
    Besides the published columns the result keeps ``join_date``,
    ``previous_fund_id`` and ``termination_code`` of the source row (NULL on T
    rows) for the reports built on it.
    """
    snap = snapshots.where(F.col("join_date") < F.col("rundate"))
    if last_rundate is None:
        last_rundate = snap.select(F.max("rundate")).scalar()
    ovs = overseas_products(products).withColumn("_ovs", F.lit(True))
    snap = (snap.join(ovs, snap.hosp_product_id == ovs.product_id, "left")
                .withColumn("population", F.when(F.col("_ovs"), "overseas").otherwise("domestic"))
                .drop("_ovs", "product_id"))
    w = Window.partitionBy("membership_id").orderBy("population", "rundate")
    same_prev = F.lag("population").over(w) == F.col("population")
    same_next = F.lead("population").over(w) == F.col("population")
    prev = F.when(same_prev, F.lag("rundate").over(w))
    nxt = F.when(same_next, F.lead("rundate").over(w))
    x = snap.select(
        "*", prev.alias("_prev"), nxt.alias("_next"),
        F.when(same_prev, F.lag("branch_description").over(w)).alias("_prev_branch"),
        F.when(same_prev, F.lag("sales_channel_description").over(w)).alias("_prev_channel"))
    month_before = D.add_months_ntz("rundate", -1)
    month_after = D.add_months_ntz("rundate", 1)
    common = [F.col(c).alias(c) for c in ["population", "membership_id", "cover_type", "cover_state",
                                           "hosp_product_id", "extras_product_id", "ambuln_product_id",
                                           "join_date"]]
    present = F.struct(
        *common, F.col("rundate").alias("rundate"),
        F.when(F.col("_prev") == month_before, "A").otherwise("J").alias("status"),
        F.coalesce("branch_description", "_prev_branch").alias("branch_description"),
        F.coalesce("sales_channel_description", "_prev_channel").alias("sales_channel_description"),
        F.col("member_arrears").alias("member_arrears"), F.col("member_advance").alias("member_advance"),
        F.col("previous_fund_id").alias("previous_fund_id"), F.col("termination_code").alias("termination_code"))
    ends = (F.col("_next").isNull() | (F.col("_next") != month_after)) & (F.col("rundate") < last_rundate)
    term = F.when(ends, F.struct(
        *common, month_after.alias("rundate"), F.lit("T").alias("status"),
        F.col("branch_description").alias("branch_description"),
        F.col("sales_channel_description").alias("sales_channel_description"),
        F.lit(None).cast("decimal(19,4)").alias("member_arrears"),
        F.lit(None).cast("decimal(19,4)").alias("member_advance"),
        F.lit(None).cast("long").alias("previous_fund_id"),
        F.lit(None).cast("string").alias("termination_code")))
    out = (x.select(F.explode(F.array(present, term)).alias("r")).where(F.col("r").isNotNull())
            .select("r.*").withColumn("cover_class", cover_class()))
    return out.select(*STATUS_COLUMNS, "join_date", "previous_fund_id", "termination_code")


def membership_status_load(spark: SparkSession, root: str) -> DataFrame:
    """The published monthly status table."""
    status = membership_status(status_source(spark, root), S.products(spark, root),
                               last_member_rundate(spark, root))
    return status.select(*STATUS_COLUMNS)


def _status(spark: SparkSession, root: str) -> DataFrame:
    return membership_status(status_source(spark, root), S.products(spark, root),
                             last_member_rundate(spark, root))


def policies_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Domestic A and J counts per rundate, product slot and product.

    Each row counts once in every slot it holds (hospital, extras, ambulance);
    a hospital package also counts in the extras slot under its own id.  The
    unpivot is a three-element array explode, so no extra shuffle is added.
    """
    prods = S.products(spark, root)
    status = _status(spark, root).where((F.col("population") == "domestic")
                                        & F.col("status").isin("A", "J"))
    pkg = (prods.where(F.col("description").contains("Package"))
           .select(F.col("product_id").alias("_pkg")))
    status = status.join(pkg, status.hosp_product_id == pkg._pkg, "left")
    slots = F.array(
        F.struct(F.lit("hospital").alias("slot"), F.col("hosp_product_id").alias("product_id")),
        F.struct(F.lit("extras").alias("slot"), F.col("extras_product_id").alias("product_id")),
        F.struct(F.lit("ambulance").alias("slot"), F.col("ambuln_product_id").alias("product_id")),
        F.struct(F.lit("extras").alias("slot"), F.col("_pkg").alias("product_id")))
    longf = (status.select("rundate", "status", F.explode(slots).alias("s"))
             .select("rundate", "status", "s.slot", "s.product_id")
             .where(F.coalesce(F.col("product_id"), F.lit(0)) != 0))
    counts = longf.groupBy("rundate", "slot", "product_id", "status").agg(F.count(F.lit(1)).alias("policies"))
    codes = prods.select("product_id", "product_code")
    return counts.join(codes, "product_id", "left").select(
        "rundate", "slot", "product_id", "product_code", "status", "policies")


def monthly_joins(spark: SparkSession, root: str) -> DataFrame:
    """Domestic J counts per month by hospital product, branch, channel and new-to-insurance."""
    j = _status(spark, root).where((F.col("population") == "domestic") & (F.col("status") == "J"))
    new = F.coalesce(F.col("previous_fund_id").isin(0, 2), F.lit(True))
    return (j.withColumn("new_to_insurance", new)
             .groupBy("rundate", "hosp_product_id", "branch_description",
                      "sales_channel_description", "new_to_insurance")
             .agg(F.count(F.lit(1)).alias("joins")))


def monthly_terminations(spark: SparkSession, root: str) -> DataFrame:
    """T counts per month by reason, destination fund and tenure band.

    Reason and destination come from the snapshot row of the same membership
    in the same month as the T row (usually absent, so NULL), as the source
    report does.  Tenure counts calendar-year boundaries since joining.
    """
    t = (_status(spark, root).where(F.col("status") == "T")
         .select("membership_id", "rundate", "join_date"))
    src = S.snapshots(spark, root, ["membership_id", "rundate", "termination_code", "previous_fund_id"])
    years = D.year_boundaries("join_date", "rundate")
    tb = band(years, TENURE_BANDS, top="L21+", null_label="NA")
    return (t.join(src, ["membership_id", "rundate"], "left")
             .withColumn("tenure_band", tb)
             .groupBy("rundate", "termination_code", "previous_fund_id", "tenure_band")
             .agg(F.count(F.lit(1)).alias("terminations")))


def cover_movement(spark: SparkSession, root: str) -> DataFrame:
    """First against last cover class and hospital tier per member and fiscal year.

    Only years whose first and last rows are both status A are reported.  The
    first and last rows come from ``min_by`` / ``max_by`` in one grouped
    aggregate.
    """
    prods = S.products(spark, root)
    s = _status(spark, root).where(F.col("population") == "domestic")
    s = s.withColumn("fiscal_year", D.fiscal_year("rundate"))
    tiers = prods.select(F.col("product_id").alias("hosp_product_id"), "tier")
    s = s.join(tiers, "hosp_product_id", "left").withColumn(
        "htier", F.when(F.coalesce(F.col("hosp_product_id"), F.lit(0)) == 0, "No cover")
                  .otherwise(F.coalesce(F.col("tier"), F.lit("No cover"))))
    row = F.struct("status", "cover_class", "htier")
    g = (s.groupBy("membership_id", "fiscal_year")
          .agg(F.min_by(row, "rundate").alias("f"), F.max_by(row, "rundate").alias("l"))
          .where((F.col("f.status") == "A") & (F.col("l.status") == "A")))
    label = lambda c: recode(c, COVER_LABELS, on_miss="key")
    order = lambda c: recode(c, TIER_ORDER, on_miss="default", default=7).cast("int")
    return g.select(
        F.col("fiscal_year").cast("int"), "membership_id",
        label(F.col("f.cover_class")).alias("from_cover"), label(F.col("l.cover_class")).alias("to_cover"),
        F.col("f.htier").alias("from_hospital_tier"), F.col("l.htier").alias("to_hospital_tier"),
        order(F.col("f.htier")).alias("from_tier_order"), order(F.col("l.htier")).alias("to_tier_order"))


def product_type_bridge(spark: SparkSession, root: str) -> DataFrame:
    """One row per status row and held product type (H, A, B)."""
    s = _status(spark, root)
    kinds = F.array(
        F.struct(F.lit("H").alias("product_type"), F.col("hosp_product_id").alias("product_id")),
        F.struct(F.lit("A").alias("product_type"), F.col("extras_product_id").alias("product_id")),
        F.struct(F.lit("B").alias("product_type"), F.col("ambuln_product_id").alias("product_id")))
    return (s.select("membership_id", "rundate", "status", F.explode(kinds).alias("k"))
             .select("membership_id", "rundate", "k.product_type", "k.product_id", "status")
             .where(F.coalesce(F.col("product_id"), F.lit(0)) != 0))


# Member facts -------------------------------------------------------------------

def primary_persons(person_memberships: DataFrame) -> DataFrame:
    """The primary person (relationship 1, lowest person_id) per membership."""
    return (person_memberships.where(F.col("relationship") == 1)
            .groupBy("membership_id").agg(F.min("person_id").alias("primary_person_id")))


def membership_history(snapshots: DataFrame, person_memberships: DataFrame,
                       persons: DataFrame) -> DataFrame:
    """Monthly history without lapsed (L) and pending (P) rows, with the primary person.

    The destination fund is kept only for terminated (T) rows.
    """
    s = snapshots.where(~F.col("memship_status").isin("L", "P"))
    prim = primary_persons(person_memberships)
    people = persons.select(F.col("person_id").alias("primary_person_id"), "surname", "date_of_birth")
    return (s.join(prim, "membership_id", "left").join(people, "primary_person_id", "left")
             .select("membership_id", "rundate", "memship_status", "primary_person_id", "surname",
                     "date_of_birth", "cover_type", "cover_state",
                     F.when(F.col("memship_status") == "T", F.col("previous_fund_id"))
                      .alias("previous_fund_id"))
             .distinct())


def membership_history_load(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """History for rundates in ``[start, end]`` (both optional).

    The rundate bounds are plain literals, so they reach the Parquet scan (or
    prune ``rundate`` partitions of a landed snapshot table).
    """
    snaps = S.read_table(spark, root, "member_snapshot")
    if start is not None:
        snaps = snaps.where(F.col("rundate") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        snaps = snaps.where(F.col("rundate") <= F.lit(end).cast("timestamp_ntz"))
    snaps = S.trim_text(snaps).distinct()
    return membership_history(snaps, S.person_memberships(spark, root), S.persons(spark, root))


def member_age_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Primary member age and tenure at each rundate (the month before it).

    Completed years use the month-day rule, measured to ``rundate - 1 day``.
    A NULL birth date falls in the 95+ band.
    """
    s = S.snapshots(spark, root, ["membership_id", "rundate", "join_date"]).distinct()
    prim = primary_persons(S.person_memberships(spark, root))
    people = S.persons(spark, root).select(F.col("person_id"), "date_of_birth")
    asat = F.date_sub(F.to_date("rundate"), 1)
    age = D.completed_years("date_of_birth", asat, "month_day")
    return (s.join(prim, "membership_id", "left")
             .join(people, F.col("primary_person_id") == F.col("person_id"), "left")
             .withColumn("age", age)
             .select("membership_id", "rundate", F.col("primary_person_id").alias("person_id"), "age",
                     age_band(F.col("age")).alias("age_band"),
                     D.completed_years("join_date", asat, "month_day").alias("tenure_years")))


def _latest_rundate(spark: SparkSession, root: str) -> Column:
    return S.latest_literal(spark, root, "member_snapshot", "rundate")


def new_members(spark: SparkSession, root: str, baseline=None) -> DataFrame:
    """Members active at the latest rundate and absent at a baseline rundate.

    The baseline defaults to twelve months before the latest rundate.  Each
    new member gets the cover version in force at the latest rundate and its
    products by type.
    """
    snaps = S.snapshots(spark, root, ["membership_id", "rundate", "memship_status", "join_date"])
    latest = _latest_rundate(spark, root)
    base = (D.add_months_ntz(latest, -12) if baseline is None
            else F.lit(baseline).cast("timestamp_ntz"))
    current = snaps.where((F.col("rundate") == latest) & (F.col("memship_status") == "A"))
    at_base = snaps.where(F.col("rundate") == base).select("membership_id")
    fresh = current.join(at_base, "membership_id", "left_anti").select("membership_id", "rundate", "join_date")
    vp = versions_with_products(S.covers(spark, root), S.cover_products(spark, root), S.products(spark, root))
    out = asof_version_join(fresh, vp, ["membership_id"], "rundate", "cover_from_date", "cover_version",
                            ["hospital_product_id", "extras_product_id", "ambulance_product_id"], how="left")
    return out.select("membership_id", "join_date", "cover_version", "hospital_product_id",
                      "extras_product_id", "ambulance_product_id")


def previous_fund(spark: SparkSession, root: str) -> DataFrame:
    """Latest prior insurer for memberships whose latest status is A or T.

    Among the rows at the latest rundate that has a non-NULL fund, every
    distinct fund is kept (ties are kept).  Memberships without one get a
    single NULL row.  NULL, 0 and 2 mean new to insurance.
    """
    s = S.snapshots(spark, root, ["membership_id", "rundate", "memship_status", "previous_fund_id"])
    latest = (s.groupBy("membership_id")
               .agg(F.max_by("memship_status", "rundate").alias("_st"),
                    F.max(F.when(F.col("previous_fund_id").isNotNull(), F.col("rundate"))).alias("_fd"))
               .where(F.col("_st").isin("A", "T")))
    funds = (s.where(F.col("previous_fund_id").isNotNull())
              .select("membership_id", F.col("rundate").alias("_fd"), "previous_fund_id"))
    out = (latest.join(funds, ["membership_id", "_fd"], "left")
                 .select("membership_id", "previous_fund_id").distinct())
    return out.withColumn("new_to_insurance", F.coalesce(F.col("previous_fund_id").isin(0, 2), F.lit(True)))


def conform_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: trimmed code, type label, domestic and package flags,
    plus product 0 for "no product"."""
    p = S.products(spark, root)
    dim = p.select(
        "product_id", "product_code",
        recode(F.col("product_type"), {"H": "Hospital", "A": "Extras", "B": "Ambulance"}).alias("type_label"),
        "tier", (~contains_any(F.col("description"), OVERSEAS_WORDS)).alias("domestic"),
        F.col("description").contains("Package").alias("is_package"))
    none = p.sparkSession.createDataFrame(
        [(0, "NONE", "None", None, True, False)], dim.schema)
    return dim.unionByName(none)


def equivalent_units(spark: SparkSession, root: str) -> DataFrame:
    """Deficit and levy units per hospital product at the latest rundate."""
    s = S.snapshots(spark, root, ["membership_id", "rundate", "memship_status", "hosp_product_id", "cover_type"])
    latest = _latest_rundate(spark, root)
    a = s.where((F.col("rundate") == latest) & (F.col("memship_status") == "A") & (F.col("hosp_product_id") > 0))
    deficit = F.when(F.col("cover_type").isin("C", "F", "E", "D"), 2).otherwise(1)
    levy = F.when(F.col("cover_type") == "S", 1).otherwise(2)
    return a.groupBy("hosp_product_id").agg(
        F.count(F.lit(1)).alias("memberships"), F.sum(deficit).cast("long").alias("deficit_units"),
        F.sum(levy).cast("long").alias("levy_units"))


def last_snapshot_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the last snapshot date in each calendar month, tagged with the month."""
    s = S.snapshots(spark, root, ["rundate", "membership_id", "memship_status"])
    last = (s.select("rundate").distinct()
             .groupBy(D.month_start("rundate").alias("snapshot_month"))
             .agg(F.max("rundate").alias("rundate")))
    return (s.join(F.broadcast(last), "rundate", "inner")
             .select("snapshot_month", "rundate", "membership_id", "memship_status").distinct())


def snapshot_retention(spark: SparkSession, root: str, n: int = 5, folder: str | None = None) -> DataFrame:
    """Keeps the ``n`` latest snapshot dates in the live table and moves older ones to the archive.

    Both tables lie in ``folder`` (a scratch folder by default).  The archive has a
    partition per date and is written first; the live table then gets a new
    version, so no date is lost if the job stops in between.  Both hold whole rows; the
    key and status of the live ones are returned.
    """
    folder = folder or scratch_dir(spark, "snapshots")
    kept, older = sinks.retain_latest(S.snapshots(spark, root), "rundate", n)
    (older.withColumn("day", F.to_date("rundate")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("day").parquet(f"{folder}/archive"))
    live = sinks.write_version(kept, f"{folder}/live")
    return live.select("membership_id", "rundate", "memship_status").distinct()


def deceased_on_active(spark: SparkSession, root: str) -> DataFrame:
    """People on memberships active at the latest rundate, with a completeness flag.

    The deceased flag is exposed, not filtered on.  Names would be masked for
    restricted rows; the extract carries no security level, so none are.
    """
    s = S.snapshots(spark, root, ["membership_id", "rundate", "memship_status"])
    latest = _latest_rundate(spark, root)
    act = s.where((F.col("rundate") == latest) & (F.col("memship_status") == "A")).select("membership_id").distinct()
    pm = S.person_memberships(spark, root).where(F.col("status_flag") == "A").select(
        "membership_id", "person_id", "relationship").distinct()
    p = S.persons(spark, root)
    filled = lambda c: F.coalesce(F.length(F.trim(F.col(c).cast("string"))), F.lit(0)) > 0
    out = act.join(pm, "membership_id").join(p, "person_id")
    return out.select(
        "membership_id", "person_id", "relationship", "deceased_flag",
        (filled("first_name") & filled("surname") & F.col("date_of_birth").isNotNull()).alias("complete"),
        F.concat(F.coalesce(F.trim("first_name"), F.lit("")), F.lit(" "),
                 F.coalesce(F.trim("surname"), F.lit(""))).alias("display_name"),
        D.week_ending(F.lit(latest)).alias("week_ending"))


# Daily movement ----------------------------------------------------------------

def domestic_cover_products(spark: SparkSession, root: str) -> DataFrame:
    """Per (membership_id, cover_version): domestic hospital or extras product codes."""
    p = S.products(spark, root).where(F.col("product_type").isin("H", "A")
                                      & ~contains_any(F.col("description"), OVERSEAS_WORDS))
    cp = S.cover_products(spark, root).join(p.select("product_id", "product_code"), "product_id")
    return (cp.groupBy("membership_id", "cover_version")
              .agg(F.array_join(F.array_sort(F.collect_set("product_code")), ", ").alias("products")))


def daily_member_movement(spark: SparkSession, root: str) -> DataFrame:
    """Joins, rejoins and terminations between the two latest snapshot dates.

    Kept: membership ids below 1,000,000 whose cover in force on the later date
    holds a domestic hospital or extras product; ``products`` lists those
    product codes.  The product list is built per cover version (at most a few
    products each), never per large group.
    """
    s = S.snapshots(spark, root, ["membership_id", "rundate", "memship_status"])
    dates = S.latest_values(spark, root, "member_snapshot", "rundate", 2)
    curr = F.lit(dates[0] if dates else None).cast("timestamp_ntz")
    prev = F.lit(dates[-1] if dates else None).cast("timestamp_ntz")
    a = s.where(F.col("rundate") == prev).select("membership_id", F.col("memship_status").alias("p"))
    b = s.where(F.col("rundate") == curr).select("membership_id", F.col("memship_status").alias("c"))
    t = a.join(b, "membership_id", "full")
    mv = (F.when((F.col("p").isNull() | (F.col("p") == "P")) & (F.col("c") == "A"), "Join")
           .when((F.col("p") == "T") & (F.col("c") == "A"), "Rejoin")
           .when((F.col("p") == "A") & (F.col("c") == "T"), "Termination"))
    moves = (t.withColumn("movement", mv).where(F.col("movement").isNotNull()
                                                & (F.col("membership_id") < 1000000))
              .select("membership_id", "movement").distinct()
              .withColumn("run_date", curr))
    inforce = asof_version_join(moves, S.covers(spark, root), ["membership_id"], "run_date",
                                "cover_from_date", "cover_version")
    out = inforce.join(domestic_cover_products(spark, root), ["membership_id", "cover_version"], "inner")
    return out.select("run_date", "membership_id", "movement", "products")


# Gold member-month reporting view ------------------------------------------------

# Tenure bands by calendar-year boundaries since joining (upper bound exclusive); more is "21+".
REPORT_TENURE_BANDS = [(1, "<1"), (3, "1-2"), (5, "3-4"), (8, "5-7"), (11, "8-10"), (16, "11-15"), (21, "16-20")]


def age_band(age: Column) -> Column:
    """Five-year bands up to 90-94; 95 and over or unknown is 95+."""
    lo = (F.floor(age / 5) * 5).cast("int")
    return F.when(age.isNull() | (age >= 95), "95+").otherwise(
        F.concat(lo.cast("string"), F.lit("-"), (lo + 4).cast("string")))


def with_last_snapshot(status: DataFrame, snapshots: DataFrame, fields: list[str]) -> DataFrame:
    """``status`` rows with the membership's snapshot row up to (``now``) and before (``before``) their rundate.

    Both sides are stacked and read in one ordered pass per membership, so a
    membership's months meet once and no row pairs are made.
    """
    rows = status.select("membership_id", "rundate", F.struct(*status.columns).alias("status_row")).unionByName(
        snapshots.select("membership_id", "rundate", F.struct(*fields).alias("snapshot_row")), allowMissingColumns=True)
    months = Window.partitionBy("membership_id").orderBy(F.unix_date(F.to_date("rundate")))
    last = lambda end: F.last("snapshot_row", ignorenulls=True).over(months.rangeBetween(Window.unboundedPreceding, end))
    return (rows.withColumn("now", last(0)).withColumn("before", last(-1))
            .where("status_row is not null").select("status_row.*", "now", "before"))


def membership_reporting(spark: SparkSession, root: str) -> DataFrame:
    """Member-month reporting rows on the monthly status table.

    Adds the fiscal calendar (July start), the primary person's age, tenure by
    calendar years, the latest promotion and four 0/1 counters.  A terminated
    row takes the termination code of the last snapshot row before it; codes
    that mark a suspension turn its status into S.  Memberships that ever held
    overseas hospital cover without extras are left out.
    """
    visitor = F.max((F.col("population") == "overseas") & F.col("cover_class").eqNullSafe("HSA"))
    status = (membership_status_load(spark, root).select("population", "membership_id", "rundate", "status", "cover_class")
              .withColumn("_visitor", visitor.over(Window.partitionBy("membership_id"))).where("not _visitor"))
    fields = ["join_date", "termination_code"]
    snap = S.read_table(spark, root, "member_snapshot", ["membership_id", "rundate", *fields])
    x = with_last_snapshot(status, snap, fields).withColumn(
        "termination_code", F.when(F.col("status") == "T", F.trim("before.termination_code")))
    reasons = (S.codes(spark, root, "TERMINATION").groupBy(F.trim("code").alias("termination_code"))
               .agg(F.min_by(F.struct("name", "group_name", "is_flagged"), "code_id").alias("reason")))
    born = (primary_persons(S.read_table(spark, root, "person_membership", ["membership_id", "person_id", "relationship"]))
            .join(S.read_table(spark, root, "person", ["person_id", "date_of_birth"]),
                  F.col("primary_person_id") == F.col("person_id")).select("membership_id", "date_of_birth"))
    offers = latest_promotion(spark, root).groupBy("membership_id").agg(
        F.max_by(F.struct("promotion", "promotion_group"), "reference_id").alias("offer"))
    x = x.join(reasons, "termination_code", "left").join(born, "membership_id", "left").join(offers, "membership_id", "left")

    run = F.to_date("rundate")
    years = D.year_boundaries("now.join_date", run)
    tenure = F.when(years.isNull(), None)
    for upper, label in REPORT_TENURE_BANDS:
        tenure = tenure.when(years < upper, label)
    x = x.withColumn("status", F.when(F.col("reason.is_flagged"), "S").otherwise(F.col("status"))).withColumn(
        "age", D.completed_years("date_of_birth", run, "month_day"))
    counter = lambda *statuses: F.col("status").isin(*statuses).cast("int")
    return x.select(
        "population", "membership_id", "rundate", "status", D.fiscal_year(run).cast("int").alias("fiscal_year"),
        D.fiscal_period(run).cast("int").alias("fiscal_month"), "age", age_band(F.col("age")).alias("age_band"),
        tenure.otherwise("21+").alias("tenure"), F.coalesce("offer.promotion", F.lit("No Promotion")).alias("promotion"),
        F.col("offer.promotion_group").alias("promotion_group"), "termination_code",
        F.col("reason.name").alias("termination_reason"), F.col("reason.group_name").alias("reason_group"),
        counter("A", "J").alias("active_count"), counter("J").alias("join_count"),
        counter("S").alias("suspended_count"), counter("T").alias("terminated_count"))


# Visitor joins -------------------------------------------------------------------

def visitor_joins(spark: SparkSession, root: str) -> DataFrame:
    """Primary applicants of memberships that joined on a visitor product, with their visa.

    A membership counts if its latest snapshot row is not terminated and the
    cover in force on its join date (the highest version started by then) holds
    a hospital product of the visitor tier.  Age is counted in calendar years.
    Visa fields are NULL for memberships without one on file.
    """
    fields = ["memship_status", "join_date", "cover_state", "sales_channel_description"]
    snap = S.read_table(spark, root, "member_snapshot", ["membership_id", "rundate", *fields])
    latest = (snap.groupBy("membership_id").agg(F.max_by(F.struct(*fields), "rundate").alias("r"))
              .select("membership_id", "r.*").where(F.trim("memship_status") != "T"))
    versions = S.read_table(spark, root, "cover", ["membership_id", "cover_version", "cover_from_date"])
    joined = (latest.select("membership_id", "join_date").join(versions, "membership_id")
              .where("cover_from_date <= join_date").groupBy("membership_id").agg(F.max("cover_version").alias("cover_version")))
    prods = S.read_table(spark, root, "product", ["product_id", "product_type", "tier", "description"])
    kind, named = F.trim("product_type"), F.struct("product_id", "description")
    held = (joined.join(S.read_table(spark, root, "cover_product", ["membership_id", "cover_version", "product_id"]),
                        ["membership_id", "cover_version"]).join(prods, "product_id").groupBy("membership_id")
            .agg(F.max(F.when((kind == "H") & (F.trim("tier") == "Visitor"), named)).alias("hospital"),
                 F.max(F.when(kind == "A", named)).alias("extras")).where("hospital is not null"))
    applicant = (S.read_table(spark, root, "person_membership", ["membership_id", "person_id", "relationship"])
                 .where("relationship = 1").groupBy("membership_id").agg(F.min("person_id").alias("person_id")))
    people = S.read_table(spark, root, "person", ["person_id", "gender", "date_of_birth"])
    visas = S.read_table(spark, root, "member_file", ["membership_id", "visa"])
    x = (latest.join(held, "membership_id").join(applicant, "membership_id").join(people, "person_id", "left")
         .join(visas, "membership_id", "left"))
    return x.select(
        "membership_id", "person_id", "join_date", F.last_day("join_date").alias("join_month_end"),
        F.trim("memship_status").alias("memship_status"), F.col("hospital.description").alias("hospital_cover"),
        F.coalesce("extras.description", F.lit("")).alias("extras_cover"),
        F.trim("sales_channel_description").alias("sales_channel"), F.trim("cover_state").alias("cover_state"), "gender",
        (F.year("join_date") - F.year("date_of_birth")).alias("age"),
        *[F.col(f"visa.{c}").alias(c) for c in ("visa_type", "visa_start_date", "visa_end_date", "country_name")])


# Code dimensions ------------------------------------------------------------------------

def conform_code_table(codes: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """A code table extended by a mapping table on its trimmed key (codes without a mapping keep NULLs).

    Used for termination codes (mapped to reason and group) and other small
    code dimensions; the mapping is broadcast after a size check.
    """
    c = codes.withColumn(key, F.trim(F.col(key).cast("string")))
    extra = [x for x in mapping.columns if x != key and x not in codes.columns]
    m = (mapping.select(F.trim(F.col(key).cast("string")).alias(key), *extra)
         .dropDuplicates([key]))
    return c.join(m, key, "left")


def termination_code_dimension(codes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Termination codes (``termination_code, description`` and flags) with
    ``termination_reason`` and ``termination_group`` from the mapping table."""
    return conform_code_table(codes, mapping, "termination_code")
