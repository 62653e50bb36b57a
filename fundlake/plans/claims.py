"""Claims jobs: line detail, cover at service, benefit facts and claim reports.

Claim lines are the largest table.  Each job touches it once: items are
pivoted to one row per line in a single aggregate before joining, the cover
in force is resolved on distinct (membership, service day) probes rather than
on every line, and reports aggregate with partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions import dates as D
from fundlake.functions.rules import band, contains_any
from fundlake.operators.joins import asof_version_join, versions_with_products
from fundlake.operators.stats import summary_stats
from fundlake.sources import tables as S

ITEM_VALUES = ["service_type", "item_number", "num_services", "fee", "benefit", "excess"]

# Age weights for the gross deficit: (lower age bound, weight), ascending.
DEFICIT_AGE_WEIGHTS = [(55, "0.15"), (60, "0.425"), (65, "0.60"), (70, "0.70"), (75, "0.76"),
                       (80, "0.78"), (85, "0.82")]

# Benefit bands per claim: (upper bound exclusive, label); $1000+ above.
BENEFIT_BANDS = [(0, "<$0"), (5, "0-$4.99"), (10, "5-$9.99"), (15, "10-$14.99"), (20, "15-$19.99"),
                 (25, "20-$24.99"), (30, "25-$29.99"), (50, "30-$49.99"), (100, "50-$99.99"),
                 (500, "100-$499.99"), (1000, "500-$999.99")]

OVERSEAS_WORDS = ["Visitor", "Overseas"]


def _raw_items(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed items with repeats kept: :func:`items_by_line` takes maxima, which
    repeated copies cannot change, so removing them first would only add a shuffle."""
    return S.trim_text(S.read_table(spark, root, "claim_item"))


def items_by_line(items: DataFrame) -> DataFrame:
    """One row per claim line with its hospital (``h``) and general (``g``) item as structs."""
    fields = [*ITEM_VALUES, "assessing_code_type", "num_beddays"]
    item = F.struct(*fields)
    return items.groupBy("claim_id", "claim_line_id").agg(
        F.max(F.when(F.col("item_kind") == "H", item)).alias("h"),
        F.max(F.when(F.col("item_kind") == "G", item)).alias("g"))


def claim_detail_rows(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Claim lines combined with their items; hospital values win.

    Keeps the line's status and provider and the hospital bed days for the
    reports built on the detail.
    """
    x = lines.join(items_by_line(items), ["claim_id", "claim_line_id"], "left")
    has_h, has_g = F.col("h").isNotNull(), F.col("g").isNotNull()
    flag = lambda s: F.coalesce(F.col(f"{s}.assessing_code_type"), F.lit(0)) != 0
    adjusted = F.when(has_h | has_g, (has_g & flag("g")) | (has_h & flag("h")))
    detail_type = (F.when(~has_h & ~has_g, "Hospital")
                    .when(F.col("claim_type") == "H", "Hospital")
                    .when(F.col("claim_type") == "M", "Medical")
                    .when(F.col("claim_type") == "B", "Ambulance")
                    .when(F.col("claim_type") == "A", "General"))
    vals = {c: F.when(has_h, F.col(f"h.{c}")).otherwise(F.col(f"g.{c}")) for c in ITEM_VALUES}
    return x.select(
        "claim_id", "claim_line_id", "membership_id", "person_id", "claim_type",
        detail_type.alias("detail_type"), "service_date", "status_date",
        *[v.alias(k) for k, v in vals.items()], adjusted.alias("adjusted"),
        "claim_line_status_type", "provider_number_id", F.col("h.num_beddays").alias("h_beddays"))


DETAIL_COLUMNS = ["claim_id", "claim_line_id", "membership_id", "person_id", "claim_type", "detail_type",
                  "service_date", "status_date", *ITEM_VALUES, "adjusted"]


def claim_detail(spark: SparkSession, root: str) -> DataFrame:
    """One detail row per claim line, combining its hospital and general items."""
    return claim_detail_rows(S.claim_lines_by_key(spark, root), _raw_items(spark, root)).select(*DETAIL_COLUMNS)


def claim_aggregate_rows(detail_rows: DataFrame) -> DataFrame:
    d = detail_rows.where(F.col("claim_line_status_type") == "P")
    hosp = F.col("detail_type") == "Hospital"
    return (d.withColumn("service_month", D.month_start("service_date"))
             .withColumn("paid_month", D.month_start("status_date"))
             .withColumn("provider_number_id", F.when(hosp, F.trim("provider_number_id")))
             .groupBy("service_month", "paid_month", "detail_type", "provider_number_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("fee").alias("fee"),
                  F.sum("benefit").alias("benefit"),
                  F.sum(F.when(hosp, F.col("h_beddays"))).cast("long").alias("beddays")))


def claim_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Paid claim totals by service month, paid month and detail type."""
    rows = claim_detail_rows(S.claim_lines_by_key(spark, root), _raw_items(spark, root))
    return claim_aggregate_rows(rows).select("service_month", "paid_month", "detail_type",
                                             "provider_number_id", "lines", "fee", "benefit", "beddays")


# Cover and age at service ------------------------------------------------------

def with_cover_at_service(lines: DataFrame, spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """Lines with the cover version in force on their service date and its products."""
    vp = versions_with_products(S.covers(spark, root), S.cover_products(spark, root), S.products(spark, root))
    return asof_version_join(
        lines, vp, ["membership_id"], "service_date", "cover_from_date", "cover_version",
        {"cover_type": "cover_type", "cover_state": "cover_state",
         "hospital_product_id": "hospital_product_id", "extras_product_id": "extras_product_id",
         "ambulance_product_id": "ambulance_product_id"}, how=how)


def claim_at_service(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines with the cover, products and claimant age in force on the service date.

    Lines without a cover version started by the service date, or without a
    known person, are dropped.
    """
    lines = S.claim_lines(spark, root, ["claim_id", "claim_line_id", "membership_id", "person_id", "service_date"])
    x = with_cover_at_service(lines, spark, root)
    people = S.persons(spark, root).select("person_id", "date_of_birth")
    x = x.join(people, "person_id", "inner")
    return x.select("claim_id", "claim_line_id", "membership_id", "person_id", "service_date", "cover_version",
                    "cover_type", "cover_state", "hospital_product_id", "extras_product_id",
                    "ambulance_product_id",
                    D.completed_years("date_of_birth", "service_date", "anniversary").alias("age_at_service"))


def deficit_weight(age: Column) -> Column:
    """Age weight of hospital benefit in the gross deficit (0 below 55 or unknown)."""
    expr = F.when(age.isNull() | (age < 55), F.lit(0).cast("decimal(5,3)"))
    bounds = DEFICIT_AGE_WEIGHTS
    for (lo, w), nxt in zip(bounds, bounds[1:] + [(None, None)]):
        cond = age >= lo if nxt[0] is None else (age >= lo) & (age < nxt[0])
        expr = expr.when(cond, F.lit(w).cast("decimal(5,3)"))
    return expr


def paid_line_facts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Paid lines with summed item fee and benefit, product in force and line deficit.

    ``product_id`` is the hospital product of the cover in force for hospital
    and medical lines, the extras product for extras lines and the line's own
    product for ambulance lines; lines without one are dropped.
    """
    within = F.lit(True)
    if start is not None:
        within = within & (F.col("service_date") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        within = within & (F.col("service_date") < F.lit(end).cast("timestamp_ntz"))
    lines = S.paid_claim_lines(spark, root, ["claim_id", "claim_line_id", "membership_id", "person_id",
                                             "product_id", "claim_type", "service_date"], within)
    money = (S.claim_items(spark, root).groupBy("claim_id", "claim_line_id")
             .agg(F.sum("fee").alias("fee"), F.sum("benefit").alias("benefit")))
    x = lines.join(money, ["claim_id", "claim_line_id"], "inner")
    x = with_cover_at_service(x, spark, root, how="left")
    prod = (F.when(F.col("claim_type").isin("H", "M"), F.col("hospital_product_id"))
             .when(F.col("claim_type") == "A", F.col("extras_product_id"))
             .when(F.col("claim_type") == "B", F.col("product_id")))
    x = x.withColumn("product_id", prod).where(F.col("product_id").isNotNull())
    people = S.persons(spark, root).select("person_id", "date_of_birth")
    exempt = (S.products(spark, root)
              .where(contains_any(F.col("description"), OVERSEAS_WORDS))
              .select("product_id", F.lit(True).alias("_exempt")))
    x = x.join(people, "person_id", "left").join(exempt, "product_id", "left")
    age = D.completed_years("date_of_birth", "service_date", "anniversary")
    weight = F.when(F.col("claim_type").isin("H", "M") & F.col("_exempt").isNull(), deficit_weight(age)) \
              .otherwise(F.lit(0).cast("decimal(5,3)"))
    return x.withColumn("line_deficit", F.col("benefit") * weight) \
            .withColumn("service_month", D.month_start("service_date")) \
            .withColumn("state", F.upper(F.trim("cover_state")))


def claim_fact(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Paid benefit per member, person, product, claim type and service month.

    Groups with zero benefit are dropped.  The gross deficit weights hospital
    and medical benefit by the claimant's age at service.
    """
    f = paid_line_facts(spark, root, start, end)
    g = (f.groupBy("membership_id", "person_id", "product_id", "claim_type", "service_month")
          .agg(F.count(F.lit(1)).alias("lines"), F.sum("fee").alias("fee"), F.sum("benefit").alias("benefit"),
               F.sum("line_deficit").cast("decimal(29,4)").alias("gross_deficit")))
    return g.where(F.col("benefit") != 0)


def risk_equalisation(spark: SparkSession, root: str, months: int = 13) -> DataFrame:
    """Hospital units by rundate and state joined to the age-weighted hospital benefit.

    Units come from the ``months`` latest rundates; deficit is summed by
    service month and the state of the cover in force at service.  The month
    before a rundate is the month it describes.  The latest rundates are read
    first (a one-column aggregate of at most ``months`` rows), so both the
    snapshot and the claim-line scans are bounded by literal dates that
    reach the Parquet reader: only the claim lines of those months are read.
    """
    picked = [r[0] for r in S.read_table(spark, root, "member_snapshot", ["rundate"]).distinct()
              .orderBy(F.col("rundate").desc()).limit(months).collect()]
    if not picked:
        picked = [dt.datetime(1900, 1, 1)]
    s = S.snapshots(spark, root, ["membership_id", "rundate", "memship_status", "hosp_product_id",
                                  "cover_type", "cover_state"]).where(F.col("rundate").isin(*picked))
    dates = spark.createDataFrame([(d,) for d in picked], "rundate timestamp_ntz")
    # Service months described by the picked rundates: from the month before the
    # first one up to (not including) the month of the last one.
    first_month = (dt.datetime(min(picked).year, min(picked).month, 1) - dt.timedelta(days=1)).replace(day=1)
    end_month = dt.datetime(max(picked).year, max(picked).month, 1)
    units = (s.join(F.broadcast(dates), "rundate", "left_semi")
              .where((F.col("memship_status") == "A") & (F.col("hosp_product_id") > 0))
              .groupBy("rundate", F.upper(F.trim("cover_state")).alias("cover_state"))
              .agg(F.sum(F.when(F.col("cover_type").isin("C", "F", "E"), 2).otherwise(1)).cast("long")
                    .alias("hospital_units"))
              .withColumn("service_month", F.add_months(F.to_date("rundate"), -1)))
    deficit = (paid_line_facts(spark, root, start=first_month, end=end_month)
               .groupBy("service_month", F.col("state").alias("cover_state"))
               .agg(F.sum("line_deficit").cast("decimal(29,4)").alias("gross_deficit")))
    return units.join(deficit, ["service_month", "cover_state"], "inner").select(
        "rundate", "cover_state", "hospital_units", "gross_deficit")


# Claim reports -------------------------------------------------------------------

def paid_line_benefit(spark: SparkSession, root: str, extra=()) -> DataFrame:
    """Paid lines that have items, with the items' benefit summed per line."""
    lines = S.paid_claim_lines(spark, root, ["claim_id", "claim_line_id", "membership_id", "claim_type",
                                             "service_date", "status_date", *extra])
    money = (S.claim_items(spark, root).groupBy("claim_id", "claim_line_id")
             .agg(F.sum("benefit").alias("benefit")))
    return lines.join(money, ["claim_id", "claim_line_id"], "inner")


def benefit_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Total paid benefit per claim in twelve bands; claims without items fall in $1000+."""
    lines = S.paid_claim_lines(spark, root, ["claim_id", "claim_line_id"])
    items = S.claim_items(spark, root).select("claim_id", "claim_line_id", "benefit")
    per = (lines.join(items, ["claim_id", "claim_line_id"], "left")
                .groupBy("claim_id").agg(F.sum("benefit").alias("claim_benefit")))
    return per.withColumn("benefit_cohort", band(F.col("claim_benefit"), BENEFIT_BANDS, top="$1000+",
                                                 null_label="$1000+"))


def declined_claims(spark: SparkSession, root: str) -> DataFrame:
    """Terminal (R or C) lines of the last 24 months with a decline code on an item.

    Optical items whose number starts with 6 are left out.  The cover version
    in force at service is attached when there is one.  The latest status
    date is read first, so the 24-month bound is a literal that reaches the
    Parquet scan.
    """
    as_of = S.read_table(spark, root, "claim_line", ["status_date"]).agg(F.max("status_date")).first()[0]
    cut = F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 24 MONTHS")
    lines = S.claim_lines(spark, root, ["claim_id", "claim_line_id", "membership_id", "claim_line_status_type",
                                        "service_date", "status_date"]).where(F.col("status_date") >= cut)
    recent = lines.where(F.col("claim_line_status_type").isin("R", "C"))
    items = S.claim_items(spark, root).where(
        F.col("assessing_code_type").isNotNull() & (F.col("assessing_code_type") != 0)
        & ~(F.col("item_number").startswith("6") & (F.col("service_type") == "OPT")))
    x = recent.join(items.select("claim_id", "claim_line_id", "item_kind", "item_number",
                                 "assessing_code_type", "fee"), ["claim_id", "claim_line_id"], "inner")
    x = asof_version_join(x, S.covers(spark, root), ["membership_id"], "service_date", "cover_from_date",
                          "cover_version", how="left")
    return x.select("claim_id", "claim_line_id", "item_kind", "membership_id", "status_date", "item_number",
                    "assessing_code_type", "fee", "cover_version").distinct()


def lines_with_episode(spark: SparkSession, root: str) -> DataFrame:
    """Paid hospital and medical lines; a missing episode takes the highest episode
    of the same person and service day."""
    lines = (S.paid_claim_lines(spark, root, ["claim_id", "claim_line_id", "person_id", "service_date",
                                              "status_date", "episode_id", "claim_type"])
             .where(F.col("claim_type").isin("H", "M"))
             .withColumn("_day", F.to_date("service_date")))
    best = (lines.where(F.col("person_id").isNotNull() & F.col("episode_id").isNotNull())
                 .groupBy("person_id", "_day").agg(F.max("episode_id").alias("_best")))
    return lines.join(best, ["person_id", "_day"], "left").withColumn("episode_id_final", F.coalesce("episode_id", "_best"))


def impute_episode(spark: SparkSession, root: str) -> DataFrame:
    """Paid hospital and medical lines with their own or imputed episode (see :func:`lines_with_episode`)."""
    return lines_with_episode(spark, root).select(
        "claim_id", "claim_line_id", "person_id", "service_date", "episode_id_final",
        (F.col("episode_id").isNull() & F.col("episode_id_final").isNotNull()).alias("imputed"))


def product_at_service(spark: SparkSession, root: str, kind: str = "A") -> DataFrame:
    """The product of type ``kind`` (A extras, H hospital) held on each line's service date.

    When the version holds several, those whose description names the kind are kept.
    """
    word = {"A": "Extras", "H": "Hospital"}[kind]
    lines = S.claim_lines(spark, root, ["claim_id", "claim_line_id", "membership_id", "service_date"])
    x = asof_version_join(lines, S.covers(spark, root), ["membership_id"], "service_date",
                          "cover_from_date", "cover_version")
    p = (S.products(spark, root).where(F.col("product_type") == kind)
         .select("product_id", "product_code", "description"))
    vp = S.cover_products(spark, root).select("membership_id", "cover_version", "product_id").join(p, "product_id")
    n = F.count(F.lit(1)).over(Window.partitionBy("membership_id", "cover_version"))
    vp = vp.withColumn("_n", n).where((F.col("_n") == 1) | F.col("description").contains(word))
    return x.join(vp, ["membership_id", "cover_version"], "inner").select(
        "claim_id", "claim_line_id", "product_id", "product_code").distinct()


def top_providers_by_benefit(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` providers with the highest paid benefit per fiscal year.

    The benefit and distinct-member aggregates run per (year, provider) with
    partial aggregation, so a provider holding a large share of lines is
    reduced map-side; the ranking window then sees one row per provider.
    """
    lines = S.paid_claim_lines(spark, root, ["claim_id", "claim_line_id", "membership_id", "service_date",
                                             "provider_number_id"]).where(F.col("provider_number_id").isNotNull())
    items = S.claim_items(spark, root).select("claim_id", "claim_line_id", "benefit")
    x = lines.join(items, ["claim_id", "claim_line_id"], "inner").withColumn("fiscal_year", D.fiscal_year("service_date"))
    g = x.groupBy("fiscal_year", "provider_number_id").agg(
        F.sum("benefit").alias("benefit"), F.countDistinct("membership_id").alias("members"))
    w = Window.partitionBy("fiscal_year").orderBy(F.col("benefit").desc_nulls_last(), F.col("provider_number_id"))
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
             .select(F.col("fiscal_year").cast("int"), F.col("rank").cast("int"), "provider_number_id",
                     "benefit", "members"))


def claims_by_fiscal_period(spark: SparkSession, root: str) -> DataFrame:
    """Paid benefit by fiscal period and claim type, with year subtotals and a grand total."""
    x = (paid_line_benefit(spark, root)
         .withColumn("fiscal_year", D.fiscal_year("service_date").cast("int"))
         .withColumn("period_key", D.period_key("service_date").cast("int")))
    g = x.groupingSets([["fiscal_year", "period_key", "claim_type"], ["fiscal_year"], []],
                       "fiscal_year", "period_key", "claim_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("benefit").alias("benefit"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 3, "year").otherwise("total")
    return g.select(level.alias("level"), "fiscal_year", "period_key", "claim_type", "lines", "benefit",
                    (F.col("benefit").cast("double") / F.col("lines")).alias("avg_benefit"))


def weekly_paid_claims(spark: SparkSession, root: str) -> DataFrame:
    """Paid lines, claims and benefit per week ending Sunday of the status date."""
    x = paid_line_benefit(spark, root).withColumn("week_ending", D.week_ending("status_date", "Sun"))
    return x.groupBy("week_ending").agg(F.count(F.lit(1)).alias("lines"),
                                        F.countDistinct("claim_id").alias("claims"),
                                        F.sum("benefit").alias("benefit"))


def paid_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of deduplicated paid lines, with the line's claim type."""
    lines = S.paid_claim_lines(spark, root, ["claim_id", "claim_line_id", "claim_type"])
    return S.claim_items(spark, root).join(lines, ["claim_id", "claim_line_id"], "inner")


def benefit_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, exact quartiles, min and max of item benefit per service type."""
    st = summary_stats(paid_items(spark, root), ["service_type"], "benefit")
    return st.select("service_type", "n", "mean", "stddev", "p25", "median", "p75", "min", "max")


def benefit_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of item benefit per claim type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / ``accuracy`` of n), so it is safe for any group size.
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    x = paid_items(spark, root).where(F.col("benefit").isNotNull())
    g = x.groupBy("claim_type").agg(
        F.percentile_approx(F.col("benefit").cast("double"), probs, accuracy).alias("_q"))
    return g.select("claim_type", F.posexplode("_q").alias("_i", "benefit")).select(
        "claim_type", ((F.col("_i") + 1) / 10.0).alias("q"), "benefit")


def provider_member_counts_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per provider and service month (HyperLogLog sketches).

    ``rsd`` is the relative standard deviation.  A sketch is as small as its group, and a
    task with many groups sorts them instead of holding all sketches at once.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    lines = S.paid_claim_lines(spark, root, ["claim_id", "claim_line_id", "membership_id", "service_date",
                                             "provider_number_id"]).where(F.col("provider_number_id").isNotNull())
    return lines.groupBy("provider_number_id", D.month_start("service_date").alias("service_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("membership_id", lg_k)).alias("members"), F.count(F.lit(1)).alias("lines"))


# Extras utilisation ----------------------------------------------------------------

def extras_members_at_year_end(spark: SparkSession, root: str) -> DataFrame:
    """People on active memberships with extras cover at each calendar year end.

    A January rundate describes December, so it stands for the year that has
    just ended; the latest rundate stands for the year to date.  The person
    must not have left the membership by the rundate.
    """
    s = S.snapshots(spark, root, ["membership_id", "rundate", "memship_status", "cover_type",
                                  "extras_product_id"])
    last = s.select(F.max("rundate")).scalar()
    ends = s.where((F.col("memship_status") == "A")
                   & (F.coalesce(F.col("extras_product_id"), F.lit(0)) != 0)
                   & ((F.month("rundate") == 1) | (F.col("rundate") == F.lit(last))))
    ends = ends.withColumn("year", F.year(F.date_sub(F.to_date("rundate"), 1)))
    pm = S.person_memberships(spark, root).select("membership_id", "person_id", "relationship",
                                                  "termination_date")
    x = ends.join(pm, "membership_id")
    x = x.where(F.col("termination_date").isNull() | (F.col("termination_date") > F.col("rundate")))
    return x.select("year", "rundate", "membership_id", "person_id", "relationship", "cover_type",
                    "extras_product_id").distinct()


def member_extras_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Extras members at each year end with their distinct paid extras visit dates in that year.

    Visits are distinct (person, service day) of paid extras lines, counted
    per membership, person and service year in one aggregate (repeats
    collapse before the shuffle) and left-joined on; no visit counts 0.
    """
    members = extras_members_at_year_end(spark, root)
    lines = S.paid_claim_lines(spark, root, ["membership_id", "person_id", "claim_type", "service_date"])
    visits = (lines.where(F.col("claim_type") == "A")
                   .select("membership_id", "person_id", F.to_date("service_date").alias("visit_day"))
                   .distinct()
                   .groupBy("membership_id", "person_id", F.year("visit_day").alias("year"))
                   .agg(F.count(F.lit(1)).alias("visits")))
    out = members.join(visits, ["membership_id", "person_id", "year"], "left")
    return out.select("year", F.to_date("rundate").alias("rundate"), "membership_id", "person_id",
                      "relationship", "cover_type", "extras_product_id",
                      F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"))
