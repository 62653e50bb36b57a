"""Rehabilitation case features: bill categories, costs, weekly effort, milestones and cohorts.

Bills are classified by keyword rules (one CASE expression), summed per case
and week on a week spine built with ``sequence`` (at most 19 weeks a case),
and reduced to milestone features with one conditional aggregate.  Every step
is a grouped aggregate or a bounded explode keyed by case, so the work
spreads over cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.operators.stats import exact_quantiles
from fundlake.sources import tables as S

# Activity keywords, in priority order (the first matching test wins).
ACTIVITY_RULES = [
    (["travel"], "Travel"),
    (["review"], "Review"),
    (["report"], "Report"),
    (["assessment"], "Assessment"),
    (["communic", "email", "phone", "liais"], "Contact"),
    (["conference"], "Case Conference"),
    (["coaching", "training"], "Coaching"),
]

# Template keywords, in priority order.
TEMPLATE_RULES = [
    (["contact"], "Contact"),
    (["travel"], "Travel"),
    (["review"], "Review"),
    (["report"], "Report"),
    (["conference"], "Case Conference"),
    (["coaching", "training"], "Coaching"),
    (["assessment"], "Assessment"),
]

# Template groups that override the activity group.
TEMPLATE_OVERRIDES = ["Coaching", "Case Conference", "Travel", "Review", "Assessment"]

# Cost types excluded from weekly effort by default; the category is named
# "Report", so this default excludes nothing.
DEFAULT_EXCLUDED_TYPES = ["Reporting"]

MILESTONES = [2, 4, 6, 8, 12, 16, 20]
SPINE_WEEKS = 19

CATEGORY_FEATURES = ["injury_type", "gender", "state", "employer_size", "business_last"]
NUMBER_FEATURES = ["claimant_age", "referral_delay_days", "pre_injury_hours", "cumulative_cost", "activity_score"]


def _keyword_group(text: Column, rules) -> Column:
    t = F.lower(F.trim(F.coalesce(text, F.lit("unknown"))))
    expr = None
    for words, label in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | t.contains(w)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Other")


def cost_type(activity: Column, template: Column) -> Column:
    """Cost type of a bill from its activity and template text."""
    act = _keyword_group(activity, ACTIVITY_RULES)
    tpl = _keyword_group(template, TEMPLATE_RULES)
    return (F.when(act == "Travel", "Travel")
             .when(tpl.isin(*TEMPLATE_OVERRIDES), tpl)
             .when((tpl == "Report") & (act == "Other"), "Report")
             .otherwise(act))


def categorise_activities(spark: SparkSession, root: str) -> DataFrame:
    """Cost type per bill."""
    b = S.read_table(spark, root, "case_bill", ["id", "claim_no", "activity_name", "template_name"])
    return b.select("id", "claim_no", cost_type(F.col("activity_name"), F.col("template_name")).alias("cost_type"))


def _cost(c: str = "sub_total") -> Column:
    """Bill cost in dollars from cents."""
    return (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def case_cost_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total bill cost per case (positive totals only) and the share billed hourly."""
    b = S.read_table(spark, root, "case_bill", ["claim_no", "bill_type", "sub_total"])
    cases = S.read_table(spark, root, "rehab_case", ["claim_no"])
    g = (b.join(cases, "claim_no", "inner").groupBy("claim_no")
          .agg(F.sum(_cost()).cast("decimal(20,2)").alias("total_cost"),
               F.sum(F.when(F.col("bill_type") == 1, _cost())).alias("_hourly")))
    return g.where(F.col("total_cost") > 0).select(
        "claim_no", "total_cost",
        (F.coalesce(F.col("_hourly"), F.lit(0)).cast("double") / F.col("total_cost").cast("double")).alias("hourly_share"))


def _week(day: Column, start: Column) -> Column:
    return (F.floor(F.datediff(day, start) / 7) + 1).cast("int")


def weekly_case_effort(spark: SparkSession, root: str, exclude=tuple(DEFAULT_EXCLUDED_TYPES),
                       spine_weeks: int = SPINE_WEEKS) -> DataFrame:
    """Bills, cost and minutes per closed case and week since referral, zero-filled.

    The spine runs from week 1 to the closure week, capped at ``spine_weeks``;
    bills before referral or outside the spine are dropped.
    """
    cases = (S.read_table(spark, root, "rehab_case", ["claim_no", "first_referral", "date_closed_last"])
             .where(F.col("date_closed_last").isNotNull()))
    bills = S.read_table(spark, root, "case_bill", ["claim_no", "bill_date", "activity_name", "template_name",
                                                    "sub_total", "minutes"])
    b = (bills.join(cases, "claim_no", "inner")
              .withColumn("cost_type", cost_type(F.col("activity_name"), F.col("template_name")))
              .where(~F.col("cost_type").isin(*exclude))
              .where(F.datediff(F.to_date("bill_date"), F.col("first_referral")) >= 0)
              .withColumn("week", _week(F.to_date("bill_date"), F.col("first_referral"))))
    per = lambda t: F.sum(F.when(F.col("cost_type") == t, _cost()).otherwise(F.lit(0).cast("decimal(20,2)")))
    g = b.groupBy("claim_no", "week").agg(
        F.count(F.lit(1)).alias("bills"), F.sum(_cost()).alias("cost"),
        F.sum(F.coalesce(F.col("minutes"), F.lit(0))).cast("long").alias("minutes"),
        per("Contact").alias("contact_cost"), per("Assessment").alias("assessment_cost"),
        per("Report").alias("report_cost"))
    last = F.least(_week(F.col("date_closed_last"), F.col("first_referral")), F.lit(spine_weeks))
    spine = (cases.where(last >= 1)
                  .select("claim_no", F.explode(F.sequence(F.lit(1), last)).alias("week")))
    dec = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)").alias(c)
    return spine.join(g, ["claim_no", "week"], "left").select(
        "claim_no", "week", F.coalesce("bills", F.lit(0)).cast("long").alias("bills"), dec("cost"),
        F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
        dec("contact_cost"), dec("assessment_cost"), dec("report_cost"))


def case_milestones(spark: SparkSession, root: str, milestones=tuple(MILESTONES)) -> DataFrame:
    """Cumulative cost and activity score at each milestone week (-1 when not reached).

    The last milestone also counts as reached at week 19, the end of the spine.
    """
    w = weekly_case_effort(spark, root)
    aggs = [F.max("week").alias("_max")]
    for m in milestones:
        aggs.append(F.sum(F.when(F.col("week") <= m, F.col("cost"))).cast("double").alias(f"_c{m}"))
        aggs.append(F.count(F.when((F.col("week") <= m) & (F.col("minutes") >= 10), 1)).alias(f"_a{m}"))
    g = w.groupBy("claim_no").agg(*aggs).where(F.col("_max") >= min(milestones))
    last = max(milestones)
    rows = []
    for m in milestones:
        reached = (F.col("_max") >= m) | ((F.lit(m) == last) & (F.col("_max") >= SPINE_WEEKS))
        rows.append(F.struct(
            F.lit(m).alias("milestone"),
            F.when(reached, F.coalesce(F.col(f"_c{m}"), F.lit(0.0))).otherwise(F.lit(-1.0)).alias("cumulative_cost"),
            F.when(reached, F.col(f"_a{m}") / F.lit(float(m))).otherwise(F.lit(-1.0)).alias("activity_score")))
    return g.select("claim_no", F.explode(F.array(*rows)).alias("r")).select(
        "claim_no", "r.milestone", "r.cumulative_cost", "r.activity_score")


def training_cohort(spark: SparkSession, root: str, milestone: int = 4, as_of=None,
                    mode: str | None = None) -> DataFrame:
    """The cohort of one milestone, see :func:`training_cohorts`."""
    return training_cohorts(spark, root, [milestone], as_of, mode).drop("milestone")


def training_cohorts(spark: SparkSession, root: str, milestones: Sequence[int] = tuple(MILESTONES), as_of=None,
                     mode: str | None = None) -> DataFrame:
    """Cohort rows of each milestone with case attributes, label and milestone features.

    Closed cases with a non-assessment service, referred within 18 months of
    ``as_of`` (default: the latest referral), that reached the milestone, were
    billed at least 90% hourly, and are not military.  The label is 1 when the
    outcome starts with "Returned".  ``mode='drop_future'`` also drops cases
    with a later assessment.
    """
    cases = S.read_table(spark, root, "rehab_case")
    asof = (cases.select(F.max("first_referral")).scalar() if as_of is None
            else F.lit(as_of).cast("date"))
    ms = case_milestones(spark, root).where(F.col("milestone").isin(*milestones)).select(
        "claim_no", "milestone", "cumulative_cost", "activity_score")
    costs = case_cost_totals(spark, root)
    c = (cases.where(F.col("date_closed_last").isNotNull() & F.col("has_non_assessment")
                     & (F.col("first_referral") >= F.add_months(asof, -18))
                     & (F.trim("business_last") != "Military"))
              .join(ms.where(F.col("activity_score") >= 0), "claim_no", "inner")
              .join(costs.where(F.col("hourly_share") >= 0.9), "claim_no", "inner"))
    if mode == "drop_future":
        c = c.where(~F.col("has_future_assessment"))
    label = F.when(F.coalesce(F.trim("outcome_type_last").startswith("Returned"), F.lit(False)), 1).otherwise(0)
    return c.withColumn("label", label.cast("int"))


def outcome_training_cohort(spark: SparkSession, root: str, milestone: int = 4) -> DataFrame:
    """Cohort of closed cases for the return-to-work model, with label and milestone features."""
    return training_cohort(spark, root, milestone).select(
        "claim_no", "label", "cumulative_cost", "activity_score", "total_cost")


def _global_quantile(df: DataFrame, col: str, p: float):
    """Exact interpolated quantile of ``col`` over all rows, as a lazy scalar.

    Values are counted per distinct value first, so the single ordered pass
    sees at most the value domain (days, cents), not every row.
    """
    q = exact_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], col, [p])
    return q.select(q.columns[-1]).scalar()


def remaining_duration_target(spark: SparkSession, root: str, milestone: int = 4) -> DataFrame:
    """Days left after the milestone per cohort case, trimmed at the 0.85 quantile, with a log target."""
    c = training_cohort(spark, root, milestone)
    days = F.greatest(F.lit(0), F.datediff("date_closed_last", "first_referral") - 7 * milestone).cast("int")
    # The cut and the median both need the cohort, so it is worked out once.
    c = c.select("claim_no", "referral_delay_days", days.alias("remaining_days")).checkpoint()
    cut = _global_quantile(c, "remaining_days", 0.85)
    kept = c.where(F.col("remaining_days") < cut)
    med = _global_quantile(kept, "remaining_days", 0.5)
    r = F.when(F.col("remaining_days") == 0, med).otherwise(F.col("remaining_days"))
    delay = F.when(F.col("referral_delay_days").between(0, 1000), F.col("referral_delay_days"))
    return kept.select("claim_no", "remaining_days", delay.cast("int").alias("referral_delay"),
                       F.log(10 * r.cast("double")).alias("log_target"))


def remaining_cost_target(spark: SparkSession, root: str, milestone: int = 4) -> DataFrame:
    """Cost left after the milestone per cohort case, trimmed at the 0.85 quantile, with a log target."""
    c = training_cohort(spark, root, milestone)
    cost = F.greatest(F.lit(0.0), F.col("total_cost").cast("double") - F.col("cumulative_cost"))
    c = c.select("claim_no", cost.alias("remaining_cost")).checkpoint()
    cut = _global_quantile(c, "remaining_cost", 0.85)
    kept = c.where(F.col("remaining_cost") < cut)
    med = _global_quantile(kept, "remaining_cost", 0.5)
    r = F.when(F.col("remaining_cost") == 0, med).otherwise(F.col("remaining_cost"))
    return kept.select("claim_no", "remaining_cost", F.log(10 * r).alias("log_target"))


def feature_frame(cohort: DataFrame, *others: str) -> DataFrame:
    """Cohort rows with categories cleaned (trimmed, NULL as ``Unknown``) and the numbers as doubles."""
    return cohort.select(
        "claim_no", *others,
        *[F.coalesce(F.trim(F.col(c)), F.lit("Unknown")).alias(c) for c in CATEGORY_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in NUMBER_FEATURES])


def case_feature_matrix(spark: SparkSession, root: str, milestone: int = 4) -> DataFrame:
    """Encoded features per cohort case in long form: one-hot levels and z-scored numbers.

    The category levels are a small set read once; each case row is exploded
    against them, so the encoding stays one narrow pass over the cases.
    """
    f = feature_frame(training_cohort(spark, root, milestone))
    levels = {c: [r[0] for r in f.select(c).distinct().orderBy(c).collect()] for c in CATEGORY_FEATURES}
    # Means and population deviations: one aggregate row of bounded size.
    stats = f.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMBER_FEATURES],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMBER_FEATURES]).first()
    items = []
    for c in CATEGORY_FEATURES:
        for lv in levels[c]:
            items.append(F.struct(F.lit(f"{c}_{lv}").alias("feature"),
                                  F.when(F.col(c) == lv, 1.0).otherwise(0.0).alias("value")))
    for c in NUMBER_FEATURES:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if (s is None or s == 0) else (F.col(c) - F.lit(m)) / F.lit(s)
        items.append(F.struct(F.lit(c).alias("feature"), F.coalesce(z, F.lit(0.0)).alias("value")))
    x = f
    return x.select("claim_no", F.explode(F.array(*items)).alias("i")).select("claim_no", "i.feature", "i.value")


def assign_folds(df: DataFrame, key: str, label: str | None = None, k: int = 10, seed: int = 7,
                 buckets: int = 256) -> DataFrame:
    """Add ``fold`` (0..k-1): folds of equal size per label (differing by at most one).

    Rows are ordered by a seeded hash of the key.  The global rank inside each
    label is built from per-bucket counts (a small table) plus a row number
    inside each hash bucket, so no single task ranks a whole label.
    """
    lab = F.col(label) if label else F.lit(0)
    h = F.xxhash64(F.col(key), F.lit(seed))
    x = df.withColumn("_lab", lab).withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = x.groupBy("_lab", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.partitionBy("_lab").orderBy("_b")
                                 .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["_off"])
    w = Window.partitionBy("_lab", "_b").orderBy("_h", key)
    ranked = (x.join(F.broadcast(offsets.select("_lab", "_b", "_off")), ["_lab", "_b"])
               .withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1))
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop(
        "_lab", "_h", "_b", "_off", "_rank")


def case_fold_assignment(spark: SparkSession, root: str, milestone: int = 4, k: int = 10,
                         seed: int = 7) -> DataFrame:
    """Stratified ``k``-fold assignment of cohort cases by label (stable for a seed)."""
    c = outcome_training_cohort(spark, root, milestone)
    return assign_folds(c, "claim_no", "label", k, seed).select("claim_no", "label", "fold")


# Closure outcomes and primary services --------------------------------------------

def closure_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Closure status per case file and whether the claimant returned to work.

    An active outcome code gives its name and whether its group is return to
    work.  Cases without a code, or with an unknown or inactive one, keep
    their own outcome text and an unknown (NULL) flag.
    """
    active = (S.codes(spark, root, "OUTCOME").where("is_flagged").groupBy("code")
              .agg(F.min_by(F.struct("name", "group_name"), "code_id").alias("outcome")))
    c = S.read_table(spark, root, "case_file", ["claim_no", "outcome_code", "outcome_text"])
    x = c.join(active, F.col("outcome_code").cast("string") == F.col("code"), "left")
    known = F.col("outcome").isNotNull()
    return x.select("claim_no", F.trim(F.when(known, F.col("outcome.name")).otherwise(F.col("outcome_text"))).alias("closure_status"),
                    F.when(known, F.col("outcome.group_name").eqNullSafe("RTW")).alias("is_rtw"))


def primary_service(spark: SparkSession, root: str) -> DataFrame:
    """The primary service of each case: best priority, then the latest closure, then the lowest id.

    Priority and class come from the service codes; a type without a code has
    priority 99 and class ``other``.  Cases without a service are left out.
    """
    label = lambda c: F.lower(F.trim(c))
    kinds = (S.codes(spark, root, "SERVICE").groupBy(label(F.col("code")).alias("_type"))
             .agg(F.min(F.struct("rank", "group_name")).alias("_kind")))
    s = S.read_table(spark, root, "case_file", ["claim_no", "services"]).select("claim_no", F.inline("services"))
    s = s.join(kinds, label(F.col("service_type")) == F.col("_type"), "left").select(
        "claim_no", "case_service_id", F.trim("service_type").alias("service_type"),
        F.coalesce("_kind.rank", F.lit(99)).alias("priority"),
        F.coalesce("_kind.group_name", F.lit("other")).alias("service_class"), "date_requested", "date_closed", "consultant")
    order = F.struct("priority", F.col("date_closed").isNull(), -F.unix_date("date_closed"), "case_service_id")
    first = F.min_by(F.struct(*s.columns[1:]), order).alias("s")
    return s.groupBy("claim_no").agg(first).select("claim_no", "s.*")


def service_referrals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Primary services per month requested and class, with 0 for months without one.

    The grid runs from the first to the last month and over the classes
    present, both taken from one small aggregate.
    """
    p = primary_service(spark, root).select(F.trunc("date_requested", "month").alias("month"), "service_class")
    counts = p.where("month is not null").groupBy("month", "service_class").agg(F.count(F.lit(1)).alias("referrals"))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"), F.collect_set("service_class").alias("classes"))
    months = span.where("lo is not null").select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month"), "classes")
    grid = months.select("month", F.explode("classes").alias("service_class"))
    return grid.join(counts, ["month", "service_class"], "left").select(
        "month", "service_class", F.coalesce("referrals", F.lit(0)).alias("referrals"))


# Programme participants ----------------------------------------------------------------

def participant_extract(participants: DataFrame, people: DataFrame, sources: DataFrame, users: DataFrame) -> DataFrame:
    """Programme participants not deleted, with referral source, coordinator and birth date.

    ``participants`` carry ``id, person_id, referral_source_id,
    coordinator_id, site_id, stage, service, status, programme, referred_on,
    exited_on, deleted_at``; ``people`` carry ``id, first_name, last_name,
    date_of_birth, site_id``; ``sources`` carry ``id, name``; ``users`` carry
    ``id, first_name, last_name``.  The coordinator's name joins first and
    last names with missing parts as empty text; the birth date is written
    ``dd/MM/yyyy``.
    """
    p = participants.where(F.col("deleted_at").isNull())
    pe = people.select(F.col("id").alias("person_id"), "first_name", "last_name", "date_of_birth",
                       F.col("site_id").alias("person_site_id"))
    src = sources.select(F.col("id").alias("referral_source_id"), F.col("name").alias("referral_source"))
    u = users.select(F.col("id").alias("coordinator_id"),
                     F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
                     .alias("customer_coordinator"))
    x = p.join(pe, "person_id", "left").join(src, "referral_source_id", "left").join(u, "coordinator_id", "left")
    return x.select("id", "person_id", "first_name", "last_name", "stage", "service", "status", "programme",
                    "referred_on", "exited_on", F.col("site_id").alias("participant_site_id"), "person_site_id",
                    "referral_source", "customer_coordinator",
                    F.date_format(F.to_date("date_of_birth"), "dd/MM/yyyy").alias("date_of_birth"))
