"""What each kind of cover earns and pays out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions import dates as D
from fundlake.plans.claims import claim_fact
from fundlake.plans.revenue import earned_contributions
from fundlake.sources import sinks

#: Claim types paid from each kind of cover.
CLAIM_TYPES = {"hospital": ["H", "M"], "extras": ["A"], "ambulance": ["B"]}


def gross_margin(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Earned contributions against paid benefit per month and kind of cover, stored at ``path`` by a full refresh.

    Both sides are summed to one row a month before they meet, so the join is small.
    """
    earned = earned_contributions(spark, root).groupBy(F.col("report_month").alias("month")).agg(
        *[F.sum(f"{line}_part").alias(f"{line}_earned") for line in CLAIM_TYPES])
    paid = claim_fact(spark, root).groupBy(F.to_date("service_month").alias("month")).agg(
        *[F.sum(F.when(F.col("claim_type").isin(types), F.col(value))).alias(f"{line}_{value}")
          for line, types in CLAIM_TYPES.items() for value in ("benefit", "gross_deficit")])
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("decimal(29,4)")
    rows = F.array(*[F.struct(F.lit(line).alias("line"), amount(f"{line}_earned").alias("contribution"), amount(f"{line}_benefit").alias("benefit"),
                              amount(f"{line}_gross_deficit").alias("gross_deficit")) for line in CLAIM_TYPES])
    margin = (F.col("contribution") - F.col("benefit")).cast("decimal(29,4)")
    share = F.when(F.col("contribution") != 0, 100 * margin.cast("double") / F.col("contribution").cast("double"))
    report = earned.join(paid, "month", "full").select("month", F.inline(rows))
    return sinks.refreshed(report.select(
        "month", "line", D.fiscal_year("month").cast("int").alias("fiscal_year"), "contribution", "benefit", "gross_deficit",
        margin.alias("margin"), share.alias("margin_pct")), path, "gross-margin")
