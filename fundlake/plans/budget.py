"""Membership budgets: product and sales-channel budgets stacked into one monthly table.

Inputs are DataFrames of the landed budget sheets plus the product dimension:

* product_budget: ``product_id, month, active_mem_budget``;
* product_map: ``product_id, product_tier, pk_sa, cover_description``;
* channel_budget: ``month, sales_channel, join_budget, termination_budget,
  net_mov_budget``;
* products: the landed product table (``product_id, description, tier``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import dates as D
# Product tiers routed to each product slot of the budget.
HOSPITAL_TIERS = ["Gold", "Silver", "Silver+", "Bronze", "Bronze+", "Basic"]
EXTRAS_TIERS = ["Top", "High", "Mid", "Low"]
AMBULANCE_TIERS = ["Ambulance"]
OVERSEAS_TIER = "Overseas"


def membership_budget(product_budget: DataFrame, product_map: DataFrame, channel_budget: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Budgets per run month and product slot or sales channel, with fiscal fields.

    Product budgets go to the hospital, extras or ambulance slot by tier
    (overseas products by whether the cover names hospital or extras);
    channel budgets carry join, termination and net-movement targets.  Both
    are stacked by name; run months are numbered in order.
    """
    tier, desc = F.col("product_tier"), F.coalesce(F.col("cover_description"), F.lit(""))
    pb = product_budget.join(product_map.select("product_id", "product_tier", "pk_sa", "cover_description"),
                             "product_id", "left")
    pid = F.col("product_id")
    prod = pb.select(
        F.when(tier == OVERSEAS_TIER, "OS").otherwise(F.coalesce(F.trim("pk_sa"), F.lit("SA"))).alias("product_cover"),
        F.to_date("month").alias("run_month"),
        F.when(tier.isin(*HOSPITAL_TIERS), pid).when((tier == OVERSEAS_TIER) & desc.contains("Hospital"), pid)
         .alias("hosp_product_id"),
        F.when(tier.isin(*EXTRAS_TIERS), pid)
         .when((tier == OVERSEAS_TIER) & (desc.contains("Extra") | desc.contains("Ancill")), pid)
         .alias("extras_product_id"),
        F.when(tier.isin(*AMBULANCE_TIERS), pid).alias("ambuln_product_id"),
        F.lit(None).cast("string").alias("sales_channel"),
        F.col("active_mem_budget").cast("double").alias("active_budget"),
        F.lit(None).cast("double").alias("join_budget"), F.lit(None).cast("double").alias("termination_budget"),
        F.lit(None).cast("double").alias("net_move_budget"))
    chan = channel_budget.select(
        F.lit("SA").alias("product_cover"), F.to_date("month").alias("run_month"),
        F.lit(None).cast("long").alias("hosp_product_id"), F.lit(None).cast("long").alias("extras_product_id"),
        F.lit(None).cast("long").alias("ambuln_product_id"), F.col("sales_channel"),
        F.lit(None).cast("double").alias("active_budget"), F.col("join_budget").cast("double"),
        F.col("termination_budget").cast("double"), F.col("net_mov_budget").cast("double").alias("net_move_budget"))
    b = prod.unionByName(chan)
    months = b.select("run_month").distinct().withColumn(
        "run_month_num", F.row_number().over(Window.orderBy("run_month")).cast("int"))
    names = products.select("product_id", F.trim("description").alias("_d"), F.trim("tier").alias("_t"))
    p = names
    h = p.select(F.col("product_id").alias("_h"), F.col("_d").alias("hospital_product"), F.col("_t").alias("hospital_tier"))
    x = p.select(F.col("product_id").alias("_x"), F.col("_d").alias("extras_product"), F.col("_t").alias("extras_tier"))
    a = p.select(F.col("product_id").alias("_a"), F.col("_d").alias("ambulance_product"))
    out = (b.join(months, "run_month", "left")
            .join(h, F.col("hosp_product_id") == F.col("_h"), "left")
            .join(x, F.col("extras_product_id") == F.col("_x"), "left")
            .join(a, F.col("ambuln_product_id") == F.col("_a"), "left"))
    budget_type = (F.when(F.col("sales_channel").isNotNull(), "SALES")
                    .when(F.coalesce("hosp_product_id", F.lit(0)) > 0, "HOSP")
                    .when(F.coalesce("extras_product_id", F.lit(0)) > 0, "EXTRA")
                    .when(F.coalesce("ambuln_product_id", F.lit(0)) > 0, "AMBU"))
    return out.select(
        "run_month", "run_month_num", D.fiscal_year("run_month").alias("fin_year"),
        F.date_format("run_month", "MMM").alias("fin_month"), D.fiscal_period("run_month").alias("fin_month_order"),
        budget_type.alias("budget_type"), "product_cover",
        F.coalesce("hosp_product_id", F.lit(0)).alias("hosp_product_id"), "hospital_product", "hospital_tier",
        F.coalesce("extras_product_id", F.lit(0)).alias("extras_product_id"), "extras_product", "extras_tier",
        F.coalesce("ambuln_product_id", F.lit(0)).alias("ambuln_product_id"), "ambulance_product",
        "sales_channel", F.col("sales_channel").alias("sales_channel_group"), "active_budget", "join_budget",
        "termination_budget", "net_move_budget")
