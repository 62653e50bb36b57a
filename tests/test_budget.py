import datetime as dt

from fundlake.plans.budget import membership_budget

d = dt.date


def test_budgets_routed_to_slots_and_stacked(spark, odd):
    products = spark.read.parquet(f"{odd}/product.parquet")
    pid = {r.tier.strip(): r.product_id for r in products.collect()}
    pb = spark.createDataFrame([(pid["Gold"], d(2024, 7, 31), 100.0), (pid["Top"], d(2024, 8, 31), 50.0),
                                (999, d(2024, 7, 31), 7.0), (998, d(2024, 7, 31), 3.0)],
                               "product_id long, month date, active_mem_budget double")
    pm = spark.createDataFrame([(pid["Gold"], "Gold", "PK", "Gold Hospital"), (pid["Top"], "Top", None, "Top Extras"),
                                (999, "Overseas", None, "Visitor Hospital"), (998, "Overseas", None, "Worker Extras")],
                               "product_id long, product_tier string, pk_sa string, cover_description string")
    cb = spark.createDataFrame([(d(2024, 7, 31), "Online", 10.0, 4.0, 6.0)],
                               "month date, sales_channel string, join_budget double, termination_budget double, "
                               "net_mov_budget double")
    got = {(str(r.run_month), r.run_month_num, r.fin_year, r.fin_month_order, r.budget_type, r.product_cover,
            r.hosp_product_id, r.extras_product_id, r.hospital_tier, r.active_budget, r.join_budget)
           for r in membership_budget(pb, pm, cb, products).collect()}
    assert got == {("2024-07-31", 1, 2025, 1, "HOSP", "OS", 999, 0, None, 7.0, None),
                   ("2024-07-31", 1, 2025, 1, "EXTRA", "OS", 0, 998, None, 3.0, None),
                   ("2024-07-31", 1, 2025, 1, "HOSP", "PK", pid["Gold"], 0, "Gold", 100.0, None),
                   ("2024-07-31", 1, 2025, 1, "SALES", "SA", 0, 0, None, None, 10.0),
                   ("2024-08-31", 2, 2025, 2, "EXTRA", "SA", 0, pid["Top"], None, 50.0, None)}
