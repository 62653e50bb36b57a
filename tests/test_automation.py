import datetime as dt

from fundlake.plans.automation import automation_claims

ts = dt.datetime


def test_feeds_and_claims_consolidated(spark):
    dental = spark.createDataFrame([("E1", ts(2024, 7, 1, 20, 0), "100", "1", "P9", "011", 80.0, dt.date(2024, 6, 30),
                                     "DEN")],
                                   "execution_id string, process_time timestamp, claimNumber string, "
                                   "Line_Item_Number string, Provider_Number string, Item_Number string, "
                                   "Net_Price double, Service_Date date, service_type string")
    pharmacy = spark.createDataFrame([("E2", ts(2024, 7, 2), "200", "1", 12.0)],
                                     "execution_id string, process_time timestamp, claimNumber string, "
                                     "Line_Item_Number string, Net_Price double")
    # Made-up automation remarks for the test.
    info = spark.createDataFrame([
        ("E1", ts(2024, 7, 1, 20, 0), "100", "M1", "Dental", "Done", "OK", "Discount detected on line 2"),
        ("E3", ts(2024, 3, 1), "300", "M3", "Remedial Massage", "Rejected", "Manual",
         "Rejected: no receipt"),
        ("", ts(2024, 3, 1), "400", "M4", "Physio", "x", "x", "x")],
        "execution_id string, process_time timestamp, claimNumber string, memberID string, claimType string, "
        "claim_status string, process_status string, process_remarks string")
    statuses = spark.createDataFrame([(100, 1, "P", ts(2024, 7, 2)), (100, 2, "C", ts(2024, 7, 3)),
                                      (300, 1, "P", ts(2023, 1, 1))],
                                     "claim_id long, claim_status_version long, claim_status_type string, "
                                     "status_date timestamp")
    st = spark.createDataFrame([("P", "Paid"), ("C", "Cancelled")], "claim_status_type string, description string")
    fees = spark.createDataFrame([("DEN", "011", 1.0, 200.0, 5.0, 150.0)],
                                 "service_type string, item_number string, critical_red_lower_limit double, "
                                 "critical_red_upper_limit double, warning_blue_lower_limit double, "
                                 "warning_blue_upper_limit double")
    out = automation_claims({"Dental": dental, "Pharmacy": pharmacy}, info, statuses, st, fees,
                            {"Dental": "Dental", "Remedial Massage": "Massage"}, {"Discount": "Discount found"})
    got = {(r.source, r.claim_id): (r.process_date_local, r.membership_id, r.reasons_display,
                                    r.max_claim_status, r.critical_red_upper_limit, r.claim_key)
           for r in out.collect()}
    assert got == {
        ("Dental", "100"): (dt.date(2024, 7, 2), "M1", None, "Cancelled", 200.0, "100-1"),
        ("Pharmacy", "200"): (dt.date(2024, 7, 2), None, None, None, None, "200-1"),
        ("ClaimInfo", "100"): (dt.date(2024, 7, 2), "M1", "Discount found", "Cancelled", None, None),
        ("ClaimInfo", "300"): (dt.date(2024, 3, 1), "M3", "Rejected: no receipt", None, None, None),
    }
