import datetime as dt

from fundlake.plans.contacts import contact_preferences

# Made-up contact details for the test.
CONTACTS = [(1, "1", "Ann", "Lee", "ann@example.org", "0400000000"), (1, "1", "Ann", "Lee", None, None),
            (2, "1", "Bo", "Ng", "b@", "04"), (3, "1", "Cy", "Oh", "cy@example.org", None),
            (3, "2", "Di", "Oh", "di@example.org", None), (4, "1", "Ed", "Po", "ed@example.org", None)]
APPS = [(1, "N"), (2, "N"), (3, "Y"), (4, None)]
WEB = [(11, "P", "P", "a@x", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)),
       (11, "P", "E", "a@x", dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)),
       (13, "P", None, None, None, dt.datetime(2024, 1, 1)),
       (14, "G", "E", None, None, dt.datetime(2024, 1, 1))]
PM = [(11, 1, 1), (12, 2, 1), (13, 3, 1), (14, 4, 1)]


def test_channel_rules_and_one_row_per_member(spark):
    c = spark.createDataFrame(CONTACTS, "membership_id long, relationship string, first_name string, "
                                        "surname string, detail_email string, detail_mobile string")
    a = spark.createDataFrame(APPS, "membership_id long, no_contact string")
    w = spark.createDataFrame(WEB, "person_id long, ref_type string, postal_preference string, "
                                   "email_address string, account_active timestamp, create_datetime timestamp")
    p = spark.createDataFrame(PM, "person_id long, membership_id long, relationship int")
    got = {r.membership_id: (r.detail_email, r.app_registered, r.email_flag, r.mobile_flag, r.channel)
           for r in contact_preferences(c, a, w, p).collect()}
    assert got == {
        1: ("ann@example.org", "Yes", "Email", "Mobile", "Email"),   # latest account prefers email
        2: ("b@", None, "No Email", "No Mobile", "Post"),            # no usable email
        3: ("cy@example.org", "No", "Email", "No Mobile", "Post"),   # asked not to be contacted
        4: ("ed@example.org", None, "Email", "No Mobile", "Email"),  # non-person account ignored
    }


def test_latest_promotion_keeps_ties_and_highest_membership(spark):
    from fundlake.plans.promotions import latest_promotion

    d = dt.datetime
    refs = spark.createDataFrame([
        (1, d(2024, 1, 1), 10, 5, "op1"), (1, d(2024, 3, 1), 11, 5, "op2"), (1, d(2024, 3, 1), 12, 6, None),
        (2, d(2024, 2, 1), 10, None, "op1"), (2, d(2030, 1, 1), 12, 6, "op1"), (3, d(2024, 1, 1), 99, 5, "op1"),
    ], "person_id long, status_date timestamp, promotion_id long, sales_channel_id long, operator string")
    promos = spark.createDataFrame([(10, "JOIN24"), (11, "SAVERS24"), (12, "SKIP24")], "promotion_id long, description string")
    chans = spark.createDataFrame([(5, "Online"), (6, "Branch")], "sales_channel_id long, description string")
    ops = spark.createDataFrame([("op1", "Al", "Ox"), ("op2", "Bea", "Yu")], "oper_name string, first_name string, surname string")
    pm = spark.createDataFrame([(1, 100, 1), (1, 200, 2), (2, 300, 1)], "person_id long, membership_id long, relationship int")
    got = sorted((r.person_id, r.membership_id, r.promotion_description, r.sales_channel_description, r.first_name,
                  r.relationship) for r in latest_promotion(refs, promos, chans, ops, pm, "2025-01-01").collect())
    assert got == [(1, 200, "SAVERS24", "Online", "Bea", 2), (1, 200, "SKIP24", "Branch", None, 2),
                   (2, 300, "JOIN24", None, "Al", 1), (3, None, None, "Online", "Al", None)]
