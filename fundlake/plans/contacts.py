"""Member contact preferences: the channel to reach each membership by.

Inputs are DataFrames of the landed contact data:

* contacts: ``membership_id, relationship, first_name, surname, detail_email,
  detail_mobile`` (person contact rows);
* applications: ``membership_id, no_contact`` (``Y`` = do not contact);
* web_accounts: ``person_id, ref_type, postal_preference, email_address,
  account_active, create_datetime`` (online account records);
* person_memberships: ``person_id, membership_id, relationship``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.windows import top_per_key


def _len3(c: Column) -> Column:
    return F.coalesce(F.length(c), F.lit(0)) >= 3


def latest_web_accounts(web_accounts: DataFrame) -> DataFrame:
    """Every person account record at that person's latest creation time (ties kept).

    The latest time per person is a grouped maximum (partially aggregated)
    joined back on (person, time), not a window over each person's records.
    """
    w = web_accounts.where(F.col("ref_type") == "P")
    latest = w.groupBy("person_id").agg(F.max("create_datetime").alias("create_datetime"))
    return w.join(latest, ["person_id", "create_datetime"])


def contact_preferences(contacts: DataFrame, applications: DataFrame, web_accounts: DataFrame,
                        person_memberships: DataFrame) -> DataFrame:
    """One row per membership with its flags and final channel.

    Channel: Email when the account prefers email (``E``); else Post when the
    member asked not to be contacted or has no usable email (under 3
    characters); else Email.  Of several primary contact rows of a
    membership, one with an email is preferred.
    """
    base = (contacts.where(F.trim(F.col("relationship").cast("string")) == "1")
                    .join(applications.select("membership_id", "no_contact"), "membership_id", "left"))
    prim = person_memberships.where(F.trim(F.col("relationship").cast("string")) == "1").select(
        "person_id", "membership_id")
    web = (latest_web_accounts(web_accounts).join(prim, "person_id")
           .select("membership_id", "postal_preference", "email_address",
                   F.when(F.col("account_active").isNotNull(), "Yes").otherwise("No").alias("app_registered")))
    x = base.join(web, "membership_id", "left")
    x = x.select(
        "membership_id", "first_name", "surname", "detail_mobile", "detail_email", "no_contact",
        "postal_preference", "email_address", "app_registered",
        F.when(_len3(F.col("detail_email")), "Email").otherwise("No Email").alias("email_flag"),
        F.when(_len3(F.col("detail_mobile")), "Mobile").otherwise("No Mobile").alias("mobile_flag"),
        F.when(F.col("postal_preference") == "E", "Email").when(F.col("no_contact") == "Y", "Post")
         .when(~_len3(F.col("detail_email")), "Post").otherwise("Email").alias("channel"))
    return top_per_key(x, ["membership_id"], [F.col("detail_email").isNull()])
