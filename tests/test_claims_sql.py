import numpy as np
import pytest

from fundlake.plans import claims as C


def test_approximate_counts_and_deciles_are_close(spark, sf, con):
    exact = {(r[0], str(r[1])[:10]): (r[2], r[3]) for r in con.sql("""
        SELECT trim(provider_number_id), date_trunc('month', service_date), count(DISTINCT membership_id), count(*)
        FROM (SELECT DISTINCT claim_id, claim_line_id, membership_id, provider_number_id, service_date,
                     claim_line_status_type, claim_type, person_id, episode_id, product_id, status_date
              FROM claim_line) WHERE trim(claim_line_status_type) = 'P' AND provider_number_id IS NOT NULL
        GROUP BY 1, 2""").fetchall()}
    got = {(r.provider_number_id, str(r.service_month)[:10]): (r.members, r.lines)
           for r in C.provider_member_counts_approx(spark, sf).collect()}
    assert got.keys() == exact.keys()
    for k, (members, lines) in exact.items():
        assert got[k][1] == lines
        assert abs(got[k][0] - members) <= max(1, 0.05 * members)
    items = C.paid_items(spark, sf).where("benefit IS NOT NULL").select("claim_type", "benefit").toPandas()
    for r in C.benefit_quantiles_approx(spark, sf).collect():
        vals = np.sort(items.loc[items.claim_type == r.claim_type, "benefit"].astype(float).to_numpy())
        rank = np.searchsorted(vals, float(r.benefit), side="right")
        assert abs(rank / len(vals) - r.q) <= 0.01 + 1.0 / len(vals)


def test_member_counts_hold_few_sketches_at_once(spark, sf):
    """The aggregate is one that sorts its groups when they are many."""
    plan = C.provider_member_counts_approx(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan
