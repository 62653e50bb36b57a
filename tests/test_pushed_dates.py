"""Date bounds of claim jobs reach the scan of the claim lines."""

import re

import pytest

from fundlake.plans import claims


@pytest.mark.parametrize("job, column", [(claims.risk_equalisation, "service_date")])
def test_the_scan_has_the_bound(spark, sf, job, column):
    plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "claim_line_status_type" in line]
    assert scans and all(re.search(rf"PushedFilters: \[.*GreaterThan(OrEqual)?\({column}", line) or
                         re.search(rf"DataFilters: \[.*{column}#\d+ >", line) for line in scans)
