from fundlake.plans import membership as M


def test_termination_code_dimension(spark):
    t = spark.createDataFrame([("4 ", "Suspended", "Y"), ("T1", "Moved fund", "N"), ("X", "Unknown", "N")],
                              "termination_code string, description string, active_flag string")
    m = spark.createDataFrame([("4", "Suspension", "Suspended"), ("T1", "Transfer", "Competitor"),
                               ("T1", "Transfer", "Competitor")],
                              "termination_code string, termination_reason string, termination_group string")
    got = sorted(tuple(r) for r in M.termination_code_dimension(t, m).select(
        "termination_code", "description", "termination_reason", "termination_group").collect())
    assert got == [("4", "Suspended", "Suspension", "Suspended"), ("T1", "Moved fund", "Transfer", "Competitor"),
                   ("X", "Unknown", None, None)]
