from fundlake.plans import glossary as G

TERMS = "term_id long, nick_name string, name string, term_type string, parent_name string"


def test_hierarchy_levels(spark):
    rows = [
        (1, "MEM", "Membership", "Business Domain;", None),
        (2, "MEM-ST", "Member status", "Business Sub Domain", "MEM"),
        (3, "ACT", "Active count", "Business Metric;", "Member status"),
        (4, "ORPH", "Orphan element", "Data Element", "No such sub domain"),
        (5, "SUB2", "Loose sub domain", "Business Sub Domain", "NOPE"),
        (6, "LEAF2", "Under loose", "Business Terms", "Loose sub domain"),
        (7, "OTHER", "Untyped", None, None),
    ]
    got = {r.term_id: (r.term_type, r.business_domain, r.business_sub_domain, r.term_name)
           for r in G.glossary_hierarchy(spark.createDataFrame(rows, TERMS)).collect()}
    assert got == {
        1: ("Business Domain", "MEM", None, None),
        2: ("Business Sub Domain", "MEM", "MEM-ST", None),
        3: ("Business Metric", "MEM", "MEM-ST", "ACT"),
        4: ("Data Element", None, None, "ORPH"),
        5: ("Business Sub Domain", "NOPE", "SUB2", None),
        6: ("Business Terms", None, "SUB2", "LEAF2"),
        7: (None, None, None, None),
    }
