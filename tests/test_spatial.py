import math
import random

from fundlake.operators.spatial import point_in_polygon_join, polygon_cells

RING = "area_id long, ring array<struct<x:double,y:double>>"


def _inside(ring, x, y):
    c = False
    n = len(ring)
    for i in range(n):
        (xa, ya), (xb, yb) = ring[i], ring[(i + 1) % n]
        if (ya > y) != (yb > y) and x < (xb - xa) * (y - ya) / (yb - ya) + xa:
            c = not c
    return c


def test_points_match_brute_force(spark):
    rng = random.Random(5)
    square = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    ell = [(1.0, 0.0), (3.0, 0.0), (3.0, 0.5), (1.5, 0.5), (1.5, 2.0), (1.0, 2.0)]
    tri = [(-1.0, -1.0), (0.5, -1.0), (-0.2, 0.7)]
    polys = {1: square, 2: ell, 3: tri}
    pdf = spark.createDataFrame([(k, [dict(x=a, y=b) for a, b in v]) for k, v in polys.items()], RING)
    pts = [(i, rng.uniform(-1.5, 3.5), rng.uniform(-1.5, 2.5)) for i in range(400)]
    ptdf = spark.createDataFrame(pts, "point_id long, x double, y double")
    got = sorted((r.point_id, r.area_id) for r in point_in_polygon_join(ptdf, pdf, cell=0.37).collect())
    want = sorted((i, k) for i, x, y in pts for k, ring in polys.items() if _inside(ring, x, y))
    assert got == want
    left = point_in_polygon_join(ptdf, pdf, cell=0.37, how="left").collect()
    outside = {i for i, x, y in pts if not any(_inside(r, x, y) for r in polys.values())}
    assert {r.point_id for r in left if r.area_id is None} == outside
    assert len(left) == len(want) + len(outside)


def test_places_found_are_not_broadcast(spark):
    square = spark.createDataFrame([(1, [dict(x=float(a), y=float(b)) for a, b in [(0, 0), (9, 0), (9, 9), (0, 9)]])], RING)
    points = spark.createDataFrame([(i, i / 10, 1.0) for i in range(50)], "point_id long, x double, y double")
    found = point_in_polygon_join(points, square, cell=1.0, how="left")
    assert len(found.collect()) == 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_geocode_two_passes_and_coverage(spark):
    from fundlake.plans.geography import geocode_addresses

    # Made-up addresses and gazetteer points for the test.
    addresses = spark.createDataFrame([
        (1, 10, 100, "12 King Street", "Sydney ", "nsw", "2000"),
        (2, 11, 101, "3 George St", "Haymarket", "NSW", "2000"),      # suburb differs: postcode pass
        (3, 12, 102, "9 Nowhere Lane", "Sydney", "NSW", "2000"),      # no street
        (4, 13, 103, "1 Short Ave", "Darwin", "NT", "800"),           # zero-padded postcode
    ], "address_id long, membership_id long, person_id long, address_text string, suburb string, "
       "state string, postcode string")
    gaz = spark.createDataFrame([
        ("KING STREET", "SYDNEY", "NSW", "2000", 151.0, -33.0), ("KING STREET", "SYDNEY", "NSW", "2000", 151.2, -33.2),
        ("KING", "SYDNEY", "NSW", "2000", 150.0, -30.0), ("GEORGE ST", "SYDNEY", "NSW", "2000", 152.0, -34.0),
        ("SHORT AVE", "DARWIN", "NT", "0800", 130.0, -12.0),
    ], "street_name string, suburb string, state string, postcode string, longitude double, latitude double")
    out, cov = geocode_addresses(addresses, gaz)
    got = {r.address_id: (r.street_name, r.match_pass, r.longitude) for r in out.collect()}
    assert got[1] == ("KING STREET", 1, 151.1)
    assert got[2] == ("GEORGE ST", 2, 152.0)
    assert got[3] == (None, None, None)
    assert got[4] == ("SHORT AVE", 1, 130.0)
    c = cov.first()
    assert (c.addresses, c.matched_block, c.matched_postcode, c.coverage) == (4, 2, 1, 0.75)


def test_areas_per_membership(spark):
    from fundlake.plans.geography import assign_statistical_areas

    def box(x0, y0, x1, y1):
        return [dict(x=float(a), y=float(b)) for a, b in [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]]
    big = spark.createDataFrame([("A", box(0, 0, 10, 10)), ("B", box(10, 0, 20, 10))],
                                "area_code string, ring array<struct<x:double,y:double>>")
    small = spark.createDataFrame([("A1", box(0, 0, 5, 5)), ("A0", box(0, 0, 6, 6))],
                                  "area_code string, ring array<struct<x:double,y:double>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 15.0, 5.0), (3, 30.0, 30.0)],
                                "person_id long, longitude double, latitude double")
    pm = spark.createDataFrame([(7, 1, 2), (7, 2, 1), (8, 3, 1)], "membership_id long, person_id long, relationship int")
    got = {r.membership_id: (r.person_id, r.big, r.small)
           for r in assign_statistical_areas(pts, {"big": big, "small": small}, pm, cell=2.0).collect()}
    assert got == {7: (2, "B", None), 8: (3, None, None)}


def test_a_ragged_polygon_and_a_large_one(spark):
    """A star with many edges and a square over 10,000 smallest cells a side, which needs few cells."""
    rng = random.Random(9)
    turn = [(math.cos(i * math.pi / 300), math.sin(i * math.pi / 300), rng.uniform(0.3, 1.0)) for i in range(600)]
    star = [(5 + r * a, 5 + r * b) for a, b, r in turn]
    polys = {1: star, 2: [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)], 3: [(1.0, 1.0), (2.0, 2.0)]}
    pdf = spark.createDataFrame([(k, [dict(x=a, y=b) for a, b in v]) for k, v in polys.items()] + [(4, None)], RING)
    cells = {r["area_id"]: r["count"] for r in polygon_cells(pdf).groupBy("area_id").count().collect()}
    assert cells.keys() == {1, 2} and cells[2] <= 4 and cells[1] < 1000
    pts = [(i, rng.uniform(4, 6), rng.uniform(4, 6)) for i in range(3000)] + [(5000, None, 5.0), (5001, 0.0, 0.0), (5002, -1.0, 5.0)]
    found = point_in_polygon_join(spark.createDataFrame(pts, "point_id long, x double, y double"), pdf)
    assert sorted((r.point_id, r.area_id) for r in found.collect()) == sorted(
        (i, k) for i, x, y in pts for k in (1, 2) if x is not None and _inside(polys[k], x, y))
