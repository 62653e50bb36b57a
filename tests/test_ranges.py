"""Range and interval joins against a comparison of all pairs."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundlake.operators.ranges import blocks, interval_join, range_lookup


def test_blocks_cover_a_range_once(spark):
    pick = random.Random(3)
    ends = [sorted((pick.randint(-300, 300), pick.randint(-300, 300))) for _ in range(200)] + [[5, 4], [7, 7], [0, 1 << 40]]
    rows = spark.createDataFrame(ends, "a long, b long").select("a", "b", blocks(F.col("a"), F.col("b")).alias("x")).collect()
    for r in rows[:-1]:
        covered = [v for x in r["x"] for v in range(x["block"] << x["level"], (x["block"] + 1) << x["level"])]
        assert sorted(covered) == list(range(r["a"], r["b"] + 1))
    assert len(rows[-1]["x"]) <= 2 * 41 and sum(1 << x["level"] for x in rows[-1]["x"]) == (1 << 40) + 1


@pytest.mark.parametrize("kind", ["long", "double", "decimal(12,2)"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_equals_comparing_all(spark, kind, how):
    pick = random.Random(7)
    number = lambda: pick.choice([None, pick.randint(-4000, 4000) / (1 if kind == "long" else 100)])
    values = [(i, pick.choice("ab"), number()) for i in range(300)] + [(900 + i, "a", 7.0) for i in range(50)]
    ranges = [(pick.choice("ab"), number(), number(), i) for i in range(200)] + [("a", -50.0, 50.0, 900)]
    whole = (lambda v: v if v is None else int(v)) if kind == "long" else lambda v: v
    values, ranges = [(i, k, whole(v)) for i, k, v in values], [(k, whole(a), whole(b), i) for k, a, b, i in ranges]
    df = spark.createDataFrame(values, "id long, k string, v double").withColumn("v", F.col("v").cast(kind)) if kind != "long" \
        else spark.createDataFrame(values, "id long, k string, v long")
    other = spark.createDataFrame(ranges, f"of string, low {'long' if kind == 'long' else 'double'}, "
                                          f"high {'long' if kind == 'long' else 'double'}, r long")
    other = other.withColumns({c: F.col(c).cast(kind) for c in ["low", "high"]})
    found = range_lookup(df, other, F.col("v"), "low", "high", [("k", "of")], how)
    expected = Counter()
    for i, k, v in values:
        fits = [r for of, a, b, r in ranges if of == k and None not in (v, a, b) and a <= v <= b]
        expected.update((i, r) for r in fits or ([None] if how == "left" else []))
    assert Counter((r["id"], r["r"]) for r in found.collect()) == expected


def test_one_key_with_a_long_history(spark):
    """Nearly all rows belong to employee 1, whose intervals overlap, end open or start within a day."""
    pick, start = random.Random(11), dt.datetime(2020, 1, 1)
    when = lambda: start + dt.timedelta(minutes=pick.randint(0, 2_000_000))
    spans = [(1 if i % 20 else i, a, None if i % 9 == 0 else a + dt.timedelta(minutes=pick.randint(0, 90_000)), i)
             for i in range(200) for a in [when()]]
    rows = [(1 if i % 20 else i, when(), i) for i in range(500)]
    found = interval_join(spark.createDataFrame(rows, "e long, at timestamp, id long"),
                          spark.createDataFrame(spans, "e long, held timestamp, until timestamp, span long"),
                          ["e"], "at", "held", "until")
    assert found.columns == ["e", "at", "id", "held", "until", "span"]
    expected = Counter()
    for e, at, i in rows:
        expected.update((i, s) for s in [s for of, a, b, s in spans if of == e and a <= at and (b is None or at <= b)] or [None])
    assert Counter((r["id"], r["span"]) for r in found.collect()) == expected


def test_plan_has_no_nested_loop(spark):
    df = spark.range(1000).withColumn("v", F.col("id"))
    ranges = spark.range(500).select(F.col("id").alias("low"), (F.col("id") + 5).alias("high"))
    plan = range_lookup(df, ranges, F.col("v"), "low", "high")._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert range_lookup(df, ranges.where("low < 0"), F.col("v"), "low", "high").where("low IS NULL").count() == 1000
