"""Geography: geocode member addresses to street points, and place points in statistical areas.

Inputs are DataFrames of the landed address and reference data:

* addresses: ``address_id, membership_id, person_id, address_text, suburb,
  state, postcode`` (one row per person's current address);
* gazetteer: ``street_name, suburb, state, postcode, longitude, latitude``
  (one row per addressable point);
* areas: per level, ``area_code, ring`` polygons (``array<struct<x, y>>``,
  longitude as x).

Matching is the whole-word street-name match of :func:`phrase_join`: each street is
looked up by its rarest word, never compared with every address of a block.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import phrase_join
from fundlake.operators.spatial import point_in_polygon_join
from fundlake.operators.windows import nulls_last, top_per_key


def _block_cols(df: DataFrame) -> DataFrame:
    pc = F.regexp_replace(F.trim(F.col("postcode").cast("string")), r"\.0+$", "")
    return (df.withColumn("state", F.upper(F.trim("state"))).withColumn("suburb", F.upper(F.trim("suburb")))
              .withColumn("postcode", F.when(F.length(pc) == 3, F.concat(F.lit("0"), pc)).otherwise(pc)))


def street_points(gazetteer: DataFrame, block: list[str]) -> DataFrame:
    """One point per street name and block: the mean of the street's points."""
    g = _block_cols(gazetteer).withColumn("street_name", F.upper(F.trim("street_name")))
    return g.groupBy(*block, "street_name").agg(F.avg("longitude").alias("longitude"),
                                                F.avg("latitude").alias("latitude"))


def _best(matches: DataFrame) -> DataFrame:
    """One street per address: the longest name (most specific), then the first name."""
    m = matches.withColumn("_len", -F.length("street_name"))
    return top_per_key(m, ["address_id"], ["_len", *nulls_last("street_name")]).drop("_len")


def geocode_addresses(addresses: DataFrame, gazetteer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(geocoded addresses, coverage).

    First pass: the street must appear in the address text within the same
    state, suburb and postcode.  Second pass, for addresses still unmatched:
    within the (zero-padded) postcode alone.  Every address is returned once
    with ``longitude, latitude, street_name, match_pass`` (NULL when
    unmatched); coverage counts addresses per pass and the matched share.  Both
    results read the matches from the checkpoint folder, where they are written once.
    """
    a = _block_cols(addresses)
    first_block = ["state", "suburb", "postcode"]
    m1 = _best(phrase_join(a.select("address_id", *first_block, "address_text"),
                           street_points(gazetteer, first_block), first_block, "address_text", "street_name")).checkpoint(eager=True)
    rest = a.join(m1.select("address_id").hint("merge"), "address_id", "left_anti")
    m2 = _best(phrase_join(rest.select("address_id", "postcode", "address_text"),
                           street_points(gazetteer, ["postcode"]), ["postcode"], "address_text", "street_name"))
    found = (m1.select("address_id", "street_name", "longitude", "latitude", F.lit(1).alias("match_pass"))
               .unionByName(m2.select("address_id", "street_name", "longitude", "latitude",
                                      F.lit(2).alias("match_pass")))).checkpoint(eager=True)
    out = a.join(found.hint("merge"), "address_id", "left")
    cov = out.agg(F.count(F.lit(1)).alias("addresses"),
                  F.sum((F.col("match_pass") == 1).cast("int")).alias("matched_block"),
                  F.sum((F.col("match_pass") == 2).cast("int")).alias("matched_postcode"))
    cov = cov.withColumn("coverage", (F.col("matched_block") + F.col("matched_postcode"))
                         / F.when(F.col("addresses") > 0, F.col("addresses")))
    return out, cov


def assign_statistical_areas(points: DataFrame, levels: Mapping[str, DataFrame],
                             person_memberships: DataFrame, cell: float = 0.001) -> DataFrame:
    """Area code of each level per membership.

    ``points`` carry ``person_id, longitude, latitude``.  The polygons of all levels
    share one index, so each point is placed once; a person inside several polygons of a
    level takes the lowest area code.  Each membership then takes the person with the
    lowest relationship code (then lowest person id).
    """
    pts = points.select("person_id", F.col("longitude").alias("x"), F.col("latitude").alias("y")).distinct()
    areas = None
    for level, polygons in levels.items():
        tagged = polygons.select(F.lit(level).alias("area_level"), "area_code", "ring")
        areas = tagged if areas is None else areas.unionByName(tagged)
    placed = point_in_polygon_join(pts, areas, cell=cell, how="left").groupBy("person_id", "x", "y").agg(
        *[F.min(F.when(F.col("area_level") == level, F.col("area_code"))).alias(level) for level in levels])
    pm = person_memberships.select("membership_id", "person_id", "relationship")
    x = pm.join(placed.hint("merge"), "person_id")
    best = top_per_key(x, ["membership_id"], [*nulls_last("relationship"), "person_id"])
    return best.select("membership_id", "person_id", "relationship", "x", "y", *levels)
