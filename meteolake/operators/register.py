"""Checks of places before they enter the register: known places and odd coordinates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.schemas import PLACE_REQUIRED

NAMES = ["city", "state_name", "country"]


def _composed(text: Column) -> Column:
    """Text in Unicode normal form C, by the Unicode library that Spark's collations use."""
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(False))
    return F.when(text.isNotNull(), composed)


def _same_name(name: Column) -> Column:
    """Equal for names that differ only in case, accent encoding or surrounding blanks."""
    return F.btrim(F.lower(_composed(name)), F.lit(" \t\r\n"))


def match_place_requests(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Whether each complete request names a registered place, repeats an earlier request or
    is new.

    Places are the same if their coordinates are equal and their names are, apart from case,
    accent encoding and surrounding blanks. `location_id` is the smallest one of the same
    place, `first_request_no` the first request for it."""
    place = [*[_same_name(F.col(c)).alias(c) for c in NAMES], "lat", "long"]
    key = [*NAMES, "lat", "long"]
    asked = requests.where(reduce(and_, [F.col(c).isNotNull() for c in PLACE_REQUIRED])).select("request_no", *place)
    known = locations.select("location_id", *place).groupBy(*key).agg(F.min("location_id").alias("location_id"))
    first = asked.groupBy(*key).agg(F.min("request_no").alias("first_request_no")).join(known, key, "left")
    status = (
        F.when(F.col("location_id").isNotNull(), "registered")
        .when(F.col("first_request_no") < F.col("request_no"), "repeated")
        .otherwise("new")
    )
    return asked.join(first, key).select("request_no", status.alias("status"), "location_id", "first_request_no")


def place_coordinate_checks(seeds: DataFrame) -> DataFrame:
    """One row per place to seed and problem with its coordinates: out of range (as NaN is), or
    a longitude whose sign is not the one that most places of the same country have."""
    in_range = F.col("long").between(-180, 180)
    usual = seeds.filter(in_range).groupBy("country").agg(F.signum(F.sum(F.signum("long"))).alias("usual_sign"))
    problems = F.array_compact(
        F.array(
            F.when(~F.col("lat").between(-90, 90), "latitude_range"),
            F.when(~in_range, "longitude_range"),
            F.when(in_range & (F.signum("long") * F.col("usual_sign") < 0), "longitude_sign"),
        )
    )
    rows = seeds.join(usual, "country", "left")
    return rows.select("seed_no", F.explode(problems).alias("problem"), "country", "lat", "long")


_SAME_NAMES = ", ".join(f"trim(lower(nfc_normalize({c})), chr(32) || chr(9) || chr(10) || chr(13)) AS {c}" for c in NAMES)

MATCH_PLACE_REQUESTS_SQL = f"""
WITH asked AS (
  SELECT request_no, {_SAME_NAMES}, lat, long FROM place_requests
  WHERE city IS NOT NULL AND state_name IS NOT NULL AND country IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL
), known AS (
  SELECT {_SAME_NAMES}, lat, long, location_id FROM locations
), matched AS (
  SELECT a.request_no, min(k.location_id) AS location_id
  FROM asked a LEFT JOIN known k USING (city, state_name, country, lat, long) GROUP BY a.request_no
), numbered AS (
  SELECT request_no, min(request_no) OVER (PARTITION BY city, state_name, country, lat, long) AS first_request_no FROM asked
)
SELECT request_no,
  CASE WHEN location_id IS NOT NULL THEN 'registered' WHEN first_request_no < request_no THEN 'repeated' ELSE 'new' END,
  location_id, first_request_no
FROM matched JOIN numbered USING (request_no)
"""

PLACE_COORDINATE_CHECKS_SQL = """
WITH signs AS (
  SELECT country, count(*) FILTER (long > 0) AS east, count(*) FILTER (long < 0) AS west
  FROM place_seeds WHERE long >= -180 AND long <= 180 GROUP BY country
)
SELECT seed_no, 'latitude_range', country, lat, long FROM place_seeds WHERE lat < -90 OR lat > 90
UNION ALL
SELECT seed_no, 'longitude_range', country, lat, long FROM place_seeds WHERE long < -180 OR long > 180
UNION ALL
SELECT seed_no, 'longitude_sign', country, lat, long FROM place_seeds JOIN signs USING (country)
WHERE long >= -180 AND long <= 180 AND (long > 0 AND west > east OR long < 0 AND east > west)
"""
