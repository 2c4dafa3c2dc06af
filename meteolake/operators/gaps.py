"""Holes in the stored facts, as requests that would fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def backfill_requests(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """One forecast request per place and unbroken run of days without a fact, between the first
    and the last day of all stored facts. Without facts there are no requests.

    The days around that span stand as borders, so a place without facts lacks all of it. The
    window sees each day of a place once, however many facts it has."""
    day = F.col("weatherdate").cast("date")
    first, last = facts.agg(F.min(day), F.max(day)).first()
    borders = F.array(F.date_sub(F.lit(first).cast("date"), 1), F.date_add(F.lit(last).cast("date"), 1))
    stored = facts.select("location_id", day.alias("day")).distinct().join(locations, "location_id", "left_semi")
    days = stored.unionByName(locations.select("location_id", F.explode(borders).alias("day")))
    following = F.lead("day").over(Window.partitionBy("location_id").orderBy("day"))
    holes = days.withColumn("following", following).filter(F.date_diff("following", "day") > 1)
    return holes.join(locations.select("location_id", "lat", "long"), "location_id").select(
        "location_id",
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        F.date_add("day", 1).alias("start_date"),
        F.date_sub("following", 1).alias("end_date"),
    )


BACKFILL_REQUESTS_SQL = """
WITH calendar AS (
  SELECT CAST(unnest(generate_series(CAST(min(weatherdate) AS DATE), CAST(max(weatherdate) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM weather_daily
), missing AS (
  SELECT location_id, day FROM locations CROSS JOIN calendar
  EXCEPT SELECT location_id, CAST(weatherdate AS DATE) FROM weather_daily
), runs AS (
  SELECT location_id, day, day - CAST(row_number() OVER (PARTITION BY location_id ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT location_id, any_value(lat), any_value(long), min(day), max(day)
FROM runs JOIN locations USING (location_id) GROUP BY location_id, run
"""
