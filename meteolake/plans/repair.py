"""Repair the register and the stored facts, so that they keep their keys.

Places that were registered twice become one, facts of unknown places go, and of facts for the
same place and time the first written stays. Only months with a change are written anew, and
the register, the facts and the records of the repair are published in one step."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.plans.runs import logged_run, now
from meteolake.sources.warehouse import Warehouse, fact_month

PLACE_KEY = ["city", "state_name", "country", "lat", "long"]


@dataclass
class RepairResult:
    merged_places: int
    moved_facts: int
    removed_facts: int


def merged_places(locations: DataFrame) -> DataFrame:
    """(location_id, survivor_id) of the places that another one with the same names and
    coordinates, registered under a lower id, stands for. Text compares exactly."""
    first = locations.groupBy(*PLACE_KEY).agg(F.min("location_id").alias("survivor_id"), F.count("*").alias("places")).where("places > 1")
    return locations.join(first, PLACE_KEY).where("location_id != survivor_id").select("location_id", "survivor_id")


def changed_facts(facts: DataFrame, locations: DataFrame, merged: DataFrame) -> DataFrame:
    """The facts that a repair changes: with `survivor_id`, the place that they belong to, and
    `reason`, why they go ('unknown_place' or 'repeated_key') or null if they only move."""
    places = locations.select("location_id").distinct().join(merged, "location_id", "left")
    places = places.select(F.col("location_id").alias("known_id"), F.coalesce("survivor_id", "location_id").alias("survivor_id"))
    placed = facts.join(places, F.col("location_id") == F.col("known_id"), "left").drop("known_id")
    repeated = placed.where("survivor_id IS NOT NULL").groupBy("survivor_id", "weatherdate")
    repeated = repeated.agg(F.min("weather_id").alias("first_id"), F.count("*").alias("facts")).where("facts > 1").drop("facts")
    reason = F.when(F.col("survivor_id").isNull(), F.lit("unknown_place")).when(F.col("weather_id") != F.col("first_id"), F.lit("repeated_key"))
    judged = placed.join(repeated, ["survivor_id", "weatherdate"], "left").withColumn("reason", reason).drop("first_id")
    return judged.where("reason IS NOT NULL OR survivor_id != location_id")


def repair_weather_daily(warehouse: Warehouse, repaired_at: dt.datetime | None = None) -> RepairResult:
    """Merge places registered twice, remove facts of unknown places and keep one fact, that
    with the lowest id, for each place and time. All else stays as it is.

    Merged places leave the register and are recorded in `merged_locations`, removed facts in
    `removed_facts`. Readers see the tables before the repair or after it. A repair that
    stops has changed nothing, and repairing again changes nothing."""
    warehouse.create_tables()
    with logged_run(warehouse, "weather_repair") as run:
        when = F.lit(repaired_at or now()).cast("timestamp_ntz")
        locations, facts = warehouse.read("locations"), warehouse.read_stored("weather_daily")
        merged = merged_places(locations).checkpoint(eager=True)
        changed = changed_facts(facts, locations, merged).withColumn("month", fact_month(F.col("weatherdate"))).checkpoint(eager=True)
        months = [row.month for row in changed.select("month").distinct().collect()]
        gone = changed.where("reason IS NOT NULL")
        result = RepairResult(merged.count(), changed.where("reason IS NULL").count(), gone.count())
        run.rows_updated = result.moved_facts + result.removed_facts

        published = {}
        if result.merged_places:
            records = warehouse.read("merged_locations").unionByName(merged.withColumn("merged_at", when))
            published["merged_locations"] = (warehouse.write_version("merged_locations", records), None)
            published["locations"] = (warehouse.write_version("locations", locations.join(merged, "location_id", "left_anti")), None)
        if months:
            moved = changed.where("reason IS NULL").withColumn("location_id", F.col("survivor_id")).select(*facts.columns)
            kept = warehouse.read_stored("weather_daily", months=months).join(changed.select("weather_id"), "weather_id", "left_anti")
            published["weather_daily"] = (warehouse.write_version("weather_daily", kept.unionByName(moved)), months)
        if result.removed_facts:
            removed = warehouse.read("removed_facts", months=months).unionByName(gone.withColumn("removed_at", when).drop("survivor_id", "month", "batch_id"))
            published["removed_facts"] = (warehouse.write_version("removed_facts", removed), months)
        warehouse.publish(published)
    return result


# Reference SQL for DuckDB of the facts after a repair.
REPAIRED_FACTS_SQL = """
WITH first AS (SELECT city, state_name, country, lat, long, min(location_id) AS survivor_id FROM locations GROUP BY ALL),
places AS (SELECT l.location_id AS known_id, f.survivor_id FROM locations l
           JOIN first f USING (city, state_name, country, lat, long))
SELECT weather_id, survivor_id AS location_id, weatherdate, temperature_max, temperature_min, precipitation_sum,
       wind_speed_max, created_at
FROM weather_daily JOIN places ON location_id = known_id
QUALIFY row_number() OVER (PARTITION BY survivor_id, weatherdate ORDER BY weather_id) = 1
"""
