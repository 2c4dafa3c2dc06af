"""Upsert: later forecasts replace stored values of the same place and timestamp.

The first-write-wins load never changes a stored row; this variant keeps the newest
forecast instead. The months that hold a forecast are merged and written anew, and readers
switch to them in one step, so they never see a mix of old and new rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteolake.functions import parse_day
from meteolake.operators.facts import complete_facts, pick_per_key
from meteolake.operators.ids import assign_consecutive_ids
from meteolake.plans.runs import for_right_coordinates, logged_run, now
from meteolake.schemas import FACT_COLUMNS, FACT_KEY, SILVER_MEASURES
from meteolake.session import of_known_size
from meteolake.sources.warehouse import Warehouse, fact_month

MERGED_COLUMNS = [c for c in FACT_COLUMNS if c != "created_at"]


@dataclass
class UpsertResult:
    table: DataFrame
    rows_inserted: int
    rows_updated: int


def unlisted_places(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """The places that `silver` names and the register lacks, once each."""
    named = silver.where("location_id IS NOT NULL").select("location_id").distinct()
    return named.join(locations.select("location_id"), "location_id", "left_anti")


def latest_winners(silver: DataFrame, unlisted: DataFrame) -> DataFrame:
    """Per key, the newest run's row (smallest measures among that run's rows), over
    complete rows of places that are not `unlisted`."""
    candidates = complete_facts(silver).join(unlisted, "location_id", "left_anti")
    return pick_per_key(candidates, latest_run=True)


def beside_stored(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """The stored rows and the winners of the same keys side by side: one row per stored row, `held`,
    and per winner without one. A winner's columns are `new_` measures and its batch_id.

    Both the updates and the new facts come from this join. The winners are still dealt by key
    from their aggregate, so only the stored rows are shuffled for it."""
    incoming = winners.select(*FACT_KEY, *[F.col(m).alias(f"new_{m}") for m in SILVER_MEASURES], "batch_id")
    return stored.withColumn("held", F.lit(True)).join(incoming, FACT_KEY, "full")


def merge_facts(joined: DataFrame, first_id: int, load_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(merged rows, new rows) of :func:`beside_stored`. A stored row whose key has a winner takes
    the winner's measures and keeps its id (a key stored twice updates both rows); other stored
    rows are unchanged; keys not stored are added with ids from `first_id`."""
    matched = F.col("batch_id").isNotNull()
    updated = joined.where("held").select(
        "weather_id", *FACT_KEY,
        *[F.when(matched, F.col(f"new_{m}")).otherwise(F.col(m)).alias(m) for m in SILVER_MEASURES],
        "created_at", matched.alias("updated"),
    )
    fresh = joined.where("held IS NULL").select(*FACT_KEY, *[F.col(f"new_{m}").alias(m) for m in SILVER_MEASURES], "batch_id")
    numbered = assign_consecutive_ids(fresh, ["batch_id", "location_id", "weatherdate"], first_id, "weather_id")
    added = numbered.select(
        "weather_id", *FACT_KEY, *SILVER_MEASURES, F.lit(load_time).cast("timestamp_ntz").alias("created_at"),
        F.lit(False).alias("updated"),
    )
    return updated.unionByName(added), added


def upsert_weather_daily(
    spark: SparkSession, silver: DataFrame, warehouse: Warehouse, load_time: dt.datetime | None = None
) -> UpsertResult:
    """Merge the newest forecasts into `weather_daily` and log rows inserted and updated.
    Months without a forecast are neither read nor written."""
    load_time = load_time or now()
    warehouse.create_tables()
    with logged_run(warehouse, "weather_upsert") as run:
        run.rows_inserted, run.rows_updated = _merge_newest(silver, warehouse, load_time)
    return UpsertResult(warehouse.read("weather_daily").select(*MERGED_COLUMNS), run.rows_inserted, run.rows_updated)


def _merge_newest(silver: DataFrame, warehouse: Warehouse, load_time: dt.datetime) -> tuple[int, int]:
    # The months named by any row, sound or not, limit what is read; those of a winner, what is written.
    days = silver.select("weatherdate").distinct().select(parse_day(F.col("weatherdate")).alias("weatherdate"))
    named = [r[0] for r in days.where("weatherdate IS NOT NULL").select(fact_month(F.col("weatherdate"))).distinct().collect()]
    with of_known_size(unlisted_places(silver, warehouse.read("locations"))) as unlisted:
        winners = latest_winners(for_right_coordinates(silver, warehouse), unlisted)
        joined = beside_stored(warehouse.read("weather_daily", months=named), winners).withColumn("month", fact_month(F.col("weatherdate")))
        joined = joined.checkpoint(eager=True)
    months = [r[0] for r in joined.where("batch_id IS NOT NULL").select("month").distinct().collect()]
    merged, added = merge_facts(joined.where(F.col("month").isin(months)), warehouse.next_id("weather_daily"), load_time)
    inserted, updated = added.count(), 0
    if months:
        seen = Observation("updated_facts")
        merged = merged.observe(seen, F.count_if("updated").alias("updated"))
        warehouse.replace_months("weather_daily", merged.select(*FACT_COLUMNS, "updated"), months)
        updated = int(seen.get["updated"])
    return inserted, updated


# Reference SQL for DuckDB of the merged table's rows (new ids left out, since their
# values are the loader's choice): stored rows with the newest forecast's measures where
# one exists, plus one row per winning key not stored.
MERGED_FACTS_SQL = """
WITH typed AS (
  SELECT location_id,
         CASE WHEN regexp_matches(weatherdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN coalesce(TRY_STRPTIME(weatherdate, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(weatherdate, '%Y-%m-%d')) END
           AS weatherdate,
         TRY_CAST(round(temperature_max) AS INTEGER) AS temperature_max,
         TRY_CAST(round(temperature_min) AS INTEGER) AS temperature_min,
         coalesce(precipitation_sum, 'NaN'::DOUBLE) AS precipitation_sum,
         TRY_CAST(round(wind_speed_max) AS INTEGER) AS wind_speed_max, batch_id
  FROM forecast_rows),
winners AS (
  SELECT * FROM typed
  WHERE location_id IN (SELECT location_id FROM locations) AND weatherdate IS NOT NULL
    AND temperature_max IS NOT NULL AND temperature_min IS NOT NULL AND wind_speed_max IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, weatherdate
            ORDER BY batch_id DESC, temperature_max, temperature_min, precipitation_sum, wind_speed_max) = 1)
SELECT w.weather_id, w.location_id, w.weatherdate,
       coalesce(n.temperature_max, w.temperature_max) AS temperature_max,
       coalesce(n.temperature_min, w.temperature_min) AS temperature_min,
       CASE WHEN n.location_id IS NULL THEN w.precipitation_sum ELSE n.precipitation_sum END AS precipitation_sum,
       coalesce(n.wind_speed_max, w.wind_speed_max) AS wind_speed_max
FROM weather_daily w LEFT JOIN winners n ON n.location_id = w.location_id AND n.weatherdate = w.weatherdate
UNION ALL
SELECT NULL, n.location_id, n.weatherdate, n.temperature_max, n.temperature_min, n.precipitation_sum, n.wind_speed_max
FROM winners n
WHERE NOT EXISTS (SELECT 1 FROM weather_daily w WHERE w.location_id = n.location_id AND w.weatherdate = n.weatherdate)
"""
