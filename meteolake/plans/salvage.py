"""Load the sound rows of runs that the normal load refused whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import parse_day, round_to_int
from meteolake.operators.constraints import monthly_place_flags, summarize_runs
from meteolake.operators.facts import COERCE_SQL, complete_facts, pick_per_key
from meteolake.plans.load import log_rows, store_new_facts
from meteolake.plans.runs import for_right_coordinates, now, start_runs
from meteolake.schemas import INT_MEASURES, SILVER_COLUMNS
from meteolake.session import in_small_partitions, of_known_size
from meteolake.sources.warehouse import Warehouse, fact_month


def row_fault(known_place: Column) -> Column:
    """Why a silver row can't be stored ('unknown_place', 'invalid_day' or 'missing_measure'), else null."""
    no_measure = F.greatest(*[round_to_int(F.col(m)).isNull() for m in INT_MEASURES])
    return (
        F.when(~F.coalesce(known_place, F.lit(False)), F.lit("unknown_place"))
        .when(parse_day(F.col("weatherdate")).isNull(), F.lit("invalid_day"))
        .when(no_measure, F.lit("missing_measure"))
    )


@in_small_partitions
def salvage_refused_runs(silver: DataFrame, warehouse: Warehouse, load_time: dt.datetime | None = None) -> DataFrame:
    """Insert what the refused runs in `silver` have to add, and return the inserted rows.

    A run is refused if any of its rows is faulty. Its faulty rows go to `refused_rows` with the
    reason, equal ones once. Of the others, each place and time not yet stored is inserted: the
    lowest run's row, then the one with the smallest measures. Run it after the load of the same
    rows, so that sound runs come first. Each refused run is logged with its rows inserted; a
    salvage that stopped is completed by the next, and a second one inserts nothing."""
    warehouse.create_tables()
    locations, created_at = warehouse.read("locations"), load_time or now()
    flags = monthly_place_flags(silver, locations).checkpoint(eager=True)
    refused = summarize_runs(flags).where("NOT passes").checkpoint(eager=True)
    runs = start_runs(warehouse, refused.select("batch_id"), "weather_salvage")
    held = flags.join(F.broadcast(refused), "batch_id", "left_semi").where("month IS NOT NULL").select("month").distinct()
    months = [row.month for row in held.select(fact_month(F.col("month")).alias("month")).collect()]

    # Few places are not in the register, so silver rows are compared with those, not with all that are.
    unlisted = flags.where("orphans > 0").select("location_id", F.lit(True).alias("unlisted")).distinct()
    with of_known_size(unlisted) as unlisted:
        known = F.col("location_id").isNotNull() & F.col("unlisted").isNull()
        judged = silver.join(F.broadcast(refused), "batch_id", "left_semi").join(unlisted, "location_id", "left").withColumn("reason", row_fault(known))
        faulty = judged.where("reason IS NOT NULL").select(*SILVER_COLUMNS, "reason")
        warehouse.append("refused_rows", faulty.subtract(warehouse.read("refused_rows")).checkpoint(eager=True))

        sound = complete_facts(for_right_coordinates(judged.where("reason IS NULL").select(*SILVER_COLUMNS), warehouse))
        inserted, per_batch = store_new_facts(warehouse, runs, pick_per_key(sound, latest_run=False), months, created_at)
    warehouse.append("etl_run_log", log_rows(runs, refused.withColumn("passes", F.lit(True)), per_batch, "weather_salvage", now()))
    return inserted


# Reference SQL for DuckDB of the rows that a salvage inserts after the normal load (ids and load
# time left out, since their values are the job's choice).
SALVAGED_FACTS_SQL = f"""
WITH typed AS (SELECT *, location_id IS NULL OR location_id NOT IN (SELECT location_id FROM locations) OR weatherdate IS NULL
                 OR temperature_max IS NULL OR temperature_min IS NULL OR wind_speed_max IS NULL AS faulty FROM ({COERCE_SQL})),
judged AS (SELECT *, bool_or(faulty) OVER (PARTITION BY batch_id) AS refused FROM typed)
SELECT location_id, weatherdate, temperature_max, temperature_min, precipitation_sum, wind_speed_max
FROM judged j
WHERE refused AND NOT faulty
  AND NOT EXISTS (SELECT 1 FROM weather_daily w WHERE w.location_id = j.location_id AND w.weatherdate = j.weatherdate)
  AND NOT EXISTS (SELECT 1 FROM judged a WHERE NOT a.refused AND a.location_id = j.location_id AND a.weatherdate = j.weatherdate)
QUALIFY row_number() OVER (PARTITION BY location_id, weatherdate
          ORDER BY batch_id, temperature_max, temperature_min, precipitation_sum, wind_speed_max) = 1
"""
