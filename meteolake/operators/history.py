"""Every version of each place-day's forecast, with the runs it was valid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.facts import COERCE_SQL, TYPED_COLUMNS, complete_facts
from meteolake.schemas import FACT_KEY, SILVER_MEASURES


def as_versions(forecasts: DataFrame) -> DataFrame:
    """Forecasts, one per key and run (`valid_from`), without those that repeat the one before, and
    with `valid_to`, the run that brought the next one. NaN equals NaN.

    The window sees a row per run that forecast the day, which the horizon bounds."""
    runs_of_key = Window.partitionBy(*FACT_KEY).orderBy("valid_from")
    measures = F.struct(*SILVER_MEASURES)
    changes = forecasts.withColumn("before", F.lag(measures).over(runs_of_key)).where(~measures.eqNullSafe(F.col("before")))
    return changes.select(*TYPED_COLUMNS, "valid_from", F.lead("valid_from").over(runs_of_key).alias("valid_to"))


def forecast_history(rows: DataFrame) -> DataFrame:
    """The versions of every forecast in the silver `rows`. Incomplete rows are left out; of several
    rows of one run for a place and time, the one with the smallest measures counts. A run
    without the place and time ends no version."""
    smallest = F.min(F.struct(*SILVER_MEASURES)).alias("measures")
    # Dealt by place and time at once, the rows need no second shuffle for the versions.
    per_run = complete_facts(rows).repartition(*FACT_KEY).groupBy(*FACT_KEY, F.col("batch_id").alias("valid_from")).agg(smallest)
    return as_versions(per_run.select(*FACT_KEY, "measures.*", "valid_from"))


# Reference SQL for DuckDB.
FORECAST_HISTORY_SQL = f"""
WITH typed AS ({COERCE_SQL}),
per_run AS (SELECT * FROM typed
            WHERE location_id IS NOT NULL AND weatherdate IS NOT NULL AND temperature_max IS NOT NULL
              AND temperature_min IS NOT NULL AND wind_speed_max IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY location_id, weatherdate, batch_id
                      ORDER BY temperature_max, temperature_min, precipitation_sum, wind_speed_max) = 1),
changes AS (SELECT *, row(temperature_max, temperature_min, precipitation_sum, wind_speed_max) AS measures FROM per_run
            QUALIFY lag(measures) OVER (PARTITION BY location_id, weatherdate ORDER BY batch_id) IS DISTINCT FROM measures)
SELECT location_id, weatherdate, temperature_max, temperature_min, precipitation_sum, wind_speed_max, batch_id AS valid_from,
       lead(batch_id) OVER (PARTITION BY location_id, weatherdate ORDER BY batch_id) AS valid_to
FROM changes
"""
