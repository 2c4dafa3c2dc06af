"""Silver rows -> typed facts: coercion, per-key winners and revision audits.

Per-key winners are picked with a `min` over a struct (first by run, then by the measure
tuple). That is a sort aggregate with a map-side partial step, so a key or place holding
a large share of the rows is reduced before the shuffle instead of being sorted in one
task, as a `row_number` window would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import nan_if_null, parse_day, round_to_int
from meteolake.schemas import FACT_KEY, FACT_REQUIRED, SILVER_MEASURES

TYPED_COLUMNS = ["location_id", "weatherdate", "temperature_max", "temperature_min", "precipitation_sum", "wind_speed_max"]


def coerce_columns(rows: DataFrame) -> list[Column]:
    """The warehouse types of silver columns: day text to TIMESTAMP_NTZ, temperatures and
    wind rounded half away from zero to INT, null precipitation to NaN."""
    return [
        F.col("location_id"),
        parse_day(F.col("weatherdate")).alias("weatherdate"),
        round_to_int(F.col("temperature_max")).alias("temperature_max"),
        round_to_int(F.col("temperature_min")).alias("temperature_min"),
        nan_if_null(F.col("precipitation_sum")).alias("precipitation_sum"),
        round_to_int(F.col("wind_speed_max")).alias("wind_speed_max"),
    ]


def coerce_facts(rows: DataFrame) -> DataFrame:
    """One typed row per silver row, repeats included; `city` is dropped."""
    return rows.select(*coerce_columns(rows), "batch_id")


def is_complete(df: DataFrame) -> Column:
    """True when every required fact column is present."""
    out = F.lit(True)
    for c in FACT_REQUIRED:
        out = out & F.col(c).isNotNull()
    return out


def complete_facts(rows: DataFrame) -> DataFrame:
    """Coerced rows with every required column present."""
    facts = coerce_facts(rows)
    return facts.where(is_complete(facts))


def _measure_fields() -> list[Column]:
    return [F.col(m) for m in SILVER_MEASURES]


def pick_per_key(facts: DataFrame, latest_run: bool) -> DataFrame:
    """One row per (location_id, weatherdate): the row of the lowest run (or the highest
    when `latest_run`), then the smallest measure tuple; NaN sorts above every number."""
    run = F.negative(F.col("batch_id")) if latest_run else F.col("batch_id")
    picked = facts.groupBy(*FACT_KEY).agg(F.min(F.struct(run.alias("run"), *_measure_fields())).alias("w"))
    batch_id = F.negative(F.col("w.run")) if latest_run else F.col("w.run")
    return picked.select(*FACT_KEY, *[F.col("w")[m].alias(m) for m in SILVER_MEASURES], batch_id.alias("batch_id"))


def unseen_keys(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose (location_id, weatherdate) is not held by the stored facts. Only the
    two key columns of the stored table are read."""
    return candidates.join(stored.select(*FACT_KEY), FACT_KEY, "left_anti")


def insert_if_absent(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """New facts: one per key not yet stored, the first run's row winning; stored values
    are never replaced. No check against the place register."""
    winners = pick_per_key(complete_facts(rows), latest_run=False)
    return unseen_keys(winners, stored).select(*TYPED_COLUMNS, "batch_id")


def latest_forecast_per_day(rows: DataFrame) -> DataFrame:
    """Current forecast per place and day: the row of the most recent run."""
    return pick_per_key(complete_facts(rows), latest_run=True).select(*TYPED_COLUMNS, "batch_id")


def discarded_revisions(rows: DataFrame) -> DataFrame:
    """Place-days whose forecast changed between runs: distinct measure tuples, spread of
    the high temperature and the first and last run seen."""
    facts = complete_facts(rows)
    # Reduce to distinct (key, tuple) first: a partial aggregate that shrinks repeats
    # before the shuffle, then one more aggregate per key.
    versions = facts.groupBy(*FACT_KEY, *SILVER_MEASURES).agg(
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id")
    )
    per_key = versions.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.max("temperature_max") - F.min("temperature_max")).alias("max_spread"),
        F.min("first_batch_id").alias("first_batch_id"),
        F.max("last_batch_id").alias("last_batch_id"),
    )
    return per_key.where(F.col("versions") > 1)


def forecast_lead_error(rows: DataFrame) -> DataFrame:
    """How far each run's high-temperature forecast is from the final one (the newest
    run's value for that place and day), by lead time: the days from the run's date
    (batch_id is the run as yyyymmddhh) to the forecast day. The final run itself and runs
    after the forecast day are left out. Shows how much accuracy first-write-wins loading
    gives up. Per lead day: forecasts, mean and largest
    absolute difference in degrees."""
    facts = complete_facts(rows)
    final = pick_per_key(facts, latest_run=True).select(*FACT_KEY, F.col("temperature_max").alias("final_max"), F.col("batch_id").alias("final_run"))
    run_day = F.to_date(F.substring(F.col("batch_id").cast("string"), 1, 8), "yyyyMMdd")
    scored = facts.join(final, FACT_KEY).where("batch_id < final_run").select(
        F.datediff(F.to_date("weatherdate"), run_day).alias("lead_days"),
        F.abs(F.col("temperature_max") - F.col("final_max")).alias("error"),
    )
    return scored.where(F.col("lead_days") >= 0).groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("error").alias("mean_abs_error"),
        F.max("error").alias("max_abs_error"),
    )


def repeated_silver_rows(rows: DataFrame) -> DataFrame:
    """Distinct silver rows occurring more than once, with their number of copies."""
    cols = rows.columns
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def active_cities(rows: DataFrame) -> DataFrame:
    """Distinct city names of the silver rows, compared exactly; null is one value."""
    return rows.select(F.col("city").alias("active_cities")).distinct()


def approx_active_city_count(rows: DataFrame) -> DataFrame:
    """Estimated distinct non-null cities per fetch run, within 5%.

    One sketch per run, merged map-side. It starts as an exact list of hashes, so small runs
    are counted without error; at 2**14 registers the standard error is below 1%."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("city", 14))
    return rows.groupBy("batch_id").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("cities_estimate"))


# Reference SQL for DuckDB over the silver rows. `facts_sql` is the shared coercion.
COERCE_SQL = """
SELECT location_id,
       CASE WHEN regexp_matches(weatherdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
            THEN coalesce(TRY_STRPTIME(weatherdate, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(weatherdate, '%Y-%m-%d'))
       END AS weatherdate,
       TRY_CAST(round(temperature_max) AS INTEGER) AS temperature_max,
       TRY_CAST(round(temperature_min) AS INTEGER) AS temperature_min,
       coalesce(precipitation_sum, 'NaN'::DOUBLE) AS precipitation_sum,
       TRY_CAST(round(wind_speed_max) AS INTEGER) AS wind_speed_max,
       batch_id
FROM forecast_rows
"""

_COMPLETE_SQL = f"""
facts AS (SELECT * FROM ({COERCE_SQL}) c
          WHERE location_id IS NOT NULL AND weatherdate IS NOT NULL AND temperature_max IS NOT NULL
            AND temperature_min IS NOT NULL AND wind_speed_max IS NOT NULL)
"""

INSERT_IF_ABSENT_SQL = f"""
WITH {_COMPLETE_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY location_id, weatherdate
             ORDER BY batch_id, temperature_max, temperature_min, precipitation_sum, wind_speed_max) AS rn
           FROM facts)
SELECT location_id, weatherdate, temperature_max, temperature_min, precipitation_sum, wind_speed_max, batch_id
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM weather_daily w
                             WHERE w.location_id = r.location_id AND w.weatherdate = r.weatherdate)
"""

LATEST_FORECAST_PER_DAY_SQL = f"""
WITH {_COMPLETE_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY location_id, weatherdate
             ORDER BY batch_id DESC, temperature_max, temperature_min, precipitation_sum, wind_speed_max) AS rn
           FROM facts)
SELECT location_id, weatherdate, temperature_max, temperature_min, precipitation_sum, wind_speed_max, batch_id
FROM ranked WHERE rn = 1
"""

DISCARDED_REVISIONS_SQL = f"""
WITH {_COMPLETE_SQL}
SELECT location_id, weatherdate,
       count(DISTINCT (temperature_max, temperature_min, precipitation_sum, wind_speed_max)) AS versions,
       max(temperature_max) - min(temperature_max) AS max_spread,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM facts GROUP BY location_id, weatherdate
HAVING count(DISTINCT (temperature_max, temperature_min, precipitation_sum, wind_speed_max)) > 1
"""

FORECAST_LEAD_ERROR_SQL = f"""
WITH {_COMPLETE_SQL},
final AS (SELECT location_id, weatherdate, temperature_max AS final_max, batch_id AS final_run FROM facts
          QUALIFY row_number() OVER (PARTITION BY location_id, weatherdate
              ORDER BY batch_id DESC, temperature_max, temperature_min, precipitation_sum, wind_speed_max) = 1),
scored AS (SELECT CAST(f.weatherdate AS DATE) - CAST(strptime(substr(CAST(f.batch_id AS VARCHAR), 1, 8), '%Y%m%d') AS DATE)
                    AS lead_days,
                  abs(f.temperature_max - x.final_max) AS error
           FROM facts f JOIN final x ON f.location_id = x.location_id AND f.weatherdate = x.weatherdate
           WHERE f.batch_id < x.final_run)
SELECT CAST(lead_days AS INTEGER) AS lead_days, count(*) AS forecasts, avg(error) AS mean_abs_error,
       max(error) AS max_abs_error
FROM scored WHERE lead_days >= 0 GROUP BY lead_days
"""

REPEATED_SILVER_ROWS_SQL = """
SELECT location_id, city, weatherdate, temperature_max, temperature_min, precipitation_sum, wind_speed_max,
       batch_id, count(*) AS copies
FROM forecast_rows
GROUP BY ALL HAVING count(*) > 1
"""

ACTIVE_CITIES_SQL = "SELECT DISTINCT city AS active_cities FROM forecast_rows"
