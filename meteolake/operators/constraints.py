"""Warehouse rules that a relational store enforces and Parquet does not.

Each check returns its violations as rows, so a load can refuse a batch whole and report
why. Checks that need the place register join against its key column only; Spark
broadcasts it when its measured size is under the broadcast threshold and shuffles
otherwise, so no unchecked size is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import parse_day, parse_day_status, round_to_int, trimmed_length
from meteolake.schemas import FACT_KEY, FACT_REQUIRED, PLACE_REQUIRED, TEXT_LIMITS


def _missing_names(columns: list[str]) -> Column:
    """Names of the null columns of a row, as an array (empty when none)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def fact_required_violations(rows: DataFrame) -> DataFrame:
    """One row per silver row and required fact column that is null after coercion.
    Precipitation never violates, since a missing value is stored as NaN."""
    typed = rows.select(
        "batch_id",
        "location_id",
        F.col("weatherdate").alias("weatherdate_text"),
        parse_day(F.col("weatherdate")).alias("weatherdate"),
        round_to_int(F.col("temperature_max")).alias("temperature_max"),
        round_to_int(F.col("temperature_min")).alias("temperature_min"),
        round_to_int(F.col("wind_speed_max")).alias("wind_speed_max"),
    )
    return typed.select(
        "batch_id", "location_id", "weatherdate_text", F.explode(_missing_names(FACT_REQUIRED)).alias("column_name")
    )


def place_required_violations(requests: DataFrame) -> DataFrame:
    """One row per submitted place and required column that is null. Blank text is not
    null."""
    return requests.select("request_no", F.explode(_missing_names(PLACE_REQUIRED)).alias("column_name"))


def length_violations(requests: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """One row per submitted place and text column longer than its limit after removing
    trailing spaces; `length` is that trimmed length in code points."""
    limits = TEXT_LIMITS if limits is None else limits
    checks = F.array(
        *[
            F.when(
                trimmed_length(F.col(c)) > n,
                F.struct(F.lit(c).alias("column_name"), trimmed_length(F.col(c)).alias("length")),
            )
            for c, n in limits.items()
        ]
    )
    return requests.select("request_no", F.inline(F.array_compact(checks)))


def key_violations(facts: DataFrame) -> DataFrame:
    """Each (location_id, weatherdate) held by more than one stored fact, with the count and
    the weather ids ascending. Ids are collected only for keys already known to repeat."""
    counts = facts.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    ids = facts.join(counts.select(*FACT_KEY), FACT_KEY, "left_semi").groupBy(*FACT_KEY).agg(
        F.sort_array(F.collect_list("weather_id")).alias("weather_ids")
    )
    return counts.join(ids, FACT_KEY).select(*FACT_KEY, "n", "weather_ids")


def orphan_facts(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored facts naming a place that is not in the register."""
    known = locations.select("location_id")
    return (
        facts.where(F.col("location_id").isNotNull())
        .join(known, "location_id", "left_anti")
        .select("weather_id", "location_id", "weatherdate")
    )


def orphan_forecast_rows(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run, the silver rows naming a place missing from the register. Rows are first
    counted per (run, place) map-side, so only those counts meet the register."""
    per_place = rows.where(F.col("location_id").isNotNull()).groupBy("batch_id", "location_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_place.join(locations.select("location_id"), "location_id", "left_anti").select(
        "batch_id", "location_id", "n"
    )


def _row_flags(rows: DataFrame, extra: list[Column]) -> DataFrame:
    day = parse_day_status(F.col("weatherdate"))
    missing = F.col("location_id").isNull() | (day == "null")
    for c in ["temperature_max", "temperature_min", "wind_speed_max"]:
        missing = missing | round_to_int(F.col(c)).isNull()
    return rows.select(
        "batch_id",
        "location_id",
        *extra,
        missing.cast("long").alias("missing"),
        (day == "bad").cast("long").alias("bad_dates"),
    )


def place_flags(rows: DataFrame, locations: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Validation counts per (run, place, *extra): rows, rows missing a required value,
    rows with an invalid day, and rows naming an unknown place. Rows are summed map-side
    before the register is consulted, so the join sees one row per group, not per day."""
    extra = extra or []
    flagged = _row_flags(rows, extra)
    extra_names = flagged.columns[2 : 2 + len(extra)]
    keys = ["batch_id", "location_id", *extra_names]
    per_place = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("missing").alias("missing"), F.sum("bad_dates").alias("bad_dates")
    )
    known = locations.select("location_id", F.lit(True).alias("known"))
    return per_place.join(known, "location_id", "left").select(
        *keys, "rows", "missing", "bad_dates",
        F.when(F.col("location_id").isNotNull() & F.col("known").isNull(), F.col("rows")).otherwise(0).alias("orphans"),
    )


def monthly_place_flags(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """:func:`place_flags` per run, place and `month`, the first day of the month as a date.

    Dates are cheaper to group than the text of the month, which the few that remain can get later."""
    return place_flags(rows, locations, [F.trunc(F.to_date(parse_day(F.col("weatherdate"))), "month").alias("month")])


def summarize_runs(flags: DataFrame) -> DataFrame:
    """Per-run totals of :func:`place_flags`, and whether the run may load."""
    per_run = flags.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.sum("bad_dates").alias("bad_dates"),
        F.sum("orphans").alias("orphans"),
    )
    passes = (F.col("missing") == 0) & (F.col("bad_dates") == 0) & (F.col("orphans") == 0)
    return per_run.select("batch_id", "rows", "missing", "bad_dates", "orphans", passes.alias("passes"))


def batch_validation(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run: rows, rows missing a required value, rows with a day text that is not a
    valid day, rows naming an unknown place, and whether the run may load."""
    return summarize_runs(place_flags(rows, locations))


# Reference SQL for DuckDB.
_PARSE_DAY_SQL = """CASE WHEN regexp_matches(weatherdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
       THEN coalesce(TRY_STRPTIME(weatherdate, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(weatherdate, '%Y-%m-%d')) END"""

FACT_REQUIRED_VIOLATIONS_SQL = f"""
WITH typed AS (
  SELECT batch_id, location_id, weatherdate AS weatherdate_text, {_PARSE_DAY_SQL} AS d,
         TRY_CAST(round(temperature_max) AS INTEGER) AS tmax, TRY_CAST(round(temperature_min) AS INTEGER) AS tmin,
         TRY_CAST(round(wind_speed_max) AS INTEGER) AS wind
  FROM forecast_rows)
SELECT batch_id, location_id, weatherdate_text, 'location_id' AS column_name FROM typed WHERE location_id IS NULL
UNION ALL SELECT batch_id, location_id, weatherdate_text, 'weatherdate' FROM typed WHERE d IS NULL
UNION ALL SELECT batch_id, location_id, weatherdate_text, 'temperature_max' FROM typed WHERE tmax IS NULL
UNION ALL SELECT batch_id, location_id, weatherdate_text, 'temperature_min' FROM typed WHERE tmin IS NULL
UNION ALL SELECT batch_id, location_id, weatherdate_text, 'wind_speed_max' FROM typed WHERE wind IS NULL
"""

PLACE_REQUIRED_VIOLATIONS_SQL = """
SELECT request_no, 'city' AS column_name FROM place_requests WHERE city IS NULL
UNION ALL SELECT request_no, 'state_name' FROM place_requests WHERE state_name IS NULL
UNION ALL SELECT request_no, 'country' FROM place_requests WHERE country IS NULL
UNION ALL SELECT request_no, 'lat' FROM place_requests WHERE lat IS NULL
UNION ALL SELECT request_no, 'long' FROM place_requests WHERE long IS NULL
"""

LENGTH_VIOLATIONS_SQL = """
SELECT request_no, 'city' AS column_name, length(rtrim(city, ' ')) AS length FROM place_requests
  WHERE length(rtrim(city, ' ')) > 50
UNION ALL SELECT request_no, 'state_name', length(rtrim(state_name, ' ')) FROM place_requests
  WHERE length(rtrim(state_name, ' ')) > 50
UNION ALL SELECT request_no, 'country', length(rtrim(country, ' ')) FROM place_requests
  WHERE length(rtrim(country, ' ')) > 50
"""

KEY_VIOLATIONS_SQL = """
SELECT location_id, weatherdate, count(*) AS n, list_sort(list(weather_id)) AS weather_ids
FROM weather_daily GROUP BY location_id, weatherdate HAVING count(*) > 1
"""

ORPHAN_FACTS_SQL = """
SELECT weather_id, location_id, weatherdate FROM weather_daily w
WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = w.location_id)
"""

ORPHAN_FORECAST_ROWS_SQL = """
SELECT batch_id, location_id, count(*) AS n FROM forecast_rows r
WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = r.location_id)
GROUP BY batch_id, location_id
"""

BATCH_VALIDATION_SQL = f"""
WITH flagged AS (
  SELECT batch_id,
         (location_id IS NULL OR weatherdate IS NULL
          OR TRY_CAST(round(temperature_max) AS INTEGER) IS NULL OR TRY_CAST(round(temperature_min) AS INTEGER) IS NULL
          OR TRY_CAST(round(wind_speed_max) AS INTEGER) IS NULL)::BIGINT AS missing,
         (weatherdate IS NOT NULL AND ({_PARSE_DAY_SQL}) IS NULL)::BIGINT AS bad_dates,
         (location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations))::BIGINT AS orphans
  FROM forecast_rows)
SELECT batch_id, count(*) AS rows, sum(missing) AS missing, sum(bad_dates) AS bad_dates, sum(orphans) AS orphans,
       sum(missing) = 0 AND sum(bad_dates) = 0 AND sum(orphans) = 0 AS passes
FROM flagged GROUP BY batch_id
"""
