"""Schemas, column names and limits of the forecast data model.

The model is one dimension (places) and one daily time series kept at three levels of
refinement: bronze documents (the API response as returned, tagged with the place),
silver rows (one per document and day, untyped measures) and stored facts (typed,
one per place and timestamp).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four daily measures requested from the forecast API, in request order.
MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "wind_speed_10m_max"]

# The five parallel arrays of a document's `daily` object: the day list, then the measures.
DAILY_ARRAYS = ["time"] + MEASURES

# Bronze array name -> silver column name.
SILVER_NAMES = {
    "time": "weatherdate",
    "temperature_2m_max": "temperature_max",
    "temperature_2m_min": "temperature_min",
    "precipitation_sum": "precipitation_sum",
    "wind_speed_10m_max": "wind_speed_max",
}

# Silver measure columns and the stored integer ones.
SILVER_MEASURES = ["temperature_max", "temperature_min", "precipitation_sum", "wind_speed_max"]
INT_MEASURES = ["temperature_max", "temperature_min", "wind_speed_max"]

# Text columns of the place register and their maximum length in characters.
TEXT_LIMITS = {"city": 50, "state_name": 50, "country": 50}
PLACE_REQUIRED = ["city", "state_name", "country", "lat", "long"]
FACT_REQUIRED = ["location_id", "weatherdate", "temperature_max", "temperature_min", "wind_speed_max"]
FACT_KEY = ["location_id", "weatherdate"]

DAILY_TYPE = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in MEASURES]
)

DAY_RECORD_TYPE = T.StructType(
    [T.StructField("time", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

DAILY_UNITS_TYPE = T.StructType([T.StructField(a, T.StringType()) for a in DAILY_ARRAYS])

# A parsed forecast document as the forecast API returns it, tagged with the place.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("daily_units", DAILY_UNITS_TYPE),
        T.StructField("daily", DAILY_TYPE),
    ]
)

# Stored documents carry the run that fetched them and when.
DOCS_SCHEMA = T.StructType(
    DOCUMENT_SCHEMA.fields[:2]
    + [T.StructField("batch_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType())]
    + DOCUMENT_SCHEMA.fields[2:]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("weatherdate", T.StringType()),
        T.StructField("temperature_max", T.DoubleType()),
        T.StructField("temperature_min", T.DoubleType()),
        T.StructField("precipitation_sum", T.DoubleType()),
        T.StructField("wind_speed_max", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]
)

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("weather_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("weatherdate", T.TimestampNTZType()),
        T.StructField("temperature_max", T.IntegerType()),
        T.StructField("temperature_min", T.IntegerType()),
        T.StructField("precipitation_sum", T.DoubleType()),
        T.StructField("wind_speed_max", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_inserted", T.IntegerType()),
        T.StructField("rows_updated", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

# Places that were registered twice, with the place that each was merged into.
MERGED_LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("survivor_id", T.LongType()),
        T.StructField("merged_at", T.TimestampNTZType()),
    ]
)

# Facts taken out of the warehouse, as they were, with the reason.
REMOVED_FACTS_SCHEMA = T.StructType(
    [*FACTS_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("removed_at", T.TimestampNTZType())]
)

# Forecast documents that a job did not load, with the reason; `source` is a file or a fetch.
REFUSED_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The dashboard's feed: one row per place and calendar month (its first day) of stored facts.
MONTHLY_SUMMARIES_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("n_facts", T.LongType()),
        T.StructField("n_days", T.LongType()),
        T.StructField("avg_temperature_max", T.DoubleType()),
        T.StructField("avg_temperature_min", T.DoubleType()),
        T.StructField("precipitation_total", T.DoubleType()),
        T.StructField("wind_speed_max", T.IntegerType()),
    ]
)

# One row: facts written before this time are in the summaries, with the versions of the facts
# that were current then.
SUMMARY_REFRESH_SCHEMA = T.StructType(
    [T.StructField("refreshed_at", T.TimestampNTZType()), T.StructField("fact_versions", T.MapType(T.StringType(), T.StringType()))]
)

# Faulty forecast rows of refused runs, as they came, with the reason.
REFUSED_ROWS_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("reason", T.StringType())])

# Places whose coordinates were wrong, with the first run that asked for the right ones.
CORRECTED_PLACES_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("first_run", T.LongType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
    ]
)

# Every version of a forecast, with the run that brought it and the run that replaced it.
FORECAST_HISTORY_SCHEMA = T.StructType(
    [*FACTS_SCHEMA.fields[1:-1], T.StructField("valid_from", T.LongType()), T.StructField("valid_to", T.LongType())]
)
HISTORY_RUNS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])

RAW_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACTS_SCHEMA.fields]
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
