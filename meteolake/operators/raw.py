"""Raw fetch attempts: failures, malformed bodies, places to fetch again, and parsing the
bodies into silver rows.

Bodies are parsed once into VARIANT; validity, element types and the typed arrays all
come from that one parse, inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import daily_arrays_from_variant, is_json_object, parse_body, well_typed_daily
from meteolake.operators.flatten import flatten_days
from meteolake.schemas import SILVER_COLUMNS


def _fetched() -> Column:
    """Whether an attempt brought a usable document: status 200 and one JSON object."""
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & is_json_object(F.col("body"))


def fetch_failures(raw: DataFrame) -> DataFrame:
    """Attempts that failed by transport error (null status) or a non-200 status."""
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return raw.where(failed).select("location_id", "batch_id", "requested_at", "http_status", "error")


def malformed_bodies(raw: DataFrame) -> DataFrame:
    """Status-200 attempts whose body is null, not complete valid JSON, or not an object;
    `body_chars` is the body length in code points."""
    ok = raw.where(F.col("http_status") == 200)
    return ok.where(~is_json_object(F.col("body"))).select(
        "location_id", "batch_id", "requested_at", F.char_length("body").cast("int").alias("body_chars")
    )


def places_to_refetch(raw: DataFrame) -> DataFrame:
    """(run, place) pairs whose every attempt failed, with the attempt count and the error
    of the latest attempt (ties: smallest error, nulls last)."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - requested_at")
    newest_first = F.struct(age.isNull().alias("undated"), age.alias("age"), F.col("error").isNull().alias("absent"), "error")
    per_place = raw.groupBy("batch_id", "location_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(_fetched()).alias("any_ok"), F.min(newest_first).alias("last")
    )
    return per_place.where(~F.col("any_ok")).select("batch_id", "location_id", "attempts", F.col("last.error").alias("last_error"))


def fetch_outcomes(raw: DataFrame) -> DataFrame:
    """How each run's fetch step went, also for runs that fetched nothing: its places, those
    without a usable document, and `status` 'success', 'partial' or 'failed'. A place that
    failed first and succeeded later has not failed."""
    per_place = raw.groupBy("batch_id", "location_id").agg(
        F.bool_or(_fetched()).alias("any_ok"), F.min("requested_at").alias("start_time"), F.max("requested_at").alias("end_time")
    )
    runs = per_place.groupBy("batch_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("places"),
        F.count_if(~F.col("any_ok")).alias("failed_places"),
    )
    failed = F.col("failed_places")
    status = F.when(failed == 0, "success").when(failed == F.col("places"), "failed").otherwise("partial")
    message = F.when(failed > 0, F.format_string("no usable forecast for %d of %d places", "failed_places", "places"))
    return runs.select("batch_id", "start_time", "end_time", status.alias("status"), "places", "failed_places", message.alias("error_message"))


def _once(value: Column) -> Column:
    """`value`, calculated once a row. Spark copies a plain column into each filter and column
    that uses it; it does not do so with what a generator gives."""
    return F.explode(F.array(value))


def parse_raw(raw: DataFrame) -> DataFrame:
    """Each attempt with its body parsed: `malformed` names why a body is unusable
    ('null_body', 'invalid_json', 'not_object', 'wrong_type'), else null; `daily` holds
    the typed arrays."""
    parsed = raw.select("*", _once(parse_body(F.col("body"))).alias("v"))
    malformed = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("v").isNull(), F.lit("invalid_json"))
        .when(~is_json_object(F.col("body"), F.col("v")), F.lit("not_object"))
        .when(~well_typed_daily(F.col("v")), F.lit("wrong_type"))
    )
    return parsed.select("*", _once(malformed).alias("malformed")).select(
        "*", F.when(F.col("malformed").isNull(), daily_arrays_from_variant(F.col("v"))).alias("daily")
    )


PARSED_COLUMNS = ["location_id", "city", "batch_id", "requested_at", "malformed", "daily"]


def parse_raw_forecasts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantine). Silver rows follow the flatten rule over well-formed
    bodies, with place and run from the request columns; the quarantine lists malformed
    bodies with place, run and reason."""
    return split_parsed(parse_raw(raw).select(*PARSED_COLUMNS))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantine) of attempts already parsed by :func:`parse_raw`."""
    good = parsed.where(F.col("malformed").isNull())
    silver = flatten_days(good, ["location_id", "city", "batch_id"]).select(*SILVER_COLUMNS)
    quarantine = parsed.where(F.col("malformed").isNotNull()).select(
        "location_id", "batch_id", "requested_at", F.col("malformed").alias("reason")
    )
    return silver, quarantine


# Reference SQL for DuckDB.
FETCH_FAILURES_SQL = """
SELECT location_id, batch_id, requested_at, http_status, error FROM forecast_raw
WHERE http_status IS NULL OR http_status <> 200
"""

_IS_OBJECT_SQL = """(CASE WHEN body IS NOT NULL AND json_valid(body)
                      THEN regexp_matches(body, '^\\s*\\{') ELSE false END)"""

MALFORMED_BODIES_SQL = f"""
SELECT location_id, batch_id, requested_at, CAST(length(body) AS INTEGER) AS body_chars FROM forecast_raw
WHERE http_status = 200 AND NOT {_IS_OBJECT_SQL}
"""

PLACES_TO_REFETCH_SQL = f"""
WITH a AS (SELECT batch_id, location_id, requested_at, error,
                  (coalesce(http_status = 200, false) AND {_IS_OBJECT_SQL}) AS ok FROM forecast_raw),
g AS (SELECT batch_id, location_id, count(*) AS attempts FROM a GROUP BY 1, 2 HAVING NOT bool_or(ok)),
r AS (SELECT batch_id, location_id, error,
             row_number() OVER (PARTITION BY batch_id, location_id ORDER BY requested_at DESC, error ASC NULLS LAST) AS rn
      FROM a)
SELECT g.batch_id, g.location_id, g.attempts, r.error AS last_error
FROM g JOIN r ON g.batch_id = r.batch_id AND g.location_id = r.location_id AND r.rn = 1
"""

EXTRACT_RUN_LOG_SQL = """
WITH per_place AS (
  SELECT batch_id, location_id, min(requested_at) AS start_time,
    bool_or(coalesce(http_status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)) AS ok
  FROM forecast_raw GROUP BY ALL
), runs AS (
  SELECT batch_id, min(start_time) AS start_time, count(*) AS places, count(*) FILTER (NOT ok) AS failed FROM per_place GROUP BY batch_id
)
SELECT batch_id, start_time, CASE failed WHEN 0 THEN 'success' WHEN places THEN 'failed' ELSE 'partial' END, places, failed
FROM runs
"""
