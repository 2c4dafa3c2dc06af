"""Bronze documents: names, tagging, current state and staleness against the register.

The store appends each fetch run as a batch; the current document of a place and name is
the one of the latest run. Picking it is an aggregate with a `max` over a struct, which
combines map-side, so a place with many runs never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import document_name, is_json_object, parse_body, tag_document
from meteolake.operators.flatten import transform_documents


def document_names(locations: DataFrame) -> DataFrame:
    """Bronze document name of each registered place."""
    return locations.select("location_id", document_name(F.col("location_id"), F.col("city")).alias("file_name"))


def bronze_latest(docs: DataFrame) -> DataFrame:
    """The latest stored document per (location_id, file_name): highest run, then latest
    fetch time. A renamed place keeps its old document beside the new one."""
    named = docs.where(F.col("location_id").isNotNull() & F.col("city").isNotNull()).select(
        "location_id", document_name(F.col("location_id"), F.col("city")).alias("file_name"), "batch_id", "fetched_at", "city"
    )
    latest = named.groupBy("location_id", "file_name").agg(
        F.max(F.struct("batch_id", "fetched_at", "city")).alias("d")
    )
    return latest.select("location_id", F.col("d.city").alias("city"), "file_name", "d.batch_id", "d.fetched_at")


def current_documents(docs: DataFrame) -> DataFrame:
    """The full current document per (location_id, file_name): highest run, then latest
    fetch time, then city and a hash of the daily arrays, so ties are broken the same way
    on every run. Only the small ordering key is aggregated; the documents themselves are
    matched back with a semi-join and never pass through an aggregate buffer."""
    named = docs.where(F.col("location_id").isNotNull() & F.col("city").isNotNull()).select(
        "*",
        document_name(F.col("location_id"), F.col("city")).alias("file_name"),
        F.xxhash64("daily").alias("_content"),
    )
    latest = named.groupBy("location_id", "file_name").agg(
        F.max(F.struct("batch_id", "fetched_at", "city", "_content")).alias("k")
    ).select("location_id", "file_name", "k.batch_id", "k.fetched_at", "k.city", "k._content")
    key = ["location_id", "file_name", "batch_id", "fetched_at", "city", "_content"]
    current = named.join(latest, key, "left_semi").dropDuplicates(["location_id", "file_name"])
    return current.drop("_content")


def current_silver_rows(docs: DataFrame) -> DataFrame:
    """Silver rows of the current documents only, as flattening a file-per-place bronze
    store gives: one document per place and name, the latest run's."""
    return transform_documents(current_documents(docs))


def run_time(batch_id: F.Column) -> F.Column:
    """The time of a fetch run from its batch_id, written as yyyymmddhh."""
    return F.to_timestamp_ntz(batch_id.cast("string"), F.lit("yyyyMMddHH"))


def run_freshness(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Per registered place: the run of its newest stored document and how many hours
    that run trails the newest run of all documents (both null for a place never
    fetched). Documents are reduced to one row per place map-side; the newest run is a
    single aggregate value."""
    newest = docs.agg(F.max("batch_id")).first()[0]
    per_place = docs.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.max("batch_id").alias("last_batch_id")
    )
    joined = locations.select("location_id").join(per_place, "location_id", "left")
    behind = F.timestamp_diff("HOUR", run_time(F.col("last_batch_id")), run_time(F.lit(newest).cast("long")))
    return joined.select("location_id", "last_batch_id", behind.cast("long").alias("hours_behind"))


def stale_bronze_documents(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Current documents whose place was removed ('removed') or whose city differs from
    the register's ('renamed'; exact comparison)."""
    current = bronze_latest(docs)
    registered = locations.select("location_id", F.col("city").alias("registered_city"))
    joined = current.join(registered, "location_id", "left")
    reason = F.when(F.col("registered_city").isNull(), F.lit("removed")).when(
        F.col("city") != F.col("registered_city"), F.lit("renamed")
    )
    return joined.select("location_id", "city", "file_name", "batch_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def tag_documents(raw: DataFrame) -> DataFrame:
    """Every fetch body that is a complete JSON object, tagged with its place."""
    parsed = raw.select("location_id", "city", "batch_id", "requested_at", "body", parse_body(F.col("body")).alias("v"))
    good = parsed.where(is_json_object(F.col("body"), F.col("v")))
    return good.select(
        "location_id", "city", "batch_id", "requested_at",
        tag_document(F.col("body"), F.col("location_id"), F.col("city")).alias("document"),
    )


# Reference SQL for DuckDB.
DOCUMENT_NAMES_SQL = """
SELECT location_id, 'weather_' || CAST(location_id AS VARCHAR) || '_' || lower(replace(city, ' ', '_')) || '.json' AS file_name
FROM locations
"""

BRONZE_LATEST_SQL = """
WITH named AS (
  SELECT location_id, city, batch_id, fetched_at,
         'weather_' || CAST(location_id AS VARCHAR) || '_' || lower(replace(city, ' ', '_')) || '.json' AS file_name
  FROM forecast_docs WHERE location_id IS NOT NULL AND city IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY location_id, file_name
                                        ORDER BY batch_id DESC, fetched_at DESC, city DESC) AS rn FROM named)
SELECT location_id, city, file_name, batch_id, fetched_at FROM ranked WHERE rn = 1
"""

STALE_BRONZE_DOCUMENTS_SQL = f"""
WITH cur AS ({BRONZE_LATEST_SQL})
SELECT c.location_id, c.city, c.file_name, c.batch_id,
       CASE WHEN l.location_id IS NULL THEN 'removed' ELSE 'renamed' END AS reason
FROM cur c LEFT JOIN locations l ON l.location_id = c.location_id
WHERE l.location_id IS NULL OR l.city <> c.city
"""

CURRENT_SILVER_ROWS_SQL = """
WITH named AS (
  SELECT *, 'weather_' || CAST(location_id AS VARCHAR) || '_' || lower(replace(city, ' ', '_')) || '.json' AS file_name
  FROM forecast_docs WHERE location_id IS NOT NULL AND city IS NOT NULL),
cur AS (SELECT * FROM named
        QUALIFY row_number() OVER (PARTITION BY location_id, file_name
                                   ORDER BY batch_id DESC, fetched_at DESC, city DESC) = 1)
SELECT location_id, city, daily.time[i] AS weatherdate,
       daily.temperature_2m_max[i] AS temperature_max, daily.temperature_2m_min[i] AS temperature_min,
       daily.precipitation_sum[i] AS precipitation_sum, daily.wind_speed_10m_max[i] AS wind_speed_max, batch_id
FROM cur,
     LATERAL (SELECT unnest(range(1, 1 + greatest(len(daily.time), len(daily.temperature_2m_max),
              len(daily.temperature_2m_min), len(daily.precipitation_sum), len(daily.wind_speed_10m_max)))) AS i)
WHERE daily IS NOT NULL AND daily.time IS NOT NULL AND daily.temperature_2m_max IS NOT NULL
  AND daily.temperature_2m_min IS NOT NULL AND daily.precipitation_sum IS NOT NULL
  AND daily.wind_speed_10m_max IS NOT NULL
"""

RUN_FRESHNESS_SQL = """
WITH last AS (SELECT location_id, max(batch_id) AS last_batch_id FROM forecast_docs
              WHERE location_id IS NOT NULL GROUP BY location_id),
newest AS (SELECT max(batch_id) AS b FROM forecast_docs)
SELECT l.location_id, x.last_batch_id,
       date_diff('hour', strptime(CAST(x.last_batch_id AS VARCHAR), '%Y%m%d%H'),
                 strptime(CAST((SELECT b FROM newest) AS VARCHAR), '%Y%m%d%H')) AS hours_behind
FROM locations l LEFT JOIN last x ON x.location_id = l.location_id
"""
