"""Bronze documents -> silver rows: align the five parallel daily arrays and unnest them.

One projection with a generator: Catalyst fuses the zip, the unnest and the renames into
one code-generated stage with no shuffle, and Parquet scans read only the nested fields
used (nested schema pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.schemas import DAILY_ARRAYS, DAY_RECORD_TYPE, SILVER_NAMES


def _daily_field(daily: Column, name: str) -> Column:
    return daily.getField(name)


def zip_daily(daily: Column) -> Column:
    """The five arrays of a `daily` struct zipped by position into one array of day
    records. Null when `daily` or any of its arrays is null; otherwise as long as the
    longest array, with nulls where an array is shorter; empty when all are empty."""
    zipped = F.arrays_zip(*[_daily_field(daily, a) for a in DAILY_ARRAYS])
    return zipped.cast(T.ArrayType(DAY_RECORD_TYPE))


def zip_daily_arrays(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per document with its day records in `days` (see :func:`zip_daily`)."""
    keep = ["location_id", "batch_id", "fetched_at"] if keep is None else keep
    return docs.select(*keep, zip_daily(F.col("daily")).alias("days"))


def flatten_days(docs: DataFrame, keep: list[str], daily: Column | None = None) -> DataFrame:
    """One row per document and day position, with the `keep` columns copied and the day
    record renamed to the silver names. Documents whose `daily` or any array is null, or
    whose arrays are all empty, give no row. Values pass unchanged."""
    daily = F.col("daily") if daily is None else daily
    exploded = docs.select(*keep, F.inline(zip_daily(daily)))
    return exploded.select(*keep, *[F.col(a).alias(SILVER_NAMES[a]) for a in DAILY_ARRAYS])


def flatten_daily(docs: DataFrame) -> DataFrame:
    """The seven silver columns of every document and day."""
    return flatten_days(docs, ["location_id", "city"])


def transform_documents(docs: DataFrame) -> DataFrame:
    """The eight silver columns (seven plus the fetch run) of every document and day."""
    rows = flatten_days(docs, ["location_id", "city", "batch_id"])
    return rows.select("location_id", "city", *[SILVER_NAMES[a] for a in DAILY_ARRAYS], "batch_id")


def drop_reason(daily: Column) -> Column:
    """Why a document gives no silver rows: 'no_daily', 'null_array' or 'empty'; null when
    it gives at least one row."""
    arrays = [_daily_field(daily, a) for a in DAILY_ARRAYS]
    any_null = F.lit(False)
    for a in arrays:
        any_null = any_null | a.isNull()
    all_empty = F.lit(True)
    for a in arrays:
        all_empty = all_empty & (F.size(a) == 0)
    return (
        F.when(daily.isNull(), F.lit("no_daily"))
        .when(any_null, F.lit("null_array"))
        .when(all_empty, F.lit("empty"))
    )


def dropped_documents(docs: DataFrame) -> DataFrame:
    """Documents the flatten step turns into no rows, with the reason."""
    reason = drop_reason(F.col("daily"))
    return docs.select("location_id", "city", "batch_id", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Reference SQL for DuckDB over the stored documents, used as an independent check.
FLATTEN_DAILY_SQL = """
SELECT location_id, city, daily.time[i] AS weatherdate,
       daily.temperature_2m_max[i] AS temperature_max, daily.temperature_2m_min[i] AS temperature_min,
       daily.precipitation_sum[i] AS precipitation_sum, daily.wind_speed_10m_max[i] AS wind_speed_max
FROM forecast_docs,
     LATERAL (SELECT unnest(range(1, 1 + greatest(len(daily.time), len(daily.temperature_2m_max),
              len(daily.temperature_2m_min), len(daily.precipitation_sum), len(daily.wind_speed_10m_max)))) AS i)
WHERE daily IS NOT NULL AND daily.time IS NOT NULL AND daily.temperature_2m_max IS NOT NULL
  AND daily.temperature_2m_min IS NOT NULL AND daily.precipitation_sum IS NOT NULL
  AND daily.wind_speed_10m_max IS NOT NULL
"""

DROPPED_DOCUMENTS_SQL = """
SELECT location_id, city, batch_id, fetched_at,
       CASE WHEN daily IS NULL THEN 'no_daily'
            WHEN daily.time IS NULL OR daily.temperature_2m_max IS NULL OR daily.temperature_2m_min IS NULL
                 OR daily.precipitation_sum IS NULL OR daily.wind_speed_10m_max IS NULL THEN 'null_array'
            ELSE 'empty' END AS reason
FROM forecast_docs
WHERE daily IS NULL
   OR daily.time IS NULL OR daily.temperature_2m_max IS NULL OR daily.temperature_2m_min IS NULL
   OR daily.precipitation_sum IS NULL OR daily.wind_speed_10m_max IS NULL
   OR (len(daily.time) = 0 AND len(daily.temperature_2m_max) = 0 AND len(daily.temperature_2m_min) = 0
       AND len(daily.precipitation_sum) = 0 AND len(daily.wind_speed_10m_max) = 0)
"""

ZIP_DAILY_ARRAYS_SQL = """
SELECT location_id, batch_id, fetched_at,
       CASE WHEN daily IS NULL OR daily.time IS NULL OR daily.temperature_2m_max IS NULL
                 OR daily.temperature_2m_min IS NULL OR daily.precipitation_sum IS NULL
                 OR daily.wind_speed_10m_max IS NULL THEN NULL
            ELSE list_transform(range(1, 1 + greatest(len(daily.time), len(daily.temperature_2m_max),
                     len(daily.temperature_2m_min), len(daily.precipitation_sum), len(daily.wind_speed_10m_max))),
                   lambda i: {'time': daily.time[i], 'temperature_2m_max': daily.temperature_2m_max[i],
                         'temperature_2m_min': daily.temperature_2m_min[i], 'precipitation_sum': daily.precipitation_sum[i],
                         'wind_speed_10m_max': daily.wind_speed_10m_max[i]}) END AS days
FROM forecast_docs
"""
