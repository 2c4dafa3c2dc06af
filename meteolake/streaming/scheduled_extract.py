"""Fetch the forecasts of all places at each due run, as a stream that can be stopped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators.raw import fetch_failures, parse_raw_forecasts
from meteolake.schemas import RAW_SCHEMA
from meteolake.sources.files import replace_output
from meteolake.sources.forecast_service import PLACE_COLUMNS, forecast_service
from meteolake.sources.transport import Fetch, with_retry, with_timeout


@dataclass
class ScheduledExtract:
    """All attempts stored so far, the silver rows of the good ones, and the failed ones."""

    attempts: DataFrame
    silver: DataFrame
    failures: DataFrame


def scheduled_extract(
    spark: SparkSession,
    locations: DataFrame,
    fetch: Fetch,
    first_run: int,
    last_run: int,
    root: str,
    hours: int = 6,
    days: int = 7,
    parallelism: int = 8,
    attempts: int = 3,
    timeout_seconds: float = 60.0,
) -> ScheduledExtract:
    """Fetch every run due from `first_run` to `last_run` (yyyymmddhh) that is not finished yet,
    then stop. Everything is kept under `root`: the attempts, the checkpoint that names the next
    run, and the places as they were at each start.

    Call it again with a later `last_run` to go on. A run that was stopped midway is fetched
    anew, as a whole and for the places registered then; its earlier answers don't appear.
    `parallelism` is the number of tasks, and so of calls at a time, that one run is split into."""
    root = root.rstrip("/")
    places = replace_output(locations.select(*PLACE_COLUMNS).repartition(parallelism), f"{root}/places")
    guarded = with_retry(with_timeout(fetch, timeout_seconds), attempts)
    spark.dataSource.register(forecast_service(guarded, places.inputFiles()))
    runs = spark.readStream.format("forecast_service").options(first_run=first_run, last_run=last_run, hours=hours, days=days).load()
    stream = runs.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    stream.start(f"{root}/attempts").awaitTermination()
    stored = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/attempts")
    silver, _ = parse_raw_forecasts(stored.where("http_status = 200"))
    return ScheduledExtract(stored, silver, fetch_failures(stored))
