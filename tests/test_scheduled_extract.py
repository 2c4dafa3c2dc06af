"""The forecast service as a source of runs, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

from meteolake.schemas import LOCATIONS_SCHEMA, MEASURES
from meteolake.streaming.scheduled_extract import scheduled_extract

# Made-up places; 2 and 3 lie at one spot, and the service refuses 4.
PLACES = [(1, "Orvale", "N", "T", 10.5, 20.25), (2, "Fennick", "N", "T", -3.125, 0.1), (3, None, "N", "T", -3.125, 0.1), (4, "Nowhere", "N", "T", 99.0, 0.0)]
RUNS = [2026123012, 2026123018, 2026123100, 2026123106]


def recording_service(folder):
    """Answers with the coordinates, and leaves a file for each call."""

    def fetch(latitude, longitude, start, end):
        with open(os.path.join(folder, f"{start}_{latitude}_{uuid.uuid4().hex}"), "w"):
            pass
        if latitude > 90:
            raise ValueError("out of range")
        days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
        return {"daily": {"time": days} | {m: [v] * len(days) for m, v in zip(MEASURES, [latitude, longitude, 1, 2.5])}}

    return fetch


def expected(runs):
    rows = []
    for run in runs:
        first = dt.datetime.strptime(str(run), "%Y%m%d%H").date()
        rows += [(run, i, city, str(first + dt.timedelta(days=d)), lat, lon, 1.0, 2.5) for i, city, _, _, lat, lon in PLACES[:3] for d in range(2)]
    return Counter(rows)


def silver_rows(silver):
    return Counter((r.batch_id, r.location_id, r.city, r.weatherdate, r.temperature_max, r.temperature_min, r.precipitation_sum, r.wind_speed_max) for r in silver.collect())


def test_a_stream_goes_on_where_it_stopped(spark, scratch_dir):
    calls, root = os.path.join(scratch_dir, "calls"), os.path.join(scratch_dir, "runs")
    os.makedirs(calls)
    places = spark.createDataFrame(PLACES, LOCATIONS_SCHEMA)

    def fetch_until(run):
        return scheduled_extract(spark, places, recording_service(calls), RUNS[0], run, root, days=2, parallelism=2, attempts=1)

    assert silver_rows(fetch_until(RUNS[1]).silver) == expected(RUNS[:2])
    assert len(os.listdir(calls)) == 8
    assert silver_rows(fetch_until(RUNS[1]).silver) == expected(RUNS[:2])
    assert len(os.listdir(calls)) == 8
    result = fetch_until(RUNS[3])
    assert silver_rows(result.silver) == expected(RUNS)
    assert Counter(name.split("_")[0] for name in os.listdir(calls)) == {"2026-12-30": 8, "2026-12-31": 8}
    assert sorted((r.batch_id, r.location_id, r.error) for r in result.failures.collect()) == [(run, 4, "ValueError: out of range") for run in RUNS]

    # The same runs read in batch give the same attempts.
    batch = spark.read.format("forecast_service").options(first_run=RUNS[0], last_run=RUNS[3], days=2).load()
    columns = ["batch_id", "location_id", "http_status", "body", "error"]
    assert Counter(batch.select(columns).collect()) == Counter(result.attempts.select(columns).collect())


def test_no_places(spark, scratch_dir):
    none = spark.createDataFrame([], LOCATIONS_SCHEMA)
    result = scheduled_extract(spark, none, recording_service(scratch_dir), RUNS[0], RUNS[1], os.path.join(scratch_dir, "runs"))
    assert result.silver.collect() == [] and result.failures.collect() == []
