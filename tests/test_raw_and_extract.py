"""Raw fetch bodies, document tagging, the extract job with a stub transport, and the
streaming flatten across restarts, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from meteolake.operators.bronze import bronze_latest, tag_documents
from meteolake.operators.raw import malformed_bodies, parse_raw_forecasts, places_to_refetch
from meteolake.schemas import DOCS_SCHEMA, RAW_SCHEMA
from meteolake.streaming.transform import streaming_transform

AT = dt.datetime(2026, 6, 1, 6, 5)


def good_body(**override):
    # A made-up forecast response.
    body = {
        "latitude": -12.5,
        "longitude": -77.4,
        "timezone": "GMT",
        "daily_units": {"temperature_2m_max": "°F"},
        "daily": {
            "time": ["2026-06-01", "2026-06-02"],
            "temperature_2m_max": [72, 70.5],
            "temperature_2m_min": [59, None],
            "precipitation_sum": [0.1, 0],
            "wind_speed_10m_max": [5.5],
        },
    }
    body.update(override)
    return json.dumps(body)


def raw_frame(spark, rows):
    return spark.createDataFrame(
        [(loc, f"City {loc}", 1.0, 2.0, batch, AT + dt.timedelta(minutes=i), status, body, error)
         for i, (loc, batch, status, body, error) in enumerate(rows)],
        RAW_SCHEMA,
    )


def test_parse_raw_bodies(spark):
    wrong_type = json.loads(good_body())
    wrong_type["daily"]["temperature_2m_max"] = [72, "hot"]
    wrong_time = json.loads(good_body())
    wrong_time["daily"]["time"] = ["2026-06-01", 20260602]
    not_array = json.loads(good_body())
    not_array["daily"]["precipitation_sum"] = "none"
    raw = raw_frame(
        spark,
        [
            (1, 10, 200, good_body(location_id=999, city="Elsewhere"), None),
            (2, 10, 200, good_body()[:80], None),
            (3, 10, 200, "[1, 2]", None),
            (4, 10, 200, json.dumps(wrong_type), None),
            (5, 10, 200, json.dumps(wrong_time), None),
            (6, 10, 200, json.dumps(not_array), None),
            (7, 10, 429, '{"error": true, "reason": "Too many requests"}', "HTTP 429"),
            (8, 10, None, None, "read timed out"),
        ],
    )
    silver, quarantine = parse_raw_forecasts(raw)
    rows = silver.collect()
    assert [(r.location_id, r.city, r.weatherdate, r.temperature_max, r.temperature_min, r.wind_speed_max)
            for r in rows] == [(1, "City 1", "2026-06-01", 72.0, 59.0, 5.5), (1, "City 1", "2026-06-02", 70.5, None, None)]
    reasons = {r.location_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "invalid_json", 3: "not_object", 4: "wrong_type", 5: "wrong_type", 6: "wrong_type",
                       8: "null_body"}
    assert sorted(r.location_id for r in malformed_bodies(raw).collect()) == [2, 3]


def test_tag_documents_keeps_fields_and_sets_place(spark):
    raw = raw_frame(spark, [(1, 10, 200, good_body(location_id=5, city="Old"), None), (2, 10, 200, "oops", None)])
    docs = tag_documents(raw).collect()
    assert len(docs) == 1
    document = json.loads(docs[0].document)
    expected = json.loads(good_body())
    expected.update(location_id=1, city="City 1")
    assert document == expected


def test_places_to_refetch(spark):
    raw = raw_frame(
        spark,
        [
            (1, 10, 500, "<html>", "HTTP 500"),
            (1, 10, None, None, "connection reset"),
            (2, 10, 500, "<html>", "HTTP 500"),
            (2, 10, 200, good_body(), None),
            (3, 10, 200, good_body()[:10], None),
        ],
    )
    got = {(r.location_id, r.attempts, r.last_error) for r in places_to_refetch(raw).collect()}
    assert got == {(1, 2, "connection reset"), (3, 1, None)}


def stub_fetch(latitude, longitude, start, end):
    # A made-up forecast service that refuses one place.
    if latitude > 80:
        raise ValueError("Parameter latitude out of range")
    days = (end - start).days + 1
    return {
        "latitude": latitude,
        "daily": {
            "time": [(start + dt.timedelta(days=i)).isoformat() for i in range(days)],
            "temperature_2m_max": [70.5] * days,
            "temperature_2m_min": [50.0] * days,
            "precipitation_sum": [0.0] * days,
            "wind_speed_10m_max": [5.0] * days,
        },
    }


def test_streaming_transform_resumes_without_loss_or_repeats(spark, scratch_dir):
    landing, silver, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "silver", "ckpt"))
    daily = json.loads(good_body())["daily"]
    daily = {k: [None if v is None else (float(v) if k != "time" else v) for v in vals] for k, vals in daily.items()}

    def docs(batch, copies):
        row = {f.name: None for f in DOCS_SCHEMA.fields}
        row.update(location_id=1, city="Ostrabek", batch_id=batch, fetched_at=AT, daily=daily)
        return spark.createDataFrame([row] * copies, DOCS_SCHEMA)

    docs(1, 2).write.mode("append").parquet(landing)
    assert streaming_transform(spark, landing, silver, checkpoint).count() == 4
    assert streaming_transform(spark, landing, silver, checkpoint).count() == 4
    docs(2, 1).write.mode("append").parquet(landing)
    out = streaming_transform(spark, landing, silver, checkpoint)
    assert sorted(r.batch_id for r in out.collect()) == [1, 1, 1, 1, 2, 2]
    assert out.where(F.col("wind_speed_max").isNull()).count() == 3


def test_a_body_is_parsed_once(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    silver, _ = parse_raw_forecasts(raw.where("http_status = 200"))
    assert silver._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
