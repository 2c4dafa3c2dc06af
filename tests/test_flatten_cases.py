"""Hand cases of the flatten, coercion and report rules on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from meteolake.functions import day_label, parse_day, round_to_int
from meteolake.operators.flatten import dropped_documents, flatten_daily, transform_documents
from meteolake.operators.reports import daily_report, report_day_order
from meteolake.schemas import DOCS_SCHEMA, FACTS_SCHEMA, LOCATIONS_SCHEMA

# A made-up document covering a rounding tie, a negative value, a year boundary and an
# unused field.
DOCUMENT = {
    "location_id": 1,
    "city": "Marlwick",
    "timezone": "GMT",
    "daily": {
        "time": ["2026-12-31", "2027-01-01"],
        "temperature_2m_max": [32.5, 41.9],
        "temperature_2m_min": [-2.5, 20.4],
        "precipitation_sum": [0.0, 1.3],
        "wind_speed_10m_max": [10.5, 7.2],
    },
}

# Made-up places for the test.
SEED = [
    (1, "Marlwick", "Velmark", "Quoria", -12.5, 143.25),
    (2, "Brackmoor", "Velmark", "Quoria", -13.75, 144.5),
]


def docs_frame(spark, daily):
    row = {f.name: None for f in DOCS_SCHEMA.fields}
    row.update(location_id=1, city="Marlwick", batch_id=2026123100, fetched_at=dt.datetime(2026, 12, 31, 0, 5))
    row["daily"] = daily
    return spark.createDataFrame([row], DOCS_SCHEMA)


def test_one_document_end_to_end(spark):
    silver = flatten_daily(docs_frame(spark, DOCUMENT["daily"]))
    typed = silver.select(
        "location_id",
        parse_day(F.col("weatherdate")).alias("weatherdate"),
        round_to_int(F.col("temperature_max")).alias("temperature_max"),
        round_to_int(F.col("temperature_min")).alias("temperature_min"),
        "precipitation_sum",
        round_to_int(F.col("wind_speed_max")).alias("wind_speed_max"),
    )
    facts = typed.select(F.monotonically_increasing_id().alias("weather_id"), "*", F.lit(None).cast("timestamp_ntz").alias("created_at"))
    locations = spark.createDataFrame(SEED, LOCATIONS_SCHEMA)
    report = [tuple(r) for r in daily_report(locations, facts).collect()]
    assert report == [
        ("Marlwick", "Velmark", "01-01-2027", 42, 20, 1.3, 7),
        ("Marlwick", "Velmark", "12-31-2026", 33, -3, 0.0, 11),
        ("Brackmoor", "Velmark", None, None, None, None, None),
    ]
    order = {r.weatherday: r.position for r in report_day_order(locations, facts).collect()}
    assert order == {"01-01-2027": 1, "12-31-2026": 2, None: 3}


def with_wind(wind):
    daily = dict(DOCUMENT["daily"])
    daily["wind_speed_10m_max"] = wind
    return daily


@pytest.mark.parametrize(
    "daily,rows,reason",
    [
        (with_wind([10.5]), 2, None),
        (with_wind([]), 2, None),
        (with_wind(None), 0, "null_array"),
        ({k: [] for k in DOCUMENT["daily"]}, 0, "empty"),
        (None, 0, "no_daily"),
    ],
)
def test_short_missing_and_empty_arrays(spark, daily, rows, reason):
    docs = docs_frame(spark, daily)
    out = flatten_daily(docs).collect()
    assert len(out) == rows
    if rows:
        assert out[1].wind_speed_max is None
    dropped = [r.reason for r in dropped_documents(docs).collect()]
    assert dropped == ([reason] if reason else [])


def test_null_precipitation_stays_double(spark):
    daily = dict(DOCUMENT["daily"])
    daily["precipitation_sum"] = [None, None]
    out = transform_documents(docs_frame(spark, daily))
    assert dict(out.dtypes)["precipitation_sum"] == "double"
    assert [r.precipitation_sum for r in out.collect()] == [None, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-06-03", dt.datetime(2026, 6, 3)),
        ("2026-06-03 14:30:00", dt.datetime(2026, 6, 3, 14, 30)),
        ("2026-02-30", None),
        ("31/12/2026", None),
        ("", None),
        ("n/a", None),
        ("2026-1-05", None),
        ("2026-01-05 24:00:00", None),
        (None, None),
    ],
)
def test_parse_day(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "value,expected", [(72.5, 73), (-2.5, -3), (59.9, 60), (0.5, 1), (-0.5, -1), (3e12, None), (float("nan"), None), (None, None)]
)
def test_round_half_away_from_zero(spark, value, expected):
    got = spark.createDataFrame([(value,)], "v double").select(round_to_int(F.col("v"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_day_label_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),), (dt.datetime(2027, 1, 1, 0, 0),)], "t timestamp_ntz")
        assert [r[0] for r in df.select(day_label(F.col("t"))).collect()] == ["03-08-2026", "01-01-2027"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_same_named_places_merge_in_report(spark):
    locations = spark.createDataFrame(SEED + [(3, "Brackmoor", "Velmark", "Quoria", -13.7, 144.5)], LOCATIONS_SCHEMA)
    facts = spark.createDataFrame([], FACTS_SCHEMA)
    rows = daily_report(locations, facts).collect()
    assert sorted(r.city for r in rows) == ["Brackmoor", "Marlwick"]
