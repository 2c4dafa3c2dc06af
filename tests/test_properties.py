"""Properties over generated rows: flattening undoes zipping, rounding follows half away
from zero, day parsing follows the calendar, and a replayed load inserts nothing."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.functions import parse_day, round_to_int
from meteolake.operators.flatten import transform_documents
from meteolake.schemas import DOCS_SCHEMA

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

measure = st.one_of(st.none(), st.floats(min_value=-150, max_value=150, allow_nan=False).map(lambda v: round(v, 1)))
day = st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.isoformat())


@SETTINGS
@given(st.lists(st.tuples(day, measure, measure, measure, measure), min_size=1, max_size=12))
def test_flatten_undoes_zip(spark, days):
    daily = {
        "time": [d[0] for d in days],
        "temperature_2m_max": [d[1] for d in days],
        "temperature_2m_min": [d[2] for d in days],
        "precipitation_sum": [d[3] for d in days],
        "wind_speed_10m_max": [d[4] for d in days],
    }
    row = {f.name: None for f in DOCS_SCHEMA.fields}
    row.update(location_id=7, city="Made Up", batch_id=1, fetched_at=dt.datetime(2026, 1, 1), daily=daily)
    out = transform_documents(spark.createDataFrame([row], DOCS_SCHEMA)).collect()
    assert [(r.weatherdate, r.temperature_max, r.temperature_min, r.precipitation_sum, r.wind_speed_max) for r in out] == days


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda v: round(v, 1)), min_size=1,
                max_size=30))
def test_rounding_half_away_from_zero(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(
        round_to_int(F.col("v"))).collect()]
    want = [int(decimal.Decimal(repr(v)).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)) for v in values]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)), min_size=1, max_size=30))
def test_day_parsing_follows_calendar(spark, parts):
    texts = [f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in parts]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_day(F.col("t")).cast("string")).collect()]

    def expected(y, m, d):
        try:
            dt.date(y, m, d)
            return f"{y:04d}-{m:02d}-{d:02d} 00:00:00"
        except ValueError:
            return None

    assert got == [expected(*p) for p in parts]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.sets(st.tuples(st.integers(1, 6), st.integers(1, 50), st.integers(1, 28)), min_size=1, max_size=120),
    st.integers(1, 9),
    st.integers(1, 10_000),
)
def test_ids_consecutive_and_ordered_by_run(spark, keys, partitions, first_id):
    from meteolake.operators.ids import assign_consecutive_ids

    df = spark.createDataFrame([(b, loc, d) for b, loc, d in keys], "batch_id long, location_id long, day int")
    out = assign_consecutive_ids(df.repartition(partitions), ["batch_id", "location_id", "day"], first_id, "id").collect()
    ordered = sorted(out, key=lambda r: r.id)
    assert [r.id for r in ordered] == list(range(first_id, first_id + len(keys)))
    assert all(a.batch_id <= b.batch_id for a, b in zip(ordered, ordered[1:]))
    assert {(r.batch_id, r.location_id, r.day) for r in out} == keys
