"""Load, seed, upsert and JDBC jobs on small rows built here, plus the batch load on the
test tables against its reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from meteolake.operators.reports import daily_report
from meteolake.operators.runlog import unfinished_runs
from meteolake.plans.seed import seed_locations
from meteolake.plans.upsert import upsert_weather_daily
from meteolake.schemas import LOCATIONS_SCHEMA, SILVER_SCHEMA
from meteolake.sources.warehouse import Warehouse
from meteolake.streaming.ingest import _load_epoch, incremental_ingest, late_rows

LOAD_TIME = dt.datetime(2027, 1, 2, 6, 0)

# Made-up places and forecast rows for the load rules.
PLACES = [
    (1, "Marlwick", "Velmark", "Quoria", 41.2507, -70.3311),
    (2, "Brackmoor", "Velmark", "Quoria", 41.9016, -71.0452),
]


def silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def warehouse(spark, root):
    wh = Warehouse(spark, os.path.join(root, "wh"), database=f"t_{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    wh.append("locations", spark.createDataFrame(PLACES, LOCATIONS_SCHEMA))
    return wh


def row(loc, day, tmax, batch, tmin=50.0, precip=0.0, wind=5.0, city="Marlwick"):
    return (loc, city, day, tmax, tmin, precip, wind, batch)


def test_seed_locations_rules(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir)
    # Made-up submissions: a complete one, one with trailing spaces past the limit, one
    # too long, one incomplete, and a repeat of a registered place.
    requests = spark.createDataFrame(
        [
            (10, "Stonemere", "Velmark", "Quoria", -21.125, 95.5),
            (11, "Annaholme" + " " * 60, "Velmark", "Quoria", -20.0, 96.75),
            (12, "X" * 51, "Velmark", "Quoria", 1.0, 1.0),
            (13, None, "Velmark", "Quoria", 1.0, 1.0),
            (14, "Marlwick", "Velmark", "Quoria", 41.2507, -70.3311),
        ],
        "request_no long, city string, state_name string, country string, lat double, long double",
    )
    result = seed_locations(spark, requests, wh)
    accepted = {r.request_no: (r.location_id, r.city) for r in result.accepted.collect()}
    assert accepted == {10: (3, "Stonemere"), 11: (4, "Annaholme" + " " * 41), 14: (5, "Marlwick")}
    rejected = sorted((r.request_no, r.column_name, r.reason) for r in result.rejected.collect())
    assert rejected == [(12, "city", "too_long"), (13, "city", "missing")]
    assert wh.read("locations").count() == 5


def test_create_tables_keeps_existing_rows(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir)
    wh.create_tables()
    wh.create_tables()
    assert wh.read("locations").count() == 2
    assert spark.catalog.tableExists(f"{wh.database}.weather_daily")


def test_reset_empties_the_tables(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir)
    qualified = f"{wh.database}.locations"
    assert spark.table(qualified).count() == 2
    wh.create_tables(reset=True)
    assert spark.table(qualified).count() == 0 and wh.read("locations").count() == 0
    assert wh.next_id("locations") == 3


def test_a_stop_after_reserving_ids_repeats_none(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir)
    assert wh.reserve_ids("locations", 5) == 3
    assert Warehouse(spark, wh.root, wh.database).next_id("locations") == 8


def test_a_replayed_arrival_keeps_a_refused_run_out(spark, scratch_dir):
    wh, pending = warehouse(spark, scratch_dir), os.path.join(scratch_dir, "pending")
    arrivals = [[row(99, "2026-03-01", 1.0, 1), row(1, "2026-03-01", 1.0, 1)], [row(1, "2026-03-02", 2.0, 1), row(1, "2026-03-03", 3.0, 2)]]
    for epoch in (0, 0, 1, 1):
        _load_epoch(spark, silver(spark, arrivals[epoch]), epoch, wh, pending, LOAD_TIME)
    assert wh.read("weather_daily").count() == 0


def test_rows_after_their_run_are_kept_and_not_loaded(spark, scratch_dir):
    """Run 1 is refused and run 2 loaded; then a good row of each comes, and run 3 goes on."""
    wh, state = warehouse(spark, scratch_dir), os.path.join(scratch_dir, "state")
    arrivals = [
        [row(99, "2026-03-01", 1.0, 1), row(1, "2026-03-02", 2.0, 2), row(1, "2026-03-03", 3.0, 3)],
        [row(1, "2026-03-04", 4.0, 1), row(1, "2026-03-05", 5.0, 2), row(1, "2026-03-06", 6.0, 3), row(1, "2026-03-07", 7.0, 4)],
    ]
    for epoch in (0, 0, 1, 1):
        _load_epoch(spark, silver(spark, arrivals[epoch]), epoch, wh, state, LOAD_TIME)
    assert sorted(r.temperature_max for r in wh.read("weather_daily").collect()) == [2, 3, 6]
    assert sorted((r.batch_id, r.weatherdate) for r in late_rows(spark, state).collect()) == [(1, "2026-03-04"), (2, "2026-03-05")]
