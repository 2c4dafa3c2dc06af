"""Repairing the stored facts, loading files of single places, and rebuilding all facts."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from meteolake.plans.repair import repair_weather_daily
from meteolake.schemas import FACTS_SCHEMA, LOCATIONS_SCHEMA, RAW_SCHEMA
from meteolake.sources.warehouse import Warehouse

# Made-up places; 4 and 7 repeat place 2, and 5 differs from it by a space.
PLACES = [(1, "Orvale", "Nord", "Tarn", 10.5, 20.25), *[(i, "Fennick", "Nord", "Tarn", float("nan"), 3.0) for i in (2, 4, 7)], (5, "Fennick ", "Nord", "Tarn", float("nan"), 3.0)]
NOON, MIDNIGHT, JUNE = dt.datetime(2026, 5, 1, 12), dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)


@pytest.fixture()
def wh(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"), database=f"r_{uuid.uuid4().hex[:8]}")
    warehouse.create_tables()
    warehouse.append("locations", spark.createDataFrame(PLACES, LOCATIONS_SCHEMA))
    return warehouse


def put_facts(spark, wh, facts):
    """Facts (id, place, time); the high temperature is the id, to follow each fact."""
    rows = [(i, place, time, i, 0, float("nan"), 0, None) for i, place, time in facts]
    wh.append("weather_daily", spark.createDataFrame(rows, FACTS_SCHEMA))


def facts_of(wh):
    return sorted((r.weather_id, r.location_id, r.weatherdate, r.temperature_max) for r in wh.read("weather_daily").collect())


FACTS = [(1, 7, MIDNIGHT), (2, 2, MIDNIGHT), (3, 4, NOON), (4, 99, MIDNIGHT), (5, 1, JUNE), (6, 5, MIDNIGHT), (7, 1, dt.datetime(2026, 7, 1)), (8, 1, JUNE)]
REPAIRED = [(1, 2, MIDNIGHT, 1), (3, 2, NOON, 3), (5, 1, JUNE, 5), (6, 5, MIDNIGHT, 6), (7, 1, dt.datetime(2026, 7, 1), 7)]


def test_repair(spark, wh):
    put_facts(spark, wh, FACTS)
    july = wh.read("weather_daily", months=["2026-07"]).inputFiles()
    result = repair_weather_daily(wh)
    assert (result.merged_places, result.moved_facts, result.removed_facts) == (2, 2, 3)
    assert facts_of(wh) == REPAIRED
    assert sorted(r.location_id for r in wh.read("locations").collect()) == [1, 2, 5]
    assert sorted((r.location_id, r.survivor_id) for r in wh.read("merged_locations").collect()) == [(4, 2), (7, 2)]
    removed = sorted((r.weather_id, r.location_id, r.reason) for r in spark.table(f"{wh.database}.removed_facts").collect())
    assert removed == [(2, 2, "repeated_key"), (4, 99, "unknown_place"), (8, 1, "repeated_key")]
    assert set(july) <= set(wh.read("weather_daily", months=["2026-07"]).inputFiles())

    again = repair_weather_daily(wh)
    assert (again.merged_places, again.moved_facts, again.removed_facts) == (0, 0, 0)
    assert facts_of(wh) == REPAIRED and wh.read("removed_facts").count() == 3


def test_a_repair_that_stops_changes_nothing(spark, wh, monkeypatch):
    put_facts(spark, wh, FACTS)
    before, write = facts_of(wh), Warehouse.write_version

    def stop_at_facts(self, table, rows):
        if table == "weather_daily":
            raise KeyboardInterrupt
        return write(self, table, rows)

    monkeypatch.setattr(Warehouse, "write_version", stop_at_facts)
    with pytest.raises(KeyboardInterrupt):
        repair_weather_daily(wh)
    monkeypatch.undo()
    assert facts_of(wh) == before and wh.read("locations").count() == 5 and wh.read("merged_locations").count() == 0
    repair_weather_daily(wh)
    assert facts_of(wh) == REPAIRED


def document(place, days, highs=None, **more):
    measures = {m: [1.0] * len(days) for m in ("temperature_2m_min", "precipitation_sum", "wind_speed_10m_max")}
    return {"location_id": place, "city": "x", "daily": {"time": days, "temperature_2m_max": highs or [70.5] * len(days), **measures}, **more}


def fetches(spark):
    bodies = [
        (1, 2, document(1, ["2026-05-01"], [50])), (1, 1, document(99, ["2026-05-01", "2026-05-02"], [40.5, 41])), (1, 1, document(1, ["2026-05-01"], [60])),
        (2, 1, document(2, ["2026-05-01", "x"])), (2, 3, document(2, ["2026-05-01"], [30])), (99, 1, document(1, ["2026-05-01"])), (2, 1, {"daily": {"time": []}}),
    ]
    rows = [(place, "x", 0.0, 0.0, run, MIDNIGHT, 200, json.dumps(body), None) for place, run, body in bodies]
    rows += [(1, "x", 0.0, 0.0, 1, MIDNIGHT, 500, json.dumps(document(1, ["2026-05-09"])), None), (1, "x", 0.0, 0.0, 1, MIDNIGHT, None, None, "reset"), (1, "x", 0.0, 0.0, 1, MIDNIGHT, 200, "<html>", None)]
    return spark.createDataFrame(rows, RAW_SCHEMA)
