"""Plan checks: the read-side queries stay JVM-side, keep filters and column pruning at
the scan, and never rank the fact table in one task."""

from __future__ import annotations

import contextlib
import datetime as dt
import inspect
import io

import pytest
from pyspark.sql import functions as F

from meteolake.operators.reports import place_daily_facts
from meteolake.plans import tables
from tests.conftest import read_table, sf_dir

READ_QUERIES = [name for name, value in inspect.getmembers(tables, inspect.isfunction)
                if value.__module__ == tables.__name__ and name not in ("read", "assign_fact_ids")]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_QUERIES)
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(tables, name)(spark, sf_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert marker not in text


@pytest.mark.parametrize("name", [n for n in READ_QUERIES if n != "report_day_order"])
def test_no_unpartitioned_window(spark, name):
    text = plan_text(getattr(tables, name)(spark, sf_dir("sf0.001")))
    assert "SinglePartition" not in text


def test_place_filter_reaches_scan(spark):
    folder = sf_dir("sf0.001")
    df = place_daily_facts(read_table(spark, folder, "locations"), read_table(spark, folder, "weather_daily"), 1,
                           dt.date(2026, 6, 1))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(location_id), EqualTo(location_id,1)" in text
    assert "GreaterThanOrEqual(weatherdate" in text


def test_report_reads_only_needed_columns(spark):
    text = plan_text(tables.daily_report(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<location_id:bigint,city:string,state_name:string>" in text
    assert "lat" not in text.split("ReadSchema")[1].split("\n")[0]


def test_per_key_winner_combines_before_the_shuffle(spark):
    from meteolake.operators.facts import insert_if_absent

    folder = sf_dir("sf0.001")
    text = plan_text(insert_if_absent(read_table(spark, folder, "forecast_rows"), read_table(spark, folder, "weather_daily")))
    assert "partial_min(struct(run" in text
    assert "hashpartitioning(location_id" in text


def test_stored_keys_read_only_for_loaded_months(spark, scratch_dir):
    import os
    import uuid

    from meteolake.sources.warehouse import Warehouse

    folder = sf_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), database=f"t_{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    wh.append("weather_daily", read_table(spark, folder, "weather_daily"))
    files = wh.read("weather_daily", months=["2026-06"]).select(F.input_file_name()).distinct().collect()
    assert files and all("weather_month=2026-06/" in file[0] for file in files)
    table = plan_text(spark.table(f"{wh.database}.weather_daily").where("weatherdate = '2026-06-03'"))
    assert "table_version" in table.split("PartitionFilters: [")[1].split("]")[0]


def test_report_rows_are_dealt_out_before_equal_ones_merge(spark):
    """A scan task needn't hold the different rows of its part of the facts."""
    text = plan_text(tables.daily_report(spark, sf_dir("sf0.001")))
    assert "REPARTITION_BY_COL" in text
