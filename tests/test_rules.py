"""Small hand-written cases: complete JSON, day text, city counts, ids, restarts of a fetch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.functions import parse_day
from meteolake.functions.json import is_json_object
from meteolake.operators.facts import approx_active_city_count, forecast_lead_error
from meteolake.operators.ids import assign_consecutive_ids
from meteolake.schemas import SILVER_SCHEMA
from tests.test_plans import plan_text


def test_only_complete_json_objects_are_valid(spark):
    good = ['{"a":1}', ' {"a":[1]} \n', "{}"]
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1}]', "[1]", "null", "", None, '{"a":1},{"b":2}', '{"a":1', '{"a":1}],[1']
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    found = [r[0] for r in rows.select(is_json_object(F.col("body")).alias("ok")).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_day_text_is_read_to_its_end(spark):
    rows = spark.createDataFrame([("2026-06-03\n",), ("2026-06-03",), ("2026-02-30",)], "day string")
    assert [r[0] for r in rows.select(parse_day(F.col("day")).alias("d")).collect()] == [None, dt.datetime(2026, 6, 3), None]


def test_city_counts_of_small_and_large_runs(spark):
    rows = spark.range(150_000).selectExpr("3L as batch_id", "concat('c', id) as city")
    few = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b"), (2, "b"), (2, None)], "batch_id long, city string")
    counts = approx_active_city_count(rows.union(few))
    found = {r.batch_id: r.cities_estimate for r in counts.collect()}
    assert (found[1], found[2]) == (0, 2) and found[3] == pytest.approx(150_000, rel=0.05)


def test_lead_error_compares_earlier_runs_with_the_final_one(spark):
    runs = [(2026060100, 50.0), (2026060200, 56.0), (2026060300, 60.0), (2026060500, 61.0)]
    rows = [(1, "x", "2026-06-03", high, 1.0, 0.0, 1.0, run) for run, high in runs]
    found = forecast_lead_error(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()
    assert {r.lead_days: (r.forecasts, r.max_abs_error) for r in found} == {2: (1, 11), 1: (1, 5), 0: (1, 1)}


def test_ids_follow_the_order_of_all_columns(spark):
    rows = spark.range(500).selectExpr("id * 7 % 500 as a", "id").repartition(6)
    found = assign_consecutive_ids(rows, ["a"], 11, "n").collect()
    assert sorted((r.a, r.n) for r in found) == [(i, i + 11) for i in range(500)]


def test_numbered_rows_stay_in_their_partitions(spark):
    numbered = assign_consecutive_ids(spark.createDataFrame([(3,), (1,), (None,)], "a long"), ["a"], 5, "n")
    assert sorted((r.n, r.a) for r in numbered.collect()) == [(5, None), (6, 1), (7, 3)]
    assert "BroadcastHashJoin" in plan_text(numbered) and "SortMergeJoin" not in plan_text(numbered)
