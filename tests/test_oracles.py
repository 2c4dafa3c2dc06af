"""Each read-side query against its reference SQL run by DuckDB over the same tables,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest

from meteolake.operators import bronze, constraints, facts, flatten, gaps, raw, register, reports, runlog
from meteolake.plans import tables
from tests.conftest import assert_same_rows, duckdb_result, read_table, sf_dir

CASES = [
    (tables.flatten_daily, flatten.FLATTEN_DAILY_SQL),
    (tables.zip_daily_arrays, flatten.ZIP_DAILY_ARRAYS_SQL),
    (tables.dropped_documents, flatten.DROPPED_DOCUMENTS_SQL),
    (tables.bronze_latest, bronze.BRONZE_LATEST_SQL),
    (tables.current_silver_rows, bronze.CURRENT_SILVER_ROWS_SQL),
    (tables.run_freshness, bronze.RUN_FRESHNESS_SQL),
    (tables.document_names, bronze.DOCUMENT_NAMES_SQL),
    (tables.stale_bronze_documents, bronze.STALE_BRONZE_DOCUMENTS_SQL),
    (tables.fetch_failures, raw.FETCH_FAILURES_SQL),
    (tables.malformed_bodies, raw.MALFORMED_BODIES_SQL),
    (tables.places_to_refetch, raw.PLACES_TO_REFETCH_SQL),
    (tables.daily_report, reports.DAILY_REPORT_SQL),
    (tables.temperature_report, reports.TEMPERATURE_REPORT_SQL),
    (tables.report_day_order, reports.REPORT_DAY_ORDER_SQL),
    (tables.day_labels, reports.DAY_LABELS_SQL),
    (tables.locations_without_facts, reports.LOCATIONS_WITHOUT_FACTS_SQL),
    (tables.same_label_facts, reports.SAME_LABEL_FACTS_SQL),
    (tables.duplicate_locations, reports.DUPLICATE_LOCATIONS_SQL),
    (tables.location_coverage, reports.LOCATION_COVERAGE_SQL),
    (tables.merged_report_rows, reports.MERGED_REPORT_ROWS_SQL),
    (tables.monthly_place_summary, reports.MONTHLY_PLACE_SUMMARY_SQL),
    (tables.coerce_facts, facts.COERCE_SQL),
    (tables.insert_if_absent, facts.INSERT_IF_ABSENT_SQL),
    (tables.latest_forecast_per_day, facts.LATEST_FORECAST_PER_DAY_SQL),
    (tables.discarded_revisions, facts.DISCARDED_REVISIONS_SQL),
    (tables.repeated_silver_rows, facts.REPEATED_SILVER_ROWS_SQL),
    (tables.forecast_lead_error, facts.FORECAST_LEAD_ERROR_SQL),
    (tables.active_cities, facts.ACTIVE_CITIES_SQL),
    (tables.fact_required_violations, constraints.FACT_REQUIRED_VIOLATIONS_SQL),
    (tables.place_required_violations, constraints.PLACE_REQUIRED_VIOLATIONS_SQL),
    (tables.length_violations, constraints.LENGTH_VIOLATIONS_SQL),
    (tables.key_violations, constraints.KEY_VIOLATIONS_SQL),
    (tables.orphan_facts, constraints.ORPHAN_FACTS_SQL),
    (tables.orphan_forecast_rows, constraints.ORPHAN_FORECAST_ROWS_SQL),
    (tables.batch_validation, constraints.BATCH_VALIDATION_SQL),
    (tables.unfinished_runs, runlog.UNFINISHED_RUNS_SQL),
    (tables.run_log_summary, runlog.RUN_LOG_SUMMARY_SQL),
    (tables.backfill_requests, gaps.BACKFILL_REQUESTS_SQL),
    (tables.match_place_requests, register.MATCH_PLACE_REQUESTS_SQL),
    (tables.place_coordinate_checks, register.PLACE_COORDINATE_CHECKS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = sf_dir(scale)
    assert_same_rows(query(spark, folder).collect(), duckdb_result(folder, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_place_daily_facts(spark, scale):
    folder = sf_dir(scale)
    got = reports.place_daily_facts(
        read_table(spark, folder, "locations"), read_table(spark, folder, "weather_daily"), 1, dt.date(2026, 6, 1), 30
    ).collect()
    want = duckdb_result(folder, reports.place_daily_facts_sql(1, dt.date(2026, 6, 1), 30))
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_daily_report_order(spark):
    folder = sf_dir("sf0.01")
    labels = [r.weatherday for r in tables.daily_report(spark, folder).collect()]
    present = [x for x in labels if x is not None]
    assert present == sorted(present)
    assert labels[len(present):] == [None] * (len(labels) - len(present))


def test_approx_city_count_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    got = {r.batch_id: r.cities_estimate for r in tables.approx_active_city_count(spark, folder).collect()}
    exact = dict(duckdb_result(folder, "SELECT batch_id, count(DISTINCT city) FROM forecast_rows GROUP BY 1"))
    assert got.keys() == exact.keys()
    for run, n in exact.items():
        assert abs(got[run] - n) <= 0.05 * n
