"""The read-only reports and audits run over a folder of Parquet tables
(`<folder>/<table>.parquet`), each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import bronze, constraints, facts, flatten, gaps, raw, register, reports, runlog
from meteolake.sources.files import read_table


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return read_table(spark, folder, name)


def flatten_daily(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_daily(read(spark, folder, "forecast_docs"))


def zip_daily_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.zip_daily_arrays(read(spark, folder, "forecast_docs"))


def dropped_documents(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.dropped_documents(read(spark, folder, "forecast_docs"))


def bronze_latest(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.bronze_latest(read(spark, folder, "forecast_docs"))


def current_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.current_silver_rows(read(spark, folder, "forecast_docs"))


def run_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.run_freshness(read(spark, folder, "forecast_docs"), read(spark, folder, "locations"))


def tag_documents(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.tag_documents(read(spark, folder, "forecast_raw"))


def document_names(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.document_names(read(spark, folder, "locations"))


def stale_bronze_documents(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.stale_bronze_documents(read(spark, folder, "forecast_docs"), read(spark, folder, "locations"))


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    return raw.fetch_failures(read(spark, folder, "forecast_raw"))


def malformed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return raw.malformed_bodies(read(spark, folder, "forecast_raw"))


def places_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    return raw.places_to_refetch(read(spark, folder, "forecast_raw"))


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_report(read(spark, folder, "locations"), read(spark, folder, "weather_daily"))


def temperature_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.temperature_report(read(spark, folder, "locations"), read(spark, folder, "weather_daily"))


def report_day_order(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_day_order(read(spark, folder, "locations"), read(spark, folder, "weather_daily"))


def day_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.day_labels(read(spark, folder, "weather_daily"))


def locations_without_facts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.locations_without_facts(read(spark, folder, "locations"), read(spark, folder, "weather_daily"))


def same_label_facts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.same_label_facts(read(spark, folder, "weather_daily"))


def duplicate_locations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_locations(read(spark, folder, "locations"))


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_coverage(read(spark, folder, "locations"), read(spark, folder, "weather_daily"))


def monthly_place_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_place_summary(read(spark, folder, "locations"), read(spark, folder, "weather_daily"))


def merged_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merged_report_rows(read(spark, folder, "locations"), read(spark, folder, "weather_daily"))


def coerce_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.coerce_facts(read(spark, folder, "forecast_rows"))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    return facts.insert_if_absent(read(spark, folder, "forecast_rows"), read(spark, folder, "weather_daily"))


def latest_forecast_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return facts.latest_forecast_per_day(read(spark, folder, "forecast_rows"))


def discarded_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return facts.discarded_revisions(read(spark, folder, "forecast_rows"))


def forecast_lead_error(spark: SparkSession, folder: str) -> DataFrame:
    return facts.forecast_lead_error(read(spark, folder, "forecast_rows"))


def repeated_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    return facts.repeated_silver_rows(read(spark, folder, "forecast_rows"))


def active_cities(spark: SparkSession, folder: str) -> DataFrame:
    return facts.active_cities(read(spark, folder, "forecast_rows"))


def approx_active_city_count(spark: SparkSession, folder: str) -> DataFrame:
    return facts.approx_active_city_count(read(spark, folder, "forecast_rows"))


def fact_required_violations(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.fact_required_violations(read(spark, folder, "forecast_rows"))


def place_required_violations(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.place_required_violations(read(spark, folder, "place_requests"))


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.length_violations(read(spark, folder, "place_requests"))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.key_violations(read(spark, folder, "weather_daily"))


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.orphan_facts(read(spark, folder, "weather_daily"), read(spark, folder, "locations"))


def orphan_forecast_rows(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.orphan_forecast_rows(read(spark, folder, "forecast_rows"), read(spark, folder, "locations"))


def batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.batch_validation(read(spark, folder, "forecast_rows"), read(spark, folder, "locations"))


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.unfinished_runs(read(spark, folder, "etl_run_log"))


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.run_log_summary(read(spark, folder, "etl_run_log"))


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.backfill_requests(read(spark, folder, "weather_daily"), read(spark, folder, "locations"))


def match_place_requests(spark: SparkSession, folder: str) -> DataFrame:
    return register.match_place_requests(read(spark, folder, "place_requests"), read(spark, folder, "locations"))


def place_coordinate_checks(spark: SparkSession, folder: str) -> DataFrame:
    return register.place_coordinate_checks(read(spark, folder, "place_seeds"))


def assign_fact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New facts (as :func:`insert_if_absent`) numbered consecutively above the stored
    maximum weather_id, lower runs first."""
    from meteolake.operators.ids import assign_consecutive_ids, next_id

    stored = read(spark, folder, "weather_daily")
    new = facts.insert_if_absent(read(spark, folder, "forecast_rows"), stored)
    numbered = assign_consecutive_ids(new, ["batch_id", "location_id", "weatherdate"], next_id(stored, "weather_id"), "weather_id")
    return numbered.select("weather_id", "location_id", "weatherdate", "batch_id")
