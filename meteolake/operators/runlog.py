"""Audits of the job run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _normalised(text: Column) -> Column:
    """Lower case without leading or trailing white space; null stays null."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def unfinished_runs(log: DataFrame) -> DataFrame:
    """Runs with no recorded end, whatever their status; values copied unchanged."""
    return log.where(F.col("end_time").isNull()).select("run_id", "pipeline_name", "start_time", "status")


def run_log_summary(log: DataFrame) -> DataFrame:
    """Runs, unfinished runs and rows inserted per job and outcome, with names and
    statuses compared after lower-casing and trimming white space."""
    keyed = log.select(
        _normalised(F.col("pipeline_name")).alias("pipeline_name"),
        _normalised(F.col("status")).alias("status"),
        F.col("end_time").isNull().cast("long").alias("open"),
        F.col("rows_inserted").cast("long").alias("rows_inserted"),
    )
    return keyed.groupBy("pipeline_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("open").alias("unfinished"),
        F.sum("rows_inserted").alias("rows_inserted"),
    )


# Reference SQL for DuckDB.
UNFINISHED_RUNS_SQL = "SELECT run_id, pipeline_name, start_time, status FROM etl_run_log WHERE end_time IS NULL"

RUN_LOG_SUMMARY_SQL = """
SELECT lower(regexp_replace(pipeline_name, '^\\s+|\\s+$', '', 'g')) AS pipeline_name,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
       count(*) AS runs, count(*) FILTER (WHERE end_time IS NULL) AS unfinished,
       sum(rows_inserted)::BIGINT AS rows_inserted
FROM etl_run_log GROUP BY 1, 2
"""
