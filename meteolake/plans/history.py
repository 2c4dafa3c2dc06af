"""Keep the history of all forecasts as a table that grows run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.history import as_versions, forecast_history
from meteolake.plans.runs import logged_run
from meteolake.sources.warehouse import Warehouse, fact_month


def update_forecast_history(warehouse: Warehouse, rows: DataFrame) -> int:
    """Add the runs of the silver `rows` to `forecast_history` and return how many were new. The
    table is the same as if it had been built from all runs at once.

    Runs that it has already are skipped. Runs must come in order: one that is older than the
    newest in the table raises ValueError, because versions don't tell which runs confirmed
    them. Only the months forecast by new runs are read and written, and the table and the list
    of its runs change in one step."""
    warehouse.create_tables()
    with logged_run(warehouse, "forecast_history") as run:
        held = warehouse.read("history_runs")
        new = rows.select("batch_id").distinct().join(held, "batch_id", "left_anti").checkpoint(eager=True)
        newest, (oldest_new, runs) = held.agg(F.max("batch_id")).first()[0], new.agg(F.min("batch_id"), F.count("*")).first()
        if runs == 0:
            return 0
        if newest is not None and oldest_new < newest:
            raise ValueError(f"run {oldest_new} is older than {newest}, which the history has already")

        fresh = forecast_history(rows.join(F.broadcast(new), "batch_id", "left_semi")).checkpoint(eager=True)
        months = [row[0] for row in fresh.select(fact_month(F.col("weatherdate"))).distinct().collect()]
        published = {"history_runs": (warehouse.write_version("history_runs", held.unionByName(new)), None)}
        if months:
            stored = warehouse.read("forecast_history", months=months)
            current = as_versions(stored.where("valid_to IS NULL").unionByName(fresh).drop("valid_to"))
            merged = stored.where("valid_to IS NOT NULL").unionByName(current)
            published["forecast_history"] = (warehouse.write_version("forecast_history", merged), months)
        warehouse.publish(published)
        run.rows_inserted = fresh.count()
    return runs
