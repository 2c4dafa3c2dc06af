"""Scheduled incremental load: read new silver files as a stream and load each
micro-batch into the stored facts.

A run (batch_id) must be validated whole, but a run's rows may arrive in more than one
micro-batch. Runs arrive in batch_id order, so a run is known complete once a later run
has been seen: each micro-batch adds its rows to the pending rows, loads every run below
the highest one seen, and keeps the highest run pending. `flush=True` loads the pending
run when the input has ended. Each micro-batch reads the pending rows that the one before
it wrote and writes its own, so a replay after a stop sees the same rows. The stored table is the de-duplication state, so a
micro-batch replayed after a failure inserts nothing twice, and repeated rows never
change a run's outcome. No watermark is set: old days re-sent in a later run are loaded
like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.plans.load import load_weather_daily
from meteolake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from meteolake.sources.files import rows_if_present
from meteolake.sources.warehouse import Warehouse

PIPELINE = "weather_incremental"
PENDING_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("epoch", T.LongType())])


def _pending(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """The rows that micro-batch `epoch` left pending."""
    rows = rows_if_present(lambda: spark.read.schema(PENDING_SCHEMA).parquet(path))
    if rows is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return rows.where(F.col("epoch") == F.lit(epoch)).drop("epoch")


def _loaded_runs(spark: SparkSession, state: str, before: int) -> DataFrame:
    """(batch_id) of the runs that micro-batches before this one loaded or refused."""
    rows = rows_if_present(lambda: spark.read.schema("batch_id long, epoch long").parquet(f"{state}/loaded"))
    if rows is None:
        return spark.createDataFrame([], "batch_id long")
    return rows.where(F.col("epoch") < before).select("batch_id").distinct()


def late_rows(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Silver rows that came after their run had been loaded or refused, each different row
    once. They are kept here and not loaded, since a run is judged as a whole."""
    rows = rows_if_present(lambda: spark.read.schema(SILVER_SCHEMA).parquet(f"{checkpoint_path.rstrip('/')}/late"))
    return spark.createDataFrame([], SILVER_SCHEMA) if rows is None else rows.distinct()


def _load_runs(spark: SparkSession, runs: DataFrame, epoch: int, warehouse: Warehouse, state: str, load_time: dt.datetime | None) -> None:
    """Load complete runs. They are noted first: a replay does not count its own runs as loaded."""
    if runs.isEmpty():
        return
    runs.select("batch_id").distinct().write.mode("append").parquet(f"{state}/loaded/epoch={epoch}")
    load_weather_daily(spark, runs, warehouse, load_time=load_time, pipeline=PIPELINE)


def _load_epoch(spark: SparkSession, batch: DataFrame, epoch: int, warehouse: Warehouse, state: str,
                load_time: dt.datetime | None) -> None:
    """Load the runs that are complete with `batch`, and leave the newest one pending."""
    loaded = _loaded_runs(spark, state, epoch).checkpoint(eager=True)
    late = batch.join(loaded, "batch_id", "left_semi").select(*SILVER_COLUMNS)
    if not late.isEmpty():
        late.write.mode("append").parquet(f"{state}/late")
    rows = batch.unionByName(_pending(spark, f"{state}/pending", epoch - 1))
    rows = rows.join(loaded, "batch_id", "left_anti").select(*SILVER_COLUMNS).checkpoint(eager=True)
    last = rows.agg(F.max("batch_id")).first()[0]
    _load_runs(spark, rows.where(F.col("batch_id") < F.lit(last)), epoch, warehouse, state, load_time)
    # A replay adds the same rows again, and repeated rows change no run's outcome.
    rows.where(F.col("batch_id") == F.lit(last)).write.mode("append").parquet(f"{state}/pending/epoch={epoch}")


def incremental_ingest(
    spark: SparkSession,
    silver_dir: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    load_time: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    flush: bool = False,
) -> None:
    """Load every silver row not yet seen by the checkpoint, keeping the newest run
    pending (see the module notes), then stop. With `flush`, the pending run is loaded
    too. Rows that come after their run was loaded are kept (:func:`late_rows`)."""
    state = checkpoint_path.rstrip("/")
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(silver_dir)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        _load_epoch(spark, batch, epoch_id, warehouse, state, load_time)

    query = (
        rows.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if flush:
        last = rows_if_present(lambda: spark.read.schema(PENDING_SCHEMA).parquet(f"{state}/pending"))
        last = None if last is None else last.agg(F.max("epoch")).first()[0]
        if last is not None:
            pending = _pending(spark, f"{state}/pending", last).join(_loaded_runs(spark, state, last + 1), "batch_id", "left_anti")
            _load_runs(spark, pending.select(*SILVER_COLUMNS), last, warehouse, state, load_time)
