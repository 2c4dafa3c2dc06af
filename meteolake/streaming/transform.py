"""Flatten bronze documents into silver rows as new document files arrive.

The flatten is stateless (one projection with a generator), so it needs no watermark and
drops nothing as late. The Parquet file sink records each trigger's files in its own
log, which with the checkpoint gives exactly-once output across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteolake.operators.flatten import transform_documents
from meteolake.schemas import DOCS_SCHEMA, SILVER_SCHEMA


def streaming_transform(
    spark: SparkSession,
    source_dir: str,
    silver_path: str,
    checkpoint_path: str,
    schema: T.StructType = DOCS_SCHEMA,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every document file available under `source_dir`, append the silver rows
    to `silver_path`, then stop; run again to pick up later files. Returns the silver
    output as read back."""
    reader = spark.readStream.schema(schema).format(source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.load(source_dir)
    query = (
        transform_documents(docs)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(silver_path)
    )
    query.awaitTermination()
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path)
