"""Reading the Parquet tables of a folder laid out as `<folder>/<table>.parquet`."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`. Filters and column selections applied later
    reach the scan (predicate pushdown and column pruning)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def rows_if_present(rows: Callable[[], DataFrame]) -> DataFrame | None:
    """`rows()`, or None when its path does not exist; any other failure is raised."""
    try:
        return rows()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_output(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as the current content of the dataset at `path`, and return them as stored.

    Each write gets a folder of its own, named by its time, so a job that reads an earlier
    content isn't disturbed and a write that stops leaves the earlier one current."""
    written = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{path.rstrip('/')}/written={written}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path.rstrip('/')}/written={written}")


def current_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What the last `replace_output` to `path` wrote."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("written", T.StringType())])).parquet(path)
    newest = rows.select(F.max("written")).first()[0]
    return rows.where(F.col("written") == F.lit(newest)).drop("written")
