"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meteolake.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for one run's files, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet to the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and nothing is
    computed twice."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
