"""Session settings the jobs rely on."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Where that is unset, a folder under the
    session's warehouse is set, which every executor reaches as well."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def in_small_partitions(job: Callable) -> Callable:
    """`job`, which has a parameter `warehouse`, with shuffle partitions of about 8 MB while it runs.

    Spark measures a partition compressed. Days of places repeat so much that they take some fifty
    times that in a sort: 64 MB, Spark's own size, would be more than 3 GB in one task."""
    signature = inspect.signature(job)

    @functools.wraps(job)
    def run(*args, **kwargs):
        conf = signature.bind(*args, **kwargs).arguments["warehouse"].spark.conf
        before = conf.get(PARTITION_SIZE)
        conf.set(PARTITION_SIZE, "8m")
        try:
            return job(*args, **kwargs)
        finally:
            conf.set(PARTITION_SIZE, before)

    return run


@contextmanager
def of_known_size(rows: DataFrame) -> Iterator[DataFrame]:
    """`rows`, kept while the block runs, so that Spark plans joins with their real size.

    Before rows are calculated, Spark can only guess that they are many, and shuffles both sides.
    Rows under its broadcast threshold now go to the tasks of the other side, which stays where it is."""
    kept = rows.persist()
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()


# Settings recommended for the jobs at scale; callers apply them when building a session.
# Adaptive execution sizes shuffle partitions from measured map output (aiming at the
# advisory size) and splits skewed join partitions; scan splits of 256 MiB keep tasks
# few but short on large inputs. Broadcasts stay under Spark's own size threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """`builder` with :data:`RECOMMENDED_CONF` set."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
