"""Surrogate keys: unique, consecutive and ordered ids without a single-task window.

A global `row_number()` sorts everything in one task. Instead the rows are split into ranges
of the ordering columns and checkpointed to the cluster's shared folder, so that their
partitions stay fixed even if executors are lost. A row's id is the start value, plus the
rows of all partitions before its own, plus its place in its sorted partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import checkpoint_dir

ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these


def assign_consecutive_ids(df: DataFrame, order_cols: list[str], first_id: int, id_col: str) -> DataFrame:
    """`df` with `id_col` = first_id, first_id + 1, ... without gaps, in the order of
    `order_cols`, which must identify rows uniquely. The result reads from a checkpoint, so
    it is stable under later writes to `df`'s sources."""
    checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order_cols).checkpoint(eager=True)
    placed = (
        dealt.sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    )
    # The window sees one row per partition. So few go to all tasks, and the rows stay where they are.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(
        id_col, F.lit(first_id).cast("long") + F.col("_before") + F.col("_place")
    )
    return numbered.drop("_part", "_place", "_before")


def next_id(df: DataFrame, id_col: str) -> int:
    """One above the largest stored id, or 1 for an empty table (a single aggregate)."""
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1
