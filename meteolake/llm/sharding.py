"""Sharding by proportional stratified interleaving.

Within each source the rows are ranked in a seeded random order; the rank divided by the
source's size is the row's fractional rank. Sorted by fractional rank, all sources advance
in step, so any contiguous cut of the sequence has the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import stored

BINS = 4096


def _numbered(rows: DataFrame, group: list[str], bin_of: Column, order: list[str], name: str) -> DataFrame:
    """`rows` with their 0-based place in each group as `name`, and the group's size as `name`_of.

    `bin_of` must follow `order`. Rows are sorted within bins only; places begin after the
    rows of the bins before, so a group with most of the rows is still spread over many tasks."""
    rows = rows.withColumn("_bin", bin_of)
    bins = rows.groupBy(*group, "_bin").agg(F.count("*").alias("_rows"))
    of_group = Window.partitionBy(*group)
    bases = bins.select(
        *group,
        "_bin",
        F.coalesce(F.sum("_rows").over(of_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_rows").over(of_group).alias(f"{name}_of"),
    )
    place = F.row_number().over(Window.partitionBy(*group, "_bin").orderBy(*order)) - 1 + F.col("_before")
    return rows.join(bases, [*group, "_bin"]).withColumn(name, place).drop("_bin", "_before")


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row's place: doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot.

    Shards differ by at most one row, and slots count up from 0 in each. The order depends on
    `seed` and doc_id alone; rows that share a doc_id are ordered by their text's checksum.
    A null source is a source of its own, and a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.lit(0).alias("everything"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = stored(rows, "document-keys")  # counts and places must come from the same rows
    bin_of = F.shiftright(F.col("shuffled"), 64 - BINS.bit_length() + 1)
    ranked = _numbered(rows, ["stratum"], bin_of, ["shuffled", "doc_id", "text_crc32"], "rank")
    fraction = (F.col("rank") + 0.5) / F.col("rank_of")
    order = ["fraction", "stratum", "rank"]
    placed = _numbered(ranked.withColumn("fraction", fraction), ["everything"], F.floor(F.col("fraction") * BINS), order, "place")
    shard = F.expr(f"cast(place * {shards} div place_of as int)")
    begin = F.expr(f"(shard * place_of + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("doc_id", "size", "text_crc32", "shard", (F.col("place") - begin).alias("slot"))
