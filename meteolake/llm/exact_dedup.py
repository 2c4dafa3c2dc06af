"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is reduced to one
row per digest, compared with the index by a sort-merge anti-join that leaves the index where
it lies, and its new digests are appended. Texts count as equal when they are identical after
each run of ASCII white space is replaced by one space; null counts as empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.storage import stored

DIGEST = "_text_digest"


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """The digests seen so far and, for each, the doc_id that stays.

    `path` holds the table's files; `buckets` is fixed when the table is made, so that a
    bucket stays small enough to sort in one task at the size the index will reach."""

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def known(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], f"{DIGEST} string, keep_id long")
        return self.spark.table(self.table)

    def append(self, digests: DataFrame) -> None:
        """Add digests that the index lacks; each bucket gets one more sorted file."""
        rows = digests.select(DIGEST, F.col("keep_id").cast("long")).repartition(self.buckets, DIGEST)
        writer = rows.write.mode("append").option("path", self.path).bucketBy(self.buckets, DIGEST)
        writer.sortBy(DIGEST).saveAsTable(self.table)


def exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The verdict on every row of `docs`, whose new digests the index has then gained.

    Columns: doc_id, keep_id (the row that stays: the smallest doc_id of the first batch that
    held the text), group_size (rows of this batch with the text), kept and text_sha256. Of
    rows that repeat the kept doc_id and its text, one is kept. A batch that was handled
    before gets the same verdicts again. Columns other than doc_id and text are not read."""
    rows = stored(
        docs.select("doc_id", text_digest(F.col("text")).alias(DIGEST), F.monotonically_increasing_id().alias("row_no")),
        "text-digests",
    )
    groups = rows.groupBy(DIGEST).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(groups.join(index.known(), DIGEST, "left_anti"))
    firsts = rows.groupBy(DIGEST, "doc_id").agg(F.min("row_no").alias("first_row"))
    keepers = (
        groups.drop("keep_id")
        .join(index.known(), DIGEST)
        .join(firsts.withColumnsRenamed({DIGEST: "digest"}), (F.col(DIGEST) == F.col("digest")) & F.col("keep_id").eqNullSafe(F.col("doc_id")), "left")
        .select(DIGEST, "keep_id", "group_size", "first_row")
    )
    return rows.join(keepers, DIGEST).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("row_no") == F.col("first_row"), F.lit(False)).alias("kept"),
        F.col(DIGEST).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of `docs` that stay, with all their columns.

    The texts move once, by doc_id, so a text with very many copies burdens no single task."""
    kept = exact_duplicates(docs, index).filter("kept")
    kept = kept.select(F.struct("doc_id", "text_sha256").alias("_kept"))
    row_key = F.struct("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    keyed = docs.withColumn("_row", row_key)
    return keyed.join(kept, F.col("_row") == F.col("_kept"), "left_semi").dropDuplicates(["_row"]).drop("_row")
