"""The preparation jobs over a folder of tables, each `f(spark, folder)`.

`folder` holds `<table>.parquet` for `documents` (doc_id, text, lang, source), `labels`
(doc_id, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding)."""

from __future__ import annotations

import os
from itertools import cycle
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (
    byte_bpe,
    exact_dedup,
    fill_in_middle,
    language_id,
    main_text,
    mixing,
    near_dedup,
    neighbours,
    sharding,
    token_files,
    toxicity,
    warc,
)
from meteolake.llm.storage import shared_path

SHARDS = 16
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
FIRST_CAPTURE = 1_767_225_600  # 2026-01-01, in seconds


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_digest_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty index of its own for one run."""
    return exact_dedup.DigestIndex(spark, f"digest_index_{uuid4().hex}", shared_path(spark, "digest-index"))


def source_weights(docs: DataFrame) -> dict:
    """1, 2, 3, 1, ... for the sources in code-point order, null last."""
    sources = [row["source"] for row in docs.select(F.col("source").cast("string")).distinct().collect()]
    return dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), cycle((1, 2, 3))))


def tokenise_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as packed token-id files, read back: place, length and checksum of each."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = shared_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer, path)
    return token_files.read_token_digests(spark, path)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as WARC archives, and the merged index of their captures.

    The table has no capture times; the order of page_id stands in for them."""
    captured_at = F.date_format(F.timestamp_seconds(FIRST_CAPTURE + F.col("page_id")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    path = shared_path(spark, "archives")
    archive_set = warc.write_archives(_table(spark, folder, "pages").withColumn("captured_at", captured_at), path)
    runs = shared_path(spark, "index-runs")
    warc.write_index_runs(warc.read_archives(spark, path, archive_set), runs)
    history = warc.merge_index(spark, runs)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(*first, *[c for c in history.columns if c not in first])


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mixture takes each document, for sources weighing 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents")
    mixed = mixing.mixture(docs, source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "times")


def in_fold(folds: int, fold: int):
    """Whether a document belongs to the fold that its doc_id's checksum gives."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a third of them is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(3, 1)
    model = language_id.train_language_model(docs.filter(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(F.col("text"), model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; a quarter of the labels is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(4, 2)
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards with equal rows and the same mixture of sources."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, against an index that starts empty."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), new_digest_index(spark))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    return byte_bpe.token_digests(_table(spark, folder, "documents"), byte_bpe.read_ranks(ranks))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def documents_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and ordered to learn infilling, with the SHA-256 of the result
    and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    digests = [F.sha2(text.cast("binary"), 256).alias(name) for name, text in [("output_sha256", F.col("output")), ("restored_sha256", restored)]]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))
