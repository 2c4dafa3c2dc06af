"""From raw documents to token ids: the preparation of a training corpus in five stages.

Each stage takes the documents that its predecessor kept, as Parquet, and so can be rerun on
its own after a stop."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup, tables
from meteolake.llm.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model can tell, with that language as their `lang`;
    those without text or letters go."""
    model = language_id.train_language_model(docs)
    found = F.array(language_id.identify_language(F.col("text"), model)["lang"])

    # A filter on the model's answer would make Spark run the model again for the column.
    known = F.explode(F.filter(found, lambda lang: lang != language_id.UNDETERMINED))
    return docs.select("*", known.alias("_found")).withColumn("lang", F.col("_found")).drop("_found")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs, tables.new_digest_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.mix_documents(docs, tables.source_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-level BPE ids of each document."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tables.MULTILINGUAL_RANKS)))


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `<folder>/documents.parquet`; the result is the last one's."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
