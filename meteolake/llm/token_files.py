"""Token-id files: documents as packed ids in ascending order of doc_id.

A file is Parquet with one row per document: `words` holds its ids as Simple-8b words, and
`block_words` how many words each block of 1,024 ids takes, so that a reader decodes all
blocks at once or only those it needs. `file_no` and `start_in_file` give each document's
place in the whole sequence of ids."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.pretokens import PretokenEncoder
from meteolake.llm.text_arrays import slices
from meteolake.llm.word_packing import BLOCK, pack, unpack

SLICE_BYTES = 8 << 20
FILE_SCHEMA = "file_no int, doc_id long, start_in_file long, n_tokens long, block_words array<int>, words binary"
IDS_SCHEMA = "file_no int, doc_id long, start_in_file long, ids array<long>"
DIGEST_SCHEMA = "file_no int, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"


def _letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: bytes that print keep
    their own, the others take those from 256 on in order."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PretokenEncoder:
    """Pre-tokens go to the tokenizer's model directly, so special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    merge, letters = Tokenizer.from_str(tokenizer).model.tokenize, _letters()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        text = b"".join(pieces).decode("latin-1").translate(letters)
        return [[token.id for token in merge(text[a:b])] for a, b in pairwise(accumulate(map(len, pieces), initial=0))]

    return PretokenEncoder(encode)


def _block_sizes(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of all documents' blocks in order, and each document's number of blocks."""
    blocks = -(-n_tokens // BLOCK)
    sizes = np.full(int(blocks.sum()), BLOCK)
    ends = np.cumsum(blocks)[blocks > 0]
    sizes[ends - 1] = (n_tokens[blocks > 0] - 1) % BLOCK + 1
    return sizes, blocks


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Encode every text and write the files to `path`, documents in ascending doc_id.

    `end_id` follows each document's ids; a null or empty text has that id alone. Rows with
    the same doc_id are all written, next to each other. Other columns are not read.
    `tokenizer_json` is the content of a byte-level BPE tokenizer's file."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, file_no = _encoder(tokenizer_json), 0, TaskContext.get().partitionId()
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, at = encoder.encode(batch["text"])
            ids, n_tokens = np.insert(ids, at[1:], end_id), np.diff(at) + 1
            sizes, blocks = _block_sizes(n_tokens)
            words, n_words = pack(ids.astype(np.uint64), sizes)
            block_ends = np.concatenate(([0], np.cumsum(blocks)))
            word_ends = np.concatenate(([0], np.cumsum(n_words)))[block_ends]
            data = words.astype("<u8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(batch), file_no, np.int32)),
                    batch["doc_id"],
                    pa.array(start + np.cumsum(n_tokens) - n_tokens),
                    pa.array(n_tokens),
                    pa.ListArray.from_arrays(block_ends.astype(np.int32), n_words.astype(np.int32)),
                    pa.array([data[8 * a : 8 * b] for a, b in zip(word_ends[:-1], word_ends[1:])], pa.binary()),
                ],
                ["file_no", "doc_id", "start_in_file", "n_tokens", "block_words", "words"],
            )
            start += int(n_tokens.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def _decoded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of file rows, and where each document's begin and end."""
    n_tokens = batch["n_tokens"].to_numpy()
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), "<u8")
    ids = unpack(words, batch["block_words"].flatten().to_numpy().astype(np.int64), _block_sizes(n_tokens)[0])
    return ids, np.concatenate(([0], np.cumsum(n_tokens)))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slices(batches, "words", SLICE_BYTES // 2)


def _with_start(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """`rows` with `start`: the number of ids before the document in all files.

    The window sees one row per file."""
    totals = spark.read.parquet(path).groupBy("file_no").agg(F.max(F.col("start_in_file") + F.col("n_tokens")).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("file_no", F.coalesce(before, F.lit(0)).alias("base"))
    return rows.join(bases, "file_no").withColumn("start", F.col("base") + F.col("start_in_file"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, and its ids with the end id."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, at = _decoded(batch)
            lists = pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["file_no"], batch["doc_id"], batch["start_in_file"], lists],
                ["file_no", "doc_id", "start_in_file", "ids"],
            )

    rows = spark.read.parquet(path).mapInArrow(decode, IDS_SCHEMA)
    return _with_start(spark, path, rows).select("doc_id", "start", "ids")


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens, and the CRC-32 of its decoded ids as
    little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, at = _decoded(batch)
            data = memoryview(ids.astype("<u4").view(np.uint8))
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["file_no"], batch["doc_id"], batch["start_in_file"], pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                ["file_no", "doc_id", "start_in_file", "n_tokens", "ids_crc32"],
            )

    rows = spark.read.parquet(path).mapInArrow(digest, DIGEST_SCHEMA)
    return _with_start(spark, path, rows).select("doc_id", "start", "n_tokens", "ids_crc32")
