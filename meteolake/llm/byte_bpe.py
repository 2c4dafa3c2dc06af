"""Byte-level BPE encoding and decoding with a sentencepiece model made from the vocabulary.

The model is serialised directly from a rank file: each byte is written as one character,
every entry is scored by its negative rank, and normalisation is the identity. Merging the
best-scored pair first is then the same as merging the lowest rank first. Pre-tokens are
encoded by that model; ids are decoded by the inverse mapping."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from meteolake.llm.pretokens import PretokenEncoder
from meteolake.llm.text_arrays import ranges, slices

SLICE_BYTES = 1 << 20
# One letter per byte value, none of which sentencepiece treats as white space.
BYTE_CHARS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    model = model_format.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
        if rank != len(model.pieces):
            raise ValueError(f"ranks must count up from 0 without gaps; found {rank} at {len(model.pieces)}")
        model.pieces.add(piece=as_chars(token), score=-rank)
    model.pieces.add(piece="<unk>", type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes columns of text to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self.ranks = ranks
        self.encoder = PretokenEncoder(self._encode_pieces)
        tokens = sorted(ranks, key=ranks.get)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """A pre-token that is itself an entry keeps its rank, even if no merges lead to it."""
        merged = self.model.encode([as_chars(p) for p in pieces if p not in self.ranks], out_type=int, num_threads=1)
        rest = iter(merged)
        return [[self.ranks[p]] if p in self.ranks else next(rest) for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and the offsets at which each text's bytes begin and end."""
        sizes = self.token_sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.token_bytes[ranges(self.token_starts[ids], sizes)], ends[offsets]


@lru_cache(maxsize=1)
def _codec(vocabulary: bytes) -> ByteBpe:
    """One codec per worker process: making its model takes longer than a small task."""
    tokens = vocabulary.split(b"\n")
    return ByteBpe({base64.b64decode(token): rank for rank, token in enumerate(tokens)})


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _vocabulary(ranks: dict[bytes, int]) -> bytes:
    return b"\n".join(base64.b64encode(token) for token in sorted(ranks, key=ranks.get))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
    view = memoryview(data)
    return [view[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row of `docs`: doc_id, n_tokens, and ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Repeated rows are encoded each; other columns are not read."""
    vocabulary = _vocabulary(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, at = codec.encode(batch["text"])
            data = pa.array(map(bytes, _pieces(ids.astype("<u4").view(np.uint8), 4 * at)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(at)), data], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row of `encoded` (doc_id, ids): doc_id and the UTF-8 bytes of the text; null ids give none."""
    vocabulary = _vocabulary(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in slices(batches, "ids", SLICE_BYTES):
            held = [ids or b"" for ids in batch["ids"].to_pylist()]
            at = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in held], dtype=np.int64)))
            data, to = codec.decode(np.frombuffer(b"".join(held), "<u4"), at)
            texts = pa.array(map(bytes, _pieces(data, to)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text_bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text_bytes binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode in one pass: per row of `docs` its doc_id, n_tokens, and the SHA-256
    of its ids and of the bytes decoded from them."""
    vocabulary = _vocabulary(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, at = codec.encode(batch["text"])
            sums = [
                pa.array([hashlib.sha256(piece).hexdigest() for piece in pieces], pa.string())
                for pieces in (_pieces(ids.astype("<u4").view(np.uint8), 4 * at), _pieces(*codec.decode(ids, at)))
            ]
            columns = [batch["doc_id"], pa.array(np.diff(at)), *sums]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, DIGESTS)
