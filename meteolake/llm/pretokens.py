"""Byte-level BPE over whole columns of text, with each distinct pre-token of a column encoded once.

BPE never merges across pre-tokens, so a text's ids are the joined ids of its pre-tokens.
A column is cut into them all at once, by comparing the kinds of neighbouring characters."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from meteolake.llm.text_arrays import ranges, text_bytes

# The split pattern that byte-level BPE vocabularies of this kind are made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, SPACE, LETTER, NUMBER = range(4)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point, as the split pattern tells them apart."""
    chars = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(chars), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, chars):
            kinds[run.start() : run.end()] = kind
    return kinds


def pretoken_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """For each code point, whether a match of the split pattern begins there.

    `text_starts` are the places in `chars` at which texts begin; no match spans two texts."""
    kind = _kinds()[chars]
    first = np.zeros(len(chars) + 2, bool)  # the end counts as the start of another text
    first[text_starts] = first[len(chars) :] = True
    starts = first.copy()
    starts[1 : len(chars)] |= kind[1:] != kind[:-1]

    # The last white space before a visible character stands alone, or joins it if it is " ".
    visible = np.flatnonzero(starts[: len(chars)] & ~first[: len(chars)] & (kind != SPACE))
    visible = visible[kind[visible - 1] == SPACE]
    starts[visible - 1] = True
    starts[visible[chars[visible - 1] == ord(" ")]] = False

    # An apostrophe that begins a match takes the letters of a contraction, and no more.
    quote = np.flatnonzero((chars == ord("'")) & starts[: len(chars)])
    quote = quote[~first[quote + 1]]
    after = chars[quote + 1]
    pair = quote[np.isin(after, [ord(c) for c in "rvl"]) & ~first[quote + 2]]
    second = np.where(chars[pair + 1] == ord("l"), ord("l"), ord("e"))
    for begin, size in ((quote[np.isin(after, [ord(c) for c in "stmd"])], 2), (pair[chars[pair + 2] == second], 3)):
        starts[begin + 1] = False
        starts[begin + size] = True
    return starts[: len(chars)]


class PretokenEncoder:
    """Encodes columns of text; `encode_pieces` gives the ids of each pre-token it is handed in UTF-8.

    Nothing is remembered from one column to the next: looking words up in a large memory took
    as long as encoding them again."""

    def __init__(self, encode_pieces: Callable[[list[bytes]], list[list[int]]]):
        self.encode_pieces = encode_pieces

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offsets at which each text's ids begin and end.

        A null text counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        is_char = (data & 0xC0) != 0x80  # the first byte of each code point
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        begins = np.zeros(len(data), bool)
        text_starts = np.zeros(len(data) + 1, bool)
        text_starts[offsets] = True
        begins[is_char] = pretoken_starts(chars, np.flatnonzero(text_starts[:-1][is_char]))
        begin = np.append(np.flatnonzero(begins), len(data))

        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(begin), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        code = coded.indices.to_numpy()
        ids = self.encode_pieces(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        count = size[code]
        joined = np.fromiter(chain.from_iterable(ids), np.uint32, size.sum())[ranges((np.cumsum(size) - size)[code], count)]
        return joined, np.concatenate(([0], np.cumsum(count)))[np.searchsorted(begin, offsets)]
