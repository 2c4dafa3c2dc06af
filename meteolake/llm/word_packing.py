"""Simple-8b word-aligned coding of token ids.

Each 64-bit word starts with a 4-bit selector; its other 60 bits hold as many ids of equal
width as fit. An id too wide to share a word escapes into one of its own. Ids are packed in
blocks, and no word spans two blocks, so blocks decode independently and all at once."""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Ids per word by selector; the last selector is the escape, one id of up to 60 bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
SHORT_BITS = np.array([i.bit_length() for i in range(1 << 16)], np.uint8)
PAYLOAD = np.uint64((1 << 60) - 1)


def _bits(ids: np.ndarray) -> np.ndarray:
    """How many bits each id takes."""
    bits = SHORT_BITS[np.minimum(ids, len(SHORT_BITS) - 1)]
    wide = np.flatnonzero(ids >= len(SHORT_BITS))
    bits[wide] = [int(i).bit_length() for i in ids[wide]]
    return bits


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For each position of each row: the selector of the most ids that fit one word from there."""
    best = np.full(bits.shape, len(COUNTS) - 1, np.uint8)
    widest, reach = bits.copy(), 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        while reach < count:  # widest[i] covers `reach` ids from i on
            step = min(reach, count - reach)
            np.maximum(widest[:, :-step], widest[:, step:], out=widest[:, :-step])
            reach += step
        np.copyto(best, np.uint8(selector), where=widest <= WIDTHS[selector])
    return best


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of consecutive blocks, and how many words each block takes.

    `sizes` are the blocks' numbers of ids, 1 to BLOCK each."""
    if not len(sizes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if int(ids.max()) >> 60:
        raise ValueError("ids must be below 2**60")
    bits = np.zeros((len(sizes), BLOCK + int(COUNTS[0])), np.uint8)
    bits[np.arange(bits.shape[1]) < sizes[:, None]] = _bits(ids)
    selector_at = _selectors(bits)

    at, open_rows, steps = np.zeros(len(sizes), np.int64), np.arange(len(sizes)), []
    while len(open_rows):
        start = at[open_rows]
        selector = selector_at[open_rows, start]
        steps.append((open_rows, start, selector))
        at[open_rows] = start + COUNTS[selector]
        open_rows = open_rows[at[open_rows] < sizes[open_rows]]
    row, start, selector = map(np.concatenate, zip(*steps))
    order = np.argsort(row, kind="stable")
    row, start, selector = row[order], start[order], selector[order]

    words = selector.astype(np.uint64) << np.uint64(60)
    first, left = (np.cumsum(sizes) - sizes)[row] + start, sizes[row] - start
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        of = np.flatnonzero(selector == s)
        for k in range(count if len(of) else 0):
            of = of[left[of] > k]  # the last word of a block may have room to spare
            words[of] |= ids[first[of] + k] << np.uint64(k * width)
    return words, np.bincount(row, minlength=len(sizes))


def unpack(words: np.ndarray, n_words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, given each block's numbers of words and of ids."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    first_word = np.cumsum(n_words) - n_words
    start = held - np.repeat(held[first_word], n_words)
    left = np.repeat(sizes, n_words) - start
    to = np.repeat(np.cumsum(sizes) - sizes, n_words) + start
    ids = np.zeros(int(sizes.sum()), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        of = np.flatnonzero(selector == s)
        for k in range(count if len(of) else 0):
            of = of[left[of] > k]  # the last word of a block may have room to spare
            ids[to[of] + k] = (words[of] & PAYLOAD) >> np.uint64(k * width) & np.uint64((1 << int(width)) - 1)
    return ids
