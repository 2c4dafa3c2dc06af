"""Fill-in-the-middle: texts cut into prefix, middle and suffix, and put in another order, so
that a model learns to write what stands between two passages.

Cuts fall between words or between characters. Text is handled as UTF-8 bytes; a sparse index
of the characters that take more than one byte converts cuts between bytes and characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.text_arrays import Texts, slices, text_bytes, word_spans

SLICE_BYTES = 1 << 20
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
IS_WORD = ~np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
CUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class MultibyteIndex:
    """Converts places in UTF-8 bytes to places in characters and back.

    Only characters of more than one byte are recorded: where each stands, and how many bytes
    beyond one the characters up to it take. Everything between them is plain arithmetic."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte_at]
        beyond = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(beyond)))
        self.char_at = self.byte_at - self.excess[:-1]

    def to_chars(self, byte_cuts: np.ndarray) -> np.ndarray:
        return byte_cuts - self.excess[np.searchsorted(self.byte_at, byte_cuts)]

    def to_bytes(self, char_cuts: np.ndarray) -> np.ndarray:
        return char_cuts + self.excess[np.searchsorted(self.char_at, char_cuts)]


class WordUnits:
    """Units of words with the white space before them; white space at the end is one more."""

    def __init__(self, texts: Texts, index: MultibyteIndex):
        words = word_spans(texts, IS_WORD)
        begin, self.text_end = texts.offsets[:-1], texts.offsets[1:]
        self.begin, self.word_end = begin, np.append(words.end, 0)
        self.words = np.bincount(words.doc, minlength=len(begin))
        self.first = np.cumsum(self.words) - self.words
        last = np.where(self.words > 0, self.word_end[self.first + self.words - 1], begin)
        self.count = self.words + (last < self.text_end)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The byte after the first `units` units of each text."""
        after_word = self.word_end[np.minimum(self.first + np.maximum(units, 1) - 1, len(self.word_end) - 1)]
        return np.where(units == 0, self.begin, np.where(units <= self.words, after_word, self.text_end))


class CharUnits:
    """Units of one character."""

    def __init__(self, texts: Texts, index: MultibyteIndex):
        self.index, ends = index, index.to_chars(texts.offsets)
        self.begin, self.count = ends[:-1], np.diff(ends)

    def cut(self, units: np.ndarray) -> np.ndarray:
        return self.index.to_bytes(self.begin + units)


UNITS = {"word": WordUnits, "char": CharUnits}


def draws(seed: int, key: Column) -> Column:
    """Four 32-bit numbers that follow from the seed and a document's key (null: empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, unit: str = "word", seed: int = 42) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n (its units), form, prefix_chars,
    middle_chars (in characters) and output, the text in its new order.

    `percent` of the texts are cut at two places drawn from doc_id and `seed`. Of those,
    `suffix_first_percent` get the form 'spm', suffix before prefix, the others 'psm'; in both
    the middle comes last. The others, empty texts and texts that hold a marker are 'plain' and
    stay as they are, without lengths. A null text counts as empty. Rows with equal doc_id
    draw the same numbers; other columns are not read."""
    units_of = UNITS[unit]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            text = pc.fill_null(batch["text"], "")
            texts = text_bytes(text)
            index = MultibyteIndex(texts.data)
            units = units_of(texts, index)
            draw = batch["draws"].flatten().to_numpy().reshape(-1, 4)
            points = np.sort(draw[:, :2] % (units.count + 1)[:, None], axis=1)
            first, second = units.cut(points[:, 0]), units.cut(points[:, 1])
            marked = pc.match_substring_regex(text, ANY_MARK).to_numpy(zero_copy_only=False)
            plain = marked | (units.count == 0) | (draw[:, 2] % 100 >= percent)
            suffix_first = draw[:, 3] % 100 < suffix_first_percent

            data, outputs = texts.data.tobytes(), []
            for begin, a, b, end, whole, spm in zip(texts.offsets[:-1], first, second, texts.offsets[1:], plain, suffix_first):
                prefix, middle, suffix = data[begin:a], data[a:b], data[b:end]
                if whole:
                    outputs.append(data[begin:end])
                elif spm:
                    outputs.append(b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle))
                else:
                    outputs.append(b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle))
            cuts = index.to_chars(np.stack([texts.offsets[:-1], first, second]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(units.count, pa.int64()),
                    pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm")).tolist(), pa.string()),
                    pa.array(cuts[1] - cuts[0], pa.int64(), mask=plain),
                    pa.array(cuts[2] - cuts[1], pa.int64(), mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return docs.select("doc_id", "text", draws(seed, F.col("doc_id")).alias("draws")).mapInArrow(transform, CUT)


def restored_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made `output` of."""
    part = F.split(output, ANY_MARK)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
