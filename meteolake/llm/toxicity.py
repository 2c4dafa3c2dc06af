"""Toxicity scores by FTRL-proximal logistic regression over hashed words.

Features are the words of a text, its pairs of neighbouring words and its pairs with one word
between them, each hashed to a fixed number of columns; a feature counts once, however often
it occurs. The L1 penalty leaves few weights, which go to every task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.ftrl import Ftrl
from meteolake.llm.text_arrays import BASE, mix, slices, span_hashes, text_bytes, word_spans

BITS = 20
SLICE_BYTES = 1 << 19
# Letters, digits and all bytes of characters beyond ASCII make up words.
IS_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


@dataclass
class ToxicityModel:
    """The columns with a weight, their weights, and the bias."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float


def word_columns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and column of every word, pair and skip pair; repeats included."""
    data = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    words = word_spans(data, IS_WORD)
    value = span_hashes(data.data, words.start, words.end)
    docs, columns = [words.doc], [mix(value)]
    for distance in (1, 2):
        first, second = value[:-distance], value[distance:]
        together = words.doc[:-distance] == words.doc[distance:]
        pair = mix(first * np.uint64(BASE) + second + np.uint64(distance))
        docs.append(words.doc[:-distance][together])
        columns.append(pair[together])
    return np.concatenate(docs), (np.concatenate(columns) >> np.uint64(64 - BITS)).astype(np.int64)


def _examples(docs: DataFrame) -> list[tuple[int, np.ndarray]]:
    """(label, distinct columns) of each row, in the order of key."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            doc, column = word_columns(batch["text"])
            both = np.unique((doc << BITS) | column)
            ends = np.searchsorted(both, np.arange(len(batch) + 1) << BITS).astype(np.int32)
            columns = pa.ListArray.from_arrays(ends, (both & ((1 << BITS) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["toxic"], columns], ["key", "toxic", "columns"])

    table = docs.select("key", "toxic", "text").mapInArrow(hashed, "key long, toxic int, columns array<int>").toArrow()
    table = table.sort_by("key")
    return [(t, c.values.to_numpy()) for t, c in zip(table["toxic"].to_pylist(), table["columns"].combine_chunks())]


def train_toxicity_model(
    labelled: DataFrame, max_rows: int = 10_000, epochs: int = 6, l1: float = 5.0, l2: float = 0.0, seed: int = 0
) -> ToxicityModel:
    """Fit a model to `labelled` (doc_id, text, toxic: 0 or 1); rows with a null label are ignored.

    It is fitted to about `max_rows` rows, drawn by a hash of doc_id. `l1` is well above what
    one row can contribute in all epochs, so that words and pairs of a single text get no
    weight. Without any row, every score is one half."""
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    key = F.xxhash64(F.lit(seed), "doc_id")
    share = min(1.0, max_rows / max(1, labelled.count()))
    examples = _examples(labelled.withColumn("key", key).filter((key / 2.0**64 + 0.5) <= share))
    model = Ftrl((1 << BITS) + 1, 1, alpha=2.0, beta=1.0, l1=l1, l2=l2)
    for _ in range(epochs):
        for toxic, columns in examples:
            at = np.append(columns, 1 << BITS)
            chance = 1 / (1 + np.exp(-np.clip(model.weights(at).sum(), -30, 30)))
            model.update(at, np.full((len(at), 1), chance - toxic))
    weights = model.weights()[:, 0]
    columns = np.flatnonzero(weights[:-1])
    return ToxicityModel(columns, weights[columns], float(weights[-1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a whole text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << BITS, np.float32)
        weights[model.columns] = model.weights
        scores = []
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SLICE_BYTES):
            doc, column = word_columns(part["text"])
            weighty = weights[column] != 0
            both = np.unique((doc[weighty] << BITS) | column[weighty])
            total = np.bincount(both >> BITS, weights[both & ((1 << BITS) - 1)], len(part)) + model.bias
            scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pa.array(np.concatenate([*scores, np.zeros(0)]))

    return score(text)
