"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams, hashed to a fixed number of columns: the
share of a text's n-grams, times their inverse document frequency over the whole training
corpus. The model is trained with FTRL and elastic-net penalties, and a temperature fitted on
rows left out of training turns its scores into probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.ftrl import Ftrl
from meteolake.llm.text_arrays import BASE, slices

BITS = 16
ORDERS = (1, 2, 3)
SLICE_BYTES = 1 << 19
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """`weights` has a row per n-gram column, inverse document frequencies included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_columns(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns of the n-grams that start at each character, per order, and the offsets at
    which each text's characters begin and end. Case is ignored; texts' ends are marked."""
    texts = [t.lower() for t in texts]
    ends = np.cumsum([len(t) for t in texts])
    pad = max(ORDERS)
    marked = ("\0" * pad).join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    chars = np.frombuffer(marked, np.uint32).astype(np.uint64)
    starts = np.ones(len(chars), bool)
    for k in range(pad):
        starts[ends + np.arange(len(texts)) * pad + k] = False
    columns, value = [], np.zeros(len(chars), np.uint64)
    for order in range(1, pad + 1):
        value = value * np.uint64(0x100000001B3) + np.concatenate((chars[order - 1 :], np.zeros(order - 1, np.uint64)))
        if order in ORDERS:
            column = (value + np.uint64(order)) * np.uint64(BASE) >> np.uint64(64 - BITS)
            columns.append(column[starts].astype(np.int64))
    return columns, np.concatenate(([0], ends))


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs_seen = np.zeros(1 << BITS, np.int64), 0
        for batch in slices(batches, "text", SLICE_BYTES):
            columns, at = ngram_columns(batch["text"].to_pylist())
            for begin, end in zip(at[:-1], at[1:]):
                seen = np.zeros(1 << BITS, bool)
                for column in columns:
                    seen[column[begin:end]] = True
                held += seen
            docs_seen += len(batch)
        found = np.flatnonzero(held)
        rows = [np.append(found, -1), np.append(held[found], docs_seen)]
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["feature", "docs"])

    counts = docs.select("text").mapInArrow(count, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    frequency = np.zeros((1 << BITS) + 1)
    for row in counts.collect():  # at most one row per column
        frequency[row["feature"]] = row["docs"]
    return int(frequency[-1]), frequency[:-1]


def _examples(docs: DataFrame) -> list[tuple]:
    """(key, lang, columns, shares of the text's n-grams) of each row, in the order of key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            columns, at = ngram_columns(batch["text"].to_pylist())
            found = [np.unique(np.concatenate([c[a:b] for c in columns]), return_counts=True) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    batch["lang"],
                    pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
                    pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32())),
                ],
                ["key", "lang", "features", "counts"],
            )

    schema = "key long, lang string, features array<int>, counts array<int>"
    table = docs.select("key", "lang", "text").mapInArrow(count, schema).toArrow().sort_by("key")
    columns = [table[c].combine_chunks() for c in table.column_names]
    return [
        (key, lang, f.values.to_numpy(), n.values.to_numpy() / max(1, len(n) and pc.sum(n.values).as_py()))
        for key, lang, f, n in zip(columns[0].to_pylist(), columns[1].to_pylist(), columns[2], columns[3])
    ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def train_language_model(
    docs: DataFrame, rows_per_language: int = 500, epochs: int = 5, l1: float = 1e-3, l2: float = 1e-3, seed: int = 0
) -> LanguageModel:
    """Fit a model to `docs` (doc_id, text, lang); rows without text or lang are ignored.

    Document frequencies count every row. The classifier is fitted to about
    `rows_per_language` rows of each language, drawn by a hash of doc_id."""
    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0), 1.0)
    total, held = _document_frequencies(docs)
    idf = np.log((1 + total) / (1 + held)) + 1

    key = F.xxhash64(F.lit(seed), "doc_id")
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    examples = _examples(docs.withColumn("key", key).filter((key / 2.0**64 + 0.5) <= share[F.col("lang")]))
    left_out = [e for i, e in enumerate(examples) if i % 5 == 4]
    training = [e for i, e in enumerate(examples) if i % 5 != 4]

    # The last row is the bias. Shares are small numbers, so their gradients are scaled up.
    model, scale = Ftrl((1 << BITS) + 1, len(languages), alpha=0.5, beta=1.0, l1=l1, l2=l2), 10.0
    def features(example):
        _, _, found, shares = example
        return np.append(found, 1 << BITS), np.append(shares * idf[found] * scale, 1.0)

    for _ in range(epochs):
        for example in training:
            at, value = features(example)
            error = _softmax(value @ model.weights(at))
            error[languages.index(example[1])] -= 1
            model.update(at, value[:, None] * error)

    weights = model.weights()
    temperature = 1.0
    if left_out:
        scores = np.array([value @ weights[at] for at, value in map(features, left_out)])
        truth = np.array([languages.index(e[1]) for e in left_out])
        def loss(t):
            return -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()

        temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))
    return LanguageModel(languages, (weights[:-1] * idf[:, None] * scale).astype(np.float32), weights[-1], temperature)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score): the likeliest language of a whole text and its probability.

    A text that is null or has no letter is `und`, with score 0."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        for part in slices([batch], "text", SLICE_BYTES):
            part = pc.fill_null(part["text"], "")
            columns, at = ngram_columns(part.to_pylist())
            size = np.diff(at)
            filled = np.flatnonzero(size)
            logits = np.tile(model.bias, (len(part), 1))
            for column in columns if len(filled) and model.languages else []:
                sums = np.add.reduceat(model.weights[column], at[:-1][filled], axis=0, dtype=np.float64)
                logits[filled] += sums / (size[filled, None] * len(columns))
            letters = pc.match_substring_regex(part, r"\p{L}").to_numpy(zero_copy_only=False)
            for has_letters, row in zip(letters, logits / model.temperature):
                known = has_letters and len(row)
                chances = _softmax(row) if known else [0.0]
                best = int(np.argmax(chances))
                found.append(model.languages[best] if known else UNDETERMINED)
                scores.append(float(chances[best]))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)
