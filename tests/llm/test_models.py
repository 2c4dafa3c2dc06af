"""Classifiers by held-out accuracy, and neighbours by recall against brute force."""

import os

import numpy as np
from pyspark.sql import functions as F

from meteolake.llm.language_id import identify_language, train_language_model
from meteolake.llm.neighbours import nearest_neighbours, squared_distances
from meteolake.llm.tables import document_languages
from meteolake.llm.toxicity import toxicity, train_toxicity_model


def table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_languages_of_held_out_documents(spark):
    found = document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held_out = found.filter("held_out").join(table(spark, "documents"), "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate([("the cat", "en"), ("le chat", "fr"), (None, "fr"), ("x", None)] * 30)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, key string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the the",), ("LE CHAT " * 50_000,)], "text string")
    found = [r[0] for r in odd.select(identify_language(F.col("text"), model)).collect()]
    assert [r.lang for r in found] == ["und", "und", "und", "en", "fr"]
    assert [r.score > 0.5 for r in found] == [False, False, False, True, True]
    none = train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert odd.select(identify_language(F.col("text"), none)["lang"]).distinct().collect() == [("und",)]


def test_toxicity_of_held_out_texts(spark):
    """Made-up labels: texts with an invented bad word or pair of words are toxic."""
    rng = np.random.default_rng(6)
    words, rows = [f"w{i}" for i in range(300)], []
    for i in range(1200):
        text = list(rng.choice(words, rng.integers(1, 80)))
        if i % 6 == 0:
            text.insert(int(rng.integers(0, len(text) + 1)), ["grubble!", "SNARK", "w1 w2"][i // 6 % 3])
        rows.append((i, " ".join(text), int(i % 6 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, key string")
    model = train_toxicity_model(docs.filter("doc_id % 4 != 0 or doc_id % 7 = 0"))
    held_out = docs.filter("doc_id % 4 = 0 and doc_id % 7 != 0").select("toxic", toxicity(F.col("text"), model).alias("score")).collect()
    right = [(r.score >= 0.3) == bool(r.toxic) for r in held_out]
    assert np.mean(right) > 0.95
    assert len(model.columns) < 3000
    odd = spark.createDataFrame([(None,), ("",), ("grubble " * 50_000,)], "text string")
    scores = [r[0] for r in odd.select(toxicity(F.col("text"), model)).collect()]
    assert scores[0] == scores[1] < 0.3 < scores[2]
    assert train_toxicity_model(docs.limit(0)).bias == 0


def test_neighbours_against_brute_force(spark):
    vectors = table(spark, "embeddings")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), block_rows=200).collect()
    rows = {r.vec_id: np.array(r.embedding, np.float64) for r in vectors.collect()}
    hits = []
    for query in (v for v in rows if v % 20 == 0):
        best = sorted((-float(rows[query] @ x), v) for v, x in rows.items() if v != query)[:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(abs(r.score - rows[query] @ rows[r.vec_id]) < 1e-12 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits.append(len({v for _, v in best} & {r.vec_id for r in own}) / 20)
    assert np.mean(hits) >= 0.95


def test_distances_to_buckets_take_one_step_per_different_slot(monkeypatch):
    rng = np.random.default_rng(3)
    places, slots = rng.normal(size=(5, 3)), np.unique(rng.integers(-2, 3, (400, 3)), axis=0).astype(float)
    sizes, absolute = [], np.abs
    with monkeypatch.context() as patched:
        patched.setattr(np, "abs", lambda x: sizes.append(x.size) or absolute(x))
        found = squared_distances(places, slots)
    beyond = np.maximum(np.abs(places[:, None] - slots - 0.5) - 0.5, 0)
    assert np.allclose(found, (beyond**2).sum(axis=2), atol=1e-5)
    assert sizes == [5 * 5] * 3  # places and different slots, not places and buckets


def test_neighbours_of_short_queries_among_vectors_of_mixed_norms(spark):
    rng = np.random.default_rng(5)
    held, asked = rng.standard_normal((2000, 16)), rng.standard_normal((100, 16)) * 0.003
    held *= rng.uniform(0.2, 1, (2000, 1)) / np.linalg.norm(held, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(held)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(-1 - i, v.tolist()) for i, v in enumerate(asked)], vectors.schema)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, queries, probes=100).collect()}
    best = np.argsort(-(asked @ held.T), axis=1)[:, :20]
    assert np.mean([(-1 - i, int(v)) in found for i, row in enumerate(best) for v in row]) >= 0.95


def test_no_neighbour_is_missed_in_many_dimensions(spark):
    points = np.random.default_rng(6).standard_normal((3000, 256))
    points[-1] = points[20]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), probes=100, block_rows=1500).collect()
    for query in range(0, 3000, 100):
        best = sorted((-float((points[query] * x).sum()), v) for v, x in enumerate(points) if v != query)[:20]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == [v for _, v in best]


def test_neighbours_leave_out_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [0.5, 9.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, block int")
    found = nearest_neighbours(vectors, vectors).collect()
    assert {q: [r.vec_id for r in found if r.query_id == q] for q in (0, 1, 8)} == {0: [1, 2, 8], 1: [2, 0, 8], 8: [1, 2, 0]}
    assert len(found) == 12
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
