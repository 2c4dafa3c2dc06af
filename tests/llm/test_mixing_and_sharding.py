"""Mixtures and shards on small made-up tables: shares, limits, gapless places, reruns."""

import zlib
from collections import Counter, defaultdict

import pytest

from meteolake.llm.mixing import mix_documents, mixture, water_fill
from meteolake.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, plan string, rank int"


@pytest.fixture(scope="module")
def docs(spark):
    """One source with half of the rows, a null source, null and blank texts, a repeated row."""
    rows = [(i, "w " * (i * 37 % 90 + 1), ["big", "big", "b", "c", None][i % 5], "x", 0) for i in range(600)]
    rows += [(1000, None, "b", "x", 0), (1001, " \t ", "c", "x", 0), (1002, "a b c", "c", "x", 0), (1003, "w w", "b", "x", 0), (1003, "w w", "b", "x", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_water_fill_clamps_and_shares_again():
    assert water_fill({"a": 100, "b": 10, "c": 90}, {"a": 1, "b": 3, "c": 1}, 200, 3) == {"a": 85, "b": 30, "c": 85}
    assert water_fill({"a": 10, "b": 0}, {"a": 1, "b": 5}, 10, 3) == {"a": 10, "b": 0}
    assert water_fill({}, {}, 0, 3) == {}
    assert water_fill({"a": 1, "b": 1}, {"a": 1, "b": 1}, 100, 3) == {"a": 3, "b": 3}


def test_mixture_meets_its_targets(docs):
    weights = {"big": 1, "b": 2, "c": 3, None: 1}
    rows = mixture(docs, weights).collect()
    assert len(rows) == docs.count()
    sizes = {r.doc_id: r["size"] for r in rows}
    assert (sizes[1000], sizes[1001], sizes[1002]) == (0, 0, 2)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken == r.times * r["size"] and r.times <= 3
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    total = sum(r["size"] for r in rows)
    assert sum(target.values()) == pytest.approx(total)
    for s in target:
        assert abs(taken[s] - target[s]) <= 5  # sizes go up to 90; the best-fitting document closes the gap
    assert sorted(rows) == sorted(mixture(docs.repartition(7), weights).collect())
    mixed = mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    times = {r.doc_id: r.times for r in rows}
    expected = Counter()
    for r in docs.collect():
        expected[r.doc_id] += times[r.doc_id]
    assert Counter(r.doc_id for r in mixed.collect()) == +expected


def test_shorter_documents_fill_the_gap_that_a_long_one_leaves(spark):
    """Each source has one document with half of its words, wherever the seeded order puts it."""
    rows = [(s * 1000 + i, "w " * (500 if i == 0 else 5), f"s{s}", "x", 0) for s in range(12) for i in range(101)]
    docs = spark.createDataFrame([*rows, (99_999, "w " * 6000, "rest", "x", 0)], SCHEMA)
    weights = {f"s{s}": 1 for s in range(12)} | {"rest": 12}
    for max_epochs in (0.5, 0.7):
        taken, target = Counter(), {}
        for r in mixture(docs, weights, max_epochs=max_epochs).filter("doc_id < 99999").collect():
            taken[r.doc_id // 1000] += r.taken
            target[r.doc_id // 1000] = r.target
        assert all(abs(taken[s] - target[s]) <= 5 for s in target), (taken, target)


def test_shards_have_equal_rows_and_the_same_mixture(docs):
    rows = shard_documents(docs, 7).collect()
    texts = {r.doc_id: (r.text or "", r.source) for r in docs.collect()}
    assert len(rows) == docs.count()
    slots, mixture_of = defaultdict(list), defaultdict(Counter)
    for r in rows:
        text, source = texts[r.doc_id]
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        slots[r.shard].append(r.slot)
        mixture_of[source][r.shard] += 1
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for counts in mixture_of.values():
        assert max(counts[s] for s in range(7)) - min(counts[s] for s in range(7)) <= 2
    assert sorted(rows) == sorted(shard_documents(docs.repartition(2), 7).collect())
    assert len({r.shard for r in shard_documents(docs.limit(3), 7).collect()}) == 3


def test_no_documents(docs):
    assert shard_documents(docs.limit(0), 4).collect() == []
    assert mixture(docs.limit(0), {}).collect() == []
