"""Exact and near deduplication against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from meteolake.llm import exact_dedup, near_dedup
from meteolake.llm.components import connected
from meteolake.llm.dart_hash import signatures
from meteolake.llm.tables import new_digest_index

SCHEMA = "doc_id long, text string, class int, digest string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA).repartition(3)


def test_exact_duplicates_keep_the_smallest_id(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (1, "a b "), (4, None), (7, ""), (8, "A b"), (2, "\x1ca"), (2, "\x1ca")]
    rows = exact_dedup.exact_duplicates(documents(spark, texts), new_digest_index(spark)).collect()
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.keep_id, r.group_size) == (min(digest[r.text_sha256]), len(digest[r.text_sha256]))
        assert r.doc_id in digest[r.text_sha256]
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(min(ids) for ids in groups.values())


def test_the_index_remembers_earlier_batches(spark):
    index = new_digest_index(spark)
    first, second = documents(spark, [(10, "x"), (11, "y")]), documents(spark, [(1, "x"), (2, "z"), (3, "z")])
    assert [r.doc_id for r in exact_dedup.drop_exact_duplicates(first, index).orderBy("doc_id").collect()] == [10, 11]
    kept = exact_dedup.drop_exact_duplicates(second, index)
    assert kept.columns == second.columns and [r.doc_id for r in kept.collect()] == [2]
    again = exact_dedup.exact_duplicates(second, index).collect()  # a rerun gives the same verdicts
    assert {(r.doc_id, r.keep_id, r.kept) for r in again} == {(1, 10, False), (2, 2, True), (3, 2, False)}
    assert index.known().count() == 3


def test_the_index_is_not_shuffled_when_a_batch_meets_it(spark):
    index = new_digest_index(spark)
    exact_dedup.drop_exact_duplicates(documents(spark, [(1, "x")]), index)
    batch = spark.range(10).selectExpr("cast(id as string) as _text_digest").hint("merge")
    plan = batch.join(index.known().hint("merge"), "_text_digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_darts_agree_as_often_as_the_sets_overlap():
    rng = np.random.default_rng(3)
    element = rng.integers(0, 2**63, 400).astype(np.uint64)
    weight = rng.integers(1, 12, (2, 400)) / 2.0
    weight[1] = np.where(rng.random(400) < 0.7, weight[0], weight[1])
    signed = signatures(np.repeat([0, 1], 400), np.tile(element, 2), weight.reshape(-1), 3, 6000)
    true = np.minimum(*weight).sum() / np.maximum(*weight).sum()
    assert abs((signed[0] == signed[1]).mean() - true) < 0.025
    assert not signed[2].any()


def jaccard(a, b, size=5):
    def shingles(t):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", t) if w]
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a and b else 0.0


def linked_groups(texts):
    """For each text the first one that links of 0.8 or more lead to, by comparing all pairs."""
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if jaccard(texts[i] or "", texts[j] or "") >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(texts))]


def test_near_duplicates_are_the_linked_groups(spark):
    """Made-up texts: copies with a few words changed, and texts that share half a passage."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = ["", None, " ", "one two", "one  two", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(60, 200))]
        texts.append(" ".join(base))
        for changes in (1, 2, 3):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base[: len(base) // 2] + [word() for _ in base]))
    root = linked_groups(texts)
    found = near_dedup.near_duplicates(documents(spark, enumerate(texts))).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(root))
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)
    left = near_dedup.drop_near_duplicates(documents(spark, enumerate(texts)))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(root))


def test_another_text_under_a_dropped_id_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    texts = [(1, text), (2, text + " more"), (2, "a text of its own that is like no other"), (3, None)]
    left = near_dedup.drop_near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.text) for r in left} == {texts[0], *texts[2:]}


def test_links_beside_a_large_group_are_found(spark):
    """Made-up texts: many copies of one text, and twins that are close to each other but only
    fairly close to those copies, so that all of them meet in the same buckets."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))

    def changed(words, places):
        return [word() if i in places else w for i, w in enumerate(words)]

    base = [word() for _ in range(100)]
    texts = [base] + [changed(base, {rng.randrange(100)}) for _ in range(40)]
    for _ in range(25):
        twin = changed(base, {10 + rng.randrange(10), 40 + rng.randrange(10), 70 + rng.randrange(10)})
        texts += [twin, changed(twin, {99})]
    texts = [" ".join(t) for t in texts]
    root = linked_groups(texts)
    assert len(set(root)) > 15
    found = near_dedup.near_duplicates(documents(spark, enumerate(texts)), leaders=1).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(root))


def test_no_documents(spark):
    none = documents(spark, [(1, "x")]).limit(0)
    assert near_dedup.near_duplicates(none).collect() == []
    assert exact_dedup.exact_duplicates(none, new_digest_index(spark)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_a_search(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(100, 130)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    reach = {n: {n} for link in links for n in link if link[0] != link[1]}
    for _ in reach:
        for a, b in links:
            if a != b:
                reach[a] = reach[b] = reach[a] | reach[b]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: min(group) for n, group in reach.items()}
    assert len(found) == len(reach)
