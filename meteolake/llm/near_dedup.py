"""Near-duplicate documents: DartMinHash signatures, banded joining, exact similarity.

Documents are sets of five-word shingles. Equal sets are one class from the start, so copies
cost nothing later. Classes that agree in a whole band of the signature meet in a bucket;
each is compared with a few leaders of the bucket, by the exact similarity of the sets. Pairs
that reach the threshold are links, and connected classes are one group. Where a bucket still
holds several groups, the pairs between them that can reach the threshold are compared too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import connected
from meteolake.llm.dart_hash import signatures
from meteolake.llm.storage import stored
from meteolake.llm.text_arrays import BASE, mix, slices, span_hashes, text_bytes, word_spans

SLICE_BYTES = 1 << 20
IS_WORD = ~np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
SIGNED = "doc_id long, text_key long, class long, bands array<long>"
SETS = "class long, shingles array<int>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, ordered by text and hash.

    Words are separated by ASCII white space. A text with fewer than `size` words has one
    shingle, of all its words; a text without words has none."""
    data = text_bytes(texts)
    words = word_spans(data, IS_WORD)
    value = span_hashes(data.data, words.start, words.end)
    n_words = np.bincount(words.doc, minlength=len(texts))
    before = np.cumsum(n_words) - n_words
    left = n_words[words.doc] - (np.arange(len(words.doc)) - before[words.doc])  # words from here on
    shingle = np.zeros(len(value), np.uint64)
    for k in range(size):
        ahead = np.concatenate((value[k:], np.zeros(min(k, len(value)), np.uint64)))
        shingle = np.where(left > k, (shingle + ahead) * np.uint64(BASE), shingle)
    starts = (left >= size) | (left == n_words[words.doc])
    doc, shingle = words.doc[starts], mix(shingle[starts])
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(first)
    return doc[at], shingle[at], np.diff(np.append(at, len(doc)))


def _class_ids(doc: np.ndarray, shingle: np.ndarray, docs: int) -> np.ndarray:
    """A hash of each text's set of shingles; 0 for an empty set."""
    total = np.zeros(docs, np.uint64)
    np.add.at(total, doc, mix(shingle ^ np.uint64(0x2545F4914F6CDD1D)))
    return np.where(np.bincount(doc, minlength=docs) > 0, mix(total) | np.uint64(1), np.uint64(0)).view(np.int64)


def _sign(docs: DataFrame, size: int, bands: int, rows: int, weighted: bool) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            doc, shingle, count = shingle_sets(batch["text"], size)
            weight = count.astype(np.float64) if weighted else np.ones(len(count))
            signed = signatures(doc, shingle, weight, len(batch), bands * rows).reshape(len(batch), bands, rows)
            band = np.broadcast_to(np.arange(bands, dtype=np.uint64), signed.shape[:2])
            for row in range(rows):
                band = mix(band * np.uint64(BASE) + signed[:, :, row])
            ends = np.arange(len(batch) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array(_class_ids(doc, shingle, len(batch))),
                    pa.ListArray.from_arrays(ends, band.reshape(-1).view(np.int64)),
                ],
                ["doc_id", "text_key", "class", "bands"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sign, SIGNED)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The shingles of each class, as 32-bit hashes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            doc, shingle, _ = shingle_sets(batch["text"], size)
            ends = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=len(batch))))).astype(np.int32)
            short = (shingle >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_class_ids(doc, shingle, len(batch))), pa.ListArray.from_arrays(ends, short)], ["class", "shingles"]
            )

    return docs.select("text").mapInArrow(hashes, SETS)


def _candidates(classes: DataFrame, leaders: int) -> DataFrame:
    """Pairs of classes that share a bucket: each member with each leader of the bucket.

    Leaders are drawn at random for each bucket, so most members of a large group of
    near-duplicates are joined by as many pairs as the bucket has members."""
    rows = classes.select("class", F.explode("bands").alias("bucket"))
    drawn = [F.min_by("class", F.xxhash64("bucket", "class", F.lit(i))).alias(f"leader{i}") for i in range(leaders)]
    buckets = rows.groupBy("bucket").agg(F.count("*").alias("members"), *drawn).filter("members > 1")
    pairs = rows.join(buckets, "bucket").select("class", F.explode(F.array(*[f"leader{i}" for i in range(leaders)])).alias("leader"))
    pairs = pairs.filter("class != leader")
    return pairs.select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b")).distinct()


def _centres(roots: DataFrame, links: DataFrame) -> DataFrame:
    """(root, centre) of each group: of its classes, the one with the most links."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    return roots.join(ends, "node").groupBy("root").agg(F.max_by("node", F.struct("degree", "node")).alias("centre"))


def _open_pairs(classes: DataFrame, sets: DataFrame, roots: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes that share a bucket but no group yet, and can reach the threshold.

    The classes of such a bucket are described by how they differ from the centre of its
    largest group: the shingles that only one of the two has. Classes x and y differ in
    |Dx| + |Dy| - 2 |Dx & Dy| shingles, so a pair that reaches the threshold shares at least a
    known number of differences; and it shares at least one, unless both are as close to the
    centre as the threshold asks, which makes them one group. Differences are ordered, rarest
    first, and a pair is taken if it shares one with enough others behind it on both sides. No
    pair that reaches the threshold is left out, and members of the largest group are not
    paired with each other."""
    allowed = (1 - threshold) / (1 + threshold)  # share of |x| + |y| in which a linked pair may differ
    groups = roots.select(F.col("node").alias("class"), "root")
    rows = classes.join(groups, "class", "left").select("class", F.coalesce("root", "class").alias("part"), F.explode("bands").alias("bucket"))
    parts = rows.groupBy("bucket", "part").agg(F.count("*").alias("held"))
    buckets = parts.groupBy("bucket").agg(
        F.sum("held").alias("members"), F.count("*").alias("parts"), F.max_by("part", F.struct("held", "part")).alias("largest")
    )
    rows = rows.join(buckets.filter("parts > 1 and members > 2"), "bucket").select("class", "part", "largest").distinct()
    centres = _centres(roots, links).select(F.col("root").alias("largest"), "centre")
    rows = rows.join(centres, "largest", "left").withColumn("centre", F.coalesce("centre", "largest"))

    rows = rows.join(sets, "class").join(sets.select(F.col("class").alias("centre"), F.col("shingles").alias("of_centre")), "centre")
    differences = F.concat(F.array_except("shingles", "of_centre"), F.array_except("of_centre", "shingles"))
    size, differ = F.size("shingles"), F.size("differences")
    rows = rows.withColumn("differences", differences).select(
        "class",
        "part",
        "largest",
        "centre",
        "differences",
        (differ <= allowed * (size + F.size("of_centre"))).alias("close"),
        (differ - allowed * size).alias("excess"),
        (differ - allowed * size * (1 + 1 / threshold)).alias("least"),  # differences shared with any partner
    )
    rows = stored(rows, "differences")

    single = rows.select("largest", "class", F.explode("differences").alias("difference"))
    held = single.groupBy("largest", "difference").agg(F.count("*").alias("holders")).filter("holders > 1")
    ordered = single.join(held, ["largest", "difference"]).groupBy("largest", "class")
    ordered = ordered.agg(F.sort_array(F.collect_list(F.struct("holders", "difference"))).alias("ordered"))
    ordered = ordered.select("largest", "class", F.size("ordered").alias("shareable"), F.posexplode("ordered").alias("at", "one"))
    ordered = ordered.select("largest", "class", "one.difference", (F.col("shareable") - F.col("at")).alias("left"))
    kept = ordered.join(rows.drop("differences", "centre"), ["largest", "class"]).filter(F.col("left") >= F.col("least") - 1e-6)
    kept = stored(kept, "shareable-differences")

    a, b = kept.filter("part != largest and not close").alias("a"), kept.alias("b")
    same = (F.col("a.largest") == F.col("b.largest")) & (F.col("a.difference") == F.col("b.difference"))
    once = F.expr("a.part != b.part and (b.part = b.largest or b.close or a.class < b.class)")
    able = F.col("a.excess") + F.col("b.excess") <= 2 * F.least("a.left", "b.left") + 1e-6
    pairs = a.join(b, same & once & able).select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
    pairs = pairs.union(rows.filter("close and part != largest").select("class", "centre"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of `threshold` or more."""
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(shared >= threshold * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _verdicts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    rows: int = 5,
    leaders: int = 3,
    weighted: bool = False,
) -> DataFrame:
    """The rows of `near_duplicates` with text_key, a hash of the text, beside doc_id."""
    signed = stored(_sign(docs, shingle_words, bands, rows, weighted), "signatures")
    classes = signed.filter("class != 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    pairs = stored(_candidates(classes, leaders), "candidate-pairs")

    # Shingle sets are made again, from the text, for the few classes that have a partner.
    named = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = classes.select("class", "doc_id").join(named, "class").select("doc_id").distinct()
    sets = _sets(docs.join(chosen, "doc_id", "left_semi"), shingle_words).join(named, "class", "left_semi")
    sets = stored(sets.dropDuplicates(["class"]), "shingle-sets")
    links = stored(_links(pairs, sets, threshold), "leader-links")
    roots = connected(links)
    more = _links(_open_pairs(classes, sets, roots, links, threshold), sets, threshold)
    roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    members = signed.select("doc_id", "text_key", "class").join(roots.select(F.col("node").alias("class"), "root"), "class", "left")
    own = F.when(F.col("class") == 0, F.struct(F.lit(True).alias("alone"), F.col("doc_id").alias("id")))
    grouped = F.coalesce(own, F.struct(F.lit(False).alias("alone"), F.coalesce("root", "class").alias("id")))
    members = members.select("doc_id", "text_key", grouped.alias("group"))
    groups = members.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return members.join(groups, "group").select(
        "doc_id", "text_key", "group_id", "group_size", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    rows: int = 5,
    leaders: int = 3,
    weighted: bool = False,
) -> DataFrame:
    """Per row of `docs`: doc_id, group_id (the smallest doc_id of its group of
    near-duplicates), group_size and kept (whether it is that smallest one).

    Two texts are linked if the Jaccard similarity of their shingle sets is `threshold` or
    more. With `weighted`, signatures count how often a shingle occurs, so that repeated
    passages weigh more in finding candidates. Null, empty and blank texts are groups of
    their own. Rows that share a doc_id and their text are all kept or all not. Other columns
    are not read."""
    return _verdicts(docs, threshold, shingle_words, bands, rows, leaders, weighted).drop("text_key")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that stay: one document of each group, with all its columns.

    Rows go by doc_id and text, so another text under the doc_id of a near-duplicate stays."""
    dropped = _verdicts(docs, **options).filter("not kept").select("doc_id", F.col("text_key").alias("_text_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return keyed.join(dropped, ["doc_id", "_text_key"], "left_anti").select(*docs.columns)
