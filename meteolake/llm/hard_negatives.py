"""Hard negatives: rows of another label that score close to an anchor's positives.

Vectors are scaled to whole numbers, so scores are exact. All rows are laid along a Hilbert
curve and stored as Parquet in blocks of neighbours, each with its smallest and largest value
in every dimension (a zone map). An anchor looks for the best rows within a window of scores.
Interval arithmetic on a block's zones bounds its scores for the anchor, so blocks that can't
hold one of the best are not read: the most promising ones are searched first, and what they
hold narrows the window for all others. No row that belongs in the result is left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import stored

BLOCK_BITS = 11  # a block has up to 2,048 rows
ZONES_TOGETHER = 1024
ASKED_TOGETHER = 512
BLOCKS_FIRST = 2
LARGEST = 1 << 20  # scaled components below this keep all scores exact in double precision
ANY = 1 << 53
CURVE_BITS = 4

KEYED = "vec_id long, label long, vector array<int>, curve binary"
FOUND = "anchor_id long, slot int, vec_id long, score long"
READ = "anchor_id long, slot int, asked_group int, block long, most double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of `cells` (whole numbers of `bits` bits) on the Hilbert curve, as
    big-endian bytes: reflections and exchanges of axes are undone from the highest bit down,
    and the rest is a Gray code."""
    x = cells.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = np.uint32((1 << bit) - 1)
        for axis in x:
            upper = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swapped = np.where(upper, np.uint32(0), (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flips
    planes = [(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with components floor(scale * x)."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall(F.col("embedding").cast("array<double>"), lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False)))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.cast("array<int>").alias("vector"))


def _filled(vector: str, dims: int) -> Column:
    return F.concat(F.col(vector), F.array_repeat(F.lit(0), F.lit(dims) - F.size(vector)))


def _along_the_curve(rows: DataFrame, dims: int) -> DataFrame:
    """`rows` with their place on the curve; their vectors have `dims` components."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), dims)
            # Cells are finest around zero, where most components lie.
            size = np.sign(vectors) * np.log2(1 + np.abs(vectors)) / np.log2(LARGEST)
            cells = ((size + 1) / 2 * ((1 << CURVE_BITS) - 1) + 0.5).astype(np.uint32)
            keys = [key.tobytes() for key in hilbert_keys(cells, CURVE_BITS)] if dims else [b""] * len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "label", "vector", "curve"])

    return rows.mapInArrow(place, KEYED)


class CandidateBlocks:
    """All rows in stored blocks of neighbours, and the zone maps of the blocks."""

    def __init__(self, rows: DataFrame):
        self.dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        rows = rows.withColumn("vector", _filled("vector", self.dims))
        placed = _along_the_curve(rows, self.dims).repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
        block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
        self.rows = stored(placed.select(block.alias("block"), "vec_id", "label", "vector"), "candidate-blocks")
        ends = [[of(F.col("vector")[i]) for i in range(self.dims)] for of in (F.min, F.max)]
        zones = self.rows.groupBy("block").agg(F.array(*ends[0]).alias("low"), F.array(*ends[1]).alias("high"))
        self.zones = stored(zones, "zone-maps")
        self.zone_groups = -(-max(self.zones.count(), 1) // ZONES_TOGETHER)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _bounds(asked: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """The blocks of `zones` whose scores can fall in a window; `most` is their highest possible one."""
    if not len(asked) or not len(zones):
        return pd.DataFrame(columns=["anchor_id", "slot", "asked_group", "block", "most"])
    anchors, low, high = _matrix(asked["vector"]), _matrix(zones["low"]).T, _matrix(zones["high"]).T
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    most, least = up @ high + down @ low, up @ low + down @ high
    a, z = np.nonzero((most >= asked["floor"].to_numpy()[:, None]) & (least <= asked["ceiling"].to_numpy()[:, None]))
    of = asked[["anchor_id", "slot", "asked_group"]].iloc[a].reset_index(drop=True)
    return of.assign(block=zones["block"].to_numpy()[z], most=most[a, z])


def _searcher(k: int, same_label: bool):
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The first k rows of one block in each anchor's window."""
        if not len(asked) or not len(held):
            return pd.DataFrame(columns=["anchor_id", "slot", "vec_id", "score"])
        ids, scores = held["vec_id"].to_numpy(), _matrix(asked["vector"]) @ _matrix(held["vector"]).T
        fits = (asked["label"].to_numpy()[:, None] == held["label"].to_numpy()) == same_label
        fits &= asked["anchor_id"].to_numpy()[:, None] != ids
        fits &= (scores >= asked["floor"].to_numpy()[:, None]) & (scores <= asked["ceiling"].to_numpy()[:, None])
        if len(ids) > k:
            fits &= scores >= np.partition(np.where(fits, scores, -np.inf), len(ids) - k, axis=1)[:, len(ids) - k, None]
        a, v = np.nonzero(fits)
        order = np.lexsort((ids[v], -scores[a, v], a))
        a, v = a[order], v[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        a, v = a[place < k], v[place < k]
        of = asked[["anchor_id", "slot"]].iloc[a].reset_index(drop=True)
        return of.assign(vec_id=ids[v], score=scores[a, v].astype(np.int64))

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


class CandidateBlocks:
    """All rows in stored blocks of neighbours, and the zone maps of the blocks."""

    def __init__(self, rows: DataFrame):
        self.dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        rows = rows.withColumn("vector", _filled("vector", self.dims))
        placed = _along_the_curve(rows, self.dims).repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
        block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
        self.rows = stored(placed.select(block.alias("block"), "vec_id", "label", "vector"), "candidate-blocks")
        low, high = (F.array(*[of(F.col("vector")[i]) for i in range(self.dims)]) for of in (F.min, F.max))
        self.zones = stored(self.rows.groupBy("block").agg(low.alias("low"), high.alias("high")), "zone-maps")
        self.zone_groups = -(-max(self.zones.count(), 1) // ZONES_TOGETHER)

    def to_read(self, asked: DataFrame, asked_groups: int) -> DataFrame:
        """Each anchor's blocks that can hold a row of its window."""
        each_zone_group = F.explode(F.sequence(F.lit(0), F.lit(self.zone_groups - 1)))
        each_asked_group = F.explode(F.sequence(F.lit(0), F.lit(asked_groups - 1)))
        zones = self.zones.withColumn("zone_group", _group(self.zone_groups, "block")).withColumn("asked_group", each_asked_group)
        asked, keys = asked.withColumn("zone_group", each_zone_group), ["asked_group", "zone_group"]
        return asked.groupBy(*keys).cogroup(zones.groupBy(*keys)).applyInPandas(_bounds, READ)

    def read(self, asked: DataFrame, chosen: DataFrame, k: int, same_label: bool) -> DataFrame:
        """What the chosen blocks hold for their anchors."""
        keys = ["asked_group", "block"]
        held = self.rows.join(chosen.select(*keys).distinct(), "block")
        asked = asked.join(chosen.select("anchor_id", "slot", "block"), ["anchor_id", "slot"])
        return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(_searcher(k, same_label), FOUND)

    def best_in_windows(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best rows, by score and then vec_id, for each row of `asked` (anchor_id, slot,
        label, vector, floor, ceiling): those of its label or of the others, but never the
        anchor, with a score from floor to ceiling."""
        groups = -(-max(asked.count(), 1) // ASKED_TOGETHER)
        asked = stored(asked.withColumn("asked_group", _group(groups, "anchor_id", "slot")), "windows")
        promising = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("most"), "block")
        first = self.to_read(asked, groups).withColumn("turn", F.row_number().over(promising))
        first = stored(first.filter(F.col("turn") <= BLOCKS_FIRST), "first-blocks")
        found = stored(_ranked(self.read(asked, first, k, same_label), k), "first-found")

        # Only a row as good as the k-th found so far can still change the result.
        reached = found.filter(F.col("rank") == k).select("anchor_id", "slot", F.col("score").alias("reached"))
        narrowed = asked.join(reached, ["anchor_id", "slot"], "left").withColumn("floor", F.greatest("floor", "reached")).drop("reached")
        rest = self.to_read(narrowed, groups).join(first, ["anchor_id", "slot", "block"], "left_anti")
        return _ranked(found.drop("rank").unionByName(self.read(narrowed, stored(rest, "other-blocks"), k, same_label)), k)


def _group(groups: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("int")


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of `vectors` (vec_id, label, embedding) where `anchor` holds.

    Components are scaled to floor(scale * x); a score is the inner product of two scaled
    vectors. An anchor's positives are the first `positives` other rows of its label. For each
    of them, the first `negatives` rows of other labels are returned whose score lies between
    `percent` of the positive's: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Higher scores come first, ties by smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null, non-finite or very large component
    take no part. Shorter vectors count as filled with zeros. A row that occurs twice is two
    candidates; of anchors with the same vec_id, the smallest row counts."""
    rows = usable_vectors(vectors, scale)
    blocks = CandidateBlocks(rows)
    chosen = usable_vectors(vectors.filter(anchor), scale).groupBy(F.col("vec_id").alias("anchor_id"))
    anchors = chosen.agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*")
    anchors = stored(anchors.withColumn("vector", _filled("vector", blocks.dims)), "anchors")

    everything = anchors.select("*", F.lit(0).alias("slot"), F.lit(-ANY).alias("floor"), F.lit(ANY).alias("ceiling"))
    best = blocks.best_in_windows(everything, positives, same_label=True)
    best = stored(best.select("anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = (F.col("positive_score") * p / 100 for p in percent)
    windows = best.select("anchor_id", "slot", F.ceil(low).alias("floor"), F.floor(high).alias("ceiling")).filter("floor <= ceiling")
    found = blocks.best_in_windows(anchors.join(windows, "anchor_id"), negatives, same_label=False)
    return best.join(found, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
