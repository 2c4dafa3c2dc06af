"""Mixing sources to target weights by capped water-filling.

Each source asks for its weighted share of the whole. A source whose share is above
`max_epochs` repetitions of its words is clamped there, and what it leaves is shared again by
weight, until no share is above its limit. Every document is then taken a whole number of
times, and a seeded selection of documents once more, to make up the fraction."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meteolake.llm.storage import stored

BIN_BITS = 12
FIRST, LAST = -(1 << 63), (1 << 63) - 1
RUNS = "array<struct<start: long, end: long, longest: double>>"
PLAN = (
    f"source string, source_size long, target double, whole int, missing double, runs {RUNS}, dropped {RUNS}, "
    "extra_id long, extra_size long"
)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words: runs of characters other than ASCII white space; null has none."""
    return pc.fill_null(pc.count_substring_regex(texts, r"[^\x20\x09-\x0D]+"), 0).cast(pa.int64())


def water_fill(sizes: dict, weights: dict, total: float, max_epochs: float) -> dict:
    """The target of each source: `total` shared by weight, none above max_epochs times its size."""
    targets, left = {}, float(total)
    open_sources = [s for s in sizes if sizes[s]]
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * share > max_epochs * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(max_epochs * sizes[s]) if full else weights[s] * share
            left -= targets[s]
        open_sources = [s for s in open_sources if full and s not in full]
    return {s: targets.get(s, 0.0) for s in sizes}


def _until(order: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def _fill(sized: DataFrame, gaps: dict) -> tuple[dict, dict]:
    """Documents of each source that fill its gap in words: their runs, and what is still missing.

    Documents are taken in the seeded order. One that is longer than what is missing is passed
    over, and shorter ones after it go on filling the gap, until none fits. A run is a stretch of
    that order (start, end) with the greatest length that is taken there. Passed-over documents
    get ever shorter, which in a random order happens only a few times."""
    spark = sized.sparkSession
    runs, missing = {s: [] for s in gaps}, dict(gaps)
    starts = {s: FIRST for s in gaps if gaps[s] >= 1}
    while starts:
        # Sum by bins of the seeded order first; only one bin per source is summed row by row.
        state = F.broadcast(spark.createDataFrame([(s, at, missing[s]) for s, at in starts.items()], "of string, start long, gap double"))
        rows = sized.join(state, F.col("source").eqNullSafe(F.col("of"))).filter("shuffled >= start and size between 1 and gap")
        rows = rows.withColumn("bin", F.shiftright("shuffled", 64 - BIN_BITS))
        bins = rows.groupBy("source", "gap", "bin").agg(F.sum("size").alias("size")).withColumn("until", _until("bin"))
        within = F.max(F.when(F.col("until") <= F.col("gap"), F.col("until")))
        beyond = F.min(F.when(F.col("until") > F.col("gap"), F.col("bin")))
        found = bins.groupBy("source").agg(F.coalesce(within, F.lit(0)).alias("words"), beyond.alias("bin")).collect()
        words, cuts = {r["source"]: r["words"] for r in found}, {}
        split = [(r["source"], r["bin"], r["words"]) for r in found if r["bin"] is not None]
        if split:
            split = F.broadcast(spark.createDataFrame(split, "split_source string, split_bin long, before long"))
            edge = rows.join(split, F.col("source").eqNullSafe(F.col("split_source")) & (F.col("bin") == F.col("split_bin")))
            edge = edge.groupBy("source", "gap", "before", "shuffled").agg(F.sum("size").alias("size"))
            edge = edge.withColumn("until", F.col("before") + _until("shuffled")).filter("until > gap")
            cuts = edge.groupBy("source").agg(F.min("shuffled").alias("cut"), F.min(F.col("until") - F.col("size")).alias("words"))
            cuts = {r["source"]: (r["cut"], r["words"]) for r in cuts.collect()}
        after = {}
        for s, start in starts.items():
            cut, taken = cuts.get(s, (LAST + 1, words.get(s, 0)))
            if cut > start:
                runs[s].append((start, cut - 1, missing[s]))
            missing[s] -= taken
            if cut < LAST and missing[s] >= 1:
                after[s] = cut + 1
        starts = after
    return runs, missing


def _plan(sized: DataFrame, weights: dict, max_epochs: float) -> DataFrame:
    """One row per source: how often each document is taken, and which are taken once more.

    Those once more fill the gap up to the target. Where none fits any longer, the document
    closest in size to what is missing is added, and others are dropped for the words that this
    is too many, if that brings the source closer to its target. Only rows of sources, and so as
    many as `weights` has entries, come to the driver."""
    spark = sized.sparkSession
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = water_fill(sizes, weights, sum(sizes.values()), max_epochs)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    runs, missing = _fill(sized, {s: targets[s] - whole[s] * sizes[s] for s in sizes})

    def plan(extra: dict, dropped: dict) -> DataFrame:
        rows = [(s, sizes[s], targets[s], whole[s], missing[s], runs[s], dropped.get(s, []), *extra.get(s, (None, None))) for s in sizes]
        return F.broadcast(spark.createDataFrame(rows, PLAN))

    marked = _with_plan(sized, plan({}, {})).withColumn("more", _once_more(F.col("shuffled"), F.col("doc_id"), F.col("size")))
    marked = marked.select(sized["source"], "doc_id", "shuffled", "size", "more", F.col("_mixture_plan.missing").alias("missing"))
    misfit = F.abs(F.col("size") - F.col("missing"))
    best = marked.filter("not more and size > 0 and missing > 0").groupBy("source")
    best = best.agg(F.min(F.struct(misfit.alias("misfit"), "shuffled", "doc_id", "size")).alias("best")).collect()
    extra = {r["source"]: (r["best"]["doc_id"], r["best"]["size"]) for r in best}
    same = F.broadcast(spark.createDataFrame([(s, *e) for s, e in extra.items()], "of string, extra_id long, extra_size long"))
    same = sized.join(same, F.col("source").eqNullSafe(F.col("of")) & F.expr("doc_id = extra_id and size = extra_size"))
    above = {r["source"]: r["words"] - missing[r["source"]] for r in same.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    dropped, left = _fill(marked.filter("more"), above)
    extra = {s: extra[s] for s in above if abs(left[s]) < missing[s]}
    return plan(extra, {s: dropped[s] for s in extra})


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"),
    )


def _in_runs(runs: str, shuffled: Column, size: Column) -> Column:
    run = F.filter(runs, lambda r: (shuffled >= r["start"]) & (shuffled <= r["end"]))
    return F.coalesce((size > 0) & (size <= F.get(run, F.lit(0))["longest"]), F.lit(False))


def _once_more(shuffled: Column, doc_id: Column, size: Column) -> Column:
    """Whether a row is taken once more, given its source's row of the plan."""
    extra = (doc_id == F.col("_mixture_plan.extra_id")) & (size == F.col("_mixture_plan.extra_size"))
    filling = _in_runs("_mixture_plan.runs", shuffled, size) & ~_in_runs("_mixture_plan.dropped", shuffled, size)
    return filling | F.coalesce(extra, F.lit(False))


def _times(shuffled: Column, doc_id: Column, size: Column) -> Column:
    """How often a row is taken, given its source's row of the plan."""
    return F.col("_mixture_plan.whole") + _once_more(shuffled, doc_id, size).cast("int")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.select(F.struct("*").alias("_mixture_plan"))
    return rows.join(plan, rows["source"].cast("string").eqNullSafe(F.col("_mixture_plan.source")))


def mixture(docs: DataFrame, weights: dict, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Per row: doc_id, size in words, source_size, target (both of its source), times and taken.

    `taken` is the words that the mix takes of the row, repeats counted. `weights` has an
    entry for each source, None for null. Rows that share a doc_id and their text are taken
    equally often.
    A document without words is taken as often as its source's whole repetitions."""
    sized = stored(_sized(docs, seed), "document-sizes")
    rows = _with_plan(sized, _plan(sized, weights, max_epochs))
    times = _times(sized["shuffled"], sized["doc_id"], sized["size"])
    return rows.select(
        "doc_id", "size", "_mixture_plan.source_size", "_mixture_plan.target", times.alias("times"), (times * F.col("size")).alias("taken")
    )


def mix_documents(docs: DataFrame, weights: dict, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of `docs` as often as the mixture takes them, with their own columns."""
    sized = stored(_sized(docs, seed), "document-sizes")
    rows = _with_plan(docs.withColumn("_words", word_count("text")), _plan(sized, weights, max_epochs))
    times = _times(F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("_words"))
    return rows.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("_copy_of_row")).select(*docs.columns)
