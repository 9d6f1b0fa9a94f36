"""Mixes sources to target weights by counting documents of each exact length.

A source's target is a number of words.  Whole copies of the source go in first.  For the rest,
every length gives its even share of documents, up to a small remaining budget; a bounded
knapsack over the lengths still free, solved by dynamic programming, then fills that budget as
exactly as the lengths allow.  The outcome says how many documents of each length to take;
which ones is decided by a seeded hash of their ids.

Documents of one length are ranked by that hash in separate ranges, and the ranges' sizes are
added up.  A source whose documents all have one length is thus not ranked by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.llm.batches import saved

SEED = 17
RANGES = 256
# Words that the dynamic programme distributes, at most.
LAST_BUDGET = 20_000
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and the control characters 9 to 13; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, total: Fraction, most: int) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a source cannot take is shared among the others by weight, until none is above.
    """
    out, open_sources, left = {}, [s for s in sizes if sizes[s]], Fraction(total)
    out |= {s: Fraction(0) for s in sizes if not sizes[s]}
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if left * weights[s] >= most * sizes[s] * weight]
        if not full:
            out |= {s: left * weights[s] / weight for s in open_sources}
            break
        out |= {s: Fraction(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return out


def fitting_counts(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take, so that their words come closest to ``budget``.

    ``budget`` is at most all words together.  Never takes more than there are.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if not total:
        return [0] * len(lengths)
    even = max(0, budget - min(LAST_BUDGET, budget // 2))
    taken, carried = [], 0
    # From the longest down, so that what a length cannot place exactly goes to shorter ones.
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    taken = [0] * len(lengths)
    for i in order:
        if lengths[i]:
            carried += even * lengths[i] * counts[i]
            taken[i] = min(counts[i], carried // (total * lengths[i]))
            carried -= taken[i] * lengths[i] * total
    rest = budget - sum(lengths[i] * taken[i] for i in order)
    # Which sums up to a little over the rest can be reached?  Bit s of ``reach`` stands for s.
    shortest = min((lengths[i] for i in order if lengths[i] and counts[i] > taken[i]), default=0)
    mask = (1 << (rest + shortest + 1)) - 1
    reach, steps = 1, []
    for i in order:
        free = counts[i] - taken[i]
        if not lengths[i] or lengths[i] > rest + shortest:
            continue
        part, free = 1, min(free, (rest + shortest) // lengths[i])
        while free > 0:
            n = min(part, free)
            steps.append((i, n, reach))
            reach |= reach << n * lengths[i] & mask
            free -= n
            part *= 2
    best = min((s for s in (_below(reach, rest), _above(reach, rest)) if s is not None), key=lambda s: (abs(s - rest), s))
    for i, n, before in reversed(steps):
        if not before >> best & 1:
            taken[i] += n
            best -= n * lengths[i]
    return taken


def _below(reach: int, at: int) -> int:
    return (reach & ((1 << (at + 1)) - 1)).bit_length() - 1


def _above(reach: int, at: int) -> int | None:
    high = reach >> (at + 1)
    return at + 1 + (high & -high).bit_length() - 1 if high else None


def _plan(histogram: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source, whole copies and how many documents go in once more."""
    h = histogram.sort_values("size")
    sizes, counts = h["size"].tolist(), h["documents"].tolist()
    words, target = sum(s * c for s, c in zip(sizes, counts)), round(h["target"].iloc[0])
    copies = target // words if words else 0
    extra = fitting_counts(sizes, counts, target - copies * words)
    return pd.DataFrame({"source": h["source"], "size": h["size"], "copies": copies, "extra": extra})


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: Fraction = Fraction(3, 2), most: int = 2, seed: int = SEED) -> DataFrame:
    """How often each document goes into a mix of ``share`` times all words.

    Sources in the order of their names' code points, NULL last, have the given ``weights``,
    which repeat.  No source exceeds ``most`` times its size; see ``targets``.  Sources with few
    documents come as close to their targets as their lengths allow.

    Returns a row for each row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``copies`` (0 to ``most``).  The same input and ``seed`` give the
    same mix.  Texts without words have size 0 and are not taken.  Rows that repeat a
    ``doc_id`` count one by one; of fully equal ones it is open which is taken.  An empty table
    gives an empty table.  One row per source comes to the driver, which holds their weights.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size")
    )
    # Written once, without the texts, as each of the steps below reads it.
    sized = saved(sized, "word-counts")
    place = F.xxhash64("doc_id", F.lit(seed))
    ranked = sized.withColumns({"place": place, "range": F.shiftrightunsigned(place, 56).cast("int")})
    histogram = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    sizes = {r.source: int(r.words) for r in histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, share * sum(sizes.values()), most)
    spark = docs.sparkSession
    goals = spark.createDataFrame(
        [(s, sizes[s], float(wanted[s])) for s in names], "source string, source_size long, target double"
    )
    same_source = histogram.source.eqNullSafe(goals.source)
    plan = (
        histogram.join(F.broadcast(goals), same_source)
        .select(histogram.source, "size", "documents", "target")
        .groupBy("source")
        .applyInPandas(_plan, "source string, size long, copies long, extra long")
    )
    # Rows of a (source, size) before each range of places.
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranked.groupBy("source", "size", "range")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    )
    r, p = ranges.alias("r"), plan.alias("p")
    ranges = r.join(p, F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size"))).select(
        "r.source", "r.size", "range", "before", "copies", "extra"
    )
    inside = Window.partitionBy("source", "size", "range").orderBy("place", "doc_id")
    d, r = ranked.withColumn("rank", F.row_number().over(inside)).alias("d"), ranges.alias("r")
    on = F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.size") == F.col("r.size")) & (F.col("d.range") == F.col("r.range"))
    mixed = d.join(r, on).select(
        "doc_id", "d.source", "d.size", (F.col("copies") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")).alias("copies")
    )
    m, g = mixed.alias("m"), F.broadcast(goals).alias("g")
    return m.join(g, F.col("m.source").eqNullSafe(F.col("g.source"))).select(
        "doc_id", "m.source", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("copies")).otherwise(0).alias("copies")
    )
