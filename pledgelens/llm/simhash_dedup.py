"""Near duplicates by SimHash fingerprints and an inverted index of their bytes.

A fingerprint has 64 bits, eight bytes at eight positions.  Fingerprints that differ in at
most ``max_bits`` bits differ in at most that many bytes, so they share at least
``8 - max_bits`` bytes at the same positions.  The index lists fingerprints under groups of
positions and the bytes there.  The groups are chosen so that any set of that many positions
contains one of them: every pair to be found meets in some list.

Within a list, the positional bytes that two fingerprints share are counted; pairs that reach
the guaranteed minimum are verified by their differing bits.  A list then returns one link
for each fingerprint that joined another, not one for each pair, and a fingerprint that has
joined is not compared again by those still to be joined.  Equal fingerprints are one entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.llm.batches import saved, slices, texts_of, whole_groups
from pledgelens.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text; see ``near_duplicates`` for its definition."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    end = np.cumsum(size + 1) - 1
    start = end - size
    last = end[words - 1 :] if len(parts) >= words else end[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(start.tolist(), last.tolist())), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    # A bit is counted in its own byte; 255 rows at a time cannot overflow it.
    for i in range(0, len(hashes), 8160):
        bits = np.unpackbits(hashes[i : i + 8160].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "little")


def _fingerprints(words: int) -> Callable:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    return compute


def position_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions to index, so that any ``8 - max_bits`` positions contain a group.

    Groups have three positions, or as many as are guaranteed if those are fewer.  They are
    chosen greedily: each one covers the most sets that none covers yet.
    """
    shared = 8 - max_bits
    if shared < 1:
        raise ValueError("max_bits must be under 8: otherwise no shared byte is guaranteed")
    open_sets = {frozenset(s) for s in combinations(range(8), shared)}
    groups = []
    while open_sets:
        best = max(combinations(range(8), min(3, shared)), key=lambda g: sum(s.issuperset(g) for s in open_sets))
        groups.append(best)
        open_sets = {s for s in open_sets if not s.issuperset(best)}
    return groups


def _links_of(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``prints``, by search from each in turn."""
    if len(prints) == 2:
        if int(prints[0] ^ prints[1]).bit_count() <= max_bits:
            yield prints[:1], prints[1:]
        return
    rest = prints
    while len(rest) > 1:
        found, rest = [rest[0]], rest[1:]
        while found and len(rest):
            one = found.pop()
            differ = rest ^ one
            likely = np.flatnonzero((differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits)
            near = likely[np.bitwise_count(differ[likely]) <= max_bits]
            if len(near):
                joined = rest[near]
                yield np.full(len(joined), one), joined
                found.extend(joined)
                rest = np.delete(rest, near)


def _linked(max_bits: int) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "list"):
            keys, prints = table["list"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            size = np.diff(np.append(first, len(keys)))
            found = []
            for a, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
                found.extend(_links_of(prints[a : a + n], max_bits))
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return link


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For each row of ``docs`` its fingerprint and its group of near duplicates.

    The text's letters A-Z are lowered; words are runs of characters other than space and the
    control characters 9 to 13; shingles are ``words`` consecutive words joined by single
    spaces, repeats included, or all words of a shorter text.  Each is hashed by XXH64 with seed
    42.  A bit of the fingerprint is 1 if over half the hashes have it.  A NULL text or one
    without words has fingerprint 0 and links like any other.

    Documents link if their fingerprints differ in at most ``max_bits`` bits.  Returns
    ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the smallest
    ``doc_id`` that can be reached over links, itself included.  Rows without ``doc_id`` take
    part in linking but never name a group that has an id.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    prints = saved(texts_of(docs).mapInArrow(_fingerprints(words), "doc_id long, bits long"), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    bits = F.col("bits")
    lists = [
        F.xxhash64(F.lit(i), *(bits.bitwiseAND(F.lit((255 << 8 * p) - (1 << 64 if p == 7 else 0))) for p in group))
        for i, group in enumerate(position_groups(max_bits))
    ]
    index = distinct.select("bits", F.explode(F.array(*lists)).alias("list"))
    links = index.repartition("list").sortWithinPartitions("list").mapInArrow(_linked(max_bits), "a long, b long")
    groups = components(links)
    # The smallest id of a component, over all fingerprints in it.
    placed = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_bits = placed.join(named, "component").select("bits", "component_id")
    return prints.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
