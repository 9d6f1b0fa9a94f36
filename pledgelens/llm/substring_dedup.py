"""Removes passages that an earlier document already has, found by recompression.

Recompression rewrites a word sequence in rounds.  A round first names every maximal run of
one symbol, then splits the symbols into two classes and names every pair of a first-class
symbol followed by a second-class one.  A name is a 64-bit hash of what it stands for, so
all tasks give equal pieces equal names without sharing a dictionary, and equal passages
get the same symbols, except near their ends, where the surroundings have a say.

Every symbol carries the range of words that decided it.  A window of ``window`` words
therefore has a set of symbols that depend on nothing outside it; the longest of them (ties:
the largest name) is its anchor, and equal windows have equal anchors.

1. Documents send their anchors; those that two documents share reveal possible repeats.
2. Windows with a shared anchor, or with none (inside long periodic stretches), send two
   hashes of their words.  A window is repeated if a smaller ``doc_id`` has the same two.
3. Words covered by a repeated window go.

Both exchanges first settle what they can within a batch of documents: of the documents in
a batch that share a key only one stands for it in the exchange.  A passage that a third of
all documents share thus sends one row per batch, not one per document, to the task that
compares it.

Documents are compared by 128 bits for each window, so that even among 10**13 windows no two
different ones are taken as equal.  Where a document's repeated windows lie is then looked up by
the first 64 bits, among that document's own windows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.llm.batches import slices, texts_of, whole_groups

WINDOW = 50
ROUNDS = 4
FAR = 1 << 40


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of ``a`` followed by ``b``."""
    return _mix(a * np.uint64(0x9E3779B97F4A7C15) + _mix(b))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Two independent hashes of each word, one in each row."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64)
    return np.ascontiguousarray(digests.reshape(-1, 2).T)


def _before(x: np.ndarray) -> np.ndarray:
    return np.concatenate((x[:1], x[:-1]))


def _after(x: np.ndarray) -> np.ndarray:
    return np.concatenate((x[1:], x[-1:]))


def recompress(symbols: np.ndarray, wall: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Names, lengths in words, and deciding ranges ``[low, high)`` of the final symbols.

    ``wall`` marks separators between documents: they have unique symbols, never join others,
    and whatever they decided has an infinite range.
    """
    n = len(symbols)
    low, high = np.arange(n), np.arange(1, n + 1)
    low[wall], high[wall] = -FAR, FAR
    length = np.ones(n, np.int64)
    for turn in range(rounds):
        # Runs: that a run ends here depends on both neighbours.
        first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
        last = np.concatenate((first[1:], [len(symbols)])) - 1
        count = last - first + 1
        low = np.minimum(low[first], low[np.maximum(first - 1, 0)])
        high = np.maximum(high[last], high[np.minimum(last + 1, len(high) - 1)])
        symbols, length, wall = symbols[first], length[first] * count, wall[first]
        run = count > 1
        symbols[run] = _named(symbols[run], count[run].astype(np.uint64))
        # Pairs: a first-class symbol looks at what follows, a second-class one at what precedes.
        second = (_mix(symbols + np.uint64(turn)) & np.uint64(1)).astype(bool)
        head = ~second & ~wall & _after(second & ~wall)
        head[-1] = False
        tail = np.concatenate(([False], head[:-1]))
        low, high = np.where(second & ~tail, np.minimum(low, _before(low)), low), np.where(second, high, np.maximum(high, _after(high)))
        at = np.flatnonzero(head)
        symbols[at] = _named(symbols[at], symbols[at + 1])
        length[at] += length[at + 1]
        low[at], high[at] = np.minimum(low[at], low[at + 1]), np.maximum(high[at], high[at + 1])
        keep = ~tail
        symbols, length, wall, low, high = symbols[keep], length[keep], wall[keep], low[keep], high[keep]
    return symbols, length, low, high


def _largest_over(n: int, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the largest ``value`` whose range ``[low, high]`` holds it, else 0."""
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    out = np.zeros(n, np.uint64)
    for k in range(int(level.max(initial=0)), -1, -1):
        here = level == k
        np.maximum.at(out, low[here], value[here])
        np.maximum.at(out, high[here] - (1 << k) + 1, value[here])
        if k:
            half = 1 << (k - 1)
            out[half:] = np.maximum(out[half:], out[:-half].copy())
    return out


class Sequence:
    """The words of several documents as one sequence with separators around each document."""

    def __init__(self, texts: list[bytes | None], window: int):
        self.words = [t.split() if t else [] for t in texts]
        self.window = window
        size = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(size + 1)
        self.start = self.ends - size
        self.n = int(self.ends[-1]) + 1
        self.symbols, self.more = word_hashes([w for ws in self.words for w in (b"", *ws)] + [b""])
        self.wall = np.zeros(self.n, bool)
        self.wall[0] = self.wall[self.ends] = True
        self.symbols[self.wall] = _mix(np.arange(len(size) + 1, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        self.doc = np.append(np.repeat(np.arange(len(size)), size + 1), len(size) - 1)
        # Where a whole window fits.
        self.fits = ~self.wall & (np.arange(self.n) + window <= self.ends[self.doc])

    def window_hashes(self, second: bool = False) -> np.ndarray:
        """A hash of the words of the window at each place where one fits; a ``second`` one is independent."""
        symbols, base = (self.more, 0x2545F4914F6CDD1D) if second else (self.symbols, 0x5851F42D4C957F2D)
        up, down = np.full(self.n, base, np.uint64), np.full(self.n, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * np.cumprod(up))))
        at = np.flatnonzero(self.fits)
        return _mix((total[at + self.window] - total[at]) * np.cumprod(down)[at])

    def anchors(self) -> np.ndarray:
        """The anchor of the window at each place where one fits, 0 for none."""
        symbols, length, low, high = recompress(self.symbols.copy(), self.wall)
        good = high - low <= self.window
        symbols, length, low, high = symbols[good], length[good], low[good], high[good]
        doc = self.doc[low]
        begin, end = np.maximum(high - self.window, self.start[doc]), np.minimum(low, self.ends[doc] - self.window)
        some = begin <= end
        value = np.minimum(length[some], 63).astype(np.uint64) << np.uint64(58) | symbols[some] >> np.uint64(6)
        return _largest_over(self.n, begin[some], end[some], value)[self.fits]


ROUTED = "route long, more long, key long, doc_id long, settled boolean"


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first one does."""
    return np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))[: len(columns[0])]


def _routed(key: np.ndarray, more: np.ndarray, doc_id: np.ndarray, every: bool) -> pa.RecordBatch:
    """Distinct rows for the exchange; settled ones go to any task.  Keys are equal if ``more`` is, too.

    For each key the smallest doc_id represents the batch.  The others are settled: that an
    earlier document has the key is known.  With ``every``, the representative is settled as
    well if the batch has another document with the key.
    """
    order = np.lexsort((doc_id, more, key))
    key, more, doc_id = key[order], more[order], doc_id[order]
    new = _changes(key, more, doc_id)
    key, more, doc_id = key[new], more[new], doc_id[new]
    new_key = _changes(key, more)
    settled = ~new_key
    if every and len(key):
        settled |= np.concatenate((~new_key[1:], [False]))
    key = key.view(np.int64)
    route = np.where(new_key, key, _mix(doc_id.view(np.uint64) + key.view(np.uint64)).view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(route), pa.array(more.view(np.int64)), pa.array(key, mask=new_key), pa.array(doc_id), pa.array(settled)],
        ["route", "more", "key", "doc_id", "settled"],
    )


def _send_anchors(window: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seq = Sequence(batch.column("text").to_pylist(), window)
            anchor, doc = seq.anchors(), seq.doc[seq.fits]
            step = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))[: len(doc)]
            doc_id = batch.column("doc_id").to_numpy()[doc[step]]
            # An anchor only reveals what may repeat, so one hash will do.
            yield _routed(anchor[step], np.zeros(len(doc_id), np.uint64), doc_id, every=True)

    return send


def _settle(every: bool) -> Callable:
    """Keys that another (``every``) or an earlier document has, as (doc_id, key) rows."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "route"):
            route, doc_id = table["route"].to_numpy(), table["doc_id"].to_numpy()
            own = table["key"].is_null().to_numpy()
            key = np.where(own, route, table["key"].fill_null(0).to_numpy())
            group = np.cumsum(_changes(route, table["more"].to_numpy())) - 1
            smallest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, group[own], doc_id[own])
            hit = table["settled"].to_numpy(zero_copy_only=False) | (own & (doc_id > smallest[group]))
            if every:
                largest = np.full(group[-1] + 1, np.iinfo(np.int64).min)
                np.maximum.at(largest, group[own], doc_id[own])
                # Windows without an anchor are compared wherever they are.
                hit |= own & ((doc_id < largest[group]) | (key == 0))
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[hit]), pa.array(key[hit])], ["doc_id", "key"])

    return settle


def _send_windows(window: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seq = Sequence(batch.column("text").to_pylist(), window)
            doc, anchor = seq.doc[seq.fits], seq.anchors()
            likely = _is_listed(anchor.view(np.int64), doc, batch.column("keys"))
            doc_id = batch.column("doc_id").to_numpy()[doc[likely]]
            yield _routed(seq.window_hashes()[likely], seq.window_hashes(second=True)[likely], doc_id, every=False)

    return send


def _is_listed(value: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its row."""
    out = np.zeros(len(value), bool)
    bounds = np.searchsorted(row, np.arange(len(lists) + 1))
    for i, keys in enumerate(lists):
        a, b = bounds[i], bounds[i + 1]
        if keys.is_valid and a < b:
            out[a:b] = np.isin(value[a:b], keys.values.to_numpy())
    return out


def _cut(window: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            some = batch.column("keys").is_valid().to_numpy(zero_copy_only=False)
            texts = batch.column("text").to_pylist()
            words = [t.split() if t else [] for t in texts]
            removed = np.zeros(len(texts), np.int64)
            at = np.flatnonzero(some)
            if len(at):
                seq = Sequence([texts[i] for i in at], window)
                hit = _is_listed(seq.window_hashes().view(np.int64), seq.doc[seq.fits], batch.column("keys").take(pa.array(at)))
                # A word goes if a repeated window starts within the window's length before it.
                starts = np.zeros(seq.n + 1, np.int64)
                starts[1:][np.flatnonzero(seq.fits)[hit]] = 1
                starts = np.cumsum(starts)
                place = np.arange(seq.n)
                gone = starts[place + 1] - starts[np.maximum(place + 1 - window, 0)] > 0
                for j, i in enumerate(at):
                    own = gone[seq.start[j] : seq.ends[j]]
                    removed[i] = own.sum()
                    words[i] = [w for w, g in zip(words[i], own.tolist()) if not g]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(w) for w in words], pa.int64()) if not len(at) else pa.array(np.array([len(w) for w in words]) + removed),
                    pa.array(removed),
                    pa.array([b" ".join(w) for w in words], pa.binary()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages of ``window`` words and more that an earlier document has.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by single spaces).

    Words are runs of characters other than space and the control characters 9 to 13.  A word
    goes if a window of one document covers it and the same word sequence starts in a document
    with a smaller ``doc_id``; repeats within one document stay.  A NULL or empty text has no
    words and gives an empty ``kept_text``.  Rows that share a ``doc_id`` are no earlier than
    each other; both lose what a smaller id has.  A row without ``doc_id`` keeps all its words
    and takes none from others.  An empty table gives an empty table.
    """
    texts = texts_of(docs)
    known = texts.where("doc_id is not null")

    def compared(sent: DataFrame, every: bool) -> DataFrame:
        found = sent.repartition("route").sortWithinPartitions("route", "more").mapInArrow(_settle(every), "doc_id long, key long")
        return found.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    shared = compared(known.mapInArrow(_send_anchors(window), ROUTED), every=True)
    # Both joins deal the texts out by doc_id, so Spark shuffles them once.
    likely = known.join(shared, "doc_id").mapInArrow(_send_windows(window), ROUTED)
    repeated = compared(likely, every=False)
    without_id = texts.where("doc_id is null").withColumn("keys", F.lit(None).cast("array<long>"))
    cut = known.join(repeated, "doc_id", "left").unionByName(without_id).mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text binary"
    )
    return cut.withColumn("kept_text", F.col("kept_text").cast("string"))
