"""Finds documents with equal texts by Grace hash partitioning.

Every task first folds the copies among its own documents, so a text that a third of all
documents share leaves each task once.  Spark then deals the distinct texts out by hash.  A
task whose share is larger than its memory allows partitions it into spill files by further
bits of the hash, again and again, until a part fits an open-addressing table.  The table
compares complete texts; equal hashes alone never make a copy.

What is known of each distinct text (its digest, its best document, its number of rows) is a
row without the text.  Joining it to the documents' digests gives the result; Spark splits
the tasks of that join where one text has very many copies.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.llm.batches import slices, texts_of

# Text that one open-addressing table holds at most, unless a single text is larger.
TABLE_BYTES = 64_000_000
SPILL_PARTS = 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"


class TextTable:
    """Distinct texts with their best document and number of rows, by open addressing.

    Entries lie in parallel lists.  ``slots`` holds their positions, found by linear probing
    from the hash; a slot matches if hash and complete text do.
    """

    def __init__(self):
        self.slots = np.full(1024, -1, np.int64)
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.best: list[tuple] = []
        self.rows: list[int] = []
        self.bytes = 0

    def add(self, key: int, text: bytes, best: tuple, rows: int) -> None:
        mask = len(self.slots) - 1
        at = key & mask
        while (i := int(self.slots[at])) >= 0:
            if self.hashes[i] == key and self.texts[i] == text:
                self.best[i] = min(self.best[i], best)
                self.rows[i] += rows
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.texts)
        self.hashes.append(key)
        self.texts.append(text)
        self.best.append(best)
        self.rows.append(rows)
        self.bytes += len(text) + 100
        if 2 * len(self.texts) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        mask = len(self.slots) - 1
        for i, key in enumerate(self.hashes):
            at = key & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i

    def entries(self) -> Iterator[tuple]:
        return zip(self.hashes, self.texts, self.best, self.rows)


ENTRY = pa.schema(
    [("hash", pa.int64()), ("text", pa.binary()), ("length", pa.int64()), ("doc_id", pa.int64()), ("rows", pa.int64())]
)


def _best(length: int, doc_id: int | None) -> tuple:
    """Sorts the longest original first, then the smallest doc_id, a missing one last."""
    return -length, doc_id is None, doc_id or 0


def _to_batches(entries: Iterator[tuple], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for key, text, (length, missing, doc_id), rows in entries:
        held.append((key - (key >> 63 << 64), text, -length, None if missing else doc_id, rows))
        n += len(text) + 100
        if n > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), ENTRY)], schema=ENTRY)
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), ENTRY)], schema=ENTRY)


def _from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for key, text, length, doc_id, rows in zip(*(batch.column(n).to_pylist() for n in ENTRY.names)):
            yield key % (1 << 64), text, _best(length, doc_id), rows


def squeezed(text: bytes | None) -> bytes:
    """The text without white space; these bytes stand only for themselves in UTF-8."""
    return (text or b"").translate(None, WHITE_SPACE)


def code_points(text: bytes | None) -> int:
    return len(text.decode()) if text else 0


def _fold(table_bytes: int) -> Callable:
    """Each task's own copies folded, as far as one table holds its texts."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable()
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = squeezed(text)
                table.add(xxhash.xxh3_64_intdigest(own), own, _best(code_points(text), doc_id), 1)
            if table.bytes > table_bytes:
                yield from _to_batches(table.entries())
                table = TextTable()
        yield from _to_batches(table.entries())

    return fold


def grace(entries: Iterator[tuple], table_bytes: int, level: int = 0) -> Iterator[tuple]:
    """Distinct texts of ``entries``; what exceeds one table goes through spill files."""
    table, entries = TextTable(), iter(entries)
    for entry in entries:
        table.add(*entry)
        # Past the last bits of the hash only equal hashes are left; they stay together.
        if table.bytes > table_bytes and len(table.texts) > 1 and level < 16:
            break
    else:
        yield from table.entries()
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        paths = [os.path.join(folder, str(i)) for i in range(SPILL_PARTS)]
        options = pa.ipc.IpcWriteOptions(compression="lz4")
        files = [pa.ipc.new_stream(p, ENTRY, options=options) for p in paths]
        held: list[list] = [[] for _ in paths]
        sizes = [0] * len(paths)

        def flush(part: int) -> None:
            for batch in _to_batches(iter(held[part])):
                files[part].write_batch(batch)
            held[part], sizes[part] = [], 0

        def put(entry: tuple) -> None:
            # The high bits: Spark's partitions and the table's slots use other ones.
            part = entry[0] >> (60 - 4 * level) & (SPILL_PARTS - 1) if level < 16 else 0
            held[part].append(entry)
            sizes[part] += len(entry[1])
            if sizes[part] > table_bytes // 32:
                flush(part)

        for entry in table.entries():
            put(entry)
        del table
        for entry in entries:
            put(entry)
        for part, file in enumerate(files):
            flush(part)
            file.close()
        for path in paths:
            with pa.OSFile(path) as source:
                yield from grace(_from_batches(pa.ipc.open_stream(source)), table_bytes, level + 1)


def _groups(table_bytes: int) -> Callable:
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def ready() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*held), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                ["digest", "keep_id", "keep_length", "group_size"],
            )

        for _, text, (length, missing, doc_id), rows in grace(_from_batches(slices(batches)), table_bytes):
            held.append((hashlib.sha256(text).digest(), None if missing else doc_id, -length, rows))
            if len(held) == 10_000:
                yield ready()
                held.clear()
        if held:
            yield ready()

    return groups


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([hashlib.sha256(squeezed(t)).digest() for t in texts], pa.binary()),
                pa.array([code_points(t) for t in texts], pa.int64()),
            ],
            ["doc_id", "digest", "length"],
        )


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For each row of ``docs``, its group of equal texts and the document that stays.

    Texts are equal if they are identical once spaces and the control characters 9 to 13 are
    deleted; NULL counts as empty.  Of a group the row with the most code points in the
    original text stays, then the smallest ``doc_id`` (a missing one comes last).

    Returns ``doc_id``, ``keep_id`` (the ``doc_id`` that stays), ``group_size`` (rows, copies
    included), ``kept`` and ``text_sha256`` (lowercase hex, of the text without white space).
    Rows that repeat a ``doc_id`` with the same text are one document: they count as copies in
    ``group_size`` and share one value of ``kept``.  An empty table gives an empty table.

    ``table_bytes`` bounds the text that a task holds in memory at once.
    """
    texts = texts_of(docs)
    groups = (
        texts.mapInArrow(_fold(table_bytes // 4), "hash long, text binary, length long, doc_id long, rows long")
        .repartition("hash")
        .mapInArrow(_groups(table_bytes), "digest binary, keep_id long, keep_length long, group_size long")
    )
    own = texts.mapInArrow(_digests, "doc_id long, digest binary, length long")
    return own.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
