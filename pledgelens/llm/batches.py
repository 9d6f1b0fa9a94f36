"""Helpers for functions that work on streams of Arrow batches inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pledgelens.session import work_root


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` as long, ``text`` as UTF-8 bytes, and the named extra columns."""
    # Without a needless cast, Spark sees that two uses of a table are the same and reads it once.
    doc_id = F.col("doc_id")
    return docs.select(
        doc_id if docs.schema["doc_id"].dataType == LongType() else doc_id.cast("long").alias("doc_id"),
        F.col("text").cast("string").cast("binary").alias("text"),
        *more,
    )


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``column``, one row at least.

    It bounds the memory of what is computed for a batch, whatever the row sizes are.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size + 1
        yield batch.slice(start)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never split a run of equal ``key`` values; the input is sorted by it."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(key)[batch.num_rows - 1]
        cut = int(pc.equal(batch.column(key), last).to_numpy(zero_copy_only=False).argmax())
        if held and cut == 0 and held_key == last:
            held.append(batch)
            continue
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held, held_key = [batch.slice(cut)], last
    if held:
        yield pa.Table.from_batches(held)


# The folders that ``saved`` has written since ``only_last_saved`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def only_last_saved(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``saved`` writes meanwhile, except for the last one, the result."""
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for folder in written[:-1]:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    The written table cuts the lineage: what follows survives lost executors without
    repeating the work before it.  It stays, unless ``only_last_saved`` removes it.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)
