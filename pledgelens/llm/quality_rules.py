"""Quality rules for documents: counts of words, symbols and repeats, and n-gram perplexity.

Each language has a modified Kneser-Ney model of sequences of five bytes, spaces between words
included.  Bytes serve every script alike.  Spark counts the sequences of all documents and
derives their probabilities by joins and windows, so a model may outgrow any machine's memory.

Documents are handled in chunks of some 24 MB of text.  A chunk gets the probabilities of its own
sequences only, as a sorted array of hashes.  These are far fewer than its characters.

Models learn prose: texts that pass the base rules and have few symbols.  Otherwise tables and
debris would make themselves look usual.  A text does not vouch for itself either: what it is
compared with has each of its sequences once less.

What is usual differs between languages.  Each language therefore gets a lower and an upper
bound from the quartiles of its own documents.  Text below is repetitive, text above is no
prose of that language.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.llm.batches import saved, slices, texts_of
from pledgelens.session import work_root

ORDER = 5
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Texts with more symbols for 100 words are judged, but not learned from.
LEARNED_SYMBOLS_PERCENT = 1
# How many times the distance between the quartiles a document may lie outside them.
BAND_WIDTH = 6.0
CHUNK_BYTES = 24_000_000
PART_BYTES = 4_000_000

# An n-gram is a number: the latest byte lowest, and the language in the bits above all bytes.
GRAM_BITS = 8 * ORDER
LANGUAGE_MASK = -(1 << GRAM_BITS)
# Stands before each text, so that its first n-grams hold nothing of another one.
EDGE = b"\0" * (ORDER - 1)

MEASURES = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean"
)
CHUNK = (
    f"chunk long, docs array<struct<{MEASURES}, language long, n_bytes long>>, text binary, size long, "
    "grams array<long>, times array<long>"
)


def ngrams(joined: bytes) -> np.ndarray:
    """The n-gram that ends at each byte, without its language."""
    windows = np.ndarray(len(joined), ">i8", bytes(7) + joined, strides=(1,))
    return windows.astype(np.int64) & ~LANGUAGE_MASK


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words in windows of three that the text has twice or more, the first included."""
    if len(words) <= window:
        return 0
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    grams = ids[: 1 - window]
    for k in range(1, window):
        # Renumbered after each word, so that the numbers never outgrow 64 bits.
        grams = grams * len(names) + ids[k : len(ids) - window + 1 + k]
        if k < window - 1 and len(names) > 2_000_000:
            grams = np.unique(grams, return_inverse=True)[1]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    starts = np.zeros(len(words) + 1, np.int64)
    starts[order[1:][same]] = starts[order[:-1][same]] = 1
    covered = starts[:-1].copy()
    for k in range(1, window):
        covered[k:] |= starts[: len(words) - k]
    return int(covered.sum())


def _measures(text: bytes, words: list[bytes], joined: bytes) -> tuple:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()] if b"\n" in text else []
    repeats = repeated_words(words)
    return (
        len(words),
        len(joined.decode()) - max(0, len(words) - 1),
        sum(text.count(c.encode()) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeats,
        len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words),
    )


def _summed(grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    own, first = np.unique(grams[order], return_index=True)
    return own, np.add.reduceat(times[order], first) if len(first) else times


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures, n-grams and compressed words of about ``CHUNK_BYTES`` of text in each row."""
    number = TaskContext.get().partitionId() << 32
    docs, joined, counts = [], [], []

    def chunk() -> pa.RecordBatch:
        fields = [field.split()[0] for field in MEASURES.split(", ")] + ["language", "n_bytes"]
        rows = pa.StructArray.from_arrays([pa.concat_arrays(c) for c in zip(*docs)], fields)
        text = b"".join(joined)
        grams, times = _summed(*(np.concatenate(c) for c in zip(*counts)))
        listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number]), listed(rows), pa.array([pa.Codec("zstd", 5).compress(text, asbytes=True)]), pa.array([len(text)]),
                listed(pa.array(grams)), listed(pa.array(times)),
            ],
            ["chunk", "docs", "text", "size", "grams", "times"],
        )

    for batch in slices(batches):
        rows, parts = [], ([], [])
        for text, language in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist()):
            words = (text or b"").split()
            line = b" ".join(words)
            rows.append(_measures(text or b"", words, line))
            prose = not rows[-1][-1] and 100 * rows[-1][2] <= LEARNED_SYMBOLS_PERCENT * len(words)
            joined.append(EDGE + line.replace(b"\0", b" "))
            parts[prose].append((joined[-1], language))
        for times, part in enumerate(parts):
            if part:
                grams = ngrams(b"".join(text for text, _ in part))
                inside = grams & 255 > 0
                grams |= np.repeat([language for _, language in part], [len(text) for text, _ in part])
                own, n = np.unique(grams[inside], return_counts=True)
                counts.append((own, n * times))
        measures = [pa.array(c) for c in zip(*rows)]
        sizes = pa.array([len(text) for text in joined[-len(rows) :]])
        docs.append([batch.column("doc_id"), batch.column("lang"), *measures, batch.column("language"), sizes])
        if sum(map(len, joined)) >= CHUNK_BYTES:
            yield chunk()
            number += 1
            docs, joined, counts = [], [], []
    if docs:
        yield chunk()


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What n-grams seen never, once, twice and more often give up, from how many there are of each."""
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    steps = [1 - 2 * y * n2 / n1 if n1 else y, 2 - 3 * y * n3 / n2 if n2 else y, 3 - 4 * y * n4 / n3 if n3 else y]
    return [0.0, *(min(max(d, 0.05), 0.95 * k) for k, d in enumerate(steps, 1))]


def chances(counts: DataFrame) -> DataFrame:
    """``gram`` and ``chance``: the probability of its last byte after the others, for each row of ``counts``.

    ``counts`` has each ``gram`` once, with how often it was learned (``n``, which may be 0).
    Shorter n-grams count by how many different bytes precede them.  What the discounts free goes
    to the next shorter order, in the end to all bytes evenly.  One occurrence of the n-gram is
    taken out of the counts first, as it belongs to the text that is judged.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit(LANGUAGE_MASK | (1 << 8 * order) - 1)).alias("gram")
        levels.append(saved(levels[-1].groupBy(shorter).agg(F.count_if(F.col("n") > 0).alias("n")), "shorter-ngrams"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        off = discounts(*level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())

        def freed(n: Column) -> Column:
            return F.element_at(F.array(*map(F.lit, off)), F.least(n, F.lit(3)).cast("int") + 1)

        # At most 255 n-grams have the same bytes before the last one.
        context = Window.partitionBy(F.col("gram").bitwiseAND(F.lit(-256)))
        level = level.select("gram", "n", F.sum("n").over(context).alias("total"), F.sum(freed(F.col("n"))).over(context).alias("free"))
        if lower is None:
            level = level.select("*", F.lit(1 / 255).alias("low"), F.lit(1 / 255).alias("low_less"))
        else:
            shorter = F.col("gram").bitwiseAND(F.lit(LANGUAGE_MASK | (1 << 8 * (order - 1)) - 1))
            level = level.withColumn("shorter", shorter).join(lower, "shorter")
        n, total, free = F.col("n"), F.col("total"), F.col("free")
        less = F.greatest(n - 1, F.lit(0))
        low_less = F.when(n == 1, F.col("low_less")).otherwise(F.col("low"))
        whole = F.when(total > 0, (n - freed(n) + free * F.col("low")) / total).otherwise(F.col("low"))
        reduced = F.when(n == 0, whole).when(total == 1, low_less).otherwise(
            (less - freed(less) + (free - freed(n) + freed(less)) * low_less) / (total - 1)
        )
        lower = level.select(F.col("gram").alias("shorter"), whole.alias("low"), reduced.alias("low_less"))
    return lower.select(F.col("shorter").alias("gram"), F.col("low_less").cast("float").alias("chance"))


class HashArrays:
    """Values of n-grams, sorted by hash.  The first bits of a hash tell where to look."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        keys = self.hashed(grams)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    @staticmethod
    def hashed(grams: np.ndarray) -> np.ndarray:
        """No two n-grams share a hash, as multiplying by an odd number can be undone."""
        return grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def get(self, grams: np.ndarray) -> np.ndarray:
        """The values of n-grams, all of which must be known."""
        keys = self.hashed(grams)
        at = self.first[keys >> self.shift]
        late = np.flatnonzero(self.keys[at] != keys)
        while len(late):
            at[late] += 1
            late = late[self.keys[at[late]] != keys[late]]
        return self.values[at]


def parts(begins: np.ndarray, size: int) -> list[tuple[int, int]]:
    """First and end of groups of texts that begin within the same ``size`` bytes."""
    cuts = np.flatnonzero(np.diff(begins // size, prepend=-1))
    return list(zip(cuts, [*cuts[1:], len(begins)]))


def _score(chunks: pa.Table, model: pa.Table) -> pa.Table:
    """The documents of a chunk with the log of their perplexity."""
    docs = pa.Table.from_struct_array(chunks["docs"].combine_chunks().flatten())
    text = pa.decompress(chunks["text"][0].as_py(), chunks["size"][0].as_py(), "zstd", asbytes=True)
    logs = HashArrays(model["gram"].to_numpy(), np.log(model["chance"].to_numpy(), dtype=np.float64))
    language, sizes = docs["language"].to_numpy(), docs["n_bytes"].to_numpy()
    begins = np.cumsum(sizes) - sizes
    perplexity = np.full(len(sizes), np.nan)
    for first, end in parts(begins, PART_BYTES):
        own = slice(first, end)
        grams = ngrams(text[begins[first] : begins[end - 1] + sizes[end - 1]])
        inside = grams & 255 > 0
        grams |= np.repeat(language[own], sizes[own])
        found = np.zeros(len(grams))
        found[inside] = logs.get(grams[inside])
        letters = sizes[own] - len(EDGE)
        perplexity[own] = -np.add.reduceat(found, begins[own] - begins[first]) / np.where(letters > 0, letters, np.nan)
    return docs.drop(["language", "n_bytes"]).append_column("log_perplexity", pa.array(perplexity, from_pandas=True))


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """``df`` as a table in buckets of ``key``, so that grouping by it later moves no rows."""
    spark = df.sparkSession
    name = f"{key}s_{uuid.uuid4().hex}"
    n = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
    # This version of the format stores sorted numbers by their differences.
    df.write.bucketBy(n, key).options(path=f"{work_root(spark)}/{name}", **{"parquet.writer.version": "PARQUET_2_0"}).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def judge_quality(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Measures of every document and whether it is kept.

    Returns for each row of ``docs``: ``doc_id``; ``n_words`` (runs of characters other than
    space and the control characters 9 to 13); ``word_chars`` (code points in them);
    ``n_symbols`` (characters of ``SYMBOLS``); ``n_dup_lines`` (lines with a word that equal an
    earlier line); ``n_repeat_words`` (words in three-word windows that the text has twice or
    more); ``base_failed`` (under 50 words, or over half of them repeated); ``kept``;
    ``perplexity`` of a byte, and its bounds ``lower`` and ``upper`` for the document's ``lang``.

    A document is kept if it passes the base rules and its perplexity lies within the bounds.
    The bounds come from the documents that pass the base rules.  Documents without ``lang`` have
    a model and bounds of their own.  NULL and empty texts have zeros, no perplexity, and fail.
    Texts are read whole, however long; one that is longer than a chunk is a chunk by itself.
    Rows that repeat are judged alike.  Other columns are ignored; an empty table gives no rows.
    """
    lang = F.col("lang").cast("string")
    language = F.xxhash64(lang).bitwiseAND(F.lit(LANGUAGE_MASK))
    texts = texts_of(docs, lang.alias("lang"), language.alias("language"))
    with bucketed(texts.mapInArrow(_chunks, CHUNK), "chunk") as chunks:
        grams = chunks.select(F.col("chunk").alias("asked_by"), F.inline(F.arrays_zip(F.col("grams").alias("gram"), F.col("times").alias("n"))))
        model = chances(saved(grams.groupBy("gram").agg(F.sum("n").alias("n")), "ngrams"))
        wanted = grams.select("asked_by", "gram").join(model, "gram").groupBy("asked_by")
        scored = chunks.select("chunk", "docs", "text", "size").groupBy("chunk").cogroup(wanted)
        measured = saved(scored.applyInArrow(_score, f"{MEASURES}, log_perplexity double"), "quality")
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    spread = band_width * (F.col("q")[1] - F.col("q")[0])
    # A row for each language.
    bands = (
        measured.where("not base_failed")
        .groupBy("lang")
        .agg(quartiles.alias("q"))
        .select(F.col("lang").alias("band"), F.exp(F.col("q")[0] - spread).alias("lower"), F.exp(F.col("q")[1] + spread).alias("upper"))
    )
    inside = F.exp("log_perplexity").between(F.col("lower"), F.col("upper"))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"), "lower", "upper",
    )
