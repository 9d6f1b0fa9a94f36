"""Files of token ids, compressed by a range asymmetric numeral system (rANS).

One table of token frequencies, counted over the whole corpus, serves all files, so a block is
decoded without any other.  A block holds the ids of consecutive documents.  ``LANES`` coders
share it in turn: coder ``j`` has every ``LANES``-th id from the ``j``-th on, so that a step
handles that many ids at once.  Every ``CHECKPOINT`` steps, the coders' states and the place
in the stream are noted; a reader can begin there instead of at the block's start.  The
documents' checksums, each over the little-endian 32-bit ids, stand in the block and are
checked on reading.

A written corpus is a folder with two Parquet tables, ``frequencies`` and ``blocks``.  Spark
writes and reads both, so any storage that Spark knows will do, and a lost task is repeated.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgelens.llm.batches import saved, slices, texts_of
from pledgelens.llm.bpe import byte_letters
from pledgelens.session import work_root

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
LANES = 2048
CHECKPOINT = 128
# Ids of a block, as far as whole documents allow.
BLOCK_IDS = 1 << 20
# Frequencies add up to this power of two.
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
REMEMBERED = 700_000
REMEMBERED_LENGTH = 40
# A space between two other characters always begins a token.
CUT = re.compile(r"(?<=\S) (?=\S)")
# Where white space is single spaces and line breaks between other characters, a line break is a token, too.
PAIRS = ("  ", " \n", "\n ", "\n\n")
OTHER_SPACE = re.compile("[\0" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n") + "]")
# ASCII punctuation but for the characters that enclose special tokens.
MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"


def _uneven(text: str) -> bool:
    return text[:1].isspace() or text[-1:].isspace() or any(pair in text for pair in PAIRS) or OTHER_SPACE.search(text) is not None


class Tokens:
    """Encodes texts with the tokenizers library, which sees each distinct stretch once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.known: dict[str, bytes] = {}
        self.letters = byte_letters()

    def _new(self, part: str) -> bytes:
        """The ids of a stretch not seen before.  Marks after a letter are tokens of their own."""
        word = part.rstrip(MARKS)
        if word != part and word[-1:].isalpha():
            return self._stretch(word) + self._stretch(part[len(word) :])
        bare = part.removeprefix(" ")
        if bare.isalpha():
            letters = part.replace(" ", self.letters[32])
            if not part.isascii():
                letters = "".join(map(self.letters.__getitem__, part.encode()))
            return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return array("I", self.library.encode(part, add_special_tokens=False).ids).tobytes()

    def _stretch(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            ids = self._new(part)
            if len(part) <= REMEMBERED_LENGTH:
                self.known[part] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out, even = [b""] * len(texts), []
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for i, text in enumerate(texts):
            if _uneven(text):
                first, *others = CUT.split(text)
                out[i] = b"".join(map(self._stretch, [first, *map(" ".__add__, others)]))
            else:
                even.append(i)
        if even:
            # Each distinct stretch of these texts is looked up once.
            marked = pc.replace_substring(pa.array([texts[i] for i in even], pa.large_string()), " ", "\0 ")
            parts = pc.split_pattern(pc.replace_substring(marked, "\n", "\0\n\0"), "\0")
            stretches = parts.flatten().dictionary_encode()
            ids = pa.array(list(map(self._stretch, stretches.dictionary.to_pylist())), pa.large_binary()).take(stretches.indices)
            joined, ends = memoryview(ids.buffers()[2] or b""), np.frombuffer(ids.buffers()[1], "<i8")[parts.offsets.to_numpy()].tolist()
            for i, a, b in zip(even, ends, ends[1:]):
                out[i] = bytes(joined[a:b])
        return out


def _tokenise(path: str, end_id: int) -> Callable:
    end = array("I", [end_id]).tobytes()

    def row(doc_ids: pa.Array, halves: list, totals: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([doc_ids, pa.array(halves, pa.binary()), pa.array(totals, pa.binary())], ["doc_id", "halves", "totals"])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = None, np.zeros(0, np.int64)
        for batch in slices(batches, max_bytes=8_000_000):
            tokens = tokens or Tokens(path)
            ids = tokens.encode([t.decode() if t else "" for t in batch.column("text").to_pylist()])
            own = np.bincount(np.frombuffer(end.join([*ids, b""]), "<u4"))
            if len(own) > len(total):
                own, total = total, own
            total[: len(own)] += own
            # Low and high halves apart: the high ones are mostly zero and take no room on disk.
            halves = [np.frombuffer(i + end, "<u2").reshape(-1, 2).T.tobytes() for i in ids]
            yield row(batch.column("doc_id"), halves, [None] * len(halves))
        # A last row has the task's counts of ids, so that no other pass over the ids is needed.
        yield row(pa.array([None], pa.int64()), [None], [total.astype("<i8").tobytes()])

    return tokenise


def _ids(halves: bytes) -> np.ndarray:
    return np.frombuffer(halves, "<u2").reshape(2, -1).T.copy().view("<u4").ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for totals in batch.column("totals").to_pylist():
            total = np.frombuffer(totals, "<i8")
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])


def scaled(counts: np.ndarray, bits: int = SCALE_BITS) -> np.ndarray:
    """Counts as frequencies that add up to ``2**bits``, at least 1 each."""
    size = 1 << bits
    if len(counts) > size:
        raise ValueError(f"{len(counts)} different ids do not fit {bits} bits")
    out = np.maximum(1, counts * (size - len(counts)) // max(1, int(counts.sum())))
    # What rounding leaves goes to, or comes from, the most frequent ids.
    order, left = np.argsort(-out, kind="stable"), size - int(out.sum())
    if left > 0:
        out[order[0]] += left
    for i in order:
        if left >= 0:
            break
        less = min(int(out[i]) - 1, -left)
        out[i] -= less
        left += less
    return out


class Coder:
    """rANS over a fixed table: ``ids`` in ascending order and their scaled frequencies."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray, bits: int = SCALE_BITS):
        self.ids, self.bits = ids.astype(np.uint32), np.uint64(bits)
        self.size = frequencies.astype(np.uint64)
        self.first = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.full = self.size << np.uint64(63 - bits)
        self.symbol = np.repeat(np.arange(len(ids), dtype=np.int32), frequencies)
        self.place = np.zeros(int(ids.max(initial=0)) + 1, np.int32)
        self.place[ids] = np.arange(len(ids))

    def encode(self, ids: np.ndarray, lanes: int = LANES, every: int = CHECKPOINT) -> tuple[bytes, bytes, list[int]]:
        """The stream, the lanes' states at each checkpoint, and the checkpoints' places in it."""
        symbols = self.place[ids]
        steps = -(-len(symbols) // lanes)
        state = np.full(lanes, LOW, np.uint64)
        words, states, at = [], [], []
        # rANS decodes in the opposite order, so coding begins with the last ids.
        for step in range(steps - 1, -1, -1):
            s = symbols[step * lanes : (step + 1) * lanes]
            x, size = state[: len(s)], self.size[s]
            over = x >= self.full[s]
            words.append(x[over].astype("<u4"))
            x = np.where(over, x >> WORD, x)
            whole = x // size
            state[: len(s)] = (whole << self.bits) + (x - whole * size) + self.first[s]
            if step % every == 0:
                states.append(state.astype("<u8").tobytes())
                at.append(len(words))
        words.reverse()
        ends = np.cumsum([0, *map(len, words)])
        places = [int(ends[len(words) - n]) for n in reversed(at)]
        return b"".join(w.tobytes() for w in words), b"".join(reversed(states)), places

    def decode(self, stream: bytes, states: bytes, places: list[int], n: int, checkpoint: int = 0, stop: int | None = None, lanes: int = LANES, every: int = CHECKPOINT) -> np.ndarray:
        """The ids from ``checkpoint`` on, up to the id before ``stop`` (of the block's ``n``) or its step's end."""
        first, stop = checkpoint * every, n if stop is None else stop
        out = np.empty(max(0, n - first * lanes), np.uint32)
        if not len(out):
            return out
        words = np.frombuffer(stream, "<u4")
        state = np.frombuffer(states, "<u8")[checkpoint * lanes : (checkpoint + 1) * lanes].astype(np.uint64)
        at, mask, done = places[checkpoint], np.uint64((1 << int(self.bits)) - 1), 0
        for step in range(first, -(-stop // lanes)):
            own = min(lanes, n - step * lanes)
            x = state[:own]
            slot = x & mask
            s = self.symbol[slot]
            x = self.size[s] * (x >> self.bits) + slot - self.first[s]
            short = np.flatnonzero(x < LOW)
            x[short] = x[short] << WORD | words[at : at + len(short)]
            at += len(short)
            state[:own] = x
            out[done : done + own] = self.ids[s]
            done += own
        return out[:done]


BLOCK = "part long, before long, first_id long, doc_ids array<long>, sizes array<long>, checksums array<long>, n long, stream binary, states binary, places array<long>"


def _blocks(ids: np.ndarray, frequencies: np.ndarray, block_ids: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, names, parts, held = Coder(ids, frequencies), [], [], 0
        part, before = TaskContext.get().partitionId(), 0

        def block() -> pa.RecordBatch:
            joined = np.concatenate(parts)
            stream, states, places = coder.encode(joined)
            sums = [zlib.crc32(p) for p in parts]
            first = next((i for i in names if i is not None), None)
            row = [part, before, first, names, [len(p) for p in parts], sums, len(joined), stream, states, places]
            types = [*[pa.int64()] * 3, *[pa.list_(pa.int64())] * 3, pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], BLOCK.replace(",", "").split()[::2])

        for batch in slices(batches, "halves"):
            for doc_id, halves in zip(batch.column("doc_id").to_pylist(), batch.column("halves").to_pylist()):
                own = _ids(halves)
                if parts and held + len(own) > block_ids:
                    yield block()
                    before += held
                    names, parts, held = [], [], 0
                names.append(doc_id)
                parts.append(own)
                held += len(own)
        if parts:
            yield block()

    return write


def write_token_files(docs: DataFrame, folder: str | None = None, vocabulary: str | None = None, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> str:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``vocabulary`` is the path of a tokenizers JSON file that every executor can read; without
    it, ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names is used.  Returns the
    folder written to: ``folder``, which must not exist, or a new one under the session's work
    folder.  NULL and empty texts have the end id only.  Documents without id come first;
    those that repeat an id stand side by side.  An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    folder = folder or f"{work_root(spark)}/token-files-{uuid.uuid4().hex}"
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = saved(texts_of(docs).mapInArrow(_tokenise(path, end_id), "doc_id long, halves binary, totals binary"), "token-ids")
    # At most one row for each entry of the vocabulary.
    table = coded.where("totals is not null").select("totals").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    ids, frequencies = table["id"].to_numpy(), scaled(table["n"].to_numpy()) if table.num_rows else np.zeros(0, np.int64)
    spark.createDataFrame(list(zip(ids.tolist(), frequencies.tolist())), "id long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    ordered = coded.where("halves is not null").select("doc_id", "halves").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(ids, frequencies, block_ids), BLOCK).write.parquet(f"{folder}/blocks")
    return folder


def _coder(spark: SparkSession, folder: str) -> Coder:
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()
    return Coder(table["id"].to_numpy(), table["frequency"].to_numpy())


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of ``folder``: ``doc_id``, ``start`` (ids before it), ``n_tokens``,
    ``checksum`` (CRC-32 of the ids read) and ``token_ids`` (little-endian unsigned 32-bit).

    Blocks are decoded in parallel.  Without ``with_ids``, ``token_ids`` is NULL.  A document whose ids do not have the checksum written
    with them fails the read.
    """
    coder = _coder(spark, folder)
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    # A row for each task that wrote blocks, in the order of the documents.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("ids"))
    begins = parts.select("part", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("begin"))
    placed = blocks.join(F.broadcast(begins), "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "stream", 1_000_000):
            for row in batch.to_pylist():
                ids = coder.decode(row["stream"], row["states"], row["places"], row["n"]).astype("<u4", copy=False)
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                parts = [ids[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                sums = [zlib.crc32(p) for p in parts]
                own = [p.tobytes() for p in parts] if with_ids else [None] * len(parts)
                if sums != row["checksums"]:
                    raise ValueError(f"damaged block: documents from {row['first_id']} on")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["begin"] + row["before"]), pa.array(row["sizes"], pa.int64()), pa.array(sums, pa.int64()), pa.array(own, pa.binary())],
                    ["doc_id", "start", "n_tokens", "checksum", "token_ids"],
                )

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, checksum long, token_ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int]:
    """The ids of one document, decoded from the last checkpoint before it."""
    coder = _coder(spark, folder)
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    row = blocks.where(F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        raise KeyError(doc_id)
    at = row.doc_ids.index(doc_id)
    start, size = sum(row.sizes[:at]), row.sizes[at]
    checkpoint = start // (LANES * CHECKPOINT)
    ids = coder.decode(row.stream, row.states, row.places, row.n, checkpoint, start + size)
    begin = start - checkpoint * LANES * CHECKPOINT
    return ids[begin : begin + size].tolist()
