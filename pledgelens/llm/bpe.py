"""Byte-pair encoding with a tokenizer's vocabulary file, and decoding.

The file describes a tokenizer that lowers the text, splits it by a pattern, writes each part's
bytes as letters and joins neighbouring symbols by ranked merges; the last symbol of a part has
an end mark.  Merges are applied with a priority queue over a doubly linked list of symbols:
the queue gives the lowest rank, the leftmost first, and entries whose symbols have since
been joined to others are skipped.  A part of ``n`` bytes takes ``n log n`` steps.

Parts recur, so each task remembers the ids of those it has seen, up to a bounded number.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.llm.batches import slices, texts_of

VOCABULARY = "word_bpe_49k.json"
# Character runs and parts remembered by a task, and the longest of them.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 40
# What the tokenizer counts as white space.  Python's own split has four characters more.
WHITE_SPACE = r"[\t-\r \x85\xa0  -     　]+"
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary strings.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes single texts as the vocabulary file defines it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary: dict[str, int] = dict(model["vocab"])
        self.mark = model["end_of_word_suffix"] or ""
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.parts = regex.compile(splits[0]).findall
        # Special tokens count wherever their text appears.
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = {i: s for s, i in (self.vocabulary | self.special).items()}
        self.strings = [names.get(i, "") for i in range(max(names) + 1)]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]
        letters = byte_letters()
        self.inner = [self.vocabulary[c] for c in letters]
        self.final = [self.vocabulary[c + self.mark] for c in letters]
        self.letter_bytes = {c: b for b, c in enumerate(letters)}
        self.path, self.library = path, None
        self.runs: dict[str, bytes] = {}
        self.known: dict[str, list[int]] = {}

    def merge(self, part: bytes) -> list[int]:
        """The ids of one part, given as its bytes."""
        inner, merges = self.inner, self.merges
        symbols = [inner[b] for b in part[:-1]]
        symbols.append(self.final[part[-1]])
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, found[1]))
        heapify(queue)
        while queue:
            _, i, joined = heappop(queue)
            j = after[i]
            # Stale: a side is gone, or has become another symbol.
            if symbols[i] < 0 or j == n or merges.get((symbols[i], symbols[j]), (0, -1))[1] != joined:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heappush(queue, (found[0], i, found[1]))
            if (k := before[i]) >= 0 and (found := merges.get((symbols[k], joined))):
                heappush(queue, (found[0], k, found[1]))
        return [s for s in symbols if s >= 0]

    def _split(self, piece: str) -> list[str] | list[bytes]:
        """The parts of a piece, in lower case and composed."""
        if piece.isascii():
            return self.parts(piece.lower())
        if "Cn" not in map(unicodedata.category, piece):
            return self.parts("".join(c.lower() for c in unicodedata.normalize("NFC", piece)))
        # Python's Unicode tables lack a character that the tokenizers library may know.
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.path)
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece))
        return [bytes(map(self.letter_bytes.__getitem__, part)) for part, _ in found]

    def _run(self, run: str) -> bytes:
        """The ids of a run of characters without white space."""
        ids: list[int] = []
        for piece in self.specials.split(run) if self.specials and "<" in run else (run,):
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for part in self._split(piece):
                own = self.known.get(part)
                if own is None:
                    own = self.merge(part if isinstance(part, bytes) else part.encode())
                    if len(part) <= REMEMBERED_LENGTH:
                        if len(self.known) >= REMEMBERED:
                            self.known.clear()
                        self.known[part] = own
                ids.extend(own)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        runs = self.runs
        if len(runs) >= REMEMBERED:
            runs.clear()
        out = []
        for run in regex.split(WHITE_SPACE, text) if SEPARATORS.search(text) else text.split():
            ids = runs.get(run)
            if ids is None:
                ids = self._run(run)
                if len(run) <= REMEMBERED_LENGTH:
                    runs[run] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, one after the other with a space between."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _round_trip(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches, max_bytes=2_000_000):
            encoder = encoder or Encoder(path)
            ids = [encoder.encode(t.decode()) if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([encoder.decode(i) for i in ids], pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

    return run


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` (little-endian unsigned 32-bit) and ``decoded`` for each row.

    ``vocabulary`` is the path of a tokenizer's JSON file that every executor can read; without
    it, ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names is used.  ``decoded`` is
    the text that the ids stand for, as the vocabulary writes it: lower case, with end marks.
    Texts are encoded whole, however long.  NULL and empty texts have no ids and decode to an empty text.  Rows that repeat give equal
    results; an empty table gives an empty table.
    """
    return texts_of(docs).mapInArrow(_round_trip(_path(vocabulary)), "doc_id long, token_ids binary, decoded string")
