"""Language identification by unigram models over the pieces of a public vocabulary.

Each language has a probability for every vocabulary piece.  A word's probability in a
language is the sum, over all ways to cut it into pieces, of the product of their
probabilities; the forward algorithm computes it without listing the cuts.  A text is as
probable as its words together, and its language is the most probable one.

The piece probabilities are fitted by expectation maximisation on a bounded sample of
labelled texts: expected piece counts come from the same forward pass and its mirror image.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.llm.batches import slices, texts_of
from pledgelens.operators.joins import sized_broadcast

UNDETERMINED = "und"
# Labelled documents per language that the model is fitted on, at most.
TRAINING_DOCUMENTS = 500
FITTING_ROUNDS = 6
# The sums of longer words are carried on from one stretch of this many characters to the next.
STRETCH = 40
# Characters of a long word after which its sums are scaled, so that they never vanish.
SCALED_EVERY = 8
WORDS_HELD = 300_000
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"


def vocabulary(folder: str | None = None) -> list[str]:
    """The vocabulary's pieces in lower case; a leading ``START`` marks the start of a word."""
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if LETTERS.fullmatch(p.removeprefix(START)) or p == START})


def words_of(text: bytes | None) -> list[str]:
    """The runs of letters in lower case; marks, digits and other numerals end a word."""
    found = LETTERS.findall(text.decode().lower()) if text else []
    if text is None or text.isascii() or all(map(str.isalpha, found)):
        return found
    # The pattern lets fractions, superscripts and circled digits pass.
    return [w for part in found for w in "".join(c if c.isalpha() else " " for c in part).split()]


def _hash(codes: np.ndarray, before: np.ndarray | int) -> np.ndarray:
    return (before * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class PieceModel:
    """``hashes``: of the pieces, sorted; ``chances``: a row per piece and one for unknown letters."""

    languages: list[str]
    hashes: np.ndarray
    longest: int
    chances: np.ndarray

    def _pieces(self, parts: list[str]) -> np.ndarray:
        """For equally long strings, the piece of each (string, start, length - 1), -1 for none."""
        codes = np.array([list(map(ord, p)) for p in parts], np.uint64)
        n, size = codes.shape
        out = np.full((n, size, min(self.longest, size)), -1, np.int32)
        key = np.zeros((n, size), np.uint64)
        for k in range(out.shape[2]):
            key = _hash(codes[:, k:], key[:, : size - k])
            at = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
            out[:, : size - k, k] = np.where(self.hashes[at] == key, at, -1)
        # Letters that the vocabulary lacks count as one common piece.
        out[:, :, 0] = np.where(out[:, :, 0] < 0, len(self.hashes), out[:, :, 0])
        return out

    def _forward(self, pieces: np.ndarray) -> np.ndarray:
        """Per (place, word, language), the summed probability of all cuts up to the place."""
        n, size, longest = pieces.shape
        table = np.vstack((self.chances, np.zeros((1, len(self.languages)))))
        total = np.zeros((size + 1, n, len(self.languages)))
        total[0] = 1
        for end in range(1, size + 1):
            for k in range(min(end, longest)):
                total[end] += total[end - k - 1] * table[pieces[:, end - k - 1, k]]
        return total

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word: its log probability in each language."""
        out = np.zeros((len(words), len(self.languages)))
        short = [i for i, w in enumerate(words) if len(w) < STRETCH]
        for at, own in _by_length([words[i] for i in short]):
            out[np.array(short)[at]] = np.log(self._forward(self._pieces(own))[-1])
        for i, word in enumerate(words):
            if len(word) >= STRETCH:
                out[i] = self._long_score(START + word)
        return out

    def _long_score(self, marked: str) -> np.ndarray:
        """The log probability of a word of any length, stretch by stretch."""
        table = np.vstack((self.chances, np.zeros((1, len(self.languages)))))
        longest, scale = self.longest, np.zeros(len(self.languages))
        # Sums up to the next places; a piece may end in the following stretch.
        ahead = np.zeros((longest, len(self.languages)))
        ahead[0] = 1
        for begin in range(0, len(marked), STRETCH):
            steps = min(STRETCH, len(marked) - begin)
            part = marked[begin : begin + STRETCH + longest - 1]
            chances = table[self._pieces([part])[0, :steps]]
            total = np.vstack((ahead, np.zeros((steps, len(self.languages)))))
            for i in range(steps):
                total[i + 1 : i + 1 + chances.shape[1]] += (total[i] * chances[i])[: len(total) - i - 1]
                if i % SCALED_EVERY == 0:
                    most = total[i : i + 1 + longest].max(axis=0)
                    total[i : i + 1 + longest] /= most
                    scale += np.log(most)
            ahead = total[steps:]
        return scale + np.log(ahead[0])

    def refit(self, words: list[str], rows: np.ndarray) -> None:
        """One round of expectation maximisation; ``rows``: each word's count in each language."""
        counts = np.zeros((len(self.hashes) + 2, len(self.languages)))
        for at, own in _by_length(words):
            pieces = self._pieces(own)
            n, size, longest = pieces.shape
            table = np.vstack((self.chances, np.zeros((1, len(self.languages)))))
            forward, back = self._forward(pieces), np.zeros((size + 1, n, len(self.languages)))
            back[size] = 1
            for start in range(size - 1, -1, -1):
                for k in range(min(size - start, longest)):
                    back[start] += back[start + k + 1] * table[pieces[:, start, k]]
            share = rows[at] / forward[-1]
            for start in range(size):
                for k in range(min(size - start, longest)):
                    own_piece = pieces[:, start, k]
                    expected = forward[start] * table[own_piece] * back[start + k + 1] * share
                    np.add.at(counts, own_piece, expected)
        counts = counts[:-1] + 0.01
        self.chances = counts / counts.sum(axis=0)


def _by_length(words: list[str], most: int = 4096) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The marked words in blocks of equal length, with their positions; longer ones in stretches."""
    lengths: dict[int, list[tuple[int, str]]] = {}
    for i, word in enumerate(words):
        marked = START + word
        for a in range(0, len(marked), STRETCH):
            lengths.setdefault(min(STRETCH, len(marked) - a), []).append((i, marked[a : a + STRETCH]))
    for same in lengths.values():
        # A long word may have several stretches of one length; each block takes one at most.
        while same:
            block, later, seen = [], [], set()
            for i, part in same:
                (later if i in seen or len(block) == most else block).append((i, part))
                seen.add(i)
            yield np.array([i for i, _ in block]), [part for _, part in block]
            same = later


def fit(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS, vocabulary_folder: str | None = None) -> PieceModel | None:
    """Fit a model on the rows of ``labelled`` with text and ``lang``; None if there are none.

    At most ``per_language`` documents of each language are used, those whose hashed ``doc_id``
    is smallest.  Their word counts come to the driver.
    """
    labelled = labelled.where("text is not null and lang is not null")
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    order = Window.partitionBy("lang").orderBy(hashed, "doc_id")
    # Twice the ids wanted are expected below the threshold, however many a language has, so few
    # meet in the window; at most ``per_language`` of each language come to the driver.
    sizes = sized_broadcast(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_size")))
    near = labelled.select("doc_id", "lang").join(sizes, "lang").where(hashed / float(1 << 40) * F.col("_size") <= 2 * per_language)
    chosen = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    sample = labelled.where(F.col("doc_id").isin(ids)).select(F.col("text").cast("binary").alias("text"), "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string())], ["lang", "word"])

    found = sample.mapInArrow(count, "lang string, word string").groupBy("word", "lang").count().toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return None
    words = found["word"].combine_chunks().dictionary_encode()
    rows = np.zeros((len(words.dictionary), len(languages)))
    at = {lang: i for i, lang in enumerate(languages)}
    rows[words.indices.to_numpy(), [at[x] for x in found["lang"].to_pylist()]] = found["count"].to_numpy()
    pieces = vocabulary(vocabulary_folder)
    keys = []
    for piece in pieces:
        key = np.zeros(1, np.uint64)
        for letter in piece:
            key = _hash(np.array([ord(letter)], np.uint64), key)
        keys.append(key[0])
    hashes = np.sort(np.array(keys, np.uint64))
    model = PieceModel(languages, hashes, max(map(len, pieces)), np.full((len(hashes) + 1, len(languages)), 1 / (len(hashes) + 1)))
    listed = words.dictionary.to_pylist()
    for _ in range(FITTING_ROUNDS):
        model.refit(listed, rows)
    return model


def _predict(model: PieceModel) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in slices(batches):
            if len(place) > WORDS_HELD:
                place, scores = {}, scores[:0]
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            fresh = list({w for words in texts for w in words if w not in place})
            for word in fresh:
                place[word] = len(place)
            scores = np.vstack((scores, model.word_scores(fresh)))
            languages, chances = [], []
            for words in texts:
                if not words:
                    languages.append(UNDETERMINED)
                    chances.append(0.0)
                    continue
                total = scores[[place[w] for w in words]].sum(axis=0)
                best = int(total.argmax())
                languages.append(model.languages[best])
                chances.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(chances, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return predict


def identify_languages(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of probability, 0 to 1).

    Texts and words are scored whole, however long.  A NULL text or one without letters gives ``und`` with score 0, and so does every text if
    there is no model.  Of equally probable languages the first by name is taken.  Rows that
    repeat are scored alike; an empty table gives an empty table.
    """
    schema = "doc_id long, lang_pred string, score double"
    if model is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts_of(docs).mapInArrow(_predict(model), schema)
