"""Scores of texts by a class-based bigram model (Brown et al., "Class-Based n-gram Models of
Natural Language", 1992).

The probability of a word is that of its class after the class of the word before it, times
that of the word within its class.  Exchange clustering forms the classes: word by word, each
moves to the class that best predicts its neighbours and is best predicted by them.  Rounds of
exchange run as Spark jobs over the counts of neighbours; half of the words may move in each,
so that neighbours do not change places forever.

Words that make up at least ``2**-CLUSTERED_BITS`` of all tokens begin.  Meanwhile the others
stand in classes for their form (last character and length).  Then each of those, however rare,
moves to the class that fits all its neighbours best.  So every word of the corpus has a class
by its neighbours, and only words that the corpus lacks have one by their form.

Words with a share of ``2**-LISTED_BITS`` and more are sent to every task: at most
``2**LISTED_BITS`` words, and 64 times as many bytes.  The others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelens.llm.batches import saved, slices, texts_of, whole_groups

CLUSTERED_BITS = 16
LISTED_BITS = 20
CLASSES = 64
ROUNDS = 12
# Added to the count of every word, one unseen word included.
UNSEEN = 0.1
END = b""
# Kinds of last characters: letters, digits, other ASCII characters, all others.
KINDS = bytes(0 if chr(b).isalpha() else 1 if chr(b).isdigit() else 2 for b in range(128)) + b"\3" * 128
FORMS = 16
# Classes: those of the exchange, one for each form, and that of the end of a text.
FORM_CLASS, END_CLASS, N_CLASSES = CLASSES, CLASSES + FORMS, CLASSES + FORMS + 1


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or b"").lower().split()


def form(word: bytes) -> int:
    return KINDS[word[-1]] + 4 * min(3, (len(word) - 1) // 4) if word else FORMS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()

    def rows() -> pa.RecordBatch:
        words = list(total)
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(list(map(form, words)), pa.int64()), pa.array(total.values(), pa.int64())], ["word", "form", "n"]
        )

    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            total.update(tokens(text))
        total[END] += len(batch)
        if len(total) > 500_000:
            yield rows()
            total.clear()
    yield rows()


class _Codes(dict):
    """Numbers of the listed words; a text's other words get the numbers after them."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.size, self.others = len(words), {}

    def __missing__(self, word: bytes) -> int:
        return self.size + self.others.setdefault(word, len(self.others))


CODED = "row long, doc_id long, learn boolean, codes binary, forms binary, others array<binary>"


def _encode(words: list[bytes]) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = _Codes(words), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            codes, forms, others, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                own = [*tokens(text), END]
                found = np.fromiter(map(known.__getitem__, own), np.uint32, len(own))
                # Low and high halves apart: the high ones are mostly zero and take no room on disk.
                codes.append(found.view("<u2").reshape(-1, 2).T.tobytes())
                forms.append(bytes(map(form, known.others)))
                others += known.others
                known.others.clear()
                ends.append(len(others))
            rows = pa.array(np.arange(row, row + len(batch)))
            row += len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    rows, batch.column("doc_id"), batch.column("learn"), pa.array(codes, pa.binary()), pa.array(forms, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others, pa.binary())),
                ],
                ["row", "doc_id", "learn", "codes", "forms", "others"],
            )

    return encode


class _Texts:
    """The tokens of a batch of coded texts, one text after the other."""

    def __init__(self, batch: pa.RecordBatch, listed: int):
        parts = [np.frombuffer(c, "<u2").reshape(2, -1).T.copy().view("<u4").ravel() for c in batch.column("codes").to_pylist()]
        forms = batch.column("forms").to_pylist()
        self.codes, self.sizes = np.concatenate(parts).astype(np.int64), np.array(list(map(len, parts)))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.forms = np.frombuffer(b"".join(forms), np.uint8).astype(np.int64)
        # Tokens that are not listed, and the places of their words among those of all texts.
        self.first = np.cumsum([0, *map(len, forms)])[:-1]
        self.other = np.flatnonzero(self.codes >= listed)
        self.place = self.codes[self.other] - listed + self.first[np.searchsorted(self.begins, self.other, "right") - 1]
        self.codes[self.other] = 0

    def each(self, listed: np.ndarray, others: np.ndarray) -> np.ndarray:
        """A value for each token, from those of the listed words and of the others."""
        values = listed[self.codes]
        values[self.other] = others[self.place]
        return values

    def summed(self, values: np.ndarray) -> pa.Array:
        return pa.array(np.add.reduceat(values, self.begins))


def _binaries(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Rows of bytes that begin at the given places."""
    offsets = np.append(begins, len(values)) * values[:1].nbytes
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])


def _neighbours(unit: np.ndarray) -> Callable:
    """Counts of neighbours as units: clustered words, forms, and the end, which also begins a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "codes"):
            texts = _Texts(batch, len(unit))
            found = np.concatenate([unit[:1], texts.each(unit, texts.forms)])
            pairs, n = np.unique(found[:-1] << 32 | found[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return count


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "unit"):
        packed = [pa.array([table[c].to_numpy().astype("<i8").tobytes()], pa.binary()) for c in ("unit", "other", "n")]
        yield pa.RecordBatch.from_arrays(packed, ["units", "others", "counts"])


MORE = 0.5


def _room(counts: np.ndarray) -> np.ndarray:
    return np.log(counts.sum(1) / 2 + MORE * N_CLASSES)


def gains(context: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How well each word fits each class, from the classes around it (``context``, before and after).

    ``table`` has these counts for whole classes.
    """
    return context @ np.log(table[:CLASSES] + MORE).T - context.sum(1)[:, None] * _room(table[:CLASSES])


def best_classes(context: np.ndarray, now: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that each word fits best.  A word's own share is taken out of its class."""
    gain = gains(context, table)
    rest = np.maximum(0, table[now] - context)
    gain[np.arange(len(now)), now] = (context * np.log(rest + MORE)).sum(1) - context.sum(1) * _room(rest)
    return gain.argmax(1)


def _exchange(classes: np.ndarray, table: np.ndarray | None, turn: int) -> Callable:
    """Moves of words (place -1, word, class), and the counts between the classes after them."""

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_CLASSES, 2 * N_CLASSES))
        for batch in batches:
            for row in batch.to_pylist():
                units, others, counts = (np.frombuffer(row[c], "<i8") for c in ("units", "others", "counts"))
                own, index = np.unique(units, return_inverse=True)
                side, other = others & 1, classes[others >> 1]
                context = np.bincount((index * 2 + side) * N_CLASSES + other, counts, len(own) * 2 * N_CLASSES).reshape(len(own), -1)
                now = classes[own]
                if table is not None:
                    free = (now < CLASSES) & ((own + turn) % 2 == 0)
                    if free.any():
                        now[free] = best_classes(context[free], now[free], table)
                    moved = now != classes[own]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(moved.sum(), -1)), pa.array(own[moved]), pa.array(now[moved].astype(np.int64))], ["place", "to", "n"])
                np.add.at(total, now, context)
        place, to = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(to), pa.array(total[place, to].astype(np.int64))], ["place", "to", "n"])

    return exchange


def cluster(neighbours: DataFrame, classes: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Exchange words between classes; returns the class of each unit, and how often each class stands before and after each."""
    classes, table = classes.copy(), None
    for turn in range(rounds + 2):
        # The first and the last pass only count.
        step = _exchange(classes, table if turn <= rounds else None, turn)
        # A row for each clustered word at most, and for each two classes.
        found = neighbours.mapInArrow(step, "place long, to long, n long").groupBy("place", "to").agg(F.sum("n").alias("n")).toArrow()
        place, to, n = (found[c].to_numpy() for c in ("place", "to", "n"))
        table = np.zeros((N_CLASSES, 2 * N_CLASSES))
        table[place[place >= 0], to[place >= 0]] = n[place >= 0]
        classes[to[place < 0]] = n[place < 0]
    return classes, table


def _surroundings(words: pa.Array, classes: np.ndarray, clustered: int) -> Callable:
    """The words that are not clustered yet, with the classes before and after each occurrence."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "codes", 8_000_000):
            texts, others = _Texts(batch, len(classes)), batch.column("others").flatten().dictionary_encode()
            own = texts.each(classes, FORM_CLASS + texts.forms)
            word = texts.each(np.arange(len(classes)), len(classes) + others.indices.to_numpy().astype(np.int64))
            at = np.flatnonzero(word > clustered)
            at = at[np.argsort(word[at], kind="stable")]
            # The end, which is clustered, stands last.
            around = np.stack([np.where(at > 0, own[at - 1], END_CLASS), N_CLASSES + own[at + 1]], 1).astype(np.uint8)
            begins = np.flatnonzero(np.diff(word[at], prepend=-1))
            found = word[at[begins]]
            listed = found < len(classes)
            names = pa.concat_arrays([words.take(pa.array(found[listed])), others.dictionary.take(pa.array(found[~listed] - len(classes)))])
            yield pa.RecordBatch.from_arrays([names, _binaries(around, begins)], ["word", "around"])

    return collect


def _settle(table: np.ndarray) -> Callable:
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "word"):
            words = pa.concat_arrays(group["word"].chunks).dictionary_encode()
            around = group["around"].to_pylist()
            index = np.repeat(words.indices.to_numpy().astype(np.int64), list(map(len, around)))
            names, width = words.dictionary, 2 * N_CLASSES
            context = np.bincount(index * width + np.frombuffer(b"".join(around), np.uint8), minlength=len(names) * width).reshape(-1, width)
            forms = pa.array(list(map(form, names.to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([names, forms, pa.array(gains(context, table).argmax(1)), pa.array(context.sum(1) // 2)], ["word", "form", "class", "n"])

    return settle


def transitions(counts: np.ndarray) -> np.ndarray:
    """log10 of the probability of each class (column) after each class (row)."""
    # Only classes of the exchange can be without any word, and then nothing can follow.
    weight = counts.sum(0) + ((counts.sum(0) > 0) | (np.arange(len(counts)) >= CLASSES))
    chance = (counts + weight / weight.sum()) / (counts.sum(1, keepdims=True) + 1)
    return np.log10(np.where(chance > 0, chance, 1))


def with_unseen(follows: np.ndarray, before: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How often class follows class, with classes for words that the corpus lacks.

    Such a word counts as seen ``UNSEEN`` times where the rarer words of its form stand.
    ``before`` has the counts from when these stood in classes for their form, and ``share``
    says how many of each form have moved to each class.
    """
    forms, counts = slice(FORM_CLASS, FORM_CLASS + FORMS), follows.astype(float)
    counts[forms] = before[forms]
    counts[forms, :CLASSES] += before[forms, forms] @ share
    counts[:, forms] = UNSEEN * before[:, forms] / np.maximum(1, before[:, forms].sum(0))
    return counts


def _classify(n: np.ndarray, classes: np.ndarray, in_class: np.ndarray, unit_base: float) -> Callable:
    """The class of each token, and for each text what does not depend on the order of its words."""

    def values(n: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A class for a form has a single word, and so has that of the end.
        alone = (classes >= CLASSES) | (n == 0)
        return (n > 0).astype(np.int64), np.log10(n + UNSEEN) - unit_base, np.where(alone, 0, np.log10(np.maximum(1, n) / np.maximum(1, in_class[classes])))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = values(n, classes)
        for batch in slices(batches, "codes", 8_000_000):
            texts, found = _Texts(batch, len(classes)), batch.column("found")
            known = found.flatten()
            place = known.field("place").to_numpy() + np.repeat(texts.first, pc.fill_null(pc.list_value_length(found), 0).to_numpy())
            other_n, other_classes = np.zeros(len(texts.forms), np.int64), FORM_CLASS + texts.forms
            other_n[place], other_classes[place] = known.field("n").to_numpy(), known.field("class").to_numpy()
            sums = [texts.summed(texts.each(a, b)) for a, b in zip(listed, values(other_n, other_classes))]
            own = texts.each(classes, other_classes).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learn"), pa.array(texts.sizes), *sums, _binaries(own, texts.begins)],
                ["doc_id", "learn", "n_tokens", "n_known", "base_score", "score", "classes"],
            )

    return classify


def _classes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The class of each token and of the one before it.  The end of a text stands before the next one."""
    own = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint8).astype(np.int64)
    return np.concatenate([[END_CLASS], own[:-1]]), own


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(N_CLASSES**2, np.int64)
    for batch in slices(batches, "classes"):
        before, own = _classes(batch)
        total += np.bincount(before * N_CLASSES + own, minlength=len(total))
    pair = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])


def _score(after: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes"):
            before, own = _classes(batch)
            sizes = batch.column("n_tokens").to_numpy()
            order = np.add.reduceat(after[before, own], np.cumsum(sizes) - sizes)
            columns = {c: batch.column(c) for c in ("doc_id", "learn", "n_tokens", "n_known", "base_score")}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(batch.column("score").to_numpy() + order)})

    return score


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Fit the model on the texts for which ``learn`` holds, and score all of them.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    learning), ``train_tokens``, ``base_score`` (log10 of the text's probability by word counts
    alone), ``score`` (the same by the class model) and ``perplexity`` (per token, by the model).

    NULL and empty texts have the end only.  Texts count as often as they occur, also under one
    id; a NULL ``learn`` counts as false.  Without any text to learn from, every word is unseen.
    Texts are read whole, however long.  Other columns are ignored; an empty table gives no rows.
    """
    texts = texts_of(docs, F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = texts.where("learn").select("text").mapInArrow(_count, "word binary, form long, n long")
    counts = saved(counts.groupBy("word", "form").agg(F.sum("n").alias("n")), "word-counts")
    forms = counts.groupBy("form").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow().to_pylist()
    n_train, n_words = sum(f["n"] for f in forms), sum(f["words"] for f in forms)

    share = F.greatest(F.octet_length("word") / 64, F.lit(1.0)) * float(n_train)
    is_listed = (F.col("n") >= share / 2**LISTED_BITS) & (F.col("form") < FORMS)
    listed = counts.where(is_listed).orderBy(F.desc("n"), "word").toArrow()
    # The end stands first, then words by falling count.
    n = np.concatenate([[sum(f["n"] for f in forms if f["form"] == FORMS)], listed["n"].to_numpy()])
    word_forms = np.concatenate([[FORMS], listed["form"].to_numpy()]).astype(np.int64)
    clustered = int((n[1:] >= n_train / 2**CLUSTERED_BITS).sum())
    words = pa.concat_arrays([pa.array([END], pa.binary()), *listed["word"].chunks])
    coded = saved(texts.mapInArrow(_encode(words.to_pylist()), CODED), "coded-texts")
    learned = coded.where("learn")

    # Units: the forms, the end, and the clustered words.
    unit = word_forms.copy()
    unit[1 : clustered + 1] = FORMS + 1 + np.arange(clustered)
    pairs = learned.select("codes", "forms").mapInArrow(_neighbours(unit), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND(2**32 - 1)
    side = lambda a, b, after: F.struct(a.alias("unit"), (b * 2 + after).alias("other"), F.col("n"))
    both = pairs.select(F.inline(F.array(side(first, second, 1), side(second, first, 0))))
    neighbours = saved(both.repartition("unit").sortWithinPartitions("unit").mapInArrow(_pack, "units binary, others binary, counts binary"), "neighbours")
    start = np.concatenate([FORM_CLASS + np.arange(FORMS), [END_CLASS], np.arange(clustered) % CLASSES])
    unit_classes, table = cluster(neighbours, start)
    classes = unit_classes[unit]

    # All other words of the corpus follow.
    around = learned.select("codes", "forms", "others").mapInArrow(_surroundings(words, classes, clustered), "word binary, around binary")
    settled = saved(around.repartition("word").sortWithinPartitions("word").mapInArrow(_settle(table), "word binary, form long, class long, n long"), "word-classes")
    share, in_class = np.zeros((FORMS, CLASSES)), np.bincount(classes[1 : clustered + 1], n[1 : clustered + 1], N_CLASSES)
    for r in settled.groupBy("form", "class").agg(F.sum("n").alias("n")).toArrow().to_pylist():
        share[r["form"], r["class"]] = r["n"]
        in_class[r["class"]] += r["n"]
    share /= np.maximum(1, share.sum(1, keepdims=True))
    known = settled.where(is_listed).select("word", "class").toArrow()
    classes[pc.index_in(known["word"], words).to_numpy()] = known["class"].to_numpy()

    found = coded.select("row", F.posexplode("others").alias("place", "word")).join(settled, "word")
    found = found.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("place", "class", "n")).alias("found"))
    classify = _classify(n, classes, in_class, float(np.log10(n_train + UNSEEN * (n_words + 1))))
    scores = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"
    classified = saved(coded.drop("others").join(found, F.col("row") == F.col("_row"), "left").mapInArrow(classify, f"{scores}, classes binary"), "text-classes")
    follows = np.zeros(N_CLASSES**2)
    for r in classified.where("learn").select("classes").mapInArrow(_follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pylist():
        follows[r["pair"]] = r["n"]
    after = transitions(with_unseen(follows.reshape(N_CLASSES, -1), table[:, N_CLASSES:], share))
    out = classified.mapInArrow(_score(after), scores).withColumn("train_tokens", F.lit(n_train).cast("long"))
    return out.select("doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
