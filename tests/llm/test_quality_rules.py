import math
import random
from collections import Counter

import numpy as np
import pytest

from pledgelens.llm.quality_rules import HashArrays, chances, discounts, judge_quality, ngrams, parts, repeated_words
from tests.conftest import data_dir


def slow_repeats(words):
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) for k in range(3) if seen[tuple(words[i : i + 3])] > 1})


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


def test_counts_match_the_definition(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text", "lang")
    more = [(-1, None, None), (-2, "", "en"), (-3, "a\na\n \n \n \n \na b", None), (-4, "x y z " * 40_000, "en"), (-5, "\0 \0", "en")]
    df = df.union(spark.createDataFrame(more, df.schema))
    want = []
    for r in df.collect():
        text = r.text or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        repeats = slow_repeats(words)
        want.append(
            (r.doc_id, len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
             len(lines) - len(set(lines)), repeats, len(words) < 50 or 100 * repeats > 50 * len(words))
        )
    got = judge_quality(df).collect()
    assert sorted((tuple(r[:7]) for r in got), key=str) == sorted(want, key=str)
    assert not any(r.kept and r.base_failed for r in got)
    assert judge_quality(df.limit(0)).collect() == []


def test_most_good_documents_stay_and_symbol_noise_goes(spark, documents):
    # The noise is made up: words of prose with symbols attached.
    prose = documents.where("lang = 'en' and length(text) > 2000").limit(20)
    noise = prose.selectExpr("-doc_id - 1 doc_id", "replace(text, ' ', '### %%%$$ ') text", "lang", "source", "n_chars")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    rows = judge_quality(documents.union(noise)).join(labels, "doc_id", "left").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    assert sum(good) / len(good) > 0.98
    assert not any(r.kept for r in rows if r.doc_id < 0 or r.quality == 0)


def plain_chance(gram, counts, off):
    """The probability of the last byte after the others; ``counts`` are how often n-grams were seen."""
    order = len(gram)
    if not order:
        return 1 / 255
    seen = {g: n for g, n in counts.items() if g[:-1] == gram[:-1] and n}
    shorter = Counter(g[1:] for g, n in counts.items() if n)
    low = plain_chance(gram[1:], shorter, off)
    if not seen:
        return low
    freed = sum(off[order][min(n, 3)] for n in seen.values())
    own = seen.get(gram, 0)
    return (own - off[order][min(own, 3)] + freed * low) / sum(seen.values())


def test_chances_match_a_plain_model_without_the_occurrence(spark):
    texts = [b"the cat sat on the mat", b"the bat that sat there", b"a cat ate"]
    seen = Counter((b"\0" * 4 + t)[i : i + 5] for t in texts for i in range(len(t)))
    seen[b"e dog"] = 0
    off, level = {}, seen
    for order in range(5, 0, -1):
        off[order] = discounts(*(sum(n == k for n in level.values()) for k in (1, 2, 3, 4)))
        level = Counter({g: sum(n > 0 for h, n in level.items() if h[1:] == g) for g in {h[1:] for h in level}})
    assert math.isclose(sum(plain_chance(b"the " + bytes([c]), seen, off) for c in range(1, 256)), 1)

    number = {int.from_bytes(g): g for g in seen}
    rows = chances(spark.createDataFrame([(k, seen[g]) for k, g in number.items()], "gram long, n long")).collect()
    assert len(rows) == len(seen)
    for row in rows:
        gram = number[row.gram]
        less = seen - Counter([gram]) if seen[gram] else seen
        assert math.isclose(row.chance, plain_chance(gram, less, off), rel_tol=1e-6)


def test_nonsense_in_other_scripts_goes_and_prose_stays(spark):
    # The languages are made up: words in Greek and Cyrillic letters, and the same letters at random.
    rng = random.Random(3)
    rows, nonsense = [], set()
    for lang, letters in (("el", "αβγδεζηθικλμνξοπρστυφχψω"), ("ru", "абвгдежзийклмнопрстуфхцчшщыьэюя")):
        words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
        for i in range(200):
            text = " ".join(rng.choices(words, k=300))
            if i % 20 == 0:
                text = "".join(rng.choices(letters + " ", k=1500))
                nonsense.add(len(rows))
            rows.append((len(rows), text, lang))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(kept[i] for i in nonsense)
    assert sum(kept.values()) >= 0.98 * (len(rows) - len(nonsense))


def test_hash_arrays_find_every_ngram():
    grams = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    assert (HashArrays(grams, np.arange(len(grams))).get(grams[::-1]) == np.arange(len(grams))[::-1]).all()


def test_parts_hold_every_text_once_however_long():
    for begins in ([0], [0, 4, 8, 12, 16], [0, 3, 50, 52], [0, 25, 26, 99]):
        found = parts(np.array(begins), 10)
        assert [i for first, end in found for i in range(first, end)] == list(range(len(begins)))
        assert all(begins[end - 1] - begins[first] < 10 for first, end in found)


def test_ngrams_cross_words():
    assert [int(g).to_bytes(5) for g in ngrams("a é".encode())] == [b"\0\0\0\0a", b"\0\0\0a ", b"\0\0a \xc3", b"\0a \xc3\xa9"]


@pytest.mark.parametrize("text", ["", "a", "a b c", "a a a a", "a b c a b c d", "a b c d a b c"])
def test_repeated_words(text):
    assert repeated_words(text.encode().split()) == slow_repeats(text.encode().split())
