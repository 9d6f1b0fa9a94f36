import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pledgelens.llm import class_model
from pledgelens.llm.class_model import score_texts
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return [w.translate({i: i + 32 for i in range(65, 91)}) for w in WORD.findall(text or "")]


def plain(rows):
    """The scores by word counts alone, computed word by word."""
    seen = Counter(t for _, text, learn in rows if learn for t in [*words(text), None])
    total, distinct = seen.total(), len(seen)
    out = []
    for doc_id, text, _ in rows:
        own = [*words(text), None]
        score = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        out.append((doc_id, len(own), sum(seen[t] > 0 for t in own), total, score))
    return out


def check(df, learn):
    got = sorted(score_texts(df, learn).collect(), key=lambda r: (repr(r.doc_id), r.n_tokens, r.base_score))
    want = sorted(plain([tuple(r) for r in df.select("doc_id", "text", learn).collect()]), key=lambda r: (repr(r[0]), r[1], r[4]))
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got] == [r[:4] for r in want]
    assert np.allclose([r.base_score for r in got], [r[4] for r in want], rtol=1e-9)
    return got


def sentences(n, seed):
    """Made-up sentences: article, noun, verb, in that order, with words drawn freely within each kind."""
    rng = random.Random(seed)
    kinds = [[f"{k}{chr(97 + i)}" for i in range(25)] for k in ("art", "noun", "verb")]
    return [" ".join(rng.choice(kind) for _ in range(rng.randrange(1, 6)) for kind in kinds) for _ in range(n)]


def test_word_counts_match_a_plain_version(spark, monkeypatch):
    # Few words are listed, so that most are joined.
    monkeypatch.setattr(class_model, "LISTED_BITS", 5)
    monkeypatch.setattr(class_model, "CLUSTERED_BITS", 4)
    texts = sentences(150, 1) + [None, "", " \t", "The THE the É é", "a\x1cb\x85c d", "only-here", "x" * 300_000, "long words " * 50_000, "z" * 100 + " " + "z" * 100]
    rows = [(i, t, i % 3 != 0, "extra") for i, t in enumerate(texts)] + [(1, "again", True, None), (None, "no id", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fit boolean, word string")
    check(df, F.col("fit"))
    assert all(r.n_known == 0 and r.base_score == 0 for r in check(df, F.lit(False)))
    assert score_texts(df.limit(0), F.lit(True)).collect() == []


def test_classes_follow_word_order(spark):
    texts = sentences(1500, 2)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(df, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
    tokens = sum(r.n_tokens for r in rows)
    perplexity = 10 ** (-sum(r.score for r in rows) / tokens)
    # Word order leaves a choice of 25 words; without it there are 75.
    assert perplexity < 32 < 55 < 10 ** (-sum(r.base_score for r in rows) / tokens)


def test_rare_words_have_classes_by_their_neighbours(spark, monkeypatch):
    # Rare words of both kinds look alike.  Only some of them are listed.
    monkeypatch.setattr(class_model, "CLUSTERED_BITS", 6)
    monkeypatch.setattr(class_model, "LISTED_BITS", 9)
    rng = random.Random(3)
    frequent = [[f"{k}{i}" for i in range(4)] for k in "xy"]
    rare = [[f"{k}{chr(97 + i // 8)}{chr(97 + i % 8)}" for i in range(60)] for k in "xy"]
    word = lambda kind: rng.choice(rng.choice([frequent, rare])[kind])
    texts = [" ".join(f"one{rng.randrange(4)} {word(0)} two{rng.randrange(4)} {word(1)}" for _ in range(5)) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(df, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
    # Half of the choices are between 4 words.  The others are as between 31 equally probable ones, or 62 by form alone.
    choices = 10 ** (-sum(r.score for r in rows) / (10 * len(rows))) / 4
    assert 31 < choices < 45


def test_probabilities_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLUSTERED_BITS", 5)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["x", "yy9", "zz."]
    texts = [" ".join(rng.choices(vocabulary, range(43, 0, -1), k=12)) for _ in range(60)]
    # One text for each word that may follow w0, and one unseen word for each form.
    kinds = ["q", "1", "!", "é"]
    unseen = [(("q" * size + k).encode()[-size:].decode(errors="ignore") or k) for size in (2, 6, 10, 20) for k in kinds]
    assert {class_model.form(w.encode()) for w in unseen} == set(range(16))
    tried = ["w0", *[f"w0 {w}" for w in sorted(set(" ".join(texts).split())) + unseen]]
    df = spark.createDataFrame([(i, t, i < 60) for i, t in enumerate([*texts, *tried])], "doc_id long, text string, fit boolean")
    end = 10 ** score_texts(df, F.col("fit")).where("doc_id = 60").first().score
    # From here on, the end of a text costs nothing, so that texts are as probable as their words.
    follow = class_model.transitions
    monkeypatch.setattr(class_model, "transitions", lambda counts: np.where(np.arange(len(counts)) == class_model.END_CLASS, 0, follow(counts)))
    scores = {r.doc_id: r.score for r in score_texts(df, F.col("fit")).where("doc_id >= 60").collect()}
    alone = 10 ** scores.pop(60)
    assert math.isclose(sum(10**s for s in scores.values()) / alone + end / alone, 1, rel_tol=1e-9)


def test_held_out_documents_are_more_probable_with_classes(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = check(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    held_out = [r for r in rows if not r.learn]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
