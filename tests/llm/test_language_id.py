import math
import random
from decimal import Decimal

import numpy as np
import pytest

from pledgelens.llm.language_id import START, PieceModel, fit, identify_languages
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return fit(documents.where("doc_id % 3 != 0"))


def test_held_out_accuracy(documents, model):
    got = identify_languages(documents.where("doc_id % 3 = 0"), model).join(documents.select("doc_id", "lang"), "doc_id").collect()
    judged = [r for r in got if r.lang_pred != "und"]
    assert sum(r.lang_pred == r.lang for r in judged) / len(judged) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_forward_sums_all_segmentations(model):
    word = "under"
    ids = model._pieces([START + word])[0]
    chances = np.vstack((model.chances, np.zeros((1, len(model.languages)))))

    def cuts(start):
        if start == len(word) + 1:
            return 1
        return sum(chances[ids[start, k]] * cuts(start + k + 1) for k in range(min(model.longest, len(word) + 1 - start)))

    assert np.allclose(model.word_scores([word])[0], np.log(cuts(0)))


def test_long_words_are_scored_whole(model):
    rng = random.Random(1)
    for size in (39, 40, 41, 79, 200):
        word = "".join(rng.choices("etaoinshrdlué的", k=size))
        ids = model._pieces([START + word])[0]
        chances = np.vstack((model.chances, np.zeros((1, len(model.languages)))))
        for lang in range(len(model.languages)):
            total = [Decimal(1)] + [Decimal(0)] * (size + 1)
            for end in range(1, size + 2):
                total[end] = sum(total[end - k - 1] * Decimal(chances[ids[end - k - 1, k], lang]) for k in range(min(ids.shape[1], end)))
            assert math.isclose(model.word_scores([word])[0][lang], float(total[-1].ln()), rel_tol=1e-9)


def test_texts_without_letters_are_undetermined(spark, model):
    df = spark.createDataFrame([(1, "½"), (2, "12 ² ①"), (3, "Ⅷ 一½")], "doc_id long, text string")
    assert [r.lang_pred != "und" for r in identify_languages(df, model).orderBy("doc_id").collect()] == [False, False, True]


def test_odd_texts(spark, model):
    docs = [(1, None), (2, ""), (3, "12 345 !?"), (4, "的" * 200), (5, "the " * 100_000), (5, "the"), (None, "and of the")]
    df = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double")
    rows = identify_languages(df, model).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3
    assert all(r.lang_pred in model.languages and math.isfinite(r.score) for r in rows[3:])
    assert identify_languages(df.limit(0), model).collect() == []


def test_without_labelled_rows_nothing_is_recognised(spark):
    df = spark.createDataFrame([(1, "the", None)], "doc_id long, text string, lang string")
    assert fit(df) is None
    assert identify_languages(df, None).collect()[0].lang_pred == "und"
