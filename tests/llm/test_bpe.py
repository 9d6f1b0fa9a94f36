import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pledgelens.llm.bpe import VOCABULARY, Encoder, encode_and_decode
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(PATH)


ODD = [
    "It's Σ ΑΣ σ İstanbul ǅ ﬁ é é Å", "a\x1cb\x1dc \x85d\xa0e f​g", "12 3½ ٣ x²", "<|endoftext|>a<|startoftext|> <|endoftext",
    "'S 'LL don't''s", "的中文 テスト한국어 👍🏽👩‍👩‍👧", "﻿\u0000 �", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9, " \n\t ", "#$%&&&***",
]


def check(encoder, library, text):
    want = library.encode(text, add_special_tokens=False).ids
    got = encoder.encode(text)
    assert np.frombuffer(got, "<u4").tolist() == want
    assert encoder.decode(got) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_match_the_library(encoder, library, text):
    check(encoder, library, text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"])))
def test_any_text_matches_the_library(encoder, library, text):
    check(encoder, library, text)


def test_every_character_matches_the_library(encoder, library):
    every = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000 and (i < 0x32000 or i % 101 == 0 or 0xE0000 <= i < 0xE0200)]
    texts = [" ".join(f"a{c}b{c}" for c in every[i : i + 50]) for i in range(0, len(every), 50)]
    wrong = [t for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False)) if np.frombuffer(encoder.encode(t), "<u4").tolist() != e.ids]
    assert not wrong


def test_table_matches_the_library(spark, library):
    df = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(2)
    long_word = "".join(rng.choice("abcdefgh") for _ in range(100_000))
    df = df.union(spark.createDataFrame([(-1, long_word, "x"), (-2, "", "x"), (-3, None, "x")], df.schema))
    texts = sorted((r.doc_id if r.doc_id is not None else -9, r.text or "") for r in df.collect())
    got = sorted((r.doc_id if r.doc_id is not None else -9, bytes(r.token_ids), r.decoded) for r in encode_and_decode(df).collect())
    want = library.encode_batch([t for _, t in texts], add_special_tokens=False)
    assert got == sorted((d, np.array(e.ids, "<u4").tobytes(), library.decode(e.ids, skip_special_tokens=False)) for (d, _), e in zip(texts, want))
    assert encode_and_decode(df.limit(0)).collect() == []
