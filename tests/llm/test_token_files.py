import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgelens.llm import token_files
from pledgelens.llm.token_files import Coder, Tokens, read_document, read_token_files, scaled, write_token_files
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.one_of(st.text(), st.text(" \n\ta'\x1c\x85b"))))
def test_stretches_encode_like_whole_texts(library, texts):
    texts = texts[:4] + ["Wörter, und Worte. ça é. ٣, x.", " a  b   c \n d\n\ne ", "<|endoftext|> x <|endoftext|>", "a" * 500 + " b"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in Tokens(PATH).encode(texts)]
    for ids, text in zip(got, texts, strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 900_000])
def test_coder_round_trip_from_every_checkpoint(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n) - 1, 5000) * 10
    known, counts = np.unique(np.append(ids, 77), return_counts=True)
    coder = Coder(known, scaled(counts))
    stream, states, places = coder.encode(ids)
    for k in range(max(1, len(places))):
        assert (coder.decode(stream, states, places, n, k) == ids[k * token_files.LANES * token_files.CHECKPOINT :]).all()
    if n == 900_000:
        chance = counts / counts.sum()
        assert 8 * len(stream) < -1.01 * n * (chance * np.log2(chance)).sum()


def test_frequencies_fill_the_scale():
    for counts in (np.array([1]), np.array([10**12, 1, 1]), np.ones(50_000, np.int64), np.arange(1, 50_000)):
        out = scaled(counts)
        assert out.sum() == 1 << token_files.SCALE_BITS and out.min() >= 1


def test_files_give_back_every_document_in_order(spark, library, scratch):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    df = df.union(spark.createDataFrame([(-1, None), (10**9, ""), (10**9 + 1, "a b " * 50_000)], df.schema)).repartition(7)
    folder = write_token_files(df, f"{scratch}/tokens", block_ids=20_000)
    rows = sorted(read_token_files(spark, folder).collect())
    start = 0
    for row, (doc_id, text) in zip(rows, sorted((r.doc_id, r.text or "") for r in df.collect()), strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.checksum) == (doc_id, start, len(ids), zlib.crc32(ids))
        assert bytes(row.token_ids) == ids.tobytes()
        start += len(ids)
    assert read_document(spark, folder, 10**9 + 1) == np.frombuffer(rows[-1].token_ids, "<u4").tolist()


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    rows = read_token_files(spark, write_token_files(df)).collect()
    assert sorted((r.doc_id or 0, r.start) for r in rows) in ([(0, 0), (0, 1), (1, 3), (1, 5)], [(0, 0), (0, 2), (1, 3), (1, 5)])
    assert read_token_files(spark, write_token_files(df.limit(0))).collect() == []


def test_a_damaged_block_fails_the_read(spark, scratch):
    folder = write_token_files(spark.createDataFrame([(1, "some text")], "doc_id long, text string"))
    blocks = spark.read.parquet(f"{folder}/blocks").withColumn("checksums", F.array(F.lit(5).cast("long")))
    blocks.write.parquet(f"{scratch}/damaged/blocks")  # made up damage
    spark.read.parquet(f"{folder}/frequencies").write.parquet(f"{scratch}/damaged/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, f"{scratch}/damaged").collect()


def test_texts_of_marks_and_special_tokens_encode_like_whole_texts(library):
    # Made-up texts of characters at which the tokenizer may or may not split.
    parts = ["a", "é", "'s", "'", "!", ".", " ", "\n", "<|endoftext|>", "<|", "|>", "1", "²", "\u0301", "\t", "\0", "中", "-"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in Tokens(PATH).encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_a_long_stretch_that_recurs_is_encoded_once(library, monkeypatch):
    encoded, new = [], Tokens._new
    monkeypatch.setattr(Tokens, "_new", lambda self, part: encoded.append(part) or new(self, part))
    word = "recurring" * 10
    texts = [f"a {word} {word} b\n{word}", f"c {word}"] * 20
    got = [np.frombuffer(ids, "<u4").tolist() for ids in Tokens(PATH).encode(texts)]
    assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoded.count(f" {word}") == 1
