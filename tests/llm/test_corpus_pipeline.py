import os

import pytest

import corpus_pipeline
from pledgelens.llm import queries
from pledgelens.session import work_root
from tests.conftest import data_dir


def test_stages_on_made_up_documents(spark, scratch):
    words = [f"word{i}" for i in range(300)]
    text = " ".join(words)
    near = " ".join(["other", *words[1:]])
    docs = [
        (1, text, "en", "a"), (2, text + "  ", "en", "a"), (3, near, "en", "b"), (4, "123 456", None, "a"), (5, None, "en", None),
        (6, "a quite different text", "en", "b"), (7, "noch ein anderer Text", "de", None),
    ]
    schema = "doc_id long, text string, lang string, source string"
    df = spark.createDataFrame(docs, schema)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        df = stage(spark, df, "")
        assert df.columns == ["doc_id", "text", "lang", "source"]
        kept.append(sorted(r.doc_id for r in df.collect()))
    assert kept == [[1, 2, 3, 6, 7], [2, 3, 6, 7], [2, 6, 7]]
    mixed = corpus_pipeline.mixed(spark, df, "")
    assert mixed.columns == df.columns
    assert mixed.exceptAll(df.union(df)).isEmpty() and not mixed.isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_run(spark, scale):
    out = corpus_pipeline.run(spark, data_dir(scale))
    assert out.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    assert 0 < out.count() and out.where("length(token_ids) != 4 * n_tokens").isEmpty()


def test_a_run_leaves_only_its_result_behind(spark):
    folders = lambda: {f for f in os.listdir(work_root(spark)) if f != "checkpoints"}
    before = folders()
    out = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert len(folders() - before) == 1 and out.count() > 0


def test_an_empty_table_runs_through(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.collect() == []


@pytest.mark.parametrize(
    "query,columns",
    [
        (queries.repeated_passages, "doc_id n_words n_removed kept_sha256"),
        (queries.boilerplate_lines, "doc_id n_lines n_removed kept_sha256"),
        (queries.exact_duplicates, "doc_id keep_id group_size kept text_sha256"),
        (queries.document_languages, "doc_id held_out lang_pred score"),
        (queries.similar_documents, "doc_id fingerprint component_id"),
        (queries.source_mix, "doc_id size source_size target taken"),
        (queries.token_round_trip, "doc_id n_tokens ids_sha256 decoded_sha256"),
        (queries.token_file_index, "doc_id start n_tokens ids_crc32"),
        (queries.document_quality, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept perplexity lower upper"),
        (queries.secret_spans, "doc_id n_assign n_access n_hex base_sha256 spans"),
    ],
)
def test_queries_return_a_row_for_each_document(spark, query, columns):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    got = query(spark, data_dir("odd"))
    assert got.columns == columns.split()
    assert got.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty() and got.count() == docs.count()
