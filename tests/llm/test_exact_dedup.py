import hashlib
import random

import pytest

from pledgelens.llm.exact_dedup import exact_copies


def expected(docs):
    groups = {}
    for doc_id, text in docs:
        key = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(key, []).append((-len(text or ""), doc_id))
    out = []
    for doc_id, text in docs:
        key = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        length, keep = min(groups[key])
        kept = keep == doc_id and -length == len(text or "")
        out.append((doc_id, keep, len(groups[key]), kept, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out)


def made_up_documents():
    rng = random.Random(3)
    texts = ["one two", "one  two", "onetwo", "\tone two\n", "é é", "éé", "", None, " ", "long " * 30_000]
    return [(i, rng.choice(texts) if rng.random() < 0.6 else f"text {rng.randint(0, 99)}") for i in range(600)]


@pytest.mark.parametrize("table_bytes", [64_000_000, 4_000])
def test_matches_the_definition_with_and_without_spilling(spark, table_bytes):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, digest string").repartition(6)
    assert sorted(map(tuple, exact_copies(df, table_bytes).collect())) == expected(docs)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(df).collect())
    assert got == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_copies(df.limit(0)).collect() == []
