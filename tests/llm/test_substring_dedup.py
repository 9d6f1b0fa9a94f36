import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgelens.llm.substring_dedup import Sequence, _routed, _settle, remove_repeated_passages


def expected(docs, window):
    """The definition, word by word."""
    first = {}
    for doc_id, text in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out)


def made_up_documents(seed, n=40):
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(45, 90))] for _ in range(4)]
    passages += [["la"] * 120, ["x", "y"] * 60, ["one", "two", "three"] * 30]
    docs = []
    for i in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            if rng.random() < 0.5:
                p = rng.choice(passages)
                a = rng.randint(0, 20)
                words += p[a : len(p) - rng.randint(0, 20)]
            else:
                words += [f"w{rng.randint(0, 10**6)}" for _ in range(rng.randint(0, 40))]
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    return docs


def test_matches_the_definition_on_shared_and_periodic_passages(spark):
    docs = made_up_documents(1) + [(1000, None), (1001, ""), (1002, "  a b")]
    docs += [(1003, docs[5][1]), (1004, docs[5][1]), (1005, "la " * 5000), (1006, "y " * 49)]
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, got.collect())) == expected(docs, 50)


def test_other_windows_repeated_ids_and_clashing_columns(spark):
    docs = [(1, "a b c d e"), (1, "b c d"), (2, "x b c d y"), (2, "x b c d y"), (3, "a b")]
    df = spark.createDataFrame([(*d, 9, "k") for d in docs], "doc_id long, text string, keys int, route string")
    assert sorted(map(tuple, remove_repeated_passages(df, 3).collect())) == expected(docs, 3)


def test_a_row_without_id_and_an_empty_table(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(df).collect()}
    assert got == {None: 0, 5: 0}
    assert remove_repeated_passages(df.limit(0)).collect() == []


def test_windows_that_agree_in_one_hash_only_are_different():
    key = np.full(4, 7, np.uint64)
    sent = [_routed(key[: len(ids)], np.array(more, np.uint64), np.array(ids), every=False) for more, ids in (([1, 2, 3, 3], [5, 6, 8, 9]), ([1], [4]))]
    rows = pa.Table.from_batches(sent).sort_by([("route", "ascending"), ("more", "ascending")])
    found = [pair for b in _settle(every=False)(iter(rows.combine_chunks().to_batches())) for pair in zip(*b.to_pydict().values())]
    assert sorted(found) == [(5, 7), (9, 7)]


@settings(max_examples=60, deadline=None)
@given(st.text("ab", min_size=12, max_size=40), st.text("ab", max_size=20), st.text("ab", max_size=20), st.text("ab", max_size=20))
def test_equal_windows_have_equal_anchors_whatever_surrounds_them(shared, before, after, other):
    seq = Sequence([" ".join(before + shared + after).encode(), " ".join(other + shared).encode()], 12)
    hashes, anchors = seq.window_hashes(), seq.anchors()
    for value in np.unique(hashes):
        assert len(set(anchors[hashes == value].tolist())) == 1
