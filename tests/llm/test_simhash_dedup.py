import random
from itertools import combinations

import pytest
import xxhash

from pledgelens.llm.components import components
from pledgelens.llm.simhash_dedup import fingerprint, near_duplicates, position_groups


def slow_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[i : i + n] for i in range(len(words) - n + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(docs, n, bits):
    prints = [(d, slow_fingerprint(t, n)) for d, t in docs]
    root = {p: p for _, p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(root, 2):
        if (a ^ b).bit_count() <= bits:
            root[find(a)] = find(b)
    first = {}
    for d, p in prints:
        first[find(p)] = min(first.get(find(p), d), d)
    return sorted((d, f"{p:016x}", first[find(p)]) for d, p in prints)


def made_up_documents():
    rng = random.Random(5)
    docs = []
    for base in range(30):
        words = [f"Word{rng.randint(0, 500)}" for _ in range(rng.choice([0, 2, 3, 4, 60, 400]))]
        for _ in range(rng.randint(1, 12)):
            copy = [w if rng.random() > 0.004 else "changed" for w in words]
            docs.append((len(docs), "\n".join(copy)))
    return docs + [(900, None), (901, ""), (902, "ÄÖ É"), (903, "äö é"), (904, "z " * 30_000)]


@pytest.mark.parametrize("words,bits", [(4, 4), (5, 3), (4, 7)])
def test_matches_all_pairs(spark, words, bits):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, bits int").repartition(5)
    assert sorted(map(tuple, near_duplicates(df, words, bits).collect())) == expected(docs, words, bits)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(df).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_fingerprint_of_many_shingles():
    text = " ".join(f"w{i * i}" for i in range(20_000))
    assert fingerprint(text.encode()) == slow_fingerprint(text, 4)


@pytest.mark.parametrize("bits", [0, 3, 4, 6])
def test_every_set_of_shared_positions_is_indexed(bits):
    groups = [set(g) for g in position_groups(bits)]
    assert all(any(g <= set(s) for g in groups) for s in combinations(range(8), 8 - bits))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 50)] + [(60, 61), (61, 62), (62, 60), (62, 62)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 50)}, 60: 60, 61: 60, 62: 60}
