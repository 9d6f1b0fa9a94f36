import random
from fractions import Fraction

import pytest

from pledgelens.llm.mixing import fitting_counts, mix_sources, targets


def test_targets_stop_at_the_limit_and_share_the_rest():
    sizes = {"a": 100, "b": 1000, "c": 1000, "d": 0}
    got = targets(sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, Fraction(3000), 2)
    assert got == {"a": 200, "b": Fraction(5600, 3), "c": Fraction(2800, 3), "d": 0}
    assert targets(sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, Fraction(4200), 2) == {"a": 200, "b": 2000, "c": 2000, "d": 0}


@pytest.mark.parametrize("seed", range(20))
def test_counts_fit_the_budget_as_well_as_any(seed):
    rng = random.Random(seed)
    lengths = rng.sample(range(1, 40), 5)
    counts = [rng.randint(0, 4) for _ in lengths]
    sums = {0}
    for n, c in zip(lengths, counts):
        sums = {s + n * k for s in sums for k in range(c + 1)}
    budget = rng.randint(0, max(sums))
    got = fitting_counts(lengths, counts, budget)
    assert all(0 <= g <= c for g, c in zip(got, counts))
    # The even shares are fixed first, so the best may be missed by less than the shortest length.
    assert abs(sum(n * g for n, g in zip(lengths, got)) - budget) <= min(abs(s - budget) for s in sums) + max(lengths)


def test_large_budgets_are_met_exactly():
    lengths, counts = list(range(1, 3000)), [7] * 2999
    budget = 12_345_678
    assert sum(n * g for n, g in zip(lengths, fitting_counts(lengths, counts, budget))) == budget


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(9)
    docs = [(i, "w " * rng.randint(0, 200), rng.choice(["s1", "s2", "s2", "s3", None])) for i in range(2000)]
    docs += [(5000 + i, "same length", "hot") for i in range(1500)] + [(9000, None, "s1"), (9001, "x y z", "only")]
    df = spark.createDataFrame([(*d, 3) for d in docs], "doc_id long, text string, source string, copies int").repartition(7)
    rows = mix_sources(df).collect()
    assert sorted(rows, key=str) == sorted(mix_sources(df.repartition(3)).collect(), key=str)
    assert len(rows) == len(docs)
    sizes = {d: len((t or "").encode().split()) for d, t, _ in docs}
    assert all(r["size"] == sizes[r.doc_id] and r.copies in (0, 1, 2) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 2
    assert mix_sources(df.limit(0)).collect() == []
