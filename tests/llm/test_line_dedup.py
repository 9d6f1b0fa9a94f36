import random

from pledgelens.llm.line_dedup import remove_common_lines


def expected(docs, min_sites):
    sites = {}
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(" \t\n\x0b\x0c\r"), set()).update({site} - {None})
    out = []
    for doc_id, text, _ in docs:
        lines = text.split("\n") if text is not None else []
        bare = [line.strip(" \t\n\x0b\x0c\r") for line in lines]
        kept = [a for a, b in zip(lines, bare) if not b or len(sites[b]) < min_sites]
        out.append((doc_id, sum(map(bool, bare)), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    return sorted(out, key=str)


def test_matches_exact_counts_near_and_far_from_the_threshold(spark):
    rng = random.Random(4)
    # Line k is on about k sites.
    docs = [
        (i, "\n".join(f" line {k} " for k in range(60) if rng.randint(0, 59) < k) + f"\nown {i}\n\n", f"site{i % 50}")
        for i in range(200)
    ]
    docs += [(900, None, "site1"), (901, "", "site2"), (902, "line 59", None), (902, "\tline 59\n" * 20_000, "site3"), (None, "line 58\nx", "site4")]
    df = spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, source string, common string").repartition(6)
    for min_sites in (8, 40):
        assert sorted(map(tuple, remove_common_lines(df, min_sites=min_sites).collect()), key=str) == expected(docs, min_sites)
    assert remove_common_lines(df.limit(0)).collect() == []


def test_runs_in_spark_alone(spark):
    df = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    plan = remove_common_lines(df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
