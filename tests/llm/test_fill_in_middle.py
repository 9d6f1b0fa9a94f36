import hashlib
import random
import re

from pledgelens.llm.fill_in_middle import fill_in_middle, restored
from tests.conftest import data_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(v % (len(units) + 1) for v in h[:2])
    prefix, middle, suffix = ("".join(units[s]) for s in (slice(a), slice(a, b), slice(b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(df):
    rows = fill_in_middle(df).withColumn("restored", restored()).collect()
    key = lambda r: tuple(map(repr, r))
    assert sorted((tuple(r)[:-1] for r in rows), key=key) == sorted((expected(r.doc_id, r.text) for r in df.collect()), key=key)
    assert sorted((repr(r.doc_id), r.restored) for r in rows) == sorted((repr(r.doc_id), r.text or "") for r in df.collect())
    return {r.form for r in rows}


def test_small_rows_match_a_plain_version(spark):
    # Invented texts, some with markers or parts of them.
    rng = random.Random(5)
    pieces = ["a", "  ", "\n", "é日", " ", "<", "<P", ">", "\x00", "\x85", "word", "\t\x0b", "<S>", "👍🏽"]
    texts = ["".join(rng.choices(pieces, rng.choices([1] * 12 + [0.1, 1], k=14), k=rng.randrange(12))) for _ in range(600)]
    texts += [None, "", " ", "one", "<M>", "x " * 200_000, "y" * 500_000, "<" * 50]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, "again the same id", "n"), (None, "no id at all", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")
    assert check(df) == {"plain", "spm", "psm"}
    assert fill_in_middle(df.limit(0)).collect() == []


def test_odd_documents_match_a_plain_version(spark):
    check(spark.read.parquet(f"{data_dir('odd')}/documents.parquet"))
