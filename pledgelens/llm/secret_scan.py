"""Finds credentials in texts by patterns and by character Markov models.

The patterns find assignments to telling names, access keys of a known form, and long
hexadecimal strings.  Other secrets look like nothing but chance.  Two first-order Markov
models of characters, one of random strings and one of ordinary identifiers and words, tell
them apart: a stretch of text counts as secret if the logarithm of its likelihood ratio, summed
over its characters, is large enough, whatever names stand around it.  Both models are trained from labelled samples.

Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Random strings are rare: they must be this much likelier, as a natural logarithm.
MIN_LOG_RATIO = 12.0
# Share of each character's followers that the models spread evenly over the alphabet.
EVEN = 0.2
# What each kind of random string adds to the chances of random strings, however many there are of it.
SHARES = {"hexadecimal": 0.2, "found": 0.2, "digest": 0.6}
# Documents whose words are the samples of ordinary strings, at most.
SAMPLE_DOCUMENTS = 2000


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _spans(text: Column, matches: Column, pattern: str, kind: int) -> Column:
    """Where the matches lie: what is between them tells how far each one is from the last."""
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("match"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(empty)


def _with_base(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``base``: the spans of all patterns."""
    text = F.col("text")
    found = docs.select(
        "doc_id", "text", _matches(text, ASSIGN).alias("m0"), _matches(text, ACCESS).alias("m1"), _matches(text, HEX).alias("m2")
    )
    assign = F.filter(_spans(text, F.col("m0"), ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= 8)
    access = F.filter(_spans(text, F.col("m1"), ACCESS, 1), lambda s: F.length(s["text"]) >= 16)
    return found.select("doc_id", "text", F.concat(assign, access, _spans(text, F.col("m2"), HEX, 2)).alias("base"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _spellings(word: Column) -> Column:
    """A word as names in programs, paths and settings contain it."""
    name = F.initcap(word)
    return F.array(
        word, F.concat(word, name, name), F.upper(word),
        *(F.concat_ws(c, F.lit(""), word, name, F.upper(word), F.upper(word), word, word, F.lit("")) for c in "_-/="),
    )


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples from the corpus itself: ``value`` and ``kind``, one of ``SHARES`` or ``ordinary``.

    Random strings are the values that the patterns find in any document, each once however
    often it occurs, and digests, which are as good as random, written with letters and digits.
    Ordinary ones are the words of the ``documents`` whose hashed id is smallest, as they stand and
    as names are made of them, and rules drawn with one character.
    """
    texts = _texts(docs)
    value = lambda s: F.when(s["kind"] == 0, F.regexp_extract(s["text"], ASSIGN, 2)).otherwise(s["text"])
    secrets = _with_base(texts).where(F.size("base") > 0).select(F.explode(F.transform("base", value)).alias("value")).distinct()
    hexadecimal = F.when(F.col("value").rlike("^[0-9a-f]+$"), "hexadecimal").otherwise("found")
    ids = texts.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(documents).collect()
    sample = texts.where(F.col("doc_id").isin([r.doc_id for r in ids]))
    digest = F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 512)))
    digests = sample.select(F.rtrim(digest, F.lit("=")).alias("value"))
    plain = sample.select(F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ").alias("text"))
    words = plain.select(F.explode(_matches(F.col("text"), "[A-Za-z]+")).alias("word")).select(F.explode(_spellings(F.col("word"))).alias("value"))
    rules = sample.select(F.explode(F.array(*(F.lit(c * 80) for c in "-=_/+"))).alias("value"))
    random = secrets.withColumn("kind", hexadecimal).unionByName(digests.withColumn("kind", F.lit("digest")))
    return random.unionByName(words.unionByName(rules).withColumn("kind", F.lit("ordinary")))


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, how much likelier random strings have the second after the first.

    Position ``i * len(ALPHABET) + j`` is for character ``j`` after ``i``.  Part of the probability is
    spread evenly, so a single pair that the samples lack decides little.  Each kind of random
    string has a fixed share, so the ratios do not depend on how many secrets a corpus has.  At
    most four counts a pair come to the driver.
    """
    size = len(ALPHABET)
    # Equal samples are counted once for each time they occur, but taken apart once.
    letters, more = F.split("value", ""), F.length("value") - 1
    both = F.zip_with(F.slice(letters, F.lit(1), more), F.slice(letters, F.lit(2), more), lambda a, b: F.concat(a, b))
    pairs = (
        samples.groupBy("value", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.length("value") > 1)
        .select("kind", "n", F.explode(both).alias("pair"))
        .groupBy("kind", "pair")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts = {kind: [1.0] * size * size for kind in (*SHARES, "ordinary")}
    for row in pairs:
        if row.pair[0] in ALPHABET and row.pair[1] in ALPHABET:
            counts[row.kind][ALPHABET.index(row.pair[0]) * size + ALPHABET.index(row.pair[1])] += row.n

    totals = {kind: [sum(n[k : k + size]) for k in range(0, size * size, size)] for kind, n in counts.items()}

    def chance(shares: dict[str, float], k: int) -> float:
        return (1 - EVEN) * sum(share * counts[kind][k] / totals[kind][k // size] for kind, share in shares.items()) + EVEN / size

    return [math.log(chance(SHARES, k) / chance({"ordinary": 1.0}, k)) for k in range(size * size)]


def _place(letter: Column) -> Column:
    """The position in ``ALPHABET`` from 1, 0 for any other character."""
    return F.instr(F.lit(ALPHABET), letter)


def _reaches(run: Column, step: Callable, least: float) -> Column:
    """Whether the steps of any stretch of ``run`` add up to ``least``."""

    def add(state: Column, letter: Column) -> Column:
        place, total = _place(letter), state["total"]
        more = F.when(state["before"] > 0, F.greatest(total, F.lit(0.0)) + step(state["before"], place)).otherwise(total)
        return F.struct(F.when(total >= least, total).otherwise(more).alias("total"), place.alias("before"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("before"))
    return F.aggregate(F.split(run, ""), start, add, lambda state: state["total"] >= least)


def _stretches(run: Column, step: Callable, least: float) -> Column:
    """The stretches of ``run`` whose steps add up to ``least``, as ``first`` and ``last`` character from 1.

    Each is the best one of its surroundings, with the rest of the words that it begins and ends
    in.  Two are apart if the text between them takes away ``least`` or more.  Spaces belong to none.
    """
    word = "[A-Za-z0-9]"
    none = F.array().cast("array<struct<first:int,last:int>>")
    start = F.struct(
        F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(1).alias("first"), F.lit(1).alias("last"), none.alias("found")
    )

    def found(state: Column) -> Column:
        one = F.array(F.struct(state["first"].alias("first"), state["last"].alias("last")))
        return F.when(state["best"] >= least, F.concat(state["found"], one)).otherwise(state["found"])

    def add(state: Column, pair: Column) -> Column:
        # A stretch that is good enough ends between words, so that no word belongs to two.
        ended = F.when(state["best"] >= least, (state["total"] <= state["best"] - least) & ~pair["inside"]).otherwise(state["total"] <= 0)
        total = F.when(ended, 0.0).otherwise(state["total"]) + pair["step"]
        best = F.when(ended, 0.0).otherwise(state["best"])
        return F.struct(
            total.alias("total"),
            F.greatest(best, total).alias("best"),
            F.when(ended, pair["i"] - 1).otherwise(state["first"]).alias("first"),
            F.when(total > best, pair["i"]).otherwise(state["last"]).alias("last"),
            F.when(ended, found(state)).otherwise(state["found"]).alias("found"),
        )

    def pair(before: Column, place: Column, i: Column) -> Column:
        value = F.when((before == 0) | (place == 0), float("-inf")).otherwise(step(before, place))
        # Letters and digits stand first in the alphabet.
        return F.struct((i + 2).alias("i"), value.alias("step"), before.between(1, 62).alias("inside"))

    def whole(s: Column) -> Column:
        # Backwards, so that the pattern is tried at one place only.
        before = F.regexp_extract(F.reverse(F.substr(run, F.lit(1), s["first"] - 1)), f"^{word}*", 0)
        # Signs of assignment before a value are not part of it.
        signs = F.when(F.length(before) > 0, 0).otherwise(F.length(F.regexp_extract(F.substr(run, s["first"]), "^=*", 0)))
        after = F.regexp_extract(F.substr(run, s["last"] + 1), f"^{word}*", 0)
        return F.struct((s["first"] - F.length(before) + signs).alias("first"), (s["last"] + F.length(after)).alias("last"))

    # As a lambda's variable, the places are worked out once and not for each character.
    places = F.array(F.transform(F.split(run, ""), _place))
    pairs = F.transform(places, lambda p: F.transform(F.slice(p, F.lit(2), F.size(p)), lambda place, i: pair(F.get(p, i), place, i)))
    return F.transform(F.aggregate(F.flatten(pairs), start, add, found), whole)


def find_secrets(docs: DataFrame, ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs``, in order of their start.

    A span has ``start`` and ``end`` (exclusive) in characters, ``kind`` (a position in ``KINDS``) and
    ``text``.  Matches of one kind do not overlap.  Strings that the models find (kind 3) consist
    of characters of ``ALPHABET``, may have any length, and never overlap a pattern's match.  The work grows
    with the length of a text, also of one without white space.  NULL and empty texts have no
    spans.  Rows that repeat give equal results; an empty table gives an empty table.
    """
    # Shorter runs cannot reach the threshold, whatever their characters.
    shortest = 1 + math.ceil(min_log_ratio / max(*ratios, 1e-3))
    candidate = f"[A-Za-z0-9+/_=-]{{{shortest},}}"
    based = _with_base(_texts(docs)).withColumn("m3", _matches(F.col("text"), candidate))
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    step = lambda before, place: F.element_at(table, (before - 1) * len(ALPHABET) + place)

    def clear(s: Column) -> Column:
        """The run with spaces where the patterns match."""
        inside = F.filter("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

        def blank(run: Column, b: Column) -> Column:
            start = F.greatest(b["start"], s["start"])
            size = F.least(b["end"], s["end"]) - start
            return F.overlay(run, F.repeat(F.lit(" "), size), start - s["start"] + 1, size)

        return F.aggregate(inside, s["text"], blank)

    def secrets(s: Column) -> Column:
        def span(at: Column) -> Column:
            start, end = s["start"] + at["first"] - 1, s["start"] + at["last"]
            found = F.substr(s["text"], at["first"], at["last"] - at["first"] + 1)
            return F.struct(start.alias("start"), F.lit(3).alias("kind"), end.alias("end"), found.alias("text"))

        # The run becomes a lambda's variable, so that it is cleared once and not for each character.
        return F.flatten(F.transform(F.array(clear(s)), lambda run: F.transform(_stretches(run, step, min_log_ratio), span)))

    reaches = lambda run: _reaches(run, step, min_log_ratio)
    likely = F.filter(_spans(F.col("text"), F.col("m3"), candidate, 3), lambda s: reaches(s["text"]))
    # Most texts have no such run, and words recur, so the places of runs are worked out only where needed.
    random = F.when(F.exists(F.array_distinct("m3"), reaches), F.flatten(F.transform(likely, secrets))).otherwise(F.slice("base", 1, 0))
    return based.select("doc_id", F.array_sort(F.concat("base", random)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
