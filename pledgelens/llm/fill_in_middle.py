"""Fill-in-the-middle examples: texts rearranged so that a model learns to write their middle.

A text is cut into units, a word with the white space before it; white space at the end is a
unit of its own.  Two cuts between units give prefix, middle and suffix, and markers tell them
apart in the new order.  All work is done by pyarrow.compute on whole batches: the units of a
batch lie in one flat array beside the number of their text, are told apart by their place in
it, and are put together again as lists, one for each text and role.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.llm.batches import slices, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All units of ``texts``, text by text, and how many each text has."""
    # Splitting at the words leaves the white space before each of them and after the last.
    spaces = pc.split_pattern_regex(texts, WORD)
    words = pc.list_flatten(pc.split_pattern_regex(texts, SPACE))
    words = words.filter(pc.not_equal(words, ""))
    before = pc.list_flatten(spaces)
    sizes = pc.list_value_length(spaces).to_numpy()
    is_last = np.zeros(len(before), bool)
    is_last[np.cumsum(sizes) - 1] = True
    last = pa.array(is_last)
    aligned = pc.replace_with_mask(pa.array([""] * len(before), pa.string()), pc.invert(last), words)
    found = pc.binary_join_element_wise(before, aligned, "")
    whole = pc.not_equal(found, "")
    parents = pc.list_parent_indices(spaces).filter(whole).to_numpy()
    return found.filter(whole), np.bincount(parents, minlength=len(texts))


def _joined(values: pa.Array, chosen: np.ndarray, parents: np.ndarray, n: int) -> pa.Array:
    """The chosen units of each of ``n`` texts as one string."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(parents[chosen], minlength=n))])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.filter(pa.array(chosen))), "")


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text").cast(pa.string()), "")
        values, n = units(texts)
        cuts = [batch.column(c).to_numpy() % (n + 1) for c in ("cut_a", "cut_b")]
        first, second = np.minimum(*cuts), np.maximum(*cuts)
        parents = np.repeat(np.arange(len(n)), n)
        ordinals = np.arange(len(parents)) - np.repeat(np.cumsum(n) - n, n)
        in_prefix, in_suffix = ordinals < first[parents], ordinals >= second[parents]
        prefix, middle, suffix = (_joined(values, m, parents, len(n)) for m in (in_prefix, ~in_prefix & ~in_suffix, in_suffix))
        marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
        form = pc.if_else(pc.or_(marked, pc.equal(texts, "")), "plain", batch.column("form"))
        join = lambda *parts: pc.binary_join_element_wise(*parts, "")
        output = pc.case_when(
            pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
            join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle),
            join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
            texts,
        )
        cut = pc.not_equal(form, "plain")
        chars = [pc.if_else(cut, pc.utf8_length(part).cast(pa.int64()), pa.scalar(None, pa.int64())) for part in (prefix, middle)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), form, *chars, output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``share`` of 100 texts are rearranged; of 100 of these, ``suffix_first`` have the form
    "spm" (suffix, prefix, middle), the others "psm".  The rest are "plain": unchanged, with NULL
    lengths, as are empty texts and those that hold a marker already.  Cuts and forms follow from
    ``seed`` and doc_id alone, so repeated ids are cut alike.  A NULL text counts as empty, a NULL
    id as the empty string.  Texts are handled whole, however long.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    form = F.when(number(2) % 100 >= share, "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    chosen = texts_of(docs, number(0).alias("cut_a"), number(1).alias("cut_b"), form.alias("form"))
    return chosen.mapInArrow(_rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> F.Column:
    """The text as it was, put together from an output and its form."""
    # A marker holds "<" only at its start, so none can arise where two pieces meet.
    part = lambda begin, end: F.substring_index(F.substring_index(F.col(output), end, 1), begin, -1) if end else F.substring_index(F.col(output), begin, -1)
    middle = part(MIDDLE, None)
    psm = F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))
