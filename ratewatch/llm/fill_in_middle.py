"""Fill-in-the-middle training texts: a text's lines dealt to prefix, middle and suffix.

A model that sees prefix and suffix first learns to write the middle. Marks tell
the parts apart: "psm" is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, "spm" has
the suffix and its mark in front. The cuts and the form come from a hash of the
document's id, so a rerun gives the same texts.

Each Arrow batch goes through whole-column steps: all texts are split into one
flat list of lines that know their text and place, lines are filtered by part, and
the lists of each part are joined again.

Defined results: a null text counts as empty; empty texts and texts that hold a
mark stay "plain"; a null id is hashed as an empty one; rows with equal ids get the
same draws; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tables import map_arrow, read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Text that is rearranged at once, in bytes; a longer text goes alone.
SLICE_BYTES = 1 << 26

OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each id: the groups of eight digits of a hash of seed and id."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def _joined(lines: pa.Array, counts: np.ndarray) -> pa.Array:
    """Texts made of the next ``counts[i]`` lines each."""
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, lines), "")


def parts(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of lines of each text, and its prefix, middle and suffix.

    The prefix ends after the smaller of ``one % (n + 1)`` and ``other % (n + 1)``
    lines and the middle after the larger. A line keeps its line break.
    """
    lists = pc.split_pattern(texts, "\n")
    lines, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    place = np.arange(len(lines)) - (np.cumsum(sizes) - sizes)[parent]
    # What follows a text's last line break is a line without one, or nothing.
    last = place == sizes[parent] - 1
    nothing = last & (pc.binary_length(lines).to_numpy() == 0)
    lines = pc.if_else(pa.array(last), lines, pc.binary_join_element_wise(lines, "\n", ""))
    n = sizes - np.bincount(parent[nothing], minlength=len(sizes))
    cuts = np.sort([one % (n + 1), other % (n + 1)], axis=0)
    role = (place >= cuts[0][parent]).astype(np.int8) + (place >= cuts[1][parent])
    role[nothing] = -1
    counts = np.diff([np.zeros_like(n), *cuts, n], axis=0)
    return n, [_joined(lines.filter(pa.array(role == k)), counts[k]) for k in range(3)]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of at most SLICE_BYTES of text, or single ones."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Each document's training text (``output``) with its form, lines, and characters of prefix and middle.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of those as "spm".
    """
    first, second, chosen, order = draws(F.col("doc_id"), seed)
    rows = docs.select("doc_id", "text", first.alias("one"), second.alias("other"), (chosen % 100 < rate).alias("chosen"),
                       (order % 100 < suffix_first).alias("suffix_first"))

    def rearrange(batch: pa.RecordBatch) -> Iterator[dict]:
        for some in _slices(batch):
            texts = some.column("text").fill_null("")
            n, (prefix, middle, suffix) = parts(texts, *(some.column(k).to_numpy() for k in ("one", "other")))
            free = pc.and_(some.column("chosen"), pc.greater(pc.binary_length(texts), 0))
            for mark in (PREFIX, SUFFIX, MIDDLE):
                free = pc.and_not(free, pc.match_substring(texts, mark))
            spm = pc.and_(free, some.column("suffix_first"))
            head = pc.if_else(spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, ""),
                              pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, ""))
            size = lambda part: pc.if_else(free, pc.utf8_length(part), None)
            yield {
                "doc_id": some.column("doc_id"),
                "n": n,
                "form": pc.if_else(free, pc.if_else(spm, "spm", "psm"), "plain"),
                "prefix_chars": size(prefix),
                "middle_chars": size(middle),
                "output": pc.if_else(free, pc.binary_join_element_wise(head, MIDDLE, middle, ""), texts),
            }

    return map_arrow(rows, rearrange, OUTPUT)


def restored(output: Column, form: Column) -> Column:
    """The text that a training text was made from."""
    part = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part[1], part[3], part[2]))
        .otherwise(F.concat(part[2], part[3], part[1]))
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, sizes and digests of the training texts of the whole ``documents`` table."""
    made = fill_in_middle(read(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
