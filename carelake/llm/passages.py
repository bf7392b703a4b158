"""Removal of passages that repeat earlier text, however long or short the copy is.

A window is a number of consecutive words. Every word goes that lies in a window
whose words also start earlier: in a document with a smaller id, or further up in
the same one. So the first copy of a passage stays whole, and of a later one only
what no earlier text holds.

The whole corpus is the reference that documents are parsed against, in the manner
of relative Lempel-Ziv compression: a document is a sequence of new text and of
factors copied from earlier text. An index of all windows would be several times
as large as the corpus, so it is built in two steps:

1. Of the word groups in a window the one with the least hash is its anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs,
   so there is one anchor for about seven words. What hangs on an anchor that
   occurs once in the corpus is new.
2. The other windows are indexed by their hash, with the first place of each. The
   index is spread over the cluster by that hash, in as many blocks as there are
   partitions, and every window is looked up in its block.

A factor is then the longest stretch of windows that are not first. As each window
is looked up by itself, windows across the border of two factors are found as well.
Copies are reduced to one row per task before they are shuffled, so a passage that
very many documents hold costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import words as wd

WINDOW_WORDS = 20
#: Word groups in a window from which its anchor is chosen; a power of two.
GROUPS = 16


def _lowest(values: np.ndarray) -> np.ndarray:
    """Place of the least of every GROUPS neighbouring values, the first of equal ones."""
    at, reach = np.arange(len(values)), 1
    while reach < GROUPS:
        right = at[reach:]
        left = at[:len(right)]
        at, reach = np.where(values[right] < values[left], right, left), 2 * reach
    return at


def _windows(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and starting word, counted over all documents, of every window."""
    counts = np.maximum(sizes - window + 1, 0)
    return np.repeat(np.arange(len(sizes)), counts), wd.ranges(np.cumsum(sizes) - sizes, counts)


def _anchor_rows(window: int):
    """doc, anchor and run of every anchor.

    A run holds the neighbouring windows of one anchor: the first one times GROUPS,
    plus their number less one.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in wd.slices(batch.column("text")):
                sizes = wd.lengths(texts)
                doc, start = _windows(sizes, window)
                if not len(doc):
                    continue
                groups = wd.hash_groups(wd.hash_words(texts), window - GROUPS + 1)
                at = _lowest(groups)[start]
                new = np.flatnonzero(np.diff(at, prepend=-1))
                count = np.diff(new, append=len(at))
                run = (start[new] - (np.cumsum(sizes) - sizes)[doc[new]]) * GROUPS + count - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(first + doc[new])), pa.array(groups[at[new]].view(np.int64)), pa.array(run)],
                    names=["doc", "anchor", "run"])

    return rows


def _marks(lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """All values of ``lists``, each raised by its row's offset."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(offsets, counts)


def _new_windows(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """The windows in ``runs``, with every row's windows counted from its offset."""
    marks = _marks(runs, offsets * GROUPS)
    return wd.ranges(marks // GROUPS, marks % GROUPS + 1)


def _window_rows(window: int):
    """doc, start and hash of every window outside the runs that are new."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in wd.slices(batch.column("text")):
                sizes = wd.lengths(texts)
                begins = np.cumsum(sizes) - sizes
                doc, start = _windows(sizes, window)
                known = np.zeros(sizes.sum() + 1, bool)
                known[_new_windows(batch.column("runs").slice(first, len(texts)), begins)] = True
                open_ = np.flatnonzero(~known[start])
                if not len(open_):
                    continue
                doc, start = doc[open_], start[open_]
                hashes = wd.hash_groups(wd.hash_words(texts), window)[start]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(first + doc)), pa.array(start - begins[doc]), pa.array(hashes.view(np.int64))],
                    names=["doc", "start", "window"])

    return rows


def without_copies(words: list[bytes], runs: np.ndarray | None, firsts: np.ndarray | None, window: int) -> list[bytes]:
    """The words outside every window that is neither in ``runs`` nor among ``firsts``."""
    if len(words) < window:
        return words
    copied = np.ones(len(words) - window + 1, np.int8)
    if runs is not None:
        copied[wd.ranges(runs // GROUPS, runs % GROUPS + 1)] = 0
    if firsts is not None:
        copied[firsts] = 0
    if not copied.any():
        return words
    edges = np.diff(copied, prepend=0, append=0)
    kept, done = [], 0
    for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
        kept += words[done:max(start, done)]
        done = end + window - 1
    return kept + words[done:]


def remove_copied_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                           window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and text, the words that stay, for every row of ``docs``.

    Ids are integers. A null or blank text has no words, and one shorter than a
    window loses none. Equal rows count as one document, and rows that share an id
    but not the text as versions of one: a window stays in all of them if it is
    first in one. A row without an id takes its place in the order by a hash of its
    text. An empty table gives an empty result; other columns are ignored.
    """
    if window < GROUPS:
        raise ValueError(f"a window has at least {GROUPS} words")
    rows = docs.select(F.coalesce(docs[doc_id].cast("long"), F.xxhash64(docs[text])).alias("doc"),
                       docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    anchors = rows.select("doc", "text").mapInArrow(_anchor_rows(window), "doc long, anchor long, run long")
    runs = (anchors.groupBy("anchor").agg(F.count("*").alias("places"), F.min("doc").alias("doc"), F.min("run").alias("run"))
            .where("places = 1").groupBy("doc").agg(F.collect_list("run").alias("runs")))
    known = rows.join(runs, "doc", "left")
    windows = known.mapInArrow(_window_rows(window), "doc long, start long, window long")
    firsts = (windows.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("place")).select("place.*")
              .groupBy("doc").agg(F.collect_list("start").alias("firsts")))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def parse(texts: pd.Series, runs: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        out = []
        for t, r, f in zip(texts, runs, firsts):
            words = (t or "").encode().split()
            kept = without_copies(words, r, f, window)
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])

    return known.join(firsts, "doc", "left").select("doc_id", parse("text", "runs", "firsts").alias("parsed")).select(
        "doc_id", "parsed.*")
