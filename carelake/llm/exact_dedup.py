"""Exact deduplication of documents, with frequent texts handled apart.

Two texts are equal when they are identical after deleting every space, tab,
line feed, vertical tab, form feed and carriage return. Of equal texts the
longest original (in code points) stays, then the smallest id.

A text that makes up a large share of the corpus would send all its rows to one
task. So a Misra-Gries pass (``freqItems``) first finds every digest above a
given share of the rows. The winners of those few digests are computed exactly,
with map-side aggregation, and broadcast; their rows never enter a shuffle. All
other digests are shuffled as usual, and none of them can exceed that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources import workspace

BLANKS = " \t\n\v\f\r"
FREQUENT_SHARE = 0.001


def without_blanks(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in lower-case hexadecimal."""
    return F.sha2(without_blanks(text), 256)


def _best(length: str = "length", doc: str = "doc") -> Column:
    """The order in which equal texts are preferred, as a struct for ``max``."""
    return F.struct(F.col(length), F.col(doc).isNotNull().alias("named"), (-F.col(doc)).alias("rank"))


def frequent_winners(keyed: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """digest, winner and size of every digest that exceeds ``share`` of the rows.

    ``keyed`` has digest, length and doc. Misra-Gries may name rarer digests
    too, but never more than 1 / share of them, so the result can be broadcast
    whatever the size of the corpus.
    """
    named = keyed.stat.freqItems(["digest"], share).select(
        F.explode("digest_freqItems").alias("digest"))
    return (keyed.join(F.broadcast(named), "digest", "left_semi")
            .groupBy("digest").agg(F.max(_best()).alias("best"), F.count("*").alias("size")))


def mark_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Null and empty texts form one group. Ids are integers; rows that repeat the
    winning id of their text are all marked as kept, and if no row of a group
    has an id, keep_id and kept are null and false. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(
        docs[doc_id].alias("doc"), F.length(F.coalesce(docs[text], F.lit(""))).alias("length"),
        text_digest(docs[text]).alias("digest")).checkpoint()
    winners = frequent_winners(keyed, share).checkpoint()
    common = keyed.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (keyed.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumn("best", F.max(_best()).over(group))
            .withColumn("size", F.count("*").over(group)))
    keep = -F.col("best.rank")
    return common.unionByName(rest).select(
        F.col("doc").alias("doc_id"), keep.alias("keep_id"), F.col("size").alias("group_size"),
        F.coalesce(F.col("doc") == keep, F.lit(False)).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    share: float = FREQUENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Exactly one row stays per distinct text, also when whole rows repeat or ids
    are null. Copies of frequent texts are removed before the shuffle.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("row"), docs[doc_id].alias("doc"),
                        F.length(F.coalesce(docs[text], F.lit(""))).alias("length"),
                        text_digest(docs[text]).alias("digest"))
    winners = frequent_winners(keyed.select("digest", "length", "doc").checkpoint(), share)
    left = (keyed.join(F.broadcast(winners), "digest", "left")
            .where(F.col("best").isNull() | (_best() == F.col("best"))))
    order = Window.partitionBy("digest").orderBy(_best().desc())
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
