"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint summarises all word shingles of a text; two documents are linked
when their fingerprints differ in few bits, and everything that links connect is
one class.

Links are searched among distinct fingerprints only, so copies cost nothing. The
bits are cut into blocks. Fingerprints that differ in at most ``max_bits`` bits
agree on all blocks but that many, so they meet under one of the keys made from
the remaining blocks. Under a key, a table of distances to fixed reference
fingerprints discards most pairs: if two fingerprints lie within ``max_bits`` of
each other, so do their distances to any reference. The true distance is computed
for the survivors. A key with many fingerprints is cut into tiles that meet two
by two in separate tasks, and each tile reports a tree of links, never its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.sources import workspace

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS_MATCHED = 2
TILE = 2048
SEED = 42
#: Reference fingerprints, spread over the space by the 64-bit golden ratio.
REFERENCES = (np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 without words."""
    from xxhash import xxh64_intdigest

    tokens = text.encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and blanks only
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 15):
        part = hashes[start:start + (1 << 15)].astype("<u8", copy=False).view(np.uint8)
        ones += np.unpackbits(part.reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return prints(F.coalesce(text, F.lit("")))


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every fingerprint of ``prints`` to the first of its class."""
    values = prints.view(np.uint64)
    table = np.bitwise_count(values[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    open_ = np.arange(len(values))
    links = []
    while len(open_):
        root, open_ = open_[0], open_[1:]
        queue = [root]
        while queue and len(open_):
            at = queue.pop()
            maybe = np.flatnonzero((np.abs(table[open_] - table[at]) <= max_bits).all(axis=1))
            near = maybe[np.bitwise_count(values[open_[maybe]] ^ values[at]) <= max_bits]
            found = open_[near]
            links += [(int(prints[i]), int(prints[root])) for i in found]
            queue.extend(found)
            open_ = np.delete(open_, near)
    return links


def _keys(prints: Column, max_bits: int) -> Column:
    """One key per way to choose the blocks on which a near pair agrees."""
    blocks = max_bits + BLOCKS_MATCHED
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, BLOCKS_MATCHED)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.struct(F.lit(i).alias("choice"), prints.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """a, b: links that connect all distinct values of ``print`` within ``max_bits``."""
    keyed = prints.select("print", F.explode(_keys(F.col("print"), max_bits)).alias("key")).select("print", "key.*")
    shared = keyed.groupBy("choice", "bits").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / F.lit(tile)).cast("int")
    mine = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    meeting = (keyed.join(shared, ["choice", "bits"]).withColumn("tiles", tiles).withColumn("mine", mine)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
               .where("tiles = 1 or mine <> other"))
    met = (meeting.groupBy("choice", "bits", F.least("mine", "other").alias("low"),
                           F.greatest("mine", "other").alias("high"))
           .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: [{"a": a, "b": b} for a, b in spanning_links(np.asarray(g, np.int64), max_bits)])

    return met.select(F.explode(links("prints")).alias("link")).select("link.*").distinct()


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                           words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id for every row of ``docs``.

    component_id is the smallest id that links reach. Null texts count as empty;
    texts without words have fingerprint zero and are linked like any other.
    Texts shorter than a shingle are hashed whole. Rows without an id take part,
    but never name a class unless no row of it has an id. Repeated rows and extra
    columns do no harm; an empty table gives an empty result.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(docs[doc_id].alias("doc_id"), fingerprint_column(docs[text], words).alias("print")).checkpoint()
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits)).select(F.col("node").alias("print"), "root")
    classes = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = classes.join(classes.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return rows.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per class, the one with the smallest id, all columns kept.

    Rows without an id or with a repeated one are told apart; a row without an id
    stays only if no row of its class has one.
    """
    rows, key = workspace.with_row_keys(docs)
    ranked = rows.select(text, F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"),
                                        F.col(key).alias("key")).alias("rank"))
    classes = near_duplicate_classes(ranked, text, "rank", words, max_bits)
    dropped = classes.where("doc_id.key <> component_id.key").select(F.col("doc_id.key").alias(key))
    return rows.join(dropped, key, "left_anti").drop(key)
