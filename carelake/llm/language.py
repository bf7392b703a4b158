"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. A text is compressed
with every dictionary; the one that makes it smallest names the language. Texts
whose two best sizes lie close together are marked as uncertain.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PASSAGES = 64
PASSAGE_CHARACTERS = 1700
#: Languages that are learned; if more are named, the most frequent ones.
LANGUAGES = 256
LEAST_MARGIN = 0.02
BLOCK_BYTES = 2048
LEVEL = 6  # lower levels hardly use the dictionary for short texts
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_SPREAD = 32


def language_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                          passages: int = SAMPLE_PASSAGES, characters: int = PASSAGE_CHARACTERS,
                          languages: int = LANGUAGES) -> dict[str, bytes]:
    """Sample text per language: ``passages`` of at most ``characters`` each.

    Whole texts are cut into passages, and those with the smallest hashes are taken,
    so the choice depends on nothing but the rows. Copies of a passage count once.
    Rows without text or language are ignored. At most ``languages`` are learned, the
    most frequent ones, which bounds what reaches the driver also when the column
    holds other things than languages.
    """
    texts = labelled.where(labelled[lang].isNotNull() & (F.length(labelled[text]) > 0)).select(
        labelled[lang].alias("lang"), labelled[text].alias("text"))
    known = texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    cut = F.regexp_extract_all("text", F.lit("(?s).{1,%d}" % characters), F.lit(0))
    pieces = texts.join(F.broadcast(known), "lang").select("lang", F.explode(cut).alias("passage")).withColumn(
        "hash", F.xxhash64("passage"))
    # A frequent language is ranked in parts first, so that no task gets the best of every partition.
    chosen = pieces.select("lang", "hash").distinct().withColumn("part", F.pmod("hash", F.lit(_SPREAD)))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= passages)
    samples = (pieces.join(F.broadcast(chosen.select("lang", "hash", "place")), ["lang", "hash"])
               .groupBy("lang", "place").agg(F.min("passage").alias("passage")))
    found: dict[str, list[str]] = {}
    for row in samples.orderBy("lang", "place").collect():
        found.setdefault(row.lang, []).append(row.passage)
    return {k: _raw("\n".join(v)) for k, v in found.items()}


def _raw(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")  # capitals say little about the language


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]):
    import zstandard as zstd

    out = []
    for lang, sample in dictionaries:
        shared = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        settings = zstd.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK_BYTES, dict_size=len(sample), min_match=3, write_checksum=False,
            write_content_size=False)
        shared.precompute_compress(compression_params=settings)
        out.append((lang, zstd.ZstdCompressor(dict_data=shared, compression_params=settings)))
    return out


def compare_languages(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The best language and its lead: 1 - best size / second best size.

    The whole text is compressed in blocks, so that a long text is judged by the
    dictionaries and not by its own earlier words.
    """
    if text is None or not dictionaries or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    raw = _raw(text)
    blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in _compressors(dictionaries))
    return sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def language_column(text: Column, dictionaries: dict[str, bytes], session) -> Column:
    shared = session.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compare_languages(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    return identify.asNondeterministic()(text)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", doc_id: str = "doc_id",
                      least_margin: float = LEAST_MARGIN) -> DataFrame:
    """doc_id, lang_pred, score and certain for every row of ``docs``.

    score is the lead of the best language, 0 to 1. Narrow leads are rejected:
    lang_pred still names the best guess, but certain is false. Texts that are null
    or hold no letter are ``und`` with score 0, as is everything when no language
    was learned. On equal sizes the first language in alphabetical order wins.
    """
    found = docs.select(docs[doc_id].alias("doc_id"),
                        language_column(docs[text], dictionaries, docs.sparkSession).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found.score") >= least_margin).alias("certain"))
