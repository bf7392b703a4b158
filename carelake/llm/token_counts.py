"""Token counts of whole documents under a word-level BPE tokenizer.

Most words of a corpus are a single token. Which vocabulary strings encode alone
as one token is settled once, by encoding the vocabulary itself; a word found in
that list counts as one without any merging. Only the other words are handed to
the tokenizer, and their counts are remembered while the Python worker lives.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048
REMEMBERED_WORDS = 1_000_000

# How the tokenizer cuts a normalised text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's content; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TokenCounter:
    """Counts tokens word by word, with the tokenizer's own result for each word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._assigned: set[str] = set()
        self._single = self._whole_tokens()
        self._sizes = dict(self._single)

    def _encoded_sizes(self, words: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _whole_tokens(self) -> dict[str, int]:
        """Vocabulary strings that are one word and encode alone as one token."""
        ids = range(self._tokenizer.get_vocab_size(with_added_tokens=False))
        strings = {w for w in self._tokenizer.decode_batch([[i] for i in ids])}
        strings |= {w.removesuffix("</w>") for w in strings}
        words = [w for w in strings if WORD.fullmatch(w) and w == self._normalised(w)]
        return {w: 1 for w, n in zip(words, self._encoded_sizes(words)) if n == 1}

    @staticmethod
    def _normalised(text: str) -> str:
        # The tokenizer lower-cases character by character, so a final sigma
        # gets no form of its own.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _has_unassigned(self, text: str) -> bool:
        """Whether Python's Unicode tables lack a character that the tokenizer may know."""
        fresh = set(text) - self._assigned
        unassigned = {c for c in fresh if unicodedata.category(c) == "Cn"}
        self._assigned |= fresh - unassigned
        return bool(unassigned)

    def count(self, text: str) -> int:
        if not text.isascii():
            once = self._normalised(text)
            # Words are normalised again when they are encoded, which must not change them.
            if self._normalised(once) != once or self._has_unassigned(text):
                return self._encoded_sizes([text])[0]
        if self._special is None:
            return self._count_plain(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        words = WORD.findall(self._normalised(text))
        unseen = list(set(words).difference(self._sizes))
        if unseen:
            if len(self._sizes) + len(unseen) > REMEMBERED_WORDS:
                self._sizes = dict(self._single)
                unseen = list(set(words).difference(self._sizes))
            self._sizes.update(zip(unseen, self._encoded_sizes(unseen)))
        return sum(map(self._sizes.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, text: str = "text", doc_id: str = "doc_id",
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``docs``.

    ``definition`` is the content of a tokenizer file. Counts equal those of the
    tokenizer itself without added begin or end tokens; special strings inside a
    text count as one token each. A null text counts as empty: zero tokens.
    Repeated rows give repeated results, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(shared.value).count)

    whole = F.coalesce(docs[text], F.lit(""))
    return (docs.select(docs[doc_id].alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"),
                        tokens(whole).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
