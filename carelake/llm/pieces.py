"""SentencePiece ids of documents, with giant documents encoded in parallel.

A document is cut into chunks of fixed size, wherever the cuts fall. Across a cut
only one thing matters: which piece covers the last character before it. So each
chunk is first summarised, on its own, as a transfer matrix: which covering piece at
its start can lead to which at its end. For a merge-based vocabulary two pieces may
follow each other only if merging would leave them apart; such steps weigh 0 and all
others minus infinity, so a matrix is the list of its finite entries. Max-plus
products of the matrices are associative and settle the piece at every cut. Then each
chunk is encoded independently between its two settled pieces: any run of pieces of
the right path is also what the encoder makes of that run alone.

Documents of one chunk need no matrix and are encoded directly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources import workspace

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 32_768
SPACE = "▁"
REMEMBERED_PAIRS = 100_000
REMEMBERED_WORDS = 100_000
LONGEST_REMEMBERED = 40
#: Documents whose pieces are held in memory at a time.
ROWS_AT_ONCE = 256
_EDGE = 0  # the state at both ends of a document

Matrix = list[tuple[int, int]]


def model_content(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file's content; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceEncoder:
    """Encodes runs of text in which spaces are already marked."""

    def __init__(self, content: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(content)
        rules = proto.normalizer_spec
        pieces = [p.piece for p in proto.pieces if p.type == p.NORMAL]
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(SPACE in p.lstrip(SPACE) for p in pieces)):
            raise ValueError("only merge-based models that keep the text as it is and cut at spaces are supported")
        whole = sentencepiece.SentencePieceProcessor(model_proto=content)
        rules.add_dummy_prefix = False
        self._runs = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.longest = max(map(len, pieces))
        self._pieces = {p for p, ids in zip(pieces, self._runs.encode(pieces, num_threads=1)) if len(ids) == 1}
        self._apart: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._opens_word = np.array([p.type == p.NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])
        self._texts = [self._runs.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(proto.pieces))]
        for i, piece in enumerate(proto.pieces):
            if piece.type == piece.BYTE:
                self._texts[i] = bytes([int(piece.piece[3:-1], 16)])
            elif piece.type != piece.NORMAL:
                self._texts[i] = whole.decode([i]).encode()

    def encode(self, run: str) -> np.ndarray:
        """The ids of a run. Words are encoded apart and remembered, as no piece spans two."""
        first, *words = run.split(SPACE)
        if "" in words:  # several spaces in a row can share a piece
            return np.asarray(self._runs.encode(run), np.int32)
        known = self._words
        unseen = list(set(words).difference(known))
        if unseen:
            if len(known) + len(unseen) > REMEMBERED_WORDS:
                known = self._words = {}
                unseen = list(set(words))
            ids = np.asarray(self._runs.encode(SPACE + SPACE.join(unseen)), np.int32)
            cuts = [4 * int(i) for i in np.flatnonzero(self._opens_word[ids])]
            raw = ids.tobytes()
            known.update(zip(unseen, (raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)]))))
        start = np.asarray(self._runs.encode(first), np.int32).tobytes() if first else b""
        out = np.frombuffer(start + b"".join(map(known.__getitem__, words)), np.int32)
        for word in unseen:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
        return out

    def content(self, ids) -> bytes:
        """What a run's ids stand for, the space that every document begins with included."""
        return b"".join(map(self._texts.__getitem__, np.asarray(ids).tolist()))

    def decode(self, ids) -> str:
        """The text of a whole document's ids."""
        return self.content(ids).removeprefix(b" ").decode("utf-8", "replace")

    def _is_piece(self, run: str) -> bool:
        return len(run) == 1 or run in self._pieces

    def _stay_apart(self, left: str | None, right: str) -> bool:
        if left is None:
            return True
        pair = (left, right)
        if pair not in self._apart:
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            encode = self._runs.encode
            self._apart[pair] = encode(left + right) == encode(left) + encode(right)
        return self._apart[pair]

    def _paths(self, text: str, begin: int, before: str | None, end: int) -> dict[int, str | None]:
        """The last piece of the only right path from ``begin`` to each place up to ``end``."""
        last = {begin: before}
        for place in range(begin + 1, min(end, len(text)) + 1):
            for start in range(max(begin, place - self.longest), place):
                piece = text[start:place]
                if start in last and self._is_piece(piece) and self._stay_apart(last[start], piece):
                    last[place] = piece
                    break
        return last

    def _covering(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of every piece that could cover the character before ``cut``."""
        return [(a, b) for a in range(max(0, cut - self.longest), cut)
                for b in range(cut, min(len(text), a + self.longest) + 1) if self._is_piece(text[a:b])]

    def transfer(self, text: str, start: int, end: int, last: bool) -> Matrix:
        """The chunk ``text[start:end]`` as pairs of covering pieces at its two cuts.

        ``text`` also holds the neighbouring characters that a piece can reach.
        """
        def state(a: int, b: int, cut: int) -> int:
            return (cut - a) * 256 + b - cut

        def leaving(begin: int, before: str | None) -> list[int]:
            paths = self._paths(text, begin, before, end if last else end + self.longest)
            if last:
                return [_EDGE] if end in paths else []
            return [state(p - len(piece), p, end) for p, piece in paths.items()
                    if p >= end and piece is not None and p - len(piece) < end]

        entering = [(_EDGE, start, None)] if start == 0 else [
            (state(a, b, start), b, text[a:b]) for a, b in self._covering(text, start)]
        word_starts = (i for i in range(start, end) if text[i] == SPACE and (i == 0 or text[i - 1] != SPACE))
        first = next(word_starts, None)
        if first is None:
            return [(s, t) for s, begin, piece in entering for t in leaving(begin, piece)]
        latest = max((i for i in range(end - 1, first, -1) if text[i] == SPACE and text[i - 1] != SPACE), default=first)
        exits = leaving(latest, None)  # a word start separates pieces, whatever came before
        return [(s, t) for s, begin, piece in entering
                if begin <= first and first in self._paths(text, begin, piece, first) for t in exits]


def compose(one: Matrix, other: Matrix) -> Matrix:
    """The max-plus product of two matrices."""
    by_entry: dict[int, list[int]] = {}
    for s, t in other:
        by_entry.setdefault(s, []).append(t)
    return list({(s, u) for s, t in one for u in by_entry.get(t, ())})


def settle_cuts(matrices: list[Matrix]) -> list[int]:
    """The state before every chunk and after the last, on the one path from edge to edge."""
    prefixes = list(accumulate(matrices, compose))
    states = [_EDGE]
    for i in range(len(matrices) - 1, 0, -1):
        open_ = {t for s, t in prefixes[i - 1] if s == _EDGE}
        states.append(next(s for s, t in matrices[i] if t == states[-1] and s in open_))
    return [_EDGE, *reversed(states)]


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(content)


def _mark(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def encode_documents(docs: DataFrame, content: bytes, text: str = "text", doc_id: str = "doc_id",
                     chunk: int = CHUNK, check: bool = False) -> DataFrame:
    """doc_id and pieces (the model's ids) for every row of ``docs``.

    Equal to the model's own encoding without begin or end marks. Null and empty
    texts have an empty list. Rows may repeat and need no id. With ``check`` the ids
    are decoded again, and decoded_sha256 is the digest of the text they stand for.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(content)
    whole = F.coalesce(docs[text], F.lit(""))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                pieces = [encoder.encode(_mark(t)) for t in rows.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, pieces)])
                digests = [sha256(encoder.decode(p).encode()).hexdigest() if check else None for p in pieces]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pieces))),
                     pa.array(digests, pa.string())], names=["doc_id", "pieces", "decoded_sha256"])

    @F.pandas_udf("array<struct<text: string, start: int, end: int, last: boolean>>")
    def cut(texts: pd.Series) -> pd.Series:
        reach = _encoder(model.value).longest

        def chunks(text: str) -> list[dict]:
            return [{"text": text[max(0, c - reach):c + chunk + reach], "start": min(c, reach),
                     "end": min(c, reach) + min(chunk, len(text) - c), "last": c + chunk >= len(text)}
                    for c in range(0, len(text), chunk)]

        return texts.map(lambda t: chunks(_mark(t)))

    @F.pandas_udf("array<struct<s: int, t: int>>")
    def transfer(part: pd.DataFrame) -> pd.Series:
        find = _encoder(model.value).transfer
        return pd.Series([[{"s": s, "t": t} for s, t in find(*row)]
                          for row in part[["text", "start", "end", "last"]].itertuples(index=False)], dtype=object)

    @F.pandas_udf("array<int>")
    def settle(documents: pd.Series) -> pd.Series:
        return documents.map(lambda ms: settle_cuts([[(e["s"], e["t"]) for e in m["matrix"]] for m in ms]))

    @F.pandas_udf("pieces array<int>, content binary")
    def encode_between(part: pd.DataFrame, before: pd.Series, after: pd.Series) -> pd.DataFrame:
        encoder = _encoder(model.value)
        pieces = [encoder.encode(t[a + s % 256:b + e % 256]) for t, a, b, s, e in zip(
            part["text"], part["start"], part["end"], before, after)]
        return pd.DataFrame({"pieces": pd.Series(pieces, dtype=object),
                             "content": pd.Series([encoder.content(p) if check else None for p in pieces], dtype=object)})

    giant = F.length(whole) >= chunk
    short = docs.where(~giant).select(docs[doc_id].alias("doc_id"), whole.alias("text"))
    direct = short.mapInArrow(encode, T.StructType([
        short.schema["doc_id"], T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("decoded_sha256", T.StringType())]))
    parts = (docs.where(giant).select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("doc_id"),
                                      cut(whole).alias("parts"))
             .select("row", "doc_id", F.posexplode("parts").alias("chunk", "part"))
             .repartition("row", "chunk").checkpoint())
    cuts = (parts.select("row", "chunk", transfer("part").alias("matrix")).groupBy("row")
            .agg(F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("matrices"))
            .select("row", settle("matrices").alias("cuts")))
    encoded = parts.join(cuts, "row").select("row", "doc_id", "chunk", encode_between(
        "part", F.get("cuts", F.col("chunk")), F.get("cuts", F.col("chunk") + 1)).alias("part")).select("row", "doc_id", "chunk", "part.*")
    joined = encoded.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(
        F.collect_list(F.struct("chunk", "pieces", F.col("content").cast("string").alias("content")))).alias("parts"))
    # A character may be split between chunks, so their bytes are joined before they are read as text.
    decoded = F.substring(F.array_join("parts.content", ""), 2, 2**31 - 1)
    long = joined.select("doc_id", F.flatten("parts.pieces").alias("pieces"),
                         (F.sha2(decoded, 256) if check else F.lit(None).cast("string")).alias("decoded_sha256"))
    result = direct.unionByName(long)
    return result if check else result.drop("decoded_sha256")


def decode_pieces(pieces: Column, content: bytes, session) -> Column:
    """The text that a list of ids stands for."""
    model = session.sparkContext.broadcast(content)

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(_encoder(model.value).decode)

    return decode(pieces)
