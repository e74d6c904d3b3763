"""Byte-level BPE encoding and decoding with a sentencepiece model.

A rank file (one ``base64(token) rank`` line per token) is turned into a serialised
sentencepiece BPE model: every byte is written as one printable character, each token
becomes a piece scored by its negative rank, and normalisation is the identity.  The
model then merges exactly as the ranks say, and decoding is the inverse byte mapping.

A text is first cut into pre-tokens by the vocabulary's split pattern; merges never cross
them.  Pre-tokens repeat, so each task keeps a bounded table of encoded ones.

Defined results: a null text encodes like an empty one, to no ids; existing columns with
the output names are replaced; rows are neither dropped nor reordered by key.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The printable character that stands for each byte: visible Latin-1 characters for
# themselves, the other bytes in order from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in set(_VISIBLE)]
BYTE_CHARS = {**{b: chr(b) for b in _VISIBLE}, **{b: chr(256 + i) for i, b in enumerate(_HIDDEN)}}
_FROM_LATIN1 = {b: c for b, c in BYTE_CHARS.items()}
_TO_BYTE = {ord(c): b for b, c in BYTE_CHARS.items()}

# Encoded pre-tokens kept by a task; the table is emptied when it is full.
CACHE_ENTRIES = 100_000
GROUP_CHARS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file on the machine that plans the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-delimited bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise the vocabulary as a sentencepiece BPE model whose piece ids are the ranks.

    Ranks must run from 0 without gaps; the unknown piece takes the id after the last.
    """
    by_rank = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in by_rank] != list(range(len(by_rank))):
        raise ValueError("ranks must run from 0 without gaps")
    normal, unknown = 1, 2
    pieces = [_field(1, t.decode("latin-1").translate(_FROM_LATIN1).encode()) + _field(2, -float(i)) + _field(3, normal)
              for i, t in enumerate(by_rank)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, 2) + _field(40, len(by_rank))  # model type BPE, id of the unknown piece
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, plain)


def _packed(ids: list[int]) -> bytes:
    words = array("I", ids)
    if sys.byteorder == "big":
        words.byteswap()
    return words.tobytes()


class ByteBpe:
    """Encoder and decoder over one serialised model."""

    def __init__(self, model: bytes, split_pattern: str = SPLIT_PATTERN):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._unknown = self._pieces.unk_id()
        self._split = regex.compile(split_pattern).findall
        self._known: dict[str, bytes] = {}
        names = self._pieces.id_to_piece(list(range(self._unknown)))
        self._bytes = [bytes(map(_TO_BYTE.__getitem__, map(ord, name))) for name in names]

    def forget(self) -> None:
        """Empty the table of encoded pre-tokens."""
        self._known = {}

    def _learn(self, words: list[str]) -> None:
        spelled = [w.encode("utf-8").decode("latin-1").translate(_FROM_LATIN1) for w in words]
        whole = self._pieces.piece_to_id(spelled)
        for word, one, ids in zip(words, whole, self._pieces.encode(spelled, num_threads=1)):
            # a pre-token that is itself in the vocabulary is that one token
            self._known[word] = _packed([one] if one != self._unknown else ids)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers.

        Texts are taken in groups of about ``GROUP_CHARS`` so that the model is called once
        for all new pre-tokens of a group, and no more than a group is held as pre-tokens.
        """
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        missing = set().union(*split).difference(self._known)
        if len(self._known) + len(missing) > CACHE_ENTRIES:
            self._known.clear()
            missing = set().union(*split)
        if missing:
            self._learn(list(missing))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the packed ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_LOADED: dict[str, ByteBpe] = {}


def _loaded(key: str, model) -> ByteBpe:
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(model.value)
    return _LOADED[key]


class Tokenizer:
    """Column functions for one vocabulary; its model (about 1 MB) is sent to the executors once."""

    def __init__(self, spark, rank_file: str):
        model = build_model(read_ranks(rank_file))
        key, sent = hashlib.sha256(model).hexdigest(), spark.sparkContext.broadcast(model)

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = _loaded(key, sent)
            for texts in batches:
                yield pd.Series(list(bpe.encode(t or "" for t in texts)), dtype=object)
            bpe.forget()  # the worker may go on to run other jobs

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = _loaded(key, sent)
            for packed in batches:
                yield pd.Series([bpe.decode(ids or b"") for ids in packed], dtype=object)

        @F.pandas_udf("token_ids binary, decoded binary")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            bpe = _loaded(key, sent)
            for texts in batches:
                ids = list(bpe.encode(t or "" for t in texts))
                yield pd.DataFrame({"token_ids": ids, "decoded": [bpe.decode(i) for i in ids]}, dtype=object)
            bpe.forget()

        self._encode, self._decode, self._both = encode, decode, both.asNondeterministic()

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``."""
        return (docs.withColumn("token_ids", self._encode(F.col(text)))
                .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))

    def decode(self, encoded: DataFrame, ids: str = "token_ids") -> DataFrame:
        """Add ``decoded``: the bytes of the text that the ids stand for."""
        return encoded.withColumn("decoded", self._decode(F.col(ids)))

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the columns of ``encode`` and ``decode``.

        One Python process does both for a task; called one after the other, each needs its own,
        with its own copy of the vocabulary.
        """
        # the result stands in the place of ``decoded`` until its parts are taken out
        return (docs.withColumn("decoded", self._both(F.col(text)))
                .withColumns({"token_ids": F.col("decoded.token_ids"), "decoded": F.col("decoded.decoded")})
                .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def sha256(column: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of a binary or string column, null read as empty."""
    value = F.col(column) if isinstance(column, str) else column
    return F.sha2(F.coalesce(value.cast("binary"), F.lit(b"")), 256)
