"""Byte-level BPE encoding and decoding with a rank vocabulary.

The vocabulary becomes a sentencepiece BPE model: each token's bytes are
written as printable characters and its score is its negative rank, so the
library merges the lowest rank first, as the vocabulary means. No normalisation
and no white-space handling apply. A text is cut by the vocabulary's split
pattern and each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from regwatch.llm.words import REMEMBERED, byte_characters

#: The split pattern that belongs to the rank files.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NORMAL, UNKNOWN, BPE = 1, 2, 2


def varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field."""
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialised_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ids are the tokens' ranks."""
    shown = byte_characters()
    pieces = [field(1, "".join(shown[b] for b in token).encode()) + field(2, float(-rank)) + field(3, NORMAL)
              for rank, token in enumerate(tokens)]
    pieces.append(field(1, b"<unk>") + field(2, 0.0) + field(3, UNKNOWN))
    # Trainer: model type, size, unknown id; ids 41 to 43 (begin, end, padding) are switched off by -1.
    off = (1 << 64) - 1
    trainer = (field(3, BPE) + field(4, len(pieces)) + field(40, len(tokens))
               + field(41, off) + field(42, off) + field(43, off))
    # Normaliser: identity, no dummy prefix, spaces neither removed nor escaped.
    normaliser = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(field(1, piece) for piece in pieces) + field(2, trainer) + field(3, normaliser)


class BytePairs(dict):
    """Maps a piece of text to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks, self.tokens = ranks, sorted(ranks, key=ranks.get)
        if [ranks[token] for token in self.tokens] != [*range(len(ranks))]:
            raise ValueError("ranks must run from 0 without gaps")
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(self.tokens))
        self.shown = dict(enumerate(byte_characters()))

    def __missing__(self, piece: str) -> bytes:
        body = piece.encode()
        # A piece that is a token stands for itself, whatever merges lead to it.
        whole = self.ranks.get(body)
        ids = self.model.encode(body.decode("latin-1").translate(self.shown)) if whole is None else [whole]
        self[piece] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, PATTERN.findall(text))) if text else b""

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[str, BytePairs] = {}


def byte_pairs(path: str | None = None) -> BytePairs:
    """This process's encoder for a rank file (default: ``byte_bpe_multi_50k.tiktoken`` in TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    if path not in _loaded:
        _loaded[path] = BytePairs(path)
    return _loaded[path]


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, ids) of each document of ``docs`` (doc_id, text), without special tokens.

    ``ids`` holds little-endian 32-bit integers; a null or empty text has none.
    Repeated rows are kept, other columns are ignored, an empty table stays empty.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for batch in batches:
            ids = [coder.encode(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for; null ids give none."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for batch in batches:
            texts = [coder.decode(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded binary")
