"""Token ids of whole texts, word by word.

The word tokenizer never joins characters across white space, so a text's ids
are its words' ids in a row. A worker looks up each distinct word of some megabytes
of text once, and puts the texts' ids together from the lists that it finds.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Id written after each document.
END_ID = 1
#: Distinct words a worker remembers before it starts afresh, and letters of the longest that it remembers.
REMEMBERED, LONGEST = 600_000, 100
#: Bytes of text whose words are looked up together.
SLICE = 4 << 20

# Latin-1 letters, then any ASCII marks: such a word is one or two pieces for
# the byte-pair model, and normalising it only lower-cases it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordIds(dict):
    """Maps a word to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.shown = dict(enumerate(byte_characters()))
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self.tokenized(word)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def tokenized(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain and plain[1] and plain[2]:
            return self[plain[1]] + self[plain[2]]
        if plain:
            piece = word.lower()
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(self.shown)
            found = [token.id for token in self.model.tokenize(piece)]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text; a missing text has none.

        Some megabytes of texts are split into words at once, and each distinct word
        among them is looked up once. A single text is never cut.
        """
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for first, end in zip(edges[:-1], edges[1:]):
            yield from self._encode_slice(texts.slice(first, end - first))

    def _encode_slice(self, texts: pa.Array) -> Iterator[bytes]:
        if len(self) > REMEMBERED:
            self.before = dict(self)
            self.clear()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        # Spaces at either end of a text give an empty word, which has no ids.
        known = [self[word] if word else b"" for word in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        each = np.fromiter(map(len, known), np.int64, len(known)) // 4
        table, begins = np.frombuffer(b"".join(known), "<u4"), np.cumsum(each) - each
        at = words.indices.to_numpy()
        counts = each[at]
        ends = np.cumsum(counts)
        ids = table[np.repeat(begins[at] - ends + counts, counts) + np.arange(counts.sum())].tobytes()
        borders = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()] * 4
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            yield ids[a:b]


_loaded: dict[str, WordIds] = {}


def word_ids(path: str | None = None) -> WordIds:
    """This process's encoder for a tokenizer file (default: ``word_bpe_49k.json`` in TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]
