"""Token ids and character offsets of whole texts, with a cache of repeated words.

The tokenizer drops white space and never joins characters across it, so the ids of
a text are the ids of its white-space separated chunks in order.  Most chunks repeat;
each is encoded once per worker.
"""

from __future__ import annotations

import unicodedata
from array import array
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

#: How the tokenizer splits a chunk: contractions, letters, single digits, other signs.
PIECES = regex.compile(r"(?i:'s|'t|'re|'ve|'m|'ll|'d)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Whether the character with this number is white space; all after the last one are not.
WHITE = np.array([chr(c).isspace() for c in range(0x3002)])
#: Characters that Python and the tokenizer see differently (separators U+001C to
#: U+001F, capital I with dot) and the start of special tokens: such texts take the plain way.
UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", "İ", "<|")
#: Entries the caches may hold before they start afresh; they bound a worker's memory.
CACHED_PIECES, CACHED_CHUNKS = 600_000, 600_000


class _Cache(dict):
    def __init__(self, make, entries: int):
        super().__init__()
        self.make, self.entries = make, entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.make(key)
        return value


class ChunkEncoder:
    """Encodes texts with a white-space dropping tokenizer given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces = _Cache(self._encode, CACHED_PIECES)
        self.chunks = _Cache(self._chunk, CACHED_CHUNKS)
        self.piece_spans = _Cache(self._spans, CACHED_PIECES)
        self.chunk_spans = _Cache(self._chunk_spans, CACHED_CHUNKS)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            return self.pieces[chunk.lower()]
        found = PIECES.findall(unicodedata.normalize("NFC", chunk))
        return b"".join([self.pieces[p.lower() if p.isascii() else p] for p in found])

    def _spans(self, text: str) -> bytes:
        return array("i", chain.from_iterable(self.tokenizer.encode(text, add_special_tokens=False).offsets)).tobytes()

    def _chunk_spans(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            return self.piece_spans[chunk.lower()]
        if not unicodedata.is_normalized("NFC", chunk):
            return self._spans(chunk)
        out, at = [], 0
        for piece in PIECES.findall(chunk):
            spans = self.piece_spans[piece.lower() if piece.isascii() else piece]
            out.append(array("i", [x + at for x in array("i", spans)]).tobytes() if at else spans)
            at += len(piece)
        return b"".join(out)

    def ids(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        if any(c in text for c in UNUSUAL):
            return self._encode(text)
        return b"".join([self.chunks[c] for c in text.split()])

    def spans(self, text: str) -> np.ndarray:
        """Start and end character of every token, one row each."""
        if any(c in text for c in UNUSUAL):
            return np.frombuffer(self._spans(text), np.intc).reshape(-1, 2).astype(np.int64)
        spans = [self.chunk_spans[c] for c in text.split()]
        sizes = np.fromiter(map(len, spans), np.int64, len(spans)) // np.intc().itemsize
        white = WHITE[np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), len(WHITE) - 1)]
        starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]])) if spans else sizes
        return (np.frombuffer(b"".join(spans), np.intc) + np.repeat(starts, sizes)).reshape(-1, 2)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, a few megabytes that travel with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_encoders: dict[int, ChunkEncoder] = {}


def encoder(tokenizer_json: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer; its caches outlive a task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer_json)
    return _encoders[key]
