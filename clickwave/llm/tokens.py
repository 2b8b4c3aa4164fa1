"""Texts to token ids with a tokenizer file of the ``tokenizers`` library.

A text is encoded word by word and words are remembered, which gives the same
ids as encoding it whole: the tokenizers used here split texts at white space
before anything else and drop it.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import unicodedata
from collections.abc import Callable
from types import ModuleType

_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Words made of letters and printable ASCII alone, by what is left without the latter.
_NO_ASCII_MARKS = {c: None for c in range(33, 127) if not chr(c).isalpha()}
#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: New words after which older ones are forgotten, unless they were met again.
_REMEMBERED = 450_000


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, to be sent to tasks; executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _stable(text: str) -> bool:
    """Whether lower-casing each character is all that normalisation does."""
    return unicodedata.is_normalized("NFC", text) and "Σ" not in text and "İ" not in text


class _Words(dict):
    """Ids of each word as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.model, self.pieces, self.earlier = tokenizer, tokenizer.model, {}, {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARS)
            ids = self.pieces[piece] = pack([t.id for t in self.model.tokenize(text)])
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _REMEMBERED:
            self.earlier = dict(self)
            self.clear()
            self.pieces.clear()
        ids = self[word] = self.earlier.get(word) or self._encoded(word.decode())
        return ids

    def _encoded(self, text: str) -> bytes:
        # most words are letters, and perhaps one mark at the end
        core, mark = (text[:-1], text[-1]) if text[-1] in ".,;:!?" else (text, "")
        if core.isalpha() and (text.isascii() or _stable(core)):
            return self._piece(core.lower()) + (self._piece(mark) if mark else b"")
        if "<|" not in text and text.translate(_NO_ASCII_MARKS).isalpha() and _stable(text):
            return b"".join(map(self._piece, _PIECES.findall(text.lower())))
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _known_words(definition: str) -> _Words:
    """The words met so far, kept for as long as the Python process lives.

    Spark runs many tasks in one process. The functions of this package travel
    to it by value, with new globals for each task, so the words are kept in a
    module of their own.
    """
    from tokenizers import Tokenizer

    kept = sys.modules.setdefault("clickwave_known_words", ModuleType("clickwave_known_words")).__dict__
    if kept.get("definition") != definition:
        kept["definition"], kept["words"] = definition, _Words(Tokenizer.from_str(definition))
    return kept["words"]


def encoder(definition: str) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its ids as little-endian unsigned 32-bit integers."""
    words = _known_words(definition)
    return lambda text: b"".join(map(words.__getitem__, text.split()))
