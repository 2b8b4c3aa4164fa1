"""Words of UTF-8 texts, and hashes of word sequences.

Splitting works on bytes: ``bytes.lower`` changes A to Z alone, and
``bytes.split`` splits on space and U+0009 to U+000D alone.
"""

from __future__ import annotations

import numpy as np
import xxhash

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_ALNUM = bytes(b if b in _KEPT else ord(chr(b).lower()) if 65 <= b <= 90 else 32 for b in range(256))
_STEP = 0x9E3779B97F4A7C15


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(_ALNUM).split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def sequence_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for every ``length`` consecutive words, from the words' hashes."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    step = (_STEP + 2 * seed) % 2**64
    out, done = words.copy(), 1
    # doubling: a run of 2n words is two runs of n
    parts, at = [], 0
    while length:
        if length & 1:
            parts.append((out, done, at))
            at += done
        length >>= 1
        if length:
            out = out[:-done] * np.uint64(pow(step, done, 2**64)) + out[done:]
            done *= 2
    n = len(words) - at + 1
    total = np.zeros(n, np.uint64)
    for runs, size, start in parts:
        total = total * np.uint64(pow(step, size, 2**64)) + runs[start : start + n]
    return mixed(total)
