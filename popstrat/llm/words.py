"""Hashes of all words and word shingles of whole texts, a batch at a time.

Words are hashed with a polynomial over the UTF-8 bytes, so one running sum
over the bytes gives the hash of every word at once.  Texts are worked through
in pieces that end at white space; memory follows the piece, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_random = np.random.RandomState(20240229)
_BYTE_VALUES = _random.randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SHINGLE_FACTORS = _random.randint(0, 2**63, SHINGLE_WORDS, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes between words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes between words when punctuation does not count: all ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _pieces(data: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE_BYTES)
        if end < len(data):
            cut = data.rfind(b" ", at, end) + 1
            if not cut:
                cut = data.find(b" ", end) + 1 or len(data)
            end = cut
        yield data[at:end]
        at = end


def word_hashes(texts: list[str], between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin in them.

    ``between`` marks the bytes that separate words.  A-Z count as a-z.  The
    second array has one more entry than there are texts.
    """
    values = _BYTE_VALUES.copy()
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[between] = 0
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join([*encoded, b""])
    text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    hashes, starts, base = [], [], 0
    for piece in _pieces(data):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = ~between[codes]
        edges = np.diff(inside)
        first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        powers, inverses = _powers_up_to(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(values[codes] * powers[: len(codes)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[first]) * inverses[first]))
        starts.append(first + base)
        base += len(codes)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's 5-word shingles.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    out = []
    together = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k, factor in enumerate(_SHINGLE_FACTORS):
        together += words[k : k + len(together)] * factor
    together = mix(together)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        n = b - a
        if n >= SHINGLE_WORDS:
            out.append(np.unique(together[a : b - SHINGLE_WORDS + 1]))
        elif n:
            out.append(mix((words[a:b] * _SHINGLE_FACTORS[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
