"""Vectorised 64-bit hashes of words and byte ranges of texts.

A polynomial over the bytes, modulo 2^64, gives the hash of any range from two prefix sums. Texts are
taken in segments, so that working memory does not grow with a text.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once.
SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, dtype=_U)
    table[0] = 1
    return np.multiply.accumulate(table)


_POWERS, _INVERSE = _powers(_BASE, SEGMENT + 1024), _powers(pow(_BASE, -1, 1 << 64), SEGMENT + 1024)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """h with every input bit spread over all output bits (one to one)."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums that range_hashes needs, for at most SEGMENT + 1023 bytes."""
    sums = np.zeros(len(codes) + 1, dtype=_U)
    np.cumsum((codes.astype(_U) + _U(1)) * _POWERS[:len(codes)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for arrays of starts and ends; equal for equal bytes."""
    return mixed((sums[end] - sums[start]) * _INVERSE[start])


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word (a run without ASCII white space) of text starts, and its hash."""
    codes = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _BLANK[codes], True].astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    hashes = np.empty(len(start), dtype=_U)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + SEGMENT, side="right")))
        low, high = start[first], end[last - 1]
        if high - low > SEGMENT:  # one word longer than a segment
            parts = [mixed(prefix_sums(codes[i:min(i + SEGMENT, high)])[-1:]) for i in range(low, high, SEGMENT)]
            hashes[first] = folded(np.concatenate(parts))
        else:
            hashes[first:last] = range_hashes(prefix_sums(codes[low:high]), start[first:last] - low,
                                              end[first:last] - low)
        first = last
    return start, hashes


def folded(hashes: np.ndarray) -> np.ndarray:
    """One hash of a sequence of hashes, for any length."""
    total = _U(len(hashes))
    for start in range(0, len(hashes), SEGMENT):
        part = hashes[start:start + SEGMENT]
        total = mixed(np.array([total + (mixed(part) * _POWERS[1:len(part) + 1]).sum(dtype=_U)], dtype=_U))[0]
    return total


def shingle_sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle of ``words`` words, in order of both.

    A text with fewer words, but not none, has its whole sequence as its one shingle.
    """
    joined = b"\n".join([t or b"" for t in texts])
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    start, hashes = word_hashes(joined)
    text = np.searchsorted(ends, start, side="right")
    n = max(len(hashes) - words + 1, 0)
    whole = np.flatnonzero(text[:n] == text[words - 1:])
    shingle = np.zeros(len(whole), dtype=_U)
    for i in range(words):
        shingle = mixed(shingle * _U(_BASE) + hashes[whole + i])
    count = np.bincount(text, minlength=len(texts))
    first = np.r_[0, np.cumsum(count)]
    short = np.flatnonzero((count > 0) & (count < words))
    of = np.r_[text[whole], short]
    shingle = np.r_[shingle, np.array([folded(hashes[first[i]:first[i + 1]]) for i in short], dtype=_U)]
    order = np.lexsort((shingle, of))
    of, shingle = of[order], shingle[order]
    new = np.r_[True, (of[1:] != of[:-1]) | (shingle[1:] != shingle[:-1])] if len(of) else np.zeros(0, dtype=bool)
    return of[new], shingle[new]
