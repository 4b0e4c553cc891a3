"""64-bit hashes of the words and substrings of a text, computed with numpy.

The hash of bytes b[0..n) is the sum of code(b[i]) * BASE**i modulo 2**64. From running sums
over a text it follows for any substring at once. Its low bits are weak, so results are mixed.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
#: Bytes hashed at once, which bounds the memory for a text of any length.
BLOCK = 1 << 18
WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the high bits of a hash over all of its bits; no two values meet."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Hash of each prefix, from the empty one to the whole."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per run of bytes other than ASCII whitespace, in order."""
    out, at = [], 0
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and not WHITESPACE[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~WHITESPACE[data]
        edges = np.flatnonzero(np.diff(inside))
        start, stop = edges[::2], edges[1::2]
        if len(start):
            sums = running_sums(data)
            out.append(mix((sums[stop] - sums[start]) * powers(len(data))[1][start]))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of each `n` consecutive words, with A-Z in lower case.

    A text of fewer words gives one hash of all its words; one without words, or null, none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = mix(total + words[k : len(words) - n + 1 + k])
    return np.unique(total)
