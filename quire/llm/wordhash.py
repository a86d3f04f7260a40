"""Hashed words and word shingles of many texts at once, as numpy arrays.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed this many bytes at a time; the tables of powers that workers keep have twice as many entries.
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {}

#: Code of each byte: itself, lower-cased, or 0 where it separates words.
_CODES = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(256)], dtype=np.uint64)
_CODES[128:] = np.arange(128, 256)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if n > len(_powers.get("up", ())):
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``CHUNK_BYTES`` at a time, with the first one's place."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.encode("utf-8", "replace") if text else b"")
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def pieces(texts: Sequence[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """All texts, long ones cut between words: about ``CHUNK_BYTES`` at a time, with each piece's text number."""
    owners, held, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = _BETWEEN.search(text, start + CHUNK_BYTES)
            end = cut.start() if cut else len(text)
            owners.append(i)
            held.append(text[start:end])
            size, start = size + end - start, end
            if size >= CHUNK_BYTES:
                yield owners, held
                owners, held, size = [], [], 0
    if held:
        yield owners, held


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin (one entry more than texts)."""
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    codes = _CODES[raw]
    inside = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = powers(len(raw))
    codes *= up
    sums = np.cumsum(codes, dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    begins = 1 + np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words; a shorter text is one run."""
    lengths = np.diff(begins)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    factors = powers(size + 1)[0]
    rolled = words * factors[1]
    for j in range(1, size):
        rolled[:-j] += words[j:] * factors[j + 1]
    place = np.arange(len(words)) - begins[owner]
    full = place <= lengths[owner] - size
    for i in np.flatnonzero((lengths > 0) & (lengths < size)):
        own = words[begins[i] : begins[i + 1]]
        rolled[begins[i]] = (own * factors[1 : len(own) + 1]).sum(dtype=np.uint64)
        full[begins[i]] = True
    return mix(rolled[full]), owner[full]
