"""64-bit hashes of all words of many texts at once, and of runs of words.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, in
lower case. The work is done on whole arrays of bytes.
"""

from __future__ import annotations

import numpy as np

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: every input bit sways every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for each pair, by differences of one running sum."""
    up, down = _powers_upto(len(data) + 1)
    run = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=run[1:])
    return mix((run[ends] - run[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def join_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in lower case, a line feed after each, and where
    each text ends."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    return data, np.cumsum([len(p) + 1 for p in parts])


def edges_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; the last element is False."""
    change = np.flatnonzero(np.diff(inside, prepend=False))
    return change[0::2], change[1::2]


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in turn, and how many each text has."""
    data, upto = join_texts(texts)
    starts, ends = edges_of(_IS_WORD[data])
    counts = np.diff(np.searchsorted(starts, upto), prepend=0)
    return hash_spans(data, starts, ends), counts


def hash_shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words within a text, and how many each text
    has. A text with fewer words is one run; a text without words has none."""
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text_end = np.repeat(np.cumsum(counts), runs)
    first = np.repeat(np.cumsum(counts) - counts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    out = np.zeros(len(first), np.uint64)
    padded = np.append(words, np.uint64(0))
    for k in range(size):
        at = np.where(first + k < text_end, first + k, len(words))
        out = out * np.uint64(_BASE) + padded[at]
    return mix(out), runs
