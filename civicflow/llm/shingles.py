"""Sets of word shingles as 64-bit hashes, computed over whole runs of texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text's set holds its distinct runs of five words; a shorter text has
its whole word sequence as one member, and a text without words none.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
#: Bytes hashed at once; cuts fall on white space.
RUN_BYTES = 1 << 20
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)[_FOLD]
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.array([pow(_BASE, k, 1 << 64) for k in range(1, WIDTH + 2)], np.uint64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each salt gives another order."""
    x = values + np.uint64(int(salt) * 0xD1342543DE82EF95 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, RUN_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), RUN_BYTES + 1)


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a run of bytes."""
    up, down = (_UP, _DOWN) if len(raw) <= RUN_BYTES else (
        _powers(_BASE, len(raw)), _powers(pow(_BASE, -1, 1 << 64), len(raw)))
    inside = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_WEIGHTS[raw] * up[:len(raw)], out=sums[1:])
    return starts, mix((sums[stops] - sums[starts]) * down[starts])


def _runs(raw: np.ndarray):
    """Cut bytes at white space into runs of about ``RUN_BYTES``; a longer word stays whole."""
    start = 0
    while len(raw) - start > RUN_BYTES:
        near = np.flatnonzero(_SPACE[raw[start:start + RUN_BYTES]])
        if len(near):
            stop = start + int(near[-1]) + 1
        else:
            later = np.flatnonzero(_SPACE[raw[start + RUN_BYTES:]])
            stop = start + RUN_BYTES + int(later[0]) + 1 if len(later) else len(raw)
        yield start, raw[start:stop]
        start = stop
    yield start, raw[start:]


def hashed_words(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of UTF-8 texts in order, and how many there are up to the end of each text."""
    ends = np.cumsum([len(e) + 1 for e in encoded])
    found = [(at + starts, hashes) for at, run in _runs(np.frombuffer(b"\n".join(encoded), np.uint8))
             if len(run) for starts, hashes in [_word_hashes(run)]]
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(encoded), np.int64)
    starts, words = (np.concatenate(x) for x in zip(*found))
    return words, np.searchsorted(starts, ends)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, lasts = hashed_words([t.encode() for t in texts])
    joined = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
    for k in range(WIDTH):
        joined += words[k:len(words) - WIDTH + 1 + k] * _PLACE[k] if len(joined) else 0
    joined = mix(joined)
    out, first = [], 0
    for last in lasts:
        n = last - first
        if n >= WIDTH:
            out.append(np.unique(joined[first:last - WIDTH + 1]))
        elif n:
            out.append(mix((words[first:last] * _PLACE[:n]).sum(keepdims=True) + _PLACE[-1], n))
        else:
            out.append(np.empty(0, np.uint64))
        first = last
    return out
