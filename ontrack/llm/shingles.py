"""Sets of word shingles as sorted 64-bit hashes, computed over whole batches of texts."""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True  # space, tab, line feed, vertical tab, form feed, carriage return
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(_INVERSE, _CHUNK)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of ``text``; words end at ASCII white space, and A-Z equal a-z."""
    found = []
    start = 0
    begun, scale = 0, 1  # sum of a word that fills whole pieces so far, and the factor of its next letter
    while start < len(text):
        piece = np.frombuffer(text, np.uint8, min(_CHUNK, len(text) - start), start)
        gap = _SPACES[piece]
        if start + len(piece) < len(text) and gap.any():  # go on after the last whole word
            piece = piece[: len(gap) - int(gap[::-1].argmax())]
            gap = gap[: len(piece)]
        start += len(piece)
        border = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
        first, last = border[::2], border[1::2]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_LETTERS[_LOWER[piece]] * _UP[: len(piece)])))
        words = (sums[last] - sums[first]) * _DOWN[np.minimum(first, _CHUNK - 1)]
        if start < len(text) and not gap.any():  # the word goes on in the next piece
            begun = (begun + int(words[0]) * scale) % 2**64
            scale = scale * pow(_BASE, len(piece), 2**64) % 2**64
            continue
        if scale != 1:
            rest = 0 if gap[0] else int(words[0])
            whole = np.array([(begun + rest * scale) % 2**64], np.uint64)
            words = np.concatenate((whole, words if gap[0] else words[1:]))
            begun, scale = 0, 1
        found.append(mixed(words))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, as sorted hashes.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    sets: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        joined, size, end = [], 0, at
        while end < len(texts) and (end == at or size + 4 * len(texts[end] or "") < _CHUNK):
            joined.append((texts[end] or "").encode())
            size += len(joined[-1]) + 1
            end += 1
        hashes = word_hashes(b"\n".join(joined)) if len(joined) > 1 else word_hashes(joined[0])
        counts = [_word_count(t) for t in joined] if len(joined) > 1 else [len(hashes)]
        first = 0
        for n in counts:
            own = hashes[first : first + n]
            first += n
            k = min(words, n)
            if not n:
                sets.append(own)
                continue
            grams = np.full(n - k + 1, k, np.uint64)
            for i in range(k):
                grams = mixed(grams * np.uint64(_BASE) + own[i : n - k + 1 + i])
            sets.append(np.unique(grams))
        at = end
    return sets


def _word_count(text: bytes) -> int:
    return len(text.split())
