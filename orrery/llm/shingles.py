"""Word-shingle sets of texts as sorted 64-bit hashes, computed on whole Arrow batches with NumPy.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, compared with A-Z in lower case. A text's set
holds its distinct windows of ``size`` words; a text with fewer words has one
window, its whole word sequence; a null text or one without words has none.

A word's hash is a polynomial over random 64-bit byte values, read off running
sums, so a batch costs a few passes over its bytes and no Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orrery.functions import ship_by_value

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data`` and the text it belongs to; texts lie between ``bounds``."""
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A hash of each byte range, with A-Z as a-z if asked."""
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(data)), out=sums[1:])
    ranges = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts]
    return mix64(ranges + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words."""
    last = max(len(words) - size + 1, 0)
    out = np.zeros(last, dtype=np.uint64)
    for k in range(size if last else 0):
        out = mix64(out * np.uint64(_BASE) + words[k : k + last])
    return out


def _slice_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    n = len(bounds) - 1
    if not len(data):
        return [np.empty(0, np.uint64)] * n
    starts, ends, text_of = word_bounds(data, bounds)
    words = range_hashes(data, starts, ends, fold_case=True)
    per_text = np.bincount(text_of, minlength=n)
    first = np.concatenate([[0], np.cumsum(per_text)])
    shingles = window_hashes(words, size)
    out = []
    for i in range(n):
        a, b = first[i], first[i + 1]
        if b - a >= size:
            own = np.sort(shingles[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix64(np.array([whole]) * np.uint64(_BASE) + w)[0]
            out.append(np.array([whole], dtype=np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def utf8_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes in slices of whole texts, and where each text of a slice starts and ends. Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """One sorted array of distinct shingle hashes per text, in order."""
    for data, bounds in utf8_slices(texts):
        yield from _slice_sets(data, bounds, size)


ship_by_value(__name__)
