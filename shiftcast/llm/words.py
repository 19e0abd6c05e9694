"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once.

Tasks that need every word of every text use these NumPy helpers on pieces of
about a megabyte, so memory stays small whatever a partition or batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Byte tables: True where a byte separates words.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes: (first row, row bounds, bytes).

    Null texts are empty. A longer text makes a piece of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    ends = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, ends[row:stop + 1] - ends[row], raw[ends[row]:ends[stop]]
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def run_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes between starts and ends, all ranges at once."""
    up, down = _powers_for(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(bounds: np.ndarray, data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses a row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends


def word_hashes(bounds: np.ndarray, data: np.ndarray, separators: np.ndarray, lower: bool = True
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, word bounds by row, starts, ends): row r has words [wb[r], wb[r+1])."""
    if lower:
        data = LOWER[data]
    starts, ends = word_spans(bounds, data, separators)
    hashes = run_hasher(data)(starts, ends)
    return hashes, np.searchsorted(starts, bounds), starts, ends


def text_hash(word: str) -> int:
    """The hash that ``word_hashes`` gives a single lower-case word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(np.array([0, len(data)]), data, np.zeros(256, bool))[0][0])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, by the place of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _WORD_STEP + hashes[k:n + k]
    return mix(out)


def shingles(hashes: np.ndarray, word_bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Every row's sorted distinct shingles of ``size`` words.

    A row with fewer words has its whole sequence as one shingle, without words none.
    """
    every = runs(hashes, size)
    out = []
    for a, b in zip(word_bounds[:-1].tolist(), word_bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(every[a:b - size + 1]))
        else:
            out.append(runs(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
