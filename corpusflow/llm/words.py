"""Words and word shingles of Arrow text columns, hashed in bulk with numpy.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return; A-Z count as a-z. Texts are cut into blocks
of bounded size, so memory does not depend on how long the documents are
together. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = U(0x9E3779B97F4A7C15)
BASE_INVERSE = U(pow(int(BASE), -1, 2**64))
BLOCK_BYTES = 1 << 20

_powers = [np.ones(1, U), np.ones(1, U)]
_byte_codes = np.random.default_rng(7).integers(0, 2**63, 256).astype(U) * U(2) + U(1)
_is_space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            table = np.full(max(n, 2 * BLOCK_BYTES), base, U)
            table[0] = U(1)
            _powers[k] = np.cumprod(table)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole number."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``H[i]`` = sum of code(data[j]) * BASE**j for j < i."""
    hashes = np.zeros(len(data) + 1, U)
    np.cumsum(_byte_codes[data] * powers(len(data))[0], out=hashes[1:])
    return hashes


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, row bounds`` of runs of rows; null counts as empty.

    A run holds at most ``limit`` bytes, or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``row, hash`` of every word of a block, in text order."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_is_space[data]
    starts = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    touching = bounds[1:-1]
    touching = touching[inside[touching] & inside[touching + 1]]
    starts[touching] = True
    ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = prefix_hashes(_lower[data])
    inverse = powers(len(data) + 1)[1]
    found = mix((hashes[ends] - hashes[starts]) * inverse[starts] + (ends - starts).astype(U))
    return np.searchsorted(bounds, starts, "right") - 1, found


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``row, hash`` of every run of ``k`` words, repeats included.

    A text of one to ``k - 1`` words gives its whole word sequence as one
    shingle; a text without words gives none.
    """
    rows, hashes = word_hashes(data, bounds)
    n = max(0, len(rows) - k + 1)
    whole = rows[:n] == rows[len(rows) - n:]
    joined = np.zeros(n, U)
    for i in range(k):
        joined = mix(joined + hashes[i:i + n]) * BASE
    counts = np.bincount(rows, minlength=len(bounds) - 1)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < k))
    tail = counts[short].astype(U)
    for i in range(k - 1):
        more = counts[short] > i
        tail[more] = mix(tail[more] + hashes[(first[short] + i)[more]]) * BASE
    rows, joined = np.concatenate([rows[:n][whole], short]), np.concatenate([joined[whole], tail])
    order = np.argsort(rows, kind="stable")
    return rows[order], joined[order]


def shingle_sets(column: pa.Array, k: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``first row, sets`` per block: each text's distinct shingle hashes, sorted."""
    for first, data, bounds in text_blocks(column):
        rows, hashes = shingle_hashes(data, bounds, k)
        cuts = np.searchsorted(rows, np.arange(len(bounds)))
        yield first, [distinct(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
