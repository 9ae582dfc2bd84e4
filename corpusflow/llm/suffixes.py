"""Sorting suffixes by hashed common extensions, to find strings that repeat.

Prefix polynomial hashes compare any two stretches of text in constant time, so
a binary search finds how far two suffixes agree, and one comparison costs the
logarithm of the string length. A merge sort built on it, run on all suffixes at
once with numpy, brings equal strings together. The final order is verified on
the bytes themselves; after a hash collision the sort runs again with new codes.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from corpusflow.llm.words import U, mix, powers


def coded_prefix_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    """Prefix hashes of ``data`` with random byte codes drawn from ``seed``."""
    codes = np.random.default_rng(seed).integers(0, 2**63, 256).astype(U) * U(2) + U(1)
    hashes = np.zeros(len(data) + 1, U)
    np.cumsum(codes[data] * powers(len(data))[0], out=hashes[1:])
    return hashes


def string_hashes(data: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hashes of the ``length``-byte strings that start at ``at``."""
    hashes = coded_prefix_hashes(data, seed)
    return mix((hashes[at + length] - hashes[at]) * powers(len(data) + 1)[1][at])


class Suffixes:
    """Suffixes of a text, compared on their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int, seed: int):
        self.data, self.length = data, length
        self.hashes, self.inverse = coded_prefix_hashes(data, seed), powers(len(data) + 1)[1]

    def agree(self, x: np.ndarray, y: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        h, inverse = self.hashes, self.inverse
        return (h[x + n] - h[x]) * inverse[x] == (h[y + n] - h[y]) * inverse[y]

    def compare(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix at x comes before, with or after that at y."""
        result = np.zeros(len(x), np.int8)
        apart = np.flatnonzero(~self.agree(x, y, self.length))
        x, y = x[apart], y[apart]
        low, high = np.zeros(len(x), np.int64), np.full(len(x), self.length - 1)
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.agree(x, y, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        result[apart] = np.where(self.data[x + low] < self.data[y + low], -1, 1)
        return result

    def merge_sort(self, at: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Sort every segment of ``at``; ``first`` and ``size`` give each element's segment."""
        width, at = 1, at.copy()
        own = np.arange(len(at))
        while len(own := own[size[own] > width]):
            begin, end = first[own], first[own] + size[own]
            run = (own - begin) // width
            left = run % 2 == 0
            other = begin + (run ^ 1) * width
            start, high = np.minimum(other, end), np.minimum(other + width, end)
            low, todo = start.copy(), np.flatnonzero(start < high)
            while len(todo):
                middle = (low[todo] + high[todo]) >> 1
                order = self.compare(at[middle], at[own[todo]])
                before = (order < 0) | (order == 0) & ~left[todo]
                low[todo[before]] = middle[before] + 1
                high[todo[~before]] = middle[~before]
                todo = todo[low[todo] < high[todo]]
            at[begin + (run & ~1) * width + (own - begin) % width + low - start] = at[own]
            width *= 2
        return at


def leading_words(data: np.ndarray) -> np.ndarray:
    """For each position the next eight bytes as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(U)
    words = np.zeros(len(data), U)
    for i in range(8):
        words = (words << U(8)) | padded[i:i + len(data)]
    return words


def repeated_strings(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes at ``at``: a class number shared by equal strings of a group.

    Strings that occur once get -1. ``length`` must be a multiple of eight.
    """
    words = leading_words(data)
    # Equal strings agree on both ends; most others part here, before any comparison.
    lead = mix(words[at] + mix(words[at + length - 8] + mix(group.astype(U))))
    order = np.argsort(lead, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], lead[order][1:] != lead[order][:-1], [True]]))
    sizes = np.diff(edges)
    shared = np.repeat(sizes > 1, sizes)
    order, sizes = order[shared], sizes[sizes > 1]
    classes = np.full(len(at), -1, np.int64)
    if not len(order):
        return classes
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    element_of = np.empty(len(data), np.int64)
    element_of[at] = np.arange(len(at))
    for seed in count():
        ranked = Suffixes(data, length, seed).merge_sort(at[order], first, size)
        x, y = ranked[:-1], ranked[1:]
        equal = first[:-1] == first[1:]
        pairs, sorted_ = np.flatnonzero(equal), True
        for i in range(0, length, 8):
            a, b = words[x[pairs] + i], words[y[pairs] + i]
            sorted_ = sorted_ and not (a > b).any()
            equal[pairs[a != b]] = False
            pairs = pairs[a == b]
        if sorted_:
            break
    number = np.cumsum(np.concatenate([[True], ~equal]))
    repeats = np.concatenate([[False], equal]) | np.concatenate([equal, [False]])
    classes[element_of[ranked[repeats]]] = number[repeats]
    return classes
