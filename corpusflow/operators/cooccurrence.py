"""Counting pairs of numbered terms in tiles.

A row with n terms holds about n * n / 2 pairs, far too many to be rows of a table.
Terms are therefore cut into groups by their numbers, and a tile counts the pairs
between two groups in one array. A row's terms travel to every tile of their group
as two bytes each; a tile reads them as a stream, so its memory does not grow with
the number of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's Python code to executors with the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Terms in a group; a tile has the square of this many counters.
GROUP_TERMS = 2048
#: Pairs counted at a time.
CHUNK_PAIRS = 1 << 21
ENTRIES_OUT = 1 << 20


def tile_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``low, high, sizes_a, a, sizes_b, b``: the terms that the rows of a batch bring to each tile.

    Batches hold one array of term numbers per row. ``sizes_a`` tells how many of the
    numbers in ``a`` belong to each row.
    """
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        terms = batch.column(0).flatten().to_numpy()
        rows, groups = np.repeat(np.arange(len(sizes)), sizes), terms // GROUP_TERMS
        found = {}
        order = np.argsort(groups, kind="stable")
        names, starts = np.unique(groups[order], return_index=True)
        for name, at in zip(names.tolist(), np.split(order, starts[1:])):
            found[name] = np.bincount(rows[at], minlength=len(sizes)), (terms[at] % GROUP_TERMS).astype(np.uint16)
        for low, (sizes_a, a) in found.items():
            for high, (sizes_b, b) in found.items():
                both = (sizes_a > 0) & (sizes_b > 0)
                if low <= high and both.any():
                    yield pa.RecordBatch.from_pylist([{
                        "low": low, "high": high,
                        "sizes_a": sizes_a[both].astype(np.int32).tobytes(), "a": a[np.repeat(both, sizes_a)].tobytes(),
                        "sizes_b": sizes_b[both].astype(np.int32).tobytes(), "b": b[np.repeat(both, sizes_b)].tobytes()}],
                        pa.schema({"low": pa.int32(), "high": pa.int32(), "sizes_a": pa.binary(), "a": pa.binary(),
                                   "sizes_b": pa.binary(), "b": pa.binary()}))


def count_pairs(counts: np.ndarray, sizes_a: np.ndarray, a: np.ndarray, sizes_b: np.ndarray, b: np.ndarray) -> None:
    """Add one to ``counts`` for every pair of a row's terms in ``a`` and in ``b``."""
    partners = np.repeat(sizes_b, sizes_a)  # of every term in a
    first = np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
    ends = np.cumsum(partners)
    start = 0
    while start < len(a):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_PAIRS, "right")))
        n = partners[start:stop]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[start:stop], n)
        np.add.at(counts, np.repeat(a[start:stop].astype(np.int64) * GROUP_TERMS, n) + b[within], 1)
        start = stop


def tile_counts(min_rows: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function from parts in the order of their tiles to ``x, y, rows`` of the frequent pairs."""
    def frequent(tile: tuple[int, int], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = np.flatnonzero(counts >= min_rows)
        x, y = tile[0] * GROUP_TERMS + at // GROUP_TERMS, tile[1] * GROUP_TERMS + at % GROUP_TERMS
        at, x, y = at[x < y], x[x < y], y[x < y]
        for i in range(0, len(at), ENTRIES_OUT):
            part = slice(i, i + ENTRIES_OUT)
            yield pa.RecordBatch.from_arrays([pa.array(x[part]), pa.array(y[part]), pa.array(counts[at[part]])],
                                             names=["x", "y", "rows"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, counts = None, np.zeros(GROUP_TERMS * GROUP_TERMS, np.int64)
        for batch in batches:
            for low, high, *parts in zip(*batch.columns):
                here = low.as_py(), high.as_py()
                if tile != here:
                    if tile:
                        yield from frequent(tile, counts)
                        counts[:] = 0
                    tile = here
                kinds = (np.int32, np.uint16) * 2
                count_pairs(counts, *(np.frombuffer(p.as_buffer(), kind) for p, kind in zip(parts, kinds)))
        if tile:
            yield from frequent(tile, counts)

    return run


def frequent_pairs(terms: DataFrame, min_rows: int) -> DataFrame:
    """``x, y, rows``: pairs ``x < y`` of term numbers that at least ``min_rows`` rows hold.

    ``terms`` has ``row_id, tid``, with numbers from 0 without large gaps.
    """
    rows = terms.groupBy("row_id").agg(F.collect_list("tid").alias("tids")).select("tids")
    parts = rows.mapInArrow(tile_parts, "low int, high int, sizes_a binary, a binary, sizes_b binary, b binary")
    return parts.repartition("low", "high").sortWithinPartitions("low", "high").mapInArrow(
        tile_counts(min_rows), "x long, y long, rows long")
