"""Pair counts in tiles."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from corpusflow.operators import cooccurrence


def invented_rows(numbers):
    """Made-up rows of term numbers; every row also holds 1, 2 and the last number."""
    random = np.random.default_rng(3)
    return [sorted({1, 2, numbers - 1, *random.integers(0, numbers, 60).tolist()}) for _ in range(80)]


def test_pairs_within_and_between_groups_of_terms(spark):
    rows = invented_rows(3 * cooccurrence.GROUP_TERMS)
    expected = Counter(pair for row in rows for pair in combinations(row, 2))
    terms = spark.createDataFrame([(i, t) for i, row in enumerate(rows) for t in row], "row_id long, tid long")
    found = {(r.x, r.y): r["rows"] for r in cooccurrence.frequent_pairs(terms, 2).collect()}
    assert found == {pair: n for pair, n in expected.items() if n >= 2}


def test_rows_sent_to_tiles_do_not_grow_with_pairs():
    batch = pa.RecordBatch.from_arrays([pa.array(invented_rows(2 * cooccurrence.GROUP_TERMS))], names=["tids"])
    assert sum(part.num_rows for part in cooccurrence.tile_parts([batch])) == 3
