"""Benchmark decontamination: short test items inside documents of any length.

An item counts as leaked if a document holds at least 0.8 of its five-word
shingles. An item of fewer words leaks into every document that holds its words
in a row: it is searched as one shingle of its own length. Items are partitioned
by size. Each keeps its ``SKETCH`` smallest
shingle hashes (its MinHash sketch), and the largest of these bounds what the
partition needs: documents are searched only for their shingles below it.
A document's own share of small hashes grows with its length, so long ones
lose nothing. Every hit is then verified on the item's full shingle set.

Items are searched in blocks of bounded size, documents stay where they are
read, and only ``document, item`` hits leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.words import shingle_sets, text_blocks, word_hashes
from corpusflow.session import table_path

SHINGLE = 5
SKETCH = 8
MIN_CONTAINMENT = 0.8
#: UTF-8 bytes of benchmark text searched at once.
BLOCK_TEXT = 32 << 20


class ItemIndex:
    """Sketches and full shingle sets of items whose shingles have the same length."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        sizes = np.array([len(s) for s in sets], np.int64)
        self.partitions = []
        for power in np.unique(np.frexp(sizes[sizes > 0])[1]):
            members = np.flatnonzero((sizes > 0) & (np.frexp(sizes)[1] == power))
            hashes = np.concatenate([sets[i][:SKETCH] for i in members])
            owners = np.concatenate([np.full(min(SKETCH, sizes[i]), i) for i in members])
            order = np.argsort(hashes, kind="stable")
            self.partitions.append((hashes[order], owners[order]))

    def hits(self, document: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``item, shared shingles, item's shingles`` for every item leaked into a sorted set."""
        candidates = set()
        for hashes, owners in self.partitions:
            small = document[:np.searchsorted(document, hashes[-1], "right")]
            if len(small) > len(hashes):
                at = np.searchsorted(small, hashes)
                found = small[np.minimum(at, len(small) - 1)] == hashes
                candidates.update(owners[found].tolist())
            elif len(small):
                left, right = np.searchsorted(hashes, small), np.searchsorted(hashes, small, "right")
                for a, b in zip(left[left < right], right[left < right]):
                    candidates.update(owners[a:b].tolist())
        for i in candidates:
            at = np.minimum(np.searchsorted(document, self.sets[i]), len(document) - 1)
            shared = int(np.count_nonzero(document[at] == self.sets[i]))
            if shared >= MIN_CONTAINMENT * len(self.sets[i]):
                yield int(self.ids[i]), shared, len(self.sets[i])


def index_items(ids: np.ndarray, texts: pa.Array) -> dict[int, ItemIndex]:
    """Words in a shingle -> index over the items searched by such shingles; wordless ones are left out."""
    counts = [np.bincount(word_hashes(data, bounds)[0], minlength=len(bounds) - 1)
              for _, data, bounds in text_blocks(texts)]
    words = np.minimum(np.concatenate([np.empty(0, np.int64), *counts]), SHINGLE)
    return {int(k): ItemIndex(ids[words == k], [
        s for _, sets in shingle_sets(texts.filter(pa.array(words == k)), int(k)) for s in sets])
        for k in np.unique(words[words > 0])}


def item_blocks(items: DataFrame) -> Iterator[dict[int, ItemIndex]]:
    """Indexes over all items with ``item_id`` and ``text``, each for about ``BLOCK_TEXT`` bytes."""
    rows = items.where("item_id is not null").select("item_id", "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // BLOCK_TEXT)
    for block in range(n_blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        yield index_items(part["item_id"].to_numpy(), part["text"].combine_chunks())


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, shared, item_shingles`` for every document holding an item.

    Null or wordless texts hold nothing, and wordless items are nowhere. Items
    of fewer than five words count as one shingle. Repeated rows give repeated
    hits.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, shared long, item_shingles long"
    found = spark.createDataFrame([], schema)
    for index in item_blocks(items):
        held = spark.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, hits = batch.column(0).to_pylist(), []
                for length, items in held.value.items():
                    for first, sets in shingle_sets(batch.column(1), length):
                        for i, shingles in enumerate(sets, first):
                            if len(shingles):
                                hits += [(ids[i], *hit) for hit in items.hits(shingles)]
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*hits)],
                        names=["doc_id", "item_id", "shared", "item_shingles"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the shingles they share."""
    return leaks(spark.read.parquet(table_path(base_dir, "documents")),
                 spark.read.parquet(table_path(base_dir, "benchmark")))
