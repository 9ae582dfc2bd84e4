"""Removing strings of 200 bytes that occur more than once in a corpus.

Equal strings share their smallest 50-byte gram by hash, so a text falls into
runs of string starts with one such gram, its anchor.

1. Anchors are counted over the corpus. An anchor found once has no repeats. If
   a run occurs more than once as a whole, every string in it repeats.
2. Runs that occur once may still share strings with other runs of their anchor.
   One run of each kind is cut out, and they meet in the task of their anchor,
   where a hash-compared suffix sort finds the strings that really repeat. Where
   an anchor has very many kinds of runs, they are cut into pieces first, which
   are settled in the same way. What is still too much for one sort is sorted in
   parts, whose distinct strings are then merged.
3. The bytes covered by repeated strings are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.storage import stored
from corpusflow.llm.suffixes import repeated_strings, string_hashes
from corpusflow.llm.words import U, mix, powers, prefix_hashes, text_blocks
from corpusflow.session import table_path

LENGTH, GRAM = 200, 50
#: Enough for any position in a text, which has less than 2 GiB.
PLACE_BITS = U(31)
#: Different runs of one anchor sorted together.
PART_RUNS = 512
#: String starts in a piece of a run, and pieces held at once.
PIECE, PIECE_ROWS = 16, 10_000
#: Bytes of runs sorted at once.
SORT_BYTES = 1 << 21


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    blocks = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, U)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchor_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``row, first start, starts, anchor, repeats itself`` of every run in a block of texts."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 5
    hashes, inverse = prefix_hashes(data), powers(len(data) + 1)[1]
    grams = mix((hashes[GRAM:] - hashes[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    # The low bits hold the position, so that equal grams rank from left to right. Their number is
    # fixed, for equal strings must choose the same gram in texts of any length.
    place = (U(1) << PLACE_BITS) - U(1)
    least = sliding_minimum((grams & ~place) | np.arange(len(grams), dtype=U), LENGTH - GRAM + 1)
    starts = np.arange(len(least))
    row = np.searchsorted(bounds, starts, "right") - 1
    starts = starts[starts + LENGTH <= bounds[row + 1]]
    at, row = (least[starts] & place).astype(np.int64), row[starts]
    value = grams[at]
    new = np.ones(len(starts), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return row[first], starts[first], last - first + 1, value[first].view(np.int64), at[first] != at[last]


def anchors(texts: DataFrame) -> DataFrame:
    """``key, first, n, anchor, content, loops`` for every run of every text with ``key`` and ``text``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for top, data, bounds in text_blocks(batch.column(1)):
                row, first, n, anchor, loops = anchor_runs(data, bounds)
                raw = memoryview(data)
                ends = (first + n - 1 + LENGTH).tolist()
                content = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[top + row], pa.int64()), pa.array(first - bounds[row], pa.int32()),
                    pa.array(n, pa.int32()), pa.array(anchor, pa.int64()),
                    pa.array(np.array(content, U).view(np.int64)), pa.array(loops.astype(bool)),
                ], names=["key", "first", "n", "anchor", "content", "loops"])

    return texts.select("key", "text").mapInArrow(
        run, "key long, first int, n int, anchor long, content long, loops boolean")


def settled(runs: DataFrame, *more: str) -> DataFrame:
    """``key, first, n, anchor, kinds, whole`` and ``more`` columns: what is known of each run before sorting.

    ``whole`` runs occur more than once. ``kinds`` is the number of different runs
    to sort for the anchor, given for the first run of each kind; 0 for the others
    and where no run of the anchor occurs only once.
    """
    kinds = runs.where("not whole").groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first")).alias("chosen"))
    anchors_left = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest"))
    kinds = kinds.join(anchors_left.where("fewest = 1"), "anchor", "left")
    chosen = F.col("chosen") == F.struct("key", "first")
    return runs.join(kinds, ["anchor", "content"], "left").select(
        "key", "first", "n", "anchor", F.coalesce(F.when(chosen, F.col("kinds")), F.lit(0)).alias("kinds"),
        (F.col("whole") | (F.col("copies") > 1)).alias("whole"), *more)


def cut_runs(texts: DataFrame) -> DataFrame:
    """``anchor, kinds, key, first, bytes`` of the runs in ``texts.runs`` that are to be sorted."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                found += [(r["anchor"], r["kinds"], key, r["first"], raw[r["first"]:r["first"] + r["n"] - 1 + LENGTH])
                          for r in runs if r["kinds"]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    names = ["anchor", "kinds", "key", "first", "bytes"]
    return texts.select("key", "text", "runs").mapInArrow(
        run, "anchor long, kinds long, key long, first long, bytes binary")


def pieces(runs: DataFrame) -> DataFrame:
    """Runs cut into pieces of up to ``PIECE`` starts, with an ``anchor`` of their own: the bytes all of them cover.

    Cuts lie at fixed distances from the anchor, so equal strings are in pieces
    with equal new anchors. These are far longer, and few unlike strings share one.
    No string repeats within a piece.
    """
    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for anchor, key, top, raw in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(raw, np.uint8)
                hashes, inverse = prefix_hashes(data), powers(len(data) + 1)[1]
                grams = mix((hashes[GRAM:] - hashes[:-GRAM]) * inverse[:len(data) - GRAM + 1])
                places = np.flatnonzero(grams.view(np.int64) == anchor)
                starts = np.arange(len(data) - LENGTH + 1)
                at = places[np.searchsorted(places, starts)]
                shared = at - (at - starts) // PIECE * PIECE
                first = np.flatnonzero(np.append(True, shared[1:] != shared[:-1]))
                ends = np.append(first[1:], len(starts)) - 1 + LENGTH
                for a, b, core in zip(first.tolist(), ends.tolist(), shared[first].tolist()):
                    core = raw[core:core + LENGTH - PIECE + 1]
                    found.append((key, top + a, b - a - LENGTH + 1, *(
                        xxhash.xxh3_64_intdigest(x) - 2**63 for x in (core, raw[a:b])), raw[a:b]))
                    if len(found) == PIECE_ROWS:
                        yield batch_of(found)
                        found = []
            if found:
                yield batch_of(found)

    names = ["key", "first", "n", "anchor", "content", "bytes"]
    return runs.select("anchor", "key", "first", "bytes").mapInArrow(
        run, "key long, first long, n long, anchor long, content long, bytes binary")


def sort_runs(runs: DataFrame) -> DataFrame:
    """Repeated strings among runs of equal anchor, from ``anchor, kinds, key, first, bytes``.

    Returns spans ``key, first, last`` of the starts of repeated strings. For
    anchors in several parts there are also rows with hashes ``h1, h2``: the
    part's distinct strings, with ``key`` and ``first`` if found once in it.
    """
    schema = "key long, first long, last long, h1 long, h2 long"

    def found_in(table: pa.Table) -> Iterator[pa.RecordBatch]:
        raw = table["bytes"].to_pylist()
        data = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.array([len(r) for r in raw])
        n = lengths - LENGTH + 1
        run = np.repeat(np.arange(len(raw)), n)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = inside + np.repeat(np.cumsum(lengths) - lengths, n)
        anchor, part, parts = (table[c].to_numpy() for c in ("anchor", "part", "parts"))
        group = mix(anchor.view(U) + mix(part.astype(U)))[run]
        classes = repeated_strings(data, at, group, LENGTH)
        key, start = table["key"].to_numpy()[run], table["first"].to_numpy()[run] + inside
        hit = np.flatnonzero(classes >= 0)
        if len(hit):
            new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(run[hit]) != 0)])
            a, b = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[a]), pa.array(start[a]), pa.array(start[b]), none, none],
                names=["key", "first", "last", "h1", "h2"])
        shared = np.flatnonzero(parts[run] > 1)
        if len(shared):
            once = classes[shared] < 0
            _, one_each = np.unique(classes[shared][~once], return_index=True)
            rows = np.concatenate([shared[once], shared[~once][one_each]])
            named = np.arange(len(rows)) < once.sum()
            yield pa.RecordBatch.from_arrays([
                pa.array(key[rows], mask=~named), pa.array(start[rows], mask=~named),
                pa.array(start[rows], mask=~named),
                *(pa.array(string_hashes(data, at[rows], LENGTH, seed).view(np.int64)) for seed in (101, 102)),
            ], names=["key", "first", "last", "h1", "h2"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) < SORT_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            anchor, part = table["anchor"].to_numpy(), table["part"].to_numpy()
            edges = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1
            sizes = np.cumsum([0, *(len(b.as_py()) for b in table["bytes"])])
            done = 0
            while len(edges := edges[edges > done]):
                full = edges[sizes[edges] - sizes[done] >= SORT_BYTES]
                end = int(full[0] if len(full) else edges[-1])
                yield from found_in(table.slice(done, end - done))
                done = end
            waiting = table.slice(done).combine_chunks().to_batches()
        if waiting:
            yield from found_in(pa.Table.from_batches(waiting))

    parts = F.ceil(F.col("kinds") / PART_RUNS)
    runs = runs.select("anchor", F.pmod(F.xxhash64("key", "first"), parts).alias("part"), parts.alias("parts"),
                       "key", "first", "bytes")
    ordered = runs.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return ordered.mapInArrow(run, schema)


def without_spans(texts: DataFrame) -> DataFrame:
    """``key, n_removed, n_spans, kept_text`` (as bytes) of texts with ``runs`` and sorted-out ``spans``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, runs, spans in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                found = [(r["first"], r["first"] + r["n"] - 1 + LENGTH) for r in runs if r["whole"]]
                found += [(s["first"], s["last"] + LENGTH) for s in spans or ()]
                kept, at, n_spans, removed = [], 0, 0, 0
                for a, b in sorted(found):
                    if a > at or not n_spans:
                        kept.append(raw[at:a])
                        n_spans += 1
                        at = a
                    if b > at:
                        removed += b - at
                        at = b
                rows.append((key, removed, n_spans, b"".join([*kept, raw[at:]])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = ["key", "n_removed", "n_spans", "kept_text"]
    return texts.select("key", "text", "runs", "spans").mapInArrow(
        run, "key long, n_removed long, n_spans long, kept_text binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``key, n_removed, n_spans, kept_text`` of the documents that lose bytes or might have.

    ``docs`` has ``key`` and ``text``; ``key`` must be equal only for rows with
    equal texts, which then count as two places. Documents missing from the
    result stay as they are: null, short and unrepeated ones.
    """
    runs = anchors(docs)
    seen = stored(runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("runs"), F.min("content").alias("least"), F.max("content").alias("most"),
        F.max("loops").alias("loops")).where("runs > 1 or loops").selectExpr(
        "anchor", "runs > 1 and least = most as whole"), "repeated-anchors")
    found = settled(stored(runs.drop("loops").join(seen, "anchor"), "repeated-runs")).groupBy("key").agg(
        F.collect_set(F.struct("first", "n", "anchor", "kinds", "whole")).alias("runs"))
    texts = stored(docs.select("key", "text").join(found, "key"), "repeated-texts")
    cut = stored(cut_runs(texts.where(F.exists("runs", lambda r: r["kinds"] > 0))), "cut-runs")
    crowded = F.col("kinds") > PART_RUNS
    finer = stored(settled(stored(pieces(cut.where(crowded)).withColumn("whole", F.lit(False)), "pieces"), "bytes")
                   .where("whole or kinds > 1"), "settled-pieces")
    result = stored(sort_runs(cut.where(~crowded).unionByName(finer.where("kinds > 1").select(cut.columns))),
                    "repeated-strings")
    merged = result.where("h1 is not null").groupBy("h1", "h2").agg(
        F.count(F.lit(1)).alias("parts"), F.collect_list(F.struct("key", "first", "last")).alias("places"))
    merged = merged.where("parts > 1").select(F.inline("places")).where("key is not null")
    whole = finer.where("whole").selectExpr("key", "first", "first + n - 1 as last")
    spans = result.where("h1 is null").select("key", "first", "last").union(merged).union(whole).groupBy("key").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    return without_spans(texts.dropDuplicates(["key"]).join(spans, "key", "left"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its length in bytes, the bytes and runs removed, and the digest of what is left."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    changed = remove_repeats(docs).select("key", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("digest"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", "key", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_digest"))
    return whole.join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("digest", "whole_digest").alias("kept_sha256"))
