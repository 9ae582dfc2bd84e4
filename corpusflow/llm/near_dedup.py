"""Near-duplicate documents by SetSketch registers, verified on full texts.

A text is the set of its distinct word shingles. Its sketch holds, for each of
``REGISTERS`` registers, the smallest of the shingles' random exponential
values on a logarithmic scale. Equal registers are about as likely as the sets
are similar, and registers of a union are the larger ones of its parts.

1. Texts with equal sets become one.
2. Bands of registers put similar texts into buckets, side by side. Each text is
   paired with the first of its buckets and with its neighbours there.
3. A pair stays if its most likely similarity, given both set sizes and how the
   registers compare, comes near the threshold.
4. Pairs are verified on their full shingle sets: first the best pair that each
   text has with the first of a bucket. Only pairs that still join different
   components are looked at after that.
5. Texts with more partners in a bucket than step 2 compares are searched by
   their rarest shared shingles, which finds every link left between components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.components import components
from corpusflow.llm.storage import stored
from corpusflow.llm.words import U, mix, shingle_sets
from corpusflow.session import table_path

#: 24 bands of 5: a pair at similarity 0.85 shares none with probability 8e-7, at 0.8 with 7e-5.
BANDS, BAND_SIZE = 24, 5
REGISTERS = BANDS * BAND_SIZE
#: Ratio of neighbouring register values.
STEP = 1.02
TOP = 2000
#: Neighbours compared on either side within a band's bucket, where texts are ordered by their other registers.
REACH = 4
#: How far below the threshold an estimate may lie, about four standard errors.
MARGIN = 0.14
GRID = 101


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers (int16, one row per set) of sets of hashes; an empty set has zeros.

    Each hash has a random series of rising values, each with a register: a
    Poisson process, which leaves every register an exponential minimum. Only
    values up to a limit are made, since larger ones hardly ever are minima; a
    set with a register left open is done again with a doubled limit.
    """
    sizes = np.array([len(s) for s in sets])
    least = np.full((len(sets), REGISTERS), np.inf)
    limits = (np.log(REGISTERS) + 4) / np.maximum(sizes, 1)
    todo = np.flatnonzero(sizes)
    while len(todo):
        owner = np.repeat(todo, sizes[todo])
        seed = np.concatenate([sets[i] for i in todo])
        value = np.zeros(len(seed))
        while len(seed):
            seed = mix(seed + U(0xD1B54A32D192ED03))
            value = value - np.log(((seed >> U(11)).astype(float) + 1) / 2.0**53) / REGISTERS
            near = value <= limits[owner]
            seed, value, owner = seed[near], value[near], owner[near]
            register = (mix(seed ^ U(0x2545F4914F6CDD1D)) % U(REGISTERS)).astype(np.int64)
            np.minimum.at(least.reshape(-1), owner * REGISTERS + register, value)
        todo = todo[np.isinf(least[todo]).any(1)]
        limits[todo] *= 2
        least[todo] = np.inf
    with np.errstate(divide="ignore"):
        levels = np.floor(TOP / 4 - np.log(least) / np.log(STEP))
    return np.where(np.isinf(least), 0, np.clip(levels, 1, TOP)).astype(np.int16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs, given their registers and sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    j = np.linspace(0, 1, GRID)[None, :] * most

    def wins(share: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-share * (STEP - 1) / STEP) / np.log(STEP), 1e-9, 1)

    more_a, more_b = wins(np.maximum(u - (1 - u) * j, 0)), wins(np.maximum(1 - u - u * j, 0))
    equal = np.clip(1 - more_a - more_b, 1e-9, 1)
    fit = above * np.log(more_a) + below * np.log(more_b) + (a.shape[1] - above - below) * np.log(equal)
    return j[np.arange(len(j)), fit.argmax(1)]


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, registers`` of every document; equal sets have equal keys."""
    schema = "doc_id long, n_shingles long, set_key binary, registers binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), shingle):
                keys = [b"".join(x.tobytes() for x in (s.sum(dtype=U), np.bitwise_xor.reduce(mix(s)))) if len(s)
                        else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()), pa.array([r.tobytes() for r in sketch(sets)], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def band_keys(sets: DataFrame) -> DataFrame:
    """``bucket, near, id, component``: one row per set and band; ``near`` orders a bucket by the next bands."""
    schema = "bucket long, near binary, id long, component long"
    width = BAND_SIZE * 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int16).reshape(len(ids), BANDS, BAND_SIZE)
            for band in range(BANDS):
                bucket = np.full(len(ids), mix(np.array([band], U))[0])
                for i in range(BAND_SIZE):
                    bucket = mix(bucket + rows[:, band, i].astype(U))
                after = np.ascontiguousarray(np.roll(rows, -band - 1, 1)[:, :2]).reshape(len(ids), -1)
                raw = after.astype(">i2").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket.view(np.int64)),
                    pa.array([raw[i:i + 2 * width] for i in range(0, len(raw), 2 * width)], pa.binary()),
                    pa.array(ids), batch.column(2)], names=["bucket", "near", "id", "component"])

    return sets.select("id", "registers", "component").mapInArrow(run, schema)


def neighbours(keys: DataFrame, reach: int) -> DataFrame:
    """``a, b``: ids at most ``reach`` rows apart in a bucket, and each id with its bucket's first.

    Ids of one component are not paired. An id with partners further away also has
    a row without ``b``. Buckets are streamed in order; a task holds a few batches,
    never a bucket.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, ids, groups, leader, led_group = *(np.empty(0, np.int64),) * 3, 0, 0
        for batch in batches:
            new_buckets, new_ids, new_groups = (batch.column(i).to_numpy() for i in (0, 2, 3))
            before = np.concatenate([buckets[-1:] if len(buckets) else ~new_buckets[:1], new_buckets[:-1]])
            starts = np.maximum.accumulate(np.where(new_buckets != before, np.arange(len(new_ids)), -1))
            leaders = np.where(starts >= 0, new_ids[starts], leader)
            leader_groups = np.where(starts >= 0, new_groups[starts], led_group)
            led = leader_groups != new_groups
            found, far, kept = [np.stack([leaders[led], new_ids[led]])], np.empty(0, np.int64), len(ids)
            leader, led_group = leaders[-1], leader_groups[-1]
            buckets, ids, groups = (np.concatenate(x) for x in ((buckets, new_buckets), (ids, new_ids), (groups, new_groups)))
            for step in range(1, reach + 2):
                late = np.arange(max(kept, step), len(ids))
                late = late[buckets[late] == buckets[late - step]]
                if step > reach:
                    far = np.unique([ids[late - step], ids[late]])
                late = late[groups[late] != groups[late - step]]
                if step <= reach:
                    found.append(np.stack([ids[late - step], ids[late]]))
            pairs = np.unique(np.sort(np.concatenate(found, 1), 0), axis=1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([pairs[0], far])),
                pa.concat_arrays([pa.array(pairs[1]), pa.nulls(len(far), pa.int64())])], names=["a", "b"])
            buckets, ids, groups = (x[-reach - 1:] for x in (buckets, ids, groups))

    return keys.repartition("bucket").sortWithinPartitions("bucket", "near", "id").mapInArrow(run, "a long, b long")


def likely_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``a, b, estimate`` of the pairs whose registers suggest similar sets."""
    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        def registers(column: pd.Series) -> np.ndarray:
            return np.frombuffer(b"".join(column), np.int16).reshape(len(column), REGISTERS)
        parts = [likely_similarity(*x) for x in zip(*(
            np.array_split(c, -(-len(a) // 2000)) for c in (registers(a), registers(b), size_a.to_numpy(),
                                                           size_b.to_numpy())))]
        return pd.Series(np.concatenate(parts))

    def side(name: str) -> DataFrame:
        return sets.selectExpr(f"id as {name}", f"registers as r_{name}", f"n_shingles as n_{name}")

    similar_size = F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b")
    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(similar_size)
    scored = joined.select("a", "b", estimate("r_a", "r_b", "n_a", "n_b").alias("estimate"))
    return scored.where(F.col("estimate") >= threshold - MARGIN)


def overlapping(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``a, b``: every pair of different components that may be ``percent`` % similar.

    ``texts`` has ``id, component, text``. Only shingles found in several
    components can be shared by such a pair. With a text's rarest first, ``left``
    counts a shingle and those after it. A pair's first shared shingle must leave
    both texts enough for the overlap that their sizes ask for. So few common
    shingles are looked at, and the texts of a shingle's largest component are
    never paired with each other.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(2), shingle):
                sizes = np.array([len(s) for s in sets])
                rows = pa.array(np.repeat(np.arange(first, first + len(sets)), sizes))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.repeat(sizes, sizes)),
                    pa.array(np.concatenate(sets).view(np.int64))], names=["id", "component", "n", "hash"])

    found = stored(texts.select("id", "component", "text").mapInArrow(
        run, "id long, component long, n long, hash long"), "crowded-shingles")
    spread = found.groupBy("hash").agg(F.count(F.lit(1)).alias("texts"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("low < high")
    common_first = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("hash"))
    rare = stored(found.join(spread.select("hash", "texts"), "hash")
                  .withColumn("left", F.row_number().over(common_first))
                  .where(F.col("left") * 100 >= F.col("n") * percent).drop("texts"), "rare-shingles")
    largest = (rare.groupBy("hash", "component").count().groupBy("hash")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                    F.count(F.lit(1)).alias("components")).where("components > 1").drop("components"))
    a, b = rare.join(largest, "hash").where("component <> largest").alias("a"), rare.alias("b")
    enough = F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    pairs = a.join(b, (F.col("a.hash") == F.col("b.hash")) & (F.col("a.component") != F.col("b.component")) & enough)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def verified(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``a, b`` pairs whose shingle sets really are ``percent`` % similar or more."""
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def sets(column: pd.Series) -> Iterator[np.ndarray]:
            return (s for _, found in shingle_sets(pa.array(column, pa.large_string()), shingle) for s in found)
        results = []
        for x, y in zip(sets(a), sets(b)):
            at = np.minimum(np.searchsorted(x, y), len(x) - 1)
            shared = int(np.count_nonzero(x[at] == y))
            results.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(results, dtype=bool)

    joined = (pairs.select("a", "b").join(texts.selectExpr("id as a", "text as text_a"), "a")
              .join(texts.selectExpr("id as b", "text as text_b"), "b"))
    return joined.where(similar("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for documents with ``doc_id`` and ``text``.

    Documents are linked if their shingle sets share at least ``percent`` % of
    their union; ``component_id`` is the smallest ``doc_id`` reachable over
    links, and that document is ``kept``. Null and wordless texts have no
    shingles and no links. Rows that repeat a ``doc_id`` count as one document
    if their texts are equal. A null ``doc_id`` takes no part in links and is kept.
    """
    rows = stored(sketches(docs, shingle), "sketches")
    sets = stored(rows.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "shingle-sets")
    documents = docs.selectExpr("doc_id as id", "text")

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = pairs.selectExpr("a as id").union(pairs.selectExpr("b as id")).distinct()
        texts = stored(documents.join(wanted, "id").dropDuplicates(["id"]), "pair-texts")
        return stored(verified(pairs, texts, shingle, percent), "links")

    def likely_neighbours(near: DataFrame) -> DataFrame:
        return likely_pairs(near.where("b is not null"), sets, percent / 100)

    alone = sets.withColumn("component", F.col("id"))
    likely = likely_neighbours(neighbours(band_keys(alone), 0).distinct())
    likely = stored(likely, "likely-pairs")
    ends = likely.selectExpr("a as id", "*").union(likely.selectExpr("b as id", "*"))
    best = ends.groupBy("id").agg(F.max_by(F.struct("a", "b"), F.struct("estimate", "a", "b")).alias("p"))
    found = stored(components(linked(best.select("p.*").distinct())), "components")

    def stars(known: DataFrame) -> DataFrame:
        """Components as edges to their smallest ids, which stand for all links so far."""
        return known.selectExpr("id as a", "component_id as b")

    def component(ids: DataFrame, column: str) -> DataFrame:
        """``ids`` with the component so far of the id in ``column``."""
        known = found.selectExpr(f"id as {column}", f"component_id as of_{column}")
        return ids.join(known, column, "left").withColumn(f"of_{column}", F.coalesce(f"of_{column}", column))

    grouped = component(sets.select("id", "registers"), "id").withColumnRenamed("of_id", "component")
    near = stored(neighbours(band_keys(grouped), REACH).distinct(), "neighbours")
    found = stored(components(stars(found).union(linked(stored(likely_neighbours(near), "open-pairs")))), "components")
    crowded = component(near.where("b is null").selectExpr("a as id"), "id").withColumnRenamed("of_id", "component")
    texts = documents.join(crowded, "id").dropDuplicates(["id"])
    found = components(stars(found).union(linked(stored(overlapping(texts, shingle, percent), "open-pairs"))))

    by_set = sets.join(found, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    whole = rows.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return whole.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")), shingle=3, percent=85)
