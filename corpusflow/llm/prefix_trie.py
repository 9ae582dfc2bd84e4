"""A prefix tree of conversations that begin with the turns of another one.

A rebuilt conversation is the head of its base conversation followed by its own
turns after as many. No rebuilt text is ever written out:

1. A sequence of turns has a fingerprint, the sum of its turns' hashes times
   BASE**position modulo a prime. Fingerprints compose: that of head + rest is
   head + BASE**length(head) * rest. So running sums over the stored turns give
   the fingerprint of every prefix of every rebuilt conversation.
2. Equal prefixes are one node. Each member keeps a reference to the stored turn
   it ends with; nodes whose members refer to different turns are compared on
   these turns' texts and on their parents. If any differ, all starts again with
   other hashes.
3. Sums over a node's subtree need no walk through the tree: each node counts
   for its smallest member only, and a subtree's members carry their counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from corpusflow.llm.storage import stored
from corpusflow.session import table_path

PRIME = (1 << 31) - 1
#: One base for each of the four parts of a fingerprint, 124 bits together.
BASES = (1103515245, 1664525011, 1140671485, 214013867)
#: Running sums are taken over so many turns at a time.
BLOCK = 1024
#: Member ids joined into one piece of text before a node's ids are hashed in order.
ID_BLOCK = 4096
NODE = ["depth", "f1", "f2"]


def running_sums(rows: DataFrame, group: str, order: list[Column], block: Column, sums: dict[str, Column]) -> DataFrame:
    """Add running sums over each group in ``order``, the row itself included.

    ``block`` must never fall along the order. A group is summed block by block
    in many tasks; only one row per block is then put in order.
    """
    rows = rows.withColumn("_block", block)
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(group, "_block").agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()]).select(
        group, "_block", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in sums])
    inside = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = rows.withColumns({n: F.sum(c).over(inside) for n, c in sums.items()})
    whole = own.join(carried, [group, "_block"])
    return whole.withColumns({n: F.col(n) + F.col(f"_{n}") for n in sums}).drop("_block", *[f"_{n}" for n in sums])


@F.pandas_udf(ArrayType(LongType()))
def powers(exponents: pd.Series) -> pd.Series:
    """Each base to the power of the exponent, which may be negative, modulo the prime."""
    left, base = exponents.to_numpy(np.int64) % (PRIME - 1), np.array(BASES, np.int64)
    result = np.ones((len(left), len(base)), np.int64)
    while left.any():
        result = np.where((left & 1)[:, None] == 1, result * base % PRIME, result)
        left, base = left >> 1, base * base % PRIME
    return pd.Series(list(result))


def turn_hashes(seed: int) -> list[Column]:
    """Four hashes of a turn's role and text below the prime."""
    a, b = F.xxhash64(F.lit(seed), "role", "text"), F.xxhash64(F.lit(seed), "text", F.lit(seed), "role")
    return [x.bitwiseAND(PRIME) % PRIME for h in (a, b) for x in (h, F.shiftrightunsigned(h, 32))]


def packed(parts: str) -> list[Column]:
    """The four parts of a fingerprint as two numbers."""
    return [F.shiftleft(F.col(parts)[i], 31).bitwiseOR(F.col(parts)[i + 1]) for i in (0, 2)]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, at, role, text``: the turns of each conversation numbered from 0."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    numbered = running_sums(turns, "conv_id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], block,
                            {"at": F.lit(1).cast("long")})
    return numbered.select("conv_id", (F.col("at") - 1).alias("at"), "role", "text")


def members(turns: DataFrame, base: Column, head: Column, seed: int) -> DataFrame:
    """Every rebuilt conversation with every depth: its node there, the node's parent and a turn to refer to.

    ``conv_id, depth, f1, f2, p1, p2, source, at, chars, ends``; ``ends`` is true
    at the depth where the conversation is complete.
    """
    hashed = turns.select("conv_id", "at", F.length("text").cast("long").alias("chars"), powers("at").alias("power"),
                          *[h.alias(f"h{i}") for i, h in enumerate(turn_hashes(seed))])
    terms = hashed.select("conv_id", "at", "chars", *[(F.col(f"h{i}") * F.col("power")[i] % PRIME).alias(f"h{i}")
                                                      for i in range(4)])
    sums = running_sums(terms, "conv_id", [F.col("at")], F.floor(F.col("at") / BLOCK),
                        {f"s{i}": F.col(f"h{i}") for i in range(4)})
    prefixes = stored(sums.select(
        "conv_id", "at", "chars", F.array(*[F.col(f"s{i}") % PRIME for i in range(4)]).alias("upto"),
        F.array(*[(F.col(f"s{i}") - F.col(f"h{i}")) % PRIME for i in range(4)]).alias("before")), "turn-prefixes")

    sizes = prefixes.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    plan = sizes.select("conv_id", "n", base.cast("long").alias("base_id"), head.cast("long").alias("head"))
    plan = plan.join(sizes.selectExpr("conv_id as base_id", "n as base_n"), "base_id", "left")
    plan = plan.withColumn("shared", F.least("head", F.coalesce("base_n", F.lit(0))))
    none = F.array(*[F.lit(0).cast("long")] * 4)
    for name, owner, length in (("joint", "base_id", "shared"), ("cut", "conv_id", "head")):
        last = prefixes.select(F.col("conv_id").alias(owner), (F.col("at") + 1).alias(length), F.col("upto").alias(name))
        plan = plan.join(last, [owner, length], "left").withColumn(name, F.coalesce(name, none))
    plan = stored(plan.withColumn("length", F.col("shared") + F.greatest(F.col("n") - F.col("head"), F.lit(0)))
                  .withColumn("moved", powers(F.col("shared") - F.col("head"))), "rebuilding-plan")

    def composed(rest: str) -> Column:
        return F.array(*[(F.col("joint")[i] + F.col("moved")[i] * ((F.col(rest)[i] - F.col("cut")[i] + PRIME) % PRIME))
                         % PRIME for i in range(4)])

    heads = (plan.select("conv_id", "head", "length", F.col("base_id").alias("source"))
             .join(prefixes.withColumnRenamed("conv_id", "source"), "source").where("at < head")
             .withColumn("depth", F.col("at") + 1))
    own = (plan.join(prefixes, "conv_id").where("at >= head").withColumn("source", F.col("conv_id"))
           .withColumn("depth", F.col("shared") + F.col("at") - F.col("head") + 1)
           .withColumn("upto", composed("upto")).withColumn("before", composed("before")))
    root = (plan.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"))
            .withColumns({"source": F.lit(None).cast("long"), "at": F.lit(None).cast("long"), "upto": none, "before": none}))
    columns = ["conv_id", "depth", "length", "source", "at", "chars", "upto", "before"]
    rows = reduce(DataFrame.unionByName, [part.select(columns) for part in (heads, own, root)])
    names = [c.alias(n) for c, n in zip(packed("upto") + packed("before"), ("f1", "f2", "p1", "p2"))]
    return rows.select("conv_id", "depth", *names, "source", "at", "chars", (F.col("depth") == F.col("length")).alias("ends"))


def differing(found: DataFrame, nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes that took in different prefixes: their parents or the turns they refer to are not the same."""
    doubtful = nodes.where("several").select(NODE)
    references = found.join(doubtful, NODE).select(*NODE, "source", "at").distinct()
    texts = references.join(turns.withColumnRenamed("conv_id", "source"), ["source", "at"])
    unlike = texts.groupBy(NODE).agg(*[(F.min(c) != F.max(c)).alias(c) for c in ("role", "text")]).where("role or text")
    return nodes.where("not one_parent").select(NODE).union(unlike.select(NODE))


def prefix_trie(conversations: DataFrame, base: Column, head: Column) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of all rebuilt conversations, and where each conversation ends.

    ``conversations`` has ``conv_id, turn, role, text``. ``base`` and ``head`` are
    columns made from ``conv_id``: a conversation begins with the first ``head``
    turns of conversation ``base`` (all if it has fewer, none if it is absent) and
    goes on with its own turns after its first ``head``.

    Nodes: ``depth, f1, f2`` identify a node; ``conv_id`` is its smallest member,
    ``parent_conv_id`` its parent's, null for the root; ``n_convs, n_children,
    n_leaves``; ``saved`` sums, over the subtree, each node's last text length
    times its members but one. Ends: ``depth, f1, f2, conv_id`` of every conversation.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own. Null roles and texts are empty. Rows without a
    ``conv_id`` are left out. An empty table has no nodes, not even a root.
    """
    turns = stored(ordered_turns(conversations), "turns")
    for seed in count():
        found = stored(members(turns, base, head, seed), "trie-members")
        same = [F.min(c).eqNullSafe(F.max(c)) for c in ("p1", "p2", "source", "at")]
        nodes = stored(found.groupBy(NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
            F.min("p1").alias("p1"), F.min("p2").alias("p2"), (same[0] & same[1]).alias("one_parent"),
            (~(same[2] & same[3])).alias("several")), "trie-nodes")
        if differing(found, nodes, turns).isEmpty():
            break

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"),
                                                F.col("p2").alias("f2")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]).select(
        *NODE, "p1", "p2", "conv_id", "n_convs", "n_children",
        ((F.col("n_convs") - 1) * F.col("chars")).alias("weight")), "trie-counts")
    carried = counted.groupBy("conv_id").agg(F.sum("weight").alias("total"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    below = found.join(carried, "conv_id").groupBy(NODE).agg(F.sum("total").alias("total"), F.sum("leaf").alias("n_leaves"))
    above = running_sums(counted, "conv_id", [F.col("depth")], F.floor(F.col("depth") / BLOCK), {"upto": F.col("weight")})
    whole = above.join(below, NODE).withColumn("saved", F.col("total") - F.col("upto") + F.col("weight"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    tree = whole.join(parents, ["depth", "p1", "p2"], "left")
    return (tree.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"),
            found.where("ends").select(*NODE, "conv_id"))


def hashed_ids(ends: DataFrame) -> DataFrame:
    """``depth, f1, f2, ends_sha256`` of each node where conversations end: their ids, ascending, with commas.

    Ids are joined to pieces of text in parallel; a node's pieces then stream
    through one hash in order, so no task holds a whole node.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(pa.array([v], pa.int64()) for v in node), pa.array([digest.hexdigest()])],
                                              names=[*NODE, "ends_sha256"])
        node, digest = None, hashlib.sha256()
        for batch in batches:
            for *key, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        yield result()
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
        if node:
            yield result()

    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(
        run, "depth long, f1 long, f2 long, ends_sha256 string")


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix tree of the conversations when each hundred of them share heads of up to five turns."""
    conv_id = F.col("conv_id")
    nodes, ends = prefix_trie(spark.read.parquet(table_path(base_dir, "conversations")), conv_id - conv_id % 100,
                              F.crc32(conv_id.cast("string")) % 6)
    return nodes.join(hashed_ids(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
