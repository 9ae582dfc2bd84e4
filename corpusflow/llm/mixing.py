"""Mixing sources to target weights by budgets on a domain-language-source tree.

Leaves are the sources of one language in one domain. Tokens are budgeted from
the root down by target weight. A node never gets more than its leaves can give
in the allowed epochs, so what one child cannot use goes to its siblings, and
only what a whole branch cannot use goes to the branch's own siblings. Each leaf
then reads its documents in a seeded order, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.storage import stored
from corpusflow.session import table_path

LEVELS = ("domain", "lang", "source")
#: Bits of a document's place in its epoch by which token counts are summed before the exact cut.
CELL_BITS = 12


def node_budgets(leaves: DataFrame, levels: Sequence[str], budget: float, epochs: int,
                 weights: Mapping[str, float], temper: float) -> DataFrame:
    """``leaves`` (``levels`` and ``tokens``) plus ``budget``, the tokens to draw from each.

    ``weights`` names nodes by their path, such as ``long/en``, and gives their
    weight among siblings. Others weigh their token count to the power ``temper``.
    """
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    parents = leaves.where("tokens > 0").agg(F.lit(float(budget)).alias("_given"))
    for depth in range(1, len(levels) + 1):
        above, path = list(levels[:depth - 1]), list(levels[:depth])
        nodes = leaves.where("tokens > 0").groupBy(*path).agg(F.sum("tokens").alias("_tokens"))
        weight = F.pow(F.col("_tokens").cast("double"), F.lit(temper))
        if table is not None:
            weight = F.coalesce(F.try_element_at(table, F.concat_ws("/", *path)), weight)
        nodes = nodes.select(*path, weight.alias("_weight"), (F.col("_tokens") * float(epochs)).alias("_most"))
        nodes = nodes.join(parents, above) if above else nodes.crossJoin(F.broadcast(parents))
        # Children that run dry first come first; the first one that does not sets the share of all others.
        by_need = Window.partitionBy(*above or [F.lit(0)]).orderBy(F.col("_most") / F.col("_weight"), *path)
        before = F.coalesce(F.sum("_most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_share", (F.col("_given") - before) / left)
        enough = F.when(F.col("_most") > F.col("_share") * F.col("_weight"), F.col("_share"))
        share = F.first(enough, ignorenulls=True).over(
            by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        given = F.least("_most", F.coalesce(share * F.col("_weight"), F.col("_most")))
        parents = nodes.select(*path, given.alias("_new")).withColumnRenamed("_new", "_given")
    return leaves.join(parents, list(levels), "left").withColumn(
        "budget", F.coalesce("_given", F.lit(0.0))).drop("_given")


def mix(docs: DataFrame, tokens: Column, domain: Column, share: float = 1.0, epochs: int = 1,
        weights: Mapping[str, float] | None = None, temper: float = 0.7, seed: int = 17) -> DataFrame:
    """``doc_id, domain, lang, source, tokens, copies``: how often each document is read.

    ``share`` is the budget as a part of all tokens. The document at the end of
    a leaf's budget is left out if it does not fit whole. Null names are nodes
    of their own. Documents without tokens are read with those next to them.
    """
    def name(column: Column) -> Column:
        return F.coalesce(column.cast("string"), F.lit("(none)"))

    rows = stored(docs.select("doc_id", name(domain).alias("domain"), name(F.col("lang")).alias("lang"),
                              name(F.col("source")).alias("source"), tokens.cast("long").alias("tokens")), "doc-tokens")
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    plan = node_budgets(leaves, LEVELS, total * share, epochs, weights or {}, temper)
    full = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 0.5) / F.col("tokens"))).otherwise(0)
    plan = stored(plan.select(*LEVELS, full.alias("full"), (F.col("budget") + 0.5 - full * F.col("tokens"))
                              .alias("rest")), "leaf-budgets")

    placed = rows.join(plan, list(LEVELS)).withColumn("at", F.xxhash64(F.lit(seed), "full", "doc_id"))
    placed = placed.withColumn("cell", F.shiftright("at", 64 - CELL_BITS))
    cells = placed.groupBy(*LEVELS, "cell").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    ahead = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("cell"))
    edge = cells.withColumn("ahead", ahead).where("ahead > rest").groupBy(*LEVELS).agg(
        F.min("cell").alias("cell"), F.min("ahead").alias("ahead"), F.min_by("n", "cell").alias("n"))
    inside = placed.join(edge, [*LEVELS, "cell"]).withColumn("upto", F.col("ahead") - F.col("n") + F.sum("tokens").over(
        Window.partitionBy(*LEVELS, "cell").orderBy("at")))
    cuts = inside.groupBy(*LEVELS).agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("at"))).alias("cut"), F.first("cell").alias("cut_cell"))
    taken = F.when((F.col("cell") < F.col("cut_cell")) | (F.col("at") <= F.col("cut")), 1).otherwise(0)
    return placed.join(cuts, list(LEVELS), "left").select(
        "doc_id", *LEVELS, "tokens", (F.col("full") + taken).cast("int").alias("copies"))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def length_domain(text: Column) -> Column:
    """``long`` or ``short``: whether a text has the length of an article."""
    return F.when(F.char_length(text) >= 2000, "long").otherwise("short")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is read when small sources are weighted up, within four epochs."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return mix(docs, word_count(F.col("text")), length_domain(F.col("text")), epochs=4)
