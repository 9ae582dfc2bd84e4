"""From raw documents to shards of training text, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents that go
on, with their columns as they were; the last one adds ``shard`` and ``slot``.
Rows that share a ``doc_id`` share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.decontaminate import leaks
from corpusflow.llm.mixing import length_domain, mix, word_count
from corpusflow.llm.near_dedup import near_duplicates
from corpusflow.llm.quality import judged
from corpusflow.llm.sharding import assign_shards
from corpusflow.llm.storage import stored
from corpusflow.session import table_path


#: Words that a benchmark item needs to condemn a document: shorter ones turn up in any text.
LEAST_ITEM_WORDS = 8


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``; null is an id like any other."""
    wanted = ids.select(F.col("doc_id").alias("id")).alias("wanted")
    return docs.alias("docs").join(wanted, F.col("docs.doc_id").eqNullSafe(F.col("wanted.id")), "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return only(docs, judged(docs, labels).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least ``LEAST_ITEM_WORDS`` words."""
    items = spark.read.parquet(table_path(base_dir, "benchmark")).where(word_count(F.col("text")) >= LEAST_ITEM_WORDS)
    return docs.join(leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Read nine tenths of all tokens once, holding back the largest sources."""
    mixed = mix(docs, word_count(F.col("text")), length_domain(F.col("text")), share=0.9)
    return only(docs, mixed.where("copies > 0"))


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Deal the documents out to 16 shards of equal row counts."""
    return assign_shards(docs, F.col("doc_id"), 16)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each starts from its predecessor's written result."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
