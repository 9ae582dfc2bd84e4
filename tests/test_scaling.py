"""Texts, names and hits of any number: which rows a job moves, sorts or reads again."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import learning
from corpusflow.plans import articles, exports
from corpusflow.streaming import jobs as streams

SCHEMA = "row_id BIGINT, _id STRING, docName STRING, text STRING"
# Articles made up for the test; four share a name and two have none.
ROWS = [(i, f"d{i}", name, f"the cat{i % 3} met some dog{i} and the bird") for i, name in enumerate(
    ["shared"] * 4 + [None] * 2 + ["a/1", "b/2"])]


@pytest.fixture()
def base(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{scratch}/articles.parquet")
    return scratch


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_crowded_names_are_put_together_from_pieces(spark, base, monkeypatch):
    def results():
        return [sorted(map(str, job(spark, base).collect())) for job in (
            articles.vectors_json, articles.vectors_text, articles.name_vectors)]
    whole = results()
    monkeypatch.setattr(articles, "CROWD_ROWS", 1)
    assert results() == whole and len(whole[0]) == 4
    assert all(json.loads(r.doc_json)["values"] for r in articles.vectors_json(spark, base).collect())


def test_postings_stay_where_their_texts_are(spark, base):
    assert "SortMergeJoin" not in plan(articles.article_scores(spark, base))


def test_live_vectors_are_built_where_their_texts_are(spark):
    live = spark.createDataFrame(ROWS, SCHEMA)
    assert "SortMergeJoin" not in plan(streams.live_vectors(live))


@pytest.mark.parametrize("learn", [learning.cluster_articles, learning.train_group_classifier])
def test_learning_reads_each_text_once(spark, learn):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    rows = spark.createDataFrame([(i, None, f"{'xy'[i // 2 % 2]}/{i}", f"cat dog{i} bird{i % 3}") for i in range(40)], SCHEMA)
    found = learn(rows.withColumn("text", counted.asNondeterministic()("text")))
    assert (found if learn is learning.cluster_articles else found.predictions).count() == 40
    assert read.value == 40


def test_only_long_vectors_are_numbered(spark, base, monkeypatch):
    numbered, number = [], exports.numbered_entries
    monkeypatch.setattr(exports, "numbered_entries", lambda scored: numbered.append(scored) or number(scored))
    found = exports.bucketed_write(spark, base, f"{base}/groups", part_entries=10).collect()
    assert {r.docName for r in numbered[0].select("docName").collect()} == {"shared", None}
    assert sorted(r.part for r in found if r.docName == "shared") == [0, 1, 2]
