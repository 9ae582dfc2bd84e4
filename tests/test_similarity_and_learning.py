"""Similarity search, near duplicates, the newsgroup classifier and clustering."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from corpusflow.operators import learning
from corpusflow.plans import articles
from corpusflow.sources.tables import stored


def _base(data_root, scale):
    base = f"{data_root}/{scale}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} is not present")
    return base


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_articles_against_all_pairs(spark, data_root, scale):
    base = _base(data_root, scale)
    listed = articles.similar_articles_approx(spark, base).collect()
    _, cosines = duckdb_rows(base, articles.ARTICLE_COSINES_SQL)
    true = {(r, n): c for r, n, c in cosines}
    by_row = defaultdict(list)
    for row in listed:
        assert row.neighbour_id != row.row_id
        assert row.cosine == pytest.approx(true[(row.row_id, row.neighbour_id)], abs=1e-9)
        assert row.cosine >= 0.5 - 1e-12
        by_row[row.row_id].append(row)
    for rows in by_row.values():
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        assert len({r.neighbour_id for r in rows}) == len(rows)
        ordered = sorted(rows, key=lambda r: r.rank)
        assert all(a.cosine >= b.cosine - 1e-12 for a, b in zip(ordered, ordered[1:]))
    best = defaultdict(list)
    for (r, n), c in true.items():
        best[r].append(c)
    for r, values in best.items():
        expected = sorted((c for c in values if c >= 0.5), reverse=True)[:5]
        got = sorted((x.cosine for x in by_row.get(r, [])), reverse=True)
        assert got == pytest.approx(expected, abs=1e-9), r


def test_group_classifier_accuracy_and_saved_model(spark, data_root, scratch):
    base = _base(data_root, "sf0.01")
    model_dir = f"{scratch}/model"
    run = learning.train_group_classifier(articles._records(spark, base), model_dir)
    assert run.accuracy >= 0.9
    assert os.path.isdir(model_dir)
    predictions = run.predictions
    assert predictions.columns == ["row_id", "predicted_group", "confidence", "is_training"]
    with_terms = (articles._records(spark, base)
                  .where(F.regexp_like(F.coalesce("text", F.lit("")), F.lit("[A-Za-z0-9]{3}"))).count())
    assert predictions.count() == with_terms
    bad = predictions.where((F.col("confidence") < 0) | (F.col("confidence") > 1)
                            | F.col("predicted_group").isNull()).count()
    assert bad == 0


def test_article_clusters_cover_rows_with_terms(spark, data_root):
    base = _base(data_root, "odd")
    clusters = articles.article_clusters(spark, base, k=5)
    rows = clusters.collect()
    assert len({r.row_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(5))
    assert len(rows) == articles.doc_lengths(spark, base).where("total > 0").count()


def test_clustering_hashes_terms_once(spark, monkeypatch):
    # Made-up rows; all steps of the fit start from what is stored here.
    kept = []
    monkeypatch.setattr(learning, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    texts = ["apple pear plum", "apple pear fig", "iron zinc lead", "iron zinc tin", "", None, "a b"]
    rows = spark.createDataFrame([(i, "n", t) for i, t in enumerate(texts)], "row_id long, docName string, text string")
    found = {r.row_id: r.cluster for r in learning.cluster_articles(rows, k=2).collect()}
    assert set(found) == {0, 1, 2, 3}
    assert [df.columns for df in kept] == [["row_id", "docName", "tf", "has_terms"]]
