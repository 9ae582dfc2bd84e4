"""Learning on article terms with Spark MLlib: newsgroup prediction and
clustering. Features are hashed terms of each export row, so no vocabulary
ever has to be gathered in one place."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (IDF, HashingTF, IndexToString, Normalizer, StringIndexer,
                                UnivariateFeatureSelector)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import group_of_name, terms
from corpusflow.sources.tables import stored

log = logging.getLogger(__name__)

NUM_FEATURES = 1 << 18
# Term-presence buckets for the classifier and the chi-square p-value below
# which a bucket counts as telling groups apart.
CLASSIFIER_FEATURES = 1 << 16
SELECTION_P_VALUE = 1e-10
FEW_ROWS_FEATURES = 1000


def labelled_rows(rows: DataFrame) -> DataFrame:
    """Rows with at least one term: row_id, docName, terms, group_name,
    is_training (labelled and even row_id), is_evaluation (labelled, odd)."""
    with_terms = (rows.select("row_id", "docName", terms("text").alias("terms"))
                  .where(F.size("terms") > 0)
                  .withColumn("group_name", group_of_name("docName")))
    labelled = F.col("group_name").isNotNull()
    return (with_terms
            .withColumn("is_training", labelled & (F.pmod("row_id", F.lit(2)) == 0))
            .withColumn("is_evaluation", labelled & (F.pmod("row_id", F.lit(2)) == 1)))


@dataclass
class ClassifierRun:
    model: PipelineModel
    predictions: DataFrame
    accuracy: float
    model_dir: str | None


def train_group_classifier(rows: DataFrame, model_dir: str | None = None,
                           smoothing: float = 1.0) -> ClassifierRun:
    """Fit a naive Bayes newsgroup model on the training rows, predict every row.

    Features are hashed term presence. A chi-square test against the labels
    keeps only buckets whose p-value is below ``SELECTION_P_VALUE``: group
    names and group vocabulary survive, while the long tail of one-off
    words, which would otherwise drown the few telling terms of a long
    article, is dropped. A p-value threshold, unlike a fixed feature count,
    keeps more features as the training data grows.

    ``predictions`` has row_id, predicted_group, confidence (the winning
    class probability) and is_training. Accuracy is measured on the
    evaluation rows. The fitted pipeline is saved to ``model_dir`` if given.
    """
    data = stored(labelled_rows(rows), "labelled-rows")  # every step of the fit reads the terms again
    train = data.where("is_training")

    def pipeline(mode: str, threshold: float) -> Pipeline:
        return Pipeline(stages=[
            StringIndexer(inputCol="group_name", outputCol="label", handleInvalid="keep"),
            HashingTF(inputCol="terms", outputCol="presence", numFeatures=CLASSIFIER_FEATURES, binary=True),
            UnivariateFeatureSelector(featuresCol="presence", outputCol="features", labelCol="label",
                                      selectionMode=mode)
            .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(threshold),
        ])

    features = pipeline("fpr", SELECTION_P_VALUE).fit(train)
    if not features.stages[-1].selectedFeatures:
        # Too few rows for any bucket to pass: take the best ones.
        features = pipeline("numTopFeatures", FEW_ROWS_FEATURES).fit(train)
    bayes = NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label")
    model = PipelineModel([*features.stages, bayes.fit(features.transform(train))])
    labels = model.stages[0].labels
    scored = PipelineModel(model.stages[1:]).transform(data)
    named = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=labels).transform(scored)
    predictions = named.select(
        "row_id", "predicted_group",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "is_training", "is_evaluation", "group_name")
    accuracy = evaluation_accuracy(predictions)
    log.warning("group classifier accuracy on evaluation rows: %.4f", accuracy)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return ClassifierRun(model, predictions.select("row_id", "predicted_group", "confidence", "is_training"),
                         accuracy, model_dir)


def evaluation_accuracy(predictions: DataFrame) -> float:
    row = (predictions.where("is_evaluation")
           .agg(F.avg((F.col("predicted_group") == F.col("group_name")).cast("double")).alias("a"))
           .first())
    return float(row["a"]) if row and row["a"] is not None else float("nan")


def cluster_articles(rows: DataFrame, k: int = 20, max_iter: int = 1000, seed: int = 7,
                     tol: float = 1e-6) -> DataFrame:
    """K-means over unit-length TF-IDF vectors, iterated until centres settle.

    Each iteration is one distributed pass (assign rows, average them per
    cluster); it stops when no centre moves more than ``tol`` and fails if
    that takes more than ``max_iter`` passes. Returns row_id, docName and cluster.
    """
    hashed = HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES).transform(
        rows.select("row_id", "docName", terms("text").alias("terms")))
    # Every step of the fit reads the vectors again. A filter before this would cut the texts into terms twice.
    data = stored(hashed.select("row_id", "docName", "tf", (F.size("terms") > 0).alias("has_terms")),
                  "article-vectors").where("has_terms")
    pipeline = Pipeline(stages=[
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features",
               predictionCol="cluster"),
    ])
    model = pipeline.fit(data)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"clusters have not settled after {max_iter} passes")
    log.info("k-means finished after %d iterations", model.stages[-1].summary.numIter)
    return model.transform(data).select("row_id", "docName", F.col("cluster").cast("int").alias("cluster"))
