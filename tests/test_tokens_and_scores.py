"""Golden cases for the tokenizers, the raw TF-IDF score and vector output."""

import json

import pytest
from pyspark.sql import functions as F

from corpusflow.functions import formats, text
from corpusflow.operators import tfidf
from corpusflow.plans.articles import render_text_lines

TOKEN_CASES = [
    ("The cat, the CAT!", ["The", "cat", "the", "CAT"], ["the", "cat", "the", "cat"]),
    ("snake_case is ok", ["snake_case", "is", "ok"], ["snake", "case"]),
    (" lead trail. ", ["lead", "trail"], ["lead", "trail"]),
    ("don't e-mail 3.14 2017", ["don", "t", "e", "mail", "3", "14", "2017"], ["don", "mail", "2017"]),
    ("café naïve Straße", ["caf", "na", "ve", "Stra", "e"], ["caf", "stra"]),
    ("Привет мир", [], []),
    ("Kelvin", ["elvin"], ["elvin"]),
    ("", [], []),
    (None, [], []),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKEN_CASES)], "id INT, text STRING")
    got = {r["id"]: (r["w"], r["t"]) for r in
           df.select("id", text.words("text").alias("w"), text.terms("text").alias("t")).collect()}
    for i, (_, words, terms) in enumerate(TOKEN_CASES):
        assert got[i] == (words, terms)


FOUR_DOCS = [
    (1, "a", "The cat, the CAT! dog"),
    (2, "b", "the dog_house is ok"),
    (3, "c", "the bird"),
    (4, "d", "a an of"),
]

EXPECTED_N4 = {
    ("a", "cat"): 1.6, ("a", "dog"): 0.4, ("a", "the"): 0.5333333333333333,
    ("b", "dog"): 0.6666666666666666, ("b", "house"): 1.3333333333333333, ("b", "the"): 0.4444444444444444,
    ("c", "bird"): 2.0, ("c", "the"): 0.6666666666666666,
}
EXPECTED_FIXED = {
    ("a", "cat"): 7531.200000000001, ("a", "dog"): 1882.8000000000002, ("a", "the"): 2510.4,
    ("b", "dog"): 3138.0, ("b", "house"): 6276.0, ("b", "the"): 2092.0,
    ("c", "bird"): 9414.0, ("c", "the"): 3138.0,
}


@pytest.fixture()
def four_docs(spark):
    return spark.createDataFrame(FOUR_DOCS, "row_id BIGINT, docName STRING, text STRING")


@pytest.mark.parametrize("bagger", [tfidf.term_bags, tfidf.term_bags_by_shuffle])
def test_scores_counted_and_fixed(four_docs, bagger):
    bags = bagger(four_docs, ["row_id", "docName"])
    counted = tfidf.scored_postings(bags, tfidf.counted_corpus_size(four_docs))
    fixed = tfidf.scored_postings(bags, 18828)
    got_n = {(r["docName"], r["term"]): r["score"] for r in counted.collect()}
    got_f = {(r["docName"], r["term"]): r["score"] for r in fixed.collect()}
    assert got_n == EXPECTED_N4
    assert got_f == EXPECTED_FIXED


def test_vector_text_and_json(four_docs):
    bags = tfidf.term_bags(four_docs, ["row_id", "docName"])
    scored = tfidf.scored_postings(bags, 4)
    lines = {r["docName"]: r["line"] for r in render_text_lines(scored).collect()}
    assert lines["c"] == "(c,[(bird,2.0),(the,0.6666666666666666)])"
    vec = tfidf.vectors(scored, ["docName"])
    docs = {r["docName"]: r["j"] for r in
            vec.select("docName", formats.vector_json("docName", "values").alias("j")).collect()}
    assert json.loads(docs["c"]) == {"docName": "c", "values": [
        {"string": "bird", "value": 2.0}, {"string": "the", "value": 0.6666666666666666}]}
    assert "d" not in lines


def test_shared_names_merge_but_count_per_record(spark):
    df = spark.createDataFrame([(1, "x", "cat dog"), (2, "x", "cat cat"), (3, "y", "dog")],
                               "row_id BIGINT, docName STRING, text STRING")
    scored = tfidf.scored_postings(tfidf.term_bags(df, ["row_id", "docName"]), tfidf.counted_corpus_size(df))
    lines = {r["docName"]: r["line"] for r in render_text_lines(scored).collect()}
    assert lines == {"x": "(x,[(cat,0.75),(cat,1.5),(dog,0.75)])", "y": "(y,[(dog,1.5)])"}


def test_null_name_prints_null_and_quotes_escape(spark):
    # Names made up for the test: a null name and one holding a quote.
    df = spark.createDataFrame([(1, None, "cat"), (2, 'say "hi"', "dog")],
                               "row_id BIGINT, docName STRING, text STRING")
    scored = tfidf.scored_postings(tfidf.term_bags(df, ["row_id", "docName"]), 2)
    lines = sorted(r["line"] for r in render_text_lines(scored).collect())
    assert lines == ['(null,[(cat,2.0)])', '(say "hi",[(dog,2.0)])']
    vec = tfidf.vectors(scored, ["docName"]).select(formats.vector_json("docName", "values").alias("j"))
    parsed = sorted((json.loads(r["j"])["docName"] for r in vec.collect()))
    assert parsed == ["null", 'say "hi"']


@pytest.mark.parametrize("value,expected", [
    (7531.200000000001, "7531.200000000001"), (5e-4, "5.0E-4"), (1e7, "1.0E7"), (2.0, "2.0"),
    (0.001, "0.001"), (1e23, "1.0E23"), (123456789.0, "1.23456789E8"), (4.9e-324, "4.9E-324"),
    (-2.5, "-2.5"), (0.0, "0.0")])
def test_java_double_string(value, expected):
    assert formats.java_double_string(value) == expected


def test_partitioning_does_not_change_scores(four_docs):
    one = tfidf.scored_postings(tfidf.term_bags(four_docs.coalesce(1), ["row_id", "docName"]), 4)
    many = tfidf.scored_postings(tfidf.term_bags(four_docs.repartition(7), ["row_id", "docName"]), 4)
    key = ["row_id", "term", "score"]
    assert sorted(one.select(key).collect()) == sorted(many.select(key).collect())


def test_copies_scale_scores(four_docs):
    """k copies leave counted scores unchanged and divide fixed ones by k."""
    k = 3
    copies = four_docs
    for i in range(1, k):
        copies = copies.unionByName(four_docs.withColumn("row_id", F.col("row_id") + 100 * i))
    base = tfidf.scored_postings(tfidf.term_bags(four_docs, ["row_id", "docName"]), 18828)
    big = tfidf.scored_postings(tfidf.term_bags(copies, ["row_id", "docName"]), 18828)
    counted = tfidf.scored_postings(tfidf.term_bags(copies, ["row_id", "docName"]),
                                    tfidf.counted_corpus_size(copies))
    b = {(r["row_id"], r["term"]): r["score"] for r in base.collect()}
    for r in big.where("row_id < 100").collect():
        assert r["score"] == pytest.approx(b[(r["row_id"], r["term"])] / k, rel=1e-12)
    for r in counted.where("row_id < 100").collect():
        assert r["score"] == pytest.approx(EXPECTED_N4[(r["docName"], r["term"])], rel=1e-12)


def test_usual_scores_are_written_without_taking_digits_apart(monkeypatch):
    values = [n * 18828 / total / df for n in (1, 2, 7) for total in (3, 90, 411) for df in (1, 6, 7000)]
    values += [0.001, 0.0012, 0.5, 0.002, 2.0, 2e6, 9999999.0, 1e7, 2e-3, 123456.789]
    composed, seen = formats._composed, []
    monkeypatch.setattr(formats, "_composed", lambda x: seen.append(x) or composed(x))
    assert [formats.java_double_string(x) for x in values] == [composed(x) for x in values]
    assert all(len(repr(x)) <= 6 or not 1e-3 <= x < 1e7 for x in seen)
