"""The stages from documents to shards, each on a few rows and all together."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, wanted string"


def prose(seed, words=120):
    """Words made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture()
def tables(spark, tmp_path):
    items = [(0, "the"), (1, prose(900, 20)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "x", "y") for i, t in texts], COLUMNS)


def ids(docs):
    assert ",".join(docs.columns[:7]) == "doc_id,text,lang,source,n_chars,id,wanted"
    return sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))


def test_quality_rules_drop_short_and_repetitive_texts(spark, tables):
    texts = [(1, prose(1)), (2, "too short"), (3, "again and " * 60), (4, None), (5, ""), (None, prose(5)), (1, prose(1))]
    assert ids(pipeline.keep_good_quality(spark, documents(spark, texts), tables)) == [1, 1, None]


def test_one_document_of_each_group_stays(spark, tables):
    texts = [(3, prose(1)), (1, prose(1) + " end"), (2, prose(2)), (9, None), (8, None)]
    assert ids(pipeline.drop_near_duplicates(spark, documents(spark, texts), tables)) == [1, 2, 8, 9]


def test_only_benchmark_items_of_some_length_condemn_a_document(spark, tables):
    texts = [(1, "the " + prose(1)), (2, prose(2) + " " + prose(900, 20) + " " + prose(3)), (3, None)]
    assert ids(pipeline.drop_benchmark_leaks(spark, documents(spark, texts), tables)) == [1, 3]


def test_mixing_keeps_most_documents_and_shards_are_even(spark, tables):
    docs = documents(spark, [(i, prose(i)) for i in range(200)])
    mixed = ids(pipeline.mix_sources(spark, docs, tables))
    assert 170 <= len(mixed) < 200
    rows = pipeline.shard(spark, docs, tables).collect()
    sizes = [sum(r.shard == s for r in rows) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1 and len({(r.shard, r.slot) for r in rows}) == 200


def test_all_stages(spark, tables):
    good = [(i, prose(i)) for i in range(60)]
    texts = good + [(100, prose(7)), (101, "short"), (102, prose(50) + " " + prose(900, 20))]
    documents(spark, texts).write.parquet(f"{tables}/documents.parquet")
    kept = ids(pipeline.run(spark, tables))
    assert set(kept) <= set(range(60)) and len(kept) >= 50


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_empty_tables(spark, tables, name, stage):
    assert stage(spark, documents(spark, [(1, "a")]).limit(0), tables).count() == 0
