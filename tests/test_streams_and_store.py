"""Streams against their batch results, restarts, and the store connector."""

import json
import os
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from corpusflow.operators import tfidf
from corpusflow.plans import changes, textfiles
from corpusflow.streaming import jobs as streams
from corpusflow.streaming.common import folder_stream


def _base(data_root, scale):
    base = f"{data_root}/{scale}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} is not present")
    return base


STREAM_CASES = [
    (streams.hourly_change_counts, streams.HOURLY_CHANGE_COUNTS_SQL),
    (streams.changes_daily_terms_stream, streams.DAILY_TERMS_SQL),
    (streams.word_count_stream, textfiles.WORD_COUNT_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_final_result_matches_batch_sql(spark, data_root, scale, job, sql):
    base = _base(data_root, scale)
    result = job(spark, base)
    columns, expected = duckdb_rows(base, sql)
    assert list(result.columns) == list(columns)
    assert diff(result.collect(), expected) == []


def test_incremental_tfidf_equals_vectors_of_current_articles(spark, data_root):
    base = _base(data_root, "odd")
    streamed = streams.incremental_tfidf_stream(spark, base)
    live = changes.current_articles(spark, base).select("_id", "docName", "text")
    expected = tfidf.vectors(tfidf.scored_postings(tfidf.term_bags(live, ["_id", "docName"]), 18828),
                             ["_id", "docName"])
    assert streamed.columns == ["_id", "docName", "values"]
    sort = F.array_sort("values").alias("values")
    assert diff(streamed.select("_id", "docName", sort).collect(),
                expected.select("_id", "docName", sort).collect()) == []


def test_hourly_counts_survive_restart_with_redelivery(spark, data_root, scratch):
    base = _base(data_root, "odd")
    feed = spark.read.parquet(f"{base}/article_changes.parquet")
    inbox, out, checkpoint = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/checkpoint"
    cut = feed.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = feed.where(F.col("seq") <= cut)
    # The second delivery repeats part of the first, as an at-least-once feed may.
    second = feed.where(F.col("seq") > cut).unionByName(first.where(F.pmod("seq", F.lit(3)) == 0))
    first.write.parquet(f"{inbox}/part=1")
    streams.run_hourly_change_counts(folder_stream(spark, inbox + "/part=*", feed.schema), out, checkpoint)
    second.write.parquet(f"{inbox}/part=2")
    streams.run_hourly_change_counts(folder_stream(spark, inbox + "/part=*", feed.schema), out, checkpoint)
    # A third run with nothing new must change nothing.
    streams.run_hourly_change_counts(folder_stream(spark, inbox + "/part=*", feed.schema), out, checkpoint)
    result = streams.hourly_change_counts_result(spark, out)
    _, expected = duckdb_rows(base, streams.HOURLY_CHANGE_COUNTS_SQL)
    assert diff(result.collect(), expected) == []


def deliver(table, inbox, key, run):
    """Run a stream over ``table`` in two deliveries of several files; the second repeats a third of the first."""
    early = F.pmod(F.xxhash64(key), F.lit(2)) == 0
    again = table.where(early & (F.pmod(F.col(key), F.lit(3)) == 0))
    for part, rows in enumerate((table.where(early), table.where(~early).unionByName(again))):
        rows.repartition(3).write.parquet(f"{inbox}/part={part}")
        run(folder_stream(table.sparkSession, f"{inbox}/part=*", table.schema, max_files_per_trigger=2))


def test_merged_feed_survives_restart_with_redelivery(spark, data_root, scratch):
    base = _base(data_root, "odd")
    deliver(spark.read.parquet(f"{base}/article_changes.parquet"), f"{scratch}/inbox", "seq",
            lambda stream: streams.run_feed_merge(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    live = streams.live_articles(spark, spark.read.parquet(f"{base}/articles.parquet"), f"{scratch}/out")
    columns = ["_id", "_rev", "docName", "text"]
    assert diff(live.select(columns).collect(), changes.current_articles(spark, base).select(columns).collect()) == []


class FakeStore:
    """In-process stand-in for the store's HTTP interface (made up for the test).

    Serves a view of ``size`` rows; the first read of offset 100 fails with
    500 and a conflict is reported for id ``dup``.
    """

    size = 250
    requests: list = []

    def __init__(self, options):
        self.options = options

    def request(self, method, url, headers, body=None):
        FakeStore.requests.append((method, url, headers, body))
        if method == "POST":
            docs = json.loads(body)["docs"]
            return 201, json.dumps([{"id": d["_id"], "error": "conflict"} if d["_id"] == "dup"
                                    else {"id": d["_id"], "ok": True} for d in docs])
        if "limit=0" in url:
            return 200, json.dumps({"total_rows": self.size, "offset": 0, "rows": []})
        query = {k: v[0] for k, v in parse_qs(urlsplit(url).query).items()}
        first = int(query.get("startkey", 0)) + int(query["skip"])
        failures = [r for r in FakeStore.requests if r[1] == url]
        if first == 100 and len(failures) == 1:
            return 500, '{"error": "unknown_error", "reason": "timeout"}'
        rows = [{"id": f"d{i}", "key": i, "value": {"_id": f"d{i}", "docName": f"g/{i}", "text": "words here"}}
                for i in range(first, min(first + 100, self.size))]
        return 200, json.dumps({"total_rows": self.size, "offset": first, "rows": rows})


@pytest.fixture()
def store_options():
    FakeStore.requests = []
    return {"url": "http://store.invalid", "db": "articles", "design": "d", "view": "v",
            "transport": f"{__name__}:FakeStore", "retries": "2", "user": "reader",
            "password": "not-a-real-secret"}


def test_dump_vectors_and_rejects_are_written(spark, data_root, scratch):
    from corpusflow.plans import dumps
    base = f"{data_root}/sf0.001"
    lines = dumps.tfidf_dumps_to_files(spark, base, f"{scratch}/out").collect()
    written = [r.value for r in spark.read.text(f"{scratch}/out").collect()]
    assert lines and sorted(written) == sorted(r.line for r in lines)
    rejects = spark.read.schema("path string, reason string").json(f"{scratch}/out-rejects").collect()
    expected = dumps.view_dump_rejects(spark, base).select("path", "reason").collect()
    assert expected and sorted(rejects) == sorted(expected)


def test_a_file_of_many_lines_is_assembled(spark):
    from corpusflow.plans.textfiles import assemble_files
    lines = spark.range(200_000).selectExpr("'f' as path", "id + 1 as line_no", "concat('l', id) as value")
    whole = assemble_files(lines.union(lines.limit(10))).first()
    assert whole.n_lines == 200_000 and whole.text.startswith("l0\nl1\nl2")
