"""View responses and keys are read only from complete JSON, whatever its length."""

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.formats import json_type
from corpusflow.plans import dumps

ROW = '{"id": "a", "key": null, "value": {"_id": "a", "docName": "n", "text": "some words"}}'

# Bodies made up for the test, some of them broken on purpose.
BODIES = {
    '{"total_rows": 7, "offset": 2, "rows": [%s, %s]}' % (ROW, ROW): None,
    ' {"rows": []} \n': None,
    '{"rows": []} trailing': "invalid_json",
    '{"rows": []}{"rows": [1': "invalid_json",
    '{"rows": []}]x': "invalid_json",
    '{"rows": []},"end":1}x': "invalid_json",
    '{"rows": []},"end":1}': "invalid_json",
    '{"rows": [%s' % ROW: "invalid_json",
    '{"error": "not_found"}': "no_rows",
    '{"rows": {"id": 1}}': "no_rows",
    '[{"rows": []}]': "no_rows",
    "7": "no_rows",
    "": "empty",
}


def test_only_complete_responses_are_usable(spark):
    files = spark.createDataFrame(list(enumerate(BODIES)), "path string, content string")
    decoded = dumps.decode_dumps(files)
    assert {r.content: r.reason for r in decoded.collect()} == BODIES
    rows = dumps.dump_rows(decoded).collect()
    assert [(r.position, r.row_key, r.key_type, r.text, r.total_rows) for r in rows] == [
        (i, "a", "null", "some words", 7) for i in (0, 1)]
    assert [r.error for r in dumps.dump_rejects(decoded).where("error is not null").collect()] == ["not_found"]


def test_bodies_over_128_mib_are_read_whole(spark):
    row = ROW.replace("some words", "word " * 2000)
    n = (130 << 20) // len(row) + 1
    body = F.concat(F.lit('{"total_rows": 1, "rows": ['), F.array_join(F.array_repeat(F.lit(row), n), ","), F.lit("]}"))
    decoded = dumps.decode_dumps(spark.range(1).select(F.lit("large").alias("path"), body.alias("content")))
    found = decoded.select("reason", F.size("rows").alias("n"), F.octet_length("content").alias("bytes")).first()
    assert (found.reason, found.n) == (None, n) and found.bytes > 128 << 20


@pytest.mark.parametrize("text, kind", [
    ("null", "null"), ('"a"', "string"), ("-1.5e3", "number"), ("true", "boolean"), ("[1, 2]", "array"),
    ('{"a": 1}', "object"), ("1 2", "invalid"), ("", "invalid"), ("[1", "invalid"), ("1, 2", "invalid"), (None, "invalid")])
def test_key_types(spark, text, kind):
    assert spark.createDataFrame([(text,)], "k string").select(json_type("k")).first()[0] == kind
