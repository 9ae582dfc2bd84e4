"""Jobs without reference SQL: laws, round trips and plain Python over the same rows."""

import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from corpusflow.plans import articles, changes, exports, posts

WHITE = " \t\r\n"


def parsed(text):
    """One post taken apart line by line; None without a header."""
    lines = [line.removesuffix("\r") for line in (text or "").lstrip(WHITE).split("\n")]
    if "" not in lines or lines[0] == "":
        return None
    header, below = lines[:lines.index("")], lines[lines.index("") + 1:]
    fields = []
    for line in header:
        if line[:1] in (" ", "\t", "\r"):
            fields[-1][1].append(line.strip(WHITE))
        elif re.match(r"[A-Za-z0-9-]+:", line):
            name, value = line.split(":", 1)
            fields.append((name.lower(), [value.strip(WHITE)]))
        else:
            return None
    first = {}
    for name, value in fields:
        first.setdefault(name, " ".join(value))
    groups, subject, signature = first.get("newsgroups"), first.get("subject"), None
    if "-- " in below:
        at = len(below) - 1 - below[::-1].index("-- ")
        below, signature = below[:at], "\n".join(below[at + 1:])
    return (first.get("from"), groups if groups is None else [g.strip(WHITE) for g in groups.split(",") if g.strip(WHITE)],
            subject, (subject or "").lower().startswith("re:"), "\n".join(below), signature)


# Posts made up for the test.
POSTS = [None, "", " \r\n", "From: a\n", "From: a\n\n", "From: a", "no field\n\nbody", "\r\n From: a@b \r\nfrom: c\r\n\r\nx\r\r\n-- \r\nsig",
         "Subject: one\n two\n\t\n three\nNewsgroups: a, ,b.c ,\n\nb\n-- \nc\n-- \n", "SUBJECT: RE: é\nX-1:\n\n-- ", "a:\n\n-- \n\n--\n",
         "From: a\n \n\nbody", "Sub ject: x\n\nbody", "Re: x\n\n\n\n-- \n-- \n"]


def test_posts_equal_plain_python(spark, data_root):
    rows = spark.createDataFrame(list(enumerate(POSTS)), "row_id long, text string")
    rows = rows.union(spark.read.parquet(f"{data_root}/odd/articles.parquet").selectExpr("row_id + 1000", "text"))
    expected = {r.row_id: parsed(r.text) for r in rows.collect()}
    split = posts.split_posts(rows)
    found = {r.row_id: tuple(r)[1:] for r in posts.parse_posts(split).collect()}
    assert found == {i: p for i, p in expected.items() if p} and len(found) > 500
    assert split.where("reason is not null").count() == len(expected) - len(found)


def test_vector_groups_are_even_and_whole(spark, data_root, scratch):
    base = f"{data_root}/odd"
    found = exports.bucketed_write(spark, base, f"{scratch}/a", part_entries=50)
    rows = found.collect()
    sizes = Counter(r.bucket for r in rows)
    assert set(sizes) == set(range(19)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(r.entries == len(r["values"]) for r in rows)
    parts = defaultdict(dict)
    for r in rows:
        parts[r.docName][r.part] = r
    expected = {r.docName: Counter(map(tuple, r["values"])) for r in articles.name_vectors(spark, base).collect()}
    assert {n: sum((Counter(map(tuple, r["values"])) for r in p.values()), Counter()) for n, p in parts.items()} == expected
    for p in parts.values():
        assert [p[i].entries for i in range(len(p) - 1)] == [50] * (len(p) - 1)
    again = exports.bucketed_write(spark, base, f"{scratch}/b", part_entries=50)
    assert {(r.docName, r.part, r.bucket) for r in rows} == {(r.docName, r.part, r.bucket) for r in again.collect()}
    assert spark.read.parquet(f"{scratch}/a/bucket=7").count() == sizes[7]


def newest_records(spark, base):
    """Every saved record as (source, place, element, value), read with Python's JSON."""
    for r in spark.read.parquet(f"{base}/articles.parquet").collect():
        yield 0, r.row_id, 0, {"_id": r._id, "_rev": r._rev, "docName": r.docName, "text": r.text}
    pages = [(1, -r.fetch_id, r.body) for r in spark.read.parquet(f"{base}/view_pages.parquet").collect() if r.status == 200]
    files = [(2, r.path, r.content) for r in spark.read.parquet(f"{base}/view_dumps.parquet").collect()]
    for source, place, body in pages + files:
        try:
            rows = json.loads(body).get("rows")
        except ValueError:
            continue
        for i, row in enumerate(rows if isinstance(rows, list) else []):
            yield source, place, i, row.get("value") if isinstance(row, dict) else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_holds_the_newest_revision_of_every_saved_article(spark, data_root, scratch, scale):
    best, places = {}, defaultdict(set)
    for source, place, i, value in newest_records(spark, f"{data_root}/{scale}"):
        if isinstance(value, dict) and isinstance(value.get("_id"), str) and isinstance(value.get("_rev"), str):
            key, rev = value["_id"], value["_rev"]
            places[key].add(source)
            rank = (int(rev.split("-")[0]), rev.encode())
            if key not in best or rank > best[key][0] or rank == best[key][0] and (source, place, i) < best[key][1]:
                best[key] = rank, (source, place, i), value
    fields = {k: [v.get(f) if isinstance(v.get(f), str) else None for f in ("docName", "text")] for k, (_, _, v) in best.items()}
    found = exports.article_archive(spark, f"{data_root}/{scale}", f"{scratch}/table").collect()
    assert {r._id: tuple(r)[1:] for r in found} == {
        k: (v["_rev"], *fields[k], *(s in places[k] for s in range(3))) for k, (_, _, v) in best.items()}
    assert len(found) == len(best)
    reasons = {r.reason for r in spark.read.json(f"{scratch}/table-rejects").select("reason").distinct().collect()}
    assert {"http_error", "no_rows"} <= reasons


def test_feed_is_applied_once_and_resumed(spark, data_root, scratch):
    base = f"{data_root}/odd"
    rows, feed_rows = changes.export(spark, base), changes.changes(spark, base)
    half = feed_rows.agg(F.median("seq")).first()[0]
    expected = {tuple(r) for r in changes.current_articles(spark, base).collect()}
    for part in (feed_rows.where(F.col("seq") <= half), feed_rows, feed_rows):
        changes.update_current(spark, scratch, rows, part)
    assert {tuple(r) for r in changes.current_articles(spark, base, scratch).collect()} == expected
    assert spark.read.json(f"{scratch}/_commits/*").count() == 2
