"""URL filters from a path-template tree and curated rules.

Curated rules judge the addresses they cover. Those judgements also label the
path templates of each host, in which variable segments (numbers, long ids,
segments that hardly repeat) are wildcards. Down the tree of a host's templates,
branches whose share of bad pages does not differ significantly are merged and
the others' shares are smoothed towards their parent's, so a template without
labels is judged by its host's nearest labelled branch. Only hosts without any
label are judged by the tree of all hosts. A high share rejects a template.
Everything is computed with Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.session import table_path

#: (verdict, host and path prefix) of the curated rules.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: A segment is variable if its depth holds this many values on the host and they repeat this little.
MANY_VALUES = 20
MAX_MEAN_REPEATS = 20
#: Branches are merged if their rate differs from their parent's by fewer standard errors than this.
MERGE_BELOW = 2.0
#: Pages that the parent's rate counts as, and the share of bad pages that rejects.
PRIOR_WEIGHT = 5.0
MAX_BAD = 0.7


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null address or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct<verdict, rule>`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + prefix))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``: all path segments, variable ones as ``*``."""
    segments = F.filter(F.split("path", "/", -1), lambda s: s != "")
    marked = F.transform(segments, lambda s: F.when(F.regexp_like(s, F.lit(r"[0-9]|^.{24,}$")), "*").otherwise(s))
    pages = pages.withColumn("_segments", marked)
    values = (pages.select("host", F.posexplode("_segments").alias("_depth", "_value"))
              .groupBy("host", "_depth", "_value").count())
    variable = (values.groupBy("host", "_depth").agg(F.count(F.lit(1)).alias("n"), F.avg("count").alias("repeats"))
                .where((F.col("n") >= MANY_VALUES) & (F.col("repeats") <= MAX_MEAN_REPEATS))
                .groupBy("host").agg(F.collect_set("_depth").alias("_variable")))
    general = F.transform("_segments", lambda s, i: F.when(F.array_contains("_variable", i), "*").otherwise(s))
    return pages.join(variable, "host", "left").withColumn(
        "template", F.concat(F.lit("/"), F.array_join(F.coalesce(general, "_segments"), "/"))
    ).drop("_segments", "_variable")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """``host, template, verdict`` from pages with ``host, template`` and ``bad`` (null: unlabelled)."""
    leaves = pages.groupBy("host", "template").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("b"))
    leaves = leaves.withColumn("_segments", F.filter(F.split("template", "/", -1), lambda s: s != ""))
    branches = F.transform(F.sequence(F.lit(0), F.size("_segments")),
                           lambda i: F.xxhash64(F.slice("_segments", F.lit(1), i)))
    steps = leaves.select("host", "template", "n", "b", F.posexplode(branches).alias("depth", "branch"))
    own = steps.groupBy("host", "branch").agg(F.sum("n").alias("own_n"), F.sum("b").alias("own_b"))
    every = own.groupBy("branch").agg(F.sum("own_n").alias("all_n"), F.sum("own_b").alias("all_b"))
    paths = (steps.select("host", "template", "depth", "branch").join(own.join(every, "branch"), ["host", "branch"])
             .groupBy("host", "template").agg(F.sort_array(F.collect_list(
                 F.struct("depth", "own_n", "own_b", "all_n", "all_b"))).alias("path")))

    def smoothed(b: Column, n: Column, prior: Column) -> Column:
        return (b + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)

    def down(start: Column, name: str) -> Column:
        """The rate at the end of the path: a branch keeps its parent's unless its own pages clearly differ."""
        def step(rate: Column, branch: Column) -> Column:
            n, b = branch[f"{name}_n"], branch[f"{name}_b"]
            apart = F.abs(b - rate * n) > MERGE_BELOW * F.sqrt(rate * (1 - rate) * n)
            return F.when(apart, smoothed(b, n, rate)).otherwise(rate)
        return F.aggregate(F.slice("path", 2, F.size("path")), start, step)

    root = F.col("path")[0]
    overall = smoothed(root["all_b"], root["all_n"], F.lit(0.0))
    purity = F.when(root["own_n"] > 0, down(smoothed(root["own_b"], root["own_n"], overall), "own")).otherwise(
        down(overall, "all"))
    return paths.select("host", "template", F.when(purity > MAX_BAD, "block").otherwise("allow").alias("verdict"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` of every page with ``page_id`` and ``url``.

    A fitting rule decides; else the page's template does. Pages without a host
    share an unlabelled template and are allowed unless pages like them are bad.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("_by_rule", match_rules(F.col("host"), F.col("path"), rules))
    rows = with_templates(rows).withColumn("bad", F.col("_by_rule.verdict") == "block")
    learned = template_verdicts(rows).withColumnRenamed("verdict", "_learned")
    return rows.join(learned, ["host", "template"]).select(
        "page_id", "host", "path", "_by_rule.rule", F.coalesce("_by_rule.verdict", "_learned").alias("verdict"),
        "template")


def page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page's address."""
    return filter_urls(spark.read.parquet(table_path(base_dir, "pages")), RULES)
