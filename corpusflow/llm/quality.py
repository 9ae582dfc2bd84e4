"""Quality rules whose cutoffs keep the risk of rejecting good text under control.

A rule rejects a text when one of its measures exceeds a cutoff. For each
stratum (a language), labelled texts decide how low the cutoff may go: it must
reject at most a stated share of good texts, shown by an exact binomial test.
A rule's cutoffs are tested from lenient to strict up to the first failure, so
they share one error. It is divided among rules and strata, so all chosen
cutoffs hold together. Languages with too few labels for any proof form one
stratum. Everything is computed with Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.storage import stored
from corpusflow.session import table_path

WINDOW = 8
#: Measure of a text -> the cutoffs tried, from strict to lenient.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.2, 0.3],
    "dup_line_share": [0.05, 0.1, 0.2, 0.3, 0.5],
    "repeat_share": [0.02, 0.05, 0.1, 0.2, 0.3],
    "long_words": [8.0, 10.0, 12.0, 15.0, 20.0],
    "short_words": [-4.0, -3.5, -3.0, -2.5, -2.0],
}
#: Largest share of good texts that any one rule may reject, and the chance that a cutoff breaks it.
MAX_FALSE_REJECTIONS = 0.005
ERROR = 0.05
TAIL_TERMS = 400


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words lying in some ``WINDOW``-word run that the text holds twice or more."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return bound(placed, lambda p: bound(F.sort_array(F.transform(
            F.filter(p, lambda x, i: (x["key"] == F.get(p, i - 1)["key"]) | (x["key"] == F.get(p, i + 1)["key"])),
            lambda x: x["at"])), union_length))

    def union_length(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, bound(bound(hashes, windows), count)).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang``, the basic counts and ``base_failed`` of every text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    spaces = "\t\n\x0b\x0c\r "
    has_word = r"[^\x20\x09-\x0D]"

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        repeated_words(words).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(has_word)))
    rows = docs.select(
        "doc_id", "lang",
        bound(F.regexp_extract_all(text, F.lit(has_word + "+"), F.lit(0)), counts).alias("_words"),
        F.char_length(F.translate(text, spaces, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bound(lines, repeated_lines).cast("long").alias("n_dup_lines"),
        (F.char_length(text) - F.char_length(F.translate(text, "\n", "")) + 1).alias("n_lines"))
    return rows.select(
        "doc_id", "lang", "_words.n_words", "word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words",
        "n_lines", ((F.col("_words.n_words") < 20) | (100 * F.col("_words.n_repeat_words")
                                                    > 30 * F.col("_words.n_words"))).alias("base_failed"))


def measures() -> dict[str, Column]:
    """The measure behind each entry of ``CUTOFFS``; a higher value is worse."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeat_share": F.col("n_repeat_words") / words,
        "long_words": chars / words,
        "short_words": -chars / words,
    }


def log_factorial(n: Column) -> Column:
    """Stirling's series for ln n!, shifted by seven to be exact to 1e-9 from n = 0 on."""
    x = n.cast("double") + 8
    shift = F.lit(0.0)
    for i in range(1, 8):
        shift = shift + F.log(n.cast("double") + i)
    series = 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k < n p, never too low.

    Terms shrink going down from k. After ``TAIL_TERMS`` of them, a geometric
    series bounds the rest, so the cost does not depend on the sample.
    """
    log_term = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))

    def step(state: Column, i: Column) -> Column:
        at = k - i
        ratio = F.greatest(at, F.lit(0)) * (1 - p) / ((n - at + 1) * p)
        return F.struct((state["term"] * ratio).alias("term"), (state["sum"] + state["term"]).alias("sum"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0), F.lit(TAIL_TERMS)), start, step, lambda s: s["sum"] + s["term"] / (
        1 - F.least(F.lit(0.999999), k * (1 - p) / ((n - k + 1) * p))))
    return F.exp(log_term) * total


def safe_cutoffs(labelled: DataFrame) -> DataFrame:
    """``stratum, rule, cutoff``: the strictest cutoff of each rule proven safe there.

    ``labelled`` holds good texts with ``stratum`` and the columns of
    ``measured``. Strata too small to prove any cutoff are tested as one. A rule
    without a safe cutoff gets no row and rejects nothing.
    """
    found = measures()
    tries = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (found[rule] > c).alias("rejected"))
        for rule, cutoffs in CUTOFFS.items() for c in cutoffs]))
    counts = (labelled.select("stratum", tries.alias("t")).groupBy("stratum", "t.rule", "t.cutoff")
              .agg(F.count_if("t.rejected").alias("k"), F.count(F.lit(1)).alias("n")))
    p = MAX_FALSE_REJECTIONS
    # One test for each rule of a stratum, which has a row for each cutoff.
    n_tests = (F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
               * len(CUTOFFS) / sum(map(len, CUTOFFS.values())))
    enough = F.pow(F.lit(1 - p), F.col("n")) * F.col("n_tests") <= ERROR
    tests = (counts.withColumn("n_tests", n_tests).withColumn("alone", F.when(enough, F.col("stratum")))
             .groupBy("alone", "rule", "cutoff")
             .agg(F.sum("k").alias("k"), F.sum("n").alias("n"), F.collect_set("stratum").alias("strata")))
    # A stricter cutoff rejects no fewer texts, so the strictest safe one comes before the first failure.
    safe = (F.col("k") < F.col("n") * p) & (binomial_tail(F.col("k"), F.col("n"), p) * F.col("n_tests") <= ERROR)
    return (tests.withColumn("n_tests", n_tests).where(safe)
            .select(F.explode("strata").alias("stratum"), "rule", "cutoff")
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``measured`` plus ``kept``: false if a basic rule or a safe cutoff rejects the text.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Texts of a language
    without labels, or of the small ones if they have too few together, face the
    basic rules only; null counts as a language. Repeated rows are judged alike.
    """
    rows = stored(measured(docs).withColumn("stratum", F.concat(F.lit("lang "), F.coalesce("lang", F.lit("")))),
                  "text-measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = safe_cutoffs(rows.where("not base_failed").join(good, "doc_id", "left_semi"))
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
                                                .alias("cutoffs"))
    rejected = F.col("base_failed")
    for rule, value in measures().items():
        rejected = rejected | F.coalesce(value > F.col("cutoffs")[rule], F.lit(False))
    return rows.join(by_stratum, "stratum", "left").withColumn("kept", ~rejected).drop("cutoffs", "stratum")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return judged(docs, spark.read.parquet(table_path(base_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
