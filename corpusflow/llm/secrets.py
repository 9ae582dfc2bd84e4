"""Secret scans: a trigram index finds the texts a pattern can match at all.

Each rule's regular expression is turned into a Boolean query: alternatives of
trigrams that every match must contain. An inverted index lists, for each such
trigram, the texts that hold it. Intersected postings give the candidates, and
the expression runs on these alone. Rules without a mandatory trigram, such as
bare hexadecimal runs, scan every text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.session import table_path

MAX_ALTERNATIVES = 32
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_length=12),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]+", min_length=16),
)
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams, one of which every match contains in full.

    None if some match needs no trigram, or if there are too many alternatives.
    """
    def pieces(nodes) -> list[list[str | None]]:
        """For each way through ``nodes``, its literal characters; None breaks a run."""
        ways: list[list[str | None]] = [[]]
        for op, arg in nodes:
            if op is ops.LITERAL:
                found = [[chr(arg).lower()]]
            elif op is ops.SUBPATTERN:
                found = pieces(arg[-1])
            elif op is ops.BRANCH:
                found = [way for branch in arg[1] for way in pieces(branch)]
            elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
                found = [[], *pieces(arg[2])]
            elif op is ops.MAX_REPEAT and arg[0]:
                found = [[*way, None] for way in pieces(arg[2])]
            else:
                found = [[None]]
            if len(ways) * len(found) > MAX_ALTERNATIVES:
                found = [[None]]
            ways = [a + b for a, b in itertools.product(ways, found)]
        return ways

    parsed = _parser.parse(pattern.replace("((?i)", "("))
    runs = ["".join(c or "\0" for c in way).split("\0") for way in pieces(parsed)]
    query = {frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2)) for way in runs}
    return None if frozenset() in query else sorted(query, key=sorted)


def trigram_postings(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """``trigram, doc_key`` for the given trigrams, letter case ignored."""
    lowered = F.lower("text")
    held = F.array(*[F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in sorted(trigrams)])
    return texts.select("doc_key", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(postings: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """``doc_key, kinds``: for each text, the rules whose trigram query it meets."""
    held = postings.groupBy("doc_key").agg(F.collect_set("trigram").alias("held"))

    def has_all(clause: frozenset[str]) -> Column:
        return F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(clause))))) == len(clause)

    met = []
    for rule in rules:
        fits = F.lit(False)
        for clause in trigram_query(rule.pattern):
            fits = fits | has_all(clause)
        met.append(F.when(fits, F.lit(rule.kind)))
    return held.select("doc_key", F.array_compact(F.array(*met)).alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """A rule's matches as an array of ``SPANS`` structs, positions in code points.

    Matches are leftmost and do not overlap. The text between them comes from
    a split by the same expression, so positions are running sums of lengths.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
    none = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["length"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        kept = F.when(piece["judged"] >= rule.min_length, F.concat(state["out"], F.array(span)))
        return F.struct(end.alias("at"), kept.otherwise(state["out"]).alias("out"))

    matches = F.arrays_zip(F.slice(between, 1, F.size(lengths)).alias("gap"), lengths.alias("length"),
                           judged.alias("judged"))
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(matches, start, step, lambda s: s["out"])).otherwise(none)


def find_secrets(texts: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """``texts`` (with ``doc_key`` and ``text``) plus ``spans``, by start and then rule order.

    A null text counts as empty and has no spans. A column ``spans`` is replaced.
    """
    rules = list(rules)
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    trigrams = {t for rule in indexed for clause in trigram_query(rule.pattern) for t in clause}
    kinds = candidates(trigram_postings(texts, trigrams), indexed)
    text = F.coalesce("texts.text", F.lit(""))
    found = []
    for rank, rule in enumerate(rules):
        own = spans(text, rule, rank)
        if rule in indexed:
            own = F.when(F.array_contains("met.kinds", rule.kind), own)
        found.append(F.coalesce(own, F.array().cast(SPANS)))
    joined = texts.alias("texts").join(kinds.alias("met"), F.col("texts.doc_key") == F.col("met.doc_key"), "left")
    return joined.select(*[F.col(f"texts.`{c}`") for c in texts.columns if c != "spans"],
                         F.sort_array(F.concat(*found)).alias("spans"))


def spans_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: counts of the basic kinds, their digest, and all spans.

    Positions count code points, ends are exclusive. Documents without secrets
    have zero counts and empty strings; the digest is then that of no text.
    """
    texts = spark.read.parquet(table_path(base_dir, "documents")).select(
        "doc_id", F.xxhash64("doc_id").alias("doc_key"), "text")
    found = find_secrets(texts, BASE_RULES + MORE_RULES).select("doc_id", "spans")

    def count(rule: Rule) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *map(count, BASE_RULES), F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
