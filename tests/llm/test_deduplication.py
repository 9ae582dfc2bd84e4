"""Near duplicates, repeated strings and leaked test items against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest

from corpusflow.llm import substring_dedup
from corpusflow.llm.components import components
from corpusflow.llm.decontaminate import leaks
from corpusflow.llm.near_dedup import near_duplicates
from corpusflow.llm.substring_dedup import LENGTH, remove_repeats

DOCS = "doc_id long, text string, lang string, component_id string"


def invented_texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts made up for the test: edited copies, shared passages, odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßž", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", "One TWO", "a" * 900, "ab " * 300]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 150))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(rng.choices(words, k=30)) + passage + rng.choice(words))
    texts.append(" ".join(rng.choices(words, k=30_000)) + passage)
    return list(enumerate(texts))


def shingles(text: str | None, k: int) -> set[tuple[str, ...]]:
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


def crowd(seed: int) -> list[tuple[int, str | None]]:
    """Copies of one text made up for the test, with ever more edits: many lie just below the threshold."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(160):
        copy = list(base)
        for at in rng.sample(range(120), i % 9):
            copy[at] = f"x{rng.randrange(40)}"
        texts.append((i, " ".join(copy[:120 - i % 4])))
    return texts


@pytest.mark.parametrize("invent, k, percent", [(invented_texts, 3, 85), (invented_texts, 5, 80), (crowd, 3, 85)])
def test_near_duplicates_equal_brute_force(spark, invent, k, percent):
    texts = invent(k)
    sets = {i: shingles(t, k) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if (shared := len(sets[a] & sets[b]))
              and 100 * shared >= percent * len(sets[a] | sets[b])]
    least = {i: i for i in sets}
    while any(least[a] != least[b] for a, b in linked):
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    rows = near_duplicates(spark.createDataFrame([(*r, "x", "y") for r in texts], DOCS), k, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    found = {r.id: r.component_id for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


@pytest.mark.parametrize("part_runs", [substring_dedup.PART_RUNS, 2])  # few: cut into pieces, sorted in parts
def test_repeated_strings_equal_brute_force(spark, monkeypatch, part_runs):
    monkeypatch.setattr(substring_dedup, "PART_RUNS", part_runs)
    texts = {i: (t or "").encode() for i, t in invented_texts(9)}
    seen = Counter(t[i:i + LENGTH] for t in texts.values() for i in range(len(t) - LENGTH + 1))
    expected = {}
    for key, raw in texts.items():
        gone = bytearray(len(raw))
        for i in range(len(raw) - LENGTH + 1):
            if seen[raw[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        if any(gone):
            kept = bytes(b for b, g in zip(raw, gone) if not g)
            expected[key] = (sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(invented_texts(9), "key long, text string")
    found = {r.key: (r.n_removed, r.n_spans, hashlib.sha256(r.kept_text).hexdigest())
             for r in remove_repeats(docs).collect() if r.n_removed}
    assert found == expected


def test_repeats_between_texts_of_very_different_length(spark):
    # Counting never repeats 200 bytes, so only the passage does.
    passage = "".join(random.Random(3).choices("abcdefgh", k=LENGTH + 50))
    ranges = {"x": (0, 9), "y": (10**6, 1_150_000), "z": (2 * 10**6, 2_300_000)}
    texts = [" ".join(map(str, range(*r))) + end + passage for end, r in ranges.items()]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "key long, text string")).collect()
    assert {r.key: r.kept_text.decode() for r in found} == {i: t.removesuffix(passage) for i, t in enumerate(texts)}


def test_leaked_items_equal_brute_force(spark):
    texts = dict(invented_texts(4))
    long_text = max((t for t in texts.values() if t), key=len).split()
    items = {0: " ".join(long_text[500:530]), 1: " ".join(long_text[7:16]) + " other", 2: "never seen at all in here",
             3: None, 4: "", 5: "one two"}
    expected = {(d, i) for d, text in texts.items() for i, item in items.items()
                if (need := shingles(item, 5)) and len(need & shingles(text, 5)) >= 0.8 * len(need)}
    found = leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                  spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and expected


def test_items_of_few_words_are_found_inside_documents(spark):
    docs = ["so The quick brown fox ran off", "the quick red fox", "quick", "brown fox", None, "a b c d e"]
    items = ["the quick", "quick", "quick brown fox ran", "fox brown", "", None, "b c d", "a b c d e"]
    found = leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                  spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.item_id, r.doc_id) for r in found) == [
        (0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (2, 0), (6, 5), (7, 5)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates(docs).count() == 0
    assert remove_repeats(docs.selectExpr("doc_id as key", "text")).count() == 0
    assert leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
