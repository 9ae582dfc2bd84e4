"""The prefix tree of rebuilt conversations against one built from their texts."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from corpusflow.llm import prefix_trie as trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string, at string"


def brute_force(rows):
    """Every node's row, from conversations really rebuilt."""
    turns = {}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    whole = {}
    for c, own in turns.items():
        head = zlib.crc32(str(c).encode()) % 6
        whole[c] = tuple(turns.get(c - c % 100, [])[:head] + own[head:])
    members = {}
    for c, t in whole.items():
        for d in range(len(t) + 1):
            members.setdefault(t[:d], []).append(c)
    result = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n[:len(node) + 1] for n in below if len(n) > len(node)}
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        result.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return result


def invented_chats(seed):
    """Chat turns made up for the test: shared openings, repeated rows, nulls, bases that are short or absent."""
    rng = random.Random(seed)
    rows = []
    for c in [*range(0, 60), *range(100, 130), *range(205, 240)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 12])):
            rows.append((c, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "né?", "", "ok " * 3]), "x", "y"))
    rows += rng.sample(rows, 20)
    rows += [(3, None, None, None, None, None), (100, None, "user", "first", None, None), (None, 1, "user", "lost", None, None)]
    return rows


def found(spark, tmp_path, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/conversations.parquet")
    result = trie.conversation_prefixes(spark, str(tmp_path)).collect()
    assert len(result) == len(set(result))
    return {tuple(r) for r in result}


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_brute_force(spark, tmp_path, seed):
    rows = invented_chats(seed)
    assert found(spark, tmp_path, rows) == brute_force(rows)


def test_long_conversations_and_many_ends_are_summed_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 4)
    monkeypatch.setattr(trie, "ID_BLOCK", 3)
    rows = invented_chats(3)
    assert found(spark, tmp_path, rows) == brute_force(rows)


def test_colliding_hashes_are_noticed(spark, tmp_path, monkeypatch):
    right, seeds = trie.turn_hashes, []

    def weak_at_first(seed):
        seeds.append(seed)
        return right(seed) if seed else [F.length("text").cast("long")] * 4

    monkeypatch.setattr(trie, "turn_hashes", weak_at_first)
    # Chat turns made up for the test.
    rows = [(100 * c, 0, "user", text, "", "") for c, text in enumerate(["aa", "bb", "aa", "ccc"])]
    assert found(spark, tmp_path, rows) == brute_force(rows)
    assert seeds == [0, 1]


def test_empty_table(spark, tmp_path):
    assert found(spark, tmp_path, []) == set()
