"""Recovering who speaks in plain transcripts, and rendering them as chat turns.

A hidden Markov model reads a transcript line by line. Its states say whose
line it is and whether it starts a turn; it sees only simple features, such as
a speaker marker or a blank line before. Probabilities come from counts over
labelled lines. The Viterbi path gives the turns, also where markers are missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Speaker names in transcripts -> kind of marker.
MARKERS = {
    "system": "system", "context": "system", "instructions": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant",
    "agent": "assistant",
}
MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|<\|?|\[)?(" + "|".join(MARKERS) + r")(?:\*\*)?\s*(?:\|?>|\]|:)(?:\*\*)?\s*", re.I)
KINDS = ("none", "system", "user", "assistant")
#: Values of each feature: marker, blank line before, first line, question mark, length class.
SIZES = (4, 2, 2, 2, 4)
SMOOTHING = 0.5


@dataclass(frozen=True)
class Model:
    """Log probabilities of state changes and of each feature's values in each state."""

    start: np.ndarray
    change: np.ndarray
    emit: tuple[np.ndarray, ...]


def lines_of(text: str | None) -> tuple[list[str], list[list[str]], np.ndarray]:
    """Non-blank lines without their markers, the blank lines before each, and their features."""
    lines, gaps, features, blank = [], [], [], []
    for line in (text or "").split("\n"):
        if not line.strip():
            blank.append(line)
            continue
        marker = MARKER.match(line)
        body = line[marker.end():] if marker else line
        kind = KINDS.index(MARKERS[marker[1].lower()]) if marker else 0
        length = int(np.searchsorted([40, 120, 400], len(body)))
        features.append((kind, int(bool(blank)), int(not lines), int("?" in body), length))
        lines.append(body)
        gaps.append(blank)
        blank = []
    return lines, gaps, np.array(features, np.int64).reshape(-1, len(SIZES))


def fit(labelled: DataFrame) -> Model:
    """Count ``text`` and ``states`` (one per non-blank line: 2 * role + 1 if it goes on a turn).

    Tasks count their own lines, so the driver gets a fixed number of sums.
    """
    n = 2 * len(ROLES)
    shapes = [(n,), (n, n), *((n, size) for size in SIZES)]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [np.zeros(shape) for shape in shapes]
        for frame in frames:
            for text, states in zip(frame["text"], frame["states"]):
                states, features = np.asarray(states, np.int64), lines_of(text)[2]
                if len(states) and len(states) == len(features):
                    counts[0][states[0]] += 1
                    np.add.at(counts[1], (states[:-1], states[1:]), 1)
                    for table, values in zip(counts[2:], features.T):
                        np.add.at(table, (states, values), 1)
        flat = np.concatenate([c.ravel() for c in counts])
        yield pd.DataFrame({"cell": np.arange(len(flat)), "n": flat})

    cells = labelled.select("text", "states").mapInPandas(run, "cell int, n double").groupBy("cell").sum("n").collect()
    flat = np.zeros(sum(int(np.prod(s)) for s in shapes))
    for cell, total in cells:
        flat[cell] = total
    parts = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    logs = [np.log((p.reshape(s) + SMOOTHING) / (p.reshape(s) + SMOOTHING).sum(-1, keepdims=True))
            for p, s in zip(parts, shapes)]
    return Model(logs[0], logs[1], tuple(logs[2:]))


def viterbi(model: Model, features: np.ndarray) -> np.ndarray:
    """The most likely states of a transcript's lines."""
    scores = sum(table[:, features[:, i]] for i, table in enumerate(model.emit)).T
    best, back = model.start + scores[0], np.zeros(scores.shape, np.int64)
    for i in range(1, len(scores)):
        ways = best[:, None] + model.change
        back[i] = ways.argmax(0)
        best = ways.max(0) + scores[i]
    path = [int(best.argmax())]
    for i in range(len(scores) - 1, 0, -1):
        path.append(int(back[i, path[-1]]))
    return np.array(path[::-1])


def render(role: Column, text: Column) -> Column:
    """One turn in the canonical form ``<|role|>``, its text, ``<|end|>``."""
    safe = F.regexp_replace(text, r"<\|", "< |")
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), safe, F.lit("<|end|>\n"))


def parse_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """``conv_id, turn, role, text, rendered`` of transcripts with ``conv_id`` and ``text``.

    Null and blank transcripts have no turns. Turn numbers start at 0. Blank
    lines stay inside a turn and are dropped between turns. Text that looks like
    a canonical tag is defused.
    """
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns = []
            for conv, text in zip(frame["conv_id"], frame["text"]):
                lines, gaps, features = lines_of(text)
                if not lines:
                    continue
                own: list[tuple[int, list[str]]] = []
                for line, gap, state in zip(lines, gaps, viterbi(model, features)):
                    if state % 2 == 0 or not own or own[-1][0] != state // 2:
                        own.append((int(state) // 2, [line]))
                    else:
                        own[-1][1].extend([*gap, line])
                turns += [(conv, i, ROLES[role], "\n".join(body)) for i, (role, body) in enumerate(own)]
            yield pd.DataFrame(turns, columns=["conv_id", "turn", "role", "text"])

    found = transcripts.select("conv_id", "text").mapInPandas(run, "conv_id long, turn int, role string, text string")
    return found.withColumn("rendered", render(F.col("role"), F.col("text")))
