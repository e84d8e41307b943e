"""Source mixing: targets, whole streams and training positions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from playerlens.llm import curriculum

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, range int, target double"


def _frame(spark, rows):
    return spark.createDataFrame([(i, text, source, "x", 1, 0.5) for i, text, source in rows], SCHEMA)


def _rows():
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["b", "a", "é", "B", None, "z"])) for i in range(400)]
    rows += [(1000 + i, "word\x0b\x1cone\n" * 9, "big") for i in range(300)]
    return rows + [(None, "no id here", "a"), (None, "no id here", "a"), (7, None, "a"), (8, "", "empty"), (9, "x " * 30_000, "z")]


def _targets(sizes):
    """Shares by weight 1, 2, 3 in turn, with the excess over three times a source's size dealt again."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: 1 + i % 3 for i, name in enumerate(names)}
    full, everything = set(), sum(sizes.values())
    while True:
        rate = (everything - sum(3 * sizes[n] for n in full)) / sum(weight[n] for n in names if n not in full)
        more = {n for n in names if n not in full and rate * weight[n] >= 3 * sizes[n]}
        if not more:
            return {n: 3 * sizes[n] if n in full else rate * weight[n] for n in names}
        full |= more


def test_every_source_gives_its_target(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "RANGE_ROWS", 50)
    rows = _rows()
    found = curriculum.mix_sources(_frame(spark, rows)).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in found) == sorted((i or -1, len(WORD.findall(t or ""))) for i, t, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    targets = _targets(sizes)
    for row in found:
        taken[row["source"]] += row["taken"]
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"] and len(row["positions"]) >= row["taken"] / max(row["size"], 1)
    assert all(abs(taken[source] - targets[source]) <= 0.5 for source in targets)
    again = curriculum.mix_sources(_frame(spark, reversed(rows))).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_positions_follow_the_schedules(spark):
    rows = [(i, "word " * 10, source) for i in range(3000) for source in ("one", "three", "two")]    # names in order of schedule
    order = curriculum.training_order(curriculum.mix_sources(_frame(spark, rows))).collect()
    times = [row["position"] for row in order]
    assert times == sorted(times) and min(times) >= 0 and max(times) <= 1
    schedules = dict(zip(("one", "three", "two"), (curriculum.FADING, curriculum.STEADY, curriculum.RISING), strict=True))
    for source, schedule in schedules.items():
        own = np.array([row["position"] for row in order if row["source"] == source])
        grid = np.linspace(0, 1, 2001)
        weight = np.interp(grid, *zip(*schedule.knots, strict=True))
        due = np.append(0, np.cumsum((weight[1:] + weight[:-1]) / 2)) / ((weight[1:] + weight[:-1]) / 2).sum()
        for at in (0.2, 0.5, 0.8):
            assert (own <= at).mean() == pytest.approx(np.interp(at, grid, due), abs=0.01)


def test_empty_tables_and_sources_without_words(spark):
    assert curriculum.mix_sources(_frame(spark, [(1, "", "a")]).limit(0)).collect() == []
    row, = curriculum.mix_sources(_frame(spark, [(1, None, None)])).collect()
    assert (row["taken"], row["target"], row["positions"]) == (0, 0.0, [])
