"""Hard negatives against a direct comparison of all pairs. The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int, anchor_id string"


def _directly(rows, anchors):
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    size = max(len(vector) for _, vector in usable.values())
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (size - len(v)) for i, (_, v) in usable.items()}
    found = set()
    for anchor in filter(anchors, usable):
        score = {i: sum(a * b for a, b in zip(whole[anchor], v, strict=True)) for i, v in whole.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        own = [i for i in ranked if usable[i][0] == usable[anchor][0] and i != anchor][:5]
        for positive in own:
            inside = [i for i in ranked if usable[i][0] != usable[anchor][0]
                      and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]][:3]
            found |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("scale", [0.2, 40.0, 1e5], ids=["small", "large", "beyond doubles"])
@pytest.mark.parametrize("held", [1000, 7])
def test_negatives_match_all_pairs(spark, scale, held):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (scale * (centres[i % 4] + 0.8 * rng.normal(size=12))).round(2).tolist(), int(rng.integers(4))) for i in range(500)]
    rows += [(500 + i, rows[i % 5][1], i % 3) for i in range(60)]                       # copies, so scores tie
    rows += [(600, [scale], 1), (601, [], 2), (602, None, 1), (603, [scale] * 12, None), (None, [scale] * 12, 1),
             (604, [float("nan")] * 12, 1), (605, [scale, None], 1), (606, [float("inf")] * 12, 1), (10, rows[11][1], 0)]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, held=held).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == _directly(rows, lambda i: i % 10 == 0)


def test_tables_without_rows_or_anchors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5], 1, 1, "x"), (2, [0.5, 0.1], 1, 1, "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(frame, F.lit(False)).collect() == []
    assert hard_negatives.mine_hard_negatives(frame, F.lit(True)).collect() == []
