"""Hard negatives equal a scan of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stellate.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, window int"


def scanned(rows, step, k=5):
    """What a plain scan of all pairs finds for every key divisible by ``step``."""
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), y) for i, v, y, *_ in rows
              if v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)]
    size = max(len(v) for _, v, _ in usable)
    usable = [(i, np.pad(v, (0, size - len(v))), y) for i, v, y in usable]
    want = set()
    for a, v, y in usable:
        if a % step:
            continue
        near = sorted((-int(v @ w), i, z) for i, w, z in usable if i != a)
        for p, pid, _ in [n for n in near if n[2] == y][:k]:
            inside = [(s, i) for s, i, z in near if z != y and 80 * -p <= 100 * -s <= 100 * -p][:k]
            want |= {(a, pid, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, 1)}
    return want


@pytest.mark.parametrize("sizes", [{}, {"block": 60, "group": 7}])
def test_negatives_equal_a_scan(spark, sizes):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    values = np.r_[centres[rng.integers(0, 6, 260)] + rng.normal(size=(260, 20)) * 0.7, np.tile(centres[:1], (60, 1)), np.zeros((3, 20))]
    rows = [(int(i), (v / 5).tolist(), int(rng.integers(0, 4)), "x", 1) for i, v in enumerate(values)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [1.0], [float("inf")] * 20]
    rows += [(900 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(910, [1.0] * 20, None, None, 2), (920, [-3.0] * 20, 9, None, 2)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, **sizes).collect()
    want = scanned(rows, 10)
    assert len(found) == len(want) > 300 and {tuple(r) for r in found} == want


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame([(0, [1.0], 1, "", 0), (0, [1.0], 1, "", 0), (1, [1.0], 1, "", 0), (2, [0.9], 2, "", 0)], SCHEMA)
    everyone = F.lit(True)
    assert hard_negatives(frame.limit(0), everyone).count() == 0
    assert sorted(tuple(r)[:4] for r in hard_negatives(frame, F.col("vec_id") == 0).collect()) == [(0, 1, 1, 2)]
    assert sorted(tuple(r)[:4] for r in hard_negatives(frame, F.col("vec_id") == 1).collect()) == [(1, 0, 1, 2)] * 2
