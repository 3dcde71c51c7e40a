"""Distributed prefix counts against a direct count."""

from __future__ import annotations

import random

from ledgerlake.functions.ranking import count_strictly_below


def test_counts_below_and_above_with_ties(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 40) for _ in range(3_000)] + [17] * 1_000
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    up = {r.id: (r.below, r.total) for r in count_strictly_below(df, "v").collect()}
    down = {r.id: r.below for r in count_strictly_below(df, "v", descending=True).collect()}
    for i, v in enumerate(values):
        assert up[i] == (sum(1 for w in values if w < v), len(values))
        assert down[i] == sum(1 for w in values if w > v)
