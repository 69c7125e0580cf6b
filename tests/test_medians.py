"""Exact medians where most values are equal."""

import random
import statistics

import pytest

from mailflow.plans.timing import exact_medians


def test_medians_with_many_equal_values(spark):
    rng = random.Random(9)
    groups = {"hot": [60.0] * 900 + [rng.random() * 120 for _ in range(99)], "even": [1.0, 2.0, 4.0, 9.0], "one": [3.5], "pair": [2.0, 2.0],
              None: [5.0, 1.0, 1.0], "spread": [rng.random() for _ in range(500)]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    rng.shuffle(rows)
    got = {r.topic: r.median_s for r in exact_medians(spark.createDataFrame(rows, "topic string, s double").repartition(6), ["topic"], "s").collect()}
    assert got == {g: pytest.approx(statistics.median(values)) for g, values in groups.items()}
