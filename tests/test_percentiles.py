"""Exact percentiles against a sorted list."""

import math
import random

import pytest

from pluvio.operators.quality import nearest_rank_percentiles

PERCENTS = [1, 50, 90, 99, 100]


@pytest.mark.parametrize("kind", ["different", "few", "one value", "hundred"])
def test_percentiles_equal_those_of_the_sorted_values(spark, kind):
    draw = random.Random(7)
    values = {
        "different": [draw.random() for _ in range(1003)],
        "few": [draw.choice([0.0, 0.0, 0.0, 0.25, 1.0]) for _ in range(500)],
        "one value": [0.5] * 3,
        "hundred": [i / 100 for i in range(100)],
    }[kind]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(5)
    got = nearest_rank_percentiles(rows, "v", PERCENTS).first()
    ordered = sorted(values)
    assert got["n"] == len(values) and got["highest"] == ordered[-1]
    assert [got[f"p{p}"] for p in PERCENTS] == [ordered[math.ceil(len(values) * p / 100) - 1] for p in PERCENTS]


def test_no_values(spark):
    got = nearest_rank_percentiles(spark.createDataFrame([(None,)], "v double"), "v", [50]).first()
    assert tuple(got) == (0, None, None)
