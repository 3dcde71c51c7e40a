"""Salted joins give exactly the plain join's rows, with a hot key split over tasks."""

from __future__ import annotations

import pytest

from ledgerlake.operators.skew import hot_keys, salted_join
from tests.conftest import rows


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up rows: key 7 holds a third of the left side and has two right rows; key 3 has none.
    left = spark.createDataFrame([(i, 7 if i % 3 == 0 else i % 50, f"v{i % 4}") for i in range(6000)] +
                                 [(9000, None, "n"), (9001, 7, "v0")], "id long, k long, v string")
    right = spark.createDataFrame([(7, "a"), (7, "b")] + [(k, f"r{k}") for k in range(4, 50)] + [(None, "z")],
                                  "k long, r string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(sides, how):
    left, right = sides
    assert rows(salted_join(left, right, "k", how)) == rows(left.join(right, "k", how))


def test_hot_keys_of_other_rows_change_nothing(sides):
    left, right = sides
    assert rows(salted_join(left, right, "k", counted=left.where("k <> 7"))) == rows(left.join(right, "k", "left"))


def test_hot_key_found_and_split(sides):
    left, _ = sides
    hot = {r["_hot_key"]: r["_salts"] for r in hot_keys(left, "k", hot_share=0.1, partitions=8).collect()}
    assert hot == {7: 3}
