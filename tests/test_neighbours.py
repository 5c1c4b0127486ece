"""Tests for nearest-neighbour search: shuffle behaviour and independence from page size."""

import pytest
from pyspark.sql import DataFrame

from cratebook.models import neighbours
from tests.comparing import to_sorted_tuples

NUM_WORKS = 2000


@pytest.fixture(scope="module")
def vectors_and_members(spark) -> tuple[DataFrame, DataFrame]:
    members_df = spark.range(2 * NUM_WORKS).selectExpr(
        "xxhash64(pmod(hash(id), 150)) AS collection",
        f"string(id % {NUM_WORKS}) AS link",
    )
    return neighbours.learn_vectors(members_df.distinct(), 1), members_df.distinct()


def test_results_are_independent_of_page_size(vectors_and_members, monkeypatch):
    expected = to_sorted_tuples(
        neighbours.find_nearest_works(*vectors_and_members, 3, 1)
    )
    monkeypatch.setattr(neighbours, "_PAGE", 4)
    assert len(expected) == 3 * NUM_WORKS
    assert (
        to_sorted_tuples(neighbours.find_nearest_works(*vectors_and_members, 3, 1))
        == expected
    )
