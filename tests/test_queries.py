"""Tests that each query with an exact result matches its SQL statement or a brute-force reference implementation."""

from pathlib import Path

import pytest

from changelake.operators import skew
from changelake.queries import discover_queries
from changelake.sources.dataset import Dataset
from changelake.statements import load_query_sql
from changelake.tables import ENTITIES
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_query_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), getattr(brute_force, name)(data_dir)
    )


@pytest.mark.parametrize("table", ENTITIES, ids=lambda table: table.name)
def test_lowered_threshold_triggers_hot_key_detection(
    spark, awkward, monkeypatch, table
):
    bronze_df = Dataset(spark, awkward).bronze(table)
    assert not skew.has_hot_key(bronze_df, table.key)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    assert skew.has_hot_key(bronze_df, table.key)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
