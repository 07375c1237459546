"""Helpers for combining and comparing DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, expr, lit

from changelake.tables import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tables(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Union several tables, adding ``table_name`` and each table's first column as ``row_id``."""
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.id_column} AS row_id", "*"
        )
        for table, df in dfs_by_table.items()
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of ``conditions``, or false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in the given order, with nulls for the others."""
    return array(
        *[
            expr(f"CASE WHEN {condition} THEN '{name}' END")
            for name, condition in conditions.items()
        ]
    )


def differing_columns(left: str, right: str, columns: Iterable[str]) -> Column:
    """Return the comma-separated ``columns`` that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",",
        matching_condition_names(
            {name: f"NOT ({left}.{name} <=> {right}.{name})" for name in columns}
        ),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left, semi or anti join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
