"""Comparing two copies of a table by digests of groups of rows, whatever the order of the rows.

A row's group follows from a hash of its key. The digest of a group is a sum of row hashes, so
it is combined map-side and repeated rows count. Only groups whose digests differ need a
second look at their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 1024


def _tagged_rows(left: DataFrame, right: DataFrame, key: Sequence[str], groups: int) -> DataFrame:
    """``(<key>, row_group, side, print)`` for all rows; ``side`` is 1 on the left and -1 on the right."""
    def rows(df: DataFrame, side: int) -> DataFrame:
        # As JSON a NULL keeps its place, in arrays too; Spark's hash functions pass over it.
        text: Column = F.to_json(F.struct(*sorted(df.columns)), {"ignoreNullFields": "false"})
        name = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
        return df.select(*key, F.pmod(F.xxhash64(name), F.lit(groups)).cast("int").alias("row_group"),
                         F.lit(side).alias("side"), F.xxhash64(text).alias("print"))
    return rows(left, 1).unionByName(rows(right, -1))


def compare_groups(left: DataFrame, right: DataFrame, key: Sequence[str], groups: int = GROUPS) -> DataFrame:
    """``(row_group, rows_left, rows_right, equal)`` per group of rows that either table has.

    Tables are equal if they have the same rows equally often and the same column names.
    """
    halves = [F.shiftrightunsigned("print", 32), F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))]
    return _tagged_rows(left, right, key, groups).groupBy("row_group").agg(
        F.count_if(F.col("side") == 1).alias("rows_left"), F.count_if(F.col("side") == -1).alias("rows_right"),
        *[F.sum(half * F.col("side")).alias(f"rest{k}") for k, half in enumerate(halves)]).select(
        "row_group", "rows_left", "rows_right",
        ((F.col("rows_left") == F.col("rows_right")) & (F.col("rest0") == 0) & (F.col("rest1") == 0)).alias("equal"))


def different_rows(left: DataFrame, right: DataFrame, key: Sequence[str], groups: int = GROUPS) -> DataFrame:
    """``(<key>, status)`` for every key whose rows differ: ``missing`` on the right, ``extra``
    there, or ``changed``. Only rows of groups that differ are shuffled, as key and hash."""
    apart = compare_groups(left, right, key, groups).filter("NOT equal").select("row_group")
    surplus = _tagged_rows(left, right, key, groups).join(F.broadcast(apart), "row_group", "left_semi").groupBy(
        *key, "print").agg(F.sum("side").alias("rest")).filter("rest <> 0")
    return surplus.groupBy(*key).agg(F.max("rest").alias("most"), F.min("rest").alias("least")).select(
        *key, F.when(F.col("least") > 0, "missing").when(F.col("most") < 0, "extra").otherwise("changed").alias("status"))
