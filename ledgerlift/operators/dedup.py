"""Duplicate detection, survivor selection and entity merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.components import component_labels


def duplicate_keys(df: DataFrame, keys: Sequence[str], where: Column | None = None,
                   count_col: str = "n_rows") -> DataFrame:
    """Keys occurring more than once, with their row counts (partial aggregation)."""
    src = df.filter(where) if where is not None else df
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(
        F.col(count_col) > 1)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  id_col: str) -> DataFrame:
    """The ``id_col`` of the first row per key by ``order``; NULL keys form one group.

    A grouped ``min`` of a struct is computed map-side first, so a key holding a
    large share of the rows never gathers in one task.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(id_col))
    return df.groupBy(*keys).agg(F.min(packed)[id_col].alias(id_col))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], id_col: str
               ) -> DataFrame:
    """Keep the first row per key (by ``order``), dropping the rest."""
    winners = first_per_key(df, keys, order, id_col)
    return df.join(winners.select(id_col), id_col, "left_semi")


def demote_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      id_col: str, assignments: Mapping[str, Column],
                      where: Column | None = None) -> DataFrame:
    """Keep all rows; rows other than the first per key take ``assignments``."""
    src = df.filter(where) if where is not None else df
    winners = first_per_key(src, keys, order, id_col).select(
        F.col(id_col).alias("_winner"), F.lit(True).alias("_first"))
    scope = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    joined = df.join(winners, F.col(id_col) == F.col("_winner"), "left")
    demote = scope & F.col("_first").isNull()
    return joined.withColumns({c: F.when(demote, v).otherwise(F.col(c))
                               for c, v in assignments.items()}).select(*df.columns)


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Group nodes that share a ``via`` value, transitively.

    Returns ``(node, component)`` where the component is the lowest node id of the
    group. Every node is linked to the lowest node of each value it has, so a value
    shared by many nodes gives one link each.
    """
    links = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    lowest = links.filter(F.col("v").isNotNull()).groupBy("v").agg(F.min("n").alias("low"))
    labels = component_labels(links.join(lowest, "v"), "n", "low")
    return links.select("n").distinct().join(labels, F.col("n") == F.col("node"), "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component"))


def survivor_map(rows: DataFrame, key: str, entity: str, order: Sequence[Column]
                 ) -> DataFrame:
    """Map every entity sharing a ``key`` value (transitively) to its group's survivor.

    The survivor is the entity of the first row of the group by ``order``.
    Returns ``(entity, survivor)`` for every non-survivor of groups with at
    least two entities; applying it once reaches a fixed point.
    """
    comps = connected_components(rows.select(entity, key), entity, key)
    tagged = rows.join(comps, entity)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(entity))
    surv = tagged.groupBy("component").agg(
        F.min(packed)[entity].alias("survivor"),
        F.count_distinct(entity).alias("_n"))
    return (comps.join(surv.filter(F.col("_n") > 1), "component")
            .filter(F.col(entity) != F.col("survivor"))
            .select(entity, "survivor"))


def remap_keys(df: DataFrame, cols: Sequence[str], mapping: DataFrame, old: str, new: str,
               scope: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Replace old ids by new ones in ``cols``; ``scope`` adds (df column, mapping column)
    pairs that must also match, such as the company. An old id listed more than once takes
    the lowest new one."""
    out = df
    for col in cols:
        scoped = [F.col(mc).alias(f"_s_{dc}") for dc, mc in scope]
        m = mapping.groupBy(F.col(old).alias("_old"), *scoped).agg(F.min(new).alias("_new"))
        cond = F.col(col) == F.col("_old")
        for dc, _ in scope:
            cond = cond & F.col(dc).eqNullSafe(F.col(f"_s_{dc}"))
        out = (out.join(m, cond, "left")
               .withColumn(col, F.coalesce(F.col("_new"), F.col(col)))
               .select(*df.columns))
    return out


def consolidate_rows(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]
                     ) -> DataFrame:
    """One row per key: the lowest ``order`` value and, per column, the first non-NULL
    value by ``order``. NULL keys compare equal."""
    aggs = [F.min(order).alias(order)]
    for c in cols:
        aggs.append(F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order), F.col(c))))[c]
                    .alias(c))
    return df.groupBy(*keys).agg(*aggs)
