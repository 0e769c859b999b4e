"""Join-based updates and deletes: UPDATE ... FROM, IN / NOT IN subqueries, cascades.

Every operator keeps the row count of the table it changes (or only removes
rows); lookups are reduced to one row per key before joining so a match can
never multiply rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.hierarchy import rows_below
from ledgerlift.operators.rows import is_true


def _on(left_keys: Sequence[str], right_keys: Sequence[str]) -> tuple[list[str], list[str]]:
    return list(left_keys), list(right_keys)


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None
                ) -> DataFrame:
    """One row per key: the first by ``order`` (a partial ``min_by`` aggregate, skew safe)."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    if order is None:
        order = [F.col(c) for c in others]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def update_from(df: DataFrame, source: DataFrame, on: Mapping[str, str],
                assignments: Mapping[str, str | Column], where: Column | None = None,
                order: Sequence[Column] | None = None, matched_col: str | None = None
                ) -> DataFrame:
    """UPDATE df FROM source: matched rows take values from ``source``; others stay.

    ``on`` maps df columns to source columns. ``assignments`` maps a df column
    to a source column name or an expression over the source columns, which are named
    ``src_<col>`` there. Several
    matches are reduced to the first by ``order`` (lowest source row otherwise).
    """
    src_keys = list(on.values())
    needed = {v for v in assignments.values() if isinstance(v, str)}
    if any(not isinstance(v, str) for v in assignments.values()):
        needed = set(source.columns)
    # Order expressions are evaluated before the projection, so they may use any
    # source column, not only the assigned ones.
    ranks = [o.alias(f"_rank{i}") for i, o in enumerate(order or [])]
    src = source.select(*src_keys, *[c for c in source.columns
                                     if c in needed and c not in src_keys], *ranks)
    src = one_per_key(src, src_keys, [F.col(f"_rank{i}") for i in range(len(ranks))] or None)
    src = src.drop(*[f"_rank{i}" for i in range(len(ranks))])
    src = src.select(*[F.col(c).alias(f"src_{c}") for c in src.columns],
                     F.lit(True).alias("_matched"))
    cond = None
    for left, right in on.items():
        c = F.col(left) == F.col(f"src_{right}")
        cond = c if cond is None else cond & c
    joined = df.join(src, cond, "left")
    hit = F.col("_matched").isNotNull()
    if where is not None:
        hit = hit & is_true(where)
    exprs = {}
    for col, val in assignments.items():
        v = F.col(f"src_{val}") if isinstance(val, str) else val
        exprs[col] = F.when(hit, v).otherwise(F.col(col))
    out = joined.withColumns(exprs)
    if matched_col:
        out = out.withColumn(matched_col, hit)
    return out.select(*df.columns, *([matched_col] if matched_col else []))


def inherit_from_parent(df: DataFrame, parent: DataFrame, fk: str, parent_key: str,
                        cols: Mapping[str, str]) -> DataFrame:
    """Correlated-subquery update: every row takes the parent's values, NULL when missing."""
    p = parent.select(F.col(parent_key).alias("_pk"),
                      *[F.col(src).alias(f"_p_{dst}") for dst, src in cols.items()])
    p = one_per_key(p, ["_pk"])
    joined = df.join(p, F.col(fk) == F.col("_pk"), "left")
    return joined.withColumns({dst: F.col(f"_p_{dst}") for dst in cols}).select(
        *df.columns, *[c for c in cols if c not in df.columns])


def clear_if_same_as_parent(df: DataFrame, parent: DataFrame, fk: str, parent_key: str,
                            col: str) -> DataFrame:
    p = one_per_key(parent.select(F.col(parent_key).alias("_pk"), F.col(col).alias("_pv")),
                    ["_pk"])
    joined = df.join(p, F.col(fk) == F.col("_pk"), "left")
    return joined.withColumn(col, F.when(~is_true(F.col(col) == F.col("_pv")), F.col(col))
                             ).select(*df.columns)


def update_if_related(df: DataFrame, other: DataFrame, on: Mapping[str, str],
                      assignments: Mapping[str, Column], flag_col: str | None = None
                      ) -> DataFrame:
    """UPDATE ... WHERE key IN (SELECT ...): a left join to the distinct keys."""
    keys = other.select(*[F.col(r).alias(f"_k_{l}") for l, r in on.items()]).distinct() \
        .withColumn("_hit", F.lit(True))
    cond = None
    for left in on:
        c = F.col(left) == F.col(f"_k_{left}")
        cond = c if cond is None else cond & c
    joined = df.join(keys, cond, "left")
    hit = F.col("_hit").isNotNull()
    out = joined.withColumns({c: F.when(hit, v).otherwise(F.col(c))
                              for c, v in assignments.items()})
    if flag_col:
        out = out.withColumn(flag_col, hit)
    return out.select(*df.columns, *([flag_col] if flag_col else []))


def delete_if_related(df: DataFrame, other: DataFrame, on: Mapping[str, str]) -> DataFrame:
    cond = [df[l] == other[r] for l, r in on.items()]
    return df.join(other, cond, "left_anti")


def purge_orphans(df: DataFrame, parent: DataFrame, on: Mapping[str, str],
                  nulls: str = "keep") -> DataFrame:
    """Delete rows whose key has no parent.

    ``nulls='keep'`` follows ``NOT IN``/``NOT EXISTS`` over a NULL-free parent
    key: a row with a NULL key is kept. ``nulls='delete'`` removes it too.
    """
    cond = [df[l] == parent[r] for l, r in on.items()]
    kept = df.join(parent.select(*on.values()).distinct(), cond, "left_semi")
    if nulls == "keep":
        any_null = None
        for l in on:
            t = F.col(l).isNull()
            any_null = t if any_null is None else any_null | t
        kept = kept.unionByName(df.filter(any_null))
    return kept


def orphan_rows(df: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Rows with a non-NULL key that has no parent: the rows ``purge_orphans`` removes."""
    cond = [df[l] == parent[r] for l, r in on.items()]
    not_null = None
    for l in on:
        t = F.col(l).isNotNull()
        not_null = t if not_null is None else not_null & t
    return df.filter(not_null).join(parent.select(*on.values()).distinct(), cond, "left_anti")


def nullify_dangling(df: DataFrame, col: str, parent: DataFrame, parent_key: str,
                     flag_col: str | None = None) -> DataFrame:
    """Keep the row and clear a key that names no parent."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    joined = df.join(keys, F.col(col) == F.col("_pk"), "left")
    dangling = F.col(col).isNotNull() & F.col("_pk").isNull()
    out = joined.withColumn("_dangling_key", dangling)
    out = out.withColumn(col, F.when(~F.col("_dangling_key"), F.col(col)))
    if flag_col:
        out = out.withColumn(flag_col, F.col("_dangling_key"))
    return out.select(*df.columns, *([flag_col] if flag_col else []))


def insert_missing(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key is absent from ``df`` (the caller appends them)."""
    return rows.join(df.select(*keys).distinct(), list(keys), "left_anti")


def expand_per_tenant(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per record and tenant.

    The result is the product of both inputs by definition (a per-company
    setting for every record). Spark broadcasts a side that is under its size limit.
    """
    return df.join(tenants, how="cross")


def resolve_external_ids(df: DataFrame, registry: DataFrame, module_col: str, name_col: str,
                         out_col: str, model: str | None = None) -> DataFrame:
    """Set ``out_col`` to the id registered for ``(module, name)`` in the registry
    (``module, fs_id, model, db_id``); NULL when nothing is registered. Several
    registrations of one name resolve to the lowest id, so rows never multiply."""
    reg = registry if model is None else registry.filter(F.col("model") == model)
    ids = reg.groupBy(F.col("module").alias("_m"), F.col("fs_id").alias("_f")).agg(
        F.min("db_id").alias("_id"))
    cols = [c for c in df.columns if c != out_col]
    return (df.join(ids, (F.col(module_col) == F.col("_m")) & (F.col(name_col) == F.col("_f")),
                    "left")
            .select(*cols, F.col("_id").alias(out_col)))


def copy_attributes(df: DataFrame, pairs: DataFrame, id_col: str, cols: Sequence[str],
                    old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Rows named as successors in ``pairs`` take ``cols`` from their predecessor row.

    Nothing changes when the predecessor or the successor row is missing. A
    successor with several predecessors takes the lowest predecessor id.
    """
    values = df.select(F.col(id_col).alias("_old"), *[F.col(c).alias(f"_v_{c}") for c in cols])
    src = (pairs.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
           .join(values, "_old")
           .groupBy("_new").agg(F.min(F.struct("_old", *[f"_v_{c}" for c in cols])).alias("_s")))
    joined = df.join(src, F.col(id_col) == F.col("_new"), "left")
    hit = F.col("_s").isNotNull()
    return joined.withColumns({c: F.when(hit, F.col(f"_s._v_{c}")).otherwise(F.col(c))
                               for c in cols}).select(*df.columns)


def cascade_delete(tables: Mapping[str, DataFrame], keys: Mapping[str, str], root: str,
                   where: Column, edges: Sequence[tuple[str, ...]],
                   protected: DataFrame | None = None
                   ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``root`` rows matching ``where`` and, along ``edges``, every row that
    depends on a deleted row; ``protected`` root ids (one column) are spared as starting points.

    ``keys`` names each table's key column; an edge ``(child, column, parent)``
    says ``child.column`` holds a key of ``parent``, an edge ``(child, column, parent, model)``
    that it holds the text ``'model,key'``. Each round looks only for rows that name a row
    deleted in the round before. A table that refers to itself is a tree, whose rows below a
    deleted one are found in few rounds whatever its depth.
    Returns ``(remaining tables, deleted rows as (source, row_id))``.
    """
    start = tables[root].filter(is_true(where)).select(F.col(keys[root]).alias("row_id"))
    if protected is not None:
        start = start.join(protected.toDF("row_id"), "row_id", "left_anti")
    trees = {child: column for child, column, parent, *text in edges if child == parent and not text}
    dead: dict[str, DataFrame] = {}
    fresh = {root: start.distinct()}
    while fresh:
        for name, ids in fresh.items():
            if name in trees:
                ids = rows_below(tables[name], keys[name], trees[name], ids)
            if name in dead:
                ids = ids.join(dead[name], "row_id", "left_anti")
            fresh[name] = ids.checkpoint(eager=True)
        fresh = {name: ids for name, ids in fresh.items() if name not in dead or not ids.isEmpty()}
        for name, ids in fresh.items():
            dead[name] = dead[name].unionByName(ids) if name in dead else ids
        found: dict[str, DataFrame] = {}
        for child, column, parent, *model in edges:
            if parent in fresh and not (child == parent and trees.get(child) == column):
                named = F.concat(F.lit(f"{model[0]},"), F.col("row_id").cast("string")) if model else F.col("row_id")
                hit = tables[child].join(fresh[parent].select(named.alias("_named")), F.col(column) == F.col("_named"),
                                         "left_semi").select(F.col(keys[child]).alias("row_id"))
                found[child] = found[child].unionByName(hit) if child in found else hit
        fresh = {child: ids.distinct() for child, ids in found.items()}
    remaining = {name: (df.join(dead[name].withColumnRenamed("row_id", keys[name]), keys[name],
                                "left_anti") if name in dead else df)
                 for name, df in tables.items()}
    deleted = None
    for name, ids in dead.items():
        part = ids.select(F.lit(name).alias("source"), "row_id")
        deleted = part if deleted is None else deleted.unionByName(part)
    return remaining, deleted
