"""Moving links between lookup records: variants, migrated lookups, default links,
catch-all children, two-level trees and fallback links.

Each operator works on whole tables with joins and grouped aggregates; per-key
picks use ``min``/``max_by`` of structs, which Spark combines map-side, so a key
that holds a large share of the rows is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.functions.references import make_reference


def next_id(df: DataFrame, id_col: str) -> int:
    """One above the highest ``id_col`` (1 for an empty table); one aggregate row."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0] + 1


def relink_to_variant(links: DataFrame, link_col: str, targets: DataFrame, target_id: str,
                      name_col: str, kind_col: str, old_kind: str, new_kind: str,
                      scope: Sequence[str] = (), owner_col: str | None = None) -> DataFrame:
    """Move links to targets of ``old_kind`` onto the same-named target of ``new_kind``.

    The replacement is the lowest-id target of ``new_kind`` with the same name
    (and the same ``scope`` columns); links without one stay. ``relinked``
    marks moved links. With ``owner_col`` the links are a set per owner, so a
    moved link that the owner already has is dropped.
    """
    old = targets.filter(F.col(kind_col) == old_kind).select(
        F.col(target_id).alias("_old"), name_col, *scope)
    new = (targets.filter(F.col(kind_col) == new_kind).groupBy(name_col, *scope)
           .agg(F.min(target_id).alias("_new")))
    mapping = old.join(new, [name_col, *scope]).select("_old", "_new")
    moved = (links.join(mapping, F.col(link_col) == F.col("_old"), "left")
             .withColumn("relinked", F.col("_new").isNotNull())
             .withColumn(link_col, F.coalesce(F.col("_new"), F.col(link_col)))
             .select(*links.columns, "relinked"))
    if owner_col is None:
        return moved
    keep = moved.groupBy(owner_col, link_col).agg(F.min(F.struct(
        F.col("relinked"), *[F.col(c) for c in links.columns if c not in (owner_col, link_col)]
    )).alias("_r"))
    others = [c for c in links.columns if c not in (owner_col, link_col)]
    return keep.select(owner_col, link_col, *[F.col(f"_r.{c}").alias(c) for c in others],
                       F.col("_r.relinked").alias("relinked")).select(*links.columns, "relinked")


def migrate_lookup(old: DataFrame, existing: DataFrame, pinned: Mapping[int, int],
                   carried: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Move lookup rows ``(id, name, *carried)`` into a new table that already has ``existing``
    ``(id, name, *carried)`` rows.

    A pinned old id maps onto the given existing id; every other old row
    becomes a new row with the next free ids, in old-id order. Returns
    ``(mapping (old_id, new_id), new rows)``.
    """
    pins = old.sparkSession.createDataFrame(
        [(int(k), int(v)) for k, v in pinned.items()], "old_id bigint, new_id bigint")
    start = next_id(existing, "id")
    moving = old.join(pins, F.col("id") == F.col("old_id"), "left_anti")
    created = sequential_ids(moving.select(F.col("id").alias("old_id"), "name", *carried),
                             ["old_id"], start=start, id_col="new_id")
    mapping = created.select("old_id", "new_id").unionByName(
        pins.join(old.select(F.col("id").alias("old_id")), "old_id", "left_semi"))
    rows = created.select(F.col("new_id").alias("id"), "name", *carried)
    return mapping, rows


def remap_by_name(records: DataFrame, col: str, old: DataFrame, statuses: DataFrame,
                  aliases: Mapping[str, str]) -> DataFrame:
    """Point ``col`` (an old lookup id) at the new row with the old row's name, after aliases.

    A name with no new row leaves the column NULL.
    """
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]) if aliases else None
    name = F.col("_name")
    target = F.coalesce(F.try_element_at(alias_map, name), name) if alias_map is not None else name
    names = old.select(F.col("id").alias("_oid"), F.col("name").alias("_name")).select(
        "_oid", target.alias("_target"))
    by_name = statuses.groupBy(F.col("name").alias("_target")).agg(F.min("id").alias("_sid"))
    lookup = names.join(by_name, "_target", "left").select("_oid", "_sid")
    return (records.join(lookup, F.col(col) == F.col("_oid"), "left")
            .withColumn(col, F.col("_sid")).select(*records.columns))


def carry_translations(translations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Translations ``(res_id, lang, value)`` of moved rows, re-keyed to the new ids."""
    return (translations.join(mapping, F.col("res_id") == F.col("old_id"))
            .select(F.col("new_id").alias("res_id"), "lang", "value"))


def add_default_links(owners: DataFrame, links: DataFrame, registry: DataFrame,
                      prefixes: Sequence[tuple[str, str]], group_model: str = "res.group"
                      ) -> DataFrame:
    """New ``(owner, group)`` links giving owners the default group of their model's module.

    ``owners`` is ``(owner, model)``, ``links`` is ``(owner, group)`` and the
    registry maps ``(module, fs_id)`` to group ids. The module is the first
    prefix in ``prefixes`` (``(prefix, default fs_id)`` pairs, in order) that
    the model starts with. Owners without groups are left alone, as are owners
    that already have the default group or whose only group is a core group
    of that module.
    """
    index = F.coalesce(*[F.when(F.col("model").startswith(p), F.lit(i + 1))
                         for i, (p, _) in enumerate(prefixes)])
    modules = F.array(*[F.lit(p) for p, _ in prefixes])
    defaults = F.array(*[F.lit(g) for _, g in prefixes])
    owned = owners.select("owner", index.alias("_i")).filter(F.col("_i").isNotNull()).select(
        "owner", F.element_at(modules, F.col("_i")).alias("module"),
        F.element_at(defaults, F.col("_i")).alias("fs_id"))
    groups = registry.filter(F.col("model") == group_model)
    default_ids = groups.groupBy("module", "fs_id").agg(F.min("db_id").alias("default_group"))
    core = groups.select(F.col("module").alias("_core_module"), F.col("db_id").alias("_core"))
    wanted = owned.join(default_ids, ["module", "fs_id"]).select("owner", "module",
                                                                 "default_group")
    per_owner = (links.join(wanted, "owner")
                 .join(core, (F.col("group") == F.col("_core"))
                       & (F.col("module") == F.col("_core_module")), "left")
                 .groupBy("owner", "default_group").agg(
                     F.count(F.lit(1)).alias("n_groups"),
                     F.count("_core").alias("n_core"),
                     F.max((F.col("group") == F.col("default_group")).cast("int")).alias("has")))
    add = ~((F.col("n_core") == 1) & (F.col("n_groups") == 1)) & (F.col("has") == 0)
    return per_owner.filter(add).select("owner", F.col("default_group").alias("group"))


def ensure_last_child(parents: DataFrame, parent_key: str, children: DataFrame,
                      child_parent: str, order: Sequence[str], is_catch_all: Column,
                      values: Mapping[str, Column], id_col: str) -> DataFrame:
    """Catch-all children to append: one per parent with no children or whose last child
    (by ``order``) is not a catch-all. New ids continue after the highest child id."""
    last = children.groupBy(child_parent).agg(F.max_by(
        F.coalesce(is_catch_all, F.lit(False)), F.struct(*order)).alias("_last_ok"))
    need = (parents.select(F.col(parent_key).alias(child_parent)).distinct()
            .join(last, child_parent, "left")
            .filter(~F.coalesce(F.col("_last_ok"), F.lit(False))))
    rows = need.select(child_parent, *[v.alias(k) for k, v in values.items()])
    return sequential_ids(rows, [child_parent], start=next_id(children, id_col), id_col=id_col
                          ).select(id_col, child_parent, *values)


def two_level_tree(parents: DataFrame, children: DataFrame, keep_parent: Column,
                   keep_child: Column, parent_fields: Mapping[str, Column],
                   child_fields: Mapping[str, Column], parent_model: str, child_model: str
                   ) -> tuple[DataFrame, DataFrame]:
    """One tree table from two flat ones: kept parents are roots, kept children hang below.

    ``parents`` has ``id``; ``children`` has ``id`` and ``parent`` (a parent id).
    Roots are numbered first (by parent id), then children (by child id).
    Returns ``(nodes, child_links)``: nodes ``(node_id, parent_node, source, *fields)``,
    and for every child of a kept parent, kept or not, the root it now belongs to.
    """
    roots = parents.filter(F.coalesce(keep_parent, F.lit(False))).select(
        F.col("id").alias("_src"), *[v.alias(k) for k, v in parent_fields.items()])
    roots = sequential_ids(roots, ["_src"], start=1, id_col="node_id")
    root_ids = roots.select(F.col("_src").alias("parent"), F.col("node_id").alias("root"))
    attached = children.join(root_ids, "parent")
    links = attached.select(F.col("id").alias("child"), "root")
    kept = attached.filter(F.coalesce(keep_child, F.lit(False))).select(
        F.col("id").alias("_src"), "root", *[v.alias(k) for k, v in child_fields.items()])
    kept = sequential_ids(kept, ["_src"], start=next_id(roots, "node_id"), id_col="node_id")
    fields = list(parent_fields)
    nodes = (roots.select("node_id", F.lit(None).cast("bigint").alias("parent_node"),
                          make_reference(parent_model, "_src").alias("source"), *fields)
             .unionByName(kept.select("node_id", F.col("root").alias("parent_node"),
                                      make_reference(child_model, "_src").alias("source"),
                                      *list(child_fields))))
    return nodes, links


def link_with_fallback(rows: DataFrame, by_name: DataFrame, by_pair: DataFrame,
                       name_col: str, pair_cols: Sequence[str], name_model: str,
                       pair_model: str) -> DataFrame:
    """Link each row to a ``by_name`` target (``id``, ``name``) whose name equals ``name_col``,
    else to the lowest-id ``by_pair`` target (``id`` and ``pair_cols``) matching the row.

    Adds ``origin`` (``'model,id'``) and ``project`` (the name target's id, if
    that is the link). Rows matching neither keep NULLs.
    """
    names = by_name.groupBy(F.col("name").alias("_n")).agg(F.min("id").alias("_name_id"))
    pairs = by_pair.groupBy(*[F.col(c).alias(f"_p_{c}") for c in pair_cols]).agg(
        F.min("id").alias("_pair_id"))
    cond = None
    for c in pair_cols:
        t = F.col(c) == F.col(f"_p_{c}")
        cond = t if cond is None else cond & t
    joined = (rows.join(names, F.col(name_col) == F.col("_n"), "left")
              .join(pairs, cond, "left"))
    origin = F.coalesce(make_reference(name_model, "_name_id"),
                        make_reference(pair_model, "_pair_id"))
    return joined.select(*rows.columns, origin.alias("origin"),
                         F.col("_name_id").alias("project"))


def split_links(links: DataFrame, owner_col: str, target_col: str, mapping: DataFrame,
                old: str = "old", new: str = "new") -> DataFrame:
    """``(owner, target)`` links after replacing every mapped target by all its successors.

    Unmapped links stay; a successor link the owner already has is not added
    twice, and the result holds each link once.
    """
    m = mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new")).distinct()
    pairs = links.select(owner_col, target_col)
    moved = (pairs.join(m, F.col(target_col) == F.col("_old"))
             .select(owner_col, F.col("_new").alias(target_col)))
    kept = pairs.join(m.select("_old").distinct(), F.col(target_col) == F.col("_old"), "left_anti")
    return kept.unionByName(moved).distinct()


def longest_prefix_match(df: DataFrame, key: str, code: str, index: DataFrame, index_code: str, value: str,
                         max_strip: int | None = None) -> DataFrame:
    """``(key, matched code, value)``: for every row the entry of ``index`` with the longest code
    that the row's code starts with, having at most ``max_strip`` characters less.

    Rows are joined by equality with their prefixes, and only with those of a length that the
    index has. Rows without a match are left out; entries that share a code count as the lowest ``value``.
    """
    entries = index.filter(F.col(index_code) != "").groupBy(F.col(index_code).alias("_prefix")).agg(F.min(value).alias("_value"))
    lengths = entries.select(F.char_length("_prefix").alias("n")).distinct()
    lengths = sorted(row["n"] for row in lengths.collect())
    if not lengths:
        return df.select(key, F.col(code).alias(index_code), F.lit(None).cast(index.schema[value].dataType).alias(value)).limit(0)
    size = F.char_length(code)
    fits = F.filter(F.lit(lengths), lambda n: (n <= size) & (n >= size - (F.lit(max_strip) if max_strip is not None else size)))
    prefixes = df.select(key, F.explode(F.transform(fits, lambda n: F.substring(F.col(code), F.lit(1), n))).alias("_prefix"))
    best = prefixes.join(entries, "_prefix").groupBy(key).agg(
        F.max(F.struct(F.char_length("_prefix").alias("n"), "_prefix", "_value")).alias("best"))
    return best.select(key, F.col("best._prefix").alias(index_code), F.col("best._value").alias(value))
