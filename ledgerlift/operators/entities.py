"""References between tables, by id or as ``'model,id'`` text: following them to any table,
and merging records together with everything that names them."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.references import make_reference, reference_id, reference_model

CHANGES = ["source", "row_id", "column_name", "old_id", "new_id"]


@dataclass(frozen=True)
class Entity:
    """A table of records: its model name in references, its key and, where rows must
    differ in some columns, those columns (``unique``)."""
    model: str
    key: str
    unique: tuple[str, ...] = ()


@dataclass(frozen=True)
class Link:
    """``table.column`` names a record of ``model``: by its id, or by ``'model,id'`` if ``text``."""
    table: str
    column: str
    model: str
    text: bool = False

    def target(self) -> Column:
        """Id of the record named, NULL if the value names no record of the model."""
        if not self.text:
            return F.col(self.column)
        return F.when(reference_model(self.column) == self.model, reference_id(self.column))

    def naming(self, record: Column) -> Column:
        return make_reference(self.model, record) if self.text else record


def _repoint(df: DataFrame, links: Sequence[Link], mapping: DataFrame) -> DataFrame:
    """``df`` with old ids replaced; ``_repointed`` marks the rows that changed."""
    for link in links:
        step = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
        df = df.join(step, link.target() == F.col("_old"), "left").withColumns({
            link.column: F.when(F.col("_new").isNull(), F.col(link.column)).otherwise(link.naming(F.col("_new"))),
            "_repointed": F.col("_repointed") | F.col("_new").isNotNull()}).drop("_old", "_new")
    return df


def _became_equal(df: DataFrame, entity: Entity) -> DataFrame:
    """``(old_id, new_id)`` of repointed rows that now equal another row in the unique columns.

    A row that was there before is kept rather than a repointed one, then the lowest key.
    Rows that were equal before the merge are left alone.
    """
    groups = df.groupBy(*entity.unique).agg(
        F.min(F.struct("_repointed", entity.key))[entity.key].alias("_kept"), F.max("_repointed").alias("_any"))
    groups = groups.filter("_any").select(*[F.col(c).alias(f"_u_{c}") for c in entity.unique], "_kept")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_u_{c}")) for c in entity.unique])
    return df.filter("_repointed").join(groups, same).filter(F.col(entity.key) != F.col("_kept")).select(
        F.col(entity.key).alias("old_id"), F.col("_kept").alias("new_id")).distinct()


def merge_entities(tables: Mapping[str, DataFrame], entities: Mapping[str, Entity], links: Sequence[Link],
                   merged: str, mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge records of table ``merged`` by ``mapping`` (``old_id, new_id``, each old id once
    and no new id among the old ones) and repoint every link to them.

    Rows that become equal thereby are merged in turn, along with what names them, until
    nothing more becomes equal. Returns the tables and the changes: per repointed value its row
    and column with old and new id; per merged row its key column, its id and its successor's.
    """
    tables = {name: df.withColumn("_repointed", F.lit(False)) for name, df in tables.items()}
    waiting, changes = [(merged, mapping.select("old_id", "new_id"))], []
    while waiting:
        name, step = waiting.pop(0)
        entity, step = entities[name], step.checkpoint(eager=True)
        if step.isEmpty():
            continue
        changes.append(step.select(F.lit(name).alias("source"), F.col("old_id").alias("row_id"),
                                   F.lit(entity.key).alias("column_name"), "old_id", "new_id"))
        tables[name] = tables[name].join(step.select(F.col("old_id").alias(entity.key)), entity.key, "left_anti")
        for table in dict.fromkeys(link.table for link in links if link.model == entity.model):
            own = [link for link in links if link.table == table and link.model == entity.model]
            for link in own:
                hits = tables[table].select(F.col(entities[table].key).alias("row_id"), link.target().alias("old_id"))
                changes.append(hits.join(step, "old_id").select(
                    F.lit(table).alias("source"), "row_id", F.lit(link.column).alias("column_name"), "old_id", "new_id"))
            tables[table] = _repoint(tables[table], own, step)
            if entities[table].unique:
                waiting.append((table, _became_equal(tables[table], entities[table])))
    none = mapping.limit(0).select(F.lit("").alias("source"), F.col("old_id").alias("row_id"),
                                   F.lit("").alias("column_name"), "old_id", "new_id")
    # Copies of a row change alike and are listed once.
    return ({name: df.drop("_repointed") for name, df in tables.items()},
            reduce(DataFrame.union, changes, none).select(*CHANGES).distinct())


def record_index(tables: Mapping[str, DataFrame], entities: Mapping[str, Entity],
                 attributes: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """``(model, id, ...)`` over the records of all tables, with ``attributes`` by table and
    name; a table without an attribute has NULL there. One join follows a reference to any model."""
    names = list(dict.fromkeys(a for own in attributes.values() for a in own))
    return reduce(DataFrame.union, [
        df.select(F.lit(entities[table].model).alias("model"), F.col(entities[table].key).alias("id"),
                  *[attributes.get(table, {}).get(a, F.lit(None)).cast("bigint").alias(a) for a in names]).distinct()
        for table, df in tables.items()])


def follow_references(df: DataFrame, column: str, index: DataFrame) -> DataFrame:
    """``df`` with ``model``, ``record_id``, ``status`` and the index's attributes (prefix
    ``found_``) for the ``'model,id'`` text in ``column``.

    ``status`` is ``none`` (no reference), ``junk`` (no id), ``unknown`` (a model without a
    table), ``missing`` or ``found``. Several entries of one record count as the lowest.
    """
    attributes = [c for c in index.columns if c not in ("model", "id")]
    one = index.groupBy(F.col("model").alias("_model"), F.col("id").alias("_id")).agg(
        F.min(F.struct(F.lit(True).alias("there"), *attributes)).alias("_record"))
    known = [row["model"] for row in index.select("model").distinct().collect()]
    # References that cannot be found match no entry. Dealt by model and id they would meet in one
    # task per model, so a hash of the whole row spreads them (maps and variants have no hash).
    hashed = F.hash(*[name for name, kind in df.dtypes if not re.search("map<|variant", kind)])
    parsed = df.withColumns({"model": reference_model(column), "record_id": reference_id(column)}).withColumn(
        "_at", F.coalesce(F.when(F.col("model").isin(known), F.col("record_id")), hashed))
    joined = parsed.join(one, (F.col("model") == F.col("_model")) & (F.col("_at") == F.col("_id"))
                         & F.col("record_id").isNotNull(), "left")
    status = (F.when(F.col("model").isNull(), "none").when(F.col("record_id").isNull(), "junk")
              .when(~F.col("model").isin(known), "unknown").when(F.col("_record").isNull(), "missing").otherwise("found"))
    return joined.select(*df.columns, "model", "record_id", status.alias("status"),
                         *[F.col("_record")[a].alias(f"found_{a}") for a in attributes])
