"""Registry of records loaded from module files: renames, value patches, tax links."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerlift.sources.tables import read_table

TAX = "account.tax"
TAX_TEMPLATE = "account.tax.template"

# Default identifier rules (guard LIKE pattern, old text, new text), applied in order.
DEFAULT_RULES = [("pgc_%", "pgc_", "chart_"), ("%_child", "_child", ""), ("vat_%", "vat_", "tax_")]

# Default value patches: keys whose pairs are removed, and keys whose value is replaced
# by the given JSON text.
DEFAULT_DROP_KEYS = ["deferral", "style"]
DEFAULT_SET_VALUES = {"update_unit_price": "false"}

# Suffixes a part of a compound tax name may carry that the successor tax lacks.
TAX_PART_SUFFIXES = ["_child", "_ded"]


# A quoted JSON text, and white space outside of quoted texts.
JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
JSON_BLANKS = rf'({JSON_TEXT})|\s+'


def patch_pairs(value: Column, drop: Iterable[str], set_values: Mapping[str, str]
                ) -> tuple[Column, Column]:
    """(patched text, changed) for a JSON list of ``[key, value]`` pairs.

    Values that are not such a list, or where no key matches, are returned
    byte for byte. A patched list loses the white space between its parts; the
    values that stay keep their own text, so ``10.0`` does not become ``10``.
    """
    drop = list(drop)
    touched = drop + list(set_values)
    if not touched:
        return value, F.lit(False)
    # The same list twice: parsed, to read keys, and as the text of each pair.
    parsed = F.try_variant_get(F.try_parse_json(value), "$", "array<array<variant>>")
    texts = F.from_json(F.regexp_replace(value, JSON_BLANKS, "$1"), "array<string>")
    pairs = F.arrays_zip(
        F.transform(parsed, lambda e: F.try_variant_get(F.get(e, F.lit(0)), "$", "string")).alias("key"),
        texts.alias("text"))
    well_formed = F.forall(parsed, lambda e: (F.size(e) == 2)
                           & (F.schema_of_variant(F.get(e, F.lit(0))) == "STRING"))
    changed = F.coalesce(well_formed & F.exists(pairs, lambda p: p["key"].isin(touched)), F.lit(False))

    def render(p: Column) -> Column:
        text = p["text"]
        for key, new in set_values.items():
            text = F.when(p["key"] == key, F.concat(
                F.regexp_extract(p["text"], rf"^\[{JSON_TEXT},", 0), F.lit(f"{new}]"))).otherwise(text)
        return text

    kept = F.filter(pairs, lambda p: ~p["key"].isin(drop)) if drop else pairs
    text = F.concat(F.lit("["), F.array_join(F.transform(kept, render), ","), F.lit("]"))
    return F.when(changed, text).otherwise(value), changed


def registry_json_patch(spark: SparkSession, root: str,
                        drop: Iterable[str] = tuple(DEFAULT_DROP_KEYS),
                        set_values: Mapping[str, str] | None = None) -> DataFrame:
    registry = read_table(spark, root, "model_data", ["record_id", "fs_values"])
    text, changed = patch_pairs(F.col("fs_values"), drop,
                                DEFAULT_SET_VALUES if set_values is None else set_values)
    return registry.select("record_id", text.alias("fs_values"), changed.alias("changed"))


def template_taxes(registry: DataFrame) -> DataFrame:
    templates = registry.filter(F.col("model") == TAX_TEMPLATE).select(
        "module", "fs_id", F.col("db_id").alias("template_id"))
    taxes = (registry.filter(F.col("model") == TAX).groupBy("module", "fs_id")
             .agg(F.min("db_id").alias("tax_id")))
    return templates.join(taxes, ["module", "fs_id"], "left")


def tax_template_to_tax(spark: SparkSession, root: str) -> DataFrame:
    return template_taxes(read_table(spark, root, "model_data", ["module", "fs_id", "model", "db_id"]))


def strip_suffixes(part: Column, suffixes: Sequence[str] = tuple(TAX_PART_SUFFIXES)) -> Column:
    """Remove one anchored suffix (never a set of trailing characters)."""
    out = part
    for s in suffixes:
        out = F.when(out.endswith(F.lit(s)),
                     out.substr(F.lit(1), F.char_length(out) - len(s))).otherwise(out)
    return out


def _tax_parts(registry: DataFrame) -> DataFrame:
    """Every part of the compound or suffixed tax names, with the tax it names if any."""
    taxes = registry.filter(F.col("model") == TAX).select(
        "module", "fs_id", F.col("db_id").alias("tax"))
    old = taxes.filter(F.col("fs_id").contains("+") | F.col("fs_id").endswith("_child")
                       | F.col("fs_id").endswith("_ded"))
    parts = old.select(F.col("tax").alias("old_tax"), F.col("fs_id").alias("old_fs_id"),
                       F.col("module").alias("old_module"),
                       F.posexplode(F.split("fs_id", r"\+")).alias("position", "raw_part"))
    parts = parts.withColumn("part", strip_suffixes(F.col("raw_part")))
    cand = taxes.select(F.col("fs_id").alias("part"), F.col("module").alias("cand_module"),
                        F.col("tax").alias("cand_tax"))
    return (parts.join(cand, "part", "left")
            .groupBy("old_tax", "old_fs_id", "position", "part")
            .agg(F.min(F.when(F.col("cand_tax").isNotNull(), F.struct(
                (F.col("cand_module") != F.col("old_module")).alias("o"), F.col("cand_tax"))))["cand_tax"]
                .alias("new_tax")))


def successor_mapping(registry: DataFrame) -> DataFrame:
    """``(old_tax, old_fs_id, position, part, new_tax)`` for compound or suffixed taxes.

    A name such as ``vat_rec_21+vat_ex_21_child`` is split at '+', each part loses
    an anchored suffix, and each part resolves to the tax registered under that
    name, preferring the same module, then the lowest id. A tax is replaced only if
    all its parts resolve; otherwise a part of what it charges would be lost.
    """
    parts = _tax_parts(registry)
    partial = parts.filter(F.col("new_tax").isNull()).select("old_tax", "old_fs_id").distinct()
    return parts.join(partial, ["old_tax", "old_fs_id"], "left_anti").filter(F.col("new_tax") != F.col("old_tax"))


def unresolved_parts(registry: DataFrame) -> DataFrame:
    """``(old_tax, old_fs_id, position, part)``: name parts that no registered tax has."""
    return _tax_parts(registry).filter(F.col("new_tax").isNull()).drop("new_tax")


def unresolved_tax_parts(spark: SparkSession, root: str) -> DataFrame:
    """What keeps compound or suffixed taxes from being replaced."""
    return unresolved_parts(read_table(spark, root, "model_data", ["module", "fs_id", "model", "db_id"]))


def tax_successor_mapping(spark: SparkSession, root: str) -> DataFrame:
    return successor_mapping(read_table(spark, root, "model_data",
                                        ["module", "fs_id", "model", "db_id"]))


def single_successors(registry: DataFrame) -> DataFrame:
    """``(old_tax, new_tax)`` for taxes whose name has a single part."""
    return (successor_mapping(registry).filter(~F.col("old_fs_id").contains("+"))
            .groupBy("old_tax").agg(F.min("new_tax").alias("new_tax")))


def read_xml_records(spark: SparkSession, path: str, model: str) -> DataFrame:
    """Record ids of one model from module XML files (``<record model=.. id=..>``).

    Files kept in ``module=<name>`` folders also give each id its module.
    """
    records = (spark.read.format("xml").option("rowTag", "record")
               .option("attributePrefix", "_").load(path))
    keys = (["module"] if "module" in records.columns else [])
    return (records.filter(F.col("_model") == model)
            .select(*keys, F.col("_id").alias("fs_id")).distinct())


def current_registry_entries(registry: DataFrame, xml_ids: DataFrame, model: str) -> DataFrame:
    """Registry rows of ``model`` with ``current`` telling whether the module files still
    define them (matched on module and id when the files name their module)."""
    keys = ["module", "fs_id"] if "module" in xml_ids.columns else ["fs_id"]
    ids = xml_ids.select(*keys).distinct().withColumn("current", F.lit(True))
    return (registry.filter(F.col("model") == model).join(ids, keys, "left")
            .select("record_id", "module", "fs_id", "db_id",
                    F.coalesce("current", F.lit(False)).alias("current")))


def registry_entries_from_xml(spark: SparkSession, registry: DataFrame, xml_path: str,
                              model: str) -> DataFrame:
    """Which registry entries of ``model`` the module XML files under ``xml_path`` still define."""
    return current_registry_entries(registry, read_xml_records(spark, xml_path, model), model)


TAX_TEMPLATE_TO_TAX_SQL = """
SELECT t.module, t.fs_id, t.db_id AS template_id, min(x.db_id) AS tax_id
FROM model_data t LEFT JOIN model_data x ON x.model = 'account.tax' AND x.module = t.module
  AND x.fs_id = t.fs_id
WHERE t.model = 'account.tax.template' GROUP BY t.module, t.fs_id, t.db_id
"""

REGISTRY_IDENTIFIER_REWRITE_SQL = """
WITH a AS (SELECT record_id, fs_id AS orig,
  CASE WHEN fs_id LIKE 'pgc_%' THEN replace(fs_id, 'pgc_', 'chart_') ELSE fs_id END AS v1 FROM model_data),
b AS (SELECT *, CASE WHEN v1 LIKE '%_child' THEN replace(v1, '_child', '') ELSE v1 END AS v2 FROM a),
c AS (SELECT *, CASE WHEN v2 LIKE 'vat_%' THEN replace(v2, 'vat_', 'tax_') ELSE v2 END AS v3 FROM b)
SELECT record_id, v3 AS fs_id, v3 <> orig AS changed FROM c
"""


# Common table expressions ending in ``successors``: the tax successor mapping in SQL.
TAX_SUCCESSORS_CTE_SQL = """
WITH taxes AS (SELECT module, fs_id, db_id AS tax FROM model_data WHERE model = 'account.tax'),
old AS (SELECT * FROM taxes
        WHERE contains(fs_id, '+') OR ends_with(fs_id, '_child') OR ends_with(fs_id, '_ded')),
parts AS (
  SELECT tax AS old_tax, fs_id AS old_fs_id, module AS old_module,
    unnest(range(len(string_split(fs_id, '+')))) AS position,
    unnest(string_split(fs_id, '+')) AS raw_part
  FROM old),
s1 AS (SELECT *, CASE WHEN ends_with(raw_part, '_child')
                      THEN left(raw_part, length(raw_part) - 6) ELSE raw_part END AS p1
       FROM parts),
s2 AS (SELECT *, CASE WHEN ends_with(p1, '_ded') THEN left(p1, length(p1) - 4) ELSE p1 END
         AS part FROM s1),
resolved AS (
  SELECT old_tax, old_fs_id, position, part,
    arg_min(c.tax, (c.module <> s2.old_module, c.tax)) AS new_tax
  FROM s2 LEFT JOIN taxes c ON c.fs_id = s2.part
  GROUP BY old_tax, old_fs_id, position, part),
successors AS (SELECT * FROM resolved r WHERE new_tax <> old_tax AND NOT EXISTS (
  SELECT 1 FROM resolved o WHERE o.old_tax = r.old_tax AND o.old_fs_id = r.old_fs_id AND o.new_tax IS NULL))
"""

TAX_SUCCESSOR_MAPPING_SQL = TAX_SUCCESSORS_CTE_SQL + """
SELECT old_tax, old_fs_id, position, part, new_tax FROM successors
"""
