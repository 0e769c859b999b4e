"""Product history: repair missing creation versions and pick the current version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.sources.tables import read_table

HISTORY_COLUMNS = ["hist_id", "product", "create_date", "write_date", "name", "code",
                   "list_price", "active"]


def missing_creation_versions(history: DataFrame) -> DataFrame:
    """For products without a NULL-``write_date`` row, a copy of the earliest version
    with ``write_date`` NULL and a fresh ``hist_id`` above every existing one."""
    packed = F.struct("create_date", "write_date", "hist_id", "name", "code", "list_price",
                      "active")
    per_product = history.groupBy("product").agg(
        F.count_if(F.col("write_date").isNull()).alias("_creations"),
        F.min(packed).alias("_first"))
    todo = per_product.filter(F.col("_creations") == 0).select(
        "product", F.col("_first.create_date").alias("create_date"),
        F.lit(None).cast("timestamp_ntz").alias("write_date"),
        F.col("_first.name").alias("name"), F.col("_first.code").alias("code"),
        F.col("_first.list_price").alias("list_price"), F.col("_first.active").alias("active"),
        F.col("_first.hist_id").alias("source_hist_id"))
    start = history.agg(F.coalesce(F.max("hist_id"), F.lit(0))).first()[0] + 1
    return sequential_ids(todo, ["product"], start=start, id_col="hist_id").select(
        *HISTORY_COLUMNS, "source_hist_id")


def product_history_repair(spark: SparkSession, root: str) -> DataFrame:
    return missing_creation_versions(read_table(spark, root, "product_history"))


def current_versions(history: DataFrame) -> DataFrame:
    time = F.coalesce("write_date", "create_date")
    packed = F.struct(time.alias("t"), F.col("write_date").isNotNull().alias("w"),
                      "hist_id", "name", "code", "list_price", "active")
    return history.groupBy("product").agg(F.max(packed).alias("v"),
                                          F.count(F.lit(1)).alias("n_versions")).select(
        "product", "v.hist_id", "v.name", "v.code", "v.list_price", "v.active", "n_versions")


def product_current_version(spark: SparkSession, root: str) -> DataFrame:
    return current_versions(read_table(spark, root, "product_history"))


# Barcode type names of the old schema that map to a different identifier type.
IDENTIFIER_TYPE_ALIASES = {"EAN13": "ean", "EAN8": "ean", "UPC-A": "upc"}
# Identifier types the new schema accepts; other names become NULL.
IDENTIFIER_TYPES = ["ean", "upc", "isbn", "issn", "ismn", "isan", "isrc", "brand", "other"]


def import_identifiers(codes: DataFrame, existing: DataFrame) -> DataFrame:
    """New ``(product, type, code)`` identifiers from barcode rows ``(product, barcode, number)``.

    The type is mapped through the aliases, else lower-cased; unknown or NULL
    types become NULL. Pairs already present (NULL type equal to NULL) and
    blank numbers are skipped; repeats in the source are inserted once, for the
    lowest product id.
    """
    alias = F.create_map(*[F.lit(x) for kv in IDENTIFIER_TYPE_ALIASES.items() for x in kv])
    lowered = F.lower("barcode")
    kind = F.coalesce(F.try_element_at(alias, F.col("barcode")),
                      F.when(lowered.isin(IDENTIFIER_TYPES), lowered))
    rows = (codes.filter(F.col("number").isNotNull() & (F.trim("number") != ""))
            .select("product", kind.alias("type"), F.col("number").alias("code")))
    # A pair repeated in the source is inserted once, for its lowest product id.
    first = rows.groupBy("type", "code").agg(F.min("product").alias("product")).select(
        "product", "type", "code")
    cond = (first["type"].eqNullSafe(existing["type"])) & (first["code"] == existing["code"])
    return first.join(existing, cond, "left_anti")


def import_product_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Product codes of the current versions become typed identifiers: a code of 13
    digits is an EAN13 barcode, 12 digits a UPC-A one, anything else an 'other' code."""
    current = current_versions(read_table(spark, root, "product_history"))
    codes = current.select(
        "product",
        F.when(F.col("code").rlike(r"^[0-9]{13}\z"), F.lit("EAN13"))
        .when(F.col("code").rlike(r"^[0-9]{12}\z"), F.lit("UPC-A"))
        .otherwise(F.lit("other")).alias("barcode"),
        F.col("code").alias("number"))
    existing = spark.createDataFrame([], "product bigint, type string, code string")
    return import_identifiers(codes, existing)


PRODUCT_CURRENT_VERSION_SQL = """
SELECT product, hist_id, name, code, list_price, active, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY coalesce(write_date, create_date) DESC,
    write_date IS NOT NULL DESC, hist_id DESC) AS rn, count(*) OVER (PARTITION BY product) AS n_versions
  FROM product_history) WHERE rn = 1
"""

PRODUCT_HISTORY_REPAIR_SQL = """
WITH todo AS (SELECT product FROM product_history GROUP BY product
              HAVING count(*) FILTER (WHERE write_date IS NULL) = 0),
first AS (SELECT h.*, row_number() OVER (PARTITION BY h.product ORDER BY create_date, write_date, hist_id) rn
          FROM product_history h WHERE product IN (SELECT product FROM todo))
SELECT (SELECT max(hist_id) FROM product_history) + row_number() OVER (ORDER BY product) AS hist_id,
  product, create_date, CAST(NULL AS TIMESTAMP) AS write_date, name, code, list_price, active,
  hist_id AS source_hist_id
FROM first WHERE rn = 1
"""

IMPORT_PRODUCT_IDENTIFIERS_SQL = """
WITH cur AS (
  SELECT product, code FROM (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY coalesce(write_date, create_date) DESC,
      write_date IS NOT NULL DESC, hist_id DESC) AS rn
    FROM product_history) WHERE rn = 1),
codes AS (
  SELECT product,
    CASE WHEN regexp_full_match(code, '[0-9]{13}') THEN 'ean'
         WHEN regexp_full_match(code, '[0-9]{12}') THEN 'upc' ELSE 'other' END AS type,
    code
  FROM cur WHERE code IS NOT NULL AND trim(code) <> '')
SELECT min(product) AS product, type, code FROM codes GROUP BY type, code
"""
