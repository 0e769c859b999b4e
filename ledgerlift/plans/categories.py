"""Accounting categories: products share their accounts and taxes through a category instead
of holding them one by one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.functions.references import make_reference
from ledgerlift.plans.properties import (ACCOUNT, CATEGORY_FIELDS, PROPERTY_COLUMNS, TEMPLATE, factor_categories, record_of,
                                         value_record, without_moved_fields)
from ledgerlift.session import fingerprint, output_dir
from ledgerlift.sources.tables import read_table

TAX_FIELDS = {"customer_taxes": "out", "supplier_taxes": "in"}
CATEGORY_KEYS = ["company", *CATEGORY_FIELDS, *TAX_FIELDS]
NO_TAXES = "array<bigint>"


def latest_taxes(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """``(product, company, customer_taxes, supplier_taxes)``: the set of taxes on the latest line
    of each kind, in ascending order. Combined map-side, so a product on most lines is no hot group."""
    headers = invoices.select(F.col("invoice_id").alias("invoice"), "company", "invoice_type")
    rows = lines.filter(F.col("product").isNotNull()).join(headers, "invoice")
    taxes = F.array_sort(F.array_distinct(F.filter("taxes", lambda t: t.isNotNull())))
    return rows.groupBy("product", "company").agg(*[
        F.max(F.when(F.col("invoice_type") == kind, F.struct("create_date", "line_id", taxes.alias("t"))))["t"].alias(name)
        for name, kind in TAX_FIELDS.items()])


def account_levels(props: DataFrame) -> DataFrame:
    """``(product, company, account_expense, account_revenue)`` as the properties have them: a
    NULL product is a default, a NULL company stands for all. The highest ``prop_id`` wins."""
    product, account = record_of(F.col("res"), TEMPLATE), value_record(F.col("value_text"), ACCOUNT)
    rows = props.filter(F.col("field_name").isin(CATEGORY_FIELDS)).select(
        "prop_id", "company", "field_name", "res", product.alias("product"), account.alias("account"))
    usable = rows.filter("account IS NOT NULL AND (product IS NOT NULL OR res IS NULL)")
    return usable.groupBy("product", "company").agg(*[
        F.max(F.when(F.col("field_name") == f, F.struct("prop_id", "account")))["account"].alias(f) for f in CATEGORY_FIELDS])


def product_settings(products: DataFrame, levels: DataFrame, taxes: DataFrame) -> DataFrame:
    """``product`` with ``CATEGORY_KEYS``: one row per product for all companies (NULL), and one
    per company in which it has accounts or taxes of its own.

    An account comes from the product in the company, the product in all companies, the
    company's default or the shared default, in this order.
    """
    def level(where: str, prefix: str, *keys: str) -> DataFrame:
        return levels.filter(where).select(*[F.col(k).alias(f"_{prefix}_{k}") for k in keys],
                                           *[F.col(f).alias(f"_{prefix}_{f}") for f in CATEGORY_FIELDS])
    own = levels.filter("product IS NOT NULL AND company IS NOT NULL").select("product", "company")
    pairs = own.union(taxes.select("product", "company")).distinct()
    pairs = products.select("product", F.lit(None).cast("bigint").alias("company")).distinct().union(pairs)
    out = (pairs.join(taxes, ["product", "company"], "left")
           .join(level("product IS NOT NULL AND company IS NOT NULL", "own", "product", "company"),
                 (F.col("product") == F.col("_own_product")) & (F.col("company") == F.col("_own_company")), "left")
           .join(level("product IS NOT NULL AND company IS NULL", "all", "product"), F.col("product") == F.col("_all_product"), "left")
           .join(level("product IS NULL AND company IS NOT NULL", "tenant", "company"), F.col("company") == F.col("_tenant_company"), "left")
           .join(level("product IS NULL AND company IS NULL", "shared"), how="left"))  # one row at most
    return out.select("product", "company", *[
        F.coalesce(*[F.col(f"_{prefix}_{f}") for prefix in ("own", "all", "tenant", "shared")]).alias(f) for f in CATEGORY_FIELDS],
        *[F.coalesce(t, F.array().cast(NO_TAXES)).alias(t) for t in TAX_FIELDS])


def default_categories(levels: DataFrame) -> DataFrame:
    """The categories that exist from the start: one per default, without taxes."""
    defaults = levels.filter("product IS NULL").select(
        "company", *CATEGORY_FIELDS, *[F.array().cast(NO_TAXES).alias(t) for t in TAX_FIELDS])
    return sequential_ids(defaults, [F.col("company").asc_nulls_first()], id_col="category_id")


def remaining_properties(props: DataFrame, categories: DataFrame) -> DataFrame:
    """Properties without the fields that moved to categories, and a category for each product:
    ``categories`` has ``product, company, category_id``."""
    added = categories.select(
        F.lit(None).cast("bigint").alias("prop_id"), F.lit("account_category").alias("field_name"),
        make_reference(TEMPLATE, "product").alias("res"), make_reference("product.category", "category_id").alias("value_text"), "company")
    return without_moved_fields(props).select(PROPERTY_COLUMNS).union(added)


def factor_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category of every product, for all companies and for those where it has accounts or
    taxes of its own. Categories that exist are used again, others are created.

    The properties, with categories instead of the fields that moved there, are written to a new
    folder of the session's output location.
    """
    props = read_table(spark, root, "properties", PROPERTY_COLUMNS)
    levels = account_levels(props).checkpoint(eager=True)
    taxes = latest_taxes(read_table(spark, root, "invoice_lines", ["line_id", "invoice", "product", "taxes", "create_date"]),
                         read_table(spark, root, "invoices", ["invoice_id", "company", "invoice_type"]))
    products = read_table(spark, root, "product_history", ["product"]).union(
        levels.filter("product IS NOT NULL").select("product")).union(taxes.select("product"))
    settings = product_settings(products, levels, taxes.checkpoint(eager=True)).checkpoint(eager=True)
    assigned, _ = factor_categories(settings, CATEGORY_KEYS, default_categories(levels))
    assigned = assigned.select("product", "company", "category_id", *CATEGORY_FIELDS, *TAX_FIELDS, "created").checkpoint(eager=True)
    remaining_properties(props, assigned).write.parquet(
        output_dir(spark, f"product-categories/{fingerprint(root)}-{uuid.uuid4().hex}/properties.parquet"))
    return assigned


FACTOR_PRODUCT_CATEGORIES_SQL = """
WITH r AS (
  SELECT prop_id, company, field_name, res,
    CASE WHEN regexp_full_match(res, 'product.template,[+-]?[0-9]+') THEN TRY_CAST(split_part(res, ',', 2) AS BIGINT) END AS product,
    CASE WHEN regexp_full_match(value_text, 'account.account,[+-]?[0-9]+')
      THEN TRY_CAST(split_part(value_text, ',', 2) AS BIGINT) END AS account
  FROM properties WHERE field_name IN ('account_expense', 'account_revenue')),
levels AS (
  SELECT nullif(product, -1) AS product, company, arg_max(account, prop_id) FILTER (WHERE field_name = 'account_expense') AS e,
    arg_max(account, prop_id) FILTER (WHERE field_name = 'account_revenue') AS v
  FROM r WHERE account IS NOT NULL AND account <> -1 AND (nullif(product, -1) IS NOT NULL OR res IS NULL) GROUP BY ALL),
taxes AS (
  SELECT product, company,
    coalesce(arg_max(t, (create_date, line_id)) FILTER (WHERE invoice_type = 'out'), []) AS customer_taxes,
    coalesce(arg_max(t, (create_date, line_id)) FILTER (WHERE invoice_type = 'in'), []) AS supplier_taxes
  FROM (SELECT *, list_sort(list_distinct(taxes)) AS t FROM invoice_lines) l JOIN (
    SELECT invoice_id, company, invoice_type FROM invoices) i ON l.invoice = i.invoice_id
  WHERE product IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT product, NULL::BIGINT AS company FROM (SELECT product FROM product_history UNION SELECT product FROM taxes
    UNION SELECT product FROM levels) WHERE product IS NOT NULL
  UNION SELECT product, company FROM taxes
  UNION SELECT product, company FROM levels WHERE product IS NOT NULL AND company IS NOT NULL),
settings AS (
  SELECT p.product, p.company, coalesce(o.e, a.e, t.e, s.e) AS account_expense, coalesce(o.v, a.v, t.v, s.v) AS account_revenue,
    coalesce(x.customer_taxes, []) AS customer_taxes, coalesce(x.supplier_taxes, []) AS supplier_taxes
  FROM pairs p LEFT JOIN taxes x ON x.product = p.product AND x.company = p.company
  LEFT JOIN levels o ON o.product = p.product AND o.company = p.company
  LEFT JOIN levels a ON a.product = p.product AND a.company IS NULL
  LEFT JOIN levels t ON t.product IS NULL AND t.company = p.company
  LEFT JOIN levels s ON s.product IS NULL AND s.company IS NULL),
existing AS (
  SELECT row_number() OVER (ORDER BY company NULLS FIRST) AS category_id, company, e AS account_expense, v AS account_revenue,
    []::BIGINT[] AS customer_taxes, []::BIGINT[] AS supplier_taxes FROM levels WHERE product IS NULL),
missing AS (
  SELECT DISTINCT company, account_expense, account_revenue, customer_taxes, supplier_taxes FROM settings
  EXCEPT SELECT company, account_expense, account_revenue, customer_taxes, supplier_taxes FROM existing),
categories AS (
  SELECT category_id, company, account_expense, account_revenue, customer_taxes, supplier_taxes, false AS created FROM existing
  UNION ALL SELECT (SELECT count(*) FROM existing) + row_number() OVER (
    ORDER BY company NULLS FIRST, account_expense NULLS FIRST, account_revenue NULLS FIRST, customer_taxes, supplier_taxes), *, true
  FROM missing)
SELECT product, s.company, category_id, s.account_expense, s.account_revenue, s.customer_taxes, s.supplier_taxes, created
FROM settings s JOIN categories c ON s.company IS NOT DISTINCT FROM c.company
  AND s.account_expense IS NOT DISTINCT FROM c.account_expense AND s.account_revenue IS NOT DISTINCT FROM c.account_revenue
  AND s.customer_taxes = c.customer_taxes AND s.supplier_taxes = c.supplier_taxes
"""


def products_missing_taxes(spark: SparkSession, root: str) -> DataFrame:
    """Products that a company sells or buys without any tax on the latest line of that kind."""
    taxes = latest_taxes(read_table(spark, root, "invoice_lines", ["line_id", "invoice", "product", "taxes", "create_date"]),
                         read_table(spark, root, "invoices", ["invoice_id", "company", "invoice_type"]))
    sides = F.array(*[F.struct(F.lit(name).alias("missing"), F.size(name).alias("n")) for name in TAX_FIELDS])
    # The size of NULL, where there is no line of the kind, is not 0.
    return taxes.select("product", "company", F.explode(sides).alias("s")).filter("s.n = 0").select("product", "company", "s.missing")


PRODUCTS_MISSING_TAXES_SQL = """
SELECT product, company, CASE invoice_type WHEN 'out' THEN 'customer_taxes' ELSE 'supplier_taxes' END AS missing
FROM invoice_lines l JOIN (SELECT invoice_id, company, invoice_type FROM invoices) i ON l.invoice = i.invoice_id
WHERE product IS NOT NULL AND invoice_type IN ('in', 'out')
GROUP BY product, company, invoice_type HAVING len(arg_max(taxes, (l.create_date, line_id))) = 0
"""
