"""Invoice and invoice line upgrade: cached totals, discounts, prices, taxes and clean-up."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.operators.joins import inherit_from_parent, orphan_rows
from ledgerlift.operators.lookups import split_links
from ledgerlift.operators.rows import discount_formula, nullify_values
from ledgerlift.operators.schema import add_columns, cast_columns, drop_columns, rename_columns
from ledgerlift.plans.registry import (TAX_SUCCESSORS_CTE_SQL, single_successors,
                                       successor_mapping)
from ledgerlift.sources.tables import read_table

CACHE_COLUMNS = ["untaxed_amount_cache", "tax_amount_cache", "total_amount_cache"]
MONEY = "decimal(18,2)"
PRICE = "decimal(18,4)"


def tax_rates(registry: DataFrame) -> DataFrame:
    """``(tax, rate)`` from the ``"rate"`` pair of each ``account.tax`` registry record."""
    pairs = F.from_json("fs_values", "array<array<string>>")
    rate = F.get(F.get(F.filter(pairs, lambda p: F.get(p, 0) == "rate"), 0), 1)
    taxes = registry.filter(F.col("model") == "account.tax").select(
        F.col("db_id").alias("tax"), rate.try_cast("decimal(20,8)").alias("rate"))
    return taxes.groupBy("tax").agg(F.max("rate").alias("rate"))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, rounded half away from zero to cents; no price gives 0."""
    q = quantity.cast("decimal(20,8)")
    return F.coalesce(F.round(q * unit_price, 2), F.lit(0)).cast("decimal(24,2)")


def in_cents(amount: Column) -> Column:
    """A money amount in whole cents. As a bigint it takes half the room of a wide decimal
    in a shuffle; it holds sums up to 92 quadrillion, more than a cached total can."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * F.lit(Decimal("0.01"))).cast("decimal(34,2)")


def computed_totals(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """``(invoice, untaxed, tax, total)`` computed from the lines and tax rates.

    The line table is read once: every line contributes its amount to an
    untaxed row, the one without a tax, and to one row per distinct tax it lists,
    and one grouped sum (combined map-side) gives both the untaxed totals and the
    tax bases.
    """
    cents = in_cents(line_amount(F.col("quantity"), F.col("unit_price")))
    parts = F.concat(F.array(F.lit(None).cast("bigint")), F.array_compact(F.array_distinct("taxes")))
    # The amount is computed before the line is repeated per tax.
    sums = (lines.select("invoice", "taxes", cents.alias("cents"))
            .select("invoice", "cents", F.explode(parts).alias("tax"))
            .groupBy("invoice", "tax").agg(F.sum("cents").alias("cents")))
    rated = sums.join(tax_rates(registry), "tax", "left")
    tax = F.round(from_cents(F.col("cents")) * F.coalesce("rate", F.lit(0)), 2)
    untaxed_part = F.col("tax").isNull()
    # One chain from the scan to the totals (no branches), so the lines are read once.
    totals = rated.groupBy("invoice").agg(
        F.sum(F.when(untaxed_part, F.col("cents"))).alias("untaxed"),
        F.coalesce(F.sum(F.when(~untaxed_part, in_cents(tax))), F.lit(0)).alias("tax"))
    return totals.select(
        "invoice", from_cents(F.col("untaxed")).cast(MONEY).alias("untaxed"),
        from_cents(F.col("tax")).cast(MONEY).alias("tax"),
        from_cents(F.col("untaxed") + F.col("tax")).cast(MONEY).alias("total"))


def fill_caches(invoices: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Invoices with empty caches of posted or paid invoices filled; ``filled`` marks them."""
    totals = computed_totals(lines, registry)
    joined = invoices.join(totals, F.col("invoice_id") == F.col("invoice"), "left")
    todo = F.col("state").isin("posted", "paid") & F.col("untaxed_amount_cache").isNull()
    zero = F.lit(0).cast(MONEY)
    return joined.withColumns({
        "untaxed_amount_cache": F.when(todo, F.coalesce("untaxed", zero))
        .otherwise(F.col("untaxed_amount_cache")),
        "tax_amount_cache": F.when(todo, F.coalesce("tax", zero)).otherwise(F.col("tax_amount_cache")),
        "total_amount_cache": F.when(todo, F.coalesce("total", zero))
        .otherwise(F.col("total_amount_cache")),
        "filled": todo,
    }).select(*invoices.columns, "filled")


def invoice_amount_cache(spark: SparkSession, root: str) -> DataFrame:
    invoices = read_table(spark, root, "invoices")
    lines = read_table(spark, root, "invoice_lines", ["invoice", "quantity", "unit_price", "taxes"])
    registry = read_table(spark, root, "model_data", ["model", "db_id", "fs_values"])
    return fill_caches(invoices, lines, registry).select("invoice_id", *CACHE_COLUMNS)


def filled_per_company(filled: DataFrame) -> DataFrame:
    return filled.filter("filled").groupBy("company").agg(F.count(F.lit(1)).alias("n_filled"))


def invoice_cache_mismatch(spark: SparkSession, root: str) -> DataFrame:
    invoices = read_table(spark, root, "invoices").filter(
        F.col("untaxed_amount_cache").isNotNull() & F.col("tax_amount_cache").isNotNull()
        & F.col("total_amount_cache").isNotNull())
    lines = read_table(spark, root, "invoice_lines", ["invoice", "quantity", "unit_price", "taxes"])
    registry = read_table(spark, root, "model_data", ["model", "db_id", "fs_values"])
    zero = F.lit(0).cast(MONEY)
    joined = invoices.join(computed_totals(lines, registry),
                           F.col("invoice_id") == F.col("invoice"), "left").select(
        "invoice_id", "company", "state",
        "untaxed_amount_cache", F.coalesce("untaxed", zero).alias("computed_untaxed"),
        "tax_amount_cache", F.coalesce("tax", zero).alias("computed_tax"),
        "total_amount_cache", F.coalesce("total", zero).alias("computed_total"))
    return joined.filter((F.col("untaxed_amount_cache") != F.col("computed_untaxed"))
                         | (F.col("tax_amount_cache") != F.col("computed_tax"))
                         | (F.col("total_amount_cache") != F.col("computed_total")))


def invoice_line_discount_formula(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "invoice_lines",
                       ["line_id", "discount1", "discount2", "discount3"])
    return lines.select("line_id", discount_formula(["discount1", "discount2", "discount3"])
                        .alias("discount_formula"))


def invoice_line_orphans(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "invoice_lines",
                       ["line_id", "invoice", "product", "quantity", "unit_price", "create_date"])
    invoices = read_table(spark, root, "invoices", ["invoice_id"])
    return orphan_rows(lines, invoices, {"invoice": "invoice_id"})


def invoice_lines_inherit_header(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "invoice_lines", ["line_id", "invoice"])
    invoices = read_table(spark, root, "invoices",
                          ["invoice_id", "company", "party", "invoice_date"])
    return inherit_from_parent(lines, invoices, "invoice", "invoice_id",
                               {"company": "company", "party": "party",
                                "invoice_date": "invoice_date"})


def invoice_line_base_price(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "invoice_lines", ["line_id", "gross_unit_price", "unit_price"])
    return lines.select("line_id", F.coalesce("gross_unit_price", "unit_price").cast(PRICE)
                        .alias("base_price"))


def invoice_line_price_round(spark: SparkSession, root: str, digits: int = 4) -> DataFrame:
    if not 0 <= digits <= 4:
        raise ValueError("price digits must be between 0 and 4")
    lines = read_table(spark, root, "invoice_lines", ["line_id", "unit_price", "gross_unit_price"])
    return lines.select("line_id", F.round("unit_price", digits).cast(PRICE).alias("unit_price"),
                        F.round("gross_unit_price", digits).cast(PRICE).alias("gross_unit_price"))


def replace_members(df: DataFrame, col: str, mapping: Mapping[int, int]) -> DataFrame:
    """Swap mapped members of an array, drop later repeats and keep order; only rows
    holding a mapped member change. The mapping is a literal map in the plan."""
    if not mapping:
        return df.withColumn("changed", F.lit(False))
    lookup = F.create_map(*[F.lit(x).cast("bigint") for kv in mapping.items() for x in kv])
    keys = F.array(*[F.lit(k).cast("bigint") for k in mapping])
    hit = F.exists(F.col(col), lambda x: F.array_contains(keys, x))
    swapped = F.array_distinct(F.transform(
        F.col(col), lambda x: F.coalesce(F.try_element_at(lookup, x), x)))
    return df.withColumn("changed", F.coalesce(hit, F.lit(False))).withColumn(
        col, F.when(F.col("changed"), swapped).otherwise(F.col(col)))


def invoice_line_tax_replace(spark: SparkSession, root: str,
                             mapping: Mapping[int, int] | None = None) -> DataFrame:
    """Replace taxes by successors; by default taxes whose name has one part, by the tax
    that the part names (a compound tax has several successors, see the tax links)."""
    lines = read_table(spark, root, "invoice_lines", ["line_id", "taxes"])
    if mapping is None:
        registry = read_table(spark, root, "model_data")
        return replace_members_by_join(lines, "line_id", "taxes", single_successors(registry))
    return replace_members(lines, "taxes", mapping).select("line_id", "taxes", "changed")


def replace_members_by_join(df: DataFrame, key: str, col: str, mapping: DataFrame
                            ) -> DataFrame:
    """``replace_members`` for a mapping table ``(old_tax, new_tax)``.

    Only rows that hold a mapped member are regrouped: each gets a map from position to
    new member, and its array is rewritten in place.
    """
    m = mapping.select(F.col("old_tax").alias("_old"), F.col("new_tax").alias("_new"))
    swaps = (df.select(key, F.posexplode(col).alias("_pos", "_m")).join(m, F.col("_m") == F.col("_old"))
             .groupBy(key).agg(F.map_from_entries(F.collect_set(F.struct("_pos", "_new"))).alias("_swaps")))
    changed = F.col("_swaps").isNotNull()
    swapped = F.array_distinct(F.transform(
        F.col(col), lambda x, i: F.coalesce(F.try_element_at("_swaps", i), x)))
    return df.join(swaps, key, "left").select(
        key, F.when(changed, swapped).otherwise(F.col(col)).alias(col), changed.alias("changed"))


def duplicate_invoice_numbers(spark: SparkSession, root: str) -> DataFrame:
    invoices = read_table(spark, root, "invoices",
                          ["invoice_id", "company", "invoice_type", "number"])
    return (invoices.filter(F.col("number").isNotNull())
            .groupBy("company", "invoice_type", "number")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.min("invoice_id").alias("first_invoice"))
            .filter(F.col("n_invoices") > 1))


def flip_supplier_quantities(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    supplier = invoices.filter(F.col("invoice_type") == "in").select(
        F.col("invoice_id").alias("invoice"), F.lit(True).alias("_in"))
    marked = lines.join(supplier, "invoice", "left")
    flip = F.col("_in").isNotNull()
    return marked.withColumn("flipped", flip).withColumn(
        "quantity", F.when(flip, -F.col("quantity")).otherwise(F.col("quantity"))
    ).select(*lines.columns, "flipped")


def credit_note_sign_flip(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "invoice_lines", ["line_id", "invoice", "quantity"])
    invoices = read_table(spark, root, "invoices", ["invoice_id", "invoice_type"])
    return flip_supplier_quantities(lines, invoices).select("line_id", "quantity", "flipped")


LINE_RENAMES = [("seq", "sequence"), ("description", "note")]
UPGRADED_LINE_COLUMNS = ["line_id", "invoice", "product", "note", "quantity", "unit_price",
                         "base_price", "sequence"]


def upgrade_line_schema(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(upgraded lines, rejects with the failing column)."""
    out = rename_columns(lines, LINE_RENAMES)
    out = add_columns(out, {"base_price": PRICE})
    out = drop_columns(out, ["gross_unit_price"])
    return cast_columns(out, {"quantity": "decimal(16,4)"}, key="line_id")


def invoice_lines_schema_upgrade(spark: SparkSession, root: str) -> DataFrame:
    good, _ = upgrade_line_schema(read_table(spark, root, "invoice_lines"))
    return good.select(*UPGRADED_LINE_COLUMNS)


# Junk origin values: written as empty text, the text 'None', or a reference to
# id -1 or None.
ORIGIN_SENTINELS = ["", "None"]
ORIGIN_SENTINEL_SUFFIXES = [",-1", ",None"]


def nullify_origin_sentinels(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "invoice_lines", ["line_id", "origin"])
    return nullify_values(lines, ["origin"], ORIGIN_SENTINELS, ORIGIN_SENTINEL_SUFFIXES)


def currency_table(codes: Iterable[DataFrame]) -> DataFrame:
    """``(currency, code)``: one id per distinct non-NULL code, 1, 2, ... by code."""
    frames = list(codes)
    allc = frames[0]
    for f in frames[1:]:
        allc = allc.unionByName(f)
    distinct = allc.filter(F.col("code").isNotNull()).distinct()
    return sequential_ids(distinct, ["code"], start=1, id_col="currency").select("currency", "code")


def extract_currencies(spark: SparkSession, root: str) -> DataFrame:
    invoices = read_table(spark, root, "invoices", ["invoice_id", "currency_code"])
    companies = read_table(spark, root, "companies", ["currency_code"])
    table = currency_table([invoices.select(F.col("currency_code").alias("code")),
                            companies.select(F.col("currency_code").alias("code"))])
    return invoices.join(table.withColumnRenamed("code", "currency_code"), "currency_code",
                         "left").select("invoice_id", "currency_code", "currency")


def default_currency_fill(spark: SparkSession, root: str) -> DataFrame:
    companies = read_table(spark, root, "companies", ["company_id", "currency_code"])
    invoices = read_table(spark, root, "invoices", ["invoice_id", "currency_code"])
    first = (invoices.filter(F.col("currency_code").isNotNull())
             .agg(F.min(F.struct("invoice_id", "currency_code"))["currency_code"].alias("c"))
             .first()["c"])
    return companies.select("company_id", F.coalesce(F.col("currency_code"), F.lit(first)
                                                     .cast("string")).alias("currency_code"))


def cascade_roots(invoices: DataFrame, protected: Iterable[int] = ()) -> DataFrame:
    roots = invoices.filter(F.col("state") == "cancelled")
    protected = list(protected)
    if protected:
        roots = roots.filter(~F.col("invoice_id").isin(protected))
    return roots.select("invoice_id")


def cancelled_cascade(invoices: DataFrame, lines: DataFrame, moves: DataFrame,
                      protected: Iterable[int] = ()) -> DataFrame:
    """``(source, row_id)`` of every row the cascade deletes."""
    roots = cascade_roots(invoices, protected)
    dead_lines = lines.join(roots.withColumnRenamed("invoice_id", "invoice"), "invoice",
                            "left_semi").select(F.lit("invoice_lines").alias("source"),
                                                F.col("line_id").alias("row_id"))
    refs = roots.select(F.concat(F.lit("account.invoice,"), F.col("invoice_id").cast("string"))
                        .alias("origin"))
    dead_moves = (moves.join(refs, "origin", "left_semi").select("line_id").distinct()
                  .select(F.lit("move_lines").alias("source"), F.col("line_id").alias("row_id")))
    return (roots.select(F.lit("invoices").alias("source"), F.col("invoice_id").alias("row_id"))
            .unionByName(dead_lines).unionByName(dead_moves))


def cancelled_invoice_cascade(spark: SparkSession, root: str,
                              protected: Iterable[int] = ()) -> DataFrame:
    return cancelled_cascade(read_table(spark, root, "invoices", ["invoice_id", "state"]),
                             read_table(spark, root, "invoice_lines", ["line_id", "invoice"]),
                             read_table(spark, root, "move_lines", ["line_id", "origin"]),
                             protected)


_AMOUNTS_SQL = """
WITH rates AS (
  SELECT db_id AS tax, max(TRY_CAST(list_filter(json_transform(fs_values, '["VARCHAR"]')::VARCHAR[][],
                 lambda p: p[1] = 'rate')[1][2] AS DECIMAL(20,8))) AS rate
  FROM model_data WHERE model = 'account.tax' GROUP BY 1),
amounts AS (SELECT invoice, taxes, coalesce(round(CAST(quantity AS DECIMAL(20,8)) * unit_price, 2), 0)
            AS amount FROM invoice_lines),
untaxed AS (SELECT invoice, sum(amount) AS untaxed FROM amounts GROUP BY invoice),
bases AS (SELECT invoice, tax, sum(amount) AS base FROM
          (SELECT invoice, amount, unnest(list_distinct(taxes)) AS tax FROM amounts) GROUP BY 1, 2),
taxed AS (SELECT invoice, sum(round(base * coalesce(r.rate, 0), 2)) AS tax
          FROM bases b LEFT JOIN rates r USING (tax) GROUP BY invoice),
totals AS (SELECT u.invoice, CAST(u.untaxed AS DECIMAL(18,2)) AS untaxed,
           CAST(coalesce(t.tax, 0) AS DECIMAL(18,2)) AS tax,
           CAST(u.untaxed + coalesce(t.tax, 0) AS DECIMAL(18,2)) AS total
           FROM untaxed u LEFT JOIN taxed t USING (invoice))
"""

INVOICE_AMOUNT_CACHE_SQL = _AMOUNTS_SQL + """
SELECT i.invoice_id,
  CASE WHEN todo THEN coalesce(t.untaxed, 0) ELSE untaxed_amount_cache END AS untaxed_amount_cache,
  CASE WHEN todo THEN coalesce(t.tax, 0) ELSE tax_amount_cache END AS tax_amount_cache,
  CASE WHEN todo THEN coalesce(t.total, 0) ELSE total_amount_cache END AS total_amount_cache
FROM (SELECT *, state IN ('posted', 'paid') AND untaxed_amount_cache IS NULL AS todo FROM invoices) i
LEFT JOIN totals t ON t.invoice = i.invoice_id
"""

INVOICE_CACHE_MISMATCH_SQL = _AMOUNTS_SQL + """
SELECT * FROM (SELECT i.invoice_id, i.company, i.state,
  i.untaxed_amount_cache, coalesce(t.untaxed, 0) AS computed_untaxed,
  i.tax_amount_cache, coalesce(t.tax, 0) AS computed_tax,
  i.total_amount_cache, coalesce(t.total, 0) AS computed_total
  FROM invoices i LEFT JOIN totals t ON t.invoice = i.invoice_id
  WHERE i.untaxed_amount_cache IS NOT NULL AND i.tax_amount_cache IS NOT NULL
    AND i.total_amount_cache IS NOT NULL)
WHERE untaxed_amount_cache <> computed_untaxed OR tax_amount_cache <> computed_tax
   OR total_amount_cache <> computed_total
"""

INVOICE_LINE_ORPHANS_SQL = """
SELECT line_id, invoice, product, quantity, unit_price, create_date FROM invoice_lines
WHERE invoice IS NOT NULL AND invoice NOT IN (SELECT invoice_id FROM invoices)
"""

INVOICE_LINES_INHERIT_HEADER_SQL = """
SELECT l.line_id, l.invoice, i.company, i.party, i.invoice_date
FROM invoice_lines l LEFT JOIN invoices i ON i.invoice_id = l.invoice
"""

INVOICE_LINE_BASE_PRICE_SQL = """
SELECT line_id, coalesce(gross_unit_price, unit_price) AS base_price FROM invoice_lines
"""

INVOICE_LINE_PRICE_ROUND_SQL = """
SELECT line_id, CAST(round(unit_price, 4) AS DECIMAL(18,4)) AS unit_price,
  CAST(round(gross_unit_price, 4) AS DECIMAL(18,4)) AS gross_unit_price FROM invoice_lines
"""

DUPLICATE_INVOICE_NUMBERS_SQL = """
SELECT company, invoice_type, number, count(*) AS n_invoices, min(invoice_id) AS first_invoice
FROM invoices WHERE number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CREDIT_NOTE_SIGN_FLIP_SQL = """
SELECT l.line_id, CASE WHEN i.invoice_id IS NOT NULL THEN -l.quantity ELSE l.quantity END AS quantity,
  i.invoice_id IS NOT NULL AS flipped
FROM invoice_lines l LEFT JOIN (SELECT invoice_id FROM invoices WHERE invoice_type = 'in') i
  ON i.invoice_id = l.invoice
"""

NULLIFY_ORIGIN_SENTINELS_SQL = """
SELECT line_id, CASE WHEN origin IN ('', 'None') OR ends_with(origin, ',-1')
  OR ends_with(origin, ',None') THEN NULL ELSE origin END AS origin FROM invoice_lines
"""

EXTRACT_CURRENCIES_SQL = """
WITH codes AS (SELECT code, row_number() OVER (ORDER BY code) AS currency FROM
  (SELECT currency_code AS code FROM invoices UNION SELECT currency_code FROM companies)
  WHERE code IS NOT NULL)
SELECT i.invoice_id, i.currency_code, c.currency FROM invoices i LEFT JOIN codes c
  ON c.code = i.currency_code
"""

DEFAULT_CURRENCY_FILL_SQL = """
SELECT company_id, coalesce(currency_code, (SELECT currency_code FROM invoices
  WHERE currency_code IS NOT NULL ORDER BY invoice_id LIMIT 1)) AS currency_code FROM companies
"""

CANCELLED_INVOICE_CASCADE_SQL = """
WITH roots AS (SELECT invoice_id FROM invoices WHERE state = 'cancelled')
SELECT 'invoices' AS source, invoice_id AS row_id FROM roots
UNION ALL SELECT 'invoice_lines', line_id FROM invoice_lines WHERE invoice IN (SELECT * FROM roots)
UNION ALL SELECT DISTINCT 'move_lines', line_id FROM move_lines
  WHERE origin IN (SELECT 'account.invoice,' || invoice_id FROM roots)
"""

INVOICE_LINES_SCHEMA_UPGRADE_SQL = """
SELECT line_id, invoice, product, description AS note, CAST(quantity AS DECIMAL(16,4)) AS quantity,
  unit_price, CAST(NULL AS DECIMAL(18,4)) AS base_price, seq AS sequence FROM invoice_lines
WHERE TRY_CAST(quantity AS DECIMAL(16,4)) IS NOT NULL
"""

INVOICE_LINE_DISCOUNT_FORMULA_SQL = """
WITH t AS (SELECT line_id, [discount1, discount2, discount3] AS d FROM invoice_lines),
terms AS (SELECT line_id, list_transform(list_filter(d, lambda x: x IS NOT NULL AND x <> 0),
  lambda x: CASE WHEN contains(CAST(x * 100 AS VARCHAR), '.')
            THEN rtrim(rtrim(CAST(x * 100 AS VARCHAR), '0'), '.')
            ELSE CAST(x * 100 AS VARCHAR) END) AS terms FROM t)
SELECT line_id, CASE WHEN len(terms) = 0 THEN NULL ELSE array_to_string(terms, '+') END
  AS discount_formula
FROM terms
"""


def line_tax_links(lines: DataFrame) -> DataFrame:
    """``(line, tax)``: the line-tax link table behind each line's tax list."""
    return lines.select(F.col("line_id").alias("line"),
                        F.explode(F.array_distinct("taxes")).alias("tax")).filter(
        F.col("tax").isNotNull())


def invoice_line_tax_links(spark: SparkSession, root: str) -> DataFrame:
    """Line-tax links after each compound or suffixed tax is replaced by every tax its
    name resolves to, so a line taxed by ``a+b`` is linked to both ``a`` and ``b``."""
    registry = read_table(spark, root, "model_data", ["module", "fs_id", "model", "db_id"])
    lines = read_table(spark, root, "invoice_lines", ["line_id", "taxes"])
    return split_links(line_tax_links(lines), "line", "tax", successor_mapping(registry),
                       old="old_tax", new="new_tax")


INVOICE_LINE_TAX_LINKS_SQL = TAX_SUCCESSORS_CTE_SQL + """
, links AS (SELECT DISTINCT line, tax FROM (
    SELECT line_id AS line, unnest(taxes) AS tax FROM invoice_lines) WHERE tax IS NOT NULL)
SELECT line, tax FROM links WHERE tax NOT IN (SELECT old_tax FROM successors)
UNION
SELECT l.line, s.new_tax FROM links l JOIN successors s ON s.old_tax = l.tax
"""

INVOICE_LINE_TAX_REPLACE_SQL = TAX_SUCCESSORS_CTE_SQL + """
, single AS (SELECT old_tax, new_tax FROM successors WHERE NOT contains(old_fs_id, '+')),
e AS (SELECT line_id, unnest(range(len(taxes))) AS pos, unnest(taxes) AS t FROM invoice_lines),
m AS (SELECT e.line_id, e.pos, coalesce(s.new_tax, e.t) AS v, s.new_tax IS NOT NULL AS hit
      FROM e LEFT JOIN single s ON s.old_tax = e.t),
firsts AS (SELECT line_id, v, min(pos) AS pos FROM m GROUP BY line_id, v),
agg AS (SELECT line_id, list(v ORDER BY pos) AS swapped FROM firsts GROUP BY line_id),
hits AS (SELECT line_id, bool_or(hit) AS changed FROM m GROUP BY line_id)
SELECT l.line_id,
  CASE WHEN coalesce(h.changed, false) THEN a.swapped ELSE l.taxes END AS taxes,
  coalesce(h.changed, false) AS changed
FROM invoice_lines l LEFT JOIN agg a USING (line_id) LEFT JOIN hits h USING (line_id)
"""
