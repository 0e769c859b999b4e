"""Audits of the whole extract: row counts, dangling keys, constraint violations, profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.plans import bank, invoices
from ledgerlift.sources.tables import read_table, read_tables

# Tables counted per company value, and tables counted as a whole.
COMPANY_TABLES = ["bank_owners", "ledger_accounts", "invoices", "move_lines", "properties"]
WHOLE_TABLES = ["companies", "parties"]

# Known foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("companies", "parent", "companies", "company_id"),
    ("bank_owners", "company", "companies", "company_id"),
    ("ledger_accounts", "company", "companies", "company_id"),
    ("invoices", "company", "companies", "company_id"),
    ("move_lines", "company", "companies", "company_id"),
    ("bank_owners", "owner", "parties", "party_id"),
    ("invoices", "party", "parties", "party_id"),
    ("move_lines", "party", "parties", "party_id"),
    ("ledger_accounts", "parent", "ledger_accounts", "account_id"),
    ("move_lines", "account", "ledger_accounts", "account_id"),
    ("ledger_accounts", "template", "account_templates", "template_id"),
    ("account_templates", "parent", "account_templates", "template_id"),
    ("invoice_lines", "invoice", "invoices", "invoice_id"),
    ("invoice_lines", "product", "product_history", "product"),
]

# Tables whose exact copies of rows count once.
COPIED_TABLES = {"move_lines": "line_id"}

PROFILED_TABLES = ["invoice_lines", "move_lines", "invoices", "parties"]
# Relative standard deviation of the distinct-count sketch; well inside 5 %.
PROFILE_RSD = 0.02


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name in COMPANY_TABLES:
        t = read_table(spark, root, name, ["company"])
        parts.append(t.groupBy("company").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "company", "n_rows"))
    for name in WHOLE_TABLES:
        t = spark.read.parquet(f"{root}/{name}.parquet")
        parts.append(t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("company"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_roles(df: DataFrame, table: str) -> DataFrame:
    """``(edge, value, given)`` for every foreign key that the table holds or that names it, from
    one scan; ``given`` tells keys of its own rows from references."""
    roles = []
    for number, (child, col, parent, key) in enumerate(FOREIGN_KEYS):
        roles += [F.struct(F.lit(number).alias("edge"), F.col(c).cast("bigint").alias("value"), F.lit(given).alias("given"))
                  for owner, c, given in ((child, col, False), (parent, key, True)) if owner == table]
    return df.select(F.explode(F.array(*roles)).alias("role")).select("role.*").filter("value IS NOT NULL")


def foreign_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dangling references per known edge, over tables given by name.

    References and keys of all edges are one table, grouped once by edge and value. Counts are
    combined map-side, so a value on a third of the rows is no hot group. Only where a table has
    copies of rows are the few rows with dangling values looked up again, to count each once.
    """
    names = sorted({n for edge in FOREIGN_KEYS for n in (edge[0], edge[2])})
    roles = reduce(DataFrame.union, [_key_roles(tables[name], name) for name in names])
    dangling = roles.groupBy("edge", "value").agg(F.max("given").alias("given"), F.count(F.lit(1)).alias("n")).filter(
        "NOT given").checkpoint(eager=True)
    counts = dangling.groupBy("edge").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_values"))
    edges = dangling.sparkSession.createDataFrame(
        [(k, f"{child}.{col}", child in COPIED_TABLES) for k, (child, col, _, _) in enumerate(FOREIGN_KEYS)],
        "edge int, name string, copied boolean")
    once = reduce(DataFrame.union, [
        tables[name].select(F.col(ident).alias("row"), F.explode(F.array(*[
            F.struct(F.lit(k).alias("edge"), F.col(edge[1]).cast("bigint").alias("value"))
            for k, edge in enumerate(FOREIGN_KEYS) if edge[0] == name])).alias("role")).select("row", "role.*")
        for name, ident in COPIED_TABLES.items()]).join(dangling.select("edge", "value"), ["edge", "value"], "left_semi")
    once = once.distinct().groupBy("edge").agg(F.count(F.lit(1)).alias("n_once"))
    return edges.join(counts, "edge", "left").join(once, "edge", "left").select(
        F.col("name").alias("edge"), F.coalesce(F.when(F.col("copied"), F.col("n_once")).otherwise(F.col("n")), F.lit(0)).alias("n_dangling"),
        F.coalesce("n_values", F.lit(0)).alias("n_distinct_values"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    names = {n for edge in FOREIGN_KEYS for n in (edge[0], edge[2])}
    return foreign_key_report(read_tables(spark, root, sorted(names)))


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once (every such row counts)."""
    non_null = df
    for k in keys:
        non_null = non_null.filter(F.col(k).isNotNull())
    return (non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("v")))


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NOT NULL, length and uniqueness violations of the new schema, over tables given by name."""
    parties = tables["parties"].select("code", "name")
    accounts = tables["ledger_accounts"].select("company", "code")
    invoices = tables["invoices"].select("company", "invoice_type", "number")
    party_checks = parties.agg(
        F.count_if(F.col("name").isNull()).alias("parties.name not null"),
        F.count_if(F.char_length("name") > 1000).alias("parties.name max length 1000"))
    account_checks = accounts.agg(F.count_if(F.col("code").isNull())
                                  .alias("ledger_accounts.code not null"))
    uniques = [
        ("parties.code unique", _repeated_rows(parties, ["code"])),
        ("ledger_accounts.company,code unique", _repeated_rows(accounts, ["company", "code"])),
        ("invoices.company,invoice_type,number unique",
         _repeated_rows(invoices, ["company", "invoice_type", "number"])),
    ]
    rows = []
    for frame in (party_checks, account_checks):
        for c in frame.columns:
            rows.append(frame.select(F.lit(c).alias("rule"), F.col(f"`{c}`").cast("bigint")
                                     .alias("n_violations")))
    for name, frame in uniques:
        rows.append(frame.select(F.lit(name).alias("rule"), F.col("v").alias("n_violations")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return constraint_report(read_tables(spark, root, ["parties", "ledger_accounts", "invoices"]))


def profile_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Exact row and NULL counts and an approximate distinct count per column.

    Each cell is reduced to a 64-bit hash (NULL stays NULL), the row is unpivoted
    to one entry per column, and a single grouped aggregate keeps one distinct
    sketch per column; partial aggregation runs before any shuffle.
    """
    t = spark.read.parquet(f"{root}/{name}.parquet")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in t.columns]))
    long = t.select(cells.alias("cell")).select("cell.*")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("h").isNull()).cast("bigint").alias("n_null"),
        F.approx_count_distinct("h", PROFILE_RSD).cast("bigint").alias("approx_distinct"),
    ).select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null",
             "approx_distinct")


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    parts = [profile_table(spark, root, n) for n in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, company, count(*) AS n_rows FROM {t} GROUP BY company"
     for t in COMPANY_TABLES]
    + [f"SELECT '{t}', CAST(NULL AS BIGINT), count(*) FROM {t}" for t in WHOLE_TABLES])

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS edge, count(*) AS n_dangling, count(DISTINCT {col}) AS n_distinct_values "
    f"FROM (SELECT {'DISTINCT *' if c in COPIED_TABLES else '*'} FROM {c}) x "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)"
    for c, col, p, k in FOREIGN_KEYS)

CHECK_CONSTRAINTS_SQL = """
SELECT 'parties.name not null' AS rule, count(*) FILTER (WHERE name IS NULL) AS n_violations FROM parties
UNION ALL SELECT 'parties.name max length 1000', count(*) FILTER (WHERE length(name) > 1000) FROM parties
UNION ALL SELECT 'ledger_accounts.code not null', count(*) FILTER (WHERE code IS NULL) FROM ledger_accounts
UNION ALL SELECT 'parties.code unique', coalesce(sum(n), 0) FROM
  (SELECT count(*) n FROM parties WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)
UNION ALL SELECT 'ledger_accounts.company,code unique', coalesce(sum(n), 0) FROM
  (SELECT count(*) n FROM ledger_accounts WHERE code IS NOT NULL AND company IS NOT NULL
   GROUP BY company, code HAVING count(*) > 1)
UNION ALL SELECT 'invoices.company,invoice_type,number unique', coalesce(sum(n), 0) FROM
  (SELECT count(*) n FROM invoices WHERE number IS NOT NULL AND company IS NOT NULL
   AND invoice_type IS NOT NULL GROUP BY company, invoice_type, number HAVING count(*) > 1)
"""


def change_report(old: DataFrame, new: DataFrame, key: str, name: str) -> DataFrame:
    """What changed from ``old`` to ``new``, one row per column other than ``key``.

    Rows are paired by ``key``. Per column: pairs with different values, of these the cleared
    (new value NULL) and the filled ones (old value NULL); and the rows on one side only.
    A column that one side lacks counts as NULL there. One join and one aggregate do it all.
    """
    columns = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c != key]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        values = [(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns]
        return df.select(F.col(key).alias(f"{prefix}_key"), F.struct(F.lit(True).alias("there"), *values).alias(prefix))
    pairs = side(old, "old").join(side(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counts = []
    for c in columns:
        a, b = F.col("old")[c], F.col("new")[c]
        counts.append(F.struct(
            F.lit(c).alias("column_name"), F.count_if(both & ~a.eqNullSafe(b)).alias("n_changed"),
            F.count_if(both & a.isNotNull() & b.isNull()).alias("n_cleared"),
            F.count_if(both & a.isNull() & b.isNotNull()).alias("n_filled")))
    totals = pairs.agg(F.array(*counts).alias("columns"), F.count_if(F.col("new").isNull()).alias("n_removed"),
                       F.count_if(F.col("old").isNull()).alias("n_added"))
    return totals.select(F.explode("columns").alias("c"), "n_removed", "n_added").select(
        F.lit(name).alias("table_name"), "c.*", "n_removed", "n_added")


def upgrade_change_report(spark: SparkSession, root: str) -> DataFrame:
    """What the bank repair and the filled invoice caches change, per table and column."""
    numbers, owners, headers = (read_table(spark, root, t) for t in ("bank_numbers", "bank_owners", "invoices"))
    survivors = bank.account_survivors(numbers).checkpoint(eager=True)
    filled = invoices.fill_caches(headers, read_table(spark, root, "invoice_lines"), read_table(spark, root, "model_data"))
    return (change_report(numbers, bank.repair_numbers(numbers, survivors), "number_id", "bank_numbers")
            .union(change_report(owners, bank.repoint_owners(owners, survivors), "link_id", "bank_owners"))
            .union(change_report(headers, filled.drop("filled"), "invoice_id", "invoices")))


def _change_report_sql(name: str, key: str, columns: list[str], repaired: str) -> str:
    """One part of the report: ``repaired`` selects the key and the columns after the repair."""
    counts = [f"""SELECT '{name}' AS table_name, '{c}' AS column_name,
      count(*) FILTER (WHERE o.{key} IS NOT NULL AND n.{key} IS NOT NULL AND o.{c} IS DISTINCT FROM n.{c}) AS n_changed,
      count(*) FILTER (WHERE n.{key} IS NOT NULL AND o.{c} IS NOT NULL AND n.{c} IS NULL) AS n_cleared,
      count(*) FILTER (WHERE o.{key} IS NOT NULL AND o.{c} IS NULL AND n.{c} IS NOT NULL) AS n_filled,
      count(*) FILTER (WHERE n.{key} IS NULL) AS n_removed, count(*) FILTER (WHERE o.{key} IS NULL) AS n_added
      FROM {name} o FULL JOIN ({repaired}) n ON o.{key} = n.{key}""" for c in columns]
    return " UNION ALL ".join(counts)


UPGRADE_CHANGE_REPORT_SQL = " UNION ALL ".join([
    _change_report_sql("bank_numbers", "number_id", ["account", "number_type", "number", "number_compact", "create_date"],
                       bank.BANK_NUMBERS_AFTER_MERGE_SQL),
    _change_report_sql("bank_owners", "link_id", ["account", "owner", "company", "payable", "receivable"],
                       bank.BANK_OWNERS_AFTER_MERGE_SQL),
    _change_report_sql("invoices", "invoice_id", [
        "company", "party", "invoice_type", "state", "number", "currency_code", "invoice_date", *invoices.CACHE_COLUMNS,
        "create_date", "write_date"], f"""SELECT i.* REPLACE (c.untaxed_amount_cache AS untaxed_amount_cache,
          c.tax_amount_cache AS tax_amount_cache, c.total_amount_cache AS total_amount_cache)
          FROM invoices i JOIN ({invoices.INVOICE_AMOUNT_CACHE_SQL}) c USING (invoice_id)"""),
])
