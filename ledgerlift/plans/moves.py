"""Accounting move lines: replayed copies, signs, balances, origins and party references.

The move line extract holds exact copies of rows (replayed exports). Audits
count a copy once; updates change every copy alike so the extract keeps its
shape until the deduplication step removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.functions.references import reference_id, reference_model
from ledgerlift.operators.joins import nullify_dangling
from ledgerlift.operators.lookups import relink_to_variant
from ledgerlift.operators.rows import align_sign
from ledgerlift.sources.tables import read_table

TOTAL = "decimal(28,2)"
INVOICE_MODEL = "account.invoice"


def fix_second_currency(lines: DataFrame) -> DataFrame:
    amount = F.col("amount_second_currency")
    fixed = align_sign(amount, F.col("debit") - F.col("credit"))
    return lines.withColumn("flipped", F.coalesce(fixed != amount, F.lit(False))).withColumn(
        "amount_second_currency", fixed)


def second_currency_sign_fix(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "move_lines",
                       ["line_id", "debit", "credit", "amount_second_currency"])
    return fix_second_currency(lines)


def distinct_lines(lines: DataFrame, near: str | None = None) -> DataFrame:
    """One row per distinct row; partial aggregation removes copies before the shuffle.

    ``near`` names a column to group by next. Rows are then dealt out in sorted ranges that
    begin with it, so most groups lie whole in one task and the grouping shuffles about one
    row per group. A group with very many lines is split over several ranges.
    """
    if near is None:
        return lines.dropDuplicates()
    columns = [near, *(c for c in lines.columns if c != near)]
    # Copies are neighbours once sorted; the same sort serves the grouping.
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(near))
    return (lines.repartitionByRange(*columns).withColumn("_copy", copy)
            .filter(F.col("_copy") == 1).drop("_copy"))


def move_lines_dedup(spark: SparkSession, root: str) -> DataFrame:
    return distinct_lines(read_table(spark, root, "move_lines"))


def dedup_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(line_ids whose copies differ, one-row count of copies removed)."""
    distinct = distinct_lines(lines)
    conflicts = (distinct.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_versions"))
                 .filter(F.col("n_versions") > 1))
    removed = (lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                    .alias("copies_removed")))
    return conflicts, removed


def unbalanced_moves(spark: SparkSession, root: str) -> DataFrame:
    # Copies are equal in every column, so deduplicating the needed columns with
    # the line id removes the same rows while shuffling only those columns.
    lines = distinct_lines(read_table(spark, root, "move_lines",
                                      ["line_id", "move", "company", "debit", "credit"]),
                           near="move")
    per_move = lines.groupBy("move").agg(
        F.min(F.struct("line_id", "company"))["company"].alias("company"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("debit").cast(TOTAL).alias("total_debit"),
        F.sum("credit").cast(TOTAL).alias("total_credit"))
    return per_move.filter(F.col("total_debit") != F.col("total_credit")).withColumn(
        "difference", (F.col("total_debit") - F.col("total_credit")).cast(TOTAL))


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_lines(read_table(spark, root, "move_lines",
                                      ["line_id", "company", "account", "debit", "credit"],
                                      where=F.col("state") == "posted"))
    accounts = read_table(spark, root, "ledger_accounts", ["account_id", "code"])
    sums = lines.groupBy("company", "account").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("debit").cast(TOTAL).alias("debit"), F.sum("credit").cast(TOTAL).alias("credit"))
    return (sums.join(accounts.withColumnRenamed("account_id", "account"), "account", "left")
            .select("company", "account", "code", "n_lines", "debit", "credit",
                    (F.col("debit") - F.col("credit")).cast(TOTAL).alias("balance")))


def move_line_dangling_accounts(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "move_lines", ["line_id", "company", "account"]).distinct()
    accounts = read_table(spark, root, "ledger_accounts", ["account_id", "company"]).select(
        F.col("account_id").alias("account"), F.col("company").alias("account_company"))
    joined = lines.join(accounts, "account", "left")
    problem = (F.when(F.col("account_company").isNull(), F.lit("missing"))
               .when(F.col("account_company") != F.col("company"), F.lit("other_company")))
    return joined.select("line_id", "company", "account", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def parse_origins(df: DataFrame, col: str = "origin") -> DataFrame:
    return df.withColumn("origin_model", reference_model(F.col(col))).withColumn(
        "origin_id", reference_id(F.col(col)))


def parse_origin_references(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "move_lines", ["line_id", "origin"]).distinct()
    return parse_origins(lines).select("line_id", "origin", "origin_model", "origin_id")


def invoice_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoices", ["invoice_id"])


def clear_dangling_origins(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    parsed = parse_origins(lines)
    known = invoices.select(F.col("invoice_id").alias("_inv"))
    joined = parsed.join(known, F.col("origin_id") == F.col("_inv"), "left")
    cleared = (F.col("origin_model") == INVOICE_MODEL) & F.col("_inv").isNull()
    cleared = F.coalesce(cleared, F.lit(False))
    return joined.withColumn("cleared", cleared).withColumn(
        "origin", F.when(F.col("cleared"), F.lit(None).cast("string")).otherwise(F.col("origin"))
    ).select(*lines.columns, "cleared")


def purge_dangling_origins(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "move_lines", ["line_id", "origin"])
    return clear_dangling_origins(lines, invoice_ids(spark, root))


def backfill_party(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    parsed = parse_origins(lines)
    inv = invoices.select(F.col("invoice_id").alias("_inv"), F.col("party").alias("_party"))
    todo = F.col("party").isNull() & (F.col("origin_model") == INVOICE_MODEL)
    joined = parsed.join(inv, todo & (F.col("origin_id") == F.col("_inv")), "left")
    filled = F.col("party").isNull() & F.col("_party").isNotNull()
    return joined.withColumn("filled", filled).withColumn(
        "party", F.coalesce("party", "_party")).select(*lines.columns, "filled")


def backfill_party_from_origin(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "move_lines", ["line_id", "party", "origin"])
    invoices = read_table(spark, root, "invoices", ["invoice_id", "party"])
    return backfill_party(lines, invoices).select("line_id", "party", "filled")


def nullify_dangling_parties(spark: SparkSession, root: str) -> DataFrame:
    parties = read_table(spark, root, "parties", ["party_id"])
    moves = read_table(spark, root, "move_lines", ["line_id", "party"]).distinct()
    invoices = read_table(spark, root, "invoices", ["invoice_id", "party"])
    out = []
    for source, df, key in (("move_lines", moves, "line_id"), ("invoices", invoices, "invoice_id")):
        marked = nullify_dangling(df.withColumn("old_party", F.col("party")), "party", parties,
                                  "party_id", flag_col="dangling")
        out.append(marked.filter("dangling").select(F.lit(source).alias("source"),
                                                     F.col(key).alias("row_id"), "old_party"))
    return out[0].unionByName(out[1])


SECOND_CURRENCY_SIGN_FIX_SQL = """
SELECT line_id, debit, credit,
  CASE WHEN amount_second_currency IS NOT NULL AND sign(amount_second_currency) <> sign(debit - credit)
       THEN -amount_second_currency ELSE amount_second_currency END AS amount_second_currency,
  coalesce(amount_second_currency IS NOT NULL AND sign(amount_second_currency) <> sign(debit - credit)
           AND amount_second_currency <> 0, false) AS flipped
FROM move_lines
"""

MOVE_LINES_DEDUP_SQL = "SELECT DISTINCT * FROM move_lines"

UNBALANCED_MOVES_SQL = """
SELECT move, arg_min(company, line_id) AS company, count(*) AS n_lines,
  CAST(sum(debit) AS DECIMAL(28,2)) AS total_debit, CAST(sum(credit) AS DECIMAL(28,2)) AS total_credit,
  CAST(sum(debit) - sum(credit) AS DECIMAL(28,2)) AS difference
FROM (SELECT DISTINCT * FROM move_lines) GROUP BY move HAVING sum(debit) <> sum(credit)
"""

ACCOUNT_BALANCES_SQL = """
SELECT m.company, m.account, a.code, count(*) AS n_lines, CAST(sum(debit) AS DECIMAL(28,2)) AS debit,
  CAST(sum(credit) AS DECIMAL(28,2)) AS credit,
  CAST(sum(debit) - sum(credit) AS DECIMAL(28,2)) AS balance
FROM (SELECT DISTINCT * FROM move_lines WHERE state = 'posted') m
LEFT JOIN ledger_accounts a ON a.account_id = m.account GROUP BY m.company, m.account, a.code
"""

MOVE_LINE_DANGLING_ACCOUNTS_SQL = """
SELECT m.line_id, m.company, m.account,
  CASE WHEN a.account_id IS NULL THEN 'missing' ELSE 'other_company' END AS problem
FROM (SELECT DISTINCT line_id, company, account FROM move_lines) m
LEFT JOIN ledger_accounts a ON a.account_id = m.account
WHERE a.account_id IS NULL OR a.company <> m.company
"""

_PARSED_SQL = """
parsed AS (SELECT *, CASE WHEN strpos(origin, ',') > 0 THEN split_part(origin, ',', 1) END AS origin_model,
  CASE WHEN strpos(origin, ',') > 0 AND regexp_matches(substr(origin, strpos(origin, ',') + 1), '^[+-]?[0-9]+$')
       AND TRY_CAST(substr(origin, strpos(origin, ',') + 1) AS BIGINT) <> -1
       THEN TRY_CAST(substr(origin, strpos(origin, ',') + 1) AS BIGINT) END AS origin_id
  FROM src)
"""

PARSE_ORIGIN_REFERENCES_SQL = "WITH src AS (SELECT DISTINCT line_id, origin FROM move_lines), " \
    + _PARSED_SQL + "SELECT line_id, origin, origin_model, origin_id FROM parsed"

PURGE_DANGLING_ORIGINS_SQL = "WITH src AS (SELECT line_id, origin FROM move_lines), " + _PARSED_SQL + """
SELECT line_id, CASE WHEN c THEN NULL ELSE origin END AS origin, c AS cleared FROM (
  SELECT *, coalesce(origin_model = 'account.invoice' AND (origin_id IS NULL OR origin_id NOT IN
    (SELECT invoice_id FROM invoices)), false) AS c FROM parsed)
"""

BACKFILL_PARTY_FROM_ORIGIN_SQL = "WITH src AS (SELECT line_id, party, origin FROM move_lines), " \
    + _PARSED_SQL + """
SELECT p.line_id, coalesce(p.party, i.party) AS party, p.party IS NULL AND i.party IS NOT NULL AS filled
FROM parsed p LEFT JOIN invoices i ON p.party IS NULL AND p.origin_model = 'account.invoice'
  AND i.invoice_id = p.origin_id
"""

NULLIFY_DANGLING_PARTIES_SQL = """
SELECT DISTINCT 'move_lines' AS source, line_id AS row_id, party AS old_party FROM move_lines
WHERE party IS NOT NULL AND party NOT IN (SELECT party_id FROM parties)
UNION ALL
SELECT 'invoices', invoice_id, party FROM invoices
WHERE party IS NOT NULL AND party NOT IN (SELECT party_id FROM parties)
"""


def relink_view_postings(lines: DataFrame, accounts: DataFrame, old_kind: str = "view",
                         new_kind: str = "other") -> DataFrame:
    """Move lines posted to an account of ``old_kind`` moved to the same-named account of
    ``new_kind`` in the same company, where there is one; ``relinked`` marks them."""
    return relink_to_variant(lines, "account", accounts, "account_id", "name", "kind",
                             old_kind, new_kind, scope=["company"])


def relink_lines_to_variant_accounts(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_lines(read_table(spark, root, "move_lines", ["line_id", "company", "account"]))
    accounts = read_table(spark, root, "ledger_accounts", ["account_id", "company", "name", "kind"])
    return relink_view_postings(lines, accounts).select("line_id", "account", "relinked")


RELINK_LINES_TO_VARIANT_ACCOUNTS_SQL = """
WITH m AS (SELECT DISTINCT line_id, company, account FROM move_lines),
old AS (SELECT account_id, name, company FROM ledger_accounts WHERE kind = 'view'),
new AS (SELECT name, company, min(account_id) AS new_id FROM ledger_accounts
        WHERE kind = 'other' GROUP BY name, company),
map AS (SELECT account_id AS old_id, new_id FROM old JOIN new USING (name, company))
SELECT line_id, coalesce(new_id, account) AS account, new_id IS NOT NULL AS relinked
FROM m LEFT JOIN map ON map.old_id = m.account
"""
