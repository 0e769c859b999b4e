"""Bank account uniqueness repair.

An IBAN may be registered on several bank accounts (pairs and chains). The
repair maps every such account to one survivor, repoints owner links, drops
the numbers of merged accounts and repeated IBANs, and retypes extra IBANs of
one account as 'other'. Audits list what the repair will touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.text import compact_code
from ledgerlift.operators.dedup import consolidate_rows, first_per_key, survivor_map
from ledgerlift.sources.tables import read_table

NUMBER_COLUMNS = ["number_id", "account", "number_type", "number", "number_compact",
                  "create_date"]
OWNER_COLUMNS = ["link_id", "account", "owner", "company", "payable", "receivable"]


def iban_rows(numbers: DataFrame) -> DataFrame:
    return numbers.filter((F.col("number_type") == "iban") & F.col("number_compact").isNotNull())


def account_survivors(numbers: DataFrame) -> DataFrame:
    """``(account, survivor)`` for accounts sharing an IBAN with an older account."""
    ibans = iban_rows(numbers).select("account", "number_compact", "create_date", "number_id")
    return survivor_map(ibans, "number_compact", "account",
                        [F.col("create_date"), F.col("number_id")])


def bank_account_survivors(spark: SparkSession, root: str) -> DataFrame:
    numbers = read_table(spark, root, "bank_numbers")
    return account_survivors(numbers)


def repair_numbers(numbers: DataFrame, survivors: DataFrame) -> DataFrame:
    """Bank numbers after the merge: merged accounts' numbers and repeated IBANs removed,
    extra IBANs of one account retyped as 'other'."""
    kept = numbers.join(survivors.select("account"), "account", "left_anti")
    order = [F.col("create_date"), F.col("number_id")]
    first_of_compact = first_per_key(iban_rows(kept), ["number_compact"], order, "number_id")
    repeated = iban_rows(kept).join(first_of_compact, "number_id", "left_anti").select(
        "number_id")
    kept = kept.join(repeated, "number_id", "left_anti")
    ibans = kept.filter(F.col("number_type") == "iban")
    first_of_account = first_per_key(ibans, ["account"], order, "number_id").select(
        "number_id", F.lit(True).alias("_first"))
    out = kept.join(first_of_account, "number_id", "left").withColumn(
        "number_type",
        F.when((F.col("number_type") == "iban") & F.col("_first").isNull(), F.lit("other"))
        .otherwise(F.col("number_type")))
    return out.select(*NUMBER_COLUMNS)


def bank_numbers_after_merge(spark: SparkSession, root: str) -> DataFrame:
    numbers = read_table(spark, root, "bank_numbers")
    survivors = account_survivors(numbers).checkpoint(eager=True)
    return repair_numbers(numbers, survivors)


def repoint_owners(owners: DataFrame, survivors: DataFrame) -> DataFrame:
    """Owner links moved to the survivor, one link per (account, owner, company)."""
    moved = (owners.join(survivors, "account", "left")
             .withColumn("account", F.coalesce("survivor", "account"))
             .select(*OWNER_COLUMNS))
    first = moved.groupBy("account", "owner", "company").agg(F.min("link_id").alias("link_id"))
    return moved.join(first.select("link_id"), "link_id", "left_semi").select(*OWNER_COLUMNS)


def bank_owners_after_merge(spark: SparkSession, root: str) -> DataFrame:
    numbers = read_table(spark, root, "bank_numbers")
    owners = read_table(spark, root, "bank_owners")
    return repoint_owners(owners, account_survivors(numbers).checkpoint(eager=True))


def duplicate_ibans(spark: SparkSession, root: str) -> DataFrame:
    ibans = iban_rows(read_table(spark, root, "bank_numbers"))
    return (ibans.groupBy("number_compact")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("account").alias("n_accounts"))
            .filter(F.col("n_rows") > 1))


def bank_roles(owners: DataFrame, default_company: int = 1) -> DataFrame:
    """One row per (party, company) with its latest payable and receivable account."""
    links = owners.withColumn("company", F.coalesce("company", F.lit(default_company)))

    def latest(flag: str) -> F.Column:
        return F.max(F.when(F.col(flag), F.struct("link_id", "account")))["account"]
    return links.groupBy(F.col("owner").alias("party"), "company").agg(
        latest("payable").alias("payable_account"),
        latest("receivable").alias("receivable_account"))


def party_bank_roles(spark: SparkSession, root: str, default_company: int = 1) -> DataFrame:
    return bank_roles(read_table(spark, root, "bank_owners"), default_company)


def dangling_numbers(numbers: DataFrame, owners: DataFrame) -> DataFrame:
    accounts = owners.select("account").distinct()
    return numbers.join(accounts, "account", "left_anti").select(*NUMBER_COLUMNS)


def dangling_bank_numbers(spark: SparkSession, root: str) -> DataFrame:
    return dangling_numbers(read_table(spark, root, "bank_numbers"),
                            read_table(spark, root, "bank_owners"))


def bank_number_format_check(spark: SparkSession, root: str) -> DataFrame:
    numbers = read_table(spark, root, "bank_numbers")
    checked = numbers.select("number_id", "account", "number_compact",
                             compact_code("number").alias("expected"))
    return checked.filter(F.col("number_compact").isNull()
                          | (F.col("number_compact") != F.col("expected")))


def consolidate_owner_links(spark: SparkSession, root: str) -> DataFrame:
    owners = read_table(spark, root, "bank_owners")
    return consolidate_rows(owners, ["account", "owner", "company"], "link_id",
                            ["payable", "receivable"]).select(*OWNER_COLUMNS)


# DuckDB statements that state the same results, used as independent checks.
BANK_ACCOUNT_SURVIVORS_SQL = """
WITH RECURSIVE e AS (
  SELECT account, number_compact, create_date, number_id FROM bank_numbers
  WHERE number_type = 'iban' AND number_compact IS NOT NULL),
pairs AS (SELECT DISTINCT a.account AS a, b.account AS b FROM e a JOIN e b USING (number_compact)),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
comp AS (SELECT a AS account, min(b) AS comp FROM reach GROUP BY a),
ranked AS (SELECT c.comp, e.account, row_number() OVER (PARTITION BY c.comp
             ORDER BY e.create_date, e.number_id) AS rn FROM e JOIN comp c USING (account)),
surv AS (SELECT comp, account AS survivor FROM ranked WHERE rn = 1),
sizes AS (SELECT comp, count(*) AS n FROM comp GROUP BY comp)
SELECT c.account, s.survivor FROM comp c JOIN surv s USING (comp) JOIN sizes z USING (comp)
WHERE z.n > 1 AND c.account <> s.survivor
"""

DUPLICATE_IBANS_SQL = """
SELECT number_compact, count(*) AS n_rows, count(DISTINCT account) AS n_accounts
FROM bank_numbers WHERE number_type = 'iban' AND number_compact IS NOT NULL
GROUP BY number_compact HAVING count(*) > 1
"""

PARTY_BANK_ROLES_SQL = """
SELECT owner AS party, coalesce(company, 1) AS company,
  arg_max(account, link_id) FILTER (WHERE payable) AS payable_account,
  arg_max(account, link_id) FILTER (WHERE receivable) AS receivable_account
FROM bank_owners GROUP BY 1, 2
"""

DANGLING_BANK_NUMBERS_SQL = """
SELECT number_id, account, number_type, number, number_compact, create_date FROM bank_numbers
WHERE account NOT IN (SELECT account FROM bank_owners WHERE account IS NOT NULL)
"""

BANK_NUMBER_FORMAT_CHECK_SQL = """
SELECT * FROM (
  SELECT number_id, account, number_compact,
    translate(replace(number, ' ', ''), 'abcdefghijklmnopqrstuvwxyz',
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS expected FROM bank_numbers)
WHERE number_compact IS NULL OR number_compact <> expected
"""

CONSOLIDATE_OWNER_LINKS_SQL = """
SELECT min(link_id) AS link_id, account, owner, company,
  arg_min(payable, link_id) FILTER (WHERE payable IS NOT NULL) AS payable,
  arg_min(receivable, link_id) FILTER (WHERE receivable IS NOT NULL) AS receivable
FROM bank_owners GROUP BY account, owner, company
"""

BANK_OWNERS_AFTER_MERGE_SQL = """
WITH surv AS (""" + BANK_ACCOUNT_SURVIVORS_SQL + """),
moved AS (SELECT o.link_id, coalesce(s.survivor, o.account) AS account, o.owner, o.company,
            o.payable, o.receivable FROM bank_owners o LEFT JOIN surv s USING (account)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account, owner, company
             ORDER BY link_id) AS rn FROM moved)
SELECT link_id, account, owner, company, payable, receivable FROM ranked WHERE rn = 1
"""

BANK_NUMBERS_AFTER_MERGE_SQL = """
WITH surv AS (""" + BANK_ACCOUNT_SURVIVORS_SQL + """),
kept AS (SELECT * FROM bank_numbers WHERE account NOT IN (SELECT account FROM surv)),
ranked AS (SELECT *, CASE WHEN number_type = 'iban' AND number_compact IS NOT NULL THEN
             row_number() OVER (PARTITION BY (number_type = 'iban' AND number_compact IS NOT NULL),
             number_compact ORDER BY create_date, number_id) END AS rn FROM kept),
dedup AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn IS NULL OR rn = 1),
per_account AS (SELECT *, CASE WHEN number_type = 'iban' THEN row_number() OVER (
             PARTITION BY (number_type = 'iban'), account ORDER BY create_date, number_id) END AS ra
             FROM dedup)
SELECT number_id, account,
  CASE WHEN number_type = 'iban' AND ra > 1 THEN 'other' ELSE number_type END AS number_type,
  number, number_compact, create_date FROM per_account
"""
