"""Merging duplicate parties, and following references from any table to any other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.references import reference_id, reference_model
from ledgerlift.functions.text import compact_code
from ledgerlift.operators.entities import Entity, Link, follow_references, merge_entities, record_index
from ledgerlift.plans.parties import name_key
from ledgerlift.sources.tables import read_table

ENTITIES = {
    "parties": Entity("party.party", "party_id"),
    "invoices": Entity("account.invoice", "invoice_id"),
    "invoice_lines": Entity("account.invoice.line", "line_id"),
    "move_lines": Entity("account.move.line", "line_id"),
    "bank_owners": Entity("bank.account-party.party", "link_id", ("account", "owner", "company")),
    "properties": Entity("ir.property", "prop_id", ("field_name", "res", "company")),
    "ledger_accounts": Entity("account.account", "account_id"),
    "product_history": Entity("product.product", "product"),
}
# Every column that can name a party.
PARTY_LINKS = [
    Link("invoices", "party", "party.party"),
    Link("move_lines", "party", "party.party"),
    Link("move_lines", "origin", "party.party", text=True),
    Link("bank_owners", "owner", "party.party"),
    Link("properties", "res", "party.party", text=True),
    Link("properties", "value_text", "party.party", text=True),
]


def duplicate_parties(parties: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` of parties that are the same: equal names, but for case and white
    space, and no two different tax identifiers among them.

    The party with a tax identifier survives, else the lowest id. A name that stands with several
    identifiers belongs to several parties, so none of them is merged.
    """
    tax = compact_code("tax_identifier")
    named = parties.select("party_id", name_key(F.col("name")).alias("name"),
                           F.when(tax != "", tax).alias("tax")).filter("name <> ''").checkpoint(eager=True)
    groups = named.groupBy("name").agg(
        F.min(F.struct(F.col("tax").isNull().alias("without"), "party_id"))["party_id"].alias("new_id"),
        F.count(F.lit(1)).alias("n"), F.min("tax").eqNullSafe(F.max("tax")).alias("alike"))
    return named.join(groups.filter("n > 1 AND alike").select("name", "new_id"), "name").filter(
        "party_id <> new_id").select(F.col("party_id").alias("old_id"), "new_id").distinct()


def merge_duplicate_parties(spark: SparkSession, root: str) -> DataFrame:
    """What changes when duplicate parties are merged: repointed invoices, move lines, bank
    owners and properties, and the rows that are merged away."""
    columns = {"parties": ["party_id", "name", "tax_identifier"], "invoices": ["invoice_id", "party"],
               "move_lines": ["line_id", "party", "origin"], "bank_owners": ["link_id", "account", "owner", "company"],
               "properties": ["prop_id", "field_name", "res", "company", "value_text"]}
    tables = {name: read_table(spark, root, name, own) for name, own in columns.items()}
    _, changes = merge_entities(tables, ENTITIES, PARTY_LINKS, "parties", duplicate_parties(tables["parties"]))
    return changes


def resolve_references(spark: SparkSession, root: str) -> DataFrame:
    """Where every reference of move lines, invoice lines and properties leads, and the party
    that a move line without one takes from the record it names."""
    records = {name: read_table(spark, root, name) for name in ("parties", "invoices", "ledger_accounts", "product_history")}
    index = record_index(records, ENTITIES, {"parties": {"party": F.col("party_id")}, "invoices": {"party": F.col("party")}})
    sources = [("move_lines", "line_id", "origin", F.col("party")), ("invoice_lines", "line_id", "origin", None),
               ("properties", "prop_id", "res", None), ("properties", "prop_id", "value_text", None)]
    # Copies of a row name the same record, so they go before the references are followed. Rows stay
    # narrow until then: a number for table and column, one spelling for all references to a record.
    references = reduce(DataFrame.union, [
        read_table(spark, root, table).filter(F.instr(column, ",") > 0).select(
            F.lit(place).alias("place"), F.col(key).alias("row_id"),
            F.concat(reference_model(column), F.lit(","),
                     F.coalesce(reference_id(column).cast("string"), F.lit(""))).alias("reference"),
            (F.lit(None).cast("bigint") if party is None else party).alias("party"))
        for place, (table, key, column, party) in enumerate(sources)]).distinct()
    found = follow_references(references, "reference", index)
    places = F.array(*[F.struct(F.lit(table).alias("source"), F.lit(column).alias("column_name"),
                                F.lit(party is not None).alias("has_party")) for table, _, column, party in sources])
    place = places[F.col("place")]
    filled = place["has_party"] & F.col("party").isNull() & F.col("found_party").isNotNull()
    return found.select(place["source"].alias("source"), "row_id", place["column_name"].alias("column_name"),
                        "model", "record_id", "status",
                        F.when(place["has_party"], F.coalesce("party", "found_party")).alias("party"),
                        filled.alias("filled"))


MERGE_DUPLICATE_PARTIES_SQL = r"""
WITH named AS (
  SELECT party_id, lower(trim(regexp_replace(name, '[\x00-\x1F\x7F\s]+', ' ', 'g'))) AS name,
    nullif(upper(replace(tax_identifier, ' ', '')), '') AS tax FROM parties),
groups AS (
  SELECT name, arg_min(party_id, (tax IS NULL, party_id)) AS new_id FROM named WHERE name <> ''
  GROUP BY name HAVING count(*) > 1 AND count(DISTINCT tax) <= 1),
map AS (SELECT DISTINCT party_id AS old_id, new_id FROM named JOIN groups USING (name) WHERE party_id <> new_id),
texts AS (SELECT 'party.party,' || old_id AS old_ref, 'party.party,' || new_id AS new_ref, * FROM map),
owners AS (
  SELECT link_id, account, coalesce(new_id, owner) AS owner, company, old_id IS NOT NULL AS moved
  FROM bank_owners LEFT JOIN map ON owner = old_id),
owners_kept AS (
  SELECT account, owner, company, arg_min(link_id, (moved, link_id)) AS new_id FROM owners
  GROUP BY ALL HAVING bool_or(moved)),
props AS (
  SELECT prop_id, field_name, coalesce(new_ref, res) AS res, company, old_id IS NOT NULL AS moved
  FROM properties LEFT JOIN texts ON res = old_ref),
props_kept AS (
  SELECT field_name, res, company, arg_min(prop_id, (moved, prop_id)) AS new_id FROM props
  GROUP BY ALL HAVING bool_or(moved))
SELECT 'parties' AS source, old_id AS row_id, 'party_id' AS column_name, old_id, new_id FROM map
UNION SELECT 'invoices', invoice_id, 'party', old_id, new_id FROM invoices JOIN map ON party = old_id
UNION SELECT 'move_lines', line_id, 'party', old_id, new_id FROM move_lines JOIN map ON party = old_id
UNION SELECT 'bank_owners', link_id, 'owner', old_id, new_id FROM bank_owners JOIN map ON owner = old_id
UNION SELECT 'properties', prop_id, 'res', old_id, new_id FROM properties JOIN texts ON res = old_ref
UNION SELECT 'bank_owners', link_id, 'link_id', link_id, k.new_id FROM owners o JOIN owners_kept k
  ON o.account = k.account AND o.owner = k.owner AND o.company IS NOT DISTINCT FROM k.company WHERE moved AND link_id <> k.new_id
UNION SELECT 'properties', prop_id, 'prop_id', prop_id, k.new_id FROM props p JOIN props_kept k
  ON p.field_name = k.field_name AND p.res IS NOT DISTINCT FROM k.res AND p.company IS NOT DISTINCT FROM k.company
  WHERE moved AND prop_id <> k.new_id
"""

RESOLVE_REFERENCES_SQL = r"""
WITH refs AS (
  SELECT 'move_lines' AS source, line_id AS row_id, 'origin' AS column_name, origin AS ref, party, true AS has_party FROM move_lines
  UNION SELECT 'invoice_lines', line_id, 'origin', origin, NULL, false FROM invoice_lines
  UNION SELECT 'properties', prop_id, 'res', res, NULL, false FROM properties
  UNION SELECT 'properties', prop_id, 'value_text', value_text, NULL, false FROM properties),
parsed AS (
  SELECT *, split_part(ref, ',', 1) AS model, CASE WHEN regexp_full_match(substr(ref, strpos(ref, ',') + 1), '[+-]?[0-9]+')
    THEN nullif(TRY_CAST(substr(ref, strpos(ref, ',') + 1) AS BIGINT), -1) END AS record_id
  FROM refs WHERE strpos(ref, ',') > 0),
records AS (
  SELECT 'party.party' AS model, party_id AS record_id, party_id AS found FROM parties
  UNION SELECT 'account.invoice', invoice_id, min(party) FROM invoices GROUP BY invoice_id
  UNION SELECT 'account.account', account_id, NULL FROM ledger_accounts
  UNION SELECT 'product.product', product, NULL FROM product_history)
SELECT DISTINCT source, row_id, column_name, model, record_id,
  CASE WHEN p.record_id IS NULL THEN 'junk' WHEN p.model NOT IN (SELECT model FROM records) THEN 'unknown'
       WHEN r.record_id IS NULL THEN 'missing' ELSE 'found' END AS status,
  CASE WHEN has_party THEN coalesce(party, found) END AS party,
  has_party AND party IS NULL AND found IS NOT NULL AS filled
FROM parsed p LEFT JOIN records r USING (model, record_id)
"""
