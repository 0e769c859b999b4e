"""Party clean-up before the upgrade: JSON extras, forbidden characters, e-mails,
names, language codes and tax identifiers."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.casefold import casefold
from ledgerlift.functions.json_text import FIELDS, compact_json, is_valid_json, object_fields
from ledgerlift.functions.text import FORBIDDEN_CHARS, compact_code
from ledgerlift.operators.rows import recode_values
from ledgerlift.session import fingerprint, output_dir
from ledgerlift.sources.tables import read_table, reload_table

BLANK = r"(?U)\A\s*\z"
EXAMPLES = 20


def extra_checks(parties: DataFrame) -> DataFrame:
    """``party_id, extra`` with blanks set to NULL and a validity flag per value."""
    extra = F.when(~F.col("extra").rlike(BLANK), F.col("extra"))
    return parties.select("party_id", extra.alias("extra")).withColumn(
        "valid", is_valid_json("extra"))


def invalid_json_report(checked: DataFrame, key: str = "party_id") -> DataFrame:
    """One row: the number of invalid values and the lowest ``EXAMPLES`` ids, ascending.

    The examples come from a per-partition top-k merged into one small result,
    never from collecting every invalid id.
    """
    invalid = checked.filter(F.col("valid") == F.lit(False))
    count = invalid.agg(F.count(F.lit(1)).alias("n_invalid"))
    examples = (invalid.select(key).orderBy(key).limit(EXAMPLES)
                .agg(F.sort_array(F.collect_list(key)).alias("example_ids")))
    both = (count.select("n_invalid", F.lit(None).cast("array<bigint>").alias("example_ids"))
            .unionByName(examples.select(F.lit(None).cast("bigint").alias("n_invalid"),
                                         "example_ids")))
    return both.agg(F.max("n_invalid").alias("n_invalid"),
                    F.coalesce(F.max("example_ids"), F.array().cast("array<bigint>"))
                    .alias("example_ids"))


def invalid_extra_json(spark: SparkSession, root: str) -> DataFrame:
    parties = read_table(spark, root, "parties", ["party_id", "extra"])
    return invalid_json_report(extra_checks(parties))


def party_extra_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Convert only if every non-blank value is valid; otherwise nothing is converted."""
    checked = extra_checks(read_table(spark, root, "parties", ["party_id", "extra"]))
    checked = checked.checkpoint(eager=True)
    all_valid = checked.agg(F.coalesce(F.bool_and(F.coalesce("valid", F.lit(True))),
                                       F.lit(True))).first()[0]
    if all_valid:
        return checked.select("party_id", compact_json("extra").alias("extra_json"),
                              F.lit(True).alias("converted"))
    return checked.select("party_id", F.lit(None).cast("string").alias("extra_json"),
                          F.lit(False).alias("converted"))


def extra_fields(parties: DataFrame) -> DataFrame:
    """``party_id, fields``: the top-level fields of every party's ``extra``; NULL where the
    value is invalid or no object, an empty list where it is blank."""
    blank = F.col("extra").isNull() | F.col("extra").rlike(BLANK)
    fields = object_fields(F.when(~blank, F.col("extra")))
    return parties.select("party_id", F.when(blank, F.array().cast(FIELDS)).otherwise(fields).alias("fields"))


def field_types(fields: DataFrame) -> DataFrame:
    """``(field, column_type, n_parties)``: the narrowest type that holds all values of a field,
    and how many parties have a value. A field that has only nulls is a ``string``."""
    kinds = F.collect_set("kind")
    one = F.size(kinds) == 1
    numbers = F.forall(kinds, lambda k: k.isin("bigint", "double")) & (F.size(kinds) > 0)
    return fields.select(F.explode("fields").alias("f")).select("f.*").groupBy("field").agg(
        F.when(one | ~numbers, F.when(one, kinds[0]).otherwise("string")).otherwise("double").alias("column_type"),
        F.count("kind").alias("n_parties"))


def with_typed_fields(parties: DataFrame, fields: DataFrame, types: DataFrame) -> DataFrame:
    """``parties`` with a column per field instead of ``extra``.

    A field whose name is taken, whatever its case, gets ``_2``, ``_3`` and so on after it.
    """
    columns, taken = {}, {c.lower() for c in parties.columns}
    for row in types.orderBy("field").collect():
        name, number = row["field"], 2
        while name.lower() in taken:
            name, number = f"{row['field']}_{number}", number + 1
        taken.add(name.lower())
        values = F.col("_fields")[row["field"]]
        columns[name] = values.cast(row["column_type"])
    entries = F.map_from_entries(F.transform("fields", lambda f: F.struct(f["field"], f["value"])))
    typed = parties.join(fields.select("party_id", entries.alias("_fields")), "party_id", "left")
    return typed.select(*[F.col(c) for c in parties.columns if c != "extra"], *[v.alias(name) for name, v in columns.items()])


def party_extra_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fields of the parties' ``extra`` objects with type and count.

    Parties with a typed column per field, and the list of parties whose value is invalid or no
    object, are written to a new folder of the session's output location.
    """
    parties = read_table(spark, root, "parties")
    fields = extra_fields(parties).checkpoint(eager=True)
    types = field_types(fields).checkpoint(eager=True)
    folder = output_dir(spark, f"party-fields/{fingerprint(root)}-{uuid.uuid4().hex}")
    with_typed_fields(parties, fields, types).write.parquet(f"{folder}/parties.parquet")
    fields.filter("fields IS NULL").select("party_id").write.parquet(f"{folder}/unread_parties.parquet")
    return types


PARTY_TEXT_COLUMNS = ["code", "name", "lang", "email", "tax_identifier"]
PRODUCT_TEXT_COLUMNS = ["name", "code"]


def changed_cells(df: DataFrame, source: str, key: str, columns: list[str]) -> DataFrame:
    """``(source, row_id, column, old_value, new_value)`` of cells the clean-up changes."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("old_value"),
                 F.translate(F.col(c), FORBIDDEN_CHARS, "").alias("new_value"))
        for c in columns]))
    return (df.select(F.col(key).alias("row_id"), cells.alias("cell"))
            .select(F.lit(source).alias("source"), "row_id", "cell.*")
            .filter(F.col("old_value") != F.col("new_value")))


def strip_forbidden_chars(spark: SparkSession, root: str) -> DataFrame:
    parties = read_table(spark, root, "parties", ["party_id", *PARTY_TEXT_COLUMNS])
    history = read_table(spark, root, "product_history", ["hist_id", *PRODUCT_TEXT_COLUMNS])
    return (changed_cells(parties, "parties", "party_id", PARTY_TEXT_COLUMNS)
            .unionByName(changed_cells(history, "product_history", "hist_id",
                                       PRODUCT_TEXT_COLUMNS)))


def normalized_email(email: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def web_users(parties: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    users = parties.select("party_id", "email", normalized_email(F.col("email")).alias("norm")) \
        .filter(F.col("norm").isNotNull() & (F.col("norm") != ""))
    if existing is not None:
        taken = existing.select(normalized_email(F.col("email")).alias("norm"))
        users = users.join(taken, "norm", "left_anti")
    return users.groupBy(F.col("norm").alias("email_normalized")).agg(
        F.min(F.struct("party_id", "email")).alias("w")).select(
        F.col("w.email").alias("email"), "email_normalized", F.col("w.party_id").alias("party"))


def import_legacy_users(legacy: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Users to create from a legacy shop's accounts ``(email, password, salt, party)``.

    E-mails are normalised; blanks and e-mails already taken are skipped; a
    repeated e-mail is imported once, for the lowest party. The stored hash and
    salt become one ``sha1$<hash>$<salt>`` password text.
    """
    rows = legacy.select(normalized_email(F.col("email")).alias("norm"), "party",
                         F.concat_ws("$", F.lit("sha1"), "password", "salt").alias("password"))
    rows = rows.filter(F.col("norm").isNotNull() & (F.col("norm") != ""))
    if existing is not None:
        taken = existing.select(normalized_email(F.col("email")).alias("norm"))
        rows = rows.join(taken, "norm", "left_anti")
    return rows.groupBy(F.col("norm").alias("email")).agg(
        F.min(F.struct("party", "password")).alias("u")).select(
        "email", F.col("u.party").alias("party"), F.col("u.password").alias("password"))


def web_users_from_parties(spark: SparkSession, root: str,
                           existing_emails: Iterable[str] = ()) -> DataFrame:
    parties = read_table(spark, root, "parties", ["party_id", "email"])
    existing = list(existing_emails)
    taken = (spark.createDataFrame([(e,) for e in existing], "email string")
             if existing else None)
    return web_users(parties, taken)


def name_key(name: F.Column) -> F.Column:
    """Control characters and white space runs as one space, trimmed, case-folded."""
    spaced = F.regexp_replace(name, r"(?U)[\p{Cc}\s]+", " ")
    return casefold(F.regexp_replace(spaced, r"^ | $", ""))


def party_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    parties = read_table(spark, root, "parties", ["party_id", "name"]).filter(
        F.col("name").isNotNull())
    keyed = parties.select("party_id", name_key(F.col("name")).alias("name_key"))
    return (keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_parties"), F.min("party_id").alias("first_party"),
        F.sort_array(F.collect_list("party_id")).alias("party_ids"))
        .filter(F.col("n_parties") > 1))


# Old language code -> locale code of the new version.
DEFAULT_LANG_MAPPING = {"es": "es_ES", "ca": "ca_ES", "en": "en_US", "fr": "fr_FR", "de": "de_DE"}


def party_lang_recode(spark: SparkSession, root: str,
                      mapping: Mapping[str, str] | None = None) -> DataFrame:
    parties = read_table(spark, root, "parties", ["party_id", "lang"])
    return recode_values(parties, "lang", DEFAULT_LANG_MAPPING if mapping is None else mapping)


def normalize_tax_identifiers(spark: SparkSession, root: str) -> DataFrame:
    parties = read_table(spark, root, "parties", ["party_id", "tax_identifier"])
    norm = parties.withColumn("normalized", compact_code("tax_identifier"))
    counts = (norm.filter(F.col("normalized").isNotNull()).groupBy("normalized")
              .agg(F.count(F.lit(1)).alias("_n")))
    return norm.join(counts, "normalized", "left").select(
        "party_id", "tax_identifier", "normalized",
        F.coalesce(F.col("_n") > 1, F.lit(False)).alias("collides"))


STRIP_FORBIDDEN_CHARS_SQL = """
WITH cells AS (
  SELECT 'parties' AS source, party_id AS row_id, unnest([
    {'c': 'code', 'v': code}, {'c': 'name', 'v': name}, {'c': 'lang', 'v': lang},
    {'c': 'email', 'v': email}, {'c': 'tax_identifier', 'v': tax_identifier}]) AS cell FROM parties
  UNION ALL
  SELECT 'product_history', hist_id, unnest([{'c': 'name', 'v': name}, {'c': 'code', 'v': code}])
  FROM product_history)
SELECT source, row_id, cell.c AS column, cell.v AS old_value,
  replace(replace(replace(cell.v, chr(10), ''), chr(9), ''), chr(13), '') AS new_value
FROM cells WHERE cell.v <> replace(replace(replace(cell.v, chr(10), ''), chr(9), ''), chr(13), '')
"""

PARTY_LANG_RECODE_SQL = """
SELECT party_id, CASE lang WHEN 'es' THEN 'es_ES' WHEN 'ca' THEN 'ca_ES' WHEN 'en' THEN 'en_US'
  WHEN 'fr' THEN 'fr_FR' WHEN 'de' THEN 'de_DE' ELSE lang END AS lang FROM parties
"""

NORMALIZE_TAX_IDENTIFIERS_SQL = """
WITH n AS (SELECT party_id, tax_identifier, upper(replace(tax_identifier, ' ', '')) AS normalized
           FROM parties)
SELECT party_id, tax_identifier, normalized,
  coalesce(count(*) OVER (PARTITION BY normalized) > 1 AND normalized IS NOT NULL, false)
    AS collides
FROM n
"""

WEB_USERS_FROM_PARTIES_SQL = """
WITH n AS (SELECT party_id, email, lower(trim(email)) AS norm FROM parties)
SELECT arg_min(email, party_id) AS email, norm AS email_normalized, min(party_id) AS party
FROM n WHERE norm IS NOT NULL AND norm <> '' GROUP BY norm
"""


AGENT_COLUMNS = ["party", "agent", "company"]


def refill_agents(links: DataFrame, company: int = 1) -> DataFrame:
    """Rows that replace the party-agent table: every ``(party, agent)`` link, with the
    company every link now belongs to. The caller overwrites the table with them."""
    return reload_table(links, AGENT_COLUMNS, {"company": company}).withColumn(
        "company", F.col("company").cast("bigint"))
