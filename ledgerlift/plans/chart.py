"""Chart of accounts upgrade: code widths, template links, nested sets and tree audits.

Each company holds a copy of the template forest plus party subaccounts. The
jobs here renumber and relink that chart and report where it is broken.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.operators.hierarchy import cycle_members, leaves, nested_set, rows_above
from ledgerlift.operators.joins import cascade_delete, expand_per_tenant
from ledgerlift.operators.lookups import longest_prefix_match
from ledgerlift.operators.rows import normalize_code
from ledgerlift.session import fingerprint, output_dir
from ledgerlift.sources.tables import read_table

DEFAULT_WIDTH = 8
# Date written as end date on accounts detached from a retired template.
DEFAULT_AS_OF = datetime.date(2026, 1, 1)
# Party id written on receivable and payable lines that lack one.
DEFAULT_PLACEHOLDER_PARTY = 0


def code_width(accounts: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Accounts with leaf codes brought to ``width`` (other codes unchanged)."""
    leaf_ids = leaves(accounts.select("account_id", "parent"), "account_id", "parent") \
        .select("account_id", F.lit(True).alias("_leaf"))
    marked = accounts.join(leaf_ids, "account_id", "left")
    new_code = F.when(F.col("_leaf").isNotNull(), normalize_code(F.col("code"), width)) \
        .otherwise(F.col("code"))
    return marked.withColumn("old_code", F.col("code")).withColumn("code", new_code) \
        .drop("_leaf")


def account_code_width(spark: SparkSession, root: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    accounts = read_table(spark, root, "ledger_accounts")
    return code_width(accounts, width).select("account_id", "company", "code", "old_code")


def account_nested_set(spark: SparkSession, root: str) -> DataFrame:
    accounts = read_table(spark, root, "ledger_accounts", ["account_id", "parent"])
    return nested_set(accounts, "account_id", "parent")


def template_prefix_types(templates: DataFrame) -> DataFrame:
    """Templates with the type filled for untyped leaves from a one- or two-shorter code."""
    typed = (templates.filter(F.col("account_type").isNotNull() & F.col("code").isNotNull())
             .groupBy("code").agg(F.min(F.struct("template_id", "account_type"))
                                  ["account_type"].alias("t")))
    leaf_ids = leaves(templates.select("template_id", "parent"), "template_id", "parent") \
        .select("template_id", F.lit(True).alias("_leaf"))
    n = F.char_length("code")
    cut1 = F.when(n > 1, F.substring("code", 1, n - 1))
    cut2 = F.when(n > 2, F.substring("code", 1, n - 2))
    t1 = typed.select(F.col("code").alias("c1"), F.col("t").alias("t1"))
    t2 = typed.select(F.col("code").alias("c2"), F.col("t").alias("t2"))
    out = (templates.join(leaf_ids, "template_id", "left")
           .withColumn("_c1", cut1).withColumn("_c2", cut2)
           .join(t1, F.col("_c1") == F.col("c1"), "left")
           .join(t2, F.col("_c2") == F.col("c2"), "left"))
    fill = (F.col("_leaf").isNotNull() & F.col("account_type").isNull()
            & F.col("code").isNotNull())
    found = F.coalesce("t1", "t2")
    return out.withColumn("changed", fill & found.isNotNull()).withColumn(
        "account_type", F.when(fill, found).otherwise(F.col("account_type"))
    ).select(*templates.columns, "changed")


def template_type_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    templates = read_table(spark, root, "account_templates")
    return template_prefix_types(templates).select("template_id", "code", "account_type",
                                                   "changed")


def template_key(width: int) -> F.Column:
    """The padded code a template is looked up by: views keep their code."""
    code = F.col("code")
    n = F.char_length(code)
    padded = F.when(F.instr(code, "%") > 0,
                    F.replace(code, F.lit("%"), F.repeat(F.lit("0"), F.lit(width) - n + 1))
                    ).when(n < width, F.rpad(code, width, "0")).otherwise(code)
    return F.when(F.col("kind") == "view", code).otherwise(padded)


def link_templates(accounts: DataFrame, templates: DataFrame, width: int = DEFAULT_WIDTH
                   ) -> DataFrame:
    """Unlinked accounts with the template found by padded code, then by raw code."""
    unlinked = accounts.filter(F.col("template").isNull())
    keys = (templates.filter(F.col("code").isNotNull())
            .select(template_key(width).alias("key"), "template_id")
            .groupBy("key").agg(F.min("template_id").alias("padded_template")))
    firsts = (unlinked.join(keys, F.col("code") == F.col("key"))
              .groupBy("company", "key")
              .agg(F.min(F.struct("account_id", "padded_template")).alias("m"))
              .select(F.col("m")["account_id"].alias("account_id"),
                      F.col("m")["padded_template"].alias("padded_template")))
    raw = (templates.filter(F.col("code").isNotNull()).groupBy("code")
           .agg(F.min("template_id").alias("raw_template")))
    out = (unlinked.join(firsts, "account_id", "left").join(raw, "code", "left"))
    return out.withColumn("template", F.coalesce("raw_template", "padded_template")).withColumn(
        "matched_by", F.when(F.col("raw_template").isNotNull(), F.lit("raw"))
        .when(F.col("padded_template").isNotNull(), F.lit("padded"))
    ).select(*accounts.columns, "matched_by")


def account_template_links(spark: SparkSession, root: str, width: int = DEFAULT_WIDTH
                           ) -> DataFrame:
    accounts = read_table(spark, root, "ledger_accounts")
    templates = read_table(spark, root, "account_templates")
    return link_templates(accounts, templates, width).select(
        "account_id", "company", "code", "template", "matched_by")


def code_owners(templates: DataFrame) -> DataFrame:
    return (templates.filter(F.col("code").isNotNull()).groupBy("code")
            .agg(F.min("template_id").alias("code_template")))


def account_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    accounts = read_table(spark, root, "ledger_accounts",
                          ["account_id", "company", "code", "template"])
    templates = read_table(spark, root, "account_templates", ["template_id", "code"])
    linked = accounts.filter(F.col("code").isNotNull() & F.col("template").isNotNull())
    return (linked.join(code_owners(templates), "code")
            .filter(F.col("code_template") != F.col("template"))
            .select("account_id", "company", "code", "template", "code_template"))


def missing_templates(companies: DataFrame, accounts: DataFrame, templates: DataFrame
                      ) -> DataFrame:
    """(company, template) pairs no account of the company is linked to.

    Every company needs every template, so the pairs are the product of
    companies with the template chart, whose size is fixed by the chart
    modules and not by the data; that side is broadcast after a size check.
    """
    pairs = expand_per_tenant(companies.select(F.col("company_id").alias("company")), templates)
    used = accounts.filter(F.col("template").isNotNull()).select(
        "company", F.col("template").alias("template_id")).distinct()
    return pairs.join(used, ["company", "template_id"], "left_anti")


def unused_templates_per_company(spark: SparkSession, root: str) -> DataFrame:
    companies = read_table(spark, root, "companies", ["company_id"])
    accounts = read_table(spark, root, "ledger_accounts",
                          ["account_id", "company", "code", "template"])
    templates = read_table(spark, root, "account_templates", ["template_id", "code"])
    missing = missing_templates(companies, accounts, templates)
    candidates = (accounts.filter(F.col("code").isNotNull()).groupBy("company", "code")
                  .agg(F.min("account_id").alias("candidate_account")))
    return (missing.join(candidates, ["company", "code"], "left")
            .select("company", "template_id", F.col("code").alias("template_code"),
                    "candidate_account"))


def detach_accounts(accounts: DataFrame, templates: DataFrame, as_of: datetime.date
                    ) -> DataFrame:
    current = templates.select(F.col("template_id").alias("_t"), F.lit(True).alias("_cur"))
    marked = accounts.join(current,
                           F.col("template") == F.col("_t"), "left")
    gone = F.col("template").isNotNull() & F.col("_cur").isNull()
    day = F.lit(as_of)
    return marked.withColumns({
        "template": F.when(gone, F.lit(None).cast("bigint")).otherwise(F.col("template")),
        "active": F.when(gone, F.lit(False)).otherwise(F.col("active")),
        "end_date": F.when(gone & ~(F.col("end_date").isNotNull() & (F.col("end_date") < day)),
                           day).otherwise(F.col("end_date")),
        "detached": gone,
    }).select(*accounts.columns, "detached")


def detach_deprecated_accounts(spark: SparkSession, root: str,
                               as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    accounts = read_table(spark, root, "ledger_accounts")
    templates = read_table(spark, root, "account_templates", ["template_id"])
    return detach_accounts(accounts, templates, as_of).select(
        "account_id", "template", "active", "end_date", "detached")


def fill_party(lines: DataFrame, accounts: DataFrame, placeholder: int) -> DataFrame:
    needs = accounts.filter(F.col("kind").isin("receivable", "payable")).select(
        F.col("account_id").alias("account"), F.lit(True).alias("_needs"))
    marked = lines.join(needs, "account", "left")
    fill = F.col("_needs").isNotNull() & F.col("party").isNull()
    return marked.withColumn("filled", fill).withColumn(
        "party", F.when(fill, F.lit(placeholder).cast("bigint")).otherwise(F.col("party"))
    ).select(*lines.columns, "filled")


def fill_required_party(spark: SparkSession, root: str,
                        placeholder: int = DEFAULT_PLACEHOLDER_PARTY) -> DataFrame:
    lines = read_table(spark, root, "move_lines")
    accounts = read_table(spark, root, "ledger_accounts", ["account_id", "kind"])
    return fill_party(lines, accounts, placeholder).select("line_id", "account", "party",
                                                           "filled")


def tree_problems(accounts: DataFrame) -> DataFrame:
    """One row per (account, problem) of the forest."""
    nodes = accounts.select("account_id", "company", "parent", "kind")
    parents = nodes.select(F.col("account_id").alias("parent"),
                           F.col("company").alias("parent_company"))
    with_parent = nodes.join(parents, "parent", "left")
    missing = with_parent.filter(F.col("parent").isNotNull() & F.col("parent_company").isNull()) \
        .select("account_id", "company", F.lit("missing_parent").alias("problem"))
    other = with_parent.filter(F.col("parent_company").isNotNull()
                               & (F.col("parent_company") != F.col("company"))) \
        .select("account_id", "company", F.lit("other_company_parent").alias("problem"))
    cycles = cycle_members(nodes, "account_id", "parent").join(nodes, "account_id") \
        .select("account_id", "company", F.lit("cycle").alias("problem"))
    childless = leaves(nodes, "account_id", "parent").filter(F.col("kind") == "view") \
        .select("account_id", "company", F.lit("childless_view").alias("problem"))
    return missing.unionByName(other).unionByName(cycles).unionByName(childless)


def account_tree_problems(spark: SparkSession, root: str) -> DataFrame:
    return tree_problems(read_table(spark, root, "ledger_accounts",
                                    ["account_id", "company", "parent", "kind"]))


def new_chart_accounts(companies: DataFrame, accounts: DataFrame, templates: DataFrame
                       ) -> DataFrame:
    """New accounts for templates a company's chart lacks, with fresh account ids.

    The parent is the company's account of the parent template: the lowest existing
    one, else the one that is created along with this account.
    """
    missing = missing_templates(companies, accounts, templates.select(
        "template_id", "code", "name", "kind", "account_type",
        F.col("parent").alias("parent_template")))
    parent_accounts = (accounts.filter(F.col("template").isNotNull())
                       .groupBy("company", F.col("template").alias("parent_template"))
                       .agg(F.min("account_id").alias("existing_parent")))
    rows = missing.join(parent_accounts, ["company", "parent_template"], "left")
    start = accounts.agg(F.coalesce(F.max("account_id"), F.lit(0))).first()[0] + 1
    rows = sequential_ids(rows, ["company", "template_id"], start=start, id_col="account_id")
    new_parents = rows.select("company", F.col("template_id").alias("parent_template"),
                              F.col("account_id").alias("new_parent"))
    rows = (rows.join(new_parents, ["company", "parent_template"], "left")
            .withColumn("parent", F.coalesce("existing_parent", "new_parent")))
    return rows.select("account_id", "company", "code", "name", "parent", "account_type",
                       "kind", F.col("template_id").alias("template"),
                       F.lit(True).alias("active"), "parent_template")


def insert_missing_chart_accounts(spark: SparkSession, root: str) -> DataFrame:
    companies = read_table(spark, root, "companies", ["company_id"])
    accounts = read_table(spark, root, "ledger_accounts")
    templates = read_table(spark, root, "account_templates")
    return missing_templates(companies, accounts, templates).select(
        "company", F.col("template_id").alias("template"), "code", "name", "kind", "account_type",
        F.col("parent").alias("parent_template"))


def sync_from_template(companies: DataFrame, accounts: DataFrame, templates: DataFrame
                       ) -> DataFrame:
    """Chart refresh plan: linked accounts take the template's code, name, kind and type;
    missing templates become new accounts; inactive or end-dated accounts count as
    overridden by the user and are left as they are."""
    t = templates.select(F.col("template_id").alias("template"), F.col("code").alias("t_code"),
                         F.col("name").alias("t_name"), F.col("kind").alias("t_kind"),
                         F.col("account_type").alias("t_type"))
    linked = accounts.filter(F.col("template").isNotNull()).join(t, "template")
    overridden = ~F.col("active") | F.col("end_date").isNotNull()
    differs = ~(F.col("code").eqNullSafe(F.col("t_code")) & F.col("name").eqNullSafe(F.col("t_name"))
                & F.col("kind").eqNullSafe(F.col("t_kind"))
                & F.col("account_type").eqNullSafe(F.col("t_type")))
    action = (F.when(overridden, F.lit("override")).when(differs, F.lit("update"))
              .otherwise(F.lit("keep")))
    upd = linked.select(
        "company", "account_id", "template", action.alias("action"),
        F.when(action == "update", F.col("t_code")).otherwise(F.col("code")).alias("code"),
        F.when(action == "update", F.col("t_name")).otherwise(F.col("name")).alias("name"),
        F.when(action == "update", F.col("t_kind")).otherwise(F.col("kind")).alias("kind"),
        F.when(action == "update", F.col("t_type")).otherwise(F.col("account_type"))
        .alias("account_type"))
    new = new_chart_accounts(companies, accounts, templates).select(
        "company", "account_id", "template", F.lit("insert").alias("action"), "code", "name",
        "kind", "account_type")
    return upd.unionByName(new)


def chart_sync_from_template(spark: SparkSession, root: str) -> DataFrame:
    companies = read_table(spark, root, "companies", ["company_id"])
    accounts = read_table(spark, root, "ledger_accounts")
    templates = read_table(spark, root, "account_templates")
    return sync_from_template(companies, accounts, templates)


ACCOUNT_CODE_WIDTH_SQL = """
WITH leaf AS (SELECT account_id FROM ledger_accounts
              WHERE account_id NOT IN (SELECT parent FROM ledger_accounts WHERE parent IS NOT NULL))
SELECT account_id, company,
  CASE WHEN account_id NOT IN (SELECT account_id FROM leaf) OR code IS NULL OR length(code) = 8
         THEN code
       WHEN length(code) > 8 THEN left(code, 4) || right(code, 4)
       WHEN contains(code, '%') THEN replace(code, '%', repeat('0', 8 - length(code) + 1))
       ELSE rpad(code, 8, '0') END AS code,
  code AS old_code
FROM ledger_accounts
"""

ACCOUNT_NESTED_SET_SQL = """
WITH RECURSIVE t(account_id, path, depth) AS (
  SELECT account_id, [account_id], 0 FROM ledger_accounts WHERE parent IS NULL
  UNION ALL
  SELECT c.account_id, list_append(t.path, c.account_id), t.depth + 1
  FROM ledger_accounts c JOIN t ON c.parent = t.account_id),
pre AS (SELECT account_id, depth, row_number() OVER (ORDER BY path) - 1 AS pre FROM t),
sizes AS (SELECT a AS account_id, count(*) AS size FROM (SELECT unnest(path) AS a FROM t) GROUP BY a)
SELECT l.account_id, 2 * pre - depth AS nleft, 2 * pre - depth + 2 * size - 1 AS nright,
  p.account_id IS NOT NULL AS reachable
FROM ledger_accounts l LEFT JOIN pre p USING (account_id) LEFT JOIN sizes s USING (account_id)
"""

TEMPLATE_TYPE_BY_PREFIX_SQL = """
WITH typed AS (SELECT code, arg_min(account_type, template_id) AS t FROM account_templates
               WHERE account_type IS NOT NULL GROUP BY code),
leaf AS (SELECT template_id FROM account_templates WHERE template_id NOT IN
         (SELECT parent FROM account_templates WHERE parent IS NOT NULL)),
cand AS (SELECT a.template_id, coalesce(t1.t, t2.t) AS found FROM account_templates a
  LEFT JOIN typed t1 ON length(a.code) > 1 AND t1.code = left(a.code, length(a.code) - 1)
  LEFT JOIN typed t2 ON length(a.code) > 2 AND t2.code = left(a.code, length(a.code) - 2)
  WHERE a.template_id IN (SELECT template_id FROM leaf) AND a.account_type IS NULL
    AND a.code IS NOT NULL)
SELECT a.template_id, a.code, coalesce(a.account_type, c.found) AS account_type,
  coalesce(c.found IS NOT NULL, false) AS changed
FROM account_templates a LEFT JOIN cand c USING (template_id)
"""

ACCOUNT_TEMPLATE_LINKS_SQL = """
WITH keys AS (SELECT CASE WHEN kind = 'view' THEN code
                          WHEN contains(code, '%') THEN replace(code, '%', repeat('0', 8 - length(code) + 1))
                          WHEN length(code) < 8 THEN rpad(code, 8, '0') ELSE code END AS key, min(template_id) AS tid
              FROM account_templates WHERE code IS NOT NULL GROUP BY 1),
u AS (SELECT * FROM ledger_accounts WHERE template IS NULL),
p1 AS (SELECT min(u.account_id) AS account_id, arg_min(k.tid, u.account_id) AS tid
       FROM u JOIN keys k ON u.code = k.key GROUP BY u.company, k.key),
raw AS (SELECT code, min(template_id) AS tid FROM account_templates WHERE code IS NOT NULL GROUP BY code)
SELECT u.account_id, u.company, u.code, coalesce(r.tid, p1.tid) AS template,
  CASE WHEN r.tid IS NOT NULL THEN 'raw' WHEN p1.tid IS NOT NULL THEN 'padded' END AS matched_by
FROM u LEFT JOIN p1 USING (account_id) LEFT JOIN raw r ON r.code = u.code
"""

ACCOUNT_CODE_CONFLICTS_SQL = """
WITH owner AS (SELECT code, min(template_id) AS code_template FROM account_templates
               WHERE code IS NOT NULL GROUP BY code)
SELECT a.account_id, a.company, a.code, a.template, o.code_template
FROM ledger_accounts a JOIN owner o ON a.code = o.code
WHERE a.template IS NOT NULL AND o.code_template <> a.template
"""

UNUSED_TEMPLATES_PER_COMPANY_SQL = """
SELECT c.company_id AS company, t.template_id, t.code AS template_code,
  (SELECT min(a.account_id) FROM ledger_accounts a WHERE a.company = c.company_id
     AND a.code = t.code AND (a.template IS NULL OR a.template <> t.template_id)) AS candidate_account
FROM companies c CROSS JOIN account_templates t
WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.company = c.company_id
                  AND a.template = t.template_id)
"""

DETACH_DEPRECATED_ACCOUNTS_SQL = """
SELECT account_id,
  CASE WHEN gone THEN NULL ELSE template END AS template,
  CASE WHEN gone THEN false ELSE active END AS active,
  CASE WHEN gone AND NOT coalesce(end_date < DATE '2026-01-01', false) THEN DATE '2026-01-01'
       ELSE end_date END AS end_date,
  gone AS detached
FROM (SELECT *, template IS NOT NULL AND template NOT IN (SELECT template_id FROM account_templates)
      AS gone FROM ledger_accounts)
"""

FILL_REQUIRED_PARTY_SQL = """
SELECT m.line_id, m.account,
  CASE WHEN a.account_id IS NOT NULL AND m.party IS NULL THEN 0 ELSE m.party END AS party,
  (a.account_id IS NOT NULL AND m.party IS NULL) AS filled
FROM move_lines m LEFT JOIN (SELECT account_id FROM ledger_accounts
                             WHERE kind IN ('receivable', 'payable')) a ON a.account_id = m.account
"""

ACCOUNT_TREE_PROBLEMS_SQL = """
WITH RECURSIVE walk(start, cur) AS (
  SELECT account_id, parent FROM ledger_accounts WHERE parent IS NOT NULL
  UNION
  SELECT w.start, l.parent FROM walk w JOIN ledger_accounts l ON l.account_id = w.cur
  WHERE l.parent IS NOT NULL)
SELECT a.account_id, a.company, 'missing_parent' AS problem FROM ledger_accounts a
WHERE a.parent IS NOT NULL AND a.parent NOT IN (SELECT account_id FROM ledger_accounts)
UNION ALL
SELECT a.account_id, a.company, 'other_company_parent' FROM ledger_accounts a
JOIN ledger_accounts p ON p.account_id = a.parent WHERE p.company <> a.company
UNION ALL
SELECT a.account_id, a.company, 'cycle' FROM ledger_accounts a
WHERE a.account_id IN (SELECT start FROM walk WHERE cur = start)
UNION ALL
SELECT a.account_id, a.company, 'childless_view' FROM ledger_accounts a
WHERE a.kind = 'view' AND a.account_id NOT IN (SELECT parent FROM ledger_accounts WHERE parent IS NOT NULL)
"""

INSERT_MISSING_CHART_ACCOUNTS_SQL = """
SELECT c.company_id AS company, t.template_id AS template, t.code, t.name, t.kind, t.account_type,
  t.parent AS parent_template
FROM companies c CROSS JOIN account_templates t
WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.company = c.company_id
                  AND a.template = t.template_id)
"""

CHART_SYNC_FROM_TEMPLATE_SQL = """
WITH t AS (SELECT template_id AS template, code AS t_code, name AS t_name, kind AS t_kind,
             account_type AS t_type FROM account_templates),
linked AS (
  SELECT a.company, a.account_id, a.template, a.code, a.name, a.kind, a.account_type,
    t.t_code, t.t_name, t.t_kind, t.t_type,
    CASE WHEN NOT a.active OR a.end_date IS NOT NULL THEN 'override'
         WHEN a.code IS NOT DISTINCT FROM t.t_code AND a.name IS NOT DISTINCT FROM t.t_name
              AND a.kind IS NOT DISTINCT FROM t.t_kind
              AND a.account_type IS NOT DISTINCT FROM t.t_type THEN 'keep'
         ELSE 'update' END AS action
  FROM ledger_accounts a JOIN t ON t.template = a.template),
missing AS (
  SELECT c.company_id AS company, tt.template_id AS template, tt.code, tt.name, tt.kind,
    tt.account_type
  FROM companies c CROSS JOIN account_templates tt
  WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.company = c.company_id
                    AND a.template = tt.template_id))
SELECT company, account_id, template, action,
  CASE WHEN action = 'update' THEN t_code ELSE code END AS code,
  CASE WHEN action = 'update' THEN t_name ELSE name END AS name,
  CASE WHEN action = 'update' THEN t_kind ELSE kind END AS kind,
  CASE WHEN action = 'update' THEN t_type ELSE account_type END AS account_type
FROM linked
UNION ALL
SELECT company,
  (SELECT coalesce(max(account_id), 0) FROM ledger_accounts)
    + row_number() OVER (ORDER BY company, template) AS account_id,
  template, 'insert' AS action, code, name, kind, account_type
FROM missing
"""


def delete_closed_accounts(accounts: DataFrame, moves: DataFrame, properties: DataFrame
                           ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete closed accounts with all accounts below them, the move lines on these accounts and
    the properties that name them.

    An account is closed when ``active`` is FALSE. One that comes from the template, or has
    such an account below it, is no starting point. Returns the remaining tables by name and
    the deleted rows.
    """
    from_template = accounts.filter(F.col("template").isNotNull()).select(F.col("account_id").alias("row_id"))
    return cascade_delete(
        {"ledger_accounts": accounts, "move_lines": moves, "properties": properties},
        {"ledger_accounts": "account_id", "move_lines": "line_id", "properties": "prop_id"},
        "ledger_accounts", ~F.col("active"),
        [("ledger_accounts", "parent", "ledger_accounts"), ("move_lines", "account", "ledger_accounts"),
         ("properties", "value_text", "ledger_accounts", "account.account")],
        protected=rows_above(accounts, "account_id", "parent", from_template))


def closed_account_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Rows that go with the closed accounts. The three tables without them are written to a
    new folder of the session's output location."""
    remaining, deleted = delete_closed_accounts(*(read_table(spark, root, t) for t in ("ledger_accounts", "move_lines", "properties")))
    folder = output_dir(spark, f"closed-accounts/{fingerprint(root)}-{uuid.uuid4().hex}")
    for name, table in remaining.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return deleted


CLOSED_ACCOUNT_CASCADE_SQL = """
WITH RECURSIVE above AS (
  SELECT account_id, parent FROM ledger_accounts WHERE template IS NOT NULL
  UNION SELECT a.account_id, a.parent FROM ledger_accounts a JOIN above b ON a.account_id = b.parent),
below AS (
  SELECT account_id FROM ledger_accounts WHERE NOT active AND account_id NOT IN (SELECT account_id FROM above)
  UNION SELECT a.account_id FROM ledger_accounts a JOIN below b ON a.parent = b.account_id)
SELECT 'ledger_accounts' AS source, account_id AS row_id FROM below
UNION SELECT 'move_lines', line_id FROM move_lines WHERE account IN (SELECT account_id FROM below)
UNION SELECT 'properties', prop_id FROM properties WHERE value_text IN (SELECT 'account.account,' || account_id FROM below)
"""


def nearest_templates(spark: SparkSession, root: str, max_strip: int | None = None) -> DataFrame:
    """Every account with a code, and the template whose code is its longest prefix, at most
    ``max_strip`` characters shorter: where a custom account belongs in the template's chart."""
    accounts = read_table(spark, root, "ledger_accounts", ["account_id", "code"])
    templates = read_table(spark, root, "account_templates", ["template_id", F.col("code").alias("template_code")])
    return longest_prefix_match(accounts, "account_id", "code", templates, "template_code", "template_id", max_strip)


NEAREST_TEMPLATES_SQL = """
SELECT account_id, t.code AS template_code, min(template_id) AS template_id
FROM ledger_accounts a JOIN account_templates t ON t.code <> '' AND starts_with(a.code, t.code)
GROUP BY account_id, t.code
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY length(t.code) DESC) = 1
"""
