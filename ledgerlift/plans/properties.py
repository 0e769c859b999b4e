"""Property (EAV) table migration: purge dead rows, move values into typed tables,
derive per-company settings and list parties and fields lacking values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.references import parse_id, reference_id_text, reference_model
from ledgerlift.operators.properties import (latest_per_field, record_of, value_bool,
                                             value_decimal, value_int, value_record)
from ledgerlift.functions.ids import sequential_ids
from ledgerlift.operators.joins import expand_per_tenant
from ledgerlift.sources.tables import read_table

PARTY = "party.party"
PRODUCT_MODELS = ["product.template", "product.product"]
ACCOUNT = "account.account"
PAYMENT_TERM = "account.invoice.payment_term"
PRICE_LIST = "product.price_list"
PROPERTY_COLUMNS = ["prop_id", "field_name", "res", "value_text", "company"]


def dead_property_rules(props: DataFrame, parties: DataFrame, products: DataFrame,
                        accounts: DataFrame) -> DataFrame:
    """Property rows to delete with the first rule they break."""
    res_model = reference_model(F.col("res"))
    res_id = parse_id(reference_id_text(F.col("res")), junk_minus_one=False)
    val_model = reference_model(F.col("value_text"))
    val_id = parse_id(reference_id_text(F.col("value_text")), junk_minus_one=False)
    p = props.select(*PROPERTY_COLUMNS, res_model.alias("_rm"), res_id.alias("_rid"),
                     val_model.alias("_vm"), val_id.alias("_vid"))
    p = (p.join(parties.select(F.col("party_id").alias("_party")),
                (F.col("_rm") == PARTY) & (F.col("_rid") == F.col("_party")), "left")
         .join(products.select(F.col("product").alias("_product")).distinct(),
               F.col("_rm").isin(PRODUCT_MODELS) & (F.col("_rid") == F.col("_product")), "left")
         .join(accounts.select(F.col("account_id").alias("_account")),
               (F.col("_vm") == ACCOUNT) & (F.col("_vid") == F.col("_account")), "left"))
    rule = (F.when(F.col("res") == "party.party,None", F.lit("none_res"))
            .when((F.col("_rm") == PARTY) & F.col("_party").isNull(), F.lit("dead_party"))
            .when(F.col("_rm").isin(PRODUCT_MODELS) & F.col("_rid").isNotNull()
                  & F.col("_product").isNull(), F.lit("dead_product"))
            .when((F.col("_vm") == ACCOUNT) & F.col("_vid").isNotNull()
                  & F.col("_account").isNull(), F.lit("dead_account")))
    return p.select(*PROPERTY_COLUMNS, rule.alias("rule")).filter(F.col("rule").isNotNull())


def purge_dead_properties(spark: SparkSession, root: str) -> DataFrame:
    return dead_property_rules(
        read_table(spark, root, "properties", PROPERTY_COLUMNS),
        read_table(spark, root, "parties", ["party_id"]),
        read_table(spark, root, "product_history", ["product"]),
        read_table(spark, root, "ledger_accounts", ["account_id"]))


def party_invoice_discount(spark: SparkSession, root: str) -> DataFrame:
    props = read_table(spark, root, "properties", PROPERTY_COLUMNS).filter(
        F.col("field_name") == "invoice_discount")
    party = record_of(F.col("res"), PARTY)
    rows = props.withColumn("party", party).filter(F.col("party").isNotNull())
    return latest_per_field(rows, ["party", "company"],
                            {"invoice_discount": value_decimal(F.col("value_text"))})


def party_fields() -> dict[str, F.Column]:
    """Per-party fields moved into columns, with the typed value each one becomes."""
    v = F.col("value_text")
    return {
        "account_receivable": value_record(v, ACCOUNT),
        "account_payable": value_record(v, ACCOUNT),
        "customer_payment_term": value_record(v, PAYMENT_TERM),
        "credit_limit_days": value_int(v),
        "supply_on_sale": value_bool(v),
    }


def properties_to_columns(spark: SparkSession, root: str) -> DataFrame:
    props = read_table(spark, root, "properties", PROPERTY_COLUMNS)
    rows = props.withColumn("party", record_of(F.col("res"), PARTY)).filter(
        F.col("party").isNotNull())
    return latest_per_field(rows, ["party", "company"], party_fields())


def missing_default_properties(spark: SparkSession, root: str) -> DataFrame:
    props = read_table(spark, root, "properties", ["field_name", "res"])
    per_field = props.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("res").isNull()).alias("_defaults"),
        F.count_if(F.col("res").isNotNull()).alias("_scoped"))
    return per_field.filter((F.col("_defaults") == 0) & (F.col("_scoped") > 0)).select(
        "field_name", "n_rows")


def flagged_products(props: DataFrame) -> DataFrame:
    return (props.filter((F.col("field_name") == "supply_on_sale")
                         & F.col("value_text").isin(",True", ",true"))
            .select(record_of(F.col("res"), "product.template").alias("template"))
            .filter(F.col("template").isNotNull()).distinct())


def supply_on_sale_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Every flagged product gets the setting in every company (the product of both sets)."""
    props = read_table(spark, root, "properties", PROPERTY_COLUMNS)
    companies = read_table(spark, root, "companies", ["company_id"])
    return expand_per_tenant(flagged_products(props),
                             companies.select(F.col("company_id").alias("company"))).select(
        "template", "company", F.lit("always").alias("supply_on_sale"))


def setting_fields() -> dict[str, F.Column]:
    """Default properties moved into the company settings table, with their typed values."""
    v = F.col("value_text")
    return {
        "account_receivable": value_record(v, ACCOUNT),
        "account_payable": value_record(v, ACCOUNT),
        "account_revenue": value_record(v, ACCOUNT),
        "account_expense": value_record(v, ACCOUNT),
        "customer_payment_term": value_record(v, PAYMENT_TERM),
        "supplier_payment_term": value_record(v, PAYMENT_TERM),
        "sale_price_list": value_record(v, PRICE_LIST),
        "credit_limit_days": value_int(v),
        "supply_on_sale": value_bool(v),
        "invoice_discount": value_decimal(v),
    }
ACCOUNT_FIELDS = ["account_receivable", "account_payable", "account_revenue", "account_expense"]


def company_settings(props: DataFrame, companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """One settings row per company from default properties (NULL ``res``).

    Each field takes the company's own default, else the shared default (NULL
    company); within a level the highest ``prop_id`` wins. Account ids that no
    longer exist are skipped so the next level applies.
    """
    fields = setting_fields()
    defaults = props.filter(F.col("res").isNull())
    live = accounts.select(F.col("account_id").alias("_account")).distinct().withColumn("_live", F.lit(True))
    parsed = defaults.select("prop_id", "company", "field_name",
                             *[F.when(F.col("field_name") == f, e).alias(f)
                               for f, e in fields.items()])
    # A row sets one field, so it names one account at most.
    parsed = (parsed.withColumn("_account", F.coalesce(*ACCOUNT_FIELDS)).join(live, "_account", "left")
              .withColumns({f: F.when(F.col("_live"), F.col(f)) for f in ACCOUNT_FIELDS}))
    any_value = F.lit(False)
    for f in fields:
        any_value = any_value | F.col(f).isNotNull()
    usable = parsed.filter(any_value)
    level = usable.groupBy("company").agg(*[
        F.max(F.when(F.col(f).isNotNull(), F.struct("prop_id", F.col(f).alias("v"))))["v"].alias(f)
        for f in fields])
    own = level.filter(F.col("company").isNotNull())
    shared = level.filter(F.col("company").isNull()).drop("company")
    comp = companies.select(F.col("company_id").alias("company"))
    out = comp.join(own, "company", "left")
    shared_cols = shared.select(*[F.col(f).alias(f"_s_{f}") for f in fields])
    # The shared level has at most one row; it is attached with a join on a constant key.
    out = out.withColumn("_one", F.lit(1)).join(shared_cols.withColumn("_one", F.lit(1)),
                                                "_one", "left").drop("_one")
    return out.select("company", *[F.coalesce(F.col(f), F.col(f"_s_{f}")).alias(f)
                                   for f in fields]).withColumn(
        "credit_limit_days", F.make_dt_interval(F.col("credit_limit_days")))


def company_default_settings(spark: SparkSession, root: str) -> DataFrame:
    return company_settings(read_table(spark, root, "properties", PROPERTY_COLUMNS),
                            read_table(spark, root, "companies", ["company_id"]),
                            read_table(spark, root, "ledger_accounts", ["account_id"]))


def payment_method_from_properties(spark: SparkSession, root: str) -> DataFrame:
    """A cash payment method per company debiting the default receivable account and
    crediting the default payable one; companies lacking either get none."""
    settings = company_default_settings(spark, root)
    return settings.filter(F.col("account_receivable").isNotNull()
                           & F.col("account_payable").isNotNull()).select(
        "company", F.lit("Cash").alias("name"),
        F.col("account_receivable").alias("debit_account"),
        F.col("account_payable").alias("credit_account"))


def effective_accounts(parties: DataFrame, companies: DataFrame, props: DataFrame
                       ) -> DataFrame:
    """Per (active party, company) lacking an effective receivable or payable account.

    The party's own rows (company-specific or shared) override the company's
    default, which overrides the shared default. Only companies lacking a
    default for some field can have missing pairs, so parties are paired with
    those companies only.
    """
    fields = {"account_receivable": value_record(F.col("value_text"), ACCOUNT),
              "account_payable": value_record(F.col("value_text"), ACCOUNT)}
    # A newer row without an account does not hide an older one that has it.
    rel = props.filter(F.col("field_name").isin(list(fields))
                       & value_record(F.col("value_text"), ACCOUNT).isNotNull())
    defaults = latest_per_field(rel.filter(F.col("res").isNull()), ["company"], fields)
    own_d = defaults.filter(F.col("company").isNotNull())
    shared_d = defaults.filter(F.col("company").isNull()).select(
        F.lit(1).alias("_one"), F.col("account_receivable").alias("_sr"),
        F.col("account_payable").alias("_sp"))
    comp = (companies.select(F.col("company_id").alias("company"))
            .join(own_d, "company", "left").withColumn("_one", F.lit(1))
            .join(shared_d, "_one", "left")
            .select("company", F.coalesce("account_receivable", "_sr").alias("def_r"),
                    F.coalesce("account_payable", "_sp").alias("def_p")))
    lacking = comp.filter(F.col("def_r").isNull() | F.col("def_p").isNull())
    own = rel.withColumn("party", record_of(F.col("res"), PARTY)).filter(
        F.col("party").isNotNull())
    active = parties.filter(F.col("active")).select(F.col("party_id").alias("party"))
    pairs = expand_per_tenant(active, lacking)
    specific = own.filter(F.col("company").isNotNull()).join(
        lacking.select("company"), "company", "left_semi")
    shared_own = expand_per_tenant(own.filter(F.col("company").isNull()).drop("company"),
                                   lacking.select("company"))
    own_rows = specific.unionByName(shared_own)
    own_best = latest_per_field(own_rows, ["party", "company"], fields)
    out = pairs.join(own_best, ["party", "company"], "left").select(
        "party", "company",
        F.coalesce("account_receivable", "def_r").alias("r"),
        F.coalesce("account_payable", "def_p").alias("p"))
    missing = (F.when(F.col("r").isNull() & F.col("p").isNull(), F.lit("both"))
               .when(F.col("r").isNull(), F.lit("receivable"))
               .when(F.col("p").isNull(), F.lit("payable")))
    return out.select("party", "company", missing.alias("missing")).filter(
        F.col("missing").isNotNull())


def parties_missing_accounts(spark: SparkSession, root: str) -> DataFrame:
    return effective_accounts(read_table(spark, root, "parties", ["party_id", "active"]),
                              read_table(spark, root, "companies", ["company_id"]),
                              read_table(spark, root, "properties", PROPERTY_COLUMNS))


PURGE_DEAD_PROPERTIES_SQL = """
WITH p AS (SELECT prop_id, field_name, res, value_text, company,
  CASE WHEN strpos(res, ',') > 0 THEN split_part(res, ',', 1) END AS rm,
  CASE WHEN strpos(res, ',') > 0 AND regexp_matches(substr(res, strpos(res, ',') + 1), '^[+-]?[0-9]+$')
       THEN TRY_CAST(substr(res, strpos(res, ',') + 1) AS BIGINT) END AS rid,
  CASE WHEN strpos(value_text, ',') > 0 THEN split_part(value_text, ',', 1) END AS vm,
  CASE WHEN strpos(value_text, ',') > 0
       AND regexp_matches(substr(value_text, strpos(value_text, ',') + 1), '^[+-]?[0-9]+$')
       THEN TRY_CAST(substr(value_text, strpos(value_text, ',') + 1) AS BIGINT) END AS vid
  FROM properties),
r AS (SELECT *, CASE
  WHEN res = 'party.party,None' THEN 'none_res'
  WHEN rm = 'party.party' AND (rid IS NULL OR rid NOT IN (SELECT party_id FROM parties)) THEN 'dead_party'
  WHEN rm IN ('product.template', 'product.product')
       AND rid NOT IN (SELECT product FROM product_history) THEN 'dead_product'
  WHEN vm = 'account.account' AND vid NOT IN (SELECT account_id FROM ledger_accounts) THEN 'dead_account'
  END AS rule FROM p)
SELECT prop_id, field_name, res, value_text, company, rule FROM r WHERE rule IS NOT NULL
"""

PARTY_INVOICE_DISCOUNT_SQL = """
WITH p AS (SELECT *, CASE WHEN split_part(res, ',', 1) = 'party.party'
    AND regexp_matches(substr(res, strpos(res, ',') + 1), '^[+-]?[0-9]+$')
    THEN TRY_CAST(substr(res, strpos(res, ',') + 1) AS BIGINT) END AS party
  FROM properties WHERE field_name = 'invoice_discount' AND strpos(res, ',') > 0)
SELECT party, company,
  TRY_CAST(replace(arg_max(value_text, prop_id), ',', '') AS DECIMAL(9,4)) AS invoice_discount
FROM p WHERE party IS NOT NULL GROUP BY party, company
"""

MISSING_DEFAULT_PROPERTIES_SQL = """
SELECT field_name, count(*) AS n_rows FROM properties GROUP BY field_name
HAVING count(*) FILTER (WHERE res IS NULL) = 0 AND count(*) FILTER (WHERE res IS NOT NULL) > 0
"""

SUPPLY_ON_SALE_PER_COMPANY_SQL = """
SELECT DISTINCT TRY_CAST(substr(res, strpos(res, ',') + 1) AS BIGINT) AS template, c.company_id AS company,
  'always' AS supply_on_sale
FROM properties CROSS JOIN companies c
WHERE field_name = 'supply_on_sale' AND value_text IN (',True', ',true')
  AND split_part(res, ',', 1) = 'product.template' AND strpos(res, ',') > 0
  AND regexp_matches(substr(res, strpos(res, ',') + 1), '^[+-]?[0-9]+$')
"""

PROPERTIES_TO_COLUMNS_SQL = """
WITH p AS (SELECT *, TRY_CAST(substr(res, strpos(res, ',') + 1) AS BIGINT) AS party,
    split_part(value_text, ',', 1) AS vm, substr(value_text, strpos(value_text, ',') + 1) AS vt
  FROM properties WHERE strpos(res, ',') > 0 AND split_part(res, ',', 1) = 'party.party'
    AND regexp_matches(substr(res, strpos(res, ',') + 1), '^[+-]?[0-9]+$')
    AND field_name IN ('account_receivable', 'account_payable', 'customer_payment_term',
                       'credit_limit_days', 'supply_on_sale')),
w AS (SELECT party, company, field_name, arg_max(struct_pack(vm := vm, vt := vt, ok := strpos(value_text, ',') > 0), prop_id) AS v
      FROM p GROUP BY ALL),
t AS (SELECT party, company, field_name,
  CASE WHEN NOT v.ok THEN NULL
       WHEN field_name IN ('account_receivable', 'account_payable') AND v.vm = 'account.account'
            AND regexp_matches(v.vt, '^[+-]?[0-9]+$') THEN TRY_CAST(v.vt AS BIGINT)
       WHEN field_name = 'customer_payment_term' AND v.vm = 'account.invoice.payment_term'
            AND regexp_matches(v.vt, '^[+-]?[0-9]+$') THEN TRY_CAST(v.vt AS BIGINT)
       WHEN field_name = 'credit_limit_days' AND v.vm = '' AND regexp_matches(v.vt, '^[+-]?[0-9]+$')
            THEN TRY_CAST(v.vt AS BIGINT) END AS n,
  CASE WHEN v.ok AND v.vm = '' AND v.vt IN ('True', 'true') THEN true
       WHEN v.ok AND v.vm = '' AND v.vt IN ('False', 'false') THEN false END AS b
  FROM w)
SELECT party, company,
  max(n) FILTER (WHERE field_name = 'account_receivable') AS account_receivable,
  max(n) FILTER (WHERE field_name = 'account_payable') AS account_payable,
  max(n) FILTER (WHERE field_name = 'customer_payment_term') AS customer_payment_term,
  max(n) FILTER (WHERE field_name = 'credit_limit_days') AS credit_limit_days,
  bool_or(b) FILTER (WHERE field_name = 'supply_on_sale') AS supply_on_sale
FROM t GROUP BY party, company
"""

PARTIES_MISSING_ACCOUNTS_SQL = """
WITH rel AS (SELECT *, CASE WHEN split_part(value_text, ',', 1) = 'account.account' AND strpos(value_text, ',') > 0
    AND regexp_matches(substr(value_text, strpos(value_text, ',') + 1), '^[+-]?[0-9]+$')
    THEN TRY_CAST(substr(value_text, strpos(value_text, ',') + 1) AS BIGINT) END AS acc,
    CASE WHEN strpos(res, ',') > 0 AND split_part(res, ',', 1) = 'party.party'
    AND regexp_matches(substr(res, strpos(res, ',') + 1), '^[+-]?[0-9]+$')
    THEN TRY_CAST(substr(res, strpos(res, ',') + 1) AS BIGINT) END AS party
  FROM properties WHERE field_name IN ('account_receivable', 'account_payable')),
pairs AS (SELECT p.party_id AS party, c.company_id AS company FROM parties p CROSS JOIN companies c
          WHERE p.active),
eff AS (SELECT pr.party, pr.company,
  coalesce(
    (SELECT arg_max(acc, prop_id) FROM rel WHERE field_name = 'account_receivable' AND rel.party = pr.party
       AND (rel.company = pr.company OR rel.company IS NULL)),
    (SELECT arg_max(acc, prop_id) FROM rel WHERE field_name = 'account_receivable' AND res IS NULL
       AND rel.company = pr.company),
    (SELECT arg_max(acc, prop_id) FROM rel WHERE field_name = 'account_receivable' AND res IS NULL
       AND rel.company IS NULL)) AS r,
  coalesce(
    (SELECT arg_max(acc, prop_id) FROM rel WHERE field_name = 'account_payable' AND rel.party = pr.party
       AND (rel.company = pr.company OR rel.company IS NULL)),
    (SELECT arg_max(acc, prop_id) FROM rel WHERE field_name = 'account_payable' AND res IS NULL
       AND rel.company = pr.company),
    (SELECT arg_max(acc, prop_id) FROM rel WHERE field_name = 'account_payable' AND res IS NULL
       AND rel.company IS NULL)) AS p
  FROM pairs pr)
SELECT party, company, CASE WHEN r IS NULL AND p IS NULL THEN 'both' WHEN r IS NULL THEN 'receivable'
  ELSE 'payable' END AS missing FROM eff WHERE r IS NULL OR p IS NULL
"""


# Accounting settings of product templates that move to an accounting category.
CATEGORY_FIELDS = ["account_expense", "account_revenue"]
TEMPLATE = "product.template"


def tenants_without_defaults(props: DataFrame, tenants: DataFrame) -> DataFrame:
    """Tenants that lack a default, own or shared, for some accounting field."""
    defaults = props.filter(F.col("res").isNull() & F.col("field_name").isin(CATEGORY_FIELDS)
                            & value_record(F.col("value_text"), ACCOUNT).isNotNull())
    shared = defaults.filter(F.col("company").isNull()).select("field_name").distinct()
    covered = (defaults.filter(F.col("company").isNotNull()).select("company", "field_name")
               .unionByName(expand_per_tenant(shared, tenants.select("company"))))
    complete = (covered.groupBy("company").agg(F.count_distinct("field_name").alias("_n"))
                .filter(F.col("_n") == len(CATEGORY_FIELDS)))
    return tenants.join(complete, "company", "left_anti")


def template_accounting(props: DataFrame, tenants: DataFrame,
                        templates: DataFrame | None = None) -> DataFrame:
    """``(template, company, account_expense, account_revenue)`` per template and tenant.

    A field takes, in order: the template's row for the company, the
    template's shared row (NULL company), the company's default (NULL ``res``),
    the shared default. Within a level the highest ``prop_id`` wins and a blank
    value falls through to the next level. ``templates`` (column ``template``) are by
    default those that have a row of their own.
    """
    rows = props.filter(F.col("field_name").isin(CATEGORY_FIELDS)).select(
        "prop_id", "company", "field_name",
        record_of(F.col("res"), TEMPLATE).alias("template"),
        F.col("res").isNull().alias("is_default"),
        value_record(F.col("value_text"), ACCOUNT).alias("value"))
    usable = rows.filter(F.col("value").isNotNull()
                         & (F.col("template").isNotNull() | F.col("is_default")))
    level = usable.groupBy("template", "company").agg(*[
        F.max(F.when(F.col("field_name") == f, F.struct("prop_id", F.col("value").alias("v"))))
        ["v"].alias(f) for f in CATEGORY_FIELDS])
    if templates is None:
        templates = rows.filter(F.col("template").isNotNull()).select("template").distinct()
    pairs = expand_per_tenant(templates, tenants.select("company"))

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])

    own = side(level.filter(F.col("template").isNotNull() & F.col("company").isNotNull()), "o_")
    shared = side(level.filter(F.col("template").isNotNull() & F.col("company").isNull()), "s_")
    default = side(level.filter(F.col("template").isNull() & F.col("company").isNotNull()), "d_")
    base = side(level.filter(F.col("template").isNull() & F.col("company").isNull()), "b_")
    out = (pairs
           .join(own, (F.col("template") == F.col("o_template"))
                 & (F.col("company") == F.col("o_company")), "left")
           .join(shared, F.col("template") == F.col("s_template"), "left")
           .join(default, F.col("company") == F.col("d_company"), "left")
           .join(F.broadcast(base), how="left"))  # one row at most
    return out.select("template", "company", *[
        F.coalesce(F.col(f"o_{f}"), F.col(f"s_{f}"), F.col(f"d_{f}"), F.col(f"b_{f}")).alias(f)
        for f in CATEGORY_FIELDS])


def factor_categories(assignments: DataFrame, keys: list[str],
                      existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Find or create one category per distinct combination of ``keys``.

    ``existing`` holds ``category_id`` and ``keys``. New combinations get ids
    after the highest existing one, in key order. Returns ``(assignments with
    category_id and created, categories)``; NULL key values match each other.
    """
    combos = assignments.select(*keys).distinct()
    start = 1
    if existing is not None:
        start = existing.agg(F.coalesce(F.max("category_id"), F.lit(0))).first()[0] + 1
        missing = combos.join(existing.select(*keys), [combos[k].eqNullSafe(existing[k])
                                                        for k in keys], "left_anti")
    else:
        missing = combos
    created = sequential_ids(missing, [F.col(k).asc_nulls_first() for k in keys], start=start,
                             id_col="category_id").withColumn("created", F.lit(True))
    categories = created if existing is None else created.unionByName(
        existing.select("category_id", *keys).withColumn("created", F.lit(False)))
    cat = categories.select(*[F.col(k).alias(f"_c_{k}") for k in keys], "category_id", "created")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_c_{k}"))
        cond = c if cond is None else cond & c
    assigned = assignments.join(cat, cond, "left").drop(*[f"_c_{k}" for k in keys])
    return assigned, categories


def without_moved_fields(props: DataFrame) -> DataFrame:
    """Property rows left once template-level category fields moved to categories."""
    moved = F.col("field_name").isin(CATEGORY_FIELDS) & record_of(F.col("res"), TEMPLATE).isNotNull()
    return props.filter(~F.coalesce(moved, F.lit(False)))


def products_missing_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Products that, in some company, have no effective expense or revenue account:
    neither their own property nor the company's or the shared default.

    All products and companies are checked. Only companies that lack a default can have
    such products, so products are paired with those alone.
    """
    props = read_table(spark, root, "properties", PROPERTY_COLUMNS)
    companies = read_table(spark, root, "companies").select(F.col("company_id").alias("company"))
    products = (read_table(spark, root, "product_history").select(F.col("product").alias("template"))
                .filter(F.col("template").isNotNull()).distinct())
    accounting = template_accounting(props, tenants_without_defaults(props, companies), products)
    missing = (F.when(F.col("account_expense").isNull() & F.col("account_revenue").isNull(),
                      F.lit("both"))
               .when(F.col("account_expense").isNull(), F.lit("expense"))
               .when(F.col("account_revenue").isNull(), F.lit("revenue")))
    return accounting.select("template", "company", missing.alias("missing")).filter(
        F.col("missing").isNotNull())


_TEMPLATE_ACCOUNTING_SQL = """
WITH p AS (
  SELECT prop_id, company, field_name, res, value_text,
    CASE WHEN position(',' IN res) > 0 THEN split_part(res, ',', 1) END AS res_model,
    CASE WHEN position(',' IN res) > 0 THEN substr(res, position(',' IN res) + 1) END AS res_id,
    CASE WHEN position(',' IN value_text) > 0 THEN split_part(value_text, ',', 1) END AS val_model,
    CASE WHEN position(',' IN value_text) > 0
         THEN substr(value_text, position(',' IN value_text) + 1) END AS val_id
  FROM properties),
r AS (
  SELECT prop_id, company, field_name, res IS NULL AS is_default,
    CASE WHEN res_model = 'product.template' AND regexp_full_match(res_id, '[+-]?[0-9]+')
         THEN TRY_CAST(res_id AS BIGINT) END AS template,
    CASE WHEN val_model = 'account.account' AND regexp_full_match(val_id, '[+-]?[0-9]+')
         THEN TRY_CAST(val_id AS BIGINT) END AS value
  FROM p WHERE field_name IN ('account_expense', 'account_revenue')),
lvl AS (
  SELECT template, company, field_name, arg_max(value, prop_id) AS value FROM r
  WHERE value IS NOT NULL AND (template IS NOT NULL OR is_default)
  GROUP BY template, company, field_name),
templates AS ({templates}),
tenants AS ({tenants}),
pairs AS (SELECT template, company FROM templates, tenants),
acc AS (
  SELECT p.template, p.company,
    coalesce((SELECT value FROM lvl WHERE lvl.template = p.template AND lvl.company = p.company
                AND field_name = 'account_expense'),
             (SELECT value FROM lvl WHERE lvl.template = p.template AND lvl.company IS NULL
                AND field_name = 'account_expense'),
             (SELECT value FROM lvl WHERE lvl.template IS NULL AND lvl.company = p.company
                AND field_name = 'account_expense'),
             (SELECT value FROM lvl WHERE lvl.template IS NULL AND lvl.company IS NULL
                AND field_name = 'account_expense')) AS account_expense,
    coalesce((SELECT value FROM lvl WHERE lvl.template = p.template AND lvl.company = p.company
                AND field_name = 'account_revenue'),
             (SELECT value FROM lvl WHERE lvl.template = p.template AND lvl.company IS NULL
                AND field_name = 'account_revenue'),
             (SELECT value FROM lvl WHERE lvl.template IS NULL AND lvl.company = p.company
                AND field_name = 'account_revenue'),
             (SELECT value FROM lvl WHERE lvl.template IS NULL AND lvl.company IS NULL
                AND field_name = 'account_revenue')) AS account_revenue
  FROM pairs p)
"""

PRODUCTS_MISSING_ACCOUNTS_SQL = _TEMPLATE_ACCOUNTING_SQL.format(
    templates="SELECT DISTINCT product AS template FROM product_history WHERE product IS NOT NULL",
    tenants="SELECT company_id AS company FROM companies") + """
SELECT template, company,
  CASE WHEN account_expense IS NULL AND account_revenue IS NULL THEN 'both'
       WHEN account_expense IS NULL THEN 'expense' ELSE 'revenue' END AS missing
FROM acc WHERE account_expense IS NULL OR account_revenue IS NULL
"""

_COMPANY_SETTINGS_SQL = """
WITH p AS (
  SELECT prop_id, company, field_name, value_text,
    CASE WHEN position(',' IN value_text) > 0 THEN split_part(value_text, ',', 1) END AS vm,
    CASE WHEN position(',' IN value_text) > 0
         THEN substr(value_text, position(',' IN value_text) + 1) END AS vid
  FROM properties WHERE res IS NULL),
v AS (
  SELECT prop_id, company, field_name,
    CASE WHEN regexp_full_match(vid, '[+-]?[0-9]+') THEN TRY_CAST(vid AS BIGINT) END AS num,
    vm, vid, value_text FROM p),
live AS (SELECT DISTINCT account_id FROM ledger_accounts),
f AS (
  SELECT prop_id, company,
    CASE WHEN field_name = 'account_receivable' AND vm = 'account.account'
         AND num IN (SELECT account_id FROM live) THEN num END AS account_receivable,
    CASE WHEN field_name = 'account_payable' AND vm = 'account.account'
         AND num IN (SELECT account_id FROM live) THEN num END AS account_payable,
    CASE WHEN field_name = 'account_revenue' AND vm = 'account.account'
         AND num IN (SELECT account_id FROM live) THEN num END AS account_revenue,
    CASE WHEN field_name = 'account_expense' AND vm = 'account.account'
         AND num IN (SELECT account_id FROM live) THEN num END AS account_expense,
    CASE WHEN field_name = 'customer_payment_term' AND vm = 'account.invoice.payment_term'
         THEN num END AS customer_payment_term,
    CASE WHEN field_name = 'supplier_payment_term' AND vm = 'account.invoice.payment_term'
         THEN num END AS supplier_payment_term,
    CASE WHEN field_name = 'sale_price_list' AND vm = 'product.price_list'
         THEN num END AS sale_price_list,
    CASE WHEN field_name = 'credit_limit_days' AND vm = '' AND vid <> '' THEN num END
      AS credit_limit_days,
    CASE WHEN field_name = 'supply_on_sale' AND vm = '' AND vid IN ('True', 'true') THEN true
         WHEN field_name = 'supply_on_sale' AND vm = '' AND vid IN ('False', 'false') THEN false
         END AS supply_on_sale,
    CASE WHEN field_name = 'invoice_discount' AND value_text IS NOT NULL AND value_text <> ','
         THEN TRY_CAST(replace(value_text, ',', '') AS DECIMAL(9,4)) END AS invoice_discount
  FROM v),
lvl AS (
  SELECT company,
    arg_max(account_receivable, prop_id) FILTER (WHERE account_receivable IS NOT NULL) AS ar,
    arg_max(account_payable, prop_id) FILTER (WHERE account_payable IS NOT NULL) AS ap,
    arg_max(account_revenue, prop_id) FILTER (WHERE account_revenue IS NOT NULL) AS arv,
    arg_max(account_expense, prop_id) FILTER (WHERE account_expense IS NOT NULL) AS ae,
    arg_max(customer_payment_term, prop_id) FILTER (WHERE customer_payment_term IS NOT NULL) AS cpt,
    arg_max(supplier_payment_term, prop_id) FILTER (WHERE supplier_payment_term IS NOT NULL) AS spt,
    arg_max(sale_price_list, prop_id) FILTER (WHERE sale_price_list IS NOT NULL) AS spl,
    arg_max(credit_limit_days, prop_id) FILTER (WHERE credit_limit_days IS NOT NULL) AS cld,
    arg_max(supply_on_sale, prop_id) FILTER (WHERE supply_on_sale IS NOT NULL) AS sos,
    arg_max(invoice_discount, prop_id) FILTER (WHERE invoice_discount IS NOT NULL) AS idc
  FROM f GROUP BY company),
own AS (SELECT * FROM lvl WHERE company IS NOT NULL),
shared AS (SELECT * FROM lvl WHERE company IS NULL),
settings AS (
  SELECT c.company_id AS company,
    coalesce(o.ar, s.ar) AS account_receivable, coalesce(o.ap, s.ap) AS account_payable,
    coalesce(o.arv, s.arv) AS account_revenue, coalesce(o.ae, s.ae) AS account_expense,
    coalesce(o.cpt, s.cpt) AS customer_payment_term,
    coalesce(o.spt, s.spt) AS supplier_payment_term, coalesce(o.spl, s.spl) AS sale_price_list,
    to_days(CAST(coalesce(o.cld, s.cld) AS INTEGER)) AS credit_limit_days,
    coalesce(o.sos, s.sos) AS supply_on_sale, coalesce(o.idc, s.idc) AS invoice_discount
  FROM companies c LEFT JOIN own o ON o.company = c.company_id LEFT JOIN shared s ON true)
"""

COMPANY_DEFAULT_SETTINGS_SQL = _COMPANY_SETTINGS_SQL + "SELECT * FROM settings"

PAYMENT_METHOD_FROM_PROPERTIES_SQL = _COMPANY_SETTINGS_SQL + """
SELECT company, 'Cash' AS name, account_receivable AS debit_account,
  account_payable AS credit_account
FROM settings WHERE account_receivable IS NOT NULL AND account_payable IS NOT NULL
"""
