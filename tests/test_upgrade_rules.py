"""Rules the upgrade keeps: patched values keep their text, new accounts get their parents,
products without a property are checked, and no check gets worse."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerlift.plans import chart, properties, registry, upgrade
from ledgerlift.session import fingerprint
from ledgerlift.sources.tables import read_table


@pytest.mark.parametrize("text, expected", [
    ('[["a", 10.0], ["style", 1]]', '[["a",10.0]]'),
    ('[["a", {"z": 1, "b": [1, " x  y "]}], ["style", null]]', '[["a",{"z":1,"b":[1," x  y "]}]]'),
    ('[["n", 123456789012345678901234567890], ["update", true]]',
     '[["n",123456789012345678901234567890],["update",false]]'),
    (r'[["q\" ,", "\\"], ["style", 2]]', r'[["q\" ,","\\"]]'),
    ('[["style", 1]]', "[]"),
    ('[["style"]]', None), ('[["style", "a", "b"]]', None), ('[[1, 2], ["style", 1]]', None),
    ('[["a",  1]]', None), ('{"style": 1}', None), ("", None), ("[]", None), ('[["style", 1]', None),
])
def test_patched_pairs_keep_their_text(spark, text, expected):
    value, changed = registry.patch_pairs(F.col("v"), ["style"], {"update": "false"})
    row = spark.createDataFrame([(text,)], "v string").select(value.alias("v"), changed.alias("c")).first()
    assert tuple(row) == ((text, False) if expected is None else (expected, True))


def test_new_accounts_find_parents_among_new_ones(spark):
    templates = spark.createDataFrame(
        [(1, "4", "root", None, None, "view"), (2, "43", "group", 1, None, "view"),
         (3, "430", "leaf", 2, "t", "other")],
        "template_id long, code string, name string, parent long, account_type string, kind string")
    accounts = spark.createDataFrame([(10, 1, 1)], "account_id long, company long, template long")
    companies = spark.createDataFrame([(1,), (2,)], "company_id long")
    rows = {(r["company"], r["template"]): r
            for r in chart.new_chart_accounts(companies, accounts, templates).collect()}
    assert rows[1, 2]["parent"] == 10
    assert rows[1, 3]["parent"] == rows[1, 2]["account_id"]
    assert rows[2, 1]["parent"] is None
    assert rows[2, 3]["parent"] == rows[2, 2]["account_id"]


def test_products_without_any_property_are_listed(spark):
    root = tempfile.mkdtemp(prefix="products-")
    tables = {
        "companies": ([(1,), (2,)], "company_id long"),
        "product_history": ([(5,), (5,), (6,), (None,)], "product long"),
        "properties": ([
            (1, "account_expense", None, "account.account,10", None),
            (2, "account_revenue", None, "account.account,20", 1),
            (3, "account_revenue", "product.template,5", "account.account,21", None),
        ], "prop_id long, field_name string, res string, value_text string, company long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    got = [tuple(r) for r in properties.products_missing_accounts(spark, root).collect()]
    assert got == [(6, 2, "revenue")]


def test_input_name_does_not_depend_on_the_working_folder(monkeypatch, tmp_path):
    before = fingerprint("s3a://bucket/extract"), fingerprint("/data/extract")
    monkeypatch.chdir(tmp_path)
    assert before == (fingerprint("s3a://bucket/extract/"), fingerprint("file:/data/extract"))


def test_backup_is_found_in_the_configured_location(spark, tmp_path):
    spark.conf.set("spark.ledgerlift.output.dir", str(tmp_path))
    try:
        first = upgrade.upgrade_snapshot(spark, data_root("sf0.001")).collect()
        second = upgrade.upgrade_snapshot(spark, data_root("sf0.001")).collect()
    finally:
        spark.conf.unset("spark.ledgerlift.output.dir")
    assert all(r["written"] for r in first) and not any(r["written"] for r in second)


def test_upgrade_makes_no_check_worse(spark):
    root, target = data_root("sf0.001"), tempfile.mkdtemp(prefix="upgrade-")
    report = upgrade.run_upgrade(spark, root, target)
    assert [r for r in report.filter(F.col("status") == "worse").collect()] == []
    database = upgrade.open_database(spark, target)
    # Supplier totals that were filled have the sign of those that were stored.
    old = read_table(spark, root, "invoices").filter(F.col("total_amount_cache").isNull())
    filled = database["invoices"].join(old.select("invoice_id"), "invoice_id").filter("invoice_type = 'in'")
    assert filled.filter("total_amount_cache > 0").count() > filled.filter("total_amount_cache < 0").count()
