"""Long chains, deep trees and values that used to be mistaken for others."""

from pyspark.sql import functions as F

from ledgerlift.functions.references import reference_id
from ledgerlift.operators.dedup import connected_components, remap_keys
from ledgerlift.operators.joins import cascade_delete
from ledgerlift.plans import chart, invoices, registry


def test_a_chain_of_a_thousand_with_the_lowest_id_last_is_one_group(spark):
    order = [*range(2, 1001), 1]
    rows = [(n, k) for k, pair in enumerate(zip(order, order[1:])) for n in pair] + [(5000, -1)]
    got = connected_components(spark.createDataFrame(rows, "account int, iban int"), "account", "iban")
    assert {tuple(r) for r in got.collect()} == {(n, 1) for n in order} | {(5000, 5000)}


def test_a_cascade_empties_a_ten_level_tree(spark):
    tree = spark.createDataFrame([(n, n - 1 if n else None) for n in range(10)], "id int, parent int")
    left, deleted = cascade_delete({"menu": tree}, {"menu": "id"}, "menu", F.col("id") == 0,
                                   [("menu", "parent", "menu")])
    assert left["menu"].count() == 0 and deleted.count() == 10


def test_an_id_mapped_twice_does_not_repeat_rows(spark):
    got = remap_keys(spark.createDataFrame([(1, 5)], "id int, tax int"), ["tax"],
                     spark.createDataFrame([(5, 8), (5, 7)], "old int, new int"), "old", "new")
    assert [tuple(r) for r in got.collect()] == [(1, 7)]


def _registry(spark, rows):
    return spark.createDataFrame(rows, "module string, fs_id string, model string, db_id bigint, fs_values string")


def test_a_compound_tax_is_replaced_only_if_every_part_resolves(spark):
    taxes = _registry(spark, [("m", name, "account.tax", n, "[]") for n, name in enumerate(
        ["a", "b", "a+b_child", "a+gone", "b_ded"])])
    got = {(r["old_tax"], r["new_tax"]) for r in registry.successor_mapping(taxes).collect()}
    assert got == {(2, 0), (2, 1), (4, 1)}
    assert [(r["old_tax"], r["part"]) for r in registry.unresolved_parts(taxes).collect()] == [(3, "gone")]
    assert [tuple(r) for r in registry.single_successors(taxes).collect()] == [(4, 1)]


def test_a_tax_without_a_rate_has_none(spark):
    taxes = _registry(spark, [("m", "a", "account.tax", 1, "[]"), ("m", "b", "account.tax", 2, '[["rate", "0.21"]]')])
    assert {r["tax"]: r["rate"] and float(r["rate"]) for r in invoices.tax_rates(taxes).collect()} == {1: None, 2: 0.21}


def test_template_codes_longer_than_the_width_are_kept(spark):
    codes = spark.createDataFrame([("430000001234", "other"), ("43", "other")], "code string, kind string")
    assert [r[0] for r in codes.select(chart.template_key(8)).collect()] == ["430000001234", "43000000"]


def test_a_trailing_newline_is_no_integer(spark):
    refs = spark.createDataFrame([("account.invoice,5\n",), ("account.invoice,5",)], "ref string")
    assert [r[0] for r in refs.select(reference_id("ref")).collect()] == [None, 5]
