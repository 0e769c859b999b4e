"""Generic join operators on small made-up tables, and the jobs built on them."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerlift.operators.joins import cascade_delete, copy_attributes, resolve_external_ids
from ledgerlift.operators.lookups import split_links
from ledgerlift.plans import invoices, properties
from ledgerlift.plans.registry import successor_mapping
from ledgerlift.sources.tables import read_table
from test_product_categories import brute_force


def test_resolve_external_ids(spark):
    rows = spark.createDataFrame([(1, "m", "a", None), (2, "m", "b", 9), (3, None, "a", 9)],
                                 "id bigint, module string, name string, target bigint")
    registry = spark.createDataFrame([("m", "a", "t", 30), ("m", "a", "t", 20), ("m", "b", "x", 5)],
                                     "module string, fs_id string, model string, db_id bigint")
    got = sorted(tuple(r) for r in resolve_external_ids(rows, registry, "module", "name",
                                                        "target", model="t").collect())
    assert got == [(1, "m", "a", 20), (2, "m", "b", None), (3, None, "a", None)]


def test_copy_attributes(spark):
    df = spark.createDataFrame([(1, "x", 10), (2, None, 20), (3, "z", None), (4, "w", 40)],
                               "id bigint, a string, b int")
    pairs = spark.createDataFrame([(1, 2), (3, 4), (9, 1), (1, 8)], "old_id bigint, new_id bigint")
    got = sorted(tuple(r) for r in copy_attributes(df, pairs, "id", ["a", "b"]).collect())
    assert got == [(1, "x", 10), (2, "x", 10), (3, "z", None), (4, "z", None)]


def test_cascade_delete_follows_chains_and_spares_protected(spark):
    tables = {
        "orders": spark.createDataFrame([(1, "x"), (2, "x"), (3, "ok"), (4, None)],
                                        "id bigint, state string"),
        "lines": spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)],
                                       "id bigint, order_id bigint"),
        "notes": spark.createDataFrame([(20, 10), (21, 12), (22, 11)], "id bigint, line bigint"),
    }
    keys = {"orders": "id", "lines": "id", "notes": "id"}
    edges = [("notes", "line", "lines"), ("lines", "order_id", "orders")]
    protected = spark.createDataFrame([(2,)], "id bigint")
    remaining, deleted = cascade_delete(tables, keys, "orders", F.col("state") == "x", edges,
                                        protected)
    assert sorted(tuple(r) for r in deleted.collect()) == [
        ("lines", 10), ("notes", 20), ("orders", 1)]
    assert sorted(r["id"] for r in remaining["orders"].collect()) == [2, 3, 4]
    assert sorted(r["id"] for r in remaining["notes"].collect()) == [21, 22]


def test_split_links(spark):
    links = spark.createDataFrame([(1, 100), (1, 5), (2, 100), (3, 7), (3, 7)],
                                  "line bigint, tax bigint")
    mapping = spark.createDataFrame([(100, 5), (100, 6), (7, 8)], "old bigint, new bigint")
    got = sorted(tuple(r) for r in split_links(links, "line", "tax", mapping).collect())
    assert got == [(1, 5), (1, 6), (2, 5), (2, 6), (3, 8)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invoice_line_tax_links_against_python(spark, folder):
    root = data_root(folder)
    mapping = {}
    for r in successor_mapping(read_table(spark, root, "model_data")).collect():
        mapping.setdefault(r["old_tax"], set()).add(r["new_tax"])
    expected = set()
    for r in read_table(spark, root, "invoice_lines", ["line_id", "taxes"]).collect():
        for t in set(r["taxes"] or []):
            if t is None:
                continue
            for new in mapping.get(t, {t}):
                expected.add((r["line_id"], new))
    got = [tuple(r) for r in invoices.invoice_line_tax_links(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_missing_accounts_against_python(spark, folder):
    root = data_root(folder)
    props = read_table(spark, root, "properties", properties.PROPERTY_COLUMNS)
    expected = set()
    for t, c, e, r, _ in brute_force([x.asDict() for x in props.collect()]):
        if e is None or r is None:
            expected.add((t, c, "both" if e is None and r is None else
                          "expense" if e is None else "revenue"))
    got = {tuple(r) for r in properties.products_missing_accounts(spark, root).collect()}
    assert got == expected


def test_import_identifiers_keeps_lowest_product_of_a_repeat(spark):
    from ledgerlift.plans.products import import_identifiers
    codes = spark.createDataFrame([
        (5, "EAN13", "123"), (3, "EAN13", "123"), (4, "isbn", "9"), (6, None, "7"),
        (7, "Weird", "7"), (8, "EAN13", " "), (9, "UPC-A", "55")],
        "product bigint, barcode string, number string")
    existing = spark.createDataFrame([("upc", "55")], "type string, code string")
    got = sorted((tuple(r) for r in import_identifiers(codes, existing).collect()), key=str)
    assert got == sorted([(3, "ean", "123"), (4, "isbn", "9"), (6, None, "7")], key=str)
