"""Link-moving operators on small made-up tables, checked against plain Python."""

import random

import pytest

from ledgerlift.operators.lookups import (add_default_links, ensure_last_child,
                                          link_with_fallback, longest_prefix_match, migrate_lookup,
                                          relink_to_variant, remap_by_name, two_level_tree)
from ledgerlift.plans.catalog import DEFAULT_GROUP_PREFIXES, migrate_statuses
from pyspark.sql import functions as F


def test_default_links_follow_the_rules(spark):
    owners = spark.createDataFrame([
        (1, "sale.order"),      # has another group: gets the sale default
        (2, "sale.line"),       # only group is a sale core group: left alone
        (3, "stock.move"),      # already has the stock default
        (4, "account.move"),    # no groups at all: left alone
        (5, "party.party"),     # no prefix matches
        (6, "sale_stock.x"),    # 'sale' is tried before 'stock'
        (7, None),              # no model
    ], "owner bigint, model string")
    links = spark.createDataFrame([(1, 50), (2, 10), (3, 20), (3, 51), (5, 50), (6, 50), (7, 50)],
                                  "owner bigint, group bigint")
    registry = spark.createDataFrame([
        ("sale", "group_sale", "res.group", 100), ("sale", "group_sale_core", "res.group", 10),
        ("stock", "group_stock", "res.group", 20), ("other", "x", "res.group", 50),
        ("other", "y", "res.group", 51), ("sale", "group_sale", "ir.ui.menu", 7)],
        "module string, fs_id string, model string, db_id bigint")
    got = sorted(tuple(r) for r in add_default_links(owners, links, registry,
                                                     DEFAULT_GROUP_PREFIXES).collect())
    assert got == [(1, 100), (6, 100)]


def test_relink_to_variant_with_owner_sets(spark):
    targets = spark.createDataFrame([
        (1, "invoice", "jinja"), (2, "invoice", "html"), (3, "invoice", "html"),
        (4, "letter", "jinja"), (5, None, "jinja"), (6, None, "html")],
        "id bigint, name string, kind string")
    links = spark.createDataFrame([(10, 1), (10, 2), (11, 1), (12, 4), (13, 5)],
                                  "owner bigint, report bigint")
    got = sorted(tuple(r) for r in relink_to_variant(
        links, "report", targets, "id", "name", "kind", "jinja", "html",
        owner_col="owner").collect())
    assert got == [(10, 2, False), (11, 2, True), (12, 4, False), (13, 5, False)]


def test_migrate_lookup_pins_and_numbers(spark):
    old = spark.createDataFrame([(4, "Finished"), (1, "New"), (2, "Working")],
                                "id bigint, name string")
    existing = spark.createDataFrame([(1, "Open"), (2, "Done")], "id bigint, name string")
    mapping, rows = migrate_lookup(old, existing, {4: 2})
    assert sorted(tuple(r) for r in mapping.collect()) == [(1, 3), (2, 4), (4, 2)]
    assert sorted(tuple(r) for r in rows.collect()) == [(3, "New"), (4, "Working")]
    records = spark.createDataFrame([(100, 4), (101, 2), (102, None), (103, 9)],
                                    "rec bigint, phase bigint")
    statuses = existing.unionByName(rows)
    got = sorted(tuple(r) for r in remap_by_name(records, "phase", old, statuses,
                                                 {"Finished": "Done"}).collect())
    assert got == [(100, 2), (101, 4), (102, None), (103, None)]


def test_migrate_statuses_carries_translations(spark):
    old = spark.createDataFrame([(4, "Finished"), (1, "New")], "id bigint, name string")
    existing = spark.createDataFrame([(1, "Open"), (2, "Done")], "id bigint, name string")
    records = spark.createDataFrame([(100, 1)], "rec bigint, phase bigint")
    links = spark.createDataFrame([(7, 4), (8, 1)], "line bigint, phase bigint")
    tr = spark.createDataFrame([(1, "es", "Nuevo"), (4, "es", "Acabado")],
                               "res_id bigint, lang string, value string")
    out = migrate_statuses(old, existing, {4: 2}, {"Finished": "Done"}, records, "phase",
                           links, "phase", tr)
    assert sorted(tuple(r) for r in out["links"].collect()) == [(7, 2), (8, 3)]
    assert [tuple(r) for r in out["translations"].collect()] == [(3, "es", "Nuevo")]


def test_catch_all_appended_only_where_needed(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,), (4,)], "pl bigint")
    children = spark.createDataFrame([
        (10, 1, 1, "unit_price"), (11, 1, 2, "x"),           # last is not catch-all
        (12, 2, 5, "unit_price"), (13, 2, 1, "x"),           # last (seq 5) is catch-all
        (14, 3, None, "unit_price")],                         # only a catch-all
        "id bigint, parent bigint, seq int, formula string")
    got = ensure_last_child(parents, "pl", children, "parent", ["seq", "id"],
                            F.col("formula") == "unit_price",
                            {"seq": F.lit(9999), "formula": F.lit("unit_price")}, "id")
    assert sorted(tuple(r) for r in got.collect()) == [(15, 1, 9999, "unit_price"),
                                                      (16, 4, 9999, "unit_price")]


def test_two_level_tree_and_fallback_links(spark):
    parents = spark.createDataFrame([(1, "P1", True), (2, "P2", False), (3, "P3", True)],
                                    "id bigint, code string, keep boolean")
    children = spark.createDataFrame([(10, 1, "ok"), (11, 1, "draft"), (12, 2, "ok"),
                                      (13, 3, "ok"), (14, 9, "ok")],
                                     "id bigint, parent bigint, state string")
    nodes, links = two_level_tree(parents, children, F.col("keep"), F.col("state") == "ok",
                                  {"name": F.col("code")}, {"name": F.col("state")}, "p", "c")
    assert sorted(tuple(r) for r in nodes.collect()) == [
        (1, None, "p,1", "P1"), (2, None, "p,3", "P3"), (3, 1, "c,10", "ok"), (4, 2, "c,13", "ok")]
    assert sorted(tuple(r) for r in links.collect()) == [(10, 1), (11, 1), (13, 2)]
    rows = spark.createDataFrame([(1, "W1", 5, 7), (2, "W2", 5, 7), (3, None, 6, 7), (4, "W9", 1, 1)],
                                 "sid bigint, code string, asset bigint, party bigint")
    by_name = spark.createDataFrame([(20, "W1"), (21, "W1")], "id bigint, name string")
    by_pair = spark.createDataFrame([(31, 5, 7), (30, 5, 7), (32, 6, 7)],
                                    "id bigint, asset bigint, party bigint")
    got = sorted(tuple(r) for r in link_with_fallback(rows, by_name, by_pair, "code",
                                                      ["asset", "party"], "project.work",
                                                      "contract.line").collect())
    assert [(r[0], r[4], r[5]) for r in got] == [
        (1, "project.work,20", 20), (2, "contract.line,30", None),
        (3, "contract.line,32", None), (4, None, None)]


def test_replace_members_by_join_matches_literal_map(spark):
    from ledgerlift.plans.invoices import replace_members, replace_members_by_join
    lines = spark.createDataFrame([(1, [5, 7, 5]), (2, [7, 9, 8]), (3, []), (4, [1, 9]),
                                   (5, None)], "line_id bigint, taxes array<bigint>")
    mapping = {7: 9, 5: 6}
    pairs = spark.createDataFrame(list(mapping.items()), "old_tax bigint, new_tax bigint")
    literal = sorted(tuple(r) for r in replace_members(lines, "taxes", mapping)
                     .select("line_id", "taxes", "changed").collect())
    joined = sorted(tuple(r) for r in replace_members_by_join(lines, "line_id", "taxes", pairs)
                    .collect())
    assert joined == literal
    assert literal[1] == (2, [9, 8], True)


@pytest.mark.parametrize("max_strip", [None, 0, 1, 3])
def test_longest_prefix_equals_a_search(spark, max_strip):
    rng = random.Random(5)
    codes = [None, "", "4", "43", "430", "4301"] + ["".join(rng.choices("43ñ%", k=rng.randint(1, 7))) for _ in range(60)]
    index = [(i, "".join(rng.choices("43ñ%", k=rng.randint(0, 4)))) for i in range(25)] + [(99, None)]
    want = {}
    for key, code in enumerate(codes):
        fits = [(len(c), c, -i) for i, c in index if c and code and code.startswith(c)
                and (max_strip is None or len(code) - len(c) <= max_strip)]
        if fits:
            _, best, low = max(fits)
            want[key] = (best, -low)
    got = longest_prefix_match(spark.createDataFrame(list(enumerate(codes)), "key long, code string"), "key", "code",
                               spark.createDataFrame(index, "id long, prefix string"), "prefix", "id", max_strip)
    assert {r["key"]: (r["prefix"], r["id"]) for r in got.collect()} == want
