"""Invariants of the operators: NULL rules, row counts, idempotent repairs, nesting
intervals, merges without dangling keys, and empty inputs."""

import pytest
from pyspark.sql import functions as F

from compare import normalize
from conftest import data_root
from ledgerlift.operators.hierarchy import nested_set
from ledgerlift.operators.joins import purge_orphans, update_from
from ledgerlift.plans import bank, chart, moves, products
from ledgerlift.sources.tables import read_table


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_purge_orphans_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id bigint, p bigint")
    parent = spark.createDataFrame([(10,)], "pid bigint")
    keep = purge_orphans(child, parent, {"p": "pid"}, nulls="keep")
    drop = purge_orphans(child, parent, {"p": "pid"}, nulls="delete")
    assert sorted(r["id"] for r in keep.collect()) == [1, 2]
    assert sorted(r["id"] for r in drop.collect()) == [1]


def test_update_from_never_multiplies_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, "keep")],
                               "id bigint, k string, v string")
    src = spark.createDataFrame([("a", "x2", 2), ("a", "x1", 1), ("b", None, 5)],
                                "k string, v string, o int")
    out = update_from(df, src, {"k": "k"}, {"v": "v"}, order=[F.col("o")])
    assert out.count() == df.count()
    assert _rows(out) == _rows(spark.createDataFrame(
        [(1, "a", "x1"), (2, "b", None), (3, None, "keep")], "id bigint, k string, v string"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_are_idempotent(spark, folder):
    root = data_root(folder)
    lines = read_table(spark, root, "move_lines")
    once = moves.fix_second_currency(lines).drop("flipped")
    twice = moves.fix_second_currency(once).drop("flipped")
    # With a non-zero balance the fix is idempotent; a zero balance flips every
    # non-zero amount again, which is why the upgrade runs this step only once.
    balanced = (F.col("debit") - F.col("credit")) == 0
    assert _rows(once.filter(~balanced)) == _rows(twice.filter(~balanced))
    zero = once.filter(balanced & (F.col("amount_second_currency") != 0))
    flipped_back = twice.filter(balanced & (F.col("amount_second_currency") != 0)).withColumn(
        "amount_second_currency", -F.col("amount_second_currency"))
    assert _rows(zero) == _rows(flipped_back)
    accounts = read_table(spark, root, "ledger_accounts")
    coded = chart.code_width(accounts).drop("old_code")
    assert _rows(coded) == _rows(chart.code_width(coded).drop("old_code"))
    history = read_table(spark, root, "product_history")
    added = products.missing_creation_versions(history).drop("source_hist_id")
    repaired = history.unionByName(added)
    assert products.missing_creation_versions(repaired).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_set_intervals_nest(spark, folder):
    accounts = read_table(spark, data_root(folder), "ledger_accounts", ["account_id", "parent"])
    pos = nested_set(accounts, "account_id", "parent").filter("reachable")
    child = pos.alias("c").join(accounts.alias("a"), "account_id").select(
        "account_id", "parent", "nleft", "nright")
    par = pos.select(F.col("account_id").alias("parent"), F.col("nleft").alias("pl"),
                     F.col("nright").alias("pr"))
    pairs = child.join(par, "parent")
    bad = pairs.filter(~((F.col("pl") < F.col("nleft")) & (F.col("nleft") < F.col("nright"))
                         & (F.col("nright") < F.col("pr"))))
    assert bad.count() == 0
    spans = pos.select("nleft", "nright").collect()
    assert len({r[0] for r in spans} | {r[1] for r in spans}) == 2 * len(spans)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bank_merge_leaves_no_dangling_account(spark, folder):
    root = data_root(folder)
    numbers = read_table(spark, root, "bank_numbers")
    survivors = bank.account_survivors(numbers).cache()
    owners = bank.repoint_owners(read_table(spark, root, "bank_owners"), survivors)
    losers = survivors.select("account")
    assert owners.join(losers, "account", "left_semi").count() == 0
    assert bank.repair_numbers(numbers, survivors).join(losers, "account", "left_semi").count() == 0
    # Applying the merge again finds nothing left to merge.
    again = bank.account_survivors(bank.repair_numbers(numbers, survivors))
    assert again.count() == 0


def test_operators_accept_empty_input(spark):
    empty = spark.createDataFrame([], "account_id bigint, parent bigint")
    assert nested_set(empty, "account_id", "parent").count() == 0
    numbers = spark.createDataFrame([], read_table(spark, data_root("sf0.001"),
                                                   "bank_numbers").schema)
    assert bank.account_survivors(numbers).count() == 0
    history = spark.createDataFrame([], read_table(spark, data_root("sf0.001"),
                                                   "product_history").schema)
    assert products.missing_creation_versions(history).count() == 0
