"""Merging records along all references, and following references to any table."""

from pyspark.sql import functions as F

from conftest import data_root
from ledgerlift.operators.entities import Entity, Link, follow_references, merge_entities, record_index
from ledgerlift.plans import merges
from ledgerlift.sources.tables import read_table

ENTITIES = {"banks": Entity("bank", "id"), "accounts": Entity("bank.account", "id", ("bank", "number")),
            "mandates": Entity("mandate", "id", ("account",)), "payments": Entity("payment", "id")}
LINKS = [Link("accounts", "bank", "bank"), Link("mandates", "account", "bank.account", text=True),
         Link("payments", "mandate", "mandate"), Link("payments", "origin", "bank", text=True)]


def test_rows_that_become_equal_are_merged_in_turn(spark):
    tables = {
        "banks": spark.createDataFrame([(1,), (2,), (3,)], "id long"),
        "accounts": spark.createDataFrame([(10, 1, "a"), (11, 2, "a"), (12, 2, "b"), (13, 3, "c"), (14, 3, "c")],
                                          "id long, bank long, number string"),
        "mandates": spark.createDataFrame([(20, "bank.account,10"), (21, "bank.account,11"), (22, "other,11"), (23, None)],
                                          "id long, account string"),
        "payments": spark.createDataFrame([(30, 21, "bank,2"), (31, 20, "bank,x"), (32, None, "mandate,2")],
                                          "id long, mandate long, origin string"),
    }
    merged, changes = merge_entities(tables, ENTITIES, LINKS, "banks", spark.createDataFrame([(2, 1)], "old_id long, new_id long"))
    got = {name: sorted(map(tuple, df.collect())) for name, df in merged.items()}
    assert got == {
        "banks": [(1,), (3,)],
        # 13 and 14 were equal before, so they stay.
        "accounts": [(10, 1, "a"), (12, 1, "b"), (13, 3, "c"), (14, 3, "c")],
        "mandates": [(20, "bank.account,10"), (22, "other,11"), (23, None)],
        "payments": [(30, 20, "bank,1"), (31, 20, "bank,x"), (32, None, "mandate,2")],
    }
    assert {tuple(r) for r in changes.collect()} == {
        ("banks", 2, "id", 2, 1), ("accounts", 11, "bank", 2, 1), ("accounts", 12, "bank", 2, 1), ("payments", 30, "origin", 2, 1),
        ("accounts", 11, "id", 11, 10), ("mandates", 21, "account", 11, 10), ("mandates", 21, "id", 21, 20),
        ("payments", 30, "mandate", 21, 20)}


def test_merging_parties_leaves_no_new_dangling_key_and_ends_at_once(spark):
    root = data_root("odd")
    tables = {t: read_table(spark, root, t) for t in ("parties", "invoices", "move_lines", "bank_owners", "properties")}

    def dangling(tables):
        parties = tables["parties"].select(F.col("party_id").alias("target"))
        return [tables[link.table].select(link.target().alias("target")).filter("target IS NOT NULL")
                .join(parties, "target", "left_anti").count() for link in merges.PARTY_LINKS]
    mapping = merges.duplicate_parties(tables["parties"])
    merged, changes = merge_entities(tables, merges.ENTITIES, merges.PARTY_LINKS, "parties", mapping)
    merged = {name: df.checkpoint() for name, df in merged.items()}
    assert mapping.count() and changes.count() > mapping.count()
    assert all(new <= old for new, old in zip(dangling(merged), dangling(tables)))
    again = merges.duplicate_parties(merged["parties"])
    assert again.count() == 0
    assert merge_entities(merged, merges.ENTITIES, merges.PARTY_LINKS, "parties", again)[1].count() == 0


def test_one_index_follows_references_to_three_models(spark):
    tables = {"banks": spark.createDataFrame([(1,), (1,)], "id long"),
              "accounts": spark.createDataFrame([(1, 7), (2, 8)], "id long, bank long"),
              "payments": spark.createDataFrame([(5,)], "id long")}
    index = record_index(tables, ENTITIES, {"accounts": {"bank": F.col("bank")}, "banks": {"bank": F.col("id")}})
    refs = ["bank,1", "bank.account,2", "payment,5", "payment,6", "sale,1", "bank,None", "bank,-1", "bank", "", None]
    found = follow_references(spark.createDataFrame([(r,) for r in refs], "ref string"), "ref", index)
    assert {r["ref"]: (r["status"], r["found_bank"]) for r in found.collect()} == {
        "bank,1": ("found", 1), "bank.account,2": ("found", 8), "payment,5": ("found", None), "payment,6": ("missing", None),
        "sale,1": ("unknown", None), "bank,None": ("junk", None), "bank,-1": ("junk", None), "bank": ("none", None),
        "": ("none", None), None: ("none", None)}


def test_references_that_cannot_be_found_are_spread_over_the_tasks(spark):
    index = record_index({"banks": spark.createDataFrame([(1,), (2,)], "id long")}, ENTITIES, {"banks": {"bank": F.col("id")}})
    refs = spark.range(6000).select("id", F.expr("CASE id % 3 WHEN 0 THEN 'sale,7' WHEN 1 THEN 'bank,None' END").alias("ref"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        tasks = follow_references(refs, "ref", index).groupBy("status", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for status in ("unknown", "junk", "none"):
        counts = [r["count"] for r in tasks if r["status"] == status]
        assert sum(counts) == 2000 and max(counts) < 500


def test_copies_of_a_row_are_listed_once_however_they_spell_a_reference(spark, tmp_path):
    tables = {
        "parties": ([(5,)], "party_id long"), "invoices": ([(7, 5)], "invoice_id long, party long"),
        "ledger_accounts": ([(1,)], "account_id long"), "product_history": ([(1,)], "product long"),
        "move_lines": ([(1, "account.invoice,7", None), (1, "account.invoice,+07", None), (1, "account.invoice,7", 6),
                        (2, "party.party,x", None), (2, "party.party,-1", None), (3, "sale,1", None)],
                       "line_id long, origin string, party long"),
        "invoice_lines": ([(1, "account.invoice,8"), (2, "None")], "line_id long, origin string"),
        "properties": ([(1, "party.party,5", "account.account,1")], "prop_id long, res string, value_text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(map(str, map(tuple, merges.resolve_references(spark, str(tmp_path)).collect()))) == sorted(map(str, [
        ("move_lines", 1, "origin", "account.invoice", 7, "found", 5, True),
        ("move_lines", 1, "origin", "account.invoice", 7, "found", 6, False),
        ("move_lines", 2, "origin", "party.party", None, "junk", None, False),
        ("move_lines", 3, "origin", "sale", 1, "unknown", None, False),
        ("invoice_lines", 1, "origin", "account.invoice", 8, "missing", None, False),
        ("properties", 1, "res", "party.party", 5, "found", None, False),
        ("properties", 1, "value_text", "account.account", 1, "found", None, False)]))
