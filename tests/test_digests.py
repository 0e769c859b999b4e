"""Digests of row groups find every difference between two copies of a table."""

import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from ledgerlift.operators.digests import compare_groups, different_rows
from ledgerlift.plans import upgrade
from ledgerlift.sources.tables import read_table

SCHEMA = "id bigint, a bigint, b bigint, tags array<bigint>"


def test_differences_are_found_whatever_the_order(spark):
    rows = [(k, k, None, [k, None]) for k in range(200)] + [(5, 5, None, [5, None]), (None, 1, 2, None)]
    left = spark.createDataFrame(rows, SCHEMA)
    assert compare_groups(left, spark.createDataFrame(rows[::-1], SCHEMA).repartition(7), ["id"]).filter("NOT equal").count() == 0
    other = [r for r in rows if r[0] not in (1, 2, 3, None)]
    other.remove(rows[5])  # one of two equal rows
    other += [(2, None, 2, [2, None]), (3, 3, None, [None, 3]), (999, 1, 1, []), (None, 1, 2, [])]
    right = spark.createDataFrame(other, SCHEMA)
    got = {tuple(r) for r in different_rows(left, right, ["id"]).collect()}
    assert got == {(1, "missing"), (2, "changed"), (3, "changed"), (5, "missing"), (999, "extra"), (None, "changed")}
    sides = compare_groups(left, right, ["id"], groups=4).agg(F.sum("rows_left"), F.sum("rows_right")).first()
    assert tuple(sides) == (len(rows), len(other))
    assert compare_groups(left.limit(0), right.limit(0), ["id"]).count() == 0


def test_backups_are_compared_with_their_source(spark):
    backup, root = tempfile.mkdtemp(prefix="verify-"), data_root("odd")
    upgrade.snapshot_tables(spark, root, backup, ["invoices", "move_lines"])
    lines = read_table(spark, root, "invoice_lines")
    one = lines.agg(F.min("line_id")).first()[0]
    changed = lines.withColumn("quantity", F.when(F.col("line_id") == one, F.col("quantity") + 1).otherwise(F.col("quantity")))
    upgrade.write_once(spark, changed, f"{backup}/invoice_lines")
    got = {r["table_name"]: r for r in upgrade.verify_backups(spark, root, backup).collect()}
    assert set(got) == set(upgrade.SNAPSHOT_TABLES)
    assert all(got[t]["different_groups"] == [] and got[t]["rows_in_source"] == got[t]["rows_in_backup"] > 0
               for t in ("invoices", "move_lines"))
    assert len(got["invoice_lines"]["different_groups"]) == 1
    assert got["properties"]["different_groups"] is None and got["properties"]["rows_in_backup"] is None
    assert [tuple(r) for r in different_rows(lines, changed, ["line_id"]).collect()] == [(one, "changed")]
