"""Backups are written once, a stopped upgrade resumes without repeating steps, and the
whole upgrade runs, publishes every table and checks the result."""

import tempfile

from pyspark.sql import functions as F

from compare import normalize
from conftest import data_root
from ledgerlift.plans import upgrade
from ledgerlift.plans.invoices import flip_supplier_quantities
from ledgerlift.sources.tables import read_table, read_tables


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_snapshot_is_written_once(spark):
    backup = tempfile.mkdtemp(prefix="backup-")
    first = {r["table_name"]: r for r in
             upgrade.snapshot_tables(spark, data_root("sf0.001"), backup).collect()}
    assert set(first) == set(upgrade.SNAPSHOT_TABLES)
    for name, r in first.items():
        assert r["written"] and r["rows_in_backup"] == r["rows_in_source"] > 0
    # The source changed (another extract) but the backup keeps the first state.
    second = {r["table_name"]: r for r in
              upgrade.snapshot_tables(spark, data_root("odd"), backup).collect()}
    for name, r in second.items():
        assert not r["written"]
        assert r["rows_in_backup"] == first[name]["rows_in_backup"]
    copy = spark.read.parquet(upgrade.finished_copy(spark, f"{backup}/invoices"))
    assert _rows(copy) == _rows(read_table(spark, data_root("sf0.001"), "invoices"))


def test_resume_runs_each_step_once(spark):
    root = data_root("odd")
    tables = read_tables(spark, root, ("invoices", "invoice_lines", "move_lines"))
    target = tempfile.mkdtemp(prefix="resume-")
    upgrade.run_steps(spark, tables, upgrade.sign_steps(), target, stop_after=2)
    resumed, report = upgrade.run_steps(spark, tables, upgrade.sign_steps(), target)
    status = {r["step"]: r["status"] for r in report.collect()}
    assert status["flip_supplier_quantities"] == "skipped"
    assert status["nullify_origin_sentinels"] == "ran"
    straight, _ = upgrade.run_steps(spark, tables, upgrade.sign_steps(),
                                    tempfile.mkdtemp(prefix="straight-"))
    for name in ("invoice_lines", "move_lines"):
        assert _rows(resumed[name]) == _rows(straight[name])
    # The flip happened exactly once.
    once = flip_supplier_quantities(tables["invoice_lines"], tables["invoices"])
    got = resumed["invoice_lines"].select("line_id", "quantity")
    assert _rows(got) == _rows(once.select("line_id", "quantity"))


def test_full_upgrade_publishes_and_checks(spark):
    root = data_root("odd")
    target = tempfile.mkdtemp(prefix="upgrade-")
    report = upgrade.run_upgrade(spark, root, target).cache()
    phases = {r["phase"] for r in report.collect()}
    assert {"before", "schema", "after", "publish", "check"} <= phases
    published = {r[0] for r in report.filter(F.col("phase") == "publish")
                 .select("table_name").collect()}
    assert published >= set(upgrade.DATABASE_TABLES) | {"currencies", "report_bank_survivors",
                                                        "report_caches_filled"}
    dangling = report.filter((F.col("step") == "foreign_key")
                             & (F.col("table_name") == "invoice_lines.invoice")).first()
    assert dangling["n_rows"] == 0
    database = upgrade.open_database(spark, target)
    assert set(database) >= set(upgrade.DATABASE_TABLES)
    invoices = database["invoices"]
    assert invoices.filter(F.col("state") == "cancelled").count() == 0
    assert invoices.filter(F.col("state").isin("posted", "paid")
                           & F.col("untaxed_amount_cache").isNull()).count() == 0
    again = upgrade.run_upgrade(spark, root, target)
    # Nothing is recomputed or copied again: steps are skipped, tables stay in place.
    statuses = {r["status"] for r in again.filter(F.col("phase") != "check").collect()}
    assert statuses <= {"skipped", "in place"}
