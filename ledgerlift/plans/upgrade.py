"""Running the upgrade: backups, ordered steps that resume after a stop, and the whole run.

A step is a function from the current tables (by name) to new versions of
some of them. Every step's output is written once to the run's target folder
and read back, which cuts the lineage and makes the step's result durable. A
step whose output is already written is skipped on the next run, so a stopped
upgrade resumes where it stopped and a step that must not run twice (a sign
flip) never does. The source extract is only read; every change goes to the
target folder, so the source stays the untouched copy of the old database.
"""

from __future__ import annotations

import datetime
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.text import FORBIDDEN_CHARS, compact_code
from ledgerlift.operators.digests import compare_groups
from ledgerlift.operators.hierarchy import nested_set
from ledgerlift.operators.joins import nullify_dangling, purge_orphans
from ledgerlift.functions.json_text import compact_json
from ledgerlift.operators.rows import (discount_formula, nullify_values, recode_values,
                                      rewrite_identifiers)
from ledgerlift.plans import audits
from ledgerlift.plans.bank import account_survivors, repair_numbers, repoint_owners
from ledgerlift.plans.chart import (DEFAULT_PLACEHOLDER_PARTY, code_width, fill_party,
                                   new_chart_accounts)
from ledgerlift.plans.invoices import (ORIGIN_SENTINEL_SUFFIXES, ORIGIN_SENTINELS,
                                       cancelled_cascade, currency_table, fill_caches,
                                       filled_per_company, flip_supplier_quantities,
                                       upgrade_line_schema)
from ledgerlift.plans.moves import distinct_lines, fix_second_currency
from ledgerlift.plans.parties import (DEFAULT_LANG_MAPPING, PARTY_TEXT_COLUMNS, PRODUCT_TEXT_COLUMNS,
                                     extra_checks)
from ledgerlift.plans.products import missing_creation_versions
from ledgerlift.plans.properties import PROPERTY_COLUMNS, dead_property_rules
from ledgerlift.plans.registry import (DEFAULT_DROP_KEYS, DEFAULT_RULES, DEFAULT_SET_VALUES,
                                       patch_pairs)
from ledgerlift.session import fingerprint, output_dir
from ledgerlift.sources.tables import (append_rows, finished_copy, hadoop_fs, read_table,
                                       read_tables, write_once)

# Tables copied to the backup location before any step changes them, with their keys.
SNAPSHOT_KEYS = {"invoices": "invoice_id", "invoice_lines": "line_id", "move_lines": "line_id",
                 "properties": "prop_id", "ledger_accounts": "account_id"}
SNAPSHOT_TABLES = tuple(SNAPSHOT_KEYS)

# Every table of the database extract.
DATABASE_TABLES = ("companies", "parties", "bank_numbers", "bank_owners", "ledger_accounts",
                   "account_templates", "invoices", "invoice_lines", "move_lines", "properties",
                   "model_data", "product_history")

REPORT_SCHEMA = ("phase string, step_order int, step string, table_name string, status string, "
                 "n_rows bigint, seconds double")


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- backups

def snapshot_tables(spark: SparkSession, root: str, backup_root: str,
                    tables: Sequence[str] = SNAPSHOT_TABLES) -> DataFrame:
    """Back up each table unless its backup exists; one report row per table.

    Columns: ``table_name``, ``rows_in_source``, ``rows_in_backup``, ``written``
    (TRUE if copied by this call). A second call writes nothing.
    """
    parts = []
    for name in tables:
        source = read_table(spark, root, name)
        path, written = write_once(spark, source, f"{backup_root}/{name}")
        both = (source.select(F.lit(1).alias("s"), F.lit(0).alias("b"))
                .unionByName(spark.read.parquet(path).select(F.lit(0).alias("s"),
                                                             F.lit(1).alias("b"))))
        parts.append(both.agg(
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("rows_in_source"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_in_backup"))
            .select(F.lit(name).alias("table_name"), "rows_in_source", "rows_in_backup",
                    F.lit(written).alias("written")))
    return _union(parts)


def upgrade_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Backups of the extract's changing tables, kept in the session's output location."""
    return snapshot_tables(spark, root, output_dir(spark, f"snapshots/{fingerprint(root)}"))


def verify_backups(spark: SparkSession, root: str, backup_root: str) -> DataFrame:
    """Compare each table with its backup by digests of row groups; one report row per table.

    Columns: ``table_name``, ``rows_in_source``, ``rows_in_backup`` and ``different_groups``,
    the sorted numbers of the row groups that differ. It is empty if the backup equals the
    source; :func:`ledgerlift.operators.digests.different_rows` names the rows behind it.
    A table without a backup has NULL there and in ``rows_in_backup``.
    """
    parts = []
    for name, key in SNAPSHOT_KEYS.items():
        source, path = read_table(spark, root, name), finished_copy(spark, f"{backup_root}/{name}")
        groups = compare_groups(source, spark.read.parquet(path) if path else source.limit(0), [key])
        backed_up = F.lit(path is not None)
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("rows_left"), F.lit(0)).alias("rows_in_source"),
            F.when(backed_up, F.coalesce(F.sum("rows_right"), F.lit(0))).alias("rows_in_backup"),
            F.when(backed_up, F.sort_array(F.collect_list(F.when(~F.col("equal"), F.col("row_group"))))
                   ).alias("different_groups")))
    return _union(parts)


def backup_verification(spark: SparkSession, root: str) -> DataFrame:
    """Back up the changing tables where no backup exists, then compare all with their source."""
    folder = output_dir(spark, f"snapshots/{fingerprint(root)}")
    for name in SNAPSHOT_TABLES:
        write_once(spark, read_table(spark, root, name), f"{folder}/{name}")
    return verify_backups(spark, root, folder)


# ---------------------------------------------------------------- steps

@dataclass(frozen=True)
class Step:
    """One upgrade step: reads any tables, returns new versions of ``tables``."""

    name: str
    tables: tuple[str, ...]
    change: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]]
    phase: str = "after"


def run_steps(spark: SparkSession, tables: Mapping[str, DataFrame], steps: Sequence[Step],
              target: str, stop_after: int | None = None
              ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run ``steps`` in order against ``tables``; returns (current tables, report).

    Step ``i`` writes each table it changes to ``target/steps/<i>-<name>/<table>``.
    A table already written there is read instead of recomputed (status
    ``skipped``), so calling again after a stop resumes. ``stop_after`` runs
    only the first steps, as an interrupted run would.
    """
    current = dict(tables)
    report = []
    for order, step in enumerate(steps):
        if stop_after is not None and order >= stop_after:
            break
        folder = f"{target}/steps/{order:03d}-{step.name}"
        done = {t: finished_copy(spark, f"{folder}/{t}") for t in step.tables}
        status = "skipped" if all(done.values()) else "ran"
        began = time.perf_counter()
        if status == "ran":
            changed = step.change(current)
            for t in step.tables:
                if done[t] is None:
                    done[t], _ = write_once(spark, changed[t], f"{folder}/{t}")
        seconds = round(time.perf_counter() - began, 3)
        for t in step.tables:
            current[t] = spark.read.parquet(done[t])
            report.append(_count(current[t]).select(
                F.lit(step.phase).alias("phase"), F.lit(order).alias("step_order"),
                F.lit(step.name).alias("step"), F.lit(t).alias("table_name"),
                F.lit(status).alias("status"), "n_rows", F.lit(seconds).alias("seconds")))
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    return current, _union([empty, *report])


def one_table(name: str, table: str, fn: Callable[[Mapping[str, DataFrame]], DataFrame],
              phase: str = "after") -> Step:
    return Step(name, (table,), lambda t: {table: fn(t)}, phase)


# ---------------------------------------------------------------- the upgrade's steps

def _strip(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.translate(F.col(c), FORBIDDEN_CHARS, "") for c in cols})


def _add_placeholder_party(placeholder_party: int):
    """Register the party that stands in where an account requires one."""
    def change(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        parties = t["parties"]
        spark = parties.sparkSession
        row = spark.range(placeholder_party, placeholder_party + 1, 1, 1).select(
            F.col("id").alias("party_id"), F.concat(F.lit("PLACEHOLDER-"), "id").alias("code"),
            F.lit("Unknown party").alias("name"), F.lit(True).alias("active"))
        new = row.join(parties.select("party_id"), "party_id", "left_anti")
        return {"parties": append_rows(parties, new)}
    return change


def _clean_parties(t: Mapping[str, DataFrame]) -> DataFrame:
    parties = _strip(t["parties"], PARTY_TEXT_COLUMNS)
    parties = recode_values(parties, "lang", DEFAULT_LANG_MAPPING)
    return parties.withColumn("tax_identifier", compact_code("tax_identifier"))


def _repair_history(t: Mapping[str, DataFrame]) -> DataFrame:
    history = _strip(t["product_history"], PRODUCT_TEXT_COLUMNS)
    added = missing_creation_versions(history).drop("source_hist_id")
    return history.unionByName(added)


def _patch_registry(t: Mapping[str, DataFrame]) -> DataFrame:
    text, _ = patch_pairs(F.col("fs_values"), DEFAULT_DROP_KEYS, DEFAULT_SET_VALUES)
    return t["model_data"].withColumns({
        "fs_values": text, "fs_id": rewrite_identifiers(F.col("fs_id"), DEFAULT_RULES)})


def _renumber_chart(t: Mapping[str, DataFrame]) -> DataFrame:
    accounts = code_width(t["ledger_accounts"])
    # An account keeps its old code where another one of its company has the new code.
    taken = (accounts.groupBy("company", "code").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1))
    accounts = (accounts.join(taken, ["company", "code"], "left")
                .withColumn("code", F.when(F.col("_n").isNotNull(), F.col("old_code"))
                            .otherwise(F.col("code")))
                .drop("_n", "old_code").checkpoint(eager=True))
    positions = nested_set(accounts.select("account_id", "parent"), "account_id", "parent")
    return (accounts.drop("nleft", "nright")
            .join(positions.select("account_id", "nleft", "nright"), "account_id", "left")
            .select(*t["ledger_accounts"].columns))


def _bank_number_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: numbers deleted by the merge and numbers retyped from iban to other."""
    b = before.select("number_id", F.col("number_type").alias("_before"))
    a = after.select("number_id", F.col("number_type").alias("_after"))
    both = b.join(a, "number_id", "left")
    return both.agg(
        F.count_if(F.col("_after").isNull() & F.col("number_id").isNotNull()).alias("deleted"),
        F.count_if((F.col("_before") == "iban") & (F.col("_after") == "other")).alias("retyped"))


def _merge_bank_accounts(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    survivors = account_survivors(t["bank_numbers"]).checkpoint(eager=True)
    # Both results feed two outputs each; materialise them once.
    owners = repoint_owners(t["bank_owners"], survivors).checkpoint(eager=True)
    numbers = dangling_numbers_removed(repair_numbers(t["bank_numbers"], survivors),
                                       owners).checkpoint(eager=True)
    return {"bank_numbers": numbers, "bank_owners": owners, "report_bank_survivors": survivors,
            "report_bank_number_changes": _bank_number_changes(t["bank_numbers"], numbers)}


def dangling_numbers_removed(numbers: DataFrame, owners: DataFrame) -> DataFrame:
    """Bank numbers whose account still has an owner link."""
    return numbers.join(owners.select("account").distinct(), "account", "left_semi")


def _convert_party_extra(t: Mapping[str, DataFrame]) -> DataFrame:
    """Blank extra text becomes NULL; the rest becomes compact JSON only if all of it is valid."""
    checked = extra_checks(t["parties"]).checkpoint(eager=True)
    all_valid = checked.agg(F.coalesce(F.bool_and(F.coalesce("valid", F.lit(True))),
                                       F.lit(True))).first()[0]
    extra = compact_json("extra") if all_valid else F.col("extra")
    fixed = checked.select(F.col("party_id").alias("_pid"), extra.alias("_extra"))
    parties = t["parties"]
    return (parties.join(fixed, F.col("party_id") == F.col("_pid"), "left")
            .withColumn("extra", F.col("_extra")).select(*parties.columns))


def _dedup_moves(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct move lines and both dedup reports from one grouped pass over the table.

    Rows are counted per distinct row once and checkpointed; the clean table,
    the conflicting line ids and the number of removed copies all read that.
    """
    lines = t["move_lines"]
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies")) \
        .checkpoint(eager=True)
    conflicts = (counted.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_versions"))
                 .filter(F.col("n_versions") > 1))
    removed = counted.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint")
                          .alias("copies_removed"))
    return {"move_lines": counted.drop("_copies"),
            "report_move_line_conflicts": conflicts, "report_move_line_copies": removed}


def _extract_currencies(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    table = currency_table([t["invoices"].select(F.col("currency_code").alias("code")),
                            t["companies"].select(F.col("currency_code").alias("code"))])
    invoices = (t["invoices"].join(table.withColumnRenamed("code", "currency_code"),
                                   "currency_code", "left")
                .select(*t["invoices"].columns, "currency"))
    return {"currencies": table, "invoices": invoices}


def _cascade_cancelled(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    dead = cancelled_cascade(t["invoices"], t["invoice_lines"], t["move_lines"]) \
        .checkpoint(eager=True)
    keys = {"invoices": "invoice_id", "invoice_lines": "line_id", "move_lines": "line_id"}
    out = {}
    for name, key in keys.items():
        gone = dead.filter(F.col("source") == name).select(F.col("row_id").alias(key))
        out[name] = t[name].join(gone, key, "left_anti")
    return out


def _add_chart_accounts(t: Mapping[str, DataFrame]) -> DataFrame:
    accounts = t["ledger_accounts"]
    new = new_chart_accounts(t["companies"], accounts, t["account_templates"])
    # The renumbering reads the grown chart several times; materialise it once.
    return accounts.unionByName(new.drop("parent_template"),
                                allowMissingColumns=True).checkpoint(eager=True)


def _fill_caches_with_report(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    filled = fill_caches(t["invoices"], t["invoice_lines"], t["model_data"]).checkpoint(eager=True)
    return {"invoices": filled.drop("filled"), "report_caches_filled": filled_per_company(filled)}


def _upgrade_lines_with_rejects(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    good, rejects = upgrade_line_schema(t["invoice_lines"])
    return {"invoice_lines": good, "report_line_rejects": rejects}


def _purge_properties_with_report(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    dead = dead_property_rules(t["properties"].select(*PROPERTY_COLUMNS), t["parties"],
                               t["product_history"], t["ledger_accounts"]).checkpoint(eager=True)
    return {"properties": t["properties"].join(dead.select("prop_id"), "prop_id", "left_anti"),
            "report_properties_purged": dead.groupBy("rule").agg(
                F.count(F.lit(1)).alias("n_deleted"))}


def _clear_dead_parties(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: nullify_dangling(t[name], "party", t["parties"], "party_id")
            for name in ("invoices", "move_lines")}


def sign_steps() -> list[Step]:
    """Clean-up of move and invoice lines, including two sign changes that must run only
    once: the supplier quantity flip, and the second-currency fix, which flips amounts
    of zero-balance lines every time it runs."""
    return [
        one_table("dedup_move_lines", "move_lines", lambda t: distinct_lines(t["move_lines"]),
                  "before"),
        one_table("flip_supplier_quantities", "invoice_lines",
                  lambda t: flip_supplier_quantities(t["invoice_lines"], t["invoices"])
                  .drop("flipped"), "before"),
        one_table("second_currency_sign", "move_lines",
                  lambda t: fix_second_currency(t["move_lines"]).drop("flipped"), "before"),
        one_table("nullify_origin_sentinels", "invoice_lines",
                  lambda t: nullify_values(t["invoice_lines"], ["origin"], ORIGIN_SENTINELS,
                                           ORIGIN_SENTINEL_SUFFIXES), "before"),
    ]


def fused(name: str, tables: tuple[str, ...],
          *changes: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]],
          phase: str = "after") -> Step:
    """One step made of several changes applied in order, each seeing the previous ones.

    Fusing changes of the same tables writes each table once instead of once per
    change; the step still finishes as a whole, so an unsafe change inside it
    runs exactly once.
    """
    def change(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        current, out = dict(t), {}
        for fn in changes:
            result = fn(current)
            current.update(result)
            out.update(result)
        return out
    return Step(name, tables, change, phase)


def _only(table: str, fn: Callable[[Mapping[str, DataFrame]], DataFrame]
          ) -> Callable[[Mapping[str, DataFrame]], dict[str, DataFrame]]:
    return lambda t: {table: fn(t)}


def _second_currency(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {"move_lines": fix_second_currency(t["move_lines"]).drop("flipped")}


def _invoice_line_cleanup(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    lines = nullify_values(t["invoice_lines"], ["origin"], ORIGIN_SENTINELS, ORIGIN_SENTINEL_SUFFIXES)
    return {"invoice_lines": lines.withColumn(
        "discount_formula", discount_formula(["discount1", "discount2", "discount3"]))}


def _remove_cancelled_and_dangling(placeholder_party: int):
    def change(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        out = _cascade_cancelled(t)
        current = {**t, **out}
        lines = purge_orphans(out["invoice_lines"], out["invoices"], {"invoice": "invoice_id"})
        # The totals were filled from the unflipped quantities, as the stored ones were.
        out["invoice_lines"] = flip_supplier_quantities(lines, out["invoices"]).drop("flipped")
        current.update(out)
        out.update(_clear_dead_parties(current))
        out["move_lines"] = fill_party(out["move_lines"], t["ledger_accounts"],
                                       placeholder_party).drop("filled")
        return out
    return change


def upgrade_steps(placeholder_party: int = DEFAULT_PLACEHOLDER_PARTY) -> list[Step]:
    """The whole upgrade: before-steps on the old schema, the schema change, after-steps.

    Changes of the same tables are fused into one step, so the large line tables
    are written three times in all. Tables named ``report_*`` are side outputs:
    survivor maps, counts and rejects.
    """
    return [
        fused("move_lines_cleanup", ("move_lines", "report_move_line_conflicts",
                                     "report_move_line_copies"),
              _dedup_moves, _second_currency, phase="before"),
        fused("invoice_lines_cleanup", ("invoice_lines",), _invoice_line_cleanup,
              phase="before"),
        fused("parties_cleanup", ("parties",), _only("parties", _clean_parties),
              _only("parties", _convert_party_extra),
              _add_placeholder_party(placeholder_party), phase="before"),
        one_table("repair_product_history", "product_history", _repair_history, "before"),
        one_table("patch_registry", "model_data", _patch_registry, "before"),
        Step("merge_bank_accounts", ("bank_numbers", "bank_owners", "report_bank_survivors",
                                     "report_bank_number_changes"), _merge_bank_accounts,
             "before"),
        Step("invoice_line_schema", ("invoice_lines", "report_line_rejects"),
             _upgrade_lines_with_rejects, "schema"),
        fused("invoice_currencies_and_caches",
              ("currencies", "invoices", "report_caches_filled"),
              _extract_currencies, _fill_caches_with_report, phase="after"),
        fused("chart_accounts", ("ledger_accounts",),
              _only("ledger_accounts", _add_chart_accounts),
              _only("ledger_accounts", _renumber_chart), phase="after"),
        Step("remove_cancelled_and_dangling", ("invoices", "invoice_lines", "move_lines"),
             _remove_cancelled_and_dangling(placeholder_party), "after"),
        Step("purge_dead_properties", ("properties", "report_properties_purged"),
             _purge_properties_with_report, "after"),
    ]


def step_outputs(spark: SparkSession, target: str) -> dict[str, str]:
    """Latest finished location of every table the steps under ``target`` wrote."""
    pattern, fs = hadoop_fs(spark, f"{target}/steps/*/*/attempt-*/_SUCCESS")
    latest: dict[str, tuple[str, str]] = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        table = attempt.getParent().getName()
        step = attempt.getParent().getParent().getName()
        key = (step, attempt.getName())
        if table not in latest or key > latest[table][0]:
            latest[table] = (key, attempt.toString())
    return {table: path for table, (_, path) in latest.items()}


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], target: str
            ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Make ``target`` hold the whole new database; returns its tables.

    Tables a step wrote already live under ``target`` and stay where they
    are; only tables no step changed are copied, once. The manifest
    ``target/manifest`` lists every table with its location, so readers
    open the new database with :func:`open_database` without a second copy
    of the large tables.
    """
    written = step_outputs(spark, target)
    rows, out, report = [], {}, []
    for name in sorted(tables):
        if name in written:
            path, status = written[name], "in place"
        else:
            path, copied = write_once(spark, tables[name], f"{target}/copied/{name}")
            status = "copied" if copied else "skipped"
        rows.append((name, path))
        out[name] = spark.read.parquet(path)
        report.append(_count(out[name]).select(
            F.lit("publish").alias("phase"), F.lit(None).cast("int").alias("step_order"),
            F.lit("publish").alias("step"), F.lit(name).alias("table_name"),
            F.lit(status).alias("status"), "n_rows", F.lit(None).cast("double").alias("seconds")))
    manifest = spark.createDataFrame(rows, "table_name string, path string")
    write_once(spark, manifest.coalesce(1), f"{target}/manifest")
    return out, _union(report)


def open_database(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of an upgraded database, by name, from its manifest."""
    manifest = spark.read.parquet(finished_copy(spark, f"{target}/manifest"))
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in manifest.collect()}


def check_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Post-upgrade checks as report rows: dangling keys per edge and constraint violations."""
    fks = audits.foreign_key_report(tables).select(
        F.lit("check").alias("phase"), F.lit(None).cast("int").alias("step_order"),
        F.lit("foreign_key").alias("step"), F.col("edge").alias("table_name"),
        F.when(F.col("n_dangling") == 0, "ok").otherwise("violations").alias("status"),
        F.col("n_dangling").cast("bigint").alias("n_rows"),
        F.lit(None).cast("double").alias("seconds"))
    rules = audits.constraint_report(tables).select(
        F.lit("check").alias("phase"), F.lit(None).cast("int").alias("step_order"),
        F.lit("constraint").alias("step"), F.col("rule").alias("table_name"),
        F.when(F.col("n_violations") == 0, "ok").otherwise("violations").alias("status"),
        F.col("n_violations").cast("bigint").alias("n_rows"),
        F.lit(None).cast("double").alias("seconds"))
    return fks.unionByName(rules)


def compare_checks(before: DataFrame, after: DataFrame) -> DataFrame:
    """The checks of ``after``, with status ``worse`` where ``before`` had fewer violations."""
    old = before.select("step", "table_name", F.col("n_rows").alias("_before"))
    return (after.join(old, ["step", "table_name"], "left")
            .withColumn("status", F.when(F.col("n_rows") > F.col("_before"), F.lit("worse"))
                        .otherwise(F.col("status")))
            .select(*after.columns))


def run_upgrade(spark: SparkSession, root: str, target: str,
                steps: Sequence[Step] | None = None) -> DataFrame:
    """Upgrade the extract at ``root`` into ``target``: steps, checks, publish; the report.

    A check that finds more violations than in the extract has status ``worse``. The new
    database is then not published, and the report has no ``publish`` rows.
    Calling again with the same ``target`` resumes: finished steps and
    published tables are read, not recomputed. The report of every call is
    also written under ``target/run_reports``.
    """
    tables = read_tables(spark, root, DATABASE_TABLES)
    current, step_report = run_steps(spark, tables, steps or upgrade_steps(), target)
    checks = compare_checks(check_report(tables), check_report(current)).checkpoint(eager=True)
    parts = [step_report, checks]
    if checks.filter(F.col("status") == "worse").isEmpty():
        parts.append(publish(spark, current, target)[1])
    report = _union(parts)
    # Each call keeps its own report next to the database it describes.
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{target}/run_reports/{stamp}-{uuid.uuid4().hex[:8]}"
    report.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_run_folder(spark: SparkSession, kind: str, root: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return output_dir(spark, f"upgrades/{kind}-{fingerprint(root)}-{stamp}-{uuid.uuid4().hex[:8]}")


def full_upgrade_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole upgrade of the extract into a new folder of the session's output location."""
    return run_upgrade(spark, root, new_run_folder(spark, "full", root))


def upgrade_resume_after_stop(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    """Run the line clean-up, stop after ``stop_after`` steps, then run again.

    The report holds both runs (``run`` = ``first`` or ``resumed``); in the
    resumed run the finished steps, the sign flip among them, are skipped.
    """
    target = new_run_folder(spark, "resume", root)
    tables = read_tables(spark, root, ("invoices", "invoice_lines", "move_lines"))
    _, first = run_steps(spark, tables, sign_steps(), target, stop_after=stop_after)
    _, resumed = run_steps(spark, tables, sign_steps(), target)
    return (first.withColumn("run", F.lit("first"))
            .unionByName(resumed.withColumn("run", F.lit("resumed"))))
