"""Catalog and access records of the new version: price list catch-all lines, statuses
migrated from an old lookup, default groups of buttons, project trees and the
origin links of shipments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.lookups import (add_default_links, carry_translations,
                                          ensure_last_child, link_with_fallback, migrate_lookup,
                                          remap_by_name, two_level_tree)

# The line every price list must end with: it keeps the unit price unchanged.
CATCH_ALL_FORMULA = "unit_price"
CATCH_ALL_SEQUENCE = 9999999

# Model prefix -> default group of that module, tried in this order.
DEFAULT_GROUP_PREFIXES = [
    ("sale", "group_sale"),
    ("stock", "group_stock"),
    ("purchase", "group_purchase"),
    ("account", "group_account"),
    ("production", "group_production"),
]


def catch_all_lines(price_lists: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines to append: ``(line_id, price_list, sequence, formula)`` for every price list
    without lines or whose last line (by sequence, then id) is not the catch-all."""
    return ensure_last_child(
        price_lists, "price_list_id", lines, "price_list", ["sequence", "line_id"],
        F.col("formula") == CATCH_ALL_FORMULA,
        {"sequence": F.lit(CATCH_ALL_SEQUENCE), "formula": F.lit(CATCH_ALL_FORMULA)},
        "line_id")


def default_button_groups(buttons: DataFrame, button_groups: DataFrame, registry: DataFrame,
                          prefixes: Sequence[tuple[str, str]] = tuple(DEFAULT_GROUP_PREFIXES)
                          ) -> DataFrame:
    """New ``(button, group)`` links adding each button's module default group."""
    owners = buttons.select(F.col("button_id").alias("owner"), "model")
    links = button_groups.select(F.col("button").alias("owner"), "group")
    return add_default_links(owners, links, registry, prefixes).select(
        F.col("owner").alias("button"), "group")


def migrate_statuses(old: DataFrame, existing: DataFrame, pinned: Mapping[int, int],
                     aliases: Mapping[str, str], records: DataFrame, record_col: str,
                     links: DataFrame, link_col: str, translations: DataFrame | None = None
                     ) -> dict[str, DataFrame]:
    """Move an old lookup into the new status table and repoint everything at it.

    ``links`` follow the id mapping (pinned ids onto existing statuses),
    ``records`` follow the status name after ``aliases``, and translations of
    moved rows are re-keyed. Returns ``statuses`` (existing plus new),
    ``mapping``, ``links``, ``records`` and ``translations``.
    """
    mapping, created = migrate_lookup(old, existing, pinned)
    statuses = existing.select("id", "name").unionByName(created)
    moved_links = (links.join(mapping, F.col(link_col) == F.col("old_id"), "left")
                   .withColumn(link_col, F.col("new_id")).select(*links.columns))
    out = {"statuses": statuses, "mapping": mapping, "links": moved_links,
           "records": remap_by_name(records, record_col, old, statuses, aliases)}
    if translations is not None:
        out["translations"] = carry_translations(
            translations, mapping.join(existing.select(F.col("id").alias("new_id")),
                                       "new_id", "left_anti"))
    return out


def project_tree(work_projects: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Projects from work projects not excluded, with their confirmed sales as children.

    ``work_projects``: ``id, code, party, excluded``; ``sales``: ``id, parent,
    state, number, company, party, untaxed_amount, sale_date``. Draft and
    cancelled sales get no node but still link back to their project.
    """
    nothing = F.lit(None)
    return two_level_tree(
        work_projects, sales, ~F.col("excluded"), ~F.col("state").isin("draft", "cancel"),
        {"name": F.col("code"), "company": nothing.cast("bigint"), "party": F.col("party"),
         "list_price": nothing.cast("decimal(18,2)"), "start_date": nothing.cast("date")},
        {"name": F.col("number"), "company": F.col("company"), "party": F.col("party"),
         "list_price": F.col("untaxed_amount").cast("decimal(18,2)"),
         "start_date": F.col("sale_date")},
        "project.work.project", "sale.sale")


def shipment_origins(shipments: DataFrame, projects: DataFrame, contract_lines: DataFrame
                     ) -> DataFrame:
    """Shipments linked to the project named like their work code, else to the first
    contract line of the same asset and party; ``origin`` is ``'model,id'``."""
    return link_with_fallback(shipments, projects, contract_lines, "work_code",
                              ["asset", "party"], "project.work", "contract.line")
