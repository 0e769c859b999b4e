"""Tax-agency report status copied onto invoices.

Invoices sent to the tax agency collect report lines, each with the state
the agency answered. The upgrade copies the latest answered state onto the
invoice and decides whether the invoice still has to be sent: posted or paid
invoices are pending unless the agency accepted them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Agency answers that mean the invoice was accepted.
ACCEPTED_STATES = ("Correcto", "Correcta")
# Invoice states that must be (re)sent unless accepted.
SENDABLE_STATES = ("posted", "paid")

ROLLUP_COLUMNS = ["invoice_id", "company", "state", "report_state", "communication_type",
                  "pending_sending"]


def latest_report_state(report_lines: DataFrame) -> DataFrame:
    """``(invoice, report_state, communication_type)`` of each invoice's latest answered line.

    Lines without a state are ignored; the latest is the one with the highest
    ``(create_date, line_id)``. The pick is a grouped ``max_by``, combined
    map-side, so an invoice with very many lines never gathers in one task.
    """
    answered = report_lines.filter(F.col("state").isNotNull())
    latest = answered.groupBy("invoice").agg(F.max_by(
        F.struct(F.col("state").alias("report_state"), "communication_type"),
        F.struct("create_date", "line_id")).alias("v"))
    return latest.select("invoice", "v.report_state", "v.communication_type")


def rollup_report_state(invoices: DataFrame, report_lines: DataFrame,
                        since: datetime.date | None = None) -> DataFrame:
    """Invoices that have answered report lines, with the copied state and the pending flag.

    ``since`` keeps invoices dated on or after it. ``pending_sending`` is TRUE
    for posted or paid invoices, FALSE once the agency accepted the invoice,
    and NULL (left as it was) otherwise.
    """
    if since is not None:
        invoices = invoices.filter(F.col("invoice_date") >= F.lit(since))
    latest = latest_report_state(report_lines)
    joined = invoices.join(latest, F.col("invoice_id") == F.col("invoice"))
    before = (F.col("pending_sending") if "pending_sending" in invoices.columns
              else F.lit(None).cast("boolean"))
    pending = (F.when(F.col("report_state").isin(*ACCEPTED_STATES), F.lit(False))
               .when(F.col("state").isin(*SENDABLE_STATES), F.lit(True))
               .otherwise(before))
    return joined.select(*[c for c in ROLLUP_COLUMNS if c != "pending_sending"],
                         pending.alias("pending_sending"))
