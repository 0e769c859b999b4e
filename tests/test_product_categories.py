"""Product accounting categories against a plain-Python statement of the same rules."""

import re

import pytest

from compare import normalize
from conftest import data_root
from ledgerlift.plans.properties import (CATEGORY_FIELDS, PROPERTY_COLUMNS, factor_categories,
                                         template_accounting, without_moved_fields)
from pyspark.sql import functions as F

INT = re.compile(r"^[+-]?[0-9]+$")


def _ref(text, model):
    if text is None or "," not in text:
        return None
    m, _, i = text.partition(",")
    return int(i) if m == model and INT.match(i) else None


def brute_force(rows):
    """(template, company, expense, revenue, category_id) from property rows."""
    rows = [r for r in rows if r["field_name"] in CATEGORY_FIELDS]
    tenants = sorted({r["company"] for r in rows if r["company"] is not None})
    templates = sorted({t for t in (_ref(r["res"], "product.template") for r in rows)
                        if t is not None})
    best = {}
    for r in rows:
        t = _ref(r["res"], "product.template")
        v = _ref(r["value_text"], "account.account")
        if v is None or (t is None and r["res"] is not None):
            continue
        key = (t, r["company"], r["field_name"])
        if key not in best or best[key][0] < r["prop_id"]:
            best[key] = (r["prop_id"], v)
    out = []
    for t in templates:
        for c in tenants:
            vals = []
            for f in CATEGORY_FIELDS:
                v = None
                for level in ((t, c), (t, None), (None, c), (None, None)):
                    if (*level, f) in best:
                        v = best[(*level, f)][1]
                        break
                vals.append(v)
            out.append((t, c, *vals))
    combos = sorted({(c, e, r) for _, c, e, r in out},
                    key=lambda k: tuple((x is not None, x or 0) for x in k))
    ids = {k: i + 1 for i, k in enumerate(combos)}
    return [(t, c, e, r, ids[(c, e, r)]) for t, c, e, r in out]


def _spark_rows(spark, props):
    tenants = props.filter(F.col("company").isNotNull()).select("company").distinct()
    assigned, _ = factor_categories(template_accounting(props, tenants),
                                    ["company", *CATEGORY_FIELDS])
    return normalize([tuple(r) for r in assigned.select(
        "template", "company", *CATEGORY_FIELDS, "category_id").collect()])


SCHEMA = "prop_id bigint, field_name string, res string, value_text string, company bigint"


def test_levels_and_odd_rows(spark):
    # Made-up property rows covering every level, blanks, junk ids and repeats.
    rows = [
        (1, "account_expense", None, "account.account,10", None),       # shared default
        (2, "account_revenue", None, "account.account,20", 1),          # company 1 default
        (3, "account_expense", "product.template,5", "account.account,11", 1),
        (4, "account_expense", "product.template,5", "account.account,12", 1),  # later wins
        (5, "account_revenue", "product.template,5", ",", None),        # blank falls through
        (6, "account_expense", "product.template,6", "account.account,13", None),
        (7, "account_revenue", "product.template,None", "account.account,30", 2),
        (8, "account_expense", "product.template,7", "account.account,-1", 2),
        (9, "sale_price_list", "product.template,8", "product.price_list,1", 2),
    ]
    props = spark.createDataFrame(rows, SCHEMA)
    expected = normalize(brute_force([dict(zip(PROPERTY_COLUMNS, r)) for r in rows]))
    assert _spark_rows(spark, props) == expected
    assert len(expected) == 3 * 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_extract(spark, folder):
    props = spark.read.parquet(f"{data_root(folder)}/properties.parquet").select(*PROPERTY_COLUMNS)
    expected = normalize(brute_force([r.asDict() for r in props.collect()]))
    assert _spark_rows(spark, props) == expected


def test_existing_categories_are_reused(spark):
    assignments = spark.createDataFrame(
        [(1, 1, 10, 20), (2, 1, 10, 20), (3, 1, None, 20), (4, 2, 10, 20)],
        "template bigint, company bigint, account_expense bigint, account_revenue bigint")
    existing = spark.createDataFrame([(7, 1, None, 20)],
                                     "category_id bigint, company bigint, account_expense bigint, "
                                     "account_revenue bigint")
    assigned, categories = factor_categories(assignments, ["company", *CATEGORY_FIELDS], existing)
    got = {r["template"]: (r["category_id"], r["created"]) for r in assigned.collect()}
    assert got[3] == (7, False)
    assert got[1] == got[2] and got[1][1] and got[1][0] > 7
    assert categories.count() == 3


def test_moved_fields_are_cleared(spark):
    props = spark.createDataFrame([
        (1, "account_expense", "product.template,5", "account.account,11", 1),
        (2, "account_expense", None, "account.account,11", 1),
        (3, "account_expense", "party.party,5", "account.account,11", 1),
        (4, "sale_price_list", "product.template,5", "product.price_list,1", 1)], SCHEMA)
    assert sorted(r["prop_id"] for r in without_moved_fields(props).collect()) == [2, 3, 4]
