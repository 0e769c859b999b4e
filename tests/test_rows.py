"""Row and schema operators on small made-up tables with NULLs and edge values."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlift.operators.schema import add_columns, cast_columns, rename_columns, text_to_json


def _t(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_schema_operators(spark):
    df = spark.createDataFrame([(1, "a", "10"), (2, "b", "x"), (3, None, None)],
                               "id bigint, name string, qty string")
    renamed = rename_columns(df, [("name", "string"), ("missing", "other"), ("qty", "id")])
    assert renamed.columns == ["id", "string", "qty"]
    replaced = rename_columns(df, [("qty", "id")], replace=True)
    assert replaced.columns == ["name", "id"]
    added = add_columns(df, {"note": "string", "id": "string", "twice": F.col("id") * 2})
    assert added.columns == ["id", "name", "qty", "note", "twice"]
    good, rejects = cast_columns(df, {"qty": "int"}, key="id")
    assert _t(good.select("id", "qty")) == [(1, 10), (3, None)]
    assert [tuple(r) for r in rejects.collect()] == [(2, "qty")]
    valid = F.col("qty").rlike("^[0-9]+$")
    same, converted = text_to_json(df.filter(F.col("id") != 2), "qty", valid, F.col("qty"))
    assert converted
    _, refused = text_to_json(df, "qty", valid, F.col("qty"))
    assert not refused


def test_import_legacy_users(spark):
    from ledgerlift.plans.parties import import_legacy_users
    # Made-up accounts and hashes for the test.
    legacy = spark.createDataFrame([
        (" Ann@Mail.com ", "h1", "s1", 7), ("ann@mail.com", "h2", "s2", 3),
        ("", "h3", "s3", 4), (None, "h4", "s4", 5), ("bob@mail.com", "h5", "s5", 6),
        ("eve@mail.com", "h6", None, 8)], "email string, password string, salt string, party bigint")
    existing = spark.createDataFrame([("BOB@mail.com",)], "email string")
    got = sorted(tuple(r) for r in import_legacy_users(legacy, existing).collect())
    assert got == [("ann@mail.com", 3, "sha1$h2$s2"), ("eve@mail.com", 8, "sha1$h6")]
