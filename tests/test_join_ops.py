"""Join, dedup and source operators on small made-up tables with NULL keys and ties."""

from pyspark.sql import functions as F

from ledgerlift.operators.dedup import (consolidate_rows, demote_duplicates, duplicate_keys,
                                        keep_first, remap_keys)
from ledgerlift.operators.joins import (clear_if_same_as_parent, delete_if_related,
                                        insert_missing, nullify_dangling, update_if_related)
from ledgerlift.sources.tables import append_rows, reload_table


def _t(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_update_and_delete_if_related(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, None, "c")],
                               "id bigint, k bigint, v string")
    other = spark.createDataFrame([(10,), (10,), (None,)], "k2 bigint")
    upd = update_if_related(df, other, {"k": "k2"}, {"v": F.lit("hit")}, flag_col="hit")
    assert _t(upd) == _t(spark.createDataFrame(
        [(1, 10, "hit", True), (2, 20, "b", False), (3, None, "c", False)],
        "id bigint, k bigint, v string, hit boolean"))
    assert sorted(r["id"] for r in delete_if_related(df, other, {"k": "k2"}).collect()) == [2, 3]


def test_clear_if_same_and_nullify_dangling(spark):
    child = spark.createDataFrame([(1, 10, "x"), (2, 10, "y"), (3, 99, "x"), (4, None, None)],
                                  "id bigint, parent bigint, v string")
    parent = spark.createDataFrame([(10, "x"), (11, None)], "pid bigint, v string")
    cleared = clear_if_same_as_parent(child, parent, "parent", "pid", "v")
    assert _t(cleared.select("id", "v")) == _t(spark.createDataFrame(
        [(1, None), (2, "y"), (3, "x"), (4, None)], "id bigint, v string"))
    fixed = nullify_dangling(child, "parent", parent, "pid", flag_col="dangling")
    assert {r["id"]: (r["parent"], r["dangling"]) for r in fixed.collect()} == {
        1: (10, False), 2: (10, False), 3: (None, True), 4: (None, False)}


def test_insert_missing_and_sources(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, code string")
    rows = spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], "id bigint, code string")
    assert _t(insert_missing(df, rows, ["id"])) == [(3, "c"), (3, "c")]
    appended = append_rows(df, spark.createDataFrame([(5,)], "id bigint"))
    assert _t(appended) == [(1, "a"), (2, None), (5, None)]
    new = spark.createDataFrame([("z", 1), ("x", 1), (None, 9)], "code string, id bigint")
    assert _t(append_rows(df, new, "id")) == [(1, "a"), (2, None), (3, None), (4, "x"), (5, "z")]
    assert _t(append_rows(df.limit(0), new, "id", [F.desc("code")])) == [(1, "z"), (2, "x"), (3, None)]
    links = spark.createDataFrame([(7, 8)], "party bigint, agent bigint")
    reloaded = reload_table(links, ["party", "agent", "company", "note"], {"company": 1})
    assert reloaded.columns == ["party", "agent", "company", "note"]
    assert [tuple(r) for r in reloaded.collect()] == [(7, 8, 1, None)]


def test_keep_first_and_demote_with_ties_and_null_keys(spark):
    df = spark.createDataFrame([
        (1, "A", 5, "iban"), (2, "A", 5, "iban"), (3, "A", 4, "iban"),
        (4, None, 1, "iban"), (5, None, 1, "iban"), (6, "B", 9, "iban")],
        "id bigint, k string, t int, kind string")
    order = [F.col("t"), F.col("id")]
    assert sorted(r["id"] for r in keep_first(df, ["k"], order, "id").collect()) == [3, 4, 6]
    demoted = demote_duplicates(df, ["k"], order, "id", {"kind": F.lit("other")})
    assert {r["id"]: r["kind"] for r in demoted.collect()} == {
        1: "other", 2: "other", 3: "iban", 4: "iban", 5: "other", 6: "iban"}
    dups = duplicate_keys(df, ["k"])
    assert _t(dups) == _t(spark.createDataFrame([("A", 3), (None, 2)], "k string, n_rows bigint"))


def test_consolidate_and_remap(spark):
    df = spark.createDataFrame([(1, "p", None, "x"), (2, "p", "b", None), (3, None, "c", None),
                                (4, None, None, "z")], "id bigint, k string, a string, b string")
    got = _t(consolidate_rows(df, ["k"], "id", ["a", "b"]))
    assert got == _t(spark.createDataFrame([("p", 1, "b", "x"), (None, 3, "c", "z")],
                                           "k string, id bigint, a string, b string"))
    lines = spark.createDataFrame([(1, 100, 1), (2, 100, 2), (3, 200, 1), (4, None, 1)],
                                  "id bigint, tax bigint, company bigint")
    mapping = spark.createDataFrame([(100, 101, 1), (200, 201, 2)],
                                    "old bigint, new bigint, company bigint")
    remapped = remap_keys(lines, ["tax"], mapping, "old", "new", scope=[("company", "company")])
    assert _t(remapped) == [(1, 101, 1), (2, 100, 2), (3, 200, 1), (4, None, 1)]
