"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import json
import re

import duckdb
import pytest

from conftest import data_root
from ledgerlift.plans import audits, parties, registry

FOLDERS = ["sf0.01", "odd"]


def _rows(root, sql):
    con = duckdb.connect()
    return con.sql(sql.replace("{root}", root)).fetchall()


def _valid(text):
    try:
        json.loads(text.strip())
    except ValueError:
        return False
    return True


def _extras(root):
    return [(pid, extra) for pid, extra in
            _rows(root, "SELECT party_id, extra FROM '{root}/parties.parquet'")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_invalid_extra_json(spark, folder):
    root = data_root(folder)
    bad = sorted(pid for pid, extra in _extras(root)
                 if extra is not None and extra.strip() and not _valid(extra))
    got = parties.invalid_extra_json(spark, root).collect()
    assert len(got) == 1
    assert got[0]["n_invalid"] == len(bad)
    assert list(got[0]["example_ids"]) == bad[:20]


@pytest.mark.parametrize("folder", FOLDERS)
def test_party_extra_to_json(spark, folder):
    root = data_root(folder)
    values = {pid: (extra if extra is not None and extra.strip() else None)
              for pid, extra in _extras(root)}
    all_valid = all(_valid(v) for v in values.values() if v is not None)
    got = {r["party_id"]: (r["extra_json"], r["converted"])
           for r in parties.party_extra_to_json(spark, root).collect()}
    assert set(got) == set(values)
    for pid, v in values.items():
        if all_valid:
            expected = None if v is None else json.dumps(json.loads(v.strip()),
                                                          separators=(",", ":"),
                                                          ensure_ascii=False)
            assert got[pid] == (expected, True)
        else:
            assert got[pid] == (None, False)


def _name_key(name):
    spaced = re.sub(r"[\x00-\x1f\x7f-\x9f\s]+", " ", name)
    return spaced.strip(" ").casefold()


@pytest.mark.parametrize("folder", FOLDERS)
def test_party_name_duplicates(spark, folder):
    root = data_root(folder)
    groups = {}
    for pid, name in _rows(root, "SELECT party_id, name FROM '{root}/parties.parquet' "
                                 "WHERE name IS NOT NULL"):
        groups.setdefault(_name_key(name), []).append(pid)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r["name_key"]: r for r in parties.party_name_duplicates(spark, root).collect()}
    assert set(got) == set(expected)
    for k, ids in expected.items():
        assert (got[k]["n_parties"], got[k]["first_party"], list(got[k]["party_ids"])) == \
            (len(ids), ids[0], ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profile_within_five_percent(spark, folder):
    root = data_root(folder)
    got = {(r["table_name"], r["column_name"]): r
           for r in audits.column_profile_approx(spark, root).collect()}
    for table in audits.PROFILED_TABLES:
        cols = [c for c, *_ in _rows(root, f"DESCRIBE SELECT * FROM '{{root}}/{table}.parquet'")]
        for c in cols:
            n, nulls, distinct = _rows(root, f'SELECT count(*), count(*) - count("{c}"), '
                                             f'count(DISTINCT "{c}") FROM '
                                             f"'{{root}}/{table}.parquet'")[0]
            r = got[(table, c)]
            assert (r["n_rows"], r["n_null"]) == (n, nulls), (table, c)
            assert abs(r["approx_distinct"] - distinct) <= max(1, 0.05 * distinct), (table, c)


def _patched(text, drop, set_values):
    try:
        pairs = json.loads(text)
    except ValueError:
        return text, False
    if not isinstance(pairs, list) or not all(
            isinstance(p, list) and p and isinstance(p[0], str) for p in pairs):
        return text, False
    if not any(p[0] in drop or p[0] in set_values for p in pairs):
        return text, False
    out = []
    for p in pairs:
        if p[0] in drop:
            continue
        if p[0] in set_values:
            out.append("[" + json.dumps(p[0], ensure_ascii=False) + "," + set_values[p[0]] + "]")
        else:
            out.append(json.dumps(p, separators=(",", ":"), ensure_ascii=False))
    return "[" + ",".join(out) + "]", True


@pytest.mark.parametrize("folder", FOLDERS)
def test_registry_json_patch(spark, folder):
    root = data_root(folder)
    expected = {rid: _patched(v, registry.DEFAULT_DROP_KEYS, registry.DEFAULT_SET_VALUES)
                for rid, v in _rows(root, "SELECT record_id, fs_values FROM "
                                          "'{root}/model_data.parquet'")}
    got = {r["record_id"]: (r["fs_values"], r["changed"])
           for r in registry.registry_json_patch(spark, root).collect()}
    assert got == expected
