"""JSON texts that are hard to read, and typed columns made from JSON objects.

All texts are made up for the tests, odd and broken ones included.
"""

import json

import pytest

from ledgerlift.functions.json_text import compact_json, is_valid_json
from ledgerlift.plans import parties

DEEP = "[" * 200_000 + "]" * 200_000
LONG = "9" * 5_000


@pytest.mark.parametrize("text,valid,compact", [
    (DEEP, False, None), (LONG, True, LONG), (f'{{"a": {LONG}}}', True, f'{{"a":{LONG}}}'),
    ('"\\ud800"', True, '"\\ud800"'), ('{"\\udfff": 1}', True, '{"\\udfff":1}'), ('"\\ud83d\\ude00"', True, '"\U0001f600"'),
    ("NaN", True, "NaN"), ('{"a": 1, "a": 2}', True, '{"a":2}'), ("{", False, None)])
def test_no_text_stops_the_check(spark, text, valid, compact):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(is_valid_json("t"), compact_json("t")).first()) == (valid, compact)


def test_types_cover_all_values(spark):
    values = [
        {"b": True, "i": 1, "d": 1, "m": 1, "n": None, "s": "x", "Name": "a", "o": {"k": [1]}},
        {"b": False, "i": -5, "d": 2.5, "m": "1", "n": None, "s": "", "name": "b", "o": 3},
        {"b": None, "big": 2**63, "d": float("nan"), "mixed": True}, {"mixed": 1}]
    texts = [*map(json.dumps, values), None, " ", "[1]", "{broken", "3", "NaN"]
    table = spark.createDataFrame([(i, f"p{i}", t) for i, t in enumerate(texts)], "party_id long, name string, extra string")
    fields = parties.extra_fields(table)
    types = parties.field_types(fields)
    assert {tuple(r) for r in types.collect()} == {
        ("b", "boolean", 2), ("i", "bigint", 2), ("d", "double", 3), ("m", "string", 2), ("n", "string", 0), ("s", "string", 2),
        ("Name", "string", 1), ("name", "string", 1), ("o", "string", 2), ("big", "double", 1), ("mixed", "string", 2)}
    assert {r[0] for r in fields.filter("fields IS NULL").select("party_id").collect()} == {6, 7, 8, 9}
    typed = parties.with_typed_fields(table, fields, types)
    kinds = dict(typed.dtypes)
    assert typed.count() == len(texts) and "extra" not in kinds
    assert (kinds["b"], kinds["i"], kinds["d"], kinds["Name_2"], kinds["name_3"]) == ("boolean", "bigint", "double", "string", "string")
    first = typed.filter("party_id = 0").first()
    assert (first["b"], first["i"], first["d"], first["o"], first["name"], first["Name_2"]) == (True, 1, 1.0, '{"k":[1]}', "p0", "a")
