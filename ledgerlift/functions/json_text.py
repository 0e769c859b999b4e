"""JSON validation and compaction of free-text columns.

Values are checked with Python's JSON reader inside Arrow-batched pandas UDFs
because the accepted dialect is Python's: ``NaN`` and ``Infinity`` are
numbers and a repeated object key keeps its last value. Spark's own JSON
functions reject both.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# The UDF bodies travel with the plan, so Python workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# An unpaired half of a UTF-16 pair, which JSON can name and UTF-8 cannot hold.
SURROGATE = re.compile("[\ud800-\udfff]")
FIELDS = ArrayType(StructType([StructField("field", StringType()), StructField("kind", StringType()),
                               StructField("value", StringType())]))


def _read(text: str) -> object:
    """The value of a JSON text, integers of any length included. ValueError if it is invalid,
    which also holds for values nested too deeply to be read."""
    sys.set_int_max_str_digits(0)
    try:
        return json.loads(text.strip())
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def _write(value: object) -> str:
    """Compact JSON; characters that UTF-8 cannot hold stay escaped."""
    try:
        text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def _valid(text: str | None) -> bool | None:
    if text is None:
        return None
    try:
        _write(_read(text))
    except ValueError:
        return False
    return True


def _compact(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return _write(_read(text))
    except ValueError:
        return None


def _kind(value: object) -> str | None:
    """The column type that a JSON value needs, None for null."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if -2**63 <= value < 2**63 else "double"
    return "double" if isinstance(value, float) else "string"


def _fields(text: str | None) -> list[dict[str, str | None]] | None:
    """Top-level fields of an object with their kinds and values as text; None for all else."""
    if text is None:
        return None
    try:
        value = _read(text)
        if not isinstance(value, dict):
            return None
        return [{"field": SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", name), "kind": _kind(v),
                 "value": None if v is None else SURROGATE.sub("\ufffd", v) if isinstance(v, str) else _write(v)}
                for name, v in value.items()]
    except ValueError:
        return None


@pandas_udf(FIELDS)
def _object_fields(values: pd.Series) -> pd.Series:
    return values.map(_fields, na_action="ignore")


@pandas_udf(BooleanType())
def _is_valid_json(values: pd.Series) -> pd.Series:
    return values.map(_valid, na_action="ignore").astype("boolean")


@pandas_udf(StringType())
def _compact_json(values: pd.Series) -> pd.Series:
    return values.map(_compact, na_action="ignore")


def is_valid_json(value: Column | str) -> Column:
    """TRUE if the trimmed value parses as JSON; NULL for NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return _is_valid_json(v)


def compact_json(value: Column | str) -> Column:
    """Compact re-serialisation of the trimmed value, keys in input order; NULL if invalid."""
    v = F.col(value) if isinstance(value, str) else value
    return _compact_json(v)


def object_fields(value: Column | str) -> Column:
    """``array<struct<field, kind, value>>`` of the top-level fields of a JSON object; NULL for
    NULL, invalid text and values that are no object. ``kind`` is ``boolean``, ``bigint``, ``double`` or
    ``string``, NULL for null."""
    v = F.col(value) if isinstance(value, str) else value
    return _object_fields(v)
