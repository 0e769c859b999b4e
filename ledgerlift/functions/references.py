"""Column expressions for polymorphic ``'model,id'`` references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id part counts as an integer when it is an optional sign and digits, with
# no surrounding space; anything else ('None', '', ' 5') is junk.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reference_model(ref: Column | str) -> Column:
    """Text before the first comma; NULL for NULL, empty or comma-less values."""
    ref = _col(ref)
    return F.when(F.instr(ref, ",") > 0, F.substring_index(ref, ",", 1))


def reference_id_text(ref: Column | str) -> Column:
    """Text after the first comma; NULL when there is no comma."""
    ref = _col(ref)
    pos = F.instr(ref, ",")
    return F.when(pos > 0, ref.substr(pos + 1, F.length(ref)))


def parse_id(text: Column | str, junk_minus_one: bool = True) -> Column:
    """Read base-10 bigint text; NULL when it is not an integer, overflows, or is -1."""
    text = _col(text)
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if junk_minus_one:
        value = F.when(value != F.lit(-1), value)
    return value


def reference_id(ref: Column | str, junk_minus_one: bool = True) -> Column:
    return parse_id(reference_id_text(ref), junk_minus_one)


def parse_reference(ref: Column | str) -> Column:
    """``struct<model string, id bigint>`` of a ``'model,id'`` reference."""
    return F.struct(reference_model(ref).alias("model"), reference_id(ref).alias("id"))


def make_reference(model: str, id_col: Column | str) -> Column:
    """Write a ``'model,id'`` reference."""
    return F.concat(F.lit(model + ","), _col(id_col).cast("string"))
