"""Entity-attribute-value property rows turned into typed columns.

A property row is ``(field_name, res, value_text, company)``: ``res`` names the
record as ``'model,id'`` (NULL for a default), ``value_text`` holds a record
reference ``'model,id'`` or a scalar written as ``',<value>'``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.references import parse_id, reference_id_text, reference_model


def record_of(res: Column, model: str | Sequence[str]) -> Column:
    """Integer id of ``res`` when it names a record of ``model``; NULL otherwise."""
    models = [model] if isinstance(model, str) else list(model)
    return F.when(reference_model(res).isin(models),
                  parse_id(reference_id_text(res), junk_minus_one=False))


def value_record(value: Column, model: str) -> Column:
    """Id of a ``'model,id'`` value of the given model."""
    return record_of(value, model)


def value_scalar(value: Column) -> Column:
    """Text of a ``',<scalar>'`` value; NULL for records, ``','`` and NULL."""
    text = reference_id_text(value)
    return F.when((reference_model(value) == "") & (text != ""), text)


def value_bool(value: Column) -> Column:
    s = value_scalar(value)
    return F.when(s.isin("True", "true"), F.lit(True)).when(s.isin("False", "false"), F.lit(False))


def value_int(value: Column) -> Column:
    return parse_id(value_scalar(value), junk_minus_one=False)


def value_decimal(value: Column, dtype: str = "decimal(9,4)") -> Column:
    return F.when(value.isNotNull() & (value != ","),
                  F.replace(value, F.lit(","), F.lit("")).try_cast(dtype))


def latest_per_field(props: DataFrame, keys: Sequence[str], fields: Mapping[str, Column]
                     ) -> DataFrame:
    """One row per ``keys`` with a column per field: the parsed value of the row with the
    highest ``prop_id`` of that field (conditional aggregation, no pivot shuffle)."""
    aggs = []
    for name, parsed in fields.items():
        pick = F.when(F.col("field_name") == name, F.struct(F.col("prop_id"), parsed.alias("v")))
        aggs.append(F.max(pick)["v"].alias(name))
    return props.filter(F.col("field_name").isin(list(fields))).groupBy(*keys).agg(*aggs)
