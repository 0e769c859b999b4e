"""Schema evolution: rename, add, drop and cast columns, and text to JSON."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, renames: Sequence[tuple[str, str]],
                   replace: bool = False) -> DataFrame:
    """Apply renames in order; a rename of an absent column is skipped.

    When the new name is already taken the rename is skipped, unless
    ``replace`` is set, in which case the column holding the name is dropped.
    """
    for old, new in renames:
        if old not in df.columns or old == new:
            continue
        if new in df.columns:
            if not replace:
                continue
            df = df.drop(new)
        df = df.withColumnRenamed(old, new)
    return df


def add_columns(df: DataFrame, specs: Mapping[str, str | Column]) -> DataFrame:
    """Add missing columns: a type name adds NULLs, a Column adds computed values."""
    new = {}
    for name, spec in specs.items():
        if name in df.columns:
            continue
        new[name] = F.lit(None).cast(spec) if isinstance(spec, str) else spec
    return df.withColumns(new) if new else df


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*[n for n in names if n in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str], key: str | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """Cast columns; returns ``(cast rows, rejects)``.

    A value that does not cast (or does not fit) is a reject: the row is left
    out of the first result and listed in the second with the failing column.
    NULL is never a reject.
    """
    present = {c: t for c, t in types.items() if c in df.columns}
    tried = df.withColumns({f"_cast_{c}": F.col(c).try_cast(t) for c, t in present.items()})
    failing = [F.when(F.col(c).isNotNull() & F.col(f"_cast_{c}").isNull(), F.lit(c))
               for c in present]
    tried = tried.withColumn("_failing", F.coalesce(*failing, F.lit(None).cast("string"))
                             if failing else F.lit(None).cast("string"))
    good = (tried.filter(F.col("_failing").isNull())
            .withColumns({c: F.col(f"_cast_{c}") for c in present}))
    good = good.drop("_failing", *[f"_cast_{c}" for c in present])
    bad_cols = ([key] if key else []) + ["_failing"]
    rejects = tried.filter(F.col("_failing").isNotNull()).select(
        *bad_cols).withColumnRenamed("_failing", "column")
    return good, rejects


def text_to_json(df: DataFrame, col: str, valid: Column, parsed: Column
                 ) -> tuple[DataFrame, bool]:
    """Convert ``col`` only if every non-NULL value is valid; returns ``(df, converted)``.

    A column that is absent or no longer text (already converted) is left alone.

    ``valid`` and ``parsed`` are expressions over the column; the check is one
    distributed aggregate, and only its single boolean reaches the driver.
    """
    if col not in df.columns or df.schema[col].dataType.simpleString() != "string":
        return df, False
    all_valid = df.agg(F.coalesce(F.bool_and(F.coalesce(valid, F.lit(True))),
                                  F.lit(True)).alias("ok")).first()["ok"]
    if not all_valid:
        return df, False
    return df.withColumn(col, parsed), True
