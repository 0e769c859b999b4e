"""Distributed numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. The
helpers here rank rows inside range partitions and add per-partition offsets
computed from a table with one row per partition, which is the only part that
is collected into one task, and whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sequential_ids(df: DataFrame, order: Sequence[Column | str], start: int | Column = 1,
                   id_col: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` should be unique so the numbering is repeatable. The ranged table
    is checkpointed so every use of it sees the same partition boundaries even
    after a lost executor.
    """
    spark = df.sparkSession
    order_cols = _cols(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (ranged.withColumn("_local", local)
                .join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (start_col + F.coalesce(F.col("_offset"), F.lit(0))
                                     + F.col("_local") - 1).cast("bigint")))
    return numbered.drop("_part", "_local", "_offset")
