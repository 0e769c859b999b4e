"""Reading and writing the database extract: one Parquet folder or file per table."""

from __future__ import annotations

import datetime
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.session import ensure_checkpoint_dir


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Scan one table with an optional projection and filter.

    Both are applied right after the scan so Catalyst pushes them into the
    Parquet reader (``ReadSchema`` and ``PushedFilters`` in the plan).
    """
    # Jobs that cut lineage need a checkpoint folder; make sure the session has one.
    ensure_checkpoint_dir(spark, required=False)
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower: int, upper: int, num_partitions: int,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a live database table in parallel ranges of an integer key."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=dict(properties or {}))


def hadoop_fs(spark: SparkSession, path: str):
    """``(Hadoop path, its file system)`` for listing and globbing output folders."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_copy(spark: SparkSession, folder: str) -> str | None:
    """Path of the earliest finished write under ``folder`` (see :func:`write_once`)."""
    pattern, fs = hadoop_fs(spark, os.path.join(folder, "attempt-*", "_SUCCESS"))
    found = fs.globStatus(pattern)
    if not found:
        return None
    done = sorted(str(status.getPath().getParent().toString()) for status in found)
    return done[0]


def write_once(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None, partition_by: Iterable[str] = ()
               ) -> tuple[str, bool]:
    """Write ``df`` under ``folder`` unless a finished copy is there; returns (path, written).

    Every attempt writes to a new ``attempt-<time>-<id>`` sub-folder and is
    finished once Spark's commit leaves ``_SUCCESS`` in it. A run that died
    mid-write leaves an unfinished attempt that readers ignore; nothing is
    overwritten or deleted, so a finished copy never changes.
    """
    done = finished_copy(spark, folder)
    if done is not None:
        return done, False
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = os.path.join(folder, f"attempt-{stamp}-{uuid.uuid4().hex[:8]}")
    writer = df.write.mode("errorifexists").format(fmt).options(**dict(options or {}))
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    # The copy is always the earliest finished attempt, named as readers see it.
    return finished_copy(spark, folder) or target, True


def snapshot_table(spark: SparkSession, df: DataFrame, folder: str) -> tuple[str, bool]:
    """Back ``df`` up under ``folder`` unless a backup exists; returns (backup path, written).

    An existing backup is never rewritten, so it keeps the state from before
    the first step even if the job runs again.
    """
    return write_once(spark, df, folder)


def reload_table(df: DataFrame, target_columns: Iterable[str],
                 constants: Mapping[str, object] | None = None) -> DataFrame:
    """Rows that replace a table's content: ``df`` projected to the target, plus constant columns.

    Columns of the target missing from ``df`` become NULL of the type given in
    ``constants`` or string. The caller writes the result with mode overwrite.
    """
    constants = dict(constants or {})
    cols = []
    for name in target_columns:
        if name in constants:
            cols.append(F.lit(constants[name]).alias(name))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def append_rows(df: DataFrame, rows: DataFrame, id_col: str | None = None,
                order: Sequence[Column | str] = ()) -> DataFrame:
    """Union rows into a table; columns the new rows lack are NULL.

    With ``id_col`` the new rows get ids that continue after the table's highest, in the given
    ``order`` or else in that of all their columns. An id they bring along is replaced.
    """
    if id_col is not None:
        highest = df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
        rows = rows.drop(id_col)
        rows = sequential_ids(rows, order or rows.columns, highest + 1, id_col).withColumn(
            id_col, F.col(id_col).cast(df.schema[id_col].dataType))
    return df.unionByName(rows.select(*[c for c in rows.columns if c in df.columns]),
                          allowMissingColumns=True)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream a table: every Parquet file that appears in its folder is a new batch.

    The schema comes from the files present now. A table stored as a single
    file is streamed by filtering its parent folder on the file name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
