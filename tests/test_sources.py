"""Sources and sinks: write-once copies, unfinished attempts, streamed tables and the
size check in front of broadcasts."""

import os
import tempfile

from conftest import data_root
from ledgerlift.sources.tables import (finished_copy, read_table, read_table_stream, table_path,
                                       write_once)


def test_write_once_keeps_the_first_copy(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="once-"), "t")
    assert finished_copy(spark, folder) is None
    first = spark.createDataFrame([(1,), (2,)], "id bigint")
    path, written = write_once(spark, first, folder)
    assert written and path.endswith(os.path.basename(path))
    again, written_again = write_once(spark, spark.createDataFrame([(9,)], "id bigint"), folder)
    assert not written_again and again == path
    assert sorted(r[0] for r in spark.read.parquet(again).collect()) == [1, 2]


def test_unfinished_attempt_is_ignored(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="once-"), "t")
    # An attempt folder without Spark's commit marker, as a crash mid-write leaves it.
    os.makedirs(os.path.join(folder, "attempt-00000000T000000000000-dead"))
    assert finished_copy(spark, folder) is None
    path, written = write_once(spark, spark.createDataFrame([(3,)], "id bigint"), folder)
    assert written and finished_copy(spark, folder) == path


def test_read_table_projects_and_filters(spark):
    root = data_root("sf0.001")
    df = read_table(spark, root, "invoices", ["invoice_id", "state"], where="state = 'paid'")
    assert df.columns == ["invoice_id", "state"]
    assert {r["state"] for r in df.collect()} == {"paid"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "state" in plan
    assert table_path(root, "invoices").endswith("invoices.parquet")


def test_stream_of_a_single_file_table(spark):
    root = data_root("sf0.001")
    stream = read_table_stream(spark, root, "invoices")
    assert stream.isStreaming
    assert stream.schema == spark.read.parquet(table_path(root, "invoices")).schema
