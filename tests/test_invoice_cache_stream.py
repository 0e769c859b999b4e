"""The streaming cache job ends where the batch job does, whatever the arrival order."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalize
from conftest import data_root
from ledgerlift.plans.invoices import CACHE_COLUMNS, fill_caches
from ledgerlift.sources.tables import read_table, write_once
from ledgerlift.streaming.invoice_caches import (current_caches, latest_sums, snapshot_caches,
                                                 start_cache_stream)


def _rows(df):
    return normalize([tuple(r) for r in df.select("invoice_id", *CACHE_COLUMNS).collect()])


def _drop_file(df, folder, name):
    """Write one new Parquet file into a stream's input folder (a new arrival)."""
    staging = tempfile.mkdtemp(prefix="arrival-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.link(os.path.join(staging, part), os.path.join(folder, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_in_any_order_equals_batch(spark, folder):
    root = data_root(folder)
    invoices = read_table(spark, root, "invoices")
    lines = read_table(spark, root, "invoice_lines")
    registry = read_table(spark, root, "model_data")
    expected = _rows(fill_caches(invoices, lines, registry))

    work = tempfile.mkdtemp(prefix="cache-stream-")
    inv_in, lines_in = os.path.join(work, "invoices"), os.path.join(work, "lines")
    os.makedirs(inv_in)
    os.makedirs(lines_in)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")

    def run():
        q = start_cache_stream(spark.readStream.schema(invoices.schema).parquet(inv_in),
                               spark.readStream.schema(lines.schema).parquet(lines_in),
                               registry, sink, ckpt)
        q.awaitTermination()

    # Lines come before their invoices, and more lines come after the invoices were filled.
    part = F.abs(F.hash("line_id")) % 3
    _drop_file(lines.filter(part == 0), lines_in, "l0.parquet")
    run()
    _drop_file(invoices.filter(F.col("invoice_id") % 2 == 0), inv_in, "i0.parquet")
    _drop_file(lines.filter(part == 1), lines_in, "l1.parquet")
    run()
    _drop_file(invoices.filter(F.col("invoice_id") % 2 == 1), inv_in, "i1.parquet")
    run()
    _drop_file(lines.filter(part == 2), lines_in, "l2.parquet")
    run()
    assert _rows(current_caches(spark, sink)) == expected
    # A restart with nothing new adds nothing and counts nothing twice.
    run()
    assert _rows(current_caches(spark, sink)) == expected
    compact = snapshot_caches(spark, sink, os.path.join(work, "compact"))
    assert _rows(spark.read.parquet(compact)) == expected


def test_stop_in_the_middle_and_resume(spark):
    import time
    root = data_root("sf0.01")
    invoices = read_table(spark, root, "invoices")
    lines = read_table(spark, root, "invoice_lines")
    registry = read_table(spark, root, "model_data")
    expected = _rows(fill_caches(invoices, lines, registry))
    work = tempfile.mkdtemp(prefix="cache-stream-stop-")
    inv_in, lines_in = os.path.join(work, "invoices"), os.path.join(work, "lines")
    os.makedirs(inv_in)
    os.makedirs(lines_in)
    for i in range(4):
        part = F.abs(F.hash("line_id")) % 4 == i
        _drop_file(lines.filter(part), lines_in, f"l{i}.parquet")
        _drop_file(invoices.filter(F.abs(F.hash("invoice_id")) % 4 == i), inv_in, f"i{i}.parquet")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")

    def start(trigger):
        return start_cache_stream(
            spark.readStream.schema(invoices.schema).option("maxFilesPerTrigger", 1).parquet(inv_in),
            spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(lines_in),
            registry, sink, ckpt, trigger)

    # One file per micro-batch; stop as soon as the first batch is committed.
    q = start({"processingTime": "1 second"})
    deadline = time.time() + 120
    while not q.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    assert q.recentProgress, "no batch finished before the stop"
    partial = _rows(current_caches(spark, sink))
    assert partial != expected
    q = start({"availableNow": True})
    q.awaitTermination()
    assert _rows(current_caches(spark, sink)) == expected


def test_replayed_batch_counts_once(spark):
    """A micro-batch written twice (a replay after a crash) reads as written once."""
    root = data_root("odd")
    invoices = read_table(spark, root, "invoices")
    lines = read_table(spark, root, "invoice_lines")
    registry = read_table(spark, root, "model_data")
    work = tempfile.mkdtemp(prefix="cache-stream-replay-")
    inv_in, lines_in = os.path.join(work, "invoices"), os.path.join(work, "lines")
    os.makedirs(inv_in)
    os.makedirs(lines_in)
    _drop_file(invoices, inv_in, "i.parquet")
    _drop_file(lines, lines_in, "l.parquet")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    q = start_cache_stream(spark.readStream.schema(invoices.schema).parquet(inv_in),
                           spark.readStream.schema(lines.schema).parquet(lines_in),
                           registry, sink, ckpt)
    q.awaitTermination()
    once = _rows(current_caches(spark, sink))
    changes = os.path.join(sink, "changes", "0")
    assert spark.read.parquet(changes).count() > 0
    spark.read.parquet(changes).write.mode("append").parquet(changes)
    assert _rows(current_caches(spark, sink)) == once
    assert once == _rows(fill_caches(invoices, lines, registry))


def test_reads_stay_small_and_stops_lose_nothing(spark):
    """Twelve batches with a new base every third; one base is left unfinished, as by a stop."""
    root = data_root("odd")
    invoices = read_table(spark, root, "invoices")
    lines = read_table(spark, root, "invoice_lines")
    registry = read_table(spark, root, "model_data")
    work = tempfile.mkdtemp(prefix="cache-stream-bases-")
    inv_in, lines_in = os.path.join(work, "invoices"), os.path.join(work, "lines")
    os.makedirs(inv_in)
    os.makedirs(lines_in)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _drop_file(invoices, inv_in, "i.parquet")
    files = []
    for i in range(12):
        _drop_file(lines.filter(F.abs(F.hash("line_id")) % 12 == i), lines_in, f"l{i}.parquet")
        if i == 6:
            os.makedirs(os.path.join(sink, "base", "6", "attempt-0"))
        start_cache_stream(spark.readStream.schema(invoices.schema).parquet(inv_in),
                           spark.readStream.schema(lines.schema).parquet(lines_in),
                           registry, sink, ckpt, batches_per_base=3).awaitTermination()
        files.append(len(latest_sums(spark, sink).inputFiles()))
    assert sorted(os.listdir(os.path.join(sink, "base")), key=int) == ["3", "6", "9"]
    assert max(files[3:]) <= 4 * max(files[:3])
    expected = _rows(fill_caches(invoices, lines, registry))
    assert _rows(current_caches(spark, sink)) == expected
    # A stop right after a new base: it has no changes yet.
    write_once(spark, latest_sums(spark, sink), os.path.join(sink, "base", "12"))
    assert _rows(current_caches(spark, sink)) == expected
