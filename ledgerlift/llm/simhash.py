"""Near-duplicate documents by SimHash, found through per-segment bit counts.

A 64-bit fingerprint is mapped to the number of set bits in each of its 32 two-bit
segments. The Manhattan distance of two such count vectors never exceeds the number
of differing bits, so fingerprints within two bits lie within distance two on the
grid of count vectors. Every fingerprint is entered at its own grid point and at the
points one step away; two vectors within distance two always share such a point.
Fingerprints that meet at a point are then compared exactly, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.operators.components import component_labels
from ledgerlift.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 if it has no word.

    Letters A-Z are lower-cased and words end at ASCII white space. A bit is set if
    over half the shingle hashes set it; repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, with_print: bool = False) -> DataFrame:
    """``(doc_id, fp)`` per row of ``docs``; ``fp`` is the fingerprint as a signed bigint.
    A hash of the exact text can be added as ``print``."""
    names = ["doc_id", "fp", "print"][:3 if with_print else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]],
                                  names=names)
    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text", *[F.xxhash64("text")] * with_print).mapInArrow(
        run, ", ".join(f"{name} bigint" for name in names))


def _grid_points(fp: str) -> tuple[Column, Column]:
    """The count vector of ``fp``, two bits a segment, and the array of it and all count
    vectors one step away. Both are bit patterns: no sum that could overflow."""
    low = F.lit(0x5555555555555555)
    other = F.shiftrightunsigned(fp, 1)
    one = F.col(fp).bitwiseXOR(other).bitwiseAND(low)
    two = F.shiftleft(F.col(fp).bitwiseAND(other).bitwiseAND(low), 1)
    steps = []
    for segment in range(32):
        count = F.shiftrightunsigned("counts", 2 * segment).bitwiseAND(F.lit(3))
        to_even = F.lit(1 << (2 * segment))                   # between no bit and one
        to_full = F.lit(np.uint64(3 << (2 * segment)).view(np.int64).item())  # between one and two
        steps.append(F.when(count != 2, F.col("counts").bitwiseXOR(F.when(count == 0, to_even).otherwise(to_full))))
        steps.append(F.when(count != 0, F.col("counts").bitwiseXOR(F.when(count == 1, to_even).otherwise(to_full))))
    return one.bitwiseOR(two), F.array_compact(F.array("counts", *steps))


def _close_in_cell(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the members of one grid point which are within ``max_bits``,
    directly or through each other: at most one link per member, not every pair."""
    left = members
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            for other in left[near]:
                yield int(at), int(other)
                frontier.append(other)
            left = left[~near]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints that connect exactly those within
    ``max_bits`` differing bits (at most 2, the reach of the grid), transitively."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the grid finds fingerprints within two bits")
    counts, points = _grid_points("fp")
    cells = (prints.select("fp").distinct().withColumn("counts", counts)
             .select("fp", F.explode(points).alias("point"))
             .groupBy("point").agg(F.collect_list("fp").alias("members"))
             .filter(F.size("members") > 1).select("members"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            ends = column.offsets.to_numpy()
            flat = column.values.to_numpy().view(np.uint64)
            found = set()
            pairs = ends[:-1][np.diff(ends) == 2]
            near = pairs[np.bitwise_count(flat[pairs] ^ flat[pairs + 1]) <= max_bits]
            found.update(zip(flat[near].tolist(), flat[near + 1].tolist()))
            for k in np.flatnonzero(np.diff(ends) > 2):
                found.update(_close_in_cell(flat[ends[k]:ends[k + 1]], max_bits))
            links = np.array(sorted(found), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])
    return cells.mapInArrow(verify, "a bigint, b bigint").distinct()


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, first, component)`` per fingerprint: its lowest ``place`` and its group."""
    groups = component_labels(near_links(prints, max_bits), "a", "b")
    return prints.groupBy("fp").agg(F.min("place").alias("first")).join(
        groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the lowest ``doc_id`` that can be reached, the document's own
    included. Texts without words (NULL, empty, blank) have fingerprint zero and are
    linked like any other. Rows that repeat a ``doc_id`` are one row each; a NULL
    ``doc_id`` gets a component but never names one unless it is alone.
    """
    prints = fingerprints(docs, shingle_words).checkpoint(eager=True)
    named = _components(prints.withColumn("place", F.col("doc_id")), max_bits)
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = named.select("fp", "component").join(lowest, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near copies: of each group exactly one row stays.

    It is the one with the lowest id, or one without an id if the group has no other. Of
    rows that share that id the one with the lowest hash of its text stays, and of rows
    that share both the lowest in its other columns.
    """
    key = ["doc_id", "print"]
    prints = fingerprints(docs, shingle_words, with_print=True).withColumn(
        "place", F.struct(F.col("doc_id").isNull().alias("unnamed"), *key)).checkpoint(eager=True)
    stay = _components(prints, max_bits).groupBy("component").agg(F.min("first").alias("place")).select(
        "place", F.lit(True).alias("stays"))
    surplus = prints.groupBy("place").agg(F.count(F.lit(1)).alias("rows")).join(stay, "place", "left").filter(
        F.col("stays").isNull() | (F.col("rows") > 1)).select(
        F.col("place.doc_id").alias("id"), F.col("place.print").alias("print"), "stays").checkpoint(eager=True)
    # Input rows travel as one struct, so their columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").cast("bigint").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("print"))
    repeated = rows.join(surplus.filter("stays"), same).groupBy("id", "print").agg(F.min("row").alias("row"))
    return rows.join(surplus, same, "left_anti").unionAll(repeated.select("row")).select("row.*")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 3-word shingles, 2 bits."""
    return near_duplicate_groups(read_table(spark, root, "documents", ["doc_id", "text"]))
