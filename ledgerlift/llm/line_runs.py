"""Removal of repeated runs of lines by prefix doubling over line identifiers.

Every line that is not blank starts a suffix of its document's line sequence. Suffixes get a
rank for their first h lines, with h = 1, 2, 4 and so on: the rank for 2h lines combines the
one for the first h with the one for the next h. Two overlapping ranks name a run of any other
size, so runs are compared at their exact size and not only at powers of two.

A run that stands earlier in the corpus and is long enough is deleted whole. It need not be
looked up at its full size: each of its lines lies in a shortest run that is long enough, seen
from the run's start or from its end, and every part of a repeated run is repeated as well.
Only these shortest runs, at most two a line, are looked up in the corpus.

Shorter runs are often repeated by chance, but not in a notable share of all documents. A run
that does stand in so many is boilerplate. Each of its lines stands in as many documents, so
lines are counted one by one. Lines of one or two words, like a lone "The.", say too little
to be boilerplate and only go with a longer run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.sources.tables import read_table

MIN_CHARS = 100
MIN_DOCS = 20
MIN_SHARE = 0.002
MIN_WORDS = 3
BLANKS = " \t\n\x0b\f\r"
KEY = ["doc", "print"]
RANK = ["high", "low"]


def _lines(text: str) -> F.Column:
    """Lines of ``text`` that hold more than white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks; 64-bit products that overflow are meant to."""
    mixed = (first ^ (first >> 32)) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> 29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> 32)


def _ranks(lines: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ranks of the runs of ``sizes`` lines from ``starts``, given the ranks of all single lines."""
    found, ranks, size = np.empty((len(starts), 2), np.uint64), lines, 1
    while len(starts) and size <= sizes.max():
        here = np.flatnonzero((sizes >= size) & (sizes < 2 * size))
        ends = starts[here] + sizes[here] - size
        found[here] = _joined(_joined(ranks[starts[here]], ranks[ends]), sizes[here, None].astype(np.uint64))
        ranks = _joined(ranks[:-size], ranks[size:])
        size *= 2
    return found


def _shortest_runs(chars: np.ndarray, doc: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, sizes)`` of the shortest runs of ``min_chars`` characters that start or end
    at each line, and of all single lines. ``doc`` numbers the document of every line in order."""
    total = np.append(0, np.cumsum(chars))
    at = np.arange(len(chars))
    ends = np.searchsorted(total, total[:-1] + min_chars)             # first end that is far enough
    starts = np.searchsorted(total, total[1:] - min_chars, "right") - 1  # last start that is
    runs = np.concatenate([np.stack([at, ends], 1), np.stack([starts, at + 1], 1), np.stack([at, at + 1], 1)])
    runs = runs[(runs[:, 0] >= 0) & (runs[:, 1] <= len(chars))]
    runs = np.unique(runs[doc[runs[:, 0]] == doc[runs[:, 1] - 1]], axis=0)
    return runs[:, 0], runs[:, 1] - runs[:, 0]


def ranked_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc, print, at, size, long, high, low)``: the runs to look up, whether they have
    ``min_chars`` characters, and their ranks in two parts. Shorter runs are single lines of
    at least ``MIN_WORDS`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[x for x in (t.as_py() or "").split("\n") if x.strip(BLANKS)] for t in batch.column(2)]
            counts = np.array([len(t) for t in texts], np.int64)
            doc = np.repeat(np.arange(len(texts)), counts)
            chars = np.array([len(x) for t in texts for x in t], np.int64)
            lines = np.frombuffer(b"".join(xxhash.xxh3_128_digest(x.encode()) for t in texts for x in t), "<u8")
            starts, sizes = _shortest_runs(chars, doc, min_chars)
            total = np.append(0, np.cumsum(chars))
            telling = np.array([len(x.split(None, MIN_WORDS - 1)) >= MIN_WORDS for t in texts for x in t], bool)
            looked_up = (total[starts + sizes] - total[starts] >= min_chars) | telling[starts]
            starts, sizes = starts[looked_up], sizes[looked_up]
            ranks = _ranks(lines.reshape(-1, 2), starts, sizes).view(np.int64)
            rows = pa.array(doc[starts])
            yield pa.record_batch(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array((starts - (np.cumsum(counts) - counts)[doc[starts]]).astype(np.int32)),
                 pa.array(sizes.astype(np.int32)), pa.array(total[starts + sizes] - total[starts] >= min_chars),
                 pa.array(ranks[:, 0]), pa.array(ranks[:, 1])],
                names=[*KEY, "at", "size", "long", *RANK])
    return in_small_batches(docs).select(
        F.col("doc_id").cast("bigint").alias("doc"), F.xxhash64("text").alias("print"), "text").mapInArrow(
        run, "doc bigint, print bigint, at int, size int, long boolean, high bigint, low bigint")


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """``(doc, print, at, size)``: runs of ``size`` lines, from line ``at`` (blank lines not
    counted), that stand earlier in the corpus too and have ``min_chars`` characters or
    stand in a share of ``min_share`` of all documents, ``min_docs`` at least.

    ``doc`` and ``print`` are a row's ``doc_id`` and a hash of its text. Earlier means a
    lower id (NULL first), then a lower hash, then a lower line. Rows repeated in full are
    one document. Longer runs appear as overlapping ones that cover the same lines.
    """
    runs, place = ranked_runs(docs, min_chars), F.struct(*KEY, "at")
    min_docs = max(min_docs, math.ceil(min_share * docs.count()))
    repeats = runs.groupBy(*RANK).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("copies")).filter(
        ~F.col("first").eqNullSafe(F.col("last"))).select(*RANK, "first", "copies")
    # Copies within a document count here, so this only leaves out what is surely too rare.
    found = runs.join(repeats, RANK).filter(F.col("long") | (F.col("copies") >= min_docs)).select(
        *KEY, "at", "size", "long", *RANK, (~place.eqNullSafe(F.col("first"))).alias("later")).checkpoint(eager=True)
    common = found.filter(~F.col("long")).groupBy(*RANK).agg(F.count_distinct(F.struct(*KEY)).alias("docs")).filter(
        F.col("docs") >= min_docs).select(*RANK)
    later = found.filter("later")
    return later.filter("long").unionAll(later.filter(~F.col("long")).join(common, RANK, "left_semi").select(
        later.columns)).select(*KEY, "at", "size")


def _without_lines(text: str, starts: list[int], sizes: list[int]) -> str:
    """``text`` without the given runs; blank lines inside a run go with it."""
    gone = {line for start, size in zip(starts, sizes) for line in range(start, start + size)}
    kept, number, cut = [], 0, False
    for line in text.split("\n"):
        if line.strip(BLANKS):
            cut = number in gone
            number += 1
            if not cut:
                kept.append(line)
        elif not cut:
            kept.append(line)
    return "\n".join(kept)


def _edited_rows(docs: DataFrame, min_chars: int, min_docs: int, min_share: float) -> tuple[DataFrame, list[Column]]:
    """Rows of ``docs`` as ``row`` with their ``edited`` text, and the columns to make of them."""
    runs = repeated_runs(docs, min_chars, min_docs, min_share).groupBy(*KEY).agg(
        F.collect_set(F.struct("at", "size")).alias("runs")).select(
        *KEY, F.col("runs.at").alias("starts"), F.col("runs.size").alias("sizes"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _without_lines(t, s, n) for t, s, n in zip(texts, starts, sizes)],
                         dtype=object)
    kept = in_small_batches(docs).select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"),
                       F.xxhash64("text").alias("text_print"))
    # Marked so that filters on the result do not make Spark cut every text a second time.
    edited = kept.join(runs, F.col("id").eqNullSafe(F.col("doc")) & (F.col("text_print") == F.col("print")), "left"
                       ).select("row", cut.asNondeterministic()("row.text", "starts", "sizes").alias("edited"))
    columns = {"text": F.col("edited"), "n_chars": F.length("edited").cast("bigint")}
    return edited, [columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted, and ``n_removed`` lines each.

    ``n_chars`` is brought up to date where the table has it, and a column ``n_removed``
    that it has already is replaced. Texts without repeated runs, NULL and empty ones
    included, stay as they are.
    """
    edited, columns = _edited_rows(docs, min_chars, min_docs, min_share)
    return edited.select(*[c for c, name in zip(columns, docs.columns) if name != "n_removed"],
                         (F.size(_lines("row.text")) - F.size(_lines("edited"))).cast("bigint").alias("n_removed"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                           min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` with the same columns and without later copies of repeated line runs; documents
    that lose all their text by it go."""
    edited, columns = _edited_rows(docs, min_chars, min_docs, min_share)
    return edited.filter(F.col("edited").eqNullSafe(F.col("row.text")) | F.col("edited").rlike(r"\S")).select(*columns)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The text of every row of ``documents`` without later copies of repeated line runs."""
    return drop_repeated_lines(read_table(spark, root, "documents", ["doc_id", "text"]))
