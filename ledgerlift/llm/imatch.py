"""I-Match document fingerprints over randomised lexicons.

Terms that too many or too few documents use say little about a text, so only terms within
a band of document frequency form the lexicon. Instead of one hash over all of a text's
lexicon terms, which any edit changes, a fingerprint has many parts. Each part has its own
random order of halvings of the lexicon; it hashes the sorted distinct terms that the text
has in the smallest subset it still touches. The share of equal parts therefore follows the
share of terms that two texts have in common, for short and long texts alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.sources.tables import read_table

TERM_BITS = 24
PARTS = 64
PUNCTUATION = b".,;:!?\"'()"
MIN_DOCS = 2
MAX_SHARE = 0.05
SHUFFLED = (np.random.default_rng(20).integers(1, 1 << 63, (2, PARTS), np.uint64) << np.uint64(1)) | np.uint64(1)


def text_terms(text: str) -> np.ndarray:
    """Sorted distinct term numbers of a text: its words, hashed to ``TERM_BITS`` bits."""
    digest = xxhash.xxh64_intdigest
    words = set(text.encode().lower().translate(None, PUNCTUATION).split())
    hashes = np.array([digest(w) for w in words], np.uint64)
    return np.unique(hashes >> np.uint64(64 - TERM_BITS))


def lexicon(docs: DataFrame, min_docs: int = MIN_DOCS, max_share: float = MAX_SHARE) -> np.ndarray:
    """One bit per term number: whether its document frequency lies within the band.

    All documents are counted, on the executors. The result is two megabytes whatever
    the corpus, because terms are numbered by a hash of ``TERM_BITS`` bits.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << TERM_BITS, np.uint32), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                seen[text_terms(text.as_py() or "")] += 1
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], rows).astype(np.int64))],
                              names=["term", "docs"])
    counts = in_small_batches(docs).select("text").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(
        F.sum("docs").alias("docs")).checkpoint(eager=True)
    n_docs = (counts.filter("term = -1").first() or {"docs": 0})["docs"]
    inside = counts.filter((F.col("term") >= 0) & F.col("docs").between(min_docs, max(min_docs, max_share * n_docs)))
    # Bits are packed on the executors: 4,096 rows of 4,096 bits at most reach the driver.
    blocks = inside.groupBy(F.shiftright("term", 12).alias("block")).agg(
        F.collect_list(F.col("term").bitwiseAND(F.lit(4095)).cast("smallint")).alias("terms"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for terms in batch.column(1):
                bits = np.zeros(4096, bool)
                bits[terms.values.to_numpy()] = True
                packed.append(np.packbits(bits).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["block", "bits"])
    table = np.zeros(((1 << TERM_BITS) // 4096, 512), np.uint8)
    for row in blocks.mapInArrow(pack, "block bigint, bits binary").collect():
        table[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def _orders(terms: np.ndarray) -> np.ndarray:
    """A random 64-bit number per term and part. Its leading zeros tell how many halvings
    of the part's lexicon the term survives."""
    some = (terms[:, None] + np.uint64(1)) * SHUFFLED[0]
    return (some ^ (some >> np.uint64(29))) * SHUFFLED[1]


def fingerprint(text: str, band: np.ndarray) -> np.ndarray:
    """``PARTS`` 16-bit hashes of a text; a text without a lexicon term uses all its terms."""
    terms = text_terms(text)
    known = terms[(band[terms >> np.uint64(3)] >> (7 - (terms & np.uint64(7))).astype(np.uint8)) & 1 == 1]
    terms = known if len(known) else terms
    if not len(terms):
        return np.zeros(PARTS, np.uint16)
    blocks = [terms[k:k + 4096] for k in range(0, len(terms), 4096)]
    lowest = np.min([_orders(block).min(axis=0) for block in blocks], axis=0)
    # The smallest subset that the text touches: terms with as many leading zeros.
    subset = np.uint64(1) << np.minimum(63, np.frexp(lowest.astype(np.float64))[1]).astype(np.uint64)
    total = np.zeros(PARTS, np.uint64)
    for block in blocks:
        orders = _orders(block)
        total = (total * np.uint64(31) + np.where(orders < subset, orders * np.uint64(0x9E3779B97F4A7C15), 0)
                 .sum(axis=0, dtype=np.uint64))
    return ((total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of terms in common (0 to 1) from the share of equal parts."""
    equal = float(np.mean(a == b))
    return 2 * equal / (1 + equal)


def edit_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _in_order_with_next(docs: DataFrame) -> DataFrame:
    """``docs`` in ranges of ``doc_id``, each sorted and followed by the first document of
    the next range (the last range by the very first), marked as ``guest``.

    Texts are shuffled once. Only range bounds and the id of each range's first document
    reach the driver, as many as there are shuffle partitions.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = texts.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = sorted(set(cuts or []))
    part = F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"),
                                      lambda bound: bound <= F.col("doc_id"))), F.lit(0))
    placed = texts.withColumns({"part": F.when(F.col("doc_id").isNull(), 0).otherwise(part),
                                "tie": F.xxhash64("text"), "guest": F.lit(False)})
    heads = placed.groupBy("part").agg(F.min(F.struct("doc_id", "tie")).alias("head")).orderBy("part").collect()
    hosts = [(heads[k - 1]["part"], row["head"]["doc_id"], row["head"]["tie"]) for k, row in enumerate(heads)]
    wanted = docs.sparkSession.createDataFrame(hosts, "host int, head_id bigint, head_tie bigint")
    guests = (placed.join(F.broadcast(wanted), F.col("doc_id").eqNullSafe(F.col("head_id"))
                          & (F.col("tie") == F.col("head_tie")))
              .select("doc_id", "text", F.col("host").alias("part"), "tie", F.lit(True).alias("guest"))
              .dropDuplicates(["part"]))
    return placed.unionByName(guests).repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "guest", "doc_id", "tie")


def compare_with_edits(docs: DataFrame, band: np.ndarray) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy ends in the start of the next document by ``doc_id`` (see
    :func:`edit_text`; after the last comes the first, NULL ids come first, and equal ids
    follow in a fixed order). NULL texts are empty. Returns ``doc_id, n_chars, edited,
    fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(*(batch.column(k) for k in range(3))):
                text = text.as_py()
                now = (doc_id.as_py(), text, fingerprint(text, band))
                if held is not None:
                    edited = edit_text(held[1], text)
                    changed = fingerprint(edited, band)
                    rows.append((held[0], len(held[1]), edited, held[2].astype(">u2").tobytes().hex(),
                                 changed.astype(">u2").tobytes().hex(), likeness(held[2], changed),
                                 likeness(held[2], now[2])))
                held = None if guest.as_py() else now
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, [
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])], names=names)
    return _in_order_with_next(docs).select("doc_id", "text", "guest").mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprint_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every row of ``documents`` and see how it bears edits."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return compare_with_edits(docs, lexicon(docs)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")
