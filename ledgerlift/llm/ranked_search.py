"""The highest-scoring documents for each of many queries, by their terms.

Documents are searched in shards that fit in memory, each on its own, with all queries. A
shard has a posting list per term. The first query that needs a list has it cut into blocks
of similar documents, and each block gets a summary: the highest contribution that any of its
documents has for each term. The summary's sum over a query's terms bounds the score of every
document in the block, so a block is skipped only if none of them can enter the
results. Results are exact.

Scores are integers: a term weighs more the fewer documents have it, and counts less for
each repetition and in long documents.
"""

from __future__ import annotations

import math
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.session import ensure_checkpoint_dir
from ledgerlift.sources.tables import read_table

# Terms consist of ASCII letters and digits and everything beyond ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b) in string.ascii_lowercase + string.digits else
                   b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))
# Queries are answered together as long as they have no more terms than this.
TERMS_AT_ONCE = 500_000
SHARD_DOCUMENTS = 16_384
SHARD_POSTINGS = 4_000_000
BLOCK_DOCUMENTS = 64
# Similarity is judged by this many sums of a document's contributions under random signs.
SKETCH = 16

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
items AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
whole AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM items) GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, whole GROUP BY term),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total))))::BIGINT AS score
  FROM items JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), whole
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def text_terms(text: str | None) -> list[bytes]:
    """All terms of a text, in order and with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """``(item_id, distinct terms)`` of all queries, in blocks of bounded size. Texts that
    share an ``item_id`` are one query; one without terms has no results and is left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, term) for item, text in zip(*(c.to_pylist() for c in batch.columns)) for term in set(text_terms(text))]
            yield pa.record_batch([pa.array([i for i, _ in found], pa.int64()), pa.array([t for _, t in found], pa.binary())],
                                  names=["item_id", "term"])
    rows = queries.select(F.col("item_id").cast("bigint"), "text").mapInArrow(run, "item_id bigint, term binary")
    block: list[tuple[int | None, list[bytes]]] = []
    held = 0
    for item, term in rows.distinct().orderBy("item_id", "term").toLocalIterator():
        if not block or block[-1][0] != item:
            if held >= TERMS_AT_ONCE:
                yield block
                block, held = [], 0
            block.append((item, []))
        block[-1][1].append(bytes(term))
        held += 1
    if block:
        yield block


def count_terms(docs: DataFrame, lexicon: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)`` for every row of ``docs`` with a term: the number of all
    its terms, and how often each of the numbered terms in ``lexicon`` occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = text_terms(text.as_py())
                if words:
                    found = Counter(map(lexicon.get, words))
                    found.pop(None, None)
                    rows.append((doc_id.as_py(), len(words), list(found), list(found.values())))
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))], names=["doc_id", "n", "terms", "counts"])
    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one span after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """Documents with what each of their terms adds to a score, and blocked posting lists.

    ``ends`` closes each document's run in ``terms`` and ``adds``.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, adds: np.ndarray, n_terms: int):
        self.ends, self.starts = ends, np.concatenate(([0], ends[:-1]))
        self.terms, self.adds = terms.astype(np.min_scalar_type(n_terms)), adds
        owner = np.repeat(np.arange(len(ends)), ends - self.starts)
        order = np.argsort(terms, kind="stable")
        self.postings, self.first = owner[order], np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.peaks = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.first))
        if len(held):
            self.peaks[held] = np.maximum.reduceat(adds[order], self.first[held])
        signs = np.random.default_rng(1).choice([-1.0, 1.0], (n_terms, SKETCH))
        self.sketches = np.stack([np.bincount(owner, adds * signs[terms, k], len(ends)) for k in range(SKETCH)], axis=1)
        self.sketches /= np.linalg.norm(self.sketches, axis=1, keepdims=True) + 1e-9
        self.lists: dict[int, tuple[np.ndarray, ...]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, ...]:
        """The list of ``term``, cut into blocks of similar documents: the documents in block
        order, where each block starts among them, where its summary starts, and the
        summaries: terms and the highest that a document of the block adds for each."""
        if term not in self.lists:
            docs = self.postings[self.first[term]:self.first[term + 1]]
            label = np.zeros(len(docs), np.int64)
            if len(docs) > BLOCK_DOCUMENTS:
                # Each document joins the most similar of the pivots, which are spread over the list.
                pivots = docs[::BLOCK_DOCUMENTS]
                label = np.argmax(self.sketches[docs] @ self.sketches[pivots].T, axis=1)
                order = np.argsort(label, kind="stable")
                docs, label = docs[order], label[order]
            # Sorted by term, then by block: short integers are sorted in linear time.
            entries = _spans(self.starts[docs], self.ends[docs])
            block = np.repeat(label.astype(np.min_scalar_type(label[-1])), self.ends[docs] - self.starts[docs])
            order = np.argsort(self.terms[entries], kind="stable")
            order = order[np.argsort(block[order], kind="stable")]
            entries, block = entries[order], block[order]
            coordinate = self.terms[entries]
            new = np.flatnonzero(np.concatenate(([True], (coordinate[1:] != coordinate[:-1]) | (block[1:] != block[:-1]))))
            self.lists[term] = (docs, np.flatnonzero(np.diff(label, prepend=-1)), np.flatnonzero(np.diff(block[new].astype(np.int64), prepend=-1)),
                                coordinate[new], np.maximum.reduceat(self.adds[entries], new))
        return self.lists[term]

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for the terms that ``wanted`` marks."""
        entries = _spans(self.starts[docs], self.ends[docs])
        adds = np.where(wanted[self.terms[entries]], self.adds[entries], 0)
        sizes = self.ends[docs] - self.starts[docs]
        return np.add.reduceat(adds, np.cumsum(sizes) - sizes)

    def search(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that can be among the best ``k``, given that only
        scores from ``floor`` on matter. Equal scores are all kept."""
        wanted = np.zeros(len(self.peaks), bool)
        wanted[query] = True
        query = query[np.argsort(-self.peaks[query], kind="stable")]
        rest = np.cumsum(self.peaks[query][::-1])[::-1]
        seen = np.zeros(len(self.ends), bool)
        found, points = np.empty(0, np.int64), np.empty(0, np.int64)
        for term, most in zip(query.tolist(), rest.tolist()):
            # Documents not seen yet have none of the terms before.
            if most < floor:
                break
            docs, starts, summaries, coordinates, highest = self.blocks(term)
            bounds = np.add.reduceat(np.where(wanted[coordinates], highest, 0), summaries)
            ends = np.append(starts[1:], len(docs))
            order = np.argsort(-bounds, kind="stable")
            at, step = 0, 4
            while at < len(order) and bounds[order[at]] >= floor:
                some = order[at:at + step]
                some = some[bounds[some] >= floor]
                fresh = docs[_spans(starts[some], ends[some])]
                fresh = fresh[~seen[fresh]]
                at, step = at + step, step * 2
                if not len(fresh):
                    continue
                seen[fresh] = True
                new = self.scores(fresh, wanted)
                good = new >= floor
                found, points = np.append(found, fresh[good]), np.append(points, new[good])
                if len(points) >= k:
                    floor = max(floor, int(np.partition(points, -k)[-k]))
                    found, points = found[points >= floor], points[points >= floor]
        return found, points


def _search_block(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """``(item_id, doc_id, score)`` with at least the best ``k`` documents of every query."""
    spark = docs.sparkSession
    lexicon = {term: number for number, term in enumerate(sorted({t for _, terms in block for t in terms}))}
    queries = [(item, np.array([lexicon[t] for t in terms])) for item, terms in block]
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/terms-{uuid.uuid4().hex}"
    count_terms(docs, lexicon).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = np.zeros(len(lexicon), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def shard_of(batch: pa.Table) -> Shard:
        terms, counts = batch["terms"].combine_chunks(), batch["counts"].combine_chunks()
        ends = np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        tf = counts.flatten().to_numpy().astype(np.int64)
        long = np.array([10 + 90 * n * n_docs // total for n in batch["n"].to_pylist()], np.int64)
        terms = terms.flatten().to_numpy()
        size = np.diff(ends, prepend=0)
        return Shard(ends, terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(long, size))), len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per query the best (score, id) pairs so far; documents without an id go first among equals.
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries]

        def search(waiting: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(waiting)
            shard, ids = shard_of(table), table["doc_id"].to_pylist()
            for number, (_, query) in enumerate(queries):
                top = best[number]
                found, points = shard.search(query, k, -top[-1][0] if len(top) == k else 1)
                top += [(-p, ids[d] is not None, ids[d] or 0) for d, p in zip(found.tolist(), points.tolist())]
                top.sort()
                del top[k:]

        waiting, postings, documents = [], 0, 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column(2).flatten())
            documents += batch.num_rows
            if postings >= SHARD_POSTINGS or documents >= SHARD_DOCUMENTS:
                search(waiting)
                waiting, postings, documents = [], 0, 0
        if documents:
            search(waiting)
        rows = [(item, i if known else None, -p) for (item, _), top in zip(queries, best) for p, known, i in top]
        yield pa.record_batch([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], names=["item_id", "doc_id", "score"])
    return counted.filter(F.size("terms") > 0).mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best rows of ``docs`` for the terms of
    every query (``item_id, text``), fewer if fewer score above 0.

    Equal scores are ranked by ascending ``doc_id``, those without one first. A NULL text has
    no terms. Repeated rows are documents of their own.
    """
    found = [_search_block(docs, block, k) for block in _query_blocks(queries)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", place).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best rows of ``documents`` for every item of ``benchmark``."""
    return rank_documents(read_table(spark, root, "documents", ["doc_id", "text"]),
                          read_table(spark, root, "benchmark", ["item_id", "text"]))
