"""Packing tokenized documents into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of documents) and of
loss-bearing tokens. Each open sequence takes the waiting piece whose vector of sizes
has the largest dot product with the room that is left, so scarce room goes to pieces
that need little of it. A piece that does not fit is cut at the room left, so sequences
fill exactly; what a partition has left over at its end is cut into sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.llm.bpe import WORDS, default_vocabulary, read_vocabulary
from ledgerlift.sources.tables import read_table

WAITING = 256
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=1)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """Encoder of a byte-level vocabulary file, once per Python worker. Ids follow the
    order of the merges, so they serve as ranks."""
    _, labels, specials = read_vocabulary(vocabulary)
    return tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, special_tokens=specials,
                             mergeable_ranks={label: token for token, label in labels.items()})


@dataclass(frozen=True)
class Limits:
    """Room of one sequence. Defaults suit plain documents, where every token bears loss."""
    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of a document; those from ``loss_from`` on bear loss."""
    doc_id: int | None
    ids: np.ndarray
    start: int
    end: int
    loss_from: int

    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.loss_from))

    def prefix(self, tokens: int, loss: int) -> int:
        """The most leading tokens that fit in the given room."""
        return min(self.end - self.start, tokens, max(0, self.loss_from - self.start) + loss)

    def cut(self, length: int) -> Piece:
        """Take the first ``length`` tokens off this piece."""
        head = Piece(self.doc_id, self.ids, self.start, self.start + length, self.loss_from)
        self.start += length
        return head


class Packer:
    """Packs a stream of documents; holds at most ``WAITING`` pieces of under two sequences."""

    def __init__(self, limits: Limits):
        self.limits, self.waiting = limits, []

    def add(self, doc_id: int | None, ids: np.ndarray, loss_from: int = 0) -> Iterator[list[Piece]]:
        piece = Piece(doc_id, ids, 0, len(ids), loss_from)
        while (length := piece.prefix(self.limits.tokens, self.limits.loss_tokens)) == self.limits.tokens \
                and piece.end - piece.start >= 2 * length:
            yield [piece.cut(length)]
        self.waiting.append(piece)
        while len(self.waiting) >= WAITING:
            yield from self._fill()

    def finish(self) -> Iterator[list[Piece]]:
        while self.waiting:
            yield from self._fill()

    def _fill(self) -> Iterator[list[Piece]]:
        """One sequence from the waiting pieces."""
        full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        room, placed, waiting = full.copy(), [], self.waiting
        sizes = np.array([[p.end - p.start, 1, p.loss()] for p in waiting], float)
        while len(waiting) and room[0] >= 1 and room[1] >= 1:
            fits = (sizes <= room).all(axis=1)
            if room[1] > 1 and fits.any():
                best = int(np.argmax(np.where(fits, sizes @ (room / full / full), -1)))
                length = int(sizes[best, 0])
            else:
                # The last segment, or nothing fits whole: the piece that fills most is cut.
                prefixes = [p.prefix(int(room[0]), int(room[2])) for p in waiting]
                best = int(np.argmax(prefixes))
                length = prefixes[best]
                if not length:
                    break
            head = waiting[best].cut(length)
            placed.append(head)
            room -= (length, 1, head.loss())
            if waiting[best].start == waiting[best].end:
                waiting[best] = waiting[-1]
                sizes[best] = sizes[-1]
                waiting.pop()
                sizes = sizes[:-1]
            else:
                sizes[best] = (waiting[best].end - waiting[best].start, 1, waiting[best].loss())
        yield from _without_padding(placed, self.limits.tokens)


def _without_padding(pieces: list[Piece], full: int) -> Iterator[list[Piece]]:
    """A full sequence as it is; a shorter one cut into sequences of power-of-two lengths."""
    left = sum(p.end - p.start for p in pieces)
    if left == full:
        yield pieces
        return
    pieces = pieces[::-1]
    while left:
        room = size = 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            head = pieces[-1].cut(min(room, pieces[-1].end - pieces[-1].start))
            sequence.append(head)
            room -= head.end - head.start
            if pieces[-1].start == pieces[-1].end:
                pieces.pop()
        yield sequence
        left -= size


def pack_documents(docs: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 0,
                   loss_from: str | None = None) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ``ids``
    (little-endian 32-bit integers).

    A document is the ids of its whole ``text`` (none for NULL) and ``end_id``; each id
    lies in exactly one piece. ``loss_from`` names a column with the position of the
    first loss-bearing token, for prompts that are not trained on; without it, or where
    it is NULL, every token bears loss. Sequences are numbered within their partition,
    in the low 40 bits of ``sequence_id``. Repeated rows are packed as often as they occur.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("a sequence needs room for at least one token, segment and loss-bearing token")
    start = F.coalesce(F.col(loss_from), F.lit(0)) if loss_from else F.lit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = _encoding(vocabulary), Packer(limits)
        sequence = TaskContext.get().partitionId() << 40

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    yield (p.doc_id, p.start, p.end - p.start, p.ids[p.start:p.end].tobytes(),
                           len(p.ids), sequence, offset)
                    offset += p.end - p.start
                sequence += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * 7
            return pa.record_batch([pa.array(c, pa.binary() if k == 3 else pa.int64())
                                    for k, c in enumerate(columns)],
                                   names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            found = []
            for doc_id, text, first in zip(*(batch.column(k).to_pylist() for k in range(3))):
                found += rows(packer.add(doc_id, np.array([*coder.encode(text or "", allowed_special="all"), end_id], "<u4"), first))
                if len(found) >= 4096:
                    yield batch_of(found)
                    found = []
            yield batch_of(found)
        yield batch_of(list(rows(packer.finish())))
    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text", start.cast("bigint")).mapInArrow(
        run, PIECES)


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Sequences of 1,024 tokens with a checksum of each piece's ids."""
    pieces = pack_documents(docs, default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every row of the ``documents`` table."""
    return packed_sequences(read_table(spark, root, "documents", ["doc_id", "text"]))
