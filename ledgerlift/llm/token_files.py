"""Token ids of documents in binary files that also give quick access to single documents.

A file starts with a marker, the width of an id in bytes and the SHA-256 of the zstandard
dictionary that its documents were compressed with. One frame per document follows, then an
index (Arrow) with the place of every frame, the ids before it and the ids in it, and the
place of the index. All files of a folder share one dictionary, trained on serialized ids,
so short documents compress well although each can be read alone. Documents lie in
ascending order of their id, within a file and from file to file.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.llm.stores import open_store
from ledgerlift.session import ensure_checkpoint_dir
from ledgerlift.sources.tables import read_table

HEADER = struct.Struct("<8sB32s")
TRAILER = struct.Struct("<Q8s")
MARKER = b"TOKENS01"
FILE_BYTES = 512 << 20
FILE_DOCUMENTS = 2_000_000
# The dictionary is trained on the start of this many documents, spread over the whole table.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 32 << 10
CACHED_WORDS = 400_000
FILES = ("shard bigint, path string, documents bigint, tokens bigint, first_id bigint, last_id bigint")
INDEX = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

# How lower-case vocabularies with word ends split a text; white space is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same pattern for words of ASCII signs and Latin-1 letters, and what such words consist of.
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
PLAIN_WORD = re.compile(r"(?!.*<\|)[!-~À-ÖØ-öø-ÿ]+")


class _Remembered(dict):
    """Results of ``make`` by key. Holds two generations of up to ``CACHED_WORDS`` keys: what is
    used again while the younger one fills stays, the rest is forgotten."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class _Words:
    """Serialized ids of single words, for vocabularies that split texts by ``WORD_PATTERN``."""

    def __init__(self, tokenizer: Tokenizer, kind: str):
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, "H" if kind == "<u2" else "I"
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces = _Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else self.letters.pre_tokenize_str(piece)[0][0]
        return array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()

    def word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.pieces[word.lower()]
        if PLAIN_WORD.fullmatch(word):
            return b"".join(map(self.pieces.__getitem__, PLAIN_PIECES.findall(word.lower())))
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


class TokenEncoder:
    """Serialized token ids of whole texts, as the tokenizers library encodes them.

    Vocabularies that drop white space give a text the ids of its words, so each distinct
    word is encoded once. All others get the whole text.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        with open(vocabulary, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        split = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        by_word = (steps == ["NFC", "Replace", "Lowercase"] and split.get("behavior") == "Removed"
                   and split.get("pattern") == {"Regex": WORD_PATTERN})
        self.words = _Remembered(_Words(self.tokenizer, self.kind).word) if by_word else None

    def encode(self, text: str) -> bytes:
        if self.words is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        return b"".join(map(self.words.__getitem__, re.sub(r"[\t\n\r]", " ", text).split(" ")))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TokenEncoder:
    """The encoder of a vocabulary file, once per Python worker."""
    return TokenEncoder(vocabulary)


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A zstandard dictionary for serialized ids, trained on a bounded sample of ``docs``.

    The sample (see ``SAMPLE_DOCUMENTS``) only bears on file sizes. Too few or too small
    documents give an empty dictionary.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    highest = min(2**63 - 1, int((2 * share - 1) * 2**63))
    sample = docs.filter(F.xxhash64("doc_id") <= highest).select(
        F.substring("text", 1, SAMPLE_CHARS).alias("text")).limit(2 * SAMPLE_DOCUMENTS)
    coder = TokenEncoder(vocabulary)
    ids = [coder.encode(row["text"] or "") for row in sample.collect()]
    size = min(DICTIONARY_BYTES, sum(map(len, ids)) // 10)
    try:
        return zstandard.train_dictionary(size, ids).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _dictionary_path(root: str, digest: bytes) -> str:
    return f"{root}/{digest.hex()}.dictionary"


class _FileWriter:
    """One file while it is written; holds its index in memory, never its frames."""

    def __init__(self, store, root: str, kind: str, digest: bytes):
        self.path = f"{root}/{uuid.uuid4().hex}.tokens"
        self.out, self.width = store.open_output_stream(self.path, compression=None), int(kind[-1])
        self.out.write(HEADER.pack(MARKER, self.width, digest))
        self.place, self.tokens, self.index = HEADER.size, 0, []

    def add(self, doc_id: int | None, ids: bytes, frame: bytes) -> None:
        self.out.write(frame)
        self.index.append((doc_id, self.place, self.tokens, len(ids) // self.width))
        self.place += len(frame)
        self.tokens += self.index[-1][3]

    def full(self) -> bool:
        return self.place >= FILE_BYTES or len(self.index) >= FILE_DOCUMENTS

    def close(self) -> tuple:
        """Add the index and finish; returns the file's row without its number."""
        index = pa.record_batch([pa.array(c, pa.int64()) for c in zip(*self.index)], schema=INDEX)
        with pa.ipc.new_stream(self.out, INDEX) as stream:
            stream.write_batch(index)
        self.out.write(TRAILER.pack(self.place, MARKER))
        self.out.close()
        return self.path, len(self.index), self.tokens, self.index[0][0], self.index[-1][0]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Encode the whole ``text`` of every row, add ``end_id`` and write the ids under
    ``folder``, a location that all executors share.

    Returns one row per finished file, numbered (``shard``) in the order of the documents.
    A NULL text is an empty one. Rows without a ``doc_id`` come first; rows that share one
    are ordered by a hash of their text. An empty table gives no file. Every task attempt
    writes files of its own, and only those of finished attempts are listed.
    """
    dictionary = train_dictionary(docs, vocabulary)
    digest = hashlib.sha256(dictionary).digest()
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(_dictionary_path(root, digest), compression=None) as out:
        out.write(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        coder = _encoder(vocabulary)
        end = np.array([end_id], coder.kind).tobytes()
        shared = _compression(dictionary)
        if shared:
            shared["dict_data"].precompute_compress(level=3)
        packer = zstandard.ZstdCompressor(level=3, **shared)
        number, file = TaskContext.get().partitionId() << 32, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(
                ("shard", "path", "documents", "tokens", "first_id", "last_id"), (number, *file.close())))], schema=pa.schema(
                    [(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in FILES.split(", ")]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                file = file or _FileWriter(store, root, coder.kind, digest)
                ids = coder.encode(text.as_py() or "") + end
                file.add(doc_id.as_py(), ids, packer.compress(ids))
                if file.full():
                    yield finished()
                    number, file = number + 1, None
        if file:
            yield finished()
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return in_small_batches(ordered).mapInArrow(run, FILES).checkpoint(eager=True)


class TokenFile:
    """Reader of one file. The dictionary is found by the hash that the file names."""

    def __init__(self, store, path: str):
        self.store, self.path = store, path
        with store.open_input_file(path) as file:
            size = file.size()
            marker, self.width, digest = HEADER.unpack(file.read_at(HEADER.size, 0))
            place, end = TRAILER.unpack(file.read_at(TRAILER.size, size - TRAILER.size))
            if marker != MARKER or end != MARKER:
                raise ValueError(f"{path} is not a finished token file")
            self.index = pa.ipc.open_stream(file.read_at(size - TRAILER.size - place, place)).read_all().combine_chunks()
        with store.open_input_stream(_dictionary_path(os.path.dirname(path), digest), compression=None) as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {path} was changed")
        self.reader = zstandard.ZstdDecompressor(**_compression(dictionary))
        self.places = np.append(self.index["place"].to_numpy(), place)

    def _ids(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self.reader.decompress(frame), f"<u{self.width}").astype("<u4")

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of all documents, in one pass over the file."""
        with self.store.open_input_stream(self.path, compression=None, buffer_size=1 << 20) as file:
            file.read(HEADER.size)
            for size in np.diff(self.places).tolist():
                yield self._ids(file.read(size))

    def some(self, rows: Sequence[int]) -> Iterator[np.ndarray]:
        """The ids of the documents in the given rows of the index; reads no other frame."""
        with self.store.open_input_file(self.path) as file:
            for row in rows:
                place = int(self.places[row])
                yield self._ids(file.read_at(int(self.places[row + 1]) - place, place))


def read_token_files(files: DataFrame, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in ``files``, or of those in
    ``doc_ids`` alone, which are found by the index.

    ``start`` counts the ids of all documents before it in the whole folder; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    # One row per file, so the running sum is over a small table.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("path", "first_id", "last_id", F.coalesce(before, F.lit(0)).alias("before"))
    if doc_ids is not None:
        wanted = pa.array(sorted(set(doc_ids)), pa.int64())
        listed = listed.filter(F.exists(F.lit(wanted.to_pylist()).cast("array<bigint>"),
                                        lambda i: i.between(F.coalesce("first_id", i), F.col("last_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)

        def batch_of(file: TokenFile, rows: list[int], ids: list[np.ndarray], before: int) -> pa.RecordBatch:
            index = file.index.take(pa.array(rows, pa.int64()))
            start = pa.array(index["start"].to_numpy() + before)
            return pa.record_batch([index["doc_id"].combine_chunks(), start, index["n_tokens"].combine_chunks(),
                                    pa.array([i.tobytes() for i in ids], pa.binary())],
                                   names=["doc_id", "start", "n_tokens", "ids"])

        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(store, path)
                if doc_ids is None:
                    found, documents = range(file.index.num_rows), file.documents()
                else:
                    found = np.flatnonzero(pc.is_in(file.index["doc_id"], value_set=wanted)).tolist()
                    documents = file.some(found)
                rows, ids, held = [], [], 0
                for row, document in zip(found, documents):
                    rows.append(row)
                    ids.append(document)
                    held += document.nbytes + 100
                    if held >= 4 << 20:
                        yield batch_of(file, rows, ids, before)
                        rows, ids, held = [], [], 0
                if rows:
                    yield batch_of(file, rows, ids, before)
    # The running sum has gathered the list in one task; each file is read by a task of its own.
    return listed.select("path", "before").repartition(max(1, files.count())).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def default_vocabulary() -> str:
    """The lower-case vocabulary with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of the ``documents`` table under the session's shared folder and list
    what the files hold: place, length and checksum of every document's ids."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    files = write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]), folder, default_vocabulary(), 2)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
