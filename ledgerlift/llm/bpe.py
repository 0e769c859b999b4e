"""Byte-pair encoding by a tokenization automaton.

The merges of a vocabulary are compiled, in their order, into a deterministic automaton
over tokens whose paths are exactly the sequences that the merges can produce. At first
every byte may follow every other. The gadget for a merge ``u v -> uv`` takes the arc
``v`` from the state after ``u``, and every state with an arc ``u`` gains an arc ``uv`` to
a state like the one after ``v``. A word has one path whose labels spell it; encoding
follows the arcs, and decoding emits their labels.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.sources.tables import read_table

# How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space on both sides of a space: the run is split by what follows it.
SPACE_RUN = regex.compile(r"\s \s")
CACHED_WORDS = 600_000
CACHED_ARCS = 1_000_000


def _byte_letters() -> dict[str, int]:
    """Letter of a byte-level vocabulary file -> byte: printable Latin-1 bytes stand for
    themselves, the others take the letters from U+0100 on in byte order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + k): b for k, b in enumerate(rest)}}


def read_vocabulary(path: str) -> tuple[list[tuple[int, int, int]], dict[int, bytes], dict[str, int]]:
    """Merges (left, right and merged id), the bytes of every id, and special tokens of a
    byte-level BPE vocabulary in the JSON form of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, letter = spec["model"], _byte_letters()
    vocab = model["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return ([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            {i: bytes(letter[c] for c in t) for t, i in vocab.items() if t not in specials}, specials)


class TokenAutomaton:
    """Encoder and decoder of one vocabulary, built from its merges."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], labels: dict[int, bytes],
                 specials: dict[str, int] | None = None):
        """``merges`` holds (left id, right id, merged id) in merge order, ``labels`` the
        bytes of every id; ``specials`` are matched in the text before it is split."""
        self.labels = labels
        self.tokens: dict[bytes, int] = {}
        merges = list(merges)
        merged = {m[2] for m in merges}
        self.tokens.update((label, t) for t, label in labels.items() if t not in merged)
        # The state after a token is named by the token. The gadget of merge k cuts the arc
        # v from the state after u. It gives every state with an arc u an arc uv, and the
        # state after uv starts as the one after v: both are read off the parts of uv as
        # they were at merge k, so no state is copied.
        self.cut: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for k, (u, v, uv) in enumerate(merges, 1):
            self.cut[u, v] = k
            self.parts[uv] = (k, u, v)
            self.tokens[labels[uv]] = uv
        # The longest token by its first four bytes.
        self.reach: dict[bytes, int] = {}
        for label in self.tokens:
            if len(label) > 3:
                self.reach[label[:4]] = max(self.reach.get(label[:4], 3), len(label))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.specials = specials or {}
        self.special = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if specials else None

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        """Compile the vocabulary file at ``path`` (see :func:`read_vocabulary`)."""
        merges, labels, specials = read_vocabulary(path)
        automaton = cls(merges, labels, specials)
        labels.update((i, t.encode()) for t, i in specials.items())
        return automaton

    def _has_arc(self, after: int, token: int) -> bool:
        """Whether the state after ``after`` has an arc ``token``: no gadget cut it there
        while both were still the parts that the gadget joins."""
        cut, parts = self.cut, self.parts
        until = len(cut) + 1
        while True:
            arc, made = token, len(cut) + 1
            while True:
                k = cut.get((after, arc))
                if k is not None and k < until and k <= made:
                    return False
                if arc not in parts:
                    break
                made, arc, _ = parts[arc]
            if after not in parts:
                return True
            until, _, after = parts[after]

    def path(self, word: bytes) -> list[int]:
        """The tokens of the one path that spells ``word``: longest arcs first, stepping
        back from positions that lead nowhere."""
        tokens, reach, arcs, size = self.tokens, self.reach, self.arcs, len(word)
        token = tokens.get(word)
        if token is not None:
            return [token]
        at, after, found, dead = 0, -1, [], set()
        end = min(size, reach.get(word[:4], 3))
        while at < size:
            while end > at:
                token = tokens.get(word[at:end])
                if token is not None and end not in dead:
                    if after < 0:
                        break
                    allowed = arcs.get((after, token))
                    if allowed is None:
                        if len(arcs) >= CACHED_ARCS:
                            arcs.clear()
                        allowed = arcs[after, token] = self._has_arc(after, token)
                    if allowed:
                        break
                end -= 1
            if end > at:
                found.append((at, after, token))
                at, after = end, token
                end = at + reach.get(word[at:at + 4], 3)
                if end > size:
                    end = size
            else:
                dead.add(at)
                end = at - 1
                at, after, _ = found.pop()
        return [step[2] for step in found]

    def encode_word(self, word: str) -> bytes:
        """Ids of one pre-split word as little-endian 32-bit integers."""
        return struct.pack(f"<{len(path := self.path(word.encode()))}I", *path)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text (none for NULL or empty)."""
        if not text:
            return np.empty(0, "<u4")
        if self.special is not None and self.special.search(text):
            parts = [np.array([self.specials[p]], "<u4") if p in self.specials else self._encode_plain(p)
                     for p in self.special.split(text) if p]
            return np.concatenate(parts)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> np.ndarray:
        """Ids of a text without special tokens. A space between other characters always
        starts a word, so such texts are cut at spaces and the pieces looked up."""
        if SPACE_RUN.search(text):
            return np.frombuffer(self._encode_words(text), "<u4")
        first, *pieces = text.split(" ")
        known = self.chunks
        ids = list(map(known.get, pieces))
        if None in ids:
            if len(known) >= CACHED_WORDS:
                known.clear()
            for k, piece in enumerate(pieces):
                if ids[k] is not None:
                    continue
                if (found := known.get(piece)) is None:
                    # Letters after a space are one word; anything else is split further.
                    found = self.encode_word(" " + piece) if piece.isalpha() else self._encode_words(" " + piece)
                    if len(piece) < 64:
                        known[piece] = found
                ids[k] = found
        return np.frombuffer(b"".join([self._encode_words(first), *ids]), "<u4")

    def _encode_words(self, text: str) -> bytes:
        known, out = self.words, []
        for word in WORDS.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) < 64:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs ``ids``, joined; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def automaton(path: str) -> TokenAutomaton:
    """The compiled vocabulary of a file, once per Python worker."""
    return TokenAutomaton.from_file(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` per row of ``docs``: the token ids of the whole ``text``
    and the text they decode to. A NULL text is encoded as the empty text, without ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = automaton(vocabulary)
        for batch in batches:
            ids = [coder.encode(t.as_py()) for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.empty(0, "<u4"), *ids]).view(np.int32)
            yield pa.record_batch([
                batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                pa.array([coder.decode(i) for i in ids], pa.string())], names=["doc_id", "ids", "decoded"])
    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, ids array<int>, decoded string")


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of ``documents``."""
    coded = encode_documents(read_table(spark, root, "documents", ["doc_id", "text"]), default_vocabulary())
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
