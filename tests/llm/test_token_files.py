"""Token files against the tokenizers library, and single documents read by the index."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlift.llm import token_files

# Made-up rows: special tokens in a text, odd white space, signs, digits, several scripts, repeated ids.
TEXTS = ["Don't stop, it's 42%!", "", " \n\t", None, "a<|endoftext|>b", "one two three\x1cfour", "ÀÉ straße naïve ×÷ 3½",
         "ΟΔΟΣ İstanbul ǅ", "é nfc é", "日本語 текст ümlaut", "x" * 3000, "tab\tnew\r\nline", "''s 'S 're...!!"]
ROWS = [*enumerate(TEXTS * 3), (None, "no id"), (None, None), (4, TEXTS[4]), (4, "other text")]


def test_files_hold_what_the_library_encodes(spark, tmp_path):
    for vocabulary, kind in ((token_files.default_vocabulary(), "<u2"),
                             (os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "<u2")):
        library = Tokenizer.from_file(vocabulary)
        folder = str(tmp_path / os.path.basename(vocabulary))
        docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("start", F.lit("clash"))
        files = token_files.write_token_files(docs, folder, vocabulary, end_id=2)
        got = token_files.read_token_files(files, folder).collect()
        want = sorted((-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in ROWS)
        assert sorted((-1 if r["doc_id"] is None else r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == want
        place = 0
        for row in sorted(got, key=lambda r: r["start"]):
            assert row["start"] == place and row["n_tokens"] == len(row["ids"]) // 4
            place += row["n_tokens"]
        in_order = [-1 if r["doc_id"] is None else r["doc_id"] for r in sorted(got, key=lambda r: r["start"])]
        assert in_order == sorted(in_order)
        some = token_files.read_token_files(files, folder, doc_ids=[4, 20, 999]).collect()
        assert sorted(map(tuple, some)) == sorted(tuple(r) for r in got if r["doc_id"] in (4, 20))


def test_an_empty_table_gives_no_files(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(empty, str(tmp_path / "none"), token_files.default_vocabulary(), 2)
    assert files.count() == 0 and token_files.read_token_files(files, str(tmp_path / "none")).count() == 0


def test_a_dictionary_shortens_short_documents():
    texts = [f"invoice number {i} of the customer is overdue" for i in range(2000)]
    coder = token_files.TokenEncoder(token_files.default_vocabulary())
    ids = [coder.encode(t) for t in texts]
    import zstandard
    shared = token_files._compression(zstandard.train_dictionary(2048, ids).as_bytes())
    assert len(zstandard.ZstdCompressor(**shared).compress(ids[7])) < len(zstandard.ZstdCompressor().compress(ids[7]))
    assert zlib.crc32(zstandard.ZstdDecompressor(**shared).decompress(zstandard.ZstdCompressor(**shared).compress(ids[7]))) == zlib.crc32(ids[7])
