"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here, insults included, are made up for the tests.
"""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.llm import (bpe, host_rules, imatch, line_runs, packing, page_wrappers, repeated_text, simhash,
                            toxicity, warc)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, fp string, part string, row string"


def _texts(seed=1, n=60):
    """Random prose with exact copies, near copies and shared passages, then odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    def prose(k):
        return " ".join(rng.choice(words) + rng.choice(["", "", ",", ".\n"]) for _ in range(k))
    passage, texts = prose(70), []
    for k in range(n):
        text = prose(rng.randint(1, 300))
        texts.append([text, text + passage, passage + text, rng.choice(texts or [text]),
                      (texts or [text])[-1].replace("a", "e", 1)][k % 5])
    return [*enumerate(texts), (n, None), (n + 1, ""), (n + 2, " \n\t"), (None, "one"), (3, texts[3]), (n + 3, "aa" * 400)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, f"h{(i or 0) % 3}", len(t or ""), "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_equal_all_pairs(docs, rows, empty):
    prints = [simhash.text_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            lowest[g] = min(i, lowest.get(g, i))
    want = Counter((i, f"{p:016x}", lowest.get(g)) for (i, _), p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*lowest.values(), None}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_row_of_every_group_of_copies_stays(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve", "red green blue grey"]
    rows = [(1, texts[0], "a"), (1, texts[0], "a"), (1, texts[0], "b"), (2, texts[0], "a"), (None, texts[0], "a"),
            (None, texts[1], "a"), (None, texts[1], "a"), (3, texts[2], "a"), (3, texts[2].upper(), "a"), (3, texts[3], "a")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower(), r["source"]) for r in kept) == [
        (0, texts[1], "a"), (1, texts[0], "a"), (3, texts[2], "a"), (3, texts[3], "a")]


def _without_repeats(texts, length):
    times = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        gone = {j for k in range(len(text) - length + 1) if times[text[k:k + length]] > 1 for j in range(k, k + length)}
        yield len(text), len(gone), sum(j - 1 not in gone for j in gone), bytes(
            b for j, b in enumerate(text) if j not in gone)


@pytest.mark.parametrize("shard_segments", [8192, 2])
def test_repeated_strings_equal_brute_force(docs, rows, shard_segments):
    want = Counter((i, *r) for (i, _), r in zip(rows, _without_repeats([(t or "").encode() for _, t in rows], 200)))
    got = repeated_text.cut_repeated_text(docs, shard_segments=shard_segments).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == want


def test_repeated_strings_of_nothing(empty):
    assert repeated_text.cut_repeated_text(empty).count() == 0
    assert repeated_text.drop_repeated_text(empty).columns == empty.columns


def test_suffix_array_sorts_suffixes():
    for text in (b"", b"a", b"banana" * 5, bytes(np.random.default_rng(2).integers(97, 99, 400, np.uint8))):
        order = repeated_text.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_tokens_equal_the_library_and_decode_to_the_text(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    coder = bpe.TokenAutomaton.from_file(VOCABULARY)
    rng = random.Random(4)
    pool = ["'s", " ", "  ", "\n", "a", "é", "ß", "22", "<|endoftext|>", "!", " the", "'", "\u0085", " ", "日本", "🙂"]
    for _ in range(500):
        text = "".join(rng.choices(pool, k=rng.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids and coder.decode(np.array(ids, "<u4")) == text
    got = bpe.encode_documents(docs, VOCABULARY).collect()
    assert Counter((r[0], tuple(r[1]), r[2]) for r in got) == Counter(
        (i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t in rows)


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_packed_pieces_cover_every_token_once(docs, rows, limits):
    coder = bpe.TokenAutomaton.from_file(VOCABULARY)
    pieces = packing.pack_documents(docs, VOCABULARY, limits).collect()
    want = sum(((len(coder.encode(t)) + 1) for _, t in rows))
    assert sum(p["length"] for p in pieces) == want
    ids = {i: np.append(coder.encode(t), 0).astype("<u4") for i, t in rows}
    sequences = {}
    for p in pieces:
        assert bytes(p["ids"]) == ids[p["doc_id"]][p["start"]:p["start"] + p["length"]].tobytes()
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert len(parts) <= limits.segments and size <= min(limits.tokens, limits.loss_tokens)
        assert size == limits.tokens or size & (size - 1) == 0
    sums = packing.packed_sequences(docs.limit(1)).first()
    assert sums["ids_crc32"] == zlib.crc32(ids[0][:sums["length"]].tobytes())


def test_quality_measures_equal_plain_python(docs, rows):
    def measures(text):
        words = text.encode().split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        lines = [x for x in text.split("\n") if x.encode().split()]
        return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
                len(lines) - len(set(lines)), len({j for k, w in enumerate(windows) if times[w] > 1 for j in (k, k + 1, k + 2)}))
    got = host_rules.judge_documents(docs).collect()
    assert Counter((r[0], *r[1:6]) for r in got) == Counter((i, *measures(t or "")) for i, t in rows)
    assert all(not r["kept"] for r in got if r["base_failed"])


def test_a_bad_host_fails_and_a_small_one_is_shrunk(spark):
    rows = [("bad", k < 95) for k in range(100)] + [("good", k < 5) for k in range(100)] + [("tiny", True)]
    got = {r["source"]: r for r in host_rules.host_verdicts(
        spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert got["bad"]["host_failed"] and not got["good"]["host_failed"]
    assert 0.5 < got["tiny"]["failure_rate"] < 1


def test_archives_give_back_every_payload(spark, tmp_path):
    big = "é" * 1_200_000
    pages = [(1, "u\r\nX: y", "a" * 1000), (2, None, "a" * 1000), (3, "u", "b"), (4, "u", "b"), (5, "u", None),
             (6, "u", big), (None, "u", "c")]
    marked = warc.mark_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    chunks = warc.read_archives(warc.write_archives(marked, str(tmp_path)), str(tmp_path)).collect()
    whole = {}
    for r in sorted(chunks, key=lambda r: r["chunk_no"]):
        whole[r["page_id"]] = whole.get(r["page_id"], b"") + bytes(r["chunk"])
    assert whole == {i: b"" if i == 1 else (h or "").encode() for i, _, h in pages}
    last = {r["page_id"]: r for r in chunks if r["last"]}
    assert all(last[i]["digest_so_far"] == hashlib.sha1((h or "").encode()).hexdigest()
               and last[i]["bytes_so_far"] == len((h or "").encode()) for i, _, h in pages)
    assert {i: r["refers_to"] for i, r in last.items() if r["record_type"] == "revisit"} == {1: 2}
    assert sum(r["page_id"] == 6 for r in chunks) == 3


def _main_texts(spark, pages):
    """Main text by page id; ``pages`` are (id, URL, HTML)."""
    got = page_wrappers.extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert len(got) == len(pages)
    return {r["page_id"]: r["text"] for r in got}


def test_main_text_leaves_out_page_furniture(spark):
    page = ('<html><head><title>t</title><script>var a="</p>"</script></head><body><nav>Home</nav><div class="ad">Buy</div>'
            "<article><h1>Head</h1><p>One &amp;  <b>two</b><p>Three<br>four</article><div id=comments>me</div></body>")
    assert _main_texts(spark, [(1, None, page)]) == {1: "Head\n\nOne & two\n\nThree four"}
    pages = [(k, "http://h/x", f"<body><div>Same notice</div><div>Text {k}</div></body>") for k in range(6)]
    pages += [(9, None, None), (10, "http://h/x", "")]
    got = page_wrappers.extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {**{k: f"Text {k}" for k in range(6)}, 9: "", 10: ""}


def test_article_text_with_telling_class_names_stays(spark):
    page = ('<div class="site-menu">Menu</div><main class="with-sidebar"><p class="share-price">Up 3 %</p>'
            '<section class="related-work"><p>Earlier studies</p></section><div id=social-history>Lives alone</div>'
            '<div class="box share-buttons">Share</div><div class="ad">Buy</div></main>')
    assert _main_texts(spark, [(1, None, page)]) == {1: "Up 3 %\n\nEarlier studies\n\nLives alone"}


def test_template_text_inside_articles_goes(spark):
    pages = [(k, "http://h/x", f"<article><p>Text {k}</p><p>Tell your friends</p></article>") for k in range(6)]
    pages += [(10 + k, "http://same/x", f"<p>{k}</p><article><p>Only text</p></article>") for k in range(4)]
    got = page_wrappers.extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        **{k: f"Text {k}" for k in range(6)}, **{10 + k: "Only text" for k in range(4)}}


def test_wrappers_tell_template_from_repeated_article_text(spark):
    """Two layouts on one host, menus without telling names, and subheadings that all articles share."""
    one = "<div class=q1><ul><li>Start</li><li>Shop</li></ul></div><div class=q2><h1>T{0}</h1><h2>Summary</h2><p>A{0}</p><p>Note</p><p>B{0}</p></div>"
    two = "<section class=k><p>Start</p><p>Contact</p></section><section class=z><p>C{0}</p><p>D{0}</p></section><div>Bye</div>"
    pages = [(k, "http://h/x", (one if k < 7 else two).format(k)) for k in range(11)]
    pages += [(20, "http://h/x", pages[0][2])] + [(30 + k, "http://copies/x", "<div>Same</div><p>text</p>") for k in range(5)]
    want = {k: f"T{k}\n\nSummary\n\nA{k}\n\nNote\n\nB{k}" if k < 7 else f"C{k}\n\nD{k}" for k in range(11)}
    assert _main_texts(spark, pages) == {**want, 20: want[0], **{30 + k: "Same\n\ntext" for k in range(5)}}


@pytest.mark.parametrize("broken", ["<a ", "<!x ", "<script ", '<p "', "<div>x", "</p><div>"])
def test_broken_markup_is_read_in_linear_time(broken):
    began = time.perf_counter()
    page_wrappers.read_blocks(broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - began < 20


def test_no_pages_give_no_texts(spark):
    nothing = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert page_wrappers.extract_pages(nothing).count() == 0


def test_later_copies_of_line_runs_go(spark, empty):
    long = "a line that is long enough to be removed by itself " * 3
    texts = [(2, f"x\n{long}\ny"), (1, f"{long}\nfirst"), (3, "p" * 60 + "\n\n" + "q" * 60 + "\nnew"),
             (4, "old\n" + "p" * 60 + "\n" + "q" * 60), (5, None), (6, ""), (7, "q" * 60)]
    got = line_runs.drop_repeated_lines(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {**dict(texts), 2: "x\ny", 4: "old"}
    assert line_runs.drop_repeated_lines(empty).count() == 0


def _without_earlier_runs(texts, min_chars):
    """Texts without every run of lines that stands earlier and is long enough, by trying all runs."""
    seen = set()
    for lines in texts:
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if run in seen and sum(map(len, run)) >= min_chars:
                    gone.update(range(a, b))
                seen.add(run)
        yield "\n".join(x for k, x in enumerate(lines) if k not in gone)


def test_whole_repeated_line_runs_go(spark):
    rng = random.Random(5)
    pool = [c * n for c in "abc" for n in (1, 10, 24, 45, 150)]
    three, seven = [c * 45 for c in "xyz"], [c * 24 for c in "hijklmn"]
    mixed = ["r" * 150, "s" * 150, "t" * 10, "u" * 10]
    texts = [[*three, "1"], ["2", *three], [*seven, "3"], ["4", *seven], [*mixed, "5"], ["6", *mixed]]
    texts += [rng.choices(pool, k=rng.randint(1, 12)) for _ in range(60)] + [["a"] * 130, ["b", *["a"] * 120]]
    rows = [(k, "\n".join(t)) for k, t in enumerate(texts)]
    got = line_runs.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), min_docs=1000).collect()
    want = dict(enumerate(_without_earlier_runs(texts, line_runs.MIN_CHARS)))
    assert [want[k] for k in (1, 3, 5)] == ["2", "4", "6"]
    assert {r["doc_id"]: r["text"] for r in got} == want


def test_short_lines_of_many_documents_go(spark):
    often, rare = "All rights reserved.", "See you soon."
    rows = [(k, f"{often}\ntext {k}" + f"\n{rare}" * (k < 19)) for k in range(20)]
    rows += [(30, "\n".join(["so"] * 25)), *[(31, "one row\nmany times")] * 25, (32, "one row")]
    got = line_runs.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(k, t if k in (0, 30, 31, 32) else t.removeprefix(f"{often}\n")) for k, t in rows]
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(want)


def test_a_common_line_is_a_share_of_all_documents(spark):
    often, word = "All rights reserved.", "The."
    rows = [(k, f"{often}\n{word}\ntext {k}" if k < 25 else f"text {k}") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    cut = {r["doc_id"]: r["text"] for r in line_runs.drop_repeated_lines(docs).collect()}
    assert cut == {k: t.removeprefix(f"{often}\n") if k else t for k, t in rows}
    assert {tuple(r[:2]) for r in line_runs.drop_repeated_lines(docs, min_share=0.3).collect()} == set(rows)


def test_documents_may_have_columns_of_any_name(spark):
    line = "a line that is long enough to go where it stands again " * 3
    names = ["id", "print", "stays", "n_removed", "row", "edited", "runs", "doc", "place", "high", "text_print", "starts"]
    rows = [(k, text, *[f"{n}{k}" for n in names])
            for k, text in enumerate([f"{line}\none two three", f"{line}\nfour five six", line, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"`{n}` string" for n in names))
    cut = line_runs.without_repeated_lines(docs)
    assert cut.columns == docs.columns
    want = {rows[0], (1, "four five six", *rows[1][2:]), rows[3], rows[4]}
    assert set(map(tuple, cut.collect())) == want
    kept = simhash.keep_one_per_group(cut)
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) == want - {rows[4]}


def test_fingerprints_bear_edits(docs, rows, empty):
    band = imatch.lexicon(docs, max_share=1.0)
    got = imatch.compare_with_edits(docs, band).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    texts = [t or "" for _, t in order]
    want = Counter((i, len(t), imatch.edit_text(t, after)) for (i, _), t, after in zip(order, texts, texts[1:] + texts[:1]))
    assert Counter(tuple(r[:3]) for r in got) == want
    long = [r for r in got if r["n_chars"] > 500]
    assert sum(r["near_edited"] for r in long) / len(long) > 0.5
    assert imatch.compare_with_edits(empty, imatch.lexicon(empty)).count() == 0


def test_toxic_texts_are_found_on_held_out_labels(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(200)]
    texts = [(k, " ".join(rng.choices(words, k=40) + ["grumblefoo"] * (k % 5 == 0))) for k in range(600)]
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(None, 1), (4, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train_severity(docs, labels)
    rated = {r["doc_id"]: r["toxic"] for r in toxicity.rate_severity(docs, model).collect()}
    assert rated == {**{k: k % 5 == 0 for k in range(600)}, 900: False}
    odd = [(None, texts[5][1]), (None, texts[6][1]), (7, texts[5][1]), (7, texts[7][1]), (None, None)]
    kept = toxicity.drop_toxic(spark.createDataFrame(odd, docs.schema), model).collect()
    assert Counter(map(tuple, kept)) == Counter([odd[1], odd[3], odd[4]])
    none = toxicity.train_severity(docs, labels.filter(F.lit(False)))
    assert toxicity.rate_severity(docs, none).filter("toxic").count() == 0
