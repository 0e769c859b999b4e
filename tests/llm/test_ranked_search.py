"""Ranked search against the scores of all documents."""

import math
import random
from collections import Counter

from compare import assert_same
from conftest import data_root

from ledgerlift.llm import ranked_search


def _all_scores(docs, queries, k):
    texts = [(i, Counter(ranked_search.text_terms(t))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    n_docs, total = len(texts), sum(c.total() for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    terms = {}
    for item, text in queries:
        terms.setdefault(item, set()).update(ranked_search.text_terms(text))
    out = []
    for item, wanted in terms.items():
        scores = []
        for i, c in texts:
            m = 10 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if c[t])
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        out += [(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_results_equal_the_scores_of_all_documents(spark, monkeypatch):
    # Small shards, blocks and query blocks, so that every path is taken.
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 60)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé1", k=rng.randint(1, 4))) for _ in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 80)))) for i in range(700)]
    docs += [(900, docs[5][1]), (901, docs[5][1].upper()), (5, docs[5][1]), (None, docs[5][1]), (902, None), (903, "..."), (904, "")]
    queries = [(q, " ".join(rng.choices(words, k=12))) for q in range(12)] + [
        (20, docs[5][1]), (20, "more words"), (21, None), (22, "nothingofthekind"), (None, words[0])]
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                       spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted(map(tuple, got.collect()), key=str) == _all_scores(docs, queries, 7)


def test_query_matches_sql(spark):
    root = data_root("odd")
    assert_same(ranked_search.ranked_documents(spark, root), root, ranked_search.RANKED_DOCUMENTS_SQL)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.limit(0)).count() == 0
