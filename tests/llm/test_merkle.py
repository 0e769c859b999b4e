"""The dataset's hash tree and its proofs against plain Python."""

import hashlib

from pyspark.sql import functions as F

from ledgerlift.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _proof(levels, at):
    steps = []
    for nodes in levels[:-1]:
        run = at // 16 * 16
        steps.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
        at //= 16
    return steps


def _expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, _leaf(row)), row))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([key[2] for key, _ in sorted(sources[s], key=lambda p: p[0])]) for s in order}
    top = _levels([trees[s][-1][0] for s in order])
    return top[-1][0], sorted((s or "", leaf, trees[s][-1][0], _proof(trees[s], at) + _proof(top, number))
                              for number, s in enumerate(order) for at, leaf in enumerate(trees[s][0]))


def test_proofs_equal_plain_python(spark):
    rows = [(i, "hot", "en", i, f"Text {i} é", "x") for i in range(2600)]
    rows += [(i, f"s{i % 40}", None, None, None, "x") for i in range(60)]
    rows += [(None, None, "de", 1, "", "x"), (7, None, "de", 1, "A", "x"), (7, None, "de", 1, "A", "x"), (5, "é", "de", 1, "A", "x")]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    proofs = merkle.membership_proofs(manifest).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    root, want = _expected(rows)
    assert manifest.root == root and {r["folded"] for r in proofs} == {root}
    assert sorted((r["source"] or "", r["leaf"], r["subroot"], [tuple(s) for s in r["proof"]]) for r in proofs) == want


def test_only_changed_documents_fail(spark):
    rows = [(i, "a" if i % 3 else "b", "en", 4, "Text" if i % 2 else "text", "x") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    report = merkle.tampering_report(docs, F.col("doc_id") < 10, F.lower("text")).collect()
    assert {r["doc_id"] for r in report if not r["verified"]} == {1, 3, 5, 7, 9}


def test_one_document_and_none(spark):
    one = merkle.tampering_report(spark.createDataFrame([(1, "a", None, None, None, "x")], SCHEMA), F.lit(False), F.col("text")).first()
    assert one["verified"] and one["leaf"] == one["root"] == one["subroot"] and one["proof_sha256"] == _hash("")
    empty = merkle.build_manifest(spark.createDataFrame([], SCHEMA))
    assert empty.root is None and merkle.membership_proofs(empty).count() == 0
