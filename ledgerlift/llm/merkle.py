"""A hash tree over a dataset, and proofs that single documents belong to it.

Every row is a leaf. The leaves of a source, in the order of their ids, form a tree in which
each node is the hash of up to 16 consecutive ones below it. The tops of these trees,
in the order of the sources, form one more tree up to the root of the dataset.

Proofs are made for whole ranges of leaves at once. Such a range shares nearly all of its
inner nodes, so it needs few from outside: per level, only the rest of the runs at its two
ends. These are worked out first, looked up once, and all other nodes are derived from the
leaves at hand, where each leaf then gets a proof of its own.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes have up to 16 children; the bits of a position shift by this much per level.
BITS = 4
# Levels that a range of leaves always holds whole: it consists of blocks of 16^2 leaves.
WHOLE_LEVELS = 2
BLOCK = 1 << BITS * WHOLE_LEVELS
# A range begins with a block that starts in its 2,048 places, so it has at most 2,303 leaves.
RANGE = 2048
TOP = -1
# Before the names of columns that are only carried along.
KEPT = "kept_"
STEPS = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has a row per document with its place (``tree``, ``pos``) and ``range``;
    ``nodes`` the inner nodes from level ``WHOLE_LEVELS`` on, and all of the top tree, whose
    number is -1; ``root`` is None for an empty dataset."""
    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def leaf_hash(fields: Sequence[Column | str] = FIELDS) -> Column:
    """SHA-256 of the fields: each as ``-`` if NULL, else its length in bytes, ``:`` and its value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _level_up(nodes: DataFrame) -> DataFrame:
    """The nodes above ``(tree, n, pos, hash)``; ``n`` counts the nodes of the tree on the
    level. A tree that has come to a single node keeps it."""
    runs = nodes.groupBy("tree", "n", F.shiftright("pos", BITS).alias("pos")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "hash")))["hash"].alias("hashes"))
    return runs.select("tree", F.shiftright(F.col("n") + 15, BITS).alias("n"), "pos",
                       F.when(F.col("n") == 1, F.col("hashes")[0]).otherwise(
                           F.sha2(F.array_join("hashes", ""), 256)).alias("hash"))


def _levels(nodes: DataFrame, most: int, first: int) -> list[DataFrame]:
    """The levels of the highest tree, with ``most`` leaves, from level ``first`` to its top.
    Each is kept, so neither its use nor a lost executor repeats the levels below."""
    levels, level = [], 0
    while level < first or most > 1:
        if level >= first:
            levels.append(nodes := nodes.checkpoint(eager=True))
        nodes, most, level = _level_up(nodes), (most + 15) >> BITS, level + 1
    return [*levels, nodes.checkpoint(eager=True)]


def _numbered(levels: list[DataFrame], first: int) -> DataFrame:
    """One table of all levels, with their numbers."""
    return reduce(DataFrame.union, [nodes.select("tree", F.lit(level).alias("level"), "pos", "hash")
                                    for level, nodes in enumerate(levels, first)])


def build_manifest(docs: DataFrame, keep: Sequence[str] = ()) -> Manifest:
    """Hash every row of ``docs`` (columns ``FIELDS``) and build the tree above them.

    Rows without a source form the first tree, rows without an id come first in theirs.
    Rows that share an id are ordered by their hash; repeated rows are leaves of their own.
    ``keep`` names columns that the proofs carry along; other columns play no part.
    """
    hashed = docs.select(F.col("doc_id").cast("bigint"), "source", leaf_hash().alias("leaf"),
                         *[F.col(name).alias(KEPT + name) for name in keep]).checkpoint(eager=True)
    ranked = sequential_ids(hashed, ["source", "doc_id", "leaf"], start=0, id_col="rank")
    sources = ranked.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("first"))
    sources = sequential_ids(sources, ["first"], start=0, id_col="tree")
    trees, most = sources.agg(F.count(F.lit(1)), F.max("n")).first()
    block_start = F.col("first") + F.col("pos") - F.col("pos") % BLOCK
    leaves = (ranked.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("pos", F.col("rank") - F.col("first"))
              .select(*hashed.columns, "tree", "n", "pos", F.floor(block_start / RANGE).alias("range")).checkpoint(eager=True))
    inner = _levels(leaves.select("tree", "n", "pos", F.col("leaf").alias("hash")), most or 0, WHOLE_LEVELS)
    tops = inner[-1].select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(trees).cast("bigint").alias("n"),
                            F.col("tree").alias("pos"), "hash")
    upper = _levels(tops, trees, 0)
    root = upper[-1].first()
    return Manifest(leaves, _numbered(inner, WHOLE_LEVELS).union(_numbered(upper, 0)), trees, root and root["hash"])


def missing_nodes(manifest: Manifest) -> DataFrame:
    """``(range, tree, level, pos)`` of the fewest nodes that each range of leaves needs from
    outside to reach the root: on every level, the rest of the runs at its two ends."""
    spans = manifest.leaves.groupBy("range", "tree", "n").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"))
    tops = manifest.leaves.groupBy("range").agg(F.min("tree").alias("lo"), F.max("tree").alias("hi")).select(
        "range", F.lit(TOP).cast("bigint").alias("tree"), F.lit(manifest.trees).cast("bigint").alias("n"), "lo", "hi")
    levels = spans.union(tops).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(63 // BITS - 1))))
    on_level = levels.select(
        "range", "tree", "level", F.expr(f"shiftright(lo, {BITS} * level)").alias("lo"),
        F.expr(f"shiftright(hi, {BITS} * level)").alias("hi"),
        F.expr(f"shiftright(n - 1, {BITS} * level)").alias("last")).filter("last > 0")
    return on_level.select("range", "tree", "level", F.explode(F.expr(
        "filter(sequence(lo - lo % 16, least(hi - hi % 16 + 15, last)), p -> p < lo OR p > hi)")).alias("pos"))


def _climb(lo: int, hashes: list[str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[str, list[list[dict]]]:
    """Top of a tree of ``size`` leaves, of which ``hashes`` are those from ``lo`` on, and the
    proof of each up to there. ``fetched`` has the nodes from outside by level and place."""
    proofs: list[list[dict]] = [[] for _ in hashes]
    level, first = 0, lo
    while size > 1:
        above = []
        start = lo - lo % 16
        for run in range(start, lo + len(hashes), 16):
            members = [hashes[p - lo] if lo <= p < lo + len(hashes) else fetched[level, p]
                       for p in range(run, min(run + 16, size))]
            for p in range(max(run, lo), min(run + 16, lo + len(hashes))):
                step = {"left": "".join(members[:p - run]), "right": "".join(members[p - run + 1:])}
                low, high = p << BITS * level, (p + 1) << BITS * level
                for leaf in range(max(low, first), min(high, first + len(proofs))):
                    proofs[leaf - first].append(step)
            above.append(hashlib.sha256("".join(members).encode()).hexdigest())
        lo, hashes, size, level = lo >> BITS, above, (size + 15) >> BITS, level + 1
    return hashes[0], proofs


def _prove_range(leaves: pa.Table, outside: pa.Table, trees: int) -> pa.Table:
    """Proofs of one range of leaves, from them and the nodes looked up for them."""
    leaves = leaves.sort_by([("tree", "ascending"), ("pos", "ascending")])
    fetched: dict[int, dict[tuple[int, int], str]] = {}
    for node in outside["node"].to_pylist() if outside.num_rows else []:
        fetched.setdefault(node["tree"], {})[node["level"], node["pos"]] = node["hash"]
    spans: dict[int, tuple[int, int, list[str]]] = {}
    for tree, n, pos, leaf in zip(*(leaves[c].to_pylist() for c in ("tree", "n", "pos", "leaf"))):
        spans.setdefault(tree, (pos, n, []))[2].append(leaf)
    below = [_climb(lo, hashes, n, fetched.get(tree, {})) for tree, (lo, n, hashes) in spans.items()]
    _, above = _climb(min(spans), [top for top, _ in below], trees, fetched.get(TOP, {}))
    tops = [top for top, proofs in below for _ in proofs]
    proofs = [proof + rest for (_, own), rest in zip(below, above) for proof in own]
    step = pa.struct([("left", pa.string()), ("right", pa.string())])
    return leaves.drop(["tree", "n", "pos", "range"]).append_column("subroot", pa.array(tops, pa.string())).append_column(
        "proof", pa.array(proofs, pa.list_(step)))


def membership_proofs(manifest: Manifest) -> DataFrame:
    """Every leaf with the top of its source's tree, its ``proof`` and the columns kept.

    A proof lists, from the leaf's run up to the root's, the hashes before and after the
    node that is proven, each side joined to one text (see :func:`fold`).
    """
    # A column that the leaves have too would be missing on one side, so a node is one new column.
    outside = missing_nodes(manifest).join(manifest.nodes, ["tree", "level", "pos"]).select(
        "range", F.struct("tree", "level", "pos", "hash").alias("node")).checkpoint(eager=True)
    carried, trees = manifest.leaves.drop("tree", "n", "pos", "range"), manifest.trees

    def prove(leaves: pa.Table, outside: pa.Table) -> pa.Table:
        return _prove_range(leaves, outside, trees)
    schema = StructType([*carried.schema, StructField("subroot", StringType()), StructField("proof", STEPS)])
    proven = manifest.leaves.groupBy("range").cogroup(outside.groupBy("range")).applyInArrow(prove, schema)
    return proven.select([F.col(name).alias(name.removeprefix(KEPT)) for name in proven.columns])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; only the true leaf gives the dataset's."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def tampering_report(docs: DataFrame, altered: Column, text: Column) -> DataFrame:
    """Prove every document against the manifest of ``docs`` while the rows where ``altered``
    holds show up with ``text`` instead: these must fail, if that changes them."""
    claimed = F.when(altered, leaf_hash([*FIELDS[:-1], text])).otherwise(leaf_hash())
    manifest = build_manifest(docs.select(*FIELDS, claimed.alias("claimed")), keep=["claimed"])
    root = F.lit(manifest.root).cast("string")
    proof = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return membership_proofs(manifest).select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2(proof, 256).alias("proof_sha256"),
        fold(F.col("claimed"), F.col("proof")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the ``documents`` table, checked against a copy of it in which about every
    fifth text has lost its capital letters."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return tampering_report(read_table(spark, root, "documents", FIELDS),
                            F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered)
