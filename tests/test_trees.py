"""Trees of any depth, parent cycles included, against plain Python."""

import random

from pyspark.sql import functions as F

from ledgerlift.operators.hierarchy import nested_set, rows_above, rows_below
from ledgerlift.operators.joins import cascade_delete


def _forest(n: int, seed: int) -> dict[int, int | None]:
    """Random parents: trees, long chains, cycles and parents that do not exist."""
    rng = random.Random(seed)
    parents = {i: rng.choice([None, i - 1, i - 1, rng.randrange(max(i, 1)), rng.randrange(n), n + 5]) for i in range(n)}
    return {i: None if p == i or p == -1 else p for i, p in parents.items()}


def _walk(parents):
    children, places, clock = {}, {}, 0
    for i, p in sorted(parents.items()):
        children.setdefault(p, []).append(i)
    stack = [(i, False) for i in reversed(children.get(None, []))]
    while stack:
        i, out = stack.pop()
        places.setdefault(i, []).append(clock)
        clock += 1
        if not out:
            stack += [(i, True)] + [(c, False) for c in reversed(children.get(i, []))]
    return places


def test_positions_equal_a_walk(spark):
    for seed in range(3):
        parents = _forest(60, seed)
        df = spark.createDataFrame(list(parents.items()), "id long, parent long")
        want = _walk(parents)
        got = {r["id"]: [r["nleft"], r["nright"]] for r in nested_set(df).collect() if r["reachable"]}
        assert got == want


def test_a_chain_of_ten_thousand_rows(spark):
    n = 10_000
    chain = spark.range(n).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"))
    wrong = nested_set(chain).filter((F.col("nleft") != F.col("id")) | (F.col("nright") != 2 * n - 1 - F.col("id")) | ~F.col("reachable"))
    assert wrong.count() == 0


def test_rows_above_and_below_equal_a_search(spark):
    for seed in range(3):
        parents = _forest(50, seed)
        df = spark.createDataFrame(list(parents.items()), "id long, parent long")
        start = {3, 17, 40}
        above, below = set(start), set(start)
        for _ in parents:
            above |= {parents[i] for i in above if parents.get(i) in parents}
            below |= {i for i, p in parents.items() if p in below}
        ids = spark.createDataFrame([(i,) for i in start], "row_id long")
        assert {r[0] for r in rows_above(df, "id", "parent", ids).collect()} == above
        assert {r[0] for r in rows_below(df, "id", "parent", ids).collect()} == below


def test_cascade_follows_text_references_and_deep_trees(spark):
    tree = spark.range(300).select("id", F.when(F.col("id") % 100 > 0, F.col("id") - 1).alias("parent"))
    notes = spark.createDataFrame([(1, "node,150"), (2, "node,250"), (3, "leaf,150"), (4, None)], "id long, ref string")
    remaining, deleted = cascade_delete(
        {"tree": tree, "notes": notes}, {"tree": "id", "notes": "id"}, "tree", F.col("id").isin(140, 290),
        [("tree", "parent", "tree"), ("notes", "ref", "tree", "node")], protected=spark.createDataFrame([(290,)], "id long"))
    assert {tuple(r) for r in deleted.collect()} == {("tree", i) for i in range(140, 200)} | {("notes", 1)}
    assert remaining["tree"].count() == 240 and remaining["notes"].count() == 3
