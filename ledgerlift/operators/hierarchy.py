"""Trees stored as ``(id, parent)`` adjacency: paths, nested sets, cycles, history repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.ids import sequential_ids

# Forests of up to this many levels are numbered level by level.
SHALLOW = 12


def _jumps(df: DataFrame, id_col: str, parent_col: str, marked: DataFrame) -> DataFrame:
    """``(id, up, marked)``: every row with its parent and whether ``marked`` (column ``row_id``) lists it."""
    marks = marked.select(F.col("row_id").alias("id"), F.lit(True).alias("m")).distinct()
    rows = df.groupBy(F.col(id_col).alias("id")).agg(F.min(parent_col).alias("up"))
    return rows.join(marks, "id", "left").select("id", "up", F.col("m").isNotNull().alias("marked")).checkpoint(eager=True)


def _spread(rows: DataFrame, upwards: bool) -> DataFrame:
    """Ids of the marked rows and of all above (``upwards``) or below them.

    Round k passes marks on over 2^k levels, so a chain of 10,000 rows takes 14 rounds. A
    round that marks nothing new ends it, on parent cycles too: were there a row to reach from
    further away, this round would have reached one on the way to it.
    """
    before = rows.filter("marked").count()
    while True:
        far = rows.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("marked").alias("_marked"))
        stepped = rows.join(far, F.col("up") == F.col("_id"), "left")
        if upwards:
            named = rows.filter("marked AND up IS NOT NULL").select(F.col("up").alias("_named")).distinct()
            stepped = stepped.join(named, F.col("id") == F.col("_named"), "left")
            marked = F.col("marked") | F.col("_named").isNotNull()
        else:
            marked = F.col("marked") | F.coalesce("_marked", F.lit(False))
        rows = stepped.select("id", F.col("_up").alias("up"), marked.alias("marked")).checkpoint(eager=True)
        after = rows.filter("marked").count()
        if after == before:
            return rows.filter("marked").select(F.col("id").alias("row_id"))
        before = after


def rows_below(df: DataFrame, id_col: str, parent_col: str, ids: DataFrame) -> DataFrame:
    """``ids`` (column ``row_id``) found in ``df`` and all rows below them, at any depth."""
    return _spread(_jumps(df, id_col, parent_col, ids), upwards=False)


def rows_above(df: DataFrame, id_col: str, parent_col: str, ids: DataFrame) -> DataFrame:
    """``ids`` (column ``row_id``) found in ``df`` and all rows above them, at any depth."""
    return _spread(_jumps(df, id_col, parent_col, ids), upwards=True)


def _tour(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """The walk around a forest: every row is entered, then its children in the order of
    their ids are walked around, then it is left. ``(id, out, next_id, next_out)``, where ``out``
    tells leaving from entering; the last step has no next one.

    Next siblings are neighbours in one numbering of all rows, so the children of one parent,
    however many, are never gathered in one task.
    """
    nodes = df.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(parent_col).alias("parent"))
    placed = sequential_ids(nodes, [F.col("parent").asc_nulls_first(), F.col("id")], start=0, id_col="at")
    after = placed.select(F.col("id").alias("sibling"), F.col("parent").alias("_parent"), (F.col("at") - 1).alias("at"))
    first = placed.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.min("id").alias("child"))
    rows = placed.join(after, "at", "left").join(first, "id", "left").select(
        "id", "parent", "child", F.when(F.col("parent").eqNullSafe(F.col("_parent")), F.col("sibling")).alias("sibling"))
    entering = F.struct(F.lit(False).alias("out"), F.coalesce("child", "id").alias("next_id"),
                        F.col("child").isNull().alias("next_out"))
    leaving = F.struct(F.lit(True).alias("out"), F.coalesce("sibling", "parent").alias("next_id"),
                       F.col("sibling").isNull().alias("next_out"))
    return rows.select("id", F.explode(F.array(entering, leaving)).alias("step")).select("id", "step.*")


def _toured(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(id, nleft, nright)`` of a forest of any depth.

    The two positions of a row are the places where the walk around the forest enters and
    leaves it. Each step finds its distance from the end by pointer jumping: every round
    doubles how far it sees, so a chain of 10,000 rows takes 15 rounds, and one in which no
    step newly sees the end is the last. Steps that do not lead there belong to rows on or
    under a cycle or a missing parent.
    """
    steps = _tour(df, id_col, parent_col).withColumn("left", F.when(F.col("next_id").isNull(), 0).otherwise(1).cast("bigint"))
    steps = steps.checkpoint(eager=True)
    before, unfinished = 0, steps.filter("next_id IS NOT NULL").count()
    while unfinished != before:
        ahead = steps.select(F.col("id").alias("next_id"), F.col("out").alias("next_out"), F.col("next_id").alias("_id"),
                             F.col("next_out").alias("_out"), F.col("left").alias("_left"))
        # A step whose next one is missing stays where it is and never counts as finished.
        steps = steps.join(ahead, ["next_id", "next_out"], "left").select(
            "id", "out", F.when(F.col("_left").isNull(), F.col("next_id")).otherwise(F.col("_id")).alias("next_id"),
            F.when(F.col("_left").isNull(), F.col("next_out")).otherwise(F.col("_out")).alias("next_out"),
            (F.col("left") + F.coalesce("_left", F.lit(0))).alias("left")).checkpoint(eager=True)
        before, unfinished = unfinished, steps.filter("next_id IS NOT NULL").count()
    done = steps.filter(F.col("next_id").isNull())
    length = done.count()
    return done.groupBy("id").agg(*[F.max(F.when(F.col("out") == out, length - 1 - F.col("left"))).alias(name)
                                    for name, out in (("nleft", False), ("nright", True))])


def _walked(df: DataFrame, id_col: str, parent_col: str) -> DataFrame | None:
    """``(id, nleft, nright)`` of a forest of at most ``SHALLOW`` levels, else None.

    The forest is walked one level per round, each kept as soon as it is computed. A row's path
    from its root gives its rank and its depth, all paths together the number of rows below it.
    """
    nodes = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).checkpoint(eager=True)
    levels = [nodes.filter("parent IS NULL").select("id", F.array("id").alias("path")).checkpoint(eager=True)]
    while not levels[-1].isEmpty():
        if len(levels) > SHALLOW:
            return None
        above = levels[-1].select(F.col("id").alias("parent"), "path")
        levels.append(nodes.join(above, "parent").select("id", F.concat("path", F.array("id")).alias("path")).checkpoint(eager=True))
    paths = reduce(DataFrame.union, levels)
    sizes = paths.select(F.explode("path").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    left = 2 * F.col("pre") - F.size("path") + 1
    return sequential_ids(paths, ["path"], start=0, id_col="pre").join(sizes, "id").select(
        "id", left.alias("nleft"), (left + 2 * F.col("size") - 1).alias("nright"))


def nested_set(df: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """Depth-first ``nleft``/``nright`` numbering of a forest, roots and siblings by id.

    Rows on or under a parent cycle or a missing parent get NULL positions and ``reachable``
    FALSE. Forests of few levels, as charts of accounts are, take a round per level; deeper
    ones take a number of rounds that grows with the logarithm of their size.
    """
    places = _walked(df, id_col, parent_col)
    if places is None:
        places = _toured(df, id_col, parent_col)
    return df.select(F.col(id_col).alias("id")).join(places, "id", "left").select(
        F.col("id").alias(id_col), F.col("nleft").cast("bigint"), F.col("nright").cast("bigint"), F.col("nleft").isNotNull().alias("reachable"))


def cycle_members(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Ids on a parent cycle: rows with no child are pruned until none is left to prune.

    Every row of a tree (or of a branch hanging under a cycle) is eventually a
    leaf and pruned; rows on a cycle always keep a child and remain. Each round
    is checkpointed, so its count and the next round read it directly.
    """
    live = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")) \
        .checkpoint(eager=True)
    size = live.count()
    while True:
        named = live.select(F.col("parent").alias("id")).filter(F.col("id").isNotNull()).distinct()
        nxt = live.join(named, "id", "left_semi").checkpoint(eager=True)
        n = nxt.count()
        live = nxt
        if n == size:
            break
        size = n
    return live.select(F.col("id").alias(id_col))


def leaves(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Rows no row names as parent."""
    parents = df.select(F.col(parent_col).alias(id_col)).filter(F.col(id_col).isNotNull()).distinct()
    return df.join(parents, id_col, "left_anti")
