"""Removal of long byte strings that stand more than once in a corpus, by suffix arrays.

A string of ``length`` bytes is repeated if it starts at two places. Sorting every suffix of
a corpus is far too much work, so places are first grouped by content. In each window of
``length`` bytes the sub-string with the lowest hash is its anchor; equal windows have equal
anchors. Windows whose anchor occurs once are unique. Neighbouring windows with one anchor
form a segment; a segment that occurs twice as a whole is repeated throughout. Only
segments that share an anchor but differ, at the ends of repeated passages, need more:

* they are gathered by anchor into shards of bounded size, and each shard gets a suffix
  array by Larsson-Sadakane refinement and common prefixes by Kasai's algorithm;
* an anchor with too many different segments is spread over several shards. Their sorted
  windows are merged by binary search.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.session import ensure_checkpoint_dir
from ledgerlift.sources.tables import read_table

LENGTH = 200
ANCHOR = 48
BLOCK = 1 << 20
SHARD_BYTES = 1 << 20
SHARD_SEGMENTS = 8192
BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64 for every place of a block."""
    factors = np.full(BLOCK + 4096, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))
SEGMENTS = "doc bigint, print bigint, first bigint, last bigint, anchor bigint, whole bigint"


def anchored_segments(octets: np.ndarray, ends: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR
                      ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Segments of the texts in ``octets`` (bounded by ``ends``, which starts with 0):
    arrays of first and last window start, and of the anchor's hash, block by block."""
    span = length - anchor + 1
    inside = np.zeros(len(octets) + 1, np.int8)
    sizes = np.diff(ends)
    np.add.at(inside, ends[:-1][sizes >= length], 1)
    np.add.at(inside, (ends[1:] - length + 1)[sizes >= length], -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    text_starts = np.zeros(len(octets) + 1, bool)
    text_starts[ends] = True
    for low in range(0, max(0, len(octets) - length + 1), BLOCK):
        starts = min(BLOCK, len(octets) - length + 1 - low)
        part = octets[low:low + starts + length - 1].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[:len(part)], out=sums[1:])
        hashes = (sums[anchor:] - sums[:-anchor]) * _INVERSES[:len(part) - anchor + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        # Lowest hash of each run of ``span``, the leftmost of equals: its place is in the low bits.
        ranked = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, np.uint64)
        ranked[:len(hashes)] = (hashes & np.uint64(-(1 << 21) % (1 << 64))) | np.arange(len(hashes), dtype=np.uint64)
        rows = ranked.reshape(-1, span)
        to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        from_start = np.minimum.accumulate(rows, axis=1).reshape(-1)
        place = np.minimum(to_end[:starts], from_start[span - 1:span - 1 + starts]) & np.uint64((1 << 21) - 1)
        valid = inside[low:low + starts]
        new = np.ones(starts, bool)
        new[1:] = (place[1:] != place[:-1]) | text_starts[low + 1:low + starts] | (valid[1:] != valid[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], starts) - 1
        first, last = first[valid[first]], last[valid[first]]
        yield first + low, last + low, hashes[place[first].astype(np.int64)]


def _segments(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            text = batch.column(2)
            ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
            data = memoryview(text.buffers()[2] or b"")[ends[0]:ends[-1]]
            ends = ends - ends[0]
            ids = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)]
            for first, last, hashes in anchored_segments(np.frombuffer(data, np.uint8), ends, length, anchor):
                row = np.searchsorted(ends, first, "right") - 1
                whole = np.fromiter((digest(data[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())),
                                    np.uint64, len(first))
                yield pa.record_batch([
                    batch.column(0).take(pa.array(row)), pa.array(ids[1][row]), pa.array(first - ends[row]),
                    pa.array(last - ends[row]), pa.array(hashes.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["doc", "print", "first", "last", "anchor", "whole"])
    return in_small_batches(docs).select("doc", "print", "text").mapInArrow(run, SEGMENTS)


def suffix_array(octets: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``octets`` in lexicographic order.

    Larsson-Sadakane refinement: suffixes sorted by h bytes are ranked by the place of
    their group; only groups with several members are sorted on, by the rank h further.
    """
    size = len(octets)
    padded = np.concatenate([octets, np.zeros(8, np.uint8)])
    key = np.zeros(size, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + size]
    order = np.argsort(key, kind="stable")
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    heads = np.concatenate([[True], key[order[1:]] != key[order[:-1]]]) if size else np.empty(0, bool)
    places = np.arange(size)
    rank[order] = np.maximum.accumulate(np.where(heads, places, 0))
    reach = 8
    while True:
        lone = heads & np.append(heads[1:], True)
        places = np.flatnonzero(~lone)
        if not len(places):
            return order
        some = order[places]
        group, then = rank[some], rank[np.minimum(some + reach, size)]
        again = np.lexsort((then, group))
        order[places] = some[again]
        group, then = group[again], then[again]
        heads[places] = np.concatenate([[True], (group[1:] != group[:-1]) | (then[1:] != then[:-1])])
        rank[order[places]] = np.maximum.accumulate(np.where(heads[places], places, 0))
        reach *= 2


def common_prefixes(octets: np.ndarray, order: np.ndarray, begins: np.ndarray, counts: np.ndarray, most: int
                    ) -> np.ndarray:
    """Common prefix, up to ``most`` bytes, of each suffix in ``order`` with the one before.

    Kasai's algorithm: the next suffix of a text shares at least one byte less with its
    predecessor. All segments (``counts`` suffixes from ``begins`` on) advance together.
    """
    before = np.full(len(octets) + 1, -1, np.int64)
    before[order[1:]] = order[:-1]
    chosen = np.zeros(len(octets) + 1, bool)
    chosen[order] = True
    prefix = np.zeros(len(octets), np.int64)
    padded = np.concatenate([octets, np.zeros(1, np.uint8)])
    shared = np.zeros(len(begins), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = np.flatnonzero(counts > step)
        at = begins[live] + step
        other = before[at]
        come = before[at - 1] if step else np.full(len(at), -1)
        length = np.where((come >= 0) & chosen[come + 1], np.maximum(shared[live] - 1, 0), 0)
        grow = np.flatnonzero(other >= 0)
        while len(grow):
            ahead, behind = at[grow] + length[grow], other[grow] + length[grow]
            same = (length[grow] < most) & (np.maximum(ahead, behind) < len(octets))
            same &= padded[np.minimum(ahead, len(octets))] == padded[np.minimum(behind, len(octets))]
            grow = grow[same]
            length[grow] += 1
        length[other < 0] = 0
        shared[live] = length
        prefix[at] = length
    return prefix[order]


def repeated_windows(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window start of the segments, in order: its segment, and whether the
    window's bytes start at another place of the segments too."""
    sizes = np.array([len(s) for s in segments], np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    counts = sizes - length + 1
    octets = np.frombuffer(b"".join(segments), np.uint8)
    owner = np.repeat(np.arange(len(segments)), counts)
    starts = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    valid = np.zeros(len(octets), bool)
    valid[starts] = True
    order = suffix_array(octets)
    order = order[valid[order]]
    prefix = common_prefixes(octets, order, begins, counts, length)
    with_last = prefix >= length
    found = np.zeros(len(octets), bool)
    found[order] = with_last | np.append(with_last[1:], False)
    return owner, found[starts]


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true flags that stays within one owner."""
    edge = np.ones(len(flags) + 1, bool)
    edge[1:-1] = (flags[1:] != flags[:-1]) | (owner[1:] != owner[:-1])
    cuts = np.flatnonzero(edge)
    keep = flags[cuts[:-1]]
    return cuts[:-1][keep], cuts[1:][keep] - 1


PLACE = ["doc", "print"]
SPANS = "doc bigint, print bigint, first bigint, last bigint"
SHARD_ROWS = f"{SPANS}, anchor bigint, bucket int, windows binary, places binary"


def _same_place(left: DataFrame, right: DataFrame) -> F.Column:
    return left["doc"].eqNullSafe(right["doc"]) & (left["print"] == right["print"])


def _span_batch(spans: list[tuple]) -> dict[str, pa.Array]:
    return {name: pa.array(column, pa.int64()) for name, column in zip(
        [*PLACE, "first", "last"], list(zip(*spans)) or [[]] * 4)}


def _fetch_segments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Bytes of the ``wanted`` segments (arrays per document)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, print_, text, segments in zip(*(batch.column(k) for k in range(4))):
                octets, doc, print_ = text.as_buffer(), doc.as_py(), print_.as_py()
                for s in segments.as_py():
                    rows.append((s["anchor"], s["slice"], s["slices"], s["alone"], doc, print_, s["first"],
                                 octets[s["first"]:s["last"] + length].to_pybytes()))
                if len(rows) >= 4096:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
    names = ["anchor", "slice", "slices", "alone", "doc", "print", "first", "octets"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.join(wanted, _same_place(docs, wanted)).select(docs["doc"], docs["print"], "text", "segments").mapInArrow(
        run, "anchor bigint, slice int, slices int, alone boolean, doc bigint, print bigint, first bigint, octets binary")


def _search_shard(rows: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """Repeated windows of one shard as spans, and for anchors spread over several shards
    the sorted window hashes, cut by binary search into as many buckets as shards."""
    owner, found = repeated_windows([r[7] for r in rows], length)
    begin = np.concatenate([[0], np.flatnonzero(owner[1:] != owner[:-1]) + 1])
    spans = []
    for low, high in zip(*_runs(found, owner)):
        _, _, _, alone, doc, print_, first, _ = rows[owner[low]]
        if alone:
            spans.append((doc, print_, first + int(low - begin[owner[low]]), first + int(high - begin[owner[low]])))
    runs, digest = [], xxhash.xxh3_64_intdigest
    for anchor in {r[0] for r in rows if r[2] > 1}:
        windows, places, slices = [], [], 1
        for a, _, slices_, alone, doc, print_, first, octets in rows:
            if a == anchor:
                slices = slices_
                count = len(octets) - length + 1
                windows += [digest(octets[k:k + length]) for k in range(count)]
                places += [(doc if doc is not None else np.iinfo(np.int64).min, print_, first + k, alone)
                           for k in range(count)]
        order = np.argsort(np.array(windows, np.uint64))
        windows, places = np.array(windows, np.uint64)[order], np.array(places, np.int64)[order]
        bounds = np.array([(k << 64) // slices for k in range(1, slices)], np.uint64)
        cuts = [0, *np.searchsorted(windows, bounds), len(windows)]
        runs += [(anchor, k, windows[a:b].tobytes(), places[a:b].tobytes())
                 for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return spans, runs


def _search_shards(segments: DataFrame, length: int) -> DataFrame:
    """Fill shards with segments, whole anchor groups at a time, and search each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched(rows: list[tuple]) -> pa.RecordBatch:
            spans, runs = _search_shard(rows, length)
            columns = _span_batch(spans + [(None,) * 4] * len(runs))
            for name, kind, column in zip(["anchor", "bucket", "windows", "places"],
                                          [pa.int64(), pa.int32(), pa.binary(), pa.binary()],
                                          list(zip(*runs)) or [[]] * 4):
                columns[name] = pa.array([None] * len(spans) + list(column), kind)
            return pa.RecordBatch.from_pydict(columns)
        shard, held, group = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:2] != group and held >= SHARD_BYTES:
                    yield searched(shard)
                    shard, held = [], 0
                group = row[:2]
                shard.append(row)
                held += len(row[7])
        if shard:
            yield searched(shard)
    parts = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return segments.repartition(parts, "anchor", "slice").sortWithinPartitions("anchor", "slice").mapInArrow(run, SHARD_ROWS)


def _merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Windows of one bucket that other shards have too, found by binary search."""
    windows = [np.frombuffer(w, np.uint64) for w in runs["windows"]]
    places = np.concatenate([np.frombuffer(p, np.int64).reshape(-1, 4) for p in runs["places"]])
    merged = np.sort(np.concatenate(windows))
    times = np.concatenate([np.searchsorted(merged, w, "right") - np.searchsorted(merged, w, "left") for w in windows])
    found = places[(times > 1) & (places[:, 3] == 1)]
    table = pd.DataFrame({"doc": pd.array(found[:, 0], "Int64"), "print": found[:, 1], "first": found[:, 2],
                          "last": found[:, 2]})
    table.loc[found[:, 0] == np.iinfo(np.int64).min, "doc"] = pd.NA
    return table


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                   shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """``(doc, print, first, last)``: starts of windows of ``length`` bytes that stand
    elsewhere too, for ``docs`` with ``doc``, ``print`` (a hash of the text) and ``text``."""
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/segments-{uuid.uuid4().hex}"
    _segments(docs, length, anchor).write.option("compression", "zstd").parquet(f"{folder}/all")
    segments = spark.read.parquet(f"{folder}/all")
    again = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    segments.join(again, "anchor").write.option("compression", "zstd").parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    shared.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE, "first", "last")).alias("one")).write.option(
        "compression", "zstd").parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    throughout = shared.join(kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi").select(
        *PLACE, "first", "last")
    differing = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select(
        "anchor", F.ceil(F.col("kinds") / shard_segments).cast("int").alias("slices"))
    wanted = kinds.join(differing, "anchor").select("one.*", F.struct(
        "anchor", F.pmod(F.xxhash64("whole"), F.col("slices")).cast("int").alias("slice"), "slices",
        (F.col("n") == 1).alias("alone"), "one.first", "one.last").alias("segment")).groupBy(*PLACE).agg(
        F.collect_list("segment").alias("segments"))
    searched = _search_shards(_fetch_segments(docs, wanted, length), length).checkpoint(eager=True)
    merged = searched.filter("windows is not null").select("anchor", "bucket", "windows", "places").groupBy(
        "anchor", "bucket").applyInPandas(_merge_runs, SPANS)
    return throughout.unionAll(searched.filter("windows is null").select(*PLACE, "first", "last")).unionAll(merged)


def _cut(octets: bytes, firsts: list[int], lasts: list[int], length: int) -> tuple[bytes, int]:
    """``octets`` without the windows that start in the given ranges, and the number of gaps."""
    kept, at, gaps, end = [], 0, 0, -1
    for first, last in sorted(zip(firsts, lasts)):
        if first > end:
            kept.append(octets[at:first])
            gaps += 1
        end = max(end, last + length)
        at = end
    return b"".join([*kept, octets[at:]]), gaps


def _spans_by_text(keyed: DataFrame, length: int, anchor: int, shard_segments: int) -> DataFrame:
    return repeated_spans(keyed.select(*PLACE, F.coalesce("text", F.lit("")).alias("text")), length, anchor,
                          shard_segments).groupBy(*PLACE).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))


def cut_repeated_text(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                      shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row of ``docs``.

    ``kept`` is the text in UTF-8 without every byte covered by a string of ``length``
    bytes that also starts elsewhere, in the same or another row. Strings are judged on
    the input and never cross texts. A NULL text is empty; repeated rows are copies of
    each other and lose everything that is long enough.
    """
    placed = docs.select(F.col("doc_id").cast("bigint").alias("doc"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc", F.xxhash64("text").alias("print"), "text")
    spans = _spans_by_text(placed, length, anchor, shard_segments)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, firsts, lasts in zip(*batch.columns[1:]):
                octets = text.as_buffer().to_pybytes()
                kept, gaps = _cut(octets, firsts.as_py() or [], lasts.as_py() or [], length)
                rows.append((len(octets), len(octets) - len(kept), gaps, kept))
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [[]] * 4, [pa.int64()] * 3 + [pa.binary()]))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return placed.join(spans, _same_place(placed, spans), "left").select(
        placed["doc"], "text", "firsts", "lasts").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def drop_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``, and ``n_chars`` brought up to date
    where the table has it.

    Characters that a cut divides go whole. Texts without a repeated string stay as they
    are; documents of which only white space is left go.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("print"), "text")
    spans = _spans_by_text(keyed, length, ANCHOR, SHARD_SEGMENTS)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
        return pd.Series([t if f is None else _cut(t.encode(), f, e, length)[0].decode("utf-8", "ignore")
                          for t, f, e in zip(texts, firsts, lasts)], dtype=object)
    # Marked so that the filter below does not make Spark cut every text a second time.
    edited = keyed.join(spans, _same_place(keyed, spans), "left").select(
        "row", F.col("firsts").isNull().alias("whole"), cut.asNondeterministic()("text", "firsts", "lasts").alias("edited")).filter(
        F.col("whole") | F.col("edited").rlike(r"\S"))
    columns = {"text": F.col("edited"), "n_chars": F.length("edited").cast("bigint")}
    return edited.select(*[F.when(F.col("whole"), F.col("row")[c]).otherwise(columns[c]).alias(c) if c in columns
                           else F.col("row")[c].alias(c) for c in docs.columns])


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeated strings of 200 bytes."""
    return cut_repeated_text(read_table(spark, root, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
