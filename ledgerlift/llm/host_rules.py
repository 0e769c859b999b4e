"""Document quality from text rules and from the record of the host a text came from.

Each text is measured with built-in column functions only. A document that breaks a
base rule fails. Failures are then counted per host, each host's failure rate is
shrunk towards the corpus by a beta prior fitted to all hosts, and the documents of
hosts that still fail too often are dropped with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.8
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of the whole ``text`` (NULL counts as empty).

    Repeated three-word windows are found by sorting the window hashes of a text
    within its row, so a text costs n log n whatever it repeats.
    """
    text = F.coalesce("text", F.lit(""))
    body = F.btrim(text, F.lit(BLANKS))
    split = docs.select(
        *keep,
        F.when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, r"[\x20\x09-\x0D]+")).alias("words"),
        F.length(F.translate(text, BLANKS, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.size("words") - 2
    hashed = split.select(
        *keep, "word_chars", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(windows < 2, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.arrays_zip(F.slice("words", F.lit(1), windows).alias("a"),
                         F.slice("words", F.lit(2), windows).alias("b"),
                         F.slice("words", F.lit(3), windows).alias("c")),
            lambda w: F.xxhash64(w["a"], w["b"], w["c"]))).alias("hashes"))
    measures = [*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    ranked = hashed.select(*measures, F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ranked"))
    starts = ranked.select(*measures, F.sort_array(F.array_compact(F.transform(
        "ranked", lambda w, k: F.when(
            w["h"].eqNullSafe(F.get("ranked", k - 1)["h"]) | w["h"].eqNullSafe(F.get("ranked", k + 1)["h"]),
            w["i"])))).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - s, F.lit(3)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return starts.select(*measures, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def host_verdicts(measured: DataFrame, host: str = "source", failed: str = "base_failed",
                  max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``(host, n_docs, n_failed, failure_rate, host_failed)`` per host.

    The rate is the mean of the host's beta posterior. The prior's mean is the
    corpus failure rate; its weight follows from how much host rates vary beyond
    chance (moments of the beta-binomial), and is at least one document. Without such variation, or with a single
    host, every host gets the corpus rate.
    """
    hosts = measured.filter(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(failed).alias("n_failed"))
    n, k = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(n * n).alias("nn"),
                      F.sum(k * k / n).alias("kk"), F.count(F.lit(1)).alias("hosts")).first()
    mean = (total["k"] or 0.0) / total["n"] if total["n"] else 0.0
    chance = mean * (1 - mean)
    spread = (total["kk"] or 0.0) - (total["n"] or 0.0) * mean * mean
    freedom = total["hosts"] - 1
    room = (total["n"] - total["nn"] / total["n"] - freedom) * chance if total["n"] else 0.0
    share = min(1.0, (spread - chance * freedom) / room) if room > 0 else 0.0
    if share > 0:
        weight = max(1.0, (1 - share) / share)
        rate = (k + F.lit(weight * mean)) / (n + F.lit(weight))
    else:
        rate = F.lit(mean)
    return hosts.withColumn("failure_rate", rate).withColumn(
        "host_failed", F.col("failure_rate") > max_rate)


def judge_documents(docs: DataFrame, min_words: int = MIN_WORDS,
                    max_repeated_percent: int = MAX_REPEATED_PERCENT,
                    max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``) with its measures,
    ``base_failed``, the host's shrunk ``failure_rate`` and ``kept``.

    A NULL or blank text has no words and fails. A document without a host is judged
    by the base rules alone. Repeated rows each count.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    measured = text_measures(docs, ["doc_id", "source"]).withColumn(
        "base_failed", failed).checkpoint(eager=True)
    hosts = host_verdicts(measured, max_rate=max_host_rate).select("source", "failure_rate", "host_failed")
    return measured.join(hosts, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        "source", "failure_rate")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every row of the ``documents`` table."""
    return judge_documents(read_table(spark, root, "documents", ["doc_id", "text", "source"]))
