"""Toxicity grades by cumulative-link (proportional odds) regression on sparse text features.

Features are the words of a text and the beginnings of its longer words, so that inflected
forms share evidence. One weight vector serves every threshold between adjacent grades:
P(grade > k) = sigmoid(weights . features - threshold k). The expected severity of a text
is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.sources.tables import read_table

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
MAX_LABELLED = 20_000
MAX_FEATURES = 2_000
MIN_TOXIC_TEXTS = 8
MIN_LIFT = 4.0


def text_features(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, and the beginnings of longer words with a ``*``."""
    words = set(WORD.findall((text or "").lower()))
    for size in PREFIXES:
        words |= {w[:size] + "*" for w in words if len(w) > size and w[-1] != "*"}
    return words


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by feature and increasing ``thresholds`` between the grades."""
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, features: set[str]) -> np.ndarray:
        """Probability that the grade is above each threshold."""
        score = sum(self.weights[f] for f in features & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                        penalty: float = 0.03, steps: int = 600, rate: float = 0.1
                        ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from the non-zero positions of a 0/1 design matrix.

    Minimises the negative log-likelihood of the observed grades with an L2 penalty on
    the weights, by Adam steps. Thresholds are kept in order by fitting their gaps.
    """
    n_cuts = int(grades.max(initial=1))
    shares = np.array([(grades > k).mean() for k in range(n_cuts)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(shares / (1 - shares))
    params = np.concatenate([np.zeros(n_features), start[:1], np.log(np.diff(start).clip(1e-2))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    above, below = grades > 0, grades < n_cuts
    index = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = params[:n_features], np.exp(params[n_features + 1:])
        cuts = params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns], len(grades))
        higher = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        upper = np.where(above, higher[index, np.maximum(grades - 1, 0)], 1.0)
        lower = np.where(below, higher[index, np.minimum(grades, n_cuts - 1)], 0.0)
        likely = np.maximum(upper - lower, 1e-9)
        by_upper, by_lower = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        by_cut = (np.bincount((grades - 1)[above], by_upper[above], n_cuts)
                  - np.bincount(grades[below], by_lower[below], n_cuts))
        slope = np.concatenate([
            np.bincount(columns, (by_lower - by_upper)[rows], n_features) + penalty * weights,
            [by_cut.sum()], by_cut[::-1].cumsum()[::-1][1:] * gaps]) / len(grades)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(params[n_features + 1:]))])


def _features_of(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(1), pa.array(
                [sorted(text_features(t.as_py())) for t in batch.column(0)], pa.list_(pa.string()))],
                names=["toxic", "features"])
    return in_small_batches(texts).select("text", "toxic").mapInArrow(run, "toxic boolean, features array<string>")


def train_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                   max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit a three-grade model from texts labelled toxic or not.

    At most ``max_labelled`` labelled documents are used, picked by a hash of their id,
    so the model's cost does not grow with the corpus. Features are those found in
    toxic texts at over ``MIN_LIFT`` times their usual rate. Labels say only whether a
    text is toxic, so toxic texts are graded by how many such features they use: the
    half with more of them is grade 2, the rest grade 1. Labels without an id or value
    are ignored and a document with several labels is toxic if one says so. Without a
    toxic example no text is rated toxic.
    """
    picked = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg((F.max("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    examples = _features_of(known).checkpoint(eager=True)
    size = examples.agg(F.count(F.lit(1)).alias("n"), F.count_if("toxic").alias("toxic")).first()
    if not size["toxic"] or size["toxic"] == size["n"]:
        return SeverityModel({}, (50.0, 50.0))
    lift = ((F.col("t") + 0.5) / size["toxic"]) / ((F.col("c") + 0.5) / (size["n"] - size["toxic"]))
    chosen = (examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))
              .filter((F.col("t") >= min(MIN_TOXIC_TEXTS, max(1, size["toxic"] // 20))) & (lift > MIN_LIFT))
              .orderBy((F.col("t") * F.log(lift)).desc(), "feature").limit(max_features))
    names = [row["feature"] for row in chosen.select("feature").collect()]
    column = {name: k for k, name in enumerate(names)}

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[column[f] for f in features if f in column] for features in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "at"])
    design = examples.mapInArrow(positions, "toxic boolean, at array<int>").toArrow()
    toxic = design.column("toxic").to_numpy()
    at = design.column("at").combine_chunks()
    counts = np.diff(at.offsets.to_numpy())
    many = counts > np.median(counts[toxic])
    weights, cuts = fit_cumulative_link(
        np.repeat(np.arange(len(toxic)), counts), at.values.to_numpy(), toxic * (1 + many), len(names))
    return SeverityModel(dict(zip(names, weights.tolist())), tuple(cuts.tolist()))


def _chances(texts: Iterable[str | None], model: SeverityModel) -> np.ndarray:
    """Probability that the grade of each text is above each threshold, a row per text."""
    starts, above = {f[:-1] for f in model.weights if f[-1] == "*"}, []
    for text in texts:
        words = set(WORD.findall((text or "").lower()))
        found = words & model.weights.keys()
        for size in PREFIXES:
            found |= {s + "*" for s in {w[:size] for w in words if len(w) > size} & starts}
        above.append(model.above(found))
    return np.array(above).reshape(len(above), len(model.thresholds))


def rate_severity(docs: DataFrame, model: SeverityModel, limit: float = 0.5) -> DataFrame:
    """``(doc_id, severity, grade, toxic)`` per row of ``docs``.

    ``severity`` is the expected grade of the whole text, ``grade`` the number of
    thresholds it is more likely than not to exceed, and ``toxic`` whether the chance of
    a grade above 0 is over ``limit``. A NULL or empty text has no evidence against it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = _chances((text.as_py() for text in batch.column(1)), model)
            yield pa.record_batch([
                batch.column(0), pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1)),
                pa.array(above[:, 0] > limit)], names=["doc_id", "severity", "grade", "toxic"])
    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, severity double, grade bigint, toxic boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Rate every row of ``documents`` with a model fitted to the ``labels`` table."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return rate_severity(docs, train_severity(docs, read_table(spark, root, "labels", ["doc_id", "toxic"])))


def drop_toxic(docs: DataFrame, model: SeverityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text the model rates toxic, whatever their ids."""
    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series(_chances(texts, model)[:, 0] > limit)
    return in_small_batches(docs).filter(~toxic("text"))
