"""Quality classifier over document statistics: random Fourier features, ridge regression, isotonic scores.

Random Fourier features approximate a Gaussian kernel, so a linear fit separates documents by
smooth regions of their statistics. Partitions sum their share of the normal equations, which are
small whatever the number of rows. An isotonic fit on labels that the regression hasn't seen turns
its output into scores between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.llm.storage import saved

#: Most labelled rows that a fit uses; beyond it the rows with the smallest hashes of their ids.
MAX_LABELS = 20_000
FEATURES = 384
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
REJECT_BELOW = 0.3
#: Tasks that sum the normal equations; each returns about a megabyte.
FIT_TASKS = 8

_GROUPS = [b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b" ", b"\n", b".,;:?", b"!", b"|", b"*#$%&", b"_-+=/\\<>{}[]()@~^\"'`"]


def _byte_groups() -> np.ndarray:
    groups = np.zeros((256, len(_GROUPS) + 1))
    for i, chars in enumerate(_GROUPS):
        groups[list(chars), i] = 1
    groups[128:, -1] = 1
    return groups


_BYTE_GROUPS = _byte_groups()


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text: shares of character groups, word and line lengths, repetition."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, w = max(len(data), 1), max(len(words), 1)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    marked = sum(line.count(b" | ") > 1 for line in lines)
    return np.concatenate(
        [
            np.sqrt(counts @ _BYTE_GROUPS / n),
            [
                np.log1p(len(words)),
                np.log1p(n / w),
                len(set(words)) / w,
                repeats / w,
                np.log1p(w / len(lines)),
                len(set(lines)) / len(lines),
                marked / len(lines),
            ],
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; it takes a few kilobytes and travels with the tasks that score."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = (statistics - self.mean) / self.scale
        return np.hstack([np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases)), z, np.ones((len(z), 1))])

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return np.interp(self.margin(np.vstack([text_statistics(t) for t in texts])), self.bounds, self.levels)


def _labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, label, statistics) of the labelled rows used for a fit."""
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELS)
    )

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["doc_id", "label"]].assign(statistics=[text_statistics(t) for t in b["text"]])

    # MAX_LABELS bounds the broadcast side.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return labelled.mapInPandas(describe, "doc_id bigint, label double, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents that ``labels`` (doc_id, quality) marks 1 or 0; other labels are left out.

    Reads doc_id and text of ``docs``. A quarter of the labelled rows is kept from the regression
    for the isotonic fit. Without both labels in the data there is nothing to learn, and every
    document scores 1.
    """
    spark = docs.sparkSession
    rows = saved(
        _labelled_statistics(docs, labels)
        .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)) == 0)
    )
    width = len(text_statistics(""))
    moments = rows.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if rows.select("label").distinct().count() < 2:
        empty = np.zeros(width)
        return QualityModel(empty, empty + 1, np.zeros((width, 1)), np.zeros(1), np.zeros(width + 2), np.zeros(1), np.ones(1))
    random = np.random.default_rng(20)
    model = QualityModel(
        mean=np.array([m[1] for m in moments]),
        scale=np.array([max(m[2], 1e-6) for m in moments]),
        frequencies=random.normal(size=(width, FEATURES)) / KERNEL_WIDTH,
        phases=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(0),
        bounds=np.zeros(0),
        levels=np.zeros(0),
    )

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = FEATURES + width + 1
        total, target, first = np.zeros((size, size)), np.zeros(size), None
        for b in batches:
            if len(b):
                first = b["doc_id"].iloc[0] if first is None else first
                x = model.features(np.vstack(b["statistics"]))
                total += x.T @ x
                target += x.T @ b["label"].to_numpy()
        if first is not None:
            yield pd.DataFrame({"first": [first], "total": [total.ravel()], "target": [target]})

    parts = rows.where("not calibrates").coalesce(FIT_TASKS)
    sums = parts.mapInPandas(partial_sums, "first bigint, total array<double>, target array<double>").toPandas()
    sums = sums.sort_values("first")
    target = np.sum([np.asarray(t) for t in sums["target"]], axis=0)
    total = np.sum([np.asarray(t) for t in sums["total"]], axis=0).reshape(len(target), -1)
    used = total[-1, -1]
    fitted = QualityModel(**{**vars(model), "weights": np.linalg.solve(total + RIDGE * used * np.eye(len(total)) / 100, target)})

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield pd.DataFrame({"label": b["label"], "margin": fitted.margin(np.vstack(b["statistics"]))})

    held = saved(rows.where("calibrates").mapInPandas(margins, "label double, margin double"))
    if held.isEmpty():
        return QualityModel(**{**vars(fitted), "bounds": np.array([0.0, 1.0]), "levels": np.array([0.0, 1.0])})
    curve = IsotonicRegression(featuresCol="margin", labelCol="label").fit(held)
    return QualityModel(**{**vars(fitted), "bounds": curve.boundaries.toArray(), "levels": curve.predictions.toArray()})


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; null and empty texts are scored too.

    A column named ``score`` in ``docs`` is replaced.
    """

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts), dtype="float64")

    return docs.withColumn("score", F.pandas_udf(scores, "double")("text"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
