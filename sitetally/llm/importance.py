"""Importance resampling: draws the documents of a corpus that read most like a target text collection.

A document's features are its words and pairs of neighbouring words, hashed into buckets. Each bucket
gains or loses by how much more often the target has it than the corpus, and a document weighs the mean
gain of its features. Random noise that depends on the document's id alone turns the best weights into
a draw without replacement. The draw is cut where exact counts say so: the score of the last document is
found by bisection over the stored scores, and so is its place among documents of the same score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.llm.storage import free_name, saved
from sitetally.sinks.tables import new_table_path

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Share of the other documents that is drawn.
PERCENT = 25
SEED = 7
#: Gains and noise count in thousandths.
UNIT = 1000

#: Bytes of words as they are compared: digits, small letters and everything beyond ASCII; the rest parts words.
_WORD_BYTES = bytes(b if chr(b).isdigit() or b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Columns that order documents for the draw, the first ones drawn first. No two rows are equal in all.
_ORDER = ("behind", "id_order", "row")


def feature_buckets(text: str | None) -> np.ndarray:
    """Bucket of each word of a whole text, then of each pair of neighbouring words; null has none."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    ones = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], ones)
    return np.fromiter(chain(ones, pairs), np.int64, max(2 * len(words) - 1, 0)) % BUCKETS


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts of ``docs`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for text in b["text"]:
                total += np.bincount(feature_buckets(text), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share of the target over its share of the corpus, one added to each count."""
    of_corpus, of_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    shares = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(UNIT * math.log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in shares])


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise that the seed and the id fix."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_features, weight and score of each row of ``docs``, and its columns named in ``keep``."""

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [(len(b), int(gains[b].sum()) // max(len(b), 1)) for b in map(feature_buckets, texts)]
            yield pd.DataFrame(found, columns=["n_features", "weight"], dtype="int64")

    weighed = docs.select("doc_id", *keep, F.pandas_udf(weigh, "n_features long, weight long")("text").alias("found"))
    return weighed.select(
        "doc_id", *keep, "found.n_features", "found.weight", (F.col("found.weight") + _noise(F.col("doc_id"), seed)).alias("score")
    )


def _smallest(rows: DataFrame, column: str, n: int) -> int:
    """The n-th smallest value of an integer column: every bisection step counts ``rows`` once.

    A step also finds the values next to its middle, so gaps between values cost no steps.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        below = F.col(column) <= (low + high) // 2
        up_to, last_below, first_above = rows.agg(
            F.count_if(below), F.max(F.when(below, F.col(column))), F.min(F.when(~below, F.col(column)))
        ).first()
        low, high = (low, last_below) if up_to >= n else (first_above, high)
    return low


def _last_drawn(rows: DataFrame, n: int) -> list[int]:
    """What the n-th row by ``_ORDER`` holds in these columns."""
    last = []
    for column in _ORDER:
        last.append(_smallest(rows, column, n))
        n -= rows.where(F.col(column) < last[-1]).count()
        rows = rows.where(F.col(column) == last[-1])
    return last


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by ``_ORDER``, from 1: sorted in ranges, whose sizes are added up."""
    sorted_rows = rows.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    placed = saved(sorted_rows.withColumn("place", F.monotonically_increasing_id()))
    # A monotonic id holds the partition above its lowest 33 bits, and the place in it below.
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    # One row for each range.
    starts = F.broadcast(sizes.select("part", before.alias("before")))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, part == F.col("part")).select(*rows.columns, rank.alias("rank"))


def rank_documents(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, keep: tuple[str, ...] = ()
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``; rows that aren't drawn have no rank.

    Reads doc_id and text of ``docs`` and text of ``target``, and ignores columns not named in ``keep``.
    Null and empty texts have no features, weigh 0 and are never drawn. Of equal scores the smaller
    doc_id is drawn first, and a missing one last. Rows that share an id are drawn one by one.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    path = new_table_path(docs.sparkSession, "importance-scores")
    order = {"behind": -F.col("score"), "id_order": F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long"), "row": F.monotonically_increasing_id()}
    score_documents(docs, gains, seed, keep).withColumns(order).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    columns = ("doc_id", *keep, "n_features", "weight", "score")
    # A text of n words has n words and n - 1 pairs.
    may_go = F.col("n_features") >= max(2 * min_words - 1, 1)
    n = scored.where(may_go).count() * percent // 100
    if not n:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = F.struct(*[F.lit(v).cast("long") for v in _last_drawn(scored.where(may_go), n)])
    drawn = may_go & (F.struct(*_ORDER) <= last)
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.where(drawn)).unionByName(others).select(*columns, "rank")


def drawn_documents(docs: DataFrame, target: DataFrame, **draw) -> DataFrame:
    """The rows of ``docs`` that ``rank_documents`` draws, with all their columns and in no order."""
    key = free_name(docs, "row_key")
    path = new_table_path(docs.sparkSession, "keyed-rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    ranks = rank_documents(rows, target, keep=(key,), **draw)
    return rows.join(ranks.where("rank is not null").select(key), key, "left_semi").drop(key)
