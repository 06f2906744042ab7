"""Benchmark decontamination: short test items found inside long documents.

Containment is the share of an item's five-word shingles that a document has. A whole document's
MinHash signature says little about an item a thousand times shorter, so the search keeps all hashed
shingles of a document and sketches the items only. Items are partitioned by size; within a size
class each item is sketched by its smallest shingle hashes, as many as guarantee that a document
which contains enough of the item has one of them. Documents that share a hash with a sketch are
then compared with the item shingle by shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.llm.storage import join_side, saved, with_row_keys

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Lower-case words: runs of letters, marks and digits. Null and empty texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column, join, n: int) -> Column:
    """``join`` applied to each run of ``n`` words of ``text``; shorter texts have none.

    The words are bound as the one element of an array, so that they are split once for a text and
    not again for each shingle, wherever the optimizer moves this expression.
    """
    runs = F.transform(
        F.array(words(text)),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(0))), lambda first, i: join(first, *[F.get(w, i + k) for k in range(1, n)])
        ),
    )
    return runs[0]


def _hashed(text: str, n: int) -> Column:
    return _shingles(F.col(text), F.xxhash64, n)


def _exact(text: str, n: int) -> Column:
    return F.array_distinct(_shingles(F.col(text), lambda *w: F.concat_ws(" ", *w), n))


def item_sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT, n: int = SHINGLE_WORDS) -> DataFrame:
    """(item_id, hash) rows: the smallest hashes of each item's shingles of ``n`` words.

    A document with ``min_containment`` of an item's n shingles lacks at most (1 - min_containment) n
    of them, so one more than that must hit. The count is set per size class (a power of two), by
    its largest size.
    """
    hashes = items.select("item_id", F.array_sort(F.array_distinct(_hashed("text", n))).alias("hashes"))
    largest = F.pow(2, F.ceil(F.log2(F.greatest(F.size("hashes"), F.lit(1)))))
    # The small constant keeps a rounding error from taking away the last hash.
    length = (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    return hashes.select("item_id", F.explode_outer(F.slice("hashes", 1, length)).alias("hash")).dropna(subset="hash")


def contained_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, shared, shingles, containment.

    Reads doc_id and text, and item_id and text; other columns are ignored. An item under five words is
    one shingle of its own length. Empty and null texts contain nothing and are contained nowhere. Rows
    that share an id count as one text each; the pair's best containment is returned.
    """
    length = F.least(F.size(words(F.col("text"))), F.lit(SHINGLE_WORDS))
    items = saved(items.select("item_id", "text", length.alias("length")))
    # Mostly five alone, so documents are read once; never more than five numbers.
    lengths = [r.length for r in items.where("length > 0").select("length").distinct().collect()] or [SHINGLE_WORDS]
    found = [_contained(docs, items.where(F.col("length") == n), min_containment, n) for n in sorted(lengths)]
    best = reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max(F.struct("shared", "shingles")).alias("best"))
    return best.select("doc_id", "item_id", "best.*", (F.col("best.shared") / F.col("best.shingles")).alias("containment"))


def _contained(docs: DataFrame, items: DataFrame, min_containment: float, n: int) -> DataFrame:
    """doc_id, item_id, shared and shingles where documents have enough of an item's shingles of ``n`` words."""
    sketches = saved(item_sketches(items, min_containment, n))
    hits = (
        docs.select("doc_id", F.explode_outer(_hashed("text", n)).alias("hash"))
        .join(join_side(sketches), "hash")
        .select("doc_id", "item_id")
        .distinct()
    )
    hits = saved(hits).withColumnRenamed("doc_id", "hit_doc")
    pairs = saved(hits.join(items.select("item_id", _exact("text", n).alias("item")), "item_id"))
    return (
        docs.select("doc_id", "text")
        .join(pairs.hint("merge"), F.col("doc_id").eqNullSafe(F.col("hit_doc")))
        .select(
            "doc_id",
            "item_id",
            F.size(F.array_intersect("item", _exact("text", n))).alias("shared"),
            F.size("item").alias("shingles"),
        )
        .where(F.col("shared") >= min_containment * F.col("shingles") - 1e-9)
    )


def without_leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without those that contain a benchmark item; all other rows and columns stay.

    Items under five words remove nothing: a text has them by chance.
    """
    rows = with_row_keys(docs)
    items = items.where(F.size(words(F.col("text"))) >= SHINGLE_WORDS)
    found = contained_items(rows.select(F.col("_row").alias("doc_id"), "text"), items, min_containment)
    leaks = saved(found.select(F.col("doc_id").alias("leak")).distinct())
    return rows.join(leaks.hint("merge"), F.col("_row") == F.col("leak"), "left_anti").drop("_row")
