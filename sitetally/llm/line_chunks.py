"""Line deduplication over repeated passages.

A passage is a run of neighbouring lines that has a minimum of words, however short its lines are. It
is repeated if the corpus has the whole run elsewhere. Every such run is covered by its shortest
passages, those that begin or end at each of its lines, so only these are hashed: a rolling hash over
the hashes of the lines gives all of them in one go. Passages are compared byte for byte, and all but
the first occurrence are removed. A single line counts as a passage once it is long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitetally.llm.storage import join_side, saved

#: Words that a passage of two or more lines needs, and one line alone. Blank lines and short headings
#: repeat everywhere and stay.
PAIR_WORDS = 10
LINE_WORDS = 50
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def rolling_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Spots and hashes of a text's shortest passages; a spot is the first line's number times 2^32 plus the number of lines.

    Passages don't begin or end inside a run of blank lines, which keeps their total length in
    proportion to the text.
    """
    lines = (text or "").split("\n")
    hashes = np.array([xxhash.xxh64_intdigest(line) for line in lines], np.uint64)
    words = np.array([len(line.split()) for line in lines])
    at, before, filled = np.arange(len(lines)), np.append(0, np.cumsum(words)), words > 0
    stop = np.maximum(np.searchsorted(before, before[:-1] + PAIR_WORDS), at + 2)
    start = np.minimum(np.searchsorted(before, before[1:] - PAIR_WORDS, "right") - 1, at - 1)
    onward = (stop <= len(lines)) & (filled | np.append(filled[1:], False))
    back = (start >= 0) & (filled | np.append(False, filled[:-1]))
    alone = words >= LINE_WORDS
    first = np.concatenate([at[onward], start[back], at[alone]])
    spots = np.unique((first << 32) + np.concatenate([stop[onward], at[back] + 1, at[alone] + 1]) - first)
    first, size = spots >> 32, spots & 0xFFFFFFFF
    powers, inverse = (np.cumprod(np.full(len(lines), x, np.uint64)) for x in (_BASE, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return spots, ((sums[first + size] - sums[first]) * inverse[first]).view(np.int64)


def _spots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        if len(b):
            found = [rolling_hashes(t) for t in b["text"]]
            rows = np.repeat(np.arange(len(b)), [len(keys) for _, keys in found])
            spots, keys = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame({"doc_id": b["doc_id"].to_numpy()[rows], "spot": spots, "key": keys})


def _lines(spot: int) -> slice:
    return slice(spot >> 32, (spot >> 32) + (spot & 0xFFFFFFFF))


def _found_in(text: str | None, spots) -> list[tuple[int, int]]:
    """The listed (spot, hash) pairs that ``text`` itself has; rows that share an id may differ."""
    if text is None or spots is None:
        return []
    here = set(zip(*(x.tolist() for x in rolling_hashes(text)), strict=True))
    return [(s["spot"], s["key"]) for s in spots if (s["spot"], s["key"]) in here]


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for text, spots in zip(b["text"], b["spots"], strict=True):
            found = _found_in(text, spots)
            if found:
                lines = text.split("\n")
                yield pd.DataFrame([(key, "\n".join(lines[_lines(s)])) for s, key in found], columns=["key", "passage"])


def _cut(text: str | None, spots) -> tuple[str | None, int]:
    """A text without the lines that the given spots cover, and the number of runs of lines taken out.

    Blank lines between two removed lines go with them.
    """
    found = _found_in(text, spots)
    if not found:
        return text, 0
    lines = text.split("\n")
    gone = np.zeros(len(lines), bool)
    for spot, _ in found:
        gone[_lines(spot)] = True
    removed = np.flatnonzero(gone)
    for a, b in zip(removed[:-1], removed[1:], strict=True):
        if b - a > 1 and not any(line.strip() for line in lines[a + 1 : b]):
            gone[a:b] = True
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return "\n".join(line for line, out in zip(lines, gone, strict=True) if not out), runs


@F.pandas_udf(StructType().add("text", "string").add("removed", "integer"))
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spots in batches:
        yield pd.DataFrame([_cut(*x) for x in zip(texts, spots, strict=True)], columns=["text", "removed"])


def _with_spots(docs: DataFrame, spots: DataFrame, how: str) -> DataFrame:
    """Documents with their spots as one list, which is no longer than its document.

    Both uses of this join shuffle the texts alike, so Spark shuffles them once.
    """
    listed = spots.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("spot", "key")).alias("spots"))
    return docs.select("doc_id", "text").join(listed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")), how)


def _unequal(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Hashes that stand for more than one text. Equal texts are combined before they are shuffled."""
    found = _with_spots(docs, repeated, "inner").select("text", "spots").mapInPandas(_passages, "key long, passage string")
    return found.distinct().groupBy("key").count().where("count > 1").select("key")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that an earlier place has too: doc_id, spot and key.

    The first place is in the document of the smallest id. The first occurrence of a line is never
    part of such a passage.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = saved(docs.select("doc_id", "text").mapInPandas(_spots, f"doc_id {id_type}, spot long, key long"))
    repeats = saved(hashed.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("owner")).where("n > 1").drop("n"))
    found = saved(hashed.join(join_side(repeats), "key"))
    own = F.col("doc_id").eqNullSafe(F.col("owner"))
    firsts = saved(found.where(own).groupBy("key").agg(F.min("spot").alias("first")))
    later = found.where(~own).select("doc_id", "spot", "key").unionByName(
        found.where(own).join(join_side(firsts), "key").where("spot > first").select("doc_id", "spot", "key")
    )
    return later.join(_unequal(docs, found), "key", "left_anti")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Each document without the passages that stand elsewhere first: doc_id, text, removed_chunks, n_chars.

    Reads doc_id and text and ignores other columns; each row gives one row. A null text stays null,
    and a text whose lines all repeat becomes ''. Rows that share a doc_id count as one document: what
    repeats in it is removed at the same lines of each row.
    """
    cut = _with_spots(docs, repeated_passages(docs), "left").withColumn("cut", _without("text", "spots"))
    return cut.select(
        "doc_id", F.col("cut.text").alias("text"), F.col("cut.removed").alias("removed_chunks")
    ).withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))
