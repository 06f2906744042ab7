"""SimHash near-duplicate groups by Golay-code fuzzy hashing.

A text's 64-bit fingerprint holds, for each bit, the majority over the hashes of its word shingles;
texts whose fingerprints differ in few bits are linked. To find links without comparing all pairs,
a fingerprint is cut into three segments. Three or fewer differing bits leave two segments with at
most one error each. Every 23-bit word lies within distance 3 of exactly one codeword of the binary
Golay code, and a word one bit away decodes to that codeword or to one of five more. So a
fingerprint is stored under one codeword per segment and looked up under all of them, for each pair
of segments, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sitetally.operators.components import connected_components
from sitetally.llm.storage import join_side, saved, with_row_keys

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
#: First bit and width of the segments, each within the 23 bits of a code word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CODE_BITS, CHECK_BITS = 23, 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011
#: Shingles hashed before their bits are counted; bounds the memory that a very long text takes.
CHUNK = 65_536


def fingerprint(text: str | None) -> int:
    """SimHash of a whole text as a signed 64-bit integer.

    A-Z are lower-cased, words are runs without ASCII white space, and shingles count as often as
    they occur. A shorter text is one shingle; null and empty texts give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(first[at : at + CHUNK], last[at : at + CHUNK], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint(t) for t in texts], dtype="int64")


@cache
def _remainders() -> np.ndarray:
    """Syndrome of each single bit of a code word: its remainder by the generator polynomial."""
    found, r = [], 1
    for _ in range(CODE_BITS):
        found.append(r)
        r <<= 1
        if r >> CHECK_BITS:
            r ^= GENERATOR
    return np.array(found)


@cache
def _error_patterns() -> np.ndarray:
    """For each syndrome, the errors that lead to codewords a lookup must try; the nearest comes first.

    Only words at distance 3 from their codeword have neighbours that decode elsewhere: to the five
    codewords at distance 4. Unused places hold -1.
    """
    patterns = np.full((1 << CHECK_BITS, 6), -1, np.int64)
    used = np.zeros(1 << CHECK_BITS, int)
    single = _remainders()
    for errors in range(5):
        for bits in combinations(range(CODE_BITS), errors):
            s = int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0
            if errors < 4 or patterns[s, 0].bit_count() == 3:
                patterns[s, used[s]] = sum(1 << b for b in bits)
                used[s] += 1
    return patterns


def codewords(words: np.ndarray) -> np.ndarray:
    """Golay codewords to try for each 23-bit word, one row per word; the first is its own, -1 is none."""
    single, patterns = _remainders(), _error_patterns()
    syndromes = np.zeros(len(words), np.int64)
    for bit in range(CODE_BITS):
        syndromes ^= np.where(words >> bit & 1, single[bit], 0)
    errors = patterns[syndromes]
    return np.where(errors >= 0, words[:, None] ^ errors, -1)


def _segment_codewords(prints: np.ndarray) -> list[np.ndarray]:
    return [codewords((prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]


def _keys(batches: Iterator[pd.DataFrame], tried: int) -> Iterator[pd.DataFrame]:
    """(key, print) rows for each pair of segments and each of the first ``tried`` codewords of both."""
    for b in batches:
        prints = b["print"].to_numpy(np.int64)
        code = _segment_codewords(prints)
        for n, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
            x, y = code[i][:, :tried, None], code[j][:, None, :tried]
            key = np.where((x >= 0) & (y >= 0), (n << 2 * CODE_BITS) + (x << CODE_BITS) + y, -1).reshape(len(prints), -1)
            row, place = np.nonzero(key >= 0)
            yield pd.DataFrame({"key": key[row, place], "print": prints[row]})


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in ``max_bits`` bits or fewer, a < b.

    ``prints`` has one column, print, without repeats. Pairs are found for up to three bits.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"three segments find up to {MAX_BITS} differing bits")
    stored = prints.mapInPandas(lambda b: _keys(b, 1), "key long, print long").withColumnRenamed("print", "b")
    asked = prints.mapInPandas(lambda b: _keys(b, 6), "key long, print long").withColumnRenamed("print", "a")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return asked.join(stored, "key").where(near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    The component is the smallest doc_id reachable over links of ``max_bits`` differing bits or
    fewer. Texts without words share the fingerprint zero. Equal fingerprints are one node, so copies
    cost one lookup however many there are. Null ids are only returned for a group without others.
    Other columns than doc_id and text are ignored.
    """
    marked = saved(docs.select("doc_id", fingerprints("text").alias("print")))
    classes = saved(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    found = connected_components(linked_fingerprints(classes.select("print"), max_bits))
    linked = classes.join(found.withColumnRenamed("node", "print"), "print")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    joined = saved(linked.join(least, "component").select(F.col("print").alias("linked"), "least"))
    merged = classes.join(join_side(joined), F.col("print") == F.col("linked"), "left").select(
        "print", F.coalesce("least", "first").alias("component_id")
    )
    return marked.join(merged, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group: one of the smallest id, and without an id only if no row has one."""
    rows = with_row_keys(docs)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "text"), max_bits)
    dropped = saved(groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id._row").alias("copy")))
    return rows.join(dropped.hint("merge"), F.col("_row") == F.col("copy"), "left_anti").drop("_row")
