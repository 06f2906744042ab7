"""Token-id output: one wavelet matrix per shard of the corpus.

A wavelet matrix keeps a sequence of ids as one bit-plane for each bit of an id. With counts of ones
along each plane it answers which id stands at a place, how often an id occurs before a place, and
where its occurrences are, without decoding the sequence. Shards are rows of a Parquet dataset, so
any store that Spark reaches can hold them; a shard covers a range of document ids.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sitetally.llm.storage import join_side
from sitetally.sinks.tables import new_table_path

END_ID = 2
#: A shard is closed at this many ids, so that a task's memory doesn't depend on its share of the corpus.
SHARD_IDS = 4_000_000
#: Pieces of text that a worker remembers with their ids, at about 150 bytes each.
CACHED_PIECES = 1_000_000
#: Characters of the longest piece that is remembered.
CACHED_LENGTH = 50
#: Characters from U+10000 on that can be letters or digits: all but the pictographs.
RARE = re.compile("[\U00010000-\U0001f2ff\U0001fb00-\U0010ffff]")
#: Bits between two stored counts of ones.
BLOCK = 512

SHARD = "part int, number int, doc_ids array<long>, ends array<long>, n_ids long, planes array<binary>, ones array<binary>"


class WaveletMatrix:
    """A sequence of ids as bit-planes, the highest bit first, with ranks along each plane."""

    def __init__(self, length: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.length, self.planes, self.ones = length, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        for bit in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            at = (ids >> ids.dtype.type(bit) & ids.dtype.type(1)).astype(bool)
            plane = np.packbits(at, bitorder="little")
            planes.append(plane)
            padded = np.pad(plane, (0, -len(plane) % (BLOCK // 8))).reshape(-1, BLOCK // 8)
            counts = np.bitwise_count(padded.view(np.uint64)).sum(axis=1)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4"))
            ids = np.concatenate([ids.compress(~at), ids.compress(at)])
        return cls(len(ids), planes, ones)

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        block = place // BLOCK
        part = self.planes[level][block * BLOCK // 8 : (place + 7) // 8]
        bits = np.unpackbits(part, bitorder="little")[: place - block * BLOCK]
        return int(self.ones[level][block]) + int(bits.sum())

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ones[level][-1])

    def access(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[place // 8]) >> place % 8 & 1
            before = self._rank(level, place)
            place = self._zeros(level) + before if one else place - before
            found = found << 1 | one
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand behind the last plane."""
        begin = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            low, high = self._rank(level, begin), self._rank(level, end)
            one = token >> len(self.planes) - 1 - level & 1
            begin, end = (self._zeros(level) + low, self._zeros(level) + high) if one else (begin - low, end - high)
        return begin, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before place ``end``, or in all."""
        begin, end = self._range(token, self.length if end is None else end)
        return end - begin

    def locate(self, token: int, n: int) -> int:
        """Place of occurrence ``n`` of ``token``, from 0."""
        low, high = 0, self.length
        if not 0 <= n < self.count(token):
            raise IndexError(f"token {token} has no occurrence {n}")
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > n else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for bit, plane in enumerate(reversed(self.planes)):
            at = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            before = np.empty_like(ids)
            zeros = self.length - int(np.count_nonzero(at))
            before[np.flatnonzero(~at)] = ids[:zeros]
            before[np.flatnonzero(at)] = ids[zeros:] | kind(1 << bit)
            ids = before
        return ids


def _piece_pattern(tokenizer: Tokenizer) -> str | None:
    """What a byte-level tokenizer encodes as one piece, or None if it cuts texts by rules of its own.

    Which characters are letters, digits or white space is asked of the tokenizer, as its version of
    Unicode can differ from Python's. Characters from U+10000 on are left out, see ``RARE``.
    """
    cutter = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(cutter, ByteLevel) or cutter.add_prefix_space or not cutter.use_regex:
        return None
    characters = [chr(i) for i in range(1 << 16) if not 0xD800 <= i < 0xE000]

    def joining(first: str) -> set[str]:
        """Characters that stay in one piece with ``first`` before them."""
        pieces = cutter.pre_tokenize_str("".join(f" {first}{x}" for x in characters))
        return {characters[start // 3] for _, (start, end) in pieces if end - start == 3}

    def ranges(found: set[str]) -> str:
        runs = groupby(enumerate(sorted(map(ord, found))), lambda x: x[1] - x[0])
        codes = [[code for _, code in run] for _, run in runs]
        return "".join(f"\\u{x[0]:04x}-\\u{x[-1]:04x}" for x in codes)

    letters, digits = joining("a"), joining("1")
    space = ranges(set(characters) - letters - digits - joining("!"))
    letter, digit = ranges(letters), ranges(digits)
    return (
        f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


class _Encoder(dict):
    """Remembers the ids of pieces, which the tokenizer encodes independently of each other.

    Words recur with other punctuation around them, so there are far fewer pieces than words. Byte-level
    tokenizers always start a new piece where white space follows other text. One that cuts texts by
    rules of its own has its words remembered instead, cut before a space unless more white space
    stands in front of it.
    """

    def __init__(self, definition: str, pieces: str | None):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pieces = pieces and re.compile(pieces)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        # The model reads bytes as characters: printable ones as they are, the others from U+0100 on.
        alphabet = ByteLevel.alphabet()
        others = iter(sorted(x for x in alphabet if ord(x) > 255))
        self.bytes = "".join(chr(x) if chr(x) in alphabet else next(others) for x in range(256))

    def __missing__(self, piece: str) -> bytes:
        if self.pieces:
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.bytes))
            ids = np.array([x.id for x in tokens], self.kind).tobytes()
        else:
            ids = self.encode(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def has_pieces_only(self, text: str) -> bool:
        """Whether the pattern of pieces holds for all of ``text``."""
        return not any(x in text for x in self.added) and (text.isascii() or not RARE.search(text))

    def encode_text(self, text: str) -> bytes:
        if self.pieces and self.has_pieces_only(text):
            return b"".join(map(self.__getitem__, self.pieces.findall(text)))
        words = re.split(r"(?<=\S)(?= )", text)
        if not self.pieces:
            return b"".join(map(self.__getitem__, words))
        return b"".join(self.encode_text(x) if self.has_pieces_only(x) else self.encode(x) for x in words)


@cache
def _encoder(definition: str, pieces: str | None) -> _Encoder:
    """One encoder for all tasks of a worker."""
    return _Encoder(definition, pieces)


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str | None = None, end_id: int = END_ID) -> str:
    """Encode every whole text, end each with ``end_id``, and write the shards; returns their path.

    Reads doc_id and text and ignores other columns. Documents follow their id, nulls first; rows that
    share an id follow their text. A null text is empty and has the end id only. ``tokenizer_file``
    defines a byte-level tokenizer and is read here; tasks need no access to it.
    """
    spark = docs.sparkSession
    path = path or new_table_path(spark, "token-shards")
    definition = Path(tokenizer_file).read_text()
    rules = spark.sparkContext.broadcast((definition, _piece_pattern(Tokenizer.from_str(definition))))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, number = _encoder(*rules.value), 0
        end = np.array([end_id], encoder.kind).tobytes()
        held: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def shard() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), encoder.kind))
            row = {
                "part": TaskContext.get().partitionId(),
                "number": number,
                "doc_ids": doc_ids,
                "ends": np.cumsum([len(x) // encoder.kind.itemsize for x in held]),
                "n_ids": matrix.length,
                "planes": [x.tobytes() for x in matrix.planes],
                "ones": [x.tobytes() for x in matrix.ones],
            }
            return pd.DataFrame([row])

        for b in batches:
            for doc_id, text in zip(b["doc_id"].astype(object), b["text"], strict=True):
                held.append(encoder.encode_text(text or "") + end)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(held[-1]) // encoder.kind.itemsize
                if size >= SHARD_IDS:
                    yield shard()
                    held, doc_ids, size, number = [], [], 0, number + 1
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, SHARD).write.option("compression", "zstd").parquet(path)
    return path


def read_token_shards(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from a table of shards.

    ``start`` counts the ids of all documents before it, and the checksum is over its ids as unsigned
    little-endian 32-bit integers.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples():
                planes = [np.frombuffer(x, np.uint8) for x in row.planes]
                ids = WaveletMatrix(row.n_ids, planes, []).decode().astype("<u4")
                ends = np.asarray(row.ends)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame(
                    {
                        "part": row.part,
                        "number": row.number,
                        "doc_id": pd.array(row.doc_ids, "Int64"),
                        "within": starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)],
                    }
                )

    read = shards.select("part", "number", "doc_ids", "ends", "n_ids", "planes").mapInPandas(
        describe, "part int, number int, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    return read.join(join_side(offsets), ["part", "number"]).select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenized_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the shards of ``docs`` and describe every document as read back from them."""
    return read_token_shards(docs.sparkSession.read.schema(SHARD).parquet(write_token_shards(docs, tokenizer_file)))
