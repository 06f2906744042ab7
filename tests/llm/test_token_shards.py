import zlib

import numpy as np
import pytest
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from sitetally.llm import token_shards
from sitetally.llm.jobs import tokenizer_file

TEXTS = ["", None, "  a", "a  b \n c\n", "x\0 y", " <|endoftext|> z ", "a\t b", "é  \r\n  ü ", "word " * 50_000, "same", "same"]


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(0).integers(0, 37, 5000).astype(np.uint16)
    matrix = token_shards.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    assert all(matrix.access(i) == ids[i] for i in range(0, 5000, 97))
    assert all(matrix.count(t, e) == (ids[:e] == t).sum() for t in (0, 5, 36, 40, 99) for e in (0, 1, 511, 512, 513, 5000))
    assert all(matrix.locate(t, n) == np.flatnonzero(ids == t)[n] for t in (0, 7, 36) for n in (0, 1, 50))
    with pytest.raises(IndexError):
        matrix.locate(99, 0)


def test_round_trip(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = spark.createDataFrame([(100 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int")
    got = {x.doc_id: x for x in token_shards.tokenized_documents(docs, tokenizer_file()).collect()}
    start = 0
    for i, text in sorted((100 - i, t) for i, t in enumerate(TEXTS)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_shards.END_ID]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_shards.tokenized_documents(docs.limit(0), tokenizer_file()).isEmpty()


def encoder_of(tokenizer):
    return token_shards._Encoder(tokenizer.to_str(), token_shards._piece_pattern(tokenizer))


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()


def test_words_share_the_ids_of_their_pieces():
    encoder = encoder_of(Tokenizer.from_file(tokenizer_file()))
    encoder.encode_text("a stone, stone. stone's stone7 stone;\nstone")
    assert set(encoder) == {"a", " stone", ",", ".", "'s", "7", ";", "\n", "stone"}


def test_every_character_is_encoded_as_by_the_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = encoder_of(tokenizer)
    codes = [x for x in (*range(0x20000), *range(0xE0000, 0xE0200)) if not 0xD800 <= x < 0xE000]
    for i in range(0, len(codes), 500):
        text = "".join(f"a{x}b 1{x}2 !{x}? {x}{x}  {x}'s" for x in map(chr, codes[i : i + 500]))
        assert encoder.encode_text(text) == ids_of(tokenizer, text), hex(codes[i])


def test_tokenizer_with_other_pieces():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    cut = Split(Regex(r" ?\w{1,3}| ?[^\s\w]+|\s+(?!\S)|\s+"), "isolated")
    tokenizer.pre_tokenizer = Sequence([cut, ByteLevel(add_prefix_space=False, use_regex=False)])
    encoder = encoder_of(tokenizer)
    for text in (*filter(None, TEXTS), "seven stones, 12345 of them"):
        assert encoder.encode_text(text) == ids_of(tokenizer, text)
