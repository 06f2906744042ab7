"""Language identification by error-correcting output codes.

Every language gets a codeword, and codewords differ in about half of their bits. For each bit one
binary classifier tells the languages that have it from those that don't, by the character n-grams of a
text. A text then belongs to the language whose codeword is nearest to all the answers, so a few wrong
answers are outvoted. Answers count by how surely their classifier is right for the language at hand,
and texts that lie between two codewords are flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About as many documents of a language are learned from; of more, those with the smallest hashes of their ids.
MAX_DOCS = 20_000
#: N-grams of up to this many characters, hashed into buckets.
NGRAM = 4
BUCKET_BITS = 14
#: Characters whose n-grams are looked up together; bounds the memory that a very long text takes.
CHUNK = 100_000
#: A text is ambiguous if its language leads the next one by less than this share.
CLEAR_LEAD = 0.2
UNKNOWN = "und"

_BETWEEN_WORDS = re.compile(r"[\x00-@\[-`{-\x7f]+")


def ngram_counts(text: str | None) -> np.ndarray:
    """N-grams of a whole text by bucket, in lower case and without ASCII signs; none if it has no letter."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    plain = _BETWEEN_WORDS.sub(" ", f" {text or ''} ".lower())
    if not any(map(str.isalpha, plain)):
        return counts
    chars = np.frombuffer(plain.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    for at in range(0, len(chars), CHUNK):
        starts = min(CHUNK, len(chars) - at)
        hashed = np.zeros(starts, np.uint64)
        for n in range(NGRAM):
            there = chars[at + n : at + n + starts]
            hashed = (hashed[: len(there)] + there + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
    return counts


def codewords(n: int) -> np.ndarray:
    """A codeword for each of ``n`` languages: rows of a Hadamard matrix, without the bits in which all agree."""
    places = range(1, 1 << n.bit_length())
    code = np.array([[(row & place).bit_count() % 2 for place in places] for row in range(1, n + 1)], int).reshape(n, len(places))
    return code[:, code.any(axis=0) & ~code.all(axis=0)]


@dataclass(frozen=True)
class LanguageModel:
    """Bit classifiers and codewords of the learned languages."""

    languages: list[str]
    code: np.ndarray
    #: Evidence for each bit by n-gram bucket.
    evidence: np.ndarray
    #: How much each bit counts for each language.
    trust: np.ndarray

    def answers(self, text: str | None) -> np.ndarray | None:
        """One answer for each bit, positive if it is set; None for texts without letters."""
        counts = ngram_counts(text)
        n = counts.sum()
        return self.evidence @ counts.astype(np.float32) / np.sqrt(n) if n else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, ambiguous) of a whole text."""
        answers = self.answers(text)
        if answers is None or not self.languages:
            return UNKNOWN, 0.0, True
        loss = (self.trust * np.logaddexp(0, (1 - 2 * self.code) * answers)).sum(axis=1)
        shares = np.exp(loss.min() - loss)
        shares /= shares.sum()
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), bool(shares[best] - np.delete(shares, best).max(initial=0) < CLEAR_LEAD)


def _summed(docs: DataFrame, width: int, measure: Callable, languages: list[str]) -> np.ndarray:
    """Sums of ``width`` figures for each language; ``measure`` adds a text's to those of its language."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {name: i for i, name in enumerate(languages)}
        total = np.zeros((len(languages), width), np.int64)
        for b in batches:
            for text, lang in zip(b["text"], b["lang"], strict=True):
                measure(text, place[lang], total[place[lang]])
        row, column = np.nonzero(total)
        yield pd.DataFrame({"row": row, "column": column, "n": total[row, column]})

    sums = docs.mapInPandas(add, "row long, column long, n long").groupBy("row", "column").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((len(languages), width))
    total[sums["row"], sums["column"]] = sums["n"]
    return total


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the text and lang of ``docs``; rows without a lang are left out.

    doc_id only chooses the rows of languages with more than ``MAX_DOCS`` documents. The model grows with
    the number of languages; it is meant for up to a few hundred.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null")
    sizes = dict(known.groupBy("lang").count().collect())
    languages = sorted(sizes)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel(languages, code, np.zeros((0, 1 << BUCKET_BITS)), code)
    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, MAX_DOCS / sizes[lang]))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).select("text", "lang")

    def count(text: str | None, _: int, total: np.ndarray) -> None:
        total += ngram_counts(text)

    counts = _summed(chosen, 1 << BUCKET_BITS, count, languages) + 0.5
    shares = counts / counts.sum(axis=1, keepdims=True)
    # All languages with a bit, or without it, count alike, however many documents they have.
    likelihood = [np.log((side / side.sum(axis=0)).T @ shares).astype(np.float32) for side in (code, 1 - code)]
    model = LanguageModel(languages, code, likelihood[0] - likelihood[1], np.ones(code.shape))

    # The last place counts documents.
    def check(text: str | None, language: int, total: np.ndarray) -> None:
        answers = model.answers(text)
        if answers is not None:
            total += np.append((answers > 0) == code[language], 1)

    right = _summed(chosen, code.shape[1] + 1, check, languages)
    accuracy = (right[:, :-1] + 1) / (right[:, -1:] + 2)
    return LanguageModel(languages, code, model.evidence, accuracy / accuracy.mean(axis=1, keepdims=True) if code.size else accuracy)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``: a struct of lang_pred, score from 0 to 1 and ambiguous, for each whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so are all texts if no language was
    learned. With one language learned, all other texts are of that language. A column ``language`` in
    ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return docs.withColumn("language", F.pandas_udf(predict, "lang_pred string, score double, ambiguous boolean")("text"))
