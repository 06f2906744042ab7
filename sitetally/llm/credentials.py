"""Secret scans by grammar inference.

Plain patterns find credentials of known forms. Their values are labelled examples, from which the
scan learns a probabilistic automaton for each kind: a prefix tree of the examples whose states are
merged while their continuations are statistically compatible. Every other string that could be such
a value is then scored, also where it follows a name or stands in a path, and reported if it is as
likely under an automaton as the examples themselves are.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of plain patterns, in the order in which spans at one place are listed.
BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_CHARS, ACCESS_CHARS = 8, 16
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Stands for each character of a plain pattern's span while the rest is scored; no valid text has it.
TAKEN = "\udfff"
#: Runs of the characters and the least length that labelled values have.
TOKEN = re.compile(rf"[A-Za-z0-9+/_.={TAKEN}-]{{{ASSIGN_CHARS},}}")
_PIECE = re.compile(r"[^.]+")
_SEGMENT = re.compile(r"[^.=/]+")
_AFTER_SIGN = re.compile(r"(?<=[=/])[^=/]")
#: Labelled values of each kind that an automaton is fitted on: those with the smallest hashes.
MAX_EXAMPLES = 300
#: Significance of the test that keeps two states apart.
ALPHA = 0.05
#: Share of the examples that may score outside the accepted range, on either side.
OUTSIDE = 0.02

SPANS = "array<struct<kind:string,start:long,end:long,value:string>>"


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Spans of the plain patterns as (kind, start, end, value), in order of their start."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], BASE_KINDS.index(x[0])))


def _parts(token: str) -> list[tuple[list[int], int]]:
    """Places in a token where a value may stand, as (starts, end).

    These are the token with and without a full stop at its end, its pieces between dots, what follows
    each '=' or '/' in any of them, and the segments between such signs.
    """
    if token.isalnum():
        return [([0], len(token))]
    whole = [(0, len(token)), (0, len(token.rstrip(".")))]
    inner = [m.span() for sign in (_PIECE, _SEGMENT) for m in sign.finditer(token)]
    found = []
    for start, end in dict.fromkeys(whole + inner):
        if end - start >= ASSIGN_CHARS:
            after = [m.start() for m in _AFTER_SIGN.finditer(token, start, end) if m.start() > start and end - m.start() >= ASSIGN_CHARS]
            found.append(([start, *after], end))
    return found


_CLASSES = str.maketrans({c: "0" if c.isdigit() else "a" if c in "abcdef" else "g" if c.islower() else "A" for c in string.ascii_letters + string.digits})


def _symbols(value: str) -> str:
    """Characters by class: digits, hexadecimal and other small letters, capitals; signs stay as they are."""
    return value.translate(_CLASSES)


def _is_number(symbols: str) -> bool:
    return not any(c in symbols for c in "agA")


class Automaton:
    """A probabilistic automaton learned from example strings by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for c in [*_symbols(example), ""]:  # the empty symbol ends a string
                self.count[state][c] = self.count[state].get(c, 0) + 1
                if c:
                    if c not in self.next[state]:
                        self.next[state][c] = len(self.next)
                        self.next.append({})
                        self.count.append({})
                    state = self.next[state][c]
        self._merge_states()
        self.numbers = any(_is_number(_symbols(x)) for x in examples)
        self.steps = [{c: (math.log(n / sum(seen.values())), self.next[k].get(c, 0)) for c, n in seen.items()} for k, seen in enumerate(self.count)]
        scores = sorted(self.score(x) for x in examples)
        cut = int(OUTSIDE * len(scores))
        self.low, self.high = (scores[cut], scores[-1 - cut]) if scores else (1.0, 0.0)

    def _compatible(self, a: int, b: int) -> bool:
        """True if no continuation of the two states differs by more than chance allows (Hoeffding's bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            bound = (1 / math.sqrt(n) + 1 / math.sqrt(m)) * math.sqrt(0.5 * math.log(2 / ALPHA))
            if any(abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > bound for c in {*self.count[a], *self.count[b]}):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree of ``state`` to ``into``."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            for c, n in self.count[state].items():
                self.count[into][c] = self.count[into].get(c, 0) + n
            for c, after in self.next[state].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], after))
                else:
                    self.next[into][c] = after

    def _merge_states(self) -> None:
        kept = [0]
        for state in kept:  # grows while it is read
            for c in sorted(self.next[state]):
                after = self.next[state][c]
                if after in kept:
                    continue
                same = next((k for k in kept if self._compatible(k, after)), None)
                if same is None:
                    kept.append(after)
                else:
                    self.next[state][c] = same
                    self._fold(same, after)

    def scores(self, symbols: str, starts: list[int]) -> list[float]:
        """Mean log-likelihood of the string from each start on, its end included; minus infinity if it can't occur.

        A run that comes to a place and state of an earlier one goes on as that one did, so many starts
        in a long string cost little more than one.
        """
        seen: dict[tuple[int, int], tuple[float, int]] = {}
        totals: list[float] = []
        for start in starts:
            state, total = 0, 0.0
            for place in range(start, len(symbols) + 1):
                if totals and (place, state) in seen:
                    before, run = seen[place, state]
                    total += totals[run] - before
                    break
                if len(starts) > 1:
                    seen[place, state] = total, len(totals)
                step = self.steps[state].get(symbols[place : place + 1])
                if step is None:
                    total = -math.inf
                    break
                total, state = total + step[0], step[1]
            totals.append(total)
        return [total / (len(symbols) - start + 1) for start, total in zip(starts, totals, strict=True)]

    def score(self, value: str) -> float:
        return self.scores(_symbols(value), [0])[0]

    def accepted(self, symbols: str, starts: list[int]) -> list[int]:
        """Starts from which a string is about as likely as the examples: neither rarer nor plainer than them.

        Strings without letters are dates, card and telephone numbers unless an example is like that too.
        """
        # The small constant keeps a rounding error from leaving out an example.
        likely = [start for start, x in zip(starts, self.scores(symbols, starts), strict=True) if self.low - 1e-9 <= x <= self.high + 1e-9]
        return [start for start in likely if self.numbers or not _is_number(symbols[start:])]

    def accepts(self, value: str) -> bool:
        return bool(self.accepted(_symbols(value), [0]))


@dataclass(frozen=True)
class Formats:
    automata: dict[str, Automaton]

    def values_in(self, token: str) -> list[tuple[int, int]]:
        """Spans of a token that an automaton accepts; of those that overlap, the first and longest."""
        symbols = _symbols(token)
        found = {(start, end) for starts, end in _parts(token) for a in self.automata.values() for start in a.accepted(symbols[:end], starts)}
        kept: list[tuple[int, int]] = []
        for start, end in sorted(found, key=lambda x: (x[0], -x[1])):
            if not kept or start >= kept[-1][1]:
                kept.append((start, end))
        return kept


def learned_spans(text: str, base: list[tuple[str, int, int, str]], values_in: Callable[[str], list[tuple[int, int]]]) -> list[tuple[str, int, int, str]]:
    """Spans outside those of the plain patterns that ``values_in`` finds in the tokens of a text."""
    rest, at = [], 0
    for _, start, end, _ in base:
        if end > at:
            rest += [text[at:start], TAKEN * (end - max(at, start))]
            at = end
    rest = "".join([*rest, text[at:]])
    return [("format", m.start() + a, m.start() + b, m[0][a:b]) for m in TOKEN.finditer(rest) for a, b in values_in(m[0])]


def learn_formats(labelled: DataFrame) -> Formats:
    """One automaton for each kind of ``labelled`` (kind, value), from at most ``MAX_EXAMPLES`` values each."""
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    rows = labelled.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= MAX_EXAMPLES)
    examples: dict[str, list[str]] = {}
    for row in sorted(rows.select("kind", "value").collect()):
        examples.setdefault(row["kind"], []).append(row["value"])
    return Formats({kind: Automaton(values) for kind, values in examples.items()})


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, base and added spans of every row: arrays of (kind, start, end, value) in code points.

    Reads doc_id and text and ignores other columns. Null and empty texts have no spans. Without any
    labelled value in the corpus nothing is added.
    """

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([(s[0], s[3]) for t in b["text"] for s in base_spans(t or "")], columns=["kind", "value"])

    formats = learn_formats(docs.select("text").mapInPandas(labelled, "kind string, value string"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values_in = lru_cache(100_000)(formats.values_in)
        as_rows = lambda spans: [dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in spans]
        for b in batches:
            base = [base_spans(t or "") for t in b["text"]]
            added = [learned_spans(t or "", spans, values_in) if formats.automata else [] for t, spans in zip(b["text"], base, strict=True)]
            yield pd.DataFrame({"doc_id": b["doc_id"], "base": [as_rows(x) for x in base], "added": [as_rows(x) for x in added]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, base {SPANS}, added {SPANS}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the plain patterns, a digest of their spans, and all spans as text, for each document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rank = F.create_map(*[F.lit(x) for i, k in enumerate((*BASE_KINDS, "format")) for x in (k, i)])
    by_start = F.array_sort(
        F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    return find_secrets(docs).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(by_start).alias("spans")
    )
