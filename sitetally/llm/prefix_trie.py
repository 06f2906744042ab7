"""Prefix trie of conversations: which openings they share, and how many words that sharing saves.

A conversation is a path of turns below a root without text, and each distinct opening is a node. The
trie is built as a burst trie. At first all conversations lie in one container under the root. A
container that holds too many turns bursts: the turns that all its conversations share become nodes,
and the conversations are dealt out to new containers by their next turn. The containers that remain
are small, so each is sorted and swept into its nodes by one task, many containers to a task.
What a node sums over its subtree is then added up from the last burst to the first.

Conversations of the same turns are one path with a count, however many they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sitetally.llm.storage import saved

#: Most turns, without repeated conversations, that a container may hold; about 50 MB while it is swept.
CONTAINER_TURNS = 100_000
#: Bytes that stand for a turn in a path: the start of a SHA-256 digest of its role and text.
TURN_BYTES = 16
NO_ENDS = hashlib.sha256().hexdigest()

#: Nodes as they are built; the top node of a container names the container it hangs under.
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, under string"
)
_NODE_COLUMNS = [field.split()[0] for field in _NODE.split(", ")]
_PATH_COLUMNS = ("path", "words", "n_convs", "conv_id", "ends_sha256")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words) of every conversation: its turns as digests, and the words of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    # Missing turn numbers come first; turns of one number follow their digests.
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"), words.alias("words"))
    listed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        listed = listed.unionByName(ids, allowMissingColumns=True)
    ordered = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each group's ids. Rows come sorted by group and id, so a group is never held as a whole."""
    group = first = digest = None
    for b in batches:
        starts = np.flatnonzero(np.r_[True, b["group"].to_numpy()[1:] != b["group"].to_numpy()[:-1]]) if len(b) else []
        done = []
        for start, end in zip(starts, [*starts[1:], len(b)], strict=True):
            ids = b["conv_id"].iloc[start:end]
            if digest is None or b["group"].iloc[start] != group:
                if digest is not None:
                    done.append((first, digest.hexdigest()))
                group, first, digest = b["group"].iloc[start], int(ids.iloc[0]), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        yield pd.DataFrame(done, columns=["conv_id", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame({"conv_id": [first], "ends_sha256": [digest.hexdigest()]})


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Conversations of the same turns as one row: path, words, n_convs, least conv_id and ends_sha256."""
    merged = paths.groupBy("path").agg(F.first("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    # The digest reads a group's ids in order, so they pass through one task; only ids do.
    ids = paths.select(F.sha2("path", 256).alias("group"), "conv_id").repartition("group").sortWithinPartitions("group", "conv_id")
    return merged.join(ids.mapInPandas(_digest_ids, "conv_id long, ends_sha256 string"), "conv_id")


class _Node:
    """An open node of a sweep. Its children wait here until its own least conversation is known."""

    __slots__ = ("depth", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "children")

    def __init__(self, depth: int, words: np.ndarray):
        self.depth, self.words = depth, int(words[depth - 1]) if depth else 0
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.children = NO_ENDS, []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def close(self) -> list[tuple]:
        """Finish a node whose conversations have all been seen; returns its children's rows."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.words
        rows = [child.row(self.conv_id) for child in self.children]
        self.children = []
        return rows

    def adopt(self, child: _Node) -> None:
        self.add(child.conv_id, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved
        self.children.append(child)

    def row(self, parent: int | None, under: str | None = None) -> tuple:
        return self.conv_id, self.depth, parent, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends, under


def _shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common from the start."""
    n = min(len(a), len(b)) // TURN_BYTES
    x, y = (np.frombuffer(path, np.uint64, n * TURN_BYTES // 8).reshape(n, TURN_BYTES // 8) for path in (a, b))
    apart = np.flatnonzero((x != y).any(axis=1))
    return int(apart[0]) if len(apart) else n


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of containers, from paths sorted by container and path."""
    container = top = None
    last, open_, rows = b"", [], []

    def close_below(depth: int) -> None:
        while open_ and open_[-1].depth > depth:
            node = open_.pop()
            rows.extend(node.close())
            if open_:
                open_[-1].adopt(node)
            else:
                rows.append(node.row(*top))

    def nodes() -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=_NODE_COLUMNS).astype({"parent_conv_id": "Int64"})
        rows.clear()
        return found

    for b in batches:
        for r in b.itertuples():
            if r.container != container:
                close_below(-1)
                container, top, last = r.container, (None if pd.isna(r.above) else int(r.above), r.under), b""
                open_.append(_Node(r.top, r.words))
            close_below(max(_shared_turns(last, r.path), r.top))
            open_ += [_Node(d, r.words) for d in range(open_[-1].depth + 1, len(r.path) // TURN_BYTES + 1)]
            open_[-1].add(r.conv_id, r.n_convs)
            open_[-1].ends, last = r.ends_sha256, r.path
        yield nodes()
    close_below(-1)
    yield nodes()


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the turns that the conversations of a burst container share, from its top down."""
    for b in batches:
        for r in b.itertuples():
            depths = np.arange(r.top, r.bottom + 1)
            words = np.r_[0, np.asarray(r.words, np.int64)][depths]
            others = len(depths) - 1
            yield pd.DataFrame(
                {
                    "conv_id": r.conv_id,
                    "depth": depths,
                    "parent_conv_id": pd.array([None if pd.isna(r.above) else int(r.above)] + [r.conv_id] * others, "Int64"),
                    "n_convs": r.n_convs,
                    "n_children": [1] * others + [r.n_children],
                    "n_leaves": max(r.n_leaves, 1),
                    "saved_tokens": r.saved_tokens + (r.n_convs - 1) * words[::-1].cumsum()[::-1],
                    "ends_sha256": [NO_ENDS] * others + [r.ends_sha256 if len(r.first) == r.bottom * TURN_BYTES else NO_ENDS],
                    "under": [r.under] + [None] * others,
                }
            )


@F.pandas_udf(LongType())
def _common_turns(firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    """Turns that all paths of a container share, from its first and last path."""
    return pd.Series([_shared_turns(*pair) for pair in zip(firsts, lasts, strict=True)], dtype="int64")


def _burst(rest: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Burst the ``large`` containers: their shared turns, and their conversations in new containers."""
    inside = rest.join(large, "container")
    first = F.min(F.struct("path", "words", "ends_sha256")).alias("least")
    spans = inside.groupBy("container", "under", "above", "top").agg(
        first, F.max("path").alias("last"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    burst = saved(
        spans.withColumn("bottom", _common_turns("least.path", "last")).select(
            "container", "under", "above", "top", "bottom", "n_convs", "conv_id", F.col("least.path").alias("first"), "least.words", "least.ends_sha256"
        )
    )
    heads = burst.select("container", "bottom", F.col("conv_id").alias("head"))
    taken = F.col("bottom").cast("int") * TURN_BYTES
    dealt = inside.drop("under", "above", "top").join(heads, "container").where(F.octet_length("path") > taken)
    next_turn = F.col("path").substr(taken + 1, F.lit(TURN_BYTES))
    return burst, dealt.select(
        F.sha2(F.concat(F.col("container").cast("binary"), next_turn), 256).alias("container"),
        F.col("container").alias("under"),
        F.col("head").alias("above"),
        (F.col("bottom") + 1).cast("int").alias("top"),
        *_PATH_COLUMNS,
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node's last turn is turn number ``depth`` of conversation ``conv_id``, its least member. The root has
    depth 0 and every conversation as a member. ``n_leaves`` and ``saved_tokens`` cover the node's subtree;
    a node saves the words of its last turn for every member but one. ``ends_sha256`` is the digest of the
    ids of conversations that end at the node, in ascending order with commas between them.

    Turns are ordered by number, missing numbers first. Null roles and texts are empty, and a repeated turn
    counts again. ``conversations`` may name more ids (conv_id), for conversations without turns. Rows
    without a conv_id belong to no conversation and are left out. Other columns are ignored. No
    conversations give no nodes. A task holds the turns of a conversation as 24 bytes each.
    """
    rest = distinct_paths(saved(conversation_paths(turns, conversations))).select(
        F.lit("").alias("container"), F.lit(None).cast("string").alias("under"), F.lit(None).cast("long").alias("above"), F.lit(0).alias("top"), *_PATH_COLUMNS
    )
    nodes, bursts = None, []
    while True:
        rest = saved(rest)
        held = F.sum(F.octet_length("path") / TURN_BYTES - F.col("top") + 1)
        large = saved(rest.groupBy("container").agg(held.alias("held")).where(F.col("held") > container_turns).select("container"))
        small = rest.join(large, "container", "left_anti").repartition("container").sortWithinPartitions("container", "path")
        swept = small.mapInPandas(_sweep, _NODE)
        nodes = swept if nodes is None else nodes.unionByName(swept)
        if large.isEmpty():
            break
        burst, rest = _burst(rest, large)
        bursts.append(burst)
    nodes = saved(nodes)
    for burst in reversed(bursts):
        below = nodes.where("under is not null").groupBy(F.col("under").alias("container")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
        )
        whole = burst.join(below, "container", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
        nodes = nodes.unionByName(saved(whole.mapInPandas(_chain, _NODE)))
    return nodes.drop("under")
