"""Saved intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.sinks.tables import new_table_path, work_root

#: Most rows a join side may have to be broadcast. Sides built here have narrow rows (under 200
#: bytes), so a broadcast stays under about 100 MB.
BROADCAST_ROWS = 500_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost nothing."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` stored with a unique key for each row, _row, as ids can be missing or repeated."""
    path = new_table_path(df.sparkSession, "keyed-rows")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved, narrow table as the small side of a join: broadcast only if its counted rows allow it.

    Larger tables are returned as they are and join by a shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of name_1, name_2 and so on that no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(1, len(taken) + 2))) if n.lower() not in taken)
