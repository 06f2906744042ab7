"""Mixing sources to target weights by pivotal dependent rounding.

A source's target turns into a rate at which its documents are taken. The whole part of the rate is
taken from every document; the fraction is a probability that must become 0 or 1. Two documents at
a time trade probability at random until one of them is settled, and the other goes on with the
rest. So the number taken from a source never strays by more than one copy, and as documents of
similar size trade with each other, neither does the number of words by much. Groups of documents
settle on their own and hand one open document each to the next level of a reduction tree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.llm.storage import join_side, saved

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
#: Documents, and then open documents, that settle in one group.
FAN_IN = 64


def text_size(text: str = "text") -> Column:
    """Words of a text, cut at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    Sources in code-point order, null last, weigh ``WEIGHTS`` in turn and share ``MIX_SHARE`` of all
    words by weight. A target stops at ``MAX_COPIES`` times its source; what is over goes to the
    others by weight. That is one common level, times the weight, for all sources below their cap.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    cap = MAX_COPIES * F.col("source_size")
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = (
        sources.withColumn("weight", weight)
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum(cap).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (MIX_SHARE * F.sum("source_size").over(everything) - F.col("capped")) / F.col("open_weight"))
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    target = F.least(cap.cast("double"), F.coalesce(F.col("common") * F.col("weight"), cap.cast("double")))
    return filled.select("source", "source_size", target.alias("target"))


def _chance(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*keys, F.lit("mix")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settled(unit: Column, extra: int) -> Column:
    return F.array(F.struct(unit["doc_id"].alias("doc_id"), -unit["order"], (F.lit(extra)).alias("extra")))


def _open(unit: Column, p: Column) -> Column:
    return F.struct(unit["order"].alias("order"), unit["mark"].alias("mark"), unit["doc_id"].alias("doc_id"), p.alias("p"))


def _trade(state: Column, new: Column) -> Column:
    """One pivotal step between the open unit of ``state`` and a new one."""
    old = state["open"]
    both = old["p"] + new["p"]
    chance = _chance(old["mark"], new["mark"])
    old_stays = chance * both < old["p"]
    old_taken = chance * (2 - both) < 1 - new["p"]

    def outcome(settled: Column, extra: int, other: Column, p: Column) -> Column:
        return F.struct(_open(other, p).alias("open"), F.concat(state["done"], _settled(settled, extra)).alias("done"))

    return (
        F.when((both < 1) & old_stays, outcome(new, 0, old, both))
        .when(both < 1, outcome(old, 0, new, both))
        .when(old_taken, outcome(old, 1, new, both - 1))
        .otherwise(outcome(new, 1, old, both - 1))
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Reads doc_id, text and source, and ignores other columns; each row of ``docs`` gives one row.
    Null sources are a source of their own. Sources without any words keep one copy of each document.
    """
    sizes = saved(docs.select("doc_id", "source", text_size().alias("size")))
    targets = saved(source_targets(sizes))
    # One row per source; the rate is the same for all documents of a source.
    rates = targets.select(
        F.col("source").alias("of"), F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(1.0)).alias("rate")
    )
    levels = max(0, math.ceil(math.log(max(sizes.count(), 1), FAN_IN)) - 1)
    mark = F.xxhash64("doc_id", "size")
    units = sizes.join(join_side(rates), F.col("source").eqNullSafe(F.col("of"))).select(
        "source",
        F.pmod(mark, F.lit(FAN_IN**levels)).alias("bucket"),
        F.struct(
            (-F.col("size")).alias("order"), mark.alias("mark"), "doc_id", (F.col("rate") - F.floor("rate")).alias("p")
        ).alias("unit"),
    )
    settled = None
    for _ in range(levels + 1):
        # Large documents settle first, so that the one left open is small.
        grouped = units.groupBy("source", "bucket").agg(F.array_sort(F.collect_list("unit")).alias("units"))
        first = F.col("units")[0]
        start = F.struct(_open(first, first["p"]).alias("open"), F.slice(_settled(first, 0), 1, 0).alias("done"))
        traded = F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _trade)
        level = saved(grouped.select("source", "bucket", traded.alias("s")).select("source", "bucket", "s.*"))
        done = level.select("source", F.inline("done").alias("doc_id", "size", "extra"))
        settled = done if settled is None else settled.unionByName(done)
        units = level.select("source", F.floor(F.col("bucket") / FAN_IN).alias("bucket"), F.col("open").alias("unit"))
    last = units.select(
        "source",
        F.col("unit.doc_id").alias("doc_id"),
        (-F.col("unit.order")).alias("size"),
        (_chance(F.col("unit.mark")) < F.col("unit.p")).cast("int").alias("extra"),
    )
    whole = targets.withColumnRenamed("source", "of").join(rates.withColumnRenamed("of", "rated"), F.col("of").eqNullSafe(F.col("rated")))
    return (
        settled.unionByName(last)
        .join(join_side(saved(whole.drop("rated"))), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", (F.floor("rate") + F.col("extra")).cast("int").alias("copies"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; rows that share doc_id and source go alike."""
    copies = mix_sources(docs).groupBy("doc_id", "source").agg(F.max("copies").alias("n"))
    copies = saved(copies.select(F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source"), "n"))
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & F.col("source").eqNullSafe(F.col("mixed_source"))
    return docs.join(copies.hint("merge"), same).select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("_n")).drop("_n")
