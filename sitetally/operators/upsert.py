"""Current data values: deterministic upserts of landed deliveries.

A data value is identified by a key. By default it is the five columns (dataElement, orgUnit, period,
categoryOptionCombo, attributeOptionCombo). Tables keyed on the first three only exist too; that key
collapses age/sex cells into one row, and the variant is offered for them. Arrival order is
explicit: (fetched_at, batch_id, seq). The latest arrival of a key gives the measured fields, NULLs
included. Rows with a NULL key part never conflict and are kept one by one.

Plans: the merge is one aggregate on (system, key) with a map-side combine, so re-deliveries that
meet in one task are reduced before the shuffle. A hot org unit spreads over many keys (elements x
periods x combos), so the shuffle stays balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIVE_KEY = ("dataElement", "orgUnit", "period", "categoryOptionCombo", "attributeOptionCombo")
THREE_KEY = ("dataElement", "orgUnit", "period")
COMBOS = ("categoryOptionCombo", "attributeOptionCombo")
MEASURED = ("value", "storedBy", "comment", "followup", "created", "lastUpdated")
ARRIVAL = ("fetched_at", "batch_id", "seq")
VALUE_COLUMNS = ("system",) + FIVE_KEY + MEASURED


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def arrival_order(descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in ARRIVAL]


def row_id(cols: Sequence[str]) -> Column:
    """Deterministic 128-bit surrogate id of a natural key, as 32 hex characters.

    The key is encoded as a JSON array first, so NULL parts stay distinct from text and from each
    other's positions; two independent 64-bit hashes make collisions negligible at 10^12 keys.
    """
    return row_id_of([F.col(c) for c in cols])


def current_values(
    landed: DataFrame,
    key: Sequence[str] = FIVE_KEY,
    keep: Sequence[str] | None = None,
    with_id: bool = False,
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """One current row per (system, key) from landed rows, plus every row with a NULL key part.

    ``keep`` lists the columns returned (default: system, the five key columns, the measured fields
    and the arrival columns). The latest arrival of a key gives every non-key column; with a key
    shorter than five columns the option combos not in the key come from the first arrival instead.
    Rows with a NULL key part are grouped with their own copies only (the same place in an arrival) and
    come back as many times as they were landed. ``order`` names the arrival columns: a time, then
    the columns that tell deliveries and their rows apart. ``with_id`` adds the stored-row id: the key's id,
    or for NULL-key rows an id of the delivery position and copy number.

    Plan: a single scan and one aggregate on (system, key); the latest row is ``max`` of a struct
    led by the arrival columns, which Spark combines map-side before the shuffle, so a key
    delivered many times costs one row per map task, not one per delivery.
    """
    key = tuple(key)
    cols = tuple(keep) if keep is not None else VALUE_COLUMNS + tuple(order)
    partition = ("system",) + key
    fixed = [c for c in COMBOS if c not in key and c in cols]
    rest = [c for c in cols if c not in partition and c not in fixed and c not in order]
    null_key = any_null(key)
    grouped = landed.groupBy(
        *partition,
        F.when(null_key, F.struct(*order)).alias("_null_row"),
    ).agg(
        F.max(F.struct(*order, *rest)).alias("_last"),
        *([F.min(F.struct(*order, *fixed)).alias("_first")] if fixed else []),
        F.count("*").alias("_n"),
    )
    is_null_key = F.col("_null_row").isNotNull()
    copies = F.when(is_null_key, F.col("_n")).otherwise(F.lit(1))
    out = grouped.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_copy", "_unused")
    )
    picked = []
    for c in cols:
        if c in partition:
            picked.append(F.col(c))
        elif c in fixed:
            picked.append(F.col("_first")[c].alias(c))
        else:
            picked.append(F.col("_last")[c].alias(c))
    if with_id:
        picked.append(
            F.when(
                is_null_key,
                row_id_of([F.col("system"), F.unix_micros(F.col("_last")[order[0]]), *[F.col("_last")[c] for c in order[1:]], F.col("_copy")]),
            )
            .otherwise(row_id(partition))
            .alias("id")
        )
    return out.select(*picked)


def row_id_of(cols: Sequence[Column]) -> Column:
    encoded = F.to_json(F.array(*[c.cast("string") for c in cols]))
    h1 = F.lpad(F.hex(F.xxhash64(encoded)), 16, "0")
    h2 = F.lpad(F.hex(F.xxhash64(F.lit("sitetally"), encoded)), 16, "0")
    return F.concat(h1, h2)


def values_as_of(landed: DataFrame, as_of, key: Sequence[str] = FIVE_KEY, keep: Sequence[str] | None = None) -> DataFrame:
    """Current values as they stood at ``as_of``: the merge over rows fetched at or before it."""
    return current_values(landed.filter(F.col("fetched_at") <= F.lit(as_of)), key, keep)


def value_history(landed: DataFrame, key: Sequence[str] = FIVE_KEY) -> DataFrame:
    """Versions of each key's value in arrival order; a row whose value differs from the one before starts one.

    Rows with a NULL key part are left out. ``valid_to`` is NULL for the current version.
    """
    identity = ("system", *key)
    arrivals = Window.partitionBy(*identity).orderBy(*ARRIVAL)
    changes = (
        landed.filter(~any_null(key))
        .select(*identity, *ARRIVAL, "value")
        .withColumn("_same", (F.row_number().over(arrivals) > 1) & F.col("value").eqNullSafe(F.lag("value").over(arrivals)))
        .filter(~F.col("_same"))
    )
    return changes.select(
        *identity,
        F.row_number().over(arrivals).alias("version"),
        "value",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(arrivals).alias("valid_to"),
    )


def assign_row_ids(current: DataFrame, key: Sequence[str] = FIVE_KEY) -> DataFrame:
    """Adds ``id``: equal (system, key) give equal ids in every run, on every cluster, in any layout."""
    return current.withColumn("id", row_id(("system",) + tuple(key)))


def change_summary(landed: DataFrame, key: Sequence[str] = FIVE_KEY) -> DataFrame:
    """Per delivery batch: rows that insert a new key, update the stored row, change nothing, or have a NULL key.

    Replaying in arrival order, a row changes nothing when its measured fields equal those of the
    key's previous arrival (the stored row at that moment), NULLs counting as equal. Exact copies
    of a landed row (same batch_id and seq) are first collapsed into one row with a count, combined
    map-side: the first copy is classified, every further copy changes nothing (or has a NULL key).
    So a key delivered as many copies costs one row in the ordered window, not one per copy. One
    scan, one pass: NULL-key rows are tagged in the same window instead of being split off.
    """
    key = tuple(key)
    partition = ("system",) + key
    copies = landed.groupBy(*partition, *ARRIVAL, *MEASURED).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*partition).orderBy(*arrival_order())
    same = F.lit(True)
    for c in MEASURED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    change = (
        F.when(any_null(key), "null_key")
        .when(F.row_number().over(w) == 1, "inserted")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    tagged = copies.select("batch_id", "system", "_n", change.alias("change"))
    kind = F.col("change")
    return tagged.groupBy("batch_id", "system").agg(
        F.sum(F.when(kind == "inserted", 1).otherwise(0)).cast("bigint").alias("inserted"),
        F.sum(F.when(kind == "updated", 1).otherwise(0)).cast("bigint").alias("updated"),
        F.sum(
            F.when(kind == "unchanged", F.col("_n")).when(kind != "null_key", F.col("_n") - 1).otherwise(0)
        ).cast("bigint").alias("unchanged"),
        F.sum(F.when(kind == "null_key", F.col("_n")).otherwise(0)).cast("bigint").alias("null_key"),
    )
