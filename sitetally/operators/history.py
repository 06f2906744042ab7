"""What was known when: facts against the values of their time, versions in force during runs, and changed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions.text import numeric_prefix
from sitetally.operators.facilities import facility_areas
from sitetally.operators.upsert import ARRIVAL, FIVE_KEY, any_null, arrival_order

#: Where a reported number belongs: facts have one number for it, data values one for each option combo.
PLACE = ("orgUnit", "dataElement", "period")
#: Most time bins that the runs of one comparison are cut into.
TIME_BINS = 64
DAY_MICROS = 86_400_000_000
#: Digests that two deliveries are compared by before any row is.
RANGES = 1 << 20


def values_when_stored(facts: DataFrame, values: DataFrame) -> DataFrame:
    """Each analytics fact with the KHIS data value of its place when it was stored, and with today's.

    A place's data value is the sum over its option combos. A landed row changes it by its own number
    less the one it replaces, so the value at any moment is a running sum over arrivals. Facts are sorted
    in among the arrivals and read that sum, which takes one pass and never multiplies a fact. A delivery
    at the very moment a fact was stored counts. Values of elements and periods without facts are dropped
    before the shuffle; these pairs are at most the catalogue times the months of the runs.
    """
    asked = facts.select(F.col("dx_value").alias("dataElement"), "period").distinct()
    number = numeric_prefix("value")
    one_key = Window.partitionBy(*FIVE_KEY).orderBy(*arrival_order())
    # Rows without a full key replace nothing, and each of them counts.
    replaced = F.when(~any_null(FIVE_KEY), F.lag("number").over(one_key))
    zero = F.lit(0).cast("decimal(38,6)")
    arrivals = (
        values.filter(F.col("system") == "KHIS")
        .join(F.broadcast(asked), ["dataElement", "period"], "left_semi")
        .select(*FIVE_KEY, *ARRIVAL, number.alias("number"))
        # One shuffle by place serves the windows by key and by place.
        .repartition(*PLACE)
        .withColumn("replaced", replaced)
        .select(
            *PLACE,
            F.col("fetched_at").alias("at"),
            "fetched_at",
            (F.coalesce("number", zero) - F.coalesce("replaced", zero)).cast("decimal(38,6)").alias("change"),
            (F.col("number").isNotNull().cast("int") - F.col("replaced").isNotNull().cast("int")).alias("numbers"),
        )
    )
    stored = facts.select(
        F.col("orgUnitID").alias("orgUnit"), F.col("dx_value").alias("dataElement"), "period", F.col("created_at").alias("at"),
        F.struct("id", "value").alias("fact"),
    )
    place = Window.partitionBy(*PLACE)
    so_far = place.orderBy("at", F.col("fact").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(span) -> Column:
        return F.when(F.sum("numbers").over(span) > 0, F.sum("change").over(span)).cast("decimal(38,6)")

    both = arrivals.unionByName(stored, allowMissingColumns=True)
    return (
        both.withColumns({"value_then": total(so_far), "value_now": total(place), "delivered_at": F.max("fetched_at").over(so_far)})
        .filter(F.col("fact").isNotNull())
        .select(
            "fact.id", F.col("orgUnit").alias("orgUnitID"), F.col("dataElement").alias("dx_value"), "period",
            F.col("at").alias("created_at"), "fact.value", "value_then", "value_now", "delivered_at",
        )
    )


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """Row count and two sums of row hashes for each range of rows, which tell two bags of rows apart."""
    # Hashes skip NULLs, so where they are is hashed too.
    row = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    low, high = row.bitwiseAND(F.lit((1 << 31) - 1)), F.shiftrightunsigned(row, 33)
    return rows.groupBy(row_range().alias("range")).agg(F.struct(F.count("*").alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high")).alias(side))


def row_range() -> Column:
    """Range of a data value: a few of the 1024 parts that its period has.

    Deliveries mostly change a few recent periods, so most ranges are the same in both.
    """
    period = F.pmod(F.xxhash64("system", "period"), F.lit(1024))
    return period * 1024 + F.pmod(F.xxhash64("dataElement", "orgUnit"), F.lit(RANGES // 1024))


def delivery_difference(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that two deliveries of data values hold in different numbers: side, copies and the row.

    Both are stored tables with the same columns, compared as bags of whole rows; NULL equals NULL.
    Digests of at most ``RANGES`` ranges are compared first, and only rows of ranges that differ are
    shuffled and compared. Two equal deliveries give no rows.
    """
    columns = earlier.columns
    digests = _digests(earlier, "earlier").join(_digests(later.select(columns), "later"), "range", "full")
    differ = F.broadcast(digests.filter(~F.col("earlier").eqNullSafe(F.col("later"))).select("range"))

    def changed(rows: DataFrame, weight: int) -> DataFrame:
        return rows.select(*columns, row_range().alias("range"), F.lit(weight).alias("more")).join(differ, "range", "left_semi")

    more = changed(earlier, -1).unionByName(changed(later, 1)).groupBy(*columns).agg(F.sum("more").alias("more"))
    return more.filter("more <> 0").select(
        F.when(F.col("more") > 0, "later").otherwise("earlier").alias("side"), F.abs("more").alias("copies"), *columns
    )


def versions_during_runs(requests: DataFrame, versions: DataFrame, tree: DataFrame) -> DataFrame:
    """Versions of KHIS data values that were in force at some moment of each covering request's run.

    ``requests`` has request_id, dx, period, ou_root, start_date and end_date, the last day included.
    ``versions`` comes from ``value_history``. Requests and versions of an element, period and area meet by
    time bins, so those that cover long spans are dealt out over several tasks. A pair is kept in the bin
    in which the later of the two begins, so no pair comes twice. Versions of elements and periods that no
    request covers are dropped first; these pairs are at most the catalogue times the months of the runs.
    """
    covered = requests.select(
        "request_id", "period", "ou_root", F.explode(F.array_distinct(F.split("dx", ";"))).alias("dataElement"),
        (F.unix_date("start_date") * F.lit(DAY_MICROS)).alias("start"), ((F.unix_date("end_date") + 1) * F.lit(DAY_MICROS)).alias("end"),
    ).filter("start < end")
    # Without any run, an empty span stands in.
    first, last = (moment or 0 for moment in covered.agg(F.min("start"), F.max("end")).first())
    width = max((last - first) // TIME_BINS, DAY_MICROS)

    def bin_of(moment: Column) -> Column:
        return F.floor((moment - F.lit(first)) / F.lit(width))

    def bins(start: Column, end: Column) -> Column:
        """Bins of the runs that a span touches; its end is not part of it."""
        return F.sequence(bin_of(F.greatest(start, F.lit(first))), bin_of(F.least(end, F.lit(last)) - 1))

    areas = facility_areas(tree.filter(F.col("system") == "KHIS")).join(requests.select(F.col("ou_root").alias("area_id")).distinct(), "area_id")
    begins = F.unix_micros("valid_from")
    ends = F.coalesce(F.unix_micros("valid_to"), F.greatest(F.lit(last), begins + 1))
    asked = F.broadcast(covered.select("dataElement", "period").distinct())
    in_force = (
        versions.join(asked, ["dataElement", "period"], "left_semi")
        .filter((F.col("system") == "KHIS") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
        .withColumns({"begins": begins, "ends": ends})
        .filter((F.col("begins") < F.lit(last)) & (F.col("ends") > F.lit(first)))
        .join(areas.select(F.col("facility").alias("orgUnit"), F.col("area_id").alias("ou_root")), "orgUnit")
        .withColumn("bin", F.explode(bins(F.col("begins"), F.col("ends"))))
    )
    # Spark takes the runs for as small as the requests, though each has a row for every element and bin. So
    # they are merged, never broadcast.
    runs = covered.withColumn("bin", F.explode(bins(F.col("start"), F.col("end")))).hint("merge")
    meeting = bin_of(F.greatest("begins", "start"))
    return (
        in_force.join(runs, ["dataElement", "period", "ou_root", "bin"])
        .filter((F.col("begins") < F.col("end")) & (F.col("ends") > F.col("start")) & (F.col("bin") == meeting))
        .select("request_id", *FIVE_KEY, "version", "value", "valid_from", "valid_to")
    )
