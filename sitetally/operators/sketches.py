"""Distinct sites over any span of quarters, from stored sketches instead of rows.

A delivery is summed up once, as a theta sketch of its sites for each system and quarter. Sketches of
different deliveries, quarters and systems can be united and intersected, so any later question is answered
by a few hundred small rows, and a new delivery is added by reading only that delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.functions.periods import period_start
from sitetally.functions.text import site_code
from sitetally.sinks.tables import append_rows, read_table

#: Log 2 of the hashes that a sketch keeps. Up to as many sites it is exact; beyond, its error is about 0.8 %.
SKETCH_SIZE = 14


def site_sketches(values: DataFrame, org_units: DataFrame) -> DataFrame:
    """(system, quarter, sites): a sketch of the site codes that report in each calendar quarter.

    Rows whose period is no month or quarter are left out, and so are units without a site code.
    """
    start = period_start("period")
    quarter = F.concat(F.year(start).cast("string"), F.lit("Q"), F.quarter(start).cast("string"))
    reported = values.filter(start.isNotNull()).select("system", F.col("orgUnit").alias("id"), quarter.alias("quarter")).distinct()
    codes = org_units.select("system", "id", F.nullif(site_code("code"), F.lit("")).alias("site")).dropna(subset="site")
    return reported.join(codes, ["system", "id"]).groupBy("system", "quarter").agg(F.theta_sketch_agg("site", SKETCH_SIZE).alias("sites"))


def add_delivery(table: str, values: DataFrame, org_units: DataFrame) -> None:
    """Add the sites of a delivery to the stored sketches. Adding it again changes no answer."""
    append_rows(site_sketches(values, org_units), table)


def sites_in_spans(spark: SparkSession, table: str) -> DataFrame:
    """Estimated sites per span of quarters: of KHIS, of DATIM, and of both, in whichever quarters of the span."""
    stored = read_table(spark, table).groupBy("system", "quarter").agg(F.theta_union_agg("sites", SKETCH_SIZE).alias("sites"))
    quarters = stored.agg(F.array_sort(F.collect_set("quarter")).alias("all"))
    ends = quarters.select("all", F.posexplode("all").alias("i", "from_quarter")).select(
        "all", "i", "from_quarter", F.posexplode("all").alias("j", "to_quarter")
    )
    spans = ends.filter("i <= j").select("from_quarter", "to_quarter", F.explode(F.slice("all", F.col("i") + 1, F.col("j") - F.col("i") + 1)).alias("quarter"))
    united = spans.join(stored, "quarter").groupBy("from_quarter", "to_quarter").agg(
        *[F.theta_union_agg(F.when(F.col("system") == s, F.col("sites")), SKETCH_SIZE).alias(s) for s in ("KHIS", "DATIM")]
    )
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))
    return united.select(
        "from_quarter", "to_quarter", estimate("KHIS").alias("khis_sites"), estimate("DATIM").alias("datim_sites"),
        estimate(F.theta_intersection("KHIS", "DATIM")).alias("both_sites"),
    )
