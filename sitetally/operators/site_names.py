"""Site names that are the same but for misspellings, found by a similarity join over rare character runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.operators.ndw import county_key, name_key, unit_counties
from sitetally.sinks.tables import saved

#: Most edits between two names, in percent of the longer one's characters.
MOST_EDITS = 15
#: Characters of a run.
RUN = 3


def _edits_allowed(length: Column, percent: int) -> Column:
    return F.floor(length * percent / 100).cast("int")


def signatures(names: DataFrame, percent: int = MOST_EDITS) -> DataFrame:
    """(county, name, runs): the rarest character runs of each distinct name, rarest first.

    One edit changes at most ``RUN`` runs of a name. So of two names within k edits of each other, one of the
    RUN * k + 1 rarest runs of one is also among those of the other. Rare runs keep names apart that share
    words such as 'health centre'.
    """
    distinct = names.select("county", "name").distinct()
    starts = F.sequence(F.lit(1), F.greatest(F.length("name") - RUN + 1, F.lit(1)))
    runs = distinct.select("county", "name", F.explode(F.transform(starts, lambda i: F.substring("name", i, RUN))).alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("n"))
    ordered = runs.join(counts, "run").groupBy("county", "name").agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("runs"))
    longest_partner = F.floor(F.length("name") * 100 / (100 - percent))
    return ordered.select(
        "county", "name", F.array_distinct(F.slice("runs.run", 1, RUN * _edits_allowed(longest_partner, percent) + 1)).alias("runs")
    )


def similar_site_names(items: DataFrame, org_units: DataFrame, tree: DataFrame, system: str = "KHIS", percent: int = MOST_EDITS) -> DataFrame:
    """Names of NDW items with every org unit of the same county whose name is at most ``percent`` edits away.

    ``items`` are NDW rows. Names and counties compare as in ``site_name_match``, and a missing one matches
    nothing. ``items`` of the result counts the rows of a name, and ``nearest`` marks the units with the
    fewest edits, several if they tie. Names only meet units that share a rare run of characters with them.
    """
    names = saved(
        items.groupBy(county_key("countyName").alias("county"), name_key("facilityName").alias("name")).agg(F.count("*").alias("items")).dropna()
    )
    units = saved(
        org_units.filter(F.col("system") == system)
        .join(unit_counties(tree), "id")
        .select("id", county_key("county").alias("county"), name_key("name").alias("name"))
        .dropna()
    )
    signed = saved(signatures(names.select("county", "name").unionByName(units.select("county", "name")), percent))
    asked = names.join(signed, ["county", "name"]).select("*", F.explode("runs").alias("run"))
    known = units.join(signed, ["county", "name"]).select("county", "id", F.col("name").alias("unit"), F.col("runs").alias("of_unit"), F.explode("runs").alias("run"))
    allowed = _edits_allowed(F.greatest(F.length("name"), F.length("unit")), percent)
    pairs = (
        asked.join(known, ["county", "run"])
        # A pair that shares several runs is looked at once, at the rarest.
        .filter(F.get(F.array_intersect("runs", "of_unit"), F.lit(0)) == F.col("run"))
        .withColumn("edits", F.call_function("levenshtein", "name", "unit", allowed))
        .filter("edits >= 0")
    )
    fewest = F.min("edits").over(Window.partitionBy("county", "name"))
    return pairs.select(
        F.col("name").alias("facilityName"),
        F.col("county").alias("countyName"),
        F.col("id").alias("orgUnit"),
        F.col("unit").alias("unitName"),
        "edits",
        "items",
        (F.col("edits") == fewest).alias("nearest"),
    )
