"""Analytics loads: fact validation, the load ledger, resume and update decisions.

The ledger has no unique key: a (dx_value, period) collects many entries from retries, reruns and
different org-unit roots. Its state is always the latest entry by (updated_at, id). Resume and
update decisions are anti joins of the planned units against that state or against stored facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions import json as J

FACT_COLUMNS = (
    "countyName",
    "subCountyName",
    "wardName",
    "facilityName",
    "orgUnitID",
    "siteCode",
    "dx_value",
    "start_date",
    "end_date",
    "period",
    "value",
    "data_element_name",
    "data_element_code",
    "program_area",
    "dataset",
)

# Columns the stored facts table declares NOT NULL, in table order.
REQUIRED_FACT_COLUMNS = (
    "countyName",
    "subCountyName",
    "wardName",
    "facilityName",
    "orgUnitID",
    "siteCode",
    "dx_value",
    "start_date",
    "end_date",
    "period",
)

COMPLETED = "completed"
FAILED = "failed"


def validate_facts(facts: DataFrame) -> DataFrame:
    """Adds ``reasons`` ('<column> is null' per missing required value) and ``accepted``."""
    reasons = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in REQUIRED_FACT_COLUMNS])
    )
    return facts.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def unit_outcomes(responses: DataFrame) -> DataFrame:
    """Ledger entries of a run: each uid of each request completed (a 200 with a JSON object body,
    rows or not) or failed, at the response's fetch time."""
    ok = (F.col("status") == 200) & J.is_object("body")
    return responses.select(
        F.posexplode(F.split("dx", ";")).alias("place", "dx_value"),
        "period",
        F.when(F.coalesce(ok, F.lit(False)), F.lit(COMPLETED)).otherwise(F.lit(FAILED)).alias("status"),
        F.col("fetched_at").alias("updated_at"),
        F.col("request_id"),
    )


def ledger_entries(outcomes: DataFrame, last_id: int) -> DataFrame:
    """Outcomes as ledger rows, with ids after ``last_id`` that follow the requests.

    Each request has room for 4096 elements, far more than a request path can name.
    """
    return outcomes.select(
        (F.lit(last_id + 1) + F.col("request_id") * 4096 + F.col("place")).alias("id"), "dx_value", "period", "status", "updated_at"
    )


def latest_status(ledger: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Latest entry per (dx_value, period) by updated_at; on a tie a new outcome beats a stored
    entry, then the larger id wins."""
    stored = ledger.select(
        "dx_value", "period", "status", "updated_at", F.lit(0).alias("_new"), F.col("id").alias("_id")
    )
    entries = stored
    if outcomes is not None:
        entries = stored.unionByName(
            outcomes.select(
                "dx_value", "period", "status", "updated_at", F.lit(1).alias("_new"), F.col("request_id").alias("_id")
            )
        )
    order = F.struct("updated_at", "_new", "_id")
    return entries.groupBy("dx_value", "period").agg(
        F.max_by(F.struct("status", "updated_at"), order).alias("_latest")
    ).select("dx_value", "period", F.col("_latest.status").alias("status"), F.col("_latest.updated_at").alias("updated_at"))


def skip_completed(units: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units whose latest ledger status is not exactly 'completed' (failed, other or unseen), with that status."""
    state = latest_status(ledger).select("dx_value", "period", F.col("status").alias("last_status"))
    return units.join(state, ["dx_value", "period"], "left").filter(
        F.col("last_status").isNull() | (F.col("last_status") != COMPLETED)
    )


def skip_loaded(units: DataFrame, facts: DataFrame) -> DataFrame:
    """Units without any stored fact of equal dx_value and period; load times are not compared."""
    loaded = facts.select("dx_value", "period").distinct()
    return units.join(loaded, ["dx_value", "period"], "left_anti")


def latest_load(facts: DataFrame) -> DataFrame:
    """Newest updated_at per (period, dx_value) of stored facts."""
    return facts.groupBy("period", "dx_value").agg(F.max("updated_at").alias("updated_at"))
