"""Pulls from the reporting services: requests to landed answers to stored tables.

Each pull lands its answers in a folder of its own first, so that lost executors never ask a service
twice, and returns the answers that failed. The other requests go on and their rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.operators import upsert as U
from sitetally.operators.work_units import NDW_PAGE_SIZE
from sitetally.plans.analytics import load_analytics
from sitetally.plans.metadata import refresh_dimensions
from sitetally.sinks.tables import PARTITION_COLUMN, period_partition, read_current, replace_table, saved, upsert_table
from sitetally.sources.fetch import Transport, failed_requests, fetch_pages, fetch_payloads, land_payloads
from sitetally.sources.ndw import ndw_rows, read_extract
from sitetally.sources.payloads import read_data_values, read_metadata, read_org_units

#: What a data-value request tells about the rows of its answer.
DELIVERY = ("system", "dataset", "batch_id", "asked_at")
#: Order in which pulled data values arrive: by request, then by place in the answer.
PULL_ORDER = ("asked_at", "batch_id", "dataset", "position")


def pull_data_values(
    spark: SparkSession, requests: DataFrame, make_transport: Callable[[], Transport], table: str, landing: str
) -> DataFrame:
    """Fetch data-value sets and upsert their rows into the stored table; returns the failed answers.

    ``requests`` has request_id, path and the columns of ``DELIVERY``. ``landing`` is a new folder.
    Pulling the same deliveries again changes nothing that ``pulled_values`` returns.
    """
    answers = land_payloads(spark, fetch_payloads(requests, make_transport, keep=DELIVERY), landing)
    values = read_data_values(answers.filter("status = 200"), "body", keep=DELIVERY)
    columns = U.VALUE_COLUMNS + PULL_ORDER
    merged = U.current_values(values, keep=columns, with_id=True, order=PULL_ORDER)
    upsert_table(table, merged.withColumn(PARTITION_COLUMN, period_partition("period")))
    return failed_requests(answers)


def pulled_values(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of a table that ``pull_data_values`` fills, with the delivery each came from."""
    return read_current(spark, table, order=PULL_ORDER).select("system", "dataset", "batch_id", *U.FIVE_KEY, *U.MEASURED)


def pull_ndw(
    spark: SparkSession,
    requests: DataFrame,
    make_transport: Callable[[], Transport],
    table: str,
    landing: str,
    page_size: int = NDW_PAGE_SIZE,
) -> DataFrame:
    """Fetch every page of NDW extracts and replace the stored NDW table; returns the failed pages.

    ``requests`` has request_id, indicator and the path that ``ndw_requests`` gives. ``landing`` is a
    new folder. If any page failed, the stored table stays as it was: a table that lacks pages looks like
    a drop in the numbers. The pages that were read stay in ``landing``.
    """
    pages = land_payloads(spark, fetch_pages(requests, make_transport, page_size, keep=("indicator",)), landing)
    failed = failed_requests(pages)
    if failed.isEmpty():
        replace_table(ndw_rows(read_extract(pages, keep=("indicator",))), table)
    return failed


def pull_metadata(
    spark: SparkSession, requests: DataFrame, make_transport: Callable[[], Transport], table: str, landing: str
) -> DataFrame:
    """Fetch the metadata of the systems and replace the stored dimensions; returns the failed answers.

    ``requests`` has request_id and the columns of ``metadata_requests``, one request or several for each
    system and kind. ``landing`` is a new folder. A dimension is replaced whole if all its requests were
    answered and its ids are unique and not missing; otherwise the stored one stays.
    """
    asked = ("system", "kind")
    answers = land_payloads(spark, fetch_payloads(requests, make_transport, keep=asked), landing)
    failed = failed_requests(answers)
    # One row for each request.
    whole = answers.join(F.broadcast(failed.select(*asked).distinct()), list(asked), "left_anti")
    named = [
        read_metadata(whole.filter(F.col("kind") == kind), kind, "body", keep=("system",))
        for kind in ("dataElements", "categoryOptionCombos")
    ]
    units = read_org_units(whole.filter("kind = 'organisationUnits'"), "body", keep=("system",)).withColumn("kind", F.lit("organisationUnits"))
    refresh_dimensions(saved(named[0].unionByName(named[1]).unionByName(units, allowMissingColumns=True)), table)
    return failed


def pull_analytics(
    spark: SparkSession,
    requests: DataFrame,
    catalogue: DataFrame,
    make_transport: Callable[[], Transport],
    facts: str,
    quarantine: str,
    ledger: str,
    landing: str,
) -> tuple[DataFrame, DataFrame]:
    """Run an analytics load: fetch, store the facts, then record each unit; returns its facts and the failed answers.

    ``requests`` comes from ``resumed_requests`` over the stored ``ledger``, so that a load that stopped is
    run again by the same call and asks only for what isn't completed. Facts are written before the
    ledger. So a stop in between may store a fact twice, but never loses one. ``landing`` is a new folder.
    """
    run = ("period", "dx", "start_date", "end_date")
    answers = land_payloads(spark, fetch_payloads(requests, make_transport, keep=run), landing)
    return load_analytics(spark, answers, catalogue, facts, quarantine, ledger), failed_requests(answers)
