"""Audit timestamps of data values ('created', 'lastUpdated') as UTC instants.

Deliveries write ISO text in several forms: with or without a fraction, with an offset '+0300',
'+03:00' or 'Z', without one, or a date alone. Text without an offset is read as UTC; the result
never depends on the session time zone because the offset is always made explicit before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
ISO_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})"
ISO_INSTANT_PATTERN = f"^{ISO_DATE}T{ISO_TIME}{ISO_OFFSET}?$"
ISO_DATE_PATTERN = f"^{ISO_DATE}$"


def parse_audit_timestamp(text: Column | str) -> Column:
    """UTC instant of an ISO text; NULL, empty or any other form gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    has_offset = t.rlike(f"{ISO_OFFSET}$")
    explicit = (
        F.when(t.rlike(ISO_DATE_PATTERN), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(ISO_INSTANT_PATTERN) & has_offset, t)
        .when(t.rlike(ISO_INSTANT_PATTERN), F.concat(t, F.lit("Z")))
    )
    return explicit.try_cast("timestamp")
