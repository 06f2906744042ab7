"""Indicator rules as data.

Each rule names a source system, the indicator it feeds, the conditions a row must meet and the
periods it covers. Conditions compare text ignoring case unless said otherwise; the stray spaces in
the DATIM values ('HTS_TST ', ' Positive') are part of the text and must match.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Condition:
    field: str
    op: str  # 'in', 'eq', 'contains' or 'like' (SQL LIKE, '_' is any one character)
    values: tuple[str, ...]
    ignore_case: bool = True


@dataclass(frozen=True)
class Rule:
    source: str
    indicator: str
    conditions: tuple[Condition, ...]
    periods: tuple[str, ...] | None = None
    label: str | None = None  # label in row-level extracts when it differs from the indicator
    stock: bool = False  # a stock (patients on treatment) is read at the last month of a quarter
    labelled: bool = True  # NDW extracts carry no label

    @property
    def detail_label(self) -> str | None:
        if not self.labelled:
            return None
        return self.label or self.indicator


@dataclass(frozen=True)
class SourceProfile:
    """Columns of a source's row table that the rules read."""

    name: str
    site_code: str
    site_name: str
    period: str
    value: str
    value_is_text: bool


SOURCES = ("KHIS", "DATIM", "NDW")

PROFILES = {
    "KHIS": SourceProfile("KHIS", "siteCode", "orgUnitName", "period", "value", True),
    "DATIM": SourceProfile("DATIM", "siteCode", "orgUnitName", "quarter", "value", True),
    "NDW": SourceProfile("NDW", "siteCode", "facilityName", "ReportMonth_Year", "value", False),
}


def _codes(prefix: str, first: int, last: int, width: int) -> tuple[str, ...]:
    """Form codes prefix-first .. prefix-last, zero-padded to ``width`` digits."""
    return tuple(f"{prefix}-{n:0{width}d}" for n in range(first, last + 1))


# KHIS form codes of each indicator.
KHIS_HTS_TST_POS_CODES = _codes("HV01", 17, 25, 2)
KHIS_TX_CURR_CODES = _codes("HV03", 28, 37, 3)
KHIS_MAT_HAART_CODES = ("HV02-16", "HV02-17", "HV02-18", "HV02-19", "HV02-21")
KHIS_INFANT_PROPHYLAXIS_CODES = _codes("HV02", 39, 41, 2)

# DATIM element id of TX_CURR in these deliveries.
DATIM_TX_CURR_ELEMENT = "Pk8dWn2sLqT"

KHIS_HTS_TST_POS = Rule("KHIS", "HTS_TST_POS", (Condition("numerdom", "in", KHIS_HTS_TST_POS_CODES),))
KHIS_TX_CURR = Rule(
    "KHIS", "TX_CURR", (Condition("numerdom", "in", KHIS_TX_CURR_CODES),), periods=("202406",), stock=True
)
KHIS_MAT_HAART = Rule(
    "KHIS", "MAT_HAART", (Condition("numerdom", "in", KHIS_MAT_HAART_CODES),), label="PMTCT_ART(MAT HAART)"
)
KHIS_INFANT_PROPHYLAXIS = Rule(
    "KHIS", "Infant Profilaxis", (Condition("numerdom", "in", KHIS_INFANT_PROPHYLAXIS_CODES),)
)
DATIM_HTS_TST_POS = Rule(
    "DATIM",
    "HTS_TST_POS",
    (Condition("program_area", "eq", ("HTS_TST ",)), Condition("hiv_status", "eq", (" Positive",))),
    periods=("2024Q3",),
)
DATIM_TX_CURR = Rule(
    "DATIM", "TX_CURR", (Condition("dataElementId", "contains", (DATIM_TX_CURR_ELEMENT,)),), periods=("2024Q3",)
)
DATIM_MAT_HAART = Rule(
    "DATIM", "MAT_HAART", (Condition("program_area", "like", ("%PMTCT_ART%",)),), periods=("2024Q3",)
)
NDW_HTS_TST_POS = Rule(
    "NDW",
    "HTS_TST_POS",
    (Condition("indicatorName", "eq", ("HTSTSTPOS",), ignore_case=False),),
    periods=("202404", "202405", "202406"),
    labelled=False,
)
NDW_TX_CURR = Rule(
    "NDW",
    "TX_CURR",
    (Condition("indicatorName", "eq", ("TXCURR",), ignore_case=False),),
    periods=("202406",),
    stock=True,
    labelled=False,
)

DEFAULT_RULES = (
    KHIS_HTS_TST_POS,
    KHIS_TX_CURR,
    KHIS_MAT_HAART,
    KHIS_INFANT_PROPHYLAXIS,
    DATIM_HTS_TST_POS,
    DATIM_TX_CURR,
    DATIM_MAT_HAART,
    NDW_HTS_TST_POS,
    NDW_TX_CURR,
)


def rules_for(source: str, rules=DEFAULT_RULES) -> tuple[Rule, ...]:
    return tuple(r for r in rules if r.source == source)


def without_periods(rules=DEFAULT_RULES) -> tuple[Rule, ...]:
    """The same rules over all periods."""
    return tuple(replace(r, periods=None) for r in rules)
