"""Column functions that decode names and codes as the reporting systems write them.

All functions take and return Spark Columns and stay inside whole-stage codegen. Splitting follows
``substring_index`` semantics: when the delimiter is absent the whole text is returned, and nothing
is trimmed unless said so, because the indicator rules match on the stray spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that DATIM puts in front of facility codes; removed case-sensitively.
DATIM_SITE_PREFIX = "Keipsl"

# Leading numeric part of a count stored as text: spaces skipped, optional minus, digits and an
# optional fraction. Text without such a prefix counts as 0, as SQL engines do when they sum text.
NUMERIC_PREFIX_PATTERN = r"^\s*(-?[0-9]+(\.[0-9]+)?)"

# An integer count cell: optional spaces, optional sign, digits, optional spaces.
INTEGER_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# Leading or trailing white space in the Unicode sense (spaces, tabs, line breaks, no-break space).
EDGE_WHITESPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_category_combo(name: Column | str) -> dict[str, Column]:
    """Split an option-combo name 'age, sex, status' into its three untrimmed parts."""
    n = _col(name)
    return {
        "age_group": F.substring_index(n, ",", 1),
        "sex": F.substring_index(F.substring_index(n, ",", 2), ",", -1),
        "hiv_status": F.substring_index(n, ",", -1),
    }


def disaggregation(name: Column | str) -> Column:
    """Third comma-separated part of a DATIM element name, spaces trimmed."""
    n = _col(name)
    return F.trim(F.substring_index(F.substring_index(n, ",", 3), ",", -1))


def modality(name: Column | str) -> Column:
    """Testing modality of elements that report received results; NULL for other elements."""
    n = _col(name)
    after_colon = F.lower(F.substring_index(n, ":", -1))
    return F.when(
        after_colon.contains("received results"),
        F.trim(F.substring_index(disaggregation(n), "/", 1)),
    )


def decode_data_element(name: Column | str) -> dict[str, Column]:
    """Split a DATIM element name 'AREA (N, DSD, Disagg): text' into program area and parts."""
    n = _col(name)
    return {
        "program_area": F.substring_index(n, "(", 1),
        "service_del": F.substring_index(F.substring_index(n, ",", 2), ",", -1),
        "numerdom": F.substring_index(F.substring_index(n, "(", -1), ",", 1),
        "disaggregation": disaggregation(n),
        "modality": modality(n),
    }


def form_code(name: Column | str) -> Column:
    """KHIS form code such as 'HV01-20': the text after the last space of the element name."""
    return F.substring_index(_col(name), " ", -1)


def site_code(code: Column | str) -> Column:
    """Plain site code: every DATIM prefix removed, then spaces (not tabs) trimmed."""
    return F.trim(F.replace(_col(code), F.lit(DATIM_SITE_PREFIX), F.lit("")))


def numeric_prefix(value: Column | str) -> Column:
    """Count text summed as decimal(38,6) by its numeric prefix; no prefix is 0 and NULL stays NULL."""
    v = _col(value)
    prefix = F.regexp_extract(v, NUMERIC_PREFIX_PATTERN, 1)
    return F.when(
        v.isNotNull(),
        F.coalesce(prefix.try_cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)")),
    )


def parse_count(text: Column | str) -> Column:
    """Integer count of an analytics cell; empty, NULL, fractions and any other text are NULL."""
    t = _col(text)
    return F.when(
        t.rlike(INTEGER_TEXT_PATTERN),
        F.trim(t).try_cast("bigint"),
    )


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(text), EDGE_WHITESPACE_PATTERN, "")


def remove_word(text: Column | str, word: str) -> Column:
    """Remove every occurrence of ``word`` (case-sensitive) anywhere in the text."""
    return F.replace(_col(text), F.lit(word), F.lit(""))


def clean_admin_names(county: Column | str, sub_county: Column | str, ward: Column | str) -> dict[str, Column]:
    """Hierarchy names without their ' County', ' Sub County' and ' Ward' suffix words."""
    return {
        "countyName": remove_word(county, " County"),
        "subCountyName": remove_word(sub_county, " Sub County"),
        "wardName": remove_word(ward, " Ward"),
    }


def comparable_name(name: Column | str) -> Column:
    """Name for cross-system comparison: lower case, trimmed, runs of white space collapsed."""
    return F.lower(strip_whitespace(F.regexp_replace(_col(name), r"(?U)\s+", " ")))
