"""Indicators from declarative rules, the pivot across sources and the concordance ratios.

All rules of a source are evaluated in one scan: each row is tagged with the rules it matches
(``explode`` of the matching rule numbers), so a row matching two rules counts for both and a
source is read once however many rules it has. Sums run on decimal(38,6) and are cast to double
only in the pivot, so the totals do not depend on the order in which partial sums meet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions.periods import general_fiscal_quarter, is_quarter_last_month, periods_of_quarters
from sitetally.functions.text import numeric_prefix
from sitetally.rules import DEFAULT_RULES, PROFILES, SOURCES, Condition, Rule

SUM_TYPE = "decimal(38,6)"
LONG_COLUMNS = ("source", "indicator", "siteCode", "siteName", "value", "quarter")


def condition_column(cond: Condition, resolve=F.col) -> Column:
    """Boolean column for one rule condition; ``resolve`` maps a field name to its column."""
    col = resolve(cond.field)
    vals = list(cond.values)
    if cond.ignore_case:
        col = F.lower(col)
        vals = [v.lower() for v in vals]
    if cond.op == "in":
        return col.isin(vals)
    if cond.op == "eq":
        return col == F.lit(vals[0])
    if cond.op == "contains":
        return col.contains(vals[0])
    if cond.op == "like":
        return col.like(vals[0])
    raise ValueError(f"unknown rule operator {cond.op!r}")


def rule_predicate(rule: Rule, resolve=F.col, with_periods: bool = True) -> Column:
    """Row predicate of a rule: all its conditions, and its periods when it has any."""
    pred = F.lit(True)
    for cond in rule.conditions:
        pred = pred & condition_column(cond, resolve)
    if with_periods and rule.periods is not None:
        pred = pred & resolve(PROFILES[rule.source].period).isin(list(rule.periods))
    return F.coalesce(pred, F.lit(False))


def wanted_values(rules: Sequence[Rule], field_map: dict[str, str]) -> list[tuple[Column, Column | None]]:
    """For each KHIS or DATIM rule, what its rows' elements and landed periods satisfy (None: any period)."""
    found = []
    for rule in rules:
        if rule.source not in ("KHIS", "DATIM"):
            continue
        element = F.col("system") == rule.source
        for c in rule.conditions:
            if c.field in field_map:
                element = element & condition_column(c, lambda f: F.col(field_map[f]))
        period = None
        if rule.periods is not None:
            landed = rule.periods if PROFILES[rule.source].period == "period" else periods_of_quarters(rule.periods)
            period = None if landed is None else F.col("period").isin(list(landed))
        found.append((element, period))
    return found


def _pick(values: Sequence, idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def _by_source(rules: Sequence[Rule], source: Column, column_of) -> Column:
    """CASE over the sources of ``rules``: the column ``column_of(profile)`` of the row's source."""
    expr = None
    for s in dict.fromkeys(r.source for r in rules):
        c = column_of(PROFILES[s])
        expr = F.when(source == s, c) if expr is None else expr.when(source == s, c)
    return expr


def tag_rows(
    rows: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    with_periods: bool = True,
    system_col: str | None = None,
) -> DataFrame | None:
    """Rows once per matching rule, with ``source``, ``indicator``, ``label`` and ``stock`` columns.

    With ``system_col`` one table holds rows of several systems (the combined master) and a rule
    only matches rows of its own source, so every system is tagged in the same scan.
    """
    rs = tuple(rules)
    if not rs:
        return None

    def pred(r: Rule) -> Column:
        p = rule_predicate(r, with_periods=with_periods)
        return p & (F.col(system_col) == r.source) if system_col else p

    tags = F.array_compact(F.array(*[F.when(pred(r), F.lit(i)) for i, r in enumerate(rs)]))
    tagged = rows.withColumn("_rule", F.explode(tags))
    return (
        tagged.withColumn("source", _pick([r.source for r in rs], F.col("_rule")))
        .withColumn("indicator", _pick([r.indicator for r in rs], F.col("_rule")))
        .withColumn("label", _pick([r.detail_label for r in rs], F.col("_rule")).cast("string"))
        .withColumn("stock", _pick([r.stock for r in rs], F.col("_rule")))
        .drop("_rule")
    )


def rule_values(rules: Sequence[Rule]) -> Column:
    """Summable value of a tagged row: text by its numeric prefix, numbers as they are."""
    return _by_source(
        rules,
        F.col("source"),
        lambda p: numeric_prefix(F.col(p.value)) if p.value_is_text else F.col(p.value).cast(SUM_TYPE),
    )


def tagged_long(rows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, system_col: str | None = None) -> DataFrame | None:
    """Rule-tagged rows projected to the long layout (source, indicator, site, value, period), before summing."""
    rs = tuple(rules)
    tagged = tag_rows(rows, rs, system_col=system_col)
    if tagged is None:
        return None
    src = F.col("source")
    return tagged.select(
        "source",
        "indicator",
        _by_source(rs, src, lambda p: F.col(p.site_code)).alias("siteCode"),
        _by_source(rs, src, lambda p: F.col(p.site_name)).alias("siteName"),
        rule_values(rs).alias("value"),
        _by_source(rs, src, lambda p: F.col(p.period)).alias("quarter"),
    )


def indicator_sums(tagged: DataFrame) -> DataFrame:
    """Sum per (source, indicator, siteCode, siteName, quarter); NULL keys group together."""
    return tagged.groupBy("source", "indicator", "siteCode", "siteName", "quarter").agg(
        F.sum("value").cast(SUM_TYPE).alias("value")
    ).select(*LONG_COLUMNS)


def union_all(frames: Sequence[DataFrame | None]) -> DataFrame:
    parts = [f for f in frames if f is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pivot_sources(long: DataFrame, sources: Sequence[str] = SOURCES, keys: Sequence[str] = ("indicator", "siteCode")) -> DataFrame:
    """One row per key with one double column per source: the sum over all its periods and names.

    Rows with a NULL siteCode are dropped; a source without rows (or with a NULL sum) gives 0.0.
    Works on summed long rows and on tagged rows alike, since a sum of sums is the sum.
    """
    aggs = [
        F.coalesce(F.sum(F.when(F.col("source") == s, F.col("value"))).cast("double"), F.lit(0.0)).alias(s)
        for s in sources
    ]
    wide = long.filter(F.col("siteCode").isNotNull()).groupBy(*keys).agg(*aggs)
    return wide.select(*keys, *sorted(sources))


def concordance_ratios(wide: DataFrame, baseline: str = "KHIS", others: Sequence[str] = ("DATIM", "NDW")) -> DataFrame:
    """Adds ``concordance_<baseline>_to_<other>`` = other / baseline * 100, 0.0 when the baseline is 0."""
    out = wide
    for o in others:
        out = out.withColumn(
            f"concordance_{baseline}_to_{o}",
            F.when(F.col(baseline) != 0, F.col(o) / F.col(baseline) * 100).otherwise(F.lit(0.0)),
        )
    return out


def concordance(tagged: DataFrame, keys: Sequence[str] = ("indicator", "siteCode")) -> DataFrame:
    return concordance_ratios(pivot_sources(tagged, keys=keys))


def fiscal_quarter_rows(
    rows: DataFrame, rules: Sequence[Rule], period_col: str, system_col: str | None = None
) -> DataFrame | None:
    """Tagged rows over all periods, labelled with their October-year fiscal quarter.

    Flows keep every month of the quarter; stocks reported monthly keep only the quarter's last
    month. Periods that are neither a month nor a quarter are dropped.
    """
    rs = tuple(rules)
    tagged = tag_rows(rows, rs, with_periods=False, system_col=system_col)
    if tagged is None:
        return None
    p = F.col(period_col)
    fq = general_fiscal_quarter(p)
    monthly = p.rlike(r"^[0-9]{6}$")
    keep = fq.isNotNull() & (~F.col("stock") | ~monthly | is_quarter_last_month(p))
    src = F.col("source")
    return tagged.filter(keep).select(
        "source",
        "indicator",
        _by_source(rs, src, lambda pr: F.col(pr.site_code)).alias("siteCode"),
        fq.alias("fiscal_quarter"),
        rule_values(rs).alias("value"),
    )


def coverage_gaps(tagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per (indicator, siteCode): the sources with a rule for the indicator but no row for the site."""
    present = tagged.filter(F.col("siteCode").isNotNull()).groupBy("indicator", "siteCode").agg(
        *[F.max(F.col("source") == s).alias(f"_has_{s}") for s in SOURCES]
    )
    expected = {s: sorted({r.indicator for r in rules if r.source == s}) for s in SOURCES}
    missing = F.array_compact(
        F.array(
            *[
                F.when(F.col("indicator").isin(expected[s]) & ~F.coalesce(F.col(f"_has_{s}"), F.lit(False)), F.lit(s))
                for s in SOURCES
            ]
        )
    )
    return present.select("indicator", "siteCode", missing.alias("missing")).filter(F.size("missing") > 0)


def county_of_sites(facts: DataFrame) -> DataFrame:
    """County of each site code: its most frequent countyName among analytics facts, ties to the smallest."""
    counts = facts.groupBy("siteCode", "countyName").count()
    return counts.groupBy("siteCode").agg(
        F.min_by("countyName", F.struct((-F.col("count")).alias("n"), F.col("countyName"))).alias("county")
    )


def concordance_by_county(wide: DataFrame, site_county: DataFrame) -> DataFrame:
    """Pivoted site sums rolled up to counties ('Unknown' for sites without a county)."""
    joined = wide.join(site_county, "siteCode", "left").withColumn("county", F.coalesce("county", F.lit("Unknown")))
    rolled = joined.groupBy("indicator", "county").agg(
        F.count("*").alias("sites"), *[F.sum(s).alias(s) for s in sorted(SOURCES)]
    )
    return concordance_ratios(rolled)


def indicator_subtotals(long: DataFrame, site_county: DataFrame) -> DataFrame:
    """Indicator sums by county and quarter, with totals over either and over both, told apart by ``level``.

    Sites without a county are 'Unknown'. One aggregate gives all levels; sites are summed up first, so
    that only one row for each site and quarter is counted at every level.
    """
    keys = ("source", "indicator", "county", "quarter")
    county = F.coalesce("county", F.lit("Unknown")).alias("county")
    per_site = long.join(site_county, "siteCode", "left").groupBy("source", "indicator", county, "quarter", "siteCode").agg(F.sum("value").alias("value"))
    levels = [keys, keys[:3], (*keys[:2], "quarter"), keys[:2]]
    # A grouping id has a bit for each key, the last key's lowest, that is set where the key is summed over.
    level = F.element_at(F.array(*map(F.lit, ("county_period", "county", "period", "total"))), F.col("_level").cast("int") + 1)
    sums = per_site.groupingSets([[F.col(c) for c in given] for given in levels], *keys).agg(
        F.grouping_id(*keys).alias("_level"), F.sum("value").cast(SUM_TYPE).alias("value"), F.count_distinct("siteCode").alias("sites")
    )
    return sums.select("source", "indicator", level.alias("level"), "county", "quarter", "value", "sites")


def gap_drivers(wide: DataFrame, share: float = 80.0, by: Sequence[str] = ("indicator", "fiscal_quarter")) -> DataFrame:
    """The sites with the largest differences between KHIS and DATIM that make up ``share`` percent of all.

    Each group is ranked in one task, one narrow row for each of its sites.
    """
    gaps = wide.select(*by, "siteCode", "KHIS", "DATIM", F.abs(F.col("KHIS") - F.col("DATIM")).alias("gap")).filter("gap > 0")
    ranked = Window.partitionBy(*by).orderBy(F.desc("gap"), "siteCode")
    so_far = F.sum("gap").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = gaps.withColumns({"rank": F.row_number().over(ranked), "so_far": so_far, "total": F.sum("gap").over(Window.partitionBy(*by))})
    needed = (F.col("so_far") - F.col("gap")) * 100 < F.col("total") * share
    return placed.filter(needed).select(
        *by, "rank", "siteCode", "KHIS", "DATIM", "gap", (F.col("so_far") / F.col("total") * 100).alias("cumulative_share")
    )


def restatements(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of two concordance reports whose sums differ, side by side; a row that one lacks has zeros there."""
    figures = {**{s: s for s in sorted(SOURCES)}, "concordance_KHIS_to_DATIM": "concordance"}

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(*keys, *[F.col(c).alias(f"{short}_{name}") for c, short in figures.items()])

    both = side(before, "before").join(side(after, "after"), list(keys), "full").fillna(0.0)
    changed = [F.col(f"{s}_before") != F.col(f"{s}_after") for s in SOURCES]
    ordered = [f"{c}_{name}" for c in ("KHIS", "DATIM", "NDW", "concordance") for name in ("before", "after")]
    return both.filter(reduce(Column.__or__, changed)).select(*keys, *ordered)


def concordance_quantiles(ratios: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per indicator over sites reporting in both KHIS and DATIM: quartiles of the concordance and the count within 10 points."""
    both = ratios.filter((F.col("KHIS") > 0) & (F.col("DATIM") > 0))
    c = F.col("concordance_KHIS_to_DATIM")
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    return both.groupBy("indicator").agg(
        F.count("*").alias("sites"),
        F.count(F.when((c >= 90) & (c <= 110), 1)).alias("within_10"),
        q.alias("_q"),
    ).select(
        "indicator", "sites", "within_10",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )
