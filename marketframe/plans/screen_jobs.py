"""Screening jobs: latest fundamental ratios of every sheet, screens, funnel, weekly list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.dates import iso_week_keys, resolve_date
from marketframe.operators import screen as sc
from marketframe.sources.sinks import clear_partition, new_run_folder, write_partitioned
from marketframe.sources.tables import read_table

log = logging.getLogger(__name__)

# Criteria tables are configuration; they are read to the driver to build one predicate,
# and a table far beyond configuration size is refused rather than collected.
MAX_CRITERIA = 10_000


def sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratio_sheets").select("symbol", "row_idx", "item_en", "values")


def records(spark: SparkSession, root: str) -> DataFrame:
    return sc.sheet_records(sheets(spark, root)).select("symbol", *sc.METRIC_COLUMNS)


def criteria_of(spark: SparkSession, root: str, screen: str | None = None) -> dict[str, list]:
    """Applicable criteria per screen name, in threshold_id order."""
    rows = read_table(spark, root, "screen_thresholds")
    if screen is not None:
        rows = rows.where(F.col("screen") == screen)
    got = rows.select("threshold_id", "screen", "field", "op", "value").limit(MAX_CRITERIA + 1).collect()
    if len(got) > MAX_CRITERIA:
        raise ValueError(f"more than {MAX_CRITERIA} screen criteria; not a configuration table")
    by_screen: dict[str, list] = {}
    for r in sorted(got, key=lambda r: r["threshold_id"]):
        by_screen.setdefault(r["screen"], []).append(r.asDict())
    out = {name: sc.applicable_criteria(rs) for name, rs in by_screen.items()}
    if screen is not None:
        out.setdefault(screen, [])
    return out


def sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    """One typed cell per sheet row and period."""
    return sc.sheet_cells(sheets(spark, root))


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    """Latest fiscal period of every sheet with a period."""
    return sc.latest_period(sheets(spark, root))


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The five screening ratios at every sheet's latest period."""
    return sc.latest_metrics(sheets(spark, root))


def threshold_screen(spark: SparkSession, root: str, screen: str = "default") -> DataFrame:
    """Records passing every applicable criterion of one screen."""
    crit = criteria_of(spark, root, screen)[screen]
    return records(spark, root).where(sc.screen_predicate(crit))


def screen_funnel(spark: SparkSession, root: str, screen: str = "default") -> DataFrame:
    """Records remaining after each successive criterion of one screen."""
    crit = criteria_of(spark, root, screen)[screen]
    return sc.screen_funnel(records(spark, root), crit)


def screen_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Which symbols each configured screen keeps."""
    return sc.memberships(records(spark, root), criteria_of(spark, root)).select(
        "symbol", *sc.METRIC_COLUMNS, "screen")


def watchlist_records(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    """Records of the list's symbols, matched to sheets exactly (case and spaces count)."""
    wl = read_table(spark, root, "watchlist").where(F.col("list_name") == list_name).select("symbol").distinct()
    return records(spark, root).join(wl, "symbol", "left_semi")


def run_weekly_screen(spark: SparkSession, root: str, out_root: str, target_date=None,
                      list_name: str = "weekly", screen: str = "default") -> dict:
    """Screen a watchlist and write the passing symbols under the ISO week of the date.

    The week's partition is replaced; when the list had symbols with sheets but none
    passed, the partition is cleared so no stale rows remain. Returns the funnel counts.
    """
    day = resolve_date(target_date)
    week_year, week = (c for c in iso_week_keys(F.lit(day)))
    crit = criteria_of(spark, root, screen)[screen]
    recs = watchlist_records(spark, root, list_name)
    funnel = {r["step"]: r["remaining"] for r in sc.screen_funnel(recs, crit).collect()}
    log.info("weekly screen funnel: %s", funnel)
    passing = recs.where(sc.screen_predicate(crit)).withColumn("year", week_year).withColumn("week", week)
    keys = spark.range(1).select(week_year.alias("y"), week.alias("w")).first()
    if funnel.get(0, 0) > 0 and funnel.get(len(crit), 0) == 0:
        clear_partition(spark, out_root, schemas.SCREEN, {"year": keys["y"], "week": keys["w"]})
    elif funnel.get(0, 0) > 0:
        write_partitioned(passing, out_root, ["year", "week"], ["symbol"])
    return {"funnel": funnel, "year": keys["y"], "week": keys["w"]}


def weekly_screen(spark: SparkSession, root: str, target_date=None, list_name: str = "weekly",
                  screen: str = "default") -> DataFrame:
    """Screen the weekly watchlist and publish the passing symbols under the ISO week."""
    out_root = new_run_folder(spark, "weekly_screen")
    res = run_weekly_screen(spark, root, out_root, target_date, list_name, screen)
    if res["funnel"].get(0, 0) == 0:
        return spark.createDataFrame([], schemas.SCREEN)
    table = spark.read.schema(schemas.SCREEN).parquet(out_root)
    return table.where((F.col("year") == res["year"]) & (F.col("week") == res["week"]))


_NUM = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

SHEET_CELLS_SQL = f"""
SELECT symbol, row_idx, item_en, (u.i - 1)::INT AS period_idx, values[u.i] AS value,
       CASE WHEN regexp_full_match(trim(values[u.i]), {_NUM}) THEN TRY_CAST(trim(values[u.i]) AS DOUBLE) END AS value_num
FROM ratio_sheets, LATERAL (SELECT unnest(range(1, len(values) + 1)) AS i) u
"""

_RECORDS_SQL = f"""
WITH c AS ({SHEET_CELLS_SQL}),
m AS (SELECT symbol, max(len(values)) AS m FROM ratio_sheets GROUP BY symbol HAVING max(len(values)) > 0),
yr AS (SELECT symbol, min(row_idx) AS row_idx FROM ratio_sheets WHERE item_en = 'Ratio Year Id' GROUP BY symbol),
y AS (SELECT c.symbol, c.period_idx, COALESCE(TRY_CAST(trunc(c.value_num) AS INT), 0) AS year
      FROM c JOIN yr USING (symbol, row_idx)),
best AS (SELECT symbol, arg_max(period_idx, (year, -period_idx)) AS period_idx, max(year) AS year
         FROM y WHERE year > 0 GROUP BY symbol),
p AS (SELECT m.symbol, COALESCE(best.period_idx, m.m - 1)::INT AS period_idx, COALESCE(best.year, 0)::INT AS year
      FROM m LEFT JOIN best USING (symbol)),
lab AS (SELECT symbol, item_en, max(row_idx) AS row_idx FROM ratio_sheets GROUP BY ALL),
v AS (SELECT p.symbol, lab.item_en, c.value_num FROM p JOIN lab USING (symbol)
      JOIN c ON c.symbol = p.symbol AND c.row_idx = lab.row_idx AND c.period_idx = p.period_idx)
SELECT p.symbol,
  max(CASE WHEN item_en = 'P/E' THEN value_num END) AS pe_ratio,
  max(CASE WHEN item_en = 'P/B' THEN value_num END) AS pb_ratio,
  max(CASE WHEN item_en = 'ROE (%)' THEN value_num END) AS roe,
  max(CASE WHEN item_en = 'Debt/Equity' THEN value_num END) AS de_ratio,
  max(CASE WHEN item_en = 'Current Ratio' THEN value_num END) AS current_ratio,
  p.period_idx, p.year
FROM p LEFT JOIN v USING (symbol) GROUP BY p.symbol, p.period_idx, p.year
"""

LATEST_PERIOD_SQL = f"SELECT symbol, period_idx, year FROM ({_RECORDS_SQL})"
LATEST_METRICS_SQL = f"SELECT symbol, pe_ratio, pb_ratio, roe, de_ratio, current_ratio, period_idx FROM ({_RECORDS_SQL})"

_CRITERIA_SQL = """
SELECT screen, field, COALESCE(op, '<=') AS op, value FROM screen_thresholds
WHERE field IN ('pe_ratio', 'pb_ratio', 'roe', 'de_ratio', 'current_ratio')
  AND COALESCE(op, '<=') IN ('<', '<=', '>', '>=', '==') AND value IS NOT NULL
"""

_PASS_SQL = """
COALESCE(CASE k.op WHEN '<' THEN x < k.value WHEN '<=' THEN x <= k.value WHEN '>' THEN x > k.value
                   WHEN '>=' THEN x >= k.value WHEN '==' THEN x = k.value END, false)
"""
_FIELD_SQL = """(CASE k.field WHEN 'pe_ratio' THEN r.pe_ratio WHEN 'pb_ratio' THEN r.pb_ratio WHEN 'roe' THEN r.roe
    WHEN 'de_ratio' THEN r.de_ratio WHEN 'current_ratio' THEN r.current_ratio END)"""

SCREEN_MEMBERSHIPS_SQL = f"""
WITH r AS ({_RECORDS_SQL}), k AS ({_CRITERIA_SQL}), s AS (SELECT DISTINCT screen FROM screen_thresholds)
SELECT r.symbol, r.pe_ratio, r.pb_ratio, r.roe, r.de_ratio, r.current_ratio, s.screen
FROM r, s
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.screen = s.screen AND NOT {_PASS_SQL.replace('x', _FIELD_SQL)})
"""

THRESHOLD_SCREEN_SQL = f"""
SELECT symbol, pe_ratio, pb_ratio, roe, de_ratio, current_ratio FROM ({SCREEN_MEMBERSHIPS_SQL}) WHERE screen = 'default'
"""

SCREEN_FUNNEL_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
k AS (SELECT row_number() OVER (ORDER BY threshold_id) AS step, * FROM (
        SELECT threshold_id, field, COALESCE(op, '<=') AS op, value FROM screen_thresholds
        WHERE screen = 'default' AND field IN ('pe_ratio', 'pb_ratio', 'roe', 'de_ratio', 'current_ratio')
          AND COALESCE(op, '<=') IN ('<', '<=', '>', '>=', '==') AND value IS NOT NULL)),
f AS (SELECT r.symbol, k.step, {_PASS_SQL.replace('x', _FIELD_SQL)} AS ok FROM r, k),
first_fail AS (SELECT r.symbol, COALESCE(min(f.step) FILTER (WHERE NOT f.ok), 1000000) AS fails_at
               FROM r LEFT JOIN f USING (symbol) GROUP BY r.symbol)
SELECT 0 AS step, NULL::VARCHAR AS criterion, (SELECT count(*) FROM r) AS remaining
UNION ALL
SELECT k.step::INT, k.field || ' ' || k.op || ' ' || k.value::VARCHAR,
       (SELECT count(*) FROM first_fail WHERE fails_at > k.step)
FROM k
"""

WEEKLY_SCREEN_SQL = f"""
WITH r AS ({_RECORDS_SQL}), k AS ({_CRITERIA_SQL}),
w AS (SELECT DISTINCT symbol FROM watchlist WHERE list_name = 'weekly')
SELECT r.symbol, r.pe_ratio, r.pb_ratio, r.roe, r.de_ratio, r.current_ratio,
       lpad(CAST(isoyear(current_date) AS VARCHAR), 4, '0') AS year, lpad(CAST(week(current_date) AS VARCHAR), 2, '0') AS week
FROM r JOIN w USING (symbol)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.screen = 'default' AND NOT {_PASS_SQL.replace('x', _FIELD_SQL)})
"""
