"""Fundamental screens: ratio-sheet cells, latest fiscal period, metrics, threshold screens.

A landed ratio sheet has one row per metric and one ``values`` cell per fiscal period.
Each sheet row is small (a handful of periods) and a symbol has one sheet, so the latest
period and the five screening metrics come out of a single ``groupBy(symbol)`` pass with
array functions on the rows' ``values`` — no explode, pivot or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import parse_number, whole_part

# English sheet labels of the five screening metrics and their record columns.
METRIC_LABELS = {
    "P/E": "pe_ratio",
    "P/B": "pb_ratio",
    "ROE (%)": "roe",
    "Debt/Equity": "de_ratio",
    "Current Ratio": "current_ratio",
}
METRIC_COLUMNS = list(METRIC_LABELS.values())
YEAR_LABEL = "Ratio Year Id"
SCREEN_OPERATORS = ("<", "<=", ">", ">=", "==")
DEFAULT_SCREEN_OPERATOR = "<="


def sheet_cells(sheets: DataFrame) -> DataFrame:
    """One row per cell of every sheet row, nulls included; empty rows give none."""
    return sheets.select(
        "symbol", "row_idx", "item_en", F.posexplode("values").alias("period_idx", "value")
    ).select(
        "symbol", "row_idx", "item_en", F.col("period_idx").cast("int"), "value",
        parse_number(F.col("value")).alias("value_num"),
    )


def _year_of(cell: Column) -> Column:
    # Whole part of the cell's number, 0 when it is no number.
    return F.coalesce(whole_part(parse_number(cell)), F.lit(0))


def _sheet_rows(sheets: DataFrame) -> DataFrame:
    # Per symbol with at least one period: the longest row's length, the year row and the metric rows.
    label = F.col("item_en")
    aggs = [
        F.max(F.size("values")).alias("_m"),
        F.min_by("values", F.when(label == YEAR_LABEL, F.col("row_idx"))).alias("_years"),
    ]
    aggs += [
        F.max_by("values", F.when(label == text, F.col("row_idx"))).alias(f"_{col}")
        for text, col in METRIC_LABELS.items()
    ]
    return sheets.groupBy("symbol").agg(*aggs).where(F.col("_m") > 0)


def _period_metrics() -> list[Column]:
    return [
        parse_number(F.try_element_at(F.col(f"_{col}"), F.col("period_idx") + 1)).alias(col)
        for col in METRIC_COLUMNS
    ]


def yearly_records(sheets: DataFrame) -> DataFrame:
    """Per symbol and positive fiscal year of its year row: the five metrics of that period.

    Of periods with equal years the first counts. A sheet without a year row has none.
    """
    years = F.transform(F.col("_years"), _year_of)
    by_year = _sheet_rows(sheets).withColumn("years", years).withColumn(
        "fiscal_year", F.explode(F.array_distinct(F.filter("years", lambda y: y > 0))))
    period = (F.array_position("years", F.col("fiscal_year")) - 1).cast("int")
    return by_year.withColumn("period_idx", period).select("symbol", F.col("fiscal_year").cast("int"), *_period_metrics())


def sheet_records(sheets: DataFrame) -> DataFrame:
    """Per symbol with at least one period: latest period, its year and the five metrics.

    Periods are 0..m-1 with m the longest ``values`` list. The year row is the lowest
    ``row_idx`` labelled 'Ratio Year Id'; the latest period has the largest positive year,
    ties to the lowest period, else it is the last period (year 0). A metric is the
    latest-period cell of the highest-``row_idx`` row with its label, even if null.
    """
    years = F.transform(F.col("_years"), _year_of)
    best = F.array_max(F.filter(years, lambda y: y > 0))
    period = F.coalesce((F.array_position(years, best) - 1).cast("int"), (F.col("_m") - 1).cast("int"))
    year = F.coalesce(best, F.lit(0)).cast("int")
    out = _sheet_rows(sheets).withColumn("period_idx", period).withColumn("year", year)
    return out.select("symbol", *_period_metrics(), "period_idx", "year")


def latest_period(sheets: DataFrame) -> DataFrame:
    return sheet_records(sheets).select("symbol", "period_idx", "year")


def latest_metrics(sheets: DataFrame) -> DataFrame:
    return sheet_records(sheets).select("symbol", *METRIC_COLUMNS, "period_idx")


# ------------------------------------------------------------------ threshold screens


def applicable_criteria(rows: list[dict]) -> list[tuple[str, str, float]]:
    """(field, op, value) of the criteria that apply, in order; a null op means '<='.

    A criterion whose field is not a metric column, whose operator is unknown or whose
    value is null is skipped.
    """
    out = []
    for r in rows:
        op = DEFAULT_SCREEN_OPERATOR if r.get("op") is None else r["op"]
        if r.get("field") in METRIC_COLUMNS and op in SCREEN_OPERATORS and r.get("value") is not None:
            out.append((r["field"], op, float(r["value"])))
    return out


def compare(x: Column, op: str, value: float) -> Column:
    v = F.lit(value)
    return {"<": x < v, "<=": x <= v, ">": x > v, ">=": x >= v, "==": x == v}[op]


def criterion_predicate(field: str, op: str, value: float) -> Column:
    """The criterion as a never-null predicate: a null metric fails it."""
    return F.coalesce(compare(F.col(field), op, value), F.lit(False))


def screen_predicate(criteria: list[tuple[str, str, float]]) -> Column:
    """AND of all criteria (true when there are none)."""
    return reduce(lambda a, b: a & b, [criterion_predicate(*c) for c in criteria], F.lit(True))


def criterion_text(field: str, op: str, value: float) -> str:
    return f"{field} {op} {value!r}"


def screen_funnel(records: DataFrame, criteria: list[tuple[str, str, float]]) -> DataFrame:
    """Records remaining after each successive criterion, counted in one aggregation."""
    cumulative, preds = F.lit(True), []
    for c in criteria:
        cumulative = cumulative & criterion_predicate(*c)
        preds.append(cumulative)
    counts = records.agg(F.count(F.lit(1)).alias("c0"), *[F.count_if(p).alias(f"c{i + 1}") for i, p in enumerate(preds)])
    steps = [F.struct(F.lit(0).alias("step"), F.lit(None).cast("string").alias("criterion"), F.col("c0").alias("remaining"))]
    steps += [
        F.struct(F.lit(i + 1).alias("step"), F.lit(criterion_text(*c)).alias("criterion"),
                 F.col(f"c{i + 1}").alias("remaining"))
        for i, c in enumerate(criteria)
    ]
    return counts.select(F.explode(F.array(*steps)).alias("s")).select(
        F.col("s.step").cast("int").alias("step"), "s.criterion", F.col("s.remaining").cast("long").alias("remaining"))


def kept_by(screens: dict[str, list[tuple[str, str, float]]]) -> Column:
    """Names of the screens that keep a record, as an array."""
    names = F.array(*[F.when(screen_predicate(c), F.lit(name)) for name, c in screens.items()])
    return F.array_compact(names.cast("array<string>"))


def memberships(records: DataFrame, screens: dict[str, list[tuple[str, str, float]]]) -> DataFrame:
    """One row per screen and passing record, from a single pass over the records."""
    return records.withColumn("screen", F.explode(kept_by(screens)))
