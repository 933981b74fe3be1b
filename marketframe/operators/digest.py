"""Daily digest: open-to-close change and per-day rankings of gainers, losers, volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_LABELS = ["year", "month", "day"]
TIE_BREAK = ["symbol", "exchange", "asset_class"]
DIGEST_COLUMNS = [
    "category", "rank", "symbol", "exchange", "asset_class", "open", "close", "volume", "pct_change",
    "year", "month", "day",
]


def with_pct_change(bars: DataFrame) -> DataFrame:
    """pct_change = (close - open) / open * 100 within the bar; null when open is 0 or a price is null."""
    return bars.withColumn("pct_change", F.try_divide(F.col("close") - F.col("open"), F.col("open")) * 100)


def _ranked(bars: DataFrame, category: str, order, top_n: int) -> DataFrame:
    # rank <= literal right after the window lets Spark keep only top_n rows per day in
    # each task before the shuffle (WindowGroupLimit), so a day's partition stays small.
    w = Window.partitionBy(*DAY_LABELS).orderBy(*order, *[F.col(c).asc() for c in TIE_BREAK])
    return (
        bars.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .withColumn("category", F.lit(category))
        .select(*DIGEST_COLUMNS)
    )


def top_gainers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Per archive day, bars with the largest positive change, ranked 1..top_n."""
    return _ranked(with_pct_change(bars).where(F.col("pct_change") > 0), "gainer",
                   [F.col("pct_change").desc()], top_n)


def top_losers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Per archive day, bars with the most negative change, ranked 1..top_n."""
    return _ranked(with_pct_change(bars).where(F.col("pct_change") < 0), "loser",
                   [F.col("pct_change").asc()], top_n)


def top_volume(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Per archive day, bars with the largest volume whatever their change, ranked 1..top_n."""
    return _ranked(with_pct_change(bars), "volume", [F.col("volume").desc_nulls_last()], top_n)


def digest(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Gainers, losers and volume leaders together; a bar may appear in two categories.

    Each bar is entered once per category it competes in, and all categories are ranked in
    one pass, so the bars are built once.
    """
    pct = F.col("pct_change")

    def entry(category: str, change=F.lit(None), amount=F.lit(None)):
        return F.struct(F.lit(category).alias("category"), change.cast("double").alias("_change"),
                        amount.cast("long").alias("_amount"))

    entries = F.array_compact(F.array(
        F.when(pct > 0, entry("gainer", pct)), F.when(pct < 0, entry("loser", -pct)),
        entry("volume", amount=F.col("volume")),
    ))
    entered = with_pct_change(bars).select("*", F.inline(entries))
    w = Window.partitionBy(*DAY_LABELS, "category").orderBy(
        F.col("_change").desc_nulls_last(), F.col("_amount").desc_nulls_last(), *[F.col(c).asc() for c in TIE_BREAK])
    return entered.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n).select(*DIGEST_COLUMNS)
