"""Message text: fixed-decimal formatting and the four-line Markdown alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_ALERT_TITLE = "🚨 *Price Alert*"
BURST_ALERT_TITLE = "⚡ *Volatility Burst*"


def fixed_decimals(x: Column, places: int, signed: bool = False) -> Column:
    """Format a double with ``places`` decimals, rounding half up on its shortest decimal form.

    Rounding a double goes through its shortest decimal text, so 2.675 stays 2.675 and
    rounds to 2.68 (binary rounding would give 2.67). ``signed`` prefixes '+' for zero and
    positive values. Null, NaN and infinite values give null; any other size is written out.
    """
    rounded = F.round(x.cast("double"), places) + 0.0  # -0.0 becomes 0.0
    text = F.format_string(f"%{'+' if signed else ''}.{places}f", rounded)
    return F.when(F.abs(rounded) < float("inf"), text)


def price_alert_text(
    symbol: Column, ts_text: Column, message: Column, price: Column, pct_change: Column
) -> Column:
    """Four-line Markdown text of a price alert; missing numbers show as 0."""
    return F.concat_ws(
        "\n",
        F.lit(PRICE_ALERT_TITLE),
        F.concat(F.lit("*Symbol:* `"), symbol, F.lit("` | *Time:* `"),
                 F.coalesce(F.substring(ts_text, 1, 19), F.lit("")), F.lit("`")),
        F.concat(F.lit("*Signal:* "), F.coalesce(message, F.lit(""))),
        F.concat(F.lit("*Price:* `"), fixed_decimals(F.coalesce(price, F.lit(0.0)), 2),
                 F.lit("` | *Change:* `"),
                 fixed_decimals(F.coalesce(pct_change, F.lit(0.0)), 2, signed=True), F.lit("%`")),
    )


def burst_text(symbol: Column, std_dev: Column, price_count: Column, mean_price: Column) -> Column:
    """Four-line Markdown text of a volatility burst."""
    return F.concat_ws(
        "\n",
        F.lit(BURST_ALERT_TITLE),
        F.concat(F.lit("*Symbol:* `"), symbol, F.lit("`")),
        F.concat(F.lit("*Std Dev:* `"), fixed_decimals(std_dev, 4), F.lit("` | *Ticks:* `"),
                 price_count.cast("string"), F.lit("`")),
        F.concat(F.lit("*Mean Price:* `"), fixed_decimals(mean_price, 4), F.lit("`")),
    )
