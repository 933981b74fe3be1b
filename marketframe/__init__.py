"""marketframe: market-data analytics as composable Spark DataFrame operators.

The package turns tick archives into validated daily OHLCV bars, computes technical
indicators (SMA, Bollinger Bands, RSI, MACD) in full or incrementally, ranks daily
gainers, losers and volume leaders, screens companies on fundamental ratios, and raises
rule-based price alerts and sliding-window volatility alerts with per-key cooldowns,
both as batch jobs and as Structured Streaming queries.

Layout:

* ``functions``  column-level helpers (number parsing, dates, message text)
* ``sources``    readers of the landed tables and the sinks the jobs write
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      end-to-end jobs that compose operators over a table folder
* ``streaming``  the live alert jobs on Structured Streaming
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Grouped-map functions are pickled with their code, so Python workers run them
    # without the package installed next to them.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
