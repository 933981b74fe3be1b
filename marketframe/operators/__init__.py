"""DataFrame -> DataFrame operators: bars, digests, indicators, series selections, screens, rules, cooldowns, volatility."""
