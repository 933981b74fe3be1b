"""Live alert jobs on Structured Streaming: price alerts, volatility bursts, keyed cooldown state, outbox."""
