"""Column-level helpers: number parsing, dates and ISO weeks, alert message text."""
