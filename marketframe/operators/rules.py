"""Alert rules: validation and matching of price snapshots against the valid rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_OPERATORS = ("<", ">", "<=", ">=", "==")
WILDCARD = "*"
# Where rules are too many to be broadcast, the ticks of one lookup key go to this many tasks.
SALTS = 16

RULE_COLUMNS = ["rule_idx", "source", "symbol", "field", "operator", "threshold", "message"]


def valid_rules(rules: DataFrame) -> DataFrame:
    """Rules whose operator is exactly one of the five comparisons; null source means '*'."""
    return rules.where(F.col("operator").isin(*RULE_OPERATORS)).select(
        F.col("rule_idx").cast("long"), F.coalesce(F.col("source"), F.lit(WILDCARD)).alias("source"),
        "symbol", "field", "operator", F.col("threshold").cast("double"), "message",
    )


def dropped_rules(rules: DataFrame) -> DataFrame:
    """Rules refused by validation, for reporting."""
    return rules.where(~F.coalesce(F.col("operator").isin(*RULE_OPERATORS), F.lit(False)))


def compares(value: Column, operator: Column, threshold: Column) -> Column:
    """``value operator threshold`` for the five rule operators."""
    return (
        F.when(operator == "<", value < threshold)
        .when(operator == ">", value > threshold)
        .when(operator == "<=", value <= threshold)
        .when(operator == ">=", value >= threshold)
        .when(operator == "==", value == threshold)
    )


def match_rules(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per tick and valid rule that fires.

    A rule applies when its source is '*' or the tick's asset class and its symbol is '*'
    or the tick's symbol. Rather than testing every rule against every tick, each tick
    carries its (at most four) distinct (source, symbol) lookup keys and is equi-joined
    to the rules on them, so the cost grows with matching rules, not with the rule table.
    Spark broadcasts the rule table if it is small. Otherwise each rule is repeated for
    every salt, so the wildcard keys, which all ticks carry, don't end in one task.
    The payload field a rule names must be present and non-null and compare true.
    """
    keys = F.array_distinct(F.array(
        F.struct(F.col("asset_class").alias("_src"), F.col("symbol").alias("_sym")),
        F.struct(F.lit(WILDCARD).alias("_src"), F.col("symbol").alias("_sym")),
        F.struct(F.col("asset_class").alias("_src"), F.lit(WILDCARD).alias("_sym")),
        F.struct(F.lit(WILDCARD).alias("_src"), F.lit(WILDCARD).alias("_sym")),
    ))
    probes = ticks.withColumn("_k", F.explode(keys)).select("*", "_k._src", "_k._sym").drop("_k").withColumn("_salt", F.pmod(F.xxhash64("msg_id"), F.lit(SALTS)))
    r = rules.select(
        F.col("rule_idx"), F.col("source").alias("_src"), F.col("symbol").alias("_rule_symbol"),
        F.col("symbol").alias("_sym"), "field", "operator", "threshold", "message",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("_salt"))
    joined = probes.join(r, ["_src", "_sym", "_salt"], "inner")
    value = F.try_element_at(F.col("payload"), F.col("field"))
    return (
        joined.withColumn("matched_value", value)
        .where(F.col("matched_value").isNotNull()
               & F.coalesce(compares(F.col("matched_value"), F.col("operator"), F.col("threshold")), F.lit(False)))
        .drop("_src", "_sym", "_salt", "_rule_symbol")
    )
