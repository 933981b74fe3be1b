"""Connected components of a graph that no machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import durable


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node``, ``component``.

    ``links`` has ``src`` and ``dst``. Every pass gives a node the smallest label among its
    neighbours and then that label's own label, so labels travel twice as far each time.
    Each pass writes the labels to the checkpoint folder. The joins are merge joins, since a
    broadcast would gather the labels on the driver in every pass. Without links the result
    is empty.
    """
    links = durable(links)
    both = links.union(links.select("dst", "src"))
    labels = durable(both.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("component")))
    while True:
        near = (
            both.join(labels.hint("merge"), both["dst"] == labels["node"])
            .groupBy("src").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near.hint("merge"), labels["node"] == near["src"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("mid"),
        )
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        new = durable(lower.join(jump.hint("merge"), "mid", "left").select("node", "old", F.least("mid", "far").alias("component")))
        changed = new.where("component < old").limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels
