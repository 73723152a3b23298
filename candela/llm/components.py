"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every linked node.

    ``links`` has two columns of one type; direction, repeats and loops do not
    matter, and links with a NULL end are left out.  Each step gives a node the
    smallest label among its neighbours and then that label's own label, so chains
    halve from step to step.  Labels are stored after each step.
    """
    a, b = links.columns
    one = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    both = stored(one.union(one.select("other", "node")).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("other")).select(
        "node", F.least("node", "other").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("component").alias("near"))
        lowest = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("jump"))
        new = stored(lowest.join(jump, "low").select("node", F.col("component").alias("was"),
                                                     F.least("low", "jump").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.filter("was != component").isEmpty():
            return labels
