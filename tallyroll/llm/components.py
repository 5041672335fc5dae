"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member ``root`` of every linked ``node``'s component.

    ``links`` has columns ``a`` and ``b``. Each round a node takes the smallest
    root among its neighbours and then that root's root, so the number of
    rounds grows with the logarithm of the longest chain. Each step is a join
    and a minimum: no neighbourhood is ever gathered in one place.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        step = stored(step.join(jump, F.col("root") == F.col("via"), "left").select(
            "node", "old", F.least("root", "beyond").alias("root")), "roots")
        roots = step.select("node", "root")
        if step.where(F.col("old") != F.col("root")).isEmpty():
            return roots
