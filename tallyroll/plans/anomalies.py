"""Line-level anomaly flags from an isolation forest on sales, profit, quantity and discount.

The forest is fitted on a bounded pool, every line is scored in Arrow
batches, and the most isolated one percent (scores above the exact 99th
percentile of all scores) are flagged -1, the rest 1. Scores depend on the
drawn samples; far outliers on any feature are flagged reliably.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators.isolation_forest import fit_forest, score
from tallyroll.operators.materialize import checkpointed, spread
from tallyroll.operators.quantiles import exact_percentiles
from tallyroll.sources import tables
from tallyroll.sources.schemas import LINE_KEY

FEATURES = ["sales", "profit", "quantity", "discount"]
CONTAMINATION = 0.01


def isolation_forest_anomalies(lines: DataFrame, contamination: float = CONTAMINATION, seed: int = 42) -> DataFrame:
    data = lines.select(*LINE_KEY, *[F.col(c).cast("double").alias(c) for c in FEATURES])
    trees, psi = fit_forest(data, FEATURES, seed=seed)
    scored = checkpointed(score(spread(data), FEATURES, trees, psi))
    cut = exact_percentiles(scored, ["anomaly_score"], [1.0 - contamination])["anomaly_score"][0]
    flag = F.when(F.col("anomaly_score") > F.lit(cut), F.lit(-1)).otherwise(F.lit(1)) if cut is not None \
        else F.lit(1)
    return scored.select(*LINE_KEY, "anomaly_score", flag.cast("int").alias("anomaly_flag"))


def isolation_forest_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return isolation_forest_anomalies(tables.order_lines(spark, folder))
