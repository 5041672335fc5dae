"""Cut lineage by checkpointing to the session's shared checkpoint folder.

Multi-pass operators (global numbering, exact selection, k-means) read the
same small intermediate several times. Checkpointing it once writes it to
reliable storage, so later passes neither recompute the lines nor depend on
executors that may be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyroll.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to ``spark.checkpoint.dir``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core before heavy per-row work.

    A small Parquet file scans as a single task; heavy row-wise work (Python
    scoring, parsing) then runs on one core. Inputs that already have as many
    partitions as the cluster has cores are returned unchanged, so large
    inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
