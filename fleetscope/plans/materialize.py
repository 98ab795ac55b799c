"""Materialising an intermediate result that several outputs read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shared(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder when one is configured and read it
    back, so that every branch of a report reads one computation and the lineage is cut (a lost
    executor then recomputes from the written files, not from the raw scan).  Without a configured
    folder the plan is returned unchanged and Spark recomputes or reuses exchanges itself."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
