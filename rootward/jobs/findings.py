"""Data quality reporting for jobs: write unusable input to a table and log a warning."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rootward.sources.warehouse import Table

log = logging.getLogger(__name__)


def store_findings(
    table: Table, df: DataFrame, description: str, condition: Column | None = None
) -> DataFrame:
    """Write a report and return it. Warn with the count of rows matching ``condition`` (all by default), if any."""
    observation = Observation()
    table.replace(
        df.observe(
            observation,
            F.count_if(F.lit(True) if condition is None else condition).alias(
                "findings"
            ),
        )
    )
    if count := observation.get.get("findings"):
        log.warning("%d %s; see %s", count, description, table)
    return table.read()
