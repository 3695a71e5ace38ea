"""Collect scan and shuffle metrics from a query's executed plan."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame


class QueryRun:
    """Execute a DataFrame once and expose its collected ``rows`` and plan metrics."""

    def __init__(self, df: DataFrame):
        self.rows = df.collect()
        self._steps = list(_steps(df._jdf.queryExecution().executedPlan()))

    def shuffled_rows(self) -> int:
        return sum(
            _get_metric(node, "shuffleRecordsWritten")
            for name, node in self._steps
            if name == "Exchange"
        )

    def files_read(self, table: str) -> int:
        return self._scanned(table, "numFiles")

    def rows_read(self, table: str) -> int:
        """Return the number of rows output by scans of ``table``, before any downstream filters."""
        return self._scanned(table, "numOutputRows")

    def _scanned(self, table: str, metric: str) -> int:
        return sum(
            _get_metric(node, metric)
            for name, node in self._steps
            if name.startswith("Scan") and table in name
        )


def _steps(node: Any) -> Iterator[tuple[str, Any]]:
    yield (name := node.nodeName()), node
    if name == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _steps(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _steps(children.apply(index))


def _get_metric(node: Any, name: str) -> int:
    return node.metrics().apply(name).value()
