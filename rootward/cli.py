"""Hierarchy analytics on Spark: run a report, or set up and maintain a warehouse."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rootward.analytics.costs import posting_measures
from rootward.errors import ConfigurationError, RootwardError
from rootward.jobs import (
    closing,
    corrections,
    extract,
    hierarchy,
    lifecycle,
    loading,
    outline,
    quarantine,
)
from rootward.operators.rollup import rollup
from rootward.plans.catalog import get_reports
from rootward.session import build_session
from rootward.sources.cost_ledger import CostLedger
from rootward.sources.csv_files import CsvFormat
from rootward.sources.warehouse import Warehouse
from rootward.streaming import files


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and show or write its result. Returns the exit code."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, report in get_reports().items():
            print(f"{name}: {inspect.getdoc(report)} {_format_usage(report)}".rstrip())
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rootward").setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
    except RootwardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)
    return 0


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report on a folder of Parquet tables."""
    report = get_reports()[options.name]
    return report(
        spark,
        options.data_dir,
        **dict(_parse_parameter(report, setting) for setting in options.set),
    )


def _get_report_defaults(report: Callable[..., DataFrame]) -> dict[str, Any]:
    parameters = inspect.signature(report).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_parameter(report: Callable[..., DataFrame], setting: str) -> tuple[str, Any]:
    """Read ``NAME=VALUE`` as a value of the same type as the report's default."""
    name, _, text = setting.partition("=")
    readers = {
        str: str,
        int: int,
        date: date.fromisoformat,
        tuple: lambda ids: ids.split(","),
    }
    try:
        return name, readers[type(_get_report_defaults(report)[name])](text)
    except (KeyError, ValueError):
        raise ConfigurationError(
            f"Cannot use {setting!r}. The report takes: {_format_usage(report) or 'nothing'}"
        ) from None


def _format_usage(report: Callable[..., DataFrame]) -> str:
    defaults = _get_report_defaults(report).items()
    return " ".join(
        f"[{name}={','.join(value) if isinstance(value, tuple) else value}]"
        for name, value in defaults
    )


def _bootstrap(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load cost centers and costs from CSV, and store the path and level tables."""
    folders = options.costcenter_folder, options.cost_folder
    made = lifecycle.bootstrap(
        spark,
        *folders,
        options.root,
        options.namespace,
        options.location,
        csv=_build_csv_format(options),
    )
    return lifecycle.describe(made)


def _reload(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the hierarchy with a new full export, and rebuild its tables."""
    roots = None if options.root is None else [options.root]
    return lifecycle.reload_hierarchy(
        _build_warehouse(spark, options).create(),
        options.folder,
        roots,
        _build_csv_format(options),
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append a folder of cost files to the cost table, passing over those that it holds already."""
    load = (
        loading.load_costs_with_quarantine if options.quarantine else loading.load_costs
    )
    return load(
        _build_warehouse(spark, options).create(),
        options.folder,
        csv=_build_csv_format(options),
    )


def _quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the cost lines that wait for a repair."""
    return quarantine.get_quarantined_lines(_build_warehouse(spark, options))


def _replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load repaired cost lines. By default, foreign dates and trailing minus signs are mended."""
    warehouse = _build_warehouse(spark, options)
    csv = CsvFormat(options.delimiter)
    if options.repairs:
        return quarantine.replay_repairs(
            warehouse, spark.read.parquet(options.repairs), csv=csv
        )
    mended = quarantine.normalize_date_and_amount(
        quarantine.get_quarantined_lines(warehouse), csv
    )
    return quarantine.replay_repairs(warehouse, mended, csv=csv)


def _deliveries(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the cost files that have arrived since the last run."""
    warehouse = _build_warehouse(spark, options).create()
    files.load_new_files(
        warehouse, options.folder, csv=_build_csv_format(options)
    ).awaitTermination()
    return files.get_load_status(warehouse)


def _correct(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge files of corrected and new postings into the cost table."""
    return corrections.upsert_corrections(
        _build_warehouse(spark, options), options.folder, _build_csv_format(options)
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rewrite the cost table without the postings that were corrected, which makes it cheaper to read."""
    warehouse = _build_warehouse(spark, options)
    CostLedger(warehouse).compact()
    return warehouse.costs.read().groupBy("origin").count()


def _close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Archive a year's postings and carry their balances forward."""
    warehouse = _build_warehouse(spark, options)
    closing.close_year(warehouse, options.year)
    return warehouse.costs.read().groupBy("origin").count()


def _release(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the paths, levels and totals of the staged hierarchy in one step."""
    warehouse = _build_warehouse(spark, options)
    roots = None if options.root is None else [options.root]
    hierarchy.publish_release(
        warehouse, warehouse.nodes.read(), warehouse.costs.read(), roots
    )
    return warehouse.totals.read()


def _outline(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the paths and costs in outline order, or take in later loads, for quick questions about subtrees."""
    ranges = outline.refresh_outline(
        _build_warehouse(spark, options), options.rebuild
    ).ranges
    return ranges.select(
        "id", "position", "last_position", "total_entries", "total_cents"
    )


def _postings(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the postings at or below a cost center, from the stored outline."""
    return outline.StoredOutline(_build_warehouse(spark, options)).facts_under(
        options.node, include_self=True
    )


def _totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Roll the stored costs up the stored paths."""
    warehouse = _build_warehouse(spark, options)
    return rollup(
        warehouse.paths.read(),
        warehouse.costs.read(),
        posting_measures(),
        only=options.node,
    )


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the stored costs with their level columns, one folder per month."""
    warehouse = _build_warehouse(spark, options)
    published = extract.publish_extract(
        warehouse, warehouse.levels.read(), warehouse.costs.read(), options.month
    )
    return extract.compute_control_totals(published)


def _describe(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the stored columns with their types and their row and null counts."""
    return lifecycle.describe(_build_warehouse(spark, options))


def _teardown(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop both layers of the namespace with all their tables."""
    return lifecycle.teardown(_build_warehouse(spark, options))


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.namespace, options.location)


def _build_csv_format(options: Namespace) -> CsvFormat:
    return CsvFormat(options.delimiter, options.header_lines)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rootward", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the reports.")

    def command(
        run: Callable[[SparkSession, Namespace], DataFrame], *positional: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(
                name,
                metavar=name.upper(),
                choices=list(get_reports()) if name == "name" else None,
            )
        if "namespace" in positional:
            added.add_argument(
                "--location",
                help="folder for new layers; by default Spark's warehouse folder",
            )
        if any(name.endswith("folder") for name in positional):
            added.add_argument(
                "--delimiter", default=",", help="what separates the fields of a line"
            )
            added.add_argument(
                "--header-lines",
                type=int,
                default=1,
                help="lines to skip at the start of each file",
            )
        added.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        added.add_argument("--rows", type=int, default=40, help="rows to show")
        return added

    root_help = "id at which paths start; by default every cost center without a parent"
    command(_report, "name", "data_dir").add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter; 'list' shows them",
    )
    command(_bootstrap, "namespace", "costcenter_folder", "cost_folder").add_argument(
        "--root", help=root_help
    )
    command(_reload, "namespace", "folder").add_argument("--root", help=root_help)
    command(_load, "namespace", "folder").add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines aside instead of refusing their files",
    )
    command(_quarantine, "namespace")
    replay = command(_replay, "namespace")
    replay.add_argument(
        "--repairs",
        help="Parquet folder of lines from 'quarantine', with their text mended",
    )
    replay.add_argument(
        "--delimiter", default=",", help="what separates the fields of a line"
    )
    command(_deliveries, "namespace", "folder")
    command(_correct, "namespace", "folder")
    command(_compact, "namespace")
    command(_close, "namespace").add_argument("year", metavar="YEAR", type=int)
    command(_release, "namespace").add_argument("--root", help=root_help)
    command(_outline, "namespace").add_argument(
        "--rebuild",
        action="store_true",
        help="store everything anew, even if postings were only added or corrected",
    )
    command(_postings, "namespace", "node")
    command(_totals, "namespace").add_argument("--node", help="only this cost center")
    command(_publish, "namespace").add_argument(
        "--month", action="append", help="only this yyyy-MM, or 'undated'"
    )
    command(_describe, "namespace")
    command(_teardown, "namespace")
    return parser
