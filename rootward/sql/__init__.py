"""Pure Spark SQL interface to the warehouse.

Each ``.sql`` file is a single statement, to be run with the final layer as the current database. Run ``define`` once to
register the level job and the hierarchy queries as SQL functions. ``store_paths`` and ``store_levels`` rebuild the
tables. ``define_outline`` adds queries that scan only one subtree of a stored outline. None of them requires Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files

from rootward.sources.warehouse import FINAL, Warehouse

SCRIPT_NAMES = ("define", "store_paths", "store_levels", "define_outline")


def load_script(name: str) -> str:
    """Return the SQL text of a script listed in ``SCRIPT_NAMES``."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


@contextmanager
def using(warehouse: Warehouse) -> Iterator[None]:
    """Temporarily make the final layer the current database, the only one in which Spark resolves table functions."""
    spark = warehouse.spark
    previous_database = warehouse.spark.catalog.currentDatabase()
    spark.sql(f"USE {warehouse.database(FINAL)}")
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
