"""Brute-force reference implementations of the reports in plain Python, independent of the library's code and SQL."""

from inspect import getmembers, isfunction

from tests.brute_force import changes, costs, manufacturing, org, quality
from tests.brute_force.tables import Tables

EXPECTED = {
    name: function
    for module in (changes, costs, manufacturing, org, quality)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

__all__ = ["EXPECTED", "Tables"]
