"""Input tables as lists of rows, with amounts in cents, and helpers shared by the reference implementations."""

from collections import defaultdict, namedtuple
from datetime import date
from decimal import Decimal
from functools import cached_property

import pyarrow.parquet as pq


class Tables:
    """Lazily load each Parquet table in a directory as an attribute of the same name."""

    def __init__(self, data_dir):
        self._data_dir = data_dir

    def __getattr__(self, name):
        table = pq.read_table(f"{self._data_dir}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        raw_rows = (record.values() for record in table.to_pylist())
        rows = [
            row_type(
                *(
                    int(value * 100) if isinstance(value, Decimal) else value
                    for value in raw_row
                )
            )
            for raw_row in raw_rows
        ]
        setattr(self, name, rows)
        return rows

    @cached_property
    def paths(self):
        """Map each id to all paths from a root to that id."""
        children = group_by_key(
            (row.parentid, row.id) for row in self.costcenter_raw if row.id is not None
        )
        all_paths = [(root,) for root in children[None]]
        for path in all_paths:
            all_paths.extend((*path, child) for child in children[path[-1]])
        return group_by_key((path[-1], path) for path in all_paths)

    @cached_property
    def tree(self):
        """Map each id to a single root path, keeping the smallest parent when there are several."""
        return self.tree_on(date.min)

    def tree_on(self, as_of_date):
        parents = {
            node: parent
            for node, (_, parent) in deduplicate_nodes(self.costcenter_raw).items()
        }
        for change in sorted(
            self.costcenter_changes,
            key=lambda change: (change.effective_on, change.change_id),
        ):
            if change.effective_on <= as_of_date:
                parents[change.id] = change.parentid
                if change.deleted:
                    del parents[change.id]
        return build_root_paths(parents)

    def along_paths(self, rows):
        """Join each row to every path that ends at its cost center."""
        return [
            (row, path) for row in rows for path in self.paths.get(row.costcenterid, ())
        ]


def group_rows_by_subtree(tree, rows):
    """Map each node id to the rows of that node and its descendants."""
    return group_by_key(
        (node, row) for row in rows for node in tree.get(row.costcenterid, ())
    )


def build_children_map(tree):
    return group_by_key(
        (get_parent_from_path(path), node) for node, path in tree.items()
    )


def get_parent_from_path(path):
    return path[-2] if len(path) > 1 else None


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def total(rows):
    """Return the sum of the non-null amounts, or None if there are none."""
    amounts = [row.amount for row in rows if row.amount is not None]
    return sum(amounts) if amounts else None


def deduplicate_nodes(nodes):
    """Map each id to its first ``(name, parentid)``, ordered by parent and then name, with nulls last."""
    rows_by_id = group_by_key(
        (node, (name, parent)) for node, name, parent in nodes if node is not None
    )
    return {
        node: min(
            rows,
            key=lambda row: [(value is None, value or "") for value in reversed(row)],
        )
        for node, rows in rows_by_id.items()
    }


def get_ancestor_chain(node, parents):
    """Return the node and its ancestors, nearest first, stopping at a root, an unknown id or a cycle."""
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def build_root_paths(parents):
    chains = {node: get_ancestor_chain(node, parents)[::-1] for node in parents}
    return {node: chain for node, chain in chains.items() if parents[chain[0]] is None}


def data_lines(table):
    """Group the lines of a line table by file, skipping each header and stripping a trailing CR."""
    rows_by_file = group_by_key((row.file_name, row) for row in sorted(table))
    return {
        name: [row.line.removesuffix("\r") for row in rows if row.line_no > 1]
        for name, rows in rows_by_file.items()
    }
