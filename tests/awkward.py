"""Small synthetic input tables covering the edge cases that the reports must handle."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

from tests.building import write_tables

# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_IDS = [
    "007",
    "7",
    " 7",
    "",
    "000",
    "a/b",
    'q"t',
    "b\\s",
    "x,y",
    "t\tb\x1f",
    "g0020",
    "G00200",
    "Ａ",
    "🌳",
]
NAMES = [
    "Compressed Air",
    "compressed air",
    "Compressed Air ",
    "Stores",
    "Büro > Süd",
    "",
    None,
]
TEXTS = ["steel bar", "STEEL BAR", "taxi 12", "雑費", "", " ", None]
BOUNDARY_DATES = [
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 7, 1),
    date(2025, 7, 1),
    date(2025, 10, 1),
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write the tables with their rows in random order and return the output directory."""
    rng = random.Random(seed)
    nodes = _generate_cost_centers(rng)
    center_ids = [row[0] for row in nodes] + ["unknown", "07", "G0020 ", None]
    tables = {
        "costcenter_raw": nodes,
        "costs_raw": _generate_costs(rng, center_ids),
        "costcenter_changes": _generate_changes(
            rng, [center_id for center_id in center_ids if center_id is not None]
        ),
        "costcenter_csv": _generate_export_lines(rng),
        "costs_csv": _generate_cost_lines(rng),
        "cost_plans": [
            (
                n,
                rng.choice(center_ids),
                rng.choice([2024, 2025, None]),
                _random_amount(rng),
            )
            for n in range(200)
        ],
        "report_requests": [
            (
                n,
                rng.randrange(40),
                rng.choice(center_ids),
                rng.random() < 0.5,
                _random_date(rng, 0.4),
                _random_date(rng, 0.4),
            )
            for n in range(200)
        ],
        "employees": [
            (
                node,
                None,
                parent,
                _randomly_nullify(rng, rng.choice(center_ids), 0.5),
                _random_amount(rng),
                None,
                _random_date(rng, 0.7),
            )
            for node, parent in _generate_forest(rng)
        ],
        "materials": _generate_materials(rng),
        "bom_links": _generate_bom_links(rng),
        "built_units": _generate_units(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, tables)


def _randomly_nullify(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def _random_date(rng, null_probability=0.1):
    day = (
        rng.choice(BOUNDARY_DATES)
        if rng.random() < 0.2
        else date(2024, 1, 1) + timedelta(rng.randrange(760))
    )
    return _randomly_nullify(rng, day, null_probability)


def _random_amount(rng):
    return _randomly_nullify(
        rng, Decimal(rng.choice([0, 100, -100, rng.randrange(-5000, 90000)])).scaleb(-2)
    )


def _generate_cost_centers(rng):
    edges = [
        ("G0001", None),
        ("G0020", "G0001"),
        ("G0021", "G0020"),
        ("G0050", "G0001"),
        ("R2", None),
    ]
    for node in EDGE_CASE_IDS + [f"n{n}" for n in range(45)]:
        edges.append((node, rng.choice(edges)[0]))
    for index in rng.sample(range(8, len(edges)), 5):
        edges.append(
            (edges[index][0], _randomly_nullify(rng, rng.choice(edges[:index])[0], 0.2))
        )
    edges += [
        (child, parent)
        for parent, child in pairwise(["G0021"] + [f"deep{n}" for n in range(11)])
    ]
    edges += [
        ("lone", None),
        (None, "G0020"),
        (None, None),
        (None, "gone"),
        ("n3", "zz gone"),
    ]
    edges += [
        ("o1", "gone"),
        ("o2", "o1"),
        ("o3", "g0021"),
        ("o2", "also gone"),
        ("self", "self"),
        ("self", "self"),
    ]
    edges += [
        ("l1", "l2"),
        ("l2", "l3"),
        ("l3", "l1"),
        ("l3", "l4"),
        ("l4", "l3"),
        ("l4", "o2"),
        ("tail", "l2"),
    ]
    edges += [("m1", "m2"), ("m2", "m1"), ("m1", "tail")]
    rows = [(node, rng.choice(NAMES), parent) for node, parent in edges]
    return rows + rng.sample(rows[5:], 4)


def _generate_costs(rng, center_ids):
    skewed_ids = (
        rng.sample(center_ids, len(center_ids) * 2 // 3)
        + ["G0021"] * 25
        + center_ids[-4:]
    )
    rows = [
        (
            _randomly_nullify(rng, str(rng.randrange(700))),
            _random_date(rng),
            _random_amount(rng),
            rng.choice(skewed_ids),
            rng.choice(TEXTS),
        )
        for _ in range(450)
    ]
    return rows + rng.choices(rows, k=40) + [(None,) * 5] * 2


def _generate_changes(rng, center_ids):
    rows = []
    for change_id in range(90):
        node = rng.choice(center_ids[8:] + [f"new{n}" for n in range(8)] * 4)
        parent = _randomly_nullify(rng, rng.choice(center_ids + ["new1"]))
        recorded_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(rng.randrange(700))
        rows.append(
            (
                change_id,
                recorded_at,
                _random_date(rng, 0),
                node,
                rng.choice(NAMES),
                parent,
                rng.random() < 0.15,
            )
        )
    restated_rows = [
        (row[0] + 100, row[1], row[2] + timedelta(rng.choice([0, 9])), *row[3:])
        for row in rows[:12]
    ]
    superseding_rows = [
        (row[0] + 200, *row[1:4], "Stores", "R2", False) for row in rows[12:18]
    ]
    return rows + restated_rows + superseding_rows + rows[:9]


def _to_numbered_lines(files):
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_export_lines(rng):
    lines = [
        ",".join(field or "" for field in row)
        for row in _generate_cost_centers(rng)
        if "x,y" not in row
    ]
    return _to_numbered_lines(
        {
            "part 1+ü%20.csv": ["﻿ID;NAME"] + [line + "\r" for line in lines[:40]],
            "part2.csv": [""] + lines[40:],
            "part3.csv": ["id,name,parentid", "extra,Extra,G0001", "short,G0001"],
        }
    )


def _generate_cost_lines(rng):
    def generate_valid_line():
        fields = (
            _randomly_nullify(rng, rng.randrange(680, 740)),
            _random_date(rng),
            _random_amount(rng),
            _randomly_nullify(rng, "G0021"),
            rng.choice(TEXTS),
        )
        return ",".join(
            "" if field is None else str(field) for field in fields
        ) + rng.choice(["", "\r"])

    malformed_lines = [
        "",
        "\r",
        "id,date,amount,costcenterid,description",
        "1,,,,,",
        "1,2025-02-29,x,,",
        "1,2025-1-05,1,,",
    ]
    malformed_lines += [
        f"1,,{amount},,"
        for amount in ("1.234", "1.", ".5", "+1", " 1", "1e3", "1" * 17, "١")
    ]
    files = {
        f"costs_{n}.csv": ["header"] + [generate_valid_line() for _ in range(25)]
        for n in range(4)
    }
    edge_case_names = (
        "_late.csv",
        ".b.csv",
        "costs_2025-01-01T10:00.csv",
        "in/a=1%2F+.csv",
        "",
    )
    files |= {
        name: ["header", generate_valid_line(), generate_valid_line()]
        for name in edge_case_names
    }
    return _to_numbered_lines(
        files
        | {
            "again.csv": files["costs_1.csv"],
            "bare.csv": ["h"],
            "z.csv": ["h", generate_valid_line(), *malformed_lines],
        }
    )


def _generate_forest(rng):
    """Generate (id, parent) edges with unique ids, forming a wide tree, a deep chain, orphans and cycles."""
    edges = [(0, None), (-5, None)] + [
        (node, rng.randrange(node)) for node in range(1, 90)
    ]
    edges += [(node, node - 1) for node in range(90, 160)]
    edges += [
        (200, 999),
        (201, 200),
        (210, 210),
        (211, 210),
        (220, 221),
        (221, 222),
        (222, 220),
        (223, 221),
    ]
    return edges


def _generate_materials(rng):
    def random_count():
        return _randomly_nullify(rng, rng.randrange(-3, 20), 0.2)

    kinds = {0: "product", 1: "product", 7: "product", 2: "Product", 60: "product"}
    return [
        (
            n,
            _randomly_nullify(rng, f"m{n}"),
            kinds.get(n),
            _random_amount(rng),
            random_count(),
            random_count(),
        )
        for n in range(61)
        if n != 12
    ]


def _generate_bom_links(rng):
    rows = []
    for _ in range(110):
        parent = rng.randrange(24)
        component, quantity = _randomly_nullify(
            rng, rng.randrange(parent + 1, 30)
        ), _randomly_nullify(rng, rng.randrange(-1, 5))
        rows.append(
            (
                parent,
                component,
                quantity,
                _random_date(rng, 0.7),
                _random_date(rng, 0.8),
            )
        )
    chain_edges = pairwise([1, *range(30, 41)])
    cycle_edges = [
        (50, 51),
        (51, 52),
        (52, 50),
        (52, 20),
        (53, 50),
        (54, 54),
        (51, 55),
        (55, 56),
        (56, 57),
        (57, 56),
    ]
    rows += [
        (parent, component, 2, None, None)
        for parent, component in (*chain_edges, *cycle_edges, (0, 12), (12, 99))
    ]
    return [(link_id, *row) for link_id, row in enumerate(rows)]


def _generate_units(rng):
    rows = [
        (
            node,
            parent,
            _randomly_nullify(rng, rng.randrange(30)),
            _randomly_nullify(rng, rng.randrange(-1, 4)),
            _randomly_nullify(rng, f"lot{rng.randrange(25)}"),
            _random_date(rng),
            _randomly_nullify(rng, rng.random() < 0.15),
        )
        for node, parent in _generate_forest(rng)
    ]
    return rows + rng.sample(rows, 15)
