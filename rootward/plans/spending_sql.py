"""Reference SQL for the reports in ``plans.spending``."""

from rootward.plans.inputs_sql import (
    CHARGES_CTE,
    LINEAGE_CTE,
    POSTINGS_CTE,
    TREE_CTE,
    query,
)


def _subtree_aggregate_cte(agg_expr: str) -> str:
    """Build CTEs that evaluate ``agg_expr`` over the postings at or below each node."""
    return f"""{TREE_CTE}, {CHARGES_CTE},
    subtrees AS (
        SELECT paths.id, paths.hierarchy[-2] AS parentid, paths.hierarchy[1] AS root_id, {agg_expr} AS figure
        FROM paths LEFT JOIN charges ON ancestor_id = paths.id GROUP BY 1, 2, 3
    )"""


SHARE_OF_PARENT = query(
    _subtree_aggregate_cte("coalesce(sum(cents), 0)::BIGINT"),
    """
    SELECT node.id, node.parentid, node.figure AS total_cents,
           node.figure / nullif(parent.figure, 0) AS parent_share,
           node.figure / nullif(root.figure, 0) AS root_share,
           rank() OVER (PARTITION BY node.parentid ORDER BY node.figure DESC) AS sibling_rank
    FROM subtrees node JOIN subtrees root ON root.id = node.root_id
    LEFT JOIN subtrees parent ON parent.id = node.parentid
    """,
)

TOP_SPENDERS_UNDER_NODE = query(
    TREE_CTE,
    CHARGES_CTE,
    """
    SELECT ancestor_id, row_number() OVER (PARTITION BY ancestor_id ORDER BY sum(cents) DESC, costcenterid) AS place,
           costcenterid AS id, sum(cents)::BIGINT AS own_cents
    FROM charges WHERE distance > 0 AND cents IS NOT NULL GROUP BY ancestor_id, costcenterid QUALIFY place <= 3
    """,
)

ALLOCATE_TO_LEAVES = query(
    _subtree_aggregate_cte("coalesce(sum(cents) FILTER (distance = 0), 0)::BIGINT"),
    """
    shares AS (SELECT *, count(*) OVER (PARTITION BY parentid) AS siblings FROM subtrees),
    pushed AS (
        SELECT id, figure AS own_cents, 0::DOUBLE AS received_cents FROM shares WHERE parentid IS NULL
        UNION ALL
        SELECT shares.id, figure, (own_cents + received_cents) / siblings
        FROM pushed JOIN shares ON shares.parentid = pushed.id
    )""",
    """
    SELECT pushed.*, own_cents + received_cents AS full_cents
    FROM pushed ANTI JOIN shares ON shares.parentid = pushed.id
    """,
)

COST_HOTSPOTS = query(
    TREE_CTE,
    LINEAGE_CTE,
    POSTINGS_CTE,
    """
    own AS (
        SELECT paths.id, hierarchy[-2] AS parentid, len(hierarchy) AS depth, coalesce(sum(cents), 0) AS cents
        FROM paths LEFT JOIN postings ON costcenterid = paths.id AND cents > 0 GROUP BY 1, 2, 3
    ),
    residuals AS (
        SELECT id, parentid, depth, cents AS residual FROM own WHERE depth = (SELECT max(depth) FROM own)
        UNION ALL
        SELECT own.id, own.parentid, own.depth, own.cents + coalesce(sum(child.residual), 0)
        FROM own LEFT JOIN (SELECT * FROM residuals WHERE 1000 * residual < (SELECT sum(cents) FROM own)) child
          ON child.parentid = own.id
        WHERE own.depth = (SELECT min(depth) - 1 FROM residuals)
        GROUP BY own.id, own.parentid, own.depth, own.cents
    ),
    totals AS (SELECT ancestor_id AS id, sum(cents) AS total FROM lineage JOIN own USING (id) GROUP BY 1)""",
    """
    SELECT id, depth, residual::BIGINT AS residual_cents, total::BIGINT AS total_cents
    FROM residuals JOIN totals USING (id) WHERE residual > 0 AND 1000 * residual >= (SELECT sum(cents) FROM own)
    """,
)

EXPLAIN_YEARLY_CHANGE = query(
    _subtree_aggregate_cte(
        "coalesce(sum(CASE year(date) WHEN 2025 THEN cents WHEN 2024 THEN -cents END), 0)::BIGINT"
    ),
    """
    biggest AS (
        SELECT * FROM subtrees QUALIFY row_number() OVER (PARTITION BY parentid ORDER BY abs(figure) DESC, id) = 1
    ),
    descent (id, change_cents, driver_id, leaf_id, leaf_change_cents) AS (
        SELECT subtrees.id, subtrees.figure, biggest.id, biggest.id, biggest.figure
        FROM subtrees JOIN biggest ON biggest.parentid = subtrees.id
        UNION ALL
        SELECT descent.id, change_cents, driver_id, biggest.id, biggest.figure
        FROM descent JOIN biggest ON biggest.parentid = leaf_id
    )""",
    " SELECT descent.* FROM descent ANTI JOIN biggest ON biggest.parentid = leaf_id",
)

DORMANT_SUBTREES = query(
    _subtree_aggregate_cte("max(date)"),
    " dormant AS (SELECT * FROM subtrees WHERE figure IS NULL OR figure < DATE '2025-07-01')",
    """
    SELECT node.id, (SELECT count(*) FROM lineage WHERE ancestor_id = node.id) AS costcenters,
           node.figure AS last_posted
    FROM dormant node ANTI JOIN dormant parent ON parent.id = node.parentid
    """,
)
