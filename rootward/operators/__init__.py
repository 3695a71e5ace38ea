"""DataFrame operators for generic parent-child data.

The operators share three table formats. *Nodes* are an adjacency list with ``id`` and ``parentid``. *Paths* have
``id`` and ``hierarchy``, the ids from the root down to the node, with one row per path to a node.
A *tree* is a path table with unique ids.
"""
