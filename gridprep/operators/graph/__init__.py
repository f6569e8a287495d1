"""Exact graph algorithms over edge lists of any size.

Edges are partitioned into blocks of bounded size, each block is solved within a task, and the
results are joined on the nodes that blocks share. A high-degree node simply spans many blocks.
The integer columns in `by` identify independent graphs, such as one per year.
"""

from collections.abc import Sequence

BLOCK_EDGES = 8192


def keyed_schema(by: Sequence[str], *fields: str) -> str:
    """Return a DDL schema with the graph key columns followed by `fields`."""
    return ", ".join([*(f"{name} long" for name in by), *fields])
