"""Multilevel graph contraction that eliminates nodes internal to a single block.

Each level contracts its blocks as far as possible, and the next repartitions the remaining arcs. A
chain thus shrinks by a factor of the block size per level, and the number of levels is logarithmic
in its length. Node attributes are stored on self-loops.
"""

import heapq
from collections.abc import Callable, Container, Iterator, Mapping, Sized

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from gridprep.operators.graph.blocks import (
    partition_arcs,
    cogroup_with_blocks,
    arc_endpoints,
)
from gridprep.workspace import materialize

# Contraction stops when a level retains more than this fraction of its arcs.
STALL_RATIO = 0.8


def find_boundary_nodes(blocks: DataFrame, by: list[str]) -> DataFrame:
    """Return one row per (`node`, `block`) for the nodes shared by several blocks (ports)."""
    n_blocks = count("*").over(Window.partitionBy(*by, "node"))
    return (
        arc_endpoints(blocks, by)
        .distinct()
        .withColumn("n", n_blocks)
        .where("n > 1")
        .drop("n")
    )


def min_degree_order(
    neighbours: Mapping[int, Sized], ports: Container[int], max_degree: int
) -> Iterator[int]:
    """Yield inner nodes of degree at most `max_degree`, lowest degree first.

    The caller must remove each node from `neighbours` before requesting the next.
    """
    heap = sorted((len(adjacent), node) for node, adjacent in neighbours.items())
    while heap and heap[0][0] <= max_degree:
        degree, node = heapq.heappop(heap)
        if node not in ports and node in neighbours and degree == len(neighbours[node]):
            affected = list(neighbours[node])
            yield node
            for neighbour in affected:
                heapq.heappush(heap, (len(neighbours[neighbour]), neighbour))


def contract_graph(
    arcs: DataFrame,
    by: list[str],
    block_edges: int,
    contract_block: Callable[[pd.DataFrame, set[int]], list[tuple]],
) -> tuple[list[DataFrame], DataFrame]:
    """Contract the graph and return each level's blocks (finest first) and the remaining arcs.

    `arcs` must start with the `by` columns. `contract_block` takes a block's arcs and ports and
    returns the contracted arcs as tuples of the other columns.
    """

    def contract_group(
        key: tuple, block_arcs: pd.DataFrame, ports: pd.DataFrame
    ) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (*key[:-1], *arc)
                for arc in contract_block(block_arcs, set(ports["node"]))
            ]
        )

    levels, schema = [], arcs.schema.toNullable()
    while True:
        levels.append(blocks := partition_arcs(arcs, by, block_edges))
        cogrouped = cogroup_with_blocks(blocks, find_boundary_nodes(blocks, by), by)
        arcs = materialize(cogrouped.applyInPandas(contract_group, schema))
        n_remaining = arcs.where("tail != head").count()
        if (
            not n_remaining
            or n_remaining > STALL_RATIO * blocks.where("tail != head").count()
        ):
            return levels, arcs
