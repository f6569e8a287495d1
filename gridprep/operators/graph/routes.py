"""Multi-source shortest paths.

Inner nodes are contracted into shortcuts between their neighbours, level by level. The contracted
graph is searched iteratively, exchanging routes only at boundary nodes. The routes are then
propagated back down the levels, with one search of each level's blocks.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gridprep.operators.graph import BLOCK_EDGES, keyed_schema
from gridprep.operators.graph.blocks import partition_arcs, cogroup_with_blocks
from gridprep.operators.graph.folding import (
    contract_graph,
    min_degree_order,
    find_boundary_nodes,
)
from gridprep.workspace import materialize

# Contracting higher-degree nodes pays off in a long, narrow graph, but adds arcs in a wide mesh.
CONTRACTION_DEGREE_LIMITS = (8, 3, 2)
# A self-loop stores a route that has reached its node. On any other arc, `origin` is 0.
_ROUTE_COLUMNS = ["cost", "n_links", "origin"]
_REACHED_SCHEMA = "found_in long, node long, cost double, n_links long, origin long"


def _to_tuples(rows: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(rows[list(columns)].itertuples(index=False, name=None))


def _with_shortcuts(arcs: list[tuple], ports: set[int], max_degree: int) -> list[tuple]:
    best_routes, neighbours = {}, defaultdict(set)

    def relax_arc(tail: int, head: int, *route: float) -> None:
        best_routes[tail, head] = min(route, best_routes.get((tail, head), route))
        neighbours[tail] |= {head} - {tail}
        neighbours[head] |= {tail} - {head}

    for arc in arcs:
        relax_arc(*arc)
    for node in min_degree_order(neighbours, ports, max_degree):
        adjacent = neighbours.pop(node)
        incoming = [
            (x, *best_routes.pop((x, node)))
            for x in (node, *adjacent)
            if (x, node) in best_routes
        ]
        outgoing = [
            (x, *best_routes.pop((node, x)))
            for x in adjacent
            if (node, x) in best_routes
        ]
        for neighbour in adjacent:
            neighbours[neighbour].remove(node)
        for tail, cost, n_links, origin in incoming:
            for head, arc_cost, arc_links, _ in outgoing:
                if tail != head:
                    shortcut_tail = head if tail == node else tail
                    relax_arc(
                        shortcut_tail,
                        head,
                        cost + arc_cost,
                        n_links + arc_links,
                        origin,
                    )
    return [(*endpoints, *route) for endpoints, route in best_routes.items()]


def _contract_block(rows: pd.DataFrame, ports: set[int]) -> list[tuple]:
    arcs = _to_tuples(rows, "tail", "head", *_ROUTE_COLUMNS)
    candidates = (
        _with_shortcuts(arcs, ports, degree) for degree in CONTRACTION_DEGREE_LIMITS
    )
    return next(
        (contracted for contracted in candidates if len(contracted) < len(arcs)), arcs
    )


def _search_block(
    key: tuple, arcs: pd.DataFrame, entries: pd.DataFrame
) -> pd.DataFrame:
    """Run Dijkstra's algorithm on one block, seeded with its self-loops and incoming routes."""
    outgoing = defaultdict(list)
    frontier = sorted(_to_tuples(entries, *_ROUTE_COLUMNS, "node"))
    for tail, head, cost, n_links, origin in _to_tuples(
        arcs, "tail", "head", *_ROUTE_COLUMNS
    ):
        if tail == head:
            heapq.heappush(frontier, (cost, n_links, origin, head))
        else:
            outgoing[tail].append((head, cost, n_links))
    settled = {}
    while frontier:
        cost, n_links, origin, node = heapq.heappop(frontier)
        if node not in settled:
            settled[node] = (*key, node, cost, n_links, origin)
            for head, arc_cost, arc_links in outgoing[node]:
                heapq.heappush(
                    frontier, (cost + arc_cost, n_links + arc_links, origin, head)
                )
    return pd.DataFrame(settled.values())


def _search_blocks(blocks: DataFrame, entries: DataFrame, by: list[str]) -> DataFrame:
    cogrouped = cogroup_with_blocks(blocks, entries, by)
    return cogrouped.applyInPandas(_search_block, keyed_schema(by, _REACHED_SCHEMA))


def _select_best_routes(
    routes: DataFrame, by: list[str], *extra_cols: str
) -> DataFrame:
    best_routes = routes.groupBy(*by, "node").agg(
        F.min(struct(*_ROUTE_COLUMNS, *extra_cols)).alias("best")
    )
    return best_routes.select(*by, "node", "best.*")


def _find_boundary_routes(
    blocks: DataFrame, initial_routes: DataFrame, by: list[str]
) -> DataFrame:
    """Repeatedly search the blocks that received an improved route, until no route improves."""
    block_keys = [*by, "block"]
    node_keys = [*by, "node"]
    ports = materialize(find_boundary_nodes(blocks, by))
    best_routes = initial_routes.selectExpr("*", "false AS improved", "-1L AS found_in")
    active_blocks = blocks
    entries = initial_routes.join(ports, node_keys)
    while True:
        reached = _search_blocks(active_blocks, entries, by).withColumn(
            "improved", lit(True)
        )
        port_routes = reached.join(ports, node_keys, "left_semi")
        previous_routes = best_routes.withColumn("improved", lit(False))
        best_routes = materialize(
            _select_best_routes(
                previous_routes.unionByName(port_routes), by, "improved", "found_in"
            )
        )
        entries = materialize(
            best_routes.where("improved")
            .join(ports, node_keys)
            .where("block != found_in")
        )
        if entries.isEmpty():
            return best_routes.select(*node_keys, *_ROUTE_COLUMNS)
        active_blocks = blocks.join(
            entries.select(*block_keys).distinct(), block_keys, "left_semi"
        )


def cheapest_routes(
    arcs: DataFrame,
    origins: DataFrame,
    by: Sequence[str],
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Return the best route to every `node` reachable from `origins`.

    `arcs` has columns (tail, head, cost >= 0). Routes are ranked by lowest `cost`, then fewest
    `n_links`, then smallest `origin`.
    """
    by = list(by)
    links = arcs.where("tail != head").selectExpr(
        *by, "tail", "head", "cost", "1L n_links", "0L origin"
    )
    sources = origins.select(*by, "node").distinct()
    self_loops = sources.selectExpr(*by, "node", "node", "0D", "0L", "node")
    levels, contracted = contract_graph(
        links.union(self_loops), by, block_edges, _contract_block
    )
    routes = _select_best_routes(
        contracted.where("tail = head").withColumnRenamed("head", "node"), by
    )
    if not contracted.where("tail != head").isEmpty():
        levels.append(partition_arcs(contracted, by, block_edges))
        routes = _find_boundary_routes(levels[-1], routes, by)
    for blocks in reversed(levels):
        entry_nodes = blocks.select(*by, "block", col("tail").alias("node")).distinct()
        routes = _select_best_routes(
            _search_blocks(blocks, routes.join(entry_nodes, [*by, "node"]), by), by
        )
    return routes
