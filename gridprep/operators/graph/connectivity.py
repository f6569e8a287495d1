"""Connected components and bridges by repeated contraction of local spanning forests.

At each level, every block computes a spanning forest. The roots become the nodes of the next level,
and a node that appears in several trees links their roots. Roots are chosen by a fresh random rank
and each edge is assigned to the block of its higher-ranked endpoint, which removes a constant
fraction of the nodes per level (Boegeholz, Brand and Todor, 2020). The depth is therefore
logarithmic regardless of the graph's diameter.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    first,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from gridprep.operators.graph import BLOCK_EDGES, keyed_schema
from gridprep.operators.skew import salt_by, salted_join
from gridprep.workspace import materialize

# Forest row kinds: a tree root, a node with the edge to its parent, or an edge closing a cycle.
ROOT, BRANCH, CHORD = range(3)
_FOREST_SCHEMA = "block long, visit long, kind int, node long, parent long, root long, edge long, sign int"
_FLOWS_SCHEMA = "edge long, carried long, cycles long"


def _block_spanning_forest(edges: pd.DataFrame) -> Iterator[tuple]:
    """Yield one block's depth-first spanning forest as (kind, node, parent, root, edge, sign).

    `sign` is 1 if the edge runs from the node to its parent, and -1 if it runs the other way.
    """
    rank, adjacency = {}, defaultdict(list)
    for row in edges.itertuples():
        rank[row.a], rank[row.b] = row.a_rank, row.b_rank
        adjacency[row.a].append((row.a, row.b, row.edge, -1))
        adjacency[row.b].append((row.b, row.a, row.edge, 1))

    visited_nodes, visited_edges = set(), set()
    for root in sorted(rank, key=rank.get):
        if root in visited_nodes:
            continue
        visited_nodes.add(root)
        yield ROOT, root, root, root, -1, 0
        stack = adjacency[root]
        while stack:
            parent, node, edge, sign = stack.pop()
            if edge in visited_edges:
                continue
            visited_edges.add(edge)
            yield (
                CHORD if node in visited_nodes else BRANCH
            ), node, parent, root, edge, sign
            if node not in visited_nodes:
                visited_nodes.add(node)
                stack += adjacency[node]


def _batch_spanning_forests(
    by: list[str], block_edges: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for graph_key, edges in batch.groupby(by):
            for start in range(0, len(edges), block_edges):
                block = edges.iloc[start : start + block_edges]
                block_key = (*graph_key, block["edge"].min())
                yield pd.DataFrame(
                    (*block_key, i, *row)
                    for i, row in enumerate(_block_spanning_forest(block))
                )


class _Level(NamedTuple):
    """The spanning forests of one contraction level.

    `nodes` has one replica of a node per block that contains it. The primary (home) replica is one
    where the node is a root, if any. Each node represents `size` original nodes, whose minimum id
    is `least`.
    """

    nodes: DataFrame
    chords: DataFrame

    @property
    def homes(self) -> DataFrame:
        return self.nodes.where("block = home_block")

    @property
    def links(self) -> DataFrame:
        return self.nodes.where(f"kind = {BRANCH} AND block != home_block")

    def clusters(self, by: list[str]) -> DataFrame:
        return self.homes.groupBy(*by, "root").agg(
            F.sum("size").alias("size"), F.min("least").alias("least")
        )


def _build_forest(
    edges: DataFrame, by: list[str], depth: int, block_edges: int
) -> DataFrame:
    """Build per-block forests, coalescing partitions to block size as smaller blocks add levels."""
    n_blocks = edges.count() // block_edges + 1
    ranked = edges.withColumns(
        {f"{end}_rank": xxhash64(lit(depth), end) for end in "ab"}
    )
    owner = when(col("a_rank") > col("b_rank"), col("a")).otherwise(col("b"))
    sort_columns = [*by, "owner", "edge"]
    return materialize(
        ranked.withColumn("owner", owner)
        .repartitionByRange(*sort_columns)
        .coalesce(n_blocks)
        .sortWithinPartitions(*sort_columns)
        .mapInPandas(
            partial(_batch_spanning_forests, by, block_edges),
            keyed_schema(by, _FOREST_SCHEMA),
        )
    )


def _contract(edges: DataFrame, by: list[str], block_edges: int) -> list[_Level]:
    """Contract the graph until no trees share a node, and return all levels bottom-up."""
    node_window = Window.partitionBy(*by, "node").orderBy("kind", "block")
    home_columns = {
        f"home_{name}": first(name).over(node_window) for name in ("block", "root")
    }
    levels: list[_Level] = []
    while not levels or not edges.isEmpty():
        forest = _build_forest(edges, by, len(levels), block_edges)
        nodes = forest.where(col("kind") != CHORD).withColumns(home_columns)
        if levels:
            prev_clusters = levels[-1].clusters(by).withColumnRenamed("root", "node")
            nodes = nodes.join(prev_clusters, [*by, "node"])
        else:
            nodes = nodes.selectExpr("*", "1L AS size", "node AS least")
        levels.append(_Level(materialize(nodes), forest.where(col("kind") == CHORD)))
        edges = levels[-1].links.selectExpr(*by, "edge", "root AS a", "home_root AS b")
    return levels


def _propagate_components(levels: list[_Level], by: list[str]) -> DataFrame:
    """Propagate each component's `size` and minimum node id (`least`) top-down to every node."""
    components = None
    for level in reversed(levels):
        roots = level.clusters(by)
        if components is not None:
            combined = roots.unionByName(components.withColumnRenamed("node", "root"))
            roots = combined.groupBy(*by, "root").agg(
                F.max("size").alias("size"), F.min("least").alias("least")
            )
        nodes = level.homes.select(*by, "block", "node", "root")
        components = salted_join(nodes, roots, [*by, "root"], salt_by("block")).drop(
            "block", "root"
        )
    return components


def _with_edge_ids(edges: DataFrame, by: list[str]) -> DataFrame:
    return materialize(
        edges.select(*by, "a", "b", monotonically_increasing_id().alias("edge"))
    )


def connected_components(
    edges: DataFrame, by: Sequence[str], block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return component `size` and minimum id (`least`) per `node` of the undirected edges (a, b)."""
    by = list(by)
    return _propagate_components(
        _contract(_with_edge_ids(edges, by), by, block_edges), by
    )


def node_sort_keys(
    edges: DataFrame, by: Sequence[str], block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return a sort key (`address`) per `node` that keeps neighbours close, regardless of their ids.

    The key lists the node's position in its tree at every level, from the top down.
    """
    by, sort_keys = list(by), None
    for level in reversed(_contract(_with_edge_ids(edges, by), by, block_edges)):
        nodes = level.homes.select(*by, "block", "visit", "node", "root")
        prefix = array("root")
        if sort_keys is not None:
            roots = sort_keys.withColumnRenamed("node", "root")
            nodes = salted_join(nodes, roots, [*by, "root"], salt_by("block"), "left")
            prefix = coalesce("address", prefix)
        address = concat(prefix, array("block", "visit"))
        sort_keys = nodes.select(*by, "node", address.alias("address"))
    return sort_keys


def _route_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Accumulate node weights and cycle labels toward the roots; return each edge's a-to-b flow."""
    weights = defaultdict(int)
    labels = defaultdict(int)
    flows = []
    for chord in rows[rows["kind"] == CHORD].itertuples():
        labels[chord.node] ^= chord.cycles
        labels[chord.parent] ^= chord.cycles
        flows.append((*key[:-1], chord.edge, 0, chord.cycles))
    for row in (
        rows[rows["kind"] == BRANCH].sort_values("visit", ascending=False).itertuples()
    ):
        subtree_weight = weights[row.node] + row.weight
        edge_label = labels[row.node] ^ row.cycles
        weights[row.parent] += subtree_weight
        labels[row.parent] ^= edge_label
        flows.append((*key[:-1], row.edge, row.sign * subtree_weight, edge_label))
    return pd.DataFrame(flows)


def _route_flows(levels: list[_Level], by: list[str]) -> DataFrame:
    """Route one unit per node to its component's root, and each chord's label around its cycle.

    A link's flow, computed at the level above, leaves its node's tree and enters the home replica.
    """
    flows = None
    replica_key = [*by, "block", "node"]
    edge_columns = [*replica_key, "visit", "kind", "parent", "edge", "sign"]
    for level in reversed(levels):
        branches = level.nodes.where(col("kind") == BRANCH)
        if flows is None:
            branches = branches.selectExpr("*", "0L AS inflow", "0L AS cycles")
        else:
            endpoints_sql = (
                "stack(2, block, -carried, home_block, carried) AS (block, inflow)"
            )
            inflows = (
                level.links.join(flows, [*by, "edge"])
                .selectExpr(*by, "node", "cycles", endpoints_sql)
                .groupBy(*replica_key)
                .agg(F.sum("inflow").alias("inflow"), bit_xor("cycles").alias("cycles"))
            )
            branches = branches.join(inflows, replica_key, "left").fillna(
                0, ["inflow", "cycles"]
            )
        weight_sql = "if(block = home_block, size, 0) + inflow AS weight"
        flows = (
            branches.selectExpr(*edge_columns, weight_sql, "cycles")
            .union(level.chords.selectExpr(*edge_columns, "0L", "xxhash64(edge)"))
            .groupBy(*by, "block")
            .applyInPandas(_route_block, keyed_schema(by, _FLOWS_SCHEMA))
        )
    return flows


def find_bridges(
    edges: DataFrame, by: Sequence[str], block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return the bridges of the undirected edges (a, b), with node counts `a_side` and `b_side`.

    Every cycle of a cycle basis gets a 64-bit label, and a bridge is an edge whose labels XOR to
    zero (Pritchard and Thurimella, 2011). The false positive probability is 2^-64 per edge.
    """
    by = list(by)
    edges = _with_edge_ids(edges, by)
    levels = _contract(edges, by, block_edges)
    # Join sizes on the child endpoint to avoid skew: even a hub is a child at most once per block.
    children = levels[0].nodes.where(col("kind") == BRANCH).select(*by, "edge", "node")
    return (
        _route_flows(levels, by)
        .where("cycles = 0")
        .join(edges, [*by, "edge"])
        .join(children, [*by, "edge"])
        .join(_propagate_components(levels, by), [*by, "node"])
        .selectExpr(
            *by,
            "a",
            "b",
            "pmod(carried, size) AS a_side",
            "pmod(-carried, size) AS b_side",
        )
    )
