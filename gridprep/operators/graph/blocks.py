"""Partition directed arcs into bounded-size blocks that share few nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from gridprep.operators.graph.connectivity import node_sort_keys
from gridprep.operators.ordering import into_blocks
from gridprep.operators.skew import salt_by, salted_join
from gridprep.workspace import materialize

MAX_BLOCKS_PER_NODE = 1.25


def arc_endpoints(blocks: DataFrame, by: list[str]) -> DataFrame:
    """Return one (`block`, `node`) row for each endpoint of every arc."""
    return blocks.select(*by, "block", explode(array("tail", "head")).alias("node"))


def cogroup_with_blocks(
    blocks: DataFrame, df: DataFrame, by: list[str]
) -> PandasCogroupedOps:
    """Cogroup arcs with `df` by block. `df` is re-aliased to avoid an ambiguous self-join."""
    return blocks.groupBy(*by, "block").cogroup(
        df.toDF(*df.columns).groupBy(*by, "block")
    )


def _blocks_per_node(blocks: DataFrame, by: list[str]) -> float:
    n_replicas, n_nodes = (
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*by, "node", *extra)))
        for extra in (["block"], [])
    )
    return (
        arc_endpoints(blocks, by).agg(try_divide(n_replicas, n_nodes)).first()[0] or 0.0
    )


def partition_arcs(arcs: DataFrame, by: list[str], block_edges: int) -> DataFrame:
    """Assign a `block` to each arc (tail, head), co-locating neighbours where possible.

    Sorting by node id is cheap and preserves locality when neighbours have close ids. If it spreads
    nodes over too many blocks, arcs are sorted by the `address` of their lower-degree endpoint.
    """
    id_order = [greatest("tail", "head"), least("tail", "head"), "tail"]
    blocks = into_blocks(arcs, [*by, *id_order], block_edges)
    if _blocks_per_node(blocks, by) <= MAX_BLOCKS_PER_NODE:
        return blocks

    edges = blocks.select(
        *by, id_order[0].alias("a"), id_order[1].alias("b")
    ).distinct()
    degrees = (
        arc_endpoints(blocks, by).groupBy(*by, "node").agg(count("*").alias("degree"))
    )
    sort_keys = materialize(
        node_sort_keys(edges, by, block_edges)
        .join(degrees, [*by, "node"])
        .select(*by, "node", struct("degree", "address").alias("place"))
    )
    for endpoint in ("tail", "head"):
        endpoint_keys = sort_keys.toDF(*by, endpoint, f"{endpoint}_place")
        blocks = salted_join(blocks, endpoint_keys, [*by, endpoint], salt_by("block"))
    keyed_arcs = blocks.selectExpr(
        *arcs.columns, "least(tail_place, head_place).address AS address"
    )
    return into_blocks(keyed_arcs, [*by, "address", *id_order], block_edges).drop(
        "address"
    )
