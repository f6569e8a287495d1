"""Test the block-partitioned graph algorithms against naive reference implementations."""

import math
import random
from collections import defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql import DataFrameWriter

from gridprep.operators.graph.blocks import partition_arcs
from gridprep.operators.graph.connectivity import find_bridges, connected_components
from gridprep.operators.graph.flow import maximum_flow
from gridprep.operators.graph.routes import cheapest_routes
from gridprep.plans.network import jobs
from tests.support import create_df, collect_sorted_rows, select, to_tuples


def find_reachable_nodes(start, edges):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(neighbours[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def bridges_by_removal(edges):
    for i, (a, b) in enumerate(edges):
        remaining_edges = edges[:i] + edges[i + 1 :]
        component = find_reachable_nodes(a, remaining_edges)
        if b not in component:
            yield a, b, len(component), len(find_reachable_nodes(b, remaining_edges))


def routes_by_relaxation(arcs, origins):
    best = {node: (0.0, 0, node) for node in origins}
    improved = True
    while improved:
        improved = False
        for tail, head, arc_cost in arcs:
            if tail in best:
                cost, n_links, origin = best[tail]
                if (route := (cost + arc_cost, n_links + 1, origin)) < best.get(
                    head, (math.inf,)
                ):
                    best[head], improved = route, True
    return best


def flow_by_augmenting_paths(arcs, balances):
    residual = defaultdict(lambda: defaultdict(float))
    for tail, head, capacity in arcs:
        residual[tail][head] += max(capacity, 0)
    for node, balance in balances:
        residual["source"][node], residual[node]["sink"] = max(balance, 0), max(
            -balance, 0
        )
    total_flow = 0.0
    while True:
        paths, queue = {"source": ["source"]}, ["source"]
        for node in queue:
            for head, capacity in residual[node].items():
                if capacity > 0 and head not in paths:
                    paths[head] = [*paths[node], head]
                    queue.append(head)
        if "sink" not in paths:
            return total_flow
        bottleneck = min(residual[a][b] for a, b in pairwise(paths["sink"]))
        for a, b in pairwise(paths["sink"]):
            residual[a][b] -= bottleneck
            residual[b][a] += bottleneck
        total_flow += bottleneck


def shapes(size, rng):
    """Build four graphs on random ids: path, ring with a tail, hub with cycles, sparse random."""
    ids = [rng.randrange(-(2**62), 2**62) for _ in range(size)]
    path = list(pairwise(ids))
    return [
        path,
        [*path, (ids[0], ids[size // 2])],
        [(ids[0], other) for other in ids[1:]] + path[::5],
        [tuple(rng.sample(ids, 2)) for _ in ids] + [(ids[3], ids[3]), path[7], path[7]],
    ]


def make_dense_graph(size, rng):
    """Build a random graph dense enough that contraction leaves most of it intact."""
    return [tuple(rng.sample(range(size), 2)) for _ in range(3 * size)]


@pytest.fixture(scope="module")
def graphs():
    return shapes(300, random.Random(0))


@pytest.fixture(scope="module")
def edges(cluster_like, graphs):
    rows = [
        (graph, *edge)
        for graph, graph_edges in enumerate(graphs)
        for edge in graph_edges
    ]
    return create_df(cluster_like, "graph long, a long, b long", rows)


def test_connected_components_across_blocks(graphs, edges):
    expected = [
        (graph, node, len(component), min(component))
        for graph, graph_edges in enumerate(graphs)
        for node in {endpoint for edge in graph_edges for endpoint in edge}
        for component in [find_reachable_nodes(node, graph_edges)]
    ]
    actual = connected_components(edges, ["graph"], block_edges=24)
    assert collect_sorted_rows(actual, "graph", "node", "size", "least") == sorted(
        expected
    )


def test_find_bridges_across_blocks(graphs, edges):
    expected = [
        (i, *row) for i, graph in enumerate(graphs) for row in bridges_by_removal(graph)
    ]
    assert collect_sorted_rows(
        find_bridges(edges, ["graph"], block_edges=24)
    ) == sorted(expected)


def test_partition_arcs_colocates_neighbours_with_random_ids(graphs, edges):
    path = edges.filter("graph = 0").toDF("graph", "tail", "head")
    partitioned = partition_arcs(path, ["graph"], block_edges=50).collect()
    block_by_arc = {(row.tail, row.head): row.block for row in partitioned}
    crossings = sum(
        block_by_arc[prev] != block_by_arc[curr] for prev, curr in pairwise(graphs[0])
    )
    assert len(partitioned) == len(graphs[0])
    assert crossings <= len(partitioned) / 10


def test_cheapest_routes_across_blocks_with_tie_breaking(spark):
    rng = random.Random(1)
    arcs = []
    origins = []
    expected = []
    for graph, edges in enumerate([*shapes(30, rng), make_dense_graph(30, rng)]):
        graph_arcs = [
            (a, b, float(rng.randint(0, 2)))
            for edge in edges
            for a, b in (edge, edge[::-1])
        ]
        graph_origins = [edges[4][0], edges[20][1], 12345]
        arcs += [(graph, *arc) for arc in graph_arcs]
        origins += [(graph, node) for node in graph_origins]
        routes = routes_by_relaxation(graph_arcs, graph_origins)
        expected += [(graph, node, *best) for node, best in routes.items()]
    actual = cheapest_routes(
        create_df(spark, "graph long, tail long, head long, cost double", arcs),
        create_df(spark, "graph long, node long", origins),
        ["graph"],
        block_edges=16,
    )
    assert collect_sorted_rows(actual) == sorted(expected)


def test_maximum_flow_across_blocks(spark):
    rng = random.Random(2)
    arcs = []
    balances = []
    expected = {}
    samples = [
        edges
        for _ in range(4)
        for edges in (*shapes(24, rng), make_dense_graph(24, rng))
    ]
    for graph, edges in enumerate(samples):
        graph_arcs = [
            (a, b, rng.uniform(-2, 30)) for edge in edges for a, b in (edge, edge[::-1])
        ]
        nodes = [
            (node, rng.uniform(-10, 10))
            for node in {endpoint for edge in edges for endpoint in edge}
        ]
        arcs += [(graph, *arc) for arc in graph_arcs]
        balances += [(graph, *node) for node in nodes]
        expected[graph] = flow_by_augmenting_paths(graph_arcs, nodes)
    actual = maximum_flow(
        create_df(spark, "graph long, tail long, head long, capacity double", arcs),
        create_df(spark, "graph long, node long, balance double", balances),
        ["graph"],
        block_edges=16,
    )
    assert dict(collect_sorted_rows(actual)) == pytest.approx(expected, rel=1e-12)


def test_maximum_flow_contracts_meshes_around_hub_without_sweeps(spark, monkeypatch):
    rng = random.Random(3)
    meshes = [range(start, start + 6) for start in range(1, 900, 6)]
    edges = [
        pair
        for mesh in meshes
        for pair in permutations([0, *mesh][rng.randrange(2) :], 2)
    ]
    arcs = [(a, b, rng.uniform(0, 2)) for a, b in edges]
    balances = [(node, rng.uniform(-10, 10)) for node in range(901)]
    monkeypatch.delattr("gridprep.operators.graph.flow._sweep_until_maximal")
    actual = maximum_flow(
        create_df(spark, "tail long, head long, capacity double", arcs).selectExpr(
            "0L AS graph", "*"
        ),
        create_df(spark, "node long, balance double", balances).selectExpr(
            "0L AS graph", "*"
        ),
        ["graph"],
        block_edges=1000,
    )
    assert collect_sorted_rows(actual) == [
        (0, pytest.approx(flow_by_augmenting_paths(arcs, balances), 1e-12))
    ]


def test_write_count_grows_sublinearly_with_path_length(spark, monkeypatch):
    writes = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(write_parquet(*args))
    )

    def count_writes(size):
        writes.clear()
        links = spark.range(size - 1).selectExpr(
            "0L AS graph", "id AS tail", "id + 1 AS head"
        )
        arcs = links.union(links.select("graph", "head", "tail"))
        arcs = arcs.selectExpr("*", "2D AS cost", "if(tail = 77, 3D, 9D) AS capacity")
        endpoints = create_df(
            spark,
            "graph long, node long, balance double",
            [(0, 0, 8), (0, size - 1, -8)],
        )
        assert collect_sorted_rows(
            maximum_flow(arcs, endpoints, ["graph"], block_edges=400)
        ) == [(0, 3)]
        routes = cheapest_routes(
            arcs, endpoints.filter("node = 0"), ["graph"], block_edges=400
        )
        assert collect_sorted_rows(routes) == [
            (0, node, 2 * node, node, 0) for node in range(size)
        ]
        return len(writes)

    assert count_writes(10_000) <= 2 * count_writes(500)


@pytest.fixture(params=["small", "awkward"])
def package(request):
    return request.getfixturevalue(request.param)


def test_critical_links_match_reference(spark, package):
    links = select(
        package,
        """SELECT DISTINCT year, least(region, region1) AS a, greatest(region, region1) AS b
           FROM clean_tranlimit WHERE value > 0""",
    )
    expected = [
        (year, *row)
        for year, year_links in links.groupby("year")
        for row in bridges_by_removal(to_tuples(year_links, "a", "b"))
    ]
    assert collect_sorted_rows(jobs.find_critical_links(spark, package)) == sorted(
        expected
    )


def test_border_routes_match_reference(spark, package):
    costs = select(package, "SELECT * FROM clean_trancost WHERE value >= 0")
    borders = select(package, "SELECT * FROM clean_tranlimitcapint WHERE value > 0")
    expected = []
    for year, year_borders in borders.groupby("year"):
        arcs = to_tuples(costs[costs["year"] == year], "region", "region1", "value")
        for region, (cost, n_links, origin) in routes_by_relaxation(
            arcs, year_borders["region"]
        ).items():
            expected.append((year, region, origin, cost, n_links))
    assert collect_sorted_rows(
        jobs.find_cheapest_border_route(spark, package)
    ) == sorted(expected)


def test_shareable_surplus_matches_reference(spark, package):
    limits = select(
        package, "FROM clean_tranlimit SEMI JOIN clean_loadscalar USING (year)"
    )
    balances = select(
        package,
        """SELECT region, year,
                  coalesce(capacity, 0) - coalesce(peak, 0) * (1 + coalesce(value, 0)) AS balance
           FROM (SELECT region, year, max(load) AS peak FROM hourly_load GROUP BY ALL)
           FULL JOIN (
               SELECT region, year, sum(value) AS capacity FROM clean_supplycurve GROUP BY ALL
           ) USING (region, year)
           LEFT JOIN clean_reservemargin USING (region)""",
    )
    expected = []
    for (year, season), season_limits in limits.groupby(["year", "season"]):
        nodes = to_tuples(balances[balances["year"] == year], "region", "balance")
        surplus, shortfall = (
            sum(max(sign * balance, 0) for _, balance in nodes) for sign in (1, -1)
        )
        covered = flow_by_augmenting_paths(
            to_tuples(season_limits, "region", "region1", "value"), nodes
        )
        expected.append(
            pytest.approx((year, season, surplus, shortfall, covered), rel=1e-10)
        )
    assert (
        collect_sorted_rows(jobs.compute_shareable_surplus(spark, package)) == expected
    )
