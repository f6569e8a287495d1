"""Maximum flow from supply nodes to demand nodes.

Leaves, chains and local meshes attached at a single node are contracted exactly. That solves trees,
rings and ladders of any length, and any number of local grids around a hub.

Components that lack supply or demand are dropped. The rest is solved by push-relabel between blocks
and path augmentation within them (Shekhovtsov and Hlavac, 2013). A port is a boundary node shared
by several blocks, and its label is a lower bound on the number of block crossings between it and a
demand node. In each sweep the active blocks serve their own demand and push the excess to their
lowest-labelled ports; Spark then distributes each port's excess among the blocks nearest to unmet
demand. The flow is maximal once no excess can reach a demand node.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import pairwise, permutations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from gridprep.operators.axes import collect_bounded, literal_dataframe, members, stack
from gridprep.operators.graph import BLOCK_EDGES, keyed_schema
from gridprep.operators.graph.blocks import partition_arcs, arc_endpoints
from gridprep.operators.graph.connectivity import connected_components
from gridprep.operators.graph.folding import contract_graph, min_degree_order
from gridprep.operators.skew import salt_by, salted_join, with_group_aggregates
from gridprep.workspace import materialize

UNREACHABLE_LABEL = 2**31 - 1
NODES_PER_SALT = 1 << 12
# A block's state has one row per arc with residual capacity and one row per node.
ARC, INNER, PORT = range(3)
_STATE_SCHEMA = (
    "block long, kind int, node long, head long, capacity double,"
    " spare double, need double, served double, label int"
)

NodeAmounts = dict[int, float]
ResidualGraph = dict[int, NodeAmounts]


def _distances(
    residual: ResidualGraph, targets: Iterable[int], skip: Container[int] = ()
) -> dict[int, int]:
    """Return the residual hop count of each node that can reach `targets`, avoiding `skip`."""
    distance = {node: 0 for node in targets if node not in skip}
    queue = list(distance)
    for node in queue:
        for tail in residual[node]:
            if tail not in distance and tail not in skip and residual[tail][node] > 0:
                distance[tail] = distance[node] + 1
                queue.append(tail)
    return distance


def _find_augmenting_path(
    source: int, residual: ResidualGraph, level_graph: dict, demand: NodeAmounts
) -> list[int]:
    """Return a shortest augmenting path to a demand node, or an empty list if there is none.

    Dead ends are pruned from `level_graph` in place.
    """
    path = [source]
    while path and demand.get(path[-1], 0) <= 0:
        successors = level_graph[path[-1]]
        if not successors:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[path[-1]][successors[-1]] > 0:
            path.append(successors[-1])
        else:
            successors.pop()
    return path


def _push_flow(
    residual: ResidualGraph, excess: NodeAmounts, demand: NodeAmounts
) -> Counter:
    """Push as much flow as possible from `excess` to `demand` using Dinic's algorithm.

    Updates all three arguments in place and returns the flow absorbed by each node.
    """
    absorbed = Counter()
    while True:
        distance = _distances(
            residual, (node for node, unmet in demand.items() if unmet > 0)
        )
        sources = [node for node in distance if excess[node] > 0]
        if not sources:
            return absorbed
        level_graph = {
            node: [head for head in residual[node] if distance.get(head) == hops - 1]
            for node, hops in distance.items()
        }
        for source in sources:
            while excess[source] > 0 and (
                path := _find_augmenting_path(source, residual, level_graph, demand)
            ):
                capacities = (residual[tail][head] for tail, head in pairwise(path))
                amount = min(excess[source], demand[path[-1]], *capacities)
                for tail, head in pairwise(path):
                    residual[tail][head] -= amount
                    residual[head][tail] += amount
                excess[source] -= amount
                demand[path[-1]] -= amount
                absorbed[path[-1]] += amount


def _discharge_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Serve the block's demand, push the excess to its ports by ascending label, and relabel."""
    residual: ResidualGraph = defaultdict(dict)
    for arc in rows[rows["kind"] == ARC].sort_values(["node", "head"]).itertuples():
        residual[arc.node][arc.head] = (
            residual[arc.node].get(arc.head, 0.0) + arc.capacity
        )
        residual[arc.head].setdefault(arc.node, 0.0)
    nodes = rows[rows["kind"] != ARC].set_index("node").sort_index()
    excess = nodes["spare"].to_dict()
    demand = nodes["need"].to_dict()

    served = _push_flow(residual, excess, demand)
    labels = dict.fromkeys(
        _distances(residual, (node for node in demand if demand[node] > 0)), 0
    )
    port_excess = Counter()
    reachable_ports = nodes[
        (nodes["kind"] == PORT) & (nodes["label"] < UNREACHABLE_LABEL)
    ]
    for label, group in reachable_ports.groupby("label"):
        ports = group.index.tolist()
        port_excess.update(_push_flow(residual, excess, dict.fromkeys(ports, math.inf)))
        labels |= dict.fromkeys(_distances(residual, ports, skip=labels), label + 1)

    arc_rows = [
        (*key, ARC, tail, head, capacity, 0.0, 0.0, 0.0, 0)
        for tail, heads in residual.items()
        for head, capacity in heads.items()
        if capacity > 0
    ]
    # Excess that reached neither a demand node nor a port never will, so it is discarded.
    labels = dict.fromkeys(demand, UNREACHABLE_LABEL) | labels
    node_rows = [
        (
            *key,
            kind,
            node,
            node,
            0.0,
            port_excess[node],
            demand[node],
            served[node],
            labels[node],
        )
        for node, kind in nodes["kind"].items()
    ]
    return pd.DataFrame(arc_rows + node_rows)


def _find_pendant_components(
    residual: ResidualGraph, ports: set[int]
) -> Iterator[tuple[list[int], set[int]]]:
    """Yield (nodes, adjacent ports) for each inner-node component adjacent to at most one port."""
    visited = set(ports)
    for start in list(residual):
        if start in visited:
            continue
        visited.add(start)
        nodes, adjacent_ports = [start], set()
        for node in nodes:
            adjacent_ports.update(
                neighbour for neighbour in residual[node] if neighbour in ports
            )
            unvisited = [
                neighbour for neighbour in residual[node] if neighbour not in visited
            ]
            visited.update(unvisited)
            nodes += unvisited
        if len(adjacent_ports) <= 1:
            yield nodes, adjacent_ports


def _solve_pendant(
    subgraph: ResidualGraph, balance: NodeAmounts, adjacent_ports: set[int]
) -> tuple[float, float]:
    """Return the demand served within a pendant component and its net balance at the port.

    Excess that can reach the port could continue to any demand reachable from it, so the port is
    left with either excess or demand, never both.
    """
    excess = +Counter(balance)
    demand = -Counter(balance)
    served = _push_flow(subgraph, excess, demand).total()
    unlimited = Counter(dict.fromkeys(adjacent_ports, math.inf))
    return (
        served,
        _push_flow(subgraph, excess, unlimited).total()
        - _push_flow(subgraph, unlimited, demand).total(),
    )


def _contract_block(rows: pd.DataFrame, ports: set[int]) -> list[tuple]:
    """Contract inner nodes with at most two neighbours, then solve the pendant components.

    A contracted node transfers its balance to its neighbours and is replaced by shortcut arcs.
    Self-loops store a node's `balance` and the demand already `served` during contraction.
    """
    residual: ResidualGraph = defaultdict(dict)
    balance = Counter()
    served = [rows["served"].sum()]

    def add_balance(node: int, amount: float) -> None:
        if (amount > 0) != (balance[node] > 0):
            served.append(min(abs(amount), abs(balance[node])))
        balance[node] += amount

    def add_capacity(tail: int, head: int, capacity: float) -> None:
        residual[tail][head] = residual[tail].get(head, 0.0) + capacity
        residual[head].setdefault(tail, 0.0)

    for arc in rows.sort_values(["tail", "head"]).itertuples():
        if arc.tail == arc.head:
            add_balance(arc.tail, arc.balance)
            residual.setdefault(arc.tail, {})
        else:
            add_capacity(arc.tail, arc.head, arc.capacity)
    for node in min_degree_order(residual, ports, max_degree=2):
        outgoing, remaining = residual.pop(node), balance.pop(node, 0.0)
        incoming = {neighbour: residual[neighbour].pop(node) for neighbour in outgoing}
        for neighbour in outgoing:
            pushed = min(max(remaining, -incoming[neighbour]), outgoing[neighbour])
            outgoing[neighbour] -= pushed
            incoming[neighbour] += pushed
            remaining -= pushed
            add_balance(neighbour, pushed)
        for tail, head in permutations(outgoing, 2):
            add_capacity(tail, head, min(incoming[tail], outgoing[head]))
    for nodes, adjacent_ports in _find_pendant_components(residual, ports):
        subgraph = {node: residual.pop(node) for node in nodes}
        for port in adjacent_ports:
            subgraph[port] = {
                node: residual[port].pop(node)
                for node in nodes
                if port in subgraph[node]
            }
        served_locally, net_balance = _solve_pendant(
            subgraph, {x: balance.pop(x, 0.0) for x in nodes}, adjacent_ports
        )
        served.append(served_locally)
        for port in adjacent_ports:
            add_balance(port, net_balance)

    arcs = [
        (x, head, n, 0.0, 0.0)
        for x in residual
        for head, n in residual[x].items()
        if n > 0
    ]
    self_loops = [
        (node, node, 0.0, amount, 0.0) for node, amount in balance.items() if amount
    ]
    arbitrary_node = rows["tail"].min()
    return [
        *arcs,
        *self_loops,
        (arbitrary_node, arbitrary_node, 0.0, 0.0, math.fsum(served)),
    ]


def _filter_active_components(
    arcs: DataFrame, balances: DataFrame, by: list[str], block_edges: int
) -> DataFrame:
    """Keep the arcs of the connected components that have both supply and demand."""
    edges = arcs.selectExpr(*by, "tail AS a", "head AS b")
    nodes = connected_components(edges, by, block_edges).join(
        balances, [*by, "node"], "left"
    )
    has_supply_and_demand = ((F.max("balance") > 0) & (F.min("balance") < 0)).alias(
        "has_both"
    )
    salt = salt_by("node", NODES_PER_SALT)
    flagged_nodes = with_group_aggregates(
        materialize(nodes), [*by, "least"], salt, has_supply_and_demand
    )
    tails = flagged_nodes.where("has_both").select(*by, col("node").alias("tail"))
    return salted_join(arcs, tails, [*by, "tail"], salt_by("head", NODES_PER_SALT))


def _initial_state(
    arcs: DataFrame, balances: DataFrame, by: list[str], block_edges: int
) -> DataFrame:
    blocks = partition_arcs(arcs, by, block_edges)
    node_window = Window.partitionBy(*by, "node")
    is_owner_block = col("block") == F.min("block").over(node_window)
    balance = when(is_owner_block, col("balance"))
    nodes = (
        arc_endpoints(blocks, by)
        .distinct()
        .join(balances, [*by, "node"], "left")
        .select(
            *by,
            "block",
            when(count("*").over(node_window) > 1, PORT).otherwise(INNER).alias("kind"),
            "node",
            greatest(balance, lit(0.0)).alias("spare"),
            greatest(-balance, lit(0.0)).alias("need"),
            lit(0).alias("label"),
        )
    )
    arc_rows = blocks.selectExpr(
        *by, "block", f"{ARC} AS kind", "tail AS node", "head", "capacity"
    )
    return stack([arc_rows, nodes]).fillna(0)


def _exchange_boundary_flow(ports: DataFrame, by: list[str]) -> DataFrame:
    """Assign each port its minimum `offered` label and split its excess among blocks offering it.

    Applies the gap heuristic: labels decrease by at most one per block crossing, so no port above
    a missing label can reach a demand node.
    """
    port_window = Window.partitionBy(*by, "node")
    is_nearest = col("offered") == col("label")
    excess_per_block = F.sum("spare").over(port_window) / count_if(is_nearest).over(
        port_window
    )
    redistributed = ports.withColumn(
        "label", F.min("offered").over(port_window)
    ).withColumn("spare", when(is_nearest, excess_per_block).otherwise(0.0))
    label_rank = row_number().over(Window.partitionBy(*by).orderBy("label"))
    gaps = (
        redistributed.select(*by, "label")
        .distinct()
        .withColumn("unbroken", col("label") == label_rank - 1)
        .groupBy(*by)
        .agg(count_if("unbroken").alias("gap"))
    )
    relabel_exprs = {
        name: when(col(name) < col("gap") + offset, col(name)).otherwise(
            UNREACHABLE_LABEL
        )
        for name, offset in (("label", 0), ("offered", 1))
    }
    return (
        redistributed.join(broadcast(gaps), by).withColumns(relabel_exprs).drop("gap")
    )


def _sweep_until_maximal(state: DataFrame, by: list[str]) -> Counter:
    """Return each graph's maximum flow. A block is rewritten only on new excess or new labels."""
    block_keys = [*by, "block"]
    schema = keyed_schema(by, _STATE_SCHEMA)
    flows = Counter()
    sweep_states = []
    idle_ports = []
    while True:
        discharged = materialize(
            state.groupBy(*block_keys).applyInPandas(_discharge_block, schema)
        )
        discharged = discharged.withColumn("sweep", lit(len(sweep_states)))
        sweep_states.append(discharged)
        previous_labels = state.where(col("kind") == PORT).selectExpr(
            *block_keys, "node", "label AS told"
        )
        port_updates = discharged.where(col("kind") == PORT).selectExpr(
            *block_keys, "node", "spare", "need", "sweep", "label AS offered"
        )
        ports = materialize(
            _exchange_boundary_flow(
                stack(
                    [
                        port_updates.join(previous_labels, [*block_keys, "node"]),
                        *idle_ports,
                    ]
                ),
                by,
            )
        )
        can_push = (col("spare") > 0) & (col("label") < UNREACHABLE_LABEL)
        progress = stack([discharged.select(*by, "served"), ports]).groupBy(struct(*by))
        progress = collect_bounded(
            progress.agg(zeroifnull(F.sum("served")), bool_or(can_push))
        )
        flows.update({graph: served for graph, served, _ in progress})
        active_graphs = [
            graph for graph, _, has_active_port in progress if has_active_port
        ]
        if not active_graphs:
            return flows

        is_active = bool_or(can_push | (col("label") != col("told")))
        ports = materialize(
            ports.join(
                literal_dataframe(state.sparkSession, active_graphs, keyed_schema(by)),
                by,
            ).withColumn("active", is_active.over(Window.partitionBy(*block_keys)))
        )
        active_ports = ports.where("active")
        idle_ports = [ports.where("NOT active").drop("label", "active")]
        latest_sweeps = active_ports.select(*block_keys, "sweep").distinct()
        inner_state = stack(
            sweep_states[sweep] for sweep in members(latest_sweeps, "sweep")
        ).where(f"kind != {PORT}")
        inner_state = inner_state.join(
            latest_sweeps, [*block_keys, "sweep"], "left_semi"
        )
        state = stack([inner_state, active_ports.withColumn("kind", lit(PORT))])
        state = state.select(*inner_state.columns).fillna(0)


def maximum_flow(
    arcs: DataFrame,
    balances: DataFrame,
    by: Sequence[str],
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Compute the maximum total `flow` of each graph of arcs (tail, head, capacity).

    `balances` has columns (node, balance): a positive balance is the node's supply and a negative
    one its demand. The number of graphs must be small; their size is not limited.
    """
    by = list(by)
    links = arcs.where("capacity > 0 AND tail != head").selectExpr(
        *by, "tail", "head", "capacity", "0D AS balance", "0D AS served"
    )
    self_loops = balances.where("balance != 0").selectExpr(
        *by, "node", "node", "0D", "balance", "0D"
    )
    _, contracted = contract_graph(
        links.union(self_loops), by, block_edges, _contract_block
    )
    # A port's remaining balance may span several self-loops, whose supply and demand net out.
    netted_flow = least(
        *(F.sum(greatest(sign * col("balance"), lit(0.0))) for sign in (1, -1))
    )
    nodes = (
        contracted.where("tail = head")
        .groupBy(*by, col("tail").alias("node"))
        .agg(
            F.sum("balance").alias("balance"),
            (F.sum("served") + netted_flow).alias("served"),
        )
    )
    flows = Counter(dict(collect_bounded(nodes.groupBy(struct(*by)).sum("served"))))

    links = contracted.where("tail != head").drop("balance", "served")
    balances = nodes.drop("served")
    if not links.isEmpty():
        links = _filter_active_components(links, balances, by, block_edges)
        flows.update(
            _sweep_until_maximal(_initial_state(links, balances, by, block_edges), by)
        )
    totals = [(*graph, flow) for graph, flow in flows.items()]
    return literal_dataframe(arcs.sparkSession, totals, keyed_schema(by, "flow double"))
