"""Sum values by key across blocks, for jobs that repeatedly aggregate and look up the same keys.

Each block has a list of distinct keys. The sums are stored as one matrix per key shard. The keys
themselves are shuffled only once, when the routing tables (*routes*) are built. After that a block
and a shard exchange one packet of raw values, which is much cheaper than one row per key.

No task sends more than `fan_out` packets, which keeps them large regardless of the shard count.
Additional shards are reached through levels of intermediate combiners (`team`) that compute partial
sums, so even a key present in every block causes no task skew. Large inputs are aggregated in
several passes (*sweeps*), by block id modulo the sweep count, so that only a fraction of the packets
is on disk at any time. Blocks with a negative id are read-only and do not contribute to the sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from gridprep.llm.arrays import (
    scatter_add_rows,
    mix64,
    lengths_to_offsets,
    pack,
    unpack,
)
from gridprep.llm.blocks import FAN_OUT, choose_partition_count
from gridprep.llm.frames import ddl_to_arrow_schema, materialize_and_release
from gridprep.llm.text import Texts
from gridprep.workspace import short_lived_folder

SHARD_KEYS = 1 << 18
MAX_SWEEPS = 2
_MIN_SHARDS_PER_SWEEP = 4
# A node is a block, a combiner or a shard. A packet goes from a `sender` to a `shard` of the next
# level, or back. A node's route stores the indices of each sender's keys in its own key list
# (`places`) and the output partition of each key (`parts`).
_NODE_KEY = ["shard", "team"]
_PACKET_SCHEMA = "shard long, sender long, payload binary"
_ROUTE_SCHEMA = "shard long, team long, senders array<long>, places array<binary>, parts binary, keys binary"


def _group_indices_by_part(parts: np.ndarray) -> dict[int, np.ndarray]:
    """Map each non-empty partition to the indices of its keys."""
    sizes = np.bincount(parts)
    order = np.argsort(parts.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return {
        part: indices
        for part, indices in enumerate(np.split(order, np.cumsum(sizes)))
        if len(indices)
    }


def _build_forward_packets(
    first_shard: int,
    sender: int,
    parts: np.ndarray,
    build_payload: Callable[[np.ndarray], bytes],
) -> pa.Table:
    packets = (
        {
            "shard": first_shard + part,
            "sender": sender,
            "payload": build_payload(indices),
        }
        for part, indices in _group_indices_by_part(parts).items()
    )
    return pa.Table.from_pylist(list(packets))


def _gather_responses(parts: np.ndarray, packets: pa.Table) -> np.ndarray | None:
    """Assemble the next level's responses into one row per key, or return None if there are none."""
    indices_by_part = _group_indices_by_part(parts)
    sums = None
    for part, payload in zip(
        packets["part"].to_pylist(), packets["payload"], strict=True
    ):
        if part is not None:
            rows = np.frombuffer(payload.as_buffer()).reshape(
                len(indices_by_part[part]), -1
            )
            sums = np.empty((len(parts), rows.shape[1])) if sums is None else sums
            sums[indices_by_part[part]] = rows
    return sums


def _route_responses(packets: DataFrame, fan_out: int) -> DataFrame:
    """Address each response to its original sender and tag it with the `part` it covers."""
    destination = f"shard div {fan_out} AS to_shard", "sender AS to_team"
    return packets.selectExpr(*destination, f"shard % {fan_out} AS part", "payload")


def _apply_at_nodes(routes: DataFrame, packets: DataFrame, func: Callable) -> DataFrame:
    """Apply `func` to each node's route and incoming packets, and return the outgoing packets."""
    cogrouped = (
        routes.drop("keys")
        .groupBy(*_NODE_KEY)
        .cogroup(packets.groupBy("to_shard", "to_team"))
    )
    return cogrouped.applyInArrow(
        lambda route, incoming: func(route.to_pylist()[0], incoming), _PACKET_SCHEMA
    )


@dataclass(frozen=True)
class KeySumAggregator:
    """Multi-level aggregator with `routes` from blocks to shards and `fan` partitions per node."""

    routes: list[DataFrame]
    n_levels: int
    fan: int
    n_blocks: int
    n_sweeps: int

    @classmethod
    def among(
        cls,
        blocks: DataFrame,
        shard_keys: int = SHARD_KEYS,
        fan_out: int = FAN_OUT,
        within: str | None = None,
    ) -> KeySumAggregator:
        """Build the routes from rows with a `block` id and `n_keys` (at least one) packed `keys`."""
        n_keys, n_blocks = blocks.agg(zeroifnull(F.sum("n_keys")), count("*")).first()
        n_sweeps = min(
            MAX_SWEEPS, max(1, n_keys // (_MIN_SHARDS_PER_SWEEP * shard_keys))
        )
        n_shards = choose_partition_count(blocks, n_keys, shard_keys)
        n_levels = max(1, math.ceil(math.log(n_shards, fan_out)))
        n_parts = min(fan_out, math.ceil(n_shards ** (1 / n_levels)))
        schema = ddl_to_arrow_schema(_ROUTE_SCHEMA)

        def assign_partitions(route: dict, keys: Texts, level: int) -> pa.Table:
            parts = mix64(keys.hashes(), level) % (n_parts if level < n_levels else 1)
            return pa.Table.from_pylist([route | {"parts": pack(parts)}], schema)

        def build_block_routes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield from assign_partitions(
                    row, Texts.unpacked(row["keys"]), 0
                ).to_batches()

        def build_key_packets(route: dict) -> pa.Table:
            keys = Texts.unpacked(route["keys"]).to_arrow()
            parts = unpack(route["parts"])
            first_shard = n_parts * route["shard"]
            sender = route["team"]
            return _build_forward_packets(
                first_shard,
                sender,
                parts,
                lambda indices: Texts.of(keys.take(indices)).packed(),
            )

        def emit_key_packets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for route in (row for batch in batches for row in batch.to_pylist()):
                yield from build_key_packets(route).to_batches()

        def merge_keys(group_key, packets):
            (shard, combiner, level), packets = (
                x.as_py() for x in group_key
            ), packets.sort_by("sender")
            key_arrays = [
                Texts.unpacked(x).to_arrow() for x in packets["payload"].to_pylist()
            ]
            encoded = pa.concat_arrays(key_arrays).dictionary_encode()
            key_indices = np.split(
                encoded.indices.to_numpy(),
                lengths_to_offsets(list(map(len, key_arrays)))[1:-1],
            )
            keys = Texts.of(encoded.dictionary)
            route = {"shard": shard, "team": combiner, "keys": keys.packed()}
            route |= {
                "senders": packets["sender"].to_pylist(),
                "places": list(map(pack, key_indices)),
            }
            return assign_partitions(route, keys, level)

        nodes = blocks.selectExpr("0L AS shard", "block AS team", "keys")
        routes = [
            materialize_and_release(
                nodes.mapInArrow(build_block_routes, _ROUTE_SCHEMA), within
            )
        ]
        aggregator = cls(routes, n_levels, n_parts, n_blocks, n_sweeps)
        for level in range(1, n_levels + 1):
            outgoing = (
                routes[-1]
                .select(*_NODE_KEY, "parts", "keys")
                .mapInArrow(emit_key_packets, _PACKET_SCHEMA)
            )
            nodes = aggregator._outbound(outgoing, level).withColumn(
                "level", lit(level)
            )
            level_routes = nodes.groupBy("to_shard", "to_team", "level").applyInArrow(
                merge_keys, _ROUTE_SCHEMA
            )
            routes.append(materialize_and_release(level_routes, within))
        return aggregator

    def _outbound(self, packets: DataFrame, level: int) -> DataFrame:
        """Address each packet to a node at `level`. A combiner id keeps its senders' sign and sweep."""
        n_combiners = math.ceil((self.n_blocks + 1) / self.n_sweeps / self.fan**level)
        n_sweeps = self.n_sweeps
        bucket_expr = f"pmod(xxhash64(sender), {n_combiners}) * {n_sweeps} + pmod(sender, {n_sweeps})"
        combiner_expr = (
            "0L"
            if level == self.n_levels
            else f"if(sender < 0, ~({bucket_expr}), {bucket_expr})"
        )
        return packets.selectExpr(
            "shard AS to_shard", f"{combiner_expr} AS to_team", "sender", "payload"
        )

    def add_up(
        self,
        blocks: DataFrame,
        func: Callable[[dict, np.ndarray | None], np.ndarray],
        width: int,
        shard_sums: DataFrame | None = None,
        within: str | None = None,
    ) -> DataFrame:
        """Materialize per-shard sums of the `width` values that `func` returns for each key of a block.

        `func` receives the block's row and its keys' sums from earlier `shard_sums`, if provided.
        """
        n_parts = self.fan

        def build_value_packets(
            block: dict, parts: np.ndarray, previous_sums: np.ndarray | None
        ) -> pa.Table:
            values = np.asarray(func(block, previous_sums), np.float64)
            return _build_forward_packets(
                0,
                block["block"],
                parts,
                lambda indices: values.take(indices, 0).tobytes(),
            )

        def sum_packets(route: dict, packets: pa.Table) -> pa.Table:
            indices_by_sender = dict(
                zip(route["senders"], route["places"], strict=True)
            )
            parts = unpack(route["parts"])
            first_shard = n_parts * route["shard"]
            sender = route["team"]
            sums = np.zeros((len(parts), width))
            for packet in sorted(
                packets.to_pylist(), key=lambda packet: packet["sender"]
            ):
                rows = np.frombuffer(packet["payload"]).reshape(-1, width)
                if packet["sender"] < 0:
                    sums += rows
                else:
                    scatter_add_rows(
                        sums, unpack(indices_by_sender[packet["sender"]]), rows
                    )
            return _build_forward_packets(
                first_shard,
                sender,
                parts,
                lambda indices: sums.take(indices, 0).tobytes(),
            )

        def run_sweep(sweep: int, partial_sums: DataFrame | None) -> DataFrame:
            """Aggregate one sweep. Shards receive earlier `partial_sums` under a negative sender id."""
            outgoing = self._visit(
                blocks, shard_sums, build_value_packets, _PACKET_SCHEMA, sweep
            )
            for level in range(1, self.n_levels + 1):
                packets = self._outbound(outgoing, level)
                if partial_sums is not None and level == self.n_levels:
                    packets = packets.union(
                        _route_responses(partial_sums, n_parts).withColumn(
                            "part", lit(-1)
                        )
                    )
                outgoing = _apply_at_nodes(
                    self._routes_in(sweep, level), packets, sum_packets
                )
            return outgoing

        with short_lived_folder(blocks.sparkSession) as temp_dir:
            total = None
            for sweep in reversed(range(self.n_sweeps)):
                total = materialize_and_release(
                    run_sweep(sweep, total), temp_dir if sweep else within
                )
            return total

    def read(
        self,
        blocks: DataFrame,
        shard_sums: DataFrame,
        func: Callable[[dict, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block's row and its keys' sums, looked up in `shard_sums`."""
        return self._visit(
            blocks, shard_sums, lambda row, _, sums: func(row, sums), schema, None
        )

    def _is_in(self, sweep: int | None, id_col: str) -> str:
        predicate = f"{id_col} >= 0 AND {id_col} % {self.n_sweeps} = {sweep}"
        return "true" if sweep is None else predicate

    def _routes_in(self, sweep: int | None, level: int) -> DataFrame:
        routes = self.routes[level]
        return (
            routes
            if level == self.n_levels
            else routes.filter(self._is_in(sweep, "team"))
        )

    def _visit(
        self,
        blocks: DataFrame,
        shard_sums: DataFrame | None,
        func: Callable[[dict, np.ndarray, np.ndarray | None], pa.Table],
        schema: str,
        sweep: int | None,
    ) -> DataFrame:
        """Apply `func` to each block in `sweep` (all if None), with its keys' partitions and sums."""
        packet_schema = ddl_to_arrow_schema(_PACKET_SCHEMA)
        n_sweeps = self.n_sweeps

        def build_responses(route: dict, packets: pa.Table) -> pa.Table:
            sums = _gather_responses(unpack(route["parts"]), packets)
            payloads = {
                sender: sums.take(unpack(indices), 0).tobytes()
                for sender, indices in zip(
                    route["senders"], route["places"], strict=True
                )
                if sweep is None or (sender >= 0 and sender % n_sweeps == sweep)
            }
            columns = [
                [route["shard"]] * len(payloads),
                list(payloads),
                list(payloads.values()),
            ]
            return pa.table(columns, schema=packet_schema)

        def process_block(block, incoming):
            parts = unpack(
                incoming.filter(incoming["part"].is_null())["payload"][0].as_py()
            )
            return func(block.to_pylist()[0], parts, _gather_responses(parts, incoming))

        route_exprs = "team AS to_team", "bigint(NULL) AS part", "parts AS payload"
        incoming = self._routes_in(sweep, 0).selectExpr(*route_exprs)
        if shard_sums is not None:
            for level in range(self.n_levels, 0, -1):
                routes = self._routes_in(sweep, level)
                shard_sums = _apply_at_nodes(
                    routes, _route_responses(shard_sums, self.fan), build_responses
                )
            incoming = incoming.union(
                _route_responses(shard_sums, self.fan).drop("to_shard")
            )
        sweep_blocks = blocks.filter(self._is_in(sweep, "block"))
        return (
            sweep_blocks.groupBy("block")
            .cogroup(incoming.groupBy("to_team"))
            .applyInArrow(process_block, schema)
        )
