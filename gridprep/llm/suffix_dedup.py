"""Deduplication of byte spans that occur in an earlier document, using a sharded suffix array.

Each block of documents partitions its suffixes by content, so equal suffixes land in the same
shard. A task builds its shard's suffix array bucket by bucket and reports the duplicate suffixes.

No task writes to more than `fan_out` shards, which keeps its packets few and large at any corpus
size. An oversized shard is repartitioned by several tasks, identified by `team`, each of which
reads a few of its packets and forwards the distinct runs. If a frequent minimizer caused the skew,
the next minimizer is longer, up to the full match length. Every sender stores routing metadata in
`receipt`, which maps responses back to the source runs. Top-level shards are processed in multiple
passes, so only a fraction of them is on disk at any time.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, when

from gridprep.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack,
    pack_ascending,
    run_start_mask,
    top_bits,
    unpack,
    unpack_ascending,
)
from gridprep.llm.blocks import BLOCK_BYTES, FAN_OUT, TextBlocks, choose_partition_count
from gridprep.llm.frames import ddl_to_arrow_schema, materialize_and_release
from gridprep.llm.repeats import (
    SPANS_SCHEMA,
    remove_repeated_spans,
    spans_by_document,
    without_spans,
)
from gridprep.llm.suffix_runs import (
    LANE_BITS,
    MASK_BITS,
    Runs,
    split_into_runs,
    expand_masks,
    build_masks,
    find_set_bits,
)
from gridprep.llm.suffix_sort import PERIOD
from gridprep.llm.text import Texts
from gridprep.operators.axes import stack
from gridprep.operators.skew import salt_by, salted_join
from gridprep.workspace import materialize, short_lived_folder

MIN_BYTES = 50
SHARD_SUFFIXES = 1 << 21
N_PASSES = 2
# `origin` is the parent shard's path of partition ids. A block has origin "" and its id as `team`.
_SENDER = ["origin", "team"]
_SHARD = ["origin", "part"]
_PARTITIONED_SCHEMA = (
    "origin string, team long, part long, n_runs long, n_suffixes long,"
    " runs array<binary>, receipt array<binary>"
)
_RESPONSE_SCHEMA = "origin string, team long, part long, masks binary"
_DUPLICATES_SCHEMA = "block long, places binary, masks binary"
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, spans {SPANS_SCHEMA}, kept_bytes binary"
)


@dataclass(frozen=True)
class ShardingPlan:
    """Multi-level plan for partitioning suffixes into about `n_shards` shards."""

    depth: int
    n_shards: int
    shard_suffixes: int = SHARD_SUFFIXES
    fan_out: int = FAN_OUT

    @property
    def n_first_shards(self) -> int:
        return min(self.n_shards, self.fan_out)

    def key_bytes(self, level: int) -> int:
        """Return the minimizer length. More shards need more distinct keys, hence longer ones."""
        n_levels = max(1, math.ceil(math.log(self.n_shards, self.fan_out)))
        base_length = min(self.depth, 8 + 4 * n_levels)
        return (
            base_length
            + (self.depth - base_length) * min(2, max(0, level + 1 - n_levels)) // 2
        )

    def share(self, level: int) -> int:
        """Return the target suffix count per task. Longer keys give shorter runs, so fewer fit."""
        base_factor, level_factor = (
            self.depth - self.key_bytes(i) + 2 for i in (0, level)
        )
        return max(2, self.shard_suffixes * level_factor // base_factor)

    def deal_block(self, block: pa.Table, shard_range: range) -> list[dict]:
        """Return a block's routing metadata and packets for top-level shards in `shard_range`."""
        texts = Texts.of(pc.if_else(block["doc_id"].is_valid(), block["text"], None))
        text_indices, starts, counts, keys = split_into_runs(
            texts, self.depth, self.key_bytes(0)
        )
        keys = mix64(keys)
        n_partitions = self.n_first_shards
        selected = np.flatnonzero(
            (keys % n_partitions >= shard_range.start)
            & (keys % n_partitions < shard_range.stop)
        )
        text_indices = text_indices[selected]
        starts = starts[selected]
        counts = counts[selected]
        positions = (
            starts + (Texts.of(block["text"]).offsets - texts.offsets)[text_indices]
        )
        doc_ids = block["doc_id"].fill_null(0).to_numpy()[text_indices]
        return self._deal(
            texts, starts, counts, doc_ids, positions, keys[selected], n_partitions
        )

    def deal_again(
        self, packets: list[dict], level: int, n_partitions: int
    ) -> list[dict]:
        """Repartition some of a shard's packets, returning routing metadata and the new packets."""
        runs = Runs.unpacked(packet["runs"] for packet in packets)
        texts = Texts.of(runs.texts)
        text_indices, starts, counts, keys = split_into_runs(
            texts, self.depth, self.key_bytes(level)
        )
        positions = MASK_BITS * text_indices + starts - texts.offsets[text_indices]
        doc_ids = runs.doc_ids[text_indices]
        rows = self._deal(
            texts, starts, counts, doc_ids, positions, mix64(keys, level), n_partitions
        )
        rows[0]["receipt"] += (
            pack([x[name] for x in packets]) for name in ("team", "n_runs")
        )
        return rows

    def _deal(
        self,
        texts: Texts,
        starts: np.ndarray,
        counts: np.ndarray,
        doc_ids: np.ndarray,
        places: np.ndarray,
        keys: np.ndarray,
        n_partitions: int,
    ) -> list[dict]:
        """Deduplicate and partition runs by key. Routing metadata identifies them by `places`."""
        partition_ids = (keys % n_partitions).astype(np.min_scalar_type(n_partitions))
        order = np.argsort(partition_ids, kind="stable")
        run_texts = texts.pieces(starts[order], counts[order] + self.depth - 1)
        runs = Runs(run_texts, doc_ids[order], top_bits(keys[order], LANE_BITS))
        distinct, first_indices, sorted_inverse = runs.merged()
        inverse = np.empty_like(order)
        distinct_indices = order[first_indices]
        inverse[order] = sorted_inverse
        bounds = [
            *np.flatnonzero(run_start_mask(partition_ids[distinct_indices])),
            len(distinct_indices),
        ]
        slices = [slice(start, stop) for start, stop in pairwise(bounds)]
        packets = (
            {
                "part": int(partition_ids[distinct_indices[part.start]]),
                "n_runs": len(distinct_indices[part]),
                "n_suffixes": counts[distinct_indices[part]].sum(),
                "runs": packet,
            }
            for part, packet in zip(slices, distinct.packed(slices), strict=True)
        )
        return [
            {"receipt": [pack_ascending(places), pack(counts), pack(inverse + 1)]},
            *packets,
        ]


def _resolve_duplicate_runs(
    receipt: list[bytes], responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and masks of a sender's runs that contain a duplicate suffix."""
    packets = (
        responses.sort_by("part")["masks"].to_pylist() if responses.num_rows else []
    )
    distinct_masks = np.concatenate([np.zeros(0, np.int64), *map(unpack, packets)])
    masks = expand_masks(distinct_masks, unpack(receipt[2]) - 1, unpack(receipt[1]))
    return unpack_ascending(receipt[0])[masks != 0], masks[masks != 0]


def _duplicate_positions(places: np.ndarray, masks: np.ndarray) -> np.ndarray:
    run_indices, offsets = find_set_bits(masks)
    return places[run_indices] + offsets


def _build_responses(
    origin: str,
    part: int,
    sender_ids: np.ndarray,
    n_runs: np.ndarray,
    masks: np.ndarray,
) -> pa.Table:
    """Split a shard's run masks into one response per input packet."""
    packed_masks = [
        pack(masks[start:stop]) for start, stop in pairwise(lengths_to_offsets(n_runs))
    ]
    key_columns = {
        "origin": [origin] * len(sender_ids),
        "team": sender_ids,
        "part": [part] * len(sender_ids),
    }
    return pa.table(key_columns | {"masks": packed_masks})


def _cogroup_with_responses(
    partitioned: DataFrame, responses: DataFrame
) -> PandasCogroupedOps:
    routing = (
        partitioned.where("part IS NULL")
        .select(*_SENDER, "receipt")
        .toDF("of", "by", "receipt")
    )
    return routing.groupBy("of", "by").cogroup(responses.groupBy(*_SENDER))


def _answers(
    partitioned: DataFrame, plan: ShardingPlan, level: int, temp_dir: str
) -> DataFrame:
    """Return a response for each packet at this level by sorting or repartitioning its shard."""
    schema = ddl_to_arrow_schema(_PARTITIONED_SCHEMA)

    def sort_shard(key, packets):
        masks = Runs.unpacked(packets["runs"].to_pylist()).sorted_masks(plan.depth)
        sender_columns = (packets[name].to_numpy() for name in ("team", "n_runs"))
        return _build_responses(key[0].as_py(), key[1].as_py(), *sender_columns, masks)

    def repartition_packets(key, packets):
        origin, part, sender_id, n_senders = (value.as_py() for value in key)
        rows = plan.deal_again(
            packets.to_pylist(), level + 1, min(n_senders, plan.fan_out)
        )
        sender = {"origin": f"{origin}/{part}", "team": sender_id}
        return pa.Table.from_pylist([sender | row for row in rows], schema)

    def propagate_responses(key, routing, responses):
        (receipt,), (origin, _, part) = routing["receipt"].to_pylist(), str(
            key[0]
        ).rpartition("/")
        sender_ids, n_runs = map(unpack, receipt[3:])
        masks = build_masks(
            _duplicate_positions(*_resolve_duplicate_runs(receipt, responses)),
            n_runs.sum(),
        )
        return _build_responses(origin, int(part), sender_ids, n_runs, masks)

    packets = partitioned.where("part IS NOT NULL").drop("receipt")
    shard_size = F.sum("n_suffixes")
    n_senders = when(
        shard_size > 2 * plan.share(level), ceil(shard_size / plan.share(level + 1))
    )
    oversized_shards = materialize(
        packets.groupBy(*_SHARD).agg(n_senders.alias("n_teams")).dropna(), temp_dir
    )
    if oversized_shards.isEmpty():
        return packets.groupBy(*_SHARD).applyInArrow(sort_shard, _RESPONSE_SCHEMA)
    joined = salted_join(
        packets, oversized_shards, _SHARD, salt_by("team", plan.fan_out), "left"
    )
    to_repartition = joined.where("n_teams IS NOT NULL").withColumn(
        "next_team", expr("team % n_teams")
    )
    repartitioned = to_repartition.groupBy(
        *_SHARD, "next_team", "n_teams"
    ).applyInArrow(repartition_packets, _PARTITIONED_SCHEMA)
    repartitioned = materialize_and_release(repartitioned, temp_dir)
    cogrouped = _cogroup_with_responses(
        repartitioned, _answers(repartitioned, plan, level + 1, temp_dir)
    )
    direct_responses = (
        joined.where("n_teams IS NULL")
        .groupBy(*_SHARD)
        .applyInArrow(sort_shard, _RESPONSE_SCHEMA)
    )
    return direct_responses.union(
        cogrouped.applyInArrow(propagate_responses, _RESPONSE_SCHEMA)
    )


def _run_dedup_pass(
    blocks: TextBlocks, plan: ShardingPlan, shard_range: range
) -> DataFrame:
    """Return each block's runs that fall in `shard_range` and contain a duplicate suffix."""
    schema = ddl_to_arrow_schema(_PARTITIONED_SCHEMA)

    def partition_block(block_id: int, block: pa.Table) -> pa.Table:
        rows = plan.deal_block(block, shard_range)
        return pa.Table.from_pylist(
            [{"origin": "", "team": block_id} | x for x in rows], schema
        )

    def resolve_block_duplicates(key, routing, responses):
        positions, masks = _resolve_duplicate_runs(
            routing["receipt"][0].as_py(), responses
        )
        row = {
            "block": key[1].as_py(),
            "places": pack_ascending(positions),
            "masks": pack(masks),
        }
        return pa.Table.from_pylist([row])

    with short_lived_folder(blocks.rows.sparkSession) as temp_dir:
        partitioned = materialize_and_release(
            blocks.visit(partition_block, _PARTITIONED_SCHEMA), temp_dir
        )
        cogrouped = _cogroup_with_responses(
            partitioned, _answers(partitioned, plan, 0, temp_dir)
        )
        return materialize_and_release(
            cogrouped.applyInArrow(resolve_block_duplicates, _DUPLICATES_SCHEMA)
        )


def _cut(block: pa.Table, found: pa.Table, depth: int) -> list:
    texts = Texts.of(block["text"])
    pass_results = (
        (unpack_ascending(x["places"]), unpack(x["masks"])) for x in found.to_pylist()
    )
    positions = np.sort(
        np.concatenate([_duplicate_positions(*x) for x in pass_results]), kind="stable"
    )
    spans = spans_by_document(positions, texts.offsets, depth)
    kept_bytes = list(map(without_spans, texts.to_arrow().to_pylist(), spans))
    n_removed = [sum(stop - start for start, stop in doc_spans) for doc_spans in spans]
    return [np.diff(texts.offsets), n_removed, spans, kept_bytes]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_suffixes: int = SHARD_SUFFIXES,
    n_sweeps: int = N_PASSES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `min_bytes` bytes that also occurs under a smaller `doc_id`.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed ranges, as zero-based byte offsets)
    and `kept_bytes`, which is binary because a span may end inside a UTF-8 character. Matches never
    cross document boundaries and are all computed on the original input. Repeats within one id are
    not removed, even across rows that share it. Rows with a null id are excluded from matching.

    Bytes are compared directly, never by hash. Each task sorts about `shard_suffixes` suffixes, and
    at most twice that. This and the other tuning options affect performance only, never the result.
    """
    if min_bytes <= PERIOD:
        raise ValueError(
            f"min_bytes must exceed the period of the difference cover, {PERIOD}"
        )
    if fan_out < 2:
        raise ValueError("a shard must be dealt into two parts at least")
    blocks = TextBlocks.of(docs, block_bytes)
    n_shards = choose_partition_count(docs, blocks.n_bytes, shard_suffixes)
    plan = ShardingPlan(min_bytes, n_shards, shard_suffixes, fan_out)
    bounds = sorted({plan.n_first_shards * i // n_sweeps for i in range(n_sweeps + 1)})
    duplicates = stack(
        _run_dedup_pass(blocks, plan, range(*shard_bounds))
        for shard_bounds in pairwise(bounds)
    )
    return remove_repeated_spans(
        docs,
        blocks,
        duplicates,
        lambda *tables: _cut(*tables, min_bytes),
        _RESULT_SCHEMA,
    )
