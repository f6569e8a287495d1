"""Distributed approximate nearest neighbour search with measured recall.

Each group is partitioned around randomly sampled pivots, with every point assigned to its nearest
few. Oversized cells are split recursively into leaves of bounded size, and points are compared only
within a leaf. A group is repartitioned until an exact search on a sample confirms the target recall.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from gridprep.functions.numbers import uniform_hash
from gridprep.operators.axes import collect_bounded, stack
from gridprep.operators.learning.vectors import squared_distances, to_matrix, to_vectors
from gridprep.workspace import run_concurrently, materialize

LEAF_POINTS = 4096
MIN_PIVOTS = 8
MAX_PIVOTS = 8192
CELLS_PER_POINT = 3
RECALL_SAMPLE_SIZE = 128
MAX_GROUPS = 1000
MAX_ATTEMPTS = 100
# Distances that differ by less than this are treated as equal.
TIE_TOLERANCE = 1e-9
_POINTS_PER_PIVOT = 4
_DISTANCES_PER_BATCH = 1 << 21


def _brute_force_knn(points: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each point's `k` nearest `candidates` in the same group, breaking ties by row order."""
    left = to_matrix(points["vector"])
    right = to_matrix(candidates["vector"])
    sq_dists = squared_distances(left - right[0], right - right[0])
    for name, exclude in (("number", np.equal), ("group", np.not_equal)):
        sq_dists[
            exclude.outer(points[name].to_numpy(), candidates[name].to_numpy())
        ] = np.inf
    all_rows, pairs = np.arange(len(left)), []
    for _ in range(k):
        nearest = sq_dists.argmin(axis=1)
        pairs.append(
            np.stack([all_rows, nearest])[:, np.isfinite(sq_dists[all_rows, nearest])]
        )
        sq_dists[all_rows, nearest] = np.inf
    rows, columns = np.hstack(pairs)
    distance = np.linalg.norm(left[rows] - right[columns], axis=1)
    return (
        points.select(["group", "point"])
        .take(rows)
        .append_column("other", candidates["point"].take(columns))
        .append_column("distance", [distance])
    )


def _pairs_schema(points: DataFrame) -> str:
    point_type = points.schema["point"].dataType.simpleString()
    return f"group long, point {point_type}, other {point_type}, distance double"


def _assign_to_pivots(points: pa.Table, leaders: pa.Table) -> pa.Table:
    """Add each point's nearest pivots as `leaders`. Random tie-breaking spreads duplicate vectors."""
    points = points.drop_columns("shard").sort_by("number")
    if not leaders.num_rows or not points.num_rows:
        return points.append_column(
            "leaders", to_vectors(points["cell"].to_numpy()[:, None])
        )
    leaders = leaders.sort_by("number")
    vectors = to_matrix(points["vector"])
    pivots = to_matrix(leaders["vector"])
    rng = np.random.default_rng(len(vectors))
    n_chosen = min(CELLS_PER_POINT, len(pivots))
    chosen = np.empty((len(vectors), n_chosen), int)
    step = max(1, _DISTANCES_PER_BATCH // len(pivots))
    for start in range(0, len(vectors), step):
        sq_dists = squared_distances(vectors[start : start + step], pivots)
        sq_dists += TIE_TOLERANCE * rng.random(sq_dists.shape)
        for rank in range(n_chosen):
            chosen[start : start + step, rank] = nearest = sq_dists.argmin(axis=1)
            sq_dists[np.arange(len(sq_dists)), nearest] = np.inf
    return points.append_column(
        "leaders", to_vectors(leaders["number"].to_numpy()[chosen])
    )


def _split_oversized_cells(
    oversized: DataFrame, columns: list[str], seed: int, leaf_points: int
) -> DataFrame:
    """Reassign the points of oversized cells to child cells, one bounded shard at a time.

    Each split replicates points, so a cell gets enough pivots to keep the number of splits low.
    A point is materialized once with an array of its pivots and exploded only on read.
    """
    size = col("size")
    target_pivots = greatest(lit(MIN_PIVOTS), 4 * CELLS_PER_POINT * size / leaf_points)
    n_pivots = least(lit(MAX_PIVOTS), target_pivots, size / _POINTS_PER_PIVOT)
    n_shards = ceil(size / greatest(lit(leaf_points), _POINTS_PER_PIVOT * n_pivots))
    points = oversized.select(
        *columns, pmod(xxhash64("point"), n_shards).alias("shard")
    )
    sampled = oversized.filter(
        uniform_hash(lit(seed), "cell", "point") * size < n_pivots
    )
    every_shard = explode(sequence(lit(0), n_shards - 1)).alias("shard")
    pivots = materialize(sampled).select("cell", "number", "vector", every_shard)
    schema = (
        points.drop("shard").withColumn("leaders", lit(None).cast("array<long>")).schema
    )
    cogrouped = points.groupBy("cell", "shard").cogroup(pivots.groupBy("cell", "shard"))
    assignments = materialize(cogrouped.applyInArrow(_assign_to_pivots, schema))
    exploded = assignments.withColumn("leader", explode(array_distinct("leaders")))
    return exploded.withColumn("cell", xxhash64("cell", "leader")).select(*columns)


def _build_leaf_cells(
    points: DataFrame, attempt: int, leaf_points: int
) -> list[DataFrame]:
    """Partition points into cells of at most `leaf_points`, returning one DataFrame per depth."""
    cells = points.withColumn("cell", xxhash64(lit(attempt), "group"))
    leaves = []
    for depth in count():
        sizes = cells.groupBy("cell").agg(F.count("*").alias("size"))
        oversized = materialize(
            sizes.filter(col("size") > (leaf_points if depth else 0))
        )
        if oversized.isEmpty():
            return [*leaves, cells]
        leaves.append(cells.join(oversized, "cell", "left_anti"))
        cells = _split_oversized_cells(
            cells.join(oversized, "cell"), cells.columns, depth, leaf_points
        )


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    by_distance = Window.partitionBy("group", "point").orderBy("distance", "other")
    position = row_number().over(by_distance)
    return pairs.withColumn("position", position).filter(col("position") <= k)


def _exact_knn_radii(points: DataFrame, k: int) -> DataFrame:
    """Compute the exact k-NN radius for a sample of each group's points in one full scan."""
    sample_rank = row_number().over(
        Window.partitionBy("group").orderBy(xxhash64("point"))
    )
    sample = (
        points.withColumn("draw", sample_rank)
        .filter(col("draw") <= RECALL_SAMPLE_SIZE)
        .toArrow()
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["group"].unique():
                in_group = (
                    table.filter(pc.equal(table["group"], group))
                    for table in (sample, batch)
                )
                yield from _brute_force_knn(*map(pa.table, in_group), k).to_batches()

    nearest = _top_k(points.mapInArrow(search, _pairs_schema(points)), k)
    return materialize(
        nearest.groupBy("group", "point").agg(F.max("distance").alias("radius"))
    )


def _groups_meeting_recall(
    neighbours: DataFrame, radii: DataFrame, n_pairs: dict[int, int], recall: float
) -> set:
    """Return the groups that have the expected pair count and meet `recall` on the sample."""
    hit = (col("distance") <= col("radius") + TIE_TOLERANCE).cast("double")
    grouped = neighbours.join(radii, ["group", "point"], "left").groupBy("group")
    stats = collect_bounded(grouped.agg(F.count("*"), avg(hit)))
    return {
        group
        for group, n, hit_rate in stats
        if n == n_pairs[group] and hit_rate >= recall
    }


def _search(points: DataFrame, k: int, recall: float, leaf_points: int) -> DataFrame:
    def search_leaf(leaf: pa.Table) -> pa.Table:
        ordered = leaf.sort_by("point")
        return _brute_force_knn(ordered, ordered, k)

    def search(attempt: int, groups: set[int], *previous: DataFrame) -> DataFrame:
        leaves = stack(
            _build_leaf_cells(
                points.filter(col("group").isin(groups)), attempt, leaf_points
            )
        )
        candidates = leaves.groupBy("cell").applyInArrow(
            search_leaf, _pairs_schema(points)
        )
        pairs = stack([candidates, *previous]).groupBy("group", "point", "other")
        return materialize(_top_k(pairs.agg(F.min("distance").alias("distance")), k))

    sizes = collect_bounded(points.groupBy("group").count(), MAX_GROUPS)
    n_pairs = {group: n * min(n - 1, k) for group, n in sizes if n > 1}
    pending = set(n_pairs)
    initial_jobs = partial(_exact_knn_radii, points, k), partial(search, 0, pending)
    radii, neighbours = run_concurrently(
        points.sparkSession, operator.call, initial_jobs
    )
    for attempt in range(1, MAX_ATTEMPTS + 1):
        pending -= _groups_meeting_recall(neighbours, radii, n_pairs, recall)
        if not pending:
            return neighbours
        neighbours = search(attempt, pending, neighbours.drop("position"))
    raise ArithmeticError(
        f"the groups {sorted(pending)} do not reach a recall of {recall}"
    )


def nearest_neighbours(
    df: DataFrame,
    by: str,
    id_cols: Sequence[str],
    k: int,
    recall: float = 0.95,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Find each row's `k` approximate nearest neighbours by Euclidean distance on `vector`.

    Searches within groups of the integer column `by`; supports `MAX_GROUPS` groups of any size.
    Returns `by`, `id_cols`, a 1-based `position`, the neighbour's `id_cols` prefixed with `other_`,
    and the exact `distance`. A row is never its own neighbour.
    """
    if leaf_points < 16 * max(k, CELLS_PER_POINT):
        raise ValueError(
            f"leaves of {leaf_points} points are too small to find {k} neighbours"
        )
    points = materialize(
        df.select(
            col(by).alias("group"),
            struct(*id_cols).alias("point"),
            monotonically_increasing_id().alias("number"),
            "vector",
        )
    )
    return _search(points, k, recall, leaf_points).selectExpr(
        f"group AS {by}",
        "point.*",
        "bigint(position) AS position",
        *(f"other.{name} AS other_{name}" for name in id_cols),
        "distance",
    )
