"""An exact Jaccard self-join of documents over their word shingles.

1. A count-min sketch orders all shingles by ascending frequency and proves most of them unique.
   Documents with too few non-unique shingles to reach the threshold are pruned as singletons.
2. Documents of equal size with the same non-unique shingles have the same links, so they collapse
   into one *equivalence class*. This covers any number of exact duplicates and many near duplicates.
3. Classes are sorted so that similar ones are adjacent, then split into *tiles* of bounded weight.
   Similar sets share one of their rarest shingles, their *prefix* (Chaudhuri et al., 2006), so a
   class probes only the earlier tiles that contain one of its prefix shingles. Within such a tile,
   only classes that share a prefix shingle with some probing class are compared.
4. Each task uses signature trees to join a tile with itself or with a bounded batch of probing
   classes. It emits per-class link counts and a spanning forest, never the individual pairs.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from gridprep.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    rolling_hashes,
)
from gridprep.llm.blocks import BLOCK_BYTES, TextBlocks
from gridprep.llm.count_min import CountMin
from gridprep.llm.frames import (
    ddl_to_arrow_schema,
    materialize_and_release,
    unique_column_name,
)
from gridprep.llm.signature_tree import build_bitmaps, similarity_mask, reaches
from gridprep.llm.text import Words
from gridprep.operators.graph.connectivity import connected_components
from gridprep.operators.ordering import running_total
from gridprep.operators.skew import salt_by, salted_join

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
TILE_WEIGHT = 1 << 19
# Fixed overhead added to each set's token count, which bounds the number of sets in a tile.
_SET_WEIGHT = 256
_MAX_COUNT = 2**16 - 1
_ROWS_PER_SALT = 1 << 12
_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, n_shared long, digest binary, anchor long,"
    " tokens binary, prefix array<long>"
)
_POSTING_KEY = ["token", "tile"]
# Sentinel label for a posting whose nodes span several components; node ids are never negative.
_MIXED_COMPONENTS = -1
_LINK_SCHEMA = "node long, root long, n_links long"


def _hash_shingles(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each distinct shingle in each document."""
    words = Words.of(pc.ascii_lower(block["text"]))
    n_words = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = words.hashes()
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    rows = lengths_to_row_indices(counts)
    hashes = rolling_hashes(padded, shingle_words)[concat_ranges(offsets[:-1], counts)]
    distinct = ~pd.Series(hashes + mix64(rows.view(np.uint64))).duplicated().to_numpy()
    return rows[distinct], hashes[distinct]


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Compute each row's set `size` and, for join candidates, a `digest` of its non-unique tokens.

    Only the first row of each class in a block can represent the class, so only it stores `tokens`.
    """
    blocks = TextBlocks.of(docs.select("doc_id", "text"), block_bytes)
    sketch = CountMin.for_words(blocks, _MAX_COUNT)
    schema = ddl_to_arrow_schema(_SHINGLE_SET_SCHEMA)

    def build_block_sets(_: int, block: pa.Table, counters: pa.Table) -> pa.Table:
        rows, tokens = _hash_shingles(block, shingle_words)
        counts = sketch.estimates(tokens, counters)
        sizes = np.bincount(rows, minlength=block.num_rows)
        n_shared = np.bincount(rows[counts > 1], minlength=block.num_rows)
        min_overlap = np.maximum(1, -(-percent * sizes // 100))
        is_candidate = (n_shared >= min_overlap) & block["doc_id"].is_valid().to_numpy()
        token_mask = (counts > 1) & is_candidate[rows]
        tokens = tokens[token_mask].view(np.int64)
        tokens = tokens[np.lexsort([tokens, counts[token_mask], rows[token_mask]])]
        set_fields = [(None,) * 4] * block.num_rows
        seen = set()
        bounds = pairwise(lengths_to_offsets(n_shared[is_candidate]))
        for row, (start, stop) in zip(
            np.flatnonzero(is_candidate), bounds, strict=True
        ):
            doc_tokens = tokens[start:stop]
            digest = sha256(doc_tokens).digest()
            content = (None, None)
            if (digest, sizes[row]) not in seen:
                seen.add((digest, sizes[row]))
                content = (
                    doc_tokens.tobytes(),
                    doc_tokens[: len(doc_tokens) - min_overlap[row] + 1],
                )
            set_fields[row] = digest, doc_tokens.min(), *content
        columns = map(list, zip(*set_fields, strict=True))
        return pa.table([block["doc_id"], sizes, n_shared, *columns], schema=schema)

    merged_counters = sketch.merged(
        blocks, lambda block: _hash_shingles(block, shingle_words)[1]
    )
    sets = blocks.revisit(merged_counters, build_block_sets, _SHINGLE_SET_SCHEMA)
    return materialize_and_release(
        sets.withColumn("node", monotonically_increasing_id())
    )


def _assign_classes_to_tiles(sets: DataFrame, tile_weight: int) -> DataFrame:
    """Return one row per class with its representative `node`, `n_rows`, `first_id` and `tile`."""
    classes = (
        sets.where("digest IS NOT NULL")
        .groupBy("digest", "size", "n_shared", "anchor")
        .agg(*map(expr, ("min(node) node", "count(*) n_rows", "min(doc_id) first_id")))
        .withColumn("weight", least(col("n_shared") + _SET_WEIGHT, lit(tile_weight)))
    )
    ordered = running_total(classes, [], ["anchor", "size", "node"], "weight")
    tile = expr(f"cum_from div {tile_weight:d} AS tile")
    return materialize_and_release(ordered.select(*classes.columns, tile))


def _build_postings(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Build an inverted index from (`token`, `tile`) to `nodes` for prefix tokens in several tiles.

    Adds the token's `n_tiles` and the `nearest` earlier tile containing it. The windows that compute
    these shuffle only a token's tile ids, not the node lists.
    """
    postings = materialize_and_release(
        classes.join(sets.where("prefix IS NOT NULL").select("node", "prefix"), "node")
        .withColumn("token", explode("prefix"))
        .groupBy(*_POSTING_KEY)
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    previous_tile = (
        lag("tile").over(Window.partitionBy("token").orderBy("tile")).alias("nearest")
    )
    n_tiles = count("*").over(Window.partitionBy("token")).alias("n_tiles")
    token_tiles = postings.select(*_POSTING_KEY, previous_tile, n_tiles).where(
        "n_tiles > 1"
    )
    return materialize_and_release(
        postings.join(materialize_and_release(token_tiles), _POSTING_KEY)
    )


def _all_tile_probes(postings: DataFrame) -> DataFrame:
    """Pair each posting with every earlier tile (`host`) that contains its token."""
    target_tiles = postings.select("token", col("tile").alias("host"))
    return (
        postings.select(*_POSTING_KEY).join(target_tiles, "token").where("host < tile")
    )


def _cross_component_probes(
    postings: DataFrame, labelled_classes: DataFrame
) -> DataFrame:
    """Pair postings with each `host` tile before the nearest, skipping already connected pairs.

    A pair is skipped if the token's nodes in both tiles all belong to one component (`sole`). Tiles
    are grouped by that component first, so such pairs are never generated.
    """
    posting_nodes = postings.where("n_tiles > 2").withColumn("node", explode("nodes"))
    posting_components = materialize_and_release(
        posting_nodes.join(labelled_classes.select("node", "label"), "node")
        .groupBy(*_POSTING_KEY, "nearest")
        .agg(
            expr(
                f"if(min(label) = max(label), min(label), {_MIXED_COMPONENTS}) AS sole"
            )
        )
    )
    target_tiles = posting_components.selectExpr(
        "token", "sole AS other", "tile AS host"
    )
    target_groups = target_tiles.groupBy("token", "other").agg(
        F.min("host").alias("first_host")
    )
    return (
        posting_components.join(target_groups, "token")
        .where(
            f"(sole != other OR sole = {_MIXED_COMPONENTS}) AND first_host < nearest"
        )
        .join(target_tiles, ["token", "other"])
        .where("host < nearest")
        .select(*_POSTING_KEY, "host")
    )


def _assign_probe_batches(
    classes: DataFrame, postings: DataFrame, probes: DataFrame, tile_weight: int
) -> DataFrame:
    """Split each `host` tile's probe side into batches 1, 2, ..., replicating its build side to each."""
    sides = expr(
        "inline(array((true AS is_guest, tile), (false AS is_guest, host AS tile)))"
    )
    candidates = materialize_and_release(
        probes.select("token", "host", sides)
        .distinct()
        .join(postings, _POSTING_KEY)
        .groupBy("tile", "host", "is_guest")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .select("host", "is_guest", explode("nodes").alias("node"))
        .join(classes.select("node", "n_rows", "weight"), "node")
    )
    n_batches = ceil(F.sum("weight") / tile_weight).alias("n")
    batch_counts = candidates.where("is_guest").groupBy("host").agg(n_batches)
    batch_expr = "explode(if(is_guest, array(1 + pmod(xxhash64(node), n)), sequence(1, n))) AS party"
    joined = salted_join(
        candidates, batch_counts, ["host"], salt_by("node", _ROWS_PER_SALT)
    )
    return joined.selectExpr("node", "n_rows", "host", batch_expr, "is_guest")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(0) & unvisited)
    return roots


def _join_seated(sets: DataFrame, seats: DataFrame, percent: int) -> DataFrame:
    """Join each batch in `seats`, returning every linked `node`'s per-batch `root` and `n_links`."""

    def join_batch(batch):
        batch = batch.sort_by(
            [(name, "ascending") for name in ("is_guest", "anchor", "size")]
        )
        nodes, sizes, n_rows = (
            batch[name].to_numpy() for name in ("node", "size", "n_rows")
        )
        build_side = slice(0, len(nodes) - int(batch["is_guest"].to_numpy().sum()))
        probe_side = (
            slice(build_side.stop, None) if batch["party"][0].as_py() else build_side
        )
        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        if len(nodes[probe_side]):
            bitmaps = build_bitmaps(
                [np.frombuffer(x, np.int64) for x in batch["tokens"].to_pylist()]
            )
            adjacency[build_side, probe_side] = similarity_mask(
                bitmaps, sizes, build_side, probe_side, percent
            )
        adjacency |= adjacency.T
        n_links = np.einsum("ij,j->i", adjacency, n_rows)
        columns = {
            "node": nodes,
            "root": nodes[_find_component_roots(adjacency)],
            "n_links": n_links,
        }
        return pa.table(columns).filter(n_links > 0)

    token_sets = sets.where("tokens IS NOT NULL").select(
        "node", "size", "anchor", "tokens"
    )
    batches = (
        materialize_and_release(seats).join(token_sets, "node").groupBy("host", "party")
    )
    return materialize_and_release(batches.applyInArrow(join_batch, _LINK_SCHEMA))


def _label_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a connected component `label` to each class."""
    edges = links.where("node != root").selectExpr(
        "0L AS graph", "node AS a", "root AS b"
    )
    components = connected_components(edges.distinct(), ["graph"]).select(
        "node", "least"
    )
    labelled_classes = classes.join(components, "node", "left")
    return materialize_and_release(
        labelled_classes.withColumn("label", coalesce("least", "node"))
    )


def _expand_to_documents(
    sets: DataFrame, labelled_classes: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Join per-class results back to documents. Rows of one class are not necessarily linked."""
    component_ids = labelled_classes.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    linked_within_class = reaches(col("n_shared"), col("size"), col("size"), percent)
    n_links = zeroifnull("n_links") + when(
        linked_within_class, col("n_rows") - 1
    ).otherwise(0)
    class_results = materialize_and_release(
        salted_join(labelled_classes, component_ids, ["label"], salt_by("tile"))
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .select("digest", "size", "component_id", n_links.alias("n_links"))
    )
    members = sets.select("doc_id", "size", "digest", "node")
    singletons = members.where("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id", "0L"
    )
    component_expr = "if(n_links > 0, component_id, doc_id) AS component_id"
    return (
        salted_join(
            members, class_results, ["digest", "size"], salt_by("node", _ROWS_PER_SALT)
        )
        .selectExpr("doc_id", "size AS n_shingles", component_expr, "n_links")
        .union(singletons)
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    count_links: bool = True,
    tile_weight: int = TILE_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose word shingles have a Jaccard similarity of at least `min_percent`.

    Returns only `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component)
    and, with `count_links`, `n_links`: the number of other rows linked directly. Counting compares
    all distinct near duplicates of a text pairwise, tile by tile. Without it, tiles that are
    already connected are skipped, and the cost is linear in group size even for huge groups.

    Only ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than
    `shingle_words` has one shingle; a text without words has no shingles or links. Duplicate rows
    are linked like any other copies. A row with a null id has no links and a null `component_id`.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("a shingle needs a word, and min_percent must be in 1 to 100")
    sets = _build_shingle_sets(docs, shingle_words, min_percent, block_bytes)
    classes = _assign_classes_to_tiles(sets, tile_weight)
    self_join_assignments = classes.selectExpr(
        "node", "n_rows", "tile host", "0L party", "false is_guest"
    )
    postings = _build_postings(sets, classes)
    nearest_probes = postings.selectExpr(*_POSTING_KEY, "nearest AS host").dropna()
    probes = _all_tile_probes(postings) if count_links else nearest_probes
    assignments = self_join_assignments.unionByName(
        _assign_probe_batches(classes, postings, probes, tile_weight)
    )
    links = _join_seated(sets, assignments, min_percent)
    labelled_classes = _label_components(classes, links)
    if not count_links:
        probes = _cross_component_probes(postings, labelled_classes)
        assignments = _assign_probe_batches(classes, postings, probes, tile_weight)
        if not assignments.isEmpty():
            links = links.union(_join_seated(sets, assignments, min_percent))
            labelled_classes = _label_components(classes, links)
    result = _expand_to_documents(sets, labelled_classes, links, min_percent)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each component, passing `options` to `jaccard_join`.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    representatives = jaccard_join(docs, count_links=False, **options).where(
        "doc_id = component_id"
    )
    is_duplicate_col = unique_column_name()
    doc_window = Window.partitionBy("doc_id").orderBy("text")
    deduplicated = (
        docs.join(representatives.select("doc_id"), "doc_id", "left_semi")
        .withColumn(
            is_duplicate_col, row_number().over(doc_window) > rank().over(doc_window)
        )
        .where(~col(is_duplicate_col))
    )
    return docs.where("doc_id IS NULL").unionByName(deduplicated.drop(is_duplicate_col))
