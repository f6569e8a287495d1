"""A Merkle manifest of a corpus: a root hash over all rows, and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources' roots (*subroots*).
Each node is labelled with the interval [lo, hi) of the leaf ranks it covers. Its ancestors are the
nodes whose intervals contain its own, and its siblings cover the rest of its parent's interval.

Levels are processed in groups called *bands*. A band's input nodes are partitioned into *buckets*,
one per node at its top level, and a bucket holds all of their ancestors within the band. Hashes are
computed bottom-up and proofs top-down, one band at a time, so no aggregation group exceeds one
bucket regardless of source size, and the per-row proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    first,
    flatten,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from gridprep.llm.frames import unique_column_name, with_struct_fields
from gridprep.operators.axes import stack
from gridprep.operators.ordering import running_total
from gridprep.workspace import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
BAND_LEVELS = 4
_BUCKET_KEY = ["tree", "bucket"]
# The tree key is never null and has the same sort order as its source.
_SOURCE_TO_TREE_SQL = "coalesce('=' || source, '') AS tree"
_TREE_TO_SOURCE_SQL = "if(tree = '', NULL, substr(tree, 2)) AS source"


def _digest(*parts: Column) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated strings and string arrays."""
    return sha2(concat_ws("", *parts), 256)


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as `<UTF-8 byte length>:<text>`, or as `-` if it is null."""
    texts = ((col(x) if isinstance(x, str) else x).cast("string") for x in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _digest(*(coalesce(field, lit("-")) for field in prefixed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    return _digest(flatten(transform(proof, lambda x: concat(x["left"], x["right"]))))


def _build_parent_nodes(nodes: Column, level: int, arity: int) -> Column:
    """Build a parent at `level` for every `arity` consecutive nodes, stored as its `children`."""

    def build_parent(children: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            children[0]["lo"].alias("lo"),
            element_at(children, -1)["hi"].alias("hi"),
            _digest(children["digest"]).alias("digest"),
            children.alias("children"),
        )

    starts = sequence(lit(1), size(nodes), lit(arity))
    return transform(
        transform(starts, lambda start: F.slice(nodes, start, arity)), build_parent
    )


def _node_summary(node: Column) -> Column:
    return struct(*(node[name].alias(name) for name in ("lo", "hi", "digest")))


@dataclass(frozen=True)
class _LevelBand:
    """A group of consecutive tree levels.

    `feet` holds the input nodes. `buckets` holds each bucket's `inner` nodes and its `top` node.
    """

    feet: DataFrame
    buckets: DataFrame
    leaves_per_bucket: int

    @classmethod
    def above(cls, nodes: DataFrame, levels: range, arity: int) -> _LevelBand:
        leaves_per_bucket = arity ** levels[-1]
        input_nodes = nodes.withColumn("bucket", expr(f"lo div {leaves_per_bucket}"))
        sorted_nodes = sort_array(collect_list(struct("lo", "hi", "digest")))
        buckets = input_nodes.groupBy(*_BUCKET_KEY).agg(sorted_nodes.alias("nodes"))
        is_root = expr("bucket = 0 AND size(nodes) = 1")
        for level in levels:
            parents = when(~is_root, _build_parent_nodes(col("nodes"), level, arity))
            next_nodes = coalesce(transform(f"level{level}", _node_summary), "nodes")
            buckets = buckets.withColumn(f"level{level}", parents).withColumn(
                "nodes", next_nodes
            )
        inner = flatten(array_compact(array(*(f"level{level}" for level in levels))))
        hashed = buckets.select(
            *_BUCKET_KEY, inner.alias("inner"), expr("nodes[0] AS top")
        )
        return cls(input_nodes, materialize(hashed), leaves_per_bucket)

    def tops(self) -> DataFrame:
        return self.buckets.select("tree", "top.*")

    def inner_nodes(self) -> DataFrame:
        return self.buckets.select(*_BUCKET_KEY, inline("inner"))

    def prove(self, top_proofs: DataFrame) -> DataFrame:
        """Join input nodes to their top node's `subroot` and `proof`, prepending in-band steps."""
        ancestors = self.buckets.select(*_BUCKET_KEY, explode("inner").alias("node"))
        is_ancestor = expr(
            "foot.tree = above.tree AND foot.bucket = above.bucket"
            " AND node.lo <= foot.lo AND foot.hi <= node.hi"
        )
        step = expr("""CASE WHEN node IS NOT NULL THEN struct(node.level, struct(
                   filter(node.children, child -> child.hi <= foot.lo).digest AS left,
                   filter(node.children, child -> child.lo >= foot.hi).digest AS right
               ) AS siblings) END""")
        value_cols = [
            name for name in self.feet.columns if name not in (*_BUCKET_KEY, "lo")
        ]
        band_steps = (
            self.feet.alias("foot")
            .join(ancestors.alias("above"), is_ancestor, "left")
            .select("foot.*", step.alias("step"))
            .groupBy(*_BUCKET_KEY, "lo")
            .agg(
                *(first(name).alias(name) for name in value_cols),
                sort_array(collect_list("step"))["siblings"].alias("steps"),
            )
        )
        bucket_proofs = top_proofs.selectExpr(
            "tree", f"lo div {self.leaves_per_bucket} AS bucket", "subroot", "proof"
        )
        return band_steps.join(bucket_proofs, _BUCKET_KEY).withColumn(
            "proof", concat("steps", "proof")
        )


@dataclass(frozen=True)
class _MerkleForest:
    """One Merkle tree per `tree` key. Roots of shorter trees propagate upward unchanged."""

    bands: list[_LevelBand]

    @classmethod
    def over(
        cls, leaves: DataFrame, order_by: list[str], arity: int, band_levels: int
    ) -> _MerkleForest:
        ranked = running_total(
            leaves.withColumn("width", lit(1)), ["tree"], order_by, "width"
        )
        nodes = materialize(
            ranked.selectExpr(*leaves.columns, "cum_from AS lo", "cum_to AS hi")
        )
        max_leaves = nodes.agg(zeroifnull(F.max("hi"))).first()[0]
        bands = []
        while not bands or bands[-1].leaves_per_bucket < max_leaves:
            min_level = 1 + len(bands) * band_levels
            bands.append(
                _LevelBand.above(
                    nodes, range(min_level, min_level + band_levels), arity
                )
            )
            nodes = bands[-1].tops()
        return cls(bands)

    def roots(self) -> DataFrame:
        return self.bands[-1].tops()

    def nodes(self) -> DataFrame:
        leaves = self.bands[0].feet.withColumn("level", lit(0))
        node_dfs = [leaves, *(band.inner_nodes() for band in self.bands)]
        return stack(
            df.select("tree", "level", "lo", "hi", "digest") for df in node_dfs
        )

    def prove(self, root_proofs: DataFrame) -> DataFrame:
        """Return the leaves, each with a `proof` that ends with the root proof of its `tree`."""
        proofs = root_proofs.withColumn("lo", lit(0))
        for band in reversed(self.bands):
            proofs = band.prove(proofs)
        return proofs


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. `root` is None if the corpus is empty."""

    root: str | None
    _sources: _MerkleForest
    _crown: _MerkleForest

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = LEAF_FIELDS,
        arity: int = ARITY,
        band_levels: int = BAND_LEVELS,
    ) -> Manifest:
        """Build a manifest over `fields` in one scan of `docs`, which needs `source` and `doc_id`.

        Each source's leaves are sorted by id, nulls first, then by digest; duplicate rows become
        separate leaves. Each group of `arity` nodes, including a partial last group, is hashed into
        a parent until one node remains. Subroots are combined the same way, with the null source
        first and the others in binary order. `band_levels` affects performance only.
        """
        if arity < 2 or band_levels < 1:
            raise ValueError(
                "a node needs room for two children, and a band needs a level"
            )
        leaves = docs.select(
            expr(_SOURCE_TO_TREE_SQL),
            "doc_id",
            leaf_digest(fields).alias("digest"),
            struct("*").dropFields("text").alias("given"),
        )
        source_trees = _MerkleForest.over(
            materialize(leaves), ["doc_id", "digest"], arity, band_levels
        )
        subroots = source_trees.roots().selectExpr(
            "'' AS tree", "tree AS member", "digest"
        )
        top_tree = _MerkleForest.over(subroots, ["member"], arity, band_levels)
        return cls(
            top_tree.roots().agg(F.max("digest")).first()[0], source_trees, top_tree
        )

    def subroots(self) -> DataFrame:
        """Return `n_rows` and `subroot` per `source`. A subroot changes only if its rows do."""
        roots = self._sources.roots()
        return roots.selectExpr(
            _TREE_TO_SOURCE_SQL, "hi AS n_rows", "digest AS subroot"
        )

    def nodes(self) -> DataFrame:
        """Return all source tree nodes: `source`, `level` (0 for leaves), `lo`, `hi`, `digest`."""
        return self._sources.nodes().selectExpr(
            _TREE_TO_SOURCE_SQL, "level", "lo", "hi", "digest"
        )

    def proofs(self) -> DataFrame:
        """Return the rows without `text`, adding `leaf`, `rank`, `subroot`, `root` and `proof`.

        A proof has one step per level up to the root, holding the `left` and `right` siblings. Both
        are empty for a node without siblings, and a single-row corpus has an empty proof.
        """
        root_proof = self._crown.roots().selectExpr(
            "tree", "digest AS subroot", "array() AS proof"
        )
        subroots = self._crown.prove(root_proof).selectExpr(
            "member tree", "digest subroot", "proof"
        )
        root = lit(self.root).cast("string").alias("root")
        temp_col = unique_column_name()
        proof_struct = struct(
            expr("digest AS leaf"), expr("lo AS rank"), "subroot", root, "proof"
        )
        row_proofs = self._sources.prove(subroots).select(
            "given.*", proof_struct.alias(temp_col)
        )
        return with_struct_fields(row_proofs, col(temp_col)).drop(temp_col)


def verify_proofs(proofs: DataFrame, leaf: Column) -> DataFrame:
    """Add `folded_root`, recomputed from the `leaf` digest and `proof`, and a `verified` flag.

    A row is verified if `folded_root` equals its `root`. A null digest or proof fails verification.
    """
    computed_root = when(leaf.isNotNull(), compute_root_from_proof(leaf, col("proof")))
    matches_root = expr("(folded_root = root) IS TRUE")
    return proofs.withColumn("folded_root", computed_root).withColumn(
        "verified", matches_root
    )
