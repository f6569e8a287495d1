"""Tests that the manifest matches a locally built Merkle tree and its proofs detect tampering."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gridprep.llm import jobs
from gridprep.llm.merkle import (
    LEAF_FIELDS,
    Manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_pass_through,
    collect_multiset,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

ROW_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)


def build_merkle_tree(nodes, arity):
    """Return the root hash and the sibling hashes along each leaf's path to the root."""
    positions, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for proof, pos in zip(siblings, positions, strict=True):
            proof += [x for i, x in enumerate(groups[pos // arity]) if i != pos % arity]
        nodes, positions = list(map(digest, groups)), [
            pos // arity for pos in positions
        ]
    return nodes[0], siblings


def brute_force(rows, arity=3):
    sources = sorted(
        {row[1] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row)))
    rows_by_source = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    trees = [
        build_merkle_tree(list(map(leaf, source_rows)), arity)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return Counter(
        (
            row[0],
            leaf(row),
            rank,
            subroot,
            root,
            digest(leaf_proofs[rank] + subroot_proof),
            True,
        )
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            rows_by_source, trees, subroot_proofs, strict=True
        )
        for rank, row in enumerate(source_rows)
    )


def collect_verified_proofs(proofs):
    columns = ("doc_id", "leaf", "rank", "subroot", "root", proof_digest(col("proof")))
    return collect_multiset(verify_proofs(proofs, col("leaf")), *columns, "verified")


def corpus():
    """Build rows with source sizes near powers of three and names that exercise sort order."""
    rng = random.Random(0)
    names = [None, "", "=", "B", "a", "é", "\uffff", "😀", "hot", "nine", "ten"]
    sizes = [4, 1, 2, 3, 27, 28, 81, 82, 250, 9, 10]
    sources = [
        name for name, size in zip(names, sizes, strict=True) for _ in range(size)
    ]
    ids = rng.sample(range(-500, 500), len(sources))
    rows = [
        (doc_id, source, rng.choice([None, "", "en"]), rng.choice([None, -7]), text)
        for doc_id, source, text in zip(
            ids, sources, EDGE_CASE_TEXTS * 99, strict=False
        )
    ]
    edge_cases = [(None, "odd", None, None, x) for x in "ba"]
    edge_cases += [(2**63 - 1, "odd", "-", 1, generate_text(0, 9000))]
    return [*rows, *edge_cases, *edge_cases, (None,) * 5]


@pytest.mark.parametrize(("arity", "band_levels"), [(3, 4), (3, 2), (2, 3)])
def test_proofs_match_local_merkle_tree(cluster_like, arity, band_levels):
    docs = create_df(cluster_like, ROW_SCHEMA, corpus()).repartition(5)
    manifest = Manifest.of(docs, arity=arity, band_levels=band_levels)
    assert collect_verified_proofs(manifest.proofs()) == brute_force(corpus(), arity)


def test_nodes_include_leaf_ranges_and_trailing_singleton_is_hashed(spark):
    rows = [(i, "s", "en", 1, "x") for i in range(4)] + [(9, None, "en", 1, "x")]
    manifest = Manifest.of(create_df(spark, ROW_SCHEMA, rows))
    leaves = list(map(leaf, rows))
    first = digest(leaves[:3])
    last = digest(leaves[3:4])
    assert collect_sorted_rows(manifest.nodes().filter("level > 0")) == [
        ("s", 1, 0, 3, first),
        ("s", 1, 3, 4, last),
        ("s", 2, 0, 4, digest([first, last])),
    ]
    assert collect_sorted_rows(manifest.subroots()) == [
        (None, 1, leaves[4]),
        ("s", 4, digest([first, last])),
    ]


def test_modifying_a_row_invalidates_only_its_proof(spark):
    rows = [(i, "s", "en", 2, "ab") for i in range(6)]
    modified_rows = [
        *rows[:2],
        (2, "s", "en", 2, "aB"),
        (3, "s", "e", 2, "nab"),
        (4, "s", "en", None, "ab"),
    ]
    modified_rows += [(5, "t", "en", 2, "ab"), (6, "s", "en", 2, "ab")]
    proofs = (
        Manifest.of(create_df(spark, ROW_SCHEMA, rows))
        .proofs()
        .select("doc_id", "root", "proof")
    )
    result = verify_proofs(
        create_df(spark, ROW_SCHEMA, modified_rows).join(proofs, "doc_id", "left"),
        leaf_digest(),
    )
    assert collect_sorted_rows(result, "doc_id", "verified") == [
        (i, i < 2) for i in range(7)
    ]


def test_empty_tables_single_row_and_extra_columns(spark):
    empty_manifest = Manifest.of(create_df(spark, ROW_SCHEMA, []))
    assert (empty_manifest.root, empty_manifest.proofs().collect()) == (None, [])
    row = (1, "s", None, 0, "")
    single_row_df = create_df(spark, ROW_SCHEMA, [row])
    assert collect_sorted_rows(
        Manifest.of(single_row_df).proofs(), "root", "proof"
    ) == [(leaf(row), [])]
    extra_columns = ["tree", "lo", "digest", "given", "bucket", "block"]
    assert_extra_columns_pass_through(
        lambda docs: Manifest.of(docs).proofs(), single_row_df, extra_columns
    )


def test_job_matches_brute_force(spark, small):
    table = pq.read_table(f"{small}/documents.parquet", columns=list(LEAF_FIELDS))
    rows = list(zip(*table.to_pydict().values(), strict=True))
    assert collect_verified_proofs(jobs.manifest_proofs(spark, small)) == brute_force(
        rows
    )
