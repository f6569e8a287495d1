"""Test passage and byte deduplication against brute force under different partitioning settings."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridprep.llm import jobs, suffix_dedup
from gridprep.llm.arrays import rolling_hashes
from gridprep.llm.blocks import FAN_OUT, TextBlocks
from gridprep.llm.count_min import CountMin
from gridprep.llm.frames import materialize_and_release
from gridprep.llm.substring_dedup import remove_repeated_passages
from gridprep.llm.suffix_dedup import remove_repeated_bytes
from gridprep.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from gridprep.llm.text import Words
from tests.llm.corpora import (
    assert_extra_columns_pass_through,
    collect_multiset,
    make_corpus_with_duplicates,
    documents,
    generate_text,
    read_stored_texts,
)
from tests.support import collect_sorted_rows


def brute_force(rows, tokenize, window_size):
    """Yield (doc_id, text, tokens, retained tokens, number of removed spans) for each row."""
    tokenized_docs = [tuple(tokenize((text or "").encode())) for _, text in rows]
    doc_windows = [
        [tokens[i : i + window_size] for i in range(len(tokens) - window_size + 1)]
        for tokens in tokenized_docs
    ]
    min_id_by_window = {}
    for (doc_id, _), windows in zip(rows, doc_windows, strict=True):
        for window in windows if doc_id is not None else []:
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for (doc_id, text), tokens, windows in zip(
        rows, tokenized_docs, doc_windows, strict=True
    ):
        removal_mask = [False] * len(tokens)
        for i, window in enumerate(windows):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removal_mask[i : i + window_size] = [True] * window_size
        retained = [
            token
            for token, removed in zip(tokens, removal_mask, strict=True)
            if not removed
        ]
        yield doc_id, text, tokens, retained, sum(
            removed for removed, _ in groupby(removal_mask)
        )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 3000, "window_words": 3},
        {"block_bytes": 9000, "sketch": CountMin(4, 2)},
        {"block_bytes": 5000, "sketch": CountMin(18, 2, fan_out=4, max_slice_bits=13)},
    ],
    ids=["default", "many blocks", "overfull sketch", "three levels"],
)
def test_passage_dedup_matches_brute_force(cluster_like, options):
    rows = make_corpus_with_duplicates()
    result = remove_repeated_passages(
        documents(cluster_like, rows), **options
    ).collect()
    actual = Counter(
        (
            row.doc_id,
            row.text,
            row.n_words,
            row.n_removed,
            *(row.kept_text or "").encode().split(),
        )
        for row in result
    )
    expected = brute_force(rows, bytes.split, options.get("window_words", 50))
    assert actual == Counter(
        (doc_id, text, len(words), len(words) - len(retained), *retained)
        for doc_id, text, words, retained, _ in expected
    )


def test_kept_text_preserves_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ny a\tb  c\nz "),
        (3, "a b c d\ne"),
        (4, "q\na b c\n"),
        (5, None),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), window_words=3)
    assert collect_sorted_rows(result_df, "doc_id", "kept_text", "spans") == [
        (1, "a b c", []),
        (2, " x\n\ny z ", [(2, 5)]),
        (3, "d\ne", [(0, 3)]),
        (4, "q", [(1, 4)]),
        (5, None, []),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 5000, "shard_suffixes": 400},
        {"min_bytes": 17, "block_bytes": 20000},
        {"min_bytes": 130, "block_bytes": 9000, "shard_suffixes": 4000, "fan_out": 3},
    ],
    ids=["default", "overfull shards", "shortest match", "several levels"],
)
def test_byte_dedup_matches_brute_force(cluster_like, options):
    assert_bytes_match(cluster_like, make_corpus_with_duplicates(), **options)


def assert_bytes_match(spark, rows, **options):
    result = remove_repeated_bytes(documents(spark, rows), **options).collect()
    actual = Counter(
        (
            row.doc_id,
            row.text,
            row.n_bytes,
            row.n_removed,
            len(row.spans),
            bytes(row.kept_bytes),
        )
        for row in result
    )
    assert actual == Counter(
        (doc_id, text, len(data), len(data) - len(retained), n_spans, bytes(retained))
        for doc_id, text, data, retained, n_spans in brute_force(
            rows, bytes, options.get("min_bytes", 50)
        )
    )


def test_frequent_line_is_sharded_by_content_without_a_row_per_suffix(
    spark, monkeypatch
):
    line, row_counts = generate_text("line", 12), []
    rows = [
        (i, f"{generate_text(i, 4)}\n{line}\n{generate_text(-i - 0.5, 4)}")
        for i in range(3000)
    ]

    def materialize_and_count(df, *args):
        df = materialize_and_release(df, *args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(suffix_dedup, "materialize_and_release", materialize_and_count)
    assert_bytes_match(
        spark, rows, block_bytes=100_000, shard_suffixes=10_000, n_sweeps=1
    )
    assert len(row_counts) > 2
    assert sum(row_counts) < sum(len(text.encode()) - 49 for _, text in rows) / 20


def test_shuffle_output_per_block_stays_bounded_at_100_terabytes(data_dir):
    block = pq.read_table(
        data_dir / "sf0.1/documents.parquet", columns=["doc_id", "text"]
    )[:1600]
    window_hashes = rolling_hashes(Words.of(block["text"]).hashes(), 50)

    def measure_shuffle_output(n_bytes):
        plan = suffix_dedup.ShardingPlan(50, n_bytes // suffix_dedup.SHARD_SUFFIXES)
        _, *packets = plan.deal_block(block, range(plan.n_first_shards))
        sketch_parts = CountMin(n_bytes.bit_length() + 1, 2).parts_of(0, window_hashes)
        assert max(len(packets), len(sketch_parts)) <= FAN_OUT
        return (
            sum(len(chunk) for packet in packets for chunk in packet["runs"]),
            sketch_parts.nbytes,
        )

    (baseline_runs_size, _), (scaled_runs_size, scaled_sketch_bytes) = (
        measure_shuffle_output(5 * 10**8),
        measure_shuffle_output(10**14),
    )
    assert scaled_runs_size < 1.3 * baseline_runs_size
    assert scaled_sketch_bytes < 8 * len(window_hashes)


def test_match_requires_fifty_bytes_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=50))
    rows = [
        (1, text[:25]),
        (2, text[25:]),
        (3, text),
        (4, text[:49] + "!"),
        (5, f"<{text}{text}>"),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows)).filter("n_removed > 0")
    assert collect_sorted_rows(result_df, "doc_id", "spans", "kept_bytes") == [
        (5, [(1, 101)], b"<>")
    ]


def test_jobs_report_digests_of_retained_content(spark, tiny):
    rows = read_stored_texts(tiny)
    assert collect_multiset(jobs.repeated_passages(spark, tiny), "*") == Counter(
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            sha256(b" ".join(retained)).hexdigest(),
        )
        for doc_id, _, words, retained, _ in brute_force(rows, bytes.split, 50)
    )
    assert collect_multiset(jobs.repeated_bytes(spark, tiny), "*") == Counter(
        (
            doc_id,
            len(data),
            len(data) - len(retained),
            n_spans,
            sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, _, data, retained, n_spans in brute_force(rows, bytes, 50)
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input_null_texts_and_extra_columns(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        operator(documents(spark, [(1, None), (None, "")])), "n_removed"
    ) == [(0,), (0,)]
    duplicates_df = documents(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 70))]
    )
    assert_extra_columns_pass_through(
        operator, duplicates_df, ["block", "rest", "place", "content"]
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("depth", [17, 33, 50, 130])
def test_buckets_form_the_suffix_array(depth):
    rng = random.Random(depth)
    chunks = [bytes(rng.choices(b"\x00a\xff", k=rng.randint(1, 60))) for _ in range(6)]
    text = b"".join(rng.choices(chunks, k=150))
    suffix_mask = np.array(
        [i + depth <= len(text) and rng.random() < 0.8 for i in range(len(text))]
    )
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), suffix_mask, depth).buckets(
            size=300
        )
    )
    offsets, is_group_start = map(np.concatenate, zip(*buckets, strict=True))
    prefixes = [text[i : i + depth] for i in offsets]
    assert len(buckets) > 3
    assert sorted(offsets) == list(np.flatnonzero(suffix_mask))
    assert prefixes == sorted(prefixes)
    assert list(is_group_start) == [
        prev != curr for prev, curr in pairwise([None, *prefixes])
    ]


@pytest.mark.parametrize(
    ("sketch", "least_exact"),
    [
        (CountMin(6, 300), 0),
        (CountMin(20, 300), 0.99),
        (CountMin(20, 300, fan_out=2), 0.99),
    ],
)
def test_merged_sketch_never_underestimates(spark, sketch, least_exact):
    rows = [(i, generate_text(i, 200)) for i in range(30)]
    exact_counts = Counter(word for _, text in rows for word in text.encode().split())
    blocks = TextBlocks.of(documents(spark, rows), 4000)

    def estimate_word_counts(_, block, counters):
        words = Words.of(block["text"])
        estimates = sketch.estimates(words.hashes(), counters)
        return pa.table({"word": words.to_arrow().cast(pa.binary()), "n": estimates})

    merged = sketch.merged(blocks, lambda block: Words.of(block["text"]).hashes())
    estimated_counts = (
        blocks.revisit(merged, estimate_word_counts, "word binary, n long")
        .distinct()
        .collect()
    )
    errors = np.array([n - exact_counts[bytes(word)] for word, n in estimated_counts])
    assert len(estimated_counts) == len(exact_counts)
    assert errors.min() >= 0
    assert (errors == 0).mean() >= least_exact
