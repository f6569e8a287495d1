"""Tests that q-gram filtering with banded alignment matches a brute-force full alignment."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridprep.llm import decontamination, jobs
from gridprep.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
    normalise,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_pass_through,
    documents,
    generate_text,
    read_stored_texts,
)
from tests.support import create_df, collect_sorted_rows

BENCHMARK_ITEM = generate_text("item", 40)


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    codes = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (codes != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def extract_passages(item, config):
    length = min(len(item), config.passage_chars)
    return {
        item[i : i + length]
        for i in range(len(item) - length + 1)
        if length >= config.q
    }


def mutate_text(text, rng, n_edits):
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = text[:pos] + rng.choice("abcé") * n_inserted + text[pos + n_deleted :]
    return text


def items(spark, *texts):
    return create_df(spark, "item_id long, text string", list(enumerate(texts)))


@pytest.mark.parametrize("max_hits", [1 << 20, 50])
@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(24, 0.2, 4), MatchConfig(12, 0.0, 12)]
)
def test_search_matches_full_alignment(matching, max_hits, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_HITS", max_hits)
    rng = random.Random(0)

    def random_text(n):
        return "".join(rng.choices("abcé", k=n))

    item_texts = [random_text(n) for n in (3, 12, 30, 64, 65, 110)] + ["ab" * 40]
    texts = [
        random_text(rng.choice([0, 30]))
        + mutate_text(item, rng, n_edits)
        + random_text(rng.choice([0, 9]))
        for item in item_texts[1:]
        for n_edits in range(12)
    ]
    texts += [
        item_texts[3][:32],
        item_texts[3][32:],
        item_texts[3][5:],
        item_texts[3][:-5],
        *EDGE_CASE_TEXTS,
    ]
    expected = []
    for text_idx, text in enumerate(texts):
        for item_idx, item in enumerate(item_texts):
            passages = extract_passages(item, matching)
            edits = [
                (substring_edit_distance(x, normalise(text)), matching.budget(len(x)))
                for x in passages
            ]
            if within_budget := [n for n, budget in edits if n <= budget]:
                expected.append(
                    (
                        text_idx,
                        item_idx,
                        len(within_budget) / len(passages),
                        min(within_budget),
                    )
                )
    assert [
        match[:4] for match in PassageIndex.of(item_texts, matching).search(texts)
    ] == expected


@pytest.mark.parametrize("n_edits", [0, 5])
def test_finds_quotes_at_any_item_offset(n_edits):
    # The quotes and their corruptions are synthetic.
    item = normalise(BENCHMARK_ITEM)
    corrupted_positions = range(9, 64, 10)[:n_edits]
    quotes = [
        "".join(
            "#" if i in corrupted_positions else char for i, char in enumerate(passage)
        )
        for passage in sorted(extract_passages(item, MatchConfig()))
    ]
    matches = PassageIndex.of([BENCHMARK_ITEM], MatchConfig()).search(
        [f"<<<{quote}>>>" for quote in quotes]
    )
    assert [edits for *_, edits, _ in matches] == [n_edits] * len(quotes)


def test_flags_full_partial_and_edited_items(cluster_like):
    rows = [
        (1, f"{generate_text(1, 30000)} {BENCHMARK_ITEM}"),
        (2, BENCHMARK_ITEM.replace(" ", " \n").replace("ka", "KA")),
        (3, f"{generate_text(3, 50)} {BENCHMARK_ITEM[20:105]}"),
        (4, mutate_text(BENCHMARK_ITEM, random.Random(4), 12)),
        (5, BENCHMARK_ITEM[:40]),
        (5, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (None, generate_text(6, 500)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    benchmark = items(
        cluster_like,
        None,
        "",
        "x",
        BENCHMARK_ITEM,
        generate_text("other", 50),
        BENCHMARK_ITEM,
    )
    docs = documents(cluster_like, rows)
    flagged = flag_contamination(docs, benchmark, index_chars=300).filter(
        "contaminated"
    )
    assert collect_sorted_rows(flagged, "doc_id", "item_ids") == [
        (x, [3, 5]) for x in (None, 1, 2, 3, 4, 5)
    ]
    clean = drop_contaminated(docs, benchmark)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(
        [rows[4], *rows[7:]], key=repr
    )


@pytest.mark.parametrize(("shared_chars", "n_scans"), [(10**6, 1), (2500, 2)])
def test_index_shards_share_scans_and_match_full_alignment(
    spark, shared_chars, n_scans
):
    rng = random.Random(1)
    rows_read = spark.sparkContext.accumulator(0)
    item_texts = [
        "".join(rng.choices("abcé語😀"[: 4 + i % 3], k=66)) for i in range(60)
    ]
    rows = [(i, mutate_text(item_texts[5 * i], rng, i)) for i in range(12)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, rows).mapInArrow(count_rows, "doc_id long, text string")
    matches = find_benchmark_matches(
        docs, items(spark, *item_texts), MatchConfig(), 400, shared_chars
    )
    distances = (
        (
            doc_id,
            item_id,
            min(
                substring_edit_distance(x, text)
                for x in extract_passages(item, MatchConfig())
            ),
        )
        for doc_id, text in rows
        for item_id, item in enumerate(item_texts)
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id", "edits") == [
        x for x in distances if x[2] <= 5
    ]
    assert rows_read.value == n_scans * len(rows)


def test_match_includes_closest_passage(spark):
    docs = documents(spark, [(7, "Well: what is the capitol of Peru, then?")])
    matches = find_benchmark_matches(docs, items(spark, "What is the capital of Peru"))
    assert collect_sorted_rows(matches.drop("text_hash")) == [
        (7, 0, 1.0, 1, "what is the capitol of peru")
    ]


def test_empty_tables_and_extra_columns(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEM), (2, None)])
    benchmark = items(spark, BENCHMARK_ITEM)
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(docs, items(spark)).count() == 2
    extra_columns = ["item_id", "text_hash", "edits"]
    assert_extra_columns_pass_through(
        lambda df: flag_contamination(df, benchmark), docs, extra_columns
    )


def test_rejects_edit_budget_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="lower q"):
        MatchConfig(max_error=0.2)


def test_job_flags_documents_containing_benchmark_items(spark, small):
    item_texts = list(
        map(normalise, pq.read_table(f"{small}/benchmark.parquet")["text"].to_pylist())
    )
    texts = ((doc_id, normalise(text)) for doc_id, text in read_stored_texts(small))
    leaks = sorted(
        (doc_id,) for doc_id, text in texts if any(item in text for item in item_texts)
    )
    assert leaks
    assert (
        collect_sorted_rows(
            jobs.benchmark_leaks(spark, small).filter("contaminated"), "doc_id"
        )
        == leaks
    )
