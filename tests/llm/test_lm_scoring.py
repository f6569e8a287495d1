"""Tests that the HMM matches a sum over all state paths and beats unigrams on held-out text."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from gridprep.llm import jobs
from gridprep.llm.hidden_markov import SEGMENT_SYMBOLS, HiddenMarkovModel
from gridprep.llm.lm_scoring import score_documents, initialize_hmm
from gridprep.llm.text import Texts
from tests.llm.corpora import make_corpus_with_duplicates, documents
from tests.support import collect_sorted_rows

RNG = np.random.default_rng(0)
MODEL = HiddenMarkovModel(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3).T
)
SEQUENCES = [[2], [0, 1, 3, 3, 0], [1, 1], [3, 0, 2, 1, 1], [0, 2, 2]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)


def paths(sequence):
    for states in map(list, product(range(3), repeat=len(sequence))):
        transitions = MODEL.moves[states[:-1], states[1:]]
        emissions = MODEL.emissions[sequence, states]
        yield states, MODEL.first[states[0]] * transitions.prod() * emissions.prod()


@pytest.mark.parametrize("segment_symbols", [1, 2, 4, SEGMENT_SYMBOLS])
def test_forward_backward_matches_sum_over_all_paths(segment_symbols):
    model = replace(MODEL, segment_symbols=segment_symbols)
    likelihoods = []
    counts = np.zeros((8, 3))
    for sequence in SEQUENCES:
        likelihoods.append(sum(prob for _, prob in paths(sequence)))
        for states, prob in paths(sequence):
            rows = [
                0,
                *(1 + state for state in states[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, states * 2), prob / likelihoods[-1])
    np.testing.assert_allclose(
        model.log10_likelihoods(*FLATTENED_SEQUENCES), np.log10(likelihoods)
    )
    np.testing.assert_allclose(model.expected_counts(*FLATTENED_SEQUENCES), counts)


def reference_forward(start_probs, transitions, emission_probs):
    """Return the scaled forward variables and scaling factors for one unsegmented sequence."""
    forward = np.empty_like(emission_probs)
    scales = np.empty(len(emission_probs))
    predicted = start_probs
    for t, row in enumerate(emission_probs):
        scales[t] = predicted @ row
        forward[t] = predicted * row / scales[t]
        predicted = forward[t] @ transitions
    return forward, scales


def reference_baum_welch_step(start_probs, transitions, emissions, sequences, unigram):
    start_counts = np.full_like(start_probs, 1 / len(start_probs))
    transition_counts = np.full_like(transitions, 1 / len(start_probs))
    emission_counts = np.outer(len(unigram) * unigram, np.ones_like(start_probs))
    for sequence in sequences:
        forward, scales = reference_forward(
            start_probs, transitions, emissions[sequence]
        )
        scaled_emissions = emissions[sequence] / scales[:, None]
        backward = np.ones_like(forward)
        for t in range(len(sequence) - 1, 0, -1):
            backward[t - 1] = transitions @ (scaled_emissions[t] * backward[t])
        start_counts += forward[0] * backward[0]
        transition_counts += transitions * (
            forward[:-1].T @ (scaled_emissions * backward)[1:]
        )
        np.add.at(emission_counts, sequence, forward * backward)
    return (
        start_counts / start_counts.sum(),
        transition_counts / transition_counts.sum(1)[:, None],
        emission_counts / emission_counts.sum(0),
    )


@pytest.mark.parametrize("fan_out", [512, 3], ids=["one level", "several levels"])
def test_large_vocabulary_training_matches_unsegmented_reference(cluster_like, fan_out):
    words = [f"w{i}" for i in range(17_000)] * 5 + ["long" * 500] * 5 + ["seldom"] * 4
    random.Random(0).shuffle(words)
    offsets = [
        0,
        2 * SEGMENT_SYMBOLS,
        20_000,
        20_000,
        20_001,
        *range(21_000, 86_000, 700),
    ]
    texts = [
        words[start:stop]
        for start, stop in zip(offsets, [*offsets[1:], None], strict=True)
    ]
    rows = [(-1, "w7 unseen seldom w16999"), *enumerate(map(" ".join, texts))]

    counts = Counter([*words, *[""] * len(texts)])
    symbols = {
        word: i for i, word in enumerate((x for x in counts if counts[x] >= 5), 1)
    }
    smoothed_counts = np.array([4.5 + 0.5, *(counts[word] + 0.5 for word in symbols)])
    hashes = Texts.of(pa.array([" 6", *symbols])).hashes()
    initial_model = initialize_hmm(
        hashes, smoothed_counts[:, None] / smoothed_counts.sum(), 4
    )
    model = initial_model.first, initial_model.moves, initial_model.emissions
    sequences = [
        np.array([symbols.get(x, 0) for x in [*text.split(), ""]]) for _, text in rows
    ]
    for _ in range(2):
        model = reference_baum_welch_step(
            *model, sequences[1:], smoothed_counts / smoothed_counts.sum()
        )

    expected = [
        np.log10(reference_forward(*model[:2], model[2][sequence])[1]).sum()
        + sum(
            math.log10((counts[x] + 0.5) / smoothed_counts[0])
            for x in text.split()
            if x not in symbols
        )
        for (_, text), sequence in zip(rows, sequences, strict=True)
    ]
    docs = documents(cluster_like, rows)
    held_out = col("doc_id") < 0
    scored = score_documents(
        docs, held_out, 4, 2, 60_000, shard_keys=5000, fan_out=fan_out
    )
    actual = collect_sorted_rows(scored, "doc_id", "score")
    np.testing.assert_allclose(
        [score for _, score in actual], expected, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 21, 3000], ids=["few blocks", "many blocks"]
)
def test_base_score_and_single_state_hmm_match_unigram_reference(
    cluster_like, block_bytes
):
    rows = make_corpus_with_duplicates()
    held_out = [doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows]
    token_lists = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        x
        for tokens, is_held_out in zip(token_lists, held_out, strict=True)
        if not is_held_out
        for x in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = {
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(x in counts for x in tokens),
            counts.total(),
        ): sum(math.log10((counts[x] + 0.5) / smoothed_total) for x in tokens)
        for (doc_id, _), is_held_out, tokens in zip(
            rows, held_out, token_lists, strict=True
        )
    }
    docs = documents(cluster_like, rows).withColumns(
        dict.fromkeys(["row", "score"], lit("extra"))
    )
    actual = score_documents(docs, col("doc_id") % 3 == 0, 1, 1, block_bytes).collect()
    assert len(actual) == len(rows)
    assert {row[:5]: row.base_score for row in actual} == pytest.approx(expected)
    assert {row[:5]: row.score for row in actual} == pytest.approx(expected, rel=0.05)


def test_empty_training_set_and_empty_table(spark):
    untrained = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), 2, 1
    )
    expected = [(1, True, 3, 0, 0, 0, 0), (2, True, 1, 0, 0, 0, 0)]
    np.testing.assert_allclose(collect_sorted_rows(untrained), expected, atol=1e-12)
    assert score_documents(documents(spark, []), lit(False), 2, 1).collect() == []


def test_job_beats_unigrams_on_held_out_documents(spark, small):
    held_out = jobs.language_model_scores(spark, small).where("held_out").toPandas()
    gain = (held_out["score"] - held_out["base_score"]).sum() / held_out[
        "n_tokens"
    ].sum()
    assert gain > 0.15
