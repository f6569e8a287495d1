"""Tests for language identification and mixture proportions on held-out documents."""

import math
from itertools import combinations

import numpy as np
import pytest

from gridprep.llm import jobs, language_id
from gridprep.llm.arrays import HASH_MULTIPLIERS
from gridprep.llm.language_id import identify_languages, train_profiles
from tests.llm.corpora import (
    assert_extra_columns_pass_through,
    documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

# Three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "ta", "ra", "mi"],
    "bb": ["sch", "ung", "ei", "ta"],
    "cc": ["ло", "ми", "ра"],
}


def generate_multilingual_text(seed, **n_words):
    return " ".join(
        generate_text(seed, n, SYLLABLES[lang]) for lang, n in n_words.items()
    )


def train_profiles_from_rows(spark, rows):
    return train_profiles(
        create_df(spark, "lang string, text string", rows).repartition(3)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_multilingual_text(seed, **{lang: 300}))
        for lang in SYLLABLES
        for seed in range(4)
    ]
    return train_profiles_from_rows(spark, [*rows, (None, "unlabelled"), ("dd", None)])


def test_training_skips_rows_with_null_text_or_language(profiles):
    assert profiles.languages == ["aa", "bb", "cc"]


def test_mixtures_have_expected_languages_and_proportions(spark, profiles):
    mixtures = [
        {"aa": 3},
        {"bb": 60000},
        {"aa": 300, "bb": 100},
        {"cc": 300, "bb": 200, "aa": 100},
    ]
    rows = [
        (i, generate_multilingual_text("new", **word_counts))
        for i, word_counts in enumerate(mixtures)
    ]
    for row in identify_languages(documents(spark, rows), profiles).collect():
        sizes = {
            x: len(generate_multilingual_text("new", **{x: n}).encode())
            for x, n in mixtures[row.doc_id].items()
        }
        proportions = {lang: size / sum(sizes.values()) for lang, size in sizes.items()}
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.03)
        assert (
            (row.lang_pred, row.score)
            == row.mixture[0]
            == max(row.mixture, key=lambda x: x[1])
        )


def reference_likelihoods(text, log_probs):
    """Compute the likelihood of each span under each language, one n-gram at a time."""
    data = f"    {text.lower()}    ".encode()
    log_likelihoods = np.zeros(
        (math.ceil((len(data) - 4) / language_id.SPAN_BYTES), len(log_probs))
    )
    for i in range(len(data) - 4):
        for order in language_id.NGRAM_ORDERS:
            ngram_hash = 0
            for byte in data[i : i + order]:
                ngram_hash = (ngram_hash + byte) * HASH_MULTIPLIERS[0] % 2**64
            log_likelihoods[i // language_id.SPAN_BYTES] += log_probs[
                :, ngram_hash >> (64 - language_id.SLOT_BITS)
            ]
    log_ratios = (log_likelihoods - log_likelihoods.max(1, keepdims=True)) / sum(
        language_id.NGRAM_ORDERS
    )
    return np.exp(np.maximum(log_ratios, -8))


def brute_force_best_language_set(text, profiles):
    likelihoods = reference_likelihoods(text, profiles.log_probabilities)
    fits = []
    for size in range(1, len(profiles.languages) + 1):
        for subset in combinations(profiles.languages, size):
            subset_likelihoods = likelihoods[
                :, list(map(profiles.languages.index, subset))
            ]
            weights = np.full(size, 1 / size)
            for _ in range(language_id.EM_ITERATIONS):
                weights = np.mean(
                    [weights * span / (weights @ span) for span in subset_likelihoods],
                    0,
                )
            penalty = size * (
                language_id.LANGUAGE_PENALTY + math.log(len(subset_likelihoods)) / 2
            )
            fits.append(
                (
                    np.log(subset_likelihoods @ weights).sum() - penalty,
                    dict(zip(subset, weights)),
                )
            )
    return max(fits, key=lambda fit: fit[0])[1]


def test_mixtures_match_brute_force_over_language_subsets(spark, profiles):
    sizes = [0, 2, 9, 30, 120]
    mixtures = [
        {"aa": aa, "bb": bb, "cc": cc} for aa in sizes for bb in sizes for cc in sizes
    ][1:]
    rows = [
        (i, generate_multilingual_text(i, **word_counts))
        for i, word_counts in enumerate(mixtures)
    ]
    predictions = identify_languages(documents(spark, rows), profiles).collect()
    assert {len(row.mixture) for row in predictions} == {1, 2, 3}
    for row in predictions:
        expected = brute_force_best_language_set(row.text, profiles)
        assert dict(row.mixture) == pytest.approx(expected, abs=1e-5)


def test_penalty_excludes_single_foreign_word_from_mixture(spark, profiles):
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_multilingual_text(1, aa=200)} {generate_multilingual_text(1, bb=1)} {generate_multilingual_text(2, aa=200)}",
            )
        ],
    )
    assert identify_languages(docs, profiles).first().mixture == [("aa", 1.0)]


def test_texts_without_letters_are_undetermined(spark, profiles):
    docs = documents(spark, [(1, None), (1, None), (2, ""), (None, " 12 + 3!\n😀")])
    predictions = identify_languages(docs, profiles)
    assert (
        collect_sorted_rows(predictions, "lang_pred", "score", "mixture")
        == [("und", 0.0, [])] * 4
    )


def test_ties_empty_tables_and_extra_columns(spark, profiles):
    docs = documents(spark, [(1, "some words")])
    tied_profiles = train_profiles_from_rows(
        spark, [("zz", "some words"), ("yy", "some words")]
    )
    assert identify_languages(docs, tied_profiles).first().lang_pred == "yy"
    assert (
        identify_languages(docs, train_profiles_from_rows(spark, [])).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), profiles).collect() == []
    assert_extra_columns_pass_through(
        lambda df: identify_languages(df, profiles), docs, ["lang"]
    )


def test_job_is_accurate_on_held_out_documents(spark, small):
    labels = jobs.read_table(spark, small, "documents").select("doc_id", "lang")
    predictions = (
        jobs.document_languages(spark, small).join(labels, "doc_id").toPandas()
    )
    held_out = predictions[predictions["held_out"]]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    assert predictions["score"].between(0, 1).all()
