"""Test quality metrics against a Python reference, and verdicts against the corpus labels."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from gridprep.llm import jobs
from gridprep.llm.quality import (
    QualityThresholds,
    ReferenceProfile,
    drop_low_quality,
    judge_quality,
    train_reference_profiles,
)
from gridprep.llm.text import WORD
from tests.llm.corpora import (
    assert_extra_columns_pass_through,
    collect_multiset,
    make_corpus_with_duplicates,
    generate_text,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


def reference_metrics(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def distance(counts, reference_probs):
    observed = np.array(counts) / sum(counts)
    reference = np.array(reference_probs)
    mixture = (observed + reference) / 2
    return np.sqrt(
        sum(
            (x[x > 0] * np.log2(x[x > 0] / mixture[x > 0])).sum()
            for x in (observed, reference)
        )
        / 2
    )


def generate_sentences(seed, n_words, stopword):
    return " ".join(
        f"{word} {stopword}"
        for word in generate_text(seed, n_words // 2).lower().split()
    )


def test_base_metrics_match_python_reference(spark):
    texts = [text for _, text in make_corpus_with_duplicates()]
    texts += [
        "a a a a a a",
        "a a a a a",
        "x\n\n \nx\nx\r\n<#>\n \nx",
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    texts += [f"a b c d e {generate_text(2, n)} a b c d e" for n in (39, 40)]
    scored_df = judge_quality(make_labelled_df(spark, [("xx", text) for text in texts]))
    assert collect_multiset(scored_df, "text", *METRIC_COLUMNS) == Counter(
        (text, *reference_metrics(text)) for text in texts
    )
    assert scored_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_repeated_ngrams_at_any_distance_match_python_reference(spark):
    rng = random.Random(0)
    alphabets = ["ab", "abc", "abcd", ["a", "a,", "{a", "null"]]
    texts = [" ".join(rng.choices(x, k=n)) for x in alphabets for n in range(4, 160, 3)]
    scored_df = judge_quality(
        make_labelled_df(spark, [("xx", text) for text in texts]), references=[]
    )
    assert collect_multiset(scored_df, "text", *METRIC_COLUMNS) == Counter(
        (text, *reference_metrics(text)) for text in texts
    )


def test_distances_match_jensen_shannon_definition(spark):
    reference = ReferenceProfile(
        "xx", [0.2, 0.7, 0.0, 0.05, 0.05, 0.0, 0.0], ["of", "to"], [0.25, 0.25, 0.5]
    )
    text = "Été of 42 of, of +語"
    counts = Counter(unicodedata.category(char) for char in text)
    class_counts = [
        counts["Zs"],
        counts["Ll"] + counts["Lo"],
        0,
        counts["Lu"],
        counts["Po"],
        counts["Nd"],
        1,
    ]
    row = judge_quality(make_labelled_df(spark, [("xx", text)]), [reference]).first()
    assert row.class_distance == pytest.approx(
        distance(class_counts, reference.classes)
    )
    assert row.word_distance == pytest.approx(
        distance([2, 0, 4], reference.word_shares)
    )


def test_reference_profiles_count_all_rows_and_break_ties_by_word(spark):
    rows = [
        ("xx", "b a c"),
        ("xx", "c B e"),
        ("xx", "c d e"),
        ("yy", " "),
        ("yy", None),
        (None, "7"),
    ]
    assert train_reference_profiles(make_labelled_df(spark, rows), n_words=3) == [
        ReferenceProfile(
            "xx",
            [0.4, 0.6, 0, 0, 0, 0, 0],
            ["c", "e", "B"],
            [3 / 9, 2 / 9, 1 / 9, 3 / 9],
        ),
        ReferenceProfile(None, [0, 0, 0, 0, 0, 1, 0], ["7"], [1, 0]),
    ]


def test_many_languages_each_use_their_own_reference_profile(spark):
    rows = [(f"lang{i}", generate_sentences("usual", 100, "of")) for i in range(300)]
    rows.append(("smallest", generate_sentences("capitals", 60, "de").upper()))
    scored_df = judge_quality(make_labelled_df(spark, rows))
    expected = sorted((lang, lang, True) for lang, _ in rows)
    assert collect_sorted_rows(scored_df, "lang", "reference_lang", "kept") == expected


def test_rejects_divergent_texts_unless_too_short_to_score(spark):
    languages = [("xx", "of"), ("yy", "de")]
    training_rows = [
        (lang, generate_sentences(i, 300, word))
        for lang, word in languages
        for i in range(5)
    ]
    references = train_reference_profiles(
        make_labelled_df(spark, training_rows), n_words=3
    )
    cases = {
        ("xx", generate_sentences("usual", 200, "of")): True,
        (None, generate_sentences("no language", 200, "de")): True,
        ("zz", generate_sentences("unknown language", 200, "of")): True,
        ("xx", generate_sentences("wrong language", 200, "de")): False,
        ("xx", generate_text("no small words", 200).lower()): False,
        ("xx", generate_text("few words", 30).lower()): True,
        ("xx", generate_text("shouting", 30).upper()): False,
        ("xx", "A B C D E F G H I J K"): True,
    }
    scored_df = judge_quality(make_labelled_df(spark, cases), references).select(
        "lang", "text", "kept"
    )
    assert {(lang, text): kept for lang, text, kept in scored_df.collect()} == cases


def test_rejects_texts_missing_common_words_of_trained_language(spark, small):
    docs_df = jobs.read_documents(spark, small)
    references = [
        reference for reference in train_reference_profiles(docs_df) if reference.lang
    ]
    high_quality_df = docs_df.join(
        jobs.read_table(spark, small, "labels").where("quality = 1"), "doc_id"
    )
    words_by_lang = {reference.lang: [] for reference in references}
    for _, lang, text in collect_sorted_rows(
        high_quality_df.dropna(subset=["lang", "text"]), "doc_id", "lang", "text"
    ):
        words_by_lang[lang] += re.findall(WORD, text)

    # Build synthetic test texts by sampling words from the corpus.
    def sample_text(words):
        return " ".join(random.Random(0).choices(words, k=200))

    cases = {}
    for reference in references:
        uncommon_words = [
            word
            for word in words_by_lang[reference.lang]
            if word not in reference.words
        ]
        cases[reference.lang, sample_text(uncommon_words)] = False
        cases |= {
            (reference.lang, sample_text(words_by_lang[lang])): lang == reference.lang
            for lang in words_by_lang
        }
    assert len(references) > 1
    scored_rows = judge_quality(make_labelled_df(spark, cases), references).collect()
    assert all(
        row.class_distance < QualityThresholds().max_class_distance
        for row in scored_rows
    )
    assert {(row.lang, row.text): row.kept for row in scored_rows} == cases


def test_handles_empty_input_missing_references_and_extra_columns(spark):
    assert drop_low_quality(make_labelled_df(spark, [])).collect() == []
    docs_df = make_labelled_df(
        spark,
        [("xx", generate_text(1, 80)), ("xx", generate_text(1, 80)), (None, None)],
    )
    scored_df = judge_quality(docs_df, references=[])
    assert collect_sorted_rows(scored_df, "word_distance", "kept") == [
        (None, False),
        (None, True),
        (None, True),
    ]
    assert_extra_columns_pass_through(
        judge_quality, docs_df, ["n", "word", "count", "position"]
    )
    assert collect_sorted_rows(
        drop_low_quality(docs_df.selectExpr("*", "7 AS kept")), "kept"
    ) == [(7,), (7,)]


def test_job_matches_labels_and_uses_no_python_udfs(spark, small):
    verdicts_df = jobs.quality_verdicts(spark, small)
    labelled_df = verdicts_df.where("NOT base_failed").join(
        jobs.read_table(spark, small, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) x")
        .groupBy("quality")
        .avg("x")
        .collect()
    )
    assert retention_rates[1] >= 0.99
    assert retention_rates[0] <= 0.15
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(verdicts_df))
