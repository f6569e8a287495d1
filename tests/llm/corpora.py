"""Small synthetic corpora for testing the text operators."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "né", "su", "TA", "ß", "ro", "語", "vi", "an", "el"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "x",
    "\x00",
    "a b c\x1cd\x85e",
    "😀" * 70,
]


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Return `text` with `n_edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two", "three"])
    return " ".join(words)


def make_corpus_with_duplicates(seed=0):
    """Build (doc_id, text) rows with duplicates, shared passages and edge-case texts.

    The rows also include duplicate and null IDs.
    """
    rng = random.Random(seed)
    passages = [generate_text(f"passage {n}", n) for n in (9, 49, 50, 51, 120)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab " * 300,
        "ab " * 200,
        "z" * 400,
        "z" * 500,
        generate_text(1, 6000),
    ]
    for i in range(60):
        segments = [
            generate_text(f"own {i}", rng.randint(0, 80)),
            *rng.sample(passages, i % 3),
        ]
        rng.shuffle(segments)
        texts.append(rng.choice([" ", "\n", " \t "]).join(segments))
        texts += [
            replace_random_words(texts[-1], i + n_edits, n_edits)
            for n_edits in range(i % 4)
        ]
    ids = rng.sample(range(-100, 400), len(texts))
    rows = list(zip(ids, texts, strict=True))
    boundary_rows = [(2**63 - 1, passages[4]), (-(2**63), passages[2])]
    return [
        *rows,
        *rows[-3:],
        *boundary_rows,
        (None, passages[4]),
        (None, None),
        (ids[30], passages[3]),
    ]


def documents(spark, rows):
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def read_stored_texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values(), strict=True))


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_pass_through(operator, input_df, internal_names):
    """Assert that extra columns are preserved, and any named like an output column are replaced."""
    baseline = operator(input_df)
    added_columns = [name for name in baseline.columns if name not in input_df.columns]
    extra_columns = {name: lit(name) for name in [*internal_names, "a.b c"]}
    result = operator(
        input_df.withColumns(
            extra_columns | {name: lit("stale") for name in added_columns}
        )
    )
    assert sorted(result.columns) == sorted([*baseline.columns, *extra_columns])
    assert set(collect_multiset(result, *(f"`{name}`" for name in extra_columns))) == {
        tuple(extra_columns)
    }
    actual, expected = (
        map(repr, df.select(baseline.columns).collect()) for df in (result, baseline)
    )
    assert Counter(actual) == Counter(expected)
