"""Test that each pipeline stage removes only the expected content from its input."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridprep.llm import bpe
from tests.llm.corpora import replace_random_words, generate_text
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 200),
    3: replace_random_words(generate_text(1, 200), 0, 2),
    4: f"{generate_text(4, 100)}\n{PASSAGE}",
    5: f"{generate_text(5, 100)}\n{PASSAGE}\n{generate_text(55, 10)}",
    6: PASSAGE,
    7: f"{generate_text(7, 100)} {ITEM}",
    8: "### ".join(generate_text(8, 100).upper().split()),
    9: "too short",
    10: None,
    11: generate_text(11, 8000),
}


def corpus(spark, output_dir, texts):
    rows = [
        (doc_id, x, "xx", None, None if x is None else len(x)) for doc_id, x in texts
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input (with a duplicate row and an extra column) and stage outputs by name."""
    corpus_dir = corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (4, TEXTS[4])]
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").selectExpr(
        "*", "'mine' AS n_words"
    )
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
    return results


def test_each_stage_drops_expected_documents(stages):
    retained_ids = [
        sorted(row.doc_id for row in df.collect()) for df in stages.values()
    ]
    assert retained_ids[1:] == [
        [1, 2, 3, 4, 4, 5, 6, 7, 11],
        [1, 4, 5, 6, 7, 11],
        [1, 4, 5, 7, 11],
        [1, 4, 5, 11],
        [1, 4, 5, 11],
    ]


def test_all_stages_except_last_preserve_schema(stages):
    *stage_dfs, _ = stages.values()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    assert (
        stage_dfs[-1].filter("n_chars != length(text) OR n_words != 'mine'").isEmpty()
    )


def test_token_ids_match_deduplicated_text(stages):
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary_path())
    expected_texts = TEXTS | {5: f"{generate_text(5, 100)}\n{generate_text(55, 10)}"}
    for row in stages["bpe_encoding"].collect():
        assert (
            row.ids
            == tokenizer.encode(
                expected_texts[row.doc_id], add_special_tokens=False
            ).ids
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [])).collect() == []


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, TEXTS[11]),
    (5, ITEM),
    *[(6, PASSAGE)] * 2,
]
EDGE_CASE_ROWS += [(7, PASSAGE), (None, PASSAGE), (None, None)]
CONFLICTING_COLUMNS = [
    "kept",
    "component_id",
    "n_removed",
    "kept_text",
    "given",
    "contaminated",
    "block",
]
RETAINED_IDS_BY_STAGE = {
    "quality_rules": [None, 4, 5, 6, 6, 7],
    "near_duplicates": [None, None, 1, 2, 3, 4, 5, 6],
    "substring_dedup": [None, None, 1, 2, 3, 4, 5, 6, 6],
    "decontamination": [None, None, 1, 2, 3, 4, 6, 6, 7],
    "bpe_encoding": [None, None, 1, 2, 3, 4, 5, 6, 6, 7],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input_in_isolation(
    spark, tmp_path, name, stage
):
    corpus_dir = corpus(spark, tmp_path, EDGE_CASE_ROWS)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS {column}" for column in CONFLICTING_COLUMNS)
    )
    output_rows = stage(spark, docs_df, corpus_dir).collect()
    input_rows = docs_df.collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(
        RETAINED_IDS_BY_STAGE[name]
    )
    if name == "bpe_encoding":
        tokenizer = Tokenizer.from_file(bpe.default_vocabulary_path())
        expected = (
            tokenizer.encode(text or "", add_special_tokens=False)
            for _, text in EDGE_CASE_ROWS
        )
        assert sorted(row.ids for row in output_rows) == sorted(
            encoded.ids for encoded in expected
        )
        assert {row.kept for row in output_rows} == {"mine"}
    else:
        assert set(output_rows) <= set(input_rows)
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
