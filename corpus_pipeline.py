"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the
last return the columns of `documents`. The first stage drops null and empty texts and the second
drops duplicate rows, but every stage also handles such input when run on its own. All stages
process texts of any length without truncation, return no rows for empty input, and pass extra
columns through unchanged, even if their names collide with an operator's output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gridprep.llm import bpe
from gridprep.llm.decontamination import drop_contaminated
from gridprep.llm.frames import materialize_and_release
from gridprep.llm.jaccard_join import drop_near_duplicates
from gridprep.llm.jobs import read_documents, read_table
from gridprep.llm.quality import drop_low_quality
from gridprep.llm.substring_dedup import remove_repeated_passages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Texts with no words never match other documents. Rows with the same id and text are
    deduplicated, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word.

    Null and empty texts are left unchanged. Rows with the same id, or a null id, are not
    deduplicated against each other.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("given")
    )
    deduped_df = remove_repeated_passages(packed_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    original = col("given")
    n_chars = when(col("n_removed") > 0, length("kept_text")).otherwise(
        original["n_chars"]
    )
    updates = {"text": col("kept_text"), "n_chars": n_chars}
    return deduped_df.select(
        *(updates.get(name, original[name]).alias(name) for name in docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Each row is checked independently, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its token `ids` and token count, `n_tokens`.

    Null and empty texts produce no tokens, and duplicate rows are kept. Existing `ids` and
    `n_tokens` columns are overwritten.
    """
    return bpe.encode(docs, bpe.Codec.from_file()).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs
