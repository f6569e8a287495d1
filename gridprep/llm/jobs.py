"""Jobs that run the text operators on a corpus directory with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding)
as `<name>.parquet`. Jobs that rewrite text report SHA-256 digests, so that two runs can be compared
without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from gridprep.functions.arrays import typed_literal
from gridprep.llm import bpe, merkle
from gridprep.llm.decontamination import flag_contamination
from gridprep.llm.jaccard_join import jaccard_join
from gridprep.llm.language_id import identify_languages, train_profiles
from gridprep.llm.lm_scoring import score_documents
from gridprep.llm.personal_data import find_personal_data
from gridprep.llm.quality import judge_quality
from gridprep.llm.recognizers import MANDATORY_RECOGNIZERS
from gridprep.llm.substring_dedup import remove_repeated_passages
from gridprep.llm.suffix_dedup import remove_repeated_bytes
from gridprep.llm.text import split_words
from gridprep.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_rules
from gridprep.llm.whitening import MAX_DIMENSION, Whitening, is_valid_vector
from gridprep.operators.axes import collect_bounded
from gridprep.workspace import materialize

LISTED_URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Scale (steps per unit) and zero point used to quantize embeddings to integers.
GRID_STEPS, GRID_ZERO = 64, 1_000_000


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, repartitioning to use all cores if they fit in one input split."""
    docs = read_table(spark, corpus_dir, "documents")
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes > spark._jconf.filesMaxPartitionBytes():
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, applying the listed rules before the mined ones.

    Rules are mined from the pages whose id is in `labels`. Toxic or low-quality pages are labelled
    as unwanted.
    """
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    labels = read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    mined_rules = mine_rules(pages.join(labels, "page_id"))
    return filter_urls(pages, LISTED_URL_RULES, mined_rules).drop("url")


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching items."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, corpus_dir, "benchmark")).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return judge_quality(read_documents(spark, corpus_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "class_distance", "word_distance"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify each document's languages using profiles trained on 75% of the documents."""
    docs = read_documents(spark, corpus_dir).withColumn("held_out", _in_fold(2, 4))
    predictions = identify_languages(docs, train_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "mixture")


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a cost linear in group size."""
    return jaccard_join(read_table(spark, corpus_dir, "documents"), count_links=False)


def token_round_trip(
    spark: SparkSession, corpus_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, corpus_dir), bpe.Codec.from_file(vocab_path)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return counts and a digest of the rest."""
    kept_digest = sha2(concat_ws(" ", split_words("kept_text")), 256).alias(
        "kept_sha256"
    )
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the documents."""
    return score_documents(read_documents(spark, corpus_dir), held_out=_in_fold(1, 5))


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte strings seen in an earlier document; return counts and a digest of the rest."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the mandatory kinds."""
    mandatory_kinds = [recognizer.kind for recognizer in MANDATORY_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["stop"])
        )
        return concat_ws(",", formatted)

    return find_personal_data(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in mandatory_kinds
        ),
        sha2(format_spans(filter_spans(*mandatory_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
        col("spans.score").alias("scores"),
    )


def manifest_proofs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's digest and its Merkle inclusion proof against the corpus root."""
    return merkle.Manifest.of(read_documents(spark, corpus_dir)).proofs()


def _scaled_squared_deviation(points: DataFrame, n: int) -> Column:
    """Return n^2 times the squared distance of `x` from the mean of `points`; null on int64 overflow."""
    totals = points.select(posexplode("x")).groupBy("pos").agg(try_sum("col"))
    sums = [total for _, total in sorted(collect_bounded(totals, MAX_DIMENSION))]

    def add_square(acc: Column, diff: Column) -> Column:
        return try_add(acc, try_multiply(diff, diff))

    scaled = transform("x", lambda entry: try_multiply(entry, lit(n)))
    diffs = zip_with(scaled, typed_literal(sums, "array<long>"), try_subtract)
    return aggregate(diffs, lit(0).cast("long"), add_square)


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit whitening on the distinct quantized embeddings and return one row per vector and component.

    Drops vectors that are invalid for whitening or whose quantized values do not fit in a long.
    """
    embedding = col("embedding").cast("array<double>")
    quantized = transform(
        embedding, lambda entry: floor(GRID_STEPS * entry) + GRID_ZERO
    )
    valid_embeddings = read_table(spark, corpus_dir, "embeddings").filter(
        is_valid_vector(embedding, 2**62 / GRID_STEPS)
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("x"))
    points = materialize(vectors.select("x").distinct())
    model = Whitening.fit(points, "x")
    n = model.moments.n
    training_points = points.filter(size("x") == len(model.moments.mean))
    return (
        model.transform(
            vectors.withColumn(
                "deviation", _scaled_squared_deviation(training_points, n)
            ),
            "x",
        )
        .select("vec_id", "deviation", posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (col("at") + 1).alias("component"),
            lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(typed_literal(model.explained.tolist(), "array<double>"), "at").alias(
                "explained"
            ),
            lit(model.identity_error(points, "x")).alias("identity_error"),
        )
    )
