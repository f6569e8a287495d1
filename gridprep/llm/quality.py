"""Quality filters based on repetition counts and divergence from per-language distributions.

A *reference profile* holds two histograms for a language: character classes, and the most common
words plus one bin for all other words. Lists, all-caps text, markup and gibberish diverge from
both. Scoring uses only row-level Spark SQL expressions, so it needs no shuffle or Python worker.
Where possible, per-word work uses whole-array functions, which benefit from Spark's code generation.
"""

import math
from collections import defaultdict
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    exists,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gridprep.functions.arrays import array_sum, typed_literal
from gridprep.llm.frames import (
    with_columns_no_inline,
    bind_once,
    unique_column_name,
    with_struct_fields,
)
from gridprep.llm.text import WORD, split_words
from gridprep.operators.axes import collect_bounded

REPEAT_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
# The first class is spaces and the last is a catch-all. These patterns define the classes between:
# lowercase and caseless letters, other whitespace, uppercase letters, punctuation and digits.
CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"\s+",
    r"[\p{Lu}\p{Lt}]+",
    r"""[.,;:?'"()\-。、，]+""",
    r"\p{N}+",
)
N_CLASSES = len(CHARACTER_CLASSES) + 2
_REFERENCES_SCHEMA = (
    "array<struct<lang string, classes array<double>, words array<string>,"
)
_REFERENCES_SCHEMA += " word_shares array<double>>>"


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's relative frequencies of character classes, `words` and all other words."""

    lang: str | None
    classes: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality filters.

    The class distance check requires at least `guard_chars` characters, and the word distance check
    at least `guard_words` words.

    The distance caused by missing common words depends on how much of the language they make up.
    The word distance threshold is therefore capped at `max_word_distance_share` times the distance
    of a text containing none of that language's common words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.2
    max_word_distance: float = 0.35
    guard_chars: int = 100
    guard_words: int = 50
    max_word_distance_share: float = 0.6


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def _strip_common_chars(text: Column) -> Column:
    """Remove spaces and a-z so that the slower patterns have less text to scan."""
    return regexp_replace(text, "[a-z ]+", "")


def _class_counts(text: Column, stripped_text: Column) -> Column:
    """Count characters per class by removing each class in turn and comparing lengths."""

    def count_classes(remaining: Column, lengths: list[Column]) -> Column:
        if len(lengths) == N_CLASSES:
            return array(
                *(before - after for before, after in pairwise([*lengths, lit(0)]))
            )
        stripped = regexp_replace(remaining, CHARACTER_CLASSES[len(lengths) - 2], "")
        return bind_once(
            stripped, lambda rest: count_classes(rest, [*lengths, length(rest)])
        )

    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return bind_once(
        array(length(text), n_spaces),
        lambda n: count_classes(stripped_text, [n[0], n[0] - n[1]]),
    )


def _word_counts(common_text: Column, n_words: Column, words: Column) -> Column:
    """Count each of `words`, with a final count for all other words.

    Each word in `common_text` must have its own leading and trailing space. Words are counted by
    removing them in turn, most frequent first, so later passes have less text to scan.
    """

    def make_state(remaining: Column, counts: Column) -> Column:
        return struct(remaining.alias("left"), counts.alias("counts"))

    def count_word(acc: Column, word: Column) -> Column:
        padded_word = concat(lit(" "), word, lit(" "))

        def update_state(remaining: Column) -> Column:
            removed_bytes = octet_length(acc["left"]) - octet_length(remaining)
            count = call_function("div", removed_bytes, octet_length(padded_word))
            return make_state(remaining, concat(acc["counts"], array(count)))

        return bind_once(replace(acc["left"], padded_word), update_state)

    def append_other_count(acc: Column) -> Column:
        return concat(acc["counts"], array(n_words - _total(acc["counts"])))

    return aggregate(
        words,
        make_state(common_text, array().cast("array<long>")),
        count_word,
        append_other_count,
    )


def jensen_shannon_distance(counts: Column, reference_probs: Column) -> Column:
    """Return the distance (0 to 1) from a histogram to a distribution; null if it has no counts."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(histogram: Column, total: Column) -> Column:
        terms = zip_with(
            transform(histogram, lambda count: count / total),
            reference_probs,
            lambda p, q: kl_term(p, q) + kl_term(q, p),
        )
        return when(total > 0, sqrt(greatest(array_sum(terms) / 2, lit(0.0))))

    return bind_once(
        counts,
        lambda histogram: bind_once(
            _total(histogram), lambda n: compute_distance(histogram, n)
        ),
    )


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of `REPEAT_WORDS` words."""
    n_windows = greatest(size(words) - (REPEAT_WORDS - 1), lit(0))
    shifted = (F.slice(words, 1 + offset, n_windows) for offset in range(REPEAT_WORDS))
    return transform(arrays_zip(*shifted), lambda window: xxhash64(window))


def _filter_unique_windows(windows: Column) -> Column:
    """Return the windows that occur exactly once, in order. Sorting makes duplicates adjacent."""

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows, lambda window, i: window == get(sorted_windows, i - 1)
        )

    return array_except(windows, bind_once(sort_array(windows), find_duplicates))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    In a single pass, each window is either the next unique window or a duplicate. A duplicate adds
    only the words not already covered by the previous duplicate.
    """

    def make_state(n_unique: Column, gap: Column, n_covered: Column) -> Column:
        return struct(
            n_unique.alias("n_unique"), gap.alias("gap"), n_covered.alias("n_covered")
        )

    def count_covered(unique: Column) -> Column:
        def update_state(acc: Column, window: Column) -> Column:
            n_unique, gap, n_covered = (
                acc[name] for name in ("n_unique", "gap", "n_covered")
            )
            if_unique = make_state(n_unique + 1, gap + 1, n_covered)
            if_duplicate = make_state(
                n_unique, lit(1), n_covered + least(gap, lit(REPEAT_WORDS))
            )
            return when(window == get(unique, n_unique), if_unique).otherwise(
                if_duplicate
            )

        initial_state = make_state(lit(0), lit(REPEAT_WORDS), lit(0))
        return aggregate(windows, initial_state, update_state)["n_covered"]

    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(_filter_unique_windows(windows), count_covered)
    )


def train_reference_profiles(
    docs: DataFrame, n_words: int = 24
) -> list[ReferenceProfile]:
    """Build a reference profile for each `lang`, including null, from all of its documents.

    Character class frequencies are medians across documents, for robustness to outliers. Ties in
    word frequency are broken by binary order. Every language with at least one word gets a profile,
    in descending order of text size. Exceeding the `collect_bounded` row limit raises an error.
    """
    text = col("text")
    texts = docs.select("lang", "text").filter(text.rlike(WORD))
    class_counts = with_columns_no_inline(
        texts, n=_class_counts(text, _strip_common_chars(text)), n_chars=length(text)
    )
    # Round to thousandths so that an exact median needs only a small histogram per language.
    shares = (try_divide(col("n")[i], "n_chars") for i in range(N_CLASSES))
    medians = [median(F.round(1000 * share)) for share in shares]
    lang_stats = class_counts.groupBy("lang").agg(
        array(*medians), F.sum(octet_length(text)).alias("n")
    )
    lang_rows = collect_bounded(lang_stats.orderBy(desc("n"), "lang"))
    class_medians = {lang: values for lang, values, _ in lang_rows}

    # The empty string is a sentinel carrying the total word count, so it ranks first per language.
    by_count = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words = (
        with_columns_no_inline(texts, words=concat(split_words(text), array(lit(""))))
        .select("lang", "words", (size("words") - 1).alias("n_words"))
        .select("lang", "n_words", explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .agg(expr("sum(if(word = '', n_words, 1)) AS count"))
        .withColumn("position", row_number().over(by_count))
        .filter(col("position") <= 1 + n_words)
    )
    word_rows = collect_bounded(top_words, len(class_medians) * (1 + n_words))
    word_counts = defaultdict(dict)
    for lang, word, count, _ in sorted(word_rows, key=lambda row: row.position):
        word_counts[lang][word] = count

    def build_profile(lang: str | None) -> ReferenceProfile:
        total = word_counts[lang].pop("")
        counts = [*word_counts[lang].values(), total - sum(word_counts[lang].values())]
        class_shares = [
            share / max(sum(class_medians[lang]), 1) for share in class_medians[lang]
        ]
        return ReferenceProfile(
            lang, class_shares, list(word_counts[lang]), [n / total for n in counts]
        )

    return list(map(build_profile, class_medians))


def _nearest_reference(references: list[ReferenceProfile]) -> Column:
    """Return distances to the profile for `lang`, falling back to the nearest by word distance."""
    profiles = typed_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    matching = F.filter(profiles, lambda reference: reference["lang"] == col("lang"))

    def compute_distances(reference: Column) -> Column:
        counts = _word_counts(col("common"), col("n_words"), reference["words"])
        return struct(
            jensen_shannon_distance(counts, reference["word_shares"]).alias(
                "word_distance"
            ),
            jensen_shannon_distance(col("classes"), reference["classes"]).alias(
                "class_distance"
            ),
            reference["lang"].alias("reference_lang"),
        )

    return array_min(
        transform(
            when(size(matching) > 0, matching).otherwise(profiles), compute_distances
        )
    )


def _is_language_mismatch(
    references: list[ReferenceProfile], limits: QualityThresholds
) -> Column:
    """Check whether the word distance exceeds its threshold and another language fits better.

    The improvement must exceed sampling noise. Related languages share many common words, so the
    distance alone can distinguish them only in long texts.
    """
    n_words, distance, lang = map(col, ("n_words", "word_distance", "reference_lang"))
    profiles = typed_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )

    def is_better_match(candidate: Column) -> Column:
        counts = _word_counts(col("common"), n_words, candidate["words"])
        gain = (
            distance**2 - jensen_shannon_distance(counts, candidate["word_shares"]) ** 2
        )
        sampling_noise = try_divide(
            size(candidate["words"]) / (8 * math.log(2)), n_words
        )
        return when(candidate["lang"] != lang, gain > sampling_noise)

    exceeds_threshold = (n_words >= limits.guard_words) & (
        distance > _max_word_distance(references, limits)
    )
    return coalesce(
        when(exceeds_threshold, exists(profiles, is_better_match)), lit(False)
    )


def _with_quality_metrics(
    docs: DataFrame, references: list[ReferenceProfile], limits: QualityThresholds
) -> DataFrame:
    text, words, stripped_text = map(col, ("text", "words", "unusual"))
    vocabulary = sorted({word for reference in references for word in reference.words})
    common_text = array_join(F.filter(words, lambda word: word.isin(vocabulary)), "  ")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(stripped_text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(lines, lambda x: size(x) - size(array_distinct(x))),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    df = docs.selectExpr("struct(*) AS given", "lang", "coalesce(text, '') AS text")
    df = with_columns_no_inline(
        df, words=split_words(text), unusual=_strip_common_chars(text)
    )
    df = with_columns_no_inline(
        with_columns_no_inline(df, windows=_hash_word_windows(words)),
        **{name: count.cast("long") for name, count in counts.items()},
        classes=_class_counts(text, stripped_text),
        common=concat(lit(" "), common_text, lit(" ")),
    )
    df = with_struct_fields(df, _nearest_reference(references))
    temp_col = unique_column_name()
    reference_cols = "word_distance", "class_distance", "reference_lang"
    wrong_language = _is_language_mismatch(references, limits).alias("wrong_language")
    metrics_df = df.select(
        "given.*", struct(*counts, *reference_cols, wrong_language).alias(temp_col)
    )
    return with_struct_fields(metrics_df, col(temp_col)).drop(temp_col)


def _max_word_distance(
    references: list[ReferenceProfile], limits: QualityThresholds
) -> Column:
    """Return the word distance threshold for the row's `reference_lang`."""

    def compute_threshold(reference: ReferenceProfile) -> float:
        other_share = reference.word_shares[-1]
        overlap = (1 + other_share) * math.log2(
            1 + other_share
        ) - other_share * math.log2(other_share or 1)
        baseline_distance = math.sqrt(max(1 - overlap / 2, 0))
        return min(
            limits.max_word_distance, limits.max_word_distance_share * baseline_distance
        )

    entries = [
        {"lang": reference.lang, "distance": compute_threshold(reference)}
        for reference in references
    ]
    thresholds = typed_literal(entries, "array<struct<lang string, distance double>>")
    matching = F.filter(
        thresholds, lambda entry: entry["lang"].eqNullSafe(col("reference_lang"))
    )
    return get(matching, 0)["distance"]


def _exceeds_distance_threshold(
    distance: Column,
    n: Column,
    min_samples: int,
    threshold: Column | float,
    n_bins: int,
) -> Column:
    """Check whether `distance` exceeds `threshold`, allowing for sampling noise.

    Even n samples from the reference diverge by about bins / (8 n ln 2); twice that is tolerated.
    """
    tolerance = try_divide(lit(n_bins / (4 * math.log(2))), n)
    return coalesce(
        (n >= min_samples) & (distance * distance > threshold**2 + tolerance),
        lit(False),
    )


def judge_quality(
    docs: DataFrame,
    references: list[ReferenceProfile] | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag. By default, `references` are trained on `docs`.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines that
    contain a word and duplicate an earlier line), `n_repeat_words` (words in repeated five-word
    windows) and `base_failed` (too few words or too much repetition). `class_distance` and
    `word_distance` are measured against `reference_lang`: the row's `lang`, or the nearest language
    if that is null or has no profile. Without text or a profile, the distances are null and do not
    cause rejection. `wrong_language` flags text whose words clearly fit another language better. A
    document is kept if it passes the base rules, the distance thresholds and the language check, so
    null or empty text is always rejected.

    Windows are compared by 64-bit hash, and only within a document: with 20,000 words, the
    collision probability is about one in 10^11.
    """
    references = train_reference_profiles(docs) if references is None else references
    n_word_bins = max((len(reference.words) for reference in references), default=0)
    n_words, class_distance, word_distance = map(
        col, ("n_words", "class_distance", "word_distance")
    )
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    word_threshold = _max_word_distance(references, limits)
    is_divergent = _exceeds_distance_threshold(
        class_distance,
        length("text"),
        limits.guard_chars,
        limits.max_class_distance,
        N_CLASSES - 1,
    ) | _exceeds_distance_threshold(
        word_distance, n_words, limits.guard_words, word_threshold, n_word_bins
    )
    passes_filters = ~base_failed & ~is_divergent & ~col("wrong_language")
    metrics_df = _with_quality_metrics(docs, references, limits)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `judge_quality` with `options`, keeping only the input columns."""
    temp_col = unique_column_name()
    packed_df = docs.select(struct("*").alias(temp_col), "lang", "text")
    return judge_quality(packed_df, **options).filter("kept").select(f"{temp_col}.*")
