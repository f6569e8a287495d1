"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, and each document as a mixture
in which every short *span* comes from one language. Expectation-maximisation estimates the mixture
weights, and a language is added to the document's set only if it raises the likelihood by more than
a penalty (after Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from gridprep.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    top_bits,
    rolling_hashes,
)
from gridprep.llm.frames import sum_over_partitions, with_struct_fields
from gridprep.llm.text import Texts, rebatch_by_bytes
from gridprep.operators.axes import collect_bounded

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = (1, 3, 5)
SLOT_BITS = 17
SPAN_BYTES = 32
EM_ITERATIONS = 10
LANGUAGE_PENALTY = 12.0
# Cap a span's likelihood ratio between languages at e^8, so noise cannot rule out a language.
_MAX_EVIDENCE = 8.0
_POOLED_WEIGHT = 0.01
_BATCH_BYTES = 1 << 18
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of the n-gram hash slots, with one row per entry in `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray


def _ngram_slots(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash slot at every byte position for each n-gram order, and the text offsets.

    Texts are padded with spaces so that no n-gram spans two texts.
    """
    padding = " " * (max(NGRAM_ORDERS) - 1)
    lowered = pc.utf8_lower(texts.fill_null(""))
    data, offsets = Texts.of(pc.utf8_replace_slice(lowered, 0, 0, padding))
    data = np.append(data, np.frombuffer(padding.encode(), np.uint8))
    return [
        top_bits(rolling_hashes(data, n)[: offsets[-1]], SLOT_BITS)
        for n in NGRAM_ORDERS
    ], offsets


def train_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train up to `MAX_LANGUAGES` n-gram profiles from rows with non-null `text` and `lang`."""
    labelled_docs = docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    lang_rows = collect_bounded(labelled_docs.select("lang").distinct(), MAX_LANGUAGES)
    languages = sorted(lang for (lang,) in lang_rows)
    shape = (len(lang_rows), 1 << SLOT_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for texts in rebatch_by_bytes([lang_texts], _BATCH_BYTES):
                    slots = np.concatenate(_ngram_slots(texts)[0])
                    counts[languages.index(lang.as_py())] += np.bincount(
                        slots, minlength=shape[1]
                    )
        return counts

    counts = sum_over_partitions(
        labelled_docs, count_ngrams, shape[0] * shape[1]
    ).reshape(shape)
    pooled_probs = (counts.sum(0) + 1) / (counts.sum() + shape[1])
    lang_probs = counts / counts.sum(1, keepdims=True)
    smoothed = (1 - _POOLED_WEIGHT) * lang_probs + _POOLED_WEIGHT * pooled_probs
    return LanguageProfiles(languages, np.log(smoothed).astype(np.float32))


def _span_likelihoods(
    texts: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language span likelihoods relative to the best language, and span counts per text."""
    slots, offsets = _ngram_slots(texts)
    n_spans = -(-np.diff(offsets) // SPAN_BYTES)
    starts = np.repeat(offsets[:-1], n_spans) + SPAN_BYTES * concat_ranges(0, n_spans)
    byte_log_probs = (
        sum(row.take(order_slots) for order_slots in slots) for row in log_probs
    )
    log_likelihoods = np.array(
        [np.add.reduceat(row, starts) for row in byte_log_probs], float
    )
    # Each byte appears in sum(NGRAM_ORDERS) n-grams but should count only once.
    log_likelihoods /= sum(NGRAM_ORDERS)
    return (
        np.exp(np.maximum(log_likelihoods - log_likelihoods.max(0), -_MAX_EVIDENCE)),
        n_spans,
    )


def _fit_mixture(
    likelihoods: np.ndarray, n_spans: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's `allowed` languages; return its mixture weights and log likelihood."""
    starts = lengths_to_offsets(n_spans)[:-1]
    weights = allowed / allowed.sum(0)
    for _ in range(EM_ITERATIONS):
        joint = np.repeat(weights, n_spans, 1) * likelihoods
        weights = np.add.reduceat(joint / joint.sum(0), starts, 1) / n_spans
    marginal = (np.repeat(weights, n_spans, 1) * likelihoods).sum(0)
    return weights, np.add.reduceat(np.log(marginal), starts)


def _select_mixtures(
    likelihoods: np.ndarray, n_spans: np.ndarray, penalty: float
) -> np.ndarray:
    """Add languages by descending unrestricted weight while the penalised log likelihood improves."""
    all_allowed = np.ones((len(likelihoods), len(n_spans)), bool)
    unrestricted, _ = _fit_mixture(likelihoods, n_spans, all_allowed)
    ranks = np.argsort(np.argsort(-unrestricted, 0, kind="stable"), 0)
    best_weights = np.zeros(all_allowed.shape)
    best_scores = np.full(len(n_spans), -np.inf)
    active = np.ones(len(n_spans), bool)
    for n_languages in range(1, len(likelihoods) + 1):
        text_indices = np.flatnonzero(active)
        if not len(text_indices):
            break
        active_likelihoods = likelihoods.compress(np.repeat(active, n_spans), 1)
        weights, log_likelihood = _fit_mixture(
            active_likelihoods,
            n_spans[text_indices],
            ranks[:, text_indices] < n_languages,
        )
        scores = log_likelihood - n_languages * (
            penalty + np.log(n_spans[text_indices]) / 2
        )
        active[text_indices] = improved = scores > best_scores[text_indices]
        best_weights[:, active], best_scores[active] = (
            weights[:, improved],
            scores[improved],
        )
    return best_weights


def _build_predictions(weights: np.ndarray, languages: list[str]) -> pa.StructArray:
    """Build the result columns from one row of weights per text; an all-zero row is undetermined."""
    names = pa.array([UNDETERMINED_LANGUAGE, *languages])
    weights = np.pad(weights, ((0, 0), (1, 0)))
    order = np.argsort(-weights, 1, kind="stable")
    weights = np.minimum(np.take_along_axis(weights, order, 1), 1.0)
    present = weights > 0
    entries = pa.StructArray.from_arrays(
        [names.take(order[present]), weights[present]], ["lang", "share"]
    )
    mixtures = pa.ListArray.from_arrays(lengths_to_offsets(present.sum(1)), entries)
    columns = [names.take(order[:, 0]), weights[:, 0], mixtures]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "mixture"])


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add a `mixture` column listing the languages of `text` and their shares in descending order.

    `lang_pred` and `score` hold its first entry, with ties broken by language name. To be included,
    a language must raise the log likelihood by `penalty` plus half the log of the span count.
    The result is `und` with score 0 if the text is null or has no letters, or `profiles` is empty.
    """
    languages = profiles.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        profiles.log_probabilities
    )

    @arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            weights = np.zeros((0, len(texts)))
            if languages:
                weights = _select_mixtures(
                    *_span_likelihoods(texts, broadcast_log_probs.value), penalty
                )
            yield _build_predictions(
                (weights * np.asarray(texts.is_valid())).T, languages
            )

    text = col("text").cast("string")
    return with_struct_fields(docs, identify(when(text.rlike(r"\p{L}"), text)))
