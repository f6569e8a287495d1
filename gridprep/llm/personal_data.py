"""Detect and redact personal data (PII) in one projection, with no shuffle or Python worker.

For each recognizer, a regular expression finds candidate spans, a checksum or range check validates
them, and context words adjust their scores. Offsets are zero-based and counted in code points.
"""

import operator
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_sort,
    call_function,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from gridprep.llm.frames import with_columns_no_inline, bind_once
from gridprep.llm.recognizers import RECOGNIZERS, Recognizer, collapse_irrelevant_chars

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
SPANS_SCHEMA = "array<struct<kind: string, start: int, stop: int, score: double>>"


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of integers, doubling the step to keep long arrays cheap."""

    def scan_step(acc: Column, bit: Column) -> Column:
        step = call_function("shiftleft", lit(1), bit)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - step))))

    def scan(array: Column) -> Column:
        top_bit = floor(log2(size(array) + 1)).cast("int")
        return aggregate(sequence(lit(0), top_bit), array, scan_step)

    return bind_once(values.cast("array<int>"), scan)


def _encode_utf32(text: Column) -> Column:
    """Encode with four bytes per code point, so slicing does not need to scan from the start."""
    return encode(text, "UTF-32")


def _substring_utf32(utf32: Column, start: Column, stop: Column) -> Column:
    start = greatest(start, lit(0))
    # Decoding strips one leading byte-order mark, so prepend one to preserve any in the text.
    with_bom = concat(
        lit(b"\0\0\xfe\xff"), substr(utf32, 4 * start + 1, 4 * (stop - start))
    )
    return decode(with_bom, "UTF-32")


def _contains_any_word(words: str, context: Column) -> Column:
    """Return 1 if `context` contains any of `words` as a whole word, ignoring case, else 0."""
    if not words:
        return lit(0)
    alternatives = "|".join(map(re.escape, words.split()))
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})").cast("int")


def _find_candidate_spans(text: Column, pattern: str) -> Column:
    """Return `value`, `start` and `stop` of the leftmost non-overlapping matches; null if none."""

    def build_span(value: Column, stop: Column) -> Column:
        start = stop - length(value)
        return struct(value.alias("value"), start.alias("start"), stop.alias("stop"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_scan(strides, operator.add), build_span)
        return when(size(matches) > 0, spans)

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _apply_recognizer(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def score_span(span: Column, utf32: Column) -> Column:
        start, stop = span["start"], span["stop"]
        context_parts = _substring_utf32(
            utf32, start - CONTEXT_CHARS, start
        ), _substring_utf32(utf32, stop, stop + CONTEXT_CHARS)
        context_score = bind_once(
            concat_ws(" ", *context_parts),
            lambda context: _contains_any_word(recognizer.clues, context)
            - _contains_any_word(recognizer.doubts, context),
        )
        score = F.round(recognizer.score + CONTEXT_WEIGHT * context_score, 6)
        clamped_score = least(greatest(score, lit(0.0)), lit(1.0))
        return struct(lit(recognizer.kind), start, stop, clamped_score)

    def score_spans(spans: Column) -> Column:
        scored = bind_once(
            _encode_utf32(text),
            lambda utf32: transform(spans, lambda x: score_span(x, utf32)),
        )
        return when(size(spans) > 0, scored.cast(SPANS_SCHEMA)).otherwise(F.array())

    candidates = _find_candidate_spans(text, recognizer.pattern)
    spans = bind_once(
        F.filter(candidates, lambda span: recognizer.confirms(span["value"])),
        score_spans,
    )
    return (
        spans
        if recognizer.mandatory
        else F.filter(spans, lambda x: x["score"] >= min_score)
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `stop` (exclusive) and `score` of each PII match.

    Spans are ordered by recognizer, then by start offset. Spans from the same recognizer never
    overlap, but spans from different ones may. A match that fails validation is dropped without
    retrying its substrings. Null or empty text yields no spans. Runtime is linear in text length.
    """
    text = col("text").cast("string")

    def run_recognizers(collapsed: Column) -> Column:
        span_arrays = (
            when(collapsed.rlike(x.hint), _apply_recognizer(text, x, min_score))
            for x in recognizers
        )
        return flatten(
            array_compact(F.array(F.array().cast(SPANS_SCHEMA), *span_arrays))
        )

    return with_columns_no_inline(
        docs, spans=bind_once(collapse_irrelevant_chars(text), run_recognizers)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Add `redacted`: `text` with each of its `spans` replaced by a placeholder such as `<EMAIL>`.

    Overlapping spans share the placeholder of the earliest span, with ties going to the longest.
    Null text stays null.
    """

    def replace_spans(spans: Column, max_stops: Column, utf32: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_stop = zeroifnull(get(max_stops, i - 1))
            placeholder = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= prev_stop,
                concat(_substring_utf32(utf32, prev_stop, span["start"]), placeholder),
            )

        suffix = _substring_utf32(utf32, element_at(max_stops, -1), length("text"))
        return concat_ws("", transform(spans, build_segment), suffix)

    def redact_text(spans: Column) -> Column:
        return bind_once(
            _prefix_scan(spans["stop"], greatest),
            lambda max_stops: bind_once(
                _encode_utf32(col("text")), lambda x: replace_spans(spans, max_stops, x)
            ),
        )

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return when(start_diff != 0, start_diff).otherwise(right["stop"] - left["stop"])

    redacted = when(
        size("spans") > 0, bind_once(array_sort("spans", compare_spans), redact_text)
    )
    return docs.withColumn("redacted", redacted.otherwise(col("text")))
