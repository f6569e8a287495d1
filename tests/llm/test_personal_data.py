"""Tests for PII detection, scoring and redaction. All addresses, numbers and keys are synthetic."""

import random
import re
import time
from collections import Counter
from dataclasses import replace
from hashlib import sha256

from pyspark.sql.functions import col, concat, lit

from gridprep.llm import checksums, jobs
from gridprep.llm.personal_data import find_personal_data, redact
from gridprep.llm.recognizers import MANDATORY_RECOGNIZERS, RECOGNIZERS, Recognizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_pass_through,
    collect_multiset,
    documents,
    read_stored_texts,
)
from tests.support import get_physical_plan, collect_sorted_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn_check(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * x, 10)) for x in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda x: max(map(int, x.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda x: 16 <= len(extract_digits(x)) <= 19 and passes_luhn_check(x),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda x: 8 <= len(extract_digits(x)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, **options):
    result = find_personal_data(documents(spark, list(enumerate(texts))), **options)
    return [spans for _, spans in collect_sorted_rows(result, "doc_id", "spans")]


def test_mandatory_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..--++  ()_%é😀\n０",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "255",
        "256",
        "0007",
        "1.2.",
    ]
    fragments += ["4111 1111", "11111111", "4111111111111111", "+49 30 ", "\ufeff"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 400 + "9.1.1.1",
        "999.1.1.1.1",
    ]
    expected = list(map(brute_force, texts))
    actual = collect_spans(spark, texts, min_score=2)
    assert [[span[:3] for span in spans] for spans in actual] == expected
    assert min(Counter(span[0] for spans in expected for span in spans).values()) > 20


def test_checksums_match_python_reference(spark):
    rng = random.Random(1)
    numbers = [
        "".join(rng.choices("0123456789", k=rng.randint(1, 40))) for _ in range(500)
    ]
    text = col("text")
    result = documents(spark, list(enumerate(numbers))).select(
        text, checksums.passes_luhn(text), checksums.mod_97(concat(text, lit(" AZ")))
    )
    assert collect_multiset(result, "*") == Counter(
        (x, passes_luhn_check(x), int(f"{x}1035") % 97) for x in numbers
    )


def test_optional_recognizers_validate_checksums_and_require_context_for_weak_matches(
    spark,
):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "GB82WEST12345698765432": [("iban", "GB82WEST12345698765432")],
        "IBAN GB83WEST12345698765432": [],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005")],
        "Amex 3782 822463 10006": [],
        "3782 822463 10005": [],
        "TÉLÉPHONE : 01 99 00 12 34": [("local_phone", "01 99 00 12 34")],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143")],
        "recall (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "SSN 219-09-9999": [("us_ssn", "219-09-9999")],
        "SSN 666-09-9999": [],
        f"SSN {'far ' * 11}219-09-9999": [],
        "NIR 1 85 05 78 006 084 91": [("fr_nir", "1 85 05 78 006 084 91")],
        "NIR 1 85 05 78 006 084 92": [],
        "12345678Z, X1234567L, 12345678A": [
            ("es_dni", "12345678Z"),
            ("es_dni", "X1234567L"),
        ],
        "pedido 12345678Z": [],
        "from 2001:db8::8a2e:370:7334.": [("ipv6", "2001:db8::8a2e:370:7334")],
        "at 12:30:45:10, a::b::c:d or 00:1a:2b:3c:4d:5e": [],
        f'api_key = "{"0a1b" * 10}"': [("credential", "0a1b" * 10)],
        f"the key commit is {'0a1b' * 10}": [],
    }
    actual = zip(expected, collect_spans(spark, expected), strict=True)
    assert {
        x: [(s.kind, x[s.start : s.stop]) for s in spans] for x, spans in actual
    } == expected


def test_hint_prefilter_preserves_all_spans(spark):
    rng = random.Random(2)
    fragments = [
        *" -.:@aZ",
        "plain words ",
        "abcd",
        "0a1b" * 6,
        "01 99 00 12 34",
        "219-09-9999",
        "::",
    ]
    fragments += [
        "GB82WEST12345698765432",
        "378282246310005",
        "185057800608491",
        "X1234567L",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(3000)]
    texts += ["dead:beef::face:feed", f"{'x' * 20}1abcdefg2"]
    without_hints = [replace(recognizer, hint="") for recognizer in RECOGNIZERS]
    expected = collect_spans(spark, texts, recognizers=without_hints, min_score=0)
    assert collect_spans(spark, texts, min_score=0) == expected
    optional_kinds = {
        recognizer.kind for recognizer in RECOGNIZERS if not recognizer.mandatory
    }
    assert {span.kind for spans in expected for span in spans} >= optional_kinds


def test_context_adjusts_score_without_dropping_mandatory_spans(spark):
    texts = ["😀 192.0.2.1", "😀 Host 192.0.2.1", "192.0.2.1 is the version"]
    texts.append("host version 192.0.2.1")
    assert [span.score for (span,) in collect_spans(spark, texts)] == [
        0.6,
        0.95,
        0.25,
        0.6,
    ]


def test_long_runs_and_many_spans_take_linear_time(spark):
    n = 400_000
    texts = ["a" * n + "@", "1" * n, "1 " * n, "+1" + " " * n, "a@" + "b." * n]
    texts.append("é x@y.test" * 40_000)
    start_time = time.monotonic()
    actual = collect_spans(spark, texts)
    assert time.monotonic() - start_time < 120
    assert list(map(len, actual)) == [0, 0, 0, 0, 1, 40_000]
    assert actual[-1][-1][:3] == ("email", 399_992, 400_000)


def test_redaction_preserves_other_text_and_merges_overlapping_spans(spark):
    expected = {
        "😀 a@b.test\ufeff, 192.0.2.1é": "😀 <EMAIL>\ufeff, <IP>é",
        "192.0.2.1@192.0.2.2 end": "<EMAIL> end",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted = redact(find_personal_data(documents(spark, list(enumerate(expected)))))
    assert dict(redacted.select("text", "redacted").collect()) == expected


def test_supports_custom_recognizers(spark):
    badge = Recognizer("badge", "B[0-9]{4}", 0.2, clues="staff")
    actual = collect_spans(
        spark, ["staff B1234", "bus B1234"], recognizers=[*MANDATORY_RECOGNIZERS, badge]
    )
    assert actual == [[("badge", 6, 11, 0.55)], []]


def test_empty_tables_duplicate_rows_and_extra_columns(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    docs = documents(spark, [(1, "a@b.test"), (1, "a@b.test"), (None, None)])
    assert_extra_columns_pass_through(
        lambda df: redact(find_personal_data(df, MANDATORY_RECOGNIZERS)),
        docs,
        ["kind", "start", "value"],
    )


def test_job_matches_brute_force_without_python_workers(spark, small):
    def build_expected_entry(doc_id, text):
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        ), serialized_spans

    expected = dict(build_expected_entry(*row) for row in read_stored_texts(small))
    result = jobs.personal_data_spans(spark, small)
    rows = result.collect()
    assert sorted(row[:6] for row in rows) == sorted(expected)
    assert all(row.spans.startswith(expected[row[:6]]) for row in rows)
    assert any(row.spans != expected[row[:6]] for row in rows)
    assert "Python" not in get_physical_plan(result)
