"""Tests for TF-IDF cosine licence matching and directory inheritance. File trees are synthetic."""

import math
import random
from collections import Counter
from hashlib import sha256
from importlib.metadata import distribution
from textwrap import fill, indent

import pytest

from gridprep.llm import jobs
from gridprep.llm.license_templates import FULL_TEXTS, ALL_RIGHTS_RESERVED, TEMPLATES
from gridprep.llm.licenses import match_templates, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_pass_through,
    collect_multiset,
    generate_text,
)
from tests.support import create_df

MIT, APACHE, GPL = (TEMPLATES[name][-1] for name in ("MIT", "Apache-2.0", "GPL-3.0"))


def files(spark, rows):
    return create_df(spark, "path string, text string", rows)


def test_similarities_match_dense_cosine_reference(cluster_like):
    rng, terms = random.Random(0), list("abcdefghij")
    templates = {"one": ["a b c d d"], "two": ["c d e f g"]}
    lengths = [rng.randint(1, 7) for _ in range(300)]
    texts = [" ".join(rng.choices(terms, range(10, 0, -1), k=n)) for n in lengths]
    doc_freq = Counter(
        x for text in [*texts, *sum(templates.values(), [])] for x in set(text.split())
    )
    idf = {term: math.log(303 / doc_freq[term]) for term in "abcdefg"}
    idf |= dict.fromkeys("hij", sum(idf.values()) / 7)

    def cosine(*pair):
        counts = [[text.count(term) for term in terms] for text in pair]
        left, right = (
            [n and (1 + math.log(n)) * idf[x] for x, n in zip(terms, term_freqs)]
            for term_freqs in counts
        )
        return (
            sum(a * b for a, b in zip(left, right))
            / math.hypot(*left)
            / math.hypot(*right)
        )

    expected = {}
    for text in texts:
        similarity, name = max(
            (cosine(text, variants[0]), x) for x, variants in templates.items()
        )
        if similarity >= 0.7:
            expected[sha256(text.encode()).hexdigest(), name] = similarity
    matches = match_templates(
        files(cluster_like, [(None, text) for text in texts]), templates
    )
    assert len(expected) > 20
    assert {row[:2]: row.similarity for row in matches.collect()} == pytest.approx(
        expected
    )


def test_detects_notices_anywhere_in_file(spark):
    expected = {
        variant: name for name, variants in TEMPLATES.items() for variant in variants
    }
    expected |= {
        f"import os\n{indent(fill(GPL, 40), '# ')}\n{generate_text(1, 900)}": "GPL-3.0",
        f"(c) Someone. All rights reserved.\n\n{fill(MIT, 30)}\n\n{generate_text(2, 900)}": "MIT",
        f"{generate_text(3, 30000)}\nLICENSED under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "We sat under the tree.\nShe lost her license.\nIt is version 2.0 of the work.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    result = scan_licenses(files(spark, [("a.txt", text) for text in expected]))
    assert collect_multiset(result, "text", "license") == Counter(expected.items())


def test_detects_declared_licenses_of_installed_packages(spark):
    declared = {
        "pytest": "MIT",
        "duckdb": "MIT",
        "pyarrow": "Apache-2.0",
        "numpy": "BSD-3-Clause",
    }
    declared |= {
        "pandas": "BSD-3-Clause",
        "zstandard": "BSD-3-Clause",
        "pygments": "BSD-2-Clause",
    }

    def read_license(package):
        metadata_files = (
            x for x in distribution(package).files if x.parts[0].endswith(".dist-info")
        )
        return next(
            x for x in metadata_files if x.name.startswith("LICENSE")
        ).read_text()

    result = scan_licenses(
        files(spark, [(f"{x}/LICENSE", read_license(x)) for x in declared])
    )
    assert {row.path.split("/")[0]: row.license for row in result.collect()} == declared


def test_license_without_template_is_unknown_despite_similar_versions(spark):
    excluded = ["MPL-1.1", "GPL-1.0", "LGPL-2.0", "GFDL-1.2"]
    templates = {
        name: variants for name, variants in TEMPLATES.items() if name not in excluded
    }
    texts = [*map(FULL_TEXTS.get, excluded), GPL.replace("version 3", "version 1")]
    texts += [
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 3.0.",
    ]
    rows = [
        ("LICENSE", MIT),
        *((f"{i}/COPYING", x) for i, x in enumerate(texts)),
        ("0/a.c", ""),
    ]
    result = scan_licenses(files(spark, rows), templates)
    assert collect_multiset(result.where("license IS NOT NULL"), "path", "license") == {
        ("LICENSE", "MIT"): 1
    }
    assert collect_multiset(result.where("length(text) > 9000"), "origin") == {
        ("unknown",): len(excluded)
    }


def test_spdx_tags_are_used_verbatim(spark):
    expected = {
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        f"/* SPDX-License-Identifier: GPL-2.0-only */\n{APACHE}": "GPL-2.0-only",
        "x\n# SPDX-License-Identifier: (Apache-2.0 OR Zlib)\r\n": "(Apache-2.0 OR Zlib)",
        "Write SPDX-License-Identifier: and then an id.": None,
    }
    result = scan_licenses(files(spark, [("a.c", text) for text in expected]))
    assert collect_multiset(result, "text", "license") == Counter(expected.items())


def test_inherits_from_nearest_license_file(cluster_like):
    expected_by_file = {
        ("LICENSE", MIT): ("MIT", "own", "LICENSE"),
        ("main.py", "x"): ("MIT", "inherited", "LICENSE"),
        ("a/b/c/deep.py", None): ("MIT", "inherited", "LICENSE"),
        ("lib/COPYING.txt", GPL): ("GPL-3.0", "own", "lib/COPYING.txt"),
        ("lib/LICENSE-APACHE", APACHE): ("Apache-2.0", "own", "lib/LICENSE-APACHE"),
        ("/lib//x/y.py", ""): ("GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("lib/x/own.py", APACHE): ("Apache-2.0", "own", "lib/x/own.py"),
        ("library/license.py", "x"): ("MIT", "inherited", "LICENSE"),
        ("vendor/Licence.md", "Ask us first."): (
            None,
            "inherited",
            "vendor/Licence.md",
        ),
        ("vendor/z.py", "x"): (None, "inherited", "vendor/Licence.md"),
        (None, "x"): (None, "none", None),
        (None, GPL): ("GPL-3.0", "own", None),
    }
    result = scan_licenses(files(cluster_like, [*expected_by_file] * 2))
    columns = ("path", "text", "license", "origin", "license_path")
    assert collect_multiset(result, *columns) == {
        (*file, *expected): 2 for file, expected in expected_by_file.items()
    }


def test_empty_tables_and_extra_columns(spark):
    assert scan_licenses(files(spark, [])).collect() == []
    files_df = files(spark, [("a/LICENSE", MIT), ("a/b", "x"), ("c", "x")])
    assert_extra_columns_pass_through(
        scan_licenses, files_df, ["folder", "digest", "file", "_salt"]
    )


def test_corpus_licenses_match_last_line_notices(spark, small):
    license_by_marker = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_marker["rights reserved"] = ALL_RIGHTS_RESERVED
    docs = jobs.read_table(spark, small, "documents").selectExpr(
        "string(doc_id) AS path", "text"
    )
    for row in scan_licenses(docs).collect():
        last_line = row.text.split("\n")[-1]
        declared = [
            name
            for marker, name in license_by_marker.items()
            if marker in last_line and not last_line.isupper()
        ]
        assert row.license == next(iter(declared), None)
