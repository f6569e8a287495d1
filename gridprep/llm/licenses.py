"""Detect each file's license from its own text or from a license file in an enclosing folder.

A license can appear anywhere in a file, so the whole text and each section, comment block,
paragraph and line is treated as a *segment*. Segments and templates are represented as sparse
TF-IDF vectors and joined on term to compute cosine similarity. A segment can only meet the
threshold if it contains one of a template's *key terms*, so most ordinary text is filtered out
before the join.

Licenses in the same family differ by only a few words, which barely affects cosine similarity. A
segment must therefore also contain the template's *markers* (version and variant) and score
clearly higher against it than against any other license. Otherwise the license is reported as
unknown rather than guessed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    lit,
    log,
    lower,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from gridprep.functions.arrays import typed_literal
from gridprep.llm.frames import (
    create_local_dataframe,
    unique_column_name,
    with_struct_fields,
)
from gridprep.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, FullText
from gridprep.operators.axes import collect_bounded
from gridprep.operators.skew import hash_salt, salted_join
from gridprep.workspace import materialize

MIN_SIMILARITY = 0.7
# Short licenses are edited to name the copyright holder, while long ones are copied verbatim.
SHORT_TEXT_SIMILARITY = 0.85
LONG_TEXT_SIMILARITY = 0.93
LONG_TEXT_CHARS = 5000
# A text this similar to any full license is treated as license terms, even if unrecognized.
TERMS_SIMILARITY = 0.45
SIMILARITY_MARGIN = 0.005
OPENING_CHARS = 300
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?\z"
)
_SPDX_TAG_PATTERN = (
    r"(?m)^[^\p{L}\n]*+SPDX-License-Identifier:[ \t]*+"
    r"(\(*+\w[\w.+)-]*+(?: ++(?:AND|OR|WITH) ++[\w.+()-]++)*+)"
)
_TERM_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
# Matches the number after `version` or `v`, a number such as 4.0, or a GPL variant name.
_VERSION_MARKER_PATTERN = (
    r"(?:version\W*|v\.? ?|(?<![0-9.])(?=[0-9]\.[0-9])|\b(?=[a-z]{6,7}\W+general))"
    r"([0-9]+(?:\.[1-9][0-9]*)?|affero|lesser|library)"
)
_SECTION_BREAK_PATTERN = (
    r"(?im)^\W{0,4}(?:[-=_]{4}|[ \t]*+copyright (?:\(c\)|©|[0-9])).*$"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#/*;%-]*\n"
_CODE_LINE_PATTERN = r"(?m)^(?![ \t]*[#/*;%-]).*$"
_SEGMENT_COLUMNS = ["digest", "segment", "is_whole", "is_opening", "marks", "lead"]
_REQUIREMENTS_SCHEMA = "template int, license string, is_full boolean, least double, required array<string>"
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-8
_N_SALTS = 256


def _extract_terms_sql(text_expr: str) -> str:
    return f"regexp_extract_all(lower({text_expr}), r'{_TERM_PATTERN}', 0)"


def _term_predicate_sql(terms: Iterable[str]) -> str:
    """Build a SQL lambda that tests membership in `terms`.

    Terms are non-empty and contain only letters, digits and dots, so no escaping is needed.
    """
    return "term -> term IN ('{}')".format("', '".join(sorted(terms)))


def _segments(text: Column) -> Column:
    """Split text into segments and deduplicate them, keeping the first occurrence.

    Segments that can contain a full license come first.
    """
    coarse_splits = (
        split(text, pattern) for pattern in (_SECTION_BREAK_PATTERN, _CODE_LINE_PATTERN)
    )
    fine_splits = (split(text, pattern) for pattern in (_PARAGRAPH_BREAK_PATTERN, "\n"))
    return array_distinct(concat(*coarse_splits, array(text), *fine_splits))


def _extract_required_markers(template_text: str) -> list[str]:
    """Return the markers up to and including the first version; later ones cite other licenses."""
    markers = re.findall(_VERSION_MARKER_PATTERN, template_text.lower())
    return markers[
        : next((i + 1 for i, marker in enumerate(markers) if marker[0].isdigit()), 0)
    ]


def _compute_idf(
    files: DataFrame, template_term_counts: list[Counter]
) -> tuple[dict[str, float], float]:
    """Compute the IDF of each template term over all files and templates.

    Also return the mean IDF, used as the default for all other terms.
    """
    doc_freq = Counter(
        term for term_counts in template_term_counts for term in term_counts
    )
    terms_expr = f"explode(array_distinct(filter({_extract_terms_sql('text')}, {_term_predicate_sql(doc_freq)})))"
    doc_freq.update(
        dict(collect_bounded(files.selectExpr(terms_expr).groupBy("col").count()))
    )
    n_texts = files.count() + len(template_term_counts)
    idf = {term: math.log((n_texts + 1) / count) for term, count in doc_freq.items()}
    return idf, sum(idf.values()) / max(len(idf), 1)


def _unit_vector(term_counts: Counter, idf: dict[str, float]) -> dict[str, float]:
    tfidf = {
        term: (1 + math.log(count)) * idf[term] for term, count in term_counts.items()
    }
    norm = math.hypot(*tfidf.values())
    return {term: weight / norm for term, weight in tfidf.items()}


class _Template(NamedTuple):
    """A template's unit TF-IDF `vector`, similarity threshold (`least`) and `required` markers."""

    license: str
    is_full: bool
    least: float
    required: list[str]
    vector: dict[str, float]

    @classmethod
    def of(
        cls, license_id: str, text: str, vector: dict[str, float], threshold: float
    ) -> "_Template":
        if is_full := isinstance(text, FullText):
            is_long = len(text) > LONG_TEXT_CHARS
            threshold = max(
                threshold, LONG_TEXT_SIMILARITY if is_long else SHORT_TEXT_SIMILARITY
            )
        return cls(
            license_id, is_full, threshold, _extract_required_markers(text), vector
        )

    def reaches(self) -> dict[str, float]:
        """Return each term's contribution to the similarity upper bound, in ascending order.

        A contribution is `(weight / threshold) ** 2`. A segment can only match if the
        contributions of its terms sum to at least 1.
        """
        terms_by_weight = sorted(self.vector, key=self.vector.get)
        return {term: (self.vector[term] / self.least) ** 2 for term in terms_by_weight}

    def key_terms(self) -> list[str]:
        """Return all terms except the lowest-weighted, which together cannot meet the threshold."""
        contributions = self.reaches()
        running_totals = zip(
            contributions, accumulate(contributions.values()), strict=True
        )
        return [
            term
            for term, total in running_totals
            if total > _THRESHOLD_TOLERANCE_FACTOR
        ]


def _extract_candidate_segments(
    files: DataFrame, templates: list[_Template]
) -> DataFrame:
    """Split distinct texts into segments and keep those that contain a key term.

    `piece` is the segment text and `marks` lists its markers. `lead` is the first marker in the
    segment, or in the text's opening if the segment starts there.
    """
    is_key_term = _term_predicate_sql(
        {term for template in templates for term in template.key_terms()}
    )
    required_markers = sorted(
        {marker for template in templates for marker in template.required}
    )
    is_opening = f"contains(opening, left(piece, {OPENING_CHARS}))"
    first_marker = regexp_extract(
        expr(f"lower(if({is_opening}, opening, piece))"), _VERSION_MARKER_PATTERN, 1
    )
    all_markers = regexp_extract_all(lower("piece"), lit(_VERSION_MARKER_PATTERN))
    texts = (
        files.filter(f"exists({_extract_terms_sql('text')}, {is_key_term})")
        .select("text")
        .distinct()
    )
    segments = texts.select(
        sha2("text", 256).alias("digest"),
        expr(f"left(text, {2 * OPENING_CHARS}) AS opening"),
        octet_length("text").alias("size"),
        _segments(col("text")).alias("pieces"),
    ).select(
        "digest", "opening", "size", posexplode("pieces").alias("segment", "piece")
    )
    return segments.filter(
        f"exists({_extract_terms_sql('piece')}, {is_key_term})"
    ).select(
        *("digest", "segment", "piece"),
        expr("octet_length(piece) = size AS is_whole"),
        expr(is_opening).alias("is_opening"),
        first_marker.alias("lead"),
        array_intersect(
            typed_literal(required_markers, "array<string>"), all_markers
        ).alias("marks"),
    )


def _compute_cosine_similarities(
    segments: DataFrame,
    templates: list[_Template],
    idf: dict[str, float],
    default_idf: float,
) -> DataFrame:
    """Compute the cosine `similarity` of segments and templates that share a term.

    Each output row also includes the template's match requirements.
    """
    spark, max_contributions = segments.sparkSession, Counter()
    for template in templates:
        max_contributions |= Counter(template.reaches())
    index_rows = (
        (i, *entry) for i, t in enumerate(templates) for entry in t.vector.items()
    )
    inverted_index = create_local_dataframe(
        spark, index_rows, "template int, term string, theirs double"
    )
    term_rows = (
        (term, weight, max_contributions[term]) for term, weight in idf.items()
    )
    term_stats = create_local_dataframe(
        spark, term_rows, "term string, idf double, reach double"
    )
    requirements = create_local_dataframe(
        spark, ((i, *t[:-1]) for i, t in enumerate(templates)), _REQUIREMENTS_SCHEMA
    )

    weight = (1 + log("count")) * coalesce("idf", lit(default_idf))
    segment_window = Window.partitionBy("digest", "segment")
    normalized_weight = (
        weight / sqrt(F.sum(weight * weight).over(segment_window))
    ).alias("ours")
    return (
        segments.repartition("digest", "segment")
        .selectExpr(
            *_SEGMENT_COLUMNS, f"explode({_extract_terms_sql('piece')}) AS term"
        )
        .groupBy(*_SEGMENT_COLUMNS, "term")
        .count()
        .join(broadcast(term_stats), "term", "left")
        .select(
            *_SEGMENT_COLUMNS,
            "term",
            normalized_weight,
            F.sum("reach").over(segment_window).alias("reach"),
        )
        .filter(col("reach") > _THRESHOLD_TOLERANCE_FACTOR)
        .join(broadcast(inverted_index), "term")
        .groupBy(*_SEGMENT_COLUMNS, "template")
        .agg(expr("round(sum(ours * theirs), 9) AS similarity"))
        .join(broadcast(requirements), "template")
    )


def _resolve_licenses(similarities: DataFrame) -> DataFrame:
    """Select one `license` (or null) per text from the similarities and template requirements."""
    candidate = """if(size(array_except(required, marks)) = 0
                AND (lead NOT RLIKE '[a-z]' OR array_contains(required, lead)),
                struct(-similarity AS cost, license, similarity, least), NULL)"""
    runner_up_similarity = (
        "get(filter(fits, fit -> fit.license != best.license), 0).similarity"
    )
    is_match = f"best.similarity >= greatest(best.least, {runner_up_similarity} + {SIMILARITY_MARGIN})"
    return (
        similarities.groupBy(*_SEGMENT_COLUMNS, "is_full")
        .agg(
            expr(f"sort_array(collect_list({candidate})) AS fits"),
            expr("bool_or(similarity >= least) AS is_close"),
            expr(
                f"is_whole AND is_full AND max(similarity) >= {TERMS_SIMILARITY} AS is_terms"
            ),
        )
        .filter("is_close OR is_terms")
        .withColumn("best", expr("get(fits, 0)"))
        .withColumns(
            {
                "is_match": expr(is_match),
                "grants": col("best.license") != ALL_RIGHTS_RESERVED,
            }
        )
        .groupBy("digest")
        .agg(
            expr(f"""coalesce(
                    min_by(best, segment) FILTER (WHERE is_match AND is_full),
                    if(bool_or(is_terms),
                       min(best) FILTER (WHERE is_match AND is_opening AND grants),
                       min_by(best, (NOT grants, best)) FILTER (WHERE is_match))
                ) AS best"""),
            expr("bool_or(is_match AND is_full) IS TRUE AS in_full"),
        )
        .select("digest", "best.license", "best.similarity", "in_full")
    )


def match_templates(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Match each distinct `text` against the license templates.

    Return the SHA-256 `digest`, `license` and `similarity` of each text that declares a license.

    The first `FullText` match takes precedence and sets `in_full`. Otherwise the most similar
    notice is used, with any license preferred over "all rights reserved". License terms may cite
    other licenses, so in those texts only a notice at the very start counts. `license` is null if
    a text resembles a license but has no unambiguous match.
    """
    template_texts = [
        (license_id, text) for license_id, texts in templates.items() for text in texts
    ]
    template_term_counts = [
        Counter(re.findall(_TERM_PATTERN, text.lower())) for _, text in template_texts
    ]
    idf, default_idf = _compute_idf(files, template_term_counts)
    compiled = [
        _Template.of(license_id, text, _unit_vector(term_counts, idf), min_similarity)
        for (license_id, text), term_counts in zip(
            template_texts, template_term_counts, strict=True
        )
    ]
    return _resolve_licenses(
        _compute_cosine_similarities(
            _extract_candidate_segments(files, compiled), compiled, idf, default_idf
        )
    )


def _salt(*columns: str) -> Column:
    return hash_salt(*columns, n_salts=_N_SALTS)


def _nearest_license_files(folders: DataFrame, license_files: DataFrame) -> DataFrame:
    """Return the nearest license file, as `inherited`, for each `folder` with one in or above it."""
    sort_key = struct(
        isnull("license"), -col("similarity"), "path", "license", "similarity"
    )
    best_per_folder = license_files.groupBy("folder").agg(F.min(sort_key))
    folder_licenses = materialize(best_per_folder.toDF("above", "found"))
    path_prefixes = transform(
        sequence(lit(0), size("folder")), lambda n: F.slice("folder", 1, n)
    )
    ancestors = folders.select(
        "folder", posexplode(path_prefixes).alias("depth", "above")
    )
    candidates_by_folder = salted_join(
        ancestors, folder_licenses, ["above"], _salt("folder")
    ).groupBy("folder")
    return materialize(
        candidates_by_folder.agg(max_by("found", "depth").alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `license`, `similarity`, `origin` and `license_path` to files with a `path` and a `text`.

    `origin` is one of:

    - `own`: `match_templates` identifies a license in the text, or the text has an SPDX tag. Tags
      are used verbatim and take precedence over everything except a full-text match.
    - `unknown`: the text resembles a license that `match_templates` cannot identify.
    - `inherited`: the text declares no license, but its folder or an ancestor has a license file.
    - `none`: no license was found, and the other added columns are null.

    Files inherit from the nearest folder with a license file. Within that folder the best match is
    used, with ties broken by path. An unrecognized license file, even one with null text, still
    overrides those in ancestor folders. Paths are split on `/`, ignoring empty components. A file
    without a path inherits nothing.
    """
    matches = materialize(match_templates(files, templates, min_similarity))
    folder = array_remove(split(regexp_replace("path", r"[^/]+\z", ""), "/"), "")
    file_key = struct(col("path").alias("path"), sha2("text", 256).alias("digest"))
    spdx_tag = when(
        col("text").contains("SPDX-"), regexp_extract("text", _SPDX_TAG_PATTERN, 1)
    )
    file_metadata = materialize(
        files.select(inline(array(file_key)), spdx_tag.alias("tag")).distinct()
    )
    file_metadata = file_metadata.withColumn("folder", folder)

    def with_declared_license(df: DataFrame) -> DataFrame:
        flagged_matches = matches.withColumn("states", lit(True))
        use_tag = "tag != '' AND in_full IS NOT TRUE"
        return salted_join(
            df, flagged_matches, ["digest"], _salt("path"), "left"
        ).selectExpr(
            *df.columns,
            f"if({use_tag}, tag, license) AS license",
            f"if({use_tag}, 1D, similarity) AS similarity",
            "(tag != '' OR states) IS TRUE AS is_own",
        )

    folders = file_metadata.select("folder").dropna().distinct()
    license_files = with_declared_license(
        file_metadata.filter(col("path").rlike(LICENSE_FILE_PATTERN))
    )
    nearest_licenses = _nearest_license_files(folders, license_files)
    is_own = col("is_own")
    inherited = col("inherited")

    def resolve_field(name: str) -> Column:
        return when(is_own, col(name)).otherwise(inherited[name])

    declared_origin = when(is_own, expr("nvl2(license, 'own', 'unknown')"))
    origin = declared_origin.when(inherited.isNull(), "none").otherwise("inherited")
    license_info = struct(
        resolve_field("license").alias("license"),
        resolve_field("similarity").alias("similarity"),
        origin.alias("origin"),
        resolve_field("path").alias("license_path"),
    )
    key_col = unique_column_name()
    info_col = unique_column_name()
    candidates = salted_join(
        with_declared_license(file_metadata),
        nearest_licenses,
        ["folder"],
        _salt("path", "digest"),
        "left",
    )
    resolved_licenses = candidates.select(
        struct("path", "digest").alias(key_col), license_info.alias(info_col)
    )
    joined = files.withColumn(key_col, file_key).join(
        resolved_licenses, key_col, "left"
    )
    return with_struct_fields(joined, col(info_col)).drop(key_col, info_col)
