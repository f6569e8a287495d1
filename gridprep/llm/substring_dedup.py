"""Exact deduplication of word sequences that also occur in an earlier document.

Nearly all windows in a corpus are unique, and grouping them would shuffle many times its size. The
first pass counts them in a count-min sketch. The second pass groups only the windows with an
estimated count of at least two. The sketch can only overestimate, so no duplicate is missed.

The second pass emits two kinds of candidate rows. A resolved row holds, in `settled`, the packed
positions of windows known to duplicate an earlier document in the same block. An unresolved row
holds one window and its fingerprint, and is a duplicate if another row has the same fingerprint and
a smaller `doc_id`. Even the most frequent fingerprint is unresolved in only one document per block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from gridprep.llm.arrays import (
    mix64,
    pack_ascending,
    concat_ranges,
    run_start_mask,
    unpack_ascending,
    rolling_hashes,
)
from gridprep.llm.blocks import BLOCK_BYTES, TextBlocks
from gridprep.llm.count_min import CountMin
from gridprep.llm.frames import materialize_and_release
from gridprep.llm.repeats import (
    SPANS_SCHEMA,
    remove_repeated_spans,
    spans_by_document,
    without_spans,
)
from gridprep.llm.text import Words

WINDOW_WORDS = 50
_CANDIDATE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "settled": pa.binary(),
        "content": pa.binary(),
        "doc_id": pa.int64(),
        "place": pa.int64(),
    }
)
_RESULT_SCHEMA = f"n_words long, n_removed long, spans {SPANS_SCHEMA}, kept_text string"


def _hash_windows(
    block: pa.Table, window_words: int, lanes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's `doc_id`, position and row of `lanes` independent 64-bit hashes."""
    words = Words.of(block["text"])
    has_id = block["doc_id"].is_valid().to_numpy()
    counts = np.maximum(np.diff(words.offsets) - window_words + 1, 0) * has_id
    positions = concat_ranges(words.offsets[:-1], counts)
    hashes = words.hashes()
    fingerprints = [
        rolling_hashes(mix64(hashes, lane), window_words, lane)[positions]
        for lane in range(lanes)
    ]
    return (
        np.repeat(block["doc_id"].fill_null(0).to_numpy(), counts),
        positions,
        np.stack(fingerprints, 1),
    )


def _find_local_duplicates(
    block_id: int, doc_ids: np.ndarray, positions: np.ndarray, fingerprints: np.ndarray
) -> pa.Table:
    """Resolve duplicate windows within a block, and emit the rest as unresolved candidates."""
    order = np.lexsort(fingerprints.T)
    doc_ids = doc_ids[order]
    positions = positions[order]
    fingerprints = fingerprints[order]
    is_group_start = run_start_mask(fingerprints[:, 0]) | run_start_mask(
        fingerprints[:, 1]
    )
    is_duplicate = doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
    resolved = {
        "block": block_id,
        "settled": pack_ascending(np.sort(positions[is_duplicate])),
    }
    n_unresolved = (~is_duplicate).sum()
    buffers = [None, pa.py_buffer(fingerprints[~is_duplicate].ravel())]
    content_hashes = pa.Array.from_buffers(
        pa.binary(2 * fingerprints.itemsize), n_unresolved, buffers
    )
    columns = [
        np.full(n_unresolved, block_id),
        pa.nulls(n_unresolved),
        content_hashes,
        doc_ids[~is_duplicate],
        positions[~is_duplicate],
    ]
    unresolved = pa.table(columns, schema=_CANDIDATE_SCHEMA)
    return pa.concat_tables(
        [pa.Table.from_pylist([resolved], _CANDIDATE_SCHEMA), unresolved]
    )


def _find_global_duplicates(candidates: DataFrame) -> DataFrame:
    by_content = Window.partitionBy(
        "content", when(col("content").isNull(), col("block"))
    )
    return (
        candidates.withColumn("first_id", F.min("doc_id").over(by_content))
        .where("content IS NULL OR doc_id > first_id")
        .select("block", "settled", "place")
    )


def _cut(block: pa.Table, duplicates: pa.Table, window_words: int) -> list:
    position_arrays = [np.zeros(0, np.int64)]
    if duplicates.num_rows:
        position_arrays += map(
            unpack_ascending, duplicates["settled"].drop_null().to_pylist()
        )
        position_arrays.append(duplicates["place"].drop_null().to_numpy())
    positions = np.sort(np.concatenate(position_arrays))
    words = Words.of(block["text"])
    spans = spans_by_document(positions, words.offsets, window_words)
    kept_texts = block["text"].to_pylist()
    for i, doc_spans in enumerate(spans):
        if doc_spans:
            text = kept_texts[i].encode()
            starts = (
                words.starts[slice(*words.offsets[i : i + 2])] - words.texts.offsets[i]
            )
            bounds = [0, *starts[1:].tolist(), len(text)]
            remaining = without_spans(
                text, [(bounds[start], bounds[stop]) for start, stop in doc_spans]
            )
            kept_texts[i] = (
                remaining.rstrip() if doc_spans[-1][1] == len(starts) else remaining
            ).decode()
    n_removed = [sum(stop - start for start, stop in doc_spans) for doc_spans in spans]
    return [np.diff(words.offsets), n_removed, spans, kept_texts]


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    sketch: CountMin | None = None,
) -> DataFrame:
    """Remove every sequence of `window_words` words that also occurs under a smaller `doc_id`.

    Adds `n_words`, `n_removed`, `spans` (the removed ranges, as zero-based word offsets) and
    `kept_text`. Words are compared without normalization, ignoring the whitespace between them, and
    all windows are matched against the original input. A word is removed along with its trailing
    whitespace; a text with no duplicates is returned unchanged, even if null. Repeats within one id
    are not removed, even across rows that share it. Rows with a null id are excluded from matching.

    Windows are compared by 128-bit fingerprint. `sketch` (sized for the corpus by default) and
    `block_bytes` affect performance only, never the result.
    """
    if window_words < 1 or (sketch and sketch.ceiling < 2):
        raise ValueError("a window needs a word, and the sketch must count to two")
    blocks = TextBlocks.of(docs, block_bytes)
    sketch = sketch or CountMin.for_words(blocks, ceiling=2)

    def find_candidates(block_id: int, block: pa.Table, counters: pa.Table) -> pa.Table:
        doc_ids, positions, fingerprints = _hash_windows(block, window_words, lanes=2)
        is_candidate = sketch.estimates(fingerprints[:, 0], counters) > 1
        return _find_local_duplicates(
            block_id,
            doc_ids[is_candidate],
            positions[is_candidate],
            fingerprints[is_candidate],
        )

    merged = sketch.merged(
        blocks, lambda block: _hash_windows(block, window_words, lanes=1)[2][:, 0]
    )
    counters = materialize_and_release(merged)
    schema = from_arrow_schema(_CANDIDATE_SCHEMA)
    duplicates = _find_global_duplicates(
        blocks.revisit(counters, find_candidates, schema)
    )
    return remove_repeated_spans(
        docs,
        blocks,
        duplicates,
        lambda *tables: _cut(*tables, window_words),
        _RESULT_SCHEMA,
    )
