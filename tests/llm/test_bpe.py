"""Test the merge automaton against reference BPE and the codec against the `tokenizers` library."""

import json
import os
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridprep.llm import bpe, jobs
from gridprep.llm.arrays import lengths_to_offsets
from gridprep.llm.merge_automaton import MergeAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_pass_through,
    collect_multiset,
    documents,
    generate_text,
    read_stored_texts,
)
from tests.support import create_df, collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u200b",
    ),
    *("a", "The", "aaa", "'s", "'LL", "'", "42", "٣", "...", "!"),
    *("é", "e\u0301", "\u0301", "İ", "ΟΔΟΣ"),
    *(
        "ß",
        "語",
        "한",
        "😀",
        "\x00",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = str(TOKENIZER_DIR / request.param)
    return bpe.Codec.from_file(path), Tokenizer.from_file(path)


def apply_merges_in_order(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            result[-1:] = (
                [merged]
                if result[-1:] == [left] and token == right
                else [*result[-1:], token]
            )
        word = result
    return word


@pytest.mark.parametrize("seed", range(40))
def test_automaton_applies_random_merges_in_order(seed):
    rng = random.Random(seed)
    symbols, merges = list(range(1 + seed % 3)), []
    for merged in range(len(symbols), len(symbols) + seed):
        merges.append((*(int(merged * rng.random() ** 2) for _ in "lr"), merged))
    words = [rng.choices(symbols, k=rng.randint(0, 25)) for _ in range(200)]
    flat_symbols = np.array(sum(words, []))
    offsets = lengths_to_offsets([len(word) for word in words])
    tokens, token_offsets = MergeAutomaton.compile(symbols, merges).encode(
        flat_symbols, offsets
    )
    actual = [tokens[start:stop].tolist() for start, stop in pairwise(token_offsets)]
    assert actual == [apply_merges_in_order(word, merges) for word in words]


def test_rejects_merge_referencing_later_token():
    with pytest.raises(ValueError, match="earlier tokens"):
        MergeAutomaton.compile([0], [(2, 0, 1), (0, 0, 2)])


def test_codec_matches_reference_tokenizer_on_edge_cases(both):
    codec, reference = both
    rng = random.Random(0)
    vocabulary = sorted(reference.get_vocab())
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(4000)
    ]
    texts += [
        "".join(rng.choices(vocabulary, k=3)).replace("</w>", "") for _ in range(4000)
    ]
    texts += [
        "".join(map(chr, range(start, start + 300))) for start in range(0, 0xD000, 1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 3001,
        "lo" * 50_000,
        "ab" * 1000,
        generate_text(1, 50000),
    ]
    batches = [
        pa.array(texts[start : start + 3000]) for start in range(0, len(texts), 3000)
    ]
    ids = list(codec.encode(iter(batches)))
    expected = [
        x.ids
        for x in reference.encode_batch(
            [x or "" for x in texts], add_special_tokens=False
        )
    ]
    assert pa.chunked_array(ids).to_pylist() == expected
    decoded = pa.chunked_array(codec.decode(iter(ids))).to_pylist()
    assert decoded == reference.decode_batch(expected, skip_special_tokens=False)


def test_byte_level_vocabulary_round_trips_exactly(spark):
    codec = bpe.Codec.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    texts = [*EDGE_CASE_TEXTS, "".join(TEXT_FRAGMENTS)]
    docs = documents(spark, [(None, text) for text in texts])
    actual = bpe.decode(bpe.encode(docs, codec), codec)
    assert collect_multiset(actual, "text", "decoded") == Counter(
        (text, text or "") for text in texts
    )
    packed = (
        (x.n_tokens, np.array(x.ids, "<u4").tobytes(), x.decoded)
        for x in actual.collect()
    )
    assert collect_multiset(
        bpe.round_trip(docs, codec), "n_tokens", "packed_ids", "decoded"
    ) == Counter(packed)

    partial_char_ids = (
        Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
        .encode("語")
        .ids[:1]
    )
    invalid_ids = create_df(
        spark,
        "ids array<int>",
        [(None,), ([None, -1, 64, 10**6],), (partial_char_ids,)],
    )
    assert collect_sorted_rows(bpe.decode(invalid_ids, codec), "decoded") == [
        ("",),
        ("a",),
        ("\ufffd",),
    ]
    assert bpe.encode(documents(spark, []), codec).collect() == []
    assert_extra_columns_pass_through(lambda df: bpe.encode(df, codec), docs, ["col"])


@pytest.mark.parametrize(
    "change", [{"decoder": {"type": "Fuse"}}, {"pre_tokenizer": None}]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(
        (TOKENIZER_DIR / bpe.DEFAULT_VOCABULARY).read_text(encoding="utf-8")
    )
    (tmp_path / "changed.json").write_text(json.dumps(config | change))
    with pytest.raises(ValueError, match="not supported"):
        bpe.Codec.from_file(str(tmp_path / "changed.json"))


def test_job_digests_match_reference_tokenizer(spark, tiny):
    reference = Tokenizer.from_file(bpe.default_vocabulary_path())
    expected = Counter()
    for doc_id, text in read_stored_texts(tiny):
        ids = reference.encode(text, add_special_tokens=False).ids
        packed = np.array(ids, "<u4")
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected[
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        ] += 1
    assert collect_multiset(jobs.token_round_trip(spark, tiny), "*") == expected
