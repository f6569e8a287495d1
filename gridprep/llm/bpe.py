"""Byte-level BPE encoding and decoding with a compiled automaton.

The vocabulary is a `tokenizers` JSON file. The library's normalizer and pre-tokenizer are used as
configured in the file, but its BPE implementation is not. Each task caches results per *chunk* of
text (roughly a word with its leading space), so repeated chunks are split and encoded only once.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct
from tokenizers import Tokenizer

from gridprep.llm.arrays import lengths_to_offsets, slice_by_weight
from gridprep.llm.frames import with_struct_fields
from gridprep.llm.merge_automaton import MergeAutomaton
from gridprep.llm.text import Texts, rebatch_by_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_BATCH_BYTES = 2 << 20
_BATCH_TOKENS = 1 << 18
_CACHE_BYTES = 24 << 20
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
}
# Added tokens pass through the automaton as single-symbol words, starting at this code point.
_FIRST_ADDED_CODE = 0x200
_PROBE_CHUNKS = ["It's", "  1,5", "\n\nÉté", " (a", " b)", " "]


def default_vocabulary_path() -> str:
    """Return the path of the word-level vocabulary in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = (config["decoder"] or {"type": None})["type"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a vocabulary that lacks a byte": not all(
            char in model["vocab"] for char in _CHAR_TO_BYTE
        ),
        f"the decoder {decoder}": decoder not in (None, "ByteLevel"),
        "inexact added tokens": any(
            token[x] for token in config["added_tokens"] for x in flags
        ),
        **{
            x: model.get(x)
            for x in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
    }
    if violations := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"not supported: {', '.join(violations)}")


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace that follows printable ASCII or a two-byte letter.

    No word spans such a boundary. Return the chunks and each text's offset into them.
    """
    buffer = Texts.of(texts)
    data = buffer.data
    is_boundary = np.zeros(len(buffer.data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= data[:-1] >= 0xC3
    is_boundary[:-1] &= buffer.is_space()
    is_boundary[buffer.offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return Texts(data, chunk_offsets).to_arrow(), np.searchsorted(
        chunk_offsets, buffer.offsets
    )


@dataclass(frozen=True)
class Codec:
    """A compiled vocabulary. `symbol_ids` has rows for non-final and word-final characters."""

    automaton: MergeAutomaton
    symbol_ids: np.ndarray
    splitter: Tokenizer
    added: dict[str, str]
    labels: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> "Codec":
        """Compile a vocabulary file. The file only needs to exist on the driver."""
        config = json.loads(
            Path(path or default_vocabulary_path()).read_text(encoding="utf-8")
        )
        _validate_tokenizer_config(config)
        model = config["model"]
        added_tokens = {x["content"]: x["id"] for x in config["added_tokens"]}
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        symbol_ids = np.full((2, _FIRST_ADDED_CODE + len(added_tokens)), -1)
        symbol_ids[:, _FIRST_ADDED_CODE:] = list(added_tokens.values())
        for char in _CHAR_TO_BYTE:
            symbol_ids[:, ord(char)] = vocab[char], vocab[char + suffix]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        to_bytes = (
            (lambda x: bytes(map(_CHAR_TO_BYTE.get, x)))
            if config["decoder"]
            else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        empty_vocab_config = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        codec = cls(
            MergeAutomaton.compile(
                np.unique(symbol_ids[symbol_ids >= 0]).tolist(), merges
            ),
            symbol_ids,
            Tokenizer.from_str(json.dumps(config | empty_vocab_config)),
            {
                token: chr(code)
                for code, token in enumerate(added_tokens, _FIRST_ADDED_CODE)
            },
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()),
            b"" if config["decoder"] else b" ",
        )
        text_words, *words_by_chunk = codec._words(
            ["".join(_PROBE_CHUNKS), *_PROBE_CHUNKS]
        )
        if text_words != sum(words_by_chunk, []) or not set("".join(text_words)) <= set(
            _CHAR_TO_BYTE
        ):
            raise ValueError(
                "not supported: a splitter that is not byte-level or spans spaces"
            )
        return codec

    def _words(self, chunks: list[str]) -> list[list[str]]:
        normalizer = self.splitter.normalizer
        pre_tokenizer = self.splitter.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        pre_tokenize = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda text: [(text, None)]
        )
        longest_first = sorted(self.added, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def split_words(part: str) -> list[str]:
            if part in self.added:
                return [self.added[part]]
            return [word for word, _ in pre_tokenize(normalize(part))]

        return [
            [
                word
                for part in added_token_pattern.split(chunk)
                for word in split_words(part)
            ]
            for chunk in chunks
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words_by_chunk = self._words(
            [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        )
        words = [word for chunk_words in words_by_chunk for word in chunk_words]
        word_offsets = lengths_to_offsets([len(word) for word in words])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.symbol_ids[0, code_points]
        last_char_indices = word_offsets[1:] - 1
        symbols[last_char_indices] = self.symbol_ids[1, code_points[last_char_indices]]
        tokens, token_offsets = self.automaton.encode(symbols, word_offsets)
        token_offsets = token_offsets[
            lengths_to_offsets([len(chunk_words) for chunk_words in words_by_chunk])
        ]
        return pa.ListArray.from_arrays(token_offsets, tokens.astype(np.int32))

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Encode each text as a list of token IDs."""
        cached_chunks = pa.array([], pa.large_binary())
        cached_ids = pa.array([], pa.list_(pa.int32()))
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            if cached_chunks.nbytes + cached_ids.nbytes > _CACHE_BYTES:
                cached_chunks = cached_chunks[:0]
                cached_ids = cached_ids[:0]
            chunks, text_offsets = _split_into_chunks(texts)
            dict_encoded = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
            new_ids = self._encode_chunks(dict_encoded.dictionary[len(cached_chunks) :])
            cached_ids = pa.concat_arrays([cached_ids, new_ids])
            ids = cached_ids.take(dict_encoded.indices[len(cached_chunks) :])
            cached_chunks = dict_encoded.dictionary
            yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Decode each list of token IDs into a string by joining the tokens' labels."""
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for row_slice in slice_by_weight(lengths, _BATCH_TOKENS):
                ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                labels = self.labels.take(
                    pa.array(ids, mask=(ids < 0) | (ids >= len(self.labels)))
                )
                offsets = lengths_to_offsets(np.asarray(labels.is_valid()))[
                    lengths_to_offsets(lengths[row_slice])
                ]
                label_lists = pa.ListArray.from_arrays(offsets, labels.drop_null())
                text_bytes = pc.binary_join(label_lists, self.separator)
                try:
                    texts = text_bytes.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array(
                        [
                            text.decode(errors="replace")
                            for text in text_bytes.to_pylist()
                        ]
                    )
                yield texts


def encode(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize `text`, adding the `ids` and `n_tokens` columns. Null text produces no tokens.

    No special tokens are inserted, and there is no truncation or padding. An added token that
    appears literally in the text is encoded as its own ID.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec.encode(batches)

    encoded_df = with_struct_fields(
        docs_df, struct(encode_udf(col("text").cast("string")).alias("ids"))
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode `ids`, including added tokens, into a `decoded` text column.

    If the vocabulary has no decoder, token labels are joined with spaces. Null and unknown IDs are
    skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec.decode(batches)

    return with_struct_fields(df, struct(decode_udf("ids").alias("decoded")))


def round_trip(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode in one Python worker, adding `n_tokens`, `packed_ids` and `decoded`.

    IDs are packed as little-endian unsigned 32-bit integers, the format training loaders expect.
    """

    @arrow_udf("n_tokens long, packed_ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in codec.encode(batches):
            offsets = ids.offsets.to_numpy().astype(np.int64)
            packed = Texts(
                ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
            )
            decoded = pa.concat_arrays(codec.decode([ids]))
            columns = [np.diff(offsets), packed.to_arrow().cast(pa.binary()), decoded]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "packed_ids", "decoded"]
            )

    return with_struct_fields(docs_df, round_trip_udf(col("text").cast("string")))
