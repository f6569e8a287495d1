"""Score documents with a hidden Markov language model trained on the corpus.

Each word that occurs at least `MIN_SYMBOL_COUNT` times in training gets its own symbol and emission
probabilities. All other words map to a shared *rare* symbol, whose probability is split among them
in proportion to their smoothed counts.

The model grows with the vocabulary, so it is stored as a distributed table of expected counts and
never collected. Texts are grouped into *blocks* and dictionary-encoded against each block's own
vocabulary. In each Baum-Welch iteration, a block reads the counts for only those words and
contributes its expected counts to the next iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from gridprep.llm.arrays import mix64, lengths_to_offsets, pack, slice_by_weight, unpack
from gridprep.llm.frames import ddl_to_arrow_schema, materialize_and_release
from gridprep.llm.hidden_markov import HiddenMarkovModel
from gridprep.llm.key_sums import KeySumAggregator
from gridprep.llm.text import Texts, Words, byte_lengths, rebatch_by_bytes
from gridprep.workspace import short_lived_folder

N_STATES = 8
N_ITERATIONS = 6
MIN_SYMBOL_COUNT = 5
BLOCK_BYTES = 24 << 20
_EOS_TOKEN = b""
_TEXT_BYTES = 2 << 20
_COMMON_FIELDS = (
    "held_out boolean, doc_ids array<long>, lengths binary, n_keys long, keys binary"
)
_TOKENIZED_SCHEMA = f"{_COMMON_FIELDS}, slots binary"
_ENCODED_SCHEMA = (
    f"block long, {_COMMON_FIELDS}, symbols binary, counts binary,"
    " n_known array<long>, base_score array<double>, rare_score array<double>"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text's words followed by `_EOS_TOKEN`, and the token count per text."""
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.insert(words.stops - words.starts, words.offsets[1:], len(_EOS_TOKEN))
    tokens = Texts(
        words.texts.data[~words.texts.is_space()], lengths_to_offsets(lengths)
    )
    return tokens.to_arrow(), np.diff(words.offsets) + 1


def _tokenize_block(docs: pa.Table) -> dict:
    """Tokenize a block into its vocabulary (`keys`) and each token's index into it (`slots`)."""
    tokenized_batches = map(
        _tokenize_texts, rebatch_by_bytes(docs["text"].chunks, _TEXT_BYTES)
    )
    tokens, lengths = zip(*tokenized_batches, strict=True)
    encoded = pa.chunked_array(tokens).dictionary_encode().combine_chunks()
    return {
        "held_out": docs["held_out"][0].as_py(),
        "doc_ids": docs["doc_id"].to_pylist(),
        "lengths": pack(np.concatenate(lengths)),
        "n_keys": len(encoded.dictionary),
        "keys": Texts.of(encoded.dictionary).packed(),
        "slots": pack(encoded.indices.to_numpy()),
    }


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Group rows into blocks of about `block_bytes`, keeping training and held-out rows apart."""
    buffers = {False: [], True: []}
    for batch in batches:
        for row_slice in slice_by_weight(
            byte_lengths(batch["text"]), min(_TEXT_BYTES, block_bytes)
        ):
            for held_out, buffer in buffers.items():
                buffer.append(
                    batch[row_slice].filter(
                        pc.equal(batch[row_slice]["held_out"], held_out)
                    )
                )
                if sum(docs.nbytes for docs in buffer if len(docs)) >= block_bytes:
                    yield pa.Table.from_batches(buffer)
                    buffer.clear()
    yield from (
        pa.Table.from_batches(buffer)
        for buffer in buffers.values()
        if any(map(len, buffer))
    )


@dataclass(frozen=True)
class Estimator:
    """Global vocabulary statistics needed by each block, such as the total smoothed count `mass`.

    A block's count matrix has one row per key. The first `n_states + 3` keys are reserved for the
    emission totals, the initial states, the transitions from each state, and the rare symbol.
    Reserved keys contain a space, so they cannot collide with words.
    """

    n_states: int
    n_tokens: int
    n_symbols: int
    mass: float
    rare_mass: float

    @classmethod
    def of(cls, word_counts: DataFrame, n_states: int) -> Estimator:
        def summarize_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for page in (page for batch in batches for page in batch["payload"]):
                counts = np.frombuffer(page.as_buffer()).astype(np.int64)
                seen = counts[counts > 0]
                frequent = counts[counts >= MIN_SYMBOL_COUNT]
                stats = {
                    "tokens": seen.sum(),
                    "words": len(seen),
                    "own": frequent.sum(),
                    "n": len(frequent),
                }
                yield pa.RecordBatch.from_pylist([stats])

        partial_stats = word_counts.mapInArrow(
            summarize_counts, "tokens long, words long, own long, n long"
        )
        n_tokens, n_words, n_frequent_tokens, n_frequent_words = (
            x or 0 for x in partial_stats.groupBy().sum().first()
        )
        mass = n_tokens + 0.5 * (n_words + 1)
        return cls(
            n_states,
            n_tokens,
            n_frequent_words + 1,
            mass,
            mass - n_frequent_tokens - 0.5 * n_frequent_words,
        )

    def encoded(self, block: dict, counts: np.ndarray) -> dict:
        """Encode a tokenized block as symbol IDs (0 for rare) and add its unigram statistics."""
        token_indices = unpack(block["slots"])
        is_frequent = counts >= MIN_SYMBOL_COUNT
        words = Texts.unpacked(block["keys"]).to_arrow().filter(is_frequent)
        reserved_keys = pa.array(
            [b" %d" % i for i in range(self.n_states + 3)], words.type
        )
        word_stats = {
            "n_known": np.sign(counts),
            "base_score": np.log10((counts + 0.5) / self.mass),
            "rare_score": np.log10((counts + 0.5) / self.rare_mass) * ~is_frequent,
        }
        starts = lengths_to_offsets(unpack(block["lengths"]))[:-1]
        return block | {
            "n_keys": len(reserved_keys) + len(words),
            "keys": Texts.of(pa.concat_arrays([reserved_keys, words])).packed(),
            "symbols": pack((np.cumsum(is_frequent) * is_frequent)[token_indices]),
            "counts": pack(counts[is_frequent]),
            **{
                name: np.add.reduceat(values[token_indices], starts)
                for name, values in word_stats.items()
            },
        }

    def model(self, block: dict, global_counts: np.ndarray | None) -> HiddenMarkovModel:
        """Run the M-step for a block's symbols, or initialize the model if `global_counts` is None.

        Each state's emissions are smoothed with `n_symbols` pseudocounts, distributed according to
        the smoothed unigram probabilities.
        """
        n = self.n_states
        unigram = (
            np.append(self.rare_mass, unpack(block["counts"]) + 0.5)[:, None]
            / self.mass
        )
        if global_counts is None:
            return initialize_hmm(
                Texts.unpacked(block["keys"]).hashes()[n + 2 :], unigram, n
            )
        state_probs = global_counts[1 : n + 2] + 1 / n
        state_probs /= state_probs.sum(1)[:, None]
        emissions = (global_counts[n + 2 :] + self.n_symbols * unigram) / (
            global_counts[0] + self.n_symbols
        )
        return HiddenMarkovModel(state_probs[0], state_probs[1:], emissions)

    def expected_counts(
        self, block: dict, global_counts: np.ndarray | None
    ) -> np.ndarray:
        sequences = unpack(block["symbols"]), unpack(block["lengths"])
        counts = self.model(block, global_counts).expected_counts(*sequences)
        return np.vstack([counts[: self.n_states + 1].sum(0), counts])

    def scores(self, block: dict, global_counts: np.ndarray) -> list:
        lengths = unpack(block["lengths"])
        n_docs = len(block["doc_ids"])
        log_likelihoods = self.model(block, global_counts).log10_likelihoods(
            unpack(block["symbols"]), lengths
        )
        columns = [
            block["doc_ids"],
            [block["held_out"]] * n_docs,
            lengths,
            block["n_known"],
        ]
        return [
            *columns,
            [self.n_tokens] * n_docs,
            block["base_score"],
            log_likelihoods + block["rare_score"],
        ]


def initialize_hmm(
    hashes: np.ndarray, unigram: np.ndarray, n_states: int
) -> HiddenMarkovModel:
    """Build an initial HMM with high self-transition probabilities.

    Emission weights are the `unigram` column vector perturbed by noise from the symbol hashes.
    """
    noise = np.column_stack(
        [mix64(hashes, state) / 2.0**64 for state in range(n_states)]
    )
    transitions = 0.99 * np.eye(n_states) + 0.01 / n_states
    return HiddenMarkovModel(
        np.full(n_states, 1 / n_states), transitions, unigram * 30 ** (noise - 0.5)
    )


def _count_and_encode(
    rows: DataFrame, n_states: int, block_bytes: int, **routing_options: int
) -> tuple[DataFrame, Estimator]:
    """Count the words in the training rows, then use those counts to encode all rows."""
    tokenized_schema = ddl_to_arrow_schema(_TOKENIZED_SCHEMA)
    encoded_schema = ddl_to_arrow_schema(_ENCODED_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _split_into_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pylist([_tokenize_block(docs)], tokenized_schema)
        # The worker runs NumPy steps next, which cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    def count_words(block: dict, _: None) -> np.ndarray:
        return np.bincount(unpack(block["slots"]))

    def encode_block(block: dict, counts: np.ndarray) -> pa.Table:
        return pa.Table.from_pylist(
            [estimator.encoded(block, counts[:, 0].astype(int))], encoded_schema
        )

    row_index = f"monotonically_increasing_id() & {2**33 - 1}"
    block_id = expr(
        f"(shiftleft({row_index}, 31) + spark_partition_id() + 1) * if(held_out, -1, 1)"
    )
    with short_lived_folder(rows.sparkSession) as temp_dir:
        blocks = rows.mapInArrow(tokenize, _TOKENIZED_SCHEMA).withColumn(
            "block", block_id
        )
        blocks = materialize_and_release(blocks, temp_dir)
        word_aggregator = KeySumAggregator.among(
            blocks, within=temp_dir, **routing_options
        )
        counts = word_aggregator.add_up(
            blocks.select("block", "slots"), count_words, 1, within=temp_dir
        )
        estimator = Estimator.of(counts, n_states)
        return (
            materialize_and_release(
                word_aggregator.read(blocks, counts, encode_block, _ENCODED_SCHEMA)
            ),
            estimator,
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_states: int = N_STATES,
    n_iterations: int = N_ITERATIONS,
    block_bytes: int = BLOCK_BYTES,
    **routing_options: int,
) -> DataFrame:
    """Score every row with models trained on the full text of rows where `held_out` is false.

    Each text is tokenized into ASCII-lowercased words plus one end-of-sequence token; a null text
    yields only that token. The output contains only `doc_id`, `held_out` (null becomes true),
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and two log10 probabilities of
    the whole text: `base_score` from a unigram model with add-0.5 smoothing, and `score` from the
    hidden Markov model. Both treat all unseen words as a single outcome. Training rows are not
    deduplicated. If there are no training rows, both scores are 0.

    `block_bytes` and `routing_options` (passed to `KeySumAggregator.among`) affect performance but
    not the result.
    """
    if n_iterations < 1:
        raise ValueError(
            "the starting point is no model yet; train for one iteration at least"
        )
    held_out = coalesce(held_out, lit(True)).alias("held_out")
    rows = docs.select(
        col("doc_id").cast("long"), held_out, expr("string(text) AS text")
    )
    blocks, estimator = _count_and_encode(
        rows, n_states, block_bytes, **routing_options
    )
    symbol_aggregator = KeySumAggregator.among(blocks, **routing_options)
    schema = ddl_to_arrow_schema(_SCORE_SCHEMA)
    sequences = blocks.select("block", "lengths", "symbols", "counts", "keys")

    def compute_expected_counts(
        iteration: int, output_dir: str | None = None
    ) -> DataFrame:
        """Train through `iteration`, keeping each counts table only until the next is written."""
        with short_lived_folder(docs.sparkSession) as temp_dir:
            previous_counts = (
                compute_expected_counts(iteration - 1, temp_dir)
                if iteration > 1
                else None
            )
            input_blocks = (
                sequences if previous_counts is None else sequences.drop("keys")
            )
            return symbol_aggregator.add_up(
                input_blocks,
                estimator.expected_counts,
                n_states,
                previous_counts,
                output_dir,
            )

    def score_block(block: dict, global_counts: np.ndarray) -> pa.Table:
        return pa.table(estimator.scores(block, global_counts), schema=schema)

    return symbol_aggregator.read(
        blocks.drop("keys"),
        compute_expected_counts(n_iterations),
        score_block,
        _SCORE_SCHEMA,
    )
