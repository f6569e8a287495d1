"""Tests that each block receives exact per-key sums for any number of tree levels and passes."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from gridprep.llm.key_sums import KeySumAggregator
from gridprep.llm.text import Texts
from tests.llm.corpora import collect_multiset
from tests.support import create_df


@pytest.mark.parametrize(("fan_out", "n_levels"), [(512, 1), (3, 3)])
def test_sums_match_local_aggregation_with_bounded_fan_in(
    cluster_like, fan_out, n_levels
):
    rng = random.Random(0)
    words = [f"wörd{i}" for i in range(400)]
    keys_by_block = {
        block: ["", *rng.sample(words, block % 30)] for block in range(-20, 130)
    }
    keys_by_block[-1].append("only read")
    rows = [
        (block, len(keys), Texts.of(pa.array(keys)).packed())
        for block, keys in keys_by_block.items()
    ]
    blocks = create_df(cluster_like, "block long, n_keys long, keys binary", rows)

    def compute_partial_sums(block, _):
        return np.tile([1, block["block"], 0.5], (block["n_keys"], 1))

    def build_result_table(block, sums):
        keys = Texts.unpacked(block["keys"]).to_arrow().cast(pa.string())
        return pa.table({"key": keys, "n": sums[:, 0], "total": sums[:, 1]})

    aggregator = KeySumAggregator.among(blocks, shard_keys=100, fan_out=fan_out)
    pages = aggregator.add_up(blocks, compute_partial_sums, 3)
    result = aggregator.read(
        blocks, pages, build_result_table, "key string, n double, total double"
    )
    contributors = {
        key: [x for x in range(130) if key in keys_by_block[x]]
        for key in ["", "only read", *words]
    }
    lookup_keys = (key for keys in keys_by_block.values() for key in keys)
    assert collect_multiset(result, "*") == Counter(
        (key, len(contributors[key]), sum(contributors[key])) for key in lookup_keys
    )
    assert (aggregator.n_levels, aggregator.n_sweeps) == (n_levels, 2)
    max_fan_in = aggregator.routes[-1].agg(F.max(size("senders"))).first()[0]
    assert max_fan_in <= (
        len(keys_by_block) if n_levels == 1 else len(keys_by_block) / 4
    )
