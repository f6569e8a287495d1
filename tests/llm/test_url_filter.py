"""Test listed and mined URL filtering rules. All URLs are synthetic."""

import random
import re
import warnings
from dataclasses import replace
from itertools import combinations

import pytest

from gridprep.llm import jobs
from gridprep.llm.url_filter import (
    MiningConfig,
    apply_listed_rules,
    filter_urls,
    mine_rules,
)
from tests.llm.corpora import assert_extra_columns_pass_through
from tests.support import create_df, collect_sorted_rows

MINING = MiningConfig(min_support=0.05, min_count=3, min_confidence=0.85)


def pages(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def make_examples_df(spark, rows):
    return create_df(spark, "url string, unwanted boolean", rows)


def generate_labelled_urls(seed, n):
    """Yield (url, unwanted) pairs, flagging `pills` hosts and `free` hosts with a `bets` path."""
    rng = random.Random(seed)
    for i in range(n):
        host = rng.sample(["free", "news", "shop", "pills", "wiki", "blog", "mail"], 2)
        path = rng.choice(["bets", "docs", "free"])
        unwanted = "pills" in host or ("free" in host and path == "bets")
        yield f"http://{'-'.join(host)}.test/{path}/{seed}{i}", unwanted


@pytest.fixture(scope="module")
def mined(cluster_like):
    edge_cases = [
        (None, True),
        ("http://wiki.test/", None),
        *[("http://news.test/docs", True)] * 200,
    ]
    return mine_rules(
        make_examples_df(
            cluster_like, [*generate_labelled_urls("a", 400), *edge_cases]
        ),
        MINING,
    )


def test_listed_rules_match_subdomains_and_prefer_longest_match(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/Ä?x#y": (
            "www.example.com",
            "/en/Ä",
            "www.example.com/en/",
        ),
        "https://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/"),
        "https://example.com?to=/en/": ("example.com", "", None),
        "https://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://net/es/\n://b/": ("net", "/es/\n://b/", "net/es/"),
        "http://É.net#/fr/": ("É.net", "", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result = apply_listed_rules(pages(spark, expected), jobs.LISTED_URL_RULES).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in result} == expected
    assert all(row.verdict == jobs.LISTED_URL_RULES.get(row.rule) for row in result)


def test_mined_rules_are_minimal_high_confidence_itemsets(mined):
    def tokenize(url):
        host, path = url.removeprefix("http://").split("/", 1)
        return {f"host:{x}" for x in re.split("[.-]", host)} | {
            f"path:{x}" for x in path.split("/")
        }

    rows = [
        (tokenize(url), label)
        for url, label in [
            *generate_labelled_urls("a", 400),
            ("http://news.test/docs", True),
        ]
    ]
    positives = [tokens for tokens, unwanted in rows if unwanted]
    confident_rules = {}
    for rule in {
        frozenset(x)
        for tokens in positives
        for n in range(1, 6)
        for x in combinations(tokens, n)
    }:
        support = sum(rule <= tokens for tokens in positives)
        n_matches = sum(rule <= tokens for tokens, _ in rows)
        if support >= 0.05 * len(positives) and (support + 1) / (n_matches + 2) >= 0.85:
            confident_rules[rule] = (support, (support + 1) / (n_matches + 2))
    minimal_rules = [
        (sorted(x), *confident_rules[x])
        for x in confident_rules
        if not any(y < x for y in confident_rules)
    ]
    assert collect_sorted_rows(mined, "tokens", "support", "confidence") == sorted(
        minimal_rules
    )
    assert [rule for rule, *_ in sorted(minimal_rules)] == [
        ["host:free", "path:bets"],
        ["host:pills"],
    ]


def test_mined_rules_classify_unseen_urls_unless_listed_rule_matches(
    cluster_like, mined
):
    expected = dict(generate_labelled_urls("b", 100)) | {
        "http://pills.test/ok/1": False,
        None: False,
    }
    expected[f"http://free.test/{'/'.join(map(str, range(5000)))}/bets"] = True
    result = filter_urls(
        pages(cluster_like, [*expected] * 2), {"test/ok/": "allow"}, mined
    ).collect()
    assert len(result) == 2 * len(expected)
    assert {row.url: row.verdict == "block" for row in result} == expected
    assert {row.mined_rule for row in result} == {
        None,
        "host:pills",
        "host:free path:bets",
    }


def test_long_frequent_urls_do_not_cause_itemset_explosion(spark):
    path = "/".join(f"part{i}" for i in range(60))
    rules_df = mine_rules(
        make_examples_df(
            spark, [(f"http://x.test/{path}/{i}", True) for i in range(20)]
        )
    )
    assert {len(tokens) for (tokens,) in rules_df.select("tokens").collect()} == {1}


def make_url(segments, page_id):
    return f"http://site.test/{'/'.join(segments)}/{page_id}"


def test_finds_jointly_predictive_tokens_after_long_path_prefix(spark):
    prefix = [f"part{i}" for i in range(40)]
    examples = [([*prefix, "free", "bets"], True)] * 20 + [
        (["free"], False),
        (["bets"], False),
    ] * 40
    examples += [([*prefix, "free"], False), ([*prefix, "bets"], False)] * 5
    rows = [
        (make_url(segments, i), unwanted)
        for i, (segments, unwanted) in enumerate(examples)
    ]
    rules_df = mine_rules(make_examples_df(spark, rows))
    assert collect_sorted_rows(rules_df, "tokens", "support") == [
        (["path:bets", "path:free"], 20)
    ]
    verdicts_df = filter_urls(pages(spark, ["http://new.test/free/bets"]), {}, rules_df)
    assert collect_sorted_rows(verdicts_df, "verdict") == [("block",)]


@pytest.mark.parametrize("seed", [0, 1])
def test_rules_for_long_urls_match_brute_force(cluster_like, seed):
    rng, examples = random.Random(seed), []
    for _ in range(200):
        tokens = {token for token in "abcdefghijk" if rng.random() < 0.7}
        tokens |= {"twin"} if "a" in tokens else set()
        examples.append(
            (
                tokens,
                tokens >= set("abc") or tokens >= set("defg") or rng.random() < 0.2,
            )
        )
    rows = [
        (make_url(sorted(tokens), i), unwanted)
        for i, (tokens, unwanted) in enumerate(examples)
    ]
    min_support_count = MINING.min_support * sum(unwanted for _, unwanted in examples)
    confident_rules = {}
    vocabulary = set().union(*(tokens for tokens, _ in examples))
    for rule in (
        frozenset(x)
        for n in range(len(vocabulary))
        for x in combinations(vocabulary, n + 1)
    ):
        labels = [unwanted for tokens, unwanted in examples if rule <= tokens]
        support = sum(labels)
        confidence = (sum(labels) + 1) / (len(labels) + 2)
        if support >= min_support_count and confidence >= MINING.min_confidence:
            if not any(other < rule for other in confident_rules):
                confident_rules[rule] = (support, confidence)
    expected = [
        (sorted(f"path:{x}" for x in rule), *confident_rules[rule])
        for rule in confident_rules
    ]
    assert len(expected) > 10
    rules_df = mine_rules(make_examples_df(cluster_like, rows), MINING)
    assert collect_sorted_rows(rules_df, "tokens", "support", "confidence") == sorted(
        expected
    )


def test_mining_terminates_and_finds_rule_with_many_noisy_tokens(spark):
    rng, rows = random.Random(3), []
    for i in range(1000):
        segments = [f"t{j}" for j in range(24) if rng.random() < 0.5]
        rows.append(
            (make_url(segments, i), {"t1", "t2"} <= set(segments) or rng.random() < 0.1)
        )
    rules_df = mine_rules(make_examples_df(spark, rows))
    assert (["path:t1", "path:t2"],) in collect_sorted_rows(rules_df, "tokens")


def test_mining_with_itemset_limit_finds_rule_without_warning(spark):
    template = [f"part{i}" for i in range(60)]
    examples = [(template, True)] * 6 + [([segment], False) for segment in template]
    examples += [(["free", "bets"], True), (["free"], False), (["bets"], False)] * 20
    rows = [
        (make_url(segments, i), unwanted)
        for i, (segments, unwanted) in enumerate(examples)
    ]
    with warnings.catch_warnings(action="error", category=UserWarning):
        rules_df = mine_rules(
            make_examples_df(spark, rows), MiningConfig(max_itemsets=5000)
        )
    assert collect_sorted_rows(rules_df, "tokens", "support") == [
        (["path:bets", "path:free"], 20)
    ]


def test_mining_with_itemset_limit_preserves_low_support_rules(spark):
    rng, rows = random.Random(5), []
    for i in range(200):
        tokens = {token for token in "abcdefg" if rng.random() < 0.6}
        rows.append(
            (make_url(sorted(tokens), i), tokens >= set("ab") or tokens >= set("cdef"))
        )
    expected = collect_sorted_rows(mine_rules(make_examples_df(spark, rows), MINING))
    assert {len(rule_tokens) for rule_tokens, *_ in expected} >= {2, 4}
    assert (
        collect_sorted_rows(
            mine_rules(make_examples_df(spark, rows), replace(MINING, max_itemsets=10))
        )
        == expected
    )


def test_sampling_examples_preserves_strong_rules(spark):
    rules_df = mine_rules(
        make_examples_df(spark, generate_labelled_urls("a", 3000)),
        MiningConfig(0.1, max_examples=600),
    )
    (pair_rule, _), (single_token_rule, support) = collect_sorted_rows(
        rules_df, "tokens", "support"
    )
    assert (pair_rule, single_token_rule) == (
        ["host:free", "path:bets"],
        ["host:pills"],
    )
    assert support < 300


def test_job_blocks_unlabelled_page_matching_only_a_mined_rule(spark, tmp_path):
    labelled_urls = [
        (url.replace(".test", ".com"), unwanted)
        for url, unwanted in generate_labelled_urls("a", 300)
    ]
    unlabelled_urls = [
        "http://free.test/bets",
        "http://free.test/docs",
        "http://pills.com/",
    ]
    urls = enumerate(
        [*unlabelled_urls, *(url for url, _ in labelled_urls)], -len(unlabelled_urls)
    )
    labels = [(i, 1, int(unwanted)) for i, (_, unwanted) in enumerate(labelled_urls)]
    create_df(spark, "page_id long, url string", urls).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    labels_df = create_df(spark, "doc_id long, quality int, toxic int", labels)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path)).filter("page_id < 0")
    assert collect_sorted_rows(
        verdicts_df, "page_id", "rule", "verdict", "mined_rule"
    ) == [
        (-3, None, "block", "host:free path:bets"),
        (-2, None, "allow", None),
        (-1, "com/", "allow", "host:pills"),
    ]


def test_handles_empty_input_and_extra_columns(cluster_like, mined):
    empty_rules_df = mine_rules(make_examples_df(cluster_like, []))
    pages_df = pages(cluster_like, ["http://pills.test/", None])
    assert collect_sorted_rows(
        filter_urls(pages_df, {}, empty_rules_df), "verdict"
    ) == [("allow",), ("allow",)]
    assert filter_urls(pages(cluster_like, []), {}, mined).collect() == []
    extra_columns = ["page", "own", "key", "tokens", "_salt"]
    assert_extra_columns_pass_through(
        lambda df: filter_urls(df, {}, mined), pages_df, extra_columns
    )
