"""URL filtering with explicit host and path rules and association rules mined from labelled URLs.

Each URL is a basket of tokens such as `host:casino` or `path:login`, plus a label item if it is
unwanted. Spark's FP-growth (Han, Pei and Yin, 2000) counts frequent itemsets with and without the
label. Those that meet the confidence threshold become rules, applied through an inverted index.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gridprep.functions.arrays import typed_literal
from gridprep.functions.numbers import fingerprint, uniform_hash
from gridprep.llm.frames import bind_once, unique_column_name, with_struct_fields
from gridprep.llm.text import ascii_lower
from gridprep.operators.skew import salted_join
from gridprep.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_LISTED_RULES_SCHEMA = (
    "array<struct<host string, path string, rule string, verdict string>>"
)
_N_SALTS = 256
# Sentinel item ID for the unwanted label; token item IDs start at 0.
_UNWANTED_ITEM = -1


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and size limits for association rule mining.

    A rule must match at least a `min_support` fraction and `min_count` of the unwanted URLs.
    Inputs larger than `max_examples` are sampled by URL down to about that size. If there are more
    than `max_itemsets` frequent itemsets, a pruned level-wise search finds the same rules without
    enumerating them all.
    """

    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.9
    max_examples: int = 500_000
    max_itemsets: int = 1 << 23


def _part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def url_tokens(url: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, prefixed with host, path or query."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        tokens = regexp_extract_all(
            lower(_part(url, group_index)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(*map(tokenize_part, (1, 2, 3), ("host", "path", "query")))
    )


def apply_listed_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (null if no match).

    `rules` maps patterns like `example.com/en/` to `allow` or `block`. A rule matches its host and
    all subdomains by path prefix; ties in rule length go to the longer host. The host is
    ASCII-lowercased. `host` and `path` are empty if `url` is null or lacks `://`.
    """
    if not all(
        "/" in rule and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError("a listed rule needs a path, and the verdict allow or block")
    longest_first = sorted(
        ((len(rule), rule.index("/"), rule) for rule in rules), reverse=True
    )
    entries = [
        {
            "host": rule[:host_len],
            "path": rule[host_len:],
            "rule": rule,
            "verdict": rules[rule],
        }
        for _, host_len, rule in longest_first
    ]

    def classify_url(parts: Column) -> Column:
        host, path = parts[0], parts[1]

        def matches(entry: Column) -> Column:
            in_domain = (host == entry["host"]) | host.endswith(
                concat(lit("."), entry["host"])
            )
            return in_domain & path.startswith(entry["path"])

        match = get(F.filter(typed_literal(entries, _LISTED_RULES_SCHEMA), matches), 0)
        fields = {
            "host": host,
            "path": path,
            "rule": match["rule"],
            "verdict": match["verdict"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return with_struct_fields(
        pages,
        bind_once(array(ascii_lower(_part("url", 1)), _part("url", 2)), classify_url),
    )


def _salt(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(_N_SALTS))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of the row's `own` array.

    Each rule is indexed only by its `key` token, so a row matches it at most once.
    """
    postings = df.withColumn("key", explode("own"))
    candidates = salted_join(postings, rules, ["key"], _salt("own"))
    return candidates.filter(size(array_except("tokens", "own")) == 0)


def _confidence(support: Column, n_matches: Column) -> Column:
    return ((support + 1) / (n_matches + 2)).alias("confidence")


def _frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets (`items`, `freq`) that occur in at least `min_count` baskets."""
    n_baskets = baskets.count()
    if min_count > n_baskets:
        return baskets.selectExpr("items", "0L AS freq").limit(0)
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_partitions
    )
    return fp_growth.fit(baskets).freqItemsets


def _minimal_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return the rules that meet `min_confidence` and have no proper subset that also does.

    The `tokens` column still holds item IDs at this stage.
    """
    has_label = array_contains("items", _UNWANTED_ITEM)
    support, n_matches = (
        F.max(when(cond, col("freq"))) for cond in (has_label, ~has_label)
    )
    candidates = materialize(
        itemsets.groupBy(
            sort_array(array_remove("items", _UNWANTED_ITEM)).alias("tokens")
        )
        .agg(support.alias("support"), _confidence(support, n_matches))
        .filter((size("tokens") > 0) & (col("confidence") >= min_confidence))
    )
    minimal = candidates.limit(0)
    while min_size := candidates.agg(F.min(size("tokens"))).first()[0]:
        rules = candidates.filter(size("tokens") == min_size)
        index = rules.withColumn("key", col("tokens")[0])
        subsumed = _join_matching_rules(
            candidates.selectExpr("tokens AS own"), index
        ).selectExpr("own AS tokens")
        minimal = minimal.union(rules)
        candidates = materialize(
            candidates.join(subsumed.distinct(), "tokens", "left_anti")
        )
    return minimal


def _grow_minimal_rules(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Find the same rules as `_minimal_rules` level-wise, without listing all frequent itemsets.

    Each item in a minimal rule must exclude a wanted URL that the other items match, or dropping it
    would not lower the confidence. This also holds for every subset of the rule, so itemsets that
    fail the condition are pruned.
    """
    token_items = sort_array(array_remove("items", _UNWANTED_ITEM)).alias("own")
    has_label = array_contains("items", _UNWANTED_ITEM)
    counts = count_if(has_label).alias("unwanted"), count_if(~has_label).alias("wanted")
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unique_baskets = materialize(baskets.groupBy(token_items).agg(*counts)).repartition(
        n_partitions, "own"
    )
    support = col("support")
    n_wanted = col("n_wanted")
    is_rule = col("confidence") >= min_confidence

    def score_and_prune(occurrences: DataFrame) -> DataFrame:
        return (
            occurrences.groupBy("tokens")
            .agg(F.sum("unwanted").alias("support"), F.sum("wanted").alias("n_wanted"))
            .filter(
                (support >= min_count)
                & (_confidence(support, support) >= min_confidence)
            )
            .select("*", _confidence(support, support + n_wanted))
        )

    singletons = unique_baskets.withColumn("item", explode("own")).withColumn(
        "tokens", array("item")
    )
    level = materialize(score_and_prune(singletons))
    rules = level.filter(is_rule)
    while not (prefixes := level.filter(~is_rule)).isEmpty():
        index = prefixes.select("tokens", element_at("tokens", -1).alias("key"))
        next_item = explode(F.filter("own", lambda item: item > col("key")))
        matches = _join_matching_rules(unique_baskets, index).withColumn(
            "item", next_item
        )
        candidates = materialize(
            score_and_prune(matches.withColumn("tokens", expr("tokens || array(item)")))
        )
        leave_one_out = transform("tokens", lambda item: array_remove("tokens", item))
        subsets = candidates.withColumn("part", explode(leave_one_out))
        subset_counts = prefixes.selectExpr("tokens AS part", "n_wanted AS let_in")
        level = materialize(
            salted_join(subsets, subset_counts, ["part"], _salt("tokens"))
            .groupBy(*candidates.columns)
            .agg(count_if(col("let_in") > n_wanted).alias("n_needed"))
            .filter(col("n_needed") == size("tokens"))
            .drop("n_needed")
        )
        rules = rules.union(level.filter(is_rule))
    return rules.drop("n_wanted")


def _mine_multi_item_rules(
    baskets: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    itemsets = _frequent_itemsets(baskets, min_count)
    # Itemsets are generated lazily, so this detects a combinatorial explosion early.
    if itemsets.select().offset(config.max_itemsets).isEmpty():
        return _minimal_rules(itemsets, config.min_confidence)
    return _grow_minimal_rules(baskets, min_count, config.min_confidence)


def _expand_item_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each rule to the Cartesian product of its items' tokens, keyed by the rarest token."""

    def extend_combinations(acc: Column, item: Column) -> Column:
        def append_each_token(combination: Column) -> Column:
            return transform(
                item["twins"], lambda token: array_append(combination, token)
            )

        return flatten(transform(acc, append_each_token))

    rule_items = rules.withColumn("item", explode("tokens"))
    rarest_first = sort_array(collect_list(struct("n_fitting", "twins")))
    combinations = aggregate(
        rarest_first, typed_literal([[]], "array<array<string>>"), extend_combinations
    )
    return (
        salted_join(rule_items, items, ["item"], _salt("tokens"))
        .groupBy(*rules.columns)
        .agg(combinations.alias("choices"))
        .withColumn("choice", explode("choices"))
        .selectExpr(
            "sort_array(choice) AS tokens", "choice[0] AS key", "support", "confidence"
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules (`tokens`, `key`, `support`, `confidence`) from (url, unwanted) rows.

    Rows are deduplicated by URL and label, and rows with a null are dropped. `support` is the
    number of unwanted URLs a rule matches. `confidence` is their share of all matching URLs, with
    Laplace (add-one) smoothing. Rules that are supersets of another rule are dropped.

    All tokens are considered, regardless of URL length. The FP-growth input omits only tokens that
    cannot affect the result: those that are too rare, occur in every URL or are single-token rules.
    Tokens that occur in exactly the same URLs (the `twins` column) are mined as one item.
    """
    pairs = materialize(labelled_urls.select("url", "unwanted").dropna().distinct())
    examples = pairs.filter(uniform_hash("url") * pairs.count() < config.max_examples)
    support = count_if("unwanted").alias("support")
    n_matches = count("*").alias("n_fitting")
    n_unwanted, n_examples = examples.agg(support, n_matches).first()
    min_count = max(config.min_count, math.ceil(config.min_support * n_unwanted), 1)

    postings = examples.withColumn("token", explode(url_tokens("url")))
    metrics = support, n_matches, _confidence(support, n_matches)
    tokens = postings.groupBy("token").agg(
        *metrics, fingerprint("url", "unwanted").alias("urls")
    )
    frequent_tokens = materialize(tokens.filter(col("support") >= min_count))
    is_rule = col("confidence") >= config.min_confidence
    single_token_rules = frequent_tokens.filter(is_rule).selectExpr(
        "array(token) AS tokens", "token AS key", "support", "confidence"
    )
    items = materialize(
        frequent_tokens.filter(~is_rule & (col("n_fitting") < n_examples))
        .groupBy("urls", "n_fitting")
        .agg(sort_array(collect_list("token")).alias("twins"))
        .select(monotonically_increasing_id().alias("item"), "twins", "n_fitting")
    )
    token_to_item = items.select("item", explode("twins").alias("token"))
    label = when(col("unwanted"), _UNWANTED_ITEM)
    baskets = materialize(
        salted_join(postings, token_to_item, ["token"], _salt("url"))
        .groupBy("url", "unwanted")
        .agg(array_compact(array_append(collect_set("item"), label)).alias("items"))
    )
    multi_token_rules = _expand_item_rules(
        _mine_multi_item_rules(baskets, min_count, config), items
    )
    return materialize(single_token_rules.unionByName(multi_token_rules))


def filter_urls(
    pages: DataFrame, listed_rules: Mapping[str, str], mined_rules: DataFrame
) -> DataFrame:
    """Classify each `url` with `apply_listed_rules`, falling back to `mined_rules`.

    A URL that matches no listed rule is blocked only if a mined rule matches. Also adds
    `mined_rule`, the tokens of the highest-confidence matching rule, and its `confidence`; both are
    null if none matches. Ties go to the higher support, then to the name that sorts last.
    """
    url_col = unique_column_name()
    match_col = unique_column_name()
    urls = pages.select("url").distinct().withColumn("own", url_tokens("url"))
    best_rule = F.max(
        struct("confidence", "support", concat_ws(" ", "tokens").alias("name"))
    )
    matches = materialize(
        _join_matching_rules(urls, mined_rules)
        .groupBy("url")
        .agg(best_rule)
        .toDF(url_col, match_col)
    )

    # Pack the page columns into a struct to avoid name collisions with the join's columns.
    packed = pages.select(struct("*").alias("page"), col("url").alias(url_col))
    joined = salted_join(
        packed, matches, [url_col], _salt(col("page").cast("string")), "left"
    )
    fallback = when(col(match_col).isNull(), ALLOW).otherwise(BLOCK)
    verdict_columns = {
        "verdict": coalesce("verdict", fallback),
        "mined_rule": col(match_col)["name"],
        "confidence": col(match_col)["confidence"],
    }
    classified = apply_listed_rules(joined.select("page.*", match_col), listed_rules)
    return classified.withColumns(verdict_columns).drop(match_col)
