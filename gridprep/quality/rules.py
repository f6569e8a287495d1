"""Row-level validation rules and violation reporting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from gridprep.catalog import MODEL_CATALOG
from gridprep.functions.keys import all_not_null
from gridprep.functions.numbers import is_finite, whole
from gridprep.operators.keys import conform_keys


class Rule(NamedTuple):
    """A named row-level predicate. A row fails if it is false; null is not a failure."""

    name: str
    holds: Column


def required(*columns: str) -> Rule:
    """Require all of the columns to be non-null."""
    return Rule("required", all_not_null(*columns))


def in_range(
    column: str, low: float = float("-inf"), high: float = float("inf")
) -> Rule:
    """Require a finite value between `low` and `high`, inclusive."""
    return Rule("range", is_finite(column) & col(column).between(low, high))


def allowed(column: str, *values: object) -> Rule:
    """Require the value to be one of `values`."""
    return Rule("allowed", col(column).isin(*values))


def matches(column: str, pattern: str) -> Rule:
    """Require the entire string to match the Java regular expression."""
    return Rule("pattern", col(column).rlike(rf"\A(?:{pattern})\z"))


def get_default_rules() -> dict[str, list[Rule]]:
    """Return the default validation rules for the model's inputs, keyed by resource."""

    def require_all_columns(resource: str) -> Rule:
        return required(*MODEL_CATALOG[resource].columns)

    distinct_endpoints = Rule(
        "distinct_ends", whole(col("region")) != whole(col("region1"))
    )
    return {
        "baseload": [require_all_columns("baseload"), in_range("load", 0)],
        "capfactorvre": [
            require_all_columns("capfactorvre"),
            in_range("capfactorvre", 0, 1),
        ],
        "tranlimit": [
            require_all_columns("tranlimit"),
            in_range("tranlimit", 0),
            distinct_endpoints,
        ],
        "sw_builds": [allowed("builds", 0, 1)],
        "sw_retires": [allowed("retires", 0, 1)],
        "endusescalar": [matches("enduse_cat", "(?! )[^A-Z]*+(?<! )")],
    }


def check_rules(df: DataFrame, keys: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per violation, with its `rule` and conformed keys. One scan, no shuffle."""
    failed_rules = array(*(when(~rule.holds, rule.name) for rule in rules))
    violations = df.select(explode(failed_rules).alias("rule"), *keys).filter(
        "rule IS NOT NULL"
    )
    return conform_keys(violations, keys)
