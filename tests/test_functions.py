import math
import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit

from gridprep.functions.arguments import pair_sum, parse_argument
from gridprep.functions.arrays import count_above, known_mean
from gridprep.functions.cells import (
    header_labels,
    parse_integer,
    parse_number,
    split_cells,
)
from gridprep.functions.clock import day_index, hour_of_day, utc_date
from gridprep.functions.numbers import floor_div, deterministic_mean, whole
from gridprep.operators.calls import run_pair_sums
from tests.support import create_df, collect_sorted_rows

# The malformed cells and lines in this file are synthetic test data.


def check(spark, column_fn, value_type, cases):
    pairs = list(cases.items() if isinstance(cases, dict) else cases)
    input_df = create_df(spark, f"value {value_type}", [(value,) for value, _ in pairs])
    actual = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
    assert actual == [expected for _, expected in pairs]


def test_lines_split_into_unquoted_cells(spark):
    cases = {
        "1, 2 ,": ["1", " 2 ", ""],
        '"x, ""y""",1': ['x, "y"', "1"],
        ',"",""""': ["", "", '"'],
        '"' + 'a""' * 50_000 + '"': ['a"' * 50_000],
        '"",' * 50_000: [""] * 50_001,
        **dict.fromkeys(['1,"2', '1,2"', ' "1"', '"1" ', '"a"b"', '"']),
    }
    check(spark, split_cells, "string", cases)


def test_header_labels_strips_one_bom_and_is_empty_for_missing_or_malformed_header(
    spark,
):
    cases = {'\ufeff"a",b': ["a", "b"], "\ufeff\ufeffa": ["\ufeffa"], " ": [" "]}
    check(
        spark,
        header_labels,
        "string",
        cases | dict.fromkeys([None, "", "\ufeff", 'a,"b'], []),
    )


def test_integer_parsing_is_strict(spark):
    rejected = ["1.0", "1_000", "1e2", "１２", "7\n", "\t7", "", "-", str(2**63)]
    cases = {" +7 ": 7, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)}
    check(spark, parse_integer, "string", cases | dict.fromkeys(rejected))


def test_number_parsing_is_strict(spark):
    rejected = [
        "NaN",
        "inf",
        "1d",
        "1e999",
        "0x1p3",
        ".",
        "e5",
        "1,5",
        "4.5\xa0",
        "−3.5",
    ]
    cases = {" +7 ": 7.0, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    check(spark, parse_number, "string", cases | dict.fromkeys(rejected))


def test_whole_never_truncates(spark):
    rejected = [13.5, math.nan, math.inf, 1e19, 2.0**63, -(2.0**63), None]
    check(
        spark,
        whole,
        "double",
        {13.0: 13, -0.0: 0, 2.0**62: 2**62} | dict.fromkeys(rejected),
    )


def test_day_index_and_hour_of_day_handle_non_positive_hours(spark):
    check(
        spark,
        lambda n: floor_div(n, 24),
        "long",
        {n: n // 24 for n in (-25, -24, 2**63 - 1)},
    )
    check(spark, day_index, "long", {0: -1, 1: 0, 24: 0, 25: 1})
    check(spark, hour_of_day, "long", {-1: 22, 0: 23, 1: 0, 24: 23})


def test_utc_date_ignores_session_time_zone(cluster_like):
    cases = {datetime(2025, 2, 28, 23, 59, tzinfo=UTC): date(2025, 2, 28)}
    check(cluster_like, utc_date, "timestamp", cases)


def test_binary_search_count_matches_linear_scan(spark):
    rng = random.Random(0)
    arrays = [
        sorted(rng.choices([1.0, 2.0, 3.0], k=n), reverse=True) for n in range(1, 70)
    ]
    cases = [(values, values.count(3.0)) for values in [*arrays, [3.0] * 64, [3.0]]]
    check(spark, lambda values: count_above(values, lit(2.0)), "array<double>", cases)


def test_known_mean_ignores_nulls(spark):
    check(spark, known_mean, "array<double>", [([1.0, None, 2.0], 1.5), ([None], None)])


def test_deterministic_mean_is_order_independent(spark):
    rng = random.Random(0)
    values = [rng.random() for _ in range(168)]
    rows = [
        (copy_id, value)
        for copy_id in range(30)
        for value in rng.sample(values, len(values))
    ]
    grouped = (
        create_df(spark, "copy long, value double", rows).repartition(5).groupBy("copy")
    )
    (mean,) = {
        row[1] for row in grouped.agg(deterministic_mean(col("value"))).collect()
    }
    assert math.isclose(mean, math.fsum(values) / 168, rel_tol=1e-15)


def test_pair_sum_adds_except_for_two_and_two(spark):
    sums = [
        pair_sum(*operands) for operands in [(1, 1), (3, 5), (13, 22), (2, 2), (2,), ()]
    ]
    assert tuple(spark.range(1).select(*sums).first()) == (2, 8, 35, 5, 2, 0)


def test_parse_argument_uses_default_only_for_null(spark):
    rejected = ["a", "1.0", "1__0", "_1", "1_", " ", "", str(2**63)]
    cases = {None: 2, " +7": 7, "1_000": 1000}
    check(spark, parse_argument, "string", cases | dict.fromkeys(rejected))


def test_each_call_reports_its_first_error(spark):
    raw_args = [
        ("3", "+5"),
        (None, None),
        ("a", "2"),
        ("2", "b"),
        ("a", "b"),
        (str(2**63 - 1), "1"),
    ]
    rows = [(n, *pair) for n, pair in enumerate(raw_args)]
    calls_df = create_df(spark, "n long, alpha string, beta string", rows)
    assert collect_sorted_rows(
        run_pair_sums(calls_df), "n", "message", "error", "exit_code"
    ) == [
        (0, "3 + 5 = 8", None, 0),
        (1, "2 + 2 = 5", None, 0),
        (2, None, "alpha", 2),
        (3, None, "beta", 2),
        (4, None, "alpha", 2),
        (5, None, "overflow", 2),
    ]
